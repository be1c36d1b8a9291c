"""The K^2-treap of Brisaboa, de Bernardo, Konow and Navarro (SPIRE 2014), for top-k sums over rows.

A grid of weighted points is partitioned into square cells, which are recursively split into quadrants.
Each node stores the maximum-weight point of its cell and excludes it from its children, so its weight
is an upper bound for the subtree. A grid that is taller than it is wide has one root per square block.

A serialized node consists of a 4-bit child mask, its point's offsets within the cell, and its weight
delta from its parent. Nodes are stored in level order, so the rank of a child's bit gives its index.
"""

import io
from dataclasses import dataclass

import numpy as np
import zstandard

# Minimum number of top candidate ranges to expand per search step, to keep vectorization efficient.
_RANGES_PER_STEP = 256

# Rows are spaced 2^5 apart, so a 32-column cell contains a single row and neighbouring rows cannot loosen
# its upper bound. The five levels below it, which hold nearly all nodes, can then usually be pruned.
_ROW_SPACING_BITS = 5


def pack(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> bytes:
    """Build and serialize a treap from distinct points.

    ``impacts`` must be below 2^31, and every row up to the last must contain at least one point.
    """
    height = int(columns.max()).bit_length()
    spacing = min(height, _ROW_SPACING_BITS)
    morton_codes = _spread_bits(rows) << 2 * spacing + 1 | _spread_bits(columns)
    rows = rows << spacing
    point_ids = np.argsort(morton_codes)
    morton_codes = morton_codes[point_ids]
    keys = impacts[point_ids].astype(np.int64) << 32 | point_ids
    levels = []
    deltas = []
    child_masks = []
    parent_cells = None
    while len(keys):
        cells = morton_codes >> 2 * (height - len(levels))
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        cells = cells[starts]
        max_keys = np.maximum.reduceat(keys, starts)
        if parent_cells is None:
            deltas.append(max_keys >> 32)
        else:
            parents = np.searchsorted(parent_cells, cells >> 2)
            child_masks.append(
                np.bincount(parents, 1 << (cells & 3), len(parent_cells))
            )
            deltas.append(impacts[levels[-1]][parents] - (max_keys >> 32))
        levels.append(max_keys & 0xFFFFFFFF)
        is_remaining = keys != np.repeat(max_keys, np.diff(starts, append=len(keys)))
        morton_codes = morton_codes[is_remaining]
        keys = keys[is_remaining]
        parent_cells = cells
    level_sizes = [len(level) for level in levels]
    point_ids = np.concatenate(levels)
    offset_masks = np.repeat(
        (1 << height - np.arange(len(level_sizes))) - 1, level_sizes
    )
    child_masks = np.concatenate([*child_masks, np.zeros(level_sizes[-1])])
    fields = np.array(
        [
            child_masks,
            rows[point_ids] & offset_masks,
            columns[point_ids] & offset_masks,
            np.concatenate(deltas),
        ],
        "<u4",
    )
    buffer = io.BytesIO()
    np.save(buffer, [height, *level_sizes])
    # Byte-shuffle the fields so that the unused high bytes are contiguous and compress well.
    np.save(
        buffer, np.ascontiguousarray(fields[..., None].view(np.uint8).swapaxes(1, 2))
    )
    return zstandard.compress(buffer.getvalue(), 1)


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero before each bit so that two values can be interleaved into a Morton code."""
    domain = np.arange(int(values.max()) + 1)
    return sum(
        (domain >> bit & 1) << 2 * bit for bit in range(len(domain).bit_length())
    )[values]


@dataclass(frozen=True)
class K2Treap:
    """An array-backed treap with one point per node. ``children`` has four indices per node, 0 if absent."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    impacts: np.ndarray
    children: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes) -> "K2Treap":
        """Deserialize a treap written by :func:`pack`."""
        buffer = io.BytesIO(zstandard.decompress(packed))
        height, *level_sizes = np.load(buffer).tolist()
        child_masks, rows, columns, impacts = np.ascontiguousarray(
            np.load(buffer).swapaxes(1, 2)
        ).view("<i4")[..., 0]
        set_bits = np.flatnonzero(
            child_masks.astype(np.uint8)[:, None] & np.uint8([1, 2, 4, 8])
        )
        children = np.zeros(4 * len(child_masks), np.int32)
        children[set_bits] = np.arange(level_sizes[0], len(child_masks))
        level_ends = np.cumsum(level_sizes)
        rows[: level_sizes[0]] += np.arange(level_sizes[0]) << height
        for depth in range(1, len(level_sizes)):
            nodes = slice(level_ends[depth - 1], level_ends[depth])
            shift = height - depth
            parents, quadrant = np.divmod(
                set_bits[nodes.start - level_sizes[0] : nodes.stop - level_sizes[0]], 4
            )
            rows[nodes] += (rows[parents] >> shift & ~1 | quadrant >> 1) << shift
            columns[nodes] += (columns[parents] >> shift & ~1 | quadrant & 1) << shift
            impacts[nodes] = impacts[parents] - impacts[nodes]
        return cls(height, rows, columns, impacts, children)

    @property
    def spacing(self) -> int:
        """The left shift, in bits, that maps grid rows to the stored ``rows``."""
        return min(self.height, _ROW_SPACING_BITS)

    def best_columns(
        self, rows: np.ndarray, weights: np.ndarray, k: int, external_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` columns by positive weighted sum of impacts over ``rows``, with their sums.

        Ties at rank ``k`` are included. ``external_sums`` from other searches count toward the top ``k``.

        The search is a best-first branch and bound that tracks one path per row and column range. All
        paths of a range are expanded together, starting with the ranges with the highest upper bounds.
        A range is pruned once its bound falls below the current ``k``-th largest sum.
        """
        grid_width = 1 << self.height
        rows = rows << self.spacing
        sums = np.zeros(grid_width + 1, np.int64)
        threshold = _kth_largest(external_sums, k)
        # A range is encoded as twice its midpoint, so the lowest set bit gives its width.
        terms = np.arange(len(rows))
        nodes = rows >> self.height
        ranges = np.full(len(rows), grid_width)
        while len(nodes):
            bounds = _bounds(ranges, weights[terms] * self.impacts[nodes], sums)
            candidate_bounds = bounds[bounds >= threshold]
            cutoff = max(
                threshold,
                _kth_largest(
                    candidate_bounds, max(_RANGES_PER_STEP, len(candidate_bounds) // 2)
                ),
            )
            path_bounds = bounds[ranges]
            active = np.flatnonzero(path_bounds >= cutoff)
            deferred = np.flatnonzero(
                (path_bounds >= threshold) & (path_bounds < cutoff)
            )
            frontier = [(terms[deferred], nodes[deferred], ranges[deferred])]
            terms = terms[active]
            nodes = nodes[active]
            ranges = ranges[active]
            path_rows = rows[terms]
            half_widths = (ranges & -ranges) >> 1
            matches = np.flatnonzero(self.rows[nodes] == path_rows)
            np.add.at(
                sums,
                self.columns[nodes[matches]],
                weights[terms[matches]] * self.impacts[nodes[matches]],
            )
            threshold = _kth_largest(
                np.concatenate([external_sums, sums[sums >= threshold]]), k
            )
            left_slots = 4 * nodes + 2 * (path_rows & half_widths > 0)
            for children, direction in (
                (self.children[left_slots], -1),
                (self.children[left_slots + 1], 1),
            ):
                valid = np.flatnonzero(children > 0)
                frontier.append(
                    (
                        terms[valid],
                        children[valid],
                        ranges[valid] + direction * half_widths[valid],
                    )
                )
            terms, nodes, ranges = map(np.concatenate, zip(*frontier))
        columns = np.flatnonzero(sums >= threshold)
        return columns, sums[columns]


def _bounds(ranges: np.ndarray, maxima: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each range's upper bound: its largest partial sum plus each path's maximum contribution."""
    bounds = np.zeros(2 * len(sums), np.int64)
    np.add.at(bounds, ranges, maxima)
    range_ids = np.flatnonzero(bounds > 0)
    widths = range_ids & -range_ids
    bounds[range_ids] += np.maximum.reduceat(
        sums, np.column_stack([range_ids - widths, range_ids + widths]).ravel() >> 1
    )[::2]
    return bounds


def _kth_largest(values: np.ndarray, k: int) -> int:
    """Return the ``k``-th largest of the positive ``values``, or 1 if there are fewer than ``k``."""
    return int(np.partition(values, -k)[-k]) if len(values) >= k else 1
