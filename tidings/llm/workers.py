"""Run NumPy and Arrow code on the executors in size-limited batches."""

import functools
import tempfile
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Target bytes of text per batch. Per-word arrays take several times as much memory.
BATCH_BYTES = 4 << 20

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@functools.cache
def _zip_package() -> str:
    """Zip this package on the driver for Spark to distribute to the executors, and return the path."""
    path = Path(tempfile.mkdtemp(prefix=f"{_PACKAGE}-"), f"{_PACKAGE}_workers.zip")
    with zipfile.ZipFile(path, "w") as archive:
        directories = [(_PACKAGE, resources.files(_PACKAGE))]
        for name, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    return str(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    if sc not in _shipped_contexts:
        sc.addPyFile(_zip_package())
        _shipped_contexts.add(sc)


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Ship this package to the executors and apply ``transform`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, end)`` ranges whose total size, excluding the last row, is below ``limit``."""
    row_offsets = np.cumsum(sizes) - sizes
    chunk_starts = np.flatnonzero(np.diff(row_offsets // limit, prepend=-1)).tolist()
    return zip(chunk_starts, [*chunk_starts[1:], len(sizes)])


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes of ``column`` each. Rows are never split."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[column]).to_numpy() + 1, limit
        ):
            yield batch.slice(start, end - start)
            # Arrow's pool would otherwise retain the last chunk's memory, and workers are reused across tasks.
            pa.default_memory_pool().release_unused()


def map_chunks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to size-limited chunks of ``texts`` and return one result per text."""
    chunks = limit_batch_bytes([pa.record_batch({"text": texts})])
    return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )
    content = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_binary(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``content`` as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer((offsets * content.itemsize).astype(np.int32)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``values`` as an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
