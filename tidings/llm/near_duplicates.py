"""Find near-duplicate documents by word n-gram Jaccard similarity, using MinHash LSH.

1. Deduplicate identical texts, then compute each text's MinHash signature and split it into bands.
2. Texts that match in a band share a bucket. Group texts by their largest neighbouring bucket (the
   *primary bucket*) and split each group into *blocks* of bounded size. Two blocks that share any
   bucket form a candidate *block pair*.
3. Compare the full n-gram sets in each block pair by matrix multiplication. This returns a link count
   and a component per text rather than pairs, so a huge near-duplicate cluster becomes many small tasks.

An oversized bucket mostly holds variants of one page. Texts close enough to its consensus (the n-grams
most of them contain) form its *core*. Any two core texts provably meet the threshold, so their links
are counted in linear time without pairwise comparison. Every other pair of texts is compared in at most
one block pair, however many bands it matches in, and is counted once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.frames import (
    MAX_BROADCAST_ROWS,
    quoted_columns,
    get_shuffle_partitions,
    unique_column_name,
    text_digest,
    text_or_empty,
)
from tidings.llm.words import HASH_MULTIPLIER, Words, ngram_hashes, mix_bits
from tidings.operators.graphs import connected_components
from tidings.operators.lookups import join_skewed
from tidings.sources.storage import materialize

# Compute signatures over this many n-grams at a time to keep the working set in the CPU cache.
_NGRAMS_PER_PASS = 1 << 15
_NGRAMS_PER_PRODUCT = 4096

# A consensus set is as large as a text, so broadcast only those of the few largest primary buckets.
_BROADCAST_CONSENSUSES = 32

# Salt the block-pairing join: each ``strip`` of about this many blocks in a bucket gets its own join key.
_BLOCKS_PER_STRIP = 32

_LINKS_SCHEMA = pa.schema(
    [("node", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and tuning parameters for near-duplicate detection.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold``; it is higher for
    more similar pairs. ``block_texts`` and ``block_ngrams`` control the block size. If at most
    ``broadcast_texts`` distinct texts have or may have a duplicate, no other text is shuffled.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 512
    block_ngrams: int = 500_000
    seed: int = 0
    broadcast_texts: int = MAX_BROADCAST_ROWS

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` meeting the target recall, maximizing rows to reduce false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("need a threshold in (0, 1] and a recall in (0, 1)")
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            bands = (
                1
                if match_prob == 1
                else math.log1p(-self.recall) / math.log1p(-max(match_prob, 1e-12))
            )
            if math.ceil(bands) * rows <= self.max_hashes:
                return math.ceil(bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def assign_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``n_copies`` and ``class_size`` for each row.

    Documents are linked if the Jaccard similarity of their lowercase word n-gram sets meets the
    threshold. A cluster is a connected component, and its ``class_id`` is its minimum ``doc_id``.
    ``n_links`` counts the other rows linked to this one, of which ``n_copies`` are exact duplicates.

    Null texts are treated as empty. A text shorter than one n-gram is linked only to texts with the same
    words, so all blank texts form one cluster. Repeated rows count as exact duplicates. Rows with a null
    id are included, but ``class_id`` is null only if no member has an id. Other columns are ignored, and
    empty input gives an empty result. Long texts are compared in full, using about 15x their size in memory.
    """
    doc_digests, texts = _cluster_texts(docs, config)
    clusters = texts.groupBy("component").agg(
        F.min("first_id").alias("class_id"), F.sum("n_rows").alias("size")
    )
    clustered_texts = join_skewed(texts, clusters, "component", "size")
    return join_skewed(doc_digests, clustered_texts, "digest", "n_rows").select(
        "doc_id",
        "class_id",
        (F.col("n_links") + F.col("n_rows") - 1).alias("n_links"),
        (F.col("n_rows") - 1).alias("n_copies"),
        F.col("size").alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster from :func:`assign_duplicate_clusters`.

    All columns are preserved. Ties between rows with the same id and text are broken by a full-row hash.
    """
    _, texts = _cluster_texts(docs, config)
    text_order = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    digest_col = unique_column_name(docs, "_digest")
    canonical = texts.groupBy("component").agg(
        F.min_by("digest", text_order).alias("digest"), F.lit(True).alias("wins")
    )
    flagged = materialize(
        texts.select("digest", "n_rows")
        .join(canonical, "digest", "left")
        .drop("component")
    )
    duplicates = flagged.filter(F.col("wins").isNull() | (F.col("n_rows") > 1))
    rows = docs.withColumn(digest_col, text_digest())
    row_struct = F.struct(*quoted_columns(docs))

    def select_keys(df: DataFrame) -> DataFrame:
        return df.select(F.col("digest").alias(digest_col))

    def deduplicate(df: DataFrame) -> DataFrame:
        row_order = F.struct(
            F.col("doc_id").isNull(), "doc_id", F.xxhash64(F.to_json(row_struct))
        )
        return df.groupBy(digest_col).agg(F.min_by(row_struct, row_order).alias("row"))

    if duplicates.count() > config.broadcast_texts:
        return (
            deduplicate(rows)
            .join(select_keys(flagged.filter("wins")), digest_col, "left_semi")
            .select("row.*")
        )
    canonical_copies = rows.join(
        F.broadcast(select_keys(duplicates.filter("wins"))), digest_col, "left_semi"
    )
    unique_rows = rows.join(
        F.broadcast(select_keys(duplicates)), digest_col, "left_anti"
    ).drop(digest_col)
    return unique_rows.union(deduplicate(canonical_copies).select("row.*"))


def _cluster_texts(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and each distinct text's row count, link count and ``component``."""
    signatures = materialize(_compute_lsh_signatures(docs, config))
    distinct_texts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n_rows"),
        *(F.first(name).alias(name) for name in ("n_ngrams", "bands")),
    )
    texts = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    links = _links(docs, texts, config)
    components = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = (
        texts.drop("n_ngrams", "bands")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
    )
    filled_cols = {
        "component": F.coalesce("component", "node"),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    return signatures.select("doc_id", "digest"), materialize(
        linked.withColumns(filled_cols)
    )


def _hash_lowercase_ngrams(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return ngram_hashes(Words.of(pc.utf8_lower(texts)), width)


def _compute_lsh_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_bands, rows_per_band = config.banding()

    def compute_band_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in workers.limit_batch_bytes(batches):
            ngrams, offsets = _hash_lowercase_ngrams(batch["text"], config.ngram_words)
            minhashes = compute_minhashes(
                ngrams, offsets, n_bands * rows_per_band, config.seed
            )
            bands = np.tile(
                np.arange(1, n_bands + 1, dtype=np.uint64) * HASH_MULTIPLIER,
                (len(batch), 1),
            )
            for row in range(rows_per_band):
                bands = mix_bits(bands ^ minhashes[:, row::rows_per_band])
            band_lists = workers.as_lists(
                bands.view(np.int64).ravel(), np.arange(len(batch) + 1) * n_bands
            )
            yield batch.drop_columns("text").append_column(
                "n_ngrams", np.diff(offsets)
            ).append_column("bands", band_lists)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    return workers.map_batches(
        texts,
        compute_band_hashes,
        "doc_id bigint, digest binary, n_ngrams bigint, bands array<bigint>",
    )


def compute_minhashes(
    ngrams: np.ndarray, offsets: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values per text. Each text must have at least one n-gram hash."""
    factors = np.random.default_rng(seed).integers(
        1 << 32, size=n_hashes, dtype=np.uint32
    ) | np.uint32(1)
    values = (ngrams >> np.uint64(32)).astype(np.uint32)
    minhashes = np.empty((n_hashes, len(offsets) - 1), np.uint32)
    for start, end in workers.split_by_size(np.diff(offsets), _NGRAMS_PER_PASS):
        chunk = values[offsets[start] : offsets[end]]
        chunk_offsets = offsets[start:end] - offsets[start]
        permuted = np.empty_like(chunk)
        for factor, output in zip(factors, minhashes[:, start:end]):
            np.minimum.reduceat(
                np.multiply(chunk, factor, out=permuted), chunk_offsets, out=output
            )
    return minhashes.T


def _links(docs: DataFrame, texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges from a ``node`` to a ``root`` in its component, with partial ``n_links`` to other texts."""
    node_buckets = texts.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    shared = materialize(join_skewed(node_buckets, bucket_sizes, "bucket", "count"))
    bucketed_texts = materialize(
        texts.drop("bands", "first_id").join(_assign_primary_buckets(shared), "node")
    )
    members = _assign_blocks(bucketed_texts.withColumn("in_core", F.lit(False)), config)
    member_texts = materialize(
        _lookup_member_texts(members, docs, config).join(members, "digest")
    )
    is_oversized = F.col("n_texts") > config.block_texts
    if not members.filter(is_oversized).isEmpty():
        flagged = _with_core_membership(member_texts.filter(is_oversized), config)
        rebucketed = materialize(
            flagged.withColumn("home", F.xxhash64("home", "in_core"))
        )
        members = members.filter(~is_oversized).unionByName(
            _assign_blocks(rebucketed, config)
        )

    def compare(block_pair: pa.Table) -> pa.Table:
        return _compare_block_pair(block_pair, config)

    # Near duplicates compress well on disk, so force a sort-merge join to stop Spark broadcasting them.
    pair_texts = _seats(members, shared).join(
        member_texts.select("node", "text").hint("merge"), "node"
    )
    block_pairs = pair_texts.groupBy("left", "right")
    pair_links = block_pairs.applyInArrow(
        compare, "node bigint, root bigint, n_links bigint"
    )
    return materialize(pair_links.union(_build_core_links(members.filter("in_core"))))


def _lookup_member_texts(
    members: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``text`` for each ``digest``, filtered to ``members`` if it is small enough to broadcast."""
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    if members.count() <= config.broadcast_texts:
        texts = texts.join(F.broadcast(members.select("digest")), "digest", "left_semi")
    return texts.groupBy("digest").agg(F.first("text").alias("text"))


def _assign_primary_buckets(shared: DataFrame) -> DataFrame:
    """Assign a primary bucket (``home``) to each ``node`` that shares a bucket.

    Each node takes the largest bucket that it or any neighbour belongs to. Otherwise a near-duplicate
    cluster would be spread over many small blocks, and every text would be replicated for each of them.
    """
    node_max = shared.withColumn(
        "fullest", F.max(F.struct("count", "bucket")).over(Window.partitionBy("node"))
    )
    bucket_max = node_max.groupBy("bucket", "count").agg(
        F.max("fullest").alias("fullest")
    )
    candidates = join_skewed(shared.drop("count"), bucket_max, "bucket", "count")
    return candidates.groupBy("node").agg(F.max("fullest")["bucket"].alias("home"))


def _assign_blocks(bucketed_texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition each primary bucket's ``n_texts`` into bounded-size ``block``s, numbered by ``part``."""
    load_factor = F.greatest(
        F.count("*") / config.block_texts, F.sum("n_ngrams") / config.block_ngrams
    )
    stats = bucketed_texts.groupBy("home").agg(
        F.ceil(load_factor).alias("n_parts"), F.count("*").alias("n_texts")
    )
    with_stats = join_skewed(bucketed_texts, stats, "home", "n_texts")
    partitioned = with_stats.withColumn("part", F.pmod(F.xxhash64("digest"), "n_parts"))
    return materialize(partitioned.withColumn("block", F.xxhash64("home", "part")))


def _with_core_membership(
    member_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add an ``in_core`` flag to each text, using the consensus of its primary bucket's first block."""
    width = config.ngram_words

    def compute_consensus(block: pa.Table) -> pa.Table:
        common = consensus(
            *_hash_lowercase_ngrams(block["text"].combine_chunks(), width)
        )
        return (
            block.select(["home", "n_texts"])
            .slice(0, 1)
            .append_column("consensus", [[common.tobytes()]])
        )

    def flag_core_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in workers.limit_batch_bytes(batches):
            ngrams, offsets = _hash_lowercase_ngrams(batch["text"], width)
            in_core = [
                is_in_core(
                    text_ngrams, np.frombuffer(common.as_py(), np.uint64), config.ratio
                )
                for text_ngrams, common in zip(
                    np.split(ngrams, offsets[1:-1]), batch["consensus"]
                )
            ]
            yield batch.drop_columns(["text", "consensus"]).append_column(
                "in_core", pa.array(in_core)
            )

    first_blocks = (
        member_texts.filter(F.col("part") == 0)
        .select("home", "n_texts", "text")
        .groupBy("home")
    )
    consensus_sets = first_blocks.applyInArrow(
        compute_consensus, "home bigint, n_texts bigint, consensus binary"
    )
    texts = member_texts.select("home", "node", "digest", "n_rows", "n_ngrams", "text")
    joined = join_skewed(
        texts, consensus_sets, "home", "n_texts", _BROADCAST_CONSENSUSES
    ).drop("n_texts")
    schema = "home bigint, node bigint, digest binary, n_rows bigint, n_ngrams bigint, in_core boolean"
    return workers.map_batches(joined, flag_core_texts, schema)


def consensus(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the n-grams that occur in more than half of the texts."""
    ngram_sets = [
        np.unique(text_ngrams) for text_ngrams in np.split(ngrams, offsets[1:-1])
    ]
    distinct_ngrams, counts = np.unique(np.concatenate(ngram_sets), return_counts=True)
    return distinct_ngrams[2 * counts > len(ngram_sets)]


def is_in_core(
    ngrams: np.ndarray, consensus_ngrams: np.ndarray, threshold: Fraction
) -> bool:
    """Return whether a text is close enough to the consensus that any two such texts meet the threshold.

    The intersection of two texts is at least the consensus minus their missing n-grams, and their union
    is at most the consensus plus their extra n-grams. Each text may therefore use half of the tolerance.
    """
    distinct_ngrams = np.unique(ngrams)
    n_shared = len(
        np.intersect1d(distinct_ngrams, consensus_ngrams, assume_unique=True)
    )
    n_missing = len(consensus_ngrams) - n_shared
    n_extra = len(distinct_ngrams) - n_shared
    return 2 * (n_missing + threshold * n_extra) <= (1 - threshold) * len(
        consensus_ngrams
    )


def _build_core_links(members: DataFrame) -> DataFrame:
    """Connect each core text to its core's root, counting a link to every row of the core's other texts."""
    cores = members.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("n_rows").alias("size")
    )
    n_links = (F.col("size") - F.col("n_rows")).alias("n_links")
    return join_skewed(members, cores, "home", "size").select("node", "root", n_links)


def _seats(members: DataFrame, shared: DataFrame) -> DataFrame:
    """Return one row per text for each block pair ``(left, right)`` that includes its block.

    Blocks are paired by group (``party``). All blocks of a core share one group, so they are never paired
    with each other, and that group is split into shards (``lane``) of a few blocks.
    """
    group_key = (
        F.when(F.col("in_core"), F.col("home")).otherwise(F.col("block")).alias("party")
    )
    shard = (
        F.when(F.col("in_core"), F.floor(F.col("part") / _BLOCKS_PER_STRIP))
        .otherwise(0)
        .alias("lane")
    )
    bucket_members = shared.drop("count").join(members, "node")
    bucket_blocks = materialize(
        bucket_members.groupBy("bucket", group_key, shard, "block").count()
    )
    block_pairs = _candidate_block_pairs(bucket_blocks).distinct()
    pairs_by_block = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return members.select("node", "n_rows", "block").join(pairs_by_block, "block")


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return block pairs ``(left, right)`` from different groups in the same bucket, plus self-pairs.

    The join key is salted with ``strip`` to limit the left blocks per key, so no task pairs a whole bucket.
    """
    n_salts = F.ceil(F.count("*") / _BLOCKS_PER_STRIP).alias("n_strips")
    with_salt_counts = join_skewed(
        blocks, blocks.groupBy("bucket").agg(n_salts), "bucket", "n_strips"
    )
    salt = F.pmod("block", "n_strips").alias("strip")
    left = with_salt_counts.select(
        "bucket", salt, "party", "count", F.col("block").alias("left")
    )
    right = blocks.select(
        "bucket", F.col("party").alias("other"), "lane", F.col("block").alias("right")
    )
    salted_groups = (
        with_salt_counts.groupBy("bucket", "n_strips", F.col("party").alias("other"))
        .agg(F.max("lane").alias("last_lane"))
        .withColumn("strip", F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1)))
    )
    is_self_pair = (F.col("left") == F.col("other")) & (F.col("count") > 1)
    # The input is small but fans out into many pairs, so Spark must not coalesce its partitions.
    return (
        left.repartition(get_shuffle_partitions(blocks), "bucket", "strip")
        .join(salted_groups.hint("merge"), ["bucket", "strip"])
        .filter((F.col("party") < F.col("other")) | is_self_pair)
        .withColumn("lane", F.explode(F.sequence(F.lit(0), "last_lane")))
        .join(right, ["bucket", "other", "lane"])
        .select("left", "right")
    )


def _compare_block_pair(block_pair: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the component root and number of linked rows for each linked text in a block pair."""
    nodes, n_rows, block_ids = (
        block_pair[name].to_numpy() for name in ("node", "n_rows", "block")
    )
    left, right = (
        np.flatnonzero(block_ids == block_pair[side][0].as_py())
        for side in ("left", "right")
    )
    ngrams, offsets = _hash_lowercase_ngrams(
        block_pair["text"].combine_chunks(), config.ngram_words
    )
    sizes, intersection = count_ngram_overlaps(ngrams, offsets, left, right)
    threshold = config.ratio
    union = sizes[left, None] + sizes[right] - intersection
    rows, columns = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[left[rows], right[columns]] = adjacency[right[columns], left[rows]] = True
    np.fill_diagonal(adjacency, False)
    roots = np.arange(len(nodes))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    n_links = adjacency @ n_rows
    has_links = n_links > 0
    return pa.table(
        [nodes[has_links], nodes[roots[has_links]], n_links[has_links]], _LINKS_SCHEMA
    )


def count_ngram_overlaps(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-gram counts per text and intersection sizes between different left and right texts."""
    n_texts = len(offsets) - 1
    _, ngram_ids = np.unique(ngrams, return_inverse=True)
    entries = np.sort(
        ngram_ids * n_texts + np.repeat(np.arange(n_texts), np.diff(offsets))
    )
    ngram_ids, text_ids = np.divmod(entries[np.diff(entries, prepend=-1) > 0], n_texts)
    sizes = np.bincount(text_ids, minlength=n_texts)
    is_shared = np.bincount(ngram_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_ids = text_ids[is_shared[ngram_ids]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _NGRAMS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _NGRAMS_PER_PRODUCT]))
        incidence = np.zeros((n_texts, columns[chunk][-1] - start + 1), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes, overlaps
