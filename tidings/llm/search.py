"""Rank documents against a set of queries with BM25 to find the likely sources of benchmark items.

The index is partitioned by document, so building it needs no shuffle and common terms are not hot keys.
Each *shard* is a K²-treap over its term-document matrix, where a point's impact is the query-independent
part of the score. Queries run against every shard in blocks, and the per-shard results are merged by a
ranking that keeps the top ``k`` rows per item and task.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Everything except
the logarithm uses integer arithmetic, so scores and ranks are reproducible on any cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm import k2_treap, workers
from tidings.llm.frames import broadcast_if_small, get_shuffle_partitions, text_or_empty
from tidings.llm.words import Words
from tidings.sources import storage

# Maps each byte to its lowercase form, or to a space if it cannot be part of a term.
_LOWERCASE_TABLE = np.array(
    [byte if byte > 127 else ord(chr(byte).lower()) for byte in range(256)], np.uint8
)
_LOWERCASE_TABLE[[byte for byte in range(128) if not chr(byte).isalnum()]] = ord(" ")

_SHARDS_SCHEMA = (
    "doc_ids array<bigint>, terms array<string>, n_docs array<int>, treap binary"
)
_TOTALS_SCHEMA = "n_docs bigint, n_terms bigint"

# Each shard is a single large row, so Parquet must not buffer 100 rows before checking the row group size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation k1 in tenths, and length normalization b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute impact scores, in millionths, from term frequencies and document length ``norms``."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Compute length normalization factors in percent. Intermediate products may exceed 64 bits."""
        scaled_lengths = [
            self.b_percent * length * n_docs // n_terms for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)


@dataclass(frozen=True)
class SearchIndex:
    """A BM25 index stored in a directory as the Parquet tables ``shards`` and ``totals`` (written last)."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bm25: Bm25 = Bm25(),
        shard_bytes: int = 12 << 20,
    ) -> "SearchIndex":
        """Index every term of rows with ``doc_id`` and ``text``, in shards of about ``shard_bytes`` of text.

        Each row is a separate document, including duplicates, and other columns are ignored. Null or empty
        texts have no terms and are not counted. A text larger than a shard is not split and needs about
        20 times its size in memory. Empty input yields an index that returns no results.
        """
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        counts = workers.map_batches(texts.select("text"), _count_terms, _TOTALS_SCHEMA)
        n_docs, n_terms = (
            total or 0
            for total in counts.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in workers.limit_batch_bytes(batches, limit=shard_bytes):
                if len((terms := _terms(batch["text"])).codes):
                    yield _build_shard(
                        batch["doc_id"],
                        terms,
                        bm25,
                        bm25.norms(terms.counts, n_docs, n_terms),
                    )

        shards = workers.map_batches(texts, build_shards, _SHARDS_SCHEMA)
        shards.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            storage.join_path(path, "shards")
        )
        totals = docs.sparkSession.sql(
            f"SELECT {n_docs}L AS n_docs, {n_terms}L AS n_terms"
        )
        totals.write.parquet(storage.join_path(path, "totals"))
        return cls(docs.sparkSession, path)

    def search(
        self, items: DataFrame, k: int = 50, block_bytes: int = 2 << 20
    ) -> DataFrame:
        """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) for rows with ``item_id`` and ``text``.

        Only positive scores are returned, and ties are broken by ascending ``doc_id``, nulls last. Rows
        with the same ``item_id``, including null, form one item with deduplicated terms. Items without terms
        have no results. ``block_bytes`` limits the query block run against a shard; items are never split.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_terms = storage.materialize(self._weighted_terms(items))
        n_bytes = query_terms.agg(F.sum(F.octet_length("term") + 32)).first()[0] or 1
        tiles = _pair_shards_with_blocks(
            self._table("shards", _SHARDS_SCHEMA).drop("n_docs"),
            query_terms,
            math.ceil(n_bytes / block_bytes),
        )
        hits = workers.map_batches(
            tiles,
            lambda batches: _search_top_k(batches, k),
            "item_id bigint, doc_id bigint, score bigint",
        )
        rank_window = Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked = hits.select(
            "item_id", F.row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        return ranked.filter(F.col("rank") <= k)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            storage.join_path(self.path, name)
        )

    def _weighted_terms(self, items: DataFrame) -> DataFrame:
        """Return each item's distinct terms that occur in the corpus, with their IDF weights."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in workers.limit_batch_bytes(batches):
                terms = _terms(batch["text"])
                term_strings = terms.distinct.view(pa.string()).take(terms.codes)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(terms.owners()),
                        "term": term_strings,
                    }
                )

        texts = items.select(
            F.col("item_id").cast("long"), text_or_empty().alias("text")
        )
        query_terms = storage.materialize(
            workers.map_batches(
                texts, tokenize, "item_id bigint, term string"
            ).distinct()
        )
        doc_freqs = self._table("shards", _SHARDS_SCHEMA).select(
            F.inline(F.arrays_zip("terms", "n_docs")).alias("term", "n")
        )
        matched = doc_freqs.join(
            broadcast_if_small(query_terms.select("term"), query_terms.count()),
            "term",
            "left_semi",
        )
        n_docs = self._table("totals", _TOTALS_SCHEMA).first().n_docs
        weight = F.floor(
            1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("n") + 1))
        ).alias("weight")
        weights = storage.materialize(
            matched.groupBy("term").agg(weight).filter(F.col("weight") > 0)
        )
        return query_terms.join(weights, "term")


def _terms(texts: pa.Array) -> Words:
    content, offsets = workers.get_string_buffers(texts)
    return Words.of(workers.as_binary(_LOWERCASE_TABLE[content], offsets))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in workers.limit_batch_bytes(batches):
        content, offsets = workers.get_string_buffers(batch["text"])
        in_term = np.insert(_LOWERCASE_TABLE[content] != ord(" "), offsets[:-1], False)
        counts = workers.segment_sums(
            np.append(in_term[1:] > in_term[:-1], False),
            offsets + np.arange(len(offsets)),
        )
        yield pa.record_batch(
            {"n_docs": [np.count_nonzero(counts)], "n_terms": [counts.sum()]}
        )


def _build_shard(
    doc_ids: pa.Array, terms: Words, bm25: Bm25, norms: np.ndarray
) -> pa.RecordBatch:
    """Build a shard, sorting terms by descending frequency and documents by length to cluster similar points."""
    cells, term_freqs = np.unique(
        terms.owners() << 32 | terms.codes, return_counts=True
    )
    doc_indices = cells >> 32
    codes = cells & 0xFFFFFFFF
    doc_freqs = np.bincount(codes)
    term_order = np.argsort(-doc_freqs, kind="stable")
    doc_order = np.argsort(terms.counts, kind="stable")
    impacts = bm25.impacts(term_freqs, norms[doc_indices])
    arrays = {
        "doc_ids": doc_ids.take(doc_order),
        "terms": terms.distinct.view(pa.string()).take(term_order),
        "n_docs": doc_freqs[term_order].astype(np.int32),
    }
    treap = k2_treap.pack(
        np.argsort(term_order)[codes], np.argsort(doc_order)[doc_indices], impacts
    )
    list_columns = {
        name: workers.as_lists(values, np.array([0, len(values)]))
        for name, values in arrays.items()
    }
    return pa.record_batch(list_columns | {"treap": [treap]})


def _pair_shards_with_blocks(
    shards: DataFrame, query_terms: DataFrame, n_blocks: int
) -> DataFrame:
    """Pair every shard with every query ``block``. A single block has bounded size, so it is broadcast."""
    blocks = query_terms.groupBy(
        F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "term", "weight"))).alias(
            "asked"
        )
    )
    replicas = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    if n_blocks == 1:
        return replicas.join(F.broadcast(blocks), "block")
    n_salts = get_shuffle_partitions(shards)
    salted_blocks = blocks.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    ).hint("merge")
    return replicas.withColumn("lane", F.pmod(F.hash("doc_ids"), F.lit(n_salts))).join(
        salted_blocks, ["block", "lane"]
    )


def _search_top_k(tiles: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each item's top documents per shard, pruning with the scores from the task's earlier shards."""
    current_block, top_scores = None, {}
    for batch in tiles:
        for i in range(len(batch)):
            tile = {name: batch[name][i] for name in batch.schema.names}
            if tile["block"].as_py() != current_block:
                current_block = tile["block"].as_py()
                top_scores = {}
            yield _search_shard(tile, k, top_scores)


def _search_shard(
    tile: dict[str, pa.Scalar], k: int, top_scores: dict[int, np.ndarray]
) -> pa.RecordBatch:
    treap = k2_treap.K2Treap.unpack(tile["treap"].as_py())
    query_terms = tile["asked"].values
    doc_ids = tile["doc_ids"].values
    rows = (
        pc.index_in(query_terms.field("term"), tile["terms"].values)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    weights = query_terms.field("weight").to_numpy()
    id_ranks = pc.rank(doc_ids).to_numpy()
    item_runs = pc.run_end_encode(query_terms.field("item_id"))
    hit_columns, scores = [], []
    for item_index, term_indices in enumerate(
        np.split(np.arange(len(rows)), item_runs.run_ends.to_numpy()[:-1])
    ):
        term_indices = term_indices[rows[term_indices] >= 0]
        prev_scores = top_scores.get(item_index, np.zeros(0, np.int64))
        columns, column_scores = treap.best_columns(
            rows[term_indices], weights[term_indices], k, prev_scores
        )
        top_indices = np.lexsort((id_ranks[columns], -column_scores))[:k]
        top_scores[item_index] = np.sort(
            np.concatenate([prev_scores, column_scores[top_indices]])
        )[-k:]
        hit_columns.append(columns[top_indices])
        scores.append(column_scores[top_indices])
    item_ids = item_runs.values.take(
        np.repeat(
            np.arange(len(hit_columns)), [len(columns) for columns in hit_columns]
        )
    )
    return pa.record_batch(
        {
            "item_id": item_ids,
            "doc_id": doc_ids.take(np.concatenate(hit_columns)),
            "score": np.concatenate(scores),
        }
    )
