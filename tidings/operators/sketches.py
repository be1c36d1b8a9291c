"""Approximate aggregations using compact sketches that can be persisted and merged."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import settings
from tidings.functions import measures, text, times
from tidings.operators import articles

# HyperLogLog with 2^14 registers: at most 8 KiB per sketch, with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Number of intermediate groups in the two-stage merge of per-task term sketches.
_MERGE_GROUPS = 256

# Split-block Bloom filter: each id sets one bit in every 64-bit word of a single block.
_WORDS_PER_BLOCK = 8


def article_sketches(entries: DataFrame) -> DataFrame:
    """Count sightings and build a HyperLogLog sketch of article ids per day and source."""
    return entries.groupBy(times.to_utc_date("fetched_at").alias("day"), "source").agg(
        F.count("*").alias("n_sightings"),
        F.hll_sketch_agg(text.article_id(), _HLL_LOG_REGISTERS).alias("ids"),
    )


def distinct_articles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct article counts by day and source, by day, by source and overall."""
    totals = sketches.cube("day", "source").agg(
        measures.day_source_grouping_level(),
        F.sum("n_sightings").alias("n_sightings"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"),
    )
    return totals.select("level", "day", "source", "n_sightings", "approx_ids")


def score_quantiles(scored: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate five score quantiles per source, each within ``rank_error`` of its true rank."""
    estimates = F.percentile_approx(
        "sentiment_score", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        scored.groupBy(text.null_to_empty("source").alias("source"))
        .agg(measures.n_articles(), estimates.alias("estimates"))
        .select(
            "source",
            "n_articles",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def frequent_terms(occurrences: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return approximate counts for every ``term`` with a relative frequency of at least ``min_support``.

    The result may include false positives, but none below half of ``min_support``. Each task keeps
    a fixed-size frequent-items sketch. Its count error, as a fraction of all rows, is at most
    3.5 / size, and the size is chosen to keep that within a quarter of ``min_support``.
    """
    sketch_size = math.ceil(14 / min_support)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("term"), F.lit(sketch_size)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(sketch_size)
    )
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_support))
    )
    return (
        occurrences.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant: a global aggregation would try to merge sketches even on empty input.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n"))
        .select("n", F.inline(top_terms))
        .filter(F.col("count") >= 0.75 * min_support * F.col("n"))
        .select(F.col("item").alias("term"), F.col("count").alias("approx_count"))
    )


def rejected_terms(
    entries: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Return one row per ``term`` occurrence in the entries rejected by the keyword filter."""
    search_text = F.col("searched")
    rejected = articles.with_search_text(entries).filter(
        ~text.contains_any(search_text, keywords)
    )
    return rejected.select(F.explode(text.terms(search_text)).alias("term"))


def _bloom_block_index(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")


def _bloom_bit_mask(word_index: int) -> Column:
    bit_index = F.shiftright(F.xxhash64(F.lit(1), "id"), 6 * word_index).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


def build_bloom_filter(ids: DataFrame, bits_per_id: int = 12) -> DataFrame:
    """Build a Bloom filter of the ids as a table of 512-bit blocks, so it need not fit on one machine.

    At the default size, the false positive rate is about 1 in 250.
    """
    n_ids = ids.agg(F.approx_count_distinct("id", 0.02)).first()[0]
    n_blocks = n_ids * bits_per_id // (64 * _WORDS_PER_BLOCK) + 1
    words = F.array(*(F.bit_or(_bloom_bit_mask(i)) for i in range(_WORDS_PER_BLOCK)))
    blocks = ids.groupBy(_bloom_block_index(n_blocks)).agg(words.alias("words"))
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("long"))


def probe_bloom_filter(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct id with a ``maybe_sent`` membership flag, which has no false negatives."""
    metadata = bloom_filter.select("n_blocks").first()
    ids_with_block = (
        ids.select("id")
        .distinct()
        .select("id", _bloom_block_index(metadata[0] if metadata else 1))
    )
    bit_checks = (
        F.col("words")[i].bitwiseAND(_bloom_bit_mask(i)) != 0
        for i in range(_WORDS_PER_BLOCK)
    )
    maybe_sent = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
    return ids_with_block.join(bloom_filter, "block", "left").select(
        "id", maybe_sent.alias("maybe_sent")
    )
