"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target amount of text divided by the amount available. Each document's
number of copies is drawn from a Poisson distribution with that mean. This needs no ranking within a
source and no coordination between tasks, however large the source is.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.frames import (
    MAX_BROADCAST_ROWS,
    get_shuffle_partitions,
    unique_column_name,
    text_or_empty,
)
from tidings.operators.lookups import join_skewed
from tidings.sources.storage import materialize

# The Poisson tail probability beyond _TAIL * (stddev + 1) from the mean is below 2^-53.
_TAIL = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for each source's target share of the output, measured in characters.

    ``weights`` need not sum to one, and unlisted sources are dropped. If ``weights`` is None, a
    source's weight is its size to the power ``1 / temperature``, which evens out large and small
    sources. The output is about ``epochs`` times as large as the input.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.temperature <= 0
            or self.epochs < 0
            or min((self.weights or {}).values(), default=0) < 0
        ):
            raise ValueError(
                "the temperature must be positive, and epochs and weights not negative"
            )

    def weight(self, source: Column, size: Column) -> Column:
        """Return the mixture weight of a source, given its name and size."""
        if self.weights is None:
            return F.pow(size, 1 / self.temperature)
        cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))


def compute_sampling_rates(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each ``source`` with its ``size`` in characters, target ``share`` and sampling ``rate``."""
    sizes = docs.groupBy("source").agg(
        F.sum(F.greatest(F.length(text_or_empty()), F.lit(1))).alias("size")
    )
    weighted = materialize(
        sizes.withColumn("weight", mixture.weight(F.col("source"), F.col("size")))
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / total_weight if total_weight else F.lit(0.0)
    rate = share * (mixture.epochs * (total_size or 0)) / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Resample rows with ``doc_id``, ``text`` and ``source`` to match the mixture, in random order.

    Adds ``copy``, a zero-based index per document, and ``shuffle_key``, by which the result is sorted.
    Existing columns with those names are replaced and all others pass through. The result depends only
    on the rows and the seed, so a retried task produces the same copies.

    A null source is treated like any other. A null or empty text counts as one character. Rows with the
    same id and text get the same number of copies. Empty input gives empty output.

    The per-source CDFs are broadcast if they have at most ``broadcast_rows`` entries in total. Otherwise,
    for example when every website is a source, only the CDFs of the large sources are broadcast.
    """
    key_col, cdf_col, size_col, hash_col = (
        unique_column_name(docs, name)
        for name in ("_source", "_table", "_size", "_draw")
    )
    distributions = _poisson_cdfs(compute_sampling_rates(docs, mixture))
    n_entries = (
        distributions.agg(F.sum(F.size("distribution.cumulative"))).first()[0] or 0
    )
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct(F.col("source").alias("name"))
    cdf_lookup = distributions.select(join_key, "distribution", "size").toDF(
        key_col, cdf_col, size_col
    )
    hashed_docs = docs.withColumns(
        {
            key_col: join_key,
            hash_col: F.xxhash64(F.lit(mixture.seed), "doc_id", text_or_empty()),
        }
    )
    if n_entries <= broadcast_rows:
        joined = hashed_docs.join(F.broadcast(cdf_lookup), key_col)
    else:
        joined = join_skewed(hashed_docs, cdf_lookup, key_col, size_col)
    uniform = F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
    n_copies = F.col(cdf_col)["least"] + F.size(
        F.filter(F.col(cdf_col)["cumulative"], lambda prob: prob <= uniform)
    )
    copies = (
        joined.withColumn(
            "copy", F.explode(F.slice(F.sequence(F.lit(0), n_copies), 1, n_copies))
        )
        .withColumn(
            "shuffle_key", F.shiftrightunsigned(F.xxhash64(hash_col, "copy"), 1)
        )
        .drop(key_col, cdf_col, size_col, hash_col)
    )
    # The keys are uniform, so equal-width ranges balance the partitions without a global sort's sampling pass.
    n_partitions = get_shuffle_partitions(docs)
    partition_id = F.floor(
        F.shiftright("shuffle_key", 31) * n_partitions / (1 << 32)
    ).cast("int")
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Compute each source's truncated Poisson CDF, starting at the minimum count ``least``.

    Probability masses are computed in log space because ``exp(-rate)`` underflows for high rates.
    """
    rate = F.col("rate")
    half_width = _TAIL * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0)).cast("int")
    counts = rates.filter(rate > 0).withColumn("least", min_count)
    counts = counts.withColumn(
        "k", F.explode(F.sequence("least", F.ceil(rate + half_width).cast("int")))
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("k").rowsBetween(
        Window.unboundedPreceding, 0
    )
    log_ratio = F.when(F.col("k") > F.col("least"), F.log(rate / F.col("k"))).otherwise(
        0.0
    )
    masses = (
        counts.withColumn("log_mass", F.sum(log_ratio).over(running_window))
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "cumulative",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
    )
    distribution = F.struct(
        F.min("least").alias("least"),
        F.array_sort(F.collect_list("cumulative")).alias("cumulative"),
    )
    return materialize(
        masses.groupBy("source", "size").agg(distribution.alias("distribution"))
    )
