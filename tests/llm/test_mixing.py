import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import edge_case_documents
from tests.support import data_dir, get_physical_plan, collect_sorted_rows
from tidings.llm import queries
from tidings.llm.mixing import MixtureConfig, mix_sources, compute_sampling_rates
from tidings.llm.tables import read_table


def sources(spark, **sizes):
    source_dfs = [
        spark.range(i * 100_000, i * 100_000 + size, 1, 2).select(
            F.col("id").alias("doc_id"),
            F.lit("text").alias("text"),
            F.lit(name).alias("source"),
        )
        for i, (name, size) in enumerate(sizes.items())
    ]
    return source_dfs[0].unionAll(source_dfs[1]).unionAll(source_dfs[2])


def test_sources_reach_target_weights_with_poisson_copy_counts(spark):
    docs = sources(spark, web=18_000, books=1_990, spam=10)
    mixed = mix_sources(docs, MixtureConfig({"web": 1, "books": 3}, epochs=2))
    rows = collect_sorted_rows(mixed, "source", "doc_id", "copy")
    source_counts = Counter(source for source, _, _ in rows)
    assert source_counts == {
        "web": pytest.approx(10_000, rel=0.04),
        "books": pytest.approx(30_000, rel=0.02),
    }
    copy_histogram = Counter(
        Counter(doc_id for source, doc_id, _ in rows if source == "web").values()
    )
    rate = 10 / 18
    for k in (1, 2, 3):
        expected = 18_000 * math.exp(-rate) * rate**k / math.factorial(k)
        assert abs(copy_histogram[k] - expected) < 4 * math.sqrt(expected)
    assert len(set(rows)) == len(rows) and "Python" not in get_physical_plan(mixed)


def test_copy_counts_match_poisson_inverse_cdf_on_shared_dataset(spark):
    sf_dir = data_dir("sf0.01")
    sizes = Counter()
    expected = []
    hashed_docs = read_table(spark, sf_dir, "documents").withColumn(
        "draw", F.xxhash64(F.lit(0), "doc_id", "text")
    )
    docs = collect_sorted_rows(hashed_docs, "doc_id", "source", "text", "draw")
    for _, source, text, _ in docs:
        sizes[source] += max(len(text), 1)
    for doc_id, source, _, draw in docs:
        rate = (
            sizes.total()
            / math.sqrt(sizes[source])
            / sum(map(math.sqrt, sizes.values()))
        )
        remaining_prob, copy = draw % 2**64 / 2**64, 0
        while (
            remaining_prob := remaining_prob
            - math.exp(-rate) * rate**copy / math.factorial(copy)
        ) >= 0:
            expected.append((doc_id, copy))
            copy += 1
    assert (
        collect_sorted_rows(queries.mixed_sources(spark, sf_dir), "doc_id", "copy")
        == expected
    )


def test_handles_rate_large_enough_to_underflow_exp(spark):
    mixed = mix_sources(
        sources(spark, web=19_990, rare=10, none=0), MixtureConfig({"rare": 1})
    )
    counts = [
        count
        for (count,) in collect_sorted_rows(mixed.groupBy("doc_id").count(), "count")
    ]
    assert (
        len(counts) == 10
        and all(abs(count - 2_000) < 200 for count in counts)
        and len(set(counts)) > 5
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    rates = collect_sorted_rows(
        compute_sampling_rates(sources(spark, a=900, b=100, c=0)),
        "source",
        "share",
        "rate",
    )
    assert rates == [
        ("a", pytest.approx(0.75), pytest.approx(750 / 900)),
        ("b", pytest.approx(0.25), pytest.approx(2.5)),
    ]


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, configure):
    docs = sources(spark, a=1000, b=1000, c=1000)
    baseline = mix_sources(docs).select("doc_id", "source", "shuffle_key").collect()
    assert [row.shuffle_key for row in baseline] == sorted(
        row.shuffle_key for row in baseline
    )
    assert sum(
        row.source != next_row.source for row, next_row in zip(baseline, baseline[1:])
    ) > 0.6 * len(baseline)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        mix_sources(docs.repartition(5))
        .select("doc_id", "source", "shuffle_key")
        .collect()
        == baseline
    )
    assert (
        mix_sources(docs, MixtureConfig(seed=1)).first().shuffle_key
        != baseline[0].shuffle_key
    )


def test_mixture_is_identical_with_and_without_broadcast(spark):
    id_col = F.col("id")
    source = F.when(id_col % 3 == 0, "web").when(
        id_col % 100 > 0, F.concat(F.lit("site "), id_col % 5_000)
    )
    text = F.when(id_col % 3 == 0, "a longer text " * 10).otherwise("text")
    docs = spark.range(9_000).select(
        id_col.alias("doc_id"), text.alias("text"), source.alias("source")
    )
    config = MixtureConfig(epochs=0.2)
    non_broadcast_rows = mix_sources(docs, config, broadcast_rows=0).collect()
    assert non_broadcast_rows == mix_sources(docs, config).collect()
    assert {None, "web", "site 1"} <= {row.source for row in non_broadcast_rows}


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_handles_edge_case_rows_and_empty_input(spark, broadcast_rows):
    docs = edge_case_documents(spark).withColumns(
        {"_draw": F.lit(1), "rate": F.lit(2), "copy": F.lit("replaced")}
    )
    mixed = mix_sources(docs, MixtureConfig({None: 1}, epochs=0.05), broadcast_rows)
    assert mixed.columns == [*docs.columns, "shuffle_key"]
    assert set(collect_sorted_rows(mixed, "doc_id", "source", "_draw", "rate")) == {
        (1, None, 1, 2),
        (None, None, 1, 2),
    }
    assert (
        mix_sources(docs.limit(0)).isEmpty()
        and mix_sources(docs, MixtureConfig({})).isEmpty()
    )
    with pytest.raises(ValueError):
        MixtureConfig({"web": -1})
