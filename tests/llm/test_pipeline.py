"""Tests for the corpus pipeline, using synthetic data with known toxic, duplicate and contaminated documents."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, edited, edge_case_documents, generate_text
from tests.support import make_arrow_table, collect_sorted_rows
from tidings.llm.tables import TABLE_SCHEMAS
from tidings.sources.storage import materialize

BENCHMARK_TEXT = generate_text(30, 1000)
TOXIC = set(range(0, 100, 5))
COPIES = {101, 102}
LEAKED = {103}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        f"{generate_text(100, doc_id)}{' idiot' * 2 * (doc_id in TOXIC)}"
        for doc_id in range(101)
    ]
    texts += [
        texts[100],
        edited(texts[100], 1, 1),
        f"{generate_text(200, 103)} {BENCHMARK_TEXT} {generate_text(20, 104)}",
    ]
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(documents(spark, texts).toArrow(), path / "documents.parquet")
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(60)]
    pq.write_table(
        make_arrow_table(labels, TABLE_SCHEMAS["labels"]), path / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table([(0, BENCHMARK_TEXT)], TABLE_SCHEMAS["benchmark"]),
        path / "benchmark.parquet",
    )
    return str(path)


def ids(docs_df):
    return [row.doc_id for row in docs_df.select("doc_id").collect()]


def test_each_stage_produces_expected_output(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids, (*filters, (_, mix), (_, tokenize)) = (
        set(ids(docs_df)),
        corpus_pipeline.STAGES,
    )
    for (_, stage), removed_ids in zip(filters, (TOXIC, COPIES, LEAKED), strict=True):
        docs_df = materialize(stage(spark, docs_df, folder))
        remaining_ids = remaining_ids - removed_ids
        assert sorted(ids(docs_df)) == sorted(remaining_ids)
    shuffled_df = mix(spark, docs_df, folder)
    mixed_df = materialize(shuffled_df)
    assert mixed_df.dtypes == docs_df.dtypes and set(ids(mixed_df)) < remaining_ids
    assert (
        ids(tokenize(spark, mixed_df, folder).orderBy("start"))
        == ids(shuffled_df)
        != sorted(ids(mixed_df))
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")


def test_token_stream_is_independent_of_shuffle_partition_count(
    spark, folder, configure
):
    streams = []
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for n_partitions in (3, 11):
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        mixed_df = materialize(corpus_pipeline.mix_and_shuffle(spark, docs_df, folder))
        streams.append(
            collect_sorted_rows(
                corpus_pipeline.write_token_ids(spark, mixed_df, folder).drop("store")
            )
        )
    assert streams[0] == streams[1]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    extra_columns = ("score", "copy", "shuffle_key", "digest", "_row", "key")
    docs_df = edge_case_documents(spark).withColumns(
        dict.fromkeys(extra_columns, F.lit("own"))
    )
    result_df = stage(spark, docs_df, folder)
    if name == "token_ids":
        assert collect_sorted_rows(result_df, "doc_id") == collect_sorted_rows(
            docs_df, "doc_id"
        )
    else:
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs_df))
        if name != "mixing":
            # Two of the three blank texts and one repeated row are duplicates; no other rows should be dropped.
            assert result_df.count() == (7 if name == "near_duplicates" else 10)
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
