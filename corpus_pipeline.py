"""Pipeline that turns raw documents into a shuffled, tokenised training set.

It filters toxic documents, removes near-duplicates, drops documents that contain a benchmark item,
resamples the sources to their target weights, and writes the result as token ids.

Every stage is a function of ``(spark, docs, data_dir)``. Its output is materialized as Parquet in
shared storage and read back as the next stage's ``docs``, so losing an executor does not recompute
earlier stages. All stages but the last preserve their input columns. See each stage's operator for
how it handles nulls, duplicate rows, long texts and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import decontamination, mixing, near_duplicates, token_store, toxicity
from tidings.llm.frames import quoted_columns, restore_write_order, unique_column_name
from tidings.llm.tables import read_documents, read_table
from tidings.sources import storage


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels table. Empty documents are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to rebalance the sources, then shuffle. Copies keep their id."""
    row_col = unique_column_name(docs, "_row")
    packed_df = docs.select(
        "doc_id", "text", "source", F.struct(*quoted_columns(docs)).alias(row_col)
    )
    return mixing.mix_sources(packed_df).select(f"{row_col}.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids in shuffled order; return each row's position and checksum, and the ``store`` path."""
    path = storage.new_staging_path(spark, "tokens")
    token_store.write_tokens(
        restore_write_order(docs), path, token_store.tokenizer_path(), by_id=False
    )
    return token_store.read_checksums(spark, path).withColumn("store", F.lit(path))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_and_shuffle),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with storage.temporary_staging_dirs(spark):
        for _, stage in upstream_stages:
            docs = storage.materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
