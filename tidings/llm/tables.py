"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidings.sources import storage
from tidings.sources.datasets import Dataset

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def _dataset(spark: SparkSession, data_dir: str, name: str) -> Dataset:
    return Dataset(
        spark, storage.join_path(data_dir, f"{name}.parquet"), TABLE_SCHEMAS[name]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return _dataset(spark, data_dir, name).read()


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if its file layout would leave most cores idle."""
    dataset = _dataset(spark, data_dir, name)
    return dataset.spread(dataset.read())


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table using :func:`read_texts`."""
    return read_texts(spark, data_dir, "documents")
