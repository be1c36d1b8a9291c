"""Encode, decode and validate article messages: UTF-8 JSON objects with seven string fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidings import schemas, settings
from tidings.functions import text, times
from tidings.functions.binding import with_pushdown_barrier

OK = "ok"

_UNPARSED = "_unparsed_message"


def encode(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Serialise each row to a JSON object in ``value``, leaving non-ASCII characters unescaped."""
    value = F.to_json(F.struct(*df.columns)).cast("binary").alias("value")
    return (
        df.select(value)
        if key is None
        else df.select(key.cast("binary").alias("key"), value)
    )


def read_fields(
    messages: DataFrame, fields: Sequence[str] = schemas.ARTICLE_COLUMNS
) -> DataFrame:
    """Add the article fields as strings, plus ``is_readable``, which is true for valid JSON objects.

    Malformed messages are kept, with null in every field. Pass only the required ``fields`` to
    avoid deserialising the rest.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*fields, _UNPARSED)]
    )
    options = {"columnNameOfCorruptRecord": _UNPARSED, "allowSingleQuotes": "false"}
    parsed = F.from_json(F.col("msg_value").cast("string"), schema, options)
    article = F.col("_article")
    is_readable = article.isNotNull() & article[_UNPARSED].isNull()
    return with_pushdown_barrier(messages, "_article", parsed).select(
        *messages.columns,
        is_readable.alias("is_readable"),
        *(F.when(is_readable, article[name]).alias(name) for name in fields),
    )


def decode(
    messages: DataFrame,
    fields: Sequence[str] = schemas.ARTICLE_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Add the article fields to each message, parsing ``collected_at`` as a timestamp.

    No rows are dropped. An invalid timestamp becomes null, or fails the job if ``strict`` is set.
    """
    decoded_df = read_fields(messages, fields).drop("is_readable")
    if "collected_at" not in fields:
        return decoded_df
    raw_timestamp = F.col("collected_at")
    timestamp = times.parse_iso(raw_timestamp)
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit("unreadable collected_at: "), raw_timestamp)
        )
        timestamp = F.coalesce(
            timestamp, F.when(raw_timestamp.isNotNull(), parse_error)
        )
    return with_pushdown_barrier(decoded_df, "collected_at", timestamp)


def with_status(
    messages: DataFrame, max_summary_length: int = settings.MAX_SUMMARY_LENGTH
) -> DataFrame:
    """Decode and validate messages, setting ``status`` to the first failed check, or ``ok`` if all pass."""
    parsed_df = read_fields(messages).withColumn(
        "_instant", times.parse_iso(F.col("collected_at"))
    )
    has_missing_field = F.array_contains(
        F.array(*(F.col(name).isNull() for name in schemas.ARTICLE_COLUMNS)), True
    )
    status = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(has_missing_field, "missing_field")
        .when(F.col("_instant").isNull(), "bad_time")
        .when(F.col("id") != text.article_id(), "wrong_id")
        .when(F.length("summary") > max_summary_length, "long_summary")
        .otherwise(OK)
    )
    validated_df = parsed_df.withColumns(
        {"status": status, "collected_at": F.col("_instant")}
    )
    return validated_df.drop("_instant", "is_readable")
