"""Reference data that configures the service: feed lists and sentiment lexicons."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidings import schemas
from tidings.functions.valence import MODIFIER, NEGATION_FACTOR, NEGATOR, WORD

MODIFIER_WEIGHT = 0.293

# English function words, added to lexicons that contain only valences.
BOOSTERS = (
    "absolutely",
    "completely",
    "considerably",
    "deeply",
    "enormously",
    "especially",
    "extremely",
    "greatly",
    "highly",
    "hugely",
    "incredibly",
    "more",
    "most",
    "particularly",
    "really",
    "remarkably",
    "sharply",
    "so",
    "substantially",
    "totally",
    "unusually",
    "utterly",
    "very",
)
DAMPENERS = (
    "almost",
    "barely",
    "less",
    "marginally",
    "mildly",
    "partly",
    "scarcely",
    "slightly",
    "somewhat",
)
NEGATORS = (
    "cannot",
    "despite",
    "hardly",
    "neither",
    "never",
    "no",
    "none",
    "nor",
    "not",
    "nothing",
    "rarely",
    "seldom",
    "without",
)

# Emoji common in market news with their replacement text, and phrases with their kind and value.
DEFAULT_EMOJI = (
    ("🚀", "soars"),
    ("📈", "gains"),
    ("📉", "tumbles"),
    ("🔥", "very strong"),
    ("⚠", "risky"),
    ("💎", "solid"),
    ("💎🙌", "great optimism"),
)
DEFAULT_PHRASES = (
    ("set aside", WORD, -0.6),
    ("a deficit", WORD, -1.7),
    ("despite a deficit", WORD, 0.4),
    ("panic and loss", WORD, -3.0),
    ("panic and loss followed", WORD, -3.4),
    ("not bad", WORD, 1.2),
    ("very much", MODIFIER, MODIFIER_WEIGHT),
    ("kind of", MODIFIER, -MODIFIER_WEIGHT),
    ("cannot be", NEGATOR, NEGATION_FACTOR),
    ("whether or not", None, None),
)

_TEXT_SUFFIXES = (".txt", ".tsv")


def create_feed_list(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Create a feed list from URLs given in polling order."""
    exploded_urls = F.posexplode(F.lit(list(urls)).cast("array<string>")).alias(
        "feed_pos", "source"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(exploded_urls)
        .withColumn("feed_pos", F.col("feed_pos").cast("long"))
    )


def read_feed_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed list from Parquet, or from a text file with one URL per line and ``#`` comments."""
    if not path.endswith(_TEXT_SUFFIXES):
        return spark.read.schema(schemas.FEEDS_SCHEMA).parquet(path)
    urls = F.regexp_extract_all("value", F.lit(r"(?m)^[ \t]*([^#\s]\S*)"), 1)
    feeds_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(urls).alias("feed_pos", "source")
    )
    return feeds_df.withColumn("feed_pos", F.col("feed_pos").cast("long"))


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon from Parquet, or from a tab-separated file whose first fields are token and valence.

    The text format matches the published VADER lexicon. It has no function words, so the built-in
    ones are added and take precedence. Valences of duplicate tokens are averaged.
    """
    if not path.endswith(_TEXT_SUFFIXES):
        return spark.read.schema(schemas.LEXICON_SCHEMA).parquet(path)
    fields = F.split("value", "\t")
    words_df = (
        spark.read.text(path)
        .groupBy(F.lower(fields[0]).alias("token"))
        .agg(
            F.lit(WORD).alias("kind"),
            F.avg(F.get(fields, 1).try_cast("double")).alias("value"),
        )
        .filter(F.col("value") != 0)
    )
    function_words = [
        *((token, MODIFIER, MODIFIER_WEIGHT) for token in BOOSTERS),
        *((token, MODIFIER, -MODIFIER_WEIGHT) for token in DAMPENERS),
        *((token, NEGATOR, NEGATION_FACTOR) for token in NEGATORS),
    ]
    function_words_df = spark.createDataFrame(function_words, schemas.LEXICON_SCHEMA)
    return words_df.join(function_words_df, "token", "left_anti").unionByName(
        function_words_df
    )


def create_entry_list(
    spark: SparkSession, entries: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of emoji or phrase entries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, entry)) for entry in entries], arrow_schema
        )
    )


def read_entry_list(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """Read emoji or phrase entries from Parquet or TSV. Return an empty DataFrame if ``path`` is None."""
    if path is None:
        return create_entry_list(spark, (), schema)
    reader = spark.read.schema(schema)
    return (
        reader.csv(path, sep="\t", quote="")
        if path.endswith(_TEXT_SUFFIXES)
        else reader.parquet(path)
    )
