"""Match URLs against allow and block rules using hashed host-suffix and path-prefix expressions.

Each distinct host and path pair is expanded into the expressions a rule could match. A semi join on
the first four bytes of their SHA-256 digests discards nearly all of them; the rest are confirmed on
the full digest. Only the short prefixes need to be broadcast, so the rule list can be very large.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    unique_column_name,
)
from tidings.operators.lookups import join_skewed
from tidings.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)"

# A hash prefix is an eight-byte join key, so a broadcast fits far more prefixes than full rules.
_PREFIXES_PER_RULE_ROW = 8


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    rows = [F.struct(*map(F.lit, rule)) for rule in rules]
    return spark.range(1).select(
        F.inline(F.array(*rows).cast(f"array<struct<{RULES_SCHEMA}>>"))
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1),
        _UPPER,
        _LOWER,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Match each row's ``url`` against the rules and add ``host``, ``path``, ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The longest
    match takes precedence; ties prefer a block rule, then the longer host. If no rule matches the raw
    URL, ``rule`` is null and the verdict comes from the normalised URL (no credentials, port, trailing
    dot or repeated slashes), falling back to ``default``.

    A null URL, or one without ``://``, has an empty host and path and gets the default. All rows are
    returned, including duplicates. The four output columns are replaced if present; others pass through.
    Rules with a null field are ignored. Long URLs are not truncated, and empty input produces empty output.
    """
    hashed_rules_df = _listed(rules)
    n_rules, host_depths, path_lengths = hashed_rules_df.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    address = F.struct(
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    addresses_df = materialize(pages.groupBy(address.alias("address")).count())
    prefixes_df = hashed_rules_df.select(
        _prefix(F.col("digest")).alias("prefix")
    ).distinct()
    matches_df = (
        _hash_url_expressions(addresses_df, host_depths, path_lengths)
        .withColumn("prefix", _prefix(F.col("digest")))
        .join(
            broadcast_if_small(
                prefixes_df, n_rules, broadcast_rows * _PREFIXES_PER_RULE_ROW
            ),
            "prefix",
            "semi",
        )
        .join(broadcast_if_small(hashed_rules_df, n_rules, broadcast_rows), "digest")
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        "as_written",
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    join_key, count_col, match_col = (
        unique_column_name(pages, name) for name in ("_address", "_n_pages", "_best")
    )
    best_matches_df = matches_df.groupBy("address").agg(F.max(precedence))
    lookup_df = addresses_df.join(best_matches_df, "address", "left").toDF(
        join_key, count_col, match_col
    )
    output_columns = {
        "host": F.col(join_key)["host"],
        "path": F.col(join_key)["path"],
        "rule": F.when(F.col(match_col)["as_written"], F.col(match_col)["rule"]),
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    joined_df = join_skewed(
        pages.withColumn(join_key, address), lookup_df, join_key, count_col
    )
    return joined_df.withColumns(output_columns).drop(join_key, count_col, match_col)


def _listed(rules: DataFrame) -> DataFrame:
    host = F.translate("host", _UPPER, _LOWER)
    valid_df = rules.select("verdict", host.alias("host"), "path").dropna()
    return valid_df.withColumn("digest", _digest(F.col("host"), F.col("path")))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _hash_url_expressions(
    addresses_df: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash each address's host-suffix and path-prefix pairs at the depths and lengths used by the rules."""
    host = F.col("address.host")
    path = F.col("address.path")
    normalised_host = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?$", ""
    )
    normalised_path = F.regexp_replace(F.concat(F.lit("/"), path), "/++", "/")

    def build_variant(is_raw: bool, host: Column, path: Column) -> Column:
        return F.struct(
            F.lit(is_raw).alias("as_written"), host.alias("name"), path.alias("place")
        )

    variants = F.filter(
        F.array(
            build_variant(True, host, path),
            build_variant(False, normalised_host, normalised_path),
        ),
        lambda variant: variant["as_written"]
        | (variant["name"] != host)
        | (variant["place"] != path),
    )
    host_suffixes = F.array(
        *(F.substring_index("name", ".", -depth) for depth in host_depths)
    )
    path_prefixes = F.array(
        *(F.substring("place", 1, length) for length in path_lengths)
    )
    return (
        addresses_df.select("address", F.inline_outer(variants))
        .withColumn(
            "suffix", F.explode(F.array_distinct(host_suffixes.cast("array<string>")))
        )
        .withColumn(
            "start", F.explode(F.array_distinct(path_prefixes.cast("array<string>")))
        )
        .select(
            "address",
            "as_written",
            _digest(F.col("suffix"), F.col("start")).alias("digest"),
        )
    )
