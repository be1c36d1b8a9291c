"""Helpers that make Spark evaluate an expensive expression only once per row.

Catalyst inlines an expression into the filters and lambdas that reference it. That is harmless for
arithmetic, but it would parse a message or tokenise a text multiple times.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column, preventing predicate pushdown from inlining its expression into later filters."""
    return df.withColumn(col_name, F.explode(F.array(value)))
