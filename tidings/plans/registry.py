"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidings.plans import collection, history, markets, sentiment, streams, topic

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every public ``(spark, data_dir)`` function in the ``tidings.plans`` modules, keyed by name."""
    return {
        name: function
        for module in (collection, topic, sentiment, history, markets, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
