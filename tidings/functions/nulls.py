"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in col_names))
