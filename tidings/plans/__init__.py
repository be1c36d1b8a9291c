"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory holds the tables listed in ``tidings.sources.datasets.TABLE_SCHEMAS``. Queries write any
output to a new directory under ``spark.checkpoint.dir``, and streaming queries stop once all available
data is processed. To customise outputs or parameters, call the underlying operators and jobs directly.
"""
