"""Collect news feeds, score their sentiment and analyse the results with Apache Spark."""

__version__ = "0.1.0"
