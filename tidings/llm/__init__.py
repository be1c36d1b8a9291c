"""Operators that prepare text corpora for training language models.

Each module defines one DataFrame operator, and ``queries`` applies them to a data directory.
Nothing else in ``tidings`` depends on this package.
"""
