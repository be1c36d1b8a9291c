"""DuckDB SQL reference implementations of the queries, used to validate the Spark code independently.

Each file is named for what it computes and reads the tables of a data directory as views.
A ``{{name}}`` placeholder inlines another file as a subquery. Output timestamps are timezone-naive UTC.
"""

import re
from importlib import resources


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL file as a self-contained statement, with its subqueries expanded."""
    return expand_subqueries(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(query: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", query
    )
