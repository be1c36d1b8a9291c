"""DuckDB SQL versions of the corpus queries, used to independently validate the Spark code."""

from importlib import resources


def load_statement(name: str) -> str:
    """Load the named SQL statement, which expects the data directory's tables to be registered as views."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
