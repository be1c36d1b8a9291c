"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2025, 3, 16, tzinfo=timezone.utc)

# Sentiment lexicon with synthetic valence scores.
LEXICON = [
    *(
        (token, "word", value)
        for token, value in {
            "good": 2.0,
            "great": 3.0,
            "gains": 1.5,
            "bad": -2.5,
            "terrible": -3.0,
            "crash": -2.0,
            "edgeup": 0.1939,
            "edgelow": 0.1935,
            ":)": 2.0,
            "ótimo": 2.5,
            "faint": 0.1,
            "ain't": -1.0,
        }.items()
    ),
    ("very", "modifier", 0.293),
    ("slightly", "modifier", -0.293),
    ("not", "negator", -0.74),
    ("never", "negator", -0.74),
]

ALIASES = [
    ("bitcoin", "BTC"),
    ("btc", "BTC"),
    ("eth", "ETH"),
    ("ether", "ETH"),
    ("xrp", "XRP"),
]


def data_dir(scale: str) -> str:
    """Return the shared dataset directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from START."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(directory: Path, rows: Iterable, schema: str) -> None:
    """Write the rows to a new Parquet file in the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir())):05d}.parquet",
    )


def make_message(
    offset: int,
    value: dict | bytes | None,
    arrival_time: datetime = START,
    partition: int = 0,
) -> tuple:
    """Build a topic message row. Dict values are serialized as JSON with ISO 8601 timestamps."""
    if isinstance(value, dict):
        value = json.dumps(
            value, default=datetime.isoformat, ensure_ascii=False
        ).encode()
    return (partition, offset, "news-raw", None, value, arrival_time)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    values = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*values), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [
        (not_null, type(value).__name__, value if not_null else 0)
        for not_null, value in non_floats
    ], rounded_floats


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, with a float tolerance of 1e-9. `actual` must be sorted."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(query: str, directory: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, directory: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query output."""
    actual = result.toArrow()
    expected = run_sql(query, directory)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        both_timestamps = pa.types.is_timestamp(
            actual_field.type
        ) and pa.types.is_timestamp(expected_field.type)
        assert actual_field.type == expected_field.type or both_timestamps, actual_field
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_physical_plan(result: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()
