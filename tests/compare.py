"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLE_NAMES = (
    "wallet_transactions",
    "message_history",
    "live_messages",
    "message_lines",
    "staged_trades",
    "trade_quantities",
    "channels",
    "documents",
    "pages",
    "benchmark",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table_name in TABLE_NAMES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{path_glob}'")
        return pa.table(conn.sql(sql))


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by their non-float values, so rounding errors cannot affect order."""
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``actual_df`` matches the result of ``sql`` in DuckDB. Return the row count."""
    expected = run_sql(data_dir, sql)
    assert_same_rows(actual_df.toArrow(), expected)
    return expected.num_rows


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same column names, types and rows."""
    assert_same_rows(actual.toArrow(), expected.toArrow())


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected
