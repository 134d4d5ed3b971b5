"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.aggregates import daily_aggregates, hourly_aggregates
from marketlake.operators.snapshots import latest_snapshot
from marketlake.plans.registry import read_sql
from marketlake.sources.datasets import TABLES
from marketlake.sources.gold import daily_table, hourly_table, read_snapshot
from marketlake.sources.layout import Lake
from marketlake.sources.silver import read_silver

Result = DataFrame | pa.Table

# These columns are differences, so their rounding error does not shrink with their value.
_ABS_TOLERANCE_COLUMNS = {"beta", "correlation", "intercept", "market_return", "slope"}


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def sql_result(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's DuckDB queries against the tables in `data_dir`."""
    return duckdb_over(data_dir).sql(read_sql(query_name)).to_arrow_table()


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that columns, types and rows (including duplicates) match, ignoring row order."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    abs_tolerances = [
        1e-12 if name in _ABS_TOLERANCE_COLUMNS else 0.0 for name in actual.column_names
    ]
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, left, right, abs_tolerances)
        ), f"\n{left}\nis not\n{right}"
    assert actual.num_rows == expected.num_rows


def assert_gold_matches_silver(spark: SparkSession, lake: Lake) -> None:
    """Assert that the three stored Gold tables match a full refresh from Silver."""
    silver_df = read_silver(spark, lake.silver)
    assert_same_rows(hourly_table(lake.gold).read(spark), hourly_aggregates(silver_df))
    assert_same_rows(daily_table(lake.gold).read(spark), daily_aggregates(silver_df))
    assert_same_rows(read_snapshot(spark, lake.gold), latest_snapshot(silver_df))


def _to_arrow_table(result: Result) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_timestamp = pa.timestamp("us")
    fields = [
        (f.name, naive_timestamp if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _same_value(left: object, right: object, noise: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=noise)
    return left == right
