"""Helpers for comparing results and inspecting query plans."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.data import INPUT_TABLES


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(collect_rows(result))


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = INPUT_TABLES) -> pa.Table:
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = INPUT_TABLES
) -> None:
    """Assert that column names, types and rows exactly match DuckDB, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir, tables)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert collect_row_counts(actual) == collect_row_counts(
        expected
    ), f"different rows on {data_dir}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def edit_distance(one: str, other: str) -> int:
    previous_row = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        current_row = [i]
        for j, other_char in enumerate(other):
            substitution_cost = previous_row[j] + (char != other_char)
            current_row.append(
                min(current_row[-1] + 1, previous_row[j + 1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]
