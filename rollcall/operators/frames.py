"""Helpers for building DataFrames and estimating their size."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Per-task memory budget in on-disk bytes; deserialized rows are several times larger.
TASK_BYTES = 16 * 1024 * 1024
# Maximum number of narrow rows to sort in one task.
TASK_ROWS = 500_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate. It is far too high for joins and most aggregates."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(stored_df: DataFrame) -> int:
    """Estimate the number of partitions needed to sort a stored table from its row count.

    Spark sizes partitions by compressed bytes, which are a poor measure of sort cost.
    """
    return max(
        stored_df.count() // TASK_ROWS + 1,
        stored_df.sparkSession.sparkContext.defaultParallelism,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job summary.

    Arrow embeds the rows in the query plan; a plain list would start Python workers to read them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
