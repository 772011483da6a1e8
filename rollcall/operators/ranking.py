"""Select the earliest, latest or top N rows per key, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, DateType, NumericType

from rollcall.functions.columns import ColumnOrName
from rollcall.operators.frames import shuffle_partitions


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "src_ord"
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order`."""
    return _select_one_per_key(df, keys, order, max_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "src_ord"
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order`."""
    return _select_one_per_key(df, keys, order, min_by, F.min)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `rank_col`.

    Spark optimizes a filter on `row_number` into a map-side top-k, so a large group shuffles only
    `limit` rows per task. This applies only up to `windowGroupLimitThreshold`; above that, each
    group is first reduced within hash buckets.
    """
    spark = df.sparkSession

    def select_top_n(source_df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return source_df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_buckets = lit(shuffle_partitions(spark))
        df = select_top_n(df, *keys, pmod(xxhash64(*df.columns), num_buckets)).drop(
            rank_col
        )
    return select_top_n(df, *keys).withColumn(rank_col, col(rank_col).cast("bigint"))


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_agg: Callable[[ColumnOrName, str], Column],
    order_agg: Callable[[str], Column],
) -> DataFrame:
    value_fields = [field for field in df.schema if field.name not in (*keys, order)]
    if all(
        isinstance(field.dataType, NumericType | BooleanType | DateType)
        for field in value_fields
    ):
        # Hash aggregation needs fixed-width buffers, so aggregate each column separately. `order`
        # is unique, so all values come from the same row.
        values = struct(
            *(value_agg(field.name, order).alias(field.name) for field in value_fields)
        )
    else:
        values = value_agg(struct(*(field.name for field in value_fields)), order)
    deduped_df = df.groupBy(*keys).agg(
        order_agg(order).alias(order), values.alias("_picked")
    )
    return deduped_df.select(*keys, order, "_picked.*").select(*df.columns)
