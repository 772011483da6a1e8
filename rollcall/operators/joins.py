"""Skew-aware joins between a large DataFrame and a lookup table of any size.

A shared clock-in card can account for a third of all records. A plain shuffle join would send them
all to one task, so hot keys are salted whenever the lookup table is too large to broadcast.
"""

from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from rollcall.functions.columns import bit_mask
from rollcall.operators.frames import (
    TASK_BYTES,
    estimate_size_bytes,
    shuffle_partitions,
    create_small_df,
)

# Hot keys are detected by sampling. This only affects partitioning: every row is still joined.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10
_MIN_BYTES_TO_SLICE = 16 * 1024
# Salt buckets (slices) are hash partitioned, so many small ones are needed to balance partitions.
_SLICES_PER_PARTITION = 16

_BLOOM_WORD_INDEX_BITS = 21
_BLOOM_BITS_PER_KEY = 3

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the equivalent of `rows.join(table, on, how)`, spreading hot keys across tasks.

    A table within `spark.sql.autoBroadcastJoinThreshold` is broadcast. Otherwise, hot keys in
    `rows` are salted and only their matching table rows are replicated to every salt bucket. An
    inner join also salts in the other direction, in case the table is skewed too. Spark
    overestimates the size of joins and aggregates, so `materialize` such a table first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    spark = rows.sparkSession
    table_bytes = estimate_size_bytes(table)
    if (
        table_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return rows.join(broadcast(table), join_keys, how)

    left_hot_keys_df = _hot_keys(rows, join_keys)
    right_hot_keys_df = _hot_keys(table, join_keys) if how == "inner" else None
    salt_cols = []
    if left_hot_keys_df is not None:
        rows, table = _slice(rows, table, join_keys, left_hot_keys_df, "_row_slice")
        salt_cols.append("_row_slice")
    if right_hot_keys_df is not None:
        table, rows = _slice(table, rows, join_keys, right_hot_keys_df, "_table_slice")
        salt_cols.append("_table_slice")
    if table_bytes <= TASK_BYTES * shuffle_partitions(spark):
        table = table.hint("shuffle_hash")
    return rows.join(table, [*join_keys, *salt_cols], how).drop(*salt_cols)


def lookup_list(
    rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run a `lookup` against a reference table of bounded size, such as the calendar or shifts.

    A table within `TASK_BYTES` is broadcast even if automatic broadcast joins are disabled.
    """
    if estimate_size_bytes(table) <= TASK_BYTES:
        return rows.join(broadcast(table), on, how)
    return lookup(rows, table, on, how)


def join_as_of(
    rows: DataFrame, versions_df: DataFrame, on: str, at: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key where `since` <= `at`.

    Unmatched rows get nulls. Versions must be unique by key and `since`. Both sides are unioned
    and sorted within each key, so the cost doesn't grow with rows times versions.
    """
    input_cols = rows.columns
    attribute_cols = [name for name in versions_df.columns if name not in (on, since)]
    versions_df = versions_df.dropna(subset=[on, since]).select(
        on, col(since).alias(at), struct(*attribute_cols).alias("_version")
    )
    partition_keys = [on]
    hot_keys_df = _hot_keys(rows, [on])
    if hot_keys_df is not None:
        rows, versions_df = _slice(rows, versions_df, [on], hot_keys_df, "_slice")
        partition_keys.append("_slice")

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(at, isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(versions_df, allowMissingColumns=True)
        .withColumn(
            "_in_force", last("_version", ignorenulls=True).over(running_window)
        )
        .filter(isnull("_version"))
        .select(*input_cols, "_in_force.*")
    )


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key isn't in `keys_df`, keeping all matches, without shuffling `rows`.

    Uses a Bloom filter of at most 2**21 words, regardless of the size of `keys_df`. This prunes
    most of a large history before an exact join with a small batch. The false positive rate is
    about 1 in 70 for ten million keys, and 1 in 3 for fifty million.
    """
    key_hash = col("_key_hash")
    rows, keys_df = (
        df.withColumn("_key_hash", xxhash64(*on)) for df in (rows, keys_df)
    )
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_INDEX_BITS)
    bit_masks = (
        bit_mask(shiftright(key_hash, 6 * n)) for n in range(_BLOOM_BITS_PER_KEY)
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    # Word indexes are unique, so an inner join acts as a filter. A semi join would be pushed down
    # below the hash projection.
    return rows.join(broadcast(bloom_df), might_contain).drop(
        "_key_hash", *bloom_df.columns
    )


def _hot_keys(rows: DataFrame, join_keys: list[str]) -> DataFrame | None:
    """Return the hash and bucket count of keys that need multiple salt buckets, or None if none do.

    Results are cached per DataFrame and join keys, so repeated lookups sample only once.
    """
    cache = _hot_keys_cache.setdefault(rows, {})
    if tuple(join_keys) not in cache:
        cache[tuple(join_keys)] = _sample_hot_keys(rows, join_keys)
    return cache[tuple(join_keys)]


def _sample_hot_keys(rows: DataFrame, join_keys: list[str]) -> DataFrame | None:
    """Detect hot keys from a sample.

    Only hot keys are collected to the driver, and there are always fewer of them than salt buckets.
    """
    if estimate_size_bytes(rows) < _MIN_BYTES_TO_SLICE:
        return None
    spark = rows.sparkSession
    total_buckets = _SLICES_PER_PARTITION * shuffle_partitions(spark)
    sample_df = rows.select(xxhash64(*join_keys).alias("_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    key_counts_df = sample_df.groupBy("_hash").count()
    num_buckets = ceil(
        col("count") * total_buckets / key_counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = key_counts_df.filter(
        (col("count") >= _MIN_SAMPLE_HITS) & (num_buckets > 1)
    )
    bucket_counts = hot_keys_df.select("_hash", num_buckets).collect()
    return (
        create_small_df(spark, bucket_counts, "_hash bigint, _slices bigint")
        if bucket_counts
        else None
    )


def _slice(
    skewed_df: DataFrame,
    other: DataFrame,
    join_keys: list[str],
    hot_keys_df: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt `skewed_df` and replicate each row of `other` across all salt buckets for its key."""
    dtypes = dict(skewed_df.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in join_keys))
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys_df), key_hash == col("_hash"), "left")
        return joined_df.select(*df.columns, salt.alias(name))

    # Unlike a random salt, a hash of the row's IDs is deterministic across task retries. The
    # partition ID also spreads out exact duplicates.
    id_cols = (column for column, data_type in dtypes.items() if data_type == "bigint")
    row_hash = xxhash64(spark_partition_id(), *id_cols)
    return (
        add_salt(skewed_df, pmod(row_hash, num_buckets)),
        add_salt(other, explode(sequence(lit(0), num_buckets - 1))),
    )
