"""Assign records to shards by rendezvous hashing to minimize data movement when resharding.

Each shard is scored from a hash of the record's key and the shard number, and the highest score
wins. Adding a shard therefore only moves records into it, and changing a shard's weight only moves
records to or from that shard. Uses only built-in Spark functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    crc32,
    length,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from rollcall.functions.columns import ColumnOrName, as_column
from rollcall.llm.expressions import let
from rollcall.llm.tables import read_documents, text_or_empty
from rollcall.operators.frames import shuffle_partitions
from rollcall.sources.scratch import materialize

_RECORD_OVERHEAD_BYTES = 16
_SECTIONS_PER_PARTITION = 16


def shard_for_key(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard `n` receives keys in proportion to `weights[n]`.

    Keys are hashed as strings, so 7 and "7" are equivalent; null is a valid key. A weight of zero
    disables a shard without renumbering the others.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("Shard weights must not be negative, and one must be positive")

    def score_shard(key_hash: Column, weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2**52
        score = (ln(uniform) / weight).alias("lot")
        return when(weight > 0, struct(score, shard.alias("shard")))

    def select_shard(key_hash: Column) -> Column:
        shard_weights = lit([float(weight) for weight in weights])
        return array_max(
            transform(
                shard_weights,
                lambda weight, shard: score_shard(key_hash, weight, shard),
            )
        )["shard"]

    return let(xxhash64(as_column(key).cast("string")), select_shard)


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Add each record's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and `tie_breaks`, giving a deterministic pseudorandom
    order. Rows with the same key, including null, share a shard but get distinct slots. Existing
    `shard` and `slot` columns are replaced. The input is scanned twice, so `materialize` it first
    if it is expensive to compute.
    """
    record_key = struct(col(key).cast("string"), *tie_breaks)
    # Number rows within hash-range buckets so that no single task processes an entire shard.
    target_buckets = _SECTIONS_PER_PARTITION * shuffle_partitions(records.sparkSession)
    bucket_bits = math.ceil(target_buckets * max(weights) / sum(weights)).bit_length()
    bucketed = records.select(
        shard_for_key(key, weights).alias("shard"),
        shiftright(xxhash64(record_key), 64 - bucket_bits).alias("section"),
        xxhash64(record_key).alias("turn"),
        record_key.alias("identity"),
        struct("*").alias("record"),
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("section")) - col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy("shard", "section").count().withColumn("earlier", offset)
    )
    bucket_window = Window.partitionBy("shard", "section").orderBy("turn", "identity")
    ranked = bucketed.withColumn("rank", row_number().over(bucket_window))
    with_offsets = ranked.join(bucket_offsets, ["shard", "section"])
    record = (
        col("record")
        .withField("shard", col("shard"))
        .withField("slot", col("earlier") + col("rank") - 1)
    )
    return with_offsets.select(record.alias("record")).select("record.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` and sorted by `slot`."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def run_shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """List each document's shard, slot, size and checksum, and its shard if one more is added."""
    content = text_or_empty().cast("binary")
    records = materialize(
        read_documents(spark, data_dir).select(
            "doc_id",
            (length(content).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(content).alias("text_crc32"),
            lit("key").alias("law"),
        )
    )
    sharded = assign_shards(
        records, "doc_id", [1] * shards, tie_breaks=["text_crc32", "size"]
    )
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", [1] * (shards + 1))
    )
