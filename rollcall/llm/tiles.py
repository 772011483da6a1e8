"""Tile the all-pairs comparison of probes and candidates that share a blocking key (`team`).

Both sides are hash-partitioned into slices. A tile pairs one slice from each side and fits in a
single task. Each text is shuffled once per tile, and pairs are never materialized as rows.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollcall.llm.tables import materialize_and_clean_shuffle
from rollcall.operators.joins import lookup

_CANDIDATES_PER_PROBE = 4
_ROWS_PER_TASK = 4096


def assign_slice(size_col: str, slice_size: int, *key_cols: str) -> Column:
    """Return a row's slice index, hashing `size_col` rows into slices of about `slice_size`."""
    return pmod(xxhash64(*key_cols), ceil(col(size_col) / slice_size))


def explode_slices(size_col: str, slice_size: int) -> Column:
    return explode(sequence(lit(0), ceil(col(size_col) / slice_size) - 1))


def build_candidate_tiles(
    probes: DataFrame,
    candidates: DataFrame,
    member_col: str,
    get_details: Callable[[DataFrame], DataFrame],
    max_candidates: int,
) -> DataFrame:
    """Return a row per `tile` and member, flagged as probe (`asks`), candidate (`offered`) or both.

    Both inputs must have `team` and `member_col`. `get_details` returns additional columns for at
    least the members passed to it. Each tile has up to about `max_candidates` candidates, and its
    rows are contiguous and sorted by member.
    """
    is_probe = col("asks")
    max_probes = math.ceil(max_candidates / _CANDIDATES_PER_PROBE)
    members = probes.withColumn("asks", lit(True)).unionByName(
        candidates.withColumn("asks", lit(False))
    )
    block_sizes = (
        members.groupBy("team")
        .agg(
            count_if(is_probe).alias("askers"), count_if(~is_probe).alias("candidates")
        )
        .filter((col("askers") > 0) & (col("candidates") > 0))
    )

    def assign_or_replicate(
        is_sliced_side: Column, size_col: str, slice_size: int
    ) -> Column:
        all_slices = sequence(lit(0), ceil(col(size_col) / slice_size) - 1)
        return explode(
            when(
                is_sliced_side, array(assign_slice(size_col, slice_size, member_col))
            ).otherwise(all_slices)
        )

    tile_members = materialize_and_clean_shuffle(
        lookup(members, materialize_and_clean_shuffle(block_sizes), "team")
        .withColumn("across", assign_or_replicate(is_probe, "askers", max_probes))
        .withColumn(
            "down", assign_or_replicate(~is_probe, "candidates", max_candidates)
        )
        .groupBy(xxhash64("team", "across", "down").alias("tile"), member_col)
        .agg(bool_or(is_probe).alias("asks"), bool_or(~is_probe).alias("offered"))
    )
    enriched = lookup(
        tile_members, get_details(tile_members.select(member_col)), member_col
    )
    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    num_partitions = tile_members.count() // _ROWS_PER_TASK + 1
    return enriched.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", member_col
    )
