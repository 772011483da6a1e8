"""Compute corpus-wide key counts for each distinct text.

Similarity joins derive many keys per text, and nearly all of them are unique. Counting them with
one row per key would shuffle several times the corpus size. Instead, texts are hash-partitioned
into blocks, and the key space is split into the same number of ranges:

1. Each block counts its keys locally and emits one packed row per key range.
2. Each range sums the partial counts and returns only the repeated keys to each block.
3. Each block rereads its texts from the same shuffle, cogrouped with the aggregated counts.

To limit skew, frequent texts and keys are partially aggregated per batch or block.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rollcall.llm.tasks import sizes_to_offsets, ship_library, slice_by_size

CountLookup = Callable[[np.ndarray], np.ndarray]

_BLOCK_BYTES = 8 * 1024 * 1024
_PACKED_COUNTS_SCHEMA = "receiver int, sender int, keys binary, counts binary"
_PREFILTER_BITS = 22


def set_indexed_bit(keys: np.ndarray, indexed: np.ndarray | bool) -> np.ndarray:
    """Return the keys with the lowest bit set for indexed keys and cleared for probe-only keys."""
    return keys & ~np.uint64(1) | indexed


def compute_distinct_text_features(
    texts_df: DataFrame,
    total_bytes: int,
    key_fn: Callable[[pa.ChunkedArray], np.ndarray],
    feature_fn: Callable[[pa.ChunkedArray, CountLookup], Sequence[pa.Array]],
    schema: str,
    split_fn: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Return the minimum binary `tag` and the `feature_fn` columns for each distinct `text`.

    `key_fn` returns uniformly distributed 64-bit keys for a batch of texts, flagged with
    `set_indexed_bit`. `feature_fn` receives texts and a function that looks up key counts across
    all distinct texts; a key under which no text is indexed has a count of 1. Only 31 bits of each
    key are retained within a range, so collisions occasionally inflate a count. Counts are never
    underestimated and are consistent across blocks.

    If the texts are parts of the input rows, `split_fn` extracts `text` and `tag` from each batch.
    """
    spark = texts_df.sparkSession
    ship_library(spark)
    num_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES), spark.sparkContext.defaultParallelism
    )
    output_schema = StructType.fromDDL(f"tag binary, text_id bigint, {schema}")

    def to_range_keys(keys: np.ndarray) -> np.ndarray:
        range_keys = (keys >> 32).astype("<u8", copy=False)
        range_keys *= num_blocks
        range_keys.view("<u4")[::2] = keys
        return range_keys

    def count_block_keys(block: pa.Table) -> pa.Table:
        texts = block["text"]
        keys = np.concatenate(
            [to_range_keys(key_fn(texts[chunk])) for chunk in slice_by_size(texts)]
        )
        keys.sort()
        # Split runs of equal keys so that each count fits in a uint8.
        is_run_start = _run_starts(keys)
        is_run_start[::255] = True
        duplicate_idx = np.flatnonzero(~is_run_start)
        counts = np.ones(len(keys) - len(duplicate_idx), np.uint8)
        np.add.at(
            counts, duplicate_idx - np.arange(len(duplicate_idx)) - 1, np.uint8(1)
        )
        offsets = np.searchsorted(
            keys, np.arange(num_blocks + 1, dtype=np.uint64) << 32
        )
        offsets -= np.searchsorted(duplicate_idx, offsets)
        sender = block["block"][0].as_py()
        return _pack_counts(
            np.arange(num_blocks),
            offsets,
            sender,
            keys.astype(np.uint32)[is_run_start],
            counts,
        )

    def compute_block_features(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        key_ranges, offsets, keys, totals = _unpack_counts(
            key_counts.sort_by("sender"), np.uint32
        )
        repeated_keys = (
            np.repeat(key_ranges.astype(np.uint64) << 32, np.diff(offsets)) | keys | 1
        )
        lookup_totals = _build_lookup(
            repeated_keys, totals, num_blocks << 32, missing=1
        )
        # Most keys are unique, so a single prefilter check lets them skip the full lookup.
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[keys >> 32 - _PREFILTER_BITS] = True

        def lookup_counts(query_keys: np.ndarray) -> np.ndarray:
            candidate_idx = np.flatnonzero(
                prefilter.take(query_keys.astype(np.uint32) >> 32 - _PREFILTER_BITS)
            )
            counts = np.ones(query_keys.shape, np.int64)
            counts.ravel()[candidate_idx] = lookup_totals(
                to_range_keys(query_keys.take(candidate_idx)) | 1
            )
            return counts

        text_ids = (block["block"][0].as_py() << 32) + np.arange(len(block))
        output_chunks = (
            [
                block["tag"][chunk],
                text_ids[chunk],
                *feature_fn(block["text"][chunk], lookup_counts),
            ]
            for chunk in slice_by_size(block["text"])
        )
        return pa.concat_tables(
            pa.table(columns, names=output_schema.names) for columns in output_chunks
        )

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deduplicate_within_batches(
            map(split_fn, batches) if split_fn else batches
        )

    texts_by_block = (
        (texts_df if split_fn else texts_df.select("text", "tag"))
        .mapInArrow(deduplicate, "text string, tag binary")
        .withColumn("block", pmod(xxhash64("text"), lit(num_blocks)).cast("int"))
        .repartition("block")
        .groupBy("block", "text")
        .agg(F.min("tag").alias("tag"))
        .groupBy("block")
    )
    key_counts_df = (
        texts_by_block.applyInArrow(count_block_keys, _PACKED_COUNTS_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(_aggregate_key_counts, _PACKED_COUNTS_SCHEMA)
    )
    return texts_by_block.cogroup(key_counts_df.groupBy("receiver")).applyInArrow(
        compute_block_features, output_schema
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        min_tags = (
            pa.table(batch)
            .group_by("text", use_threads=False)
            .aggregate([("tag", "min")])
        )
        yield from pa.table(
            {"text": min_tags["text"], "tag": min_tags["tag_min"]}
        ).to_batches(2048)


def _aggregate_key_counts(questions: pa.Table) -> pa.Table:
    block_ids, offsets, keys, counts = _unpack_counts(questions, np.uint8)
    # A key's indexed entries sort directly after its probe-only entries.
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1] | 1]
    multi_count_keys = keys[counts > 1]
    repeated_keys = np.sort(
        np.append(duplicate_keys, multi_count_keys[multi_count_keys & 1 == 1])
    )
    repeated_keys = repeated_keys[_run_starts(repeated_keys)]

    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[repeated_keys >> 32 - _PREFILTER_BITS] = True
    entry_idx = np.flatnonzero(prefilter[keys >> 32 - _PREFILTER_BITS])
    lookup_index = _build_lookup(
        repeated_keys, np.arange(len(repeated_keys)), 1 << 32, missing=-1
    )
    key_idx = lookup_index(keys[entry_idx] | 1)
    entry_idx = entry_idx[key_idx >= 0]
    key_idx = key_idx[key_idx >= 0]
    totals = (
        np.bincount(key_idx, counts[entry_idx])
        .clip(max=2**32 - 1)
        .astype(np.uint32)[key_idx]
    )
    key_range = questions["receiver"][0].as_py()
    return _pack_counts(
        block_ids,
        np.searchsorted(entry_idx, offsets),
        key_range,
        keys[entry_idx],
        totals,
    )


def _build_lookup(
    keys: np.ndarray, values: np.ndarray, upper_bound: int, missing: int
) -> CountLookup:
    """Build a vectorized lookup for sorted keys that are uniformly distributed below `upper_bound`.

    A key's high bits locate it to within a few positions, which is faster than binary search.
    """
    is_run_start = _run_starts(keys)
    keys = np.append(keys[is_run_start].astype(np.int64), upper_bound)
    values = np.append(values[is_run_start], missing)
    shift = max((upper_bound // len(keys)).bit_length() - 2, 0)
    bucket_offsets = sizes_to_offsets(np.bincount(keys >> shift)).astype(np.int32)

    def lookup(query_keys: np.ndarray) -> np.ndarray:
        query_keys = query_keys.astype(np.int64)
        positions = bucket_offsets[query_keys >> shift].astype(np.int64)
        pending = np.flatnonzero(keys[positions] < query_keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[keys[positions[pending]] < query_keys[pending]]
        return np.where(keys[positions] == query_keys, values[positions], missing)

    return lookup


def _run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(sorted_keys)]


def _pack_counts(
    receivers: np.ndarray,
    offsets: np.ndarray,
    sender: int,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack keys and counts into one row per non-empty receiver, delimited by `offsets`."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = np.append(offsets[non_empty], len(keys))

    def to_binary(values: np.ndarray) -> pa.Array:
        byte_offsets = (starts * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(non_empty), buffers)

    senders = np.full(len(non_empty), sender, np.int32)
    columns = [
        receivers[non_empty].astype(np.int32),
        senders,
        to_binary(keys),
        to_binary(counts),
    ]
    return pa.table(columns, names=["receiver", "sender", "keys", "counts"])


def _unpack_counts(packed: pa.Table, count_dtype: type) -> list[np.ndarray]:
    """Unpack rows into senders, per-sender offsets, and flat arrays of keys and counts."""
    offsets = sizes_to_offsets(pc.binary_length(packed["keys"]).to_numpy() // 4)
    keys, counts = (
        np.frombuffer(b"".join(value.as_buffer() for value in packed[name]), dtype)
        for name, dtype in (("keys", np.uint32), ("counts", count_dtype))
    )
    return [packed["sender"].to_numpy(), offsets, keys, counts]
