"""Find candidate matches among long lines, pruning those that share a window by chance.

If a line has k + 1 segments, k edits leave an intact segment with no more edits than segments
before it, and at most n edits in the n segments after it, for every n (Qin and Xiao, "Pigeonring",
2018). Only windows followed by similar text in both lines therefore need to be verified.

Chance collisions far outnumber the lines, so entries stay packed and only candidates become rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.llm.edits import EditTolerance
from rollcall.llm.places import POSITION_DTYPE
from rollcall.llm.tables import materialize_and_clean_shuffle
from rollcall.llm.tasks import (
    to_binary_array,
    flatten_binary_values,
    to_list_array,
    sizes_to_offsets,
)
from rollcall.operators.frames import union_all

# Key (see `set_indexed_bit`), window start, segment width, and `parities` of the following text.
WINDOW = np.dtype(
    [("key", "<u8"), ("start", "<i4"), ("width", "u1"), ("sequel", "<u4")]
)
# Sentinel start for a window that repeats within a line. Only the length filter applies to it.
ANY_POSITION = -1

_ENTRY_DTYPE = np.dtype(
    [("window", WINDOW), ("length", "<i4"), ("place", POSITION_DTYPE)]
)
_ENTRIES_PER_BATCH = 250_000

ENTRY_BYTES = _ENTRY_DTYPE.itemsize


def find_candidate_buckets(
    lines_df: DataFrame,
    tolerance: EditTolerance,
    num_entries: int,
    entries_per_pass: int,
) -> DataFrame:
    """Return buckets of sorted line positions (`places`) such that every matching pair shares one.

    `lines_df` has the columns `place`, `length` and `encounters`, which holds packed `WINDOW`
    records with hot keys excluded. Of the `num_entries` records in total, at most about
    `entries_per_pass` are shuffled at a time.
    """
    num_passes = num_entries // entries_per_pass + 1
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_passes * max(
        math.ceil(num_entries / num_passes / _ENTRIES_PER_BATCH), parallelism
    )
    windows_df = lines_df.filter(col("n_encounters") > 0).select(
        "place", "length", "encounters"
    )

    def run_pass(pass_idx: int) -> DataFrame:
        partition_fn = partial(
            _partition_windows, range(pass_idx, num_partitions, num_passes)
        )
        by_partition = windows_df.mapInArrow(
            partition_fn, "share bigint, entries binary"
        ).groupBy("share")
        buckets_df = by_partition.applyInArrow(
            lambda partition: _filter_buckets(tolerance, partition),
            "places array<binary>",
        )
        return materialize_and_clean_shuffle(buckets_df.distinct())

    return union_all(map(run_pass, range(num_passes)))


def _partition_windows(
    shares: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each chunk of windows, emitting a row per non-empty partition in `shares`."""
    for batch in batches:
        windows = flatten_binary_values(batch["encounters"], WINDOW)
        offsets = sizes_to_offsets(
            pc.binary_length(batch["encounters"]).to_numpy() // WINDOW.itemsize
        )
        lengths = batch["length"].to_numpy()
        positions = flatten_binary_values(batch["place"], POSITION_DTYPE)
        for start in range(0, len(windows), _ENTRIES_PER_BATCH):
            chunk = windows[start : start + _ENTRIES_PER_BATCH]
            partition_ids = (chunk["key"] >> 1).view(np.int64) % shares.stop
            selected = np.flatnonzero(partition_ids % shares.step == shares.start)
            partition_ids, selected = np.divmod(
                np.sort(partition_ids[selected] * len(chunk) + selected), len(chunk)
            )
            windows_per_line = np.diff(offsets.clip(start, start + len(chunk)))
            line_idx = np.repeat(np.arange(len(batch)), windows_per_line)[selected]
            entries = np.rec.fromarrays(
                [chunk.take(selected), lengths[line_idx], positions[line_idx]],
                _ENTRY_DTYPE,
            )
            non_empty_ids, sizes = np.unique(partition_ids, return_counts=True)
            yield pa.record_batch(
                {"share": non_empty_ids, "entries": to_binary_array(entries, sizes)}
            )


def _filter_buckets(tolerance: EditTolerance, partition: pa.Table) -> pa.Table:
    """Return, for each key, the sorted positions of the lines with a candidate match on that key."""
    entries = flatten_binary_values(partition["entries"], _ENTRY_DTYPE)
    entries = entries.take(entries["window"]["key"].argsort())
    candidates = entries.compress(_find_entries_with_candidate(tolerance, entries))
    positions, line_idx = np.unique(candidates["place"], return_inverse=True)
    bucket_ids = np.cumsum(_is_bucket_start(candidates)) - 1
    bucket_ids, line_idx = np.divmod(
        np.sort(bucket_ids * len(positions) + line_idx), len(positions)
    )
    return pa.table(
        {
            "places": to_list_array(
                to_binary_array(positions[line_idx]), np.bincount(bucket_ids)
            )
        }
    )


def _is_bucket_start(entries: np.ndarray) -> np.ndarray:
    return np.diff((entries["window"]["key"] >> 1).view(np.int64), prepend=-1) != 0


def _find_entries_with_candidate(
    tolerance: EditTolerance, entries: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the entries that have a candidate match in their bucket.

    Entries must be sorted by key. Each entry's bucket is scanned cyclically until a match is found.
    """
    key, start, width, parity = (
        entries["window"][name].copy() for name in WINDOW.names
    )
    length = entries["length"].copy()
    is_indexed = key & 1 == 1
    is_repeated = start == ANY_POSITION
    limit = tolerance.limit(length)
    parity_mask = np.where(is_repeated, 0, ~np.uint32(0))

    def parity_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            (parity[left] ^ parity[right]) & parity_mask[left] & parity_mask[right]
        )

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return both indices of each pair whose window could be in the intact segment of `left`."""
        [eligible] = (is_indexed[left] & (length[left] >= length[right])).nonzero()
        left, right = left[eligible], right[eligible]
        shift = start[left] - start[right]
        length_diff = length[left] - length[right]
        max_edits_before = start[left] // width[left]
        max_edits_after = limit[left] - max_edits_before
        is_aligned = (abs(shift) <= max_edits_before) & (
            abs(length_diff - shift) <= max_edits_after
        )
        is_aligned &= parity_distance(left, right) <= 2 * max_edits_after
        is_candidate = is_aligned | (is_repeated[left] | is_repeated[right]) & (
            length_diff <= limit[left]
        )
        return np.append(left[is_candidate], right[is_candidate])

    bucket_starts = np.flatnonzero(_is_bucket_start(entries))
    bucket_sizes = np.diff(bucket_starts, append=len(entries))
    entry_bucket_start = np.repeat(bucket_starts, bucket_sizes)
    entry_bucket_size = np.repeat(bucket_sizes, bucket_sizes)
    has_candidate = np.zeros(len(entries), bool)
    pending = np.flatnonzero(entry_bucket_size > 1)
    step = 1
    while len(pending):
        steps = (
            step + np.arange(min(step, _ENTRIES_PER_BATCH // len(pending) + 1))[:, None]
        )
        pending_starts = entry_bucket_start[pending]
        pending_sizes = entry_bucket_size[pending]
        neighbors = pending_starts + (pending - pending_starts + steps) % pending_sizes
        similar_idx = np.flatnonzero(
            (parity_distance(neighbors, pending) <= 2) & (steps < pending_sizes)
        )
        left, right = pending[similar_idx % len(pending)], neighbors.take(similar_idx)
        has_candidate[filter_pairs(left, right)] = has_candidate[
            filter_pairs(right, left)
        ] = True
        step += len(steps)
        pending = pending[(pending_sizes > step) & ~has_candidate[pending]]
    return has_candidate
