"""Edit-distance similarity join for lines whose threshold is a percentage of their length.

A line with a threshold of k edits is indexed by k + 1 segments, so any match preserves at least
one. All segments in a length class have the same width. A line probes the index with every second
window, one character shorter than that width. With shorter windows, unrelated lines would collide
increasingly often as the corpus grows.

Long lines have too many keys to shuffle their text with each key. After `encounters` filters out
chance window collisions, candidate pairs are pruned by length and character histogram. Only the
remaining pairs are joined to their texts and verified.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from rollcall.llm.counting import CountLookup, set_indexed_bit
from rollcall.llm.edits import (
    HISTOGRAM_BINS,
    PackedLines,
    EditTolerance,
    WindowLayout,
    differing_parts,
    batch_within_distance,
    within_distance,
)
from rollcall.llm.encounters import (
    ANY_POSITION,
    ENTRY_BYTES,
    WINDOW,
    find_candidate_buckets,
)
from rollcall.llm.tables import materialize_and_clean_shuffle
from rollcall.llm.tasks import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    with_computed_columns,
)
from rollcall.llm.tiles import explode_slices, assign_slice, build_candidate_tiles
from rollcall.llm.words import mix64
from rollcall.operators.frames import union_all
from rollcall.operators.joins import lookup, bloom_prefilter

WINDOW_SCHEMA = (
    "length int, encounters binary, n_encounters bigint,"
    " crowded array<struct<key: bigint, weight: bigint>>"
)

# Half-open range of line lengths. A pair belongs to the band of its shorter line.
LengthBand = tuple[float, float]

# Buckets larger than this are split into slices, which are compared tile by tile.
_SLICE_WEIGHT = 1024
# Slice size and maximum number of trials for the initial candidate search. Sampling a few slices
# of a larger bucket is enough, because unmatched lines fall back to searching the whole bucket.
_TRIAL_WEIGHT, _TRIALS = 32, 8
# Each pass shuffles one row per this many characters, so it uses about as much disk as the text.
_CHARS_PER_ROW, _FEWEST_PASS_ROWS = 80, 2_000_000
_PAIRS_AT_ONCE = 250_000
_LINES_AT_ONCE = 64
_CHARS_AT_ONCE = 500_000
# Small enough for the keys to stay in the CPU cache while they are computed.
_KEYS_PER_BATCH = 32_768
_TRIED_SINGLY, _TRIED_TOGETHER = 12, 512
# The number of candidates checked grows by this factor for each round a line stays unmatched.
_EXPANSION_FACTOR = 6
_CLOSEST_CANDIDATE_SCHEMA = "place binary, earlier binary, gap bigint"
_LINE_STATS_SCHEMA = "length int, tally binary"
_TILE_COLUMNS = ("place", "team", "length", "tally")


def length_bands(tolerance: EditTolerance) -> list[LengthBand]:
    """Return bands covering all line lengths. Generating keys per band reduces peak disk usage."""
    return list(
        pairwise(
            sorted({0, 4 * tolerance.long_chars, 8 * tolerance.long_chars, math.inf})
        )
    )


def reach(tolerance: EditTolerance, band: LengthBand) -> tuple[float, float]:
    """Return inclusive length bounds for a band's lines and any longer lines that may match them."""
    return band[0], band[1] * 100 / (100 - tolerance.percent) + tolerance.max_edits


def window_keys(
    tolerance: EditTolerance, band: LengthBand, lines: pa.ChunkedArray
) -> np.ndarray:
    """Return the window keys to count, flagged by `set_indexed_bit`."""
    key_batches = (
        keys[used]
        for *_, keys, used in _iter_window_keys(tolerance, band, PackedLines(lines))
    )
    return np.concatenate([np.uint64([]), *key_batches])


def make_shared_windows_fn(
    tolerance: EditTolerance, band: LengthBand
) -> Callable[[pa.ChunkedArray, CountLookup], list[pa.Array]]:
    """Return a function that computes each line's shared window keys as `WINDOW_SCHEMA` columns.

    Hot keys, whose buckets exceed one slice, go in `crowded`. The rest go in `encounters`.
    """
    return partial(_compute_shared_windows, tolerance, band, _SLICE_WEIGHT)


def find_near_duplicates(
    first_occurrences: DataFrame,
    load_lines: Callable[[DataFrame], DataFrame],
    tolerance: EditTolerance,
) -> DataFrame:
    """Return the `place` of each input line that matches an earlier line through a shared key.

    `load_lines` must return `place` and `line` for at least the requested places.
    """

    def slice_id(size: str) -> Column:
        return assign_slice(size, _SLICE_WEIGHT, "key", "place")

    def assign_tiles(
        df: DataFrame, is_query: bool, *tile_keys: Column | str
    ) -> DataFrame:
        tile_id = xxhash64("key", *tile_keys).alias("tile")
        return df.select("key", tile_id, lit(is_query).alias("asks"), *_TILE_COLUMNS)

    def load_texts(places: DataFrame) -> DataFrame:
        return materialize_and_clean_shuffle(bloom_prefilter(lines, places, ["place"]))

    def map_in_passes(
        tiles: DataFrame, n_rows: int, map_fn: Callable, schema: str
    ) -> Iterator[DataFrame]:
        """Apply `map_fn` to one hash partition of keys at a time, as larger corpora collide more."""
        n_passes = n_rows // max(n_chars // _CHARS_PER_ROW, _FEWEST_PASS_ROWS) + 1
        for pass_id in range(n_passes):
            pass_tiles = tiles.filter(
                pmod(xxhash64("key"), lit(n_passes)) == pass_id
            ).drop("key")
            sorted_tiles = pass_tiles.repartition("tile").sortWithinPartitions("tile")
            yield sorted_tiles.mapInArrow(partial(map_fn, tolerance), schema)

    n_chars, n_entries = (
        n or 0
        for n in first_occurrences.groupBy().sum("length", "n_encounters").first()
    )
    entries_per_pass = max(n_chars // ENTRY_BYTES, _FEWEST_PASS_ROWS)
    assignments = _assign_buckets(
        first_occurrences,
        find_candidate_buckets(
            first_occurrences, tolerance, n_entries, entries_per_pass
        ),
    )
    lines = load_lines(assignments.select("place"))
    line_stats = with_computed_columns(
        lines, _compute_line_stats, _LINE_STATS_SCHEMA, ["place"], ["line"]
    )
    bucketed_lines = materialize_and_clean_shuffle(
        assignments.join(line_stats.hint("shuffle_hash"), "place")
    )

    # In a cluster of near-duplicates, almost every line matches its closest candidate.
    default_team = lit(0).cast("bigint").alias("team")
    trial_size = min(_TRIAL_WEIGHT, _SLICE_WEIGHT)
    members = bucketed_lines.select(
        "place", default_team, "length", "tally", inline("windows")
    )
    trial_ids = sequence(lit(1), least(ceil(col("weight") / trial_size), lit(_TRIALS)))
    trial_rows = members.withColumn("draw", explode(trial_ids))
    tiles = assign_tiles(
        trial_rows,
        True,
        "draw",
        assign_slice("weight", trial_size, "key", "place", "draw"),
    )
    closest_per_pass = union_all(
        materialize_and_clean_shuffle(
            pass_result.filter(col("earlier") < col("place"))
            .groupBy("place")
            .agg(F.min(struct("gap", "earlier")).alias("best"))
        )
        for pass_result in map_in_passes(
            tiles, trial_rows.count(), _closest, _CLOSEST_CANDIDATE_SCHEMA
        )
    )
    earlier = F.min("best")["earlier"].alias("earlier")
    closest = materialize_and_clean_shuffle(
        closest_per_pass.groupBy("place").agg(earlier)
    )
    pair_lines = load_texts(
        closest.select(explode(array("place", "earlier")).alias("place"))
    )
    text_pairs = lookup(
        lookup(closest, pair_lines, "place"),
        pair_lines.toDF("earlier", "other"),
        "earlier",
    )
    matches = materialize_and_clean_shuffle(
        text_pairs.mapInArrow(partial(_verify_pairs, tolerance), "place binary")
    )

    # Search all candidates for lines that failed verification or only sampled part of a bucket.
    failed = closest.select("place", lit(True).alias("failed"))
    pending_windows = F.filter(
        "windows", lambda window: col("failed") | (window["weight"] > trial_size)
    )
    # Query lines with the same largest bucket form a `team` and share one candidate list.
    largest_bucket = array_max(
        transform("windows", lambda w: array(w["weight"], w["key"]))
    )[1]
    queries = materialize_and_clean_shuffle(
        bucketed_lines.join(matches.hint("shuffle_hash"), "place", "left_anti")
        .join(failed.hint("shuffle_hash"), "place", "left")
        .withColumn("windows", pending_windows)
        .filter(F.size("windows") > 0)
        .select("place", largest_bucket.alias("team"), "length", "tally", "windows")
    )
    if queries.isEmpty():
        return matches
    query_rows = queries.select("place", "team", "length", "tally", inline("windows"))
    buckets = materialize_and_clean_shuffle(
        query_rows.groupBy("key").agg(
            count("*").alias("askers"), F.max("weight").alias("weight")
        )
    )
    query_counts = buckets.drop("weight")
    n_rows = buckets.agg(F.sum("askers") + F.sum("weight")).first()[0]
    query_rows = lookup(query_rows, query_counts, "key").withColumn(
        "met", explode_slices("weight", _SLICE_WEIGHT)
    )
    candidate_rows = lookup(
        bloom_prefilter(members, query_counts, ["key"]), query_counts, "key"
    )
    candidate_rows = candidate_rows.withColumn(
        "met", explode_slices("askers", _SLICE_WEIGHT)
    )
    tiles = assign_tiles(query_rows, True, slice_id("askers"), "met")
    tiles = tiles.union(assign_tiles(candidate_rows, False, "met", slice_id("weight")))
    candidates = union_all(
        materialize_and_clean_shuffle(
            pass_result.groupBy("place")
            .agg(array_distinct(flatten(collect_set("teams"))).alias("teams"))
            .select(explode("teams").alias("team"), "place")
        )
        for pass_result in map_in_passes(
            tiles, n_rows, _prefilter_candidates, "place binary, teams array<bigint>"
        )
    )
    text_tiles = build_candidate_tiles(
        queries.select("team", "place"), candidates, "place", load_texts, _SLICE_WEIGHT
    )
    fallback_matches = text_tiles.mapInArrow(
        partial(_search, tolerance), "place binary"
    )
    return matches.union(materialize_and_clean_shuffle(fallback_matches))


def _assign_buckets(
    first_occurrences: DataFrame, candidate_buckets: DataFrame
) -> DataFrame:
    """Return the `place` of each line that may have a match, with its buckets in `windows`.

    Near-duplicates share many keys, so buckets with the same first line are merged.
    """
    first_place = array_min("places").alias("first")
    slices = materialize_and_clean_shuffle(
        first_occurrences.select("place", inline("crowded"))
        .groupBy("key", assign_slice("weight", _SLICE_WEIGHT, "place").alias("slice"))
        .agg(collect_list("place").alias("places"))
    )
    buckets = candidate_buckets.select(first_place, "places")
    if not slices.isEmpty():
        first_per_key = materialize_and_clean_shuffle(
            slices.groupBy("key").agg(F.min(first_place).alias("first"))
        )
        buckets = buckets.union(
            lookup(slices, first_per_key, "key").select("first", "places")
        )
    members = materialize_and_clean_shuffle(
        buckets.select(
            xxhash64("first").alias("key"), explode("places").alias("place")
        ).distinct()
    )
    bucket_sizes = materialize_and_clean_shuffle(
        members.groupBy("key").agg(count("*").alias("weight"))
    )
    windows = collect_list(struct("key", "weight")).alias("windows")
    return materialize_and_clean_shuffle(
        lookup(members, bucket_sizes, "key").groupBy("place").agg(windows)
    )


def _compute_line_stats(texts: pa.Array) -> list[pa.Array]:
    lines = PackedLines(texts)
    histograms = lines.tallies().view(f"S{HISTOGRAM_BINS}").ravel()
    return [pa.array(lines.lengths, pa.int32()), to_binary_array(histograms)]


def _compute_shared_windows(
    tolerance: EditTolerance,
    band: LengthBand,
    most: int,
    texts: pa.ChunkedArray,
    counts: CountLookup,
) -> list[pa.Array]:
    lines = PackedLines(texts)
    chunks = [(np.int64([]), np.empty(0, WINDOW), np.int64([]))]
    for rows, layout, keys, used in _iter_window_keys(tolerance, band, lines):
        weight = counts(keys)
        shared, is_repeated = _deduplicate_line_keys(
            keys, weight, np.flatnonzero((weight > 1) & used)
        )
        row, column = np.divmod(shared, len(layout.starts))
        row, start = rows[row], layout.starts[column]
        records = np.empty(len(shared), WINDOW)
        records["key"], records["width"] = keys.take(shared), layout.width
        records["start"] = np.where(is_repeated, ANY_POSITION, start)
        records["sequel"] = lines.parities(row, start + layout.size, layout.width)
        chunks.append((row, records, weight.take(shared)))
    row, windows, weight = (
        np.concatenate(column) for column in zip(*chunks, strict=True)
    )
    by_line = row.argsort(kind="stable")
    regular_idx = by_line[weight[by_line] <= most]
    hot_idx = by_line[weight[by_line] > most]
    windows_per_line = np.bincount(row[regular_idx], minlength=len(texts))
    keys = windows["key"][hot_idx]
    hot_keys = pa.StructArray.from_arrays(
        [(keys >> 1).view(np.int64), weight[hot_idx]], ["key", "weight"]
    )
    return [
        pa.array(lines.lengths, pa.int32()),
        to_binary_array(windows.take(regular_idx), windows_per_line),
        pa.array(windows_per_line),
        to_list_array(hot_keys, np.bincount(row[hot_idx], minlength=len(texts))),
    ]


def _deduplicate_line_keys(
    keys: np.ndarray, weight: np.ndarray, cells: np.ndarray
) -> list[np.ndarray]:
    """Return one cell per line and shared key, and whether the key repeats within that line.

    Keys that no other line shares are dropped. The last cell in sort order is kept, which is an
    indexed cell if there is one.
    """
    rows = cells // keys.shape[1]
    order = (keys.take(cells) + 2 * rows.view(np.uint64)).argsort()
    cells, rows = cells[order], rows[order]
    buckets = (keys.take(cells) >> 1).view(np.int64)
    run_ends = np.flatnonzero(np.diff(rows, append=-1) | np.diff(buckets, append=-1))
    run_lengths = np.diff(run_ends, prepend=-1)
    is_shared = weight.take(cells[run_ends]) > run_lengths
    return [cells[run_ends[is_shared]], run_lengths[is_shared] > 1]


def _iter_window_keys(
    tolerance: EditTolerance, band: LengthBand, lines: PackedLines
) -> Iterator[tuple]:
    """Yield (row indices, window layout, key matrix, used-key mask) in batches per length class.

    A line probes its own length class and is indexed in every class that may contain a match.
    """
    lengths = lines.lengths
    limits = tolerance.limit(lengths)
    long_chars = tolerance.long_chars
    low = max(band[0], long_chars - tolerance.max_edits - 1, tolerance.min_chars)
    while low < min(band[1], lengths.max(initial=0) + 1):
        high = min(low + low // 6 + 1, band[1])
        min_length = max(low, long_chars)
        is_probe = (lengths >= low) & (lengths < high)
        is_indexed = (lengths >= min_length) & (lengths - limits < high)
        if len(class_rows := np.flatnonzero(is_probe | is_indexed)):
            width = 100 * min_length // (tolerance.percent * min_length + 100)
            n_segments = (
                int(tolerance.limit(100 * high // (100 - tolerance.percent))) + 1
            )
            layout = WindowLayout(width, n_segments, int(lengths[class_rows].max()))
            seeds = mix64(layout.zones.view(np.uint64) + mix64(np.uint64([low])))
            for rows in _split_into_chunks(
                class_rows, _KEYS_PER_BATCH // len(seeds) + 1
            ):
                keys = lines.window_hashes(rows, layout.starts, layout.size, seeds)
                indexed_mask = layout.indexed((limits[rows] + 1) * is_indexed[rows])
                used = indexed_mask | layout.probed(lengths[rows] * is_probe[rows])
                yield rows, layout, set_indexed_bit(keys, indexed_mask), used
        low = high


def _split_into_chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(rows, range(size, len(rows), size))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `tile` so that no tile spans two batches."""
    remainder: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start:
            yield batch[:last_tile_start]
        remainder = [batch[last_tile_start:]]
    yield from remainder


def _sort_within_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply `_rebatch_by_tile` and sort each tile in corpus order.

    The secondary sort happens here because Spark sorts faster on a single numeric key.
    """
    order = [("tile", "ascending"), ("place", "ascending"), ("asks", "descending")]
    return (batch.sort_by(order) for batch in _rebatch_by_tile(batches))


class _TileBatch:
    """A batch of complete tiles, each sorted in corpus order."""

    def __init__(self, tolerance: EditTolerance, batch: pa.RecordBatch):
        tile_ids = batch["tile"].to_numpy()
        self._length = batch["length"].to_numpy()
        packed = b"".join(batch["tally"].to_numpy(zero_copy_only=False))
        self._tallies = np.frombuffer(packed, np.int8).reshape(-1, HISTOGRAM_BINS)
        self._limits = tolerance.limit(self._length)
        self.top = np.searchsorted(tile_ids, tile_ids)

    def pairs(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each of `rows` with every preceding row in its tile, yielding the pairs in chunks."""
        tile_starts = self.top[rows]
        n_preceding = rows - tile_starts
        chunk_starts = np.flatnonzero(
            np.diff(sizes_to_offsets(n_preceding)[:-1] // _PAIRS_AT_ONCE, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(rows)]):
            sizes = n_preceding[start:end]
            yield np.repeat(rows[start:end], sizes), concat_ranges(
                tile_starts[start:end], sizes
            )

    def close(
        self, one: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and gaps of the pairs that pass the length and histogram filters."""
        length_diff = self._length[one] - self._length[other]
        longer_rows = np.where(length_diff > 0, one, other)
        limit = self._limits[longer_rows]
        eligible = np.flatnonzero(abs(length_diff) <= limit)
        histogram_diff = self._tallies.take(one[eligible], 0) - self._tallies.take(
            other[eligible], 0
        )
        gap = abs(histogram_diff).view(np.uint8).sum(1, np.int64) + abs(
            length_diff[eligible]
        )
        within_limit = gap <= 2 * limit[eligible]
        return eligible[within_limit], gap[within_limit]


def _closest(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _sort_within_tiles(batches):
        tiles = _TileBatch(tolerance, batch)
        for left, right in tiles.pairs(np.arange(len(batch))):
            close_idx, gap = tiles.close(left, right)
            left, right = left[close_idx], right[close_idx]
            order = np.lexsort((gap, left))
            best_idx = order[np.diff(left[order], prepend=-1) > 0]
            places = (batch["place"].take(side[best_idx]) for side in (left, right))
            yield pa.record_batch(
                [*places, gap[best_idx]], names=["place", "earlier", "gap"]
            )


def _prefilter_candidates(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `place` of each line that may match a query, with the `teams` of those queries.

    Each line is compared with a team's queries in reverse order, up to the first possible match.
    """
    for batch in _sort_within_tiles(batches):
        tiles = _TileBatch(tolerance, batch)
        team_ids = batch["team"].to_numpy()
        queries = np.flatnonzero(batch["asks"].to_numpy(zero_copy_only=False))
        queries = queries[np.lexsort((team_ids[queries], tiles.top[queries]))]
        same_team_idx = np.flatnonzero(
            np.diff(team_ids[queries]) | np.diff(tiles.top[queries]) == 0
        )
        previous_query = np.full(len(batch), -1)
        previous_query[queries[same_team_idx + 1]] = queries[same_team_idx]
        is_candidate = np.ones(len(batch), bool)
        is_candidate[queries] = False

        for left, right in tiles.pairs(np.delete(queries, same_team_idx)):
            may_match = np.zeros(len(left), bool)
            pending = np.flatnonzero(is_candidate[right])
            while len(pending):
                close_idx, _ = tiles.close(left[pending], right[pending])
                may_match[pending[close_idx]] = True
                pending = np.delete(pending, close_idx)
                left[pending] = previous_query[left[pending]]
                pending = pending[left[pending] > right[pending]]
            candidate_rows, sizes = np.unique(right[may_match], return_counts=True)
            teams = to_list_array(
                team_ids[left[may_match]][right[may_match].argsort(kind="stable")],
                sizes,
            )
            yield pa.record_batch(
                {"place": batch["place"].take(candidate_rows), "teams": teams}
            )


def _verify_pairs(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pa.concat_arrays([batch["line"], batch["other"]])
        rows = np.arange(len(batch))
        is_match = _near(tolerance, lines, rows, rows + len(batch))
        yield pa.record_batch({"place": batch["place"].filter(is_match).unique()})


def _near(
    tolerance: EditTolerance, lines: pa.Array, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs within the edit threshold, batching pairs of similar length."""
    lengths = pc.utf8_length(lines).to_numpy()
    max_lengths = np.maximum(lengths[one], lengths[other])
    is_match = np.zeros(len(max_lengths), bool)
    length_classes = np.floor(2 * np.log2(max_lengths))
    for class_rows in (
        np.flatnonzero(length_classes == class_id)
        for class_id in np.unique(length_classes)
    ):
        for rows in _split_into_chunks(
            class_rows, _CHARS_AT_ONCE // max_lengths[class_rows[0]] + 1
        ):
            texts = (lines.take(side[rows]).to_pylist() for side in (one, other))
            is_match[rows] = _pairs_within_distance(
                list(map(differing_parts, *texts)), tolerance.limit(max_lengths[rows])
            )
    return is_match


def _pairs_within_distance(
    pairs: list[tuple[str, str]], limits: np.ndarray
) -> np.ndarray:
    lengths = np.array([max(len(left), len(right)) for left, right in pairs])
    is_match = lengths <= limits
    [unresolved] = (~is_match).nonzero()
    for rows in _split_into_chunks(
        unresolved[lengths[unresolved].argsort()], _TRIED_TOGETHER
    ):
        left_texts, right_texts = (
            [pairs[row][side] for row in rows] for side in (0, 1)
        )
        if len(rows) > _TRIED_SINGLY:
            is_match[rows] = batch_within_distance(
                left_texts, right_texts, limits[rows]
            )
        else:
            is_match[rows] = list(
                map(within_distance, left_texts, right_texts, limits[rows].tolist())
            )
    return is_match


def _search(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `place` of each query line that matches a preceding candidate in its tile."""
    for batch in _rebatch_by_tile(batches):
        lines, matched = batch["line"], np.zeros(len(batch), bool)
        pending, top_k = dict(_iter_ranked_candidates(tolerance, batch)), 1
        while pending := {
            query: ranked
            for query, ranked in pending.items()
            if len(ranked) and not matched[query]
        }:
            candidates = [ranked[:top_k] for ranked in pending.values()]
            left = np.repeat(list(pending), list(map(len, candidates)))
            right = np.concatenate(candidates)
            matched[left[_near(tolerance, lines, left, right)]] = True
            pending, top_k = {
                query: ranked[top_k:] for query, ranked in pending.items()
            }, top_k * _EXPANSION_FACTOR
        yield pa.record_batch({"place": batch["place"].filter(matched)})


def _iter_ranked_candidates(
    tolerance: EditTolerance, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query row with the preceding candidate rows that may match, most similar first."""
    tile_ids, is_query, is_candidate = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "asks", "offered")
    )
    lengths = pc.utf8_length(batch["line"]).to_numpy()
    line_limits = tolerance.limit(lengths)
    chunks = _split_into_chunks(np.arange(len(batch)), _LINES_AT_ONCE)
    bigram_counts = np.concatenate(
        [PackedLines(batch["line"].take(rows)).pair_counts() for rows in chunks]
    )
    [queries] = is_query.nonzero()
    for query, tile_start in zip(
        queries.tolist(), tile_ids.searchsorted(tile_ids[queries]), strict=True
    ):
        limits = np.maximum(line_limits[tile_start:query], line_limits[query])
        length_ok = abs(lengths[tile_start:query] - lengths[query]) <= limits
        [eligible] = (length_ok & is_candidate[tile_start:query]).nonzero()
        gaps = (
            abs(bigram_counts.take(tile_start + eligible, 0) - bigram_counts[query])
            .view(np.uint8)
            .sum(1, np.int32)
        )
        order = gaps.argsort()
        yield query, tile_start + eligible[order[(gaps <= 4 * limits[eligible])[order]]]
