"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are removed first. The distinct lines are then self-joined on segment keys: each
line is indexed by its own segments and probes the indexes for equal and slightly shorter lengths.
Only lines that share a key become candidates, and they are compared within their bucket, so
candidate pairs are never materialized as rows. `long_lines` handles lines long enough for the edit
distance threshold to scale with their length.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollcall.llm import long_lines
from rollcall.llm.counting import (
    CountLookup,
    compute_distinct_text_features,
    set_indexed_bit,
)
from rollcall.llm.edits import PackedLines, EditTolerance, probes, within_distance
from rollcall.llm.expressions import is_blank, let, indices_where
from rollcall.llm.places import placed_lines
from rollcall.llm.tables import (
    ROW_KEY_BYTES,
    materialize_and_clean_shuffle,
    read_documents,
    row_key,
    text_or_empty,
)
from rollcall.llm.tasks import to_list_array, ship_library, iter_sorted_groups
from rollcall.operators.joins import lookup, bloom_prefilter

# Buckets with more lines than this are split into slices and compared one tile at a time.
_SLICE_LINES = 2048
_DISTINCT_LINES_SCHEMA = (
    "line string, sketch_a bigint, sketch_b bigint,"
    " buckets array<struct<key: bigint, indexed: boolean, lines: bigint>>,"
    f" {long_lines.WINDOW_SCHEMA}"
)
_TILE_COLUMNS = ("place", "line", "sketch_a", "sketch_b", "indexed")


def dedup_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove lines from `text` that duplicate an earlier line, and add two removal counts.

    Lines are ordered by the integer `doc_id` (nulls last), then by position in the text. Leading
    and trailing whitespace is ignored, and blank lines are always kept. `n_exact_lines` and
    `n_near_lines` count the exact and near duplicates removed, overwriting any existing columns
    with those names. All rows and all other columns are preserved, and null text stays null. Rows
    with the same ID and text are treated as one document and get the same result; different texts
    with the same ID are ordered deterministically.
    """
    ship_library(docs.sparkSession)
    keyed = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    bands = long_lines.length_bands(tolerance)
    sizes = _band_bytes(keyed, [long_lines.reach(tolerance, band) for band in bands])
    # Process the largest band first, before results from other bands take up disk space.
    bands_by_size = sorted(zip(bands, sizes, strict=True), key=lambda pair: -pair[1])
    band_dfs = (
        _distinct_lines(keyed, size, tolerance, band)
        for band, size in bands_by_size
        if size or band == bands[0]
    )
    first_occurrences = reduce(lambda acc, df: acc.union(df), band_dfs)
    short_matches = _find_near_duplicates(
        first_occurrences.drop("length", "encounters", "crowded"), tolerance.max_edits
    )
    long_matches = long_lines.find_near_duplicates(
        first_occurrences, partial(_lookup_lines, keyed), tolerance
    )
    return _rebuild_documents(
        docs,
        first_occurrences.filter("in_band").select("place"),
        short_matches.union(long_matches),
    )


def drop_repeated_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Apply `dedup_lines`, keeping the input columns and dropping rows that it made blank."""
    deduped = dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("whole")), tolerance
    )
    had_duplicates = col("n_exact_lines") + col("n_near_lines") > 0
    remaining = deduped.filter(~had_duplicates | col("text").rlike(r"\S"))
    updated_row = col("whole").withField("text", col("text"))
    return remaining.select(updated_row.alias("row")).select("row.*")


def run_deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents in the corpus."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _band_bytes(
    keyed: DataFrame, length_ranges: list[tuple[float, float]]
) -> list[int]:
    """Return the total size in bytes of the lines in each inclusive length range."""

    def sum_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in (placed_lines(docs)["line"] for docs in batches):
            lengths, sizes = (
                pc.utf8_length(lines).to_numpy(),
                pc.binary_length(lines).to_numpy(),
            )
            sums = [
                sizes[(lengths >= low) & (lengths <= high)].sum()
                for low, high in length_ranges
            ]
            yield pa.record_batch(
                {"band": np.arange(len(sums)), "size": np.int64(sums)}
            )

    partial_sums = keyed.mapInArrow(sum_bytes, "band bigint, size bigint")
    totals = dict(partial_sums.groupBy("band").sum("size").collect())
    return [totals.get(band, 0) for band in range(len(length_ranges))]


def _distinct_lines(
    keyed: DataFrame,
    total_bytes: int,
    tolerance: EditTolerance,
    band: long_lines.LengthBand,
) -> DataFrame:
    """Return each line's first position (`place`), shared keys and `in_band` length flag."""
    find_shared_windows = long_lines.make_shared_windows_fn(tolerance, band)

    def extract_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
        lines = placed_lines(docs, *long_lines.reach(tolerance, band))
        return lines.rename_columns(["tag", "text"])

    def compute_keys(texts: pa.ChunkedArray) -> np.ndarray:
        segment_keys = _segment_keys(tolerance, texts)
        is_indexed = np.arange(segment_keys.shape[1]) <= tolerance.max_edits
        return np.append(
            set_indexed_bit(segment_keys, is_indexed),
            long_lines.window_keys(tolerance, band, texts),
        )

    def compute_features(texts: pa.ChunkedArray, counts: CountLookup) -> list[pa.Array]:
        return _shared_buckets(tolerance, texts, counts) + find_shared_windows(
            texts, counts
        )

    return materialize_and_clean_shuffle(
        compute_distinct_text_features(
            keyed,
            total_bytes,
            compute_keys,
            compute_features,
            _DISTINCT_LINES_SCHEMA,
            extract_lines,
        )
        .withColumnRenamed("tag", "place")
        .withColumn("in_band", col("length") < band[1])
        .drop("text_id")
    )


def _lookup_lines(keyed: DataFrame, places: DataFrame) -> DataFrame:
    """Return the distinct `placed_lines` at `places`, plus any Bloom filter false positives."""
    row_keys = places.select(substring("place", 1, ROW_KEY_BYTES).alias("row"))
    candidate_docs = bloom_prefilter(keyed, row_keys, ["row"])
    lines = candidate_docs.mapInArrow(
        partial(map, placed_lines), "place binary, line string"
    )
    return materialize_and_clean_shuffle(
        bloom_prefilter(lines, places, ["place"]).distinct()
    )


def _fixed_limit_indices(
    tolerance: EditTolerance, lines: pa.ChunkedArray
) -> np.ndarray:
    lengths = pc.utf8_length(lines).to_numpy()
    return np.flatnonzero(
        (lengths >= tolerance.min_chars) & (lengths < tolerance.long_chars)
    )


def _segment_keys(tolerance: EditTolerance, lines: pa.ChunkedArray) -> np.ndarray:
    return PackedLines(lines.take(_fixed_limit_indices(tolerance, lines))).segment_keys(
        tolerance.max_edits
    )


def _shared_buckets(
    tolerance: EditTolerance, lines: pa.ChunkedArray, counts: CountLookup
) -> list[pa.Array]:
    """Return each line's text, sketches and shared buckets. Text is null if it shares no key."""
    keys = _segment_keys(tolerance, lines)
    key_counts = counts(keys)
    row, probe = np.nonzero(key_counts > 1)
    buckets = pa.StructArray.from_arrays(
        [
            keys[row, probe].view(np.int64),
            probe <= tolerance.max_edits,
            key_counts[row, probe],
        ],
        ["key", "indexed", "lines"],
    )
    buckets_per_line = np.bincount(
        _fixed_limit_indices(tolerance, lines)[row], minlength=len(lines)
    )
    sketches = np.zeros((2, len(lines)), np.uint64)
    sketches[:, buckets_per_line > 0] = PackedLines(
        lines.filter(buckets_per_line > 0)
    ).sketches()
    candidate_lines = lines.take(
        pa.array(np.arange(len(lines)), mask=buckets_per_line == 0)
    )
    return [
        candidate_lines,
        *sketches.view(np.int64),
        to_list_array(buckets, buckets_per_line),
    ]


def _find_near_duplicates(first_occurrences: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each near duplicate of an earlier line, possibly more than once."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "place")
        return materialize_and_clean_shuffle(
            sorted_tiles.mapInArrow(
                partial(_verify_candidates, max_edits), "place binary"
            )
        )

    def assign_slice(count_col: str) -> Column:
        return pmod(xxhash64("key", "place"), ceil(col(count_col) / _SLICE_LINES))

    def explode_slices(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / _SLICE_LINES) - 1))

    def assign_tiles(
        df: DataFrame, is_query: bool, *slice_cols: Column | str
    ) -> DataFrame:
        tile_id = xxhash64("key", *slice_cols).alias("tile")
        return df.select(tile_id, lit(is_query).alias("asks"), *_TILE_COLUMNS)

    bucket_rows = first_occurrences.select("*", inline("buckets")).drop("buckets")
    matches = verify_tiles(assign_tiles(bucket_rows, True, assign_slice("lines")))
    skewed_rows = bucket_rows.filter(col("lines") > _SLICE_LINES)
    if skewed_rows.isEmpty():
        return matches

    # In a large near-duplicate cluster, almost every line matches within its own slice. Only the
    # unmatched lines remain queries, and are compared with every slice of the finer-keyed buckets.
    matched = matches.distinct().withColumn("asks", lit(False))
    rekeyed = _rekey_skewed_buckets(
        skewed_rows.join(matched, "place", "left").fillna(True, "asks"), max_edits
    )
    bucket_sizes = (
        rekeyed.groupBy("key")
        .agg(count("*"), count_if("asks"), bool_or("indexed"))
        .toDF("key", "lines", "askers", "indexed")
        .filter(col("indexed") & (col("lines") > 1) & (col("askers") > 0))
    )
    shared_rows = materialize_and_clean_shuffle(
        lookup(
            rekeyed, materialize_and_clean_shuffle(bucket_sizes.drop("indexed")), "key"
        )
    )
    queries = shared_rows.filter("asks").withColumn("met", explode_slices("lines"))
    candidates = shared_rows.withColumn("met", explode_slices("askers"))
    tiles = assign_tiles(queries, True, assign_slice("askers"), "met").union(
        assign_tiles(candidates, False, "met", assign_slice("lines"))
    )
    return matches.union(verify_tiles(tiles))


def _rekey_skewed_buckets(skewed_rows: DataFrame, max_edits: int) -> DataFrame:
    """Recompute segment keys in skewed buckets, excluding each bucket's common prefix and suffix.

    These lines usually share a template, and a common prefix or suffix does not affect edit
    distance.
    """

    def common_prefix_length(text: Column) -> Column:
        chars_equal = zip_with(
            split(F.min(text), ""), split(F.max(text), ""), equal_null
        )
        return array_position(array_append(chars_equal, False), False).cast("int") - 1

    line, prefix_len = col("line"), col("head")
    bucket_flags = skewed_rows.groupBy("key").agg(
        (bool_or("indexed") & bool_or("asks")).alias("live")
    )
    skewed_rows = materialize_and_clean_shuffle(
        lookup(
            skewed_rows,
            materialize_and_clean_shuffle(bucket_flags.filter("live")),
            "key",
        )
    )
    suffix_len = least(
        common_prefix_length(reverse(line)),
        F.min(F.length(line)) - common_prefix_length(line),
    )
    affix_lengths = skewed_rows.groupBy("key").agg(
        common_prefix_length(line).alias("head"), suffix_len.alias("tail")
    )

    length_delta, segment, shift = (col("probe")[i] for i in range(3))
    length = F.length(line) - prefix_len - col("tail") - length_delta
    start, end = (
        (i * length / (max_edits + 1)).cast("int") for i in (segment, segment + 1)
    )
    segment_text = substring(line, prefix_len + start + shift + 1, end - start)
    is_indexed = (length_delta == 0) & (shift == 0)
    return (
        lookup(skewed_rows, materialize_and_clean_shuffle(affix_lengths), "key")
        .withColumn("probe", explode(lit(probes(max_edits).tolist())))
        .filter(length >= 0)
        .withColumns(
            {
                "key": xxhash64("key", length, segment, segment_text),
                "indexed": is_indexed,
            }
        )
        .select("key", "asks", *_TILE_COLUMNS)
    )


def _verify_candidates(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    places = (
        p
        for tile in iter_sorted_groups(batches, "tile")
        for p in _find_tile_matches(tile, max_edits)
    )
    for chunk in batched(places, 10_000):
        yield pa.record_batch({"place": pa.array(set(chunk), pa.binary())})


def _find_tile_matches(tile: pa.RecordBatch, max_edits: int) -> Iterator[bytes]:
    """Yield the `place` of each query that is a near duplicate of an earlier line in the tile."""
    if not tile["indexed"].true_count:
        return
    lines = tile["line"]
    sketch_a, sketch_b = (
        tile[f"sketch_{half}"].to_numpy().view(np.uint64) for half in "ab"
    )
    for i, is_query in enumerate(tile["asks"].to_pylist()):
        if is_query and i:
            hamming_distances = np.bitwise_count(sketch_a[:i] ^ sketch_a[i])
            hamming_distances += np.bitwise_count(sketch_b[:i] ^ sketch_b[i])
            [candidate_indices] = (hamming_distances <= 4 * max_edits).nonzero()
            line = lines[i].as_py()
            candidates = (
                lines[j].as_py()
                for j in candidate_indices[
                    hamming_distances[candidate_indices].argsort()
                ]
            )
            if any(
                other != line and within_distance(line, other, max_edits)
                for other in candidates
            ):
                yield tile["place"][i].as_py()


def _rebuild_documents(
    docs: DataFrame, first_occurrences: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Rebuild each text from its blank lines and `first_occurrences` not in `near_duplicates`."""
    line_index = conv(F.hex(substring("place", ROW_KEY_BYTES + 1, 4)), 16, 10).cast(
        "int"
    )
    indices_by_doc = (
        first_occurrences.withColumn("near", lit(False))
        .union(near_duplicates.withColumn("near", lit(True)))
        .select(
            substring("place", 1, ROW_KEY_BYTES).alias("_row"),
            line_index.alias("at"),
            "near",
        )
        # A document's lines are spread across partitions, so map-side aggregation would save little.
        .repartition("_row")
        .groupBy("_row")
        .agg(
            collect_list(when(~col("near"), col("at"))).alias("_first"),
            collect_set(when(col("near"), col("at"))).alias("_near"),
        )
    )
    first_indices, near_indices = (
        coalesce(indices_by_doc[name], array()) for name in ("_first", "_near")
    )

    def build_result(lines: Column, blank_indices: Column) -> Column:
        kept_indices = sort_array(
            concat(blank_indices, array_except(first_indices, near_indices))
        )
        return struct(
            array_join(transform(kept_indices, lambda i: lines[i]), "\n").alias("text"),
            (F.size(lines) - F.size(blank_indices) - F.size(first_indices))
            .cast("bigint")
            .alias("n_exact_lines"),
            F.size(near_indices).cast("bigint").alias("n_near_lines"),
        )

    def filter_lines(lines: Column) -> Column:
        blank_indices = indices_where(lines, lambda line, _: is_blank(line))
        return let(blank_indices, lambda indices: build_result(lines, indices))

    joined = docs.join(
        indices_by_doc.hint("shuffle_hash"), row_key() == indices_by_doc["_row"], "left"
    ).select(
        struct(docs["*"]).alias("given"), let(_split_lines(), filter_lines).alias("new")
    )
    original, result = col("given"), col("new")
    updated_row = (
        original.withField("text", when(original["text"].isNotNull(), result["text"]))
        .withField("n_exact_lines", result["n_exact_lines"])
        .withField("n_near_lines", result["n_near_lines"])
    )
    return joined.select(updated_row.alias("row")).select("row.*")
