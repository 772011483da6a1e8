"""Exact Jaccard join on word shingles using vertical partitioning, and near-duplicate grouping.

Shingles are ordered globally, rarest first, and the ordering is partitioned into fragments. Each
document is split into one segment per fragment. The overlap of two documents is computed
independently in each fragment, and the partial overlaps are summed per pair (Rong et al., "Fast and
scalable distributed set similarity joins for big data analytics", 2017).

Two documents can only match if they share one of their rarest shingles, their *prefix*. In a large
cluster of near-duplicates every pair does, so candidates are verified in two passes. The first
compares each document with the most typical documents containing its prefix shingles, which
connects such a cluster with linear work. The second checks every pair that could still connect two
different groups, so no link between groups is missed. Pairs that share a hot prefix shingle are
filtered in tiles before being materialized. Use `jaccard_join` to get the matching pairs
themselves, including those within a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    octet_length,
    posexplode,
    row_number,
    size,
    stack,
    struct,
    when,
    zeroifnull,
)

from rollcall.llm.counting import (
    CountLookup,
    compute_distinct_text_features,
    set_indexed_bit,
)
from rollcall.llm.tables import (
    materialize_and_clean_shuffle,
    read_documents,
    row_key,
    text_digest,
    text_or_empty,
)
from rollcall.llm.tasks import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    iter_sorted_groups,
)
from rollcall.llm.tiles import build_candidate_tiles
from rollcall.llm.words import Words, mix64
from rollcall.operators.components import connected_components
from rollcall.operators.joins import lookup
from rollcall.operators.ranking import top_n_per_key

# A shingle's global sort key is the bit length of its frequency, followed by its hash.
# A fragment is a range of sort keys with the same bit length and the same top two hash bits.
_HASH_BITS = 57
_FRAGMENT_SHIFT = _HASH_BITS - 2
_SETS_SCHEMA = (
    "size bigint, shared bigint, typicality double, prefix array<bigint>,"
    " segments array<struct<fragment: bigint, shingles: array<bigint>>>"
)
_PAIRS_SCHEMA = "one bigint, other bigint, sizes bigint"
# The first pass is only an optimization: the second pass checks whatever it skips.
_HUBS_PER_TEXT = 2
# A prefix shingle that occurs in more texts than this is a hot key.
_CROWD = 32
_TILE_TEXTS = 2048
_SHINGLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard index of their `words`-word shingles is at least `percent`."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of a Jaccard join, with exact duplicates represented by their lowest id.

    `links` has one row per matching pair of distinct texts: `doc_id`, `other_id`, `overlap` and
    `jaccard`. `members` has each input row's `doc_id`, the `representative` of its text,
    `n_shingles`, and `n_links`, the number of other rows it matches, including exact duplicates.
    """

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all matching pairs of distinct texts, handling edge cases like `near_duplicate_groups`.

    Exact duplicates add no pairs, but the pair count is quadratic in the size of a near-duplicate
    cluster. If only the groups are needed, `near_duplicate_groups` avoids enumerating those pairs.
    """
    rows, sets = _build_rows_and_sets(docs, likeness)
    duplicate_counts = rows.groupBy("tag").agg(
        F.min("doc_id").alias("representative"), count("*").alias("copies")
    )
    texts = materialize_and_clean_shuffle(
        sets.select("tag", "text_id", "size").join(duplicate_counts, "tag")
    )

    singletons = sets.filter(col("shared") > 0).withColumn("group", col("text_id"))
    pairs = materialize_and_clean_shuffle(
        _pairs_across_groups(singletons, likeness.percent, spanning=False)
    )
    links = materialize_and_clean_shuffle(_links(pairs, singletons, likeness.percent))
    for side in ("one", "other"):
        representatives = texts.select("text_id", "representative", "copies")
        links = materialize_and_clean_shuffle(
            lookup(
                links, representatives.toDF(side, f"{side}_id", f"{side}_rows"), side
            )
        )

    endpoints = stack(lit(2), "one", "other_rows", "other", "one_rows").alias(
        "text_id", "rows"
    )
    neighbor_counts = (
        links.select(endpoints).groupBy("text_id").agg(F.sum("rows").alias("partners"))
    )
    n_links = when(
        col("size") > 0, col("copies") - 1 + zeroifnull("partners")
    ).otherwise(0)
    text_stats = texts.join(neighbor_counts, "text_id", "left").select(
        "tag",
        "representative",
        col("size").alias("n_shingles"),
        n_links.alias("n_links"),
    )
    members = lookup(
        rows.select("tag", "doc_id"),
        materialize_and_clean_shuffle(text_stats),
        "tag",
        "left",
    )
    ids = array_sort(array("one_id", "other_id"))
    return JaccardJoinResult(
        links.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "overlap", "jaccard"
        ),
        members.drop("tag"),
    )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its component.

    Texts are tokenized on ASCII whitespace, and A to Z are lowercased. A text shorter than the
    shingle width yields one shingle; a null text or one without words yields none and never
    matches. Duplicate rows and ids each get the result for their own text. Rows with a null id are
    matched, but their id is ignored when labelling the component. Other columns are dropped.
    """
    members = _assign_groups(docs, likeness)
    min_ids = materialize_and_clean_shuffle(
        members.groupBy("group").agg(F.min("doc_id").alias("lowest"))
    )
    component = when(col("size") > 0, col("lowest")).otherwise(col("doc_id"))
    return lookup(members, min_ids, "group", "left").select(
        "doc_id", col("size").alias("n_shingles"), component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each of the `near_duplicate_groups`, with all its columns.

    Null ids sort last. Rows with the same id and text are deduplicated even if they have no words.
    """
    empty_text_key = when(col("size") == 0, col("row"))
    rows_to_keep = (
        _assign_groups(docs, likeness)
        .groupBy("group", empty_text_key)
        .agg(F.min("row").alias("row"))
    )
    is_first = row_number().over(Window.partitionBy("row").orderBy(lit(0))) == 1
    return (
        docs.select(row_key().alias("row"), struct("*").alias("whole"))
        .withColumn("once", is_first)
        .filter("once")
        .join(rows_to_keep.hint("shuffle_hash"), "row", "left_semi")
        .select("whole.*")
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard index of at least 75% on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def _assign_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `row` key, shingle set `size` and `group` id."""
    rows, sets = _build_rows_and_sets(docs, likeness)
    grouped = _with_group(sets, _find_linked_components(sets, likeness.percent))
    text_groups = materialize_and_clean_shuffle(grouped.select("tag", "size", "group"))
    return materialize_and_clean_shuffle(
        lookup(rows, text_groups, "tag", "left").drop("tag", "bytes")
    )


def _build_rows_and_sets(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return row metadata and the shingle set of each distinct text, with `tag` as the join key."""
    key_columns = "doc_id", row_key().alias("row"), text_digest().alias("tag")
    rows = materialize_and_clean_shuffle(
        docs.select(*key_columns, octet_length(text_or_empty()).alias("bytes"))
    )
    texts = docs.select(text_or_empty().alias("text"), text_digest().alias("tag"))
    sets = compute_distinct_text_features(
        texts,
        rows.agg(F.sum("bytes")).first()[0] or 0,
        lambda batch: set_indexed_bit(_shingle_sets(batch, likeness.words)[0], True),
        partial(_partition_vertically, likeness),
        _SETS_SCHEMA,
    )
    return rows, materialize_and_clean_shuffle(sets)


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    words = Words(texts)
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    # Zero-pad each text so that a short text still produces one full-width shingle.
    starts = words.first_word[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.per_text)] = words.hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        hashes = hashes * 0x9E3779B97F4A7C15 + padded[position : position - width]
    hashes = mix64(hashes[concat_ranges(starts, counts)])

    offsets = sizes_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(sizes_to_offsets(is_first)[offsets])


def _partition_vertically(
    likeness: SimilarityConfig, texts: pa.ChunkedArray, counts: CountLookup
) -> list[pa.Array | np.ndarray]:
    """Sort each text's shingle set in the global order and split it into segments.

    Shingles unique to one text cannot contribute to an overlap and are dropped. A text with too
    many unique shingles cannot match any other text and gets no segments.
    """
    hashes, sizes = _shingle_sets(texts, likeness.words)
    text_idx = np.repeat(np.arange(len(texts)), sizes)
    freq_bits = np.frexp(counts(hashes))[1].astype(np.int64)
    min_overlap = -(-sizes * likeness.percent // 100)
    n_shared = np.bincount(text_idx[freq_bits > 1], minlength=len(texts))
    n_shared[n_shared < min_overlap] = 0
    typicality = np.bincount(text_idx, freq_bits, len(texts)) / np.maximum(sizes, 1)

    keep_mask = (freq_bits > 1) & (n_shared[text_idx] > 0)
    text_idx = text_idx[keep_mask]
    sort_keys = freq_bits[keep_mask] << _HASH_BITS | (
        hashes[keep_mask] >> (64 - _HASH_BITS)
    ).astype(np.int64)
    sort_keys = sort_keys[np.lexsort((sort_keys, text_idx))]

    prefix_sizes = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
    prefixes = to_list_array(
        sort_keys[concat_ranges(sizes_to_offsets(n_shared)[:-1], prefix_sizes)],
        prefix_sizes,
    )
    fragments = sort_keys >> _FRAGMENT_SHIFT
    segment_starts = np.flatnonzero(
        np.diff(text_idx, prepend=-1) | np.diff(fragments, prepend=-1)
    )
    segments = pa.StructArray.from_arrays(
        [
            fragments[segment_starts],
            to_list_array(sort_keys, np.diff(segment_starts, append=len(sort_keys))),
        ],
        ["fragment", "shingles"],
    )
    segments_per_text = np.bincount(text_idx[segment_starts], minlength=len(texts))
    return [
        sizes,
        n_shared,
        typicality,
        prefixes,
        to_list_array(segments, segments_per_text),
    ]


def _find_linked_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the id (`node`) and connected `component` of each text that matches another."""
    sets = sets.filter(col("shared") > 0)
    hub_pairs = materialize_and_clean_shuffle(
        _pairs_with_hubs(_postings(sets, percent))
    )
    links = materialize_and_clean_shuffle(
        _links(hub_pairs, sets, percent).select("one", "other")
    )
    groups = materialize_and_clean_shuffle(connected_components(links))

    cross_group_pairs = _pairs_across_groups(
        _with_group(sets, groups), percent, spanning=True
    )
    new_pairs = materialize_and_clean_shuffle(
        cross_group_pairs.join(hub_pairs, ["one", "other"], "left_anti")
    )
    if new_pairs.isEmpty():
        return groups
    new_links = materialize_and_clean_shuffle(
        _links(new_pairs, sets, percent).select("one", "other")
    )
    return (
        groups if new_links.isEmpty() else connected_components(groups.union(new_links))
    )


def _with_group(sets: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = sets.join(groups.toDF("text_id", "group"), "text_id", "left")
    return labelled.withColumn("group", coalesce("group", "text_id"))


def _postings(sets: DataFrame, percent: int, *extra_columns: str) -> DataFrame:
    """Build an inverted index with one row per text and prefix `shingle`.

    If this is the first shingle the text shares with another, the overlap is bounded by the
    shingles from that position on. `reach` is the resulting upper bound on the other text's size.
    """
    max_overlap = col("shared") - col("position")
    max_match_size = floor(max_overlap * (100 + percent) / percent) - col("size")
    return sets.select("*", posexplode("prefix").alias("position", "shingle")).select(
        "shingle",
        "text_id",
        "size",
        max_match_size.alias("reach"),
        "typicality",
        *extra_columns,
    )


def _pairs_with_hubs(postings: DataFrame) -> DataFrame:
    """Pair each text with the hubs it co-occurs with most often.

    A hub is the text with the highest `typicality` for a given prefix shingle and size class.
    """
    hubs = (
        postings.groupBy("shingle", floor(log(1.15, "size")))
        .agg(F.max(struct("typicality", "text_id", "size", "reach")).alias("partner"))
        .select("shingle", "partner")
    )
    candidates = _filter_pairs_by_size(
        lookup(postings, materialize_and_clean_shuffle(hubs), "shingle", "left")
    )
    pair_counts = candidates.groupBy(*candidates.columns).count()
    order = [desc("count"), "one", "other"]
    top_pairs = top_n_per_key(pair_counts, ["text_id"], order, _HUBS_PER_TEXT, "place")
    return top_pairs.select("one", "other", "sizes").distinct()


def _pairs_across_groups(sets: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Return candidate pairs across groups; if `spanning`, at least enough to connect the groups.

    Each pair shares a prefix shingle, and at least one side is outside that shingle's largest group.
    """
    postings = _postings(sets, percent, "group")
    group_stats = postings.groupBy("shingle", "group").agg(
        count("*").alias("texts"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    cross_group_shingles = (
        group_stats.groupBy("shingle")
        .agg(
            count("*").alias("groups"),
            F.sum("texts").alias("crowd"),
            max_by("group", "texts").alias("largest"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter((col("groups") > 1) & (col("least_size") <= col("most_reach")))
    )
    size_ok = (col("reach") >= col("least_size")) & (col("size") <= col("most_reach"))
    eligible = materialize_and_clean_shuffle(
        lookup(
            postings,
            materialize_and_clean_shuffle(cross_group_shingles),
            "shingle",
            "left",
        ).filter(size_ok)
    )
    is_query = col("group") != col("largest")
    is_hot_key = col("crowd") > _CROWD
    query_postings = eligible.filter(is_query & ~is_hot_key).select(
        "shingle", struct("text_id", "size", "reach", "group").alias("partner")
    )
    candidates = lookup(eligible.filter(~is_hot_key), query_postings, "shingle")
    pairs = _filter_pairs_by_size(
        candidates.filter(col("group") != col("partner.group"))
    ).drop("text_id")
    if eligible.filter(is_query & is_hot_key).isEmpty():
        return pairs.distinct()
    tiles = _build_hot_key_tiles(
        eligible.filter(is_query & is_hot_key), eligible.filter(is_hot_key), sets
    )
    return pairs.union(
        tiles.mapInArrow(
            partial(_filter_pairs_by_overlap, percent, spanning), _PAIRS_SCHEMA
        )
    ).distinct()


def _build_hot_key_tiles(
    query_postings: DataFrame, postings: DataFrame, sets: DataFrame
) -> DataFrame:
    """Build tiles, batching queries by hottest shingle (`team`) with distinct candidates per team."""
    hottest = F.max(struct("crowd", "shingle")).over(Window.partitionBy("text_id"))
    query_postings = materialize_and_clean_shuffle(
        query_postings.withColumn("team", hottest["shingle"])
    )
    size_bounds = query_postings.groupBy("team", "shingle").agg(
        F.min("size").alias("team_size"), F.max("reach").alias("team_reach")
    )
    candidates = materialize_and_clean_shuffle(
        lookup(postings, materialize_and_clean_shuffle(size_bounds), "shingle")
        .filter((col("size") <= col("team_reach")) & (col("team_size") <= col("reach")))
        .select("team", "text_id")
        .distinct()
    )
    queries = query_postings.select("team", "text_id").distinct()
    flat_sets = sets.select(
        "text_id", "size", "group", flatten("segments.shingles").alias("places")
    )
    return build_candidate_tiles(
        queries, candidates, "text_id", lambda _: flat_sets, _TILE_TEXTS
    )


def _filter_pairs_by_overlap(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each query with one text per other group in its tile that meets the Jaccard threshold."""
    for tile in iter_sorted_groups(batches, "tile"):
        ids, sizes, groups, is_query = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("text_id", "size", "group", "asks")
        )
        queries, pairs = np.flatnonzero(is_query), []
        for query, overlap in zip(
            queries, _compute_overlaps(tile["places"], is_query), strict=True
        ):
            meets_threshold = 100 * overlap >= percent * (
                sizes[query] + sizes - overlap
            )
            neighbors = np.flatnonzero(meets_threshold & (groups != groups[query]))
            matched_groups, first_idx = np.unique(groups[neighbors], return_index=True)
            pairs += (sorted((query, neighbor)) for neighbor in neighbors[first_idx])
            if spanning and len(matched_groups):
                groups = np.where(
                    np.isin(groups, matched_groups), groups[query], groups
                )
        if pairs:
            left, right = np.array(pairs).T
            columns = {
                "one": ids[left],
                "other": ids[right],
                "sizes": sizes[left] + sizes[right],
            }
            yield pa.record_batch(columns)


def _compute_overlaps(sets: pa.ListArray, is_query: np.ndarray) -> np.ndarray:
    """Return each query set's overlap with every set, summed over chunks of the shingle order."""
    set_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, shingle_idx, frequencies = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    keep_mask = (frequencies > 1) & (
        np.bincount(shingle_idx[is_query[set_idx]], minlength=len(frequencies)) > 0
    )
    set_idx = set_idx[keep_mask[shingle_idx]]
    column = sizes_to_offsets(keep_mask)[shingle_idx[keep_mask[shingle_idx]]]
    chunk_idx, column = np.divmod(column, _SHINGLES_PER_CHUNK)

    overlaps = np.zeros((is_query.sum(), len(sets)), np.int64)
    for entries in np.split(chunk_idx.argsort(), np.bincount(chunk_idx).cumsum()[:-1]):
        incidence = np.zeros(
            (len(sets), column[entries].max(initial=0) + 1), np.float32
        )
        incidence[set_idx[entries], column[entries]] = 1
        overlaps += (incidence[is_query] @ incidence.T).astype(np.int64)
    return overlaps


def _filter_pairs_by_size(candidates: DataFrame) -> DataFrame:
    """Keep the (`text_id`, `partner`) pairs whose set sizes allow a match, excluding self-pairs."""
    partner = col("partner")
    size_ok = (col("size") <= partner["reach"]) & (partner["size"] <= col("reach"))
    return candidates.filter(size_ok & (col("text_id") != partner["text_id"])).select(
        "text_id",
        least("text_id", partner["text_id"]).alias("one"),
        greatest("text_id", partner["text_id"]).alias("other"),
        (col("size") + partner["size"]).alias("sizes"),
    )


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return pairs that meet the threshold, with `overlap` (summed over fragments) and `jaccard`."""
    sides = pairs.withColumn("text_id", explode(array("one", "other")))
    segments = lookup(sides, sets.select("text_id", "segments"), "text_id", "left")
    segment_pair = col("both")
    partial_overlaps = (
        segments.select("one", "other", "sizes", inline("segments"))
        .repartition("one", "other", "fragment")
        .groupBy("one", "other", "sizes", "fragment")
        .agg(collect_list("shingles").alias("both"))
        .filter(size(segment_pair) == 2)
        .withColumn("overlap", size(array_intersect(segment_pair[0], segment_pair[1])))
    )
    overlap = col("overlap")
    union = col("sizes") - col("overlap")
    return (
        partial_overlaps.groupBy("one", "other", "sizes")
        .agg(F.sum(overlap).alias("overlap"))
        .filter(100 * overlap >= percent * union)
        .select("one", "other", overlap, (overlap / union).alias("jaccard"))
    )
