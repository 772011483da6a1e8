"""Detect documents that contain a benchmark item, regardless of document length.

The metric is containment: the fraction of an item's word shingles present in a document. Standard
MinHash estimates Jaccard similarity, which tends to zero as the document grows. Following LSH
Ensemble (Zhu et al., 2016), items are partitioned by size and each partition is tuned separately:

- An item's sketch is its `k` smallest hashes. `k` is one more than the number of missing shingles
  allowed for the largest size in the partition, which guarantees no false negatives.
- A document's sketch is all its hashes up to the maximum in the partitions whose items are small
  enough to fit in it. The sketch grows with the document, so overlap with an item is not diluted.

Candidate pairs with enough sketch overlap are then verified by comparing the exact shingle text.
Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollcall.llm.expressions import window_text, word_windows
from rollcall.llm.tables import BENCHMARK, read_documents, text_digest, text_or_empty
from rollcall.operators.frames import (
    TASK_BYTES,
    estimate_size_bytes,
    create_small_df,
    union_all,
)
from rollcall.operators.joins import lookup, lookup_list, bloom_prefilter
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_table

_WORD = r"[\p{L}\p{M}\p{N}]+"
_PARTITION_RATIO = 1.25
# Shingles shared by more items than this, such as prompt text, are ranked last for sketching.
_COMMON_SHINGLE_ITEM_THRESHOLD = 32


@dataclass(frozen=True)
class ContainmentConfig:
    """Shingle width in `words`, and the minimum `percent` of an item's shingles a text must have."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def may_lack(self, size: Column) -> Column:
        return floor(size * (100 - self.percent) / 100)


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the benchmark `matches` for each input row.

    Each match has an `item_id` and its `containment`. Words are lowercased runs of letters and
    digits, so punctuation and line breaks are ignored. An item shorter than one shingle must appear
    in full. Texts and items that are null or have no words never match. Duplicate rows and rows
    with null ids each get the result for their text, and duplicate items are listed once. Other
    columns are dropped.
    """
    match = struct("item_id", "containment")
    by_digest = _find_contained_items(docs_df, items_df, config).groupBy("digest")
    matches_df = materialize(
        by_digest.agg(sort_array(collect_list(match)).alias("matches"))
    )
    keyed_df = docs_df.select("doc_id", text_digest().alias("digest"))
    return lookup(keyed_df, matches_df, "digest", "left").select(
        "doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    contaminated_df = materialize(
        _find_contained_items(docs_df, items_df, config).select("digest").distinct()
    )
    keyed_df = docs_df.select(text_digest().alias("digest"), struct("*").alias("row"))
    return lookup_list(keyed_df, contaminated_df, "digest", "left_anti").select("row.*")


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain most of a benchmark item, and list the matching items."""
    items_df = read_table(spark, data_dir, BENCHMARK)
    matches = col("matches")
    return find_contamination(read_documents(spark, data_dir), items_df).select(
        "doc_id",
        "contaminated",
        F.size(matches).cast("bigint").alias("n_items"),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("containment"),
        array_join(matches["item_id"].cast("array<string>"), ",").alias("items"),
    )


def _find_contained_items(
    docs_df: DataFrame, items_df: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return the text `digest`, `item_id` and `containment` of each verified match."""
    item_shingles_df = materialize(_build_item_shingles(items_df, config))
    item_sketches_df = item_shingles_df.filter("sketched").select(
        "hash", "item", "least_hits"
    )
    # Safe to collect: size bounds grow geometrically, so there are at most a few dozen partitions.
    partitions = (
        item_shingles_df.filter("sketched")
        .groupBy("width", "partition")
        .agg(
            F.max("hash").alias("ceiling"),
            F.min("least_overlap").alias("least_overlap"),
        )
        .collect()
    )
    if not partitions:
        id_type = items_df.schema["item_id"].dataType.simpleString()
        schema = f"digest binary, item_id {id_type}, containment double"
        return create_small_df(docs_df.sparkSession, [], schema)

    widths = sorted({partition.width for partition in partitions})
    texts_df = docs_df.select(
        text_digest().alias("digest"), text_or_empty().alias("text")
    )
    doc_sketches_df = union_all(
        _build_document_sketches(texts_df, width, partitions) for width in widths
    )
    candidates_df = materialize(
        _join_sketches(doc_sketches_df, item_sketches_df)
        .groupBy("digest", "item", "least_hits")
        .count()
        .filter(col("count") >= col("least_hits"))
        .select("digest", "item")
    )

    candidate_texts_df = bloom_prefilter(texts_df, candidates_df, ["digest"])
    doc_shingles_df = union_all(
        _explode_shingles(candidate_texts_df, width, "digest") for width in widths
    )
    doc_shingles_df = (
        bloom_prefilter(doc_shingles_df, item_shingles_df, ["hash"])
        .select("digest", "shingle")
        .distinct()
    )
    target_shingles_df = item_shingles_df.select(
        "item", "shingle", "size", "least_overlap"
    )
    verified_df = (
        lookup_list(candidates_df, target_shingles_df, "item")
        .join(doc_shingles_df, ["digest", "shingle"], "left_semi")
        .groupBy("digest", "item", "size", "least_overlap")
        .count()
        .filter(col("count") >= col("least_overlap"))
    )
    item_ids_df = materialize(
        items_df.select(text_digest().alias("item"), "item_id").distinct()
    )
    containment = (col("count") / col("size")).alias("containment")
    return lookup_list(verified_df, item_ids_df, "item").select(
        "digest", "item_id", containment
    )


def _join_sketches(
    doc_sketches_df: DataFrame, item_sketches_df: DataFrame
) -> DataFrame:
    """Join sketches on `hash`, prefiltering to reduce the shuffle when the item side is large."""
    if estimate_size_bytes(item_sketches_df) > TASK_BYTES:
        doc_sketches_df = materialize(
            bloom_prefilter(doc_sketches_df, item_sketches_df, ["hash"])
        )
    return lookup_list(doc_sketches_df, item_sketches_df, "hash")


def _tokenize_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)


def _explode_shingles(texts_df: DataFrame, width: int, key: str) -> DataFrame:
    """Return one row per `width`-word shingle, with the text's shingle count in `runs`."""
    words, window = col("words"), col("window")
    return (
        texts_df.select(key, _tokenize_words().alias("words"))
        .select(key, words, (F.size(words) - (width - 1)).alias("runs"))
        .select(key, "runs", explode(word_windows(words, width)).alias("window"))
        .withColumns({"hash": xxhash64(window), "shingle": window_text(window, width)})
        .drop("window")
    )


def _build_item_shingles(items_df: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return the distinct shingles of each `item`, with its size partition and a `sketched` flag."""
    texts_df = items_df.select(text_digest().alias("item"), "text")
    shingle_width = least(F.size(_tokenize_words()), lit(config.words))
    shingles_by_width = (
        _explode_shingles(texts_df.filter(shingle_width == n), n, "item").withColumn(
            "width", lit(n)
        )
        for n in range(1, config.words + 1)
    )
    shingles_df = materialize(union_all(shingles_by_width).distinct())
    common_shingles_df = (
        shingles_df.groupBy("hash")
        .count()
        .filter(col("count") > _COMMON_SHINGLE_ITEM_THRESHOLD)
    )

    size = col("size")
    item_window = Window.partitionBy("item")
    max_size = greatest(size, floor(F.pow(lit(_PARTITION_RATIO), "partition")))
    sketch_size = least(config.may_lack(max_size) + 1, size)
    rank = row_number().over(item_window.orderBy(asc_nulls_first("count"), "hash"))
    return (
        lookup_list(shingles_df, materialize(common_shingles_df), "hash", "left")
        .withColumn("size", count("*").over(item_window))
        .withColumn("partition", ceil(log(_PARTITION_RATIO, size)))
        .withColumns(
            {
                "sketched": rank <= sketch_size,
                "least_hits": sketch_size - config.may_lack(size),
                "least_overlap": size - config.may_lack(size),
            }
        )
        .drop("count", "runs")
    )


def _build_document_sketches(
    texts_df: DataFrame, width: int, partitions: list[Row]
) -> DataFrame:
    """Return each text's hashes up to the maximum of the partitions it is long enough to match."""
    hash_thresholds = [
        when(col("runs") >= partition.least_overlap, partition.ceiling)
        for partition in sorted(partitions, key=lambda partition: -partition.ceiling)
        if partition.width == width
    ]
    sketches_df = _explode_shingles(texts_df, width, "digest").filter(
        col("hash") <= coalesce(*hash_thresholds)
    )
    return sketches_df.select("digest", "hash")
