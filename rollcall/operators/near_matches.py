"""Exact similarity join for strings within edit distance 1, without a cross join.

Two strings match if and only if they share a prefix and a suffix with at most one code point
between them in each. Each string gets one signature per split position and one per deleted code
point, so an equi-join on signatures finds every match with very few false positives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_xor,
    char_length,
    col,
    concat,
    explode,
    levenshtein,
    lit,
    posexplode,
    sha2,
    split,
    unhex,
    xxhash64,
)

from rollcall.operators.frames import shuffle_partitions


def match_within_one_edit(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return all (`text`, `candidate`) pairs whose Levenshtein distance, `edits`, is 0 or 1.

    Each input must have one column of distinct strings. Cost is linear in their total length.
    """
    texts_df = texts_df.toDF("text").withColumn("text_id", _digest("text"))
    candidates_df = candidates_df.toDF("candidate").withColumn(
        "candidate_id", _digest("candidate")
    )
    # Force sort-merge joins: Spark sizes the signatures by their source and would broadcast them.
    return (
        _build_signatures(texts_df, "text", "text_id")
        .join(
            _build_signatures(candidates_df, "candidate", "candidate_id").hint("merge"),
            "signature",
        )
        .select("text_id", "candidate_id")
        .distinct()
        .join(texts_df.hint("merge"), "text_id")
        .join(candidates_df.hint("merge"), "candidate_id")
        .select("text", "candidate", levenshtein("text", "candidate", 1).alias("edits"))
        .filter(col("edits") >= 0)
    )


def _digest(text_col: str) -> Column:
    """Hash a string to a fixed-size ID, so signature rows don't carry the full text."""
    return unhex(sha2(text_col, 224))


def _build_signatures(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Build the split and deletion signatures of each string.

    Prefix code points are hashed with their offset from the start, and suffix code points with
    their offset from the end. Hashes are XORed, so cumulative XORs give all signatures in one pass.
    """
    # Append a sentinel so the split after the last code point needs no special case.
    code_points = split(concat(text_col, lit("$")), "")
    hashed_df = (
        df.repartition(shuffle_partitions(df.sparkSession), id_col)
        .select(
            id_col,
            char_length(text_col).alias("length"),
            code_points.alias("code_points"),
        )
        .select(
            id_col, "length", posexplode("code_points").alias("place", "code_point")
        )
        .select(
            id_col,
            "place",
            xxhash64("place", "code_point").alias("in_head"),
            xxhash64(col("place") - col("length") - 1, "code_point").alias("in_tail"),
        )
    )
    running_window = Window.partitionBy(id_col).orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor("in_head").over(running_window).bitwiseXOR(col("in_head"))
    suffix_hash = (
        bit_xor("in_tail")
        .over(full_window)
        .bitwiseXOR(bit_xor("in_tail").over(running_window))
    )
    signatures = array("skipping", col("skipping").bitwiseXOR(col("in_tail")))
    return hashed_df.withColumn("skipping", prefix_hash.bitwiseXOR(suffix_hash)).select(
        id_col, explode(signatures).alias("signature")
    )
