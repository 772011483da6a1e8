"""Test generic operators against plain joins and brute force, with skewed keys and edge cases."""

import random
import subprocess
import sys
from itertools import product
from pathlib import Path
from textwrap import dedent

import pytest
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    xxhash64,
)

from rollcall.operators import joins, numbering
from rollcall.operators.components import connected_components
from rollcall.operators.frames import create_small_df
from rollcall.operators.joins import lookup, join_as_of, lookup_list, bloom_prefilter
from rollcall.operators.near_matches import match_within_one_edit
from rollcall.operators.numbering import number_list, number_rows
from rollcall.operators.ranking import earliest_per_key, latest_per_key, top_n_per_key
from tests.support import (
    collect_row_counts,
    edit_distance,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows: a third with key "hot", a third with null keys, the rest over 1,000 keys."""
    key_expr = "case id % 3 when 0 then 'hot' when 1 then string(id % 1000) end as key"
    return spark.range(60_000).selectExpr("id", key_expr, "int(id % 50) as day")


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("no_broadcasts")
class TestLookupInALargeTable:
    @pytest.fixture
    def table(self, spark):
        keys = ["hot", "hot", None, "unused", *map(str, range(500))]
        return create_small_df(
            spark, [(key, n) for n, key in enumerate(keys)], "key string, value int"
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_plain_join(self, skewed, table, how):
        assert collect_row_counts(
            lookup(skewed, table, "key", how)
        ) == collect_row_counts(skewed.join(table, "key", how))

    def test_distributes_hot_and_null_keys_across_partitions(
        self, skewed, table, configure
    ):
        configure("spark.sql.adaptive.enabled", False)
        assert get_max_partition_fraction(skewed.join(table, "key", "left")) > 0.4
        assert get_max_partition_fraction(lookup(skewed, table, "key", "left")) < 0.25

    def test_distributes_duplicate_rows_across_partitions(
        self, spark, table, configure
    ):
        configure("spark.sql.adaptive.enabled", False)
        duplicates_df = spark.range(0, 60_000, 1, 64).selectExpr(
            "if(id < 0, '', 'hot') as key"
        )
        assert get_max_partition_fraction(lookup(duplicates_df, table, "key")) < 0.3

    def test_handles_skew_on_both_sides(self, spark):
        left_df = spark.range(6000).selectExpr("id", "if(id < 2000, -1, id) as key")
        right_df = spark.range(5000).selectExpr(
            "int(if(id < 1500, -1, id)) as key", "id as value"
        )
        aggregates = count("*"), bit_xor(xxhash64("id", "value"))
        joined_df = lookup(left_df, right_df, "key")
        assert collect_rows(joined_df.agg(*aggregates)) == collect_rows(
            left_df.join(right_df, "key").agg(*aggregates)
        )
        plan = get_executed_plan(joined_df.agg(*aggregates))
        assert "_row_slice" in plan and "_table_slice" in plan

    def test_lookup_list_broadcasts_only_below_size_threshold(
        self, skewed, table, monkeypatch
    ):
        assert "hashpartitioning" not in get_executed_plan(
            lookup_list(skewed, table, "key")
        )
        monkeypatch.setattr(joins, "TASK_BYTES", 10)
        assert "SortMergeJoin" in get_executed_plan(lookup_list(skewed, table, "key"))

    def test_rejects_join_types_incompatible_with_salting(self, skewed, table):
        with pytest.raises(ValueError, match="full"):
            lookup(skewed, table, "key", "full")


def test_hot_key_detection_collects_only_hot_keys_to_driver():
    # Use a subprocess because spark.driver.maxResultSize must be set before the session starts.
    script = """
        from rollcall.operators.joins import _hot_keys
        from rollcall.session import build_session

        settings = {"spark.driver.maxResultSize": "1m", "spark.sql.shuffle.partitions": "4000"}
        spark = build_session("hot keys", {"spark.master": "local[4]", **settings})
        rows = spark.range(30_000_000).selectExpr("if(id % 3 = 0, -1, id) as key")
        [hot] = _hot_keys(rows, ["key"]).collect()
        assert 20_000 < hot["_slices"] < 23_000
    """
    command = [sys.executable, "-c", dedent(script)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)


def test_as_of_join_selects_effective_version(spark, skewed, configure):
    versions = [("hot", 10, "a"), ("hot", 30, None), ("hot", 31, "c"), ("7", 7, "d")]
    versions += [(None, 0, "no key"), ("hot", None, "no start"), ("unused", 0, "e")]

    def get_expected_label(key, day):
        valid = [v for v in versions[:4] if v[0] == key and v[1] <= day]
        return valid[-1][2] if valid else None

    versions_df = create_small_df(
        spark, versions, "key string, since int, label string"
    )
    joined_df = join_as_of(skewed, versions_df, on="key", at="day", since="since")
    assert sorted(collect_rows(joined_df)) == [
        (*row, get_expected_label(*row[1:])) for row in collect_rows(skewed)
    ]
    configure("spark.sql.adaptive.enabled", False)
    assert (
        get_max_partition_fraction(joined_df.filter(coalesce("label", lit("")) != "z"))
        < 0.25
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 50)
    retained_keys = {
        key
        for (key,) in collect_rows(
            bloom_prefilter(spark.range(100_000), keys_df, ["id"])
        )
    }
    assert retained_keys >= set(range(0, 100_000, 50))
    assert len(retained_keys) < 2100


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_for_sparse_positions(spark, partitions):
    rng = random.Random(partitions)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (5, 20, 42, 63)
        for _ in range(300)
    }
    positions |= {-(2**63), 2**63 - 1, 2**16 - 1, 2**16, 2**40 - 1, 2**40}
    rows = [
        (position, tie) for position in positions for tie in range(rng.randint(1, 3))
    ]
    df = create_small_df(spark, rows, "src_ord bigint, tie int").repartition(partitions)
    numbered_df = number_rows(df, "n", tie_breaks=["tie"], after=2**40)
    assert sorted(collect_rows(numbered_df)) == [
        (n, *r) for n, r in enumerate(sorted(rows), 2**40 + 1)
    ]


def test_number_rows_scans_and_counts_input_once(spark):
    df = spark.range(0, 10**9, 10**5).selectExpr(
        "id as src_ord", "string(id) as payload"
    )
    plan = get_executed_plan(number_rows(df, "n"))
    assert plan.count("Range (") == plan.count("partial_count") == 1


def test_number_list_uses_block_numbering_above_size_threshold(spark, monkeypatch):
    df = spark.range(0, 10**7, 10**4).toDF("src_ord")
    below_threshold_df = number_list(df, "n", after=5)
    monkeypatch.setattr(numbering, "TASK_BYTES", 10)
    above_threshold_df = number_list(df, "n", after=5)
    assert "_block" in get_executed_plan(
        above_threshold_df
    ) and "_block" not in get_executed_plan(below_threshold_df)
    assert collect_row_counts(above_threshold_df) == collect_row_counts(
        below_threshold_df
    )


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_earliest_and_latest_per_key_preserve_entire_rows(spark, value_type):
    rows = [
        ("a", 1, 10, None),
        ("a", 3, None, 31),
        ("a", 2, 20, 21),
        (None, 4, None, None),
    ]
    df = create_small_df(spark, rows, "key string, src_ord int, x int, y int")
    df = df.withColumn("y", col("y").cast(value_type))
    assert collect_row_counts(latest_per_key(df, ["key"])) == collect_row_counts(
        df.filter("src_ord in (3, 4)")
    )
    assert collect_row_counts(earliest_per_key(df, ["key"])) == collect_row_counts(
        df.filter("src_ord in (1, 4)")
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_key(spark, limit):
    df = spark.range(9000).selectExpr("id", "id < 2 as small")
    expected = [(8999 - n, False, n + 1) for n in range(limit)] + [
        (1, True, 1),
        (0, True, 2),
    ]
    top_df = top_n_per_key(df, ["small"], [desc("id")], limit, "place")
    assert sorted(collect_rows(top_df)) == sorted(expected)
    assert ("Partial" if limit == 3 else "xxhash64") in get_executed_plan(top_df)


def test_connected_components_of_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1300), 300)
    components = [list(range(400)), shuffled_nodes, [-5, -6, -7, -5]]
    edges = [
        edge for nodes in components for edge in zip(nodes, nodes[1:], strict=False)
    ]
    edges += [(5000, leaf) for leaf in range(2000, 4000)] + [
        (9000, 9000),
        (1, 0),
        (None, 3),
    ]
    components.append([5000, *range(2000, 4000)])
    actual = collect_rows(
        connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    )
    assert sorted(actual) == sorted(
        {(node, min(nodes)) for nodes in components for node in nodes}
    )


def test_fuzzy_match_agrees_with_brute_force(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("a$😀", repeat=size)
    ]
    candidates = words[::2]
    matches_df = match_within_one_edit(
        *(
            create_small_df(spark, zip(texts), "text string")
            for texts in (words, candidates)
        )
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in product(words, candidates))
    assert sorted(collect_rows(matches_df)) == sorted(
        match for match in distances if match[2] <= 1
    )


def test_fuzzy_match_does_not_truncate_long_strings(spark):
    prefix = "x" * 20_000
    texts_df = create_small_df(spark, [(prefix + "ab",)], "text string")
    candidates_df = create_small_df(
        spark, [(prefix + suffix,) for suffix in ("a", "ba", "ac")], "text string"
    )
    matches = collect_rows(match_within_one_edit(texts_df, candidates_df))
    assert sorted(candidate.lstrip("x") for _, candidate, _ in matches) == ["a", "ac"]


def test_fuzzy_match_does_not_broadcast(spark):
    texts_df = create_small_df(spark, [(f"E{n}",) for n in range(50)], "text string")
    assert "Broadcast" not in get_executed_plan(
        match_within_one_edit(texts_df, texts_df)
    )
