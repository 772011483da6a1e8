"""Tests for rendezvous sharding: balance, minimal data movement and contiguous slots."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from rollcall.llm.sharding import (
    assign_shards,
    run_shard_manifest,
    shard_for_key,
    write_shards,
)
from rollcall.llm.tables import read_documents
from tests.llm.support import documents, edge_case_rows, uses_python_workers
from tests.support import collect_row_counts, collect_rows

NUM_KEYS = 20_000


def count_shard_moves(
    spark, old_weights: list[float], new_weights: list[float]
) -> Counter:
    shard_cols = shard_for_key("id", old_weights).alias("before"), shard_for_key(
        "id", new_weights
    ).alias("after")
    return collect_row_counts(
        spark.range(NUM_KEYS).select(*shard_cols).filter("before != after")
    )


def assert_contiguous_positions(shard_slots: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = collect_row_counts(
        spark.range(NUM_KEYS).select(shard_for_key("id", [1, 0, 3, 4]))
    )
    fractions = [counts[shard,] / NUM_KEYS for shard in range(4)]
    assert fractions == pytest.approx([1 / 8, 0, 3 / 8, 4 / 8], rel=0.06)


def test_adding_shard_moves_only_its_share_of_keys(spark):
    moves = count_shard_moves(spark, [1] * 9, [1] * 10)
    assert {new_shard for _, new_shard in moves} == {9}
    assert moves.total() == pytest.approx(NUM_KEYS / 10, rel=0.1)


def test_removing_shard_moves_only_its_keys(spark):
    assert set(count_shard_moves(spark, [1, 1, 2], [1, 0, 2])) == {(1, 0), (1, 2)}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", weights)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    rows = (
        [(n, "same") for n in range(300)]
        + [(7, str(n)) for n in range(150)]
        + edge_case_rows()
    )
    docs = documents(spark, rows)
    sharded_df = assign_shards(docs, "doc_id", [1, 2, 1], tie_breaks=["text"])
    assert sharded_df.columns == docs.columns and not uses_python_workers(sharded_df)
    assert collect_row_counts(sharded_df.select("doc_id", "text")) == Counter(rows)
    assert_contiguous_positions(collect_rows(sharded_df.select("shard", "slot")))

    expected = collect_row_counts(sharded_df)
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_row_counts(
            assign_shards(docs.repartition(5), "doc_id", [1, 2, 1], ["text"])
        )
        == expected
    )
    assert assign_shards(docs.limit(0), "doc_id", [1]).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), "id", [1, 1]), str(tmp_path / "shards")
    )
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    rows = shard_df.orderBy("_metadata.file_name", col("_metadata.row_index")).collect()
    assert [row.slot for row in rows] == list(range(len(rows))) != []


def test_sample_corpus_manifest(spark, sample_dir):
    manifest = run_shard_manifest(spark, sample_dir).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_documents(spark, sample_dir).collect()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in manifest} == {
        doc_id: (len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.shard for row in manifest} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in manifest)
    assert_contiguous_positions([(row.shard, row.slot) for row in manifest])
