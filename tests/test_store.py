"""Test atomic publishing, month partitions, resumable drafts and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import add_months, col, lit, when, xxhash64

from rollcall.sources import scratch
from rollcall.sources.store import ConcurrentUpdateError, TableStore
from tests.support import collect_rows

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def collect_sorted_ids(df) -> list[int]:
    return sorted(key for (key,) in collect_rows(df.select("id")))


def test_publish_is_atomic_with_snapshot_isolation(spark, store):
    first_snapshot = store.publish({"a": spark.range(1), "b": spark.range(2)})
    draft = store.draft()
    draft.replace("a", spark.range(5, 6))
    draft.append("b", spark.range(7, 8))
    assert (
        collect_sorted_ids(store.current().read("a")),
        collect_sorted_ids(store.current().read("b")),
    ) == ([0], [0, 1])
    draft.publish()
    assert (
        collect_sorted_ids(store.current().read("a")),
        collect_sorted_ids(store.current().read("b")),
    ) == ([5], [0, 1, 7])
    assert collect_sorted_ids(first_snapshot.read("a")) == [0]


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(9).filter("id < 8 or raise_error('disk full') is null")
    with pytest.raises(Exception, match="disk full"):
        store.publish({"a": spark.range(3), "b": failing_df})
    assert (
        collect_sorted_ids(store.current().read("a"))
        == collect_sorted_ids(store.current().read("b"))
        == [0]
    )


def test_publishing_stale_draft_raises_concurrent_update_error(spark, store):
    stale_draft = store.draft()
    stale_draft.replace("a", spark.range(2))
    store.publish({"a": spark.range(1)})
    with pytest.raises(ConcurrentUpdateError):
        stale_draft.publish()
    assert collect_sorted_ids(store.current().read("a")) == [0]


def test_current_returns_latest_version(store):
    for version in range(1, 20):
        store.draft().publish()
        assert store.current().version == version


def test_month_partitions_are_read_and_overwritten_independently(spark, store):
    month = add_months(lit(JANUARY), (col("id") / 10).cast("int"))
    draft = store.draft()
    draft.append("a", spark.range(0, 20, 5), month)
    january_path = draft.paths("a")[0]
    draft.replace_months("a", spark.range(11, 22, 10), month)
    snapshot = draft.publish()
    assert collect_sorted_ids(snapshot.read("a")) == [0, 5, 11, 21]
    assert collect_sorted_ids(snapshot.read("a", [FEBRUARY, date(2030, 1, 1)])) == [11]
    assert collect_sorted_ids(snapshot.read("a", [])) == []
    assert snapshot.months("a") == {JANUARY, FEBRUARY, MARCH}
    assert january_path in snapshot.paths("a")


def test_only_fragmented_partitions_are_compacted(spark, store):
    month = when(col("id") < 0, JANUARY).otherwise(FEBRUARY)
    draft = store.draft()
    for key in range(-2, 17):
        draft.append("a", spark.range(key, key + 1, 1, 1), month)
    january_paths = draft.paths("a")[:2]
    draft.compact("a", month)
    assert draft.paths("a")[:-1] == january_paths
    assert collect_sorted_ids(draft.read("a")) == list(range(-2, 17))


def test_append_returns_extra_columns_without_changing_table_schema(spark, store):
    draft = store.draft()
    draft.create("a", "id bigint")
    assert collect_rows(
        draft.append("a", spark.range(1).withColumn("note", lit("x")))
    ) == [(0, "x")]
    assert draft.publish().read("a").columns == ["id"]


def test_saved_draft_resumes_only_on_its_base_version(spark, store):
    draft = store.draft()
    draft.replace("a", spark.range(2))
    draft.save("2025-03-01T02:00/night")
    assert store.resume("another run") is None
    assert collect_sorted_ids(store.resume("2025-03-01T02:00/night").read("a")) == [
        0,
        1,
    ]
    store.draft().publish()
    assert store.resume("2025-03-01T02:00/night") is None


def test_superseded_folders_are_listed_but_not_deleted(spark, store):
    old_paths = store.publish({"a": spark.range(1), "b": spark.range(1)}).paths("a")
    store.publish({"a": spark.range(2)})
    assert store.unused_folders() == old_paths
    assert Path(old_paths[0]).exists()


def test_unused_folders_lists_superseded_partitions_but_not_unmanaged_files(
    spark, store
):
    month = when(col("id") == 0, JANUARY).otherwise(FEBRUARY)
    spark.range(1).write.parquet(f"{store.root}/raw_attendance.parquet")
    draft = store.draft()
    draft.append("a", spark.range(2), month)
    old_january_path = draft.paths("a")[0]
    draft.replace_months("a", spark.range(1), month)
    draft.publish()
    assert store.unused_folders() == [old_january_path]


def test_pruning_deletes_only_superseded_data_from_current_run(spark, store):
    [previous_run_path] = store.publish({"a": spark.range(1)}).paths("a")
    pruning_store = TableStore(spark, store.root, prune=True)
    [superseded_path] = pruning_store.publish(
        {"a": spark.range(2), "b": spark.range(1)}
    ).paths("a")
    snapshot = pruning_store.publish({"a": spark.range(3)})
    assert Path(previous_run_path).exists() and not Path(superseded_path).exists()
    assert (
        collect_sorted_ids(snapshot.read("a")),
        collect_sorted_ids(snapshot.read("b")),
    ) == ([0, 1, 2], [0])


def test_file_count_per_month_depends_on_data_size_not_input_partitions(
    spark, store, configure
):
    month = when(col("id") % 1000 == 0, JANUARY).otherwise(FEBRUARY)
    df = spark.range(0, 400_000, 1, 40).withColumn("load", xxhash64("id"))
    draft = store.draft()
    assert len(draft.append("a", df, month).inputFiles()) == 2
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    draft.append("b", df, month)
    assert len(draft.read("b", [JANUARY]).inputFiles()) == 1
    assert 2 < len(draft.read("b", [FEBRUARY]).inputFiles()) < 20


def test_revisions_upsert_by_key_and_are_periodically_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.store._MOST_REVISIONS", 3)
    store = TableStore(spark, str(tmp_path), catalog="revised")
    for step in range(5):
        draft = store.draft()
        draft.create_revised("a", "id bigint, step int", ["id"])
        draft.revise("a", spark.range(step, step + 2).withColumn("step", lit(step)))
        snapshot = draft.publish()
    expected = [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert sorted(collect_rows(snapshot.read("a"))) == expected
    assert sorted(collect_rows(spark.table("revised.a"))) == expected
    assert collect_rows(snapshot.read_matching("a", spark.range(3, 4))) == [(3, 3)]
    assert len(snapshot.paths("a")) == 3


def test_staged_table_is_deleted_on_context_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert collect_sorted_ids(staged_df) == [0, 1, 2]
    assert not file.exists()


def test_intermediate_tables_persist_in_scratch_root_until_discarded(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_made_by_this_process", [])
    file = Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)
    assert file.is_relative_to(urlparse(scratch.get_scratch_root(spark)).path)
    snapshot = TableStore(spark).publish({"a": spark.range(1)})
    scratch.discard_intermediate_tables(spark)
    assert not file.exists()
    assert collect_sorted_ids(snapshot.read("a")) == [0]


def test_local_session_sets_default_checkpoint_dir_once():
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=sc, conf={})
    assert (
        scratch.get_scratch_root(session)
        == scratch.get_scratch_root(session)
        == checkpoint_dirs[1]
    )


def test_cluster_session_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///a/"}
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///a"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=sc, conf={}))
