"""Test that streaming results are independent of arrival order, batching, restarts and crashes."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rollcall.operators import frames
from rollcall.schemas import RAW_ATTENDANCE
from rollcall.sources.store import Draft, TableStore
from rollcall.sources.tables import read_raw
from rollcall.star.reconciliation import REJECTED, MatchCounts, rejected_attendance
from rollcall.streaming import employees, sql
from rollcall.streaming.employees import (
    EmployeeStatus,
    LateLeaderboard,
    run_stream_employee_status,
)
from rollcall.streaming.ingest import (
    RecordDeduplicator,
    FactIngest,
    build_static_dimensions,
)
from rollcall.streaming.job import CheckpointMismatchError, read_feed
from rollcall.streaming.monitors import ArrivalMonitor, DailyAttendance
from tests.data import write_table
from tests.support import assert_matches_sql, collect_row_counts, collect_rows, run_sql

JOBS = {
    "facts": (
        lambda store, raw: FactIngest(store, build_static_dimensions(raw)),
        sql.INGESTED_FACTS_SQL,
    ),
    "daily": (
        lambda store, raw: DailyAttendance(store, MatchCounts.of_lists(raw)),
        sql.LIVE_DAILY_ATTENDANCE_SQL,
    ),
    "board": (
        lambda store, raw: LateLeaderboard(store, raw.employees),
        sql.LATE_LEADERBOARD_SQL,
    ),
    "status": (lambda store, raw: EmployeeStatus(store), sql.EMPLOYEE_STATUS_SQL),
    "arrivals": (lambda store, raw: ArrivalMonitor(store), sql.HOURLY_ARRIVALS_SQL),
}


class FileSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, source_dir: Path):
        self._files = source_dir / "raw_attendance.parquet"
        self._files.mkdir(parents=True)
        self.stream = read_feed(spark, str(source_dir), maxFilesPerTrigger=1)

    def deliver(self, records) -> None:
        file_name = f"{len(list(self._files.iterdir()))}.parquet"
        write_table(self._files / f".{file_name}", RAW_ATTENDANCE, records)
        (self._files / f".{file_name}").rename(self._files / file_name)


@pytest.fixture
def feed(spark, tmp_path) -> FileSource:
    return FileSource(spark, tmp_path / "feed")


@pytest.fixture
def raw(spark, awkward_dir):
    return read_raw(spark, awkward_dir)


def run_with_crashes(job, feed: FileSource, attendance_df):
    """Process shuffled records in three batches, failing the second before and after publishing."""
    records = collect_rows(attendance_df)
    random.Random(0).shuffle(records)
    feed.deliver(records[0::3])
    job.catch_up(feed.stream)
    feed.deliver(records[1::3])
    feed.deliver(records[2::3])

    for before_crash in (lambda draft: None, Draft.publish):

        def failing_publish(draft, before_crash=before_crash):
            before_crash(draft)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Draft, "publish", failing_publish)
            job.catch_up(feed.stream)

    result_df = job.catch_up(feed.stream)
    assert job.store.current().version == 3
    return result_df


@pytest.mark.parametrize("name", JOBS)
def test_batches_and_crashes_do_not_change_the_result(
    name, store, feed, raw, awkward_dir
):
    make_job, expected_sql = JOBS[name]
    result_df = run_with_crashes(make_job(store, raw), feed, raw.attendance)
    assert_matches_sql(result_df, expected_sql, awkward_dir)
    if name == "facts":
        assert collect_row_counts(store.current().read(REJECTED)) == collect_row_counts(
            rejected_attendance(raw)
        )


def test_deduplicates_across_batches_and_crashes(store, feed, raw, awkward_dir):
    deduped_df = run_with_crashes(RecordDeduplicator(store), feed, raw.attendance)
    expected = run_sql(sql.DISTINCT_RECORDS_SQL, awkward_dir)
    assert collect_row_counts(deduped_df.drop("src_ord")) == collect_row_counts(
        expected.drop_columns("src_ord")
    )
    assert collect_row_counts(deduped_df) <= collect_row_counts(
        raw.attendance.select(*deduped_df.columns)
    )


@pytest.mark.parametrize("job_class", [ArrivalMonitor, EmployeeStatus])
def test_empty_source_produces_empty_tables(job_class, store, feed):
    assert job_class(store).catch_up(feed.stream).isEmpty()


def test_limits_hourly_state_partitions_without_changing_session_conf(
    spark, store, feed, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    feed.deliver([(1, "E1", "2025-01-31")])
    ArrivalMonitor(store).catch_up(feed.stream)
    assert len(list(Path(store.root).glob("_stream/state/0/[0-9]*"))) == 16
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_existing_records_are_matched_after_compaction(
    store, feed, raw, awkward_dir, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.store._MOST_FOLDERS_PER_MONTH", 1)
    result_df = run_with_crashes(
        LateLeaderboard(store, raw.employees), feed, raw.attendance
    )
    assert_matches_sql(result_df, sql.LATE_LEADERBOARD_SQL, awkward_dir)


def test_different_jobs_cannot_share_a_table_store(store, feed):
    feed.deliver([(1, "E1", "2025-01-31")])
    RecordDeduplicator(store).catch_up(feed.stream)
    assert RecordDeduplicator(store).catch_up(feed.stream).count() == 1
    with pytest.raises(ValueError, match="another job"):
        ArrivalMonitor(store)


def test_rejects_tables_restored_without_checkpoint(spark, store, feed, tmp_path):
    feed.deliver([(1, "E1", "2025-01-31")])
    RecordDeduplicator(store).catch_up(feed.stream)
    feed.deliver([(2, "E2", "2025-01-31")])
    shutil.copytree(
        store.root, tmp_path / "restored", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(CheckpointMismatchError, match="did not write these tables"):
        RecordDeduplicator(TableStore(spark, str(tmp_path / "restored"))).catch_up(
            feed.stream
        )


def test_rejects_tables_older_than_checkpoint(spark, store, feed, tmp_path):
    feed.deliver([(1, "E1", "2025-01-31")])
    RecordDeduplicator(store).catch_up(feed.stream)
    feed.deliver([(2, "E2", "2025-01-31")])
    shutil.copytree(f"{store.root}/_stream", tmp_path / "restored" / "_stream")
    with pytest.raises(Exception, match="Batch 1 cannot follow -1"):
        RecordDeduplicator(TableStore(spark, str(tmp_path / "restored"))).catch_up(
            feed.stream
        )


def test_small_batches_drain_source_and_write_only_affected_employees(
    spark, store, feed, tmp_path
):
    feed.deliver([(n, f"E{n}", "2025-01-31") for n in range(50)])
    run_stream_employee_status(spark, str(tmp_path / "feed"), store.root)
    feed.deliver([(60, "E1", "2025-01-30")])
    feed.deliver([(61, "E2", "2025-02-03")])
    status_df = run_stream_employee_status(
        spark, str(tmp_path / "feed"), store.root, batch_bytes=1
    )
    assert (status_df.count(), store.current().version) == (50, 3)
    output_paths = store.current().paths(EmployeeStatus.result_table)
    assert [spark.read.parquet(path).count() for path in output_paths] == [50, 1, 1]


def test_leaderboard_promotes_employee_outside_batch_when_leader_drops(
    spark, store, feed
):
    def process_batch(*records):
        feed.deliver(
            (n, nip, "2025-01-31", "DAY", "", "", "", minutes)
            for n, nip, minutes in records
        )
        return collect_rows(job.catch_up(feed.stream).select("nip", "late_minutes"))

    job = LateLeaderboard(store, spark.range(4).selectExpr("'E' || id as nip"), top=2)
    assert process_batch((1, "E1", 30), (2, "E2", 20), (3, "E3", 10)) == [
        ("E1", 30),
        ("E2", 20),
    ]
    assert process_batch((4, "E3", 25), (5, "GUEST", 99)) == [("E1", 30), ("E3", 25)]
    assert process_batch((6, "E1", 0)) == [("E3", 25), ("E2", 20)]


def test_late_correction_merges_absence_streaks_in_running_query(store, feed):
    def process_batch(*records):
        feed.deliver((n, "E1", day, "DAY", status) for n, day, status in records)
        query.processAllAvailable()
        status_df = store.current().read(EmployeeStatus.result_table)
        return collect_rows(status_df.select("last_status", "absent_run", "alert"))

    query = EmployeeStatus(store).start(feed.stream)
    try:
        assert process_batch(
            (10, "2025-01-31", "Absen"),
            (11, "2025-02-28", "Hadir"),
            (12, "2025-03-03", "ABSEN"),
        ) == [("ABSEN", 1, False)]
        assert process_batch((20, "2025-02-28", "absen")) == [("ABSEN", 3, True)]
        assert process_batch((1, "2025-03-03", "Hadir"), (2, "2025-02-03", None)) == [
            ("ABSEN", 2, False)
        ]
    finally:
        query.stop()


def test_large_batch_is_aggregated_in_small_partitions(store, feed, monkeypatch):
    max_partition_sizes = []
    original_summarise = employees._summarise

    def summarise_spy(periods_df, *keys):
        partition_counts_df = periods_df.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(partition_counts_df.agg(F.max("count")).first()[0])
        return original_summarise(periods_df, *keys)

    monkeypatch.setattr(employees, "_summarise", summarise_spy)
    monkeypatch.setattr(frames, "TASK_ROWS", 100)
    feed.deliver([(n, f"E{n // 2}", f"2025-01-0{n % 2 + 1}") for n in range(4000)])
    assert EmployeeStatus(store).catch_up(feed.stream).count() == 2000
    assert max_partition_sizes[0] <= 200
