"""Streaming jobs keyed by employee number (`nip`); a correction replaces that day's record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, isnull, max_by, when

from rollcall.functions.dates import month_start
from rollcall.functions.measures import sum_columns
from rollcall.functions.status import ABSENT, has_status
from rollcall.functions.text import clean_text
from rollcall.operators.frames import estimate_sort_partitions
from rollcall.operators.joins import bloom_prefilter
from rollcall.operators.numbering import add_row_numbers
from rollcall.operators.ranking import latest_per_key
from rollcall.plans.ledger import (
    DAY_KEY,
    LEDGER,
    collect_months,
    upsert_records,
    to_signed_deltas,
)
from rollcall.reports.summaries import TOP_LATE_EMPLOYEES
from rollcall.sources.scratch import materialize
from rollcall.sources.store import Draft, TableStore
from rollcall.sources.tables import read_raw
from rollcall.streaming.job import BATCH_BYTES, FeedJob, read_feed

_LATE_TOTALS = "late_totals"
_STATUS_MONTHS = "status_months"


class LateLeaderboard(FeedJob):
    """Publishes the `top` registered employees by late minutes after every batch.

    Corrections can lower a total, so totals are stored for all employees, not just the leaders.
    Each batch updates the affected totals and ranks them against the previous leaderboard. A full
    ranking is needed only in a run's first batch and when a leader's total decreases.
    """

    result_table = "leaderboard"

    def __init__(
        self, store: TableStore, raw_employees: DataFrame, top: int = TOP_LATE_EMPLOYEES
    ):
        super().__init__(store)
        employee_keys = raw_employees.select(clean_text("nip").alias("nip"))
        self._registered = materialize(employee_keys.distinct())
        self._top = top
        self._ranked_version: int | None = None

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select("src_ord", *DAY_KEY, "terlambat_menit")

    def update(self, draft: Draft, batch: DataFrame) -> None:
        sign = col("sign").cast("bigint")
        minutes = col("terlambat_menit")
        changes = upsert_records(
            draft, batch, ["terlambat_menit"], collect_months(batch)
        )
        deltas = (
            to_signed_deltas(changes, ["terlambat_menit"])
            .filter(minutes > 0)
            .select(
                "nip", sign.alias("late_days"), (sign * minutes).alias("late_minutes")
            )
        )
        draft.create_revised(_LATE_TOTALS, deltas.schema, ["nip"])
        combined = draft.read_matching(_LATE_TOTALS, deltas.select("nip")).unionByName(
            deltas
        )
        totals = combined.groupBy("nip").agg(*sum_columns("late_days", "late_minutes"))
        candidates = self._contenders(draft, draft.revise(_LATE_TOTALS, totals))

        order = [desc("late_minutes"), "nip"]
        leaders = (
            candidates.filter(col("late_days") > 0).orderBy(*order).limit(self._top)
        )
        draft.replace(self.result_table, add_row_numbers(leaders, *order))
        self._ranked_version = draft.version

    def _contenders(self, draft: Draft, updated: DataFrame) -> DataFrame:
        """Return the totals of registered employees who are candidates for the new leaderboard."""
        if self._ranked_version == draft.version - 1:
            leaderboard = draft.read(self.result_table).drop("row_no")
            before = leaderboard.select("nip", col("late_minutes").alias("before"))
            if (
                updated.join(before, "nip")
                .filter(col("late_minutes") < col("before"))
                .isEmpty()
            ):
                registered = bloom_prefilter(self._registered, updated, ["nip"])
                unchanged = leaderboard.join(updated, "nip", "left_anti")
                return updated.join(registered, "nip").unionByName(unchanged)
        return draft.read(_LATE_TOTALS).join(self._registered, "nip")


class EmployeeStatus(FeedJob):
    """Tracks each employee's latest status and current absence streak, and flags long streaks.

    A late-arriving correction can merge or split any past streak, so days are pre-aggregated by
    employee and month. Each batch recomputes only the affected employee-months, then derives
    those employees' status from their monthly aggregates.
    """

    result_table = "employee_status"

    def __init__(self, store: TableStore, alert_after: int = 3):
        super().__init__(store)
        self._alert_after = alert_after

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select("src_ord", *DAY_KEY, "status_absen")

    def update(self, draft: Draft, batch: DataFrame) -> None:
        months = collect_months(batch)
        changes = upsert_records(draft, batch, ["status_absen"], months)
        month_key = ["nip", "month_start"]
        affected_keys = changes.select("nip", month_start()).distinct()

        entries = draft.read(LEDGER, months).withColumn("month_start", month_start())
        candidates = bloom_prefilter(entries, affected_keys, month_key).repartition(
            estimate_sort_partitions(entries), *month_key
        )
        # This key order lets the daily deduplication and the monthly aggregation share one sort.
        days = latest_per_key(candidates, [*month_key, "tanggal"]).select(
            *month_key,
            col("tanggal").alias("last_day"),
            col("status_absen").alias("last_status"),
            has_status(ABSENT).cast("bigint").alias("absent_run"),
            (~has_status(ABSENT)).alias("interrupted"),
        )
        recomputed = _summarise(days, *month_key).join(
            affected_keys.hint("merge"), month_key
        )
        draft.create_revised(_STATUS_MONTHS, recomputed.schema, month_key)
        employee_keys = draft.revise(_STATUS_MONTHS, recomputed).select("nip")

        status = _summarise(
            draft.read_matching(_STATUS_MONTHS, employee_keys), "nip"
        ).drop("interrupted")
        status = status.withColumn("alert", col("absent_run") >= self._alert_after)
        draft.create_revised(self.result_table, status.schema, ["nip"])
        draft.revise(self.result_table, status)


def _summarise(periods: DataFrame, *keys: str) -> DataFrame:
    """Roll up daily or monthly periods into one row per value of `keys`.

    `absent_run` counts a period's trailing absences, and `interrupted` is true if any of its days
    is not an absence. The combined streak sums `absent_run` from the last interrupted period on.
    """
    last_break = F.max(when(col("interrupted"), col("last_day")))
    in_streak = isnull("last_break") | (col("last_day") >= col("last_break"))
    return (
        periods.withColumn("last_break", last_break.over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            F.max("last_day").alias("last_day"),
            max_by("last_status", "last_day").alias("last_status"),
            F.sum(when(in_streak, col("absent_run"))).alias("absent_run"),
            bool_or("interrupted").alias("interrupted"),
        )
    )


def run_stream_late_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    prune: bool = False,
) -> DataFrame:
    """Stream the raw records into a leaderboard of the top 20 employees by late minutes."""
    employees = read_raw(spark, data_dir).employees
    job = LateLeaderboard(TableStore(spark, output_dir, prune=prune), employees)
    return job.catch_up(read_feed(spark, data_dir, maxBytesPerTrigger=batch_bytes))


def run_stream_employee_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    prune: bool = False,
) -> DataFrame:
    """Stream the raw records into each employee's latest status and current absence streak."""
    job = EmployeeStatus(TableStore(spark, output_dir, prune=prune))
    return job.catch_up(read_feed(spark, data_dir, maxBytesPerTrigger=batch_bytes))
