"""Monthly totals per shift, updated incrementally with each delivery of raw records."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from rollcall.functions.dates import date_literal, month_start
from rollcall.functions.measures import TOTAL_COLUMNS
from rollcall.functions.status import STATUSES
from rollcall.plans.ledger import (
    DAY_KEY,
    apply_total_deltas,
    filter_valid_keys,
    collect_months,
    upsert_records,
    to_signed_deltas,
    weighted_totals,
)
from rollcall.sources.scratch import materialize
from rollcall.sources.store import Snapshot, TableStore
from rollcall.sources.tables import read_raw

MONTHLY_TOTALS = "monthly_totals"
_TOTALS_INPUT_COLUMNS = [
    "kode_shift",
    "status_absen",
    "terlambat_menit",
    "lembur_menit",
]


def apply_delivery(
    attendance: DataFrame, store: TableStore, months: list[date] | None = None
) -> Snapshot:
    """Add a delivery's latest records to the totals and retract the records they supersede.

    The operation is idempotent. Pass the records' `months`, if known, to avoid an extra scan.
    """
    draft = store.draft()
    months = collect_months(attendance) if months is None else months
    changes = upsert_records(draft, attendance, _TOTALS_INPUT_COLUMNS, months)
    signed_records = to_signed_deltas(changes, _TOTALS_INPUT_COLUMNS)
    deltas = weighted_totals(signed_records, [month_start(), "kode_shift"], "sign")
    apply_total_deltas(draft, MONTHLY_TOTALS, deltas, col("month_start"), months)
    return draft.publish()


def monthly_totals(snapshot: Snapshot) -> DataFrame:
    """Return the stored totals per month and shift code, counting each employee day once."""

    def minutes_or_null(measure: str) -> Column:
        # A sum whose values were all retracted is stored as 0 but must be reported as null.
        total_col = f"{measure}_minutes"
        return when(col(f"{measure}_values") > 0, col(total_col)).alias(total_col)

    return snapshot.read(MONTHLY_TOTALS).select(
        "month_start",
        "kode_shift",
        col("total_absen").alias("employee_days"),
        *STATUSES,
        minutes_or_null("late"),
        minutes_or_null("overtime"),
    )


def split_deliveries_by_month(
    attendance: DataFrame,
) -> Iterator[tuple[DataFrame, list[date]]]:
    """Split a backlog into deliveries by arrival month, oldest first with nulls last.

    The backlog is partitioned on disk once, so each delivery scans only its own partition. Each is
    yielded with the months it affects; deliveries with no valid keys are skipped.
    """
    arrival = month_start(col("received_at").cast("date")).alias("arrival")
    backlog = materialize(
        attendance.select("src_ord", *DAY_KEY, *_TOTALS_INPUT_COLUMNS, arrival),
        "arrival",
    )
    deliveries = (
        filter_valid_keys(backlog)
        .groupBy("arrival")
        .agg(collect_set(month_start()))
        .collect()
    )
    for arrival_month, months in sorted(
        deliveries, key=lambda row: row.arrival or date.max
    ):
        yield backlog.filter(
            col("arrival").eqNullSafe(date_literal(arrival_month))
        ), months


def run_incremental_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the raw records one arrival month at a time, updating the stored totals."""
    store = TableStore(spark, output_dir)
    for delivery, months in split_deliveries_by_month(
        read_raw(spark, data_dir).attendance
    ):
        apply_delivery(delivery, store, months)
    draft = store.draft()
    if MONTHLY_TOTALS not in draft.tables:
        measures_ddl = ", ".join(f"{name} bigint" for name in TOTAL_COLUMNS)
        draft.create(
            MONTHLY_TOTALS, f"month_start date, kode_shift string, {measures_ddl}"
        )
        draft.publish()
    return monthly_totals(store.current())
