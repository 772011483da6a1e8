"""Streaming aggregations for the daily attendance report and the feed's data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date, window
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.dates import month_start, parse_date, weekday_name
from rollcall.operators.ranking import latest_per_key
from rollcall.plans.ledger import apply_total_deltas, collect_months, weighted_totals
from rollcall.reports.summaries import format_daily_report
from rollcall.sources.store import Draft, TableStore
from rollcall.sources.tables import read_raw
from rollcall.star.dimensions import filter_valid_dates
from rollcall.star.reconciliation import MatchCounts
from rollcall.streaming.job import BATCH_BYTES, FeedJob, read_feed

_STATE_PARTITIONS = 16


class DailyAttendance(FeedJob):
    """Updates the daily report by adding each batch's totals to the affected month partitions.

    Each record is weighted by the number of fact rows it would yield, as given by `match_counts`.
    """

    result_table = "daily_attendance"

    def __init__(self, store: TableStore, match_counts: MatchCounts):
        super().__init__(store)
        self._matches = match_counts

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.drop("waktu_masuk", "waktu_keluar", "received_at")

    def update(self, draft: Draft, batch: DataFrame) -> None:
        weighted = self._matches.by_department(batch)
        deltas = filter_valid_dates(
            weighted_totals(weighted, ["tanggal", "departemen"], "facts")
        )
        totals = apply_total_deltas(
            draft, "daily_totals", deltas, month_start(), collect_months(batch)
        )
        report = format_daily_report(totals.withColumn("hari", weekday_name("tanggal")))
        draft.replace_months(self.result_table, report, month_start())


class ArrivalMonitor(FeedJob):
    """Counts total, invalid-date, delayed and future-dated records by arrival hour.

    Spark's state store holds one small row per hour; each batch upserts the hours that changed.
    """

    result_table = "arrivals"
    output_mode = "update"

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        # A query's config is fixed at start. The session's shuffle partitions are sized for raw
        # records; every batch would commit all of them for only a few thousand state rows.
        conf = feed.sparkSession.conf
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = conf.get(conf_key)
        conf.set(conf_key, min(int(original_partitions), _STATE_PARTITIONS))
        try:
            return super().start(feed, **trigger)
        finally:
            conf.set(conf_key, original_partitions)

    def prepare(self, feed: DataFrame) -> DataFrame:
        delay = col("delay")
        return (
            feed.withColumn(
                "delay", datediff(to_date("received_at"), parse_date("tanggal"))
            )
            .groupBy(window("received_at", "1 hour").start.alias("hour_start"))
            .agg(
                count("*").alias("records"),
                count_if(delay.isNull()).alias("bad_dates"),
                # Night shifts are reported the next morning, so a one-day lag is expected.
                count_if(delay > 1).alias("delayed"),
                count_if(delay < 0).alias("future_dated"),
                F.max(delay).alias("max_delay_days"),
            )
        )

    def update(self, draft: Draft, batch: DataFrame) -> None:
        draft.create(self.result_table, batch.schema)
        versions = draft.read(self.result_table).unionByName(batch)
        draft.replace(
            self.result_table, latest_per_key(versions, ["hour_start"], order="records")
        )


def run_stream_daily_attendance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    prune: bool = False,
) -> DataFrame:
    """Stream the raw records into an incrementally updated report by day and department."""
    match_counts = MatchCounts.of_lists(read_raw(spark, data_dir))
    job = DailyAttendance(TableStore(spark, output_dir, prune=prune), match_counts)
    return job.catch_up(read_feed(spark, data_dir, maxBytesPerTrigger=batch_bytes))


def run_stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    prune: bool = False,
) -> DataFrame:
    """Stream the raw records into hourly metrics for volume, invalid dates and delays."""
    job = ArrivalMonitor(TableStore(spark, output_dir, prune=prune))
    return job.catch_up(read_feed(spark, data_dir, maxBytesPerTrigger=batch_bytes))
