"""Streaming ingestion jobs that load the fact table or deduplicate raw records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from rollcall.functions.dates import date_literal, month_start, parse_date
from rollcall.operators.joins import bloom_prefilter
from rollcall.plans.ledger import collect_months
from rollcall.schemas import (
    DEPARTMENTS,
    EMPLOYEES,
    MEASURE_COLUMNS,
    RECORD_COLUMNS,
    SHIFTS,
    RawRecords,
    Star,
)
from rollcall.session import map_in_parallel
from rollcall.sources.scratch import materialize
from rollcall.sources.store import Draft, TableStore
from rollcall.sources.tables import read_raw
from rollcall.star.dimensions import build_dimension, filter_valid_dates
from rollcall.star.facts import ASSIGNMENT_KEYS, resolve_assignment
from rollcall.star.reconciliation import REJECTED, MatchCounts
from rollcall.streaming.job import BATCH_BYTES, FeedJob, read_feed

# Default partition for records without a valid date; deduplication also scans this partition.
_UNDATED_MONTH = date(1970, 1, 1)


def build_static_dimensions(raw: RawRecords) -> Star:
    """Materialize the employee, shift and department dimensions once, before the first batch."""
    tables = EMPLOYEES, SHIFTS, DEPARTMENTS
    return Star({table: materialize(build_dimension(raw, table)) for table in tables})


class FactIngest(FeedJob):
    """Appends each record's fact rows, or quarantines the record if it yields none.

    `dimensions` supplies the employee, shift and department keys; facts store the date directly.
    """

    result_table = "facts"

    def __init__(self, store: TableStore, dimensions: Star):
        super().__init__(store)
        self._dimensions = dimensions
        self._matches = MatchCounts(dimensions)

    def update(self, draft: Draft, batch: DataFrame) -> None:
        facts = filter_valid_dates(resolve_assignment(batch, self._dimensions))
        facts = facts.select("src_ord", *ASSIGNMENT_KEYS, "tanggal", *MEASURE_COLUMNS)
        new_rows = {self.result_table: facts, REJECTED: self._matches.rejected(batch)}
        map_in_parallel(
            self.store.spark,
            lambda table: _append_and_compact(draft, table, new_rows[table]),
            [*new_rows],
        )


class RecordDeduplicator(FeedJob):
    """Appends each distinct record once, no matter how late a duplicate arrives.

    The output table serves as the deduplication state. Duplicates share a date, so a batch is
    compared only with its own month partitions, and executors hold no unbounded state.
    """

    result_table = "records"

    def update(self, draft: Draft, batch: DataFrame) -> None:
        draft.create(self.result_table, batch.select(*RECORD_COLUMNS, "src_ord").schema)
        existing = draft.read(
            self.result_table, [*collect_months(batch), _UNDATED_MONTH]
        )

        # Join on a struct for null-safe equality; a join on the columns would not match nulls.
        record = struct(*RECORD_COLUMNS).alias("record")
        incoming = batch.groupBy(record).agg(F.min("src_ord").alias("src_ord"))
        candidates = bloom_prefilter(existing, batch, RECORD_COLUMNS).select(record)
        new_records = incoming.join(candidates, "record", "left_anti")
        _append_and_compact(
            draft, self.result_table, new_records.select("record.*", "src_ord")
        )


def _append_and_compact(draft: Draft, table: str, df: DataFrame) -> None:
    """Append rows partitioned by month, then compact partitions that have many directories."""
    month = coalesce(month_start(parse_date("tanggal")), date_literal(_UNDATED_MONTH))
    draft.append(table, df, month)
    draft.compact(table, month)


def run_stream_fact_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    prune: bool = False,
) -> DataFrame:
    """Stream the raw records into a fact table with exactly-once semantics."""
    dimensions = build_static_dimensions(read_raw(spark, data_dir))
    job = FactIngest(TableStore(spark, output_dir, prune=prune), dimensions)
    return job.catch_up(read_feed(spark, data_dir, maxBytesPerTrigger=batch_bytes))


def run_stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    prune: bool = False,
) -> DataFrame:
    """Stream the raw records into a deduplicated table."""
    job = RecordDeduplicator(TableStore(spark, output_dir, prune=prune))
    return job.catch_up(read_feed(spark, data_dir, maxBytesPerTrigger=batch_bytes))
