"""Load reconciliation: which raw records the fact build drops and why, and which it duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from rollcall.functions.dates import iso_text, month_start, parse_date
from rollcall.functions.text import clean_text
from rollcall.operators.joins import lookup, lookup_list
from rollcall.schemas import RawRecords, Star
from rollcall.sources.scratch import materialize
from rollcall.sources.store import publish_table
from rollcall.sources.tables import read_raw
from rollcall.star.dimensions import dimension_members

REJECTED = "rejected_attendance"


class MatchCounts:
    """The join fan-out of each employee number and shift code in the given dimensions.

    Duplicate dimension rows are counted up front, so joining to the counts doesn't repeat records.
    """

    def __init__(self, dimensions: Star):
        departments_by_name = dimensions.departments.groupBy(
            col("nama_departemen").alias("departemen")
        )
        self._postings = materialize(
            lookup_list(
                dimensions.employees, departments_by_name.count(), "departemen", "left"
            )
            .groupBy("nip", "departemen")
            .agg(zeroifnull(F.sum("count")).alias("_postings"))
        )
        self._numbers = self._postings.groupBy("nip").agg(
            F.sum("_postings").alias("_postings")
        )
        self._codes = dimensions.shifts.groupBy("kode_shift").agg(
            count("*").alias("_shifts")
        )

    @classmethod
    def of_lists(cls, raw: RawRecords) -> "MatchCounts":
        """Build the counts directly from the raw tables; counting needs no surrogate keys."""
        return cls(Star(lambda dimension: dimension_members(raw, dimension)))

    def by_department(self, records: DataFrame) -> DataFrame:
        """Return one row per record and matching `departemen`, with its fact count in `facts`."""
        matched = lookup(records, self._postings.filter(col("_postings") > 0), "nip")
        return lookup_list(matched, self._codes, "kode_shift").select(
            *records.columns,
            "departemen",
            (col("_postings") * col("_shifts")).alias("facts")
        )

    def annotate(self, records: DataFrame) -> DataFrame:
        """Add each record's fact count as `facts`, and a rejection `reason` if that count is 0."""
        joined = lookup(records, self._numbers, "nip", "left")
        joined = lookup_list(joined, self._codes, "kode_shift", "left")
        reason = (
            when(parse_date("tanggal").isNull(), "bad_date")
            .when(isnull("_postings"), "unknown_employee")
            .when(isnull("_shifts"), "unknown_shift")
            .when(col("_postings") == 0, "unknown_department")
        )
        fact_count = when(
            isnull("reason"), col("_postings") * col("_shifts")
        ).otherwise(0)
        return joined.withColumn("reason", reason).select(
            *records.columns, "reason", fact_count.alias("facts")
        )

    def rejected(self, records: DataFrame) -> DataFrame:
        """Return the full records that yield no fact, each with the first `reason` that applies."""
        return self.annotate(records).filter(isnotnull("reason")).drop("facts")


def rejected_attendance(raw: RawRecords) -> DataFrame:
    """Return the raw records that the fact build silently drops, with their rejection reasons."""
    return MatchCounts.of_lists(raw).rejected(raw.attendance)


def recoverable_attendance(raw: RawRecords) -> DataFrame:
    """Normalize the keys of rejected records and return those that now load, ready to reprocess.

    Employee numbers and shift codes are cleaned; dates are trimmed or converted from dd/MM/yyyy.
    No values are inferred. `reason` holds the original rejection reason.
    """
    match_counts = MatchCounts.of_lists(raw)
    cleaned = {
        name: clean_text(name, missing=None)
        for name in ("nip", "kode_shift", "tanggal")
    }
    date = coalesce(
        parse_date(cleaned["tanggal"]), parse_date(cleaned["tanggal"], "dd/MM/yyyy")
    )
    normalized = match_counts.rejected(raw.attendance).withColumns(
        cleaned | {"tanggal": iso_text(date)}
    )
    normalized = materialize(normalized.withColumnRenamed("reason", "first_reason"))
    return (
        match_counts.annotate(normalized)
        .filter(col("facts") > 0)
        .select(*raw.attendance.columns, col("first_reason").alias("reason"))
    )


def reconcile_load(raw: RawRecords) -> DataFrame:
    """Reconcile records against facts by month. Records without a valid date share a null month."""
    records = raw.attendance.select(
        "src_ord", "nip", "tanggal", "kode_shift", "terlambat_menit"
    )
    fact_count = col("facts")
    late_minutes = col("terlambat_menit")

    def sum_or_zero(column: Column) -> Column:
        return zeroifnull(F.sum(column))

    return (
        MatchCounts.of_lists(raw)
        .annotate(records)
        .groupBy(month_start(parse_date("tanggal")))
        .agg(
            count("*").alias("raw_rows"),
            count_if(fact_count == 0).alias("dropped_rows"),
            count_if(fact_count > 1).alias("multiplied_rows"),
            sum_or_zero(fact_count).alias("fact_rows"),
            sum_or_zero(late_minutes).alias("raw_late_minutes"),
            sum_or_zero(late_minutes * fact_count).alias("fact_late_minutes"),
        )
    )


def run_rejected_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that yield no fact, and list them with their reasons."""
    published = publish_table(
        rejected_attendance(read_raw(spark, data_dir)), output_dir, REJECTED
    )
    return published.select("src_ord", "nip", "tanggal", "kode_shift", "reason")


def run_recoverable_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records rejected only because of letter case, padding or a day-first date."""
    return recoverable_attendance(read_raw(spark, data_dir))


def run_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records the fact build drops and duplicates per month."""
    return reconcile_load(read_raw(spark, data_dir))
