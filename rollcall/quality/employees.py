"""Employee consistency checks: duplicate numbers, duplicate names and department conflicts."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    min_by,
    when,
    zeroifnull,
)

from rollcall.operators.joins import lookup
from rollcall.schemas import Star
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_raw, read_star
from rollcall.star.dimensions import clean_employees


def duplicate_employee_numbers(
    raw_employees: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Find duplicate employee numbers and count the records each would fan out in a join."""
    duplicates = (
        clean_employees(raw_employees)
        .groupBy("nip")
        .agg(
            F.count("*").alias("registrations"),
            count_distinct("nama").alias("names"),
            count_distinct("departemen").alias("departments"),
            F.min("src_ord").alias("first_src_ord"),
        )
        .filter(col("registrations") > 1)
    )
    return duplicates.join(attendance.groupBy("nip").count(), "nip", "left").select(
        *duplicates.columns, zeroifnull("count").alias("attendance_rows")
    )


def name_department_counts(employees: DataFrame) -> DataFrame:
    """Count employee rows by name and department."""
    return employees.groupBy("nama", "departemen").agg(F.count("*").alias("counts"))


def department_conflicts(employees: DataFrame) -> DataFrame:
    """Return the rows of `name_department_counts` whose name occurs in more than one department."""
    counts = name_department_counts(employees)
    departments_per_name = counts.groupBy("nama").agg(F.count("*").alias("departments"))
    return lookup(counts, departments_per_name.filter(col("departments") > 1), "nama")


def filter_employees_by_name(
    employees: DataFrame, names: DataFrame | Iterable[str]
) -> DataFrame:
    """Filter employees by `names`, given as an iterable or a DataFrame with a `nama` column."""
    if isinstance(names, DataFrame):
        matched = lookup(
            employees, names.select("nama").distinct(), "nama", "left_semi"
        )
        return matched.select(*employees.columns)
    return employees.filter(col("nama").isin(list(names)))


def filter_employees_with_facts(employees: DataFrame, facts: DataFrame) -> DataFrame:
    """Return employees with at least one fact row, regardless of its status."""
    return employees.join(facts.select("id_karyawan").distinct(), "id_karyawan")


def employees_with_attendance(
    star: Star, names: DataFrame | Iterable[str]
) -> DataFrame:
    """Return the distinct number, name and department of employees in `names` who have facts."""
    with_facts = filter_employees_with_facts(
        filter_employees_by_name(star.employees, names), star.facts
    )
    return with_facts.select("nip", "nama", "departemen").distinct()


def repair_departments(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Set each row's department from the candidate with the same name and the lowest surrogate key.

    Unmatched rows keep their department. The original value is preserved in `stored_departemen`.
    """
    by_name = candidates.groupBy("nama").agg(
        min_by("departemen", "id_karyawan").alias("_first")
    )
    return (
        lookup(df, by_name, "nama", "left")
        .withColumn("stored_departemen", col("departemen"))
        .withColumn("departemen", coalesce("_first", "departemen"))
        .drop("_first")
    )


def with_display_names(
    df: DataFrame, has_duplicate_names: bool | None = None
) -> DataFrame:
    """Add the label `nama_tampil`: "NAME (NUMBER)" on every row if any name repeats, else NAME.

    Pass `has_duplicate_names`, if known, to avoid an extra scan.
    """
    if has_duplicate_names is None:
        show_number = df.agg(F.count("nama") > count_distinct("nama")).scalar()
    else:
        show_number = lit(has_duplicate_names)
    numbered_name = concat("nama", lit(" ("), "nip", lit(")"))
    return df.withColumn(
        "nama_tampil", when(show_number, numbered_name).otherwise(col("nama"))
    )


def preview_department_repair(star: Star) -> DataFrame:
    """Preview the chart's department repair and display names for all employees with facts."""
    employees = star.employees.select("id_karyawan", "nip", "nama", "departemen")
    with_facts = materialize(filter_employees_with_facts(employees, star.facts))
    return repair_departments(with_display_names(with_facts), with_facts).select(
        "id_karyawan",
        "nip",
        "nama",
        "nama_tampil",
        "stored_departemen",
        "departemen",
        (col("departemen") != col("stored_departemen")).alias("repaired"),
    )


@dataclass(frozen=True)
class ReportReview:
    """Ambiguous employee numbers and names in the collected rows of a top-k employee report."""

    repeated_numbers: list[str]
    repeated_names: list[str]
    names_in_conflict: list[str]

    @classmethod
    def of(cls, rows: Sequence[Row]) -> "ReportReview":
        name_department_pairs = {(row.nama, row.departemen) for row in rows}
        return cls(
            _find_duplicates(row.nip for row in rows),
            _find_duplicates(row.nama for row in rows),
            _find_duplicates(name for name, _ in name_department_pairs),
        )

    def warnings(self) -> list[str]:
        issues = {
            "repeats employee numbers": self.repeated_numbers,
            "repeats names, so its labels will show numbers too": self.repeated_names,
            "has names in conflicting departments": self.names_in_conflict,
        }
        return [
            f"The employee report {msg}: {values}"
            for msg, values in issues.items()
            if values
        ]


def _find_duplicates(values: Iterable[str]) -> list[str]:
    return sorted(value for value, count in Counter(values).items() if count > 1)


def run_duplicate_employee_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee numbers that are registered more than once."""
    raw = read_raw(spark, data_dir)
    return duplicate_employee_numbers(raw.employees, raw.attendance)


def run_name_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse's employees by name and department."""
    return name_department_counts(read_star(spark, data_dir).employees)


def run_department_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that appear in more than one department in the warehouse."""
    return department_conflicts(read_star(spark, data_dir).employees)


def run_employees_with_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees with attendance facts whose name appears in more than one department."""
    star = read_star(spark, data_dir)
    return employees_with_attendance(star, department_conflicts(star.employees))


def run_repair_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the chart's department repair on every employee with attendance."""
    return preview_department_repair(read_star(spark, data_dir))
