"""Entity resolution across reissued employee numbers, name changes and typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from rollcall.functions.text import clean_text, has_value
from rollcall.operators.components import connected_components
from rollcall.operators.joins import lookup
from rollcall.operators.near_matches import match_within_one_edit
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_raw
from rollcall.star.dimensions import clean_employees


def employee_identity_clusters(raw_employees: DataFrame) -> DataFrame:
    """Cluster registrations by person, using each cluster's lowest `src_ord` as its `person_id`.

    Registrations are linked if they share an employee number, or a name and join date, and each
    connected component is one person. Rows in a group link only to its first row, so the edge count
    grows linearly rather than quadratically.
    """
    registrations = clean_employees(raw_employees).select(
        "src_ord", "nip", "nama", "join_date"
    )
    nip_roots = _min_member_per_shared_key(
        registrations.filter(has_value("nip")), ["nip"], "src_ord"
    )
    vertices = materialize(
        lookup(registrations, nip_roots, "nip", "left").select(
            "src_ord", "nama", "join_date", coalesce("first", "src_ord").alias("holder")
        )
    )

    hire_keys = ["nama", "join_date"]
    hire_roots = _min_member_per_shared_key(
        vertices.filter(has_value("nama")), hire_keys, "holder"
    )
    edges = lookup(vertices, hire_roots, hire_keys).select("holder", "first")
    components = materialize(connected_components(edges)).toDF("holder", "person_id")

    clusters = lookup(
        vertices.select("src_ord", "holder"), components, "holder", "left"
    ).select("src_ord", coalesce("person_id", "holder").alias("person_id"))
    cluster_sizes = materialize(
        clusters.groupBy("person_id").count().filter(col("count") > 1)
    )
    return lookup(clusters, cluster_sizes, "person_id", "left").select(
        "src_ord", "person_id", coalesce("count", lit(1)).alias("registrations")
    )


def unmatched_number_suggestions(
    attendance: DataFrame, raw_employees: DataFrame
) -> DataFrame:
    """Fuzzy-match each unregistered employee number to registered ones within edit distance 1.

    Numbers are compared after cleaning. The closest match is suggested; ties go to the lowest.
    """
    registered = raw_employees.select(clean_text("nip").alias("nip")).distinct()
    unmatched = materialize(
        attendance.filter(isnotnull("nip"))
        .groupBy("nip")
        .agg(count("*").alias("records"))
        .join(registered.hint("merge"), "nip", "left_anti")
        .withColumn("text", clean_text("nip"))
    )
    matches = match_within_one_edit(
        unmatched.select("text").distinct(), registered.filter(has_value("nip"))
    )
    suggestions = matches.groupBy("text").agg(
        F.min(struct("edits", "candidate")).alias("best"), count("*").alias("matches")
    )
    return unmatched.join(suggestions.hint("merge"), "text", "left").select(
        "nip",
        "records",
        col("best.candidate").alias("suggested_nip"),
        "best.edits",
        zeroifnull("matches").alias("candidates"),
    )


def _min_member_per_shared_key(
    df: DataFrame, keys: list[str], id_col: str
) -> DataFrame:
    """Return the minimum `id_col`, as `first`, for each key shared by multiple distinct IDs."""
    bounds = df.groupBy(*keys).agg(
        F.min(id_col).alias("first"), F.max(id_col).alias("last")
    )
    return materialize(bounds.filter(col("first") < col("last")).drop("last"))


def run_employee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the registrations that belong to the same person."""
    return employee_identity_clusters(read_raw(spark, data_dir).employees)


def run_unmatched_number_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each mistyped employee number, so its records can be recovered."""
    raw = read_raw(spark, data_dir)
    return unmatched_number_suggestions(raw.attendance, raw.employees)
