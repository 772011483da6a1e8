"""Tests for sketch error bounds, and for employee number suggestions against brute force."""

from collections import Counter

import pytest

from rollcall.analytics import sketches
from rollcall.functions.sql import DEPARTMENT_FACTS, PRESENT
from rollcall.staff.identity import run_unmatched_number_suggestions
from tests.support import edit_distance, collect_rows, run_sql


def test_approx_percentiles_are_within_one_percent_rank_error(spark, any_dir):
    lateness_sql = """
        SELECT nama_departemen, kode_shift, list(terlambat_menit)
        FROM wh_absensi JOIN wh_shift USING (id_shift) JOIN wh_departemen USING (id_departemen)
        WHERE terlambat_menit > 0 GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in collect_rows(run_sql(lateness_sql, any_dir))}
    estimates = collect_rows(sketches.run_approx_lateness_percentiles(spark, any_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*g, len(v)) for g, v in groups.items()
    )
    for row in estimates:
        values = groups[row[:2]]
        assert list(row[3:]) == sorted(row[3:])
        for percentile, estimate in zip(sketches.PERCENTILES, row[3:], strict=True):
            assert estimate in values
            assert 100 * sum(v <= estimate for v in values) >= (percentile - 1) * len(
                values
            )
            assert 100 * sum(v < estimate for v in values) <= (percentile + 1) * len(
                values
            )


def test_approx_active_employee_counts_are_within_five_percent(spark, any_dir):
    counts_sql = f"""
        SELECT departemen, month_start, count(*), count(DISTINCT id_karyawan)
        FROM {DEPARTMENT_FACTS} WHERE {PRESENT}
        GROUP BY CUBE (departemen, month_start) HAVING count(*) > 0"""
    exact_counts = {
        row[:3]: row[3] for row in collect_rows(run_sql(counts_sql, any_dir))
    }
    estimates = collect_rows(sketches.run_approx_active_employees(spark, any_dir))
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    number_expr = (
        "case when id % 200 = 0 then 'just enough' when id % 201 = 0 then 'too rare' "
    )
    number_expr += "when id >= 90000 then 'in one file' else string(id) end as nip"
    result_df = sketches.approx_frequent_numbers(
        spark.range(0, 100_000, 1, 10).selectExpr(number_expr)
    )
    assert sorted(collect_rows(result_df)) == [
        ("in one file", 9900, 100_000),
        ("just enough", 500, 100_000),
    ]


def test_number_suggestions_match_brute_force(spark, any_dir):
    def read_numbers(table):
        return [
            number
            for (number,) in collect_rows(run_sql(f"SELECT nip FROM {table}", any_dir))
        ]

    def normalize(number):
        return "NONE" if number is None else number.upper().strip()

    def build_suggestion(number, record_count):
        text = normalize(number)
        # One edit cannot change both halves of a number.
        prefix = text[: len(text) // 2]
        suffix = text[len(text) // 2 :]
        candidates = (
            k
            for k in known_numbers - {"NONE", ""}
            if k.startswith(prefix) or k.endswith(suffix)
        )
        matches = sorted((edit_distance(text, k), k) for k in candidates)
        matches = [(k, distance) for distance, k in matches if distance <= 1]
        return (
            number,
            record_count,
            *(matches[0] if matches else (None, None)),
            len(matches),
        )

    known_numbers = set(map(normalize, read_numbers("raw_employees")))
    unmatched_counts = Counter(
        n
        for n in read_numbers("raw_attendance")
        if n is not None and n not in known_numbers
    )
    actual = collect_rows(run_unmatched_number_suggestions(spark, any_dir))
    assert sorted(actual) == sorted(
        build_suggestion(*item) for item in unmatched_counts.items()
    )
