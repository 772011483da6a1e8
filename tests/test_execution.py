"""Test the physical plan properties that affect job performance at scale."""

import re

import pytest

from rollcall.analytics.departments import run_audit_sample
from rollcall.analytics.employees import run_absence_streaks
from rollcall.cli import find_jobs
from rollcall.reports.summaries import (
    run_employee_stats,
    run_monthly_summary,
    run_shift_stats,
)
from rollcall.star.facts import run_build_fact_attendance
from rollcall.timekeeping.clock import (
    run_clock_timestamps,
    run_late_and_overtime_minutes,
    run_mask_absent_measures,
)
from rollcall.timekeeping.payroll import run_weekly_overtime
from rollcall.timekeeping.presence import run_short_rest_periods
from rollcall.timekeeping.roster import run_workday_roster
from tests.support import get_executed_plan

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def get_operators_from_scan(plan: str, table: str) -> list[str]:
    """Return the table's scan and all downstream operators, in data flow order."""
    matches = ((re.search(r"[A-Z*]", line), line) for line in plan.splitlines())
    lines = [(match.start(), line) for match, line in matches if match]
    scan_index = next(
        i for i, (_, line) in enumerate(lines) if f"/{table}.parquet" in line
    )
    operators = [lines[scan_index]]
    for depth, line in reversed(lines[:scan_index]):
        if depth < operators[-1][0]:
            operators.append((depth, line))
    return [re.sub(r"^\*\(\d+\) ", "", line[depth:]) for depth, line in operators]


def find_shuffle_indices(operators: list[str]) -> list[int]:
    return [i for i, op in enumerate(operators) if op.startswith("Exchange ")]


@pytest.mark.parametrize(
    "job", [run_monthly_summary, run_employee_stats, run_shift_stats]
)
def test_reports_aggregate_facts_before_any_join_or_shuffle(spark, sample_dir, job):
    operators = get_operators_from_scan(
        get_executed_plan(job(spark, sample_dir)), "wh_absensi"
    )
    map_side_ops = operators[: find_shuffle_indices(operators)[0]]
    assert map_side_ops[-1].startswith("HashAggregate") and not any(
        "Join" in op for op in map_side_ops
    )
    assert "waktu_masuk" not in operators[0]


def test_employee_stats_top_n_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=20" in get_executed_plan(
        run_employee_stats(spark, sample_dir)
    )


def test_fact_build_scans_once_and_shuffles_for_employee_join_and_surrogate_keys(
    spark, sample_dir
):
    plan = get_executed_plan(run_build_fact_attendance(spark, sample_dir))
    operators = get_operators_from_scan(plan, "raw_attendance")
    employee_shuffle, numbering_shuffle = (
        operators[i] for i in find_shuffle_indices(operators)
    )
    assert plan.count("/raw_attendance.parquet") == 1
    assert (
        "_row_slice" in employee_shuffle
        and "hashpartitioning(_block" in numbering_shuffle
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (run_mask_absent_measures, "raw_attendance"),
        (run_clock_timestamps, "raw_attendance"),
        (run_late_and_overtime_minutes, "raw_attendance"),
        (run_workday_roster, "raw_employees"),
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, job, table):
    operators = get_operators_from_scan(
        get_executed_plan(job(spark, sample_dir)), table
    )
    assert not any("Exchange" in op for op in operators)


@pytest.mark.parametrize(
    "job", [run_absence_streaks, run_weekly_overtime, run_short_rest_periods]
)
def test_employee_facts_are_aggregated_by_day_before_window(spark, sample_dir, job):
    operators = get_operators_from_scan(
        get_executed_plan(job(spark, sample_dir)), "wh_absensi"
    )
    day_shuffle_index, employee_shuffle_index = find_shuffle_indices(operators)
    assert (
        operators[day_shuffle_index - 1].startswith("HashAggregate")
        and "tanggal" in operators[day_shuffle_index]
    )
    assert not any(op.startswith("Window") for op in operators[:employee_shuffle_index])


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    operators = get_operators_from_scan(
        get_executed_plan(run_audit_sample(spark, sample_dir)), "wh_absensi"
    )
    assert operators[find_shuffle_indices(operators)[0] - 1].startswith(
        "WindowGroupLimit"
    )


@pytest.mark.parametrize(
    "name",
    [
        "attendance_as_of_registration",
        "missing_attendance",
        "repair_departments",
        "rolling_attendance_rate",
        "unmatched_number_suggestions",
    ],
)
def test_jobs_avoid_cartesian_products_and_python_udfs(spark, sample_dir, name):
    plan = get_executed_plan(find_jobs()[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
