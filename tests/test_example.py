"""Test the star schema build, reports and charts against hand-calculated expected values."""

from datetime import date

import pytest

from rollcall.quality.records import check_time_entries
from rollcall.reports import charts, summaries
from rollcall.schemas import STAR_TABLES
from rollcall.sources.tables import EXTRACT_NAMES, read_raw, read_star
from rollcall.star.facts import build_star
from rollcall.star.reconciliation import (
    REJECTED,
    reconcile_load,
    run_rejected_attendance,
)
from rollcall.timekeeping.clock import late_and_overtime_minutes
from tests.data import write_input_folder
from tests.example import EXAMPLE
from tests.support import collect_row_counts, collect_rows


@pytest.fixture
def raw(spark, example_dir):
    return read_raw(spark, example_dir)


@pytest.fixture
def star(spark, example_dir):
    return read_star(spark, example_dir)


def test_build_star_produces_expected_tables(raw):
    star_tables = build_star(raw)
    for table in STAR_TABLES:
        assert sorted(collect_rows(star_tables[table])) == EXAMPLE[EXTRACT_NAMES[table]]


def test_rejected_records_are_quarantined_with_all_columns(
    spark, example_dir, raw, store
):
    rejected_df = run_rejected_attendance(spark, example_dir, store.root)
    assert dict(collect_rows(rejected_df.select("src_ord", "reason"))) == {
        11: "bad_date",
        12: "unknown_department",
        13: "unknown_employee",
        14: "unknown_shift",
    }
    stored_df = store.current().read(REJECTED).drop("reason")
    assert collect_row_counts(stored_df) == collect_row_counts(
        raw.attendance.filter("src_ord > 10")
    )


def test_reconciliation(raw):
    assert collect_rows(reconcile_load(raw).orderBy("month_start")) == [
        (None, 1, 1, 0, 0, 0, 0),
        (date(2025, 5, 1), 6, 0, 0, 6, 95, 95),
        (date(2025, 6, 1), 7, 3, 0, 4, 0, 0),
    ]


def test_monthly_summary_sorts_by_month_name_unless_chronological(star):
    assert collect_rows(summaries.monthly_summary(star)) == [
        (1, "June 2025", "June", 2025, "HR", 3, 2, 0, 0, 1, 0.0, 0.0, 66.67),
        (2, "June 2025", "June", 2025, "IT", 1, 0, 0, 1, 0, None, None, 0.0),
        (3, "May 2025", "May", 2025, "HR", 2, 0, 1, 1, 0, 5.0, 0.0, 50.0),
        (4, "May 2025", "May", 2025, "IT", 4, 1, 2, 0, 1, 30.0, 41.0, 75.0),
    ]
    chronological_rows = summaries.monthly_summary(star, chronological=True).collect()
    assert [row.bulan for row in chronological_rows] == ["May", "May", "June", "June"]


def test_daily_attendance(star):
    assert collect_rows(summaries.daily_attendance(star)) == [
        (1, date(2025, 5, 26), "Monday", "HR", 2, 0, 1, 5.0, 50.0),
        (2, date(2025, 5, 26), "Monday", "IT", 2, 1, 1, 22.5, 100.0),
        (3, date(2025, 5, 30), "Friday", "IT", 2, 0, 1, 45.0, 50.0),
        (4, date(2025, 6, 2), "Monday", "HR", 2, 1, 0, 0.0, 50.0),
        (5, date(2025, 6, 2), "Monday", "IT", 1, 0, 0, None, 0.0),
        (6, date(2025, 6, 7), "Saturday", "HR", 1, 1, 0, 0.0, 100.0),
    ]


def test_employee_stats_breaks_ties_by_employee_number_and_sorts_nulls_last(star):
    assert collect_rows(summaries.employee_stats(star)) == [
        (1, "E1", "ANI", "IT", "CLERK", 3, 1, 1, 1, 45, 22.5, 1.1),
        (2, "E2", "BUDI", "IT", "CHIEF", 2, 0, 1, 0, 45, 45.0, 1.0),
        (3, "E3", "ANI", "HR", "FOREMAN", 3, 2, 1, 0, 5, 1.7, 0.0),
        (4, "E4", "CITRA", "HR", "CLERK", 2, 0, 0, 1, None, None, None),
    ]
    assert [row.nip for row in summaries.employee_stats(star, top=1).collect()] == [
        "E1"
    ]


def test_shift_stats(star):
    assert collect_rows(summaries.shift_stats(star)) == [
        (1, "PAGI", "MORNING", 6, 3, 1, 11.3, 15.8, 66.67),
        (2, "MALAM", "NIGHT", 2, 0, 1, 45.0, 60.0, 50.0),
        (3, "SIANG", "AFTERNOON", 2, 0, 1, 5.0, 0.0, 50.0),
    ]


def test_status_totals(star):
    totals_df = charts.department_status_totals(summaries.monthly_summary(star))
    assert sorted(collect_rows(totals_df)) == [("HR", 2, 1, 1, 1), ("IT", 1, 2, 1, 1)]


def test_heatmap_is_written_as_unweighted_matrix_starting_on_monday(
    spark, example_dir, store
):
    charts.run_weekday_heatmap(spark, example_dir, store.root)
    heatmap_df = store.current().read("weekday_heatmap")
    assert heatmap_df.columns == ["hari", "HR", "IT"]
    assert collect_rows(heatmap_df) == [
        ("Monday", 50.0, 50.0),
        ("Friday", None, 50.0),
        ("Saturday", 100.0, None),
    ]


def test_duplicate_names_are_disambiguated_repaired_and_logged(star, caplog):
    def collect_chart_rows(**options):
        chart_df = charts.employee_lateness(star, **options)
        return collect_rows(chart_df.select("nama_tampil", "departemen"))

    assert collect_chart_rows(top=2) == [("ANI", "IT"), ("BUDI", "IT")]
    assert not caplog.messages
    assert collect_chart_rows() == [
        ("ANI (E1)", "IT"),
        ("BUDI (E2)", "IT"),
        ("ANI (E3)", "IT"),
        ("CITRA (E4)", "HR"),
    ]
    assert (
        "conflicting departments: ['ANI']" in caplog.text
        and "repeats names" in caplog.text
    )
    assert collect_chart_rows(repair=False)[2] == ("ANI (E3)", "HR")


def test_department_repair_uses_first_name_match_with_facts_even_outside_top_n(
    spark, tmp_path, caplog
):
    input_dir = write_input_folder(
        tmp_path,
        wh_karyawan=[
            (key, "E1", "ANI", department, "CLERK", "TETAP", date(2024, 1, 1))
            for key, department in enumerate(["NO FACTS", "PUNCTUAL", "IT", "HR"])
        ],
        wh_absensi=[
            (key, key, 1, 1, 1, "Terlambat", None, None, key) for key in (1, 2, 3)
        ],
    )
    chart_rows = charts.employee_lateness(read_star(spark, input_dir), top=2).collect()
    assert [row.departemen for row in chart_rows] == ["PUNCTUAL", "PUNCTUAL"]
    assert "repeats employee numbers: ['E1']" in caplog.text


def test_recomputed_minutes_match_reported_minutes(raw):
    reported_df = raw.attendance.select("src_ord", "terlambat_menit", "lembur_menit")
    assert collect_row_counts(
        late_and_overtime_minutes(raw.attendance, raw.shifts)
    ) == collect_row_counts(reported_df)


def test_time_entry_check_allows_overnight_clock_out_on_night_shift(raw):
    assert sorted(collect_rows(check_time_entries(raw.attendance, raw.shifts))) == [
        ("MALAM", True, 2, 0, 1, 0),
        ("PAGI", False, 9, 0, 0, 0),
        ("SIANG", False, 2, 0, 0, 0),
    ]
