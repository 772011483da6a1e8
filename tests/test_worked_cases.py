"""Test jobs on small synthetic datasets against hand-calculated expected results."""

from collections import Counter
from datetime import date
from hashlib import sha256

import pytest

from rollcall.cli import find_jobs
from tests.data import date_row, write_input_folder
from tests.example import EXAMPLE
from tests.support import collect_row_counts

day = date.fromisoformat
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
NULL_CLOCK_FIELDS = (None,) * 4


@pytest.fixture
def check(spark, tmp_path_factory):
    """Return a function that asserts a job's output on the example dataset with table overrides."""

    def assert_job_output(
        job_name: str, expected: list[tuple], predicate: str = "true", **overrides
    ) -> None:
        input_dir = write_input_folder(
            tmp_path_factory.mktemp(job_name), **EXAMPLE | overrides
        )
        assert collect_row_counts(
            find_jobs()[job_name](spark, input_dir).filter(predicate)
        ) == Counter(expected)

    return assert_job_output


def make_it_department_facts(*facts: tuple) -> dict[str, list[tuple]]:
    """Build attendance facts for the IT department and the matching date dimension.

    Each input tuple is (employee key, ISO date, status[, late minutes[, overtime minutes]]).
    """
    dates = sorted({fact[1] for fact in facts})
    return {
        "wh_waktu": [date_row(n, day(date_str)) for n, date_str in enumerate(dates)],
        "wh_absensi": [
            (n, employee_key, dates.index(date_str), 1, 2, status, None, None, *minutes)
            for n, (employee_key, date_str, status, *minutes) in enumerate(
                facts, start=1
            )
        ],
    }


class TestCharts:
    def test_monthly_trend_compares_only_exact_prior_month_and_year(self, check):
        facts = make_it_department_facts(
            (1, "2024-01-10", "Hadir"),
            *((1, "2024-02-05", status) for status in ("HADIR", "Absen", "Izin")),
            (1, "2024-04-01", "Terlambat"),
            *((1, "2025-02-03", status) for status in ("Hadir", "Hadir ")),
        )
        expected = [
            ("IT", day("2024-01-01"), 1, "January 2024", 100.0, None, None),
            ("IT", day("2024-02-01"), 2, "February 2024", 33.33, -66.67, None),
            ("IT", day("2024-04-01"), 3, "April 2024", 100.0, None, None),
            ("IT", day("2025-02-01"), 4, "February 2025", 50.0, None, 16.67),
        ]
        check("monthly_trend", expected, **facts)

    def test_status_distribution(self, check):
        hr_rows = [
            ("HR", "hadir", 2),
            ("HR", "terlambat", 1),
            ("HR", "absen", 1),
            ("HR", "izin", 1),
        ]
        it_rows = [
            ("IT", "hadir", 1),
            ("IT", "terlambat", 2),
            ("IT", "absen", 1),
            ("IT", "izin", 1),
        ]
        check("status_distribution", hr_rows + it_rows)

    def test_shift_lateness_rounds_average_half_up(self, check):
        busiest_shift = (1, "PAGI", "MORNING", 11.3)
        tied_shifts = [(2, "MALAM", "NIGHT", 45.0), (3, "SIANG", "AFTERNOON", 5.0)]
        check("shift_lateness", [busiest_shift, *tied_shifts])

    def test_wide_table_uses_fact_department_and_drops_orphan_facts(self, check):
        measures = ("Terlambat", "21:45", None, 45, None)
        employee_attrs = ("E2", "BUDI", "CHIEF", "MAGANG", day("2024-10-15"))
        date_attrs = (day("2025-06-07"), "Saturday", "June", 2025, 2, False)
        row = (
            7,
            *employee_attrs,
            *date_attrs,
            "MALAM",
            "21:00",
            "05:00",
            "HR",
            "HEAD OFFICE",
            *measures,
        )
        facts = [(7, 2, 4, 3, 1, *measures), (8, 2, 4, 99, 1, *measures)]
        check("star_wide_table", [row], wh_absensi=facts)


class TestEmployees:
    # Add another employee named Citra with no facts, and a second ID for Budi in the same department.
    STAFF = [
        *EXAMPLE["wh_karyawan"],
        (0, "E0", "CITRA", "IT", "CLERK", "TETAP", MAY),
        (6, "E2", "BUDI", "IT", "CLERK", "TETAP", MAY),
    ]
    REGISTRATIONS = [
        (1, "e1", "Ani", "it", "Clerk", "Tetap", "2025-01-01"),
        (2, " E1", "ANI", "IT", "clerk", "tetap", "2025-02-01"),
        (3, "E1", "Ani", "Legal", "Clerk", "Tetap", "2025-06-01"),
        (4, "E1", "Ani", "HR", "Chief", "Tetap", "2025-06-01"),
        (5, "E1", "Anni", "HR", "Chief", "Tetap", "soon"),
        (6, None, "Budi", "IT", "Clerk", "Tetap", "2025-01-01"),
        (7, "none", "Budi", "IT", "Clerk", "Tetap", "2025-03-01"),
        (8, "E8", "ani", "IT", None, "Tetap", "2025-02-01"),
    ]
    RECORDS = [
        (1, "E1", "2024-12-31"),
        (2, "E1", "2025-05-31"),
        (3, "E1", "2025-06-01"),
        (4, "e1", "2025-06-01"),
        (5, None, "2025-06-01"),
        (6, "E1", "2025-06-31"),
    ]

    def test_name_department_counts(self, check):
        shared_name_rows = [
            (name, dept, 1) for name in ("ANI", "CITRA") for dept in ("HR", "IT")
        ]
        other_rows = [("BUDI", "IT", 2), ("DEWI", "LEGAL", 1)]
        check(
            "name_department_counts",
            shared_name_rows + other_rows,
            wh_karyawan=self.STAFF,
        )

    def test_duplicate_names_within_department_are_not_conflicts(self, check):
        expected = [
            (name, dept, 1, 2) for name in ("ANI", "CITRA") for dept in ("HR", "IT")
        ]
        check("department_conflicts", expected, wh_karyawan=self.STAFF)

    def test_employee_without_facts_triggers_name_conflict_but_is_excluded(self, check):
        expected = [("E1", "ANI", "IT"), ("E3", "ANI", "HR"), ("E4", "CITRA", "HR")]
        check("employees_with_attendance", expected, wh_karyawan=self.STAFF)

    def test_department_repair_uses_lowest_employee_id_with_facts(self, check):
        expected = [
            (1, "E1", "ANI", "ANI (E1)", "IT", "IT", False),
            (2, "E2", "BUDI", "BUDI (E2)", "IT", "IT", False),
            (3, "E3", "ANI", "ANI (E3)", "HR", "IT", True),
            (4, "E4", "CITRA", "CITRA (E4)", "HR", "HR", False),
        ]
        check("repair_departments", expected, wh_karyawan=self.STAFF)

    def test_duplicate_check_includes_missing_employee_numbers(self, check):
        tables = {"raw_employees": self.REGISTRATIONS, "raw_attendance": self.RECORDS}
        expected = [("E1", 5, 2, 3, 1, 4), ("NONE", 2, 1, 1, 6, 0)]
        check("duplicate_employee_numbers", expected, **tables)

    def test_history_adds_version_only_when_attributes_change(self, check):
        expected = [
            ("E1", 1, "ANI", "IT", "CLERK", "TETAP", day("2025-01-01"), JUNE, False),
            ("E1", 2, "ANI", "HR", "CHIEF", "TETAP", JUNE, None, True),
            ("E8", 1, "ANI", "IT", "NONE", "TETAP", day("2025-02-01"), None, True),
        ]
        check("employee_history", expected, raw_employees=self.REGISTRATIONS)

    def test_as_of_join_uses_registration_effective_on_record_date(self, check):
        tables = {"raw_employees": self.REGISTRATIONS, "raw_attendance": self.RECORDS}
        expected = [
            (1, "E1", day("2024-12-31"), None, None, None),
            (2, "E1", day("2025-05-31"), 2, "IT", "CLERK"),
            (3, "E1", JUNE, 4, "HR", "CHIEF"),
            (4, "e1", JUNE, None, None, None),
            (5, None, JUNE, None, None, None),
        ]
        check("attendance_as_of_registration", expected, **tables)

    def test_identity_clusters_link_employee_numbers_by_name_and_date(self, check):
        expected = [*((n, 1, 6) for n in (1, 2, 3, 4, 5, 8)), (6, 6, 1), (7, 7, 1)]
        check("employee_identity_clusters", expected, raw_employees=self.REGISTRATIONS)


class TestChecks:
    def test_only_case_whitespace_and_day_first_date_errors_are_recoverable(
        self, check
    ):
        records = [
            *EXAMPLE["raw_attendance"],
            (15, "E1", "03/06/2025", " pagi", "Izin"),
        ]
        expected = [
            (
                13,
                "E2",
                "2025-06-02",
                "PAGI",
                "Absen",
                *NULL_CLOCK_FIELDS,
                None,
                "unknown_employee",
            ),
            (
                15,
                "E1",
                "2025-06-03",
                "PAGI",
                "Izin",
                *NULL_CLOCK_FIELDS,
                None,
                "bad_date",
            ),
        ]
        check("recoverable_attendance", expected, raw_attendance=records)

    def test_profile_counts_null_blank_and_padded_strings(self, check):
        departments = [
            (1, " IT\t", None),
            (2, "", None),
            (3, "\xa0", "Depot"),
            (4, "Kafé", "Depot"),
        ]
        expected = [
            ("raw_departments", "nama_departemen", 4, 0, 2, 2, 4),
            ("raw_departments", "lokasi", 4, 2, 0, 0, 5),
        ]
        check(
            "raw_profile",
            expected,
            "table_name = 'raw_departments'",
            raw_departments=departments,
        )

    def test_counts_each_status_contradiction_type(self, check):
        measures = [
            ("Hadir", "08:05", None, 5),
            ("Hadir", "08:00", None, -1),
            ("Sakit",),
        ]
        measures += [("Terlambat", "08:00", None, 0), ("terlambat",), ("Absen",)]
        measures += [("Izin", None, "16:00")] * 3
        facts = [(n, 1, 1, 1, 2, *values) for n, values in enumerate(measures)]
        check(
            "status_contradictions", [("IT", MAY, 9, 1, 2, 1, 3, 1)], wh_absensi=facts
        )

    def test_flags_mismatch_between_fact_and_employee_departments(self, check):
        facts = [
            *EXAMPLE["wh_absensi"],
            (11, 1, 4, 1, 1, "Hadir"),
            (12, 1, 5, 1, 1, "Izin"),
        ]
        expected = [
            ("IT", "IT", 2, 5, True),
            ("HR", "HR", 2, 5, True),
            ("IT", "HR", 1, 2, False),
        ]
        check("department_agreement", expected, wh_absensi=facts)

    def test_version_count_includes_corrections_but_not_exact_duplicates(self, check):
        statuses = [
            ("E1", "Hadir"),
            ("E1", "Hadir"),
            ("E1", "hadir"),
            ("X", None),
            ("X", None),
        ]
        statuses += [("e1", "Hadir"), (None, "Hadir"), (None, "Hadir")]
        records = [
            (n, nip, "2025-06-01", None, s)
            for n, (nip, s) in enumerate(statuses, start=1)
        ]
        expected = [("E1", JUNE, 3, 2, 1, 3), ("X", JUNE, 2, 1, 4, 5)]
        check("repeated_attendance_days", expected, raw_attendance=records)


class TestTimekeeping:
    def test_masks_measures_unless_employee_is_present(self, check):
        clock_fields = ("8.00", "16:00", -3, 9)
        statuses = enumerate(["TERLAMBAT", "Absen", "Hadir ", None])
        records = [
            (n, "E1", "2025-06-01", "PAGI", status, *clock_fields)
            for n, status in statuses
        ]
        expected = [
            (0, "E1", JUNE, 0, 1, 0, 0, 1, *clock_fields),
            (1, "E1", JUNE, 0, 0, 1, 0, 0, *NULL_CLOCK_FIELDS),
            *((n, "E1", JUNE, 0, 0, 0, 0, 0, *NULL_CLOCK_FIELDS) for n in (2, 3)),
        ]
        check(
            "mask_absent_measures",
            expected,
            raw_attendance=[*records, (9, "E1", "2025-6-1")],
        )

    def test_minutes_audit_handles_midnight_rollover(self, check):
        measures = [
            ("Terlambat", "00:30", "05:10", 0, 15),
            ("Hadir", "20:50", "24:00", 0, 5),
            ("Hadir", "21:20", "04:00", None, 0),
            ("Absen", "22:00", "06:00", 1, 1),
        ]
        facts = [(n, 1, 1, 3, 2, *values) for n, values in enumerate(measures)]
        expected = [(3, "terlambat", 2, 1, 0, 0, 210), (3, "lembur", 2, 0, 1, 15, 10)]
        check("minutes_audit", expected, wh_absensi=facts)

    def test_calendar_spine_fills_date_gaps(self, check):
        dates = ["2024-03-30", "2024-04-01", "2024-04-01", "2024-04-31"]
        expected = [
            (day("2024-03-30"), "2024-03-30", "Saturday", "March", 2024, 1, False, 1),
            (day("2024-03-31"), "2024-03-31", "Sunday", "March", 2024, 1, False, 0),
            (day("2024-04-01"), "2024-04-01", "Monday", "April", 2024, 2, True, 2),
        ]
        records = [(n, None, date_str) for n, date_str in enumerate(dates)]
        check("calendar_spine", expected, raw_attendance=records)

    def test_timesheet_uses_latest_fact_per_day(self, check):
        facts = make_it_department_facts(
            (1, "2025-05-05", "Terlambat", 99, 99),
            (1, "2025-05-05", "Terlambat", 10, 45),
            (1, "2025-05-06", "Hadir", -2, 30),
            (1, "2025-05-07", "Sakit", 50, 50),
            (1, "2025-06-02", "Absen", 50, 50),
        )
        expected = [
            (1, MAY, "E1", 3, 1, 1, 0, 0, 1, 8, 1.3),
            (1, JUNE, "E1", 1, 0, 0, 1, 0, 0, None, None),
        ]
        check("monthly_timesheet", expected, **facts)

    def test_weekly_overtime_uses_iso_week_year(self, check):
        facts = make_it_department_facts(
            (1, "2024-12-29", "Hadir", 0, 5),
            (1, "2024-12-30", "Hadir", 0, 20),
            (1, "2025-01-05", "Terlambat", 0, 30),
            (1, "2025-01-06", "Hadir", 0, 60),
            (1, "2025-01-06", "Absen", 0, 60),
            (1, "2025-01-14", "Hadir", 0, 7),
        )
        expected = [
            (1, day("2024-12-23"), 2024, 1, 5, 5),
            (1, day("2024-12-30"), 2025, 2, 50, 50),
            (1, day("2025-01-13"), 2025, 1, 7, 57),
        ]
        check("weekly_overtime", expected, **facts)


class TestAnalytics:
    def test_rollup_subtotals_aggregate_facts_and_count_distinct_employees(self, check):
        facts = make_it_department_facts(
            (1, "2025-03-31", "Terlambat", 5),
            (1, "2025-04-01", "Absen"),
            (2, "2025-04-01", "Izin"),
        )
        period_totals = [
            (2025, 1, 1, 1, 100.0, 5.0),
            (2025, 2, 2, 2, 0.0, None),
            (2025, None, 3, 2, 33.33, 5.0),
            (None, None, 3, 2, 33.33, 5.0),
        ]
        org_keys = [("DEPOT", "IT"), ("DEPOT", None), (None, None)]
        check(
            "attendance_rollup",
            [key + totals for key in org_keys for totals in period_totals],
            **facts,
        )

    def test_rolling_window_includes_preceding_29_days(self, check):
        facts = make_it_department_facts(
            (1, "2025-05-01", "Hadir"),
            (2, "2025-05-30", "Absen"),
            (2, "2025-05-30", "Absen"),
            (2, "2025-05-31", "Izin"),
        )
        expected = [
            ("IT", MAY, 1, 1, 100.0),
            ("IT", day("2025-05-30"), 3, 2, 33.33),
            ("IT", day("2025-05-31"), 3, 1, 0.0),
        ]
        check("rolling_attendance_rate", expected, **facts)

    def test_outliers_must_exceed_three_median_absolute_deviations(self, check):
        # Workday attendance rates are 40, 50, 70, 80, 80, 90 and 90 percent: median 80, MAD 10.
        present_by_day = {2: 4, 3: 5, 4: 7, 5: 8, 6: 8, 7: 0, 9: 9, 10: 9}
        facts = [
            (1, f"2025-06-{day_of_month:02}", "Hadir" if n < present_count else "Absen")
            for day_of_month, present_count in present_by_day.items()
            for n in range(10)
        ]
        expected = [("IT", day("2025-06-02"), 10, 40.0, 80.0, 10.0)]
        check("unusual_attendance_days", expected, **make_it_department_facts(*facts))

    def test_audit_sample_selects_lowest_hashes_per_stratum(self, check):
        facts = make_it_department_facts(
            *[(1, "2025-05-05", "Hadir")] * 30, (1, "2025-06-02", "Hadir")
        )
        sampled_keys = sorted(
            range(1, 31), key=lambda key: sha256(b"audit:%d" % key).digest()
        )[:25]
        expected = [
            (key, "IT", MAY, rank, 30, 1.2)
            for rank, key in enumerate(sampled_keys, start=1)
        ]
        check("audit_sample", [*expected, (31, "IT", JUNE, 1, 1, 1.0)], **facts)

    def test_lateness_share_denominator_includes_employees_outside_top_n(self, check):
        tied_facts = [
            (employee_key, "2025-05-05", "Izin", 4) for employee_key in range(1, 23)
        ]
        facts = make_it_department_facts(
            *tied_facts, (22, "2025-05-06", "Hadir", 12), (1, "2025-05-06", "Hadir", -9)
        )
        expected_ties = [("IT", MAY, n + 1, n, 1, 4, 4.0) for n in range(1, 20)]
        check(
            "top_late_per_department",
            [("IT", MAY, 1, 22, 2, 16, 16.0), *expected_ties],
            **facts,
        )

    def test_leave_ends_absence_streak_but_date_gap_does_not(self, check):
        absences = [
            (1, f"2025-06-{n:02}", "Absen")
            for n in (1, 2, 9, 10, 11, 12, 13, 14, 15, 16)
        ]
        facts = make_it_department_facts(
            *absences, (1, "2025-06-10", "Izin"), (1, "2025-06-13", "Hadir")
        )
        expected = [
            (1, JUNE, day("2025-06-09"), 3, day("2025-06-10")),
            (1, day("2025-06-14"), day("2025-06-16"), 3, None),
        ]
        check("absence_streaks", expected, **facts)

    def test_tenure_counts_calendar_months_and_may_be_negative(self, check):
        employee_without_facts = (
            9,
            "E9",
            "EKO",
            "IT",
            "CLERK",
            "MAGANG",
            day("2024-10-31"),
        )
        november_facts = [
            (2, "2024-11-01", status) for status in ("Absen", "Terlambat", "Terlambat")
        ]
        facts = make_it_department_facts((2, "2024-09-30", "Hadir"), *november_facts)
        expected = [
            ("MAGANG", day("2024-10-01"), -1, 2, 1, 1, 0.0, 0.0),
            ("MAGANG", day("2024-10-01"), 1, 2, 1, 3, 33.33, 66.67),
        ]
        check(
            "tenure_cohorts",
            expected,
            wh_karyawan=[*EXAMPLE["wh_karyawan"], employee_without_facts],
            **facts,
        )
