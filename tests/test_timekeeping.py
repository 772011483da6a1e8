"""Test timekeeping edge cases: midnight rollover, exact thresholds and reversed date ranges."""

from datetime import date, datetime, timedelta

import pytest

from rollcall.timekeeping import clock, presence, roster
from tests.data import date_row, write_input_folder
from tests.example import EXAMPLE
from tests.support import collect_rows

MONDAY = date(2025, 1, 27)


@pytest.fixture
def folder_with(tmp_path):
    """Return a function that writes the example dataset with custom attendance facts.

    Each fact is (days after MONDAY, shift key, clock-in, clock-out, overtime minutes).
    """

    def write_inputs(*facts: tuple) -> str:
        tables = {
            "wh_waktu": [
                date_row(offset, MONDAY + timedelta(offset))
                for offset in {f[0] for f in facts}
            ],
            "wh_absensi": [
                (key, 1, offset, shift, 1, "Hadir", clock_in, clock_out, 0, overtime)
                for key, (offset, shift, clock_in, clock_out, overtime) in enumerate(
                    facts, start=1
                )
            ],
        }
        return write_input_folder(tmp_path, **EXAMPLE | tables)

    return write_inputs


def test_clock_times_resolve_to_date_nearest_scheduled_time(spark, tmp_path):
    input_dir = write_input_folder(
        tmp_path,
        raw_shifts=[(1, "EARLY", "00:00", "07:00"), (2, "early", "09:00", "17:00")],
        raw_attendance=[
            (1, "E1", "2025-01-01", "EARLY", None, "23:56", "07:10"),
            (2, "E1", "2025-01-01", "EARLY", None, "12:00", "7.10"),
        ],
    )
    schedule = datetime(2025, 1, 1), datetime(2025, 1, 1, 7)
    assert sorted(collect_rows(clock.run_clock_timestamps(spark, input_dir))) == [
        (
            1,
            *schedule,
            datetime(2024, 12, 31, 23, 56),
            datetime(2025, 1, 1, 7, 10),
            434,
        ),
        (2, *schedule, datetime(2024, 12, 31, 12), None, None),
    ]


def test_rest_period_of_exactly_eleven_hours_is_not_flagged(spark, folder_with):
    morning_shift, afternoon_shift = 1, 2
    input_dir = folder_with(
        (0, afternoon_shift, None, None, 0),
        (1, morning_shift, None, None, 0),
        (1, afternoon_shift, None, None, 1),
        (2, morning_shift, None, None, 0),
        (2, morning_shift, None, None, 0),
    )
    short_rests_df = presence.run_short_rest_periods(spark, input_dir)
    assert collect_rows(short_rests_df) == [(4, 1, MONDAY + timedelta(2), 3, 659)]


def test_presence_interval_includes_start_and_excludes_end(spark, folder_with):
    night_shift = 3
    input_dir = folder_with(
        (0, night_shift, "23:00", "01:00", 0),
        (0, night_shift, "23:30", "00:01", 0),
        (0, night_shift, "21:00", "21:00", 0),
    )
    assert sorted(collect_rows(presence.run_hourly_headcount(spark, input_dir))) == [
        ("HEAD OFFICE", datetime(2025, 1, 27, 23), 1, 1),
        ("HEAD OFFICE", datetime(2025, 1, 28, 0), 2, 1),
    ]


def test_roster_includes_months_without_facts(spark, folder_with):
    input_dir = folder_with((3, 1, None, None, 0), (34, 1, None, None, 0))
    assert sorted(collect_rows(roster.run_roster_coverage(spark, input_dir))) == [
        ("IT", date(2025, 1, 1), 1, 2, 1, 1, 50.0),
        ("IT", date(2025, 2, 1), 1, 20, 0, 0, 0.0),
    ]
    missing_days = roster.run_missing_attendance(spark, input_dir).collect()
    assert [row.last_seen for row in missing_days] == [date(2025, 1, 30)] * 21


@pytest.mark.parametrize(("days_back", "workdays"), [(30, 21), (0, 1), (-3, 0)])
def test_roster_covers_workdays_in_lookback_window(
    spark, example_dir, days_back, workdays
):
    roster_df = roster.run_workday_roster(spark, example_dir, days_back=days_back)
    assert roster_df.count() == 5 * workdays
