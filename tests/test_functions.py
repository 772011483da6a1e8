"""Test column expressions against hand-picked cases and Python's datetime and decimal modules."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, struct

from rollcall.functions import clock, dates
from rollcall.functions.ratios import percentage, rounded_ratio
from rollcall.functions.status import is_present, status_flags
from rollcall.functions.text import WHITE_SPACE, clean_text
from rollcall.operators.frames import create_small_df
from tests.support import collect_rows


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression on each input: a value of column `a`, or a tuple of column values."""

    def evaluate_expression(expression, inputs, schema="a string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        results = collect_rows(create_small_df(spark, rows, schema).select(expression))
        return {value: result for value, (result,) in zip(inputs, results, strict=True)}

    return evaluate_expression


def test_clean_text_handles_unicode_and_is_idempotent(evaluate):
    expected = {
        "\t ani  putri\u00a0\u3000\r\n": "ANI  PUTRI",
        "kafé straße": "KAFÉ STRASSE",
        "\u200bx": "\u200bX",
        WHITE_SPACE: "",
        None: "NONE",
    }
    assert evaluate(clean_text("a"), expected) == expected
    assert evaluate(clean_text(clean_text("a")), expected) == expected
    assert evaluate(clean_text("a", missing=None), [None]) == {None: None}


def test_white_space_covers_all_unicode_whitespace():
    assert set(WHITE_SPACE) == {
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    }


def test_parse_date_accepts_only_valid_dates_in_exact_format(evaluate):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [None, "", "2025", "2025-02-29", "2025-13-01", "0000-01-01", "2025-3-01"]
    invalid += [
        " 2025-03-01",
        "2025-03-01\n",
        "2025-03-01T00",
        "+2025-03-01",
        "２０２５-03-01",
    ]
    expected = {text: date.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert evaluate(dates.parse_date("a"), expected) == expected


def test_parse_date_with_custom_format(evaluate):
    expected = {"18/02/2025": date(2025, 2, 18), "30/02/2025": None, "2025-02-18": None}
    assert evaluate(dates.parse_date("a", "dd/MM/yyyy"), expected) == expected


def test_calendar_attributes(evaluate):
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(380)]
    attributes = struct(
        *(col.alias(name) for name, col in dates.calendar_attributes("a").items())
    )
    for day, actual in evaluate(attributes, days, "a date").items():
        assert actual == {
            "hari": f"{day:%A}",
            "bulan": f"{day:%B}",
            "tahun": day.year,
            "kuartal": (day.month + 2) // 3,
            "hari_kerja": day.weekday() < 5,
        }


def test_weekday_and_month_names_map_to_numbers(evaluate):
    weekdays = {"Monday": 1, "Sunday": 7, "monday": None, None: None}
    months = {"January": 1, "December": 12, "Mei": None}
    assert evaluate(dates.weekday_number("a"), weekdays) == weekdays
    assert evaluate(dates.month_number("a"), months) == months


def test_date_range_and_count_workdays_match_brute_force(evaluate):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(24)]
    intervals = list(product(days, days))
    schema = "a date, b date"
    date_ranges = evaluate(dates.date_range("a", "b"), intervals, schema)
    workday_counts = evaluate(dates.count_workdays("a", "b"), intervals, schema)
    for start, end in intervals:
        expected_days = [day for day in days if start <= day <= end]
        assert date_ranges[start, end] == (expected_days or None)
        assert workday_counts[start, end] == sum(
            day.weekday() < 5 for day in expected_days
        )


def test_clock_times_round_trip(evaluate):
    formatted = {
        minute: f"{minute // 60 % 24:02}:{minute % 60:02}"
        for minute in range(-90, 1530)
    }
    assert evaluate(
        clock.format_clock_time("a"), formatted | {None: None}, "a int"
    ) == formatted | {None: None}
    parsed = {formatted[minute]: minute for minute in range(1440)}
    parsed |= dict.fromkeys(
        [None, "", "24:00", "8:00", "08:60", "08:00 ", "08:00\n", "08:00:00"]
    )
    assert evaluate(clock.parse_clock_minutes("a"), parsed) == parsed


def test_minutes_past_wraps_around_midnight(evaluate):
    expected = {
        ("08:45", "08:00"): 45,
        ("07:50", "08:00"): 0,
        ("00:30", "21:00"): 210,
        ("23:50", "05:00"): 0,
        ("19:59", "08:00"): 719,
        ("20:00", "08:00"): 0,
        (None, "08:00"): None,
        ("08:00", "24:00"): None,
    }
    minutes_past = clock.minutes_past(
        clock.parse_clock_minutes("a"), clock.parse_clock_minutes("b")
    )
    assert evaluate(minutes_past, expected, "a string, b string") == expected


def test_timestamps_ignore_daylight_saving(evaluate):
    expected = {
        (date(2024, 9, 8), 30): datetime(2024, 9, 8, 0, 30),
        (date(1969, 12, 31), -1): datetime(1969, 12, 30, 23, 59),
        (date(9999, 12, 30), 1500): datetime(9999, 12, 31, 1, 0),
    }
    timestamp = clock.epoch_minutes_to_timestamp(clock.epoch_minutes("a", "b"))
    assert evaluate(timestamp, expected, "a date, b int") == expected


def test_status_matching_is_case_insensitive_but_otherwise_exact(evaluate):
    flags = array(*status_flags("a").values(), is_present("a").cast("int"))
    expected = {
        "hAdIr": [1, 0, 0, 0, 1],
        "TERLAMBAT": [0, 1, 0, 0, 1],
        "izin": [0, 0, 0, 1, 0],
    }
    expected |= dict.fromkeys(
        [None, "", "Sakit", "Hadir ", "Ízin", "İZIN", "Abſen"], [0] * 5
    )
    assert evaluate(flags, expected) == expected


def test_ratios_round_half_away_from_zero(evaluate):
    def decimal_ratio(numerator, denominator, step):
        return float(
            (Decimal(numerator) / denominator).quantize(Decimal(step), ROUND_HALF_UP)
        )

    pairs = list(product(range(-60, 161), range(1, 161)))
    schema = "a int, b int"
    assert evaluate(percentage("a", "b"), pairs, schema) == {
        (a, b): decimal_ratio(100 * a, b, "0.01") for a, b in pairs
    }
    assert evaluate(rounded_ratio("a", "b"), pairs, schema) == {
        (a, b): decimal_ratio(a, b, "0.1") for a, b in pairs
    }


def test_ratio_edge_cases(evaluate):
    expected = {
        (23, 160): 14.38,
        (1, 0): None,
        (None, 3): None,
        (10**14, 3 * 10**14): 33.33,
    }
    assert evaluate(percentage("a", "b"), expected, "a bigint, b bigint") == expected
