"""Test input generators. All people and records are synthetic, with deliberate data quality issues."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollcall.schemas import RAW_TABLES, RAW_UPLOADS, Table
from rollcall.sources.tables import EXTRACT_NAMES, STAGED_NAMES

INPUT_TABLES = {
    **{table.name: table for table in (*RAW_TABLES, RAW_UPLOADS)},
    **{
        name: table
        for names in (EXTRACT_NAMES, STAGED_NAMES)
        for table, name in names.items()
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EMPLOYEE_NUMBERS = [f"E{n}" for n in range(1, 31)]
_NAMES = ["ANI", "BUDI", "CITRA", "DEWI", "ÉKO", "𠮟山", "ＦＡ", "NONE", "", "G" * 100]
_DEPARTMENTS = ["IT", "HR", "A.B", "C, D", "KAFÉ", "`X`", "HARI", "NONE", ""]
_STATUSES = ["Hadir", "Terlambat", "Absen"] * 5 + [
    "Izin",
    "ABSEN",
    "hadir",
    "Hadir ",
    "Ízin",
    "",
]
_TIMES = [
    "00:00",
    "00:30",
    "05:00",
    "08:00",
    "08:20",
    "12:00",
    "16:05",
    "20:00",
    "21:00",
    "23:59",
]
_INVALID_TIMES = [None, "24:00", "8:00", "08:60", "08:00\n", "08.00", ""]
_MINUTES = [None, 0, 0, 1, 5, 45, 63, 719, 720, -7, 1439]
_INVALID_DATES = [
    None,
    "",
    "2025",
    "2025-02-30",
    " 2024-09-09",
    "2024-9-9",
    "0000-01-01",
    "kemarin",
]


def write_table(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [dict(zip(table.columns, row, strict=False)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_input_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty; short rows are null-padded."""
    folder.mkdir(exist_ok=True)
    for name, table in INPUT_TABLES.items():
        write_table(folder / f"{name}.parquet", table, tables.get(name, ()))
    return str(folder)


def date_row(key: int, day: date) -> tuple:
    return (
        key,
        day,
        f"{day:%A}",
        f"{day:%B}",
        day.year,
        day.weekday() < 5,
        (day.month + 2) // 3,
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small, low-cardinality random tables with many ties, duplicates and gaps."""
    rng = random.Random(seed)
    # Cover a year boundary, a DST transition and the same month in consecutive years.
    start_dates = (
        date(2023, 9, 4),
        date(2024, 7, 24),
        date(2024, 9, 2),
        date(2024, 12, 23),
    )
    days = [start + timedelta(offset) for start in start_dates for offset in range(14)]
    warehouse = _generate_warehouse_tables(rng, days)
    return {
        **_generate_raw_tables(rng, days),
        **warehouse,
        "stage_karyawan": _corrupt_rows(rng, warehouse["wh_karyawan"]),
        "stage_absensi": _corrupt_rows(rng, warehouse["wh_absensi"][:400]),
    }


def _assign_random_keys(
    rng: random.Random, rows: Iterable[tuple], upper_bound: int
) -> list[tuple]:
    """Prepend a unique random key to each row. Keys are unordered and non-contiguous."""
    rows = list(rows)
    keys = rng.sample(range(-upper_bound // 4, upper_bound), len(rows))
    return [(key, *row) for key, row in zip(keys, rows, strict=True)]


def _random_measures(rng: random.Random) -> tuple:
    times = rng.choices(_TIMES * 3 + _INVALID_TIMES, k=2)
    minutes = rng.choices(_MINUTES * 20 + [2**31 - 1, -(2**31)], k=2)
    return rng.choice(_STATUSES), *times, *minutes


def _random_employee(rng: random.Random) -> tuple:
    choices = (
        _EMPLOYEE_NUMBERS + ["NONE", ""],
        _NAMES,
        _DEPARTMENTS,
        ["STAF", "MANDOR"],
        ["TETAP", "MAGANG"],
    )
    return tuple(map(rng.choice, choices))


def _generate_raw_tables(
    rng: random.Random, days: list[date]
) -> dict[str, list[tuple]]:
    def randomize_format(text: str) -> str | None:
        variants = [text, text.lower(), f" {text}\t", f"\u00a0{text}\u3000\r\n"]
        return None if text == "NONE" else rng.choice(variants)

    def random_record() -> tuple:
        employee_number = rng.choice(
            _EMPLOYEE_NUMBERS
            + ["E1"] * 15
            + ["e2", "E3 ", "E", "GUEST", "NONE", "", None]
        )
        day = rng.choice(
            [*map(str, days[28:] * 2), "1969-12-31", "2052-02-29", *_INVALID_DATES]
        )
        shift_code = rng.choice(
            ["DAY", "NIGHT", "LATE", "LOOP"] * 4 + ["day", "NONE", "X", None]
        )
        return employee_number, day, shift_code, *_random_measures(rng)

    def random_ingestion_time() -> datetime | None:
        timestamp = datetime(2024, 9, 7) + timedelta(
            rng.choice([0, 1, 115]), rng.randrange(86_400)
        )
        return rng.choice([timestamp] * 20 + [None])

    employees = [_random_employee(rng) for _ in range(50)] + [
        ("E1", "CARD", "IT", "STAF", "TETAP")
    ]
    employees += [*employees[:8], ("E30", "ANI", "UNLISTED", "STAF", "TETAP")]
    shifts = [
        (" day", "08:00", "16:00", "Day"),
        ("NIGHT\t", "21:00", "05:00", None),
        ("Day", "09:00", "17:00", "Day again"),
        ("LATE", "17:00", "24:00", "Closing"),
        ("LOOP", "00:00", "00:00", "No length"),
        (None, "7:00", "15:00", "No code"),
    ]
    records = [random_record() for _ in range(900)]
    records += rng.choices(records, k=100)
    return {
        "raw_employees": _assign_random_keys(
            rng,
            (
                (*map(randomize_format, employee), str(rng.choice(days[::7])))
                for employee in employees
            ),
            2**62,
        ),
        "raw_shifts": _assign_random_keys(rng, shifts, 100),
        "raw_departments": _assign_random_keys(
            rng,
            (
                (randomize_format(name), rng.choice(["North", None]))
                for name in [*_DEPARTMENTS, "IT"]
            ),
            100,
        ),
        "raw_attendance": _assign_random_keys(
            rng, ((*fields, random_ingestion_time()) for fields in records), 10**6
        ),
    }


def _generate_warehouse_tables(
    rng: random.Random, days: list[date]
) -> dict[str, list[tuple]]:
    employees = [(*_random_employee(rng), rng.choice(days[::7])) for _ in range(36)]
    calendar = [date_row(0, day)[1:] for day in rng.sample(days, 50)]
    shifts = [
        ("DAY", "08:00", "16:00", "DAY"),
        ("DAY", "08:00", "12:00", "DAY"),
        ("DAY", "12:00", "20:00", "OTHER DAY"),
        ("NIGHT", "21:00", "05:00", "NONE"),
        ("EARLY", "00:00", "00:00", ""),
        ("BROKEN", "17:00", "24:00", "CLOSING "),
    ]
    department_names = [*_DEPARTMENTS[1:], "HR", "hr"]
    departments = ((name, rng.choice(["NORTH", "SOUTH"])) for name in department_names)
    dimensions = {
        "wh_karyawan": _assign_random_keys(rng, employees + employees[:4], 200),
        "wh_waktu": _assign_random_keys(rng, calendar + calendar[:3], 200),
        "wh_shift": _assign_random_keys(rng, shifts, 20),
        "wh_departemen": _assign_random_keys(rng, departments, 40),
    }
    # Per dimension: one unreferenced row, one orphan foreign key and one hot key on a third of the facts.
    dimension_keys = [[row[0] for row in rows[1:]] for rows in dimensions.values()]
    key_pools = [keys * 6 + keys[:1] * 3 * len(keys) + [999] for keys in dimension_keys]
    facts = ((*map(rng.choice, key_pools), *_random_measures(rng)) for _ in range(1500))
    return {**dimensions, "wh_absensi": _assign_random_keys(rng, facts, 2**40)}


def _corrupt_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    def corrupt_row(row: tuple) -> tuple:
        position = rng.randrange(len(row))
        too_long = "𠮟" * 101 if isinstance(row[position], str) else None
        value = rng.choice([None, too_long, rng.choice(rows)[position]])
        return *row[:position], value, *row[position + 1 :]

    rows = [corrupt_row(row) if rng.random() < 0.25 else row for row in rows]
    null_key_row = (None, *rows[0][1:])
    return [*rows, *rng.choices(rows, k=4), null_key_row, null_key_row]
