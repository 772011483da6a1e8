"""SQL fragments shared by the DuckDB reference queries in the `sql` modules.

The reference queries favour readability over speed. Tests compare each job's output with its
reference query; the jobs themselves never run them.
"""

STATUS = "lower(status_absen)"
PRESENT = f"{STATUS} IN ('hadir', 'terlambat')"
MONTH_START = "date_trunc('month', tanggal)::DATE"
MEASURES = "status_absen, waktu_masuk, waktu_keluar, terlambat_menit, lembur_menit"

_SPACE = r"[\t-\r\x1c-\x1f\x{85}\pZ]+"


def strip(column: str) -> str:
    return f"regexp_replace({column}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def clean_text(column: str) -> str:
    return f"coalesce(upper({strip(column)}), 'NONE')"


def clean_columns(*columns: str) -> str:
    return ", ".join(f"{clean_text(column)} AS {column}" for column in columns)


def parse_date(column: str) -> str:
    is_match = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"(CASE WHEN {is_match} AND {column} >= '0001' THEN try_cast({column} AS DATE) END)"


def minutes(column: str) -> str:
    is_match = f"regexp_full_match({column}, '([01][0-9]|2[0-3]):[0-5][0-9]')"
    value = f"try_cast({column}[1:2] AS INT) * 60 + try_cast({column}[4:5] AS INT)"
    return f"(CASE WHEN {is_match} THEN {value} END)"


def signed_offset_minutes(actual: str, scheduled: str) -> str:
    """Build SQL for minutes from `scheduled` to the nearest `actual` time (-720 to 719)."""
    return f"(({minutes(actual)} - {minutes(scheduled)} + 2160) % 1440 - 720)"


def excess(actual: str, scheduled: str) -> str:
    """Build SQL for `signed_offset_minutes` with negatives clamped to 0 and nulls preserved."""
    return f"if({signed_offset_minutes(actual, scheduled)} < 0, 0, {signed_offset_minutes(actual, scheduled)})"


def duration_minutes(start: str, end: str) -> str:
    """Build SQL for minutes from `start` to the next occurrence of `end` (0 to 1439)."""
    return f"(({minutes(end)} - {minutes(start)} + 1440) % 1440)"


def ratio(numerator: str, denominator: str, decimals: int) -> str:
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)"
    scaled = (
        f"sign({num}) * ((2 * abs({num}) * {10**decimals} + {denom}) // (2 * {denom}))"
    )
    return f"(({scaled})::DOUBLE / {10**decimals})"


def mean(column: str) -> str:
    return ratio(f"sum({column})", f"count({column})", 1)


def share(condition: str) -> str:
    return ratio(f"100 * count(*) FILTER ({condition})", "count(*)", 2)


def status_counts(*statuses: str) -> str:
    return ", ".join(
        f"count(*) FILTER ({STATUS} = '{status}') AS {status}" for status in statuses
    )


def qualify_latest(keys: str, order_by: str = "src_ord") -> str:
    return (
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by} DESC) = 1"
    )


ALL_STATUS_COUNTS = status_counts("hadir", "terlambat", "absen", "izin")
ATTENDANCE_RATE = share(PRESENT)

DATED_RECORDS = f"""(
SELECT * FROM (SELECT * REPLACE ({parse_date("tanggal")} AS tanggal) FROM raw_attendance)
WHERE tanggal IS NOT NULL)"""

CURRENT_RECORDS = f"(SELECT * FROM {DATED_RECORDS} WHERE nip IS NOT NULL {qualify_latest('nip, tanggal')})"

REGISTRATIONS = f"""(
SELECT src_ord, {clean_columns("nip", "nama", "departemen", "jabatan", "status_kerja")},
    {parse_date("join_date")} AS join_date
FROM raw_employees)"""

SCHEDULE = f"""(
SELECT kode_shift, jam_masuk, jam_keluar
FROM (SELECT * REPLACE ({clean_columns("kode_shift")}) FROM raw_shifts)
QUALIFY row_number() OVER (PARTITION BY kode_shift ORDER BY src_ord) = 1)"""

DEPARTMENT_FACTS = f"""(
SELECT *, nama_departemen AS departemen, {MONTH_START} AS month_start
FROM wh_absensi JOIN wh_waktu USING (id_waktu) JOIN wh_departemen USING (id_departemen))"""

EMPLOYEE_DAYS = f"""(
SELECT * FROM wh_absensi JOIN wh_waktu USING (id_waktu)
{qualify_latest("id_karyawan, tanggal", "id_absensi")})"""
