"""DuckDB reference queries used to test the data quality checks."""

from collections.abc import Iterable, Mapping

from rollcall.functions.sql import (
    DATED_RECORDS,
    DEPARTMENT_FACTS,
    MEASURES,
    PRESENT,
    REGISTRATIONS,
    SCHEDULE,
    STATUS,
    minutes,
    strip,
)
from rollcall.schemas import DIMENSIONS, RAW_TABLES, STAR_TABLES, Table
from rollcall.sources.tables import STAGED_NAMES


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def outcomes(table: Table, relations: Mapping[Table, str]) -> str:
    """Build SQL that labels each row with its first violation, resolving tables via `relations`."""
    null_checks = [f"{field.name} IS NULL" for field in table.fields if field.required]
    too_long = [
        f"length({field.name}) > {field.width}" for field in table.fields if field.width
    ]
    orphan_checks = [
        f"NOT EXISTS (FROM {relations[parent]} parent WHERE parent.{parent.key} = child.{parent.key})"
        for parent in table.parents
    ]
    return f"""(
    SELECT *, CASE
        WHEN {" OR ".join(null_checks)} THEN 'null_value'
        WHEN count(*) OVER (PARTITION BY {table.key}) > 1 THEN 'repeated_key'
        WHEN {" OR ".join(too_long)} THEN 'too_long'
        WHEN {" OR ".join(orphan_checks) or "false"} THEN 'orphan'
        ELSE 'loaded' END AS outcome
    FROM {relations[table]} child)"""


PRIMARY_KEY_VIOLATIONS_SQL = union(
    f"""
    SELECT '{STAGED_NAMES[table]}' AS table_name, {table.key} AS key_value, count(*) AS row_count,
        count(DISTINCT ({", ".join(table.columns)})) AS distinct_rows
    FROM {STAGED_NAMES[table]} GROUP BY {table.key} HAVING count(*) > 1 OR {table.key} IS NULL"""
    for table in STAR_TABLES
)

NULL_COUNTS_SQL = union(
    f"""
    SELECT '{STAGED_NAMES[table]}' AS table_name, '{field.name}' AS column_name,
        count(*) AS checked_rows, count(*) - count({field.name}) AS null_rows,
        count(*) = count({field.name}) AS passed
    FROM {STAGED_NAMES[table]}"""
    for table in STAR_TABLES
    for field in table.fields
    if field.required
)

ORPHAN_KEYS_SQL = union(f"""
    SELECT '{table.key}' AS column_name, {table.key} AS key_value, count(*) AS fact_rows,
        min(id_absensi) AS first_id_absensi
    FROM stage_absensi ANTI JOIN {STAGED_NAMES[table]} USING ({table.key})
    WHERE {table.key} IS NOT NULL GROUP BY {table.key}""" for table in DIMENSIONS)

TEXT_OVERFLOWS_SQL = union(
    f"""
    SELECT '{STAGED_NAMES[table]}' AS table_name, '{field.name}' AS column_name,
        {field.width} AS width,
        count(*) FILTER (length({field.name}) > {field.width}) AS too_long_rows,
        max(length({field.name}))::INT AS max_length
    FROM {STAGED_NAMES[table]}"""
    for table in STAR_TABLES
    for field in table.fields
    if field.width
)

RAW_PROFILE_SQL = union(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS checked_rows,
        count(*) - count(written) AS null_rows, count(*) FILTER (bare = '') AS blank_rows,
        count(*) FILTER (bare <> written) AS padded_rows, max(length(bare))::INT AS max_length
    FROM (SELECT {field.name} AS written, {strip(field.name)} AS bare FROM {table.name})"""
    for table in RAW_TABLES
    for field in table.fields
    if field.type == "string"
)

STATUS_CONTRADICTIONS_SQL = f"""
SELECT departemen, month_start, count(*) AS facts,
    count(*) FILTER ({STATUS} = 'hadir' AND terlambat_menit > 0) AS on_time_with_late_minutes,
    count(*) FILTER ({STATUS} = 'terlambat' AND coalesce(terlambat_menit, 0) <= 0)
        AS late_without_minutes,
    count(*) FILTER ({PRESENT} AND any_time IS NULL) AS present_without_times,
    count(any_time) FILTER ({STATUS} IN ('absen', 'izin')) AS away_with_times,
    count(*) FILTER ({STATUS} NOT IN ('hadir', 'terlambat', 'absen', 'izin')) AS unknown_status
FROM (SELECT *, coalesce(waktu_masuk, waktu_keluar) AS any_time FROM {DEPARTMENT_FACTS})
GROUP BY departemen, month_start
"""

DEPARTMENT_AGREEMENT_SQL = """
SELECT departemen, nama_departemen AS booked_to, count(DISTINCT id_karyawan) AS employees,
    count(*) AS total_absen, departemen = nama_departemen AS agrees
FROM wh_absensi JOIN wh_karyawan USING (id_karyawan) JOIN wh_departemen USING (id_departemen)
GROUP BY departemen, nama_departemen
"""

TIME_ENTRIES_SQL = f"""
WITH entries AS (
    SELECT *, {minutes("waktu_masuk")} AS came, {minutes("waktu_keluar")} AS went,
        coalesce({minutes("jam_keluar")} < {minutes("jam_masuk")}, false) AS overnight
    FROM raw_attendance JOIN {SCHEDULE} USING (kode_shift))
SELECT kode_shift, overnight, count(*) AS records,
    count(*) FILTER (waktu_masuk IS NOT NULL AND came IS NULL
        OR waktu_keluar IS NOT NULL AND went IS NULL) AS malformed,
    count(*) FILTER (went < came) AS out_before_in,
    count(*) FILTER (went < came AND NOT overnight) AS unexcused
FROM entries GROUP BY kode_shift, overnight
"""

REPEATED_ATTENDANCE_DAYS_SQL = f"""
SELECT nip, tanggal, count(*) AS records, count(DISTINCT (kode_shift, {MEASURES})) AS versions,
    min(src_ord) AS first_src_ord, max(src_ord) AS last_src_ord
FROM {DATED_RECORDS} WHERE nip IS NOT NULL GROUP BY nip, tanggal HAVING count(*) > 1
"""

DUPLICATE_EMPLOYEE_NUMBERS_SQL = f"""
SELECT nip, count(*) AS registrations, count(DISTINCT nama) AS "names",
    count(DISTINCT departemen) AS departments, min(src_ord) AS first_src_ord,
    (SELECT count(*) FROM raw_attendance a WHERE a.nip = r.nip) AS attendance_rows
FROM {REGISTRATIONS} r GROUP BY nip HAVING count(*) > 1
"""

NAME_DEPARTMENT_COUNTS_SQL = """
SELECT nama, departemen, count(*) AS counts FROM wh_karyawan GROUP BY nama, departemen
"""

DEPARTMENT_CONFLICTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY nama) AS departments
FROM ({NAME_DEPARTMENT_COUNTS_SQL}) QUALIFY departments > 1
"""

EMPLOYEES_WITH_ATTENDANCE_SQL = f"""
SELECT DISTINCT nip, nama, departemen FROM wh_karyawan SEMI JOIN wh_absensi USING (id_karyawan)
WHERE nama IN (SELECT nama FROM ({DEPARTMENT_CONFLICTS_SQL}))
"""

REPAIR_PREVIEW_SQL = """
WITH attending AS (
    SELECT *, first(departemen) OVER (PARTITION BY nama ORDER BY id_karyawan) AS chosen
    FROM wh_karyawan SEMI JOIN wh_absensi USING (id_karyawan))
SELECT id_karyawan, nip, nama,
    CASE WHEN (SELECT count(*) > count(DISTINCT nama) FROM attending)
        THEN nama || ' (' || nip || ')' ELSE nama END AS nama_tampil,
    attending.departemen AS stored_departemen, chosen AS departemen,
    chosen <> attending.departemen AS repaired
FROM attending
"""
