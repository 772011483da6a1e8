"""DuckDB reference queries used to test the refresh, load, merge and export results."""

from collections.abc import Mapping

from rollcall.functions.sql import (
    ALL_STATUS_COUNTS,
    CURRENT_RECORDS,
    DATED_RECORDS,
    MEASURES,
    MONTH_START,
    REGISTRATIONS,
    clean_columns,
    qualify_latest,
)
from rollcall.quality.constraints import DECLARED_NAMES
from rollcall.quality.sql import outcomes, union
from rollcall.reports import sql as reports
from rollcall.schemas import (
    DATES,
    DEPARTMENTS,
    DIMENSIONS,
    EMPLOYEES,
    SHIFTS,
    STAR_TABLES,
    Table,
)
from rollcall.sources.tables import EXTRACT_NAMES, STAGED_NAMES
from rollcall.staff.sql import VALID_REGISTRATIONS
from rollcall.star.sql import BUILT_STAR


def _validation_summary_sql(relations: Mapping[Table, str]) -> str:
    """Build SQL for per-table row and invalid row counts, max key and overall validity (`sound`)."""
    table_stats = union(f"""
        SELECT '{table.name}' AS table_name, count(*) AS all_rows, max({table.key}) AS top_key,
            count(*) FILTER (outcome <> 'loaded') AS bad_rows
        FROM {outcomes(table, relations)}""" for table in STAR_TABLES)
    return f"(SELECT *, sum(bad_rows) OVER () = 0 AS sound FROM ({table_stats}))"


def _extended_dimension_sql(
    table: Table, natural_key: str, source: str, extra: str = ""
) -> str:
    """Build SQL for the lowest surrogate key per natural key, adding missing keys from `source`."""
    target = EXTRACT_NAMES[table]
    max_key = f"(SELECT coalesce(max({table.key}), 0) FROM {target})"
    return f"""(
    SELECT {table.key}, {natural_key}{extra} FROM {target}
    QUALIFY {table.key} = min({table.key}) OVER (PARTITION BY {natural_key})
    UNION ALL
    SELECT {max_key} + row_number() OVER (ORDER BY src_ord), {natural_key}{extra}
    FROM (FROM {source} QUALIFY src_ord = min(src_ord) OVER (PARTITION BY {natural_key}))
    ANTI JOIN {target} USING ({natural_key}))"""


WAREHOUSE_REFRESH_SQL = f"""
WITH {BUILT_STAR}
SELECT table_name, all_rows AS built_rows, bad_rows, sound AS loaded,
    if(sound, all_rows, 0) AS stored_rows, if(sound, top_key, NULL) AS max_key
FROM {_validation_summary_sql(DECLARED_NAMES)}
"""

REFRESH_AND_REPORT_SQL = f"""
WITH {BUILT_STAR}
SELECT {reports.MONTHLY_COLUMNS} FROM matched
WHERE (SELECT bool_and(sound) FROM {_validation_summary_sql(DECLARED_NAMES)}) GROUP BY tahun, bulan, departemen
"""

REFRESH_RESTART_SQL = f"""
WITH {BUILT_STAR}, earlier AS {_validation_summary_sql(EXTRACT_NAMES)}, built AS {_validation_summary_sql(DECLARED_NAMES)}
SELECT unnest(['before', 'stopped']) AS phase, table_name, all_rows AS visible_rows,
    top_key AS max_key
FROM earlier
UNION ALL
SELECT 'restarted', table_name, if(built.sound, built.all_rows, earlier.all_rows),
    if(built.sound, built.top_key, earlier.top_key)
FROM earlier JOIN built USING (table_name)
"""

WAREHOUSE_LOAD_SQL = f"""
WITH earlier AS (
    SELECT *, if(sound, all_rows, 0) AS stored_rows FROM {_validation_summary_sql(EXTRACT_NAMES)})
SELECT 1 AS attempt, table_name, all_rows AS offered_rows, bad_rows, sound AS accepted, stored_rows
FROM earlier
UNION ALL
SELECT 2, table_name, staged.all_rows, staged.bad_rows, staged.sound,
    if(staged.sound, staged.all_rows, earlier.stored_rows)
FROM {_validation_summary_sql(STAGED_NAMES)} staged JOIN earlier USING (table_name)
"""

_LOADED_DIMENSIONS = {
    table: f"(FROM {outcomes(table, STAGED_NAMES)} WHERE outcome = 'loaded')"
    for table in DIMENSIONS
}

QUARANTINE_OUTCOMES_SQL = union(
    f"""
    SELECT '{STAGED_NAMES[table]}' AS table_name, outcome, count(*) AS row_count
    FROM {outcomes(table, _LOADED_DIMENSIONS | {table: STAGED_NAMES[table]})} GROUP BY outcome"""
    for table in STAR_TABLES
)

CONTROL_TOTALS_SQL = union(f"""
    SELECT '{table.name}' AS table_name, count(*) AS stored_rows, min({table.key}) AS min_key,
        max({table.key}) AS max_key,
        {" + ".join(f"count(*) - count({name})" for name in table.columns)} AS null_cells,
        coalesce(sum(length(concat({", ".join(f.name for f in table.fields if f.width)}))), 0)
            ::BIGINT AS text_chars
    FROM {EXTRACT_NAMES[table]}""" for table in STAR_TABLES)

CHART_POINTS_SQL = f"""
SELECT 'monthly_trend' AS dataset, bulan_tahun AS "label", departemen AS series,
    persentase_hadir AS "value"
FROM ({reports.MONTHLY_SUMMARY_SQL})
UNION ALL
SELECT 'status_distribution', departemen, status, "count" FROM ({reports.STATUS_DISTRIBUTION_SQL})
UNION ALL
SELECT 'shift_lateness', kode_shift, deskripsi, rata_terlambat FROM ({reports.SHIFT_STATS_SQL})
UNION ALL
SELECT 'employee_lateness', nama_tampil, departemen, total_terlambat_menit
FROM ({reports.EMPLOYEE_LATENESS_SQL})
UNION ALL
SELECT 'weekday_heatmap', hari, departemen, persentase_hadir FROM ({reports.WEEKDAY_HEATMAP_SQL})
"""

APPENDED_FACTS_SQL = f"""
WITH records AS {DATED_RECORDS},
shifts AS (SELECT src_ord, {clean_columns("kode_shift")} FROM raw_shifts),
departments AS (SELECT src_ord, {clean_columns("nama_departemen")} FROM raw_departments)
SELECT (SELECT coalesce(max(id_absensi), 0) FROM wh_absensi)
        + row_number() OVER (ORDER BY src_ord) AS id_absensi,
    src_ord, id_karyawan, id_waktu, id_shift, id_departemen, {MEASURES}
FROM records
JOIN {_extended_dimension_sql(DATES, "tanggal", "records")} USING (tanggal)
JOIN {_extended_dimension_sql(EMPLOYEES, "nip", REGISTRATIONS, ", departemen")} USING (nip)
JOIN {_extended_dimension_sql(SHIFTS, "kode_shift", "shifts")} USING (kode_shift)
JOIN {_extended_dimension_sql(DEPARTMENTS, "nama_departemen", "departments")} ON nama_departemen = departemen
"""

MERGED_EMPLOYEES_SQL = f"""
WITH listed AS (SELECT * FROM {VALID_REGISTRATIONS} {qualify_latest("nip")})
SELECT *, 'not_listed' AS "action" FROM wh_karyawan ANTI JOIN listed USING (nip)
UNION ALL
SELECT id_karyawan, l.* EXCLUDE (src_ord),
    if((l.nama, l.departemen, l.jabatan, l.status_kerja, l.join_date)
        = (k.nama, k.departemen, k.jabatan, k.status_kerja, k.join_date), 'unchanged', 'updated')
FROM wh_karyawan k JOIN listed l ON l.nip = k.nip
UNION ALL
SELECT (SELECT coalesce(max(id_karyawan), 0) FROM wh_karyawan)
    + row_number() OVER (ORDER BY src_ord), * EXCLUDE (src_ord), 'inserted'
FROM listed ANTI JOIN wh_karyawan USING (nip)
"""

MERGED_ATTENDANCE_SQL = f"""
WITH held AS (
    SELECT nip, tanggal, kode_shift, {MEASURES}
    FROM wh_absensi JOIN wh_karyawan USING (id_karyawan) JOIN wh_waktu USING (id_waktu)
    JOIN wh_shift USING (id_shift) {qualify_latest("nip, tanggal", "id_absensi")}),
incoming AS (SELECT nip, tanggal, kode_shift, {MEASURES} FROM {CURRENT_RECORDS}),
different AS (FROM incoming EXCEPT FROM held)
SELECT *, 'kept' AS "action" FROM held ANTI JOIN different USING (nip, tanggal)
UNION ALL
SELECT *, 'updated' FROM different SEMI JOIN held USING (nip, tanggal)
UNION ALL
SELECT *, 'inserted' FROM different ANTI JOIN held USING (nip, tanggal)
"""

MONTHLY_TOTALS_SQL = f"""
SELECT {MONTH_START} AS month_start, kode_shift, count(*) AS employee_days, {ALL_STATUS_COUNTS},
    sum(terlambat_menit)::BIGINT AS late_minutes, sum(lembur_menit)::BIGINT AS overtime_minutes
FROM {CURRENT_RECORDS} GROUP BY 1, 2
"""
