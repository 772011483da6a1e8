"""DuckDB SQL equivalents of the timekeeping jobs, used as reference queries in tests."""

from rollcall.functions.sql import (
    ALL_STATUS_COUNTS,
    DATED_RECORDS,
    DEPARTMENT_FACTS,
    EMPLOYEE_DAYS,
    MONTH_START,
    PRESENT,
    REGISTRATIONS,
    SCHEDULE,
    STATUS,
    duration_minutes,
    excess,
    minutes,
    signed_offset_minutes,
    ratio,
)

MASKED_RECORDS_SQL = f"""
SELECT src_ord, nip, tanggal, if({STATUS} = 'hadir', 1, 0) AS hadir,
    if({STATUS} = 'terlambat', 1, 0) AS terlambat, if({STATUS} = 'absen', 1, 0) AS absen,
    if({STATUS} = 'izin', 1, 0) AS izin, if({PRESENT}, 1, 0) AS present,
    if({PRESENT}, waktu_masuk, NULL) AS waktu_masuk,
    if({PRESENT}, waktu_keluar, NULL) AS waktu_keluar,
    if({PRESENT}, terlambat_menit, NULL) AS terlambat_menit,
    if({PRESENT}, lembur_menit, NULL) AS lembur_menit
FROM {DATED_RECORDS}
"""

CLOCK_TIMESTAMPS_SQL = f"""
SELECT src_ord, tanggal + to_minutes({minutes("jam_masuk")}) AS shift_start,
    shift_start + to_minutes({duration_minutes("jam_masuk", "jam_keluar")}) AS shift_end,
    shift_start + to_minutes({signed_offset_minutes("waktu_masuk", "jam_masuk")}) AS clock_in,
    shift_end + to_minutes({signed_offset_minutes("waktu_keluar", "jam_keluar")}) AS clock_out,
    date_diff('minute', clock_in, clock_out)::INT AS worked_minutes
FROM {DATED_RECORDS} JOIN {SCHEDULE} USING (kode_shift)
"""

LATE_AND_OVERTIME_MINUTES_SQL = f"""
SELECT src_ord, if({PRESENT}, {excess("waktu_masuk", "jam_masuk")}, NULL) AS late_minutes,
    if({PRESENT}, {excess("waktu_keluar", "jam_keluar")}, NULL) AS overtime_minutes
FROM raw_attendance LEFT JOIN {SCHEDULE} USING (kode_shift)
"""

MINUTES_AUDIT_SQL = f"""
WITH pairs AS (
    SELECT id_shift, unnest(['terlambat', 'lembur']) AS measure,
        unnest([terlambat_menit, lembur_menit]) AS kept,
        unnest([{excess("waktu_masuk", "jam_masuk")},
            {excess("waktu_keluar", "jam_keluar")}]) AS due
    FROM wh_absensi JOIN wh_shift USING (id_shift) WHERE {PRESENT})
SELECT id_shift, measure, count(*) AS compared, count(*) FILTER (kept < due) AS understated,
    count(*) FILTER (kept > due) AS overstated, sum(kept)::BIGINT AS stored_minutes,
    sum(due)::BIGINT AS recomputed_minutes
FROM pairs WHERE kept IS NOT NULL AND due IS NOT NULL GROUP BY id_shift, measure
"""

CALENDAR_SPINE_SQL = f"""
WITH spine AS (
    SELECT unnest(generate_series(min(tanggal), max(tanggal), INTERVAL 1 DAY))::DATE AS tanggal
    FROM {DATED_RECORDS})
SELECT tanggal, tanggal::VARCHAR AS iso_text, dayname(tanggal) AS hari,
    monthname(tanggal) AS bulan, year(tanggal)::INT AS tahun, quarter(tanggal)::INT AS kuartal,
    isodow(tanggal) <= 5 AS hari_kerja, count(src_ord) AS records
FROM spine LEFT JOIN {DATED_RECORDS} USING (tanggal) GROUP BY tanggal
"""

WORKDAY_ROSTER_SQL = f"""
SELECT *, dayname(tanggal) AS hari FROM (
    SELECT src_ord, nip, departemen, DATE '2025-03-31' - unnest(range(31))::INT AS tanggal
    FROM {REGISTRATIONS})
WHERE isodow(tanggal) <= 5
"""

# Daily date spine over each employee's active range; `seen` and `came` are null on days without facts.
_ACTIVE_DAYS = f"""
recorded AS (
    SELECT id_karyawan, tanggal, tanggal AS seen, bool_or({PRESENT}) AS came
    FROM wh_absensi JOIN wh_waktu USING (id_waktu) GROUP BY id_karyawan, tanggal),
spans AS (
    SELECT id_karyawan,
        unnest(generate_series(min(tanggal), max(tanggal), INTERVAL 1 DAY))::DATE AS tanggal
    FROM recorded GROUP BY id_karyawan),
active AS (
    SELECT * FROM spans LEFT JOIN recorded USING (id_karyawan, tanggal)
    JOIN wh_karyawan USING (id_karyawan))
"""

MISSING_ATTENDANCE_SQL = f"""
WITH {_ACTIVE_DAYS}
SELECT id_karyawan, tanggal, nip, departemen,
    max(seen) OVER (PARTITION BY id_karyawan ORDER BY tanggal) AS last_seen
FROM active QUALIFY seen IS NULL AND isodow(tanggal) <= 5
"""

ROSTER_COVERAGE_SQL = f"""
WITH {_ACTIVE_DAYS}
SELECT departemen, {MONTH_START} AS month_start, count(DISTINCT id_karyawan) AS employees,
    count(*) AS expected_days, count(seen) AS recorded_days, count(*) FILTER (came) AS present_days,
    {ratio("100 * count(*) FILTER (came)", "count(*)", 2)} AS present_pct
FROM active WHERE isodow(tanggal) <= 5 GROUP BY 1, 2
"""

SHORT_REST_PERIODS_SQL = f"""
WITH worked AS (
    SELECT id_absensi, id_karyawan, tanggal, tanggal + to_minutes({minutes("jam_masuk")}) AS began,
        began + to_minutes({duration_minutes("jam_masuk", "jam_keluar")})
            + to_minutes(if(lembur_menit > 0, lembur_menit, 0)) AS ended
    FROM wh_absensi JOIN wh_waktu USING (id_waktu) JOIN wh_shift USING (id_shift) WHERE {PRESENT})
SELECT id_absensi, id_karyawan, tanggal, lag(id_absensi) OVER timeline AS previous_id_absensi,
    date_diff('minute', lag(ended) OVER timeline, began) AS rest_minutes
FROM worked WHERE ended IS NOT NULL
WINDOW timeline AS (PARTITION BY id_karyawan ORDER BY began, id_absensi)
QUALIFY lag(tanggal) OVER timeline <> tanggal AND rest_minutes < 660
"""

HOURLY_HEADCOUNT_SQL = f"""
WITH visits AS MATERIALIZED (
    SELECT lokasi, id_karyawan,
        tanggal + to_minutes({minutes("jam_masuk")} + {signed_offset_minutes("waktu_masuk", "jam_masuk")}) AS came,
        came + to_minutes({duration_minutes("waktu_masuk", "waktu_keluar")}) AS went
    FROM {DEPARTMENT_FACTS} JOIN wh_shift USING (id_shift) WHERE {PRESENT})
SELECT lokasi, at_hour, count(*) AS stays, count(DISTINCT id_karyawan) AS employees
FROM (SELECT *, date_trunc('hour', came) + to_hours(unnest(range(25))) AS at_hour FROM visits)
WHERE came <= at_hour AND at_hour < went GROUP BY lokasi, at_hour
"""

MONTHLY_TIMESHEET_SQL = f"""
SELECT id_karyawan, {MONTH_START} AS month_start, nip, count(*) AS recorded_days,
    {ALL_STATUS_COUNTS},
    count(*) FILTER ({STATUS} NOT IN ('hadir', 'terlambat', 'absen', 'izin')) AS other_days,
    (sum(terlambat_menit) FILTER ({PRESENT}))::BIGINT AS total_terlambat_menit,
    {ratio(f"sum(lembur_menit) FILTER ({PRESENT})", "60", 1)} AS total_lembur_jam
FROM {EMPLOYEE_DAYS} JOIN wh_karyawan USING (id_karyawan) GROUP BY 1, 2, 3
"""

WEEKLY_OVERTIME_SQL = f"""
SELECT *, (sum(overtime_minutes) OVER (PARTITION BY id_karyawan, iso_year ORDER BY week_start))
    ::BIGINT AS year_to_date_minutes
FROM (
    SELECT id_karyawan, date_trunc('week', tanggal)::DATE AS week_start,
        isoyear(tanggal)::INT AS iso_year, count(*) AS overtime_days,
        sum(lembur_menit)::BIGINT AS overtime_minutes
    FROM {EMPLOYEE_DAYS} WHERE {PRESENT} AND lembur_menit > 0 GROUP BY 1, 2, 3)
"""
