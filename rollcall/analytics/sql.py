"""DuckDB reference queries used to test the analytics jobs that return exact results."""

from rollcall.functions.sql import (
    ATTENDANCE_RATE,
    DEPARTMENT_FACTS,
    EMPLOYEE_DAYS,
    STATUS,
    mean,
    ratio,
    share,
)

ATTENDANCE_ROLLUP_SQL = f"""
SELECT lokasi, departemen, tahun, kuartal, count(*) AS total_absen,
    count(DISTINCT id_karyawan) AS employees, {ATTENDANCE_RATE} AS persentase_hadir,
    {mean("terlambat_menit")} AS rata_terlambat
FROM {DEPARTMENT_FACTS}
GROUP BY ROLLUP (lokasi, departemen), ROLLUP (tahun, kuartal) HAVING count(*) > 0
"""

ROLLING_ATTENDANCE_RATE_SQL = f"""
WITH facts AS {DEPARTMENT_FACTS}
SELECT day.departemen, day.tanggal, count(*) AS total_absen,
    count(DISTINCT id_karyawan) AS employees, {ATTENDANCE_RATE} AS persentase_hadir
FROM (SELECT DISTINCT departemen, tanggal FROM facts) day
JOIN facts ON facts.departemen = day.departemen
    AND facts.tanggal BETWEEN day.tanggal - 29 AND day.tanggal
GROUP BY day.departemen, day.tanggal
"""

UNUSUAL_ATTENDANCE_DAYS_SQL = f"""
WITH rates AS (
    SELECT departemen, tanggal, count(*) AS total_absen, ({ATTENDANCE_RATE} * 100)::BIGINT AS points
    FROM {DEPARTMENT_FACTS} WHERE hari_kerja GROUP BY departemen, tanggal),
centred AS (SELECT *, median(points) OVER (PARTITION BY departemen) AS usual FROM rates),
scaled AS (
    SELECT *, median(abs(points - usual)) OVER (PARTITION BY departemen) AS spread FROM centred)
SELECT departemen, tanggal, total_absen, points / 100 AS persentase_hadir,
    usual / 100 AS median_rate, spread / 100 AS median_deviation
FROM scaled WHERE points < usual - 3 * spread
"""

AUDIT_SAMPLE_SQL = f"""
SELECT id_absensi, departemen, month_start,
    row_number() OVER (stratum ORDER BY sha256('audit:' || id_absensi)) AS draw_no,
    count(*) OVER stratum AS stratum_rows, stratum_rows / least(stratum_rows, 25) AS weight
FROM {DEPARTMENT_FACTS} WINDOW stratum AS (PARTITION BY departemen, month_start)
QUALIFY draw_no <= 25
"""

TOP_LATE_PER_DEPARTMENT_SQL = f"""
WITH late AS (
    SELECT departemen, month_start, id_karyawan, count(*) AS late_facts,
        sum(terlambat_menit)::BIGINT AS late_minutes
    FROM {DEPARTMENT_FACTS} WHERE terlambat_menit > 0 GROUP BY 1, 2, 3)
SELECT departemen, month_start,
    row_number() OVER (peers ORDER BY late_minutes DESC, id_karyawan) AS row_no,
    id_karyawan, late_facts, late_minutes,
    {ratio("100 * late_minutes", "sum(late_minutes) OVER peers", 2)} AS share_pct
FROM late WINDOW peers AS (PARTITION BY departemen, month_start) QUALIFY row_no <= 20
"""

ABSENCE_STREAKS_SQL = f"""
WITH days AS (
    SELECT id_karyawan, tanggal, {STATUS} = 'absen' AS away,
        row_number() OVER timeline AS day_no, lead(tanggal) OVER timeline AS next_day
    FROM {EMPLOYEE_DAYS} WINDOW timeline AS (PARTITION BY id_karyawan ORDER BY tanggal)),
absences AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY id_karyawan ORDER BY tanggal) AS streak
    FROM days WHERE away)
SELECT id_karyawan, min(tanggal) AS first_day, max(tanggal) AS last_day, count(*) AS absent_days,
    last(next_day ORDER BY tanggal) AS next_recorded_day
FROM absences GROUP BY id_karyawan, streak HAVING count(*) >= 3
"""

TENURE_COHORTS_SQL = f"""
WITH hires AS (SELECT *, date_trunc('month', join_date)::DATE AS join_month FROM wh_karyawan),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY status_kerja, join_month) AS cohort_size FROM hires)
SELECT status_kerja, join_month, date_diff('month', join_month, tanggal)::INT AS tenure_months,
    cohort_size, count(DISTINCT id_karyawan) AS employees, count(*) AS total_absen,
    {share(f"{STATUS} = 'absen'")} AS absent_pct, {share(f"{STATUS} = 'terlambat'")} AS late_pct
FROM wh_absensi JOIN wh_waktu USING (id_waktu) JOIN cohorts USING (id_karyawan) GROUP BY 1, 2, 3, 4
"""

FREQUENT_NUMBERS_SQL = """
SELECT nip, count(*) AS estimated_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM raw_attendance WHERE nip IS NOT NULL GROUP BY nip
QUALIFY 200 * estimated_records >= total_records
"""
