"""DuckDB SQL equivalents of the reports and chart tables, used as reference queries in tests."""

from rollcall.functions.sql import (
    ALL_STATUS_COUNTS,
    ATTENDANCE_RATE,
    DEPARTMENT_FACTS,
    mean,
    ratio,
    status_counts,
)

MONTHLY_COLUMNS = f"""
bulan || ' ' || tahun AS bulan_tahun, bulan, tahun, departemen, count(*) AS total_absen,
{ALL_STATUS_COUNTS}, {mean("terlambat_menit")} AS rata_terlambat,
{mean("lembur_menit")} AS rata_lembur, {ATTENDANCE_RATE} AS persentase_hadir
"""

DAILY_COLUMNS = f"""
tanggal, hari, departemen, count(*) AS total_absen, {status_counts("hadir", "terlambat")},
{mean("terlambat_menit")} AS rata_terlambat, {ATTENDANCE_RATE} AS persentase_hadir
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY tahun, bulan, departemen) AS row_no, {MONTHLY_COLUMNS}
FROM {DEPARTMENT_FACTS} GROUP BY tahun, bulan, departemen
"""

DAILY_ATTENDANCE_SQL = f"""
SELECT row_number() OVER (ORDER BY tanggal, hari, departemen) AS row_no, {DAILY_COLUMNS}
FROM {DEPARTMENT_FACTS} GROUP BY tanggal, hari, departemen
"""

EMPLOYEE_STATS_SQL = f"""
SELECT row_number() OVER (
        ORDER BY sum(terlambat_menit) DESC NULLS LAST, nip, nama, departemen, jabatan) AS row_no,
    nip, nama, departemen, jabatan, count(*) AS total_hari_kerja,
    {status_counts("hadir", "terlambat", "absen")},
    sum(terlambat_menit)::BIGINT AS total_terlambat_menit,
    {mean("terlambat_menit")} AS rata_terlambat,
    {ratio("sum(lembur_menit)", "60", 1)} AS total_lembur_jam
FROM wh_absensi JOIN wh_karyawan USING (id_karyawan)
GROUP BY nip, nama, departemen, jabatan QUALIFY row_no <= 20
"""

SHIFT_STATS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, kode_shift, deskripsi) AS row_no,
    kode_shift, deskripsi, count(*) AS total_absen, {status_counts("hadir", "terlambat")},
    {mean("terlambat_menit")} AS rata_terlambat, {mean("lembur_menit")} AS rata_lembur,
    {ATTENDANCE_RATE} AS persentase_hadir
FROM wh_absensi JOIN wh_shift USING (id_shift) GROUP BY kode_shift, deskripsi
"""

MONTHLY_TREND_SQL = f"""
WITH rates AS (
    SELECT departemen, month_start, {ATTENDANCE_RATE}::DECIMAL(5, 2) AS rate
    FROM {DEPARTMENT_FACTS} GROUP BY departemen, month_start)
SELECT r.departemen, r.month_start,
    row_number() OVER (PARTITION BY r.departemen ORDER BY r.month_start) AS point_no,
    monthname(r.month_start) || ' ' || year(r.month_start) AS bulan_tahun,
    r.rate::DOUBLE AS persentase_hadir, (r.rate - m.rate)::DOUBLE AS month_change,
    (r.rate - y.rate)::DOUBLE AS year_change
FROM rates r
LEFT JOIN rates m ON m.departemen = r.departemen AND m.month_start = r.month_start - to_months(1)
LEFT JOIN rates y ON y.departemen = r.departemen AND y.month_start = r.month_start - to_months(12)
"""

DEPARTMENT_STATUS_TOTALS_SQL = f"""
SELECT departemen, {ALL_STATUS_COUNTS} FROM {DEPARTMENT_FACTS} GROUP BY departemen
"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT departemen, unnest(['hadir', 'terlambat', 'absen', 'izin']) AS status,
    unnest([hadir, terlambat, absen, izin]) AS "count"
FROM ({DEPARTMENT_STATUS_TOTALS_SQL})
"""

SHIFT_LATENESS_SQL = f"""
SELECT row_no, kode_shift, deskripsi, rata_terlambat FROM ({SHIFT_STATS_SQL})
"""

EMPLOYEE_LATENESS_SQL = f"""
WITH report AS ({EMPLOYEE_STATS_SQL}),
repairs AS (
    SELECT nama, arg_min(departemen, id_karyawan) AS repaired FROM wh_karyawan
    WHERE id_karyawan IN (SELECT id_karyawan FROM wh_absensi)
        AND nama IN (SELECT nama FROM report GROUP BY nama HAVING count(DISTINCT departemen) > 1)
    GROUP BY nama),
bars AS (
    SELECT *, CASE WHEN (SELECT count(*) > count(DISTINCT nama) FROM report)
        THEN nama || ' (' || nip || ')' ELSE nama END AS nama_tampil
    FROM report LEFT JOIN repairs USING (nama))
SELECT row_number() OVER (
        ORDER BY total_terlambat_menit DESC NULLS LAST, nama_tampil, bars.row_no) AS row_no,
    nama_tampil, total_terlambat_menit, coalesce(repaired, departemen) AS departemen, nip, jabatan,
    total_hari_kerja, rata_terlambat, total_lembur_jam
FROM bars
"""

WEEKDAY_HEATMAP_SQL = f"""
WITH daily AS ({DAILY_ATTENDANCE_SQL})
SELECT hari, list_position(
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], hari
    )::INT AS day_no,
    departemen,
    sum((persentase_hadir * 100)::BIGINT) / (100 * count(persentase_hadir)) AS persentase_hadir
FROM (
    SELECT DISTINCT departemen, unnest((SELECT list(DISTINCT hari) FROM daily)) AS hari FROM daily)
LEFT JOIN daily USING (hari, departemen) GROUP BY hari, departemen
"""
