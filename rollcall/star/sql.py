"""DuckDB reference queries for testing the star schema build and its reconciliation."""

from rollcall.functions.sql import (
    DATED_RECORDS,
    MEASURES,
    REGISTRATIONS,
    clean_columns,
    strip,
    parse_date,
)

EMPLOYEE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY src_ord) AS id_karyawan, * EXCLUDE (src_ord)
FROM {REGISTRATIONS}
"""

DATE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY min(src_ord)) AS id_waktu, tanggal,
    dayname(tanggal) AS hari, monthname(tanggal) AS bulan, year(tanggal)::INT AS tahun,
    isodow(tanggal) <= 5 AS hari_kerja, quarter(tanggal)::INT AS kuartal
FROM {DATED_RECORDS} GROUP BY tanggal
"""

SHIFT_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY src_ord) AS id_shift, {clean_columns("kode_shift")},
    jam_masuk, jam_keluar, {clean_columns("deskripsi")}
FROM raw_shifts
"""

DEPARTMENT_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY src_ord) AS id_departemen,
    {clean_columns("nama_departemen", "lokasi")}
FROM raw_departments
"""

# CTEs for the five star schema tables, plus `matched`: the facts with their source columns.
BUILT_STAR = f"""
dim_karyawan AS ({EMPLOYEE_DIMENSION_SQL}),
dim_waktu AS ({DATE_DIMENSION_SQL}),
dim_shift AS ({SHIFT_DIMENSION_SQL}),
dim_departemen AS ({DEPARTMENT_DIMENSION_SQL}),
matched AS (
    SELECT * FROM {DATED_RECORDS}
    JOIN dim_waktu USING (tanggal) JOIN dim_karyawan USING (nip) JOIN dim_shift USING (kode_shift)
    JOIN dim_departemen ON departemen = nama_departemen),
fakta_absensi AS (
    SELECT row_number() OVER (ORDER BY src_ord, id_karyawan, id_shift, id_departemen) AS id_absensi,
        id_karyawan, id_waktu, id_shift, id_departemen, {MEASURES}
    FROM matched)
"""

FACTS_SQL = f"WITH {BUILT_STAR} SELECT * FROM fakta_absensi"

REJECTED_ATTENDANCE_SQL = f"""
WITH {BUILT_STAR}
SELECT src_ord, nip, tanggal, kode_shift, CASE
    WHEN {parse_date("tanggal")} IS NULL THEN 'bad_date'
    WHEN NOT EXISTS (FROM dim_karyawan k WHERE k.nip = a.nip) THEN 'unknown_employee'
    WHEN NOT EXISTS (FROM dim_shift s WHERE s.kode_shift = a.kode_shift) THEN 'unknown_shift'
    ELSE 'unknown_department' END AS reason
FROM raw_attendance a WHERE src_ord NOT IN (SELECT src_ord FROM matched)
"""

RECOVERABLE_ATTENDANCE_SQL = rf"""
WITH {BUILT_STAR},
tidied AS (
    SELECT * REPLACE (
        upper({strip("nip")}) AS nip, upper({strip("kode_shift")}) AS kode_shift,
        regexp_replace({strip("tanggal")}, '^(..)/(..)/(....)$', '\3-\2-\1') AS tanggal)
    FROM raw_attendance)
SELECT tidied.*, reason FROM tidied JOIN ({REJECTED_ATTENDANCE_SQL}) USING (src_ord)
WHERE {parse_date("tidied.tanggal")} IS NOT NULL
    AND tidied.kode_shift IN (SELECT kode_shift FROM dim_shift)
    AND tidied.nip IN (
        SELECT nip FROM dim_karyawan JOIN dim_departemen ON departemen = nama_departemen)
"""

LOAD_RECONCILIATION_SQL = f"""
WITH {BUILT_STAR}
SELECT date_trunc('month', {parse_date("tanggal")})::DATE AS month_start, count(*) AS raw_rows,
    count(*) FILTER (facts IS NULL) AS dropped_rows, count(*) FILTER (facts > 1) AS multiplied_rows,
    coalesce(sum(facts), 0)::BIGINT AS fact_rows,
    coalesce(sum(terlambat_menit), 0)::BIGINT AS raw_late_minutes,
    coalesce(sum(late), 0)::BIGINT AS fact_late_minutes
FROM raw_attendance LEFT JOIN (
    SELECT src_ord, count(*) AS facts, sum(terlambat_menit) AS late FROM matched GROUP BY src_ord
) USING (src_ord)
GROUP BY 1
"""

WIDE_TABLE_SQL = f"""
SELECT id_absensi, nip, nama, jabatan, status_kerja, join_date, tanggal, hari, bulan, tahun,
    kuartal, hari_kerja, kode_shift, jam_masuk, jam_keluar, nama_departemen AS departemen, lokasi,
    {MEASURES}
FROM wh_absensi JOIN wh_karyawan USING (id_karyawan) JOIN wh_waktu USING (id_waktu)
JOIN wh_shift USING (id_shift) JOIN wh_departemen USING (id_departemen)
"""
