"""DuckDB reference queries for testing the employee history jobs."""

from rollcall.functions.sql import DATED_RECORDS, REGISTRATIONS, qualify_latest

VALID_REGISTRATIONS = f"""(
SELECT * FROM {REGISTRATIONS} WHERE nip NOT IN ('NONE', '') AND join_date IS NOT NULL)"""

EMPLOYEE_HISTORY_SQL = f"""
WITH winners AS (
    SELECT *, [nama, departemen, jabatan, status_kerja] AS details
    FROM {VALID_REGISTRATIONS} {qualify_latest("nip, join_date")}),
changes AS (
    SELECT * FROM winners
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY nip ORDER BY join_date))
SELECT nip, row_number() OVER timeline AS version_no, nama, departemen, jabatan, status_kerja,
    join_date AS valid_from, lead(join_date) OVER timeline AS valid_to,
    lead(join_date) OVER timeline IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY nip ORDER BY join_date)
"""

ATTENDANCE_AS_OF_REGISTRATION_SQL = f"""
SELECT a.src_ord, a.nip, tanggal, r.src_ord AS employee_src_ord, departemen, jabatan
FROM {DATED_RECORDS} a LEFT JOIN {REGISTRATIONS} r ON r.nip = a.nip AND join_date <= tanggal
QUALIFY row_number() OVER (PARTITION BY a.src_ord ORDER BY join_date DESC, r.src_ord DESC) = 1
"""

IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE people AS {REGISTRATIONS},
links AS (
    SELECT a.src_ord AS one, b.src_ord AS other FROM people a JOIN people b USING (nip)
    WHERE nip NOT IN ('NONE', '')
    UNION
    SELECT a.src_ord, b.src_ord FROM people a JOIN people b USING (nama, join_date)
    WHERE nama NOT IN ('NONE', '')),
reached AS (
    SELECT src_ord, src_ord AS linked FROM people
    UNION
    SELECT src_ord, other FROM reached JOIN links ON one = linked)
SELECT src_ord, min(linked) AS person_id, count(*) AS registrations FROM reached GROUP BY src_ord
"""
