"""DuckDB reference queries for testing each streaming job's output after the full feed."""

from rollcall.functions.sql import (
    CURRENT_RECORDS,
    MEASURES,
    REGISTRATIONS,
    STATUS,
    parse_date,
)
from rollcall.reports.sql import DAILY_COLUMNS
from rollcall.star.sql import BUILT_STAR

INGESTED_FACTS_SQL = f"""
WITH {BUILT_STAR}
SELECT src_ord, id_karyawan, id_shift, id_departemen, tanggal, {MEASURES} FROM matched
"""

LIVE_DAILY_ATTENDANCE_SQL = f"""
WITH {BUILT_STAR} SELECT {DAILY_COLUMNS} FROM matched GROUP BY tanggal, hari, departemen
"""

# The stream keeps the lowest `src_ord` only if no later duplicate arrives in an earlier batch.
DISTINCT_RECORDS_SQL = f"""
SELECT nip, tanggal, kode_shift, {MEASURES}, min(src_ord) AS src_ord
FROM raw_attendance GROUP BY ALL
"""

LATE_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY sum(terlambat_menit) DESC, nip) AS row_no, nip,
    count(*) AS late_days, sum(terlambat_menit)::BIGINT AS late_minutes
FROM {CURRENT_RECORDS} SEMI JOIN {REGISTRATIONS} USING (nip)
WHERE terlambat_menit > 0 GROUP BY nip QUALIFY row_no <= 20
"""

EMPLOYEE_STATUS_SQL = f"""
WITH days AS (
    SELECT *, bool_and({STATUS} IS NOT DISTINCT FROM 'absen')
        OVER (PARTITION BY nip ORDER BY tanggal DESC) AS in_run
    FROM {CURRENT_RECORDS})
SELECT nip, max(tanggal) AS last_day, last(status_absen ORDER BY tanggal) AS last_status,
    count(*) FILTER (in_run) AS absent_run, count(*) FILTER (in_run) >= 3 AS alert
FROM days GROUP BY nip
"""

HOURLY_ARRIVALS_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS records,
    count(*) FILTER (delay IS NULL) AS bad_dates, count(*) FILTER (delay > 1) AS delayed,
    count(*) FILTER (delay < 0) AS future_dated, max(delay)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE - {parse_date("tanggal")} AS delay FROM raw_attendance)
WHERE received_at IS NOT NULL GROUP BY 1
"""
