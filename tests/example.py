"""Raw records and expected star schema for a fictional company, small enough to verify by hand."""

from datetime import date

from tests.data import date_row

EXAMPLE = {
    "raw_departments": [
        (1, "hr", "Head Office"),
        (2, " IT ", "Depot"),
        (3, "Finance", "Annex"),
    ],
    "raw_shifts": [
        (1, "PAGI", "08:00", "16:00", "Morning"),
        (2, "siang", "13:00", "21:00", "Afternoon"),
        (3, "MALAM", "21:00", "05:00", "Night"),
    ],
    "raw_employees": [
        (1, " e1 ", "Ani", "it", "Clerk", "Tetap", "2024-09-01"),
        (2, "E2", "Budi ", "IT", "Chief", "Magang", "2024-10-15"),
        (3, "E3", "ani", "HR", "Foreman", "Tetap", "2025-01-06"),
        (4, "E4", "Citra", "HR", "Clerk", "Magang", "2025-02-03"),
        (5, "E5", "Dewi", "Legal", "Clerk", None, "2025-03-03"),
    ],
    "raw_attendance": [
        (1, "E1", "2025-05-26", "PAGI", "Hadir", "08:00", "16:30", 0, 30),
        (2, "E2", "2025-05-26", "MALAM", "Terlambat", "21:45", "06:00", 45, 60),
        (3, "E3", "2025-05-26", "SIANG", "Terlambat", "13:05", "20:40", 5, 0),
        (4, "E4", "2025-05-26", "PAGI", "Absen"),
        (5, "E1", "2025-05-30", "PAGI", "Terlambat", "08:45", "16:33", 45, 33),
        (6, "E2", "2025-05-30", "SIANG", "Izin"),
        (7, "E1", "2025-06-02", "PAGI", "Absen"),
        (8, "E3", "2025-06-02", "PAGI", "Hadir", "08:00", "16:00", 0, 0),
        (9, "E4", "2025-06-02", "MALAM", "Izin"),
        (10, "E3", "2025-06-07", "PAGI", "Hadir", "08:00", "15:30", 0, 0),
        (11, "E1", "not-a-date", "PAGI", "Absen"),
        (12, "E5", "2025-06-03", "PAGI", "Absen"),
        (13, "e2", "2025-06-02", "PAGI", "Absen"),
        (14, "E2", "2025-06-02", "SORE", "Absen"),
    ],
    "wh_departemen": [
        (1, "HR", "HEAD OFFICE"),
        (2, "IT", "DEPOT"),
        (3, "FINANCE", "ANNEX"),
    ],
    "wh_shift": [
        (1, "PAGI", "08:00", "16:00", "MORNING"),
        (2, "SIANG", "13:00", "21:00", "AFTERNOON"),
        (3, "MALAM", "21:00", "05:00", "NIGHT"),
    ],
    "wh_karyawan": [
        (1, "E1", "ANI", "IT", "CLERK", "TETAP", date(2024, 9, 1)),
        (2, "E2", "BUDI", "IT", "CHIEF", "MAGANG", date(2024, 10, 15)),
        (3, "E3", "ANI", "HR", "FOREMAN", "TETAP", date(2025, 1, 6)),
        (4, "E4", "CITRA", "HR", "CLERK", "MAGANG", date(2025, 2, 3)),
        (5, "E5", "DEWI", "LEGAL", "CLERK", "NONE", date(2025, 3, 3)),
    ],
    "wh_waktu": [
        date_row(1, date(2025, 5, 26)),
        date_row(2, date(2025, 5, 30)),
        date_row(3, date(2025, 6, 2)),
        date_row(4, date(2025, 6, 7)),
        date_row(5, date(2025, 6, 3)),
    ],
    "wh_absensi": [
        (1, 1, 1, 1, 2, "Hadir", "08:00", "16:30", 0, 30),
        (2, 2, 1, 3, 2, "Terlambat", "21:45", "06:00", 45, 60),
        (3, 3, 1, 2, 1, "Terlambat", "13:05", "20:40", 5, 0),
        (4, 4, 1, 1, 1, "Absen", None, None, None, None),
        (5, 1, 2, 1, 2, "Terlambat", "08:45", "16:33", 45, 33),
        (6, 2, 2, 2, 2, "Izin", None, None, None, None),
        (7, 1, 3, 1, 2, "Absen", None, None, None, None),
        (8, 3, 3, 1, 1, "Hadir", "08:00", "16:00", 0, 0),
        (9, 4, 3, 3, 1, "Izin", None, None, None, None),
        (10, 3, 4, 1, 1, "Hadir", "08:00", "15:30", 0, 0),
    ],
}

# The same star schema with each violation type. Fact 12 has two; fact 13 only references an invalid employee.
CORRUPTED_EXAMPLE = EXAMPLE | {
    "wh_karyawan": [
        *EXAMPLE["wh_karyawan"],
        (6, "E" * 21, "𠮟" * 100, "IT", "CLERK", "TETAP", date(2025, 1, 1)),
    ],
    "wh_absensi": [
        *EXAMPLE["wh_absensi"],
        EXAMPLE["wh_absensi"][0],
        (11, 1, 1, 99, 1, "Hadir"),
        (12, 1, 1, 99, 1, None),
        (13, 6, 1, 1, 1, "Hadir"),
    ],
}
