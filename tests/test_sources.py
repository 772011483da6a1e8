"""Test loading the same tables from files, Python lists and the catalog."""

from datetime import date

import pytest
from rollcall.reports.summaries import monthly_summary
from rollcall.schemas import RAW_ATTENDANCE, RAW_EMPLOYEES
from rollcall.sources.files import FORMAT_OPTIONS
from rollcall.sources.tables import raw_from_lists, read_raw
from rollcall.star.facts import build_star
from tests.support import collect_row_counts, collect_rows


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_dirty_records_round_trip_in_every_file_format(
    spark, awkward_dir, tmp_path, file_format
):
    for table in (RAW_EMPLOYEES, RAW_ATTENDANCE):
        source_df = read_raw(spark, awkward_dir)[table]
        path = f"{tmp_path}/{table.name}.{file_format}"
        source_df.write.options(**FORMAT_OPTIONS[file_format]).save(path, file_format)
        assert collect_row_counts(
            read_raw(spark, str(tmp_path))[table]
        ) == collect_row_counts(source_df)


def test_build_star_from_python_lists(spark):
    raw = raw_from_lists(
        spark,
        employees=[{"nip": "other"}, {"nip": 7, "departemen": "it"}],
        shifts=[{"kode_shift": "day"}],
        departments=[{"nama_departemen": "IT"}],
        attendance=[
            {
                "nip": 7,
                "tanggal": date(2025, 5, 1),
                "kode_shift": "DAY",
                "lembur_menit": 5,
            }
        ],
    )
    assert collect_rows(build_star(raw).facts) == [
        (1, 2, 1, 1, 1, None, None, None, None, 5)
    ]
