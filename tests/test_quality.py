"""Test that constraint checks and validation report exactly the errors injected into a valid star schema."""

import pytest
from rollcall.schemas import STAR_TABLES
from rollcall.sources.tables import read_star


@pytest.fixture
def damaged(spark, damaged_dir):
    return read_star(spark, damaged_dir)


def test_schema_declares_expected_nullability_and_column_widths():
    fields = [field for table in STAR_TABLES for field in table.fields]
    nullable_columns = [
        "waktu_masuk",
        "waktu_keluar",
        "terlambat_menit",
        "lembur_menit",
    ]
    assert [field.name for field in fields if not field.required] == nullable_columns
    assert {field.name: field.width for field in fields if field.width} == {
        **dict.fromkeys(["hari", "bulan", "kode_shift"], 10),
        **dict.fromkeys(["nip", "status_kerja", "status_absen"], 20),
        **dict.fromkeys(["departemen", "jabatan", "nama_departemen", "lokasi"], 50),
        **dict.fromkeys(["nama", "deskripsi"], 100),
    }
