"""Compare the upload parsers with Python's csv and json modules. Malformed lines are synthetic."""

import csv
import json
import random
import re

import pytest

from rollcall.operators.frames import create_small_df
from rollcall.schemas import RAW_UPLOADS, RECORD_COLUMNS
from rollcall.sources import uploads
from rollcall.sources.tables import read_table
from tests.support import collect_rows

HEADER = ",".join(RECORD_COLUMNS)
CSV_LINES = [
    "E1,2025-04-07,DAY,Hadir,08:00,16:00,0,5",
    '"E1"," padded ","a, b","say ""hi""","","\\","-3","+007"',
    ' E1 ,\t,#,null,\\N,"""",,""',
    "#E1,\0,é,𠮟,',\\,2147483647,-2147483648",
    '"""a""","a""""b",""",""","two\nlines",",",x,,',
    *['\ufeffE1,a\uffff,"a\rb",,,,1,'] * 8,
    ",,,,,,,",
    ",,,,,,",
    ",,,,,,,,",
    "," * 30_000,
    " ",
    HEADER.upper(),
    "x" * 100_000 + ",,,,,,1,2",
    *(
        f",,,,,,{minutes},"
        for minutes in ("2147483648", "7.5", " 5", "5 ", "1e3", "-", "٣", "0x1")
    ),
]
JSON_LINES = [
    '{"nip": "E1", "tanggal": "2025-04-07", "status_absen": " Hadir", "terlambat_menit": -5}',
    ' {"lembur_menit":2147483647 , "nip":"\\u00e9\\n\\"\\ud83d\\ude00","kode_shift":""}\t',
    '{"NIP": "x", "extra": {"nip": "y", "list": [1, {"a": null}]}, "malformed": "no"}',
    '{"terlambat_menit": null, "waktu_masuk": "100%s"}',
    "{}",
    *(
        f'{{"lembur_menit": {v}}}'
        for v in ('"5"', '""', "5.0", "1e2", "2147483648", "true", "[5]")
    ),
    *(
        f'{{"extra": {value}}}'
        for value in ("NaN", "01", "'x'", '"\t"', "+1", "/* */ 1")
    ),
    *(
        f'{{"nip": "E1"}}{suffix}'
        for suffix in (" junk", "{}", ",{}", ",", "}", "]}", '], "x": [1')
    ),
    *(
        "null",
        "5",
        '"text"',
        "[]",
        '[{"nip": "E1"}]',
        " ",
        '{"nip": "E1"',
        '{nip: "E1"}',
    ),
]


def is_int32(value) -> bool:
    return type(value) is int and -(2**31) <= value < 2**31


def csv_record(line: str) -> tuple | None:
    fields = [field or None for field in next(csv.reader([line]))]
    if len(fields) != 8 or not all(
        re.fullmatch("[+-]?[0-9]+", f or "0") for f in fields[6:]
    ):
        return None
    minutes = [field and int(field) for field in fields[6:]]
    return (
        (*fields[:6], *minutes)
        if all(is_int32(value or 0) for value in minutes)
        else None
    )


def json_record(line: str) -> tuple | None:
    try:
        payload = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    record = tuple(payload.get(name) for name in RECORD_COLUMNS)
    return (
        record
        if all(value is None or is_int32(value) for value in record[6:])
        else None
    )


def get_expected_parse_results(lines, extension: str, parse_line) -> list[tuple]:
    skipped_lines = (None, "", HEADER) if extension == ".csv" else (None, "")
    return sorted(
        (
            line_id,
            file_name,
            parse_line(text) is not None,
            *(parse_line(text) or [None] * 8),
        )
        for line_id, file_name, text in lines
        if file_name.endswith(extension) and text not in skipped_lines
    )


def generate_single_char_deletions(line: str) -> list[str]:
    return [line[:i] + line[i + 1 :] for i in range(len(line))]


@pytest.mark.parametrize(
    ("extension", "texts", "parse", "by_python"),
    [
        (".csv", CSV_LINES, uploads.parse_csv_lines, csv_record),
        (".jsonl", JSON_LINES, uploads.parse_json_lines, json_record),
    ],
    ids=["csv", "json"],
)
def test_edge_cases_match_reference_parser(
    spark, store, extension, texts, parse, by_python
):
    truncated = [texts[0][:length] for length in range(len(texts[0]))]
    texts = [
        *texts,
        *truncated,
        *generate_single_char_deletions(texts[0]),
        texts[0],
        None,
        HEADER,
    ]
    random.Random(0).shuffle(texts)
    lines = [(n, f"a{extension}", text) for n, text in enumerate(texts)] + [
        (-1, "a.txt", "x")
    ]
    expected = get_expected_parse_results(lines, extension, by_python)

    result_df = uploads.ingest(
        create_small_df(spark, lines, RAW_UPLOADS.ddl), parse, store
    )
    assert sorted(collect_rows(result_df)) == expected
    quarantined = sorted(collect_rows(store.current().read(uploads.QUARANTINED)))
    assert quarantined == [
        lines[line_id] for line_id, _, accepted, *_ in expected if not accepted
    ]


@pytest.mark.parametrize(
    ("extension", "job", "by_python"),
    [
        (".csv", uploads.run_ingest_csv_uploads, csv_record),
        (".jsonl", uploads.run_ingest_json_uploads, json_record),
    ],
    ids=["csv", "json"],
)
def test_ingests_sample_and_empty_uploads(
    spark, sample_dir, empty_dir, extension, job, by_python
):
    lines = collect_rows(read_table(spark, sample_dir, RAW_UPLOADS))
    assert sorted(collect_rows(job(spark, sample_dir))) == get_expected_parse_results(
        lines, extension, by_python
    )
    assert job(spark, empty_dir).isEmpty()


def test_extra_json_fields_may_be_any_size_but_must_be_well_formed(spark):
    def make_nested_field(depth: int, leaf: str = "1") -> str:
        return '"x": ' + '[{"a]": ' * depth + leaf + "}]" * depth

    valid = [
        '"x": ' + "9" * 1200,
        f'"{"n" * 60_000}": 1',
        make_nested_field(499),
        make_nested_field(20_000),
    ]
    invalid = [
        make_nested_field(600, "01"),
        make_nested_field(600, "NaN"),
        make_nested_field(600)[:-1],
        make_nested_field(600) + "}{",
    ]
    invalid += ['"lembur_menit": ' + "9" * 1200, f'{valid[0]}, "lembur_menit": 5.0']
    texts = [
        f'{{"nip": "\\u00e9", {extra}, "terlambat_menit": 7}}'
        for extra in valid + invalid
    ]
    lines_df = create_small_df(
        spark, [(n, "a.jsonl", t) for n, t in enumerate(texts)], RAW_UPLOADS.ddl
    )
    parsed_df = uploads.parse_json_lines(lines_df).select(
        "accepted", "nip", "terlambat_menit"
    )
    assert collect_rows(parsed_df) == [(True, "é", 7)] * 4 + [(False, None, None)] * 6


def test_uploaded_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "raw_uploads").mkdir()
    lines = HEADER, CSV_LINES[0], 'stray"quote,,,,,,,'
    (tmp_path / "raw_uploads" / "gate.csv").write_text("\r\n".join(lines))
    parsed_df = uploads.run_ingest_csv_uploads(spark, str(tmp_path))
    assert collect_rows(parsed_df.select("file_name", "accepted", "lembur_menit")) == [
        ("gate.csv", True, 5),
        ("gate.csv", False, None),
    ]
