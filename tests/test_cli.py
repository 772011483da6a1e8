"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from rollcall import cli


def parse(*argv: str) -> dict:
    return vars(cli.build_parser().parse_args(argv))


def test_every_job_has_one_line_docstring():
    jobs = cli.find_jobs()
    assert "warehouse_refresh" in jobs
    assert [
        name for name, job in jobs.items() if len((job.__doc__ or "").splitlines()) != 1
    ] == []


def test_options_are_parsed_as_job_parameter_types(spark, example_dir, tmp_path):
    output_path = str(tmp_path / "roster")
    args = parse(
        "workday_roster",
        example_dir,
        "--end",
        "2025-06-21",
        "--days-back",
        "30",
        "--save",
        output_path,
    )
    assert (args["end"], args["days_back"]) == (date(2025, 6, 21), 30)
    cli.execute(spark, **args)
    assert spark.read.parquet(output_path).count() == 5 * 22


def test_reports_run_on_refreshed_warehouse(spark, example_dir, store, capsys):
    cli.execute(
        spark, **parse("warehouse_refresh", example_dir, "--warehouse-dir", store.root)
    )
    cli.execute(spark, **parse("shift_stats", store.root))
    assert "MORNING" in capsys.readouterr().out


def test_unknown_job_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        parse("no_such_job", "in")
