"""CLI that exposes each `run_<job>` function as a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date
from logging.handlers import BufferingHandler
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import rollcall
from rollcall.session import build_session
from rollcall.sources.scratch import discard_intermediate_tables

log = logging.getLogger("rollcall")

Job = Callable[..., DataFrame]

ATTENDANCE_PACKAGES = (
    "rollcall.analytics",
    "rollcall.models",
    "rollcall.plans",
    "rollcall.quality",
    "rollcall.reports",
    "rollcall.sources",
    "rollcall.staff",
    "rollcall.star",
    "rollcall.streaming",
    "rollcall.timekeeping",
)

_OPTION_HELP = {
    "output_dir": "where to publish the job's tables (default: a scratch folder)",
    "warehouse_dir": "the warehouse's folder (default: a scratch folder)",
    "export_dir": "where to publish the chart datasets (default: a scratch folder)",
    "chart_dir": "a folder in which each chart is kept current as one CSV file of a fixed name",
    "catalog": "a catalog database in which the tables get names that follow every later run",
    "url": "a JDBC database to load the star into",
    "connections": "the most JDBC connections open at a time (default: %(default)s)",
    "relax": "let widths and foreign keys that the data breaks give way",
    "batch_bytes": "the most bytes of input files in one batch (default: %(default)s)",
    "prune": "delete the folders that this run wrote and then superseded",
    "run_id": "names the input, so that a stopped run can be resumed",
    "delivery_id": "names the delivery, so that it is loaded only once",
    "properties": "a JSON file with the JDBC login and other connection properties",
}


def find_jobs(packages: Sequence[str] = ATTENDANCE_PACKAGES) -> dict[str, Job]:
    """Discover the jobs in the given packages and return them keyed by command name."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__
        ):
            module = importlib.import_module(f"{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("run_"):
                    jobs[name.removeprefix("run_")] = function
    return dict(sorted(jobs.items()))


def build_parser(
    packages: Sequence[str] = ATTENDANCE_PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollcall", description=rollcall.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_flag = parameter.annotation is bool
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                **(
                    {"action": "store_true"}
                    if is_flag
                    else {"type": _get_arg_converter(parameter)}
                ),
            )
    return parser


def execute(spark: SparkSession, job: Job, save: str | None, **job_kwargs) -> int:
    """Run a job, save its result or show the first rows, and return the exit code.

    Some jobs log an error instead of raising, for example when a load is rejected. Any logged
    error sets the exit code to 1 so that a scheduler can detect the failure.
    """
    error_handler = BufferingHandler(capacity=sys.maxsize)
    error_handler.setLevel(logging.ERROR)
    log.addHandler(error_handler)
    try:
        result_df = job(spark, **job_kwargs)
    finally:
        log.removeHandler(error_handler)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=40)
    return 1 if error_handler.buffer else 0


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = ATTENDANCE_PACKAGES
) -> int:
    args = build_parser(packages).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"rollcall {args.job.__name__}")
    try:
        return execute(spark, **vars(args))
    finally:
        discard_intermediate_tables(spark)


def _get_arg_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    if parameter.name == "properties":
        # Read from a file to keep passwords out of the process list and the shell history.
        return lambda path: json.loads(Path(path).read_text(encoding="utf-8"))
    return {date: date.fromisoformat, int: int}.get(parameter.annotation, str)
