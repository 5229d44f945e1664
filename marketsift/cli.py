"""Command-line interface to list jobs, run a job, or restore an earlier version of a stored table."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any

from pyspark.sql import DataFrame

from marketsift import plans, streaming
from marketsift.session import build_session
from marketsift.sources.store import NothingToStore, Store
from marketsift.workspace import scratch_space

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages with signature ``(spark, data_dir, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    if list(inspect.signature(member).parameters)[:2] == [
                        "spark",
                        "data_dir",
                    ]:
                        jobs[name] = member
    return jobs


def _parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    arguments = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has {', '.join(parameters) or 'none'}"
            )
        annotation = parameters[name].annotation
        is_string = annotation is str or (
            isinstance(annotation, UnionType) and str in annotation.__args__
        )
        arguments[name] = (
            value
            if is_string
            else json.loads(value.lower() if annotation is bool else value)
        )
    return arguments


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketsift")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--out", help="store the job's tables here, and its result as results/JOB"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter: text or JSON",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    versions_parser = subparsers.add_parser(
        "versions", help="list the versions of a stored table, the current one last"
    )
    versions_parser.add_argument("table", metavar="TABLE")
    versions_parser.add_argument(
        "--out", required=True, help="the folder in which a job stored the table"
    )
    versions_parser.add_argument(
        "--restore",
        type=int,
        metavar="NUMBER",
        help="first make this version current again",
    )
    for subparser in (run_parser, versions_parser):
        subparser.add_argument(
            "--format",
            default="parquet",
            help="parquet, orc, json, or a database's connector",
        )
        subparser.add_argument(
            "--database",
            help="keep a view of each replaced table in this database of the catalog",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def _show_versions(options: argparse.Namespace) -> None:
    store = Store(
        build_session(options.master),
        options.out,
        options.format,
        database=options.database,
    )
    if options.restore is not None:
        try:
            store.restore(options.table, options.restore)
        except LookupError as error:
            raise SystemExit(str(error)) from error
    for version in store.versions(options.table):
        print(f"{version.number:6}  {version.folder}  {version.label}".rstrip())


def _run_job(job: Job, options: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketsift").setLevel(logging.INFO)
    arguments = _parse_job_arguments(job, options.set)
    parameters = inspect.signature(job).parameters
    if "fail_if_empty" in parameters:
        arguments.setdefault("fail_if_empty", True)
    out_parameter = parameters.get("out")
    if (
        out_parameter
        and out_parameter.default is out_parameter.empty
        and not options.out
    ):
        raise SystemExit(f"{options.job} needs --out")
    spark = build_session(options.master)
    store = (
        Store(spark, options.out, options.format, database=options.database)
        if options.out
        else None
    )
    if out_parameter:
        arguments["out"] = store
    with scratch_space(spark):
        try:
            result_df = job(spark, options.data, **arguments)
        except NothingToStore as error:
            raise SystemExit(f"{options.job}: {error}") from error
        if store:
            store.export(f"results/{options.job}", result_df)
            result_df = store.read(f"results/{options.job}", result_df.schema)
        result_df.show(options.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point of the ``marketsift`` command."""
    jobs = find_jobs()
    options = _build_parser(list(jobs)).parse_args(argv)
    if options.command == "run":
        _run_job(jobs[options.job], options)
    elif options.command == "versions":
        _show_versions(options)
    else:
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
