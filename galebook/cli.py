"""The ``galebook`` command-line interface."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from galebook.catalog import all_jobs, writes_output, get_job_summary
from galebook.plans.batch_job import run_batch_job
from galebook.session import build_session
from galebook.sinks.database import DatabaseSettings, DatabaseTarget
from galebook.sinks.table import Table
from galebook.sinks.targets import FolderTarget
from galebook.sources.files import RawInput


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On invalid input or configuration, print an error and return exit status 1."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("galebook").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError) as error:
        print(f"galebook: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="galebook", description="Spark jobs for wind forecasts and market orders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run = subparsers.add_parser("run", help="build the six core tables from raw files")
    run.add_argument(
        "--forecast",
        required=True,
        metavar="PATH",
        help="file, folder or glob of the forecast",
    )
    run.add_argument(
        "--forecast-format",
        default="csv",
        metavar="FORMAT",
        help="csv (the default) or json",
    )
    run.add_argument(
        "--orders",
        required=True,
        metavar="PATH",
        help="file, folder or glob of the orders",
    )
    run.add_argument(
        "--orders-format",
        default="json",
        metavar="FORMAT",
        help="json (the default) or csv",
    )
    for source in ("forecast", "orders"):
        help_text = f"an option of the reader of the {source}, such as header=false; may be repeated"
        run.add_argument(
            f"--{source}-option",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=help_text,
        )
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--out", metavar="FOLDER", help="store Parquet tables in this folder"
    )
    target.add_argument(
        "--database",
        metavar="FILE",
        help="store the tables in the database that this JSON file names",
    )
    run.add_argument(
        "--dedupe-orders",
        action="store_true",
        help="drop repeated orders before the join",
    )
    run.add_argument(
        "--declared-types",
        action="store_true",
        help="convert all columns to their declared types",
    )
    run.add_argument(
        "--exchange-names",
        action="store_true",
        help="keep column names such as _id and 1P",
    )
    run.add_argument(
        "--preview",
        action="store_true",
        help="also print twenty of the delivered orders",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    job = subparsers.add_parser(
        "job", help="run one job on a folder of Parquet datasets"
    )
    job.add_argument("name")
    job.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of the datasets"
    )
    job.add_argument(
        "--out",
        metavar="FOLDER",
        help="where a job that keeps tables or models keeps them",
    )
    job.add_argument(
        "--save", metavar="TABLE", help="store the job's result as a table at this path"
    )
    job.set_defaults(command=_run_job)

    show = subparsers.add_parser("show", help="print some rows of a stored table")
    show.add_argument("table")
    show.set_defaults(command=_show_table)

    folders = subparsers.add_parser(
        "folders", help="list the Parquet folders of a stored table, for other tools"
    )
    folders.add_argument("table")
    folders.set_defaults(command=_list_folders)

    unused = subparsers.add_parser(
        "unused", help="list the folders of a stored table that may be expired"
    )
    unused.add_argument("table")
    unused.set_defaults(command=_list_unused_folders)
    return parser


def _options(assignments: Sequence[str]) -> dict[str, str]:
    for assignment in assignments:
        if "=" not in assignment:
            raise ValueError(f"A reader option is NAME=VALUE, not {assignment!r}")
    return dict(assignment.split("=", 1) for assignment in assignments)


def _run(arguments: argparse.Namespace) -> None:
    forecast = RawInput(
        arguments.forecast,
        arguments.forecast_format,
        _options(arguments.forecast_option),
    )
    orders = RawInput(
        arguments.orders, arguments.orders_format, _options(arguments.orders_option)
    )
    settings = (
        DatabaseSettings.from_file(arguments.database) if arguments.database else None
    )
    spark = build_session()
    target = (
        DatabaseTarget(spark, settings)
        if settings
        else FolderTarget(spark, arguments.out)
    )
    report_df = run_batch_job(
        spark,
        forecast,
        orders,
        target,
        dedupe_orders=arguments.dedupe_orders,
        declared_types=arguments.declared_types,
        exchange_names=arguments.exchange_names,
    )
    if arguments.preview:
        target.read("delivered_orders").show()
    report_df.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    sys.stdout.write(
        "".join(f"{name}: {get_job_summary(job)}\n" for name, job in all_jobs().items())
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs().get(arguments.name)
    if job is None:
        raise ValueError(f"There is no job {arguments.name!r}; see 'galebook jobs'")
    if writes_output(job) and not arguments.out:
        raise ValueError(
            f"{arguments.name} keeps tables or models; name their folder with --out"
        )
    if arguments.out and not writes_output(job):
        raise ValueError(
            f"{arguments.name} keeps no tables; store its result with --save"
        )
    spark = build_session(f"galebook {arguments.name}")
    result_df = job(
        spark, arguments.data, **({"out_dir": arguments.out} if arguments.out else {})
    )
    if arguments.save:
        table = Table(spark, arguments.save)
        table.replace(result_df)
        result_df = table.read()
    result_df.show()


def _show_table(arguments: argparse.Namespace) -> None:
    Table(build_session(), arguments.table).read().show()


def _list_folders(arguments: argparse.Namespace) -> None:
    for folder in Table(build_session(), arguments.table).folders():
        print(folder)


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    for folder in Table(build_session(), arguments.table).unused_folders():
        print(folder)
