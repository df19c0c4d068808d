"""The command line: export a subset, run one of the ready-made jobs, or look at what a job stored."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from boxsift.operators.export import export
from boxsift.operators.fetch import Fetcher, RateLimit
from boxsift.operators.requests import DEFAULT_SAVEPATH
from boxsift.operators.selection import UNION
from boxsift.plans import (
    applies,
    downloads,
    exports,
    inputs,
    progress,
    resumable,
    streams,
    subsets,
)
from boxsift.session import build_session
from boxsift.sources.locations import INPUT_CONF_PREFIX
from boxsift.sources.stores import BatchTable
from boxsift.sources.transports import http_transport

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``boxsift.plans`` that require only ``spark`` and ``data_dir``, keyed by name."""
    modules = exports, subsets, inputs, downloads, resumable, applies, progress, streams
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("boxsift").setLevel(logging.INFO)
    try:
        options.command(options)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _export(options: argparse.Namespace) -> None:
    spark = build_session()
    rate_limit = RateLimit(options.calls, options.period)
    if options.responses:
        fetcher = Fetcher.recorded(
            spark.read.parquet(options.responses), rate=rate_limit
        )
    else:
        fetcher = Fetcher(
            http_transport(options.timeout), rate_limit, lanes=options.lanes
        )
    outcomes_df = export(
        spark,
        classes=options.classes,
        annotations=options.annotations,
        catalog=options.catalog,
        categories=options.category,
        subset_type=options.type,
        ndata=options.ndata,
        savepath=options.savepath,
        fetcher=replace(fetcher, verify_files=options.verify),
        may_share=options.may_share,
        columns=dict(options.column),
    )
    for outcome, n_urls in sorted(outcomes_df.groupBy("outcome").count().collect()):
        print(f"{outcome}: {n_urls}")


def _run(options: argparse.Namespace) -> None:
    _write_or_show(
        discover_jobs()[options.job](build_session(), options.data_dir), options
    )


def _show(options: argparse.Namespace) -> None:
    _write_or_show(
        BatchTable(build_session(), options.table).read().where(options.where), options
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boxsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    export_cmd = commands.add_parser(
        "export", help="select images by category, download them and export their boxes"
    )
    export_cmd.set_defaults(command=_export)
    input_group = export_cmd.add_argument_group(
        "inputs",
        f"Parquet tables, CSV files, folders of them or URLs; by default the settings {INPUT_CONF_PREFIX}*",
    )
    input_group.add_argument(
        "--classes", "--label", help="label ids and their categories"
    )
    input_group.add_argument(
        "--annotations", "--annotation", help="one row per box, mask or relation"
    )
    input_group.add_argument("--catalog", "--imageURL", help="image ids and their URLs")
    input_group.add_argument(
        "--may-share",
        action="append",
        default=[],
        metavar="HEADING",
        help="a column both may have",
    )
    input_group.add_argument(
        "--column",
        action="append",
        default=[],
        nargs=2,
        metavar=("ROLE", "NAME"),
        help="such as: image_id PhotoKey",
    )
    subset_group = export_cmd.add_argument_group("subset")
    subset_group.add_argument(
        "--category",
        action="append",
        default=[],
        help="repeatable; by default all classes",
    )
    subset_group.add_argument(
        "--type",
        default=UNION,
        help="'inter' for images with all the categories, else with any",
    )
    subset_group.add_argument(
        "--ndata",
        type=int,
        metavar="N",
        help="only the first N URLs, or all but the last -N",
    )
    subset_group.add_argument(
        "--savepath",
        default=DEFAULT_SAVEPATH,
        help="output folder (default: %(default)s)",
    )
    download_group = export_cmd.add_argument_group("download")
    download_group.add_argument(
        "--calls",
        type=float,
        default=RateLimit.calls,
        help="per period, cluster-wide (default: 5)",
    )
    download_group.add_argument(
        "--period", type=float, default=RateLimit.period, help="in seconds (default: 5)"
    )
    download_group.add_argument(
        "--lanes",
        type=int,
        help="tasks that call side by side (default: what the rate needs)",
    )
    download_group.add_argument(
        "--timeout",
        type=float,
        default=10.0,
        help="seconds of silence that fail a call",
    )
    download_group.add_argument(
        "--verify",
        action="store_true",
        help="on a rerun, hash the saved images; by default check sizes",
    )
    download_group.add_argument(
        "--responses",
        metavar="TABLE",
        help="take answers from this table and not from the network",
    )

    run_cmd = commands.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    run_cmd.set_defaults(command=_run)
    run_cmd.add_argument("job", choices=list(discover_jobs()), metavar="JOB")
    run_cmd.add_argument("data_dir")

    show_cmd = commands.add_parser(
        "show", help="read a stored table, such as SAVEPATH/receipts/outcomes"
    )
    show_cmd.set_defaults(command=_show)
    show_cmd.add_argument("table")
    show_cmd.add_argument("--where", default="true", help="a SQL condition on its rows")
    for command in (run_cmd, show_cmd):
        command.add_argument(
            "--output",
            help="write the rows to this new Parquet table; by default show the first",
        )

    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list
    )
    return parser
