"""Command-line interface to list and run jobs, maintain a warehouse or start a stream."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.plans import (
    analysis,
    audits,
    maintenance,
    methods,
    modelling,
    preparation,
    profiling,
    refresh,
    reports,
    rollouts,
    scoring,
    updates,
)
from panelscore.session import build_session
from panelscore.sources.inputs import Inputs, read_input_table
from panelscore.sources.warehouse import Warehouse
from panelscore.stages.publishing import get_published_config
from panelscore.streaming import corrections, releases
from panelscore.streaming.runner import arriving, arriving_paths

_JOB_MODULES = (
    refresh,
    rollouts,
    preparation,
    scoring,
    reports,
    profiling,
    audits,
    updates,
    methods,
    analysis,
    modelling,
)
JOBS = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}
TASKS = {name: getattr(maintenance, name) for name in maintenance.__all__}

# Jobs whose purpose is to write tables and views.
_PUBLISHING_JOBS = {
    *refresh.__all__,
    *rollouts.__all__,
    "release_upsert",
    "year_reload",
    "revision_merge",
    "incremental_rescore",
} - {"override_preview"}
# Maps each input path option to the table whose schema it uses.
_INPUT_TABLES = {
    "batch": "revisions",
    "overrides": "direction_overrides",
    "metadata": "series_meta",
}
# Maps each CLI option to the function parameter that receives it.
_OPTION_PARAMETERS = {"warehouse": "location", "database": "database", "set": "config"}
_OPTION_PARAMETERS |= {option: option for option in _INPUT_TABLES}

STREAMS = {
    "ingest_lines": releases.ingest_files,
    "track_latest_values": corrections.track_latest_values,
    "score_revisions": corrections.score_revisions,
    "track_daily_activity": corrections.track_daily_activity,
    "track_indicator_stats": corrections.track_indicator_stats,
    "track_scores": corrections.track_scores,
    "publish_corrections": corrections.publish_corrections,
}


def parse_config(
    assignments: Sequence[str], method: ScoringConfig = DEFAULT
) -> ScoringConfig:
    """A method with changes such as ``clamp=True`` or ``baseline_years=2015,2020``."""
    overrides = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        is_string = isinstance(getattr(DEFAULT, name, ""), str)
        overrides[name] = raw_value if is_string else ast.literal_eval(raw_value)
    return replace(method, **overrides)


def _parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--data", default="", help="the folder of input tables")
    shared.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    shared.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a scoring constant",
    )

    parser = argparse.ArgumentParser(
        prog="panelscore", description="Score indicator panels."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe every job and stream")

    run = commands.add_parser("run", parents=[shared], help="run a batch job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--warehouse", help="the folder of stored tables to write or report on"
    )

    maintain = commands.add_parser(
        "maintain", parents=[shared], help="work on what is published"
    )
    maintain.add_argument("job", choices=TASKS, metavar="TASK")
    maintain.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    for option, table in _INPUT_TABLES.items():
        maintain.add_argument(
            f"--{option}", help=f"a Parquet or CSV file or folder of {table}"
        )
    for command in (run, maintain):
        command.add_argument(
            "--database", help="a catalog database in which to keep the views"
        )
        command.add_argument(
            "--output", help="a new folder for the result; else rows are shown"
        )

    stream = commands.add_parser(
        "stream", parents=[shared], help="process arriving files"
    )
    stream.add_argument("stream", choices=STREAMS, metavar="STREAM")
    stream.add_argument(
        "--arrivals", required=True, help="where wide CSV or revisions land"
    )
    stream.add_argument(
        "--warehouse", required=True, help="the folder of tables and progress"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )
    return parser


def _print_summaries(title: str, functions: dict[str, Callable]) -> None:
    print(f"\n{title}")
    for name, function in functions.items():
        print(f"  {name:28}{inspect.getdoc(function).splitlines()[0]}")


def _filter_supported_options(
    function: Callable, **options: object
) -> dict[str, object]:
    """Return only the options that match a parameter of ``function``."""
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in options.items() if name in parameters}


def _get_usage_error(args: argparse.Namespace) -> str | None:
    """Return an error message if the options are invalid for the job or stream, else ``None``."""
    name = args.stream if args.command == "stream" else args.job
    parameters = inspect.signature({**JOBS, **TASKS, **STREAMS}[name]).parameters
    for option, parameter in _OPTION_PARAMETERS.items():
        if getattr(args, option, None) and not {option, parameter} & parameters.keys():
            return f"{name} has no use for --{option}"
    if name in TASKS and args.data:
        return f"{name} has no use for --data"
    for option in ("batch", "overrides"):
        if name in TASKS and option in parameters and not getattr(args, option):
            return f"{name} needs --{option}"
    if name in _PUBLISHING_JOBS and not args.warehouse:
        return f"{name} needs --warehouse, or nobody could find what it stores"
    reads_warehouse_only = name in reports.__all__ and args.warehouse
    if (
        not args.data
        and {"data_dir", "inputs"} & parameters.keys()
        and not reads_warehouse_only
    ):
        return f"{name} needs --data"
    return None


def _run(spark: SparkSession, args: argparse.Namespace, config: ScoringConfig) -> None:
    job = JOBS[args.job]
    options = _filter_supported_options(
        job, location=args.warehouse, database=args.database, config=config
    )
    _write_or_show(job(spark, args.data, **options), args.output)


def _maintain(spark: SparkSession, args: argparse.Namespace, _: ScoringConfig) -> None:
    task = TASKS[args.job]
    config = parse_config(
        args.set, get_published_config(Warehouse(spark, args.warehouse))
    )
    input_dfs = {
        option: read_input_table(spark, path, table)
        for option, table in _INPUT_TABLES.items()
        if (path := getattr(args, option))
    }
    options = _filter_supported_options(
        task, database=args.database, config=config, **input_dfs
    )
    _write_or_show(task(spark, args.warehouse, **options), args.output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def _stream(
    spark: SparkSession, args: argparse.Namespace, config: ScoringConfig
) -> None:
    start_query = STREAMS[args.stream]
    if start_query is releases.ingest_files:
        stream_df = arriving_paths(spark, args.arrivals)
    else:
        stream_df = arriving(spark, "revisions", args.arrivals)
    options = _filter_supported_options(
        start_query, inputs=Inputs(spark, args.data), config=config
    )
    query = start_query(
        stream_df, Warehouse(spark, args.warehouse), interval=args.interval, **options
    )
    query.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for module in _JOB_MODULES:
            _print_summaries(
                module.__name__.rpartition(".")[2], {n: JOBS[n] for n in module.__all__}
            )
        _print_summaries("maintenance", TASKS)
        _print_summaries("streams", STREAMS)
        return
    if usage_error := _get_usage_error(args):
        parser.error(usage_error)
    try:
        config = parse_config(args.set)
    except (SyntaxError, TypeError, ValueError) as error:
        parser.error(f"--set: {error}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelscore").setLevel(logging.INFO)
    handler = {"run": _run, "maintain": _maintain, "stream": _stream}[args.command]
    handler(build_session(args.local), args, config)
