"""Command-line interface for listing and running batch and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emptychair.plans import (
    comparison,
    consolidation,
    evaluation,
    feature_tables,
    features,
    history,
    loading,
    models,
    reminders,
    study,
    training_sets,
    trial,
    tuning,
    workbooks,
)
from emptychair.session import cluster_session
from emptychair.sites import SITES
from emptychair.sources.tables import overwrite_writer
from emptychair.sources.workbooks import INBOX, stream_inbox
from emptychair.streaming.bookings import BookingMatchStream
from emptychair.streaming.deliveries import read_deliveries
from emptychair.streaming.history import HistoryStream, PatientRatesStream
from emptychair.streaming.scoring import PerformanceStream, ScoringStream
from emptychair.streaming.workbooks import WorkbookStream
from emptychair.workspace import scratch_space

_JOB_MODULES = (
    workbooks,
    loading,
    consolidation,
    history,
    features,
    training_sets,
    feature_tables,
    models,
    tuning,
    study,
    evaluation,
    comparison,
    reminders,
    trial,
)
STREAMING_JOBS = {
    "workbooks": WorkbookStream,
    "history": HistoryStream,
    "patient_rates": PatientRatesStream,
    "booking_match": BookingMatchStream,
    "scoring": ScoringStream,
    "performance": PerformanceStream,
}


def _is_job(name: str, func: Callable) -> bool:
    arg_spec = inspect.getfullargspec(func)
    required_args = arg_spec.args[: len(arg_spec.args) - len(arg_spec.defaults or ())]
    return required_args == ["spark", "data_dir"] and not name.startswith(
        ("_", "read_")
    )


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``emptychair.plans`` functions that require only ``spark`` and ``data_dir``, excluding readers."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(name, member)
    }


def _option(text: str) -> tuple[str, Any]:
    """Parse a ``name=value`` option. ``site`` is looked up by name; other values are JSON, falling back to a string."""
    name, separator, value = text.partition("=")
    sites = {site.name: site for site in SITES}
    if not separator or (name == "site" and value not in sites):
        raise argparse.ArgumentTypeError(
            f"expected name=value, where a site is one of {', '.join(sites)}"
        )
    if name == "site":
        return name, sites[value]
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    options_parser = argparse.ArgumentParser(add_help=False)
    options_parser.add_argument(
        "--set",
        dest="options",
        metavar="NAME=VALUE",
        type=_option,
        action="append",
        default=[],
        help="a parameter of the job; may be repeated",
    )
    parser = argparse.ArgumentParser(
        "emptychair", description="Appointment no-show analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    run_parser = subparsers.add_parser(
        "run", parents=[options_parser], help="run a batch job"
    )
    run_parser.add_argument("job", metavar="JOB", choices=discover_batch_jobs())
    run_parser.add_argument(
        "data_dir",
        help="the folder of input tables, or the output folder of an earlier job",
    )
    run_parser.add_argument(
        "--output", help="where a job that stores tables, models or reports puts them"
    )
    run_parser.add_argument(
        "--result",
        help="store the returned table there as Parquet, instead of showing its first rows",
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[options_parser], help="run a streaming job"
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "landing_dir", help="the folder with one subfolder of arriving files per input"
    )
    stream_parser.add_argument(
        "output", help="where the job keeps its tables and its progress"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of catching up",
    )
    return parser


def _list_jobs() -> None:
    for command, jobs in (("run", discover_batch_jobs()), ("stream", STREAMING_JOBS)):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_batch_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    output_kwargs = {"output_dir": arguments.output} if arguments.output else {}
    with scratch_space(spark):
        result_df = discover_batch_jobs()[arguments.job](
            spark, arguments.data_dir, **output_kwargs, **dict(arguments.options)
        )
        if arguments.result:
            overwrite_writer(result_df).parquet(arguments.result)
        else:
            result_df.show(truncate=40)


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    def read_input_stream(name: str) -> DataFrame:
        input_dir = f"{arguments.landing_dir}/{name}"
        return (
            stream_inbox(spark, input_dir)
            if name == INBOX
            else read_deliveries(spark, input_dir, name)
        )

    job = STREAMING_JOBS[arguments.job](
        spark, arguments.output, **dict(arguments.options)
    )
    trigger = {"processingTime": arguments.every} if arguments.every else {}
    job.start(*map(read_input_stream, job.inputs), **trigger).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("emptychair").setLevel(logging.INFO)
    if arguments.command == "list":
        _list_jobs()
    elif arguments.command == "stream":
        _run_streaming_job(cluster_session(), arguments)
    elif (
        arguments.output
        and "output_dir"
        not in inspect.signature(discover_batch_jobs()[arguments.job]).parameters
    ):
        parser.error(
            f"{arguments.job} stores nothing itself; keep its table with --result"
        )
    else:
        _run_batch_job(cluster_session(), arguments)
