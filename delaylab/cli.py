"""Predict the arrival delay of flights from what is known at take-off."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from delaylab.application import (
    DEFAULT_MODELS,
    TUNED_FOREST,
    run_on_files,
    run_on_table,
)
from delaylab.flights import filter_departed_flights
from delaylab.folder import Folder
from delaylab.ml.delay_model import DelayModel
from delaylab.ml.registry import ModelRegistry
from delaylab.ml.trees import NoTrainingRows
from delaylab.plans.catalog import JOBS
from delaylab.reporting import log, resolve_output_folder, log_table
from delaylab.sources.flight_files import read_flights
from delaylab.sources.flight_table import FlightTable
from delaylab.sources.tables import read_table
from delaylab.streaming.files import cleaned_flight_stream
from delaylab.streaming.jobs import FEED_JOBS, HISTORY_DEPENDENT_JOBS
from delaylab.streaming.sinks import AppendSink

_FILES_HELP = "raw CSV files as downloaded: files, folders or glob patterns"
_POLL_INTERVAL_HELP = "keep running and look this often, such as '5 minutes'; otherwise take in what is there and stop"


def train(args: Namespace) -> None:
    """Clean and profile flights, train the models and report their accuracy."""
    spark = _get_spark_session()
    if args.output and Folder(spark, args.output).exists():
        sys.exit(f"delaylab: {args.output} exists already")
    options = {"models": args.models, "explore_cancelled": args.explore_cancelled}
    if args.table:
        outcome = run_on_table(spark, args.table, **options)
    else:
        outcome = run_on_files(spark, args.location, **options)
    outcome.save(resolve_output_folder(spark, args.output, "train"))


def score(args: Namespace) -> None:
    """Predict the arrival delay of every flight that took off, with a stored model."""
    spark = _get_spark_session()
    registry = ModelRegistry(spark, args.model)
    model = (
        registry.serving()
        if registry.serving_version()
        else DelayModel.load(spark, args.model)
    )
    model.score(
        filter_departed_flights(read_flights(spark, args.location))
    ).write.parquet(args.output)


def load(args: Namespace) -> None:
    """Add new files to a typed table and quarantine their damaged lines. Safe to repeat."""
    table = FlightTable(_get_spark_session(), args.output)
    table.load(args.location)
    log_table("lines in quarantine", table.quarantine().groupBy("reason").count())


def watch(args: Namespace) -> None:
    """Append the cleaned flights of each file that appears in a folder to a table."""
    spark = _get_spark_session()
    AppendSink(spark, args.output).start(
        cleaned_flight_stream(spark, args.folder), args.every
    ).awaitTermination()


def follow(args: Namespace) -> None:
    """Keep a table up to date from the live departure and arrival feeds."""
    spark = _get_spark_session()
    if args.job in FEED_JOBS:
        job = FEED_JOBS[args.job](spark, args.output)
    elif args.history:
        job = HISTORY_DEPENDENT_JOBS[args.job](
            read_table(spark, args.history, "flights"), args.output
        )
    else:
        sys.exit(f"delaylab: {args.job} needs --history")
    if args.forget_after and not job.can_forget:
        sys.exit(f"delaylab: {args.job} cannot forget")
    job.follow(spark, args.inbox, args.every, args.forget_after).awaitTermination()


def run(args: Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    job = JOBS[args.job]
    options = (
        {"output": args.deliver_to}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result = job(_get_spark_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        log_table(args.job, result)


def jobs(args: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s\n")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except NoTrainingRows as error:
        sys.exit(f"delaylab: {error}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="delaylab", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    training = add(train)
    source = training.add_mutually_exclusive_group(required=True)
    source.add_argument("location", nargs="*", default=[], help=_FILES_HELP)
    source.add_argument(
        "--table", help="a catalog table with the 29 fields, instead of files"
    )
    training.add_argument(
        "--models",
        nargs="+",
        choices=(*DEFAULT_MODELS, TUNED_FOREST),
        default=DEFAULT_MODELS,
    )
    training.add_argument(
        "--explore-cancelled",
        action="store_true",
        help="profile before cancelled flights go",
    )
    training.add_argument("--output", help="a new folder for the reports and models")

    scoring = add(score)
    scoring.add_argument("location", nargs="+", help=_FILES_HELP)
    scoring.add_argument(
        "--model",
        required=True,
        help="the folder of a stored model, or of a registry of versions",
    )
    scoring.add_argument(
        "--output", required=True, help="a new folder for the predictions"
    )

    loading = add(load)
    loading.add_argument("location", nargs="+", help=_FILES_HELP)
    loading.add_argument("--output", required=True, help="the table's folder")

    watching = add(watch)
    watching.add_argument("folder", help="the folder in which raw files appear")
    watching.add_argument(
        "--output", required=True, help="the folder of the table and its checkpoint"
    )
    watching.add_argument("--every", metavar="INTERVAL", help=_POLL_INTERVAL_HELP)

    following = add(follow)
    following.add_argument("job", choices=(*FEED_JOBS, *HISTORY_DEPENDENT_JOBS))
    following.add_argument(
        "inbox",
        help="the folder in whose departures/ and arrivals/ Parquet files appear",
    )
    following.add_argument(
        "--history",
        help=f"the folder with flights.parquet, for {' and '.join(HISTORY_DEPENDENT_JOBS)}",
    )
    following.add_argument(
        "--output", required=True, help="the folder of the table and its checkpoint"
    )
    following.add_argument("--every", metavar="INTERVAL", help=_POLL_INTERVAL_HELP)
    following.add_argument(
        "--forget-after",
        metavar="INTERVAL",
        help="bound the state, and drop reports this late",
    )

    running = add(run)
    running.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'delaylab jobs'"
    )
    running.add_argument(
        "data_dir", help="the folder with flights.parquet and the other tables"
    )
    running.add_argument(
        "--output",
        help="a new folder for the result; otherwise its first rows are shown",
    )
    running.add_argument(
        "--deliver-to",
        help="a folder for the reports and models that the job makes on its way",
    )

    add(jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("delaylab").getOrCreate()
