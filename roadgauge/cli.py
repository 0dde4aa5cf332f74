"""Command-line interface with subcommands for the main jobs and for named reports and streams."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadgauge import catalog
from roadgauge.errors import RoadgaugeError
from roadgauge.models.bundle import ModelStore
from roadgauge.models.forest import ForestSettings
from roadgauge.models.scoring import SCORED_COLUMNS, score_requests
from roadgauge.models.training import TrainingSettings
from roadgauge.operators.context import Calendars
from roadgauge.operators.requests import create_single_request
from roadgauge.plans.dataset import build_readings_dataset
from roadgauge.plans.exchange import load_csv_folder
from roadgauge.plans.scoring import score_and_save
from roadgauge.plans.training import train_and_save
from roadgauge.plans.workflow import STAGES, Workflow
from roadgauge.session import build_session
from roadgauge.sources.revisions import compact
from roadgauge.sources.tables import load, read_table
from roadgauge.streaming import alerts, ingest, live, requests

# Stream name -> (job class, dependencies required in addition to the landing directory).
STREAMING_JOBS = {
    "ingest": (ingest.FeedIngest, ["locations"]),
    "csv": (ingest.CsvIngest, []),
    "impute": (ingest.FeedImputation, ["readings", "calendars"]),
    "live": (live.LiveCongestion, ["locations"]),
    "rolling": (live.RollingCongestion, []),
    "baseline-alerts": (alerts.BaselineAlerts, ["locations", "calendars"]),
    "outage-alerts": (alerts.OutageAlerts, []),
    "score": (requests.RequestScoring, ["locations", "model"]),
    "score-deliveries": (requests.DeliveryScoring, ["locations", "model"]),
    "score-refreshing": (requests.RefreshingScoring, ["locations", "model"]),
    "outcomes": (requests.RequestOutcomes, ["locations"]),
}

PATH_OPTIONS = {
    "data": "folder that holds the input tables as <name>.parquet",
    "output": "folder for what the job stores",
    "model": "folder of the model store",
    "readings": "Parquet table of readings, or CSV export with --csv",
    "requests": "Parquet table of requests",
    "locations": "Parquet table of the location register",
    "work": "folder for the data set, the model and the scored requests",
    "input": "CSV file, or folder of CSV files",
    "landing": "folder with one subfolder of arriving files per input",
    "table": "folder of revisions that a stream or an incremental job has stored",
    "result": "new folder for the returned rows, as Parquet",
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(catalog.jobs().items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadgauge").setLevel(logging.INFO)
    try:
        result_df = arguments.run(
            build_session(f"roadgauge {arguments.command}"), arguments
        )
    except RoadgaugeError as error:
        print(f"roadgauge: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(truncate=40)
    return 0


def _build(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Turn sensor reports into the complete hourly data set, as CSV."""
    return build_readings_dataset(spark, arguments.data, arguments.output)


def _train(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Train the volume model and put it in service."""
    options = (
        _build_training_settings(arguments),
        arguments.csv,
        arguments.one_record_per_line,
    )
    return train_and_save(spark, arguments.readings, arguments.model, *options)


def _score(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Score a table of requests with the model in service."""
    return score_and_save(
        spark,
        arguments.model,
        arguments.requests,
        arguments.locations,
        arguments.output,
    )


def _predict(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Predict the volume at one place and hour with the model in service."""
    bundle = ModelStore(spark, arguments.model).load()
    request_args = arguments.date, arguments.hour, arguments.place, arguments.weather
    request_df = create_single_request(
        spark, *request_args, arguments.holiday, arguments.event
    )
    locations_df = read_table(spark, arguments.locations, "locations")
    return (
        score_requests(bundle, request_df, locations_df)
        .select(SCORED_COLUMNS)
        .drop("request_id")
    )


def _run_pipeline(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Build, train and score in order, redoing only what is unfinished or out of date."""
    workflow = Workflow(
        spark, arguments.data, arguments.work, _build_training_settings(arguments)
    )
    if arguments.stage:
        workflow.run_stage(arguments.stage)
    else:
        workflow.log_run(workflow.resume())
    return workflow.scored_requests() if STAGES[-1] in workflow.finished() else None


def _load_csv(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load CSV exports into a typed table and quarantine the bad lines."""
    return load_csv_folder(spark, arguments.input, arguments.output)


def _run_job(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run any job or report by name."""
    job = catalog.jobs()[arguments.name]
    options = {
        name: path for name in ("output", "model") if (path := getattr(arguments, name))
    }
    if unsupported := sorted(options.keys() - inspect.signature(job).parameters.keys()):
        raise RoadgaugeError(f"{arguments.name} takes no --{unsupported[0]}")
    result_df = job(spark, arguments.data, **options)
    if not arguments.result:
        return result_df
    result_df.write.parquet(arguments.result)
    return spark.read.parquet(arguments.result)


def _run_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in a landing folder."""

    def resolve_dependency(dependency: str) -> object:
        option = "model" if dependency == "model" else "data"
        path = getattr(arguments, option)
        if not path:
            raise RoadgaugeError(f"the {arguments.name} stream needs --{option}")
        if dependency == "model":
            return ModelStore(spark, path)
        if dependency == "calendars":
            return Calendars.from_folder(spark, path)
        return load(spark, path, dependency)

    job_class, dependencies = STREAMING_JOBS[arguments.name]
    job = job_class(spark, arguments.output, *map(resolve_dependency, dependencies))
    job.run(arguments.landing, arguments.every)
    return job.result()


def _compact(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Copy the current rows of a table of revisions to a new folder."""
    return compact(
        spark, arguments.table, arguments.result, arguments.key, arguments.version
    )


def _build_training_settings(arguments: Namespace) -> TrainingSettings:
    return TrainingSettings(
        missing_rate=arguments.missing_rate,
        neighbours=arguments.neighbours,
        seed=arguments.seed,
        split_first=arguments.split_first,
        forest=ForestSettings(
            arguments.trees,
            arguments.max_depth,
            seed=arguments.seed,
            max_bins=arguments.max_bins,
            region_codes=arguments.region_codes,
        ),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roadgauge", description="Hourly road-sensor analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*required, *optional]:
            subparser.add_argument(
                f"--{option}", required=option in required, help=PATH_OPTIONS[option]
            )
        return subparser

    add_command("build", _build, ["data", "output"])
    train_parser = add_command("train", _train, ["readings", "model"])
    train_parser.add_argument(
        "--csv", action="store_true", help="the readings are a CSV export"
    )
    train_parser.add_argument(
        "--one-record-per-line",
        action="store_true",
        help="no CSV field holds a line break, so a large file can be read by many tasks",
    )
    add_command("score", _score, ["model", "requests", "locations", "output"])
    _add_request_options(add_command("predict", _predict, ["model", "locations"]))
    run_parser = add_command("run", _run_pipeline, ["data", "work"])
    run_parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    for subparser in (train_parser, run_parser):
        _add_training_options(subparser)
    add_command("load-csv", _load_csv, ["input", "output"])

    job_parser = add_command("job", _run_job, ["data"], ["output", "model", "result"])
    job_parser.add_argument(
        "name", choices=catalog.jobs(), metavar="name", help="as shown by list"
    )
    stream_parser = add_command(
        "stream", _run_stream, ["landing", "output"], ["data", "model"]
    )
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    compact_parser = add_command("compact", _compact, ["table", "result"])
    compact_parser.add_argument(
        "--key", nargs="+", required=True, help="columns that identify a row"
    )
    compact_parser.add_argument(
        "--version", nargs="+", required=True, help="columns that order them"
    )
    subparsers.add_parser("list", help="Name and describe every job and report.")
    return parser


def _add_request_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--place", required=True, help="name of a location in the register"
    )
    parser.add_argument(
        "--date", required=True, type=date.fromisoformat, help="as YYYY-MM-DD"
    )
    parser.add_argument("--hour", required=True, type=int, help="from 0 to 23")
    parser.add_argument(
        "--weather", default="Clear", help="expected weather (default Clear)"
    )
    parser.add_argument(
        "--holiday", action="store_true", help="it is a weekend or a holiday"
    )
    parser.add_argument(
        "--event", action="store_true", help="a major event takes place"
    )


def _add_training_options(parser: ArgumentParser) -> None:
    defaults = TrainingSettings()
    numeric_options = {
        "missing-rate": (defaults.missing_rate, "share of the volumes to mask"),
        "neighbours": (defaults.neighbours, "donors per refilled volume"),
        "trees": (defaults.forest.trees, "trees in the forest"),
        "max-depth": (defaults.forest.max_depth, "depth of the trees"),
        "seed": (defaults.seed, "seed of the mask, the split and the forest"),
    }
    for name, (default, help_text) in numeric_options.items():
        parser.add_argument(
            f"--{name}",
            type=type(default),
            default=default,
            help=f"{help_text} (default {default})",
        )
    parser.add_argument(
        "--region-codes",
        type=int,
        help="fit a large network in regions of so many locations",
    )
    parser.add_argument(
        "--max-bins",
        type=int,
        help="let the trees tell only so many locations apart (default all)",
    )
    parser.add_argument(
        "--split-first",
        action="store_true",
        help="keep test rows out of masking and refilling",
    )
