"""Load, model, check and score taxi-trip data on Spark.

The exit status is 0 on success, and 3 if the job ran but rejected a file or failed a data test.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterhouse.layouts import parse_filename, parse_month, service_named
from meterhouse.loading import export, ingest, loaders, maintenance
from meterhouse.loading.dialects import DIALECTS, ROWSTORE
from meterhouse.loading.raw_tables import (
    RawTable,
    describe_tables,
    read_dataset_ledger,
    set_up_tables,
)
from meterhouse.plans import build, refresh
from meterhouse.plans.marts import read_lookups
from meterhouse.quality import files, profiles
from meterhouse.responses.brands import REPORT_KEYS, report_brand_prices
from meterhouse.responses.json_arrays import field_totals, load_json_arrays
from meterhouse.retrieval import answers
from meterhouse.retrieval.search import search_by_embedding
from meterhouse.retrieval.store import open_store
from meterhouse.session import build_session
from meterhouse.sinks.catalog import Dataset
from meterhouse.sinks.files import store_result
from meterhouse.sources.database import (
    CHUNK_ROWS,
    Database,
    raw_source,
    read_source_trips,
)
from meterhouse.sources.deliveries import Months, find_trip_files, read_lines
from meterhouse.sources.json import read_response_files
from meterhouse.sources.tables import (
    read_raw_trips,
    read_table,
    read_trip_records,
    union_raw_trips,
)
from meterhouse.streaming.loads import backfill_and_watch
from meterhouse.tips import scoring, served, training

EXIT_CODE_FINDINGS = 3
PREVIEW_ROWS = 50
QUERY_PACKAGES = (
    "loading plans quality reports responses retrieval streaming tips".split()
)

Arguments = argparse.Namespace
Option = tuple[str, dict]
Command = Callable[[SparkSession, Arguments], int | None]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def optional_arg(flag: str, description: str, **kwargs) -> Option:
    return flag, {"help": description, **kwargs}


def required_arg(flag: str, description: str, **kwargs) -> Option:
    return optional_arg(flag, description, required=True, **kwargs)


DATA = required_arg("--data", "folder of the Parquet input tables")
OUTPUT = required_arg("--output", "folder to write to")
DELIVERIES = required_arg("--deliveries", "folder of the monthly trip files")
SERVICE = optional_arg(
    "--service", "yellow or green; by default both", type=service_named
)
DIALECT = optional_arg(
    "--dialect", "kind of raw table", choices=DIALECTS, default=ROWSTORE.name
)
DATASET = (
    optional_arg("--dataset", "name of the dataset in the catalogue", default="trips"),
    required_arg("--location", "folder of the dataset"),
)
PROPERTIES = optional_arg(
    "--properties", "local JSON file of JDBC properties, such as the password"
)
DATABASE = (required_arg("--database", "JDBC address"), PROPERTIES)
MULTI_LINE = optional_arg(
    "--multi-line", "allow line breaks inside quotes", action="store_true"
)
MONTH_RANGE = (
    optional_arg(
        "--first", "first file month, YYYY-MM", type=parse_month, default=Months.first
    ),
    optional_arg(
        "--last", "last file month, YYYY-MM", type=parse_month, default=Months.last
    ),
)


def _get_dataset(spark: SparkSession, args: Arguments) -> Dataset:
    return Dataset(spark, args.dataset, args.location)


def _get_database(args: Arguments) -> Database:
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    return Database(args.database, properties)


def _show_preview(df: DataFrame) -> None:
    """Show the first rows of a result; Spark indicates when there are more."""
    df.show(PREVIEW_ROWS, truncate=60)


def _print_all(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _report_rejected(rejected_df: DataFrame) -> int:
    if rejected_df.isEmpty():
        return 0
    print("Rejected files:")
    _print_all(rejected_df.orderBy("file_path"))
    return EXIT_CODE_FINDINGS


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"meterhouse.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@command(
    "query",
    optional_arg(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="NAME",
    ),
    DATA,
    optional_arg(
        "--output",
        "folder for the result as Parquet; by default its first rows are shown",
    ),
    optional_arg(
        "--work-dir",
        "folder for a stream's progress, or for the report of files left out",
    ),
)
def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a model, check, report or stream on a folder of input tables."""
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    result_df = discover_queries()[args.name](spark, args.data, **options)
    _show_preview(store_result(result_df, args.output) if args.output else result_df)


@command(
    "inspect",
    DELIVERIES,
    optional_arg("--output", "folder to store both reports in as well"),
)
def inspect_files(spark: SparkSession, args: Arguments) -> None:
    """List which loader would accept each delivered file, and which headers have drifted."""
    lines = read_lines(spark, find_trip_files(spark, args.deliveries))
    reports = {
        "verdicts": files.validate_files(lines),
        "headers": files.find_header_differences(lines),
    }
    for name, report_df in reports.items():
        report_df = (
            store_result(report_df, f"{args.output}/{name}")
            if args.output
            else report_df
        )
        _print_all(report_df.orderBy("file_path"))


@command(
    "ingest-month",
    DELIVERIES,
    *DATABASE,
    optional_arg("--year", "year of the file", type=int, default=2021),
    optional_arg("--month", "month of the file", type=int, default=1),
    optional_arg("--table", "table to replace", default="yellow_taxi_data"),
    optional_arg("--chunk-rows", "rows per insert", type=int, default=CHUNK_ROWS),
)
def ingest_month(spark: SparkSession, args: Arguments) -> int:
    """Replace a database table with one month of yellow trips."""
    rejected_df = ingest.ingest_month(
        spark,
        args.deliveries,
        _get_database(args),
        args.year,
        args.month,
        args.table,
        args.chunk_rows,
    )
    return _report_rejected(rejected_df)


@command("load-zones", required_arg("--file", "the zone lookup as CSV"), *DATABASE)
def load_zones(spark: SparkSession, args: Arguments) -> None:
    """Replace the zone lookup table in the database."""
    ingest.load_zones(spark, args.file, _get_database(args))


@command("control-totals", *DATABASE, OUTPUT)
def control_totals(spark: SparkSession, args: Arguments) -> None:
    """Write daily row counts and revenue for a database's raw tables."""
    raw_trips = read_source_trips(spark, {"raw": raw_source(_get_database(args))})
    _show_preview(
        store_result(
            profiles.daily_control_totals(union_raw_trips(raw_trips)), args.output
        )
    )


@command("setup", *DATASET, DIALECT)
def set_up(spark: SparkSession, args: Arguments) -> None:
    """Create the dataset and its raw tables if they do not exist, and list their columns."""
    dataset = _get_dataset(spark, args)
    set_up_tables(dataset, DIALECTS[args.dialect])
    _show_preview(describe_tables(dataset))


@command(
    "load",
    *DATASET,
    DIALECT,
    DELIVERIES,
    SERVICE,
    optional_arg("--year", "by default all years", type=int),
    optional_arg("--month", "by default all months", type=int),
    optional_arg(
        "--landing",
        "where the partitioned dialect lands files; by default in the dataset",
    ),
)
def load(spark: SparkSession, args: Arguments) -> int:
    """Validate delivered files and merge them into the raw tables."""
    dataset = _get_dataset(spark, args)
    file_filters = (args.service, args.year, args.month)
    if args.dialect == ROWSTORE.name:
        rejected_df = loaders.load_rowstore(dataset, args.deliveries, *file_filters)
    else:
        landing_dir = args.landing or dataset.path("landing")
        rejected_df = loaders.load_partitioned(
            dataset, args.deliveries, landing_dir, *file_filters
        )
    return _report_rejected(rejected_df)


@command("backfill", *DATASET, DIALECT, DELIVERIES, SERVICE, *MONTH_RANGE)
def backfill(spark: SparkSession, args: Arguments) -> int:
    """Validate and load a range of monthly files in one pass."""
    dataset = _get_dataset(spark, args)
    file_filters = (args.service, args.first, args.last)
    return _report_rejected(
        loaders.backfill(
            dataset, args.deliveries, *file_filters, DIALECTS[args.dialect]
        )
    )


@command(
    "watch",
    *DATASET,
    DIALECT,
    DELIVERIES,
    optional_arg(
        "--backfill-through",
        "first backfill the months up to YYYY-MM",
        type=parse_month,
    ),
    optional_arg(
        "--interval", "keep running and look this often, such as '10 minutes'"
    ),
)
def watch(spark: SparkSession, args: Arguments) -> int:
    """Load the files that arrived since the last run, and list all currently rejected files."""
    dataset = _get_dataset(spark, args)
    backfill_months = Months(last=args.backfill_through or "")
    ledger_df = backfill_and_watch(
        dataset, args.deliveries, backfill_months, DIALECTS[args.dialect], args.interval
    )
    return _report_rejected(ledger_df.where("status = 'rejected'"))


@command("ledger", *DATASET, DIALECT)
def show_ledger(spark: SparkSession, args: Arguments) -> None:
    """List the load status of every file submitted to the raw tables."""
    _print_all(
        read_dataset_ledger(_get_dataset(spark, args), DIALECTS[args.dialect]).orderBy(
            "file_path"
        )
    )


@command(
    "withdraw",
    *DATASET,
    DIALECT,
    DELIVERIES,
    required_arg("--file", "name of the monthly file"),
)
def withdraw(spark: SparkSession, args: Arguments) -> int:
    """Roll back the load of a file, provided that all other loaded files are still readable."""
    table = RawTable(
        _get_dataset(spark, args), parse_filename(args.file)[0], DIALECTS[args.dialect]
    )
    try:
        maintenance.withdraw_delivered_file(table, args.file, args.deliveries)
    except maintenance.UnreadableSourceError as error:
        print(f"Nothing was withdrawn; {error}")
        return EXIT_CODE_FINDINGS
    return 0


@command(
    "compact",
    *DATASET,
    DIALECT,
    optional_arg("--target-mb", "size of the merged files", type=int, default=128),
)
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the raw tables."""
    for table in set_up_tables(_get_dataset(spark, args), DIALECTS[args.dialect]):
        maintenance.compact(table.stored, args.target_mb * 2**20)


@command(
    "export",
    DATA,
    OUTPUT,
    optional_arg("--month", "YYYY-MM; by default all", type=parse_month),
)
def export_months(spark: SparkSession, args: Arguments) -> None:
    """Export each monthly file to its own Parquet folder."""
    export.export_months(read_raw_trips(spark, args.data), args.output, args.month)


@command(
    "build",
    *DATASET,
    required_arg(
        "--lookups", "folder with taxi_zone_lookup.csv and payment_type_lookup.csv"
    ),
    optional_arg(
        "--full-refresh",
        "rebuild the fact instead of extending it",
        action="store_true",
    ),
    optional_arg(
        "--deliveries", "first load the files in this folder; implies --full-refresh"
    ),
    optional_arg(
        "--database", "read the raw tables from this JDBC address, not from the dataset"
    ),
    PROPERTIES,
    optional_arg(
        "--sql", "a statement to run afterwards on the models, by their names"
    ),
)
def build_star_schema(spark: SparkSession, args: Arguments) -> int:
    """Build the star schema and run its data test."""
    dataset, exit_code = _get_dataset(spark, args), 0
    if args.deliveries:
        lookups = build.load_lookups(dataset, args.lookups)
        build_result, rejected_df = build.load_and_build(
            dataset, args.deliveries, lookups
        )
        exit_code = _report_rejected(rejected_df)
    else:
        source = (
            raw_source(_get_database(args))
            if args.database
            else build.get_dataset_source(dataset)
        )
        build_result = build.build_all(
            dataset, {"raw": source}, args.lookups, args.full_refresh
        )
    _show_preview(build_result.outcomes())
    if args.sql:
        _show_preview(spark.sql(args.sql))
    return EXIT_CODE_FINDINGS if build_result.fare_test.failures else exit_code


@command(
    "refresh",
    DATA,
    required_arg("--table", "folder of the stored trip table"),
    optional_arg(
        "--policy", "which records count", choices=("late", "high-water", "replace")
    ),
    optional_arg(
        "--daily", "the table is partitioned by day, not by month", action="store_true"
    ),
    optional_arg(
        "--compact", "then apply corrections and merge small files", action="store_true"
    ),
)
def refresh_table(spark: SparkSession, args: Arguments) -> None:
    """Refresh a stored trip table, including late-arriving and corrected records by default."""
    table = refresh.open_trip_table(spark, args.table, args.daily)
    raw_trips = read_raw_trips(spark, args.data)
    lookups = read_lookups(spark, args.data)
    if args.policy == "high-water":
        refresh.build_fact_incremental(table, raw_trips, lookups)
    elif args.policy == "replace":
        refresh.upsert_trips(table, raw_trips, lookups.payment_types)
    else:
        refresh.refresh_fact(table, raw_trips, lookups)
    if args.compact:
        maintenance.compact(table)


@command(
    "brand-prices",
    required_arg("--responses", "folder of catalogue responses, one per file"),
    OUTPUT,
    optional_arg("--keys", "product keys to keep", nargs="+", default=REPORT_KEYS),
)
def brand_prices(spark: SparkSession, args: Arguments) -> None:
    """Report the average price of each brand."""
    _show_preview(
        report_brand_prices(
            read_response_files(spark, args.responses), args.output, args.keys
        )
    )


@command(
    "load-json",
    required_arg("--input", "folder of files that each hold one JSON array"),
    OUTPUT,
)
def load_json(spark: SparkSession, args: Arguments) -> None:
    """Load JSON array files into a typed table, and list its fields with control totals."""
    _print_all(
        field_totals(load_json_arrays(spark, args.input, args.output)).orderBy(
            "field_path"
        )
    )


@command("train", DATA, required_arg("--model", "folder to save the model in"))
def train(spark: SparkSession, args: Arguments) -> None:
    """Train a tip model on all eligible records."""
    training.train_and_save(
        training.select_training_rows(read_trip_records(spark, args.data)), args.model
    )


@command(
    "predict",
    required_arg("--input", "trip CSV file, folder or pattern"),
    OUTPUT,
    MULTI_LINE,
    required_arg(
        "--model", "path of a saved model, or the HTTP address of a model server"
    ),
)
def predict(spark: SparkSession, args: Arguments) -> None:
    """Score trip files and write them out with a predicted tip."""
    is_remote = args.model.startswith(("http://", "https://"))
    model = (
        served.build_remote_scorer(served.build_http_connector(args.model))
        if is_remote
        else args.model
    )
    scoring.score_files(spark, args.input, args.output, model, args.multi_line)


@command(
    "ask",
    DATA,
    OUTPUT,
    optional_arg(
        "--store", "folder of the document store; without it, no context is retrieved"
    ),
    optional_arg(
        "--model",
        "chat-completions address and model",
        nargs=2,
        metavar=("URL", "NAME"),
    ),
    optional_arg(
        "--key-variable",
        "environment variable on the executors that holds the model's key",
    ),
    optional_arg(
        "--embedder",
        "search with this Embedder, as module:name",
        type=pkgutil.resolve_name,
    ),
)
def ask(spark: SparkSession, args: Arguments) -> None:
    """Answer the predefined questions, optionally retrieving context from the release notes."""
    questions_df = read_table(spark, args.data, "chat_questions")
    model = answers.QUOTING_STUB_MODEL
    if args.model:
        model = answers.hosted_chat_model(*args.model, args.key_variable)
    if not args.store:
        _show_preview(answers.answer_without_context(questions_df, args.output, model))
        return
    options = {}
    if args.embedder:
        search = partial(search_by_embedding, embedder=args.embedder)
        options = {"embedder": args.embedder, "search": search}
    notes_df = read_table(spark, args.data, "release_notes")
    store = open_store(spark, args.store)
    _show_preview(
        answers.answer_from_notes(
            questions_df, notes_df, store, args.output, model, **options
        )
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    return (
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
        or 0
    )
