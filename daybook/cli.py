"""Command-line interface with one subcommand per job, for a scheduler or `spark-submit` to call."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from daybook.analytics.dashboard import build_chart_data
from daybook.catalog import all_queries
from daybook.functions.times import day_range
from daybook.plans.csv_cleaning import clean_folder
from daybook.plans.daily_run import run_days
from daybook.plans.database_extract import DatabaseExtract
from daybook.plans.log_extract import LogExtract
from daybook.quality.landed_files import header_drift, validate_deliveries
from daybook.session import start_session
from daybook.sources.database import Database
from daybook.sources.dataset import Dataset
from daybook.sources.landing import Landing
from daybook.sources.logs import (
    ENTRY_SCHEMA,
    SHOP_LOG_FORMAT,
    LogFormat,
    read_json_export,
)
from daybook.specs import SHOP_TABLES, Specs, load_specs
from daybook.storage import Stage, new_temp_path
from daybook.streaming.activity import EventTables, HourlyActivity
from daybook.streaming.arrivals import FileLoader
from daybook.streaming.runner import follow
from daybook.streaming.visits import LiveSessions
from daybook.warehouse import drift
from daybook.warehouse.facts import rebuild_facts
from daybook.warehouse.loading import load_as_delivered, load_latest, load_pending
from daybook.warehouse.store import Warehouse
from daybook.warehouse.table import publish

logger = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "DAYBOOK_DATABASE_PASSWORD"

_MAX_DISPLAY_ROWS = 20
_LOG_JOBS = {"events": EventTables, "hours": HourlyActivity, "sessions": LiveSessions}

_ARGUMENTS = {
    "--first": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day, as YYYY-MM-DD",
    },
    "--last": {"type": date.fromisoformat, "help": "last day; by default the first"},
    "--database": {
        "required": True,
        "help": "JDBC URL, or a folder of db_<table>.parquet exports",
    },
    "--user": {"help": f"database user; the password is read from ${PASSWORD_ENV_VAR}"},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel reads of one database table",
    },
    "--copied-on": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first unloaded day",
    },
    "--zone": {
        "default": SHOP_LOG_FORMAT.zone,
        "help": "name of the local time zone; by default UTC+7",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "first day to watch; by default all",
    },
    "--log": {
        "required": True,
        "help": "JSON-lines export, or Parquet entries (*.parquet)",
    },
    "--landing": {"required": True, "help": "folder of the dated CSV files"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--specs": {"help": "JSON or YAML table specifications, in place of the shop's"},
    "--state": {
        "required": True,
        "help": "folder of bookmarks, profiles and stream progress",
    },
    "--received-since": {
        "type": datetime.fromisoformat,
        "default": datetime.min,
        "help": "UTC time of the previous repair",
    },
    "--as-delivered": {
        "action": "store_true",
        "help": "let the last file to arrive win",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail rather than set incomplete rows aside",
    },
    "--every": {
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "help": "keep running, and look for new data at this interval in seconds",
    },
    "--output": {"help": "new folder to write the whole result to"},
    "table": {"choices": list(_LOG_JOBS), "help": "what to keep current"},
    "name": {"help": "a name that the queries command lists"},
    "folder": {"help": "folder of the input files"},
}

Options = argparse.Namespace


def run(options: Options) -> None:
    """Extract the database and log, load the warehouse and rebuild the fact tables."""
    spark = start_session("daybook-run")
    run_days(
        *_date_bounds(options),
        database=_open_source(spark, options),
        log_entries=_read_log_entries(spark.read, options.log),
        landing=Landing(spark, options.landing),
        warehouse=_warehouse(spark, options),
        state_folder=options.state,
        log=LogFormat(zone=options.zone),
    )


def extract_database(options: Options) -> None:
    """Extract pending days from the database to the landing zone, or rerun a single day."""
    spark = start_session("daybook-extract-database")
    landing = Landing(spark, options.landing)
    extract = DatabaseExtract(_open_source(spark, options), landing, options.state)
    if options.last:
        extract.catch_up(options.first, options.last)
    else:
        extract.run_day(options.first)


def extract_log(options: Options) -> None:
    """Extract activity events for a range of local dates to the landing zone."""
    _log_extract(start_session("daybook-extract-log"), options).run(
        *_date_bounds(options)
    )


def repair_log(options: Options) -> None:
    """Backfill days whose extract missed late-arriving events, and print their dates."""
    extract = _log_extract(start_session("daybook-repair-log"), options)
    for day in extract.repair(options.received_since):
        print(day)


def clean(options: Options) -> None:
    """Clean a folder of raw CSV extracts."""
    clean_folder(start_session("daybook-clean"), options.folder)


def audit(options: Options) -> None:
    """Write reports of invalid files and header drift for a date range, and print a sample."""
    spark = start_session("daybook-audit")
    landing = Landing(spark, options.landing)
    output_path = options.output or new_temp_path(spark, "audit")
    with Stage.temporary(spark) as stage:
        records = landing.raw_records(
            landing.deliveries(_day_folders(options)).collect(), stage
        )
        reports = {
            "unsound": validate_deliveries(records, _resolve_specs(options)).filter(
                "NOT sound"
            ),
            "header_drift": header_drift(records, _resolve_specs(options)),
        }
        for name, df in reports.items():
            _show(publish(df, f"{output_path}/{name}"))
    logger.info("all findings are in %s", output_path)


def load(options: Options) -> None:
    """Load pending files for a date range into the warehouse."""
    spark = start_session("daybook-load")
    landing = Landing(spark, options.landing)
    warehouse = _warehouse(spark, options)
    load_strategy = load_as_delivered if options.as_delivered else load_latest
    load_pending(warehouse, landing, _day_folders(options), load_strategy)


def reconcile(options: Options) -> None:
    """Save the IDs of rows that differ between the warehouse and database, and print a sample."""
    _show(
        drift.reconcile(
            *_reconciliation_inputs(start_session("daybook-reconcile"), options)
        )
    )


def resync(options: Options) -> None:
    """Sync the warehouse with the database, including hard deletes, and refresh the fact tables."""
    _show(
        drift.resync(*_reconciliation_inputs(start_session("daybook-resync"), options))
    )


def compact(options: Options) -> None:
    """Compact the small files that loads have left in the warehouse tables."""
    warehouse = _warehouse(start_session("daybook-compact"), options)
    for name in warehouse.specs:
        warehouse.table(name).compact()


def dashboard(options: Options) -> None:
    """Refresh the dashboard's chart data from the warehouse."""
    warehouse = Warehouse(start_session("daybook-dashboard"), options.warehouse)
    publish(build_chart_data(warehouse), f"{warehouse.root}/dashboard")


def facts(options: Options) -> None:
    """Rebuild the fact tables."""
    rebuild_facts(
        _warehouse(start_session("daybook-facts"), options), strict=options.strict
    )


def follow_files(options: Options) -> None:
    """Load files as they arrive in the landing zone and keep the fact tables up to date."""
    spark = start_session("daybook-follow-files")
    landing = Landing(spark, options.landing)
    loader = FileLoader(_warehouse(spark, options), landing, since=options.since)
    loader.follow(f"{options.state}/files", options.every).awaitTermination()


def follow_log(options: Options) -> None:
    """Stream a log export into the events, hourly counts or sessions table."""
    spark = start_session("daybook-follow-log")
    table_path = f"{options.warehouse}/live_{options.table}"
    job = _LOG_JOBS[options.table](spark, table_path, LogFormat(zone=options.zone))
    entries = _read_log_entries(spark.readStream, options.log)
    follow(
        entries, job, f"{options.state}/{options.table}", options.every
    ).awaitTermination()


def query(options: Options) -> None:
    """Run a built-in query on a folder of exports."""
    if options.name not in all_queries():
        raise SystemExit(
            f"no query is named {options.name}; the queries command lists them"
        )
    result = all_queries()[options.name](
        start_session(f"daybook-{options.name}"), options.folder
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def queries(options: Options) -> None:
    """List the built-in queries."""
    for name, function in all_queries().items():
        print(f"{name}: {function.__doc__}")


_DATABASE = "--database --user --connections"
_COMMANDS: dict[Callable[[Options], None], str] = {
    run: f"--first --last {_DATABASE} --log --zone --landing --warehouse --specs --state",
    extract_database: f"--first --last {_DATABASE} --landing --state",
    extract_log: "--first --last --log --zone --landing",
    repair_log: "--log --zone --landing --received-since",
    clean: "folder",
    audit: "--first --last --landing --specs --output",
    load: "--first --last --landing --warehouse --specs --as-delivered",
    facts: "--warehouse --specs --strict",
    reconcile: f"{_DATABASE} --copied-on --warehouse --specs",
    resync: f"{_DATABASE} --copied-on --warehouse --specs",
    compact: "--warehouse --specs",
    dashboard: "--warehouse",
    follow_files: "--landing --warehouse --specs --state --since --every",
    follow_log: "table --log --zone --warehouse --state --every",
    query: "name folder --output",
    queries: "",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in argument_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    options.command(options)


def _date_bounds(options: Options) -> tuple[date, date]:
    return options.first, options.last or options.first


def _day_folders(options: Options) -> list[str]:
    return [str(day) for day in day_range(*_date_bounds(options))]


def _show(df: DataFrame) -> None:
    for row in df.take(_MAX_DISPLAY_ROWS):
        print(json.dumps(row.asDict(), default=str))


def _reconciliation_inputs(
    spark: SparkSession, options: Options
) -> tuple[Warehouse, dict, date]:
    source = _open_source(spark, options)
    warehouse = _warehouse(spark, options)
    table_names = [name for name in source.table_names() if name in warehouse.specs]
    return (
        warehouse,
        {name: source.table(name) for name in table_names},
        options.copied_on,
    )


def _open_source(spark: SparkSession, options: Options) -> Database | Dataset:
    if not options.database.startswith("jdbc:"):
        return Dataset(spark, options.database)
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {key: value for key, value in credentials.items() if value}
    return Database(spark, options.database, properties, options.connections)


def _read_log_entries(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    if path.endswith(".parquet"):
        return reader.schema(ENTRY_SCHEMA).parquet(path)
    return read_json_export(reader, path)


def _log_extract(spark: SparkSession, options: Options) -> LogExtract:
    entries = _read_log_entries(spark.read, options.log)
    landing = Landing(spark, options.landing)
    return LogExtract(entries, landing, LogFormat(zone=options.zone))


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, _resolve_specs(options))


def _resolve_specs(options: Options) -> Specs:
    return load_specs(options.specs) if options.specs else SHOP_TABLES
