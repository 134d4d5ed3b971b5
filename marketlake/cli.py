"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.jobs import bronze, gold, maintenance, serving, silver, whole_lake
from marketlake.operators.envelopes import DEFAULT_SETTINGS, EnvelopeSettings
from marketlake.plans.registry import named_queries
from marketlake.schemas import RESPONSE_SCHEMA, TRIGGER_RUN_SCHEMA, require_columns
from marketlake.session import build_session, local_session
from marketlake.sources.bronze import read_bronze, stream_bronze
from marketlake.sources.catalog import run_sql
from marketlake.sources.files import is_stream_sink, require_disjoint_paths
from marketlake.sources.layout import Lake
from marketlake.sources.silver import read_silver, silver_table
from marketlake.sources.table import Table
from marketlake.streaming import alerts, hourly_windows, layers, polls
from marketlake.streaming.runner import StreamConfig, await_streams

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_REFRESH_FUNCTIONS = {
    "all": gold.refresh_gold,
    "snapshot": gold.refresh_snapshot,
    "hourly": gold.refresh_hourly,
    "daily": gold.refresh_daily,
}
_OPTIONS = {
    "--lake": {"required": True, "help": "root of a lake with raw/, silver/ and gold/"},
    "--bronze": {"required": True, "help": "Bronze root"},
    "--silver": {"required": True, "help": "Silver root"},
    "--gold": {"required": True, "help": "Gold root"},
    "--target": {"required": True, "help": "folder of the table to write or replace"},
    "--responses": {"required": True, "help": "Parquet table of captured responses"},
    "--runs": {"required": True, "help": "Parquet table of the hourly timer's runs"},
    "--data": {"required": True, "help": "folder with one <table>.parquet per input"},
    "--date": {"required": True, "help": "like 2024-03-01"},
    "--hour": {"required": True, "help": "as its folder spells it, like 07"},
    "--run-at": {
        "type": dt.datetime.fromisoformat,
        "help": "ISO time with offset; default: now",
    },
    "--since": {
        "type": dt.date.fromisoformat,
        "default": dt.date.min,
        "help": "first date",
    },
    "--source": {
        "default": DEFAULT_SETTINGS.source,
        "help": "provider named in envelopes",
    },
    "--base-url": {
        "default": DEFAULT_SETTINGS.base_url,
        "help": "address named in envelopes",
    },
    "--endpoint": {
        "default": DEFAULT_SETTINGS.endpoint,
        "help": "endpoint named in envelopes",
    },
    "--database": {
        "default": serving.DEFAULT_DATABASE,
        "help": "catalog database of the lake",
    },
    "--further": {"help": "more quote fields to store, like 'max_supply double'"},
    "--table": {
        "default": "all",
        "choices": list(_REFRESH_FUNCTIONS),
        "help": "which one to rebuild",
    },
    "--name": {
        "default": "initial",
        "help": "the same name resumes, a new one starts over",
    },
    "--hours-per-step": {
        "type": int,
        "default": silver.HOURS_PER_STEP,
        "help": "hours per job",
    },
    "--keep-days": {"type": int, "required": True, "help": "calendar days to keep"},
    "--file-bytes": {
        "type": int,
        "default": maintenance.TARGET_FILE_BYTES,
        "help": "target file size",
    },
    "--interval": {
        "help": "like '5 minutes'; default: stop when what has arrived is done"
    },
    "--max-files": {"type": int, "help": "most Bronze files per batch"},
    "--output": {
        "help": "new folder for the whole result as Parquet; default: show some rows"
    },
    "keys": {"nargs": "+", "help": "object keys from the receipts"},
    "statement": {
        "help": "SQL over silver, latest_snapshot, hourly_aggregates, daily_aggregates"
    },
    "query": {
        "choices": list(named_queries()),
        "metavar": "query",
        "help": "see `list`",
    },
}
_ENVELOPE_OPTIONS = ("--source", "--base-url", "--endpoint")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. The process exits with a non-zero status on any failure."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    with local_session(args.local) if args.local else build_session() as spark:
        execute(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="marketlake", description="Run a job of a market lake."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def execute(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed subcommand in `spark`, and write or show its result if it has one."""
    result = args.function(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("land", "--responses", "--bronze", *_ENVELOPE_OPTIONS, "--output")
def _land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append captured responses to Bronze and return a receipt for each."""
    return bronze.land_responses(
        _read_responses(spark, args), args.bronze, _build_envelope_settings(args)
    )


@_register_command("envelopes", "keys", "--bronze", "--output")
def _fetch_envelopes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch stored envelopes by the object keys in their receipts."""
    return bronze.read_envelopes(spark, args.bronze, args.keys)


@_register_command("lineage", "--bronze", "--output")
def _trace_lineage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Trace every landed quote to its receipt, response and poller."""
    return bronze.quote_lineage(spark, args.bronze)


@_register_command("load-missing", "--bronze", "--silver", "--further")
def _load_missing(spark: SparkSession, args: Arguments) -> None:
    """Load the Bronze hours that have no Silver partition."""
    silver.load_missing_hours(
        spark, args.bronze, args.silver, _parse_extra_fields(args)
    )


@_register_command("load-hour", "--bronze", "--silver", "--date", "--hour")
def _load_hour(spark: SparkSession, args: Arguments) -> None:
    """Load one Bronze hour into its Silver partition."""
    silver.load_hour(spark, args.bronze, args.silver, args.date, args.hour)


@_register_command("hourly", "--lake", "--run-at", "--further")
def _run_hourly(spark: SparkSession, args: Arguments) -> None:
    """Load the previous hour into Silver and update Gold incrementally."""
    run_at = args.run_at or dt.datetime.now(dt.UTC)
    print(whole_lake.run_hour(spark, args.lake, run_at, _parse_extra_fields(args)))


@_register_command("backfill", "--bronze", "--silver", "--hours-per-step", "--name")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Load all of Bronze into Silver, resuming where an earlier attempt stopped."""
    silver.backfill(spark, args.bronze, args.silver, args.hours_per_step, args.name)


@_register_command("catch-up", "--runs", "--lake", "--since", "--further", "--output")
def _catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload the hours with late-arriving files, and update Gold for them."""
    runs = require_columns(spark.read.parquet(args.runs), TRIGGER_RUN_SCHEMA.names)
    return whole_lake.catch_up_lake(
        runs, args.lake, args.since, _parse_extra_fields(args)
    )


@_register_command("refresh", "--silver", "--gold", "--table")
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the Gold tables from all of Silver."""
    _REFRESH_FUNCTIONS[args.table](spark, args.silver, args.gold)


@_register_command(
    "run", "--responses", "--lake", "--database", *_ENVELOPE_OPTIONS, "--output"
)
def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the pipeline end to end, from captured responses to the daily report."""
    return whole_lake.run_lake(
        _read_responses(spark, args),
        args.lake,
        args.database,
        _build_envelope_settings(args),
    )


@_register_command(
    "land-stream", "--responses", "--lake", *_ENVELOPE_OPTIONS, "--interval"
)
def _land_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream responses from a directory into Bronze with exactly-once semantics."""
    lake = Lake(args.lake)
    responses = Table(args.responses, RESPONSE_SCHEMA).stream(spark)
    config = StreamConfig(lake.checkpoint("bronze"), args.interval)
    layers.start_bronze_stream(
        responses, lake.bronze, config, _build_envelope_settings(args)
    ).awaitTermination()


@_register_command("stream", "--lake", "--interval", "--max-files")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Update Silver and Gold as Bronze files arrive."""
    await_streams(
        layers.start_lake_streams(spark, Lake(args.lake), args.interval, args.max_files)
    )


@_register_command("close-hours", "--lake", "--interval", "--max-files")
def _close_hours(spark: SparkSession, args: Arguments) -> None:
    """Append each hour's aggregates to the lake's closed_hours/ once, ten minutes after it ends."""
    lake = Lake(args.lake)
    hourly = hourly_windows.closed_hours(
        stream_bronze(spark, lake.bronze, args.max_files)
    )
    config = StreamConfig(lake.checkpoint("closed_hours"), args.interval)
    stream = hourly_windows.start_closed_hours_stream(
        hourly, lake.path("closed_hours"), config
    )
    stream.awaitTermination()


@_register_command("watch-polls", "--responses", "--lake", "--interval")
def _watch_polls(spark: SparkSession, args: Arguments) -> None:
    """Update the lake's polls/ (deduplicated) and outages/ as responses arrive."""
    lake = Lake(args.lake)
    responses = Table(args.responses, RESPONSE_SCHEMA).stream(spark)
    start_fns = {
        "polls": polls.start_distinct_poll_stream,
        "outages": polls.start_outage_stream,
    }
    streams = [
        start_fn(
            responses,
            lake.path(name),
            StreamConfig(lake.checkpoint(name), args.interval),
        )
        for name, start_fn in start_fns.items()
    ]
    await_streams(streams)


@_register_command("watch-prices", "--lake", "--interval")
def _watch_prices(spark: SparkSession, args: Arguments) -> None:
    """Update the lake's alerts/ as the `stream` command appends quotes to Silver."""
    lake = Lake(args.lake)
    if not is_stream_sink(spark, lake.silver):
        raise ValueError(
            "Silver must be written by a stream; a reloaded hour would count twice"
        )
    quotes = silver_table(lake.silver).stream(spark)
    config = StreamConfig(lake.checkpoint("alerts"), args.interval)
    alerts.start_alert_stream(quotes, lake.path("alerts"), config).awaitTermination()


@_register_command("register", "--lake", "--database")
def _register(spark: SparkSession, args: Arguments) -> None:
    """Register Silver and Gold in the catalog, or refresh their schemas and partitions."""
    serving.register_lake(spark, Lake(args.lake), args.database)


@_register_command("sql", "statement", "--lake", "--database", "--output")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement over Silver and Gold."""
    _register(spark, args)
    return run_sql(spark, args.database, args.statement)


@_register_command("check-bronze", "--bronze", "--target", "--output")
def _check_bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate every Bronze envelope and copy the rejected ones to a quarantine table."""
    require_disjoint_paths(spark, args.bronze, args.target)
    return bronze.quarantine_files(read_bronze(spark, args.bronze), args.target)


@_register_command("check-silver", "--silver", "--target", "--output")
def _check_silver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the Silver rows that fail a data quality rule and copy them to a quarantine table."""
    require_disjoint_paths(spark, args.silver, args.target)
    return maintenance.check_values(read_silver(spark, args.silver), args.target)


@_register_command("check-gold", "--silver", "--gold", "--output")
def _check_gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile the hourly Gold table with Silver and report mismatched rows."""
    return gold.audit_hourly(spark, args.silver, args.gold)


@_register_command("deduplicate", "--silver", "--target")
def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of Silver with duplicate polls removed."""
    require_disjoint_paths(spark, args.silver, args.target)
    maintenance.write_deduplicated(read_silver(spark, args.silver), args.target)


@_register_command("refile", "--silver", "--target")
def _repartition(spark: SparkSession, args: Arguments) -> None:
    """Write a verified copy of Silver, partitioned by each quote's event-time hour."""
    maintenance.repartition_by_event_time(spark, args.silver, args.target)


@_register_command("compact", "--silver", "--target", "--file-bytes", "--output")
def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a verified copy of Silver, compacted into a few large files per day."""
    return maintenance.compact_silver(spark, args.silver, args.target, args.file_bytes)


@_register_command("expire", "--silver", "--gold", "--keep-days")
def _expire(spark: SparkSession, args: Arguments) -> None:
    """Drop expired days from Silver and Gold, and print the Silver directories no longer in use."""
    for path in maintenance.apply_retention(
        spark, args.silver, args.gold, args.keep_days
    ):
        print(path)


@_register_command("query", "query", "--data", "--output")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a directory of input tables."""
    return named_queries()[args.query](spark, args.data)


def _read_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    return require_columns(spark.read.parquet(args.responses), RESPONSE_SCHEMA.names)


def _parse_extra_fields(args: Arguments) -> StructType:
    return StructType.fromDDL(args.further) if args.further else StructType()


def _build_envelope_settings(args: Arguments) -> EnvelopeSettings:
    return EnvelopeSettings(args.source, args.base_url, args.endpoint)
