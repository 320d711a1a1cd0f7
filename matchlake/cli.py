"""Command-line interface with one subcommand per job, for a shell, cron or any scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.catalog import QUERIES
from matchlake.functions.documents import DEFAULT_COMPETITION, Competition
from matchlake.models.reports import get_report_view_name
from matchlake.plans import daily, gold
from matchlake.plans.archive import Archive
from matchlake.plans.bronze import land_responses
from matchlake.plans.dashboard import export_matches
from matchlake.plans.details import backfill_details
from matchlake.plans.live import LiveTables, MissingSourceError
from matchlake.plans.raw import load_raw
from matchlake.plans.run_log import Run
from matchlake.plans.silver import load_silver
from matchlake.plans.snapshots import LOADED
from matchlake.quality.integrity import audit_warehouse
from matchlake.session import build_session
from matchlake.sources.csv_export import CsvExport
from matchlake.sources.extract import Extract
from matchlake.sources.objects import DEFAULT_PREFIX, BronzeFolder
from matchlake.sources.warehouse import SILVER_MATCHES, SILVER_TEAMS, Warehouse
from matchlake.streaming.loads import start_raw_load, start_silver_gold, utc_now
from matchlake.streaming.runner import Schedule

Arguments = argparse.Namespace
Option = str | tuple[str, ...]
Handler = Callable[[SparkSession, Arguments], int | None]


def _parse_competition(text: str) -> Competition | None:
    if text == "all":
        return None
    code, _, competition_id = text.rpartition(":")
    if not code or not competition_id.isdigit():
        raise argparse.ArgumentTypeError(f"expected CODE:ID or 'all', got {text!r}")
    return Competition(code, int(competition_id))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


_OPTIONS = {
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--lake": {
        "required": True,
        "help": "root of the lake that holds the bronze objects",
    },
    "--prefix": {
        "default": DEFAULT_PREFIX,
        "help": "folder of the snapshots within the lake",
    },
    "--snapshots": {"help": "Parquet table of snapshots"},
    "--archive": {"help": "archive of snapshots"},
    "--responses": {"required": True, "help": "Parquet table of calls to the source"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time for audit columns (now)",
    },
    "--run-id": {
        "help": "name of the run in the run log; keep it on a retry (time and job)"
    },
    "--competition": {
        "type": _parse_competition,
        "default": DEFAULT_COMPETITION,
        "help": f"CODE:ID to track, or 'all' ({DEFAULT_COMPETITION.code}:{DEFAULT_COMPETITION.id})",
    },
    "--idle-points": {
        "type": int,
        "default": gold.IDLE_POINTS,
        "help": f"points of a team without a finished match ({gold.IDLE_POINTS})",
    },
    "--adopt": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "TABLE=PATH",
        "help": "start an empty table from existing Parquet data",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--interval": {
        "help": "keep running and look for snapshots this often, as in '5 minutes'"
    },
    "--namespace": {
        "default": "matchlake",
        "help": "where to register the views (%(default)s)",
    },
    "--to": {"required": True, "help": "location to write to"},
    "--extract": {"required": True, "help": "folder of Parquet tables to read"},
    "--output": {
        "help": "write the whole result here as Parquet instead of showing its top"
    },
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}

_LOAD_OPTIONS = ("--warehouse", "--lake", "--prefix")
# A nested tuple defines a required, mutually exclusive group.
_BATCH_LOAD_OPTIONS = (
    "--warehouse",
    ("--lake", "--snapshots", "--archive"),
    "--prefix",
)
# A trailing "?" makes a normally required option optional.
_FEED_OPTIONS = ("--lake?", "--prefix", "--responses?")
_GOLD_RUN_OPTIONS = ("--competition", "--idle-points", "--run-id")

_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("init", "--warehouse", "--adopt")
def _init(spark: SparkSession, args: Arguments) -> None:
    """Create the absent tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.adopt(**dict(args.adopt))
    warehouse.initialize()


@_register_command("land", "--lake", "--prefix", "--responses")
def _land(spark: SparkSession, args: Arguments) -> None:
    """Store the successful responses as bronze objects."""
    _show(land_responses(_bronze(spark, args), _responses(spark, args)))


@_register_command("silver", *_BATCH_LOAD_OPTIONS, "--competition", "--run-time")
def _silver(spark: SparkSession, args: Arguments) -> None:
    """Load all snapshots into the team and match tables."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshots = _read_snapshots(spark, args)
    _show_skipped(
        load_silver(warehouse, snapshots, _get_run_time(args), args.competition)
    )


@_register_command("gold", "--warehouse", *_GOLD_RUN_OPTIONS, "--run-time")
def _gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the team statistics and the league table."""
    warehouse = _open_existing_warehouse(spark, args)
    competition_id = (args.competition or DEFAULT_COMPETITION).id
    run_time = _get_run_time(args)
    run = Run.of("gold", run_time, args.run_id)
    _show_counts(
        run.counts(
            gold.refresh_gold(
                warehouse, run_time, competition_id, args.idle_points, run
            )
        )
    )


@_register_command("raw", *_BATCH_LOAD_OPTIONS, "--run-time")
def _raw(spark: SparkSession, args: Arguments) -> None:
    """Append the first version of each new match to the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshots = _read_snapshots(spark, args)
    _show_skipped(load_raw(warehouse, snapshots, _get_run_time(args)))


@_register_command("replay", *_BATCH_LOAD_OPTIONS, *_GOLD_RUN_OPTIONS, "--run-time")
def _replay(spark: SparkSession, args: Arguments) -> None:
    """Load silver, then rebuild gold."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshots = _read_snapshots(spark, args)
    _show_run(
        daily.replay(
            warehouse, snapshots, _get_run_time(args), **_get_run_options(args)
        )
    )


@_register_command(
    "daily", *_LOAD_OPTIONS, "--responses", *_GOLD_RUN_OPTIONS, "--run-time"
)
def _daily(spark: SparkSession, args: Arguments) -> None:
    """Land responses, load silver, then rebuild gold."""
    warehouse = Warehouse(spark, args.warehouse)
    bronze = _bronze(spark, args)
    responses = _responses(spark, args)
    run_time = _get_run_time(args)
    run = daily.run_daily(
        warehouse, bronze, responses, run_time, **_get_run_options(args)
    )
    _show(run.failed_responses)
    _show_run(run)


@_register_command(
    "stream", *_LOAD_OPTIONS, *_GOLD_RUN_OPTIONS, "--checkpoint", "--interval"
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Bring silver and gold up to date from the snapshots not seen before."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshots = _bronze(spark, args).read_stream()
    schedule = Schedule(args.checkpoint, args.interval)
    start_silver_gold(
        warehouse, snapshots, schedule, after_batch=_show_run, **_get_run_options(args)
    ).awaitTermination()


@_register_command("stream-raw", *_LOAD_OPTIONS, "--checkpoint", "--interval")
def _stream_raw(spark: SparkSession, args: Arguments) -> None:
    """Bring the raw table up to date from the snapshots not seen before."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshots = _bronze(spark, args).read_stream()
    schedule = Schedule(args.checkpoint, args.interval)
    start_raw_load(warehouse, snapshots, schedule).awaitTermination()


@_register_command("audit", "--warehouse")
def _audit(spark: SparkSession, args: Arguments) -> int:
    """Check keys, required values and that gold agrees with silver; fail if anything is off."""
    checks = audit_warehouse(_open_existing_warehouse(spark, args)).collect()
    for table, check, row_count, violations in sorted(checks):
        print(f"{table:24}{check:22}{violations} violations in {row_count} rows")
    return int(any(row.violations for row in checks))


@_register_command("backfill", "--warehouse")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Add group, venue, attendance and odds to the match table."""
    backfill_details(_open_existing_warehouse(spark, args))


@_register_command("archive", "--lake", "--prefix", "--to")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Pack the bronze objects into an archive by day."""
    Archive(spark, args.to).add(_bronze(spark, args).read())


@_register_command("export", "--warehouse", "--to")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the match list as CSV and print the folder that holds it."""
    silver = _open_existing_warehouse(spark, args).silver.current()
    teams = silver.read(SILVER_TEAMS)
    matches = silver.read(SILVER_MATCHES)
    print(export_matches(CsvExport(spark, args.to), teams, matches))


@_register_command("sql", "statement", "--warehouse", "--namespace", "--output")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Query the warehouse's tables by name."""
    _open_existing_warehouse(spark, args).register(args.namespace)
    spark.catalog.setCurrentDatabase(args.namespace)
    _write_or_show(spark.sql(args.statement), args)


@_register_command("extract", *_LOAD_OPTIONS, "--responses", "--to")
def _extract(spark: SparkSession, args: Arguments) -> None:
    """Copy the feed and the stored tables into an extract."""
    Extract(spark, _open_live_tables(spark, args)).save(args.to)


@_register_command(
    "query", "name", ("--warehouse", "--extract"), *_FEED_OPTIONS, "--output"
)
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the named queries on a warehouse and its feed in place, or on an extract."""
    try:
        _write_or_show(
            QUERIES[args.name](spark, args.extract or _open_live_tables(spark, args)),
            args,
        )
    except MissingSourceError as exc:
        raise SystemExit(str(exc)) from None
    if spark.catalog.tableExists(get_report_view_name(args.name)):
        _show(spark.table(get_report_view_name(args.name)))


def _open_live_tables(spark: SparkSession, args: Arguments) -> LiveTables:
    return LiveTables(
        _open_existing_warehouse(spark, args),
        args.lake and _bronze(spark, args),
        args.responses,
    )


def _open_existing_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not any(layer.current().number for layer in warehouse.layers):
        raise SystemExit(f"There is no warehouse at {warehouse.folder.uri}")
    return warehouse


def _bronze(spark: SparkSession, args: Arguments) -> BronzeFolder:
    return BronzeFolder(spark, args.lake, args.prefix)


def _read_snapshots(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.snapshots:
        return spark.read.schema(schemas.SNAPSHOTS).parquet(args.snapshots)
    if args.archive:
        return Archive(spark, args.archive).read()
    return _bronze(spark, args).read()


def _responses(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES).parquet(args.responses)


def _get_run_time(args: Arguments) -> datetime:
    return args.run_time or utc_now()


def _get_run_options(args: Arguments) -> dict:
    return {
        "competition": args.competition,
        "idle_points": args.idle_points,
        "run_id": args.run_id,
    }


def _show(df: DataFrame) -> None:
    df.show(truncate=60)


def _show_skipped(report: DataFrame) -> None:
    _show(report.filter(f"outcome <> '{LOADED}'"))


def _show_counts(counts: DataFrame) -> None:
    for metric, competition, n in counts.orderBy(
        "metric", "competition_id"
    ).toLocalIterator():
        print(f"{metric:24}{'' if competition is None else competition:>20}{n:>16}")


def _show_run(run: daily.RunResult) -> None:
    _show_skipped(run.load_report)
    _show_counts(run.counts)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchlake", description="A match warehouse on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            _add_option(subparser, option)
    return parser


def _add_option(parser: argparse.ArgumentParser, option: Option) -> None:
    if isinstance(option, str):
        name = option.removesuffix("?")
        overrides = {} if name == option else {"required": False}
        parser.add_argument(name, **_OPTIONS[name] | overrides)
        return
    group = parser.add_mutually_exclusive_group(required=True)
    for name in option:
        group.add_argument(name, help=_OPTIONS[name]["help"])


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit status, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    return args.handler(spark or build_session(dict(args.conf)), args) or 0
