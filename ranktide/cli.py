"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ranktide.catalog import QUERIES
from ranktide.operators.extract import MAX_PAGES
from ranktide.period import ALL_DATES, Period
from ranktide.plans.daily import run_daily_load
from ranktide.plans.direct import DIRECT_MAX_PAGES, run_direct_load
from ranktide.plans.loading import LoadMode, resume_interrupted_run
from ranktide.plans.repair import repair_snapshots
from ranktide.plans.replay import backfill_archive, replay_archive
from ranktide.plans.run_log import LoggedLoad, load_new_snapshots
from ranktide.plans.versions import SplitVideos
from ranktide.schemas import HITS_SCHEMA, SNAPSHOT_KEY
from ranktide.settings import JDBC_URL
from ranktide.sources.archive import Archive, FlatArchive
from ranktide.sources.datasets import DATASET_SCHEMAS
from ranktide.sources.jdbc import JdbcTable
from ranktide.sources.landing import FEED_SCHEMAS, read_lines, usable_calls
from ranktide.sources.warehouse import Warehouse
from ranktide.streaming.alerts import RankAlerts
from ranktide.streaming.counts import ApiUsage, ChannelStandings
from ranktide.streaming.enrichment import HitEnrichment
from ranktide.streaming.ingest import ingest_snapshots
from ranktide.streaming.ranking import CurrentRanking
from ranktide.streaming.runner import StreamConfig, stream_table, read_landing

EXIT_NOT_ARCHIVED = 3
EXIT_NOTHING_LOADED = 4
MAX_DAYS_SHOWN = 400

# Maps each materialized view to its streaming job and source datasets.
_VIEWS = {
    "ranking": (CurrentRanking, ("raw_hits",)),
    "alerts": (RankAlerts, ("videos",)),
    "standings": (ChannelStandings, ("videos",)),
    "enrichment": (HitEnrichment, ("search_pages", "video_details")),
    "usage": (ApiUsage, ("search_pages", "video_details")),
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--archive": {"required": True, "help": "location of the CSV archive"},
    "--pages": {"required": True, "help": "folder of landed result pages"},
    "--details": {"required": True, "help": "folder of landed video lookups"},
    "--format": {
        "choices": ("json", "parquet"),
        "default": "json",
        "help": "of the landed files",
    },
    "--first": {"type": date.fromisoformat, "help": "first date to work on"},
    "--last": {"type": date.fromisoformat, "help": "last date to work on"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "date for calls that carry none",
    },
    "--max-pages": {"type": int, "help": "most result pages to take per snapshot"},
    "--mode": {"type": LoadMode, "choices": list(LoadMode), "default": LoadMode.APPEND},
    "--search": {
        "nargs": 2,
        "metavar": ("QUERY", "REGION"),
        "help": "read the archive as a plain folder of this search's dated files",
    },
    "--reset": {"action": "store_true", "help": "drop and recreate existing tables"},
    "--table": {
        "required": True,
        "help": f"table in the database that {JDBC_URL} names",
    },
    "--quarantine": {"required": True, "help": "folder for refused lines and hits"},
    "--landing": {
        "required": True,
        "help": "folder in which Parquet files of raw hits land",
    },
    "view": {"choices": list(_VIEWS)},
    "--sources": {
        "required": True,
        "nargs": "+",
        "help": "Parquet landing folders (pages before lookups), or a warehouse for its facts",
    },
    "--location": {"required": True, "help": "where the job keeps its tables"},
    "--progress": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--data": {
        "required": True,
        "help": "folder of <table>.parquet datasets, or a warehouse",
    },
    "--out": {
        "help": "new folder to write the result to as Parquet, instead of previewing it"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the list command",
    },
}


def _get_period(args: argparse.Namespace) -> Period:
    return Period(args.first, args.last)


def _read_api_calls(
    spark: SparkSession,
    args: argparse.Namespace,
    quarantine_path: str,
    period: Period = ALL_DATES,
) -> list[DataFrame]:
    feed_paths = {"search": args.pages, "details": args.details}
    if args.format == "parquet":
        return [
            spark.read.schema(FEED_SCHEMAS[feed]).parquet(path)
            for feed, path in feed_paths.items()
        ]
    return [
        usable_calls(
            spark,
            read_lines(spark, path, feed, period),
            feed,
            quarantine_path,
            args.run_date,
        )
        for feed, path in feed_paths.items()
    ]


def _open_archive(
    spark: SparkSession, args: argparse.Namespace
) -> Archive | FlatArchive:
    if args.search:
        return FlatArchive(spark, args.archive, *args.search)
    return Archive(spark, args.archive)


def _run_init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing warehouse tables and show table sizes."""
    Warehouse(spark, args.warehouse).set_up(args.reset).describe().show(truncate=False)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Extract, archive and load landed pages and lookups."""
    load_result = run_daily_load(
        *_read_api_calls(spark, args, f"{args.warehouse}/reports", _get_period(args)),
        Archive(spark, args.archive),
        Warehouse(spark, args.warehouse),
        period=_get_period(args),
        run_date=args.run_date,
        max_pages=args.max_pages or MAX_PAGES,
        mode=args.mode,
    )
    return (
        EXIT_NOT_ARCHIVED if load_result.archive_error else _get_exit_code(load_result)
    )


def _get_exit_code(load_result: LoggedLoad) -> int:
    load_result.log.drop("logged_at", "job").orderBy("date_extract").show(
        MAX_DAYS_SHOWN
    )
    return 0 if load_result.n_facts else EXIT_NOTHING_LOADED


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new snapshots of raw hits from the landing directory into the warehouse."""
    hits = spark.read.schema(HITS_SCHEMA).parquet(args.landing)
    return _get_exit_code(
        load_new_snapshots(Warehouse(spark, args.warehouse), hits, _get_period(args))
    )


def _run_direct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the first result pages into a JDBC table without cleaning them."""
    run_direct_load(
        *_read_api_calls(spark, args, args.quarantine),
        JdbcTable(spark.conf.get(JDBC_URL), args.table),
        args.quarantine,
        run_date=args.run_date,
        max_pages=args.max_pages or DIRECT_MAX_PAGES,
    )


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load archived files into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    return _get_exit_code(
        replay_archive(
            _open_archive(spark, args), warehouse, _get_period(args), args.mode
        )
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing warehouse snapshots from the archive."""
    warehouse = Warehouse(spark, args.warehouse)
    outcomes = backfill_archive(
        _open_archive(spark, args), warehouse, _get_period(args)
    )
    outcomes.groupBy("status").count().show()


def _run_finish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the data staged by an interrupted run."""
    resume_interrupted_run(Warehouse(spark, args.warehouse))


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild snapshots that have duplicate videos, null counters or shifted ranks."""
    repair_snapshots(Warehouse(spark, args.warehouse), _get_period(args))


def _run_split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a normalized copy of the facts that stores each version of a video's text once."""
    videos = Warehouse(spark, args.warehouse).videos.read()
    SplitVideos(spark, args.location).add(_get_period(args).of(videos))


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw hits from the landing directory into the warehouse."""
    hits = read_landing(spark, args.landing, HITS_SCHEMA)
    config = StreamConfig(args.progress, args.every)
    ingest_snapshots(hits, Warehouse(spark, args.warehouse), config).awaitTermination()


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the current ranking, alerts, standings, enriched hits or usage counts up to date."""
    job_class, source_names = _VIEWS[args.view]
    if len(args.sources) != len(source_names):
        raise SystemExit(
            f"{args.view} needs one source for each of: {', '.join(source_names)}"
        )

    config, streams, queries = StreamConfig(args.progress, args.every), [], []
    for path, name in zip(args.sources, source_names):
        table = Warehouse(spark, path).tables.get(name)
        if table and table.exists():
            facts, source_query = stream_table(
                table, config, (*SNAPSHOT_KEY, "rank", "video_id", "channel_id")
            )
            streams.append(facts)
            queries.append(source_query)
        else:
            streams.append(read_landing(spark, path, DATASET_SCHEMAS[name]))
    queries.append(job_class(spark, args.location).start(*streams, config))
    # Poll the queries in turn so that a failure in any of them fails the command.
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]


def _run_retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List warehouse directories that are no longer referenced by any table."""
    for table in Warehouse(spark, args.warehouse).tables.values():
        for folder in table.retired_folders():
            print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query."""
    result = QUERIES[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


_API_CALL_OPTIONS = ("--pages", "--details", "--format", "--run-date", "--max-pages")
_DATE_OPTIONS = ("--first", "--last")
_COMMANDS = {
    "init": (_run_init, "--warehouse", "--reset"),
    "daily": (
        _run_daily,
        *_API_CALL_OPTIONS,
        "--archive",
        "--warehouse",
        *_DATE_OPTIONS,
        "--mode",
    ),
    "load": (_run_load, "--landing", "--warehouse", *_DATE_OPTIONS),
    "direct": (_run_direct, *_API_CALL_OPTIONS, "--table", "--quarantine"),
    "replay": (
        _run_replay,
        "--archive",
        "--search",
        "--warehouse",
        *_DATE_OPTIONS,
        "--mode",
    ),
    "backfill": (_run_backfill, "--archive", "--search", "--warehouse", *_DATE_OPTIONS),
    "finish": (_run_finish, "--warehouse"),
    "repair": (_run_repair, "--warehouse", *_DATE_OPTIONS),
    "split": (_run_split, "--warehouse", "--location", *_DATE_OPTIONS),
    "ingest": (_run_ingest, "--landing", "--warehouse", "--progress", "--every"),
    "watch": (_run_watch, "view", "--sources", "--location", "--progress", "--every"),
    "retired": (_run_retired, "--warehouse"),
    "query": (_run_query, "name", "--data", "--out"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ranktide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Print the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Loads may return ``EXIT_NOT_ARCHIVED`` or ``EXIT_NOTHING_LOADED``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ranktide").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("ranktide").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    return args.action(spark, args) or 0
