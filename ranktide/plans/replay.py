"""Load the warehouse from the archive, deriving ranks from the record order within each file."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from ranktide.operators.clean import clean_hits, flag_problems
from ranktide.operators.groups import first_row_per_group
from ranktide.operators.joins import join_lookup
from ranktide.period import ALL_DATES, Period
from ranktide.plans.loading import LoadResult, LoadMode, publish_staging, stage
from ranktide.plans.run_log import LoggedLoad, describe_extracts, log_load
from ranktide.schemas import SNAPSHOT_KEY
from ranktide.sources.archive import Archive, FlatArchive
from ranktide.sources.csv_scan import CsvScan
from ranktide.sources.warehouse import Warehouse
from ranktide.storage import materialized

FILE_KEY = ("object_key",)


def _get_latest_files(files: DataFrame) -> DataFrame:
    """Return the most recently stored file for each snapshot."""
    return first_row_per_group(
        files, SNAPSHOT_KEY, [desc("stored_at"), desc("object_key")]
    )


def _stage_files(
    warehouse: Warehouse, files: DataFrame, accepted: DataFrame, mode: LoadMode
) -> None:
    if mode is LoadMode.APPEND:
        stage(warehouse, accepted, origin=FILE_KEY)
        return
    candidates = accepted.select(*SNAPSHOT_KEY, *FILE_KEY).distinct()
    with materialized(
        _get_latest_files(
            candidates.join(files.select(*FILE_KEY, "stored_at"), *FILE_KEY)
        )
    ) as latest_files:
        latest_hits = join_lookup(
            accepted, latest_files, (*SNAPSHOT_KEY, *FILE_KEY), "left_semi"
        )
        stage(warehouse, latest_hits, latest_files.select(*SNAPSHOT_KEY), FILE_KEY)


def _load_files(
    warehouse: Warehouse,
    files: DataFrame,
    scan: CsvScan,
    mode: LoadMode,
    *extra_checks: Column
) -> tuple[DataFrame, LoadResult]:
    """Load the scanned ``files``; return per-file hit counts and previews, and the load result."""
    with materialized(scan.rows) as rows:
        scan = CsvScan(rows)
        cleaned = clean_hits(scan.records(), FILE_KEY)
        cleaned = replace(cleaned, rows=flag_problems(cleaned.rows, *extra_checks))
        with cleaned.computed_once():
            rejected = cleaned.rejected().unionByName(
                scan.unreadable(), allowMissingColumns=True
            )
            rejected = warehouse.report("rejected_files", rejected)
            _stage_files(warehouse, files, cleaned.accepted(), mode)
        file_dates = files.selectExpr(*FILE_KEY, "file_date AS date_extract")
        extracts = file_dates.join(
            describe_extracts(scan.records(), FILE_KEY), list(FILE_KEY), "left"
        )
        extracts = warehouse.record("replayed_files", extracts)
    facts, channels = publish_staging(warehouse)
    return extracts, LoadResult(facts, rejected, channels)


def replay_archive(
    archive: Archive | FlatArchive,
    warehouse: Warehouse,
    period: Period = ALL_DATES,
    mode: LoadMode = LoadMode.APPEND,
) -> LoggedLoad:
    """Load every file whose filename date is in ``period``, keeping each record's own date.

    Each file is cleaned and ranked as one result list, and is rejected entirely if it is unreadable
    or has an invalid value. Existing snapshots are appended again or replaced, depending on
    ``mode``; use ``backfill_archive`` to skip them. If several valid files contain the same
    snapshot, append mode loads all of them and replace mode loads only the latest.
    """
    files = archive.files(period)
    load_output = _load_files(
        warehouse, files, archive.scan(period, files), LoadMode(mode)
    )
    return log_load(warehouse, "replay", period, *load_output)


def backfill_archive(
    archive: Archive | FlatArchive, warehouse: Warehouse, period: Period = ALL_DATES
) -> DataFrame:
    """Load archived snapshots missing from the warehouse, using the latest file for each.

    Returns one row per missing snapshot with its ``status``: ``loaded``, ``empty`` or ``rejected``.
    A file is rejected if its record dates differ from its filename date, as it could duplicate a day.
    """
    existing_keys = period.of(warehouse.videos.read()).select(*SNAPSHOT_KEY).distinct()
    files = archive.files(period).withColumn("date_extract", col("file_date"))
    latest_files = _get_latest_files(files.dropna(subset="date_extract"))
    files_to_load = warehouse.record(
        "backfill_files", latest_files.join(existing_keys, list(SNAPSHOT_KEY), "anti")
    )

    date_check = when(
        expr("date_extract != file_date"), "date_extract differs from file name"
    )
    _, result = _load_files(
        warehouse,
        files_to_load,
        archive.scan(period, files_to_load),
        LoadMode.APPEND,
        date_check,
    )

    outcomes = (
        result.rows.groupBy(*FILE_KEY)
        .agg(count("*").alias("n_facts"), F.sum("view_count").alias("total_views"))
        .withColumn("status", lit("loaded"))
        .unionByName(
            result.rejected.select(*FILE_KEY, lit("rejected").alias("status")),
            allowMissingColumns=True,
        )
    )
    return (
        files_to_load.join(outcomes, list(FILE_KEY), "left")
        .select(*SNAPSHOT_KEY, *FILE_KEY, "status", "n_facts", "total_views")
        .fillna({"status": "empty", "n_facts": 0, "total_views": 0})
    )
