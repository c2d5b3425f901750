"""The daily pipeline: load result pages and video lookups into the archive and the warehouse."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from ranktide.operators.extract import MAX_PAGES, extract_hits, stamp_date
from ranktide.period import ALL_DATES, Period
from ranktide.plans.loading import LoadMode, load_hits
from ranktide.plans.run_log import LoggedLoad, describe_extracts, log_load
from ranktide.sources.archive import Archive
from ranktide.sources.warehouse import Warehouse
from ranktide.storage import materialized, write_and_read_back

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyLoad(LoggedLoad):
    """The result of a daily load, including the error if archiving failed."""

    archive_error: BaseException | None


def write_extract(
    pages: DataFrame,
    details: DataFrame,
    path: str,
    max_pages: int = MAX_PAGES,
    run_date: date | None = None,
) -> DataFrame:
    """Write the raw hits to a new directory, so archiving and loading can run as separate jobs."""
    return write_and_read_back(extract_hits(pages, details, max_pages, run_date), path)


def run_daily_load(
    pages: DataFrame,
    details: DataFrame,
    archive: Archive,
    warehouse: Warehouse,
    *,
    period: Period = ALL_DATES,
    run_date: date | None = None,
    max_pages: int = MAX_PAGES,
    mode: LoadMode = LoadMode.APPEND,
) -> DailyLoad:
    """Extract, archive and load the hits for every search and date in ``period``.

    All raw hits are archived, including those of rejected snapshots. Archiving runs concurrently
    with the load; a failure is logged and returned but does not stop the load. Each extract's row
    count and first hits are recorded, and every day gets a row in the warehouse's run log.
    """
    pages, details = (
        period.of(stamp_date(calls, run_date)) for calls in (pages, details)
    )
    with (
        materialized(extract_hits(pages, details, max_pages)) as hits,
        ThreadPoolExecutor(max_workers=2) as pool,
    ):
        wrap_target = inheritable_thread_target(archive.spark)
        archive_future = pool.submit(wrap_target(archive.write), hits)
        stats_future = pool.submit(
            wrap_target(warehouse.record), "extracts", describe_extracts(hits)
        )
        load_result = load_hits(warehouse, hits, mode)
        load_result = log_load(
            warehouse, "daily", period, stats_future.result(), load_result
        )
    if archive_future.exception():
        log.error(
            "the hits were loaded but not archived", exc_info=archive_future.exception()
        )
    return DailyLoad(**vars(load_result), archive_error=archive_future.exception())
