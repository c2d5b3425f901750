"""Run log with daily counts of the data each load received, skipped, rejected and stored."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    convert_timezone,
    count_distinct,
    desc,
    explode,
    lit,
    localtimestamp,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ranktide.operators.checks import snapshot_head
from ranktide.operators.joins import join_lookup
from ranktide.period import ALL_DATES, Period, distinct_dates
from ranktide.plans.loading import LoadResult, load_hits
from ranktide.schemas import HIT_FIELDS, RUN_COUNT_COLUMNS, SNAPSHOT_KEY
from ranktide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_HITS = 5


@dataclass(frozen=True)
class LoggedLoad(LoadResult):
    """A load result with its run ``log`` entries and the total number of facts written."""

    log: DataFrame
    n_facts: int


def describe_extracts(
    hits: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY, first: DataFrame | None = None
) -> DataFrame:
    """Return each result list's distinct hit count and a raw ``preview`` of its ``first`` hits.

    ``first`` can be omitted if ``hit_seq`` starts at 0 and has no gaps in every list.
    """
    first = hits.filter(col("hit_seq") < PREVIEW_HITS) if first is None else first
    hit_counts = hits.groupBy(*keys).agg(count_distinct("hit_seq").alias("n_hits"))
    preview = sort_array(collect_set(struct("hit_seq", *HIT_FIELDS))).alias("preview")
    return hit_counts.join(first.groupBy(*keys).agg(preview), list(keys), "left")


def log_load(
    warehouse: Warehouse,
    job: str,
    period: Period,
    extracts: DataFrame,
    result: LoadResult,
    skipped: DataFrame | None = None,
) -> LoggedLoad:
    """Write a run log entry for each day in the period, and warn about days with no facts loaded.

    ``extracts`` has a ``date_extract`` and ``n_hits`` for each input result list. Open period
    bounds default to the earliest or latest input date.
    """
    join_keys = [name for name in result.rejected.columns if name in extracts.columns]
    rejected = extracts.join(result.rejected, join_keys, "left_semi")
    count_sources = {
        "1 AS n_snapshots": extracts,
        "n_hits": extracts,
        "1 AS n_skipped": extracts.limit(0) if skipped is None else skipped,
        "1 AS n_rejected": rejected,
        "1 AS n_facts": result.rows,
        "1 AS n_new_channels": result.new_channels,
    }
    count_dfs = [
        df.selectExpr("date_extract", count_expr)
        for count_expr, df in count_sources.items()
    ]
    start_date, end_date = (
        coalesce(lit(bound).cast("date"), agg_fn("date_extract"))
        for bound, agg_fn in ((period.first, F.min), (period.last, F.max))
    )
    calendar = extracts.agg(
        explode(sequence(start_date, end_date)).alias("date_extract")
    )
    daily_counts = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            count_dfs,
            calendar,
        )
        .groupBy("date_extract")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in RUN_COUNT_COLUMNS))
    )

    # An unpartitioned window is safe here because there is only one row per calendar day.
    later_days_window = Window.orderBy(desc("date_extract")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    channel_count = warehouse.channels.read().agg(F.count("*")).scalar()
    status = when(col("n_facts") > 0, "loaded").when(
        col("n_snapshots") > 0, "nothing_loaded"
    )
    log_columns = {
        "logged_at": convert_timezone(None, lit("UTC"), localtimestamp()),
        "job": lit(job),
        "status": status.otherwise("no_input"),
        "n_channels": channel_count
        - zeroifnull(F.sum("n_new_channels").over(later_days_window)),
    }
    log_entries = warehouse.run_log.create().append(
        daily_counts.withColumns(log_columns)
    )

    fact_counts = dict(log_entries.select("date_extract", "n_facts").collect())
    empty_days = sorted(str(day) for day, count in fact_counts.items() if not count)
    if empty_days or not fact_counts:
        log.warning(
            "the %s load stored nothing for %s", job, ", ".join(empty_days) or "any day"
        )
    return LoggedLoad(
        **vars(result), log=log_entries, n_facts=sum(fact_counts.values())
    )


def load_new_snapshots(
    warehouse: Warehouse, hits: DataFrame, period: Period = ALL_DATES
) -> LoggedLoad:
    """Load and log the period's snapshots missing from the fact table, as if run once per day."""
    hits = period.of(hits)
    extracts = describe_extracts(hits, first=snapshot_head(hits, PREVIEW_HITS))
    extracts = warehouse.record("extracts", extracts)
    existing_keys = (
        warehouse.videos.read(distinct_dates(extracts)).select(*SNAPSHOT_KEY).distinct()
    )
    skipped = warehouse.record(
        "skipped_snapshots", existing_keys.join(extracts, list(SNAPSHOT_KEY), "semi")
    )
    result = load_hits(warehouse, join_lookup(hits, skipped, SNAPSHOT_KEY, "left_anti"))
    return log_load(warehouse, "hits", period, extracts, result, skipped)
