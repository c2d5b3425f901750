"""Repair snapshots that were loaded twice, loaded without cleaning or stored with shifted ranks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ranktide.operators.clean import fill_missing_counts
from ranktide.operators.entries import ATTRIBUTES, get_entries
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.period import ALL_DATES, Period, distinct_dates
from ranktide.schemas import SNAPSHOT_KEY
from ranktide.sources.warehouse import Warehouse


def find_corrupt_snapshots(videos: DataFrame, snapshots: Groups) -> DataFrame:
    """Return snapshots with a duplicate video, a null counter, or ranks other than exactly 1..n."""
    # Unpivot video_id and rank into separate rows so one aggregation finds duplicates of either.
    unpivoted = snapshots.gather(videos).selectExpr(
        *SNAPSHOT_KEY,
        "view_count IS NULL OR like_count IS NULL OR comment_count IS NULL AS has_null",
        "stack(2, video_id, NULL, NULL, rank) AS (video_id, rank)",
    )
    return (
        unpivoted.groupBy(*SNAPSHOT_KEY, "video_id", "rank")
        .agg(expr("count(*) > 1 OR bool_or(has_null) AS faulty"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            expr(
                "bool_or(faulty) OR min(rank) != 1 OR max(rank) != count(rank) AS damaged"
            )
        )
        .filter("damaged")
        .drop("damaged")
    )


def rebuild_snapshots(videos: DataFrame, snapshots: Groups) -> DataFrame:
    """Deduplicate each snapshot by video, zero-fill null counters and re-rank 1..n in rank order."""
    deduplicated = get_entries(videos, *ATTRIBUTES, within=snapshots).withColumnRenamed(
        "rank", "old_rank"
    )
    ranked = snapshots.with_position(deduplicated, ["old_rank", "video_id"], "rank")
    return fill_missing_counts(ranked).drop("old_rank")


def repair_snapshots(warehouse: Warehouse, period: Period = ALL_DATES) -> DataFrame:
    """Rebuild a period's corrupt snapshots in one atomic write, and return their stored rows."""
    videos = period.of(warehouse.videos.read())
    snapshots = Groups.measure(videos, SNAPSHOT_KEY)
    corrupt_keys = warehouse.record(
        "damaged_snapshots", find_corrupt_snapshots(videos, snapshots)
    )
    dates = distinct_dates(corrupt_keys)

    def read_affected_rows() -> DataFrame:
        return join_lookup(
            warehouse.videos.read(dates), corrupt_keys, SNAPSHOT_KEY, "left_semi"
        )

    if dates:
        warehouse.videos.replace_keys(
            corrupt_keys, rebuild_snapshots(read_affected_rows(), snapshots)
        )
    return read_affected_rows()
