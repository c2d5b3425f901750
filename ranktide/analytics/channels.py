"""Channel ranking and popularity metrics.

No channel statistics are fetched, so popularity is the total views of a channel's ranked videos.
View counts are cumulative, so they are summed within a snapshot and never across days.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    min_by,
    struct,
    unix_date,
)

from ranktide.functions.ranks import TOP_N, WEEK_DAYS
from ranktide.functions.statistics import total
from ranktide.operators.entries import get_entries
from ranktide.operators.groups import Groups, apply_by_group_size, first_row_per_group
from ranktide.operators.joins import join_lookup
from ranktide.schemas import SNAPSHOT_KEY

CHANNEL_KEY = (*SNAPSHOT_KEY, "channel_id")
CHANNEL_METRICS = ("best_rank", "n_videos", "n_top", "total_views")


def aggregate_channel_metrics(entries: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Aggregate already deduplicated entries into ``CHANNEL_METRICS`` per snapshot and channel."""
    return entries.groupBy(*CHANNEL_KEY).agg(
        F.min("rank").alias("best_rank"),
        count("*").alias("n_videos"),
        count_if(col("rank") <= top_n).alias("n_top"),
        total("view_count").alias("total_views"),
    )


def compute_metrics_from_facts(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute channel metrics from the fact table. Spark prunes metrics that are not selected."""
    return aggregate_channel_metrics(
        get_entries(videos, "channel_id", "view_count"), top_n
    )


def count_channel_videos(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Count each channel's videos per snapshot, both overall and in the top N."""
    return compute_metrics_from_facts(videos, top_n).select(
        *CHANNEL_KEY, "n_videos", "n_top"
    )


def total_views(videos: DataFrame) -> DataFrame:
    """Sum the views of each channel's videos per snapshot, across all ranks."""
    return compute_metrics_from_facts(videos).select(*CHANNEL_KEY, "total_views")


def get_best_ranks(videos: DataFrame) -> DataFrame:
    """Return each channel's best-ranked video and its rank in each snapshot."""
    best_entries = first_row_per_group(
        get_entries(videos, "channel_id"), CHANNEL_KEY, ["rank", "video_id"]
    )
    return best_entries.selectExpr(
        *CHANNEL_KEY, "rank AS best_rank", "video_id AS best_video_id"
    )


def format_leaderboard(metrics: DataFrame, channels: DataFrame) -> DataFrame:
    """Filter metrics to channels in the top N, add titles, and sort by snapshot and best rank."""
    return (
        join_lookup(metrics.filter("n_top > 0"), channels, ["channel_id"])
        .select(*CHANNEL_KEY, "channel_title", *CHANNEL_METRICS)
        .orderBy(*SNAPSHOT_KEY, "best_rank", "channel_id")
    )


def build_leaderboard(
    videos: DataFrame, channels: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Build the main report: the channels in each snapshot's top N and their popularity metrics."""
    return format_leaderboard(compute_metrics_from_facts(videos, top_n), channels)


def get_leading_channels(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each snapshot's leading channel by total views, by top-N video count and by rank.

    Ties are broken by best rank, then by smallest channel id.
    """
    sort_keys = {
        "most_views": "-total_views",
        "most_top_videos": "-n_top",
        "first_result": "0",
    }
    channel_struct = struct("channel_id", *CHANNEL_METRICS)
    leader_aggs = (
        min_by(
            channel_struct, expr(f"struct({sort_key}, best_rank, channel_id)")
        ).alias(criterion)
        for criterion, sort_key in sort_keys.items()
    )
    return (
        compute_metrics_from_facts(videos, top_n)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*leader_aggs)
        .unpivot(list(SNAPSHOT_KEY), list(sort_keys), "criterion", "winner")
        .select(*SNAPSHOT_KEY, "criterion", "winner.*")
    )


def compute_concentration(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute the three largest channels' share and Herfindahl index for each snapshot's top N."""
    return apply_by_group_size(
        videos, SNAPSHOT_KEY, partial(_compute_concentration, top_n=top_n)
    )


def _compute_concentration(
    videos: DataFrame, snapshots: Groups, top_n: int
) -> DataFrame:
    top_entries = get_entries(videos, "channel_id", within=snapshots).filter(
        col("rank") <= top_n
    )
    channel_counts = top_entries.groupBy(*CHANNEL_KEY).agg(count("*").alias("n"))
    return (
        snapshots.with_position(channel_counts, [desc("n")], "place")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            expr("sum(n) AS n_top"),
            expr("count(*) AS n_channels"),
            expr("sum(n) FILTER (WHERE place <= 3) / sum(n) AS top3_share"),
            expr("sum(pow(n, 2)) / pow(sum(n), 2) AS concentration"),
        )
    )


def compute_rolling_visibility(
    videos: DataFrame, channels: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Compute each channel's daily and rolling 7-day share of top-N results across all searches."""
    top_entries = get_entries(videos, "channel_id").filter(col("rank") <= top_n)
    daily_counts = top_entries.groupBy("channel_id", "date_extract").agg(
        count("*").alias("n_top")
    )
    # Each daily total contributes to the rolling totals for that day and the next six.
    totals = (
        daily_counts.groupBy("date_extract")
        .agg(F.sum("n_top").alias("n"))
        .withColumn("later", explode(lit(list(range(WEEK_DAYS)))))
        .groupBy(date_add("date_extract", "later").alias("date_extract"))
        .agg(
            expr("sum(n) FILTER (WHERE later = 0) AS n_all"), expr("sum(n) AS n_all_7d")
        )
    )
    rolling_window = (
        Window.partitionBy("channel_id")
        .orderBy(unix_date("date_extract"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return (
        daily_counts.withColumn("n_top_7d", F.sum("n_top").over(rolling_window))
        .join(channels, "channel_id", "left")
        # Safe to broadcast: the totals have one row per calendar day regardless of data volume.
        .join(broadcast(totals), "date_extract")
        .selectExpr(
            "channel_id",
            "date_extract",
            "channel_title",
            "n_top",
            "n_top / n_all AS share",
            "n_top_7d",
            "n_top_7d / n_all_7d AS share_7d",
        )
    )


def build_title_history(hits: DataFrame, channels: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of channel titles, which the dimension table does not retain.

    Uses the most frequent title in each day's raw hits. ``valid_to`` is the next period's start.
    """
    title_columns = ["channel_id", "channel_title"]
    distinct_hits = (
        hits.dropna(subset=title_columns)
        .select(*SNAPSHOT_KEY, "hit_seq", *title_columns)
        .distinct()
    )
    daily_titles = first_row_per_group(
        distinct_hits.groupBy(*title_columns, "date_extract").count(),
        ["channel_id", "date_extract"],
        [desc("count"), "channel_title"],
    )
    channel_window = Window.partitionBy("channel_id").orderBy("date_extract")
    return (
        daily_titles.withColumn(
            "earlier_title", lag("channel_title").over(channel_window)
        )
        .filter("channel_title IS DISTINCT FROM earlier_title")
        .withColumn("valid_to", lead("date_extract").over(channel_window))
        .join(
            channels.selectExpr("channel_id", "channel_title AS stored"),
            "channel_id",
            "left",
        )
        .selectExpr(
            *title_columns,
            "date_extract AS valid_from",
            "valid_to",
            "channel_title <=> stored AS is_stored",
        )
    )
