"""Top search results, per-entry metrics and dashboard totals."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from ranktide.functions.ranks import TOP_N, age_days
from ranktide.functions.statistics import total
from ranktide.operators.entries import ATTRIBUTES, ENTRY_KEY, get_entries
from ranktide.operators.groups import Groups, apply_by_group_size
from ranktide.schemas import SNAPSHOT_KEY, VIDEOS_SCHEMA

TOTAL_COLUMNS = {
    "view_count": "total_views",
    "like_count": "total_likes",
    "comment_count": "total_comments",
}


def with_channel_titles(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``channel_title`` from the channel dimension, dropping rows with no matching channel."""
    return df.join(channels, "channel_id").select(*df.columns, "channel_title")


def filter_top_results(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the entries with a stored rank of at most ``top_n``, including ties."""
    # Filter after deduplicating, since a lower-ranked duplicate can still supply attribute values.
    return (
        get_entries(videos, *ATTRIBUTES)
        .filter(col("rank") <= top_n)
        .select(*VIDEOS_SCHEMA.names)
    )


def compute_video_ages(videos: DataFrame) -> DataFrame:
    """Compute the age in days of each entry's video as of the snapshot date."""
    entries = get_entries(videos, "time_published")
    return entries.select(
        *ENTRY_KEY, "rank", "time_published", age_days().alias("age_days")
    )


def with_previous_entry(
    entries: DataFrame, snapshots: Groups, *columns: str
) -> DataFrame:
    """Add ``above``, a struct of the previous entry's ``columns``, ordered by rank and video id."""
    return snapshots.with_previous(
        entries, ["rank", "video_id"], above=struct(*columns)
    )


def compute_adjacent_differences(videos: DataFrame) -> DataFrame:
    """Compute each entry's view count and age minus those of the previous entry by rank."""
    return apply_by_group_size(videos, SNAPSHOT_KEY, _compute_adjacent_differences)


def _compute_adjacent_differences(videos: DataFrame, snapshots: Groups) -> DataFrame:
    entries = get_entries(videos, "view_count", "time_published", within=snapshots)
    entries_with_age = entries.withColumn("age", age_days())
    return with_previous_entry(
        entries_with_age, snapshots, "view_count", "age"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "rank",
        "video_id",
        "view_count - above.view_count AS views_diff",
        "age - above.age AS age_days_diff",
    )


def compute_dashboard_totals(videos: DataFrame) -> DataFrame:
    """Compute daily totals per search, per region and overall.

    Counters are cumulative, so a video that appears in several searches is counted once, using its
    maximum values. The totals are therefore not additive across grains.
    """
    dimensions = ["date_extract", "region_code", "search_query"]
    grain = (
        when(isnull("region_code"), "all")
        .when(isnull("search_query"), "region")
        .otherwise("search")
    )

    def deduplicate_per_grain(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
        grouping_sets = [[*dimensions[:depth], key] for depth in (1, 2, 3)]
        return df.groupingSets(grouping_sets, *dimensions, key).agg(
            grain.alias("grain"), *aggs
        )

    searches = (
        videos.select(*dimensions).distinct().withColumn("search", struct(*dimensions))
    )
    deduplicated_dfs = (
        deduplicate_per_grain(searches, "search"),
        deduplicate_per_grain(
            videos, "video_id", *(F.max(name).alias(name) for name in TOTAL_COLUMNS)
        ),
        deduplicate_per_grain(videos, "channel_id"),
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            deduplicated_dfs,
        )
        .groupBy("date_extract", "grain", "region_code", "search_query")
        .agg(
            count("search").alias("n_searches"),
            count("video_id").alias("n_videos"),
            count("channel_id").alias("n_channels"),
            *(total(counter).alias(name) for counter, name in TOTAL_COLUMNS.items()),
        )
    )
