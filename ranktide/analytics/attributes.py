"""Relationships between rank and a video's views, likes, comments, age and publish time.

Rank 1 is best, so a negative correlation means that larger values rank better.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    median,
    struct,
    when,
)

from ranktide.analytics.channels import compute_metrics_from_facts
from ranktide.analytics.histories import video_history_window, partition_video_histories
from ranktide.functions.ranks import TOP_TEN, age_days, rank_band
from ranktide.functions.statistics import pearson
from ranktide.operators.entries import get_entries
from ranktide.operators.groups import Groups, apply_by_group_size
from ranktide.schemas import COUNTERS, SEARCH_KEY, SNAPSHOT_KEY

RANK_ATTRIBUTES = (*COUNTERS, "age_days")


def _unpivot_attributes(videos: DataFrame, snapshots: Groups) -> DataFrame:
    """Unpivot to one row per entry and ``attribute``, with its ``rank`` and ``value``."""
    entries = get_entries(videos, *COUNTERS, "time_published", within=snapshots)
    stack_args = ", ".join(f"'{name}', bigint({name})" for name in RANK_ATTRIBUTES)
    # Unlike unpivot, stack preserves the partitioning by snapshot.
    return entries.withColumn("age_days", age_days()).selectExpr(
        *SNAPSHOT_KEY,
        "rank",
        f"stack({len(RANK_ATTRIBUTES)}, {stack_args}) AS (attribute, value)",
    )


def _aggregate_correlations(attribute_values: DataFrame) -> DataFrame:
    return attribute_values.groupBy(*SNAPSHOT_KEY, "attribute").agg(
        count("value").alias("n"), pearson("rank", "value").alias("correlation")
    )


def compute_pearson_correlations(videos: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of rank with each counter and with age, per snapshot."""
    return _aggregate_correlations(
        _unpivot_attributes(videos, Groups.measure(videos, SNAPSHOT_KEY))
    )


def _replace_with_average_rank(df: DataFrame, groups: Groups, column: str) -> DataFrame:
    """Replace a column with its rank within the group, assigning ties their average rank."""
    with_tie_spans = groups.with_tie_span(df, column)
    return with_tie_spans.withColumn(column, expr("(tie_start + tie_end) / 2")).select(
        *df.columns
    )


def compute_spearman_correlations(videos: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of rank with each attribute, which is robust to outliers."""
    return apply_by_group_size(videos, SNAPSHOT_KEY, _compute_spearman_correlations)


def _compute_spearman_correlations(videos: DataFrame, snapshots: Groups) -> DataFrame:
    # Rank nulls separately so that an all-null attribute still produces an output row.
    df = (
        _unpivot_attributes(videos, snapshots)
        .withColumn("known", isnotnull("value"))
        .fillna(0, "value")
    )
    for column in ("rank", "value"):
        df = _replace_with_average_rank(
            df, snapshots.split_by("attribute", "known"), column
        )
    return _aggregate_correlations(
        df.withColumn("value", when(col("known"), col("value")))
    )


def compute_channel_views_correlation(videos: DataFrame) -> DataFrame:
    """Correlate channels' best ranks with their total views within each snapshot."""
    return (
        compute_metrics_from_facts(videos)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("n"),
            pearson("best_rank", "total_views").alias("correlation"),
        )
    )


def compute_growth_correlation(videos: DataFrame) -> DataFrame:
    """Correlate day-over-day log growth in views with rank gain, per search."""
    prev_entry = lag(struct("date_extract", "rank", "view_count")).over(
        video_history_window()
    )
    both_have_views = expr("eve.view_count > 0 AND view_count > 0")
    is_valid_pair = both_have_views & expr("eve.date_extract = date_extract - 1")
    with_previous = partition_video_histories(videos, "view_count").withColumn(
        "eve", prev_entry
    )
    daily_changes = with_previous.select(
        *SEARCH_KEY,
        when(is_valid_pair, expr("ln(view_count / eve.view_count)")).alias("growth"),
        expr("eve.rank - rank AS gain"),
    )
    return daily_changes.groupBy(*SEARCH_KEY).agg(
        count("growth").alias("n"), pearson("growth", "gain").alias("correlation")
    )


def _mask_non_median_values(df: DataFrame, groups: Groups, column: str) -> DataFrame:
    """Set a column to null except for the one or two middle values in each group."""
    numbered = groups.with_position(df, [asc_nulls_last(column)], "position")
    with_counts = groups.with_totals(numbered, n_values=count(column))
    is_middle = expr("2L * position - n_values BETWEEN 0 AND 2")
    return with_counts.withColumn(column, when(is_middle, col(column))).drop(
        "position", "n_values"
    )


def compute_band_profile(videos: DataFrame) -> DataFrame:
    """Compute median views, median age and likes per view for each snapshot and rank band."""
    return apply_by_group_size(videos, SNAPSHOT_KEY, _compute_band_profile)


def _compute_band_profile(videos: DataFrame, snapshots: Groups) -> DataFrame:
    entries = get_entries(
        videos, "view_count", "like_count", "time_published", within=snapshots
    )
    # A count of 0 may mean the counter is hidden, so exclude it from likes per view.
    has_visible_counts = expr("view_count > 0 AND like_count > 0")
    df = entries.select(
        *SNAPSHOT_KEY,
        rank_band().alias("band"),
        "view_count",
        age_days().alias("age_days"),
        when(has_visible_counts, col("like_count")).alias("shown_likes"),
        when(has_visible_counts, col("view_count").cast("double")).alias("shown_views"),
    )
    if not snapshots.small:
        # Spark's median buffers a whole group in memory, so sort to isolate the middle values.
        for column in ("view_count", "age_days"):
            df = _mask_non_median_values(df, snapshots.split_by("band"), column)
    return df.groupBy(*SNAPSHOT_KEY, "band").agg(
        count("*").alias("n_videos"),
        median("view_count").alias("median_views"),
        median("age_days").alias("median_age_days"),
        expr("sum(shown_likes) / sum(shown_views) AS likes_per_view"),
    )


def publish_time_profile(videos: DataFrame, top_n: int = TOP_TEN) -> DataFrame:
    """Aggregate videos' best ranks by region, publish weekday (1 is Monday) and publish hour."""
    per_video = videos.groupBy("region_code", "video_id").agg(
        F.min("rank").alias("best_rank"), F.max("time_published").alias("published")
    )
    return (
        per_video.dropna(subset="published")
        .groupBy(
            "region_code",
            expr("weekday(date(published)) + 1 AS publish_weekday"),
            expr("hour(published) AS publish_hour"),
        )
        .agg(
            count("*").alias("n_videos"),
            count_if(col("best_rank") <= top_n).alias("n_top"),
            avg("best_rank").alias("mean_best_rank"),
        )
    )
