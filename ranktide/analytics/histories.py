"""Per-video time series metrics.

Window functions run after deduplication, so each window has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    row_number,
    struct,
    unix_date,
    when,
)

from ranktide.analytics.changes import with_snapshot_calendar
from ranktide.functions.ranks import TOP_N, TOP_TEN, WEEK_DAYS
from ranktide.operators.entries import ENTRY_KEY, get_entries
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.schemas import COUNTERS, SEARCH_KEY, SNAPSHOT_KEY

VIDEO_HISTORY_KEY = (*SEARCH_KEY, "video_id")


def partition_video_histories(videos: DataFrame, *attributes: str) -> DataFrame:
    """Return entries partitioned for window functions over each video's history in a search."""
    groups = Groups.measure(videos, SEARCH_KEY).narrowed(videos, "video_id")
    return get_entries(videos, *attributes, within=groups)


def video_history_window() -> WindowSpec:
    """Return a date-ordered window per search and video; range frames are in calendar days."""
    return Window.partitionBy(*VIDEO_HISTORY_KEY).orderBy(unix_date("date_extract"))


def compute_rank_changes(videos: DataFrame) -> DataFrame:
    """Compute the rank change since each video's previous appearance; positive means improved."""
    prev_entry = lag(struct("date_extract", "rank")).over(video_history_window())
    return (
        partition_video_histories(videos)
        .withColumn("before", prev_entry)
        .selectExpr(
            *ENTRY_KEY,
            "rank",
            "before.rank AS prev_rank",
            "before.rank - rank AS rank_gain",
            "datediff(date_extract, before.date_extract) AS days_since_prev",
        )
    )


def top_streaks(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Find each video's streaks in a search's top N. Days without a snapshot do not end one."""
    searches = Groups.measure(videos, SEARCH_KEY)
    top_entries = get_entries(videos.filter(col("rank") <= top_n), within=searches)
    # Gaps and islands: snapshot number minus row number is constant within a streak.
    streak_id = col("snapshot_no") - row_number().over(video_history_window())
    return (
        with_snapshot_calendar(top_entries, videos, searches)
        .withColumn("streak", streak_id)
        .groupBy(*VIDEO_HISTORY_KEY, "streak")
        .agg(
            F.min("date_extract").alias("first_date"),
            F.max("date_extract").alias("last_date"),
            count("*").alias("n_snapshots"),
            F.min("rank").alias("best_rank"),
            bool_or(isnull("next_date")).alias("ongoing"),
        )
        .drop("streak")
    )


def top_retention(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute top-N retention by cohort (first date in the top N) and days since that date.

    A video is only counted on days when its search has a snapshot. Videos already in the top N
    of a search's first snapshot are excluded.
    """
    searches = Groups.measure(videos, SEARCH_KEY)
    cohort_counts = (
        get_entries(videos.filter(col("rank") <= top_n), within=searches)
        .withColumn("cohort_date", F.min("date_extract").over(video_history_window()))
        .groupBy(*SNAPSHOT_KEY, "cohort_date")
        .count()
    )
    # The day-0 row holds the cohort size, so replicate it to every observation date.
    observation_dates_sql = """if(
        date_extract = cohort_date, filter(days, day -> day >= cohort_date), array(date_extract)
    )"""
    return (
        with_snapshot_calendar(cohort_counts, videos, searches)
        .filter("cohort_date > array_min(days)")
        .withColumn("day", explode(expr(observation_dates_sql)))
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("days_after"))
        .agg(
            expr("sum(if(date_extract = cohort_date, count, 0)) AS n_observed"),
            expr("sum(if(date_extract = day, count, 0)) AS n_retained"),
        )
        .withColumn("retention", expr("n_retained / n_observed"))
    )


def compute_time_to_rank(videos: DataFrame, top_n: int = TOP_TEN) -> DataFrame:
    """Compute the days from publication to a video's first appearance in a search and its top N.

    Videos published before tracking began are excluded, since they may have ranked earlier.
    """
    first_appearances = videos.groupBy(*VIDEO_HISTORY_KEY).agg(
        F.max("time_published").cast("date").alias("date_published"),
        F.min("date_extract").alias("first_listed"),
        F.min(when(col("rank") <= top_n, col("date_extract"))).alias("first_in_top"),
        F.min("rank").alias("best_rank"),
    )
    tracking_start_dates = videos.groupBy(*SEARCH_KEY).agg(
        F.min("date_extract").alias("tracked_since")
    )
    return (
        join_lookup(first_appearances, tracking_start_dates, SEARCH_KEY)
        .filter("date_published >= tracked_since")
        .selectExpr(
            *VIDEO_HISTORY_KEY,
            "date_published",
            "datediff(first_listed, date_published) AS days_to_listing",
            "datediff(first_in_top, date_published) AS days_to_top",
            "best_rank",
        )
    )


def compute_daily_growth(videos: DataFrame) -> DataFrame:
    """Compute each video's change in views, likes and comments since its previous observed date."""
    daily_counters = videos.groupBy("video_id", "date_extract").agg(
        *(F.max(name).alias(name) for name in COUNTERS)
    )
    video_window = Window.partitionBy("video_id").orderBy("date_extract")
    prev_counters = lag(struct("date_extract", *COUNTERS)).over(video_window)
    return (
        daily_counters.withColumn("before", prev_counters)
        .selectExpr(
            "video_id",
            "date_extract",
            "before.date_extract AS prev_date",
            "view_count",
            "view_count - before.view_count AS views_gained",
            "bigint(like_count) - before.like_count AS likes_gained",
            "bigint(comment_count) - before.comment_count AS comments_gained",
        )
        .withColumn(
            "views_per_day", expr("views_gained / datediff(date_extract, prev_date)")
        )
    )


def compute_edit_effects(videos: DataFrame) -> DataFrame:
    """Compute a video's mean rank in the week before and after each title or description edit."""
    text_columns = ("title", "description")
    history_window = video_history_window()
    week_windows = {
        "before": history_window.rangeBetween(-WEEK_DAYS, -1),
        "after": history_window.rangeBetween(0, WEEK_DAYS - 1),
    }
    edit_columns = {
        f"{column}_changed": (
            col(column) != lag(column).over(history_window)
        ).eqNullSafe(True)
        for column in text_columns
    }
    for period, window in week_windows.items():
        edit_columns[f"n_{period}"] = count("*").over(window)
        edit_columns[f"rank_{period}"] = avg("rank").over(window)
    return (
        partition_video_histories(videos, *text_columns)
        .withColumns(edit_columns)
        .filter("title_changed OR description_changed")
        .select(*ENTRY_KEY, *edit_columns)
    )
