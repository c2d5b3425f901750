"""Ranking changes between consecutive snapshots of a search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    log2,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from ranktide.functions.ranks import TOP_N, WEEK_DAYS, rank_band
from ranktide.operators.concordance import kendall_tau
from ranktide.operators.groups import Groups, apply_by_group_size, top_n_per_group
from ranktide.schemas import SEARCH_KEY, SNAPSHOT_KEY


def with_snapshot_calendar(
    df: DataFrame, videos: DataFrame, searches: Groups
) -> DataFrame:
    """Add each search's sorted snapshot dates and each row's position among them.

    Adds ``days``, a 1-based ``snapshot_no``, and the adjacent ``prev_date`` and ``next_date``.
    Snapshot numbers are indexed by day offset, so the lookup needs no array scan or shuffle.
    """
    snapshot_dates = sort_array(collect_set("date_extract")).alias("days")
    index_sql = "transform(sequence(days[0], array_max(days)), day -> int(array_position(days, day)))"
    calendars = (
        videos.groupBy(*SEARCH_KEY)
        .agg(snapshot_dates)
        .withColumn("numbers", expr(index_sql))
    )
    return (
        searches.attach(df, calendars)
        .withColumn("snapshot_no", expr("numbers[datediff(date_extract, days[0])]"))
        .drop("numbers")
        .withColumn("prev_date", expr("get(days, snapshot_no - 2)"))
        .withColumn("next_date", expr("get(days, snapshot_no)"))
    )


def rank_changes(videos: DataFrame, searches: Groups | None = None) -> DataFrame:
    """Return each video's ``rank`` in a snapshot and ``prev_rank`` in the search's previous one.

    A rank is null where the video is absent, and a search's first snapshot produces no rows.
    Each fact row is emitted for both its own snapshot and the next to avoid a self-join.
    """
    if searches is None:
        return apply_by_group_size(videos, SEARCH_KEY, rank_changes)
    with_calendar = with_snapshot_calendar(searches.gather(videos), videos, searches)
    if not searches.small:
        with_calendar = searches.narrowed(videos, "video_id").gather(with_calendar)
    stacked_ranks = with_calendar.selectExpr(
        *SEARCH_KEY,
        "video_id",
        """stack(2,
            date_extract, prev_date, rank, NULL,
            next_date, date_extract, NULL, rank
        ) AS (date_extract, prev_date, rank, prev_rank)""",
    )
    return (
        stacked_ranks.filter("date_extract IS NOT NULL AND prev_date IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "prev_date", "video_id")
        .agg(F.min("rank").alias("rank"), F.min("prev_rank").alias("prev_rank"))
    )


def top_churn(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return videos that ``entered`` or ``left`` a search's top N since its previous snapshot."""
    is_top, was_top = (
        (col(name) <= top_n).eqNullSafe(True) for name in ("rank", "prev_rank")
    )
    movement = when(is_top, "entered").otherwise("left").alias("movement")
    return (
        rank_changes(videos)
        .filter(is_top != was_top)
        .select(*SNAPSHOT_KEY, "video_id", "prev_date", movement, "rank", "prev_rank")
    )


def top_movers(videos: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` largest rank gains and the ``n`` largest rank drops in each snapshot."""
    movers = (
        rank_changes(videos)
        .withColumn("rank_gain", expr("prev_rank - rank"))
        .filter("rank_gain != 0")
        .withColumn("direction", expr("if(rank_gain > 0, 'up', 'down')"))
    )
    order_by = [F.abs("rank_gain").desc(), "rank", "video_id"]
    return top_n_per_group(
        movers, [*SNAPSHOT_KEY, "direction"], order_by, n, "place"
    ).select(
        *SNAPSHOT_KEY,
        "direction",
        "place",
        "video_id",
        "prev_date",
        "rank",
        "prev_rank",
        "rank_gain",
    )


def compute_rank_stability(videos: DataFrame) -> DataFrame:
    """Compare consecutive snapshots by result overlap (Jaccard) and order (Kendall's tau-b)."""
    return apply_by_group_size(videos, SEARCH_KEY, _compute_rank_stability)


def _compute_rank_stability(videos: DataFrame, searches: Groups) -> DataFrame:
    snapshots = searches.split_by("date_extract")
    changes = rank_changes(videos, searches)
    overlap = changes.groupBy(*SNAPSHOT_KEY, "prev_date").agg(
        expr("count(rank, prev_rank) AS n_common"),
        expr("count(rank, prev_rank) / count(*) AS jaccard"),
    )
    concordance = kendall_tau(changes, snapshots, "prev_rank", "rank")
    return overlap.join(concordance, list(SNAPSHOT_KEY), "left").fillna(
        0, ["n_concordant", "n_discordant"]
    )


def compute_band_transitions(videos: DataFrame) -> DataFrame:
    """Compute daily rank band transition probabilities per region, including entries and exits."""
    transitions = (
        rank_changes(videos)
        .filter("prev_date = date_extract - 1")
        .groupBy(
            "region_code",
            rank_band("prev_rank").alias("from_band"),
            rank_band().alias("to_band"),
        )
        .agg(count("*").alias("n_moves"))
    )
    from_band_window = Window.partitionBy("region_code", "from_band")
    return transitions.withColumn(
        "share", col("n_moves") / F.sum("n_moves").over(from_band_window)
    )


def compute_rank_volatility(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compare each region's day-over-day rank turnover with its average over the previous week.

    A search's ``turnover`` is the share of top-N weight that shifted between videos, where rank r
    has weight 1 / log2(r + 1). A ``surge`` well above 1 means that many searches changed at once,
    which suggests a change in the service's ranking algorithm rather than in individual videos.
    """
    weight, prev_weight = (
        when(col(rank_col) <= top_n, 1 / log2(col(rank_col) + 1)).otherwise(0)
        for rank_col in ("rank", "prev_rank")
    )
    daily_turnover = (
        rank_changes(videos)
        .filter("prev_date = date_extract - 1")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            try_divide(
                F.sum(F.abs(weight - prev_weight)), F.sum(weight + prev_weight)
            ).alias("turnover")
        )
        .dropna(subset="turnover")
        .groupBy("region_code", "date_extract")
        .agg(count("*").alias("n_searches"), avg("turnover").alias("turnover"))
    )
    prev_week_window = (
        Window.partitionBy("region_code")
        .orderBy(unix_date("date_extract"))
        .rangeBetween(-WEEK_DAYS, -1)
    )
    with_baseline = daily_turnover.withColumn(
        "usual_turnover", avg("turnover").over(prev_week_window)
    )
    return with_baseline.withColumn("surge", try_divide("turnover", "usual_turnover"))
