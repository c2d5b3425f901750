"""Rank statistics for the words in video titles and descriptions.

A video's title and description repeat across snapshots, so entries are pre-aggregated by distinct
text and each text is tokenized only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, expr

from ranktide.functions.ranks import TOP_N, TOP_TEN
from ranktide.functions.text import hashtags, query_match_ratio, words
from ranktide.operators.entries import get_entries
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.schemas import SEARCH_KEY


def _aggregate_rank_stats(entries: DataFrame, top_n: int, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        count("*").alias("n_entries"),
        count_if(col("rank") <= top_n).alias("n_top"),
        F.sum("rank").alias("rank_sum"),
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_entries", "n_top")]


def _mean_rank() -> Column:
    return expr("sum(rank_sum) / sum(n_entries) AS mean_rank")


def compute_query_match_stats(videos: DataFrame, top_n: int = TOP_TEN) -> DataFrame:
    """Compute rank stats by title and description query match: ``none``, ``some`` or ``all``."""
    text_columns = ("title", "description")
    entries = get_entries(
        videos, *text_columns, within=Groups.measure(videos, SEARCH_KEY)
    )
    match_levels = (
        expr(
            f"CASE {name} WHEN 0 THEN 'none' WHEN 1 THEN 'all' ELSE 'some' END AS {name}_match"
        )
        for name in text_columns
    )
    return (
        _aggregate_rank_stats(entries, top_n, *SEARCH_KEY, *text_columns)
        .withColumns(
            {name: query_match_ratio("search_query", name) for name in text_columns}
        )
        .groupBy(*SEARCH_KEY, *match_levels)
        .agg(*_sum_counts(), _mean_rank())
    )


def title_word_lift(
    videos: DataFrame, top_n: int = TOP_TEN, min_videos: int = 5
) -> DataFrame:
    """Compute each title word's lift: its top-N rate divided by the region's baseline rate.

    Words used by fewer than ``min_videos`` videos are filtered out as noise.
    """
    title_stats = _aggregate_rank_stats(
        get_entries(videos, "title"), top_n, "region_code", "video_id", "title"
    )
    baseline_rates = title_stats.groupBy("region_code").agg(
        expr("sum(n_top) / sum(n_entries) AS usual")
    )
    word_stats = (
        title_stats.withColumn("word", explode(words("title")))
        .groupBy("region_code", "word")
        .agg(count_distinct("video_id").alias("n_videos"), *_sum_counts())
        .filter(col("n_videos") >= min_videos)
    )
    return join_lookup(word_stats, baseline_rates, ["region_code"]).selectExpr(
        *word_stats.columns, "try_divide(n_top / n_entries, usual) AS lift"
    )


def hashtag_ranking(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute usage counts and rank stats for each hashtag in video descriptions."""
    entries = get_entries(videos, "channel_id", "description")
    return (
        _aggregate_rank_stats(entries, top_n, "video_id", "channel_id", "description")
        .filter(col("description").contains("#"))
        .withColumn("hashtag", explode(hashtags("description")))
        .groupBy("hashtag")
        .agg(
            *_sum_counts(),
            count_distinct("video_id").alias("n_videos"),
            count_distinct("channel_id").alias("n_channels"),
            _mean_rank(),
        )
    )
