"""Result overlap between searches."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, struct

from ranktide.functions.ranks import TOP_N
from ranktide.operators.entries import get_entries
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.operators.similarity import SimilarSets
from ranktide.schemas import SEARCH_KEY, SNAPSHOT_KEY


def compare_regions(videos: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compare top-N results for each pair of regions that track the same query on the same day.

    The self-join emits one row per region pair and shared video. Rows per query and day are bounded
    by ``top_n`` times the square of the region count, regardless of data volume.
    """
    query_day_key = ["search_query", "date_extract"]
    region_pair_key = [*query_day_key, "region_a", "region_b"]

    def join_region_pairs(
        df: DataFrame, join_keys: list[str], value_col: str
    ) -> DataFrame:
        left, right = (
            df.selectExpr(
                *join_keys,
                f"region_code AS region_{side}",
                f"{value_col} AS {value_col}_{side}",
            )
            for side in "ab"
        )
        return left.join(right, join_keys).filter("region_a < region_b")

    # The video_id join implies this null filter. Applying it here lets all branches reuse a shuffle.
    top_videos = videos.filter((col("rank") <= top_n) & isnotnull("video_id"))
    entries = get_entries(top_videos, within=Groups.measure(top_videos, query_day_key))
    overlap = (
        join_region_pairs(entries, [*query_day_key, "video_id"], "rank")
        .groupBy(*region_pair_key)
        .agg(
            count("*").alias("n_common"),
            expr("avg(abs(rank_a - rank_b)) AS mean_rank_gap"),
        )
    )
    sizes = entries.groupBy(*SNAPSHOT_KEY).agg(count("rank").alias("size"))
    return (
        join_region_pairs(sizes, query_day_key, "size")
        .join(overlap, region_pair_key, "left")
        .fillna({"n_common": 0})
        .selectExpr(
            *region_pair_key,
            "n_common",
            "size_a - n_common AS n_only_a",
            "size_b - n_common AS n_only_b",
            "mean_rank_gap",
        )
    )


def _build_top_video_sets(
    videos: DataFrame, top_n: int, threshold: Fraction
) -> SimilarSets:
    """Build, for each search, the set of videos that have ever appeared in its top N."""
    top_videos = (
        videos.filter(col("rank") <= top_n).select(*SEARCH_KEY, "video_id").distinct()
    )
    members = top_videos.select(
        struct(*SEARCH_KEY).alias("id"), col("video_id").alias("item")
    )
    return SimilarSets(members, threshold)


def find_overlapping_searches(
    videos: DataFrame, threshold: Fraction = Fraction(1, 5), top_n: int = TOP_N
) -> DataFrame:
    """Find search pairs whose top-N videos have a Jaccard similarity of at least ``threshold``."""
    return (
        _build_top_video_sets(videos, top_n, threshold)
        .pairs()
        .selectExpr(
            "a.search_query AS query_a",
            "a.region_code AS region_a",
            "b.search_query AS query_b",
            "b.region_code AS region_b",
            "n_common",
            "n_either",
            "n_common / n_either AS jaccard",
        )
    )


def cluster_searches_by_topic(
    videos: DataFrame, threshold: Fraction = Fraction(1, 10), top_n: int = TOP_N
) -> DataFrame:
    """Cluster searches into connected components by top-N overlap, labelled by the smallest key."""
    searches = (
        videos.select(*SEARCH_KEY).distinct().select(struct(*SEARCH_KEY).alias("node"))
    )
    components = searches.join(
        _build_top_video_sets(videos, top_n, threshold).groups(), "node", "left"
    ).select("node", coalesce("component", "node").alias("component"))
    topics = components.groupBy("component").agg(
        F.min("node").alias("name"), count("*").alias("group_size")
    )
    return join_lookup(components, topics, ["component"]).selectExpr(
        "node.*",
        "name.search_query AS group_query",
        "name.region_code AS group_region",
        "group_size",
    )
