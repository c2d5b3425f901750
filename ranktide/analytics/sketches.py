"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from ranktide.functions.ranks import WEEK_DAYS, rank_band
from ranktide.operators.entries import get_entries
from ranktide.schemas import VIDEOS_SCHEMA
from ranktide.sources.table import Table

REGION_DAY_KEY = ("region_code", "date_extract")
SKETCH_ID_COLUMNS = {"videos": "video_id", "channels": "channel_id"}
REACH_SUMMARY_SCHEMA = StructType(
    [
        *(VIDEOS_SCHEMA[name] for name in REGION_DAY_KEY),
        *(StructField(name, BinaryType()) for name in SKETCH_ID_COLUMNS),
    ]
)
# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Each region's sketches are merged in two stages. This is the parallelism of the first stage.
MERGE_TASKS = 256


def get_or_create_reach_summary_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily reach sketches at ``path``, creating it if needed."""
    return Table(spark, path, REACH_SUMMARY_SCHEMA).create()


def upsert_reach_summaries(videos: DataFrame, summary_table: Table) -> None:
    """Upsert HyperLogLog sketches of the video and channel ids for each region and day.

    New facts are merged into the stored sketches, so loads are incremental and idempotent.
    """
    # Hash the ids first, because the sketch ignores empty strings.
    new_sketches = videos.groupBy(*REGION_DAY_KEY).agg(
        *(
            hll_sketch_agg(xxhash64(column), HLL_PRECISION).alias(name)
            for name, column in SKETCH_ID_COLUMNS.items()
        )
    )
    summary_table.overwrite(
        summary_table.read()
        .unionByName(new_sketches)
        .groupBy(*REGION_DAY_KEY)
        .agg(*(hll_union_agg(name).alias(name) for name in SKETCH_ID_COLUMNS))
    )


def estimate_distinct_reach(
    summaries: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Estimate distinct videos and channels over a trailing window, per region and summary date."""
    return (
        summaries.withColumn("later", explode(lit(list(range(window_days)))))
        .groupBy("region_code", date_add("date_extract", "later").alias("date_extract"))
        .agg(
            F.min("later").alias("nearest"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
                for name in SKETCH_ID_COLUMNS
            ),
        )
        .filter("nearest = 0")
        .drop("nearest")
    )


def estimate_view_quantiles(
    videos: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate view count quantiles per day and rank band, across all searches."""
    quantiles = approx_percentile(
        "view_count", list(QUANTILES.values()), int(1 / relative_error)
    )
    return (
        get_entries(videos, "view_count")
        .dropna(subset="view_count")
        .groupBy("date_extract", rank_band().alias("band"))
        .agg(
            count("*").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_dominant_channels(hits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find channels with at least ``min_share`` of a region's raw hits, using a top-k sketch.

    The estimation error is below 10% of ``min_share``, and the threshold is lowered by that much.
    This rules out false negatives, but channels just below ``min_share`` may be included.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    combine_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        hits.dropna(subset="channel_id")
        .withColumn("lane", spark_partition_id() % MERGE_TASKS)
        .groupBy("region_code", "lane")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(channel_id, {max_items_tracked}) AS sketch"),
        )
        .groupBy("region_code")
        .agg(
            F.sum("n").alias("n_all"),
            expr(f"approx_top_k_estimate({combine_expr}, {top_k}) AS frequent"),
        )
        .select(
            "region_code", "n_all", inline("frequent").alias("channel_id", "n_hits")
        )
        .filter(col("n_hits") >= col("n_all") * min_share * 0.9)
        .drop("n_all")
    )
