"""Streaming aggregations that deduplicate redelivered rows, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ranktide.functions.ranks import TOP_N
from ranktide.functions.responses import item_count
from ranktide.functions.values import truncate_to_hour
from ranktide.schemas import SEARCH_KEY
from ranktide.settings import table_buckets
from ranktide.sources.table import Buckets, Table
from ranktide.streaming.runner import StreamConfig


class ChannelStandings:
    """Maintains the ``standings`` table: top-N ranking statistics per search and channel."""

    KEY = (*SEARCH_KEY, "channel_id")
    COLUMNS = (
        "search_query string, region_code string, channel_id string, n_places bigint, "
        "n_days bigint, best_rank int, first_date date, last_date date"
    )

    def __init__(self, spark: SparkSession, location: str, top_n: int = TOP_N):
        schema = StructType.fromDDL(self.COLUMNS)
        search_buckets = Buckets(SEARCH_KEY, table_buckets(spark))
        self.standings = Table(spark, location, schema, search_buckets).create()
        self.top_n = top_n

    def start(
        self, videos_df: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Start the streaming query over video facts."""
        top_df = videos_df.filter(col("rank") <= self.top_n)
        # Count deduplicated entries, but take ranks from all rows: a duplicate may rank better.
        deduplicated_df = top_df.select(
            *self.KEY, "date_extract", "video_id"
        ).dropDuplicates()
        standings_df = (
            deduplicated_df.unionByName(
                top_df.select(*self.KEY, "rank"), allowMissingColumns=True
            )
            .groupBy(*self.KEY)
            .agg(
                count("video_id").alias("n_places"),
                size(collect_set("date_extract")).alias("n_days"),
                F.min("rank").alias("best_rank"),
                F.min("date_extract").alias("first_date"),
                F.max("date_extract").alias("last_date"),
            )
        )
        return stream_config.upsert(standings_df, self.standings, self.KEY)


class ApiUsage:
    """Maintains the ``usage`` table: total, failed and empty API calls per feed and hour."""

    KEY = ("feed", "hour_start")
    COLUMNS = "feed string, hour_start timestamp_ntz, n_calls bigint, n_failed bigint, n_empty bigint"

    def __init__(self, spark: SparkSession, location: str):
        self.usage = Table(spark, location, StructType.fromDDL(self.COLUMNS)).create()

    def start(
        self, pages_df: DataFrame, details_df: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Start the streaming query over search page calls and video lookups."""

        def normalize_calls(feed: str, df: DataFrame) -> DataFrame:
            return df.select(
                lit(feed).alias("feed"),
                "fetch_seq",
                truncate_to_hour(col("fetched_at")).alias("hour_start"),
                isnull("response").alias("failed"),
                (isnotnull("response") & (item_count() == 0)).alias("empty"),
            )

        usage_df = (
            normalize_calls("search", pages_df)
            .union(normalize_calls("details", details_df))
            .dropDuplicates(["feed", "fetch_seq"])
            .groupBy(*self.KEY)
            .agg(
                count("*").alias("n_calls"),
                count_if("failed").alias("n_failed"),
                count_if("empty").alias("n_empty"),
            )
        )
        return stream_config.upsert(usage_df, self.usage, self.KEY)
