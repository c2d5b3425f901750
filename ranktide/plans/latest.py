"""A current-state table with one row per video, updated incrementally without rescanning old facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from ranktide.schemas import COUNTERS, VIDEOS_SCHEMA
from ranktide.sources.table import Table

LATEST_COLUMNS = ("channel_id", "title", *COUNTERS)
VIDEO_STATE = StructType(
    [
        VIDEOS_SCHEMA["video_id"],
        StructField("first_seen", DateType()),
        StructField("last_seen", DateType()),
        StructField("best_rank", IntegerType()),
        *(VIDEOS_SCHEMA[name] for name in LATEST_COLUMNS),
    ]
)


def video_state_table(spark: SparkSession, path: str) -> Table:
    """Return the video state table at ``path``, creating it if it does not exist."""
    return Table(spark, path, VIDEO_STATE).create()


def upsert_video_state(state_table: Table, facts: DataFrame) -> DataFrame:
    """Upsert videos from facts or staged hits and return the whole table.

    Every column is a min or max aggregate; the latest values are the max over (date, value). The
    upsert is therefore order-independent and idempotent.
    """
    updates = facts.selectExpr(
        "video_id",
        "date_extract AS first_seen",
        "date_extract AS last_seen",
        "rank AS best_rank",
        *LATEST_COLUMNS,
    )
    merged = (
        state_table.read()
        .unionByName(updates)
        .groupBy("video_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("best_rank").alias("best_rank"),
            *(
                F.max(struct("last_seen", name))[name].alias(name)
                for name in LATEST_COLUMNS
            ),
        )
    )
    return state_table.overwrite(merged)
