"""Normalize video text into a dimension with one row per version, referenced by slim facts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, sha2, to_json, unhex
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from ranktide.operators.checks import ensure_no_violations
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.period import distinct_dates
from ranktide.schemas import COUNTERS, SNAPSHOT_KEY, VIDEOS_SCHEMA
from ranktide.sources.table import Table
from ranktide.storage import materialized

TRACKED_COLUMNS = ("title", "description", "time_published", "channel_id")
VERSION_KEY = ("video_id", "version_no")

_VERSION_NO_FIELD = StructField("version_no", IntegerType(), nullable=False)
_FIRST_SEEN_FIELD = StructField("first_seen", DateType(), nullable=False)
VERSIONS_SCHEMA = StructType(
    [
        VIDEOS_SCHEMA["video_id"],
        _VERSION_NO_FIELD,
        *(VIDEOS_SCHEMA[name] for name in TRACKED_COLUMNS),
        _FIRST_SEEN_FIELD,
    ]
)
SLIM_FACTS_SCHEMA = StructType(
    [
        *(VIDEOS_SCHEMA[name] for name in (*SNAPSHOT_KEY, "rank", "video_id")),
        _VERSION_NO_FIELD,
        *(VIDEOS_SCHEMA[name] for name in COUNTERS),
    ]
)


def _hash_columns(*columns: str) -> Column:
    """Build a compact join key that distinguishes null from empty and keeps timestamp precision."""
    string_values = array(*(col(name).cast("string") for name in columns))
    return unhex(sha2(to_json(string_values), 256)).alias("digest")


class SplitVideos:
    """The ``versions`` and slim ``facts`` tables at a location. Loading later dates only adds rows."""

    def __init__(self, spark: SparkSession, location: str):
        self.versions = Table(spark, f"{location}/versions", VERSIONS_SCHEMA).create()
        self.facts = Table(
            spark, f"{location}/facts", SLIM_FACTS_SCHEMA, by="date_extract"
        ).create()

    def add(self, videos: DataFrame) -> "SplitVideos":
        """Split ``videos`` into versions and slim facts, and verify that the split is lossless.

        The input must contain all facts for its dates. Adding dates in chronological order is
        equivalent to adding them in one batch, and re-adding a date is idempotent.
        """
        version_hash = _hash_columns("video_id", *TRACKED_COLUMNS)
        dates = distinct_dates(videos)
        incoming = videos.groupBy("video_id", *TRACKED_COLUMNS).agg(
            F.min("date_extract").alias("first_seen")
        )
        existing = self.versions.read()
        max_versions = existing.groupBy("video_id").agg(
            F.max("version_no").alias("taken")
        )
        unmatched = incoming.select("*", version_hash).join(
            existing.select(version_hash), "digest", "left_anti"
        )
        with materialized(unmatched) as new_versions:
            order_by = ["first_seen", *TRACKED_COLUMNS]
            ranked = Groups.measure(new_versions, ["video_id"]).with_position(
                new_versions, order_by, "place"
            )
            with_offsets = join_lookup(ranked, max_versions, ["video_id"], "left")
            self.versions.append(
                with_offsets.selectExpr("*", "zeroifnull(taken) + place version_no")
            )

        version_lookup = self.versions.read().select(version_hash, "version_no")
        slim_facts = videos.select("*", version_hash).drop(*TRACKED_COLUMNS)
        self.facts.replace_dates(
            dates, join_lookup(slim_facts, version_lookup, ["digest"])
        )
        ensure_no_violations(
            _diff_facts(videos, self.restored(dates)), "the split must lose nothing"
        )
        return self

    def restored(self, dates: list[date] | None = None) -> DataFrame:
        """Reconstruct the original facts, optionally filtered to ``dates``."""
        return join_lookup(
            self.facts.read(dates), self.versions.read(), VERSION_KEY
        ).select(*VIDEOS_SCHEMA.names)

    def summary(self) -> DataFrame:
        """Return each version in use with its ``first_seen``, ``last_seen`` and ``n_facts``."""
        usage_metrics = F.max("date_extract").alias("last_seen"), count("*").alias(
            "n_facts"
        )
        return self.versions.read().join(
            self.facts.read().groupBy(*VERSION_KEY).agg(*usage_metrics), [*VERSION_KEY]
        )


def _diff_facts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the hashes of facts whose occurrence counts differ between the two DataFrames."""
    left_hashes, right_hashes = (
        df.select(
            "video_id", _hash_columns(*VIDEOS_SCHEMA.names), lit(sign).alias("sign")
        )
        for df, sign in ((left, 1), (right, -1))
    )
    count_diffs = (
        left_hashes.union(right_hashes)
        .groupBy("video_id", "digest")
        .agg(F.sum("sign").alias("surplus"))
    )
    return count_diffs.filter("surplus != 0")
