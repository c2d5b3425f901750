"""Enrich hits with video statistics while a run is still fetching pages and lookups.

Spark's stream-stream outer join requires a watermark, which would drop late rows and hold back the
last unmatched hits. Instead, both sides are stored in date-partitioned tables. Each micro-batch
rematches only its own (video, date) keys and upserts only the hits that are new or whose lookup
result changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ranktide.functions.responses import lookup_fields, has_video_id
from ranktide.operators.extract import page_items
from ranktide.operators.groups import Groups
from ranktide.schemas import (
    COUNTERS,
    SEARCH_PAGES_SCHEMA,
    SNAPSHOT_KEY,
    VIDEO_DETAILS_SCHEMA,
)
from ranktide.sources.table import Table
from ranktide.storage import Scratch
from ranktide.streaming.runner import StreamConfig

MAX_WAIT = "INTERVAL 1 HOUR"
VIDEO_DAY_KEY = ("video_id", "date_extract")

_HIT_SCHEMA = StructType(
    [
        SEARCH_PAGES_SCHEMA["fetch_seq"],
        StructField("item_pos", IntegerType()),
        *(
            SEARCH_PAGES_SCHEMA[name]
            for name in (*SNAPSHOT_KEY, "page_no", "fetched_at")
        ),
        VIDEO_DETAILS_SCHEMA["video_id"],
    ]
)
_LOOKUP_RESULT_SCHEMA = StructType(
    [
        StructField("lookup_seq", LongType()),
        *(StructField(name, StringType()) for name in COUNTERS),
    ]
)
LOOKUPS_SCHEMA = StructType(
    [
        *(VIDEO_DETAILS_SCHEMA[name] for name in (*VIDEO_DAY_KEY, "fetched_at")),
        *_LOOKUP_RESULT_SCHEMA,
    ]
)
ENRICHED_HITS_SCHEMA = StructType([*_HIT_SCHEMA, *_LOOKUP_RESULT_SCHEMA])


def match_lookups(hits: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each hit to its video's first lookup within ``MAX_WAIT`` after the page was fetched.

    This is a forward as-of join: hits and lookups are unioned and scanned in reverse time order per
    video and date. A range join would pair every hit of a popular video with each of its many
    lookups.
    """
    lookup_struct = struct("fetched_at", *_LOOKUP_RESULT_SCHEMA.names).alias("answer")
    lookup_results = lookups.select(
        *VIDEO_DAY_KEY, "fetched_at", "lookup_seq", lookup_struct
    )
    events = hits.unionByName(lookup_results, allowMissingColumns=True)
    descending_order = [desc("fetched_at"), desc_nulls_last("lookup_seq")]
    within_max_wait = expr(f"next.fetched_at <= fetched_at + {MAX_WAIT}")
    return (
        Groups.measure(events, VIDEO_DAY_KEY)
        .with_previous(events, descending_order, next=col("answer"))
        .filter(isnull("answer"))
        .withColumn("answer", when(within_max_wait, col("next")))
        .select(
            *hits.columns, *(f"answer.{name}" for name in _LOOKUP_RESULT_SCHEMA.names)
        )
    )


class HitEnrichment:
    """Maintains the ``hits`` table: page items with a video ID, plus statistics once available."""

    def __init__(self, spark: SparkSession, location: str):
        self.hits = Table(
            spark, f"{location}/hits", ENRICHED_HITS_SCHEMA, by="date_extract"
        ).create()
        self.lookups = Table(
            spark, f"{location}/lookups", LOOKUPS_SCHEMA, by="date_extract"
        ).create()

    def start(
        self, pages: DataFrame, details: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start the streaming query over search pages and video lookups."""
        hits = page_items(pages).filter(has_video_id()).select(*_HIT_SCHEMA.names)
        lookups = (
            details.filter("part = 'statistics' AND response IS NOT NULL")
            .withColumns(
                {"lookup_seq": col("fetch_seq"), **lookup_fields("statistics")}
            )
            .select(*LOOKUPS_SCHEMA.names)
        )
        return config.start(
            hits.unionByName(lookups, allowMissingColumns=True), self._apply
        )

    def _apply(self, batch: DataFrame) -> None:
        self.hits.tidy()
        with Scratch() as scratch:
            batch = scratch.store("batch", batch)
            affected_keys = scratch.store(
                "touched", batch.select(*VIDEO_DAY_KEY).distinct()
            )
            # A retried batch appends duplicate lookups, which does not affect the matches.
            self.lookups.append(batch.filter(isnotnull("lookup_seq")))
            existing_hits = self.hits.matching(affected_keys)
            hits = existing_hits.unionByName(batch.filter(isnull("lookup_seq"))).select(
                *_HIT_SCHEMA.names
            )
            enriched_hits = match_lookups(
                hits.distinct(), self.lookups.matching(affected_keys)
            )
            updates = scratch.store("changed", enriched_hits.subtract(existing_hits))
            self.hits.replace_keys(
                updates.select("date_extract", "fetch_seq", "item_pos"), updates
            )
