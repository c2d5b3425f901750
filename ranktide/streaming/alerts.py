"""Alerts for videos that enter or leave a search's top ten from one day to the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ranktide.analytics.histories import compute_rank_changes
from ranktide.functions.ranks import TOP_TEN
from ranktide.operators.entries import ENTRY_KEY
from ranktide.operators.joins import join_lookup
from ranktide.schemas import SNAPSHOT_KEY, VIDEOS_SCHEMA
from ranktide.sources.table import Table
from ranktide.storage import materialized
from ranktide.streaming.runner import StreamConfig

RANKS_SCHEMA = StructType([VIDEOS_SCHEMA[name] for name in (*ENTRY_KEY, "rank")])
ALERTS_SCHEMA = StructType(
    [
        *(VIDEOS_SCHEMA[name] for name in ENTRY_KEY),
        StructField("alert", StringType()),
        VIDEOS_SCHEMA["rank"],
        StructField("prev_rank", IntegerType()),
    ]
)


def detect_rank_alerts(ranks_df: DataFrame, top_n: int = TOP_TEN) -> DataFrame:
    """Return videos ranked on two consecutive days and in the top N on exactly one of them."""
    is_top = col("rank") <= top_n
    was_top = col("prev_rank") <= top_n
    return (
        compute_rank_changes(ranks_df)
        .filter((col("days_since_prev") == 1) & (is_top != was_top))
        .withColumn("alert", when(is_top, "jump").otherwise("drop"))
        .select(*ALERTS_SCHEMA.names)
    )


class RankAlerts:
    """Maintains ``alerts``. A late fact can add, update or delete alerts for its date and the next.

    Ranks are stored in a date-partitioned table rather than in streaming state, so a micro-batch
    recomputes only the affected searches and adjacent dates, regardless of history size.
    """

    def __init__(self, spark: SparkSession, location: str, top_n: int = TOP_TEN):
        self.alerts = Table(
            spark, f"{location}/alerts", ALERTS_SCHEMA, by="date_extract"
        ).create()
        self.ranks = Table(
            spark, f"{location}/ranks", RANKS_SCHEMA, by="date_extract"
        ).create()
        self.top_n = top_n

    def start(
        self, videos_df: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Start the streaming query over video facts."""
        return stream_config.start(videos_df.select(*RANKS_SCHEMA.names), self._apply)

    def _apply(self, batch_df: DataFrame) -> None:
        self.alerts.tidy()
        # A retried batch appends duplicate ranks, which does not affect any video's best rank.
        batch_snapshots_df = (
            self.ranks.append(batch_df).select(*SNAPSHOT_KEY).distinct()
        )
        with materialized(batch_snapshots_df) as snapshots_df:
            affected_keys_df = _shift_snapshot_dates(snapshots_df, 0, 1)
            ranks_df = self.ranks.matching(
                _shift_snapshot_dates(snapshots_df, -1, 0, 1)
            )
            alerts_df = join_lookup(
                detect_rank_alerts(ranks_df, self.top_n),
                affected_keys_df,
                SNAPSHOT_KEY,
                "left_semi",
            )
            self.alerts.replace_keys(affected_keys_df, alerts_df)


def _shift_snapshot_dates(snapshots_df: DataFrame, *day_offsets: int) -> DataFrame:
    """Return one row per snapshot and offset, with ``date_extract`` shifted by that many days."""
    dates = array(*(date_add("date_extract", offset) for offset in day_offsets))
    return snapshots_df.withColumn("date_extract", explode(dates))
