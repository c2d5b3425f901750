"""Maintain each search's latest top results from raw hits that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ranktide.functions.ranks import TOP_N
from ranktide.operators.clean import drop_null_keys, deduplicate_hits
from ranktide.operators.groups import top_n_per_group
from ranktide.operators.joins import join_lookup
from ranktide.schemas import HITS_SCHEMA, SEARCH_KEY, SNAPSHOT_KEY, VIDEOS_SCHEMA
from ranktide.settings import table_buckets
from ranktide.sources.table import Buckets, Table
from ranktide.storage import materialized
from ranktide.streaming.runner import StreamConfig

_RETAINED_COLUMNS = (
    *SNAPSHOT_KEY,
    "video_id",
    "title",
    "channel_id",
    "channel_title",
    "hit_seq",
)
LATEST_DATES_SCHEMA = StructType([HITS_SCHEMA[name] for name in SNAPSHOT_KEY])
CURRENT_RANKING_SCHEMA = StructType(
    [
        *LATEST_DATES_SCHEMA,
        VIDEOS_SCHEMA["rank"],
        *(HITS_SCHEMA[name] for name in _RETAINED_COLUMNS if name not in SNAPSHOT_KEY),
    ]
)


class CurrentRanking:
    """Maintains the ``ranking`` table: the top N results of each search's latest snapshot.

    A snapshot may span micro-batches. A hit that falls out of the top N can never re-enter it, so
    only the top N rows are stored. The latest dates are tracked in a separate table because a
    snapshot with no valid hits still supersedes older ones. Each batch reranks only the searches
    it contains.
    """

    def __init__(self, spark: SparkSession, location: str, top_n: int = TOP_N):
        search_buckets = Buckets(SEARCH_KEY, table_buckets(spark))
        self.ranking = Table(
            spark, f"{location}/ranking", CURRENT_RANKING_SCHEMA, search_buckets
        ).create()
        self.dates = Table(
            spark, f"{location}/dates", LATEST_DATES_SCHEMA, search_buckets
        ).create()
        self.top_n = top_n

    def start(self, hits: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query over raw hits."""
        return config.start(hits.select(*_RETAINED_COLUMNS), self._apply)

    def _apply(self, batch: DataFrame) -> None:
        self.dates.tidy()
        self.ranking.tidy()
        max_date = F.max("date_extract").alias("date_extract")
        with materialized(batch.groupBy(*SEARCH_KEY).agg(max_date)) as batch_dates:
            search_keys = batch_dates.select(*SEARCH_KEY)
            candidate_dates = self.dates.matching(search_keys).union(batch_dates)
            latest_dates = self.dates.replace_keys(
                search_keys, candidate_dates.groupBy(*SEARCH_KEY).agg(max_date)
            )
            hits = (
                self.ranking.matching(search_keys)
                .drop("rank")
                .unionByName(drop_null_keys(batch))
            )
            latest_hits = deduplicate_hits(
                join_lookup(hits, latest_dates, SNAPSHOT_KEY, "left_semi")
            )
            top_hits = top_n_per_group(
                latest_hits, SNAPSHOT_KEY, ["hit_seq"], self.top_n, "rank"
            )
            self.ranking.replace_keys(search_keys, top_hits)
