"""Run the streaming jobs on a data directory's tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.sources.datasets import DATASET_SCHEMAS, dataset_path
from ranktide.sources.warehouse import Warehouse
from ranktide.storage import scratch_path
from ranktide.streaming.alerts import RankAlerts
from ranktide.streaming.counts import ApiUsage, ChannelStandings
from ranktide.streaming.enrichment import HitEnrichment
from ranktide.streaming.ingest import ingest_snapshots
from ranktide.streaming.ranking import CurrentRanking
from ranktide.streaming.runner import StreamConfig, read_landing


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_landing(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])


def _read_feed_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _read_stream(spark, data_dir, name)
        for name in ("search_pages", "video_details")
    ]


def _create_stream_config(spark: SparkSession) -> StreamConfig:
    return StreamConfig(scratch_path(spark, "progress"))


def incremental_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw hits into an empty warehouse and return its fact table."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    hits = _read_stream(spark, data_dir, "raw_hits")
    ingest_snapshots(hits, warehouse, _create_stream_config(spark)).awaitTermination()
    return warehouse.videos.read()


def stream_hit_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video hit with statistics from the first lookup in the hour after its fetch."""
    job = HitEnrichment(spark, scratch_path(spark, "enrichment"))
    job.start(
        *_read_feed_streams(spark, data_dir), _create_stream_config(spark)
    ).awaitTermination()
    return job.hits.read().drop("fetched_at")


def stream_current_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 results of each search's latest snapshot."""
    job = CurrentRanking(spark, scratch_path(spark, "ranking"))
    job.start(
        _read_stream(spark, data_dir, "raw_hits"), _create_stream_config(spark)
    ).awaitTermination()
    return job.ranking.read().drop("hit_seq")


def stream_channel_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's running aggregates over the top 100 results of every search."""
    job = ChannelStandings(spark, scratch_path(spark, "standings"))
    job.start(
        _read_stream(spark, data_dir, "videos"), _create_stream_config(spark)
    ).awaitTermination()
    return job.standings.read()


def stream_rank_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that jumped into or dropped out of a search's top ten day over day."""
    job = RankAlerts(spark, scratch_path(spark, "alerts"))
    job.start(
        _read_stream(spark, data_dir, "videos"), _create_stream_config(spark)
    ).awaitTermination()
    return job.alerts.read()


def stream_api_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, failed and empty search API calls per feed and hour."""
    job = ApiUsage(spark, scratch_path(spark, "usage"))
    job.start(
        *_read_feed_streams(spark, data_dir), _create_stream_config(spark)
    ).awaitTermination()
    return job.usage.read()
