"""Batch job entry points that run against a data directory.

The data directory is read-only. Each call creates a new warehouse in the checkpoint directory and
returns the data it wrote there.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from ranktide.analytics.results import with_channel_titles
from ranktide.functions.statistics import total
from ranktide.plans import daily, latest, loading, repair, replay, run_log, versions
from ranktide.plans.leaderboard import leaderboard_from_hits
from ranktide.schemas import SNAPSHOT_KEY, STAGED_HITS_SCHEMA
from ranktide.sources.archive import Archive
from ranktide.sources.datasets import dataset_path, read_dataset, restore_archive
from ranktide.sources.landing import usable_calls
from ranktide.sources.warehouse import Warehouse
from ranktide.storage import scratch_path


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return _create_warehouse(spark).start_from(
        dataset_path(data_dir, "channels"), dataset_path(data_dir, "videos")
    )


def _read_api_calls(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_dataset(spark, data_dir, name)
        for name in ("search_pages", "video_details")
    ]


def _run_daily_load(
    spark: SparkSession, data_dir: str, calls: list[DataFrame]
) -> DataFrame:
    warehouse = _create_seeded_warehouse(spark, data_dir)
    result = daily.run_daily_load(
        *calls, Archive(spark, scratch_path(spark, "archive")), warehouse
    )
    return with_channel_titles(result.rows, warehouse.channels.read())


def hits_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and rank the raw hits, and report the channels in each snapshot's top 100."""
    hits = read_dataset(spark, data_dir, "raw_hits")
    return leaderboard_from_hits(hits, scratch_path(spark, "reports"))


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize, load, reinitialize and reset a warehouse; describe its tables after each phase."""
    warehouse = _create_warehouse(spark)
    source_datasets = {
        "staging": "staged_hits",
        "channels": "channels",
        "videos": "videos",
    }
    phases = {"created": warehouse.set_up().describe()}
    for name, table in warehouse.tables.items():
        table.append(read_dataset(spark, data_dir, source_datasets[name]))
    phases["loaded"] = warehouse.describe()
    phases["repeated"] = warehouse.set_up().describe()
    # A new instance owns none of the files, so the reset leaves the earlier phases readable.
    phases["reset"] = Warehouse(spark, warehouse.location).set_up(reset=True).describe()
    phase_dfs = (
        df.select(lit(phase).alias("phase"), "*") for phase, df in phases.items()
    )
    return reduce(DataFrame.union, phase_dfs)


def search_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the result pages into ordered hits with descriptions and counters, and write them."""
    return daily.write_extract(
        *_read_api_calls(spark, data_dir), scratch_path(spark, "extract")
    )


def daily_search_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on all pages and lookups; return appended facts with channel titles."""
    return _run_daily_load(spark, data_dir, _read_api_calls(spark, data_dir))


def landed_search_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on the landed JSON lines; return appended facts with channel titles."""
    lines = read_dataset(spark, data_dir, "landed_lines")
    quarantine_path = scratch_path(spark, "quarantine")
    calls = [
        usable_calls(spark, lines, feed, quarantine_path)
        for feed in ("search", "details")
    ]
    return _run_daily_load(spark, data_dir, calls)


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and rank the raw hits into a new staging table, and return its contents."""
    return loading.stage_hits(
        _create_warehouse(spark), read_dataset(spark, data_dir, "raw_hits")
    ).rows


def staging_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hits staged by interrupted runs; return appended facts with channel titles."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    warehouse.staging.create_from(dataset_path(data_dir, "staged_hits"))
    facts = loading.resume_interrupted_run(warehouse)
    return with_channel_titles(facts, warehouse.channels.read())


def channels_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new channels from staging; return the full dimension with an ``is_new`` flag."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    new_channels = loading.insert_new_channels(
        warehouse, read_dataset(spark, data_dir, "staged_hits")
    )
    new_flags = new_channels.select("channel_id", lit(True).alias("is_new"))
    return (
        warehouse.channels.read()
        .join(new_flags, "channel_id", "left")
        .fillna({"is_new": False})
    )


def videos_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new channels, then append all staged rows to the fact table; return the new facts."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    return loading.append_staged(
        warehouse, read_dataset(spark, data_dir, "staged_hits")
    )


def videos_replace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw hits in replace mode; return each snapshot's outcome and summary metrics."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    existing_facts = warehouse.videos.read()
    hits = read_dataset(spark, data_dir, "raw_hits")
    result = loading.load_hits(warehouse, hits, loading.LoadMode.REPLACE)

    def flag_snapshots(facts: DataFrame, flag_column: str) -> DataFrame:
        return facts.select(*SNAPSHOT_KEY).distinct().withColumn(flag_column, lit(True))

    metrics = {
        "n_rows": count("*"),
        "n_videos": count_distinct("video_id"),
        "max_rank": F.max("rank"),
        "total_views": total("view_count"),
    }
    outcome = (
        when(isnull("loaded"), "kept").when(col("known"), "replaced").otherwise("added")
    )
    return (
        warehouse.videos.read()
        .groupBy(*SNAPSHOT_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(flag_snapshots(result.rows, "loaded"), list(SNAPSHOT_KEY), "left")
        .join(flag_snapshots(existing_facts, "known"), list(SNAPSHOT_KEY), "left")
        .select(*SNAPSHOT_KEY, outcome.alias("outcome"), *metrics)
    )


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new snapshots from raw hits; return daily input, skipped, rejected and loaded counts."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    run_log.load_new_snapshots(warehouse, read_dataset(spark, data_dir, "raw_hits"))
    return warehouse.run_log.read().drop("logged_at", "job")


def archive_replay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived files; return appended facts with their source file and channel title."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    result = replay.replay_archive(restore_archive(spark, data_dir), warehouse)
    enriched_facts = with_channel_titles(result.rows, warehouse.channels.read())
    return enriched_facts.select("object_key", *STAGED_HITS_SCHEMA.names)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived snapshots missing from the fact table; return the status of each."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    return replay.backfill_archive(restore_archive(spark, data_dir), warehouse)


def videos_repair_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild corrupt snapshots in the fact table; return the repaired rows."""
    return repair.repair_snapshots(_create_seeded_warehouse(spark, data_dir))


def video_dimension_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the facts into a versioned video dimension and slim facts; return versions in use."""
    split_videos = versions.SplitVideos(spark, scratch_path(spark, "split-videos"))
    return split_videos.add(read_dataset(spark, data_dir, "videos")).summary()


def video_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-row-per-video state table from the facts, then upsert the staged hits."""
    state_table = latest.video_state_table(spark, scratch_path(spark, "video-state"))
    latest.upsert_video_state(state_table, read_dataset(spark, data_dir, "videos"))
    return latest.upsert_video_state(
        state_table, read_dataset(spark, data_dir, "staged_hits")
    )
