"""Run data quality checks, audits and individual load steps against a data directory.

The individual steps show how each stage transforms the data, which helps when debugging a load.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ranktide.functions import records, responses
from ranktide.operators import audits, checks, clean, dimension
from ranktide.operators.groups import Groups
from ranktide.period import latest_date
from ranktide.schemas import COUNTERS, HITS_SCHEMA, SEARCH_KEY, SNAPSHOT_KEY
from ranktide.sources.datasets import read_dataset, restore_archive
from ranktide.sources.landing import parse_calls

_HIT_KEY = (*SNAPSHOT_KEY, "hit_seq")


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_hits").select(*HITS_SCHEMA.names)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "search_pages")


def _read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "video_details")


def _read_staged_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_hits")


def snapshot_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw hits of each snapshot."""
    return checks.snapshot_head(_read_hits(spark, data_dir))


def snapshot_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extract's rows and the hits that each cleaning rule removes or fills."""
    return checks.snapshot_row_count(_read_hits(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the raw hits and check that required columns have none."""
    return checks.null_profile(_read_hits(spark, data_dir))


def check_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw counters and timestamps invalid for the warehouse types; flag those that block a load."""
    return checks.find_invalid_values(_read_hits(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel ids that would violate the dimension's primary key if titles were left unresolved."""
    channels = read_dataset(spark, data_dir, "channels")
    new_df = dimension.find_new_channels(
        dimension.distinct_channels(_read_hits(spark, data_dir)), channels
    )
    return checks.find_primary_key_violations(channels.unionByName(new_df))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored or staged facts whose channel is missing from the dimension."""
    key_cols = [*SNAPSHOT_KEY, "rank", "video_id", "channel_id"]
    stored, staged = (
        read_dataset(spark, data_dir, name).select(
            lit(name).alias("source_table"), *key_cols
        )
        for name in ("videos", "staged_hits")
    )
    orphan_facts = checks.find_orphan_facts(
        stored.union(staged), read_dataset(spark, data_dir, "channels")
    )
    return orphan_facts.groupBy("source_table", *key_cols).agg(
        count("*").alias("n_rows")
    )


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per snapshot whether pagination reached the end or the limit, and count missing pages."""
    requests = read_dataset(spark, data_dir, "search_requests")
    return audits.paging_audit(_read_pages(spark, data_dir), requests)


def lookup_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the video lookups to retry because they are missing, failed or empty."""
    return audits.lookup_retry_list(
        _read_pages(spark, data_dir), _read_details(spark, data_dir)
    )


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a tracked search has no facts."""
    requests = read_dataset(spark, data_dir, "search_requests")
    return audits.missing_snapshots(requests, read_dataset(spark, data_dir, "videos"))


def archive_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each archived file's ranking against the stored facts."""
    archived = restore_archive(spark, data_dir).scan().records()
    return audits.reconcile_archive(archived, read_dataset(spark, data_dir, "videos"))


def json_optional_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the counters from each valid landed statistics lookup; null where the JSON omits one."""
    calls = parse_calls(read_dataset(spark, data_dir, "landed_lines"), "details")
    return (
        calls.filter("reason IS NULL AND call.part = 'statistics'")
        .select("line_id", "call.video_id", "call.response")
        .withColumns(responses.lookup_fields("statistics"))
        .drop("response")
    )


def array_first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of each lookup's first item; null if it has no items."""
    fields = responses.lookup_fields(*responses.LOOKUP_PARTS)
    lookups = _read_details(spark, data_dir).withColumns(fields)
    return lookups.select("fetch_seq", "date_extract", "video_id", "part", *fields)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw hits that are missing a video id or channel id."""
    return clean.drop_null_keys(_read_hits(spark, data_dir))


def fill_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing (hidden) counters in the raw hits with 0."""
    return clean.fill_missing_counts(_read_hits(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw hits with null ids, then deduplicate to each video's earliest hit per snapshot."""
    return clean.deduplicate_hits(drop_null_keys(spark, data_dir))


def assign_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw hits that remain after cleaning."""
    hits = _read_hits(spark, data_dir)
    ranked = clean.rank_hits(hits, Groups.measure(hits, SNAPSHOT_KEY))
    return ranked.select(*_HIT_KEY, "rank", "video_id", "channel_id")


def cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw counters to numbers, reporting invalid values in ``problem``."""
    return clean.cast_counts(_read_hits(spark, data_dir)).select(
        *_HIT_KEY, *COUNTERS, "problem"
    )


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw publication times to timezone-naive timestamps, reporting errors in ``problem``."""
    return clean.cast_timestamps(_read_hits(spark, data_dir)).select(
        *_HIT_KEY, "time_published", "problem"
    )


def archive_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated archive name for each snapshot in the raw hits."""
    snapshots = _read_hits(spark, data_dir).select(*SNAPSHOT_KEY).distinct()
    return snapshots.withColumn("archive_name", records.archive_name("date_extract"))


def channels_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (channel id, title) pairs in the staged hits."""
    return dimension.distinct_channels(_read_staged_hits(spark, data_dir))


def channels_resolve_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve title conflicts by taking the title from each staged channel's first row."""
    return dimension.get_first_titles(_read_staged_hits(spark, data_dir))


def new_channels_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged (channel id, title) pairs whose channel is not in the dimension."""
    channels = read_dataset(spark, data_dir, "channels")
    return dimension.find_new_channels(channels_distinct(spark, data_dir), channels)


def fact_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the staged hits to fact rows, dropping the channel title."""
    return dimension.project_facts(_read_staged_hits(spark, data_dir))
