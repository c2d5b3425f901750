"""Constraint checks and profiles. Parquet enforces no keys, so the loaders run these instead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dense_rank,
    equal_null,
    exists,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ranktide.functions.statistics import total
from ranktide.functions.values import COUNTER_FORMAT, parse_counter, parse_time
from ranktide.operators.clean import REQUIRED_IDS, drop_null_keys, has_ids
from ranktide.operators.dimension import find_new_channels
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.schemas import ARCHIVE_RECORD_SCHEMA, COUNTERS, HITS_SCHEMA, SNAPSHOT_KEY
from ranktide.storage import checkpoint_to_parquet

REQUIRED_COLUMNS = ("date_extract", *REQUIRED_IDS)


class ConstraintError(ValueError):
    """Raised when incoming or existing data violates a warehouse constraint."""


def ensure_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise ``ConstraintError`` with a few example rows if there are any violations."""
    examples = violations.take(5)
    if examples:
        raise ConstraintError(f"{rule}; for example {examples}")


def snapshot_head(hits: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` distinct raw hits of each snapshot."""
    hits = hits.select(*HITS_SCHEMA.names)
    if not Groups.measure(hits, SNAPSHOT_KEY).small:
        # dense_rank keeps every duplicate of a top hit, so deduplicate large snapshots first.
        hits = hits.distinct()
    position = dense_rank().over(Window.partitionBy(*SNAPSHOT_KEY).orderBy("hit_seq"))
    return (
        hits.withColumn("place", position)
        .filter(col("place") <= n)
        .drop("place")
        .distinct()
    )


def snapshot_row_count(hits: DataFrame) -> DataFrame:
    """Count each snapshot's rows and the hits that each cleaning rule removes or fills."""
    projected = hits.select(
        *SNAPSHOT_KEY,
        "hit_seq",
        when(has_ids(), col("video_id")).alias("video"),
        exists(array(*COUNTERS), isnull).alias("has_gap"),
    )
    per_hit = (
        Groups.measure(hits, SNAPSHOT_KEY)
        .gather(projected)
        .groupBy(*projected.columns)
        .count()
    )
    per_video = per_hit.groupBy(*SNAPSHOT_KEY, "video").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_hits"),
        min_by("has_gap", "hit_seq").alias("has_gap"),
    )
    is_video = isnotnull("video")
    n_hits = col("n_hits")
    return per_video.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(n_hits).alias("n_hits"),
        total(when(~is_video, n_hits)).alias("n_null_key"),
        total(when(is_video, n_hits - 1)).alias("n_repeats"),
        count("video").alias("n_kept"),
        count_if(is_video & col("has_gap")).alias("n_filled"),
    )


def null_profile(hits: DataFrame) -> DataFrame:
    """Count null and empty values per column, and check that required columns have no nulls."""
    columns = ARCHIVE_RECORD_SCHEMA.names
    per_snapshot = hits.groupBy(*SNAPSHOT_KEY).agg(
        *(expr(f"count_if({name} IS NULL) AS null_{name}") for name in columns),
        *(expr(f"count_if(string({name}) = '') AS empty_{name}") for name in columns),
    )
    profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(name in REQUIRED_COLUMNS).alias("required"),
            total(f"null_{name}").alias("n_null"),
            total(f"empty_{name}").alias("n_empty"),
            expr(f"count_if(null_{name} > 0)").alias("n_snapshots"),
        )
        for name in columns
    )
    return (
        per_snapshot.agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
        .withColumn("passed", expr("NOT required OR n_null = 0"))
    )


def _validate_column(name: str) -> Column:
    raw_value = col(name)
    if name in COUNTERS:
        parsed = parse_counter(raw_value, COUNTERS[name])
        reason = when(raw_value.rlike(COUNTER_FORMAT), "range").otherwise("format")
    else:
        parsed = parse_time(raw_value)
        reason = lit("format")
    return struct(
        lit(name).alias("column_name"),
        raw_value.alias("value"),
        when(raw_value.isNotNull() & parsed.isNull(), reason).alias("reason"),
    )


def find_invalid_values(hits: DataFrame) -> DataFrame:
    """Find invalid counters and timestamps. ``blocks_load`` is true if cleaning keeps the hit."""
    entry_key = [*SNAPSHOT_KEY, "video_id"]
    validations = array(*map(_validate_column, [*COUNTERS, "time_published"]))
    invalid = (
        hits.select(*entry_key, "hit_seq", inline(validations))
        .dropna(subset="reason")
        .distinct()
    )
    first_hits = (
        drop_null_keys(hits).groupBy(*entry_key).agg(F.min("hit_seq").alias("kept_seq"))
    )
    return join_lookup(invalid, first_hits, entry_key, "left").select(
        *SNAPSHOT_KEY,
        "hit_seq",
        "column_name",
        "value",
        "reason",
        equal_null("hit_seq", "kept_seq").alias("blocks_load"),
    )


def find_primary_key_violations(channels: DataFrame) -> DataFrame:
    """Return null or duplicate channel ids."""
    violation = when(isnull("channel_id"), "null").when(col("count") > 1, "duplicate")
    return (
        channels.groupBy("channel_id")
        .count()
        .select(
            "channel_id", violation.alias("violation"), col("count").alias("n_rows")
        )
        .dropna(subset="violation")
    )


def ensure_channel_key(channels: DataFrame) -> None:
    """Raise ``ConstraintError`` unless every channel has a unique, non-null id."""
    ensure_no_violations(
        find_primary_key_violations(channels), "channel_id must be unique and not null"
    )


def find_unknown_channels(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the distinct channel ids referenced by facts but missing from the dimension."""
    return find_new_channels(facts.select("channel_id").distinct(), channels)


def find_orphan_facts(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the fact rows whose channel is missing from the dimension.

    The missing ids are checkpointed first. There are usually few, in which case the join avoids
    shuffling the facts.
    """
    unknown_channels = checkpoint_to_parquet(find_unknown_channels(facts, channels))
    return join_lookup(facts, unknown_channels, ["channel_id"], "left_semi")
