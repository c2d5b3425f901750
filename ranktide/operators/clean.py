"""Cleaning, type casting and ranking of raw hits.

The API does not return ranks: a video's rank is its position in arrival order after non-videos and
duplicates are removed. Dropping one invalid row would shift every rank below it, so an invalid
value rejects the whole result list instead.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from ranktide.functions.values import parse_counter, parse_date, parse_time
from ranktide.operators.groups import Groups, first_row_per_group
from ranktide.schemas import COUNTERS, SNAPSHOT_KEY

REQUIRED_IDS = ("video_id", "channel_id")


def has_ids() -> Column:
    """Check that a hit has non-null video and channel ids. Empty strings count as ids."""
    return isnotnull("video_id") & isnotnull("channel_id")


def drop_null_keys(hits: DataFrame) -> DataFrame:
    """Remove hits that lack either id, such as playlists and channels in the results."""
    return hits.filter(has_ids())


def deduplicate_hits(hits: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Keep the earliest hit of each video in a result list, with all its columns."""
    return first_row_per_group(hits, [*keys, "video_id"], ["hit_seq"])


def assign_rank(hits: DataFrame, result_lists: Groups) -> DataFrame:
    """Number each result list's hits 1..n in arrival order."""
    return result_lists.with_position(hits, ["hit_seq"], "rank")


def rank_hits(hits: DataFrame, result_lists: Groups) -> DataFrame:
    """Drop hits with null ids, deduplicate, and rank the rest. Values are left unchanged."""
    videos = result_lists.gather(drop_null_keys(hits))
    return assign_rank(deduplicate_hits(videos, result_lists.keys), result_lists)


def fill_missing_counts(hits: DataFrame) -> DataFrame:
    """Fill null (hidden) counters with 0, whether the columns are string or numeric."""
    return hits.fillna(dict.fromkeys(COUNTERS, 0))


def flag_problems(df: DataFrame, *errors: Column) -> DataFrame:
    """Record each row's first validation error in ``problem``, or null if there is none."""
    existing = ["problem"] if "problem" in df.columns else []
    return df.withColumn("problem", coalesce(*existing, *errors))


def flag_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Flag rows where any of the given columns is null."""
    return flag_problems(
        df, *(when(isnull(name), f"missing {name}") for name in columns)
    )


def _cast_columns(df: DataFrame, parsed: Mapping[str, Column]) -> DataFrame:
    # concat returns null for a null input, so only non-null values that fail to parse are flagged.
    errors = (
        when(value.isNull(), concat(lit(f"invalid {name}: "), name))
        for name, value in parsed.items()
    )
    return flag_problems(df, *errors).withColumns(dict(parsed))


def cast_counts(hits: DataFrame) -> DataFrame:
    """Cast the counters to their numeric types, flagging malformed or out-of-range values."""
    return _cast_columns(
        hits,
        {
            name: parse_counter(col(name), data_type)
            for name, data_type in COUNTERS.items()
        },
    )


def cast_timestamps(hits: DataFrame) -> DataFrame:
    """Parse ``time_published``, and ``date_extract`` if it is a string, flagging invalid values."""
    parsed = {"time_published": parse_time(col("time_published"))}
    if dict(hits.dtypes)["date_extract"] == "string":
        hits = flag_nulls(hits, "date_extract")
        parsed["date_extract"] = parse_date(col("date_extract"))
    return _cast_columns(hits, parsed)


@dataclass(frozen=True)
class CleanHits:
    """Typed and ranked hits with a ``problem`` column. Each result list loads all or nothing."""

    rows: DataFrame
    lists: Groups

    @contextmanager
    def computed_once(self) -> Iterator["CleanHits"]:
        """Cache the rows, preserving partitioning, while a block reads accepted and rejected hits."""
        self.rows.persist()
        try:
            yield self
        finally:
            self.rows.unpersist()

    def accepted(self) -> DataFrame:
        """Return the hits of result lists that have no validation errors."""
        counted = self.lists.with_totals(self.rows, n_problems=count("problem"))
        return counted.filter("n_problems = 0").drop("n_problems", "problem")

    def rejected(self) -> DataFrame:
        """Return one row per rejected result list, with its first ``reason`` and ``n_problems``."""
        return (
            self.rows.filter(isnotnull("problem"))
            .groupBy(*self.lists.keys)
            .agg(
                min_by("problem", "hit_seq").alias("reason"),
                count("*").alias("n_problems"),
            )
        )


def clean_hits(hits: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY) -> CleanHits:
    """Clean, rank and cast the hits of each result list identified by ``keys``.

    Only retained hits are validated, so an invalid value in a dropped hit does not reject the list.
    """
    result_lists = Groups.measure(hits, keys)
    typed = cast_timestamps(cast_counts(rank_hits(hits, result_lists)))
    return CleanHits(fill_missing_counts(typed), result_lists)
