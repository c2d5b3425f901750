"""Build the channel leaderboard from raw hits in a single job, for users without a warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ranktide.analytics.channels import aggregate_channel_metrics, format_leaderboard
from ranktide.functions.ranks import TOP_N
from ranktide.operators.clean import clean_hits
from ranktide.operators.dimension import get_first_titles
from ranktide.operators.joins import join_lookup
from ranktide.schemas import SNAPSHOT_KEY
from ranktide.storage import checkpoint_to_parquet, report


def leaderboard_from_hits(
    hits: DataFrame, reports_dir: str, top_n: int = TOP_N
) -> DataFrame:
    """Clean and rank hits, and list the channels in each snapshot's top ``top_n``.

    Snapshots with an invalid value are excluded and reported in ``reports_dir``.
    """
    cleaned = clean_hits(hits)
    required_cols = (
        *SNAPSHOT_KEY,
        "hit_seq",
        "problem",
        "rank",
        "view_count",
        "channel_id",
        "channel_title",
    )
    cleaned_df = checkpoint_to_parquet(cleaned.rows.select(*required_cols))
    rejected = report(
        replace(cleaned, rows=cleaned_df).rejected(), reports_dir, "rejected_snapshots"
    )
    ranked = join_lookup(cleaned_df, rejected, SNAPSHOT_KEY, "left_anti")
    return format_leaderboard(
        aggregate_channel_metrics(ranked, top_n), get_first_titles(ranked)
    )
