"""Channel authority scores across all searches, based on which channels they outrank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ranktide.analytics.results import with_previous_entry
from ranktide.operators.entries import get_entries
from ranktide.operators.groups import Groups, apply_by_group_size
from ranktide.operators.pagerank import pagerank
from ranktide.schemas import SNAPSHOT_KEY
from ranktide.storage import checkpoint_to_parquet


def _build_channel_edges(videos: DataFrame, snapshots: Groups) -> DataFrame:
    """Build an edge from each entry's channel to the channel just above, or a self-loop if none."""
    entries = get_entries(videos, "channel_id", within=snapshots)
    return with_previous_entry(entries, snapshots, "channel_id").selectExpr(
        "channel_id AS node", "coalesce(above.channel_id, channel_id) AS target"
    )


def compute_channel_pagerank(videos: DataFrame) -> DataFrame:
    """Compute channel PageRank, where each entry links to the channel ranked directly above it.

    Ranking directly above a high-scoring channel therefore adds more than above a low-scoring one.
    """
    # Keep self-loops as zero-weight edges so that every channel is a node in the graph.
    edges = checkpoint_to_parquet(
        apply_by_group_size(videos, SNAPSHOT_KEY, _build_channel_edges)
        .groupBy("node", "target")
        .agg(expr("count_if(node != target) AS weight"))
    )
    in_degrees = edges.groupBy(expr("target AS node")).agg(
        F.sum("weight").alias("n_votes")
    )
    return (
        pagerank(edges)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS channel_id",
            "zeroifnull(n_votes) AS n_votes",
            "pagerank AS authority",
        )
    )
