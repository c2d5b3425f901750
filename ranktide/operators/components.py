"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from ranktide.operators.joins import join_lookup
from ranktide.storage import Scratch, checkpoint_to_parquet

# Reusing a hash contracts a star graph in two steps, whereas each new hash only halves it.
STEPS_PER_HASH = 3


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = join_lookup(df, representatives.toDF(column, "leader"), [column], "left")
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component`` (a member's id).

    In each step every node merges into the neighbour, itself included, with the lowest hash. That
    removes a constant fraction of the nodes regardless of topology, so even a long chain takes a
    logarithmic number of steps, and each step works on a smaller graph.
    """
    with Scratch() as scratch:
        edges = scratch.store("edges", edges.select("a", "b"))
        steps: list[DataFrame] = []
        while not steps or not edges.isEmpty():
            neighbours = edges.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
            )
            priority = struct(
                xxhash64("other", lit(len(steps) // STEPS_PER_HASH)), "other"
            )
            representatives = neighbours.groupBy("node").agg(
                min_by("other", priority).alias("component")
            )
            representatives = scratch.store(f"leaders {len(steps)}", representatives)
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            ).filter("a != b")
            contracted = contracted.selectExpr(
                "least(a, b) a", "greatest(a, b) b"
            ).distinct()
            edges = scratch.store("edges", contracted)
            steps.append(representatives)

        components = steps.pop()
        for representatives in reversed(steps):
            components = _relabel_nodes(representatives, "component", components)
        return checkpoint_to_parquet(components)
