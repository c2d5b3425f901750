"""Weighted PageRank, iterated to convergence with joins and aggregations.

With ``M`` the damped transition matrix, the ranks are proportional to the solution of
``score = 1 + M score``. Normalising that solution to sum to 1 accounts for both teleportation and
dangling nodes, so an iteration needs no global aggregate.

Plain iteration takes over a hundred passes over the links to converge. Here each cycle propagates
the residual for a few steps, giving terms ``t0, t1, ...``, then adds the linear combination of them
that minimises the residual (reduced rank extrapolation). That needs about a quarter of the passes.
"""

from itertools import combinations_with_replacement
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, pmod, xxhash64

from ranktide.operators.joins import join_lookup
from ranktide.settings import max_group_rows
from ranktide.storage import Scratch, checkpoint_to_parquet

STEPS_PER_CYCLE = 10
MAX_CYCLES = 100
MIN_LINKS_PER_TASK = 20_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``pagerank`` per ``node``, to a relative ``tolerance``, from ``(node, target, weight)``.

    A zero-weight edge only adds its nodes to the graph. ``edges`` is read several times.
    """
    spark = edges.sparkSession
    nodes = checkpoint_to_parquet(_index_nodes(edges))
    n_links, max_shards = nodes.agg(F.sum("n_links"), F.max("n_shards")).first()
    if not n_links:
        return nodes.selectExpr("node", "0D AS pagerank")

    join_keys = ["id", "shard"] if max_shards > 1 else ["id"]
    with Scratch() as scratch:
        iteration_session = _create_iteration_session(spark, n_links)
        links = scratch.store(
            "links", _build_transition_links(nodes, edges, damping), iteration_session
        )
        links = links.repartition(*join_keys).persist()
        try:
            solution = _solve_scores(links, join_keys, tolerance, scratch)
            scores = checkpoint_to_parquet(solution.select("id", "score"), spark)
        finally:
            links.unpersist()
    normalised_score = col("score") / scores.agg(F.sum("score")).scalar()
    return nodes.join(scores, "id").select("node", normalised_score.alias("pagerank"))


def _create_iteration_session(spark: SparkSession, n_links: int) -> SparkSession:
    """Create a session with AQE disabled, since all iterations reuse the links' partitioning."""
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(ceil(n_links / MIN_LINKS_PER_TASK), max_partitions)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    return session


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Assign each node a numeric ``id`` and compute its outgoing weight and link shard count."""
    return (
        edges.selectExpr("stack(2, node, double(weight), target, 0D) AS (node, weight)")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("out_weight"),
            expr("count_if(weight > 0) + 1 AS n_links"),
        )
        .withColumn(
            "n_shards", F.ceil(col("n_links") / max_group_rows(edges.sparkSession))
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transition_links(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition probability (``share``) from each node to each of its targets.

    Every node also gets a self-loop with a null ``share``, which carries its state between steps.
    """
    targets = nodes.selectExpr("node AS target", "id AS target_id")
    indexed_edges = join_lookup(
        join_lookup(edges.filter("weight > 0"), nodes, ["node"]), targets, ["target"]
    )
    transitions = indexed_edges.select(
        "id",
        pmod(xxhash64("target"), "n_shards").alias("shard"),
        "target_id",
        (col("weight") / col("out_weight") * damping).alias("share"),
    )
    self_loops = nodes.selectExpr("id", "0L AS shard", "id AS target_id", "n_shards")
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _solve_scores(
    links: DataFrame, join_keys: list[str], tolerance: float, scratch: Scratch
) -> DataFrame:
    """Iterate until no residual exceeds ``tolerance``, which bounds the scores' relative error."""
    nodes = links.filter("share IS NULL")
    state = nodes.selectExpr("id", "n_shards", "0D AS score", "1D AS residual")
    for _ in range(MAX_CYCLES):
        terms = state.selectExpr("id", "n_shards", "score", "residual AS t0")
        for step in range(1, STEPS_PER_CYCLE + 1):
            terms = _propagate_scores(terms, links, join_keys, step)
        terms = scratch.store("terms", terms)
        state = _update_scores(terms, _fit_term_weights(terms))
        max_residual, accept_extrapolation = state.selectExpr(
            "max(abs(residual))", "sum(abs(residual)) <= sum(abs(plain_residual))"
        ).first()
        if max_residual <= tolerance:
            return state
        if not accept_extrapolation:
            # Plain iteration always shrinks the residual, so falling back on it ensures progress.
            state = _update_scores(terms, np.ones(STEPS_PER_CYCLE))
    raise ArithmeticError(f"PageRank did not converge in {MAX_CYCLES} cycles")


def _propagate_scores(
    terms: DataFrame, links: DataFrame, join_keys: list[str], step: int
) -> DataFrame:
    """Add column ``t<step>`` by propagating the previous term along the links."""
    state_cols = ["n_shards", "score", *(f"t{i}" for i in range(step))]
    if "shard" in join_keys:
        terms = terms.withColumn("shard", expr("explode(sequence(0, n_shards - 1))"))
    return (
        links.join(terms.drop("n_shards").hint("shuffle_hash"), join_keys)
        .groupBy(expr("target_id AS id"))
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
                for name in state_cols
            ),
            expr(f"zeroifnull(sum(share * t{step - 1})) AS t{step}"),
        )
    )


def _fit_term_weights(terms: DataFrame) -> np.ndarray:
    """Fit the term weights that minimise the squared residual, using the terms' Gram matrix."""
    n_terms = STEPS_PER_CYCLE + 1
    inner_products = (
        f"sum(t{i} * t{j})" for i, j in combinations_with_replacement(range(n_terms), 2)
    )
    gram = np.zeros((n_terms, n_terms))
    gram[np.triu_indices(n_terms)] = terms.selectExpr(*inner_products).first()
    gram += np.triu(gram, 1).T
    # Adding term i to the scores subtracts t(i) - t(i+1) from the residual t0.
    diff_matrix = np.eye(n_terms, n_terms - 1) - np.eye(n_terms, n_terms - 1, -1)
    normal_matrix = diff_matrix.T @ gram @ diff_matrix
    rhs = diff_matrix.T @ gram[0]
    # Later terms are far smaller than earlier ones, so scale all of them to the same norm.
    scale = np.sqrt(np.where(np.diag(normal_matrix) > 0, np.diag(normal_matrix), 1))
    return (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale), rhs / scale, rcond=1e-15
        )[0]
        / scale
    )


def _update_scores(terms: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a weighted sum of the terms to the scores and compute the new residual."""
    score_delta = " + ".join(
        f"{weight:.17e}D * t{i}" for i, weight in enumerate(weights)
    )
    residual_reduction = " + ".join(
        f"{weight:.17e}D * (t{i} - t{i + 1})" for i, weight in enumerate(weights)
    )
    return terms.selectExpr(
        "id",
        "n_shards",
        f"score + ({score_delta}) AS score",
        f"t0 - ({residual_reduction}) AS residual",
        f"t{STEPS_PER_CYCLE} AS plain_residual",
    )
