"""Colley ratings of the channels that compete in each search.

In every snapshot a channel beats each channel whose best video ranks below its own. The ratings
solve a linear system with one equation per channel::

    (2 + games) * strength - (opponent's strength, summed over games) = 1 + (wins - losses) / 2

The pairwise games are never materialized. A channel's opponents are all channels in the snapshot
except its tie group, so a sum per snapshot and a sum per tie group give the matrix-vector product,
which is all that the conjugate gradient method needs.
"""

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, first, struct

from ranktide.operators.entries import get_entries
from ranktide.operators.groups import Groups, apply_by_group_size
from ranktide.operators.joins import join_lookup
from ranktide.schemas import SEARCH_KEY, SNAPSHOT_KEY
from ranktide.storage import Scratch, checkpoint_to_parquet

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEARCH_CHANNEL_KEY = (*SEARCH_KEY, "channel_id")
RATINGS_SCHEMA = (
    "search_query string, region_code string, channel_id string, "
    "n_wins bigint, n_losses bigint, strength double"
)
# The error in any rating is at most half the largest absolute residual.
TOLERANCE = 1e-8
MAX_STEPS = 1000

# Per-channel state of the join-based solver: initial values, then each step's updates in order.
_INITIAL_STATE_EXPRS = {
    "weight": "2D + n_wins + n_losses",
    "strength": "0.5D",
    "residual": "(n_wins - n_losses) / 2",
    "direction": "0D",
    "push": "0D",
    "energy": "0D",
    "length": "1D",
    "done": "false",
}
_UPDATE_EXPRS = (
    ("turn", "zeroifnull(try_divide(new_energy, energy))"),
    ("energy", "new_energy"),
    ("length", "if(done, 0D, energy / (curvature - turn * energy / length))"),
    ("direction", "scaled + turn * direction"),
    ("push", "effect + turn * push"),
    ("strength", "strength + length * direction"),
    ("residual", "residual - length * push"),
)


def channel_strength(videos: DataFrame) -> DataFrame:
    """Compute each channel's wins, losses and Colley rating per search. Ratings average 0.5."""
    return apply_by_group_size(
        checkpoint_to_parquet(_count_daily_wins_and_losses(videos)),
        SEARCH_KEY,
        _compute_ratings,
    )


def _compute_ratings(results: DataFrame, searches: Groups) -> DataFrame:
    if searches.small:
        return results.groupBy(*SEARCH_KEY).applyInArrow(
            _solve_search_ratings, RATINGS_SCHEMA
        )
    return _solve_ratings_with_joins(results)


def _count_daily_wins_and_losses(videos: DataFrame) -> DataFrame:
    """Count the games each channel ``won`` and ``lost`` in each snapshot."""
    snapshots = Groups.measure(videos, SNAPSHOT_KEY)
    entries = get_entries(videos, "channel_id", within=snapshots)
    best_ranks = entries.groupBy(*SNAPSHOT_KEY, "channel_id").agg(
        F.min("rank").alias("rank")
    )
    best_ranks = snapshots.with_totals(
        snapshots.with_tie_span(best_ranks, "rank"), n_channels=count("*")
    )
    return best_ranks.selectExpr(
        *SEARCH_CHANNEL_KEY,
        "date_extract",
        "n_channels - tie_end AS won",
        "tie_start - 1L AS lost",
    )


def _solve_search_ratings(results: pa.Table) -> pa.Table:
    """Solve one search that fits in a task, using Jacobi-preconditioned conjugate gradients."""

    def encode_column(column: str) -> np.ndarray:
        return (
            results[column]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(int)
        )

    channel_idx = encode_column("channel_id")
    day_idx = encode_column("date_extract")
    won = results["won"].to_numpy()
    lost = results["lost"].to_numpy()
    tie_idx = np.unique(day_idx * len(results) + lost, return_inverse=True)[1]
    n_wins = np.bincount(channel_idx, won)
    n_losses = np.bincount(channel_idx, lost)
    diagonal = 2 + n_wins + n_losses

    def matvec(vector: np.ndarray) -> np.ndarray:
        values = vector[channel_idx]
        opponent_sums = (
            np.bincount(day_idx, values)[day_idx]
            - np.bincount(tie_idx, values)[tie_idx]
        )
        return diagonal * vector - np.bincount(channel_idx, opponent_sums)

    strength = np.full(len(diagonal), 0.5)
    residual = (n_wins - n_losses) / 2
    direction = residual / diagonal
    rho = residual @ direction
    while np.abs(residual).max() > TOLERANCE:
        product = matvec(direction)
        step_size = rho / (direction @ product)
        strength = strength + step_size * direction
        residual = residual - step_size * product
        rho, prev_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / prev_rho * direction

    channels = results.select(list(SEARCH_CHANNEL_KEY)).take(
        np.unique(channel_idx, return_index=True)[1]
    )
    metrics = {
        "n_wins": n_wins.astype(int),
        "n_losses": n_losses.astype(int),
        "strength": strength,
    }
    return pa.table(
        {**{name: channels[name] for name in SEARCH_CHANNEL_KEY}, **metrics}
    )


def _solve_ratings_with_joins(results: DataFrame) -> DataFrame:
    """Run conjugate gradients with joins and aggregations, for searches too large for one task.

    Uses the variant of Chronopoulos and Gear (1989), which needs one reduction per iteration.
    Searches that have converged are excluded from later iterations.
    """
    state = (
        results.groupBy(*SEARCH_CHANNEL_KEY)
        .agg(
            F.sum("won").alias("n_wins"),
            F.sum("lost").alias("n_losses"),
            collect_list(struct("date_extract", "lost")).alias("days"),
        )
        .withColumns(
            {name: F.expr(expr) for name, expr in _INITIAL_STATE_EXPRS.items()}
        )
    )
    with Scratch() as scratch:
        converged_dfs = []
        for iteration in range(MAX_STEPS):
            observation = Observation()
            step_df = _with_matrix_vector_product(state).observe(
                observation, count_if("done"), count_if(~col("done"))
            )
            step_df = scratch.store("step", step_df)
            n_converged, n_active = observation.get.values()
            if n_converged or not n_active:
                ratings = step_df.filter("done").select(
                    *SEARCH_CHANNEL_KEY, "n_wins", "n_losses", "strength"
                )
                converged_dfs.append(
                    scratch.store(f"done {iteration}", ratings) if n_active else ratings
                )
            if not n_active:
                return checkpoint_to_parquet(reduce(DataFrame.union, converged_dfs))
            state = _update_solver_state(step_df.filter("NOT done")).select(
                *state.columns
            )
    raise ArithmeticError(f"the ratings did not converge in {MAX_STEPS} steps")


def _with_matrix_vector_product(state: DataFrame) -> DataFrame:
    """Add the preconditioned residual (``scaled``) and its Colley matrix product (``effect``)."""
    state = state.withColumn("scaled", F.expr("residual / (weight + size(days))"))
    # Emit two rows per channel and day, to add the snapshot total and subtract the tie group total.
    members = state.selectExpr(
        *SEARCH_CHANNEL_KEY, "scaled", "inline(days)"
    ).selectExpr(
        *SEARCH_CHANNEL_KEY,
        "scaled",
        "date_extract",
        "stack(2, -1L, 1, lost, -1) AS (lost, sign)",
    )
    group_key = [*SNAPSHOT_KEY, "lost"]
    group_sums = members.groupBy(*group_key).agg(F.expr("sum(sign * scaled) AS total"))
    opponent_terms = join_lookup(members, group_sums, group_key).select(
        *SEARCH_CHANNEL_KEY, "total"
    )
    state_rows = state.select(*SEARCH_CHANNEL_KEY, struct("*").alias("row"))
    return (
        state_rows.unionByName(opponent_terms, allowMissingColumns=True)
        .groupBy(*SEARCH_CHANNEL_KEY)
        .agg(
            first("row", ignorenulls=True).alias("row"),
            F.sum("total").alias("opponents"),
        )
        .selectExpr("row.*", "row.weight * row.scaled - opponents AS effect")
    )


def _update_solver_state(state: DataFrame) -> DataFrame:
    totals = state.groupBy(*SEARCH_KEY).agg(
        F.expr("sum(residual * scaled) AS new_energy"),
        F.expr("sum(effect * scaled) AS curvature"),
        (F.max(F.abs("residual")) <= TOLERANCE).alias("done"),
    )
    state = join_lookup(state.drop("done"), totals, SEARCH_KEY)
    for name, expr in _UPDATE_EXPRS:
        state = state.withColumn(name, F.expr(expr))
    return state
