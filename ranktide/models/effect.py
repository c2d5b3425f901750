"""Estimate the effect of rank on next-day views, with video and day fixed effects.

Demeaning by video removes the video fixed effects. This leaves a least squares problem per region
with one unknown per day. Spark aggregates its normal equations and a single task solves them.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    lit,
    regr_slope,
    regr_sxx,
    struct,
    transform,
    unix_date,
    when,
)

from ranktide.storage import checkpoint_to_parquet

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VIDEO_KEY = ("region_code", "video_id")
# The slope is undefined if the residual sum of squares of log rank is below this threshold.
MIN_VARIATION = 1e-9


def build_observations(videos: DataFrame) -> DataFrame:
    """Return log rank ``x`` and log next-day view gain ``y`` for each video and ``day``."""
    daily = (
        videos.groupBy(*VIDEO_KEY, unix_date("date_extract").alias("day"))
        .agg(F.min("rank").alias("rank"), F.max("view_count").alias("views"))
        .withColumn("next", lead(struct("day", "views")).over(_video_day_window()))
    )
    return daily.filter(
        "views > 0 AND next.day = day + 1 AND next.views >= views"
    ).selectExpr(*VIDEO_KEY, "day", "ln(rank) AS x", "log1p(next.views - views) AS y")


def _video_day_window() -> WindowSpec:
    return Window.partitionBy(*VIDEO_KEY).orderBy("day")


def _compute_day_pair_weights(demeaned: DataFrame) -> DataFrame:
    """For each pair of days, sum ``1 / n`` over the videos seen on both, as a 2D difference array.

    Only the boundaries of consecutive-day runs are paired, so a gap-free history yields four rows.
    """
    days = collect_list("day")
    next_days = transform(days, lambda day: day + 1)
    boundaries = concat(
        transform(array_except(days, next_days), lambda day: array(day, lit(1))),
        transform(array_except(next_days, days), lambda day: array(day, lit(-1))),
    )
    return (
        demeaned.groupBy(*VIDEO_KEY)
        .agg(boundaries.alias("edges"), count("*").alias("n"))
        .withColumn("a", explode("edges"))
        .withColumn("b", explode("edges"))
        .groupBy("region_code", expr("a[0] AS row"), expr("b[0] AS column"))
        .agg(expr("sum(a[1] * b[1] / n) AS step"))
    )


def _solve_region(days: pa.Table, pairs: pa.Table) -> pa.Table:
    """Return the slope of demeaned ``y`` on demeaned ``x``, controlling for day fixed effects."""
    day, n, x, y, xx, xy = (
        days[name].to_numpy() for name in ("day", "n", "x", "y", "xx", "xy")
    )
    row, column, step = (pairs[name].to_numpy() for name in ("row", "column", "step"))
    boundaries = np.unique(row)
    deltas = np.zeros((len(boundaries), len(boundaries)))
    deltas[np.searchsorted(boundaries, row), np.searchsorted(boundaries, column)] = step
    interval_ids = np.searchsorted(boundaries, day, "right") - 1
    normal_matrix = (
        np.diag(n)
        - deltas.cumsum(axis=0).cumsum(axis=1)[np.ix_(interval_ids, interval_ids)]
    )

    eigvals, eigvecs = np.linalg.eigh(normal_matrix)
    is_nonzero = eigvals > 1e-11 * n.max()
    day_effects = eigvecs[:, is_nonzero] @ (
        x @ eigvecs[:, is_nonzero] / eigvals[is_nonzero]
    )
    residual_ss = xx.sum() - day_effects @ x
    effect = (
        (xy.sum() - day_effects @ y) / residual_ss
        if residual_ss >= MIN_VARIATION
        else None
    )
    return pa.table(
        {"region_code": days["region_code"][:1], "effect": pa.array([effect], "f8")}
    )


def estimate_rank_effect(videos: DataFrame) -> DataFrame:
    """Estimate the slope of log views gained on log rank for each region.

    ``raw_slope`` is the pooled estimate, and ``effect`` controls for video and day fixed effects.
    A negative slope means that better ranks gain more views.
    """
    video_window = Window.partitionBy(*VIDEO_KEY)
    demeaned_cols = {
        f"own_{name}": col(name) - avg(name).over(video_window) for name in ("x", "y")
    }
    demeaned = checkpoint_to_parquet(
        build_observations(videos).withColumns(demeaned_cols)
    )
    days = demeaned.groupBy("region_code", "day").agg(
        count("*").alias("n"),
        *map(expr, ("sum(own_x) x", "sum(own_y) y")),
        *map(expr, ("sum(own_x * own_x) xx", "sum(own_x * own_y) xy")),
    )
    regions = days.groupBy("region_code").cogroup(
        _compute_day_pair_weights(demeaned).groupBy("region_code")
    )
    pooled_stats = demeaned.groupBy("region_code").agg(
        count("*").alias("n"),
        count_distinct("video_id").alias("n_videos"),
        when(regr_sxx("y", "x") >= MIN_VARIATION, regr_slope("y", "x")).alias(
            "raw_slope"
        ),
    )
    effects = regions.applyInArrow(_solve_region, "region_code string, effect double")
    return pooled_stats.join(effects, "region_code")
