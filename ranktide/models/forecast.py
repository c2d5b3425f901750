"""Forecast the next-day rank of each listed video.

Daily ranks are noisy and mean-reverting, so the change in rank is regressed on the differences
between the video's moving averages over several windows and its current rank.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, expr, greatest, lit

from ranktide.analytics.histories import (
    VIDEO_HISTORY_KEY,
    video_history_window,
    partition_video_histories,
)
from ranktide.functions.statistics import is_non_constant
from ranktide.models.features import linear_score, with_feature_vector
from ranktide.models.holdout import Evaluation, held_out
from ranktide.operators.entries import ENTRY_KEY
from ranktide.period import latest_date
from ranktide.storage import checkpoint_to_parquet

WINDOW_DAYS = (2, 4, 7, 14, 28)
FEATURES = ("prev_rank", *(f"pull_{days}" for days in WINDOW_DAYS))


def _build_forecast_features(videos: DataFrame) -> DataFrame:
    """Build a next-day example per entry. ``rank`` is null if the video is not listed that day.

    All features come from days before the example's ``date_extract``.
    """
    history = video_history_window()
    reversion_features = (
        (avg("rank").over(history.rangeBetween(1 - days, 0)) - col("rank")).alias(
            f"pull_{days}"
        )
        for days in WINDOW_DAYS
    )
    return partition_video_histories(videos).select(
        *VIDEO_HISTORY_KEY,
        *reversion_features,
        col("rank").alias("prev_rank"),
        F.min("rank").over(history.rangeBetween(1, 1)).alias("rank"),
        date_add("date_extract", 1).alias("date_extract"),
    )


def _predict(training: DataFrame, inputs: DataFrame) -> DataFrame:
    """Add ``predicted_rank``, falling back to the previous rank if the label has no variance."""
    training = training.withColumn("label", expr("double(rank - prev_rank)"))
    if not training.agg(is_non_constant("label")).first()[0]:
        return inputs.withColumn("predicted_rank", col("prev_rank").cast("double"))
    model = LinearRegression(solver="normal", regParam=0.01).fit(
        with_feature_vector(training, FEATURES)
    )
    prediction = col("prev_rank") + linear_score(model, FEATURES)
    return inputs.withColumn("predicted_rank", greatest(prediction, lit(1.0)))


def backtest_forecast(videos: DataFrame) -> Evaluation:
    """Train on all but the latest week, and evaluate next-day forecasts on that week."""
    examples = checkpoint_to_parquet(
        _build_forecast_features(videos).dropna(subset="rank")
    )
    is_test = held_out(videos)
    scored = _predict(examples.filter(~is_test), examples.filter(is_test))
    n_rows, mse, baseline_mse = scored.selectExpr(
        "count(*)",
        "avg(pow(predicted_rank - rank, 2))",
        "avg(pow(prev_rank - rank, 2))",
    ).first()
    return Evaluation(
        predictions=scored.select(*ENTRY_KEY, "prev_rank", "rank", "predicted_rank"),
        metric="mean_squared_error",
        n_rows=n_rows,
        score=mse,
        baseline="previous_rank",
        baseline_score=baseline_mse,
    )


def forecast_tomorrow(videos: DataFrame) -> DataFrame:
    """Train on the full history, and forecast next-day ranks for the videos on the latest date."""
    examples = checkpoint_to_parquet(_build_forecast_features(videos))
    next_day = examples.filter(col("date_extract") == latest_date(examples))
    scored = _predict(examples.dropna(subset="rank"), next_day)
    return scored.select(*ENTRY_KEY, "prev_rank", "predicted_rank")
