"""Model queries over a data directory's facts. Evaluation reports go to the checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.models import (
    classifier,
    effect,
    forecast,
    importance,
    regression,
    themes,
    trajectories,
)
from ranktide.sources.datasets import read_dataset
from ranktide.storage import scratch_path


def _read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "videos")


def rank_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rank on views, likes, comments and age for each search."""
    return regression.fit_rank_regressions(_read_videos(spark, data_dir))


def rank_view_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rank on next-day views per region, controlling for video and day."""
    return effect.estimate_rank_effect(_read_videos(spark, data_dir))


def top_ten_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a top-ten rank for each entry in the held-out latest week."""
    evaluation = classifier.classify_top_entries(_read_videos(spark, data_dir))
    evaluation.report(scratch_path(spark, "reports"))
    return evaluation.predictions


def next_day_rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual rank for each step in the held-out latest week."""
    evaluation = forecast.backtest_forecast(_read_videos(spark, data_dir))
    evaluation.report(scratch_path(spark, "reports"))
    return evaluation.predictions


def tomorrow_rank_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the rank of each currently listed video for the day after the latest facts."""
    return forecast.forecast_tomorrow(_read_videos(spark, data_dir))


def rank_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video's rank history in a search to one of five clusters."""
    return trajectories.cluster_trajectories(_read_videos(spark, data_dir))


def rank_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's permutation importance per rank band, using a random forest."""
    return importance.compute_permutation_importance(_read_videos(spark, data_dir))


def content_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles and descriptions into themes, with keywords and daily rank metrics."""
    return themes.compute_theme_ranking(_read_videos(spark, data_dir))
