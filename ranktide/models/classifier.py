"""Predict the probability that a video ranks in a search's top ten from its attributes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, least, lit

from ranktide.functions.ranks import TOP_TEN
from ranktide.functions.statistics import is_non_constant
from ranktide.models.features import (
    ALL_FEATURES,
    ATTRIBUTE_FEATURES,
    build_entry_features,
    linear_score,
    with_feature_vector,
)
from ranktide.models.holdout import Evaluation, held_out
from ranktide.operators.entries import ENTRY_KEY
from ranktide.storage import checkpoint_to_parquet

# Exclude channel features so that a video is scored independently of its channel.
FEATURES = tuple(
    name for name in ALL_FEATURES if name not in ATTRIBUTE_FEATURES["channel"]
)

# The log preserves view count order and, unlike whole numbers, hashes evenly across partitions.
VIEWS_BASELINE_EXPR = "log1p(greatest(view_count, 0))"


def _fit_probability(training: DataFrame, top_n: int) -> Column:
    """Return the fitted probability, or that of a random ranking if either class is missing."""
    if not training.agg(is_non_constant("is_top")).first()[0]:
        return least(lit(1.0), top_n / exp("field_size"))
    examples = with_feature_vector(training, FEATURES).selectExpr(
        "features", "double(is_top) AS label"
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(examples)
    return 1 / (1 + exp(-linear_score(model, FEATURES)))


def _area_under_roc(scored: DataFrame, score_expr: str) -> float:
    scores_and_labels = scored.selectExpr(
        f"{score_expr} AS rawPrediction", "double(is_top) AS label"
    )
    return BinaryClassificationEvaluator().evaluate(scores_and_labels)


def classify_top_entries(videos: DataFrame, top_n: int = TOP_TEN) -> Evaluation:
    """Train a logistic regression on all but the latest week, and predict that week's entries."""
    features = build_entry_features(videos)
    is_top = (col("rank") <= top_n).alias("is_top")
    examples = checkpoint_to_parquet(
        features.select(*ENTRY_KEY, is_top, "view_count", *FEATURES)
    )
    is_test = held_out(videos)
    probability = _fit_probability(examples.filter(~is_test), top_n)
    scored = examples.filter(is_test).withColumn("probability", probability)

    n_rows, has_both_classes = scored.agg(count("*"), is_non_constant("is_top")).first()
    return Evaluation(
        predictions=scored.select(*ENTRY_KEY, "is_top", "probability"),
        metric="area_under_roc",
        n_rows=n_rows,
        score=_area_under_roc(scored, "probability") if has_both_classes else None,
        baseline="views_alone",
        baseline_score=(
            _area_under_roc(scored, VIEWS_BASELINE_EXPR) if has_both_classes else None
        ),
    )
