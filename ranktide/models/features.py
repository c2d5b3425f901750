"""Model features derived from an entry's counters, age, text and channel, but never from rank.

Rank is relative to the other results, so most features are centred on their snapshot's mean.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    last,
    length,
    log,
    log1p,
    when,
)

from ranktide.functions.ranks import age_days, log_size
from ranktide.functions.text import query_match_ratio
from ranktide.operators.entries import ATTRIBUTES, ENTRY_KEY, get_entries
from ranktide.operators.groups import Groups, apply_by_group_size
from ranktide.schemas import SEARCH_KEY
from ranktide.storage import checkpoint_to_parquet

ColumnNames = tuple[str, ...]

# Feature columns derived from each video attribute.
ATTRIBUTE_FEATURES = {
    "views": ("views", "views_hidden"),
    "likes": ("likes", "likes_hidden"),
    "comments": ("comments", "comments_hidden"),
    "age": ("age",),
    "title": ("title_match", "title_length"),
    "description": ("description_match", "description_length"),
    "channel": ("channel_videos", "channel_views"),
}
ENTRY_FEATURES = tuple(name for names in ATTRIBUTE_FEATURES.values() for name in names)
ALL_FEATURES = (*ENTRY_FEATURES, "field_size")

_PASSTHROUGH_COLUMNS = (*ENTRY_KEY, "rank", "view_count")
_TEXT_COLUMNS = ("title", "description")
_COUNTER_COLUMNS = {
    "views": "view_count",
    "likes": "like_count",
    "comments": "comment_count",
}


def _with_raw_features(entries: DataFrame) -> DataFrame:
    """Add uncentred per-entry features. A counter of 0 may be hidden, so it is treated as null."""
    features = {
        name: log1p(when(col(c) > 0, col(c))) for name, c in _COUNTER_COLUMNS.items()
    }
    features["age"] = log_size(age_days())
    # Tokenization is expensive, so compute matches only when the text changes and forward-fill.
    history = Window.partitionBy(*SEARCH_KEY, "video_id").orderBy("date_extract")
    fill_window = history.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = {}
    for text in _TEXT_COLUMNS:
        has_changed = ~(col(text) == lag(text).over(history)).eqNullSafe(True)
        features[f"{text}_length"] = log1p(length(text))
        features[f"{text}_match"] = when(
            has_changed, query_match_ratio("search_query", text)
        )
        forward_filled[f"{text}_match"] = last(f"{text}_match", ignorenulls=True).over(
            fill_window
        )
    return entries.withColumns(features).withColumns(forward_filled)


def build_entry_features(videos: DataFrame) -> DataFrame:
    """Return each entry's key, ``view_count`` and ``ALL_FEATURES``. Features are never null.

    Also includes the targets ``rank`` and ``depth`` (log rank minus its snapshot mean).
    """
    return apply_by_group_size(videos, SEARCH_KEY, _compute_features)


def _compute_features(videos: DataFrame, searches: Groups) -> DataFrame:
    snapshots = searches.split_by("date_extract")
    df = _with_raw_features(get_entries(videos, *ATTRIBUTES, within=searches))
    df = df.drop(*_TEXT_COLUMNS).withColumn("depth", log("rank"))
    if not searches.small:
        # Aggregates for oversized groups are joined back, which scans the input several times.
        df = checkpoint_to_parquet(df)
    df = snapshots.split_by("channel_id").with_totals(
        df, n_listed=count("*"), n_viewed=count("views"), all_views=F.sum("views")
    )
    # Channel views use a leave-one-out mean to avoid double-counting the video's own views.
    channel_features = {
        "channel_videos": log("n_listed"),
        "channel_views": expr(
            "try_divide(all_views - zeroifnull(views), n_viewed - int(views IS NOT NULL))"
        ),
    }
    centred_cols = [
        "depth",
        *(name for name in ENTRY_FEATURES if not name.endswith("_hidden")),
    ]
    means = {f"mean_{name}": avg(name) for name in centred_cols}
    df = snapshots.with_totals(
        df.withColumns(channel_features), n_entries=count("*"), **means
    )
    return df.selectExpr(
        *_PASSTHROUGH_COLUMNS,
        *(f"zeroifnull({name} - mean_{name}) AS {name}" for name in centred_cols),
        *(f"double({name} IS NULL) AS {name}_hidden" for name in _COUNTER_COLUMNS),
        "ln(n_entries) AS field_size",
    )


def with_feature_vector(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Assemble ``columns`` into the ``features`` vector that Spark ML estimators expect."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, columns: ColumnNames
) -> Column:
    """Return a fitted model's linear predictor over ``columns`` as a SQL expression.

    Coefficients are rounded to eight decimals to make predictions reproducible, since their last
    digits depend on task completion order.
    """
    terms = (
        f"{weight:.8f}D * {name}" for weight, name in zip(model.coefficients, columns)
    )
    return expr(" + ".join([f"{model.intercept:.8f}D", *terms]))
