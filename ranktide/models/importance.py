"""Random forest permutation importance of each attribute, per rank band.

The forest predicts a video's relative position in its snapshot. A quarter of the entries are held
out, split by hash so that any date range works. In the test set, one attribute at a time is
replaced with that of another video in the same snapshot. The resulting increase in error within a
rank band is the attribute's importance for that band.
"""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ranktide.functions.ranks import rank_band
from ranktide.models.features import (
    ALL_FEATURES,
    ATTRIBUTE_FEATURES,
    ENTRY_FEATURES,
    build_entry_features,
    with_feature_vector,
)
from ranktide.models.holdout import SEED
from ranktide.operators.entries import ENTRY_KEY
from ranktide.operators.groups import Groups, apply_by_group_size
from ranktide.schemas import SNAPSHOT_KEY
from ranktide.storage import checkpoint_to_parquet

_BASELINE_ATTRIBUTE = "none"
# Error increases this small are floating-point noise caused by summation order.
EPSILON = 1e-12


def _permute_attributes(test: DataFrame, snapshots: Groups) -> DataFrame:
    """Expand each entry into a baseline row and one permuted row per ``attribute``."""
    random_order = [xxhash64("video_id", "date_extract"), "video_id"]
    paired = snapshots.with_previous(test, random_order, donor=struct(*ENTRY_FEATURES))
    permuted_columns = {
        name: expr(
            f"if(attribute = '{attribute}', coalesce(donor.{name}, {name}), {name})"
        )
        for attribute, names in ATTRIBUTE_FEATURES.items()
        for name in names
    }
    attributes = explode(lit([_BASELINE_ATTRIBUTE, *ATTRIBUTE_FEATURES]))
    return paired.withColumn("attribute", attributes).withColumns(permuted_columns)


def _predict(training: DataFrame, test: DataFrame) -> DataFrame:
    if training.isEmpty():
        return test.withColumn("prediction", lit(None).cast("double"))
    forest = RandomForestRegressor(
        numTrees=12,
        maxDepth=7,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.5",
        seed=SEED,
    )
    model = forest.fit(with_feature_vector(training, ALL_FEATURES))
    return model.transform(with_feature_vector(test, ALL_FEATURES))


def compute_permutation_importance(videos: DataFrame) -> DataFrame:
    """Compute the test error, error increase and importance per rank band and attribute.

    Errors are mean squared errors of log rank. ``importance`` is the attribute's share of the
    band's total error increase, and ``place`` is 1 for the band's most important attribute.
    ``place`` is null if the model learned nothing, so that no permutation raises the band's error.
    """
    samples = checkpoint_to_parquet(
        build_entry_features(videos).withColumnRenamed("depth", "label")
    )
    is_test = pmod(xxhash64(*ENTRY_KEY), lit(4)) == 0
    errors = (
        _predict(
            samples.filter(~is_test),
            apply_by_group_size(
                samples.filter(is_test), SNAPSHOT_KEY, _permute_attributes
            ),
        )
        .groupBy(rank_band().alias("band"), "attribute")
        .agg(
            count("*").alias("n_entries"),
            expr("avg(pow(prediction - label, 2)) AS error"),
        )
    )
    band_window = Window.partitionBy("band")
    is_baseline = col("attribute") == _BASELINE_ATTRIBUTE
    increase = when(col("error_increase") > EPSILON, col("error_increase")).otherwise(
        0.0
    )
    importance_rank = row_number().over(band_window.orderBy(desc("error"), "attribute"))
    return (
        errors.withColumn(
            "model_error", F.max(when(is_baseline, col("error"))).over(band_window)
        )
        .filter(~is_baseline)
        .withColumn("error_increase", expr("error - model_error"))
        .withColumn(
            "importance",
            zeroifnull(try_divide(increase, F.sum(increase).over(band_window))),
        )
        .withColumn(
            "place", when(F.sum(increase).over(band_window) > 0, importance_rank)
        )
        .drop("error")
    )
