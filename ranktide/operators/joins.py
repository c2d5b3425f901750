"""An equi-join that stays parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts a table that it measures as small, and otherwise splits
    skewed partitions across tasks. It can only split a join whose sides both come directly from a
    shuffle, which is not the case when the lookup was just aggregated on the same keys. Adding a
    hash of the keys to the join forces that shuffle on both sides and provides a cheap sort key.
    The join keys must have the same types on both sides.
    """
    existing_cols, hash_col = {
        name.lower() for name in df.columns + lookup_df.columns
    }, "_key_hash"
    while hash_col in existing_cols:
        hash_col += "_"
    left, right = (
        side.withColumn(hash_col, xxhash64(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, [hash_col, *keys], how).drop(hash_col)
