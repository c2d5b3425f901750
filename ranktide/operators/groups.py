"""Skew-tolerant window operations.

A window sorts each group in one task. That is the cheapest plan for snapshots and searches of
ordinary size, but nothing in the data guarantees that size. ``Groups.measure`` counts the rows per
key once, reading only the key columns. If all groups are small, every later step reuses a single
shuffle. Otherwise, rows are range-partitioned into slices that are processed in parallel, and each
slice is joined to a one-row aggregate of the preceding slices. Both plans return the same rows.

The same count sizes that single shuffle, so the task count grows with the data, not the task size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ranktide.operators.joins import join_lookup
from ranktide.settings import max_group_rows, rows_per_task
from ranktide.storage import checkpoint_to_parquet

Order = Sequence[Column | str]

# Maximum number of oversized groups to isolate with a filter; above this, all rows are sliced.
MAX_SINGLED_OUT = 1000


@dataclass(frozen=True)
class Groups:
    """A grouping by non-null ``keys``; ``small`` means that every group fits in one task.

    ``n_tasks`` is the number of shuffle partitions; None leaves it to Spark.
    """

    keys: tuple[str, ...]
    small: bool
    n_tasks: int | None = None

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Groups":
        """Count rows per key and check whether any group exceeds ``spark.ranktide.maxGroupRows``."""
        spark = rows.sparkSession
        n_rows, max_size = (
            _count_group_sizes(rows, keys)
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        return cls(
            tuple(keys),
            max_size <= max_group_rows(spark),
            _estimate_num_partitions(spark, n_rows),
        )

    def split_by(self, *columns: str) -> "Groups":
        """Return a grouping with ``columns`` added to the keys."""
        return replace(self, keys=(*self.keys, *columns))

    def narrowed(self, rows: DataFrame, *columns: str) -> "Groups":
        """Return this grouping if small; otherwise add ``columns`` to the keys and measure again."""
        return self if self.small else Groups.measure(rows, (*self.keys, *columns))

    def partition(self, rows: DataFrame) -> DataFrame:
        """Repartition by the group keys, regardless of group size."""
        if self.n_tasks is None:
            return rows.repartition(*self.keys)
        return rows.repartition(self.n_tasks, *self.keys)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if groups are small, so aggregations within them reuse the shuffle."""
        return self.partition(rows) if self.small else rows

    def attach(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join ``gather`` output to a lookup with one row per group, without reshuffling small groups."""
        if not self.small:
            return join_lookup(rows, lookup_df, self.keys)
        # Co-partition the lookup, or Spark reshuffles the rows to the lookup's partition count.
        return rows.join(
            self.partition(lookup_df) if self.n_tasks else lookup_df, list(self.keys)
        )

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if self.small:
            window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: value.over(window) for name, value in aggregates.items()}
            )
        agg_exprs = (value.alias(name) for name, value in aggregates.items())
        return self.attach(rows, rows.groupBy(*self.keys).agg(*agg_exprs))

    def with_position(
        self, rows: DataFrame, order_by: Order, output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        if self.small:
            return rows.withColumn(
                output_col, F.row_number().over(_ordered_window(self.keys, order_by))
            )
        counted = self.with_sums_before(rows, order_by, **{output_col: lit(1)})
        return counted.withColumn(output_col, (col(output_col) + 1).cast("int"))

    def with_tie_span(self, rows: DataFrame, column: str) -> DataFrame:
        """Add ``tie_start`` and ``tie_end``: the first and last position of a row's non-null value."""
        if self.small:
            window = _ordered_window(self.keys, [column])
            span = {
                "tie_start": rank().over(window),
                "tie_end": count("*").over(window),
            }
            return rows.withColumns(span)
        counts = rows.groupBy(*self.keys, column).count()
        spans = self.with_sums_before(counts, [column], below=col("count")).selectExpr(
            *self.keys, column, "below + 1 AS tie_start", "below + count AS tie_end"
        )
        return join_lookup(rows, spans, [*self.keys, column])

    def with_sums_before(
        self, rows: DataFrame, order_by: Order, **values: Column
    ) -> DataFrame:
        """Add each value's running sum over the group's preceding rows; 0 for the first row."""
        return self._with_running(rows, order_by, values, _RUNNING_SUM)

    def with_previous(
        self, rows: DataFrame, order_by: Order, **values: Column
    ) -> DataFrame:
        """Add the last non-null value of each expression from the group's preceding rows."""
        return self._with_running(rows, order_by, values, _LAST_NON_NULL)

    def _with_running(
        self,
        rows: DataFrame,
        order_by: Order,
        values: Mapping[str, Column],
        running_agg: "_Running",
    ) -> DataFrame:
        if self.small:
            window = _before(self.keys, order_by)
            return rows.withColumns(
                {name: running_agg.over(v, window) for name, v in values.items()}
            )

        # Range bounds are sampled, so checkpoint the slices before reading them twice.
        sliced = checkpoint_to_parquet(
            rows.repartitionByRange(*self.keys, *order_by)
            .sortWithinPartitions(*self.keys, *order_by)
            .withColumn("_slice", spark_partition_id())
            .withColumn("_row", monotonically_increasing_id())
        )
        slice_keys = [*self.keys, "_slice"]
        slice_window = _before(self.keys, ["_slice"])
        row_window = _before(slice_keys, ["_row"])
        prefix_agg = struct(
            *(running_agg.over(col(name), slice_window).alias(name) for name in values)
        )
        prefix_df = (
            sliced.groupBy(*slice_keys)
            .agg(
                *(
                    running_agg.of_slice(value).alias(name)
                    for name, value in values.items()
                )
            )
            .select(*slice_keys, prefix_agg.alias("_far"))
        )
        merged = {
            name: running_agg.merge(
                running_agg.over(value, row_window), col("_far")[name]
            )
            for name, value in values.items()
        }
        return (
            sliced.join(prefix_df, slice_keys)
            .withColumns(merged)
            .drop("_slice", "_row", "_far")
        )


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply a per-group transform, limiting the cost of slicing to oversized groups where possible."""
    groups = Groups.measure(rows, keys)
    if groups.small:
        return transform(rows, groups)
    small, large = replace(groups, small=True), groups
    oversized = _count_group_sizes(rows, keys).filter(
        col("count") > max_group_rows(rows.sparkSession)
    )
    hot_key_hashes = [row.key_hash for row in oversized.take(MAX_SINGLED_OUT + 1)]
    if len(hot_key_hashes) > MAX_SINGLED_OUT:
        return transform(rows, large)
    is_large = xxhash64(*keys).isin(hot_key_hashes)
    return transform(rows.filter(~is_large), small).unionByName(
        transform(rows.filter(is_large), large)
    )


def _count_group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(xxhash64(*keys).alias("key_hash")).count()


def _estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for ``spark.ranktide.rowsPerTask``; None if Spark's default suffices.

    Spark sizes tasks by compressed bytes, and the repetitive rows of a group take many times as
    much memory in sorts and hash tables.
    """
    n_required = math.ceil(n_rows / rows_per_task(spark))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        n_required
        if n_required > min(n_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


class _Running(NamedTuple):
    """A running aggregate: its window expression, per-slice partial aggregate and merge function."""

    over: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


_RUNNING_SUM = _Running(
    over=lambda value, window: coalesce(F.sum(value).over(window), lit(0)),
    of_slice=F.sum,
    merge=lambda local_sum, offset: local_sum + offset,
)
_LAST_NON_NULL = _Running(
    over=lambda value, window: last(value, ignorenulls=True).over(window),
    of_slice=lambda value: max_by(value, when(value.isNotNull(), col("_row"))),
    merge=coalesce,
)


def _ordered_window(keys: Order, order_by: Order) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _before(keys: Order, order_by: Order) -> WindowSpec:
    return _ordered_window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)


def top_n_per_group(
    rows: DataFrame, keys: Order, order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark limits each group to ``n`` rows before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(_ordered_window(keys, order_by))
    return rows.withColumn(output_col, row_number).filter(col(output_col) <= n)


def first_row_per_group(rows: DataFrame, keys: Order, order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order_by, 1, "_position").drop("_position")
