"""Aggregate functions that safely handle constant and all-null groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def is_non_constant(column: Column | str) -> Column:
    """Check whether a group's values differ. Testing the variance is unreliable due to rounding."""
    return F.min(column) < F.max(column)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation of the non-null pairs, or null if either column is constant.

    Spark's ``corr`` raises an error on a constant column in ANSI mode.
    """
    both_vary = is_non_constant(when(isnotnull(y), col(x))) & is_non_constant(
        when(isnotnull(x), col(y))
    )
    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(both_vary, try_divide(regr_sxy(y, x), denominator))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if all values in the group are null."""
    return coalesce(F.sum(column), lit(0))
