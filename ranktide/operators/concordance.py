"""Kendall's rank correlation per group, computed without materialising the pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, shiftright

from ranktide.operators.groups import Groups

DIGIT_BITS = 3
BASE = 2**DIGIT_BITS


def _count_discordant_pairs(points: DataFrame, groups: Groups) -> DataFrame:
    """Count the pairs that ``x`` and ``y`` order oppositely, with one sort per digit of ``x``.

    Two distinct values of ``x`` share a prefix up to the first digit position (level) where they
    differ. With the points of each level and prefix sorted by ``y``, every inversion (a greater
    digit before a smaller one) is a discordant pair, and each such pair is counted exactly once.
    """
    max_level = f"int((length(bin(greatest)) - 1) / {DIGIT_BITS})"
    levels = (
        groups.with_totals(points, greatest=F.max("x"))
        .withColumn("level", expr(f"explode(sequence(0, {max_level}))"))
        .withColumn("leading", expr(f"shiftright(x, level * {DIGIT_BITS})"))
        .select(
            *groups.keys,
            "level",
            "y",
            shiftright("leading", DIGIT_BITS).alias("prefix"),
            (col("leading") % BASE).alias("digit"),
        )
    )
    greater_flags = {
        f"above_{digit}": expr(f"int(digit > {digit})") for digit in range(BASE)
    }
    running_counts = groups.split_by("level", "prefix").with_sums_before(
        levels, ["y", "digit"], **greater_flags
    )
    n_inversions = get(array(*greater_flags), "digit")
    return running_counts.groupBy(*groups.keys).agg(
        F.sum(n_inversions).alias("n_discordant")
    )


def _count_tied_pairs(points: DataFrame, groups: Groups) -> DataFrame:
    """Count each group's rows and its pairs tied in ``x``, in ``y`` and in both."""
    tie_keys = expr(
        "stack(3, 'x', x, 0, 'y', 0, y, 'both', x, y) AS (side, tie_x, tie_y)"
    )
    stacked = points.select(*groups.keys, tie_keys)
    ties = stacked.groupBy(*stacked.columns).count()
    return ties.groupBy(*groups.keys).agg(
        expr("sum(count) FILTER (WHERE side = 'both') AS n"),
        *(
            expr(
                f"sum(count * (count - 1) DIV 2) FILTER (WHERE side = '{side}') AS tied_{side}"
            )
            for side in ("x", "y", "both")
        ),
    )


def kendall_tau(df: DataFrame, groups: Groups, x: str, y: str) -> DataFrame:
    """Compute ``n_concordant``, ``n_discordant`` and ``kendall_tau`` (tau-b) for two rank columns.

    Rows with a null rank are excluded. The correlation is null if all pairs tie in either column.
    """
    points = df.selectExpr(*groups.keys, f"{x} AS x", f"{y} AS y").dropna(
        subset=["x", "y"]
    )
    return (
        _count_tied_pairs(points, groups)
        .join(_count_discordant_pairs(points, groups), list(groups.keys))
        .withColumn("n_pairs", expr("n * (n - 1) DIV 2"))
        .withColumn(
            "n_concordant", expr("n_pairs - tied_x - tied_y + tied_both - n_discordant")
        )
        .selectExpr(
            *groups.keys,
            "n_concordant",
            "n_discordant",
            """try_divide(
                n_concordant - n_discordant, sqrt(double(n_pairs - tied_x) * (n_pairs - tied_y))
            ) AS kendall_tau""",
        )
    )
