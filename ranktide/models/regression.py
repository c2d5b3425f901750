"""Per-search ridge regression of rank on views, likes, comments and age.

Each model needs only a few sufficient statistics, and its four normal equations are solved with
column expressions. All searches are therefore fitted in one aggregation, regardless of their
number or size.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, covar_pop, stddev_pop, when

from ranktide.functions.ranks import age_days, log_size
from ranktide.functions.statistics import is_non_constant
from ranktide.operators.entries import get_entries
from ranktide.schemas import COUNTERS, SEARCH_KEY

FEATURES = ("views", "likes", "comments", "age")
RIDGE_PENALTY = 1.0


def _solve_linear_system(
    df: DataFrame, equations: list[list[str]], unknowns: list[str]
) -> DataFrame:
    """Solve a positive definite system in every row by Gauss-Jordan elimination.

    Each equation is a list of SQL expressions: its coefficients followed by its right-hand side.
    """
    input_columns, size = df.columns, len(unknowns)
    indices = [(i, j) for i in range(size) for j in range(size + 1)]
    df = df.selectExpr(
        *input_columns, *(f"{equations[i][j]} AS m{i}{j}" for i, j in indices)
    )
    for p in range(size):
        scaled = [f"m{p}{j} / m{p}{p} AS m{p}{j}" for j in range(p + 1, size + 1)]
        reduced = [
            f"m{i}{j} - m{i}{p} * m{p}{j} / m{p}{p} AS m{i}{j}"
            for i, j in indices
            if i != p and j > p
        ]
        df = df.selectExpr(*input_columns, *scaled, *reduced)
    return df.selectExpr(
        *input_columns, *(f"m{i}{size} AS {name}" for i, name in enumerate(unknowns))
    )


def fit_rank_regressions(videos: DataFrame) -> DataFrame:
    """Regress rank on log features per search, returning standardised coefficients and R-squared."""
    values = (*map(col, COUNTERS), age_days())
    samples = (
        get_entries(videos, *COUNTERS, "time_published")
        .select(
            *SEARCH_KEY,
            "rank",
            *(log_size(v).alias(name) for name, v in zip(FEATURES, values)),
        )
        .dropna(subset=list(FEATURES))
    )
    variables = (*FEATURES, "rank")
    pairs = list(combinations(variables, 2))
    moments = samples.groupBy(*SEARCH_KEY).agg(
        count("*").alias("n"),
        *(
            when(is_non_constant(name), stddev_pop(name)).alias(f"sd_{name}")
            for name in variables
        ),
        *(covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs),
    )

    def build_corr_expr(a: str, b: str) -> str:
        """Return SQL for a correlation (0 if constant), adding the ridge penalty on the diagonal."""
        if a == b:
            return f"1 + {RIDGE_PENALTY}D / n"
        a, b = (a, b) if (a, b) in pairs else (b, a)
        return f"zeroifnull(try_divide(cov_{a}_{b}, sd_{a} * sd_{b}))"

    coefficients = [f"coef_{name}" for name in FEATURES]
    equations = [[build_corr_expr(a, b) for b in variables] for a in FEATURES]
    r2_expr = " + ".join(
        f"coef_{name} * ({build_corr_expr(name, 'rank')} + coef_{name} * {RIDGE_PENALTY}D / n)"
        for name in FEATURES
    )
    fitted = _solve_linear_system(
        moments.dropna(subset="sd_rank"), equations, coefficients
    )
    return fitted.selectExpr(*SEARCH_KEY, "n", *coefficients, f"{r2_expr} AS r2")
