"""Column expressions and thresholds for ranked videos."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, log1p, when

TOP_N = 100
TOP_TEN = 10
WEEK_DAYS = 7

# The inclusive upper bound of each rank band, and the label for ranks beyond the last bound.
RANK_BANDS = {"1-10": 10, "11-50": 50, "51-100": 100}
DEEPEST_BAND = "101+"


def rank_band(rank_column: str = "rank") -> Column:
    """Bucket a rank into its band. A null rank (an unranked video) maps to ``absent``."""
    rank = col(rank_column)
    band = when(rank.isNull(), "absent")
    for label, upper_bound in RANK_BANDS.items():
        band = band.when(rank <= upper_bound, label)
    return band.otherwise(DEEPEST_BAND)


def age_days() -> Column:
    """Return calendar days from publication to the snapshot date; negative if published later."""
    return datediff("date_extract", col("time_published").cast("date"))


def log_size(value: Column) -> Column:
    """Return ``ln(1 + value)``, clamping negative inputs to 0 and preserving nulls."""
    return log1p(when(value < 0, 0).otherwise(value))
