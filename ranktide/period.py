"""Date ranges for job runs, and helpers for finding the dates in a DataFrame."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. An omitted end is unbounded."""

    first: date | None = None
    last: date | None = None

    def __contains__(self, day: date | None) -> bool:
        """Return whether a date is in the period. None matches only a fully unbounded period."""
        if day is None:
            return self.first is None and self.last is None
        return (self.first or date.min) <= day <= (self.last or date.max)

    def covers(self, date_col: Column) -> Column:
        """Build the date range predicate; null for a null date unless the period is fully unbounded."""
        start_condition = date_col >= self.first if self.first else lit(True)
        return start_condition & (date_col <= self.last if self.last else lit(True))

    def of(self, df: DataFrame, date_col: Column | str = "date_extract") -> DataFrame:
        """Filter to the rows whose date is in the period."""
        return df.filter(
            self.covers(col(date_col) if isinstance(date_col, str) else date_col)
        )


ALL_DATES = Period()


def distinct_dates(df: DataFrame, date_col: str = "date_extract") -> list[date]:
    """Return the sorted distinct dates for partition pruning. There are few enough to collect."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def latest_date(df: DataFrame, date_col: str = "date_extract") -> date | None:
    """Return the latest date, or None if there are no rows."""
    return df.agg(F.max(date_col)).first()[0]
