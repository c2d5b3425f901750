"""Strict parsers for the API's string values. Invalid values become null.

Results are independent of ANSI mode and the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, substring_index, timestamp_add, when
from pyspark.sql.types import DataType

# Accepted formats. Spreadsheet tools append ".0" to counters when they re-save an archive file.
COUNTER_FORMAT = r"\A[0-9]+(?:\.0)?\z"
DATE_FORMAT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_FORMAT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def parse_counter(text: Column, data_type: DataType) -> Column:
    """Parse a counter of ASCII digits as ``data_type``; null if invalid or out of range."""
    return when(
        text.rlike(COUNTER_FORMAT), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return when(text.rlike(DATE_FORMAT), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` timestamp without time zone conversion; null if invalid."""
    return when(text.rlike(TIME_FORMAT), text.try_cast("timestamp_ntz"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift values in a DST gap."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
