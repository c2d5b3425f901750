"""Split staged hits into channel dimension rows and fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from ranktide.schemas import CHANNELS_SCHEMA, SEARCH_KEY, VIDEOS_SCHEMA

LOAD_ORDER = ("date_extract", *SEARCH_KEY, "rank")


def distinct_channels(hits: DataFrame) -> DataFrame:
    """Return the distinct channel id and title pairs. A renamed channel has multiple rows."""
    return hits.select(*CHANNELS_SCHEMA.names).distinct()


def get_first_seen_channels(
    staged: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Like ``get_first_titles``, but also return each channel's earliest ``date_extract``."""
    first_title = min_by("channel_title", struct(*order_by)).alias("channel_title")
    return staged.groupBy("channel_id").agg(
        first_title, F.min("date_extract").alias("date_extract")
    )


def get_first_titles(
    staged: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return one row per channel with its first title in load order, even if that title is null."""
    return get_first_seen_channels(staged, order_by).drop("date_extract")


def find_new_channels(candidates: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the candidate channels that are not in the dimension."""
    return candidates.join(channels.select("channel_id"), "channel_id", "left_anti")


def project_facts(staged: DataFrame) -> DataFrame:
    """Select the fact table's columns. The channel title is stored in the dimension."""
    return staged.select(*VIDEOS_SCHEMA.names)
