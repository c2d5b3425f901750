"""Facts deduplicated to one row per snapshot and video, the input to every report.

The fact table has no primary key, so loading a day twice creates duplicates. The rows for a video
in a snapshot are merged into an *entry* with their best rank and the maximum of each other column.
The result does not depend on row order or on how many times a row was loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.operators.groups import Groups
from ranktide.schemas import SNAPSHOT_KEY, VIDEOS_SCHEMA

ENTRY_KEY = (*SNAPSHOT_KEY, "video_id")
ATTRIBUTES = tuple(
    name for name in VIDEOS_SCHEMA.names if name not in (*ENTRY_KEY, "rank")
)


def get_entries(
    videos: DataFrame, *attributes: str, within: Groups | None = None
) -> DataFrame:
    """Return the deduplicated entries with their rank and the given attributes.

    The result is partitioned for downstream operations on the ``within`` groups, which default to
    snapshots.
    """
    groups = within or Groups.measure(videos, SNAPSHOT_KEY)
    # Put the group keys first so the rows are already in the order that downstream windows need.
    keys = dict.fromkeys((*groups.keys, "video_id", *SNAPSHOT_KEY))
    return (
        groups.gather(videos)
        .groupBy(*keys)
        .agg(
            F.min("rank").alias("rank"),
            *(F.max(name).alias(name) for name in attributes)
        )
    )
