"""Session configuration accessors and a context manager for temporary Spark config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.ranktide.maxGroupRows"
ROWS_PER_TASK = "spark.ranktide.rowsPerTask"
MAX_WHOLE_FILE_BYTES = "spark.ranktide.maxWholeFileBytes"
TABLE_BUCKETS = "spark.ranktide.tableBuckets"
JDBC_URL = "spark.ranktide.jdbcUrl"
SHARED_LOCAL_PATHS = "spark.ranktide.sharedLocalPaths"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key in a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the limit on average rows per task when processing whole snapshots or searches."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the size limit for reading an archive file whole; larger files are read by line."""
    return int(spark.conf.get(MAX_WHOLE_FILE_BYTES, str(64 * 2**20)))


def table_buckets(spark: SparkSession) -> int:
    """Return the number of search-key buckets in streaming tables. It cannot be changed later."""
    return int(spark.conf.get(TABLE_BUCKETS, "16"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's JVM and disk."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on the driver's host and can access its disk."""
    return spark.conf.get("spark.master").partition("[")[0] in (
        "local",
        "local-cluster",
    )


def local_paths_are_shared(spark: SparkSession) -> bool:
    """Return whether ``file:`` paths are configured as a mount shared by all cluster nodes."""
    return spark.conf.get(SHARED_LOCAL_PATHS, "false").lower() == "true"


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
