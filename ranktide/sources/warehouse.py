"""The warehouse: a staging table, a channel dimension and a video fact table under one location."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ranktide.operators.checks import ensure_channel_key
from ranktide.schemas import (
    CHANNELS_SCHEMA,
    RUN_LOG_SCHEMA,
    STAGED_HITS_SCHEMA,
    VIDEOS_SCHEMA,
)
from ranktide.sources.table import Table
from ranktide.storage import record, report


class Warehouse:
    """The three tables at ``location`` and their run log. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.staging = Table(spark, f"{location}/staging", STAGED_HITS_SCHEMA)
        self.channels = Table(spark, f"{location}/channels", CHANNELS_SCHEMA)
        self.videos = Table(
            spark, f"{location}/videos", VIDEOS_SCHEMA, by="date_extract"
        )
        self.run_log = Table(spark, f"{location}/run_log", RUN_LOG_SCHEMA)

    @property
    def tables(self) -> dict[str, Table]:
        return {
            "staging": self.staging,
            "channels": self.channels,
            "videos": self.videos,
        }

    def set_up(self, reset: bool = False) -> "Warehouse":
        """Create any missing tables. If ``reset`` is true, drop and recreate existing ones."""
        for table in self.tables.values():
            if reset:
                table.drop()
            table.create()
        return self

    def start_from(self, channels_path: str, videos_path: str) -> "Warehouse":
        """Create the warehouse on top of two existing Parquet datasets, without copying them.

        Raises ``ConstraintError`` before creating anything if a channel ID is null or duplicated.
        """
        ensure_channel_key(
            self.spark.read.schema(CHANNELS_SCHEMA).parquet(channels_path)
        )
        self.channels.create_from(channels_path)
        self.videos.create_from(videos_path)
        return self

    def describe(self) -> DataFrame:
        """Return the name, current row count and column names of each existing table."""
        table_dfs = {
            name: table.read() for name, table in self.tables.items() if table.exists()
        }
        summaries = (
            df.agg(
                lit(name).alias("table_name"),
                count("*").alias("n_rows"),
                lit(",".join(sorted(df.columns))).alias("column_names"),
            )
            for name, df in table_dfs.items()
        )
        return reduce(DataFrame.union, summaries)

    def record(self, report_name: str, df: DataFrame) -> DataFrame:
        """Write a run's audit records, such as its input files, to ``reports/<report_name>``."""
        return record(df, f"{self.location}/reports", report_name)

    def report(self, report_name: str, df: DataFrame) -> DataFrame:
        """Record a run's issues, such as rejected snapshots, and log a warning if there are any."""
        return report(df, f"{self.location}/reports", report_name)
