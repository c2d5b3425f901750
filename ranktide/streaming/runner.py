"""Helpers for reading landing directories as streams and starting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ranktide.settings import overridden
from ranktide.sources.table import Table
from ranktide.storage import SharedPath, materialized

# State is unbounded without a watermark, so keep it on disk (RocksDB) unless the session overrides.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Stateful streams disable adaptive query execution, but merging their stored output is a batch job.
_AQE_CONFIG = {"spark.sql.adaptive.enabled": "true"}


def read_landing(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a landing directory of Parquet files, or a single Parquet file, as a stream."""
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, _, file_name = SharedPath(spark, path).uri.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval (such as ``"1 minute"``) for a streaming query.

    With no interval, the query processes all available data and stops, which suits a daily job.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. Interrupted batches are retried on restart."""
        spark = stream.sparkSession
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(lambda batch, _: process_batch(batch))
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        state_store_conf = {
            key: spark.conf.get(key, default) for key, default in STATE_DEFAULTS.items()
        }
        with overridden(spark, state_store_conf):
            return writer.start()

    def upsert(
        self, aggregate: DataFrame, table: Table, keys: tuple[str, ...]
    ) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregate by upserting changed rows."""

        def upsert_batch(batch: DataFrame) -> None:
            # Materialize the stateful batch; reading it twice would run its aggregation twice.
            with materialized(batch) as updates, overridden(
                batch.sparkSession, _AQE_CONFIG
            ):
                table.tidy()
                table.replace_keys(updates.select(*keys), updates)

        return self.start(aggregate, upsert_batch, mode="update")


def stream_table(
    table: Table, config: StreamConfig, columns: Sequence[str]
) -> tuple[DataFrame, StreamingQuery]:
    """Return a stream of ``columns`` from a table's committed rows, and the query that feeds it.

    A table's directories can't be streamed directly: they include uncommitted writes and omit the
    dataset the table was created from. Instead, a helper query watches the table's versions and
    copies the rows they add into the checkpoint directory of ``config``. Rewritten rows are emitted
    again, so the consumer must tolerate duplicates.
    """
    staging_dir = f"{config.checkpoint}/published"
    SharedPath(table.spark, staging_dir).make_folder()

    def copy_new_rows(versions: DataFrame) -> None:
        (min_version,) = versions.groupBy().min("number").first()
        table.written_since(min_version - 1).select(*columns).write.parquet(
            staging_dir, mode="append"
        )

    copy_query = StreamConfig(f"{config.checkpoint}/versions", config.every).start(
        table.version_numbers(), copy_new_rows
    )
    if not config.every:
        copy_query.awaitTermination()
    return (
        read_landing(
            table.spark, staging_dir, StructType([table.schema[c] for c in columns])
        ),
        copy_query,
    )
