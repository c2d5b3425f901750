"""Incrementally load snapshots into the warehouse as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ranktide.operators.joins import join_lookup
from ranktide.plans.loading import LoadMode, load_hits
from ranktide.schemas import HITS_SCHEMA, SNAPSHOT_KEY
from ranktide.sources.table import Table
from ranktide.sources.warehouse import Warehouse
from ranktide.streaming.runner import StreamConfig

QUARANTINED_HITS_SCHEMA = StructType(
    [*HITS_SCHEMA, StructField("reason", StringType())]
)


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table holding rejected snapshots' unmodified hits for repair and reingestion."""
    path = f"{warehouse.location}/quarantine"
    return Table(
        warehouse.spark, path, QUARANTINED_HITS_SCHEMA, by="date_extract"
    ).create()


def ingest_snapshots(
    hits: DataFrame, warehouse: Warehouse, config: StreamConfig
) -> StreamingQuery:
    """Load a stream of raw hits into the warehouse. Each file must contain complete snapshots.

    Loads are idempotent: a snapshot replaces its existing rows, so retried batches and redelivered
    snapshots create no duplicates. A new snapshot rewrites no existing data. Rejected snapshots are
    quarantined without failing the stream.
    """
    warehouse.set_up()
    quarantine = quarantine_table(warehouse)

    def load_batch(batch: DataFrame) -> None:
        warehouse.videos.tidy()
        quarantine.tidy()
        rejected = load_hits(warehouse, batch, LoadMode.REPLACE).rejected
        if not rejected.isEmpty():
            quarantine.replace_keys(
                rejected.select(*SNAPSHOT_KEY),
                join_lookup(batch, rejected, SNAPSHOT_KEY),
            )

    return config.start(hits.select(*HITS_SCHEMA.names), load_batch)
