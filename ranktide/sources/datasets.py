"""Read a data directory with one Parquet dataset per input table, named ``<table>.parquet``.

A warehouse location can also be used as a data directory, so reports can run on loaded data.
"""

from pyspark.sql import DataFrame, SparkSession

from ranktide import schemas
from ranktide.sources.archive import Archive
from ranktide.sources.warehouse import Warehouse
from ranktide.storage import scratch_path

DATASET_SCHEMAS = {
    "search_requests": schemas.SEARCH_REQUESTS_SCHEMA,
    "landed_lines": schemas.LANDED_LINES_SCHEMA,
    "search_pages": schemas.SEARCH_PAGES_SCHEMA,
    "video_details": schemas.VIDEO_DETAILS_SCHEMA,
    "raw_hits": schemas.RAW_HITS_SCHEMA,
    "archive_files": schemas.ARCHIVE_FILES_SCHEMA,
    "staged_hits": schemas.STAGED_HITS_SCHEMA,
    "channels": schemas.CHANNELS_SCHEMA,
    "videos": schemas.VIDEOS_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    table = Warehouse(spark, data_dir).tables.get(name)
    if table and table.exists():
        return table.read()
    schema = DATASET_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(dataset_path(data_dir, name))
    # Spark moves partition columns to the end, so restore the declared column order.
    return df if df.columns == schema.names else df.select(*schema.names)


def restore_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Restore the data directory's ``archive_files`` dataset as CSV files in a new archive."""
    archive_files = read_dataset(spark, data_dir, "archive_files")
    return Archive(spark, scratch_path(spark, "archive")).restore(archive_files)
