"""Source and sink queries over a data directory. All writes go to the checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from ranktide.schemas import HIT_FIELDS, SEARCH_KEY
from ranktide.sources import landing
from ranktide.sources.archive import Archive
from ranktide.sources.datasets import read_dataset, restore_archive
from ranktide.storage import report, scratch_path


def search_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per result item of the landed search responses."""
    lines_df = read_dataset(spark, data_dir, "landed_lines")
    return landing.scan_search_pages(spark, lines_df, scratch_path(spark, "quarantine"))


def video_details_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per landed video lookup, with its description or statistics."""
    lines_df = read_dataset(spark, data_dir, "landed_lines")
    return landing.scan_video_details(
        spark, lines_df, scratch_path(spark, "quarantine")
    )


def landing_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, malformed and API error responses per landed file."""
    return landing.error_report(read_dataset(spark, data_dir, "landed_lines"))


def raw_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw hits as one CSV file per snapshot, and read the files back."""
    hits_df = read_dataset(spark, data_dir, "raw_hits")
    archive = Archive(spark, scratch_path(spark, "archive")).write(hits_df)
    records_df = archive.scan().records()
    return records_df.select(
        *SEARCH_KEY,
        col("date_extract").cast("date"),
        substring_index("object_key", "/", -1).alias("archive_name"),
        col("hit_seq").alias("record_no"),
        *HIT_FIELDS,
    )


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable files and return the records of all archived CSV files in order."""
    scan = restore_archive(spark, data_dir).scan()
    report(scan.unreadable(), scratch_path(spark, "reports"), "unreadable_files")
    return scan.records()
