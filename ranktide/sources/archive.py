"""The raw archive: one CSV file of uncleaned hits per snapshot.

Files have no rank column, so record order is significant. They also omit the search key, and
queries are not safe to use as filenames, so an index table maps each file to its search::

    <archive>/files/<date>/<search id>_search_extract_<date>.csv
    <archive>/index/
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    desc,
    format_string,
    length,
    lit,
    localtimestamp,
    sha2,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ranktide.functions import records as csv
from ranktide.operators.groups import Groups, first_row_per_group
from ranktide.period import ALL_DATES, Period
from ranktide.schemas import ARCHIVE_FILES_SCHEMA, HITS_SCHEMA, SEARCH_KEY, SNAPSHOT_KEY
from ranktide.sources.csv_scan import CsvScan, file_key, scan_csv_files
from ranktide.sources.files import write_files
from ranktide.sources.table import Table

INDEX_SCHEMA = StructType(
    [
        *(field for field in ARCHIVE_FILES_SCHEMA if field.name != "body"),
        StructField("file", StringType(), nullable=False),
        StructField("n_bytes", LongType(), nullable=False),
    ]
)
UNDATED = "undated"


def _hash_columns(*columns: str) -> Column:
    """Hash string columns into a filename-safe 128-bit identifier."""
    length_prefixed = concat_ws(":", *map(length, columns), *columns)
    return sha2(length_prefixed, 256).substr(1, 32)


class Archive:
    """An indexed CSV archive, written by the daily load and read during replay."""

    def __init__(
        self, spark: SparkSession, location: str, prefix: str = csv.DEFAULT_PREFIX
    ):
        self.spark = spark
        self.prefix = prefix
        self.folder = f"{location}/files"
        self.index = Table(spark, f"{location}/index", INDEX_SCHEMA)

    def write(self, hits: DataFrame) -> "Archive":
        """Archive each snapshot's distinct hits in arrival order, overwriting any existing file."""
        hits = hits.select(*HITS_SCHEMA.names)
        search_id = _hash_columns(*SEARCH_KEY)
        file_name = csv.archive_name("date_extract", self.prefix)
        day = col("date_extract").cast("string")
        snapshots = Groups.measure(hits, SNAPSHOT_KEY)
        lines = (
            snapshots.partition(snapshots.gather(hits).distinct())
            .sortWithinPartitions(*SNAPSHOT_KEY, "hit_seq")
            .select(
                *SNAPSHOT_KEY,
                concat(day, lit("/"), search_id, lit("_"), file_name).alias("file"),
                concat(csv.format_record(), lit("\n")).alias("text"),
            )
        )
        index_columns = {
            "object_key": concat_ws("/", search_id, file_name),
            "stored_at": convert_timezone(None, lit("UTC"), localtimestamp()),
        }
        written_files = write_files(lines, self.folder, header=f"{csv.HEADER}\n")
        self.index.create().append(written_files.withColumns(index_columns))
        return self

    def restore(self, archive_files: DataFrame) -> "Archive":
        """Restore files to the archive from ``archive_files`` rows, byte for byte."""
        day = coalesce(csv.archive_date("object_key").cast("string"), lit(UNDATED))
        relative_path = format_string(
            "%s/%s_%s.csv", day, _hash_columns("object_key"), day
        )
        file_contents = archive_files.withColumn(
            "file", relative_path
        ).withColumnRenamed("body", "text")
        self.index.create().append(write_files(file_contents, self.folder))
        return self

    def files(self, period: Period = ALL_DATES) -> DataFrame:
        """List files whose filename date is in ``period``, with search key and ``file_date``."""
        index_entries = self.index.read().withColumn(
            "file_date", csv.archive_date("object_key")
        )
        return first_row_per_group(
            period.of(index_entries, "file_date"), ["file"], [desc("stored_at")]
        )

    def locate(self, search_query: str, region_code: str, day: date) -> str | None:
        """Return the path of a snapshot's latest file, or None if it has not been archived."""
        matches_search = (col("search_query") == search_query) & (
            col("region_code") == region_code
        )
        latest = (
            self.files(Period(day, day))
            .filter(matches_search)
            .orderBy(desc("stored_at"))
            .first()
        )
        return f"{self.folder}/{latest.file}" if latest else None

    def scan(
        self, period: Period = ALL_DATES, files: DataFrame | None = None
    ) -> CsvScan:
        """Read a period's files, or only the given subset of ``files(period)``."""
        manifest = self.files(period) if files is None else files
        return scan_csv_files(manifest, lambda day: f"{self.folder}/{day or UNDATED}")


class FlatArchive:
    """A flat directory of one search's ``<prefix>_<date>.csv`` files, read like an ``Archive``."""

    def __init__(
        self, spark: SparkSession, folder: str, search_query: str, region_code: str
    ):
        self.spark = spark
        self.folder = folder
        self.search = {"search_query": search_query, "region_code": region_code}

    def files(self, period: Period = ALL_DATES) -> DataFrame:
        """List files in the directory whose filename date is in ``period``."""
        listing = self.spark.read.load(
            self.folder, "binaryFile", pathGlobFilter="*.csv"
        )
        files = listing.select(
            col("_metadata.file_name").alias("object_key"),
            *(lit(value).alias(name) for name, value in self.search.items()),
            col("modificationTime").cast("timestamp_ntz").alias("stored_at"),
            file_key(),
            col("length").alias("n_bytes"),
            csv.archive_date("_metadata.file_name").alias("file_date"),
        )
        return period.of(files, "file_date")

    def scan(
        self, period: Period = ALL_DATES, files: DataFrame | None = None
    ) -> CsvScan:
        """Read a period's files, or only the given subset of ``files(period)``."""
        return scan_csv_files(
            self.files(period) if files is None else files, lambda _: self.folder
        )
