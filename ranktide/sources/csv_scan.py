"""Strict reader for archived CSV files that preserves record order.

Spark's CSV source silently repairs malformed quoting, skips blank records and rewrites line breaks
in quoted fields, any of which would shift ranks or alter text. Files are therefore read as text,
split into records and validated first, so only well-formed records reach the CSV parser. Each file
is accepted or rejected as a whole.
"""

from codecs import BOM_UTF8
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    forall,
    get,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from ranktide.functions import records as csv
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.schemas import SEARCH_KEY
from ranktide.settings import max_whole_file_bytes
from ranktide.storage import SharedPath

_FILE_METADATA_COLUMNS = ("object_key", *SEARCH_KEY, "file_date")


@dataclass(frozen=True)
class CsvScan:
    """Scan result with one row per parsed ``record`` and one per file with an error (``fault``)."""

    rows: DataFrame

    def records(self) -> DataFrame:
        """Return records from readable files as string columns, with a zero-based ``hit_seq``."""
        return self.rows.filter("hit_seq IS NOT NULL").select(
            "object_key", "hit_seq", *SEARCH_KEY, "file_date", "record.*"
        )

    def unreadable(self) -> DataFrame:
        """Return files that do not match the archive format, with the ``reason``."""
        return self.rows.filter("fault IS NOT NULL").selectExpr(
            "object_key", "fault AS reason"
        )


def file_key() -> Column:
    """Return the parent directory and name of each row's source file."""
    return substring_index("_metadata.file_path", "/", -2).alias("file")


def scan_csv_files(
    manifest: DataFrame, resolve_folder: Callable[[date | None], str]
) -> CsvScan:
    """Read each file in ``manifest`` from its date's folder. Files for other dates are not opened."""
    spark = manifest.sparkSession
    # A file containing only a byte-order mark yields no lines, so it is always read whole.
    size_limit = max(max_whole_file_bytes(spark), len(BOM_UTF8))
    max_size_by_date = dict(manifest.groupBy("file_date").max("n_bytes").collect())
    folders = [
        path
        for path in set(map(resolve_folder, max_size_by_date))
        if SharedPath(spark, path).exists()
    ]
    file_metadata = manifest.select("file", *_FILE_METADATA_COLUMNS)

    def read_files(file_format: str = "text", **options) -> DataFrame:
        day = csv.archive_date("_metadata.file_name")
        files = spark.read.load(folders, file_format, pathGlobFilter="*.csv", **options)
        return files.filter(
            day.isin(list(max_size_by_date))
            | (day.isNull() & lit(None in max_size_by_date))
        )

    has_large_files = max(max_size_by_date.values(), default=0) > size_limit
    is_large = lit(has_large_files) & (col("_metadata.file_size") > size_limit)
    file_contents = (
        read_files(wholetext=True).filter(~is_large).select(file_key(), "value")
    )
    raw_records = _split_file_records(
        join_lookup(file_contents, file_metadata, ["file"])
    )
    if has_large_files:
        large_file_records = _assemble_multiline_records(
            read_files(lineSep="\n").filter(is_large), file_metadata
        )
        raw_records = raw_records.unionByName(
            join_lookup(large_file_records, file_metadata, ["file"]).drop("file")
        )
    # The generator blocks predicate pushdown, so each record is parsed once however it is used.
    parsed = raw_records.withColumn(
        "record", explode(array(csv.parse_record(col("record"))))
    )
    missing_files = file_metadata.join(
        read_files("binaryFile").select(file_key()), "file", "left_anti"
    ).drop("file")
    missing_file_errors = missing_files.withColumn("fault", lit("missing or empty"))
    return CsvScan(parsed.unionByName(missing_file_errors, allowMissingColumns=True))


def _parse_error_reason(has_header: Column, all_well_formed: Column) -> Column:
    return when(~has_header, "unexpected header").when(
        ~all_well_formed, "malformed record"
    )


def _split_file_records(file_contents: DataFrame) -> DataFrame:
    """Split whole-file contents into records without a shuffle."""
    records = col("records")
    error_reason = _parse_error_reason(
        csv.is_header(get(records, 0)), forall(records, csv.is_well_formed)
    )
    data_records = when(isnull("fault"), F.slice(records, 2, size(records)))
    return (
        file_contents.select(
            *_FILE_METADATA_COLUMNS, csv.split_records("value").alias("records")
        )
        .withColumn("fault", error_reason)
        .select(
            *_FILE_METADATA_COLUMNS,
            "fault",
            posexplode_outer(data_records).alias("hit_seq", "record")
        )
    )


def _assemble_multiline_records(
    lines: DataFrame, selected_files: DataFrame
) -> DataFrame:
    """Assemble records from lines read in parallel, for files too large to read whole.

    A line break ends a record if an even number of quotes precede it in the file. The line reader
    strips any byte-order mark and trailing newline; both are inferred from the file size so that
    validation gives the same result as a whole-file read.
    """
    file_groups = Groups(("file",), small=False)
    order_by = ["split_start", "line_no"]
    lines = lines.select(
        file_key(),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_no"),
        regexp_count("value", lit('"')).alias("n_quotes"),
        "_metadata.file_size",
        "value",
    )
    lines = join_lookup(lines, selected_files, ["file"], "left_semi")
    lines = file_groups.with_sums_before(lines, order_by, quotes_before=col("n_quotes"))
    ends_record = expr("int((quotes_before + n_quotes) % 2 = 0)")
    record_text = array_join(
        sort_array(collect_list(struct(*order_by, "value")))["value"], "\n"
    )
    records = (
        file_groups.with_sums_before(lines, order_by, record_no=ends_record)
        .groupBy("file", "file_size", "record_no")
        .agg(record_text.alias("raw"))
        .withColumn("record", regexp_replace("raw", r"\r\z", ""))
    )
    record = col("record")
    is_first = col("record_no") == 0
    size_diff = F.sum(octet_length("raw") + 1) - F.max("file_size")
    ends_in_cr = (size_diff == 1) & max_by(col("raw").endswith("\r"), "record_no")
    is_header_intact = (size_diff >= 0) & ~(ends_in_cr & (count("*") == 1))
    error_reason = _parse_error_reason(
        bool_or(is_first & csv.is_header(record)) & is_header_intact,
        bool_and(csv.is_well_formed(record)) & ~ends_in_cr,
    )
    # Keep the header row, with a null record, as a placeholder for the file.
    return (
        file_groups.with_totals(records, fault=error_reason)
        .filter(is_first | isnull("fault"))
        .select(
            "file",
            "fault",
            when(~is_first, col("record_no") - 1).cast("int").alias("hit_seq"),
            when(~is_first, record).alias("record"),
        )
    )
