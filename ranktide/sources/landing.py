"""Read raw search API responses from the landing zone: JSON Lines, one API call per line.

There are two feeds: ``search`` holds result pages and ``details`` holds video lookups. Lines may be
truncated, have an unexpected schema or contain API errors, so each is validated independently and
bad records never fail a job.
"""

import re
from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from ranktide.functions.responses import (
    LOOKUP_PARTS,
    STRICT_JSON_OPTIONS,
    is_json_object,
    item_count,
    lookup_fields,
)
from ranktide.operators.extract import page_items
from ranktide.period import ALL_DATES, Period
from ranktide.schemas import SEARCH_PAGES_SCHEMA, SNAPSHOT_KEY, VIDEO_DETAILS_SCHEMA
from ranktide.storage import SharedPath, checkpoint_to_parquet, report

FEED_SCHEMAS = {"search": SEARCH_PAGES_SCHEMA, "details": VIDEO_DETAILS_SCHEMA}

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CALL_OPTIONS = {
    **STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": "unfit",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}


def read_lines(
    spark: SparkSession, input_dir: str, feed: str, period: Period = ALL_DATES
) -> DataFrame:
    """Read a directory of one feed's JSON Lines files into the ``landed_lines`` schema.

    Lines that cannot belong to ``period`` are filtered out before parsing. If a file's relative
    path contains its landing date, files that landed before the period are pruned without being
    opened. Later files are scanned for the period's dates to pick up late-arriving records; their
    malformed lines are left to the run for their own date.
    """
    lines_df = spark.read.text(input_dir, recursiveFileLookup=True)
    line = col("value")
    if period != ALL_DATES:
        depth = SharedPath(spark, input_dir).uri.count("/") + 1
        path_date_pattern = rf"\A(?:[^/]*/){{{depth}}}.*({_DATE_PATTERN})"
        landing_date = regexp_extract(
            "_metadata.file_path", path_date_pattern, 1
        ).try_cast("date")
        date_matches = regexp_extract_all(
            line, lit(rf'"date_extract"\s*:\s*"({_DATE_PATTERN})"')
        )
        json_date = get_json_object(line, "$.date_extract").try_cast("date")
        is_period_file = landing_date.isNull() | Period(last=period.last).covers(
            landing_date - 1
        )
        is_candidate = when(
            size(date_matches) > 0,
            exists(date_matches, lambda day: period.covers(day.try_cast("date"))),
        ).otherwise(is_period_file | period.covers(json_date))
        lines_df = lines_df.filter(
            landing_date.isNull() | Period(period.first).covers(landing_date)
        )
        lines_df = lines_df.filter(coalesce(is_candidate, is_period_file))
    return lines_df.select(
        monotonically_increasing_id().alias("line_id"),
        lit(feed).alias("feed"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
    )


def _with_parsed_call(
    lines_df: DataFrame, schema: StructType | str, options: dict[str, str]
) -> DataFrame:
    """Add the parsed ``call`` struct and a ``complete`` flag for well-formed JSON objects."""
    line = col("line")
    parsed = struct(
        from_json(line, schema, options).alias("call"),
        is_json_object(line).alias("complete"),
    )
    # The generator blocks predicate pushdown, so each line is parsed only once.
    return lines_df.select("*", inline(array(parsed)))


def _failure_reason() -> Column:
    return (
        when(col("line").rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(~col("complete"), "malformed")
        .when(isnotnull("call.response.error"), "service_error")
        .when(isnull("call.response"), "no_response")
    )


def error_report(lines_df: DataFrame) -> DataFrame:
    """Count lines per file and status, with the API error code for failed calls."""
    error_payload = from_json(
        "line", "response struct<error: struct<code: int>>", STRICT_JSON_OPTIONS
    )
    error_code = when(
        col("status") == "service_error", error_payload.response.error.code
    )
    return (
        _with_parsed_call(
            lines_df, "response struct<error: string>", STRICT_JSON_OPTIONS
        )
        .withColumn("status", _failure_reason().otherwise("ok"))
        .withColumn("error_code", zeroifnull(error_code))
        .groupBy("feed", "file_name", "status", "error_code")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def _any_string_field_matches(
    value: Column, data_type: DataType, predicate: Callable[[Column], Column]
) -> Column:
    """Check recursively whether any string field of ``data_type`` satisfies ``predicate``."""
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _any_string_field_matches(value[field.name], field.dataType, predicate)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _any_string_field_matches(
                element, data_type.elementType, predicate
            ),
        )
    return predicate(value) if isinstance(data_type, StringType) else lit(False)


def _has_nested_json_in_string_field(schema: StructType) -> Column:
    """Check whether a string field holds an object or array, which Spark coerces to JSON text.

    Such values start with ``{`` or ``[``, so only those lines are re-parsed to check the type.
    """
    variant_schema = re.sub(r":string\b", ":variant", schema.simpleString())
    reparsed = array(from_json("line", variant_schema, STRICT_JSON_OPTIONS))

    def is_object_or_array(value: Column) -> Column:
        return schema_of_variant(value).rlike(r"\A(OBJECT|ARRAY)")

    return when(
        _any_string_field_matches(
            col("call"), schema, lambda text: text.substr(1, 1).isin("{", "[")
        ),
        exists(
            reparsed,
            lambda call: _any_string_field_matches(call, schema, is_object_or_array),
        ),
    )


def parse_calls(
    lines_df: DataFrame, feed: str, run_date: date | None = None
) -> DataFrame:
    """Parse a feed's lines into a typed ``call``, with a rejection ``reason`` for invalid lines.

    A line missing ``date_extract`` is valid only if ``run_date`` is provided as the default.
    """
    schema = FEED_SCHEMAS[feed]
    envelope_fields = [field for field in schema if field.name != "response"]
    response_schema = StructType(
        [*schema["response"].dataType, StructField("error", StringType())]
    )
    call_schema = StructType(
        [
            *envelope_fields,
            StructField("response", response_schema),
            StructField("unfit", StringType()),
        ]
    )
    has_type_mismatch = isnotnull("call.unfit") | _has_nested_json_in_string_field(
        schema
    )
    reason = _failure_reason().when(has_type_mismatch, "wrong_type")
    for field in envelope_fields:
        if not field.nullable:
            reason = reason.when(isnull(f"call.{field.name}"), f"missing_{field.name}")
    parsed_df = _with_parsed_call(
        lines_df.filter(col("feed") == feed), call_schema, _CALL_OPTIONS
    )
    if run_date:
        extract_date = coalesce("call.date_extract", lit(run_date))
        parsed_df = parsed_df.withColumn(
            "call", col("call").withField("date_extract", extract_date)
        )
    return parsed_df.withColumn("reason", reason)


def usable_calls(
    spark: SparkSession,
    source: DataFrame | str,
    feed: str,
    quarantine_dir: str,
    run_date: date | None = None,
) -> DataFrame:
    """Return a feed's successful calls from landed lines or a directory of JSON Lines files.

    Invalid lines are written to ``quarantine_dir`` with their raw text and rejection reason.
    """
    lines_df = read_lines(spark, source, feed) if isinstance(source, str) else source
    is_invalid = isnotnull("reason")
    parsed_df = checkpoint_to_parquet(
        parse_calls(lines_df, feed, run_date).withColumn(
            "line", when(is_invalid, col("line"))
        )
    )
    invalid_df = parsed_df.filter(is_invalid).select(
        "line_id", "file_name", "line", "reason"
    )
    report(invalid_df, quarantine_dir, f"unusable_{feed}_lines")
    return (
        parsed_df.filter(~is_invalid)
        .select("line_id", *(f"call.{name}" for name in FEED_SCHEMAS[feed].names))
        .withColumn("response", col("response").dropFields("error"))
    )


def scan_search_pages(
    spark: SparkSession, source: DataFrame | str, quarantine_dir: str
) -> DataFrame:
    """Return one row per result item of each valid landed search page."""
    pages_df = usable_calls(spark, source, "search", quarantine_dir)
    items_df = page_items(
        pages_df.withColumn("next_page_token", col("response.nextPageToken"))
    )
    return items_df.select(
        "line_id",
        "item_pos",
        "fetch_seq",
        *SNAPSHOT_KEY,
        "page_no",
        "next_page_token",
        "video_id",
        "title",
        "time_published",
        "channel_id",
        "channel_title",
    )


def scan_video_details(
    spark: SparkSession, source: DataFrame | str, quarantine_dir: str
) -> DataFrame:
    """Return one row per valid landed video lookup, with the fields of its first item."""
    return (
        usable_calls(spark, source, "details", quarantine_dir)
        .withColumns({"n_items": item_count(), **lookup_fields(*LOOKUP_PARTS)})
        .drop("fetched_at", "response")
    )
