"""Column expressions for formatting and parsing the archive's CSV records and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_csv,
    to_date,
    transform,
    when,
)

from ranktide.functions.values import parse_date
from ranktide.schemas import ARCHIVE_RECORD_SCHEMA

HEADER = ",".join(ARCHIVE_RECORD_SCHEMA.names)
DEFAULT_PREFIX = "search_extract"

# Escape quotes by doubling them, preserve whitespace, and treat empty fields as null.
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers ensure linear-time matching and avoid recursion on long inputs.
_FIELD_PATTERN = r'(?>(?:"[^"]*+")++|[^",\r\n]*+)'
_VALID_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ARCHIVE_RECORD_SCHEMA) - 1}}}\z"
)
_NEXT_RECORD_PATTERN = r'\G(?!\z)((?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))*+)(?:\r?\n|\z)'


def archive_name(date: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """Build the archive file name for a date, such as ``search_extract_2024-03-04.csv``."""
    return concat(lit(f"{prefix}_"), to_date(date).cast("string"), lit(".csv"))


def archive_date(name: Column | str) -> Column:
    """Parse the date suffix of a file name, returning null if it is missing or invalid."""
    return parse_date(regexp_extract(name, r"_(.{10})\.csv\z", 1))


def format_record() -> Column:
    """Serialize the row's archive fields as a CSV record, without a line ending."""
    fields = (
        col(name).cast("string").alias(name) for name in ARCHIVE_RECORD_SCHEMA.names
    )
    return to_csv(struct(*fields), _CSV_OPTIONS)


def split_records(content: Column | str) -> Column:
    """Split file content into CSV records at each unquoted LF or CRLF."""
    return regexp_extract_all(content, lit(_NEXT_RECORD_PATTERN), 1)


def is_well_formed(record: Column) -> Column:
    """Check that a record has the archive schema's field count and valid quoting."""
    return record.rlike(_VALID_RECORD_PATTERN)


def is_header(record: Column) -> Column:
    """Check whether a record exactly matches the archive header, allowing quoted names."""
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in ARCHIVE_RECORD_SCHEMA.names
    )
    return record.rlike(rf"\A{header_pattern}\z")


def _unquote_field(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return nullif(replace(unquoted, lit('""'), lit('"')), lit(""))


def parse_record(record: Column) -> Column:
    """Parse a well-formed CSV record into a struct of raw strings."""
    csv_parsed = from_csv(record, ARCHIVE_RECORD_SCHEMA.simpleString(), _CSV_OPTIONS)
    # Spark's parser drops NUL characters, so fall back to a regex for the rare record with one.
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    values = transform(fields, _unquote_field)
    regex_parsed = struct(
        *(values[i].alias(name) for i, name in enumerate(ARCHIVE_RECORD_SCHEMA.names))
    )
    return when(record.contains("\0"), regex_parsed).otherwise(csv_parsed)
