"""Column expressions for the search API's JSON responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    xxhash64,
)

# The JSON path of each hit column within a search result item or a video lookup item.
RESULT_FIELDS = {
    "video_id": ("id", "videoId"),
    "title": ("snippet", "title"),
    "time_published": ("snippet", "publishedAt"),
    "channel_id": ("snippet", "channelId"),
    "channel_title": ("snippet", "channelTitle"),
}
LOOKUP_FIELDS = {
    "description": ("snippet", "description"),
    "view_count": ("statistics", "viewCount"),
    "like_count": ("statistics", "likeCount"),
    "comment_count": ("statistics", "commentCount"),
}
LOOKUP_PARTS = ("snippet", "statistics")

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def first_item() -> Column:
    """Return the first response item, or null if the call failed or returned no items."""
    return get("response.items", 0)


def item_count() -> Column:
    """Return the number of response items, or 0 if the response or its item list is null."""
    return coalesce(array_size("response.items"), lit(0))


def result_fields(item: Column) -> list[Column]:
    """Extract the hit columns from a search result item. Missing fields are null."""
    return [
        item[part][field].alias(name) for name, (part, field) in RESULT_FIELDS.items()
    ]


def lookup_fields(*parts: str) -> dict[str, Column]:
    """Extract the fields in ``parts`` from a lookup's first item. Missing fields are null."""
    item = first_item()
    return {
        name: item[part][field]
        for name, (part, field) in LOOKUP_FIELDS.items()
        if part in parts
    }


def has_video_id(id_column: str = "video_id") -> Column:
    """Check that a hit has a non-null, non-empty video id to look up."""
    return isnotnull(id_column) & (col(id_column) != "")


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the string is
    wrapped in an object ending in a checksum field, which the parser only reaches if there is none.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"text":'), text, lit(',"seal":'), checksum.cast("string"), lit("}")
    )
    parsed_checksum = from_json(wrapped, "seal bigint", STRICT_JSON_OPTIONS)["seal"]
    return text.rlike(r"\A[ \t\r\n]*\{") & parsed_checksum.eqNullSafe(checksum)
