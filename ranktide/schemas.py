"""Keys and declared schemas of every dataset that the library reads or writes.

A *search* is a query in a region, a *snapshot* is a search on one day, and a *hit* is one item of
a snapshot's result list. Non-null constraints are enforced when a table is written.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEARCH_KEY = ("search_query", "region_code")
SNAPSHOT_KEY = (*SEARCH_KEY, "date_extract")

# Cumulative counters that the API reports for a video, mapped to their storage types.
COUNTERS = {
    "view_count": LongType(),
    "like_count": IntegerType(),
    "comment_count": IntegerType(),
}

# Hit fields in archive column order, following the date column.
HIT_FIELDS = (
    "video_id",
    "title",
    "description",
    "view_count",
    "like_count",
    "comment_count",
    "time_published",
    "channel_id",
    "channel_title",
)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _required_fields(**types: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def _struct_field(name: str, *fields: StructField) -> StructField:
    return StructField(name, StructType(list(fields)))


def _items_field(*fields: StructField) -> StructField:
    return StructField("items", ArrayType(StructType(list(fields))))


_SEARCH_FIELDS = _required_fields(search_query=StringType(), region_code=StringType())
_SNAPSHOT_FIELDS = [*_SEARCH_FIELDS, *_required_fields(date_extract=DateType())]
_CALL_FIELDS = [
    *_required_fields(fetch_seq=LongType()),
    StructField("fetched_at", TimestampNTZType()),
]

SEARCH_REQUESTS_SCHEMA = StructType(
    [
        *_SEARCH_FIELDS,
        *_required_fields(max_results=IntegerType(), start_date=DateType()),
    ]
)

LANDED_LINES_SCHEMA = StructType(
    _required_fields(
        line_id=LongType(), feed=StringType(), file_name=StringType(), line=StringType()
    )
)

SEARCH_PAGES_SCHEMA = StructType(
    [
        *_CALL_FIELDS,
        *_SNAPSHOT_FIELDS,
        *_required_fields(page_no=IntegerType()),
        _struct_field(
            "response",
            *_string_fields("nextPageToken"),
            _items_field(
                _struct_field("id", *_string_fields("videoId")),
                _struct_field(
                    "snippet",
                    *_string_fields(
                        "title", "publishedAt", "channelId", "channelTitle"
                    ),
                ),
            ),
        ),
    ]
)

VIDEO_DETAILS_SCHEMA = StructType(
    [
        *_CALL_FIELDS,
        *_required_fields(
            date_extract=DateType(), video_id=StringType(), part=StringType()
        ),
        _struct_field(
            "response",
            _items_field(
                _struct_field("snippet", *_string_fields("description")),
                _struct_field(
                    "statistics",
                    *_string_fields("viewCount", "likeCount", "commentCount"),
                ),
            ),
        ),
    ]
)

HITS_SCHEMA = StructType(
    [
        *_SNAPSHOT_FIELDS,
        *_required_fields(hit_seq=IntegerType()),
        *_string_fields(*HIT_FIELDS),
    ]
)

RAW_HITS_SCHEMA = StructType(
    [*HITS_SCHEMA, *_required_fields(landed_at=TimestampNTZType())]
)

ARCHIVE_RECORD_SCHEMA = StructType(_string_fields("date_extract", *HIT_FIELDS))

ARCHIVE_FILES_SCHEMA = StructType(
    [
        *_required_fields(object_key=StringType()),
        *_SEARCH_FIELDS,
        *_required_fields(stored_at=TimestampNTZType(), body=StringType()),
    ]
)

CHANNELS_SCHEMA = StructType(
    [*_required_fields(channel_id=StringType()), *_string_fields("channel_title")]
)

VIDEOS_SCHEMA = StructType(
    [
        *_SNAPSHOT_FIELDS,
        *_required_fields(rank=IntegerType(), video_id=StringType()),
        *_string_fields("title", "description"),
        *(StructField(name, data_type) for name, data_type in COUNTERS.items()),
        StructField("time_published", TimestampNTZType()),
        *_required_fields(channel_id=StringType()),
    ]
)

STAGED_HITS_SCHEMA = StructType([*VIDEOS_SCHEMA, *_string_fields("channel_title")])

RUN_COUNT_COLUMNS = (
    "n_snapshots",
    "n_hits",
    "n_skipped",
    "n_rejected",
    "n_facts",
    "n_new_channels",
)
RUN_LOG_SCHEMA = StructType(
    [
        *_required_fields(logged_at=TimestampNTZType(), job=StringType()),
        StructField("date_extract", DateType()),
        *_required_fields(
            status=StringType(),
            **dict.fromkeys((*RUN_COUNT_COLUMNS, "n_channels"), LongType()),
        ),
    ]
)
