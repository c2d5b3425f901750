"""Builders for small input tables. All content is synthetic test data."""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ranktide.schemas import ARCHIVE_RECORD_SCHEMA
from ranktide.sources.datasets import DATASET_SCHEMAS

DEFAULT_SEARCH = {"search_query": "cartoons", "region_code": "RU"}
NOON = datetime(2024, 3, 10, 12)
PUBLISHED_AT = "2023-05-01T22:30:00Z"


def day(day_number: int) -> date:
    return date(2024, 2, 29) + timedelta(days=day_number)


def make_hit(
    day_number: int, seq: int, video: str | None, channel: str | None = "c1", **fields
) -> dict:
    ids = {
        "date_extract": day(day_number),
        "hit_seq": seq,
        "video_id": video,
        "channel_id": channel,
    }
    return {
        **DEFAULT_SEARCH,
        **ids,
        "time_published": PUBLISHED_AT,
        "landed_at": NOON,
        **fields,
    }


def fact(day_number: int, rank: int, video: str, channel: str = "c1", **fields) -> dict:
    ids = {
        "date_extract": day(day_number),
        "rank": rank,
        "video_id": video,
        "channel_id": channel,
    }
    return {
        **DEFAULT_SEARCH,
        **ids,
        "view_count": 1,
        "like_count": 1,
        "comment_count": 1,
        **fields,
    }


def make_search_item(video: str | None, channel: str | None = "c1", **snippet) -> dict:
    fields = {
        "title": f"about {video}",
        "publishedAt": PUBLISHED_AT,
        "channelId": channel,
    }
    return {"id": {"videoId": video}, "snippet": {**fields, **snippet}}


def make_search_page(
    seq: int, page_number: int, items: list | None, token: str | None = "next", **fields
) -> dict:
    fetch_metadata = {
        "fetch_seq": seq,
        "fetched_at": NOON,
        "date_extract": day(1),
        "page_no": page_number,
    }
    return {
        **DEFAULT_SEARCH,
        **fetch_metadata,
        "response": {"nextPageToken": token, "items": items},
        **fields,
    }


def make_video_statistics(seq: int, video: str, views: str | None, **fields) -> dict:
    fetch_metadata = {
        "fetch_seq": seq,
        "fetched_at": NOON,
        "date_extract": day(1),
        "video_id": video,
    }
    response = {"items": [{"statistics": {"viewCount": views}}]}
    return {**fetch_metadata, "part": "statistics", "response": response, **fields}


def make_csv_body(hits: list[dict], line_ending: str = "\n") -> str:
    """Serialize hits to the archive CSV format using the standard library's CSV writer."""
    lines = []
    for values in [
        ARCHIVE_RECORD_SCHEMA.names,
        *([hit.get(name) for name in ARCHIVE_RECORD_SCHEMA.names] for hit in hits),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(values)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_ending)
    return "".join(lines)


def make_archive_file(key: str, body: str, **fields) -> dict:
    return {
        **DEFAULT_SEARCH,
        "object_key": key,
        "stored_at": NOON,
        "body": body,
        **fields,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DATASET_SCHEMAS[table_name].toNullable())
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), DATASET_SCHEMAS[table_name].toNullable()
    )


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in DATASET_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_landing_file(landing_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a new Parquet file in the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
