import csv
from pathlib import Path
from random import Random

import pytest

from ranktide.period import Period
from ranktide.plans.daily import run_daily_load
from ranktide.plans.loading import LoadMode
from ranktide.plans.replay import backfill_archive, replay_archive
from ranktide.schemas import ARCHIVE_RECORD_SCHEMA, HIT_FIELDS
from ranktide.settings import MAX_WHOLE_FILE_BYTES, overridden
from ranktide.sources.archive import Archive, FlatArchive
from ranktide.sources.warehouse import Warehouse
from tests.comparison import assert_rows
from tests.rows import (
    NOON,
    make_archive_file,
    make_csv_body,
    day,
    fact,
    make_df,
    make_hit,
    make_search_item,
    make_search_page,
    make_video_statistics,
)

# Synthetic tokens that CSV readers and writers often mishandle.
CSV_EDGE_CASE_TOKENS = [
    *'",\n\r\\ \t#;\x00\x1a\ufeff\u2028',
    "\r\n",
    '""',
    "NA",
    "null",
    "ё",
    "🎈",
]


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "the archive"))


@pytest.fixture(params=["whole", "by lines"])
def either_reader(spark, request):
    line_reader_conf = {
        MAX_WHOLE_FILE_BYTES: "0",
        "spark.sql.files.maxPartitionBytes": "9000",
    }
    with overridden(spark, line_reader_conf if request.param == "by lines" else {}):
        yield


def make_fuzzed_hits(count: int) -> list[dict]:
    rng = Random(1)

    def make_random_fields() -> dict:
        return {
            name: "".join(rng.choices(CSV_EDGE_CASE_TOKENS, k=rng.randrange(5)))
            for name in HIT_FIELDS
        }

    long_text = {"description": 'a "long"\r\ntext, ' * 3000}
    return [make_hit(1, seq, "v") | make_random_fields() for seq in range(count)] + [
        make_hit(1, count, "v", **long_text)
    ]


def expected_records(hits: list[dict]) -> list[tuple]:
    return [(h["hit_seq"], *(h.get(name) or None for name in HIT_FIELDS)) for h in hits]


def list_csv_files(archive: Archive) -> list[Path]:
    return sorted(path for path in Path(archive.folder).rglob("*") if path.is_file())


def test_archive_writes_standard_csv_that_round_trips(spark, archive):
    hits = make_fuzzed_hits(2000)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        archive.write(make_df(spark, "raw_hits", hits[::-1] + hits[:5]))

    (csv_path,) = list_csv_files(archive)
    assert csv_path.name.endswith("_search_extract_2024-03-01.csv")
    assert archive.locate("cartoons", "RU", day(1)) == str(csv_path)
    assert archive.locate("Cartoons", "RU", day(1)) is None
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file, strict=True)
    assert header == ARCHIVE_RECORD_SCHEMA.names
    assert records == [
        ["2024-03-01", *(h.get(name) or "" for name in HIT_FIELDS)] for h in hits
    ]
    assert_rows(
        archive.scan().records().select("hit_seq", *HIT_FIELDS), expected_records(hits)
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_externally_written_csv_unchanged(spark, tmp_path, either_reader, ending):
    hits = make_fuzzed_hits(2000)
    (tmp_path / "old extract_2024-03-01.csv").write_bytes(
        make_csv_body(hits, ending).encode()
    )
    records_df = FlatArchive(spark, str(tmp_path), "cartoons", "RU").scan().records()
    assert_rows(records_df.select("hit_seq", *HIT_FIELDS), expected_records(hits))


def test_corrupt_files_are_skipped_and_reported(spark, archive, either_reader):
    valid_csv = make_csv_body([make_hit(1, 0, "a"), make_hit(1, 1, "b")])
    # The corruption is synthetic.
    errors_by_body = {
        valid_csv + "2024-03-01,c\n": "malformed record",
        valid_csv.replace(",b,", ",b,extra,"): "malformed record",
        valid_csv.replace(",b,", ',"b,'): "malformed record",
        valid_csv.replace(",b,", ',"b"c,'): "malformed record",
        valid_csv.replace("\n", "\n\n"): "malformed record",
        valid_csv.replace("video_id", "VIDEO_ID"): "unexpected header",
        "": "missing or empty",
    }
    bodies = [*errors_by_body, make_csv_body([]), valid_csv.rstrip("\n")]
    files = [make_archive_file(f"../{i}", body) for i, body in enumerate(bodies)]
    scan = archive.restore(make_df(spark, "archive_files", files)).scan()

    assert_rows(
        scan.unreadable(),
        [(f"../{i}", error) for i, error in enumerate(errors_by_body.values())],
    )
    assert_rows(
        scan.records().select("object_key", "video_id"), [("../8", "a"), ("../8", "b")]
    )


def test_whole_file_and_line_readers_validate_identically(spark, archive):
    rng = Random(3)
    header = make_csv_body([]).rstrip()
    valid_csv = make_csv_body(
        [make_hit(1, 0, "a", title='two\r\n"lines"'), make_hit(1, 1, "b")], "\r\n"
    )

    # The corruption is synthetic.
    def make_fuzzed_csv() -> str:
        offset = rng.choice(
            [
                0,
                len(valid_csv),
                len(valid_csv) - 1,
                rng.randrange(len(header), len(valid_csv)),
            ]
        )
        return (
            valid_csv[:offset]
            + rng.choice(["", *CSV_EDGE_CASE_TOKENS])
            + valid_csv[offset + rng.choice([0, 1, 999]) :]
        )

    invalid_bodies = [
        valid_csv[:-1],
        "\ufeff" + valid_csv,
        "\ufeff" + header,
        header + "\r",
        valid_csv + '"open\n',
    ]
    bodies = [*invalid_bodies, *(make_fuzzed_csv() for _ in range(300))]
    files = [make_archive_file(str(i), body) for i, body in enumerate(bodies)]
    archive.restore(make_df(spark, "archive_files", files))
    whole_file_scan = archive.scan()
    with overridden(spark, {MAX_WHOLE_FILE_BYTES: "0"}):
        line_scan = archive.scan()
    assert_rows(line_scan.records(), whole_file_scan.records())
    assert_rows(line_scan.unreadable(), whole_file_scan.unreadable())
    unreadable_ids = {
        int(row.object_key) for row in whole_file_scan.unreadable().collect()
    }
    assert (
        unreadable_ids >= set(range(len(invalid_bodies)))
        and 100 < len(unreadable_ids) < 295
    )


def test_rearchiving_a_snapshot_overwrites_only_its_file(spark, archive):
    other_search_hit = make_hit(1, 0, "d", search_query="Cartoons")
    initial_hits = [
        make_hit(1, 0, "a"),
        make_hit(1, 1, "b"),
        make_hit(2, 0, "c"),
        other_search_hit,
    ]
    archive.write(make_df(spark, "raw_hits", initial_hits))
    archive.write(make_df(spark, "raw_hits", [make_hit(1, 7, "new")]))

    assert len(list_csv_files(archive)) == 3
    assert_rows(archive.scan().records().select("video_id"), [("new",), ("c",), ("d",)])
    assert_rows(
        archive.scan(Period(first=day(2))).records().select("video_id"), [("c",)]
    )
    assert archive.scan(Period(day(8), day(9))).records().isEmpty()


def calls(spark):
    pages = [
        make_search_page(
            1,
            0,
            [
                make_search_item("a", channelTitle="Alpha"),
                make_search_item(None),
                make_search_item("b"),
                make_search_item("a"),
            ],
        ),
        make_search_page(
            2, 0, [make_search_item("b", publishedAt="last week")], date_extract=day(2)
        ),
        make_search_page(3, 0, [make_search_item("c")], date_extract=day(3)),
    ]
    video_details = [make_video_statistics(1, "a", "5")]
    return make_df(spark, "search_pages", pages), make_df(
        spark, "video_details", video_details
    )


def test_archive_replay_reproduces_daily_load(spark, archive, warehouse, tmp_path):
    daily_result = run_daily_load(
        *calls(spark), archive, warehouse, period=Period(last=day(2))
    )
    assert daily_result.archive_error is None
    assert_rows(
        daily_result.rows.select("rank", "video_id", "view_count"),
        [(1, "a", 5), (2, "b", 0)],
    )
    assert_rows(daily_result.rejected.select("date_extract"), [(day(2),)])
    assert len(list_csv_files(archive)) == 2

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt")).set_up()
    replay_result = replay_archive(archive, rebuilt)
    assert_rows(rebuilt.videos.read(), warehouse.videos.read())
    assert_rows(rebuilt.channels.read(), [("c1", "Alpha")])
    assert_rows(
        replay_result.rejected.select("reason"),
        [("invalid time_published: last week",)],
    )
    assert not rebuilt.staging.exists()

    replay_archive(archive, rebuilt, Period(day(1), day(1)), LoadMode.REPLACE)
    assert_rows(rebuilt.videos.read(), warehouse.videos.read())


def test_loads_log_each_date_and_warn_when_no_rows_are_written(
    spark, archive, warehouse, caplog
):
    daily_result = run_daily_load(
        *calls(spark), archive, warehouse, period=Period(day(0), day(2))
    )
    replay_result = replay_archive(archive, warehouse, Period(day(2), day(2)))

    assert (daily_result.n_facts, replay_result.n_facts) == (2, 0)
    assert "the replay load stored nothing for 2024-03-02" in caplog.text
    assert_rows(
        warehouse.run_log.read().drop("logged_at"),
        [
            ("daily", day(0), "no_input", 0, 0, 0, 0, 0, 0, 0),
            ("daily", day(1), "loaded", 1, 4, 0, 0, 2, 1, 1),
            ("daily", day(2), "nothing_loaded", 1, 1, 0, 1, 0, 0, 1),
            ("replay", day(2), "nothing_loaded", 1, 1, 0, 1, 0, 0, 1),
        ],
    )
    extracts_df = spark.read.parquet(f"{warehouse.location}/reports/extracts")
    assert_rows(
        extracts_df.select("preview.video_id"), [(["a", None, "b", "a"],), (["b"],)]
    )


def test_replay_in_replace_mode_uses_latest_valid_file_per_snapshot(
    spark, archive, warehouse
):
    versions = [
        [make_hit(1, 0, "a"), make_hit(1, 1, "b", "unused")],
        [make_hit(1, 0, "c"), make_hit(1, 1, "a")],
        [make_hit(1, 0, "d", view_count="n/a")],
    ]
    files = [
        make_archive_file(
            f"{9 - n}_{day(1)}.csv",
            make_csv_body(hits),
            stored_at=NOON.replace(minute=n),
        )
        for n, hits in enumerate(versions)
    ]
    archive.restore(make_df(spark, "archive_files", files))
    replay_archive(archive, warehouse, mode=LoadMode.REPLACE)
    assert_rows(
        warehouse.videos.read().select("rank", "video_id"), [(1, "c"), (2, "a")]
    )
    assert_rows(warehouse.channels.read(), [("c1", None)])


def test_backfill_reads_only_missing_dates(spark, archive, warehouse):
    archive.write(
        make_df(spark, "raw_hits", [make_hit(1, 0, "a"), make_hit(2, 0, "b")])
    )
    warehouse.videos.append(make_df(spark, "videos", [fact(1, 1, "a")]))
    # Write an invalid checksum so that any read of the first day's file fails.
    loaded_path = list_csv_files(archive)[0]
    loaded_path.with_name(f".{loaded_path.name}.crc").write_bytes(
        b"crc\0\0\0\2\0\0\0\0\0"
    )
    assert_rows(
        backfill_archive(archive, warehouse).select("date_extract"), [(day(2),)]
    )
    with pytest.raises(Exception, match="Checksum"):
        archive.scan().records().collect()


def test_archive_failure_does_not_abort_load(spark, warehouse, tmp_path):
    (tmp_path / "not a folder").touch()
    unwritable_archive = Archive(spark, str(tmp_path / "not a folder"))
    daily_result = run_daily_load(*calls(spark), unwritable_archive, warehouse)
    assert daily_result.archive_error is not None
    assert warehouse.videos.read().count() == 3


def test_backfill_is_idempotent(spark, warehouse, tmp_path):
    hits_by_day = {
        1: [make_hit(1, 0, "a", view_count="4")],
        2: [make_hit(1, 0, "misdated")],
        3: [make_hit(3, 0, None)],
    }
    archive_dir = tmp_path / "flat"
    archive_dir.mkdir()
    for day_num, hits in hits_by_day.items():
        (archive_dir / f"extract_{day(day_num)}.csv").write_text(make_csv_body(hits))
    flat_archive = FlatArchive(spark, str(archive_dir), "cartoons", "RU")

    def run_backfill():
        return backfill_archive(flat_archive, warehouse).select(
            "date_extract", "status", "total_views"
        )

    expected_not_loaded = [(day(2), "rejected", 0), (day(3), "empty", 0)]
    assert_rows(run_backfill(), [(day(1), "loaded", 4), *expected_not_loaded])
    assert_rows(run_backfill(), expected_not_loaded)
    assert_rows(warehouse.videos.read().select("video_id", "like_count"), [("a", 0)])
