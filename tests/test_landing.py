import json

from ranktide.period import Period
from ranktide.sources.landing import (
    error_report,
    read_lines,
    scan_search_pages,
    scan_video_details,
)
from tests.comparison import assert_rows
from tests.rows import day, make_search_item, make_search_page, make_video_statistics


def test_scan_parses_jsonl_and_quarantines_invalid_lines(spark, tmp_path):
    def make_line(**overrides) -> str:
        return json.dumps(
            make_search_page(1, 0, [make_search_item("a", title="Ёж &amp; кот"), None])
            | overrides,
            default=str,
        )

    # The invalid lines are synthetic.
    reasons_by_line = {
        "  ": "blank",
        make_line()[:-9]: "malformed",
        make_line(response={"error": {"code": 403}}): "service_error",
        make_line(response=None): "no_response",
        make_line(page_no="first"): "wrong_type",
        make_line(fetched_at="at noon"): "wrong_type",
        make_line(response={"items": [{"id": 7}]}): "wrong_type",
        make_line(search_query={"a": 1}): "wrong_type",
        make_line(region_code=[1, 2]): "wrong_type",
        make_line(response={"items": [None, make_search_item(["a"])]}): "wrong_type",
        make_line(region_code=None): "missing_region_code",
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.jsonl").write_text("\n".join([make_line(), *reasons_by_line]))

    items_df = scan_search_pages(spark, str(landing_dir), str(tmp_path))
    assert_rows(items_df.select("item_pos", "title"), [(0, "Ёж &amp; кот"), (1, None)])
    quarantined_df = spark.read.parquet(str(tmp_path / "unusable_search_lines"))
    assert_rows(quarantined_df.select("line", "reason"), reasons_by_line.items())


def test_json_like_strings_are_parsed_as_strings(spark, tmp_path):
    # The invalid lines are synthetic.
    api_calls = [
        make_video_statistics(1, '["a"]', "{}"),
        make_video_statistics(2, ["a"], "1"),
        make_video_statistics(3, "a", {"n": 1}),
        {"response": {"error": '{"code": 403}'}},
        {"response": {"error": {"code": 500}}},
    ]
    (tmp_path / "a.jsonl").write_text(
        "\n".join(json.dumps(api_call, default=str) for api_call in api_calls)
    )
    lines_df = read_lines(spark, str(tmp_path / "a.jsonl"), "details")
    details_df = scan_video_details(spark, lines_df, str(tmp_path))
    assert_rows(details_df.select("video_id", "view_count"), [('["a"]', "{}")])
    assert_rows(
        error_report(lines_df).select("status", "error_code", "n_lines"),
        [("ok", 0, 3), ("service_error", 0, 1), ("service_error", 500, 1)],
    )


def test_single_day_run_parses_only_that_days_lines_including_late_arrivals(
    spark, tmp_path
):
    def make_line(day_num: int) -> str:
        return json.dumps({"date_extract": str(day(day_num))})

    escaped_line = make_line(5).replace("2024", "\\u0032024")
    lines_by_arrival_day = {
        3: [make_line(2)],
        6: [make_line(4), make_line(5), "own"],
        8: [make_line(5), escaped_line, make_line(7), "cut"],
    }
    landing_dir = tmp_path / "since 2020-01-01"
    for day_num, lines in lines_by_arrival_day.items():
        (landing_dir / str(day(day_num))).mkdir(parents=True)
        (landing_dir / str(day(day_num)) / "00.jsonl").write_text("\n".join(lines))
    # Write an invalid checksum so that any read of the earliest file fails.
    (landing_dir / str(day(3)) / ".00.jsonl.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")

    lines_df = read_lines(spark, str(landing_dir), "search", Period(day(5), day(5)))
    assert_rows(
        lines_df.select("line"),
        [(make_line(5),), ("own",), (make_line(5),), (escaped_line,)],
    )
