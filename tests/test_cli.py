import json

from ranktide.catalog import QUERIES
from ranktide.cli import main
from ranktide.sources.warehouse import Warehouse
from ranktide.streaming.counts import ChannelStandings
from tests.comparison import assert_rows
from tests.rows import (
    day,
    make_hit,
    make_search_item,
    write_landing_file,
    make_search_page,
    make_video_statistics,
)


def test_daily_load_query_reset_and_backfill_end_to_end(spark, tmp_path):
    api_calls = {
        "pages": make_search_page(
            1,
            0,
            [make_search_item("a", channelTitle="Alpha"), make_search_item("b")],
            date_extract=None,
        ),
        "details": make_video_statistics(1, "b", "70", date_extract=None),
    }
    for name, api_call in api_calls.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "0.jsonl").write_text(json.dumps(api_call, default=str))

    def run_cli(*args: str, path_options: tuple[str, ...] = ("warehouse",)) -> None:
        assert (
            main([*args, *(f"--{name}={tmp_path / name}" for name in path_options)])
            == 0
        )

    run_cli("init")
    run_cli(
        "daily",
        f"--run-date={day(4)}",
        path_options=("pages", "details", "archive", "warehouse"),
    )
    run_cli(
        "query",
        "channel_leaderboard",
        f"--data={tmp_path / 'warehouse'}",
        path_options=("out",),
    )
    report_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(report_df, [("cartoons", "RU", day(4), "c1", "Alpha", 1, 2, 2, 70)])

    videos_table = Warehouse(spark, str(tmp_path / "warehouse")).videos
    run_cli("init", "--reset")
    assert videos_table.read().isEmpty()
    run_cli("backfill", f"--first={day(4)}", path_options=("archive", "warehouse"))
    assert_rows(videos_table.read().select("rank", "video_id"), [(1, "a"), (2, "b")])


def test_ingest_and_watch_build_standings_from_landing_files(spark, tmp_path, capsys):
    landing_dir, warehouse_dir, view_dir = (
        tmp_path / name for name in ("landing", "warehouse", "view")
    )
    write_landing_file(
        landing_dir, "raw_hits", [make_hit(1, 0, "a"), make_hit(1, 1, "b")]
    )
    commands = [
        f"ingest --landing {landing_dir} --warehouse {warehouse_dir} --progress {tmp_path}/ingested",
        f"watch standings --sources {warehouse_dir} --location {view_dir} --progress {tmp_path}/watched",
        *(
            f"{command} --warehouse {warehouse_dir}"
            for command in ("finish", "repair", "retired")
        ),
    ]
    assert [main(command.split()) for command in commands] == [0] * len(commands)
    assert capsys.readouterr().out == ""
    standings_df = ChannelStandings(spark, str(view_dir)).standings.read()
    assert_rows(standings_df.select("channel_id", "n_places"), [("c1", 2)])


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
