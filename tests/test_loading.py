from datetime import datetime

import pytest

from ranktide.analytics.channels import build_leaderboard
from ranktide.analytics.histories import compute_rank_changes
from ranktide.operators.checks import ConstraintError
from ranktide.period import Period
from ranktide.plans import loading
from ranktide.plans.latest import upsert_video_state, video_state_table
from ranktide.plans.leaderboard import leaderboard_from_hits
from ranktide.plans.loading import LoadMode, resume_interrupted_run, load_hits
from ranktide.plans.repair import repair_snapshots
from ranktide.plans.run_log import load_new_snapshots
from ranktide.plans.versions import SplitVideos
from ranktide.sources.warehouse import Warehouse
from ranktide.storage import SharedPath
from tests.comparison import assert_rows
from tests.rows import day, fact, make_df, make_hit, write_data_folder

TWO_DAY_HITS = [
    make_hit(
        1,
        0,
        "v1",
        "c1",
        view_count="3000000000",
        like_count="10",
        channel_title="Alpha",
    ),
    make_hit(1, 1, None, "c9", view_count="n/a", channel_title="Lists"),
    make_hit(1, 2, "v2", "c2", view_count="50.0", channel_title="Beta"),
    make_hit(
        1,
        3,
        "v1",
        "c1",
        view_count="3000000007",
        like_count="11",
        channel_title="Alpha",
    ),
    make_hit(1, 4, "v3", None, view_count="7"),
    make_hit(1, 5, "v3", "c1", channel_title="Alpha TV"),
    make_hit(
        2, 0, "v2", "c2", view_count="80", like_count="4", channel_title="Beta Kids"
    ),
    make_hit(2, 1, "v4", "c3", view_count="5", like_count="0", channel_title="Gamma"),
    make_hit(
        2,
        2,
        "v1",
        "c1",
        view_count="3000000100",
        like_count="12",
        channel_title="Alpha",
    ),
]
EXPECTED_FACTS = [
    (day(1), 1, "v1", 3_000_000_000, 10, "c1"),
    (day(1), 2, "v2", 50, 0, "c2"),
    (day(1), 3, "v3", 0, 0, "c1"),
    (day(2), 1, "v2", 80, 4, "c2"),
    (day(2), 2, "v4", 5, 0, "c3"),
    (day(2), 3, "v1", 3_000_000_100, 12, "c1"),
]
EXPECTED_CHANNELS = [("c1", "Alpha"), ("c2", "Beta"), ("c3", "Gamma")]
EXPECTED_TOP_TWO = [
    (day(1), "c1", "Alpha", 1, 2, 1, 3_000_000_000),
    (day(1), "c2", "Beta", 2, 1, 1, 50),
    (day(2), "c2", "Beta", 1, 1, 1, 80),
    (day(2), "c3", "Gamma", 2, 1, 1, 5),
]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def load(warehouse: Warehouse, hits: list[dict], mode: LoadMode = LoadMode.APPEND):
    return load_hits(warehouse, make_df(warehouse.spark, "raw_hits", hits), mode)


def read_stored_facts(warehouse: Warehouse):
    columns = (
        "date_extract",
        "rank",
        "video_id",
        "view_count",
        "like_count",
        "channel_id",
    )
    return warehouse.videos.read().select(*columns)


def test_two_day_load_and_reports_end_to_end(spark, warehouse):
    warehouse.staging.append(
        make_df(spark, "staged_hits", [fact(1, 1, "left by an earlier run")])
    )
    result = load(warehouse, TWO_DAY_HITS[::-1] + TWO_DAY_HITS)

    assert_rows(read_stored_facts(warehouse), EXPECTED_FACTS)
    assert_rows(warehouse.channels.read(), EXPECTED_CHANNELS)
    assert result.rows.first().time_published == datetime(2023, 5, 1, 22, 30)
    assert result.rejected.isEmpty()
    assert not warehouse.staging.exists()
    assert warehouse.staging.retired_folders() == []

    videos_df = warehouse.videos.read()
    report_df = build_leaderboard(videos_df, warehouse.channels.read(), top_n=2)
    assert [row[2:] for row in report_df.collect()] == EXPECTED_TOP_TWO
    gains_df = compute_rank_changes(videos_df).select("video_id", "rank_gain").dropna()
    assert_rows(gains_df, [("v2", 1), ("v1", -2)])


def test_builds_leaderboard_from_hits_without_warehouse(spark, tmp_path):
    hits_df = make_df(
        spark, "raw_hits", [*TWO_DAY_HITS, make_hit(3, 0, "v1", view_count="n/a")]
    )
    report_df = leaderboard_from_hits(hits_df, str(tmp_path), top_n=2)
    assert [row[2:] for row in report_df.collect()] == EXPECTED_TOP_TWO
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_snapshots"))
    assert_rows(
        rejected_df.select("date_extract", "reason"),
        [(day(3), "invalid view_count: n/a")],
    )


def test_incremental_load_matches_full_load_and_reappending_duplicates_facts(warehouse):
    load(warehouse, TWO_DAY_HITS[:6])
    load(warehouse, TWO_DAY_HITS[6:])
    assert_rows(read_stored_facts(warehouse), EXPECTED_FACTS)
    load(warehouse, TWO_DAY_HITS[6:])
    assert_rows(read_stored_facts(warehouse), EXPECTED_FACTS + EXPECTED_FACTS[3:])
    assert_rows(warehouse.channels.read(), EXPECTED_CHANNELS)


def test_replace_mode_clears_snapshot_without_videos_and_skips_rejected_snapshot(
    warehouse,
):
    load(warehouse, TWO_DAY_HITS, LoadMode.REPLACE)
    replacement_hits = [
        make_hit(1, 0, None),
        make_hit(2, 0, "v7", "c7"),
        make_hit(2, 1, "v8", like_count="3000000000"),
    ]
    result = load(warehouse, replacement_hits, LoadMode.REPLACE)

    assert_rows(read_stored_facts(warehouse), EXPECTED_FACTS[3:])
    assert_rows(warehouse.channels.read(), EXPECTED_CHANNELS)
    assert_rows(result.rejected.select("reason"), [("invalid like_count: 3000000000",)])


@pytest.mark.parametrize("mode", LoadMode)
@pytest.mark.parametrize("table", ["channels", "videos", "staging"])
def test_interrupted_load_resumes_in_original_mode(
    spark, warehouse, monkeypatch, table, mode
):
    warehouse.videos.append(
        make_df(spark, "videos", [fact(1, 1, "old"), fact(3, 1, "old")])
    )
    existing_facts = read_stored_facts(warehouse).collect()
    for method_name in ("append", "replace_keys", "drop"):
        monkeypatch.setattr(warehouse.tables[table], method_name, stop)
    with pytest.raises(SimulatedCrash):
        load(warehouse, [*TWO_DAY_HITS, make_hit(3, 0, None)], mode)

    restarted = Warehouse(spark, warehouse.location)
    assert restarted.staging.exists()
    resume_interrupted_run(restarted)
    assert resume_interrupted_run(restarted).isEmpty()
    assert_rows(
        read_stored_facts(restarted),
        EXPECTED_FACTS + existing_facts * (mode is LoadMode.APPEND),
    )
    assert_rows(restarted.channels.read(), EXPECTED_CHANNELS)


def test_existing_snapshots_are_skipped_and_every_run_is_logged(spark, warehouse):
    hits_df = make_df(spark, "raw_hits", TWO_DAY_HITS)
    assert load_new_snapshots(warehouse, hits_df, Period(day(1), day(1))).n_facts == 3
    assert load_new_snapshots(warehouse, hits_df).n_facts == 3
    assert_rows(read_stored_facts(warehouse), EXPECTED_FACTS)
    assert_rows(
        warehouse.run_log.read().drop("logged_at", "job"),
        [
            (day(1), "loaded", 1, 6, 0, 0, 3, 2, 2),
            (day(1), "nothing_loaded", 1, 6, 1, 0, 0, 0, 2),
            (day(2), "loaded", 1, 3, 0, 0, 3, 1, 3),
        ],
    )


def test_channel_foreign_key_violation_blocks_fact_write(warehouse, monkeypatch):
    monkeypatch.setattr(loading, "insert_new_channels", lambda *_: None)
    with pytest.raises(ConstraintError, match="stored channel"):
        load(warehouse, TWO_DAY_HITS)
    assert warehouse.videos.read().isEmpty()


def test_duplicate_channel_fails_load_and_is_cleared_only_by_reset(spark, warehouse):
    warehouse.channels.append(make_df(spark, "channels", [{"channel_id": "c1"}] * 2))
    with pytest.raises(ConstraintError, match="unique"):
        load(warehouse.set_up(), TWO_DAY_HITS)
    assert warehouse.videos.read().isEmpty()
    assert warehouse.set_up(reset=True).channels.read().isEmpty()


def test_bootstrap_rejects_dimension_with_duplicate_channel(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, channels=[{"channel_id": "c1"}] * 2)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(ConstraintError, match="unique"):
        warehouse.start_from(
            f"{data_dir}/channels.parquet", f"{data_dir}/videos.parquet"
        )
    assert not warehouse.channels.exists()


def test_incremental_load_adds_versions_without_rewriting_fact_files(spark, tmp_path):
    day1_facts = [fact(1, 1, "a", title="z"), *[fact(1, 2, "a", title="")] * 2]
    day2_facts = [fact(2, 1, "a", title="z"), fact(2, 2, "a"), fact(2, 3, "b")]
    split_videos = SplitVideos(spark, str(tmp_path)).add(
        make_df(spark, "videos", day1_facts)
    )
    day1_files = set(split_videos.facts.read().inputFiles())
    for _ in range(2):
        split_videos.add(make_df(spark, "videos", day2_facts))

    assert day1_files < set(split_videos.facts.read().inputFiles())
    assert_rows(
        split_videos.restored(), make_df(spark, "videos", day1_facts + day2_facts)
    )
    assert_rows(
        split_videos.summary().select(
            "video_id", "version_no", "title", "last_seen", "n_facts"
        ),
        [
            ("a", 1, "", day(1), 2),
            ("a", 2, "z", day(2), 2),
            ("a", 3, None, day(2), 1),
            ("b", 1, None, day(2), 1),
        ],
    )


def test_repair_is_crash_safe_and_idempotent(spark, warehouse, monkeypatch):
    valid_facts = [fact(1, 1, "a", region_code="US")]
    invalid_facts = [
        fact(1, 4, "b"),
        fact(1, 4, "a", view_count=None),
        fact(1, 7, "b", view_count=9),
    ]
    warehouse.videos.append(make_df(spark, "videos", valid_facts + invalid_facts))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SharedPath, "publish_text", stop)
        repair_snapshots(warehouse)
    assert warehouse.videos.read().count() == 4

    repaired_df = repair_snapshots(warehouse).select("rank", "video_id", "view_count")
    assert_rows(repaired_df, [(1, "a", 0), (2, "b", 9)])
    assert repair_snapshots(warehouse).isEmpty()
    assert warehouse.videos.read().count() == 3


def test_late_and_duplicate_upserts_do_not_overwrite_latest_state(spark, tmp_path):
    state_table = video_state_table(spark, str(tmp_path))
    newer_facts = [fact(5, 9, "a", view_count=20), fact(5, 8, "a", view_count=None)]
    older_facts = [fact(1, 2, "a", view_count=99, title="old title")]
    for batch in (newer_facts, older_facts, older_facts):
        merged_df = upsert_video_state(state_table, make_df(spark, "videos", batch))
    assert_rows(merged_df, [("a", day(1), day(5), 2, "c1", None, 20, 1, 1)])
