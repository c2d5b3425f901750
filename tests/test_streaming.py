"""Tests for streaming jobs with out-of-order input and restarts after an uncommitted batch."""

from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ranktide.definitions import get_sql_definition
from ranktide.schemas import VIDEOS_SCHEMA
from ranktide.sources.datasets import DATASET_SCHEMAS
from ranktide.sources.warehouse import Warehouse
from ranktide.storage import SharedPath
from ranktide.streaming.alerts import RankAlerts
from ranktide.streaming.counts import ApiUsage, ChannelStandings
from ranktide.streaming.enrichment import HitEnrichment
from ranktide.streaming.ingest import ingest_snapshots, quarantine_table
from ranktide.streaming.ranking import CurrentRanking
from ranktide.streaming.runner import StreamConfig, stream_table, read_landing
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_rows
from tests.rows import (
    NOON,
    day,
    fact,
    make_df,
    make_hit,
    make_search_item,
    write_landing_file,
    make_search_page,
    make_video_statistics,
    write_data_folder,
)

TABLES = generate_edge_case_tables(seed=1)
FEEDS = ("search_pages", "video_details")


@dataclass(frozen=True)
class CrashBeforeCommitRun(StreamConfig):
    """Applies a batch, then fails before the checkpoint commit so that the batch is retried."""

    def start(self, stream_df, apply_batch, mode="append"):
        def apply_and_fail(batch_df):
            apply_batch(batch_df)
            raise RuntimeError("killed for the test")

        return super().start(stream_df, apply_and_fail, mode)


class LandingHarness:
    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder

    def add(self, name: str, rows: list[dict]) -> None:
        write_landing_file(self.folder / name, name, rows)

    def catch_up(self, start_query, *dataset_names: str, run=StreamConfig):
        streams = (
            read_landing(self.spark, str(self.folder / name), DATASET_SCHEMAS[name])
            for name in dataset_names
        )
        query = start_query(*streams, run(str(self.folder / "progress")))
        query.awaitTermination()
        return query

    def feed_with_a_crash(
        self,
        start_query,
        *dataset_names: str,
        split=lambda rows: (rows[:-40], rows[-70:]),
    ):
        """Process each dataset in two overlapping batches, replaying the second after a crash."""
        batches = {name: split(TABLES[name]) for name in dataset_names}
        for name in dataset_names:
            self.add(name, batches[name][0])
        self.catch_up(start_query, *dataset_names)
        for name in dataset_names:
            self.add(name, batches[name][1])
        with pytest.raises(StreamingQueryException, match="killed for the test"):
            self.catch_up(start_query, *dataset_names, run=CrashBeforeCommitRun)
        self.catch_up(start_query, *dataset_names)


@pytest.fixture
def landing(spark, tmp_path) -> LandingHarness:
    return LandingHarness(spark, tmp_path)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "tables")


def test_ingest_loads_each_snapshot_once(landing, warehouse, awkward_dir):
    def start_ingest(hits_df, run):
        return ingest_snapshots(hits_df, warehouse, run)

    def split_later_dates_first(rows):
        late_rows = [row for row in rows if row["date_extract"] <= day(11)]
        return [row for row in rows if row["date_extract"] >= day(10)], late_rows

    landing.feed_with_a_crash(start_ingest, "raw_hits", split=split_later_dates_first)
    expected_sql = get_sql_definition("incremental_snapshot_ingest")
    assert_matches_sql(warehouse.videos.read(), expected_sql, awkward_dir)
    assert_rows(
        warehouse.channels.read().select("channel_id"),
        warehouse.videos.read().select("channel_id").distinct(),
    )
    rejected_hits_sql = f"""
        WITH hits AS (SELECT * EXCLUDE (landed_at) FROM raw_hits)
        SELECT * FROM hits SEMI JOIN (FROM ({get_sql_definition("ranked_hits")}) WHERE NOT is_valid)
        USING (search_query, region_code, date_extract)"""
    quarantined_df = quarantine_table(warehouse).read().drop("reason")
    assert_matches_sql(quarantined_df, rejected_hits_sql, awkward_dir)

    idle_query = landing.catch_up(start_ingest, "raw_hits")
    assert all(progress.numInputRows == 0 for progress in idle_query.recentProgress)


def test_enrichment_is_independent_of_arrival_order(
    spark, landing, location, awkward_dir
):
    job = HitEnrichment(spark, location)
    landing.feed_with_a_crash(job.start, *FEEDS)
    expected_sql = get_sql_definition("stream_hit_enrichment")
    assert_matches_sql(job.hits.read().drop("fetched_at"), expected_sql, awkward_dir)


def test_late_lookup_with_earlier_event_time_updates_hit(spark, landing, location):
    def make_lookup(seq, video_id, offset_seconds):
        return make_video_statistics(
            seq, video_id, str(seq), fetched_at=NOON + timedelta(seconds=offset_seconds)
        )

    job = HitEnrichment(spark, location)
    landing.add(
        "search_pages",
        [make_search_page(1, 0, [make_search_item("a"), make_search_item("b")])],
    )
    landing.add(
        "video_details",
        [make_lookup(1, "a", 3600), make_lookup(2, "b", 3601), make_lookup(3, "b", -1)],
    )
    landing.catch_up(job.start, *FEEDS)
    assert_rows(
        job.hits.read().select("video_id", "view_count"), [("a", "1"), ("b", None)]
    )

    landing.add("video_details", [make_lookup(5, "a", 0), make_lookup(4, "a", 0)])
    landing.catch_up(job.start, *FEEDS)
    assert_rows(
        job.hits.read().select("video_id", "view_count"), [("a", "4"), ("b", None)]
    )


def test_current_ranking_is_independent_of_arrival_order(
    spark, landing, location, awkward_dir
):
    job = CurrentRanking(spark, location)
    landing.feed_with_a_crash(job.start, "raw_hits")
    expected_sql = get_sql_definition("stream_current_ranking")
    assert_matches_sql(job.ranking.read().drop("hit_seq"), expected_sql, awkward_dir)


def test_newer_snapshot_without_videos_supersedes_older_snapshots(
    spark, landing, location
):
    job = CurrentRanking(spark, location, top_n=2)
    batches = [
        (
            [make_hit(1, 5, "a"), make_hit(1, 6, "b"), make_hit(1, 7, "c")],
            [(1, "a"), (2, "b")],
        ),
        ([make_hit(1, 0, "c")], [(1, "c"), (2, "a")]),
        ([make_hit(3, 0, None)], []),
        ([make_hit(2, 0, "late")], []),
    ]
    for hits, expected in batches:
        landing.add("raw_hits", hits)
        landing.catch_up(job.start, "raw_hits")
        assert_rows(job.ranking.read().select("rank", "video_id"), expected)


def test_alerts_are_independent_of_arrival_order(spark, landing, location, awkward_dir):
    job = RankAlerts(spark, location)
    landing.feed_with_a_crash(job.start, "videos")
    assert_matches_sql(
        job.alerts.read(), get_sql_definition("stream_rank_alerts"), awkward_dir
    )


def test_late_fact_retracts_next_day_alert(spark, landing, location):
    job = RankAlerts(spark, location)
    initial_facts = [fact(1, 30, "a"), fact(2, 3, "a"), fact(3, 11, "a")]
    batches = [
        (initial_facts, [(day(2), "jump"), (day(3), "drop")]),
        ([fact(1, 10, "a")], [(day(3), "drop")]),
    ]
    for facts, expected in batches:
        landing.add("videos", facts)
        landing.catch_up(job.start, "videos")
        assert_rows(job.alerts.read().select("date_extract", "alert"), expected)


def test_standings_count_duplicate_rows_once(spark, landing, location, awkward_dir):
    job = ChannelStandings(spark, location)
    landing.feed_with_a_crash(job.start, "videos")
    expected_sql = get_sql_definition("stream_channel_standings")
    assert_matches_sql(job.standings.read(), expected_sql, awkward_dir)


def test_usage_counts_duplicate_calls_once(spark, landing, location, awkward_dir):
    job = ApiUsage(spark, location)
    landing.feed_with_a_crash(job.start, *FEEDS)
    assert_matches_sql(
        job.usage.read(), get_sql_definition("stream_api_usage"), awkward_dir
    )


def test_standings_can_stream_from_warehouse_fact_table(
    spark, warehouse, location, tmp_path
):
    job = ChannelStandings(spark, location)
    run = StreamConfig(str(tmp_path / "progress"), "1 second")
    stream_df, feed_query = stream_table(warehouse.videos, run, VIDEOS_SCHEMA.names)
    queries = feed_query, job.start(stream_df, run)
    try:
        for facts in ([fact(1, 5, "a")], [fact(1, 3, "a"), fact(2, 4, "a")]):
            warehouse.videos.append(make_df(spark, "videos", facts))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows(
        job.standings.read(), [("cartoons", "RU", "c1", 2, 2, 3, day(1), day(2))]
    )


def test_table_streams_read_only_initial_and_committed_facts(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_folder(tmp_path / "in", videos=[fact(1, 30, "a", "adopted")])
    table = Warehouse(spark, str(tmp_path)).videos.create_from(
        f"{data_dir}/videos.parquet"
    )
    table.append(make_df(spark, "videos", [fact(2, 3, "a", "published")]))
    with monkeypatch.context() as patch:
        patch.setattr(SharedPath, "publish_text", lambda *_: None)
        table.append(make_df(spark, "videos", [fact(3, 50, "a", "never published")]))

    standings = ChannelStandings(spark, str(tmp_path / "standings"))
    alerts = RankAlerts(spark, str(tmp_path / "alerts"))
    for i, job in enumerate([standings, alerts]):
        run = StreamConfig(str(tmp_path / f"progress {i}"))
        job.start(
            stream_table(table, run, VIDEOS_SCHEMA.names)[0], run
        ).awaitTermination()
    assert_rows(
        standings.standings.read().select("channel_id"), [("adopted",), ("published",)]
    )
    assert_rows(
        alerts.alerts.read().select("date_extract", "alert"), [(day(2), "jump")]
    )


def test_ingesting_new_snapshots_does_not_rewrite_existing_facts(
    spark, warehouse, tmp_path
):
    for i in range(10):
        write_landing_file(
            tmp_path / "landing", "raw_hits", [make_hit(1, 0, "a", search_query=str(i))]
        )
    hits_df = read_landing(
        spark, str(tmp_path / "landing"), DATASET_SCHEMAS["raw_hits"], files_per_batch=1
    )
    ingest_snapshots(
        hits_df, warehouse, StreamConfig(str(tmp_path / "progress"))
    ).awaitTermination()
    for version in (1, 2, 6, 10):
        assert warehouse.videos.written_since(version).count() == 11 - version


@pytest.mark.parametrize(
    ("kind", "table", "source", "rows"),
    [
        (
            CurrentRanking,
            "ranking",
            "raw_hits",
            [make_hit(1, 0, "a"), make_hit(2, 0, "b")],
        ),
        (ChannelStandings, "standings", "videos", [fact(1, 1, "a"), fact(2, 1, "a")]),
    ],
)
def test_batch_rewrites_only_affected_buckets(
    spark, landing, location, kind, table, source, rows
):
    job, file_sets = kind(spark, location), []
    for row, n_searches in zip(rows, (30, 1)):
        landing.add(source, [row | {"search_query": str(i)} for i in range(n_searches)])
        landing.catch_up(job.start, source)
        file_sets.append(set(getattr(job, table).read().inputFiles()))
    assert len(file_sets[0]) > 8 and len(file_sets[0] - file_sets[1]) == 1
    assert getattr(job, table).read().count() == 30


def test_new_search_does_not_rewrite_same_day_alerts_or_enriched_hits(spark, tmp_path):
    alerts = RankAlerts(spark, str(tmp_path))
    enrichment = HitEnrichment(spark, str(tmp_path))
    facts_landing = LandingHarness(spark, tmp_path / "ranks")
    api_landing = LandingHarness(spark, tmp_path / "hits")
    file_sets = []
    for seq, region in enumerate(["RU", "US"]):
        facts_landing.add(
            "videos",
            [
                fact(day_num, 12 - day_num, "a", region_code=region)
                for day_num in (1, 2)
            ],
        )
        facts_landing.catch_up(alerts.start, "videos")
        api_landing.add(
            "search_pages",
            [make_search_page(seq, 0, [make_search_item("a")], region_code=region)],
        )
        api_landing.add("video_details", [make_video_statistics(seq, "a", "5")])
        api_landing.catch_up(enrichment.start, *FEEDS)
        file_sets.append(
            {*alerts.alerts.read().inputFiles(), *enrichment.hits.read().inputFiles()}
        )
    assert file_sets[0] < file_sets[1] and len(file_sets[1]) == 4
