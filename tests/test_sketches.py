"""Tests that sketch estimates stay within their documented error bounds."""

from random import Random

import pytest

from ranktide.analytics import queries, sketches
from ranktide.definitions import get_sql_definition
from tests.comparison import assert_rows, connect
from tests.rows import day, fact, make_df, make_hit, write_data_folder


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset whose cardinality is too high for the sketches to represent exactly."""
    rng = Random(5)
    row_ids = range(60_000)
    videos = [
        fact(n % 9, n % 3 + 1, f"v{n}", f"c{n // 2}", view_count=n * n) for n in row_ids
    ]
    channels = [f"big{n % 12}" if n < 7200 else f"c{n // 2}" for n in row_ids]
    rng.shuffle(channels)
    hits = [make_hit(1, n, "v", channel) for n, channel in enumerate(channels)]
    return write_data_folder(
        tmp_path_factory.mktemp("crowded"), videos=videos, raw_hits=hits
    )


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def query_exact_results(data_dir: str, sql: str) -> dict:
    return index_by_key(connect(data_dir).sql(sql).fetchall())


def test_reach_is_within_five_percent(spark, data_dir):
    exact_counts = query_exact_results(
        data_dir,
        """SELECT region_code, day, count(DISTINCT video_id), count(DISTINCT channel_id)
        FROM (SELECT DISTINCT region_code, date_extract AS day FROM videos)
        JOIN videos USING (region_code)
        WHERE day - date_extract BETWEEN 0 AND 6 GROUP BY ALL""",
    )
    estimates = index_by_key(queries.approx_distinct_reach(spark, data_dir).collect())
    assert estimates.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05)


def test_reach_summaries_merge_overlapping_batches(spark, tmp_path):
    summary_table = sketches.get_or_create_reach_summary_table(spark, str(tmp_path))
    for video_ids in (["a", "b"], ["b", ""]):
        facts_df = make_df(
            spark, "videos", [fact(1, 1, video_id) for video_id in video_ids]
        )
        sketches.upsert_reach_summaries(facts_df, summary_table)
    assert_rows(
        sketches.estimate_distinct_reach(summary_table.read()), [("RU", day(1), 3, 1)]
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    views_by_key = query_exact_results(
        data_dir,
        f"""SELECT date_extract, band, list(view_count) FROM ({get_sql_definition("entries")})
        WHERE view_count IS NOT NULL GROUP BY ALL""",
    )
    estimates = index_by_key(queries.approx_view_quantiles(spark, data_dir).collect())
    assert estimates.keys() == views_by_key.keys()
    for key, (views,) in views_by_key.items():
        n, *quantiles = estimates[key]
        assert n == len(views)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in views
            assert sum(v < value for v in views) <= (probability + 0.01) * n
            assert sum(v <= value for v in views) >= (probability - 0.01) * n


def test_finds_all_dominant_channels_and_excludes_minor_channels(spark, data_dir):
    exact_counts = query_exact_results(
        data_dir,
        """SELECT region_code, channel_id, count(*), sum(count(*)) OVER (PARTITION BY region_code)
        FROM raw_hits WHERE channel_id IS NOT NULL GROUP BY region_code, channel_id""",
    )
    estimates = index_by_key(
        queries.approx_dominant_channels(spark, data_dir).collect()
    )
    dominant_keys = {
        key
        for key, (n_hits, n_region_hits) in exact_counts.items()
        if 100 * n_hits >= n_region_hits
    }
    assert dominant_keys and dominant_keys <= estimates.keys()
    for key, (estimate,) in estimates.items():
        n_hits, n_region_hits = exact_counts[key]
        assert n_hits >= 0.005 * n_region_hits
        assert abs(estimate - n_hits) <= 0.005 * n_region_hits
