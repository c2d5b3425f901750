"""Tests for every report and audit, using small datasets with hand-calculated results."""

from datetime import datetime
from math import log2, sqrt
from typing import NamedTuple

import pytest

from ranktide.catalog import QUERIES
from tests.comparison import assert_rows
from tests.rows import (
    DEFAULT_SEARCH,
    make_archive_file,
    make_csv_body,
    day,
    fact,
    make_hit,
    make_search_item,
    make_search_page,
    make_video_statistics,
    write_data_folder,
)

WEDNESDAY, THURSDAY, FRIDAY = (
    datetime(2024, *month_day, 12) for month_day in ((2, 28), (2, 29), (3, 1))
)
ONE_SNAPSHOT = [
    fact(
        1,
        1,
        "a",
        view_count=20,
        like_count=9,
        title="Cartoons!",
        description="#Fun#fun #x",
    ),
    fact(1, 4, "a", view_count=30, time_published=THURSDAY),
    fact(1, 2, "b", "c2", view_count=20, time_published=WEDNESDAY),
    fact(1, 3, "c", "c2", view_count=None, like_count=0),
]
HISTORY = [
    *ONE_SNAPSHOT,
    fact(1, 5, "b", "c2", view_count=25, region_code="US"),
    fact(2, 1, "b", "c2", view_count=40),
    fact(2, 2, "a", view_count=30, title="cartoons!"),
    fact(2, 3, "d", "c3", view_count=5, time_published=FRIDAY),
    fact(2, 101, "c", "c2", view_count=10),
    fact(4, 20, "d", "c3", view_count=9),
]
CHANNELS = [
    {"channel_id": "c1", "channel_title": "A"},
    {"channel_id": "c2"},
    {"channel_id": "c3"},
]

TABLES = {
    "one snapshot": {
        "videos": ONE_SNAPSHOT,
        "channels": CHANNELS,
        "staged_hits": [fact(1, 1, "s", "C1")] * 2,
        "raw_hits": [
            *[make_hit(1, 2, "a", view_count="n/a", like_count="1", comment_count="1")]
            * 2,
            make_hit(1, 3, "a", like_count="3000000000"),
            make_hit(1, 5, None, None),
            make_hit(1, 6, "", "c9", channel_title="X"),
            make_hit(1, 7, "b", "c9", channel_title="x"),
            make_hit(1, 9, "c"),
        ],
        "search_requests": [{**DEFAULT_SEARCH, "max_results": 2, "start_date": day(1)}],
        "search_pages": [
            make_search_page(1, 0, None, response=None),
            make_search_page(2, 0, [make_search_item("a"), make_search_item("b")]),
            make_search_page(3, 2, [make_search_item("a")]),
            make_search_page(4, 3, [], token=None),
            make_search_page(5, 4, [make_search_item("c")]),
        ],
        "video_details": [
            make_video_statistics(1, "a", "5"),
            make_video_statistics(2, "b", None, response=None),
            make_video_statistics(3, "c", None, response={"items": []}),
        ],
        "archive_files": [
            make_archive_file(
                "f", make_csv_body([make_hit(1, 0, video_id) for video_id in "aacz"])
            )
        ],
    },
    "history": {
        "videos": HISTORY,
        "channels": CHANNELS,
        "raw_hits": [
            make_hit(day_num, seq, "v", channel_title=title)
            for day_num, titles in {1: "A", 3: "BA", 4: "BBA", 6: "A"}.items()
            for seq, title in enumerate(titles)
        ],
        "search_requests": [
            {**DEFAULT_SEARCH, "max_results": 2, "start_date": day(0)},
            {
                **DEFAULT_SEARCH,
                "max_results": 2,
                "start_date": day(1),
                "region_code": "US",
            },
        ],
    },
    "titles": {
        "videos": [
            *(
                fact(1, rank, f"v{rank}", title="Cat-cat")
                for rank in (1, 2, 11, 12, 13)
            ),
            *(fact(1, rank, f"v{rank}", title="dog") for rank in range(20, 24)),
            fact(1, 30, "untitled"),
        ]
    },
}


class Example(NamedTuple):
    """Expected ``rows`` after filtering a result by ``condition`` and selecting ``columns``."""

    columns: str
    rows: list[tuple]
    condition: str = "true"


RANK_TWO_DISCOUNT = 1 / log2(3)
EXPECTED_CORRELATIONS = [
    ("view_count", 2, -1),
    ("comment_count", 3, None),
    ("age_days", 2, 1),
]
EXAMPLES = {
    "one snapshot": {
        "videos_with_channels": Example(
            "video_id channel_title", [("a", "A"), ("a", "A"), ("b", None), ("c", None)]
        ),
        "video_age_days": Example("rank age_days", [(1, 1), (2, 2), (3, None)]),
        "adjacent_rank_compare": Example(
            "rank views_diff age_days_diff",
            [(1, None, None), (2, -10, 1), (3, None, None)],
        ),
        "channel_total_views": Example(
            "channel_id total_views", [("c1", 30), ("c2", 20)]
        ),
        "channel_best_rank": Example("best_rank best_video_id", [(1, "a"), (2, "b")]),
        "channel_leaders": Example(
            "criterion channel_id n_top",
            [
                ("most_views", "c1", 1),
                ("most_top_videos", "c2", 2),
                ("first_result", "c1", 1),
            ],
        ),
        "channel_concentration": Example(
            "n_top n_channels top3_share concentration", [(3, 2, 1, 5 / 9)]
        ),
        "rank_attribute_correlation": Example(
            "attribute n correlation",
            [*EXPECTED_CORRELATIONS, ("like_count", 3, -9 / sqrt(292 / 3))],
        ),
        "rank_attribute_spearman": Example(
            "attribute n correlation", [*EXPECTED_CORRELATIONS, ("like_count", 3, -1)]
        ),
        "channel_views_rank_correlation": Example("n correlation", [(2, -1)]),
        "rank_band_profile": Example(
            "band n_videos median_views median_age_days likes_per_view",
            [("1-10", 3, 25, 1.5, 0.2)],
        ),
        "publish_time_profile": Example(
            "publish_weekday publish_hour n_top mean_best_rank",
            [(3, 12, 1, 2), (4, 12, 1, 1)],
        ),
        "hashtag_ranking": Example(
            "hashtag n_entries mean_rank", [("fun", 1, 1), ("x", 1, 1)]
        ),
        "query_match_rank": Example(
            "title_match description_match n_entries mean_rank",
            [("all", "none", 1, 1), ("none", "none", 2, 2.5)],
        ),
        "snapshot_head": Example("hit_seq", [(2,), (3,), (5,), (6,), (7,)]),
        "snapshot_row_count": Example(
            "n_rows n_hits n_null_key n_repeats n_kept n_filled", [(7, 6, 1, 1, 4, 3)]
        ),
        "check_not_null": Example(
            "column_name n_null n_empty passed",
            [
                ("date_extract", 0, 0, True),
                ("video_id", 1, 1, False),
                ("channel_id", 1, 0, False),
            ],
            "required",
        ),
        "check_value_types": Example(
            "hit_seq column_name reason blocks_load",
            [(2, "view_count", "format", True), (3, "like_count", "range", False)],
        ),
        "check_primary_key": Example("*", [("c9", "duplicate", 2), (None, "null", 1)]),
        "check_foreign_key": Example(
            "source_table channel_id n_rows", [("staged_hits", "C1", 2)]
        ),
        "paging_audit": Example(
            "n_calls n_failed n_pages n_hits n_lost n_short stop_reason",
            [(5, 1, 3, 3, 1, 1, "end")],
        ),
        "lookup_retry_list": Example(
            "video_id part reason n_hits",
            [
                ("a", "snippet", "missing", 2),
                ("b", "snippet", "missing", 1),
                ("b", "statistics", "failed", 1),
                ("c", "snippet", "missing", 1),
                ("c", "statistics", "empty", 1),
            ],
        ),
        "archive_warehouse_reconcile": Example(
            "n_same n_moved n_archive_only n_stored_only", [(1, 1, 1, 1)]
        ),
    },
    "history": {
        "top_n_results": Example("rank view_count", [(3, None)], "video_id = 'c'"),
        "channel_video_counts": Example(
            "n_videos n_top", [(2, 2), (1, 1), (2, 1)], "channel_id = 'c2'"
        ),
        "dashboard_rollup": Example(
            "grain n_searches n_videos n_channels total_views",
            [
                *((grain, 1, 3, 2, 50) for grain in ("search", "region")),
                *((grain, 1, 1, 1, 25) for grain in ("search", "region")),
                ("all", 2, 3, 2, 55),
            ],
            "day(date_extract) = 1",
        ),
        "channel_rolling_visibility": Example(
            "date_extract n_top share n_top_7d share_7d",
            [(day(2), 1, 1 / 3, 1, 1 / 7), (day(4), 1, 1, 2, 2 / 8)],
            "channel_id = 'c3'",
        ),
        "channel_title_history": Example(
            "channel_title valid_from valid_to is_stored",
            [
                ("A", day(1), day(4), True),
                ("B", day(4), day(6), False),
                ("A", day(6), None, True),
            ],
        ),
        "rank_day_over_day": Example(
            "video_id rank_gain days_since_prev",
            [("a", -1, 1), ("b", 1, 1), ("c", -98, 1), ("d", -17, 2)],
            "prev_rank IS NOT NULL",
        ),
        "top_churn": Example(
            "date_extract video_id movement rank prev_rank",
            [
                (day(2), "d", "entered", 3, None),
                (day(2), "c", "left", 101, 3),
                (day(4), "a", "left", None, 2),
                (day(4), "b", "left", None, 1),
            ],
        ),
        "top_movers": Example(
            "video_id direction place rank_gain",
            [
                ("b", "up", 1, 1),
                ("c", "down", 1, -98),
                ("a", "down", 2, -1),
                ("d", "down", 1, -17),
            ],
        ),
        "ranking_stability": Example(
            "n_common jaccard n_concordant n_discordant kendall_tau",
            [(3, 3 / 4, 2, 1, 1 / 3), (1, 1 / 4, 0, 0, None)],
        ),
        "rank_band_transitions": Example(
            "from_band to_band n_moves share",
            [
                ("1-10", "1-10", 2, 2 / 3),
                ("1-10", "101+", 1, 1 / 3),
                ("absent", "1-10", 1, 1),
            ],
        ),
        "ranking_volatility": Example(
            "date_extract turnover surge",
            [(day(2), (3 - 2 * RANK_TWO_DISCOUNT) / (3 + 2 * RANK_TWO_DISCOUNT), None)],
        ),
        "top_streaks": Example(
            "video_id first_date last_date n_snapshots best_rank ongoing",
            [
                ("a", day(1), day(2), 2, 1, False),
                ("b", day(1), day(2), 2, 1, False),
                ("c", day(1), day(1), 1, 3, False),
                ("d", day(2), day(4), 2, 3, True),
            ],
            "region_code = 'RU'",
        ),
        "top_retention": Example("*", [(day(2), 0, 1, 1, 1), (day(2), 2, 1, 1, 1)]),
        "video_time_to_rank": Example(
            "video_id days_to_listing days_to_top best_rank", [("d", 1, 1, 3)]
        ),
        "growth_rank_correlation": Example("n correlation", [(2, 1), (0, None)]),
        "video_daily_growth": Example(
            "video_id views_gained views_per_day",
            [("a", 0, 0), ("b", 15, 15), ("c", None, None), ("d", 4, 2)],
            "prev_date IS NOT NULL",
        ),
        "edit_rank_effect": Example(
            "video_id title_changed description_changed rank_before rank_after",
            [("a", True, False, 1, 2)],
        ),
        "region_rank_compare": Example(
            "region_a n_common n_only_a n_only_b mean_rank_gap", [("RU", 1, 2, 0, 3)]
        ),
        "search_overlap": Example(
            "region_a n_common n_either jaccard", [("RU", 1, 4, 1 / 4)]
        ),
        "missing_snapshots": Example(
            "region_code first_missing last_missing n_days",
            [
                ("RU", day(0), day(0), 1),
                ("RU", day(3), day(3), 1),
                ("US", day(2), day(4), 3),
            ],
        ),
    },
    "titles": {
        "title_word_lift": Example("word n_videos n_top lift", [("cat", 5, 2, 2)])
    },
}


@pytest.mark.parametrize(
    ("name", "tables"), [(n, t) for t in EXAMPLES for n in EXAMPLES[t]]
)
def test_worked_example(spark, tmp_path, name, tables):
    columns, expected_rows, condition = EXAMPLES[tables][name]
    result_df = QUERIES[name](spark, write_data_folder(tmp_path, **TABLES[tables]))
    assert_rows(result_df.filter(condition).select(*columns.split()), expected_rows)
