"""Test that query results exactly match their reference SQL definitions."""

import pytest

from ranktide.catalog import QUERIES
from ranktide.definitions import get_definition_names, get_sql_definition
from tests.comparison import assert_matches_sql

DEFINED_QUERIES = [name for name in QUERIES if name in get_definition_names()]

# Queries whose plan changes when a group or file is too large for one task.
SPLITTING_QUERIES = [
    "adjacent_rank_compare",
    "channel_concentration",
    "rank_attribute_spearman",
    "rank_band_profile",
    "ranking_stability",
    "raw_csv_scan",
    "snapshot_head",
    "staging_load",
    "stream_hit_enrichment",
    "top_retention",
    "videos_repair_snapshots",
]


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_matches_sql_when_groups_are_split_across_tasks(
    spark, awkward_dir, tiny_limits, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_sql_definition(name), awkward_dir
    )
