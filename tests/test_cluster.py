"""Test jobs that materialize intermediate tables on a cluster with a mounted checkpoint directory."""

import pytest

from ranktide.catalog import QUERIES
from ranktide.definitions import get_sql_definition
from ranktide.storage import (
    checkpoint_to_parquet,
    materialized,
    scratch_path,
    write_and_read_back,
)
from tests.comparison import assert_matches_sql, assert_rows


def test_all_materialization_methods_preserve_rows(spark, as_cluster):
    df = spark.range(3)
    assert_rows(checkpoint_to_parquet(df), df)
    assert_rows(write_and_read_back(df, scratch_path(spark, "x")), df)
    with materialized(df) as materialized_df:
        assert_rows(materialized_df, df)


@pytest.mark.parametrize(
    "name",
    ["channels_insert_new", "check_foreign_key", "hits_to_leaderboard", "raw_csv_scan"],
)
def test_jobs_run_without_extra_config(spark, awkward_dir, as_cluster, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_sql_definition(name), awkward_dir
    )
