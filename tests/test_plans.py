"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from ranktide.catalog import QUERIES
from ranktide.definitions import get_sql_definition
from ranktide.operators.groups import Groups, apply_by_group_size
from ranktide.operators.joins import join_lookup
from ranktide.settings import MAX_GROUP_ROWS, ROWS_PER_TASK, overridden
from tests.comparison import assert_matches_sql, assert_rows
from tests.rows import day, fact, make_df, write_data_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "adjacent_rank_compare",
        "assign_rank",
        "channel_best_rank",
        "channel_concentration",
        "channel_leaders",
        "channel_strength",
        "channel_video_counts",
        "edit_rank_effect",
        "growth_rank_correlation",
        "query_match_rank",
        "rank_attribute_correlation",
        "rank_attribute_spearman",
        "rank_band_profile",
        "rank_day_over_day",
        "snapshot_row_count",
    ],
)
def test_per_snapshot_and_per_search_queries_shuffle_once(
    spark, sample_dir, plan_of, name
):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("Exchange") == 1


@pytest.mark.parametrize("name", ["top_churn", "top_movers", "top_streaks"])
def test_facts_and_calendar_are_shuffled_once_each(spark, sample_dir, plan_of, name):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert plan_of(QUERIES[name](spark, sample_dir)).count("Exchange") == 2


@pytest.mark.parametrize(
    "name",
    [
        "ranking_stability",
        "rank_attribute_spearman",
        "adjacent_rank_compare",
        "rank_day_over_day",
        "top_movers",
        "growth_rank_correlation",
    ],
)
def test_partition_count_scales_with_input_and_results_match_sql(
    spark, tmp_path, plan_of, name
):
    conf = {ROWS_PER_TASK: "60", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for n_searches, n_tasks in [(40, 10), (120, 30)]:
        facts = [
            fact(
                day_num,
                1 + (day_num * i + n) % 7,
                f"v{i}",
                search_query=f"q{n}",
                view_count=day_num + i,
            )
            for n in range(n_searches)
            for day_num in (1, 2, 3)
            for i in range(5)
        ]
        data_dir = write_data_folder(tmp_path / str(n_searches), videos=facts)
        with overridden(spark, conf):
            result_df = QUERIES[name](spark, data_dir)
            assert_matches_sql(result_df, get_sql_definition(name), data_dir)
            final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
        assert set(re.findall(r"(\d+)\), REPARTITION_BY_(\w+)", final_plan)) == {
            (str(n_tasks), "NUM")
        }


@pytest.mark.parametrize(
    ("name", "n_tasks"),
    [
        ("rank_day_over_day", 40),
        ("top_movers", 30),
        ("growth_rank_correlation", 40),
    ],
)
def test_oversized_search_is_repartitioned_by_video_id(
    spark, tmp_path, plan_of, name, n_tasks
):
    facts = [
        fact(
            day_num,
            1 + (day_num * i + n) % 7,
            f"v{i}",
            search_query=f"q{n}",
            view_count=day_num + i,
        )
        for n, n_videos in enumerate([600] + [5] * 40)
        for day_num in (1, 2, 3)
        for i in range(n_videos)
    ]
    data_dir = write_data_folder(tmp_path / "data", videos=facts)
    with overridden(spark, {ROWS_PER_TASK: "60", MAX_GROUP_ROWS: "100"}):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, get_sql_definition(name), data_dir)
        final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert re.findall(r"video_id#\d+, (\d+)\), REPARTITION_BY_NUM", final_plan) == [
        str(n_tasks)
    ]


def test_reports_prune_columns_and_push_down_rank_filters(spark, sample_dir, plan_of):
    assert "description" not in plan_of(
        QUERIES["channel_leaderboard"](spark, sample_dir)
    )
    streaks_plan = plan_of(QUERIES["top_streaks"](spark, sample_dir), "formatted")
    assert "LessThanOrEqual(rank,100)" in streaks_plan


def test_read_lists_only_requested_date_partitions(spark, warehouse):
    warehouse.videos.append(
        make_df(spark, "videos", [fact(1, 1, "a"), fact(2, 1, "b")])
    )
    (file,) = warehouse.videos.read([day(2)]).inputFiles()
    assert "date_extract=2024-03-02" in file


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 500) AS key",
        "if(id % 50 = 0, NULL, pmod(xxhash64(id), 1000000)) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_with_aggregate_uses_skew_join_optimization(spark, skewed, plan_of, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, skew_join_conf):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)


def test_skewed_group_is_split_across_tasks_without_changing_results(spark, skewed):
    def compute_window_columns(groups: Groups) -> DataFrame:
        order = [desc("value"), "id"]
        sparse_id = expr("if(id % 9001 = 0, id, NULL)")
        df = groups.with_totals(groups.gather(skewed), n=count("*"))
        df = groups.with_sums_before(df, order, before=col("value"))
        df = groups.with_previous(df, order, previous=sparse_id)
        return groups.with_position(df, order, "position")

    conf = {
        MAX_GROUP_ROWS: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf | {"spark.sql.shuffle.partitions": "24"}):
        groups = Groups.measure(skewed, ["key"])
        assert not groups.small
        split_pdf = (
            compute_window_columns(groups)
            .withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
        )
        assert split_pdf[split_pdf.key == 0].task.nunique() > 3
        unsplit_df = compute_window_columns(Groups(("key",), small=True))
        assert_rows(
            compute_window_columns(groups).select(*unsplit_df.columns), unsplit_df
        )


@pytest.mark.parametrize(("limit", "n_split"), [(30_000, 0), (1000, 1), (1, 500)])
def test_only_oversized_groups_are_split(spark, skewed, monkeypatch, limit, n_split):
    def count_by_key(df: DataFrame, groups: Groups) -> DataFrame:
        return df.groupBy("key").count().withColumn("split", lit(not groups.small))

    monkeypatch.setattr("ranktide.operators.groups.MAX_SINGLED_OUT", 10)
    with overridden(spark, {MAX_GROUP_ROWS: str(limit)}):
        result_df = apply_by_group_size(skewed, ["key"], count_by_key)
    assert_rows(result_df.agg(F.sum("count"), count_if("split")), [(60_000, n_split)])
