from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ranktide.operators.components import connected_components
from ranktide.schemas import CHANNELS_SCHEMA, VIDEOS_SCHEMA
from ranktide.settings import SHARED_LOCAL_PATHS, overridden
from ranktide.sources.datasets import dataset_path
from ranktide.sources.table import Table
from ranktide.storage import SharedPath, materialized, scratch_path
from tests.comparison import assert_rows
from tests.rows import day, fact, make_df, write_data_folder


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), VIDEOS_SCHEMA, by="date_extract")


def facts(spark, *rows):
    return make_df(spark, "videos", list(rows))


def videos(table: Table, dates=None) -> list[str]:
    return sorted(row.video_id for row in table.read(dates).collect())


def test_read_requires_existing_table_with_matching_schema(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    empty_df = table.create().read()
    assert empty_df.schema.simpleString() == VIDEOS_SCHEMA.simpleString()
    assert empty_df.isEmpty()
    with pytest.raises(TypeError, match="stored as"):
        Table(table.spark, table.path, CHANNELS_SCHEMA).read()


def test_new_table_instance_resolves_latest_version(spark, table):
    for _ in range(11):
        table.create()
        assert Table(spark, table.path, VIDEOS_SCHEMA).exists()
        table.drop()
        assert not Table(spark, table.path, VIDEOS_SCHEMA).exists()


def test_not_null_violation_leaves_table_unchanged(spark, table):
    table.create().append(facts(spark, fact(1, 1, "a")))
    with pytest.raises(PySparkException, match="channel_id must not be null"):
        table.replace_dates(
            [day(1)], facts(spark, fact(1, 1, "b"), fact(1, 2, "c", None))
        )
    assert videos(table) == ["a"]


def test_replace_keys_preserves_unmatched_rows_and_source_dataset(
    spark, table, tmp_path
):
    rows = [
        fact(1, 1, "old"),
        fact(1, 1, "other", region_code="US"),
        fact(2, 1, "emptied"),
    ]
    source_path = dataset_path(
        write_data_folder(tmp_path / "in", videos=[*rows, fact(3, 1, "c")]), "videos"
    )
    original_bytes = Path(source_path).read_bytes()
    original_df = table.create_from(source_path).read()

    keys_df = facts(spark, rows[0], rows[2]).select("region_code", "date_extract")
    for _ in range(2):
        table.replace_keys(keys_df, facts(spark, fact(1, 1, "new")))
        assert videos(table) == ["c", "new", "other"]
    assert videos(table, [day(2), day(3)]) == ["c"]
    assert original_df.count() == 4

    table.drop()
    assert Path(source_path).read_bytes() == original_bytes


def test_cleanup_removes_only_files_from_current_run(spark, table):
    table.create().append(facts(spark, fact(1, 1, "first run")))
    reopened_table = Table(spark, table.path, VIDEOS_SCHEMA, by="date_extract")
    reopened_table.overwrite(facts(spark, fact(1, 1, "superseded")))
    first_run_folders = reopened_table.retired_folders()
    reopened_table.overwrite(facts(spark, fact(1, 1, "current")))
    assert len(reopened_table.retired_folders()) == 2

    reopened_table.tidy()
    assert reopened_table.retired_folders() == first_run_folders
    assert videos(reopened_table) == ["current"]


def test_replace_dates_affects_only_target_partitions(spark, table):
    table.create().append(facts(spark, fact(1, 1, "a"), fact(2, 1, "b")))
    table.replace_dates([day(1)], facts(spark, fact(1, 1, "c")))
    assert [Path(folder).name for folder in table.retired_folders()] == [
        "date_extract=2024-03-01"
    ]
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_dates([day(1)], facts(spark, fact(2, 1, "d")))
    assert videos(table) == ["b", "c"]


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    version_file = SharedPath(spark, str(tmp_path / "1.json"))
    version_file.publish_text("first")
    with pytest.raises(FileExistsError):
        version_file.publish_text("second")
    assert version_file.read_text() == "first"


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    scratch_root = scratch_path(spark, "x").rpartition("/")[0]
    fallback_dir = spark.sparkContext.getCheckpointDir()
    assert scratch_root.startswith(spark.conf.get("spark.checkpoint.dir", fallback_dir))
    with materialized(spark.range(2)) as df:
        assert_rows(df, [(0,), (1,)])
        folder = df.inputFiles()[0].split("/")[-2]
        assert folder in SharedPath(spark, scratch_root).names()
    assert folder not in SharedPath(spark, scratch_root).names()


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    scratch_root = SharedPath(spark, scratch_path(spark, "x").rpartition("/")[0])
    initial_entries = set(scratch_root.names())
    components_df = connected_components(
        spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    )
    assert components_df.select("component").distinct().count() == 1
    assert len(set(scratch_root.names()) - initial_entries) == 1


def test_local_checkpoint_dir_requires_shared_mount_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("ranktide.storage.runs_on_one_machine", lambda _: False)
    monkeypatch.setattr("ranktide.storage._mounted_roots", set())
    with monkeypatch.context() as patch:
        # Simulate executors writing to their local disks, so the driver sees an empty directory.
        patch.setattr(
            "pyspark.sql.DataFrameWriter.parquet",
            lambda _, path: SharedPath(spark, path).make_folder(),
        )
        with pytest.raises(RuntimeError, match="local folder"):
            scratch_path(spark, "x")
        with overridden(spark, {SHARED_LOCAL_PATHS: "true"}):
            assert scratch_path(spark, "x")
    scratch_root = SharedPath(spark, scratch_path(spark, "x").rpartition("/")[0])
    assert not [name for name in scratch_root.names() if name.startswith("trial-")]
