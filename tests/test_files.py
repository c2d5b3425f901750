"""Test filesystem configuration. Hosts and credentials are fake, and no connections are made."""

from collections.abc import Callable, Iterator

import pytest
from pyarrow import fs

from ranktide.sources.files import get_filesystem_factory, write_files

SPECIAL_CHARS_PATH = "the archive/100%20 #1?"


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Hadoop settings, and restore them on teardown."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_values = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_values[name] = hadoop_conf.get(name)
            hadoop_conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        if value is None:
            hadoop_conf.unset(name)
        else:
            hadoop_conf.set(name, value)


def test_special_characters_in_paths_are_preserved_across_filesystems(spark, tmp_path):
    assert (
        get_filesystem_factory(spark, f"mock:/{SPECIAL_CHARS_PATH}")()[1]
        == SPECIAL_CHARS_PATH
    )

    chunks_df = spark.range(3, numPartitions=1).selectExpr(
        "'a.txt' AS file", "string(id) AS text"
    )
    write_files(chunks_df, str(tmp_path / SPECIAL_CHARS_PATH), header=">").collect()
    assert (tmp_path / SPECIAL_CHARS_PATH / "a.txt").read_text() == ">012"


def test_s3_uses_session_config_with_per_bucket_overrides(spark, configure):
    configure(
        {
            "fs.s3a.endpoint": "general.invalid",
            "fs.s3a.endpoint.region": "eu-west-1",
            "fs.s3a.access.key": "key",
            "fs.s3a.secret.key": "secret",
            "fs.s3a.bucket.hits.endpoint": "hits.invalid:9000",
            "fs.s3a.bucket.hits.connection.ssl.enabled": "false",
        }
    )
    common_options = {
        "region": "eu-west-1",
        "access_key": "key",
        "secret_key": "secret",
    }
    bucket_fs = fs.S3FileSystem(
        endpoint_override="hits.invalid:9000", scheme="http", **common_options
    )
    default_fs = fs.S3FileSystem(
        endpoint_override="general.invalid", scheme="https", **common_options
    )
    assert bucket_fs != default_fs
    assert get_filesystem_factory(spark, f"s3a://hits/{SPECIAL_CHARS_PATH}")() == (
        bucket_fs,
        f"hits/{SPECIAL_CHARS_PATH}",
    )
    assert get_filesystem_factory(spark, "s3a://other/files")() == (
        default_fs,
        "other/files",
    )


def test_s3_region_is_resolved_when_endpoint_and_region_are_unset(spark, monkeypatch):
    monkeypatch.setattr(fs, "resolve_s3_region", {"hits": "eu-north-1"}.get)
    assert get_filesystem_factory(spark, "s3a://hits/files")()[0].region == "eu-north-1"


def test_hdfs_nameservice_uses_session_config(spark, configure, monkeypatch):
    configure({"dfs.nameservices": "pool", "dfs.replication": "2"})
    monkeypatch.setattr(fs, "HadoopFileSystem", dict)
    hdfs_kwargs, path = get_filesystem_factory(
        spark, f"hdfs://pool/{SPECIAL_CHARS_PATH}"
    )()
    assert (hdfs_kwargs["host"], hdfs_kwargs["replication"], path) == (
        "hdfs://pool",
        2,
        f"/{SPECIAL_CHARS_PATH}",
    )
    assert hdfs_kwargs["extra_conf"]["dfs.nameservices"] == "pool"
