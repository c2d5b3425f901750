"""Write text files with explicit file names directly from the executors.

Spark's writers generate their own file names and commit partition directories sequentially, which
does not suit an archive made up of a large number of small, named files.
"""

import re
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ranktide.storage import SharedPath, hadoop_settings

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Called inside a task; returns a file system and the target directory's path on it.
FileSystemFactory = Callable[[], tuple[fs.FileSystem, str]]

# Maps Hadoop S3A settings to the equivalent PyArrow S3FileSystem arguments.
_S3_ARGUMENTS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}
_HADOOP_URI = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)


def write_files(df: DataFrame, output_dir: str, header: str = "") -> DataFrame:
    """Write ``header`` and then each row's ``text`` to its ``file``, relative to ``output_dir``.

    A file's rows must be contiguous and ordered within one partition; they are streamed rather than
    buffered. The write is lazy and runs when the result is evaluated. The result has one row per
    file: its last input row without ``text``, plus ``n_bytes``. Each file is written atomically and
    overwrites any file with the same name, so task retries are safe.
    """
    fs_factory = get_filesystem_factory(
        df.sparkSession, SharedPath(df.sparkSession, output_dir).uri
    )
    schema = StructType([*df.drop("text").schema, StructField("n_bytes", LongType())])
    return df.mapInArrow(
        lambda batches: _write_partition(batches, fs_factory, header), schema
    )


def get_filesystem_factory(spark: SparkSession, uri: str) -> FileSystemFactory:
    """Build a file system factory from the session config. Hadoop URI paths are not URL-encoded."""
    scheme, authority, path = _HADOOP_URI.fullmatch(uri).groups("")
    base_uri = f"{scheme}://{authority}"
    if scheme == "file":
        return lambda: (fs.LocalFileSystem(), path)
    if scheme in ("s3", "s3a"):
        fs_kwargs = _s3_arguments(spark, authority)
        if fs_kwargs.keys() & {"region", "endpoint_override"}:
            return lambda: (fs.S3FileSystem(**fs_kwargs), authority + path)
        return lambda: (
            fs.S3FileSystem(region=fs.resolve_s3_region(authority), **fs_kwargs),
            authority + path,
        )
    if scheme == "hdfs":
        settings = {
            f"dfs.{name}": value
            for name, value in hadoop_settings(spark, "dfs.").items()
        }
        fs_kwargs = {
            "replication": int(settings.get("dfs.replication", 3)),
            "extra_conf": settings,
        }
        return lambda: (fs.HadoopFileSystem(host=base_uri, port=0, **fs_kwargs), path)
    return lambda: fs.FileSystem.from_uri(base_uri + quote(path))


def _s3_arguments(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return the S3 endpoint, region and credentials. Per-bucket settings take precedence."""
    bucket_settings = hadoop_settings(spark, f"fs.s3a.bucket.{bucket}.")
    settings = hadoop_settings(spark, "fs.s3a.") | bucket_settings
    ssl_disabled = settings.get("connection.ssl.enabled", "true").lower() == "false"
    fs_kwargs = {
        _S3_ARGUMENTS[name]: settings[name]
        for name in _S3_ARGUMENTS
        if settings.get(name)
    }
    return {"scheme": "http" if ssl_disabled else "https", **fs_kwargs}


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks of consecutive rows with the same ``file`` value."""
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch["file"]).run_ends.to_pylist():
            yield batch[start:end]
            start = end


def _write_partition(
    batches: Iterator[pa.RecordBatch], fs_factory: FileSystemFactory, header: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs_factory()
    for file, chunks in groupby(
        _split_batches_by_file(batches), key=lambda chunk: chunk["file"][0].as_py()
    ):
        parent_dir, _, name = f"{root}/{file}".rpartition("/")
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            n_bytes = stream.write(header.encode())
            for chunk in chunks:
                n_bytes += stream.write(
                    b"".join(chunk["text"].cast(pa.large_binary()).to_pylist())
                )
        filesystem.move(temp_path, f"{parent_dir}/{name}")
        yield chunk[-1:].drop_columns("text").append_column(
            "n_bytes", pa.array([n_bytes])
        )
