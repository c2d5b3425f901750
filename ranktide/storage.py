"""Shared file system utilities for scratch space, reports and small control files."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ranktide.settings import local_paths_are_shared, is_local_mode, runs_on_one_machine

log = logging.getLogger(__name__)

# Cache of local checkpoint roots verified to be shared by the driver and executors.
_mounted_roots: set[str] = set()


def hadoop_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop settings under ``prefix``, with the prefix stripped from keys."""
    return dict(spark._jsc.hadoopConfiguration().getPropsWithPrefix(prefix))


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with ``text``. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self.uri}")


class NewFolder(SharedPath):
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def _is_shared_mount(spark: SparkSession, root: str) -> bool:
    """Check whether the driver and executors share a local directory, using a small test write.

    Writes to an executor's own disk raise no error; the rows are silently missing on read.
    """
    if root not in _mounted_roots:
        n_tasks = spark.sparkContext.defaultParallelism
        probe_dir = NewFolder(spark, root, "trial-")
        try:
            if (
                write_and_read_back(
                    spark.range(n_tasks, numPartitions=n_tasks), probe_dir.path
                ).count()
                == n_tasks
            ):
                _mounted_roots.add(root)
        finally:
            probe_dir.remove()
    return root in _mounted_roots


def _checkpoint_root(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only local mode can do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ranktide-"))
        checkpoint_dir = sc.getCheckpointDir()
    root = f"{checkpoint_dir}/ranktide-{sc.applicationId}"
    if not runs_on_one_machine(spark) and not local_paths_are_shared(spark):
        if SharedPath(spark, checkpoint_dir).uri.startswith(
            "file:"
        ) and not _is_shared_mount(spark, root):
            raise RuntimeError(
                f"spark.checkpoint.dir is a local folder ({checkpoint_dir}) that the executors do not "
                "share; mount it on every machine, or name a folder on a shared file system"
            )
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory for results that outlive the call."""
    return NewFolder(spark, _checkpoint_root(spark), f"{label}-").path


def write_and_read_back(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write rows to a new Parquet directory and read them back, using ``read_session`` if given."""
    rows.write.parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def checkpoint_to_parquet(
    rows: DataFrame, read_session: SparkSession | None = None
) -> DataFrame:
    """Materialize rows in a scratch Parquet table to truncate lineage and survive executor loss.

    ``DataFrame.checkpoint`` would retain the plan's size estimate, which grows without bound in
    iterative joins. A Parquet table reports its actual size and allows downstream column pruning.
    """
    return write_and_read_back(
        rows, scratch_path(rows.sparkSession, "rows"), read_session
    )


class Scratch:
    """Context manager for scratch tables. Each table is deleted when replaced or on exit."""

    def __init__(self) -> None:
        self._folders: dict[str, NewFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.popitem()[1].remove()

    def store(
        self, name: str, rows: DataFrame, read_session: SparkSession | None = None
    ) -> DataFrame:
        """Like ``checkpoint_to_parquet``. ``rows`` may read the previous table with this ``name``."""
        scratch_dir = NewFolder(
            rows.sparkSession, _checkpoint_root(rows.sparkSession), "rows-"
        )
        try:
            stored_df = write_and_read_back(rows, scratch_dir.path, read_session)
        except BaseException:
            scratch_dir.remove()
            raise
        if name in self._folders:
            self._folders[name].remove()
        self._folders[name] = scratch_dir
        return stored_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows in a scratch table for reuse in a ``with`` block, and delete it on exit."""
    with Scratch() as scratch:
        yield scratch.store("rows", rows)


def record(rows: DataFrame, report_dir: str, report_name: str) -> DataFrame:
    """Write audit records to ``<report_dir>/<report_name>/run=<id>`` and read them back."""
    return write_and_read_back(
        rows, NewFolder(rows.sparkSession, f"{report_dir}/{report_name}", "run=").path
    )


def report(rows: DataFrame, report_dir: str, report_name: str) -> DataFrame:
    """Record rows that need review, and log a warning if there are any."""
    written_df = record(rows, report_dir, report_name)
    if not written_df.isEmpty():
        log.warning(
            "found %s; see %s/%s",
            report_name.replace("_", " "),
            report_dir,
            report_name,
        )
    return written_df
