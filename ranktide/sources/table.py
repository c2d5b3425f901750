"""Versioned Parquet tables with atomic commits.

Spark's append and overwrite modes move files one by one, so a job that fails mid-commit leaves a
partial load or loses a partition. Here, each write goes to a new directory and becomes visible only
when a small manifest listing the active directories is committed::

    <table>/data/write=<id>/[<date column or bucket>=<value>/]part-*.parquet
    <table>/versions/<number>.json

A job can therefore read a table while overwriting it, and can fail at any point without corrupting
it. Files from earlier runs are never deleted; ``retired_folders`` lists the unreferenced
directories. All version manifests must be retained. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, regexp_extract, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from ranktide.operators.joins import join_lookup
from ranktide.storage import NewFolder, SharedPath

# Internal column holding a row's storage location.
_PLACE = "_place"


@dataclass(frozen=True)
class _Version:
    """Version manifest: the active directories, plus the base dataset minus its replaced dates."""

    number: int = 0
    exists: bool = True
    schema: str = ""
    folders: list[str] = field(default_factory=list)
    base: str | None = None
    replaced_dates: list[str] = field(default_factory=list)
    note: str | None = None


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning on ``keys`` for tables with no date column. ``count`` is fixed per table."""

    keys: tuple[str, ...]
    count: int


def _get_partition_value(partition_dir: str) -> str:
    return partition_dir.rpartition("=")[2]


def _cast_to_schema_sql(column: StructField) -> str:
    """Build SQL that casts a column to its declared type and raises on a NOT NULL violation."""
    expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
    if not column.nullable:
        expr = f"coalesce({expr}, raise_error('{column.name} must not be null'))"
    return f"{expr} AS {column.name}"


class Table:
    """A Parquet table with a declared schema, partitioned ``by`` a date column or hash buckets."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by: str | Buckets | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by = by
        self._layout = schema.simpleString() + (
            f" in {by}" if isinstance(by, Buckets) else ""
        )
        self._data = f"{path}/data"
        self._written: list[NewFolder] = []
        self._last_seen = 0

    def exists(self) -> bool:
        return self._latest().exists

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        latest = self._latest()
        if not latest.exists:
            self._publish(_Version(latest.number))
        return self

    def create_from(self, dataset_path: str) -> "Table":
        """Create the table on top of a base Parquet dataset, without copying or modifying it."""
        latest = self._latest()
        if latest.exists:
            raise FileExistsError(f"table {self.path} exists already")
        self._publish(
            _Version(latest.number, base=SharedPath(self.spark, dataset_path).uri)
        )
        return self

    def drop(self) -> None:
        """Drop the table if it exists, and delete the data files written by this instance."""
        latest = self._latest()
        if latest.exists:
            self._publish(_Version(latest.number, exists=False))
        self.tidy()

    def note(self) -> str | None:
        """Return the note most recently committed with a write."""
        return self._current().note

    def read(
        self, dates: Collection[date] | None = None, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current version, optionally limited to ``dates``. Later writes are not visible.

        ``extra`` lists additional string columns that were written with the rows.
        """
        schema = StructType(
            [*self.schema, *(StructField(name, StringType()) for name in extra)]
        )
        partitions = None if dates is None else set(map(str, dates))
        return self._rows(self._current(), schema, partitions).drop(_PLACE)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, scanning only the partitions for those keys."""
        return self._matching(self._current(), keys_df, self._partitions(keys_df)).drop(
            _PLACE
        )

    def version_numbers(self) -> DataFrame:
        """Return a streaming DataFrame with the ``number`` of each committed version."""
        reader = self.spark.readStream.schema("number long").option(
            "pathGlobFilter", "*.json"
        )
        return reader.json(f"{self.path}/versions")

    def written_since(self, version_number: int) -> DataFrame:
        """Return the current rows in files added after ``version_number``, or all rows for 0."""
        current = self._current()
        previous = self._version(version_number)
        added_dirs = sorted(set(current.folders) - set(previous.folders))
        delta = replace(
            current,
            folders=added_dirs,
            base=None if current.base == previous.base else current.base,
        )
        return self._rows(delta, self.schema).drop(_PLACE)

    def append(
        self, df: DataFrame, extra: Sequence[str] = (), note: str | None = None
    ) -> DataFrame:
        """Append ``df`` and return its rows read back from storage.

        ``extra`` columns, such as lineage metadata, are stored in the files and returned, but are
        not part of the table schema.
        """
        version = self._current()
        new_dirs, written_df = self._write(df, extra)
        note = note or version.note
        self._publish(replace(version, folders=version.folders + new_dirs, note=note))
        return written_df

    def overwrite(
        self, df: DataFrame, extra: Sequence[str] = (), note: str | None = None
    ) -> DataFrame:
        """Create or overwrite the table with ``df``, and return its rows read back from storage."""
        latest = self._latest()
        new_dirs, written_df = self._write(df, extra)
        self._publish(_Version(latest.number, folders=new_dirs, note=note))
        return written_df

    def replace_dates(self, dates: Collection[date], df: DataFrame) -> None:
        """Overwrite the given date partitions with ``df``. Dates with no new rows are cleared."""
        version = self._current()
        partitions = set(map(str, dates))
        new_dirs, _ = self._write(df)
        if any(_get_partition_value(name) not in partitions for name in new_dirs):
            raise ValueError("the new rows have dates that are not being replaced")
        old_dirs = {
            name for name in version.folders if _get_partition_value(name) in partitions
        }
        self._swap(version, old_dirs, partitions, new_dirs)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        """Delete the rows matching ``keys_df``, insert ``df`` and return the new rows as stored.

        Only directories containing a match are rewritten, so new keys cost no more than an append.
        Their retained rows are written separately from the new rows, so directories do not grow.
        """
        version = self._current()
        matched_df = self._matching(version, keys_df, self._partitions(keys_df))
        locations = {
            location for (location,) in matched_df.select(_PLACE).distinct().collect()
        }
        old_dirs = locations & set(version.folders)
        base_dates = locations - set(version.folders)

        new_dirs, written_df = self._write(df)
        if locations:
            affected_df = self._rows(_Version(folders=sorted(old_dirs)), self.schema)
            if base_dates:
                base_df = self._rows(
                    replace(version, folders=[]), self.schema, base_dates
                )
                affected_df = affected_df.union(base_df)
            new_dirs += self._write(
                join_lookup(affected_df, keys_df, keys_df.columns, "left_anti")
            )[0]
        if locations or new_dirs:
            self._swap(version, old_dirs, base_dates, new_dirs)
        return written_df

    def retired_folders(self) -> list[str]:
        """List unreferenced directories, which are safe to delete once no job is using the table."""
        active_writes = self._live_writes()
        active_dirs = set(self._latest().folders)
        unreferenced_dirs = []
        for write_dir in SharedPath(self.spark, self._data).names():
            data_dirs = (
                self._folders_of(write_dir)
                if write_dir in active_writes
                else [write_dir]
            )
            unreferenced_dirs += [
                f"{self._data}/{name}" for name in data_dirs if name not in active_dirs
            ]
        return unreferenced_dirs

    def tidy(self) -> None:
        """Delete directories written by this instance that the table no longer references."""
        active_writes = self._live_writes()
        for write_dir in self._written:
            if write_dir.name not in active_writes:
                write_dir.remove()
        self._written = [
            write_dir for write_dir in self._written if write_dir.name in active_writes
        ]

    def _partition(self) -> Column:
        if isinstance(self.by, Buckets):
            return pmod(xxhash64(*self.by.keys), lit(self.by.count))
        return col(self.by)

    def _partitions(self, keys_df: DataFrame) -> set[str] | None:
        """Return the keys' partitions, or None (no pruning) for an empty or unpartitioned table."""
        version = self._current()
        if not self.by or not (version.folders or version.base):
            return None
        return {
            str(value)
            for (value,) in keys_df.select(self._partition()).distinct().collect()
        }

    def _matching(
        self, version: _Version, keys_df: DataFrame, partitions: set[str] | None
    ) -> DataFrame:
        matched_df = join_lookup(
            self._rows(version, self.schema, partitions),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        return matched_df.select(*self.schema.names, _PLACE)

    def _rows(
        self, version: _Version, schema: StructType, partitions: set[str] | None = None
    ) -> DataFrame:
        """Read a version, tagging each row with its directory or its date in the base dataset."""
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        paths = [
            f"{self._data}/{name}"
            for name in version.folders
            if partitions is None or _get_partition_value(name) in partitions
        ]
        if paths:
            source_dir = regexp_extract("_metadata.file_path", r".*/(write=.*)/", 1)
            df = reader.parquet(*paths).select(*schema.names, source_dir.alias(_PLACE))
        else:
            null_struct = lit(None).cast(schema.simpleString()).alias("row")
            df = (
                self.spark.range(0)
                .limit(0)
                .select(null_struct)
                .selectExpr("row.*", f"'' {_PLACE}")
            )
        if not version.base:
            return df

        base_df = self.spark.read.schema(schema).parquet(version.base)
        date_col = lit("")
        if isinstance(self.by, str):
            date_col = col(self.by)
            base_df = base_df.filter(
                ~date_col.isin([*map(date.fromisoformat, version.replaced_dates)])
            )
            if partitions is not None:
                base_df = base_df.filter(
                    date_col.isin([*map(date.fromisoformat, partitions)])
                )
        return df.union(base_df.select(*schema.names, date_col.cast("string")))

    def _write(
        self, df: DataFrame, extra: Sequence[str] = ()
    ) -> tuple[list[str], DataFrame]:
        write_dir = NewFolder(self.spark, self._data, "write=")
        self._written.append(write_dir)
        df = df.selectExpr(*map(_cast_to_schema_sql, self.schema), *extra)
        if self.by:
            partition_col = "bucket" if isinstance(self.by, Buckets) else self.by
            partitioned_df = df.withColumn(partition_col, self._partition()).hint(
                "rebalance", partition_col
            )
            partitioned_df.write.parquet(write_dir.path, partitionBy=partition_col)
        else:
            df.write.parquet(write_dir.path)
        new_dirs = self._folders_of(write_dir.name)
        return new_dirs, self._rows(_Version(folders=new_dirs), df.schema).drop(_PLACE)

    def _folders_of(self, write_dir: str) -> list[str]:
        """List a write's partition directories, or the write directory itself if unpartitioned."""
        if not self.by:
            return [write_dir]
        names = SharedPath(self.spark, f"{self._data}/{write_dir}").names()
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _swap(
        self,
        version: _Version,
        old_dirs: set[str],
        base_dates: set[str],
        new_dirs: list[str],
    ) -> None:
        """Commit ``new_dirs``, replacing ``old_dirs`` and the base dataset's ``base_dates``."""
        if version.base and isinstance(self.by, str):
            replaced_dates = sorted({*version.replaced_dates, *base_dates})
            version = replace(version, replaced_dates=replaced_dates)
        elif base_dates:
            version = replace(version, base=None)
        retained_dirs = [name for name in version.folders if name not in old_dirs]
        self._publish(replace(version, folders=retained_dirs + new_dirs))

    def _live_writes(self) -> set[str]:
        return {data_dir.partition("/")[0] for data_dir in self._latest().folders}

    def _version_file(self, version_number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/versions/{version_number:010}.json")

    def _latest(self) -> _Version:
        # Version numbers are contiguous, so exponential search finds the latest in a few probes.
        stride = 1
        while stride:
            if self._version_file(self._last_seen + stride).exists():
                self._last_seen += stride
                stride *= 2
            else:
                stride //= 2
        return self._version(self._last_seen)

    def _version(self, version_number: int) -> _Version:
        if not version_number:
            return _Version(exists=False)
        return _Version(**json.loads(self._version_file(version_number).read_text()))

    def _current(self) -> _Version:
        version = self._latest()
        if not version.exists:
            raise FileNotFoundError(f"table {self.path} does not exist")
        if version.schema != self._layout:
            raise TypeError(f"table {self.path} is stored as {version.schema}")
        return version

    def _publish(self, pending: _Version) -> None:
        """Commit ``pending`` as the next version. Fails if another writer committed it first."""
        version = replace(pending, number=pending.number + 1, schema=self._layout)
        self._version_file(version.number).publish_text(json.dumps(asdict(version)))
