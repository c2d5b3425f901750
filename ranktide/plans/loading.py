"""Load hits into the warehouse: validate, stage, insert channels, then write facts.

Each write is atomic and channels are written before facts. An interrupted run therefore leaves at
worst some unreferenced channels and its staging table, which ``resume_interrupted_run`` publishes.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from ranktide.operators.checks import (
    ensure_channel_key,
    ensure_no_violations,
    find_unknown_channels,
)
from ranktide.operators.clean import clean_hits
from ranktide.operators.dimension import (
    LOAD_ORDER,
    get_first_seen_channels,
    find_new_channels,
)
from ranktide.operators.joins import join_lookup
from ranktide.period import distinct_dates
from ranktide.schemas import SNAPSHOT_KEY
from ranktide.sources.warehouse import Warehouse
from ranktide.storage import NewFolder


class LoadMode(StrEnum):
    """How a load handles snapshots that already exist in the warehouse."""

    APPEND = "append"
    REPLACE = "replace"


@dataclass(frozen=True)
class StagingResult:
    """The ``rows`` that a step wrote, read back from storage, and its ``rejected`` report."""

    rows: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class LoadResult(StagingResult):
    """The facts that a load wrote, and its ``new_channels`` with the date of their first fact."""

    new_channels: DataFrame


@dataclass(frozen=True)
class _PublishPlan:
    """How to publish the staged rows. Persisted with them so that an interrupted run can resume.

    ``replaces`` is the directory that lists the snapshots to replace; None means append.
    """

    run: str
    origin: Sequence[str]
    replaces: str | None


def stage(
    warehouse: Warehouse,
    rows: DataFrame,
    snapshots_to_replace: DataFrame | None = None,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the staging table with rows that will be appended or replace ``snapshots_to_replace``.

    ``origin`` names string columns that record a row's lineage. They are stored with the row, and
    break ties between rows with the same snapshot and rank when choosing a new channel's title.
    """
    run_dir = NewFolder(
        warehouse.spark, f"{warehouse.location}/reports/reloaded_snapshots", "run="
    )
    if snapshots_to_replace is not None:
        snapshots_to_replace.write.parquet(run_dir.path)
    plan = _PublishPlan(
        run_dir.name, origin, None if snapshots_to_replace is None else run_dir.uri
    )
    return warehouse.staging.overwrite(rows, origin, note=json.dumps(asdict(plan)))


def stage_hits(
    warehouse: Warehouse, hits: DataFrame, mode: LoadMode = LoadMode.APPEND
) -> StagingResult:
    """Report rejected snapshots and overwrite the staging table with the accepted ones."""
    with clean_hits(hits).computed_once() as cleaned:
        rejected = warehouse.report("rejected_snapshots", cleaned.rejected())
        accepted = (
            hits.select(*SNAPSHOT_KEY)
            .distinct()
            .join(rejected, list(SNAPSHOT_KEY), "left_anti")
        )
        snapshots_to_replace = accepted if LoadMode(mode) is LoadMode.REPLACE else None
        return StagingResult(
            stage(warehouse, cleaned.accepted(), snapshots_to_replace), rejected
        )


def insert_new_channels(
    warehouse: Warehouse, staged: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Insert and return the staged channels missing from the dimension. Existing rows never change.

    Raises ``ConstraintError`` if any stored channel id is null or duplicated after the insert.
    """
    new_channels = find_new_channels(
        get_first_seen_channels(staged, order_by), warehouse.channels.read()
    )
    inserted = warehouse.channels.append(new_channels, extra=["date_extract"])
    ensure_channel_key(warehouse.channels.read())
    return inserted


def _load_channels(
    warehouse: Warehouse, staged: DataFrame, origin: Sequence[str]
) -> DataFrame:
    """Insert new channels, then verify that every staged channel exists in the dimension."""
    inserted = insert_new_channels(warehouse, staged, (*LOAD_ORDER, *origin))
    unknown_channels = find_unknown_channels(staged, warehouse.channels.read())
    ensure_no_violations(unknown_channels, "every fact must name a stored channel")
    return inserted


def append_staged(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Load channels, append the staged rows to the fact table, and return the facts as read back."""
    _load_channels(warehouse, staged, origin=())
    return warehouse.videos.append(staged)


def publish_staging(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Publish the staging table using its saved plan, drop it, and return new facts and channels.

    Every step is safe to retry. Appends are not idempotent, so each records its run id as a guard.
    """
    plan = _PublishPlan(**json.loads(warehouse.staging.note()))
    staged = warehouse.staging.read(extra=plan.origin)
    channels = _load_channels(warehouse, staged, plan.origin)
    if plan.replaces:
        reader = warehouse.spark.read.schema(staged.select(*SNAPSHOT_KEY).schema)
        facts = warehouse.videos.replace_keys(reader.parquet(plan.replaces), staged)
    elif warehouse.videos.note() == plan.run:
        facts = warehouse.videos.read().limit(0)
    else:
        facts = warehouse.videos.append(staged, plan.origin, note=plan.run)
    warehouse.staging.drop()
    return facts, channels


def load_hits(
    warehouse: Warehouse, hits: DataFrame, mode: LoadMode = LoadMode.APPEND
) -> LoadResult:
    """Clean, rank and load raw hits.

    Appending a snapshot again duplicates its facts. Replace mode is idempotent: an accepted
    snapshot overwrites the stored one, even if cleaning removed all of its rows.
    """
    rejected = stage_hits(warehouse, hits, mode).rejected
    facts, channels = publish_staging(warehouse)
    return LoadResult(facts, rejected, channels)


def resume_interrupted_run(warehouse: Warehouse) -> DataFrame:
    """Publish an interrupted run's staging table, drop it, and return the newly written facts.

    A load started by this library resumes in its original mode. Externally staged data has no
    publish plan, so snapshots that already have facts are treated as published and the rest are
    appended. In both cases this job can itself be safely interrupted and rerun.
    """
    if not warehouse.staging.exists():
        return warehouse.videos.read().limit(0)
    if warehouse.staging.note():
        return publish_staging(warehouse)[0]
    staged = warehouse.staging.read()
    published = (
        warehouse.videos.read(distinct_dates(staged)).select(*SNAPSHOT_KEY).distinct()
    )
    facts = append_staged(
        warehouse, join_lookup(staged, published, SNAPSHOT_KEY, "left_anti")
    )
    warehouse.staging.drop()
    return facts
