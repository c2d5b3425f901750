"""Approximate nearest neighbours by cosine similarity, using query-aware LSH collision counting.

Based on Huang, Feng, Zhang, Fang and Ng, "Query-aware locality-sensitive hashing for approximate
nearest neighbor search" (VLDB 2015).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

_NEIGHBOUR_SCHEMA = "query_id long, query_key long, vec_id long, score double"


@dataclass(frozen=True)
class LshConfig:
    """``miss`` bounds the probability that a vector within the final radius is not verified."""

    projections: int = 128
    window: float = 1.0
    miss: float = 0.05
    first_radius: float = 1 / 16
    seed: int = 0

    @property
    def min_collisions(self) -> int:
        """The highest count a vector at the search radius reaches with probability ``1 - miss``."""
        n = self.projections
        collision_prob = math.erf(self.window / math.sqrt(2))
        cdf = 0.0
        for count in range(n):
            cdf += (
                math.comb(n, count)
                * collision_prob**count
                * (1 - collision_prob) ** (n - count)
            )
            if cdf > self.miss:
                return count
        return n


def _to_matrix_and_norms(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and norms. Power-of-two scaling is exact and keeps squares finite."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


class _ShardIndex:
    """An LSH index over one shard of vectors, with one sorted array per random projection."""

    def __init__(self, rows: pa.Table, lsh_config: LshConfig):
        self.hashing = lsh_config
        self.threshold = lsh_config.min_collisions
        self.ids = rows["id"].to_numpy()
        self.vectors, self.norms = _to_matrix_and_norms(rows)
        shape = lsh_config.projections, self.vectors.shape[1]
        self.lines = np.random.default_rng(lsh_config.seed).standard_normal(shape)

        # Offset the arrays into disjoint ranges of one axis so one binary search covers them all.
        self.reach = 2 * np.linalg.norm(self.lines, axis=1).max() + 1
        self.origins = 2 * self.reach * np.arange(lsh_config.projections)
        projected = self.lines @ (self.vectors.T / self.norms) + self.origins[:, None]
        order = np.argsort(projected, axis=1)
        self.places = np.take_along_axis(projected, order, 1).ravel()
        self.members = order.ravel()

    def _between(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        return [
            self.members[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def search(
        self, query_id: int, query: np.ndarray, norm: float, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` ids and cosines, expanding the radius until it covers them all."""
        centres = self.lines @ (query / norm) + self.origins
        low = high = np.searchsorted(self.places, centres)
        collisions = np.zeros(len(self.ids), np.int64)
        unverified = self.ids != query_id
        ids = self.ids[:0]
        scores = np.empty(0)
        radius = self.hashing.first_radius
        while True:
            half_width = min(self.hashing.window * radius, self.reach)
            new_low, new_high = np.searchsorted(
                self.places, [centres - half_width, centres + half_width]
            )
            new_hits = self._between(new_low, low) + self._between(high, new_high)
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(collisions)
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(unverified & (collisions >= self.threshold))
            unverified[candidates] = False
            cosines = (self.vectors[candidates] * query).sum(axis=1) / (
                self.norms[candidates] * norm
            )
            ids = np.append(ids, self.ids[candidates])
            scores = np.append(scores, cosines)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            kth_distance = (
                math.sqrt(max(0.0, 2 - 2 * scores[-1])) if len(ids) == k else math.inf
            )
            if kth_distance <= radius or not unverified.any():
                return ids, scores
            radius = min(2 * radius, radius + 0.5, kth_distance)


def _search_tile(
    queries: pa.Table, rows: pa.Table, k: int, lsh_config: LshConfig
) -> pa.Table:
    query_indices = []
    ids = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(queries) and len(rows):
        shard = _ShardIndex(rows, lsh_config)
        for query_index, query in enumerate(
            zip(queries["id"].to_numpy(), *_to_matrix_and_norms(queries))
        ):
            neighbour_ids, cosines = shard.search(*query, k)
            query_indices += [query_index] * len(neighbour_ids)
            ids.append(neighbour_ids)
            scores.append(cosines)
    query_rows = queries.select(["id", "key"]).take(pa.array(query_indices, pa.int64()))
    columns = [*query_rows.columns, np.concatenate(ids), np.concatenate(scores)]
    return pa.table(columns, names=["query_id", "query_key", "vec_id", "score"])


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Keep distinct rows with an id and a finite, non-zero vector; add a partitioning ``key``."""
    vector = col("vector")
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == math.inf)
    )
    typed_rows = rows.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    valid_rows = (
        typed_rows.dropna()
        .filter(~is_invalid & exists(vector, lambda x: x != 0))
        .distinct()
    )
    return valid_rows.select(
        "id", xxhash64("id", vector).alias("key"), vector.cast("array<double>")
    )


def _replicate_to_tiles(
    rows: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash rows into ``n_partitions`` and replicate them to every partition of the other side."""
    tile_columns: dict[str, Column] = {
        "size": size("vector"),
        partition_col: pmod("key", lit(n_partitions)).cast("int"),
        replica_col: explode(sequence(lit(0), lit(n_replicas - 1))),
    }
    return rows.withColumns(tile_columns)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    lsh_config: LshConfig = LshConfig(),
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    All vectors are indexed in shards of about ``shard_rows``, and each block of about
    ``block_rows`` queries searches every shard, so no task or broadcast grows with the data. Within
    a shard, the windows around the query's projections expand incrementally. Vectors with enough
    collisions are verified; ``score`` is their exact cosine similarity in double precision.

    Ranks start at 1 and ties go to the smaller id. Self-matches are excluded, and a query with
    fewer than ``k`` candidates returns them all. Rows are skipped if the id or vector is null, or
    if the vector is zero or has a null or non-finite component. Duplicate rows count once, only
    vectors of equal dimension are compared, extra columns are ignored, and empty input yields
    empty output.
    """
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    index_rows, query_rows = (
        _prepare_vectors(rows, id_column, vector_column) for rows in (vectors, queries)
    )
    index_rows = _replicate_to_tiles(index_rows, "shard", n_shards, "block", n_blocks)
    query_rows = _replicate_to_tiles(query_rows, "block", n_blocks, "shard", n_shards)

    # Tiles are small but compute-heavy, so repartition explicitly to prevent size-based coalescing.
    tile_keys = "size", "shard", "block"
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(4 * n_shards * n_blocks, 64 * n_cores)
    left, right = (
        side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
        for side in (query_rows, index_rows)
    )
    neighbours = left.cogroup(right).applyInArrow(
        lambda q, v: _search_tile(q, v, k, lsh_config), _NEIGHBOUR_SCHEMA
    )

    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        desc("score"), "vec_id"
    )
    ranked = neighbours.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
