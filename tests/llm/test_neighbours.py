import math

import numpy as np
import pytest

from ranktide.llm import queries
from ranktide.llm.neighbours import find_nearest_neighbours
from tests.comparison import assert_rows
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours_df, vectors: np.ndarray) -> float:
    """Return recall@5 against exact cosine search, also checking scores and rank order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours_pdf = neighbours_df.toArrow().to_pandas().sort_values("rank")
    hits = []
    for query_id in range(0, len(vectors), 50):
        cosines = unit_vectors @ unit_vectors[query_id]
        top_k = neighbours_pdf[neighbours_pdf.query_id == query_id]
        cosines[query_id] = -np.inf
        assert (
            top_k["rank"].tolist() == [1, 2, 3, 4, 5]
            and top_k.score.is_monotonic_decreasing
        )
        assert top_k.score.tolist() == pytest.approx(cosines[top_k.vec_id], abs=1e-12)
        hits += np.isin(np.argsort(-cosines)[:5], top_k.vec_id).tolist()
    return np.mean(hits)


def test_recall_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert recall(queries.embedding_neighbours(spark, sample_dir), vectors) >= 0.9


@pytest.mark.parametrize(
    ("spread", "shard_rows"), [(0.1, 8192), (100, 8192), (100, 700)]
)
def test_recall_on_clustered_and_scattered_vectors(spark, spread, shard_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    vectors = (centroids + spread * rng.normal(size=centroids.shape)) * rng.random(
        (3000, 1)
    )
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 50 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, shard_rows=shard_rows, block_rows=25
    )
    assert recall(neighbours_df, vectors) >= 0.95


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        *[(3, [2e300, 0.0])] * 2,
        (2, [1e-300, 0.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(
        spark,
        f"{VECTORS_SCHEMA}, score int, key int",
        [(*row, 1, None) for row in rows],
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2, 3)")
    )
    assert_rows(neighbours_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)])
    assert (
        find_nearest_neighbours(table(spark, VECTORS_SCHEMA, []), vectors_df).collect()
        == []
    )
    assert (
        find_nearest_neighbours(vectors_df, table(spark, VECTORS_SCHEMA, [])).collect()
        == []
    )
