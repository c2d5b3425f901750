"""Test set similarity, connected components, PageRank and channel strength against brute force."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from ranktide.analytics.queries import channel_authority, channel_strength
from ranktide.definitions import get_sql_definition
from ranktide.operators.components import connected_components
from ranktide.operators.pagerank import pagerank
from ranktide.operators.similarity import SimilarSets
from ranktide.settings import MAX_GROUP_ROWS, overridden
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_rows, connect
from tests.rows import fact, write_data_folder


def make_random_sets() -> dict[int, set[int]]:
    """Generate sets of varied sizes with skewed item frequencies and a group of near-duplicates."""
    rng = Random(3)
    sets = {
        set_id: {
            int(rng.paretovariate(0.4)) % 90 for _ in range(rng.choice([1, 3, 9, 30]))
        }
        for set_id in range(60)
    }
    return sets | {set_id: {500, 501, 502, 503, set_id} for set_id in range(1000, 1015)}


def build_similar_sets(
    spark, sets: dict, threshold: Fraction, crowd_size: int
) -> SimilarSets:
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    members_df = spark.createDataFrame(pd.DataFrame(members, columns=["id", "item"]))
    return SimilarSets(members_df, threshold, crowd_size)


def expected_similar_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    pairs = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
    ]
    return [pair for pair in pairs if Fraction(*pair[2:]) >= threshold]


def components_from_edges(edges) -> set[frozenset]:
    component_by_node: dict = {}
    for a, b, *_ in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def components_from_labels(labels_df) -> set[frozenset]:
    nodes_by_component = defaultdict(set)
    for node, component in labels_df.collect():
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.parametrize("crowd_size", [4, 1000])
@pytest.mark.parametrize(
    "threshold", [Fraction(1, 10), Fraction(3, 5), Fraction(1)], ids=str
)
def test_similar_pairs_match_brute_force_jaccard(spark, threshold, crowd_size):
    sets = make_random_sets()
    pairs_df = build_similar_sets(spark, sets, threshold, crowd_size).pairs()
    assert_rows(pairs_df, expected_similar_pairs(sets, threshold))


def test_groups_are_exact_when_large_buckets_are_connected_first(spark):
    sets = make_random_sets()
    threshold = Fraction(2, 5)
    groups_df = build_similar_sets(spark, sets, threshold, crowd_size=4).groups()
    assert components_from_labels(groups_df) == components_from_edges(
        expected_similar_pairs(sets, threshold)
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(3000)),
        *((1000, leaf) for leaf in range(1001, 1040)),
        (-1, -2),
    ]
    labels_df = connected_components(
        spark.createDataFrame(pd.DataFrame(edges, columns=["a", "b"]))
    )
    assert components_from_labels(labels_df) == components_from_edges(edges)


def exact_pagerank(nodes: list, weights: dict) -> np.ndarray:
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    n_nodes = len(nodes)
    return np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transitions.T, np.full(n_nodes, 0.15 / n_nodes)
    )


def test_pagerank_with_cycle_sharded_hub_and_dangling_nodes(spark):
    weights = dict.fromkeys(pairwise([0, 1, 2, 3, 4, 0]), 1) | {(20, 20): 0, (6, 5): 2}
    weights |= {(5, target): target + 1 for target in (0, 2, *range(6, 15))}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_pdf = pd.DataFrame(rows, columns=["node", "target", "weight"])
    nodes = [*range(15), 20]
    with overridden(spark, {MAX_GROUP_ROWS: "4"}):
        ranks_df = pagerank(spark.createDataFrame(edges_pdf))
    assert_rows(ranks_df, zip(nodes, exact_pagerank(nodes, weights).tolist()))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def load_result_lists(data_dir: str) -> list[tuple]:
    """Return (query, region, ranks, channel IDs) per snapshot, with both lists in rank order."""
    sql = f"""
        SELECT search_query, region_code, list(rank ORDER BY rank, video_id),
               list(channel_id ORDER BY rank, video_id)
        FROM ({get_sql_definition("entries")}) GROUP BY search_query, region_code, date_extract"""
    return connect(data_dir).sql(sql).fetchall()


def expected_authority(data_dir: str) -> list[tuple]:
    channel_lists = [channels for *_, channels in load_result_lists(data_dir)]
    weights = Counter(
        (b, a) for channels in channel_lists for a, b in pairwise(channels) if a != b
    )
    weighted_in_degree = Counter(target for _, target in weights.elements())
    nodes = sorted(set().union(*channel_lists))
    return [
        (n, weighted_in_degree[n], rank)
        for n, rank in zip(nodes, exact_pagerank(nodes, weights).tolist())
    ]


def expected_strength(data_dir: str) -> list[tuple]:
    snapshots_by_search = defaultdict(list)
    for query, region, ranks, channels in load_result_lists(data_dir):
        snapshots_by_search[query, region].append(
            dict(zip(channels[::-1], ranks[::-1]))
        )
    rows = []
    for search_key, snapshots in snapshots_by_search.items():
        channel_index = {
            channel: i for i, channel in enumerate(set().union(*snapshots))
        }
        win_matrix = np.zeros((len(channel_index), len(channel_index)), dtype=int)
        for best_ranks in snapshots:
            for a, b in combinations(sorted(best_ranks, key=best_ranks.get), 2):
                win_matrix[channel_index[a], channel_index[b]] += (
                    best_ranks[a] < best_ranks[b]
                )
        wins = win_matrix.sum(axis=1)
        losses = win_matrix.sum(axis=0)
        colley_matrix = np.diag(2 + wins + losses) - win_matrix - win_matrix.T
        strength = np.linalg.solve(colley_matrix, 1 + (wins - losses) / 2)
        channel_stats = zip(
            channel_index, wins.tolist(), losses.tolist(), strength.tolist()
        )
        rows += [(*search_key, *row) for row in channel_stats]
    return rows


def test_authority_matches_exact_pagerank(spark, either_dir):
    assert_rows(
        channel_authority(spark, either_dir), expected_authority(either_dir), 1e-10
    )


def test_strength_matches_exact_colley_ratings(spark, either_dir):
    assert_rows(
        channel_strength(spark, either_dir), expected_strength(either_dir), 1e-8
    )


def test_strength_of_searches_too_large_for_one_task(spark, tmp_path):
    single_channel_facts = [
        fact(day_num, 1, "v", region_code="NA") for day_num in range(6)
    ]
    small_search_facts = [
        fact(1, 1, "v", "a", region_code="US"),
        fact(1, 2, "w", "b", region_code="US"),
    ]
    data_dir = write_data_folder(
        tmp_path,
        videos=generate_edge_case_tables(seed=2)["videos"]
        + single_channel_facts
        + small_search_facts,
    )
    with overridden(spark, {MAX_GROUP_ROWS: "4"}):
        assert_rows(
            channel_strength(spark, data_dir), expected_strength(data_dir), 1e-8
        )
