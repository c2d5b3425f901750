from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ranktide.llm import bucket_links, queries
from ranktide.llm.bagminhash import build_shingle_bags, compute_signatures
from ranktide.llm.near_duplicates import (
    SimilarityConfig,
    drop_duplicates,
    assign_duplicate_classes,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    random_text,
    table,
)


def bag(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection_size = sum(
        min(left[key], right[key]) for key in left.keys() & right.keys()
    )
    return intersection_size / (left.total() + right.total() - intersection_size)


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags = list(map(bag, texts))
    class_ids = np.arange(len(texts))
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        if class_ids[a] != class_ids[b] and similarity(bags[a], bags[b]) >= 0.8:
            class_ids[np.isin(class_ids, class_ids[[a, b]])] = class_ids[[a, b]].min()
    return class_ids.tolist()


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([1, 1, 0], [0, 1, 1]),
        ([900, 5, 70], [500, 9, 333]),
        ([2] * 3000, [1, 3] * 1500),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(first, second):
    texts = [
        " ".join(f"w{trial}-{word} " * count for word, count in enumerate(counts))
        for trial in range(100)
        for counts in (first, second)
    ]
    signatures = compute_signatures(build_shingle_bags(pa.array(texts), 1), 256)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = similarity(bag(texts[0], 1), bag(texts[1], 1))
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.012)
    assert match_rates.std() == pytest.approx(
        (jaccard * (1 - jaccard) / 256) ** 0.5, rel=0.3
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        [random_text(Random(count), count) for count in (0, 1, 6, 50, 5000)] * 9
    )
    batch_signatures = compute_signatures(build_shingle_bags(texts, 5), 160)
    for i in range(5):
        single_signature = compute_signatures(
            build_shingle_bags(texts[i : i + 1], 5), 160
        )
        assert (single_signature == batch_signatures[i]).all()


def test_dense_clusters_chains_and_shared_passages_match_brute_force_with_small_blocks(
    spark,
):
    rng = Random(1)
    base = random_text(rng, 120)
    passage = random_text(rng, 70)
    line = random_text(rng, 10) + "\n"
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *(replace_random_words(rng, base, rng.randrange(6)) for _ in range(200)),
        *(f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(120)),
        *(line * count for count in (2, 3, 20, 22, 40)),
        *chain,
    ]
    rng.shuffle(texts)
    classes_df = assign_duplicate_classes(
        make_documents(spark, texts), similarity=SimilarityConfig(block_bytes=60_000)
    )
    expected = brute_force_clusters(texts)
    assert_rows(
        classes_df,
        [
            (doc_id, class_id, expected.count(class_id))
            for doc_id, class_id in enumerate(expected)
        ],
    )


def test_templated_pages_are_clustered_without_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    template = random_text(rng, 100)
    texts = [f"{template} {random_text(rng, rng.randint(16, 30))}" for _ in range(400)]
    texts += [
        f"{template} {random_text(rng, 13)}",
        f"{texts[0]} again",
        replace_random_words(rng, texts[1], 1),
    ]
    visit_counts = []
    original_all_visits = bucket_links._all_visits

    def spy_all_visits(nodes, placed):
        visits_df = original_all_visits(nodes, placed)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(bucket_links, "_all_visits", spy_all_visits)
    classes_df = assign_duplicate_classes(
        make_documents(spark, texts), similarity=SimilarityConfig(block_bytes=30_000)
    )
    assert collect_by_id(classes_df, "class_id") == brute_force_clusters(texts)
    assert sum(visit_counts) < 5 * len(texts)


def test_sample_classes_match_brute_force(spark, sample_dir):
    texts = collect_by_id(queries.read_table(spark, sample_dir, "documents"), "text")
    class_ids = collect_by_id(
        queries.near_duplicate_classes(spark, sample_dir), "class_id"
    )
    assert class_ids == brute_force_clusters(texts) and len(set(class_ids)) < len(texts)


def test_handles_edge_case_rows(spark):
    rng = Random(2)
    long_text = random_text(rng, 150_000)
    short_text = random_text(rng, 12)
    rows = [
        (1, None),
        (2, " \n"),
        (None, "Two words"),
        (3, "two  WORDS"),
        *[(4, "repeated row")] * 2,
        (4, "another text with that id"),
        (5, long_text),
        (6, replace_random_words(rng, long_text, 50)),
        (7, f"{long_text[:200_000]} {random_text(rng, 100_000)}"),
        (None, "alone"),
        (8, short_text),
        (9, f"{short_text} exactly four-fifths"),
    ]
    schema = "doc_id long, text string, digest string, order int"
    docs_df = table(spark, schema, [(*row, "mine", None) for row in rows]).coalesce(2)
    expected_class_ids = [1, 1, 3, 3, 4, 4, 4, 5, 5, 7, None, 8, 8]
    assert_rows(
        assign_duplicate_classes(docs_df).drop("class_size"),
        zip([row[0] for row in rows], expected_class_ids),
    )
    expected_rows = [(*rows[i], "mine", None) for i in (0, 3, 4, 6, 7, 9, 10, 11)]
    assert_rows(drop_duplicates(docs_df), expected_rows)
    assert assign_duplicate_classes(make_documents(spark, [])).collect() == []
