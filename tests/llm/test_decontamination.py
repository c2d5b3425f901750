from collections import Counter
from itertools import pairwise
from math import log1p
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ranktide.llm import queries
from ranktide.llm.decontamination import MatchingConfig, drop_contaminated, find_leaks
from ranktide.llm.shingles import (
    WHITESPACE_WORD_RULE,
    ALPHANUMERIC_WORD_RULE,
    hash_words,
)
from ranktide.llm.simhash import HammingIndex, WindowFingerprints
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    random_text,
    table,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_word_hash_is_position_independent():
    texts = pa.array(["skipped", "Été, “été”\u00a0x9", "", "x9-ÉTÉ"])[1:]
    hashes, offsets = hash_words(texts, ALPHANUMERIC_WORD_RULE)
    assert offsets.tolist() == [0, 3, 3, 5]
    assert hashes[0] == hashes[1] == hashes[4] != hashes[2] == hashes[3]
    assert len(set(hash_words(texts, WHITESPACE_WORD_RULE).values)) == 4


@pytest.mark.parametrize("size", [1, 20, 255, 300])
def test_fingerprints_match_bitwise_majority_vote(size):
    hashes = np.random.default_rng(size).integers(2**64, size=1500, dtype=np.uint64)
    starts = np.arange(0, 1500 - size, 97)
    for start, fingerprint in zip(
        starts, WindowFingerprints(hashes, size).at(starts, size)
    ):
        window = hashes[start : start + size].tolist()
        votes = [sum(value >> bit & 1 for value in window) for bit in range(64)]
        assert fingerprint == sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > size
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    flip_masks = (
        sum(1 << b for b in rng.sample(range(64), n % 15)) for n in range(3000)
    )
    probes = np.array(
        [rng.choice(fingerprints) ^ mask for mask in flip_masks], np.uint64
    )
    fingerprints = np.array(fingerprints, np.uint64)
    actual = {
        pair
        for chunk in HammingIndex(fingerprints, radius).within_radius(probes)
        for pair in zip(*chunk)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )


def test_finds_exact_matches_of_any_length_and_offset_in_single_or_multiple_passes(
    spark,
):
    rng = Random(1)
    items = [f"item{n} {random_text(rng, n - 1)}" for n in [*range(1, 90), 300, 700]]
    item_offsets = [
        (item_id, rng.choice([0, rng.randrange(50)]))
        for item_id in [*range(len(items))] * 4
    ]
    texts = [
        f"{random_text(rng, offset)} {items[item_id].upper().replace(' ', ',\n')} {random_text(rng, offset % 3)}"
        for item_id, offset in item_offsets
    ]
    expected = [
        [{"item_id": item_id, "similarity": 1.0, "first_word": offset}]
        for item_id, offset in item_offsets
    ]
    docs = make_documents(spark, [*texts, texts[0], random_text(rng, 900)])
    for config in (MatchingConfig(), MatchingConfig(max_pass_shingles=2000)):
        actual = find_leaks(
            docs, table(spark, ITEMS_SCHEMA, enumerate(items)), matching=config
        )
        assert collect_by_id(actual, "leaks") == [*expected, expected[0], []]


def test_finds_near_duplicates_and_ignores_shared_templates(spark):
    rng = Random(2)
    template = random_text(rng, 50)
    items = [random_text(rng, 50) for _ in range(100)]
    lightly_edited, heavily_edited = (
        [replace_random_words(rng, item, n_edits) for item in items]
        for n_edits in (2, 15)
    )
    items += [f"{template} {random_text(rng, 8)}" for _ in range(50)]
    passages = [*lightly_edited, *heavily_edited, template]
    docs = make_documents(
        spark,
        [
            f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}"
            for passage in passages
        ],
    )
    actual = collect_by_id(
        find_leaks(docs, table(spark, ITEMS_SCHEMA, enumerate(items))), "leaks"
    )
    assert (
        sum(
            len(leaks) == 1 and 0.9 < leaks[0]["similarity"] < 1
            for leaks in actual[:100]
        )
        >= 95
    )
    assert not any(actual[100:])


def perturb_words(rng: Random, item: list[str]) -> list[str]:
    """Return a copy of ``item`` with a few random word substitutions, insertions or deletions."""
    perturbed = list(item)
    for _ in range(rng.randint(1, 4)):
        offset, (n_deleted, n_inserted) = rng.randrange(len(perturbed)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        perturbed[offset : offset + n_deleted] = words(rng, n_inserted)
    return perturbed


def find_best_passage(
    item: list[str], text: list[str], weights: dict
) -> tuple[float, int]:
    """Return the highest similarity of any item-length passage and the first offset reaching it."""
    item_bigrams = Counter(pairwise(item))

    def sum_weights(bigrams: Counter) -> float:
        return sum(weights[bigram] * count for bigram, count in bigrams.items())

    offsets = range(max(1, len(text) - len(item) + 1))
    overlaps = [
        sum_weights(item_bigrams & Counter(pairwise(text[offset : offset + len(item)])))
        for offset in offsets
    ]
    return max(overlaps) / sum_weights(item_bigrams), next(
        offset for offset in offsets if overlaps[offset] > max(overlaps) - 1e-9
    )


def test_perturbed_item_leaks_match_brute_force_search(spark):
    rng = Random(4)
    items = [words(rng, rng.randint(15, 60)) for _ in range(150)]
    items += [words(rng, 12) * 3 for _ in range(10)]
    doc_freq = Counter(bigram for item in items for bigram in set(pairwise(item)))
    weights = {bigram: log1p(len(items) / count) for bigram, count in doc_freq.items()}
    item_ids = [*range(len(items))] * 4
    texts = [
        words(rng, rng.randrange(70))
        + perturb_words(rng, items[n])
        + items[n][: n % 14]
        for n in item_ids
    ]

    benchmark = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    actual = collect_by_id(
        find_leaks(make_documents(spark, map(" ".join, texts)), benchmark), "leaks"
    )
    n_expected_leaks = 0
    for item_id, text, leaks in zip(item_ids, texts, actual):
        similarity, offset = find_best_passage(items[item_id], text, weights)
        n_expected_leaks += similarity >= 0.8
        leak = {
            "item_id": item_id,
            "similarity": pytest.approx(similarity),
            "first_word": offset,
        }
        assert leaks == [] or (leaks == [leak] and similarity > 0.8 - 1e-9)
    assert sum(map(bool, actual)) >= 0.99 * n_expected_leaks > 400


def test_finds_trimmed_items_without_surrounding_text(spark):
    rng = Random(5)
    items = [words(rng, n_words) for n_words in range(15, 60)]
    # A shared prefix has a low IDF weight, so about half of such an item is enough for a leak.
    shared_prefix = words(rng, 20)
    items += [shared_prefix + words(rng, 20) for _ in range(40)]
    doc_freq = Counter(bigram for item in items for bigram in set(pairwise(item)))
    weights = {bigram: log1p(len(items) / count) for bigram, count in doc_freq.items()}
    trimmed = [
        (item_id, text)
        for item_id, item in enumerate(items)
        for n_deleted in range(1, min(len(item), 25))
        for text in (
            item[n_deleted:],
            item[:-n_deleted],
            item[:5] + item[5 + n_deleted :],
        )
    ]

    docs = make_documents(spark, [" ".join(text) for _, text in trimmed])
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    actual, expected = collect_by_id(find_leaks(docs, benchmark), "leaks"), []
    for item_id, text in trimmed:
        similarity, offset = find_best_passage(items[item_id], text, weights)
        leak = {
            "item_id": item_id,
            "similarity": pytest.approx(similarity),
            "first_word": offset,
        }
        expected.append(
            None if similarity == pytest.approx(0.8) else [leak] * (similarity > 0.8)
        )
    # Ignore cases at the threshold, where the result depends on floating-point rounding.
    actual = [
        None if expected_leaks is None else leaks
        for leaks, expected_leaks in zip(actual, expected)
    ]
    assert sum(map(bool, actual)) == sum(map(bool, expected)) > 1000
    assert actual == expected


def test_sample_data_leaks_match_substring_search(spark, sample_dir):
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = [(doc.doc_id, sum(item in doc.text for item in items)) for doc in docs]
    assert any(count for _, count in expected)
    assert_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "n_items"), expected
    )


def test_handles_null_empty_long_and_duplicate_rows(spark):
    rng = Random(3)
    item = random_text(rng, 30)
    long_text = f"{random_text(rng, 65_525)} {item} {random_text(rng, 100_000)} {item}"
    clean_rows = [(None, None, 1), (1, "", None), (2, "?!", 1), (2, "?!", 1)]
    docs = table(
        spark, "doc_id long, text string, leaks int", [*clean_rows, (3, long_text, 1)]
    )
    benchmark = table(
        spark, ITEMS_SCHEMA, [(7, item), (7, item), (None, item), (8, None), (9, "...")]
    )

    *clean_results, contaminated_result = (
        find_leaks(docs, benchmark).orderBy("doc_id").select("leaks").collect()
    )
    assert [row.leaks for row in clean_results] == [[]] * 4
    assert contaminated_result.leaks == [(None, 1.0, 65_525), (7, 1.0, 65_525)]
    assert_rows(drop_contaminated(docs, benchmark), clean_rows)
    assert drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [])).count() == 5
    assert find_leaks(make_documents(spark, []), benchmark).collect() == []
