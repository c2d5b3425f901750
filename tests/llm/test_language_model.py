import math
import re
import zlib
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ranktide.llm import queries
from ranktide.llm.hmm import Hmm, _Batch
from ranktide.llm.language_model import (
    N_SUFFIX_CLASSES,
    N_WORD_SYMBOLS,
    CommonWords,
    TrainingConfig,
    _score_texts,
    score,
    train,
)
from tests.comparison import assert_rows
from tests.llm.corpus import collect_by_id, make_documents, random_text, table


def tokenize(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def compute_unigram_stats(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    counts_by_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(math.log10((n + 1) / total) for n in token_counts),
        )
        for token_counts in counts_by_text
    ]


@pytest.mark.parametrize("piece", [1, 2, 100])
def test_likelihoods_and_expected_counts_match_sum_over_all_paths(monkeypatch, piece):
    monkeypatch.setattr("ranktide.llm.hmm.MAX_STEPS", piece)
    monkeypatch.setattr("ranktide.llm.hmm.PIECE_STEPS", piece)
    hmm = Hmm.from_counts(np.random.default_rng(1).random((1 + 3 + 4, 3)))
    sequences = [[2, 0], [1], [0, 3, 3, 1, 2], [3, 3]]
    likelihoods = []
    expected_counts = np.zeros((8, 3))
    for symbols in sequences:
        path_probs = {
            path: hmm.start[path[0]]
            * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
            * math.prod(hmm.emission[pair] for pair in zip(symbols, path))
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected_counts, (rows, path * 2), prob / likelihoods[-1])

    batch = np.concatenate(sequences), np.array([0, 2, 3, 8, 10])
    assert hmm.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert hmm.expected_counts(*batch) == pytest.approx(expected_counts)


@pytest.mark.parametrize("max_steps", [50, 10_000])
def test_infrequent_rescaling_preserves_precision_for_low_probability_sequences(
    monkeypatch, max_steps
):
    monkeypatch.setattr("ranktide.llm.hmm.MAX_STEPS", max_steps)
    monkeypatch.setattr("ranktide.llm.hmm.PIECE_STEPS", 37)
    rng = np.random.default_rng(2)
    counts = 1e12 * rng.random((1 + 3 + 4, 3))
    counts[-1] = 0
    hmm = Hmm.from_counts(counts)
    batch = np.append(np.full(1500, 3), rng.integers(4, size=500)), np.array(
        [0, 1, 11, 2000]
    )
    _, scales = hmm._forward(_Batch(*batch), np.tile(hmm.start, (3, 1)))
    assert len(scales) < 200

    likelihoods = hmm.log10_likelihoods(*batch)
    expected_counts = hmm.expected_counts(*batch)
    assert likelihoods[-1] < -20_000 and expected_counts[4:].sum() == pytest.approx(
        2000
    )
    monkeypatch.setattr("ranktide.llm.hmm.DIGITS_UNSCALED", 1)
    assert hmm.log10_likelihoods(*batch) == pytest.approx(likelihoods, rel=1e-12)
    assert hmm.expected_counts(*batch) == pytest.approx(expected_counts, rel=1e-10)


def test_batch_scoring_does_not_build_hash_table_of_all_common_words(monkeypatch):
    hash_table_sizes = []
    original_index_in = pc.index_in
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda a, b: hash_table_sizes.append(len(b)) or original_index_in(a, b),
    )
    common_words = CommonWords(
        pa.array([f"w{n}" for n in range(9999)]), np.arange(9999, 0, -1)
    )
    hmm = Hmm.initial(np.ones(N_SUFFIX_CLASSES + N_WORD_SYMBOLS), 3, seed=0)
    (row,) = _score_texts(
        hmm, common_words, np.ones(N_SUFFIX_CLASSES), pa.array(["w9990 new w0 w0"])
    ).tolist()
    assert (row["n_known"], row["log_counts"]) == (3, pytest.approx(1 + 4 + 4))
    assert max(hash_table_sizes) <= N_WORD_SYMBOLS


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    texts = collect_by_id(queries.read_table(spark, sample_dir, "documents"), "text")
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in range(len(texts))]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    scores_pdf = (
        queries.document_likelihoods(spark, sample_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )

    assert scores_pdf.held_out.tolist() == held_out
    assert (
        scores_pdf.train_tokens == sum(len(tokenize(text)) for text in train_texts)
    ).all()
    unigram_stats = scores_pdf[["n_tokens", "n_known", "base_score"]].to_numpy()
    assert unigram_stats == pytest.approx(
        np.array(compute_unigram_stats(train_texts, texts)), rel=1e-11
    )
    held_out_totals = scores_pdf[scores_pdf.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.2


def test_model_learns_word_order_regardless_of_partitioning(spark):
    rng = Random(1)

    def generate_words() -> list[str]:
        nouns = (f"n{rng.randrange(6000)}ing" for _ in range(30))
        return [
            word
            for noun in nouns
            for word in ("the", noun, rng.choice(["runs", "sits"]))
        ]

    corpus_df = make_documents(spark, [" ".join(generate_words()) for _ in range(200)])
    ordered_words = generate_words()
    eval_df = make_documents(
        spark,
        [
            " ".join(ordered_words),
            " ".join(rng.sample(ordered_words, len(ordered_words))),
        ],
    )
    single_partition_scores = collect_by_id(
        score(eval_df, train(corpus_df.coalesce(1))), "score"
    )
    multi_partition_model = train(
        corpus_df.repartition(5), training=TrainingConfig(max_common_words=0)
    )
    assert collect_by_id(
        score(eval_df, multi_partition_model), "score"
    ) == pytest.approx(single_partition_scores)
    assert single_partition_scores[0] > single_partition_scores[1] + 10


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \t",
        "Éa ÉA\x0bb\x1cc\u00a0d",
        "same",
        "same",
        random_text(Random(2), 300_000),
    ]
    rows = [(None, text, 1, 2) for text in texts]
    docs_df = table(spark, "doc_id long, text string, score int, word int", rows)
    scored_df = score(docs_df, train(docs_df, training=TrainingConfig(iterations=1)))
    assert_rows(
        scored_df.select("n_tokens", "n_known", "base_score"),
        compute_unigram_stats(texts, texts),
    )
    assert all(
        -math.inf < row.score < 0 and row.word == 2 for row in scored_df.collect()
    )

    empty_model = train(
        make_documents(spark, []), training=TrainingConfig(iterations=1)
    )
    assert score(make_documents(spark, []), empty_model).collect() == []
    row = score(make_documents(spark, ["new words"]), empty_model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
