"""Toxicity scores from a weighted lexicon, whose terms and weights can be learned from labels."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    format_string,
    greatest,
    length,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from ranktide.llm.columns import Kernel, map_texts, sanitize_text, with_fields
from ranktide.llm.lexicon import TermMatcher, normalize_text, pattern_of
from ranktide.storage import materialized

# Seed lexicon of English insults and profanity. Terms that are rarely benign have higher weights.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "kill yourself": 2.0,
    "loser*": 0.6,
    "moron*": 1.0,
    "piece of shit": 1.5,
    "scum*": 0.8,
    "shut up": 0.5,
    "stupid*": 0.6,
}
# Benign phrases containing words that are insults in other contexts.
EXCEPTIONS = (
    "bastard file",
    "circus clown*",
    "clown fish",
    "idiot proof",
    "no stupid question*",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can*",
)

_STEM_LENGTHS = range(4, 8)
_TOXICITY_TYPE = pa.struct(
    {"score": pa.float64(), "n_hits": pa.int32(), "terms": pa.list_(pa.string())}
)
_TERM_DENSITIES_TYPE = pa.list_(
    pa.struct({"term": pa.int32(), "density": pa.float64()})
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the density at which the score reaches 0.5."""

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: tuple[str, ...] = EXCEPTIONS
    midpoint: float = 1.0


@dataclass(frozen=True)
class LearningConfig:
    """Hyperparameters for lexicon training.

    ``max_rows`` caps the labelled rows read, and ``max_candidates`` caps the candidate terms. A
    candidate must be at least ``min_lift`` times as frequent in toxic texts as in clean ones. Its
    weight is shrunk towards its seed weight, or 0, with a pseudocount of ``prior``. It is pruned
    once it accounts for less than ``min_share`` of one toxic text.
    """

    max_rows: int = 20_000
    max_candidates: int = 5_000
    min_lift: float = 20.0
    prior: float = 0.5
    min_share: float = 0.1
    iterations: int = 30


def _unit_match_density(text: str) -> float:
    """Return the density of one unit-weight match: 1 at 900 characters, less in longer texts."""
    return math.sqrt(1000 / (len(text) + 100))


def compute_toxicity(text: str | Column, lexicon: Lexicon) -> Column:
    """Return a struct column of ``score``, ``n_hits`` (matched word count) and ``terms``."""

    def build_kernel() -> Kernel:
        terms = list(lexicon.weights)
        weights = list(lexicon.weights.values())
        matcher = TermMatcher(terms, lexicon.exceptions)

        def score_text(value: str) -> tuple[float, int, list[str]]:
            hits = matcher.hits(value)
            density = sum(weights[term] for _, term in hits) * _unit_match_density(
                value
            )
            score = density / (density + lexicon.midpoint)
            return score, len(dict(hits)), sorted({terms[term] for _, term in hits})

        return lambda texts: pa.array(
            map(score_text, texts.to_pylist()), _TOXICITY_TYPE
        )

    return map_texts(text, build_kernel, _TOXICITY_TYPE)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text: str = "text"
) -> DataFrame:
    """Add ``score``, ``n_hits`` and ``terms``, computed independently from each row's full text.

    The weights of all matches outside exception phrases are summed and divided by the square root
    of the text length. That density maps to a score from 0 to 1, where 0.5 or more is toxic. Null
    or empty texts score 0. Duplicate rows are preserved, empty input gives empty output, and
    existing columns with the same names are overwritten. No shuffle is required.
    """
    return with_fields(docs, compute_toxicity(text, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text: str = "text"
) -> DataFrame:
    """Return the rows that score below 0.5, with their columns unchanged."""
    return docs.filter(compute_toxicity(text, lexicon).score < 0.5)


def _get_training_examples(
    docs: DataFrame, labels: DataFrame, text: str, max_rows: int
) -> DataFrame:
    """Return the distinct texts of up to ``max_rows`` labelled ids, with a boolean ``toxic``."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", sanitize_text(text).alias("text"))
    by_id = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "toxic")
    deduplicated = by_id.agg(F.max("text").alias("text"))
    return deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _candidates(examples: DataFrame, learning: LearningConfig) -> list[str]:
    """Return the most frequent words and stems in toxic texts that are rare in clean texts."""

    def get_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [set(normalize_text(value).split()) for value in texts.to_pylist()],
            words_type,
        )

    words_type = pa.list_(pa.string())
    word = col("word")
    tokenized = examples.withColumn(
        "words", map_texts("text", lambda: get_distinct_words, words_type)
    )
    doc_freqs = tokenized.select("toxic", explode("words").alias("word")).groupBy(
        "word"
    )
    doc_freqs = doc_freqs.agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    sums = [zeroifnull(F.sum(label)).alias(label) for label in ("toxic", "clean")]
    stems = (
        when(length(word) >= n, format_string(f"%.{n}s*", word)) for n in _STEM_LENGTHS
    )
    with materialized(doc_freqs) as words:
        n_toxic, n_clean = words.agg(*sums).first()
        terms = words.withColumn("term", explode(array_compact(F.array(word, *stems))))
        min_count = (col("clean") + 0.5) * (
            learning.min_lift * n_toxic / max(n_clean, 1)
        )
        is_predictive = col("toxic") >= greatest(min_count, lit(2))
        predictive_terms = terms.groupBy("term").agg(*sums).filter(is_predictive)
        top_terms = predictive_terms.orderBy(desc("toxic"), "term").limit(
            learning.max_candidates
        )
        counts = dict(top_terms.select("term", "toxic").collect())

    # A stem with no more toxic matches than a longer term would only add false positives.
    redundant_stems = {
        stem
        for term, count in counts.items()
        for stem in {f"{term.rstrip('*')[:n]}*" for n in _STEM_LENGTHS} - {term}
        if counts.get(stem) == count
    }
    return [term for term in counts if term not in redundant_stems]


def _fit_term_weights(
    term_densities: pa.Array,
    toxic: np.ndarray,
    seed_weights: np.ndarray,
    learning: LearningConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``P(toxic) = 1 - exp(-density)`` and return the term weights and per-text densities.

    Each iteration attributes every toxic text to its terms by weight. Words that only co-occur with
    toxic terms, as in a cluster of near-duplicates, lose their attribution to those terms.
    """
    row_ids = pc.list_parent_indices(term_densities).to_numpy()
    term_ids, values = (
        array.to_numpy() for array in term_densities.flatten().flatten()
    )

    def compute_densities(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, weights[term_ids] * values, len(toxic))

    n_toxic = np.bincount(term_ids, toxic[row_ids], len(seed_weights))
    weights = n_toxic / n_toxic.max(initial=1)
    exposure = np.bincount(term_ids, values, len(seed_weights)) + learning.prior
    for _ in range(learning.iterations):
        inverse_prob = toxic / -np.expm1(-compute_densities(weights) - 1e-3)
        share = weights * np.bincount(
            term_ids, values * inverse_prob[row_ids], len(seed_weights)
        )
        weights = (
            np.maximum(share - learning.min_share, 0) + learning.prior * seed_weights
        ) / exposure
    return weights, compute_densities(weights)


def _find_best_threshold(densities: np.ndarray, toxic: np.ndarray) -> float | None:
    """Return the midpoint between adjacent densities that minimizes misclassifications."""
    if not densities[toxic].any():
        return None
    levels, level_ids = np.unique(np.append(densities, 0.0), return_inverse=True)
    best = np.argmax(
        np.cumsum(np.bincount(level_ids[:-1], np.where(toxic, -1, 1)))[:-1]
    )
    return float(levels[best : best + 2].mean())


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    seed: Lexicon = Lexicon(),
    learning: LearningConfig = LearningConfig(),
) -> Lexicon:
    """Extend and reweight ``seed`` using texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and labels are ignored. Examples are deduplicated by id and by text, and are toxic if
    any of their labels is. If there are no usable labels, the seed is returned unchanged.
    """

    def build_kernel() -> Kernel:
        matcher = TermMatcher(terms, seed.exceptions)

        def compute_term_densities(value: str) -> list[tuple[int, float]]:
            counts = Counter(term for _, term in matcher.hits(value))
            return [
                (term, count * _unit_match_density(value))
                for term, count in counts.items()
            ]

        return lambda texts: pa.array(
            map(compute_term_densities, texts.to_pylist()), _TERM_DENSITIES_TYPE
        )

    with materialized(
        _get_training_examples(docs, labels, text, learning.max_rows)
    ) as examples:
        seed_patterns = set(map(pattern_of, seed.weights))
        new_terms = [
            term
            for term in _candidates(examples, learning)
            if pattern_of(term) not in seed_patterns
        ]
        terms = [*seed.weights, *new_terms]
        training = examples.select(
            map_texts("text", build_kernel, _TERM_DENSITIES_TYPE), "toxic"
        ).toArrow()

    toxic = training[1].to_numpy()
    seed_weights = np.array([seed.weights.get(term, 0.0) for term in terms])
    weights, densities = _fit_term_weights(
        training[0].combine_chunks(), toxic, seed_weights, learning
    )
    term_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return replace(
        seed,
        weights=term_weights,
        midpoint=_find_best_threshold(densities, toxic) or seed.midpoint,
    )
