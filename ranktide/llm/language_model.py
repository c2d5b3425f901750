"""A word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended to each text.
States emit *symbols*. The most frequent words have dedicated symbols; all others map to the
symbol of their suffix class. Within a class, word probabilities are add-one smoothed corpus
counts, with one count reserved for unknown words. The model therefore covers the full vocabulary,
which remains a distributed table, while the matrices sent to tasks have a fixed size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from ranktide.llm.arrays import (
    from_byte_buffer,
    lists,
    mix64,
    lengths_to_offsets,
    to_byte_buffer,
)
from ranktide.llm.columns import (
    limit_arrow_batches,
    map_texts,
    text_slices,
    temp_column_name,
    sanitize_text,
)
from ranktide.llm.hmm import Hmm
from ranktide.storage import checkpoint_to_parquet, materialized

END_TOKEN = ""
N_WORD_SYMBOLS = 2048
N_SUFFIX_CLASSES = 2048

_SLICE_BYTES = 2**22
_TOKENS_PER_BATCH = 2**19
_MAX_BUFFERED_WORDS = 2**20
_PARTIAL_SCORE_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "log_rest": pa.float64(),
        "rare_words": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """``max_common_words`` caps the word counts sent to tasks; rarer words use a join instead."""

    n_states: int = 12
    iterations: int = 8
    seed: int = 0
    max_common_words: int = 2**18


class _TokenBatch(NamedTuple):
    """A batch's distinct ``words``, per-token word indices (``used``) and per-text ``offsets``."""

    words: pa.Array
    used: np.ndarray
    offsets: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenBatch:
    # Splitting on a trailing space yields an empty string, which is the end token.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), END_TOKEN, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = token_lists.flatten().dictionary_encode()
    return _TokenBatch(
        encoded.dictionary, encoded.indices.to_numpy(), token_lists.offsets.to_numpy()
    )


def _compute_suffix_classes(words: pa.Array) -> np.ndarray:
    """Hash each word's last three bytes to a class. Class 0 is reserved for the end token."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(words), np.uint64)
    for from_end in (1, 2, 3):
        long_enough = lengths >= from_end
        suffixes[long_enough] = (
            suffixes[long_enough] * 256 + data[offsets[1:][long_enough] - from_end]
        )
    return np.where(
        lengths > 0, mix64(suffixes) % (N_SUFFIX_CLASSES - 1) + 1, 0
    ).astype(np.int32)


class CommonWords(NamedTuple):
    """The most frequent words and their counts, in descending order of frequency."""

    words: pa.Array
    counts: np.ndarray

    def symbols_of(self, words: pa.Array) -> np.ndarray:
        """Map each word to its dedicated symbol, falling back to its suffix class."""
        indices = (
            pc.index_in(words, self.words[:N_WORD_SYMBOLS]).fill_null(-1).to_numpy()
        )
        return np.where(
            indices >= 0, N_SUFFIX_CLASSES + indices, _compute_suffix_classes(words)
        ).astype(np.int16)

    def counts_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's count, or 0 if it is not common. ``words`` must be distinct."""
        # Building a hash table costs more than probing it, so build on the smaller batch side.
        indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        matched = np.flatnonzero(indices >= 0)
        counts = np.zeros(len(words), np.int64)
        counts[indices[matched]] = self.counts[matched]
        return counts


class LanguageModel(NamedTuple):
    """A trained model. ``log_shares`` holds log10 of each suffix class's total add-one count."""

    hmm: Hmm
    common: CommonWords
    rare: DataFrame
    log_shares: np.ndarray
    n_tokens: int
    n_words: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a task, flushing whenever the buffer exceeds its limit."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        suffix_classes = pa.array(
            _compute_suffix_classes(sums["word"].combine_chunks())
        )
        return (
            sums.select(["word", "n_sum"])
            .append_column("ending", suffix_classes)
            .to_batches()
        )

    buffer: list[pa.Table] = []
    for batch in batches:
        for tokens in map(_tokenize, text_slices(batch[0], _SLICE_BYTES)):
            buffer.append(
                pa.table({"word": tokens.words, "n": np.bincount(tokens.used)})
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                yield from merge_counts(buffer)
                buffer = []
    yield from merge_counts(buffer) if buffer else []


def _get_common_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return the top ``max_words`` words by count. A histogram cutoff keeps the sort small."""
    histogram = (
        vocabulary.groupBy("n").count().orderBy(desc("n")).limit(max_words).toArrow()
    )
    reaches_limit = np.cumsum(histogram["count"].to_numpy()) >= max_words
    min_count = int(histogram["n"].to_numpy()[reaches_limit].max(initial=0))
    frequent = vocabulary.filter(col("n") >= min_count)
    return frequent.orderBy(desc("n"), "word").limit(max_words).toArrow()


def _baum_welch_step(sequences: DataFrame, hmm: Hmm) -> Hmm:
    """Run one Baum-Welch iteration, summing expected counts per task and then by matrix row."""
    n_states = len(hmm.start)
    shape = (1 + n_states + len(hmm.emission), n_states)
    state_columns = [f"s{n}" for n in range(n_states)]

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for chunk in text_slices(batch[0], 2 * _TOKENS_PER_BATCH):
                data, offsets = to_byte_buffer(chunk)
                sums += hmm.expected_counts(data.view(np.int16), offsets // 2)
        rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [rows, *sums[rows].T.copy()], names=["row", *state_columns]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in state_columns)])
    rows, *sums = (
        sequences.mapInArrow(sum_expected_counts, schema)
        .groupBy("row")
        .sum(*state_columns)
        .toArrow()
        .columns
    )
    counts = np.zeros(shape)
    counts[rows.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return Hmm.from_counts(counts)


def train(
    docs: DataFrame, text: str = "text", training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the words in all rows, then run ``iterations`` Baum-Welch passes over the corpus.

    A null text is treated as empty and adds one end token. Duplicate rows are all counted, other
    columns are ignored, and empty input yields a model in which all symbols are equally likely.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_words, "word string, n_sum long, ending int"
    )
    vocabulary = checkpoint_to_parquet(
        partial_counts.groupBy("word", "ending").agg(F.sum("n_sum").alias("n"))
    )

    top_words = _get_common_words(
        vocabulary, max(N_WORD_SYMBOLS, training.max_common_words)
    )
    common = CommonWords(top_words["word"].combine_chunks(), top_words["n"].to_numpy())
    dedicated_counts, dedicated_suffixes = (
        top_words[name].to_numpy()[:N_WORD_SYMBOLS] for name in ("n", "ending")
    )
    suffixes, *totals = (
        vocabulary.groupBy("ending").agg(F.sum("n"), count("*")).toArrow().columns
    )
    token_counts, word_counts = (
        np.bincount(suffixes.to_numpy(), total.to_numpy(), N_SUFFIX_CLASSES)
        for total in totals
    )
    class_token_counts = token_counts - np.bincount(
        dedicated_suffixes, dedicated_counts, N_SUFFIX_CLASSES
    )
    class_word_counts = word_counts - np.bincount(
        dedicated_suffixes, minlength=N_SUFFIX_CLASSES
    )

    def encode(batch: pa.Array) -> pa.Array:
        tokens = _tokenize(batch)
        symbols = common.symbols_of(tokens.words)[tokens.used]
        return from_byte_buffer(symbols.view(np.uint8), 2 * tokens.offsets).cast(
            pa.binary()
        )

    symbols = map_texts("text", lambda: encode, pa.binary(), _SLICE_BYTES)
    encoded = texts.select(symbols.alias("symbols"))
    hmm = Hmm.initial(
        np.append(class_token_counts, dedicated_counts),
        training.n_states,
        training.seed,
    )
    # Batch sequences of similar length so each recursion step is vectorized over many of them.
    with materialized(encoded.sortWithinPartitions(length("symbols"))) as sequences:
        for _ in range(training.iterations):
            hmm = _baum_welch_step(sequences, hmm)

    rare = vocabulary.filter(col("n") <= int(common.counts.min(initial=2**62)))
    log_shares = np.log10(class_token_counts + class_word_counts + 1)
    return LanguageModel(
        hmm, common, rare, log_shares, int(token_counts.sum()), int(word_counts.sum())
    )


def _score_texts(
    hmm: Hmm, common: CommonWords, log_shares: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Compute each text's score without rare-word counts, and list those words for a later join."""
    tokens = _tokenize(texts)
    symbols = common.symbols_of(tokens.words)
    counts = common.counts_of(tokens.words)
    log_counts = np.log10(counts + 1.0)
    # A word with a dedicated symbol has probability 1 given that symbol.
    log_normalizers = np.where(
        symbols < N_SUFFIX_CLASSES, log_shares[symbols % N_SUFFIX_CLASSES], log_counts
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[tokens.used], tokens.offsets[:-1])

    n_tokens = np.diff(tokens.offsets).astype(np.int64)
    n_known = sum_per_text(np.sign(counts))
    log_rest = hmm.log10_likelihoods(
        symbols[tokens.used], tokens.offsets
    ) - sum_per_text(log_normalizers)
    rare_words = tokens.words.take(tokens.used[counts[tokens.used] == 0])
    rare_lists = lists(lengths_to_offsets(n_tokens - n_known), rare_words)
    columns = [n_tokens, n_known, sum_per_text(log_counts), log_rest, rare_lists]
    return pa.StructArray.from_arrays(columns, fields=list(_PARTIAL_SCORE_TYPE))


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score``, and drop the text column.

    ``score`` is the exact log10 probability of the full text under the model, computed with the
    scaled forward algorithm. ``base_score`` is the log10 probability under an add-one unigram
    model with the same counts, and ``n_known`` is the number of tokens seen in training.

    A null or empty text is scored as one end token. Duplicate rows are preserved, empty input
    yields empty output, and the new columns overwrite existing columns with the same names.
    """
    kernel = partial(_score_texts, model.hmm, model.common, model.log_shares)
    partial_scores = map_texts(text, lambda: kernel, _PARTIAL_SCORE_TYPE, _SLICE_BYTES)
    row_id = temp_column_name()
    partial_col = temp_column_name()
    rare_col = temp_column_name()
    rows = (
        docs.withColumn(partial_col, partial_scores)
        .drop(text)
        .withColumn(row_id, monotonically_increasing_id())
    )
    rows = checkpoint_to_parquet(rows)

    rare_tokens = rows.select(
        row_id, explode(rows[partial_col].rare_words).alias("word")
    )
    sums = struct(count("*").alias("n"), F.sum(log10(col("n") + 1)).alias("log_counts"))
    rare_totals = (
        rare_tokens.join(model.rare, "word").groupBy(row_id).agg(sums.alias(rare_col))
    )

    partial_col = col(partial_col)
    rare_col = col(rare_col)
    rows = rows.join(rare_totals, row_id, "left")
    log_counts = partial_col.log_counts + coalesce(rare_col.log_counts, lit(0.0))
    columns = {
        "n_tokens": partial_col.n_tokens,
        "n_known": partial_col.n_known + coalesce(rare_col.n, lit(0)),
        "base_score": log_counts
        - partial_col.n_tokens * math.log10(model.n_tokens + model.n_words + 1),
        "score": log_counts + partial_col.log_rest,
    }
    return rows.withColumns(columns).drop(row_id, partial_col, rare_col)
