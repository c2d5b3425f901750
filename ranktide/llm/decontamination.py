"""Detect exact and near-duplicate copies of benchmark items in a corpus."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log1p,
    max_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ranktide.llm.arrays import (
    bounded_slices,
    lists,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from ranktide.llm.columns import map_texts, text_digest, temp_column_name, sanitize_text
from ranktide.llm.shingles import (
    ALPHANUMERIC_WORD_RULE,
    Hashes,
    hash_shingles,
    hash_words,
)
from ranktide.llm.simhash import HammingIndex, WindowFingerprints
from ranktide.operators.joins import join_lookup
from ranktide.storage import Scratch, checkpoint_to_parquet

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int32()}
    )
)
_ITEM_TYPE = pa.struct({"width": pa.int32(), "shingles": pa.list_(pa.int64())})
_POSITIONS_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching texts against benchmark items.

    Two-word shingles keep short items detectable, since editing a word changes only two shingles.
    Each window has several independent ``fingerprints``, and a match on any of them yields a
    candidate. The search finds all fingerprints within Hamming distance ``radius``, and most within
    ``radius + slack``. ``max_pass_shingles`` is the approximate limit on the number of benchmark
    shingles sent to a task in one pass.
    """

    shingle_words: int = 2
    fingerprints: int = 2
    radius: int = 11
    slack: int = 3
    threshold: float = 0.8
    max_pass_shingles: int = 500_000


def _stride(size: int) -> int:
    return max(1, size // 8)


def window_size(n_shingles: int) -> int:
    """Round an item's length down to a window size, where successive sizes grow by about a sixth.

    Items of similar length share a window size. Each item has at least ``_stride`` windows, all of
    them indexed, so a strided scan of an exact copy always hits an indexed fingerprint.
    """
    size = 1
    while (next_size := size + max(1, size // 6)) + _stride(
        next_size
    ) - 1 <= n_shingles:
        size = next_size
    return size


def _compute_window_fingerprints(
    hashes: np.ndarray, starts: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute fingerprints at the ascending ``starts`` of each window size, in bounded memory."""
    by_size = {
        size: np.empty(len(positions), np.uint64) for size, positions in starts.items()
    }
    max_size = max(starts)
    for low in range(0, len(hashes), _POSITIONS_PER_BATCH):
        high = low + _POSITIONS_PER_BATCH
        fingerprints = WindowFingerprints(hashes[low : high + max_size], max_size)
        for size, positions in starts.items():
            batch = slice(*np.searchsorted(positions, [low, high]))
            by_size[size][batch] = fingerprints.at(positions[batch] - low, size)
    return by_size


class _ShortTextIndex:
    """Inverted index for matching texts that are shorter than an item's window.

    Uses prefix filtering: each item is indexed by enough of its highest-weight shingles that the
    remaining weight is below the threshold. Any text that meets the threshold must contain an
    indexed shingle, so there are no false negatives.
    """

    def __init__(self, rows: list[dict], sizes: np.ndarray, threshold: float):
        prefixes, min_lengths = [], []
        for row in rows:
            order = np.argsort(-row["weights"], kind="stable")
            order = np.repeat(order, row["counts"][order])
            weights = row["weights"][order]
            # Subtract an epsilon so rounding cannot exclude a text exactly at the threshold.
            min_weight = (threshold - 1e-9) * weights.sum()
            prefixes.append(
                np.unique(
                    row["bag"][order[np.cumsum(weights[::-1])[::-1] >= min_weight]]
                )
            )
            min_lengths.append(np.searchsorted(np.cumsum(weights), min_weight) + 1)
        shingles = np.concatenate(prefixes).view(np.uint64)
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.items = np.repeat(
            np.arange(len(rows)), [len(prefix) for prefix in prefixes]
        )[order]
        self.sizes = sizes
        self.fewest = np.array(min_lengths)

    def candidates(self, texts: Hashes) -> Iterator[np.ndarray]:
        """Yield batches of (text index, item index, 0) rows, where 0 is the start of the text."""
        lengths = np.diff(texts.offsets)
        short_ids = np.flatnonzero(lengths < self.sizes.max())
        segment_ids = np.repeat(short_ids, lengths[short_ids])
        probes = texts.values[
            concat_ranges(texts.offsets[short_ids], lengths[short_ids])
        ]
        starts = np.searchsorted(self.shingles, probes)
        counts = np.searchsorted(self.shingles, probes, "right") - starts
        for batch in bounded_slices(counts, _PAIRS_PER_BATCH):
            text_idx = np.repeat(segment_ids[batch], counts[batch])
            item_idx = self.items[concat_ranges(starts[batch], counts[batch])]
            in_range = (self.fewest[item_idx] <= lengths[text_idx]) & (
                lengths[text_idx] < self.sizes[item_idx]
            )
            yield np.unique(
                np.column_stack([text_idx, item_idx, np.zeros_like(text_idx)])[
                    in_range
                ],
                axis=0,
            )


class _BenchmarkIndex:
    """Index of benchmark items with the same shingle width, using Hamming indexes per window size."""

    def __init__(self, rows: list[dict], matching: MatchingConfig):
        self.rows, self.matching = rows, matching
        self.lengths = np.array([len(row["shingles"]) for row in rows])
        offsets = lengths_to_offsets(self.lengths)
        self.owners = offsets_to_segment_ids(offsets)
        self.places = np.arange(offsets[-1]) - offsets[self.owners]

        sizes = np.array([window_size(length) for length in self.lengths.tolist()])
        self.starts = {
            size: concat_ranges(
                offsets[:-1][sizes == size], self.lengths[sizes == size] - size + 1
            )
            for size in np.unique(sizes).tolist()
        }
        hashes = np.concatenate([row["shingles"] for row in rows]).view(np.uint64)
        self.indexes = [
            {
                size: HammingIndex(fingerprints, matching.radius)
                for size, fingerprints in by_size.items()
            }
            for by_size in self._fingerprints(hashes, self.starts)
        ]
        self.short_texts = _ShortTextIndex(rows, sizes, matching.threshold)

    def _fingerprints(
        self, hashes: np.ndarray, starts: dict[int, np.ndarray]
    ) -> Iterator[dict[int, np.ndarray]]:
        """Yield the window fingerprints for each independent hash function."""
        for seed in np.arange(self.matching.fingerprints, dtype=np.uint64):
            yield _compute_window_fingerprints(mix64(hashes + seed), starts)

    def _candidates(self, texts: Hashes) -> np.ndarray:
        """Return distinct (text index, item index, bucket) rows.

        The bucket is the estimated start of the match, floor-divided by the item's length.
        """
        lengths = np.diff(texts.offsets)
        segment_ids = offsets_to_segment_ids(texts.offsets)
        starts = {}
        for size in self.starts:
            counts = np.maximum((lengths - size) // _stride(size) + 1, 0)
            steps = concat_ranges(np.zeros_like(counts), counts)
            starts[size] = np.repeat(texts.offsets[:-1], counts) + _stride(size) * steps

        candidates = [np.empty((0, 3), np.int64), *self.short_texts.candidates(texts)]
        for indexes, by_size in zip(
            self.indexes, self._fingerprints(texts.values, starts)
        ):
            for size, probes in by_size.items():
                for window, entry in indexes[size].within_radius(
                    probes, self.matching.slack
                ):
                    text_pos = starts[size][window]
                    item_pos = self.starts[size][entry]
                    text_idx = segment_ids[text_pos]
                    item_idx = self.owners[item_pos]
                    start = np.maximum(
                        text_pos - texts.offsets[text_idx] - self.places[item_pos], 0
                    )
                    candidates.append(
                        np.column_stack(
                            [text_idx, item_idx, start // self.lengths[item_idx]]
                        )
                    )
        return np.unique(np.concatenate(candidates), axis=0)

    def _similarity(self, item_idx: int, passage: np.ndarray) -> float:
        """Return the fraction of the item's shingle weight in the passage, counting repeats."""
        distinct, counts, weights = (
            self.rows[item_idx][key] for key in ("bag", "counts", "weights")
        )
        sorted_shingles = np.sort(passage.view(np.int64))
        passage_counts = np.searchsorted(
            sorted_shingles, distinct, "right"
        ) - np.searchsorted(sorted_shingles, distinct)
        return float(
            (np.minimum(passage_counts, counts) * weights).sum()
            / (counts * weights).sum()
        )

    def _best_begin(self, item_idx: int, region: np.ndarray) -> int:
        """Return the offset of the region's best-matching item-length passage, earliest on ties."""
        distinct, counts, weights = (
            self.rows[item_idx][key] for key in ("bag", "counts", "weights")
        )
        length = self.lengths[item_idx]
        shingles = region.view(np.int64)
        positions = np.flatnonzero(np.isin(shingles, distinct))
        positions = positions[np.argsort(shingles[positions], kind="stable")]
        bag_idx = np.searchsorted(distinct, shingles[positions])

        # Within a passage, count each shingle at most as many times as it occurs in the item.
        earlier_idx = np.arange(len(positions)) - counts[bag_idx]
        exceeds_count = earlier_idx >= np.searchsorted(bag_idx, bag_idx)
        last_saturated_start = np.where(
            exceeds_count, positions.take(earlier_idx, mode="clip"), -1
        )
        # Use fixed-point weights so tied passages have exactly equal cumulative sums.
        int_weights = (weights[bag_idx] * 2**30).astype(np.int64)
        deltas = np.zeros(len(region) + 1, np.int64)
        np.add.at(
            deltas,
            np.maximum(positions - length, last_saturated_start) + 1,
            int_weights,
        )
        deltas[positions + 1] -= int_weights
        return int(np.cumsum(deltas[: max(1, len(region) - length + 1)]).argmax())

    def leaks(self, texts: Hashes) -> Iterator[tuple[int, int, float, int]]:
        """Yield (text index, item ID, similarity, first word offset) for each verified candidate."""
        last_full_match = None
        threshold = self.matching.threshold
        for text_idx, item_idx, bucket in self._candidates(texts).tolist():
            text_shingles = texts.values[
                texts.offsets[text_idx] : texts.offsets[text_idx + 1]
            ]
            length = int(self.lengths[item_idx])
            region_start = max(0, bucket - 1) * length
            region = text_shingles[region_start : (bucket + 3) * length]
            if (text_idx, item_idx) == last_full_match or self._similarity(
                item_idx, region
            ) < threshold:
                continue
            offset = self._best_begin(item_idx, region)
            similarity = self._similarity(item_idx, region[offset : offset + length])
            if similarity >= threshold:
                yield text_idx, self.rows[item_idx][
                    "item_id"
                ], similarity, region_start + offset
            last_full_match = (text_idx, item_idx) if similarity == 1 else None


def _leak_column(text: str, items: pa.Table, matching: MatchingConfig) -> Column:
    """Return a column with each text's best match per item. Each task builds its own item index."""

    def build_kernel():
        by_width = defaultdict(list)
        for row in items.to_pandas(integer_object_nulls=True).to_dict("records"):
            by_width[row["width"]].append(row)
        indexes = {
            width: _BenchmarkIndex(rows, matching) for width, rows in by_width.items()
        }

        def kernel(texts: pa.Array) -> pa.Array:
            words = hash_words(texts, ALPHANUMERIC_WORD_RULE)
            best_matches: list[dict] = [{} for _ in range(len(texts))]
            for width, index in indexes.items():
                for row, item_id, similarity, first_word in index.leaks(
                    hash_shingles(words, width)
                ):
                    if (
                        item_id not in best_matches[row]
                        or similarity > best_matches[row][item_id][1]
                    ):
                        best_matches[row][item_id] = item_id, similarity, first_word
            return pa.array(
                [list(leaks.values()) for leaks in best_matches], _LEAKS_TYPE
            )

        return kernel

    return map_texts(text, build_kernel, _LEAKS_TYPE)


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Return each item's ordered shingles, plus its distinct shingles with counts and IDF weights."""

    def kernel(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, ALPHANUMERIC_WORD_RULE)
        widths = np.minimum(np.diff(words.offsets), shingle_words)
        hashes, offsets = hash_shingles(words, shingle_words)
        for width in range(1, shingle_words):
            short_shingles = hash_shingles(words, width)
            short_ids = np.flatnonzero(widths == width)
            hashes[offsets[short_ids]] = short_shingles.values[
                short_shingles.offsets[short_ids]
            ]
        columns = pa.array(widths, pa.int32()), lists(offsets, hashes.view(np.int64))
        return pa.StructArray.from_arrays(columns, fields=list(_ITEM_TYPE))

    texts = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    hashed = texts.distinct().withColumn(
        "item", map_texts("text", lambda: kernel, _ITEM_TYPE)
    )
    keyed = hashed.select(xxhash64("item_id", "text").alias("key"), "item_id", "item.*")
    items = scratch.store("items", keyed.where("width > 0"))
    occurrences = items.select("key", explode("shingles").alias("shingle"))
    shingle_counts = occurrences.groupBy("key", "shingle").count()
    idf = log1p(items.count() / count("*")).alias("weight")
    weighted = join_lookup(
        shingle_counts, shingle_counts.groupBy("shingle").agg(idf), ["shingle"]
    )
    entries = sort_array(collect_list(struct("shingle", "count", "weight")))
    return items.join(
        weighted.groupBy("key").agg(
            entries["shingle"].alias("bag"),
            entries["count"].alias("counts"),
            entries["weight"].alias("weights"),
        ),
        "key",
    )


def _find_leaks_by_digest(
    docs: DataFrame,
    text: str,
    item_chunks: Iterator[pa.Table],
    matching: MatchingConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the leaks of contaminated texts by digest, with one corpus scan per benchmark chunk."""
    pass_results = []
    for pass_idx, items in enumerate(item_chunks):
        matches = docs.select(text_digest(text), _leak_column(text, items, matching))
        matches = matches.toDF("digest", "leaks").select("digest", inline("leaks"))
        pass_results.append(scratch.store(f"pass {pass_idx}", matches))
    rank_key = struct("similarity", -col("first_word"))
    best_leak = max_by(struct(*_LEAKS_TYPE.value_type.names), rank_key)
    best_matches = (
        reduce(DataFrame.union, pass_results)
        .groupBy("digest", "item_id")
        .agg(best_leak.alias("leak"))
    )
    leaks = sort_array(collect_list("leak")).alias("leaks")
    return checkpoint_to_parquet(best_matches.groupBy("digest").agg(leaks))


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    matching: MatchingConfig,
    output_col: str,
) -> DataFrame:
    with Scratch() as scratch:
        items = scratch.store(
            "items", _build_weighted_items(benchmark, matching.shingle_words, scratch)
        )
        n_shingles = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
        n_passes = math.ceil(n_shingles / matching.max_pass_shingles)
        if n_passes <= 1:
            leaks = _leak_column(text, items.toArrow(), matching)
            return docs.withColumn(output_col, sort_array(leaks))
        chunk_id = pmod("key", lit(n_passes))
        item_chunks = (
            items.where(chunk_id == pass_idx).toArrow() for pass_idx in range(n_passes)
        )
        leaks_by_digest = _find_leaks_by_digest(
            docs, text, item_chunks, matching, scratch
        )

    digest_col = temp_column_name()
    empty_leaks = array().cast(from_arrow_type(_LEAKS_TYPE))
    keyed_docs = docs.withColumn(digest_col, text_digest(text)).drop(output_col)
    joined = join_lookup(
        keyed_docs, leaks_by_digest.toDF(digest_col, output_col), [digest_col], "left"
    )
    return joined.withColumn(output_col, coalesce(output_col, empty_leaks)).drop(
        digest_col
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    matching: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Add a ``leaks`` column with ``item_id``, ``similarity`` and ``first_word`` per matched item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case, punctuation and whitespace are
    ignored. Each text is scanned in full with item-sized sliding windows. A window is a candidate
    if its SimHash is within ``radius`` of an item window's. A candidate is a leak if a nearby
    item-length passage contains at least ``threshold`` of the item's IDF-weighted shingles.
    Exact copies are always found. An edited copy is missed only if none of its window fingerprints
    match; increasing ``fingerprints`` makes this arbitrarily unlikely. Texts shorter than an item's
    window are looked up by shingle instead, with no false negatives.

    The corpus is scanned once without a shuffle. A benchmark larger than ``max_pass_shingles`` is
    split into chunks and searched in one pass per chunk, with the same result.

    Null or empty texts have no leaks, and items without words never match. Each item is reported
    once per text, at its best passage (the earliest on ties). Duplicate documents are preserved and
    duplicate items are counted once. Either input may be empty. An existing ``leaks`` column is
    overwritten.
    """
    return _with_leaks(docs, benchmark, text, matching, "leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    matching: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, leaving all columns unchanged."""
    leaks_col = temp_column_name()
    return (
        _with_leaks(docs, benchmark, text, matching, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
