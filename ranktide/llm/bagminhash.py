"""Word shingle bags (multisets) and BagMinHash signatures for weighted Jaccard similarity.

Based on Ertl, "BagMinHash: minwise hashing algorithm for weighted sets" (KDD 2018). Weights are
discretised into unit levels, and each level of each shingle has a Poisson process whose points are
assigned to random signature components. Each component keeps the earliest point over the bag's
active levels, so two bags collide on it with probability equal to their weighted Jaccard similarity.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ranktide.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_segment_ids
from ranktide.llm.shingles import WHITESPACE_WORD_RULE, hash_shingles, hash_words

# Upper bound on any shingle count, since a Spark string is shorter than this.
LEVELS = 2**31
_POINTS_PER_BATCH = 2**14


class ShingleBags(NamedTuple):
    """Each text's distinct shingles and their counts, stored as flat arrays with offsets."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.counts, self.offsets[:-1])


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build a non-empty bag of lower-cased, whitespace-delimited word shingles for each text."""
    hashes, offsets = hash_shingles(hash_words(texts, WHITESPACE_WORD_RULE), width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = hashes != np.roll(hashes, 1)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(hashes))
    return ShingleBags(hashes[run_starts], counts, np.searchsorted(run_starts, offsets))


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map the upper 40 bits to a uniform value in the open interval (0, 1)."""
    return ((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40


def _sample_first_points(
    bags: ShingleBags, indices: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the shingle index, seed and first arrival time of each active level within the horizon.

    Each shingle starts as one Poisson process over all levels. A split assigns its first point to
    one child and samples a later point for the other. Children above the shingle count or past the
    time horizon are pruned. The tree is skewed towards low levels, so a count of one takes one split.
    """
    low = np.zeros(len(indices), np.int64)
    high = np.full(len(indices), LEVELS)
    time = -np.log(_bits_to_uniform(mix64(bags.shingles[indices]))) / LEVELS
    leaves = []
    while len(indices):
        split = np.minimum(np.maximum(1, 2 * low), (low + high) // 2)
        bits = mix64(bags.shingles[indices] + split.view(np.uint64) * GOLDEN_RATIO_64)
        in_low_child = _bits_to_uniform(bits) * (high - low) < split - low
        gap = -np.log(_bits_to_uniform(mix64(bits)))

        children = []
        for start, end, is_later in (
            (low, split, ~in_low_child),
            (split, high, in_low_child),
        ):
            arrival = time + is_later * gap / (end - start)
            active = np.flatnonzero(
                (start < bags.counts[indices]) & (arrival <= horizon[indices])
            )
            children.append(
                (indices[active], start[active], end[active], arrival[active])
            )
        indices, low, high, time = map(np.concatenate, zip(*children))

        is_leaf = high - low == 1
        seed = mix64(
            bags.shingles[indices[is_leaf]] ^ mix64(high[is_leaf].view(np.uint64))
        )
        leaves.append((indices[is_leaf], seed, time[is_leaf]))
        indices = indices[~is_leaf]
        low = low[~is_leaf]
        high = high[~is_leaf]
        time = time[~is_leaf]
    return [np.concatenate(parts) for parts in zip(*leaves)]


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute a signature of ``size`` components per bag, each holding its earliest arrival time.

    Only points within a time horizon are sampled, about ``size * log(size)`` per bag. Bags with an
    empty component are retried with the horizon doubled, so the cutoff does not affect the result.
    """
    bag_ids = offsets_to_segment_ids(bags.offsets)
    horizon = (size * (math.log(size) + 2.5) / bags.totals)[bag_ids]
    signatures = np.full((len(bags.offsets) - 1, size), np.inf)
    while len(pending := np.flatnonzero(np.isinf(signatures).any(axis=1)[bag_ids])):
        indices, seed, time = _sample_first_points(bags, pending, horizon)
        row_offset = bag_ids[indices] * size
        cutoff = horizon[indices]
        while len(row_offset):
            # Sample more points per process as the number of active processes shrinks.
            steps = np.arange(
                1, max(1, _POINTS_PER_BATCH // len(row_offset)) + 1, dtype=np.uint64
            )
            seeds = seed + GOLDEN_RATIO_64 * steps[:, None]
            bits = mix64(seeds)
            times = np.cumsum(
                np.vstack([time, -np.log(_bits_to_uniform(bits))]), axis=0
            )
            flat_indices = row_offset + ((bits.view(np.int64) & 0xFFFFFF) * size >> 24)
            points = np.where(times[:-1] <= cutoff, times[:-1], np.inf)
            np.minimum.at(signatures.ravel(), flat_indices.ravel(), points.ravel())
            active = np.flatnonzero(times[-1] <= cutoff)
            row_offset = row_offset[active]
            cutoff = cutoff[active]
            seed = seeds[-1][active]
            time = times[-1][active]
        horizon = 2 * horizon
    # Round to float32 to mask last-digit differences in log() across CPUs.
    return signatures.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band to a 64-bit key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for components in np.moveaxis(
        signatures.view(np.uint32).reshape(len(signatures), n_bands, -1), 2, 0
    ):
        keys = mix64(keys) + components
    return mix64(keys).view(np.int64)
