"""Sliding-window SimHash fingerprints and an index for Hamming radius search.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from collections.abc import Iterator

import numpy as np

from ranktide.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges

_N_BLOCKS = 4
_BLOCK_VALUES = 2**16
_CANDIDATES_PER_BATCH = 2**20


class WindowFingerprints:
    """Per-bit prefix sums over 64-bit hashes, giving a window's bit counts in one subtraction.

    Several counters are packed into each 64-bit word. Carries cancel in the subtraction as long as
    the counter type can hold the maximum window size.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8)).reshape(
            -1, 64
        )
        self._running = np.cumsum(
            bits.astype(self._counter, copy=False).view(np.uint64), axis=0
        )

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return each window's fingerprint, the bitwise majority of its hashes."""
        counts = self._running.take(starts + size, axis=0)
        counts -= self._running.take(starts, axis=0)
        return np.packbits(counts.view(self._counter) > size // 2).view(np.uint64)


class HammingIndex:
    """Index of fingerprints keyed by each of their four 16-bit blocks.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in some block. Each is
    indexed under all block values within that distance, so lookups have no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        )
        self._tables = []
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks.astype(np.uint16)).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                [
                    array.astype(np.int32)
                    for array in (lengths_to_offsets(counts), entries)
                ]
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T

    def within_radius(
        self, probes: np.ndarray, slack: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching probe and fingerprint indices.

        A pair can appear up to four times. Pairs up to ``slack`` bits beyond the radius are also
        returned if they collide in a block, as most do.
        """
        max_distance = self._radius + slack
        for (offsets, entries), block in zip(
            self._tables, self._blocks(probes).astype(np.intp)
        ):
            starts = offsets.take(block)
            counts = offsets[1:].take(block) - starts
            nonempty = np.flatnonzero(counts)
            for batch_slice in bounded_slices(counts[nonempty], _CANDIDATES_PER_BATCH):
                probe_ids = nonempty[batch_slice]
                candidate_ids = entries.take(
                    concat_ranges(starts[probe_ids], counts[probe_ids])
                )
                probe_ids = np.repeat(probe_ids, counts[probe_ids])
                is_match = (
                    np.bitwise_count(
                        probes[probe_ids] ^ self._fingerprints[candidate_ids]
                    )
                    <= max_distance
                )
                yield probe_ids[is_match], candidate_ids[is_match]
