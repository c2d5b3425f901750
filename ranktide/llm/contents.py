"""Mergeable string summaries that describe a concatenation without materialising it.

Constants that reference each other can double a value's length with every line of a text.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

# Approximate bits of evidence per match: positive for random letters, negative for real words.
_RANDOMNESS_WEIGHTS = {
    re.compile(r"[a-z](?=[A-Z])"): 2,
    re.compile(r"[A-Z](?=[A-Z][a-z]|[a-z][A-Z])"): 3,
    re.compile(r"(?ai)[jqxz]"): 4,
    re.compile(r"(?ai)[kv]"): 2,
    re.compile(r"(?ai)[bfgpwy]"): 1,
    re.compile(r"(?ai)(?=[b-df-hj-np-tv-xz]{3})"): 1,
    re.compile(r"(?ai)[aehinorst]"): -1,
    re.compile(r"[ _,.'-]"): -4,
}
_EXAMPLE = re.compile(r"(?i)example|placeholder")
# Bounds the patterns' match length, so a match across a boundary fits in the suffix and prefix.
_EDGE_CHARS = 16


class ContentSummary(NamedTuple):
    """A string's character ``counts``, ``randomness`` score, and whether it has an example marker.

    ``outline`` keeps the prefix and suffix, plus the first and last occurrence of each character
    between them. It preserves how the string starts and ends, and which characters precede which.
    """

    counts: Counter[str]
    outline: str
    randomness: int
    is_example: bool


def _build_outline(text: str) -> str:
    if not (middle := text[_EDGE_CHARS:-_EDGE_CHARS]):
        return text
    indices = range(len(middle))
    first_index = dict(zip(middle[::-1], indices[::-1]))
    last_index = dict(zip(middle, indices))
    condensed = "".join(
        middle[i] for i in sorted({*first_index.values(), *last_index.values()})
    )
    return text[:_EDGE_CHARS] + condensed + text[-_EDGE_CHARS:]


def _score_randomness(text: str) -> int:
    return sum(
        weight * len(pattern.findall(text))
        for pattern, weight in _RANDOMNESS_WEIGHTS.items()
    )


def summarize_content(text: str) -> ContentSummary:
    return ContentSummary(
        Counter(text),
        _build_outline(text),
        _score_randomness(text),
        bool(_EXAMPLE.search(text)),
    )


def concat_summaries(summaries: Sequence[ContentSummary]) -> ContentSummary:
    """Merge the summaries of consecutive strings into a summary of their concatenation."""
    if len(summaries) == 1:
        return summaries[0]
    counts = Counter()
    outline = ""
    randomness = 0
    is_example = False
    for summary in summaries:
        tail = outline[-_EDGE_CHARS:]
        head = summary.outline[:_EDGE_CHARS]
        boundary_score = (
            _score_randomness(tail + head)
            - _score_randomness(tail)
            - _score_randomness(head)
        )
        randomness += summary.randomness + boundary_score
        is_example |= summary.is_example or bool(_EXAMPLE.search(tail + head))
        counts.update(summary.counts)
        outline = _build_outline(outline + summary.outline)
    return ContentSummary(counts, outline, randomness, is_example)


def entropy_ratio(summary: ContentSummary, target_bits: int) -> float:
    """Return the string's total Shannon entropy as a fraction of ``target_bits``, capped at 1."""
    length = summary.counts.total()
    # All but the most common character add at least a bit each. Return early to avoid float overflow.
    n_others = length - max(summary.counts.values(), default=0)
    if not n_others or n_others >= target_bits or length >= n_others << target_bits:
        return float(n_others > 0)
    return min(
        1.0,
        sum(n * math.log2(length / n) for n in summary.counts.values()) / target_bits,
    )
