"""Match a lexicon against texts with Aho-Corasick, after normalizing common obfuscations."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

import ahocorasick

# Leetspeak digits and symbols, and Cyrillic, Greek and other homoglyphs, for each Latin letter.
# The letter l is mapped to i because the digit 1 can represent either.
LOOKALIKES = {
    "a": "4аαɑ",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3€еε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lıіιӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
CAPITAL_LOOKALIKES = {"Ζ": "z", "Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}
# Symbols that represent a letter only inside a word.
INNER_SYMBOLS = {"!": "i", "@": "a"}

_LOOKALIKE_TO_LETTER = {
    char: letter for letter, chars in LOOKALIKES.items() for char in chars
}
_NUMBER_OR_INNER_SYMBOL = re.compile(
    r"[0-9!@](?:(?<=\w[!@])(?=\w)|(?<=\b[0-9])[0-9]*+\b)"
)


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code: int) -> str:
        normalized = ""
        nfkc_form = unicodedata.normalize("NFKC", chr(code))
        for character in CAPITAL_LOOKALIKES.get(nfkc_form, nfkc_form).casefold():
            character = _LOOKALIKE_TO_LETTER.get(character, character)
            if unicodedata.category(character) not in ("Cf", "Mn", "Me"):
                normalized += (
                    character if unicodedata.category(character)[0] in "LMN" else " "
                )
        self[code] = normalized
        return normalized


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_text(text: str) -> str:
    """Normalize text to lowercase words, each with a single space on either side.

    Lookalikes are mapped to their Latin letter. Invisible characters, leftover combining marks and
    standalone numbers are removed. Accents are preserved because they distinguish words.
    """
    text = unicodedata.normalize("NFC", text)
    text = _NUMBER_OR_INNER_SYMBOL.sub(
        lambda match: INNER_SYMBOLS.get(match[0], " "), text
    )
    return f" {' '.join(text.translate(_NORMALIZATION_TABLE).split())} "


def pattern_of(term: str) -> str:
    """Return a term's normalized pattern. A prefix term (ending in ``*``) has no trailing space."""
    return normalize_text(term)[: -1 if term.endswith("*") else None]


class TermMatcher:
    """Finds terms in texts. A term is a word or phrase; a trailing ``*`` matches any suffix."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, entry in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = pattern_of(entry)
            if pattern.strip():
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, text: str) -> list[tuple[int, int]]:
        """Return (normalized offset, term index) for each match not inside an exception phrase."""
        raw_matches = (
            self._automaton.iter(normalize_text(text)) if len(self._automaton) else ()
        )
        matches = [
            (end + 1 - length, end, term_index)
            for end, (term_index, length) in raw_matches
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_index in matches if term_index is None
        )
        exception_starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            (start, term_index)
            for start, end, term_index in matches
            if term_index is not None
            and max_ends[bisect_right(exception_starts, start)] < end
        ]
