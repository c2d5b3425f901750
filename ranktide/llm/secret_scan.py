"""Detect credentials in text using regex patterns and assignments to sensitive names."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ranktide.llm.assignments import Value, parse_assignments, literal_spans
from ranktide.llm.columns import map_texts
from ranktide.llm.contents import entropy_ratio

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = [*PATTERNS, "literal"]

# Confidence that a name with the given suffix holds a credential.
SENSITIVE_NAMES = {
    r"password|passwd|passphrase|secret": 1.0,
    r"(api|access|private|secret|signing|encryption|master|license|account)_?key": 1.0,
    r"token|credentials?|authorization|(^|_)(pwd|pass)": 0.9,
    r"(^|_)(key|auth|bearer|salt|cookie|session_id|dsn)": 0.6,
}
# Placeholder values, matched against the content's ``outline``.
PLACEHOLDERS = re.compile(
    r"(?i)none|null|true|false|undefined|required|optional|change_?me"
    r"|(your|my|the)[_ -].*|(.)\2*|[<\[{].*|\$\{?\w+\}?|%.*",
    re.DOTALL,
)
_WORDS_ONLY = re.compile(r"[^\W\d]++([ ,.'-]++[^\W\d]++)*+[ .!?:]*")
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")

MIN_LITERAL_LENGTH = 6
# Randomness below which letters are treated as words. Unquoted values may be variable names.
MIN_QUOTED_RANDOMNESS = 1
MIN_BARE_RANDOMNESS = 5
THRESHOLD = 0.5
MASK = "[REDACTED]"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    name: str | None
    match_start: int


_FINDING_FIELD_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.string(),
    pa.int32(),
)
_FINDINGS_TYPE = pa.list_(pa.struct(zip(Finding._fields, _FINDING_FIELD_TYPES)))


def score_name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by suffix: ``db_password`` is sensitive, ``password_file`` is not."""
    normalized = _WORD_BREAK.sub("_", name).lower().rstrip("_0123456789")
    weights = (
        weight
        for suffix, weight in SENSITIVE_NAMES.items()
        if re.search(f"({suffix})$", normalized)
    )
    return max(weights, default=0.0)


def score_value_plausibility(value: Value) -> float:
    """Score from 0 to 1 how much a value resembles a secret.

    Placeholders, unquoted prose and variable names score 0; higher entropy scores higher. The whole
    value is scored. Letters are treated as words unless mixed case, rare letters and consonant runs
    make them look random.
    """
    content = value.content
    is_placeholder = content.is_example or PLACEHOLDERS.fullmatch(content.outline)
    if content.counts.total() < MIN_LITERAL_LENGTH or is_placeholder:
        return 0.0
    min_randomness = MIN_QUOTED_RANDOMNESS if value.quoted else MIN_BARE_RANDOMNESS
    if content.randomness < min_randomness and _WORDS_ONLY.fullmatch(content.outline):
        return 0.55 if value.quoted else 0.0
    return 0.55 + 0.45 * entropy_ratio(content, 80)


def _scan_pattern(text: str, kind: str) -> Iterator[Finding]:
    pattern, min_length = PATTERNS[kind]
    for match in re.finditer(pattern, text, re.ASCII):
        start, end = match.span(match.lastindex)
        if end - start >= min_length:
            yield Finding(kind, start, end, 1.0, None, match.start())


def _scan_literals(text: str, threshold: float) -> Iterator[Finding]:
    reported: set[int] = set()
    for name, value in list(parse_assignments(text)):
        sensitivity = score_name_sensitivity(name)
        if (
            sensitivity
            and (score := sensitivity * score_value_plausibility(value)) >= threshold
        ):
            for start, end in literal_spans(value, reported):
                yield Finding("literal", start, end, score, name, start)


def _scan_texts(texts: pa.Array, threshold: float) -> list[list[Finding]]:
    """Return sorted findings for each text, prefiltering each scanner's input with Arrow."""

    def get_matching_rows(pattern: str) -> Iterator[tuple[int, str]]:
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return zip(indices.to_pylist(), texts.take(indices).to_pylist())

    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in PATTERNS.items():
        for row, text in get_matching_rows(pattern):
            findings[row] += _scan_pattern(text, kind)
    for row, text in get_matching_rows("[:=<]"):
        seen_spans = {(finding.start, finding.end) for finding in findings[row]}
        literals = _scan_literals(text, threshold)
        findings[row] += (f for f in literals if (f.start, f.end) not in seen_spans)
    return [
        sorted(row, key=lambda f: (f.start, KINDS.index(f.kind), f.end))
        for row in findings
    ]


def find_secrets(
    docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end``, ``score`` and ``name`` of each finding.

    The kinds in ``PATTERNS`` are always reported. A ``literal`` is any other string assigned to a
    sensitive name, directly or through constants, concatenation or interpolation, whose score
    (name sensitivity times value plausibility) is at least ``threshold``. Spans cover only the
    secret, use end-exclusive code point offsets, and are sorted by start and then by kind.
    ``match_start`` is where the full match begins: the keyword for ``assign``, otherwise ``start``.

    Texts are scanned in full, without a shuffle. Null or empty texts have no findings, duplicate
    rows are preserved, empty input gives empty output, and any ``secrets`` column is overwritten.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts, threshold), _FINDINGS_TYPE)

    return docs.withColumn("secrets", map_texts(text, lambda: kernel, _FINDINGS_TYPE))


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, text: str = "text", threshold: float = THRESHOLD, mask: str = MASK
) -> DataFrame:
    """Replace the spans ``find_secrets`` detects with ``mask``, merging overlapping spans.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        rows = zip(texts, _scan_texts(texts, threshold))
        masked = [
            _mask_findings(value.as_py(), findings, mask) if findings else None
            for value, findings in rows
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn(
        text, coalesce(map_texts(text, lambda: kernel, pa.string()), text)
    )
