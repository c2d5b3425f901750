"""Parse assignments in source code and configuration, resolving constants to their literals.

A corpus mixes programming languages with prose, so the lexer anchors on assignment operators and
parses only the name before each operator and the expression after it.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from ranktide.llm.contents import ContentSummary, summarize_content, concat_summaries

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE = r"[: \t]+&?(?:str|string|String|bytes)"
_OPERATOR = re.compile(
    r":=|=>|<-(?= )|=(?<![=!<>]=)(?!=)|:(?<!::)(?!:|//)|>(?=[^<>\s]+</)"
)
# Assignment target: a plain, quoted, subscripted or tag name, with an optional type declaration.
_TARGET = re.compile(
    rf"""(?<![\w.])(?P<name>{_NAME})["']?\]?(?:{_TYPE})?[ \t]*\Z""",
    re.ASCII,
)
_TARGET_LOOKBACK_CHARS = 120
_TERM = re.compile(
    r"""[ \t(]*(?:
        [rbfRBF]{0,2}(?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | (?P<bare>\$\{\w+\}|[^\s"'`,;:=&<>(){}\[\]]++=*)(?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
_BLOCK_STRING = re.compile(
    r"""(?s)[ \t(]*[rbRB]?(?P<quote>"{3}|'{3})(?P<string>.*?)(?P=quote)"""
)
_CONCAT_OPERATOR = re.compile(
    r"[ \t]*(?:\+|\|\||\.(?=[ \t]*[\"'$]))[ \t]*(?:\\?\n)?|[ \t]+(?=[\"'])"
)
_DEFAULT = re.compile(r"""[ \t]*["']\w+["'][ \t]*,""")
_INTERPOLATION = re.compile(r"\$\{?(\w+)\}?|\{(\w+)\}")


class Value(NamedTuple):
    """A parsed expression, with its own literal spans and the earlier constants it references."""

    spans: list[tuple[int, int]]
    constants: list["Value"]
    content: ContentSummary
    quoted: bool


class Assignment(NamedTuple):
    name: str
    value: Value


def _parse_expression(text: str, position: int, symbols: dict[str, Value]) -> Value:
    """Parse a concatenation of literals and constants starting at ``position``."""
    spans, constants, summaries, quoted = [], [], [], False
    while term := _BLOCK_STRING.match(text, position) or _TERM.match(text, position):
        position = term.end()
        if term["string"] is not None:
            quoted, (start, end) = True, term.span("string")
            for placeholder in _INTERPOLATION.finditer(text, start, end):
                if constant := symbols.get(placeholder[1] or placeholder[2]):
                    spans.append((start, placeholder.start()))
                    constants.append(constant)
                    summaries += [
                        summarize_content(text[start : placeholder.start()]),
                        constant.content,
                    ]
                    start = placeholder.end()
            spans.append((start, end))
            summaries.append(summarize_content(text[start:end]))
        elif term["call"]:
            # Resolve a lookup such as getenv("NAME", "fallback") to its default value.
            if not (default := _DEFAULT.match(text, position)):
                break
            position = default.end()
            continue
        elif all(
            resolved := [
                symbols.get(name.strip("${}")) for name in term["bare"].split("+")
            ]
        ):
            constants += resolved
            summaries += [constant.content for constant in resolved]
            quoted |= any(constant.quoted for constant in resolved)
        elif not spans and not constants:
            return Value(
                [term.span("bare")], [], summarize_content(term["bare"]), False
            )
        if not (concat_operator := _CONCAT_OPERATOR.match(text, position)):
            break
        position = concat_operator.end()
    spans = [(start, end) for start, end in spans if end > start]
    return Value(spans, constants, concat_summaries(summaries), quoted)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, resolving each reference to its most recent value."""
    symbols: dict[str, Value] = {}
    for operator in _OPERATOR.finditer(text):
        end = operator.start()
        if target := _TARGET.search(text, max(0, end - _TARGET_LOOKBACK_CHARS), end):
            symbols[target["name"]] = value = _parse_expression(
                text, operator.end(), symbols
            )
            yield Assignment(target["name"], value)


def literal_spans(value: Value, seen: set[int]) -> Iterator[tuple[int, int]]:
    """Yield the spans of all literals that contribute to a value, skipping values in ``seen``."""
    stack = [value]
    while stack:
        value = stack.pop()
        if id(value) not in seen:
            seen.add(id(value))
            yield from value.spans
            stack += value.constants
