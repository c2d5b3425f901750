"""Parse an HTML page into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not part of the page's readable text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to (sibling tags it implicitly closes, container tags that limit the scope).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}
TEXT = "#text"
# Python's int conversion limit may reject decimals over 640 digits, causing HTMLParser to raise.
_LONG_REFERENCE = re.compile(r"&#([0-9]{641,})")


@dataclass
class Node:
    """An element or ``TEXT`` leaf. ``labels`` holds attribute values such as class, id and role."""

    tag: str
    parent: int
    depth: int
    labels: str = ""
    text: str = ""
    link_chars: int = 0
    n_tags: int = 0
    n_controls: int = 0


class _TreeBuilder(HTMLParser):
    """HTML parser that handles optional end tags as browsers do and ignores unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1, 0)]
        self._open = [0]
        self._depths: dict[str, list[int]] = {tag: [] for tag in BLOCK_TAGS}
        self._unread: Counter[str] = Counter()
        self._unread_blocks: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def _depth_of(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is open."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            self._depths[self.nodes[self._open.pop()].tag].pop()

    def end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT, self._open[-1], len(self._open), "", text, link_chars)
            )
        self._pieces, self._link_chars = [], 0

    def _open_block(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_run()
        self._close_from(self._depth_of(["p"]))
        if tag in HEADING_TAGS or tag == "p":
            self._close_from(self._depth_of(HEADING_TAGS))
        siblings, containers = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if self._depth_of(siblings) > self._depth_of(containers):
            self._close_from(self._depth_of(siblings))

        label_attrs = ("class", "id", "role", "itemprop", "aria-label", "style")
        labels = [
            value or name
            for name, value in attrs
            if name in label_attrs or name == "hidden"
        ]
        self._depths[tag].append(len(self._open))
        self.nodes.append(Node(tag, self._open[-1], len(self._open), " ".join(labels)))
        self._open.append(len(self.nodes) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self.nodes[self._open[-1]]
        parent.n_tags += 1
        parent.n_controls += tag in ("input", "button", "select", "textarea")
        if tag in IGNORED_TAGS:
            self._unread[tag] += 1
        elif self._unread:
            self._unread_blocks[tag] += tag in BLOCK_TAGS
        elif tag in BLOCK_TAGS and tag != "body":
            self._open_block(tag, attrs)
        elif tag == "hr":
            self.end_run()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def _end_unread(self, tag: str) -> None:
        """Close an ignored element on its own end tag or on that of an enclosing block."""
        if self._unread_blocks[tag]:
            self._unread_blocks[tag] -= 1
        elif tag in BLOCK_TAGS and self._depths[tag]:
            self._unread.clear()
        self._unread -= Counter([tag])
        if not self._unread:
            self._unread_blocks.clear()

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            self._end_unread(tag)
        if self._unread:
            return
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS and (
            depth := self._depth_of(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        ):
            self.end_run()
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unknown sections."""
        return self.parse_bogus_comment(start, report)


def _shorten_char_reference(reference: re.Match[str]) -> str:
    """Return an equivalent shorter reference. Eight digits already exceed the Unicode range."""
    return f"&#0{reference[1].lstrip('0')[:8]}"


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with the root first and parents before children."""
    builder = _TreeBuilder()
    builder.feed(_LONG_REFERENCE.sub(_shorten_char_reference, html))
    # Discard leftover input that starts like markup: it is an unterminated tag or comment.
    if len(builder.rawdata) < 2 or not builder.rawdata.startswith("<"):
        builder.close()
    builder.end_run()
    return builder.nodes
