"""Language-independent DOM node features and tree-constrained decoding for batches of pages."""

import re
from collections.abc import Iterable

import numpy as np

from ranktide.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from ranktide.llm.dom import TEXT, parse_html

# Tags grouped by semantic role.
TAG_GROUPS = {
    "text": (TEXT,),
    "article": ("article",),
    "main": ("main",),
    "outside": ("nav", "menu", "aside", "footer", "dialog"),
    "header": ("header",),
    "form": ("form", "fieldset"),
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "paragraph": ("p", "blockquote", "pre"),
    "list": ("ul", "ol", "dl", "li", "dd", "dt"),
    "table": ("table", "tr", "td", "th"),
}
# Attribute tokens that suggest main content, site layout, secondary content or user comments.
TOKEN_GROUPS = {
    "content": r"article\w*|body|content|entry|headline|main|post|prose|story|text",
    "frame": r"banner|bottom|breadcrumbs?|contentinfo|copyright|foot(er)?|head(er)?|legal|masthead"
    r"|menu\w*|nav\w*|pager|pagination|toolbar|top(bar)?",
    "side": r"ads?|advert\w*|alert|aside|complementary|consent|cookies?|gdpr|hidden|login|modal"
    r"|newsletter|none|notice|popular|popup|promo\w*|rail|recommend\w*|related|search|share|sharing"
    r"|side\w*|signup|social|sponsor\w*|subscribe|tags|teasers?|trending|widgets?",
    "comments": r"comments?|discussion|feedback|repl(y|ies)|respon(d|ses?)|thread",
}
_BIT = {
    group: 1 << bit_idx for bit_idx, group in enumerate([*TAG_GROUPS, *TOKEN_GROUPS])
}
_TAG_BIT = {tag: _BIT[group] for group, tags in TAG_GROUPS.items() for tag in tags}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TOKEN_GROUP = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in TOKEN_GROUPS.items())
)
_PUNCTUATION = re.compile(r"[.,!?;:。，]")


def _token_bits(labels: str) -> int:
    matches = (
        _TOKEN_GROUP.fullmatch(token.lower()) for token in _TOKEN.findall(labels)
    )
    return sum({_BIT[match.lastgroup] for match in matches if match})


class Forest:
    """DOM trees of multiple pages, flattened in document order. Each root is its own parent."""

    def __init__(self, pages: Iterable[str]):
        trees = [parse_html(html) for html in pages]
        self.nodes = [node for tree in trees for node in tree]
        self.offsets = lengths_to_offsets(np.array([len(tree) for tree in trees]))
        self.root = self.offsets[offsets_to_segment_ids(self.offsets)]
        self.parent = self.root + np.array([max(node.parent, 0) for node in self.nodes])
        self.depth = np.array([node.depth for node in self.nodes])
        self.is_text = np.array([node.tag == TEXT for node in self.nodes])
        by_depth = np.argsort(self.depth, kind="stable")
        self._levels = np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])[1:]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for level in reversed(self._levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def _nearest_above(self, masks: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each node and mask, return the nearest matching ancestor-or-self's value, or -1."""
        nearest = np.where(masks, values[:, None], -1.0)
        for level in self._levels:
            nearest[level] = np.where(
                masks[level], nearest[level], nearest[self.parent[level]]
            )
        return nearest

    def _over_children(self, agg_func: np.ufunc, values: np.ndarray) -> np.ndarray:
        aggregated = np.zeros(len(values))
        agg_func.at(aggregated, self.parent, np.where(self.depth > 0, values, 0.0))
        return aggregated

    def _page_max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.offsets[:-1])[
            offsets_to_segment_ids(self.offsets)
        ]

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums of ``values`` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def features(self) -> np.ndarray:
        """Return one row per node with subtree, sibling, ancestor and position features."""
        node_counts = np.array(
            [
                (
                    len(n.text),
                    n.link_chars,
                    len(_PUNCTUATION.findall(n.text)),
                    n.n_tags,
                    n.n_controls,
                )
                for n in self.nodes
            ]
        )
        label_bits = {
            labels: _token_bits(labels) for labels in {n.labels for n in self.nodes}
        }
        bits = np.array(
            [_TAG_BIT.get(n.tag, 0) | label_bits[n.labels] for n in self.nodes]
        )

        def in_group(*groups: str) -> np.ndarray:
            return bits & sum(_BIT[group] for group in groups) > 0

        counts = np.column_stack([node_counts, self.is_text, in_group("title")])
        chars, link_chars, punctuation, tags, controls, text_nodes, titles = self.below(
            counts
        ).T
        non_link_chars = chars - link_chars
        parent = self.parent
        size = np.maximum(chars, 1)
        text_share = non_link_chars / np.maximum(non_link_chars[self.root], 1)
        subtree = np.column_stack(
            [
                chars,
                text_nodes,
                link_chars / size,
                punctuation / size,
                chars / (tags + 1),
                controls,
                titles,
                text_share,
            ]
        )

        # The main container is the element with the most non-link text in its child paragraphs.
        is_boilerplate = in_group("outside", "form", "frame", "side", "comments") & (
            titles == 0
        )
        outside_boilerplate = (
            self._nearest_above(is_boilerplate[:, None], self.depth).ravel() < 0
        )
        paragraph_chars = self._over_children(
            np.add, non_link_chars * (text_nodes == 1) * outside_boilerplate
        )
        max_paragraph_chars = self._page_max(paragraph_chars)
        is_main_container = (paragraph_chars == max_paragraph_chars) & (
            max_paragraph_chars > 0
        )
        is_content = in_group("article", "main", "content") & ~is_boilerplate
        derived_flags = [
            is_boilerplate,
            is_content,
            self.below(is_main_container) > 0,
            titles > 0,
        ]
        flags = np.column_stack([*derived_flags, *map(in_group, _BIT)])
        ancestor_depths = self._nearest_above(flags, self.depth)

        n_siblings = self._over_children(np.add, text_nodes > 0)[parent]
        position = self._before(self.is_text)
        context = [
            self.depth,
            n_siblings,
            chars[parent] / np.maximum(n_siblings, 1),
            non_link_chars
            / np.maximum(self._over_children(np.maximum, non_link_chars)[parent], 1),
            paragraph_chars / np.maximum(max_paragraph_chars, 1),
            paragraph_chars[parent] / np.maximum(max_paragraph_chars, 1),
            self._before(node_counts[:, 0]) / size[self.root],
            self._before(in_group("title")),
            position - self._page_max(position * is_main_container),
            position - self._page_max(position * in_group("title")),
            np.sign(ancestor_depths[:, 0] - ancestor_depths[:, 1]),
            self._page_max(in_group("article")),
        ]
        return np.column_stack(
            [
                subtree,
                subtree[parent],
                *context,
                np.where(
                    ancestor_depths < 0, -1, self.depth[:, None] - ancestor_depths
                ),
                self._nearest_above(flags, text_share),
            ]
        ).astype(np.float32)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that maximise the total margin, subject to tree constraints.

        Every selected node needs a selected parent, and every selected element needs a selected
        child. The best subtree scores are computed bottom-up, then nodes are selected top-down.
        """
        scores = np.where(self.is_text, margins, 0.0)
        gains = np.zeros(len(scores))
        best_child = np.full(len(scores), -np.inf)
        for level in [*reversed(self._levels), self.offsets[:-1]]:
            elements = level[~self.is_text[level]]
            child_penalty = np.minimum(best_child[elements], 0)
            scores[elements] = margins[elements] + gains[elements] + child_penalty
            children = level[self.depth[level] > 0]
            np.add.at(gains, self.parent[children], np.maximum(scores[children], 0))
            np.maximum.at(best_child, self.parent[children], scores[children])

        selected = scores > 0
        for level in self._levels:
            parents = self.parent[level]
            selected[level] = selected[parents] & (
                selected[level] | (scores[level] == best_child[parents])
            )
        return selected
