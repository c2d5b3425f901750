"""All pages in this module are synthetic test data."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors

from ranktide.llm.dom import TEXT, parse_html
from ranktide.llm.dom_features import Forest
from ranktide.llm.extraction import (
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from tests.comparison import assert_rows
from tests.llm.corpus import random_text, table

LABELLED_SCHEMA = "html string, text string"
MARKUP = "< > </ <!-- --> <![ <? <p> </p> <div> </div> <li> <td> <a> <script> &# &amp x ;".split()


def make_page(rng: Random, paragraphs: list[str] | None = None) -> tuple[str, str]:
    def random_paragraphs(max_words: int) -> list[str]:
        return [
            random_text(rng, rng.randint(2, max_words))
            for _ in range(rng.randint(1, 8))
        ]

    def render_div(css_class: str, blocks: list[str]) -> str:
        return f'<div class="{css_class}">{"".join(f"<p>{block}" for block in blocks)}</div>'

    lines = paragraphs or random_paragraphs(60)
    menu = render_div(
        "top", [f'<a href="/">{text}</a>' for text in random_paragraphs(3)]
    )
    sections = [
        render_div("story", lines),
        render_div("comments", random_paragraphs(60)),
        render_div("sidebar", random_paragraphs(20)),
        menu,
    ]
    return "".join(rng.sample(sections, len(sections))), "\n".join(lines)


@pytest.fixture(scope="module")
def model_path(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("extractor") / "model")


@pytest.fixture(scope="module")
def trees(spark, model_path):
    pages = [
        *(make_page(Random(seed)) for seed in range(150)),
        (None, "x"),
        ("<p>x", None),
    ]
    return train_extractor(
        table(spark, LABELLED_SCHEMA, pages), model_path, n_trees=4, depth=4
    )


def test_parse_html_follows_html_rules_for_blocks_and_text():
    nodes = parse_html(
        '<title>no</title><script>"</p>"</script><h1>A&amp;B&#33;</h2>'
        "<p><b>one<br>\n t</b>wo<p>three"
        "</span><ul><li>a<ul><li>b</ul><li>c<!-- no --></ul>1 < 2 &copy"
    )
    text_nodes = [
        (nodes[node.parent].tag, node.depth, node.text)
        for node in nodes
        if node.tag == TEXT
    ]
    assert text_nodes == [
        ("h1", 2, "A&B!"),
        ("p", 2, "one two"),
        ("p", 2, "three"),
        ("li", 3, "a"),
        ("li", 5, "b"),
        ("li", 3, "c"),
        ("body", 1, "1 < 2 ©"),
    ]


def test_decode_returns_highest_scoring_valid_mask():
    forest = Forest(["<div><p>a<p>b</div><div></div>c<ul><li>d</ul>"])
    children = [
        np.flatnonzero((forest.parent == n) & (forest.depth > 0)) for n in range(11)
    ]
    valid_masks = [
        mask
        for mask in map(np.array, product([False, True], repeat=len(forest.nodes)))
        if (mask <= mask[forest.parent]).all()
        and all(mask[children[n]].any() for n in np.flatnonzero(mask & ~forest.is_text))
    ]
    for margins in np.random.default_rng(1).normal(size=(200, len(forest.nodes))):
        assert (forest.decode(margins) == max(valid_masks, key=margins.dot)).all()


def test_margins_match_saved_spark_model(trees, model_path):
    model = GBTClassificationModel.load(model_path)
    features = Forest([make_page(Random(-1))[0]]).features()
    expected = [model.predictRaw(Vectors.dense(row))[1] for row in features]
    assert trees.margins(features) == pytest.approx(expected)


def test_exact_match_rate_on_held_out_pages(spark, trees):
    pages_df = table(
        spark,
        "html string, main string",
        [make_page(Random(seed)) for seed in range(1000, 1100)],
    )
    assert extract_main_text(pages_df, trees).filter("text = main").count() >= 98


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(MARKUP)).map("".join), min_size=1, max_size=4))
def test_malformed_html_extraction_is_independent_of_batching(trees, pages):
    assert predict_main_texts(pages, trees) == [
        predict_main_texts([html], trees)[0] for html in pages
    ]


def test_handles_edge_case_rows(spark, trees):
    rng = Random(1)
    long_page = make_page(rng, [random_text(rng, 40) for _ in range(3000)])
    rows = [(None, ""), ("", ""), ("<div>" * 3000, ""), long_page, long_page]
    pages_df = table(
        spark, "html string, main string, text int", [(*row, None) for row in rows]
    )
    assert_rows(extract_main_text(pages_df, trees).select("html", "text"), rows)
    assert extract_main_text(table(spark, LABELLED_SCHEMA, []), trees).collect() == []
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(table(spark, LABELLED_SCHEMA, []))


def test_unclosed_control_does_not_hide_text_after_parent_block():
    pages = [
        "<nav><button>Menu</nav><p>Story</p>",
        "<div><svg><div>Icon</div>Logo</div><p>Story</p>",
        "<div><button><div>Go</button></div><div><select><option>One</div>Story",
    ]
    assert [
        [node.text for node in parse_html(page) if node.text] for page in pages
    ] == [["Story"]] * 3


def test_decodes_character_references_of_any_length(spark, trees):
    zeros = "0" * 5000
    nines = "9" * 5000
    words = random_text(Random(1), 40)
    html, _ = make_page(
        Random(1), [f"{words} &#{zeros}65;&#{zeros}128512 &#{nines};&#{zeros}; {nines}"]
    )
    pages_df = table(spark, "html string", [(f'<img alt="&#{nines};">{html}',)])
    assert (
        extract_main_text(pages_df, trees).first().text
        == f"{words} A😀 \ufffd\ufffd {nines}"
    )
