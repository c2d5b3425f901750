"""The insults in this module and their obfuscated variants are synthetic test data."""

from random import Random

import pytest

from ranktide.llm import queries
from ranktide.llm.lexicon import TermMatcher, normalize_text
from ranktide.llm.toxicity import (
    LearningConfig,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    random_text,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ＩＤＩＯＴ",
        "id\u200biot",
        "@𝐢𝐝𝐢𝐨𝐭",
        "i̶diot 455",
    ],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert normalize_text(disguise) == " idiot "


def test_hits_match_naive_search_excluding_exception_phrases():
    rng = Random(1)
    matcher = TermMatcher(["ab", "abc*", "ab cd"], ["cd ab", "abcd ef"])
    for _ in range(300):
        words = ["", *rng.choices(["ab", "abc", "abcd", "cd", "ef", "xab"], k=12), ""]
        expected = [
            term_id
            for prev_word, word, next_word in zip(words, words[1:], words[2:])
            for term_id, is_match in enumerate(
                [
                    word == "ab" and prev_word != "cd",
                    word.startswith("abc") and (word, next_word) != ("abcd", "ef"),
                    (word, next_word) == ("ab", "cd"),
                ]
            )
            if is_match
        ]
        assert [
            term_id for _, term_id in sorted(matcher.hits(", ".join(words)))
        ] == expected


def test_scores_decrease_with_length_and_ignore_exception_phrases(spark):
    texts = [
        "you sсum",
        f"you scum {random_text(Random(1), 3000)}",
        "wipe the soap-scum",
        "scum scum",
    ]
    short_score, long_score, exception_score, repeated_score = collect_by_id(
        score_toxicity(make_documents(spark, texts)), "score"
    )
    assert exception_score == 0 < long_score < 0.5 < short_score < repeated_score < 1


def test_learn_lexicon_finds_stems_and_ignores_words_from_near_duplicates(spark):
    rng = Random(2)

    def make_toxic_text() -> str:
        return f"{random_text(rng, 60)} grox{random_text(rng, 1)} blarp grox{random_text(rng, 1)}"

    duplicated_text = f"bystander {make_toxic_text()}"
    toxic_texts = [
        *(make_toxic_text() for _ in range(60)),
        *(replace_random_words(rng, duplicated_text, 1) for _ in range(10)),
    ]
    texts = (
        toxic_texts
        + [random_text(rng, 60) for _ in range(400)]
        + ["a stupid but harmless slip"] * 2
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    lexicon = learn_lexicon(
        make_documents(spark, texts), labels_df, learning=LearningConfig(max_rows=450)
    )

    learned_terms = lexicon.weights.keys() - Lexicon().weights.keys()
    assert {term for term in learned_terms if not term.startswith("grox")} == {
        normalize_text("blarp").strip()
    }
    assert "grox*" in learned_terms
    eval_df = make_documents(
        spark, [f"GR0Xnew b1arp {random_text(rng, 60)}", "a bystander"]
    )
    assert collect_by_id(drop_toxic(eval_df, lexicon), "text") == ["a bystander"]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    predictions_pdf = (
        queries.document_toxicity(spark, sample_dir)
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.95
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.8


def test_handles_edge_case_rows(spark):
    long_text = random_text(Random(3), 100_000) + " moron" * 200
    clean_rows = [(None, None, "x"), (1, "", None), (2, "fine", "x"), (2, "fine", "x")]
    docs_df = table(
        spark,
        "doc_id long, text string, score string",
        [*clean_rows, (3, long_text, "x")],
    )
    scored_df = score_toxicity(docs_df).selectExpr("doc_id", "score = 0", "n_hits")
    assert_rows(
        scored_df, [*((row[0], True, 0) for row in clean_rows), (3, False, 200)]
    )

    labels_df = table(
        spark, LABELS_SCHEMA, [(None, 1), (1, None), (2, 0), (3, 0), (3, 1), (9, 1)]
    )
    assert_rows(drop_toxic(docs_df, learn_lexicon(docs_df, labels_df)), clean_rows)
    assert learn_lexicon(docs_df, table(spark, LABELS_SCHEMA, [])) == Lexicon()
    assert score_toxicity(make_documents(spark, [])).collect() == []
