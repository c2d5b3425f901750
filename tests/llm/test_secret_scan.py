"""All credentials in this module are synthetic test data."""

import re
from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_lowercase

from ranktide.llm import queries
from ranktide.llm.contents import summarize_content, concat_summaries
from ranktide.llm.secret_scan import find_secrets, redact_secrets
from tests.comparison import assert_rows
from tests.llm.corpus import collect_by_id, make_documents, table

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

# Maps each input text to the secret literals that only the lexer detects.
LEXER_CASES = {
    'a = "Zq8!vT"\nb = a + "k2#Lm"\ndb_pass = b': ["Zq8!vT", "k2#Lm"],
    "const signingKey: string = `h7&Qx!0pa`;": ["h7&Qx!0pa"],
    'conf["private_key"] = """k1!\nk2?k3"""': ["k1!\nk2?k3"],
    '{"user": "Zq8!vT55", "credentials": "p@\\"55w0rd"}': ['p@\\"55w0rd'],
    "BASE=Zq8!vT55\nexport DB_PWD=${BASE}": ["Zq8!vT55"],
    'tail = "9f!Kq2"\nheader = f"Bearer {tail}"\nauthorization = header': [
        "9f!Kq2",
        "Bearer ",
    ],
    "$x = 'r4!nD0m'; $o = ['passphrase' => $x . '#1'];": ["r4!nD0m", "#1"],
    'dbPass := os.Getenv("DB", "f4ll!back")': ["f4ll!back"],
    "<db><pwd>Xy!7zzQ1</pwd></db>": ["Xy!7zzQ1"],
    "db:\n  master-key: Xy!7zzQ1\n": ["Xy!7zzQ1"],
    'a = "Zq8!vT55"\na = read()\npwd = a': [],
    'pwd_file = "/run/k8s/1"; compass = "N0rth!west"; pwd == "Zq8!vT55"': [],
    'pwd = "changeme"; pwd = "<your key>"; pwd = "******"; pwd = settings.value': [],
    "She told me her passphrase: nothing at all.": [],
}


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *"=: '\"é😀\n",
        "Token",
        "api_KEY",
        "ſecret",
        "AKIA",
        "0123456789ab",
        "ABCDEFGH",
        "x",
    ]
    texts = [None, *("".join(rng.choices(fragments, k=300)) for _ in range(300))]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    for row in queries.document_secrets(spark, str(tmp_path)).collect():
        expected_findings = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in expected_findings]
        assert list(row[1:4]) == [
            sum(rule_index == n for _, rule_index, _ in expected_findings)
            for n in range(3)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_assignment_span_starts_at_keyword_and_only_value_is_redacted(spark, tmp_path):
    docs_df = make_documents(spark, [f"😀 Token = '{'ab12' * 6}'; pwd = 'Zq8!vT55'"])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.document_secrets(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:35,hex:11:35,literal:45:53"
    assert row.base_sha256 == sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert collect_by_id(redact_secrets(docs_df), "text") == [
        "😀 Token = '[REDACTED]'; pwd = '[REDACTED]'"
    ]


def test_detects_literals_that_propagate_to_sensitive_names(spark):
    secrets_by_doc = collect_by_id(
        find_secrets(make_documents(spark, LEXER_CASES)), "secrets"
    )
    literals = {
        text: [text[s["start"] : s["end"]] for s in secrets if s["kind"] == "literal"]
        for text, secrets in zip(LEXER_CASES, secrets_by_doc)
    }
    assert literals == LEXER_CASES


def test_redacts_random_letters_but_not_natural_words(spark):
    rng = Random(2)
    values = ["".join(rng.choices(ascii_letters, k=12)) for _ in range(200)]
    values += ["".join(rng.choices(ascii_lowercase, k=24)) for _ in range(100)]
    templates = ['pwd = "{}"', "DB_PASS={}", 'a = "{}"\ntoken = a']
    cases = [(template, value) for template in templates for value in values]
    benign_texts = [
        "pwd = userPassword",
        "pwd = DEFAULT_VALUE",
        'credentials: "include"',
        "pass: through",
    ]
    benign_texts += [
        'key = "customer_account_number"',
        'authorization: "Ask the owner for access."',
    ]
    texts = [template.format(value) for template, value in cases] + benign_texts
    redacted_texts = collect_by_id(redact_secrets(make_documents(spark, texts)), "text")
    n_redacted = sum(
        text == template.format("[REDACTED]")
        for (template, _), text in zip(cases, redacted_texts)
    )
    assert n_redacted >= 0.98 * len(cases)
    assert redacted_texts[len(cases) :] == benign_texts


def test_long_values_are_classified_without_truncation(spark):
    padding = "a" * 300
    texts = [
        f'pwd = "{padding}Zq8!vT55{padding}"',
        f'a = "{padding}"\npwd = a + "Zq8!vT55"',
    ]
    texts.append(f'pwd = "Zq8!vT55{padding} exam" + "ple {padding}"')
    secrets_by_doc = collect_by_id(
        find_secrets(make_documents(spark, texts)), "secrets"
    )
    assert [
        any(s["kind"] == "literal" for s in secrets) for secrets in secrets_by_doc
    ] == [True, True, False]


def test_concat_summaries_matches_summary_of_concatenated_string():
    rng = Random(3)
    fragments = [*"aqtZE_ ,!$é7", "exam", "ple", "place", "holder"]
    for _ in range(500):
        parts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(4)]
        assert concat_summaries(
            [summarize_content(part) for part in parts]
        ) == summarize_content("".join(parts))


def test_redaction_merges_overlapping_findings_and_preserves_clean_texts(spark):
    texts = [f"é token = 'x{'ab12' * 8}y' and AKIA{'Q' * 16}.", "plain: text", "", None]
    expected = ["é token = '[REDACTED]' and [REDACTED].", *texts[1:]]
    redacted_df = redact_secrets(make_documents(spark, texts))
    assert collect_by_id(redacted_df, "text") == expected
    assert collect_by_id(find_secrets(redacted_df), "secrets") == [[]] * 4


def test_handles_edge_case_rows(spark):
    exponential_concat = 'a = "Zq8!vT55"\n' + "a = a + a\n" * 20_000 + "pwd = a"
    unclosed_literal = 'x = """' + "k=" * 20_000 + "> " * 20_000 + " password=hunter22"
    rows = [
        (None, None, 1),
        (1, "", 1),
        (2, exponential_concat, 1),
        (3, unclosed_literal, None),
        (3, unclosed_literal, None),
    ]
    secrets_df = find_secrets(
        table(spark, "doc_id long, text string, secrets int", rows)
    )
    expected_unclosed = (3, [len(unclosed_literal) - 8])
    expected = [(None, []), (1, []), (2, [5]), expected_unclosed, expected_unclosed]
    assert_rows(secrets_df.select("doc_id", "secrets.start"), expected)
    assert find_secrets(make_documents(spark, [])).collect() == []
