"""The insults and the credential in this module are synthetic test data."""

from pathlib import Path
from random import Random

import corpus_pipeline
from ranktide.llm.queries import read_table
from ranktide.storage import checkpoint_to_parquet
from tests.comparison import assert_rows
from tests.llm.corpus import replace_random_words, random_text, table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def write_corpus(
    spark, data_dir: Path, docs: list, labels: list, benchmark_items: list
) -> str:
    tables = {
        "documents": table(spark, DOCUMENTS_SCHEMA, docs),
        "labels": table(spark, "doc_id long, toxic int", labels),
        "benchmark": table(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = Random(1)
    original = random_text(rng, 200)
    benchmark_text = random_text(rng, 25)
    long_text = random_text(rng, 60_000)
    texts = {
        1: original,
        2: replace_random_words(rng, original, 2),
        3: f"{random_text(rng, 40)} you m0ron, you idiot",
        4: f"{random_text(rng, 300)} {benchmark_text}",
        5: f"{long_text} password=hunter22",
        6: None,
        7: "",
        None: "no id",
    }
    rows = [
        (doc_id, text, None, "web", len(text or "") or None, "mine")
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*rows, rows[0]], [(1, 0), (3, 1)], [(0, benchmark_text)]
    )

    docs_df, doc_ids_by_stage = read_table(spark, data_dir, "documents"), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
        doc_ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in docs_df.select("doc_id").collect()
        )

    assert doc_ids_by_stage == {
        "toxicity": [0, 1, 1, 2, 4, 5, 6, 7],
        "near_duplicates": [0, 1, 4, 5, 6],
        "decontamination": [0, 1, 5, 6],
        "secrets": [0, 1, 5, 6],
        "byte_bpe": [0, 1, 5, 6],
    }
    expected_texts = ["no id", original, f"{long_text} password=[REDACTED]", None]
    assert_rows(
        docs_df.selectExpr("text", "n_chars", "score", "round_trips", "n_tokens > 0"),
        [
            (text, text and len(text), "mine", True, bool(text))
            for text in expected_texts
        ],
    )


def test_empty_tables_produce_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result_df.collect() == [] and "token_ids" in result_df.columns


def test_runs_all_stages_on_cluster_with_mounted_checkpoint_dir(
    spark, tmp_path, as_cluster
):
    text = random_text(Random(2), 50)
    rows = [(doc_id, text, None, "web", len(text), None) for doc_id in (1, 2)]
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert_rows(result_df.select("doc_id", "round_trips"), [(1, True)])
