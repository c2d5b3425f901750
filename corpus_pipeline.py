"""Corpus pipeline: filter toxic text, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes the session, the previous stage's output, and the data directory, which contains
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns.

Null text is treated as empty: it is never toxic or contaminated, it is a duplicate of other empty
texts, and it has no tokens. Other nulls and extra columns pass through, text is never truncated,
duplicate rows are reduced to one, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from ranktide.llm import bpe
from ranktide.llm.columns import temp_column_name
from ranktide.llm.decontamination import drop_contaminated
from ranktide.llm.near_duplicates import drop_duplicates
from ranktide.llm.queries import (
    train_corpus_lexicon,
    load_multilingual_vocabulary,
    read_table,
)
from ranktide.llm.secret_scan import redact_secrets
from ranktide.llm.toxicity import drop_toxic
from ranktide.storage import Scratch, checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, using a lexicon trained on ``labels``."""
    return drop_toxic(docs, train_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_col = temp_column_name()
    masked = redact_secrets(docs.withColumn(original_col, col("text")))
    length = when(col("text") != col(original_col), F.length("text")).otherwise(
        col("n_chars")
    )
    return masked.withColumn("n_chars", length).drop(original_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text)."""
    encoded = bpe.encode(docs, load_multilingual_vocabulary(), round_trip=True)
    round_trips = col("decoded_bytes") == coalesce("text", lit("")).cast("binary")
    token_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": round_trips,
    }
    return encoded.withColumns(token_columns).drop("decoded_bytes")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch() as scratch:
        for stage in upstream_stages:
            docs = scratch.store("documents", stage(spark, docs, sf_dir))
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir))
