"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from ranktide.llm import bpe, language_model
from ranktide.llm.decontamination import find_leaks
from ranktide.llm.near_duplicates import assign_duplicate_classes
from ranktide.llm.neighbours import find_nearest_neighbours
from ranktide.llm.secret_scan import KINDS, PATTERNS, find_secrets
from ranktide.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from ranktide.sources.datasets import dataset_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory without enforcing a schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if docs.rdd.getNumPartitions() < n_cores else docs


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.ByteBpe:
    """Load the multilingual byte-level BPE from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return bpe.ByteBpe.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the corpus labels, holding out one fifth of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count, best match and its offset."""
    docs = read_documents(spark, data_dir)
    with_leaks = find_leaks(
        docs.select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
    similarities = col("leaks.similarity")
    best_position = array_position(similarities, array_max(similarities))
    best_match = get("leaks", best_position.cast("int") - 1)
    return with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("similarity", "item_id", "first_word")
        ),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding with an id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, plus all spans.

    A pattern's span covers the full match, so an assignment's span starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        order = array_position(lit(KINDS), secret.kind).alias("order")
        start = secret.match_start.alias("start")
        end = secret.end.alias("end")
        return struct(start, order, end, secret.kind.alias("kind"))

    def format_spans(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_match_span))
        spans = transform(matches, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an HMM trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    docs = docs.select("doc_id", _in_fold(2, 7).alias("held_out"), "text")
    model = language_model.train(docs.filter("NOT held_out"))
    scored = language_model.score(docs, model)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    count_columns = "n_tokens", "n_known", train_tokens
    return scored.select("doc_id", "held_out", *count_columns, "base_score", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched terms."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, train_corpus_lexicon(spark, data_dir)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_hits",
        array_join("terms", ",").alias("terms"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    docs = read_documents(spark, data_dir)
    ids = col("token_ids")
    return bpe.encode(docs, load_multilingual_vocabulary(), round_trip=True).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exact and near-duplicate classes, flagging documents whose id is not the class id."""
    classes = assign_duplicate_classes(read_documents(spark, data_dir))
    return classes.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )
