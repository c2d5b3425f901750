"""Group exact and near duplicates using BagMinHash LSH banding and exact multiset overlap."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from ranktide.llm.arrays import lists
from ranktide.llm.bagminhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from ranktide.llm.bloom import BloomFilter
from ranktide.llm.bucket_links import find_verified_links
from ranktide.llm.columns import map_texts, text_digest, temp_column_name, sanitize_text
from ranktide.operators.components import connected_components
from ranktide.operators.joins import join_lookup
from ranktide.storage import Scratch, checkpoint_to_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the weighted Jaccard similarity of their bags reaches ``threshold``.

    ``miss`` is the accepted LSH false-negative rate for pairs exactly at the threshold; the rate
    drops sharply above it. ``block_bytes`` caps the text per task and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 4
    miss: float = 1e-5
    block_bytes: int = 2**22

    @property
    def spare_bands(self) -> int:
        """The shared-band count that similar texts exceed, except with probability ``miss``."""
        n = self.bands
        match_prob = self.threshold**self.band_size
        cdf = 0.0
        for count in range(n):
            cdf += (
                math.comb(n, count)
                * match_prob**count
                * (1 - match_prob) ** (n - count)
            )
            if cdf > self.miss:
                return max(0, count - 1)
        return n - 1


def _lsh_band_keys(text: str, similarity: SimilarityConfig) -> Column:
    def kernel(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.bands * similarity.band_size)
        keys = compute_band_keys(signatures, similarity.bands)
        return lists(similarity.bands * np.arange(len(texts) + 1), keys.ravel())

    return map_texts(text, lambda: kernel, pa.list_(pa.int64()))


def _deduplicate_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with its smallest id, ``copies`` count and ``bands``."""
    with_bands = rows.select(
        "doc_id", "digest", _lsh_band_keys("text", similarity).alias("bands")
    )
    texts = with_bands.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        first("bands").alias("bands"),
    )
    return texts.withColumn("node", monotonically_increasing_id())


def _candidates(texts: DataFrame, spare_bands: int) -> DataFrame:
    """Return nodes sharing over ``spare_bands`` bands, pruning that many of their largest buckets.

    Two nodes with more than ``spare_bands`` buckets in common both retain the smallest one. A
    widely quoted passage determines only a few bands per text, so its skewed buckets are pruned.
    """
    node_buckets = texts.select("node", explode("bands").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    buckets_by_size = sort_array(collect_list(struct("count", "bucket"))).bucket
    candidates = join_lookup(node_buckets, bucket_sizes, ["bucket"]).groupBy("node")
    candidates = candidates.agg(
        buckets_by_size.alias("buckets"), F.sum("count").alias("centrality")
    )
    n_retained = size("buckets") - spare_bands
    return candidates.filter(n_retained > 0).withColumn(
        "buckets", F.slice("buckets", 1, n_retained)
    )


def _with_texts(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each candidate to one copy of its text. A Bloom filter avoids shuffling other texts."""
    maybe_candidate = BloomFilter(candidates.select("digest")).might_contain(
        col("digest")
    )
    texts = (
        rows.filter(maybe_candidate).groupBy("digest").agg(first("text").alias("text"))
    )
    return candidates.join(texts, "digest").selectExpr(
        "node", "buckets", "centrality", "text", "bigint(octet_length(text)) AS n_bytes"
    )


def _find_duplicate_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``class_id``, ``class_size`` and ``leads`` for each duplicated text."""
    with Scratch() as scratch:
        texts = scratch.store("texts", _deduplicate_texts(rows, similarity))
        nodes = _candidates(texts, similarity.spare_bands)
        nodes = scratch.store(
            "nodes", nodes.join(texts.select("node", "digest"), "node")
        )
        nodes = scratch.store("nodes", _with_texts(nodes, rows))
        link_params = (
            similarity.shingle_words,
            similarity.threshold,
            similarity.block_bytes,
        )
        components = connected_components(
            find_verified_links(nodes, *link_params, scratch)
        )

        members = texts.drop("bands").join(components, "node", "left")
        members = members.filter("component IS NOT NULL OR copies > 1")
        members = members.withColumn("component", coalesce("component", "node"))
        return checkpoint_to_parquet(_with_class_ids(scratch.store("texts", members)))


def _with_class_ids(members: DataFrame) -> DataFrame:
    """Use each component's smallest document id as its class id, flagging that text ``leads``."""
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    classes = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("class_size")
    )
    return join_lookup(members, classes, ["component"]).selectExpr(
        "digest",
        "first.doc_id AS class_id",
        "class_size",
        "digest = first.digest AS leads",
    )


def _rows(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    columns = col(id_column), sanitize_text(text), text_digest(text)
    return docs.select(*columns).toDF("doc_id", "text", "digest")


def assign_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``class_size``.

    A class is a connected component of the similarity graph over full texts. A text's bag is the
    multiset of its shingles of lowercased, space-separated words. Texts that share enough signature
    bands are candidates, and each candidate pair is verified on its bags unless already connected.

    A text shorter than one shingle is linked only to texts with the same words; null, empty and
    blank texts form one class. Identical rows count as duplicates and are all returned. A null id
    is never the class id if the class has a non-null id. Extra columns are ignored, and empty
    input yields empty output.
    """
    rows = _rows(docs, id_column, text)
    with_classes = join_lookup(
        rows.drop("text"), _find_duplicate_texts(rows, similarity), ["digest"], "left"
    )
    return with_classes.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row per class (see ``assign_duplicate_classes``), with columns unchanged.

    The row with the smallest id is kept; ties on both id and text are broken arbitrarily. Rows
    that have no duplicates pass through without a shuffle.
    """
    duplicates = _find_duplicate_texts(_rows(docs, id_column, text), similarity)
    maybe_duplicate = BloomFilter(duplicates.select("digest")).might_contain(
        text_digest(text)
    )

    row_col = temp_column_name()
    sort_key = struct(col(id_column).isNull(), id_column)
    candidates = docs.filter(maybe_duplicate).select(
        struct("*").alias(row_col),
        sort_key.alias("order"),
        text_digest(text).alias("digest"),
    )
    first_per_digest = candidates.groupBy("digest").agg(
        min_by(row_col, "order").alias(row_col)
    )
    deduplicated = first_per_digest.join(
        duplicates.filter("NOT leads"), "digest", "left_anti"
    )
    return docs.filter(~maybe_duplicate).union(deduplicated.select(f"{row_col}.*"))
