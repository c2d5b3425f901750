"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from ranktide.llm.arrays import lists
from ranktide.llm.columns import map_texts, sanitize_text
from ranktide.llm.dom_features import Forest
from ranktide.storage import materialized, scratch_path

_SLICE_BYTES = 2**18
_TRAINING_PAGES_PER_BATCH = 64


class BoostedTrees(NamedTuple):
    """A tree ensemble stored as flat node arrays. Both child indices of a leaf point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a ``GBTClassificationModel`` saved by Spark ML."""
        weights = spark.read.parquet(f"{path}/treesMetadata").toDF(
            "treeID", "metadata", "weight"
        )
        nodes = spark.read.parquet(f"{path}/data").join(weights, "treeID")
        nodes = nodes.select("treeID", "weight", "nodeData.*").selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
            "if(leftChild < 0, id, leftChild)",
            "if(rightChild < 0, id, rightChild)",
            "prediction * weight",
        )
        table = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_id, node_id, feature, threshold, left, right, value = (
            c.to_numpy() for c in table
        )
        roots = np.flatnonzero(node_id == 0)
        children = np.column_stack([left, right]) + roots[tree_id, None]
        return cls(roots, feature, threshold, children.ravel(), value)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Sum the tree predictions for each row. A positive margin indicates likely main text."""
        nodes = np.tile(self.roots, (len(features), 1))
        row_offsets = np.arange(len(features))[:, None] * features.shape[1]
        while True:
            goes_right = (
                features.take(row_offsets + self.feature[nodes]) > self.threshold[nodes]
            )
            next_nodes = self.children[2 * nodes + goes_right]
            if (next_nodes == nodes).all():
                return self.value[nodes].sum(axis=1)
            nodes = next_nodes


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield features for nodes with text, labelled 1 if the subtree contains a main text line."""
    for batch in batches:
        for offset in range(0, len(batch), _TRAINING_PAGES_PER_BATCH):
            htmls, main_texts = (
                batch.slice(offset, _TRAINING_PAGES_PER_BATCH).to_pydict().values()
            )
            forest = Forest(htmls)
            is_main = np.zeros(len(forest.nodes))
            for (start, end), main_text in zip(pairwise(forest.offsets), main_texts):
                text_node_ids = start + np.flatnonzero(forest.is_text[start:end])
                lines = [forest.nodes[i].text for i in text_node_ids], main_text.split(
                    "\n"
                )
                for match_start, _, length in SequenceMatcher(
                    None, *lines, False
                ).get_matching_blocks():
                    is_main[text_node_ids[match_start : match_start + length]] = 1
            has_text = forest.below(forest.is_text) > 0
            features = forest.features()[has_text]
            rows = lists(
                features.shape[1] * np.arange(len(features) + 1), features.ravel()
            )
            label = np.sign(forest.below(is_main))[has_text]
            yield pa.record_batch([rows, label], names=["features", "label"])


def train_extractor(
    labelled: DataFrame,
    path: str | None = None,
    max_pages: int = 5_000,
    n_trees: int = 24,
    depth: int = 6,
) -> BoostedTrees:
    """Train a gradient-boosted node classifier on at most ``max_pages`` labelled pages.

    ``labelled`` must have an ``html`` column and a ``text`` column with the main text, one block
    per line. If ``path`` is given, it must not exist yet; the model is saved there for
    ``BoostedTrees.load``. Rows with a null in either column are dropped, and the rest are
    deduplicated. Raises ``ValueError`` if no page has any text.
    """
    spark = labelled.sparkSession
    pages = labelled.dropna(subset=["html", "text"]).select(
        sanitize_text("html"), sanitize_text("text")
    )
    pages = pages.toDF("html", "text").distinct()
    pages = pages.orderBy(xxhash64("html", "text")).limit(max_pages)
    # Boosting runs one Spark job per tree level, so keep the bounded sample in a few partitions.
    nodes = pages.repartition(4).mapInArrow(
        _label_nodes, "features array<float>, label double"
    )
    with materialized(nodes) as nodes:
        if nodes.isEmpty():
            raise ValueError("no labelled page has any text to learn from")
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=0
        )
        model = classifier.fit(
            nodes.withColumn("features", array_to_vector(col("features")))
        )
    path = path or scratch_path(spark, "extractor")
    model.save(path)
    return BoostedTrees.load(spark, path)


def predict_main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """Return the predicted main text of each page, with one line per selected text node."""
    forest = Forest(pages)
    selected = np.flatnonzero(
        forest.decode(trees.margins(forest.features())) & forest.is_text
    )
    by_page = np.split(selected, np.searchsorted(selected, forest.offsets[1:-1]))
    return [
        "\n".join(forest.nodes[i].text for i in text_node_ids)
        for text_node_ids in by_page
    ]


def extract_main_text(
    pages: DataFrame, trees: BoostedTrees, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main text, excluding boilerplate such as menus and ads.

    The model scores every node in the page, and tree-constrained decoding ensures that no paragraph
    is kept under a discarded ancestor. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined with newlines in document order.

    Null or empty pages, and pages without an article, produce an empty string. Malformed HTML is
    parsed on a best-effort basis. Duplicate rows are preserved, empty input produces empty output,
    and an existing ``text`` column is overwritten. No shuffle is required.
    """

    def kernel(batch: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(batch.to_pylist(), trees), pa.string())

    return pages.withColumn(
        "text", map_texts(html, lambda: kernel, pa.string(), _SLICE_BYTES)
    )
