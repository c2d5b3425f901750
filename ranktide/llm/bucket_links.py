"""Verify LSH candidates without materialising their pairs or collecting a whole bucket.

A *node* is a distinct text, with ``node``, ``text``, ``n_bytes``, ``buckets`` and ``centrality``.
Nodes are hash-partitioned into size-bounded blocks, and a *tile* is a pair of blocks compared in
one task. A tile skips pairs it has already connected and emits at most one link per node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from ranktide.llm.arrays import (
    lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from ranktide.llm.bagminhash import build_shingle_bags
from ranktide.llm.columns import map_texts, text_slices
from ranktide.operators.joins import join_lookup
from ranktide.storage import Scratch

# Per-node overhead added to the text size; this caps the number of short texts in a block.
_NODE_BYTES = 2048
# Up to this many blocks, comparing all block pairs is cheaper than counting their shingles.
_FEW_BLOCKS = 8
_SHINGLE_SHARE_TYPE = pa.struct({"shingle": pa.int64(), "share": pa.float64()})


class _TileSimilarity:
    """Exact weighted Jaccard similarity between one text and other texts in the same tile."""

    def __init__(self, texts: pa.Array, width: int):
        bags = [build_shingle_bags(batch, width) for batch in text_slices(texts)]
        encoded = pa.array(
            np.concatenate([batch.shingles for batch in bags])
        ).dictionary_encode()
        self.shingles = encoded.indices.to_numpy()
        self.counts = np.concatenate([batch.counts for batch in bags], dtype=np.int32)
        self.totals = np.concatenate([batch.totals for batch in bags])
        self.lengths = np.concatenate([np.diff(batch.offsets) for batch in bags])
        self.offsets = lengths_to_offsets(self.lengths)
        self._held = np.zeros(len(encoded.dictionary), np.int32)

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_slice = slice(self.offsets[query], self.offsets[query + 1])
        candidate_positions = concat_ranges(
            self.offsets[candidates], self.lengths[candidates]
        )
        self._held[self.shingles[query_slice]] = self.counts[query_slice]
        min_counts = np.minimum(
            self._held[self.shingles[candidate_positions]],
            self.counts[candidate_positions],
        )
        self._held[self.shingles[query_slice]] = 0
        intersection = np.add.reduceat(
            min_counts, lengths_to_offsets(self.lengths[candidates])[:-1]
        )
        return intersection / (
            self.totals[query] + self.totals[candidates] - intersection
        )


def _link_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Link each node to the most central node of its connected component within the tile."""
    tile = tile.sort_by([("centrality", "descending"), ("node", "descending")])
    nodes = tile["node"].to_numpy()
    sides = tile["side"].to_numpy()
    scorer = _TileSimilarity(tile["text"].combine_chunks(), width)

    buckets = tile["buckets"].combine_chunks()
    bucket_ids = buckets.flatten().dictionary_encode().indices.to_numpy()
    node_offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
    members = offsets_to_segment_ids(node_offsets)[np.argsort(bucket_ids)]
    bucket_sizes = np.bincount(bucket_ids)
    bucket_offsets = lengths_to_offsets(bucket_sizes)

    roots = np.arange(len(nodes))
    is_self_join = (sides == sides[0]).all()
    for query in np.flatnonzero(sides == sides[0]):
        query_buckets = bucket_ids[node_offsets[query] : node_offsets[query + 1]]
        is_candidate = np.zeros(len(nodes), bool)
        is_candidate[
            members[
                concat_ranges(
                    bucket_offsets[query_buckets], bucket_sizes[query_buckets]
                )
            ]
        ] = True
        is_candidate[slice(query) if is_self_join else sides == sides[0]] = False
        candidates = np.flatnonzero(is_candidate & (roots != roots[query]))
        if len(candidates):
            matched_roots = roots[
                [
                    query,
                    *candidates[scorer.similarities(query, candidates) >= threshold],
                ]
            ]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_linked = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[is_linked], "b": nodes[roots[is_linked]]})


def _assign_groups(nodes: DataFrame) -> DataFrame:
    """Set each node's ``group`` to the id of the most central node that shares a bucket with it."""
    rank = struct("centrality", "node").alias("rank")
    members_df = nodes.select(
        "node", "n_bytes", rank, explode("buckets").alias("bucket")
    )
    centres_df = members_df.groupBy("bucket").agg(F.max("rank").alias("centre"))
    node_centres_df = join_lookup(members_df.drop("rank"), centres_df, ["bucket"])
    return node_centres_df.groupBy("node", "n_bytes").agg(
        F.max("centre").node.alias("group")
    )


def _with_block_counts(grouped_df: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``n_blocks`` per group: enough to bound block size, and more for groups of many nodes."""
    min_blocks = ceil(F.sum(col("n_bytes") + _NODE_BYTES) / block_bytes)
    n_blocks = greatest(min_blocks, floor(sqrt(count("*") / 16))).alias("n_blocks")
    return join_lookup(grouped_df, grouped_df.groupBy("group").agg(n_blocks), ["group"])


def _block_key(group_col: str, number: Column) -> Column:
    return struct(col(group_col).alias("group"), number.alias("number"))


def _node_block_key() -> Column:
    return _block_key("group", pmod(xxhash64("node"), "n_blocks"))


def _explode_block_numbers(n_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(n_blocks_col) - 1))


def _build_centre_tiles(placed: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a multi-block group with the group's centre node."""
    multi_block_df = placed.filter("n_blocks > 1")
    groups_df = multi_block_df.select("group", "n_blocks").distinct()
    blocks_df = groups_df.withColumn("number", _explode_block_numbers("n_blocks"))
    centres_df = blocks_df.select("group", _block_key("group", col("number")))
    assignments_df = (
        multi_block_df.select("node", _node_block_key().alias("tile"))
        .union(centres_df)
        .distinct()
    )
    return assignments_df.withColumn("side", lit(True))


def _find_mutually_dissimilar_nodes(
    nodes: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Find nodes with too much unique shingle weight to be similar to each other.

    If shingles found in no other node make up over ``(1 - t) / (1 + t)`` of each of two bags,
    their similarity is below the threshold t.
    """

    def compute_shingle_shares(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, width)
        columns = (
            bags.shingles.view(np.int64),
            bags.counts / bags.totals[offsets_to_segment_ids(bags.offsets)],
        )
        return lists(
            bags.offsets,
            pa.StructArray.from_arrays(columns, fields=list(_SHINGLE_SHARE_TYPE)),
        )

    bags_df = nodes.select(
        "node",
        map_texts(
            "text", lambda: compute_shingle_shares, pa.list_(_SHINGLE_SHARE_TYPE)
        ).alias("bag"),
    )
    by_shingle = bags_df.select("node", inline("bag")).groupBy("shingle")
    by_shingle = by_shingle.agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("node", "share"))
    )
    unique_share_df = (
        by_shingle.filter("n = 1").groupBy("node").agg(F.sum("share").alias("share"))
    )
    return unique_share_df.filter(
        col("share") > (1 - threshold) / (1 + threshold) + 1e-6
    ).select("node")


def _mark_settled_nodes(placed: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``settled`` to each labelled node's ``label`` and split these nodes from their groups."""
    return placed.join(labels, "node", "left").selectExpr(
        "node",
        "n_bytes",
        "coalesce(label, settled) AS settled",
        "2 * group + int(label IS NOT NULL) AS group",
    )


def _all_visits(nodes: DataFrame, placed: DataFrame) -> DataFrame:
    """Assign nodes to tiles covering all same-bucket pairs that don't share a ``settled`` label."""
    members_df = nodes.select("node", "buckets").join(placed, "node")
    members_df = members_df.withColumn("bucket", explode("buckets")).drop("buckets")
    other_cols = "group AS other", "n_blocks AS n_other", "settled AS other_settled"
    candidates_df = join_lookup(
        members_df, members_df.selectExpr("bucket", *other_cols).distinct(), ["bucket"]
    )
    candidates_df = candidates_df.filter("(settled = other_settled) IS NOT TRUE")
    candidates_df = candidates_df.select(
        "node", _node_block_key().alias("own"), "other", "n_other"
    ).distinct()
    own_block = col("own")
    other_block = _block_key("other", col("number"))
    return candidates_df.withColumn("number", _explode_block_numbers("n_other")).select(
        "node",
        struct(least(own_block, other_block), greatest(own_block, other_block)).alias(
            "tile"
        ),
        (own_block <= other_block).alias("side"),
    )


def find_verified_links(
    nodes: DataFrame, width: int, threshold: float, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return links ``(a, b)`` with the same connected components as all similar same-bucket pairs.

    Large groups of near-duplicates are first linked to their centre, using one tile per node. The
    linked nodes are marked ``settled`` so that they skip comparisons with each other, as are texts
    in large groups that share a template but are provably below the threshold. All remaining pairs
    in a bucket are covered by a tile, so no match is missed.
    """

    def compute_links(assignments_df: DataFrame) -> DataFrame:
        tiles = assignments_df.join(nodes.drop("n_bytes"), "node").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: _link_tile(tile, width, threshold), "a long, b long"
        )

    def store_block_counts(grouped_df: DataFrame) -> DataFrame:
        return scratch.store("blocks", _with_block_counts(grouped_df, block_bytes))

    placed = store_block_counts(
        _assign_groups(nodes).withColumn("settled", lit(None).cast("long"))
    )
    if placed.filter("n_blocks > 1").isEmpty():
        return compute_links(_all_visits(nodes, placed)).distinct()

    centre_links_df = scratch.store(
        "centre links", compute_links(_build_centre_tiles(placed)).distinct()
    )
    linked_to_centre_df = centre_links_df.toDF("node", "group").join(
        placed, ["node", "group"], "left_semi"
    )
    placed = store_block_counts(
        _mark_settled_nodes(placed, linked_to_centre_df.toDF("node", "label"))
    )

    large_groups_df = placed.filter(f"settled IS NULL AND n_blocks > {_FEW_BLOCKS}")
    if not large_groups_df.isEmpty():
        dissimilar_df = _find_mutually_dissimilar_nodes(
            nodes.join(large_groups_df, "node", "left_semi"), width, threshold
        )
        # Node ids are non-negative, so -1 cannot collide with a centre's label.
        placed = store_block_counts(
            _mark_settled_nodes(placed, dissimilar_df.withColumn("label", lit(-1)))
        )
    return centre_links_df.union(compute_links(_all_visits(nodes, placed))).distinct()
