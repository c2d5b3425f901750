"""Exact Jaccard similarity join that avoids an all-pairs comparison.

This uses prefix filtering, after Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection" (WWW 2008). With every set's items sorted by ascending frequency, two sets that
meet the threshold must share an item in their prefixes. The most frequent items, which would pair
up most sets, therefore generate no candidates but still count during verification.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from ranktide.operators.components import connected_components
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.storage import checkpoint_to_parquet

# An item is frequent if it is in more sets than this, and hot if it is in more prefixes than this.
FREQUENT_ITEM_THRESHOLD = 200

_PAIR_COLUMNS = ("a", "b", "size_a", "size_b")


class SimilarSets:
    """A similarity self-join at a Jaccard ``threshold``, over sets given as distinct ``(id, item)`` rows."""

    def __init__(
        self,
        members: DataFrame,
        threshold: Fraction,
        crowd_size: int = FREQUENT_ITEM_THRESHOLD,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._numerator, self._denominator = threshold.as_integer_ratio()
        self._crowd_size = crowd_size
        self._index = checkpoint_to_parquet(self._rare_first(members))
        self._prefixes = self._index.filter(f"rest >= {self._suffix_length('size')}")
        prefix_counts = self._prefixes.filter("is_frequent").groupBy("item").count()
        self._crowded = prefix_counts.filter(col("count") > crowd_size).select("item")

    def pairs(self) -> DataFrame:
        """Return every pair ``a < b`` that meets the threshold, with ``n_common`` and ``n_either``."""
        if self._crowded.isEmpty():
            matches = self._matches()
        else:
            matches = self._sharded_matches(
                self._prefixes.withColumn("component", lit(None))
            )
        return self._verified(self._candidates(matches))

    def groups(self) -> DataFrame:
        """Return each set that has a similar set as ``node``, with its connected ``component``.

        A cluster of near duplicates has quadratically many similar pairs, but few are needed to
        connect it. Sets that share a hot item are therefore first compared with just two pivot sets
        from among them. The full search that follows skips pairs that are already connected.
        """
        if self._crowded.isEmpty():
            return connected_components(
                self._verified(self._candidates(self._matches()))
            )
        seed_components = checkpoint_to_parquet(
            connected_components(self._verified(self._scouting_pairs()))
        )
        labelled = join_lookup(
            self._prefixes, seed_components.toDF("id", "component"), ["id"], "left"
        )
        remaining_pairs = self._verified(
            self._candidates(self._sharded_matches(labelled))
        )
        return connected_components(
            remaining_pairs.select("a", "b").union(seed_components)
        )

    def _rare_first(self, members: DataFrame) -> DataFrame:
        """Add each member's set ``size`` and ``rest``, the number of items after it by frequency."""
        sets = Groups.measure(members, ["id"])
        counts = members.groupBy("item").count()
        counts = counts.withColumn("is_frequent", col("count") > self._crowd_size)
        ranked = sets.with_position(
            join_lookup(members, counts, ["item"]), ["count", "item"], "position"
        )
        ranked = sets.with_totals(
            ranked, size=count("*"), n_frequent=count_if("is_frequent")
        )
        return ranked.withColumn("rest", expr("size - position")).drop(
            "count", "position"
        )

    def _suffix_length(self, size: str) -> str:
        """Build SQL for the largest overlap at which a set of this size cannot meet the threshold."""
        return f"({size} * {self._numerator} - 1) DIV {self._denominator}"

    def _is_enough(self, overlap: str, total_size: str = "size_a + size_b") -> str:
        """Build a SQL predicate for whether two sets with this overlap meet the threshold."""
        weight = self._numerator + self._denominator
        return f"({overlap}) * {weight} >= ({total_size}) * {self._numerator}"

    def _matches(self) -> DataFrame:
        """Self-join the prefixes, returning one row per pair of sets and shared prefix item."""
        return _alias_join_side(self._prefixes, "a").join(
            _alias_join_side(self._prefixes, "b"), "item"
        )

    def _sharded_matches(self, prefixes: DataFrame) -> DataFrame:
        """Run ``_matches`` as a salted join for hot items, skipping sets known to share a ``component``.

        Side ``a``, the smaller set, is salted into shards by item and component. Side ``b`` is
        replicated to every shard of the item's other components, so pairs within a component are
        never generated. A frequent item pairs only sets that could meet the threshold with it as
        their first common item.
        """

        def build_position_filter(other_size: str) -> str:
            return f"NOT is_frequent OR {self._is_enough('rest + 1', f'size + {other_size}')}"

        prefixes = prefixes.withColumn("cell", to_json(struct("component")))
        smaller_side = prefixes.filter(build_position_filter("size"))
        cell_stats = smaller_side.groupBy("item", "cell").agg(
            ceil(count("*") / self._crowd_size).alias("n_shards"),
            F.min("size").alias("least_size"),
        )
        salted = join_lookup(smaller_side, cell_stats, ["item", "cell"]).withColumn(
            "shard", pmod(xxhash64("id"), "n_shards")
        )
        replicated = (
            join_lookup(
                prefixes.withColumnRenamed("cell", "own_cell"), cell_stats, ["item"]
            )
            .filter("component IS NULL OR own_cell != cell")
            .filter(build_position_filter("least_size"))
            .withColumn("shard", expr("explode(sequence(0, n_shards - 1))"))
        )
        keys = ["cell", "shard"]
        return _alias_join_side(salted, "a", *keys).join(
            _alias_join_side(replicated, "b", *keys), ["item", *keys]
        )

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return the candidate pairs whose upper bound on overlap meets the threshold."""
        # Unmatched common items follow the last matched one. Either they are all in one set's
        # suffix, or they are all frequent.
        max_unmatched = (
            f"greatest({self._suffix_length('size_b')}, least(frequent_a, frequent_b))"
        )
        return (
            matches.filter("(size_a, a) < (size_b, b)")
            .filter(self._is_enough("size_a"))
            .groupBy(*_PAIR_COLUMNS)
            .agg(
                expr(
                    f"count(*) + min(least(rest_a, rest_b, {max_unmatched})) AS most_common"
                )
            )
            .filter(self._is_enough("most_common"))
            .select(*_PAIR_COLUMNS)
        )

    def _scouting_pairs(self) -> DataFrame:
        """Pair the sets that share a hot prefix item with two pivots: the smallest and a random one."""
        hot_prefixes = join_lookup(self._prefixes, self._crowded, ["item"], "left_semi")
        pivot = expr("struct(id AS b, size AS size_b)")
        smallest_pivot = min_by(pivot, struct("size", "id"))
        random_pivot = min_by(pivot, struct(xxhash64("id"), "id"))
        pivots = hot_prefixes.groupBy("item").agg(
            array(smallest_pivot, random_pivot).alias("scouts")
        )
        return (
            join_lookup(_alias_join_side(hot_prefixes, "a"), pivots, ["item"])
            .select("a", "size_a", inline("scouts"))
            .filter(f"a != b AND {self._is_enough('least(size_a, size_b)')}")
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compute each candidate pair's exact overlap and keep the pairs that meet the threshold."""
        members = self._index.select("id", "item")
        items_of_a = join_lookup(candidates, members.toDF("a", "item"), ["a"])
        return (
            join_lookup(
                items_of_a, members.toDF("b", "item"), ["b", "item"], "left_semi"
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(count("*").alias("n_common"))
            .filter(self._is_enough("n_common"))
            .selectExpr(
                "least(a, b) AS a",
                "greatest(a, b) AS b",
                "n_common",
                "size_a + size_b - n_common AS n_either",
            )
        )


def _alias_join_side(prefixes: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    return prefixes.selectExpr(
        "item",
        *extra_cols,
        f"id AS {side}",
        f"size AS size_{side}",
        f"rest AS rest_{side}",
        f"n_frequent AS frequent_{side}",
    )
