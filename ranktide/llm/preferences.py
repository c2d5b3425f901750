"""Format preference data: a shared prompt, and chosen and rejected completions with loss masks."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    first,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from ranktide.llm.turn_packets import collect_turns
from ranktide.operators.groups import Groups
from ranktide.operators.joins import join_lookup
from ranktide.storage import checkpoint_to_parquet

SIDES = ("chosen", "rejected")
PART_BYTES = 2**24

# Estimated size of a turn beyond its role and text; this caps the number of short turns per row.
_TURN_OVERHEAD_BYTES = 64


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums. Each pass doubles the stride, so the cost is O(n log n)."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    last_power = floor(log2(greatest(size(values), lit(1))))
    return aggregate(sequence(lit(0), last_power), values, scan_step)


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``before_role + role + after_role + text + after_text``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.after_text))

    def render(self, turns: Column) -> Column:
        rendered = transform(
            turns, lambda turn: concat(self.header(turn), self.body(turn))
        )
        return array_join(rendered, "")

    def trained_spans(self, turns: Column) -> Column:
        """Return the span of each trained turn's text and end marker within ``render(turns)``."""

        def rendered_length(turn: Column) -> Column:
            return length(self.header(turn)) + length(self.body(turn))

        def build_span(turn: Column, end: Column) -> Column:
            bounds = (end - length(self.body(turn))).alias("start"), end.alias("end")
            return when(turn.role == self.trained_role, struct(*bounds))

        return array_compact(
            zip_with(turns, _prefix_sums(transform(turns, rendered_length)), build_span)
        )


def _build_turns(sides: list[DataFrame], key: str, template: ChatTemplate) -> DataFrame:
    """Union both sides as ``pair``, ``side`` and ``turn``. Turns sort in conversation order."""
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").cast("long").alias("number"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    chosen, rejected = (
        turns.select(key, lit(side), turn).toDF("pair", "side", "turn")
        for side, turns in zip(SIDES, sides)
    )
    return chosen.union(rejected).dropna(subset="pair")


def _turn_for_side(side: str) -> Column:
    return when(col("side") == side, col("turn"))


def _turn_content(turn: Column) -> Column:
    """Keep only the fields used to compare and render a turn: role and text."""
    return turn.dropFields("unnumbered", "number")


def _estimate_turn_bytes(turn: Column) -> Column:
    return zeroifnull(
        octet_length(turn.role) + octet_length(turn.text) + _TURN_OVERHEAD_BYTES
    )


def _pair_status(
    is_identical: Column, chosen_has_reply: Column, rejected_has_reply: Column
) -> Column:
    reply_status = when(chosen_has_reply & rejected_has_reply, "ok").otherwise(
        "no_reply"
    )
    return when(is_identical, "identical").otherwise(reply_status).alias("status")


def _drop_leading_turns(side: str, n_turns: Column) -> Column:
    return F.slice(side, n_turns + 1, size(side))


def _sort_and_deduplicate_turns(side: str) -> Column:
    """Sort and deduplicate an array of turns, returning the role and text of each."""

    def null_if_duplicate(turn: Column, next_turn: Column) -> Column:
        return when(~turn.eqNullSafe(next_turn), _turn_content(turn))

    # Compare adjacent turns only; array_distinct would compare every pair.
    turns = sort_array(side)
    return array_compact(
        zip_with(turns, F.slice(turns, 2, size(side)), null_if_duplicate)
    )


def _build_whole_pairs(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build one row per pair, with the ordered turns of each side."""
    sides = {side: _sort_and_deduplicate_turns(side) for side in SIDES}
    turns_match = array_append(zip_with(*SIDES, lambda a, b: a.eqNullSafe(b)), False)
    positions = {
        "first_turn": lit(0).cast("long"),
        "shared": array_position(turns_match, False) - 1,
    }
    pairs = collect_turns(turns, SIDES).withColumns(sides).withColumns(positions)

    n_shared = col("shared").cast("int")
    has_reply = (
        array_contains(_drop_leading_turns(side, n_shared).role, template.trained_role)
        for side in SIDES
    )
    return pairs.select(
        "*", _pair_status(greatest(*map(size, SIDES)) == n_shared, *has_reply)
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Align each pair's turns by ``place`` and add a ``bytes_before`` offset, sorting in slices."""
    by_side = Groups(("pair", "side"), small=False)
    by_pair = Groups(("pair",), small=False)
    indexed_turns = by_side.with_sums_before(turns.distinct(), ["turn"], place=lit(1))
    sides = (
        first(_turn_content(_turn_for_side(side)), ignorenulls=True).alias(side)
        for side in SIDES
    )
    n_bytes = sum(_estimate_turn_bytes(col(side)).cast("long") for side in SIDES)
    aligned = indexed_turns.groupBy("pair", "place").agg(*sides)
    return by_pair.with_sums_before(aligned, ["place"], bytes_before=n_bytes)


def _build_chunked_pairs(
    turns: DataFrame, template: ChatTemplate, part_bytes: int
) -> DataFrame:
    """Like ``_build_whole_pairs``, but split each pair into rows of about ``part_bytes``."""
    aligned = _align_turns(turns)
    position = col("place")
    first_mismatch = F.min(when(~equal_null(*SIDES), position))
    last_replies = (
        F.max(when(col(s).role == template.trained_role, position)) for s in SIDES
    )
    summaries = aligned.groupBy("pair").agg(
        coalesce(first_mismatch, count("*")).alias("shared"),
        _pair_status(
            first_mismatch.isNull(), *(last >= first_mismatch for last in last_replies)
        ),
    )

    chunks = aligned.groupBy("pair", floor(col("bytes_before") / part_bytes)).agg(
        F.min(position).alias("first_turn"),
        sort_array(collect_list(struct(position, *SIDES))).alias("run"),
    )
    sides = (array_compact(col("run")[side]).alias(side) for side in SIDES)
    return join_lookup(chunks.select("pair", "first_turn", *sides), summaries, ["pair"])


def _build_pairs(
    turns: DataFrame, template: ChatTemplate, part_bytes: int
) -> DataFrame:
    """Build pair rows, estimating sizes first so only oversized pairs incur the chunking cost."""
    sizes = turns.groupBy("pair").agg(
        F.sum(_estimate_turn_bytes(col("turn"))).alias("n_bytes")
    )
    oversized = checkpoint_to_parquet(
        sizes.filter(col("n_bytes") > part_bytes).select("pair")
    )
    if oversized.isEmpty():
        return _build_whole_pairs(turns, template)
    small, large = (
        join_lookup(turns, oversized, ["pair"], how)
        for how in ("left_anti", "left_semi")
    )
    return _build_whole_pairs(small, template).unionByName(
        _build_chunked_pairs(large, template, part_bytes)
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    key: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build one row per ``key`` from two tables with ``key``, ``turn``, ``role`` and ``text``.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``;
    ``n_prompt_turns`` is its length. The rest of each side is its completion, ``chosen`` or
    ``rejected``, so prompt plus completion is the full rendered conversation. ``chosen_mask`` and
    ``rejected_mask`` list the completion spans to train on, in code points with exclusive ends.
    Spans are computed from lengths, so template markers inside a text cannot shift them.
    ``status`` is ``identical`` if the sides are equal, ``no_reply`` if either is missing or has
    nothing to train on, and ``ok`` otherwise.

    A pair larger than ``part_bytes`` is never collected in one task. It is split at turn boundaries
    into rows of about that size. Concatenating their texts in ``first_turn`` order (0 in a pair's
    first row) restores the prompt and completions. Masks are relative to their own row's text,
    while ``n_prompt_turns`` and ``status`` describe the whole pair.

    Turns with a null key and extra columns are ignored. A null text is treated as empty, a null
    role becomes the template's ``missing_role``, and turns with a null number sort last. Duplicate
    rows count once; distinct turns with the same number are ordered by role and text. Texts are
    never truncated, and two empty inputs yield empty output.
    """
    pairs = _build_pairs(
        _build_turns([chosen, rejected], key, template), template, part_bytes
    )
    n_shared_remaining = greatest(col("shared") - col("first_turn"), lit(0))
    n_in_prompt = least(n_shared_remaining, size("chosen")).cast("int")
    return pairs.select(
        col("pair").alias(key),
        "first_turn",
        col("shared").alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, n_in_prompt)).alias("prompt"),
        *(
            template.render(_drop_leading_turns(side, n_in_prompt)).alias(side)
            for side in SIDES
        ),
        *(
            template.trained_spans(_drop_leading_turns(side, n_in_prompt)).alias(
                f"{side}_mask"
            )
            for side in SIDES
        ),
        "status",
    )
