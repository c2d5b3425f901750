"""All conversations in this module are synthetic test data."""

from itertools import groupby, takewhile
from random import Random

import pytest

from ranktide.llm.preferences import SIDES, ChatTemplate, format_preferences
from ranktide.settings import overridden
from tests.comparison import assert_rows
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ">", ";")


def test_random_pairs_match_reference_implementation(spark):
    rng = Random(1)

    def make_conversation() -> list[tuple[str, str]]:
        texts = ["hi", "é😀", "", "<|im_end|>\n<|im_start|>assistant\n"]
        roles = rng.choices(["user", "assistant"], k=rng.randint(0, 3))
        return [(role, rng.choice(texts)) for role in roles]

    def render_turns(turns) -> str:
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    prefixes = [[("system", "Be brief."), *make_conversation()] for _ in range(200)]
    pairs = [
        (prefix + make_conversation(), prefix + make_conversation())
        for prefix in prefixes
    ]
    sides = (
        [
            (conv_id, n, *turn)
            for conv_id, pair in enumerate(pairs)
            for n, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    rows = format_preferences(
        *(table(spark, TURNS_SCHEMA, side[::-1]) for side in sides)
    ).collect()

    assert len(rows) == len(pairs)
    assert {row.status for row in rows} == {"ok", "identical", "no_reply"}
    for row in rows:
        pair = pairs[row.conv_id]
        prefix_len = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert (row.n_prompt_turns, row.prompt) == (
            prefix_len,
            render_turns(pair[0][:prefix_len]),
        )
        for side, turns in zip(("chosen", "rejected"), pair):
            assert row.prompt + row[side] == render_turns(turns)
            completion_turns = turns[prefix_len:]
            replies = [
                f"{text}<|im_end|>\n"
                for role, text in completion_turns
                if role == "assistant"
            ]
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == replies


def test_masks_cover_assistant_turns_for_any_conversation_length(spark):
    lengths = [*range(1, 20), 64, 65, 50_000]
    turns = [
        (length, n, "user" if n % 3 else "assistant", str(n))
        for length in lengths
        for n in range(length)
    ]
    pairs_df = format_preferences(
        table(spark, TURNS_SCHEMA, turns),
        table(spark, TURNS_SCHEMA, []),
        template=SHORT_TEMPLATE,
    )
    masked_spans = {
        row.conv_id: [row.chosen[start:end] for start, end in row.chosen_mask]
        for row in pairs_df.collect()
    }
    assert masked_spans == {
        length: [f"{n};" for n in range(0, length, 3)] for length in lengths
    }


def reassemble_pairs(rows) -> dict:
    """Reassemble each pair's metadata, texts and masked spans from its rows, keyed by conv_id."""
    pairs = {}
    for conv_id, parts in groupby(sorted(rows), key=lambda row: row.conv_id):
        parts = list(parts)
        pairs[conv_id] = (
            parts[0].first_turn,
            {(row.n_prompt_turns, row.status) for row in parts},
            ["".join(row[column] for row in parts) for column in ("prompt", *SIDES)],
            [
                [
                    row[side][start:end]
                    for row in parts
                    for start, end in row[f"{side}_mask"]
                ]
                for side in SIDES
            ],
        )
    return pairs


def test_oversized_pairs_split_losslessly_into_bounded_parts(spark):
    rng = Random(2)

    def make_turns(conv_id: int, first_turn: int, count: int) -> list[tuple]:
        roles = ["user", "assistant", None]
        texts = ["hi", "é😀", "", None]
        turn_numbers = [first_turn + n // 2 for n in range(count)]
        return [
            (conv_id, n, rng.choice(roles), rng.choice(texts)) for n in turn_numbers
        ]

    chosen = [(0, None, "assistant", "last"), (-1, 0, "user", "x" * 500)]
    rejected = []
    for conv_id in range(120):
        prefix = make_turns(conv_id, 0, rng.randint(0, 12) if conv_id else 3000)
        for side in (chosen, rejected):
            side += prefix + make_turns(
                conv_id, 5000, rng.choice([0, 0, 1, 9]) if conv_id else 1000
            )
    side_dfs = [table(spark, TURNS_SCHEMA, side) for side in (chosen, rejected)]
    unsplit_df = format_preferences(*side_dfs, template=SHORT_TEMPLATE)
    split_df = format_preferences(*side_dfs, template=SHORT_TEMPLATE, part_bytes=450)
    assert split_df.dtypes == unsplit_df.dtypes

    parts = split_df.collect()
    assert reassemble_pairs(parts) == reassemble_pairs(unsplit_df.collect())
    assert {row.status for row in parts if row.first_turn} == {
        "ok",
        "identical",
        "no_reply",
    }
    assert (
        max((row.prompt + row.chosen + row.rejected).count(";") for row in parts) <= 8
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    chosen = [
        (None, 0, "user", "lost"),
        *[(1, 0, None, None)] * 2,
        (1, None, "assistant", long_text),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (2, 0, "assistant", "alone"),
    ]
    rejected = [(1, 5, "unknown", ""), (1, 6, "user", "a"), (1, 7, "assistant", "no")]
    chosen_df = table(
        spark, f"{TURNS_SCHEMA}, side int, prompt int", [(*row, 1, 2) for row in chosen]
    )
    pairs_df = format_preferences(
        chosen_df, table(spark, TURNS_SCHEMA, rejected), template=SHORT_TEMPLATE
    )
    assert_rows(
        pairs_df.select("conv_id", "prompt", "chosen", "rejected", "status"),
        [
            (
                1,
                "<unknown>;<user>a;",
                f"<user>b;<assistant>{long_text};",
                "<assistant>no;",
                "ok",
            ),
            (2, "", "<assistant>alone;", "", "no_reply"),
        ],
    )
    assert (
        format_preferences(
            table(spark, TURNS_SCHEMA, []), table(spark, TURNS_SCHEMA, [])
        ).collect()
        == []
    )


def shuffle_bytes_written(plan) -> int:
    """Return the total shuffle bytes written by the exchanges in an executed plan."""
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        shuffle_bytes_written(children.apply(n)) for n in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_shuffle_size_is_well_below_text_size_for_unrelated_sides(spark):
    rng = Random(3)
    turn_keys = [(conv_id, n, "assistant") for n in range(5) for conv_id in range(200)]
    sides = [
        [(*turn_key, rng.randbytes(250).hex()) for turn_key in turn_keys] for _ in SIDES
    ]
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs_df = format_preferences(
            *(table(spark, TURNS_SCHEMA, side) for side in sides),
            template=SHORT_TEMPLATE,
        )
        rows = sorted(pairs_df.collect())
    for side, turns in zip(SIDES, sides):
        replies = [
            row[side][start : end - 1]
            for row in rows
            for start, end in row[f"{side}_mask"]
        ]
        assert replies == [text for *_, text in sorted(turns)]
    text_bytes = sum(len(text) for turns in sides for *_, text in turns)
    assert (
        0
        < shuffle_bytes_written(pairs_df._jdf.queryExecution().executedPlan())
        < 0.7 * text_bytes
    )


@pytest.mark.parametrize(
    "key", ["string(id % 3)", "named_struct('ids', array(id % 3))"]
)
def test_deduplicating_turns_across_partitions_preserves_bytes_for_any_key_type(
    spark, key
):
    # The texts are deliberately invalid UTF-8.
    turns_df = spark.range(12, numPartitions=5).selectExpr(
        f"{key} AS conv_id",
        "id % 2 AS turn",
        "'u' AS role",
        "string(X'FF00') || id % 2 AS text",
    )
    pairs_df = format_preferences(
        turns_df, turns_df.filter("turn = 0"), template=SHORT_TEMPLATE
    )
    rows = pairs_df.selectExpr("binary(prompt)", "binary(chosen)", "rejected").collect()
    assert list(map(tuple, rows)) == [(b"<u>\xff\x000;", b"<u>\xff\x001;", "")] * 3
