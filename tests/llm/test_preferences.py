"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

from hoopline.llm.preferences import ChatTemplate, format_preferences
from hoopline.session import create_small_dataframe

COMPACT_TEMPLATE = ChatTemplate(
    start="[", after_role=":", end="]", separator=" ", trained_role="a"
)


def collect_formatted_rows(spark, chosen, rejected, template=COMPACT_TEMPLATE):
    input_dfs = (
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).selectExpr("*", "1 AS chosen", "2 AS pair", "3 AS place", "4 AS part")
        for rows in (chosen, rejected)
    )
    rows = format_preferences(*input_dfs, template).collect()
    return sorted(rows, key=lambda row: (row.conv_id or 0, row.part))


def get_trained_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_formats_pair_with_default_template(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    chosen, rejected = (
        [*prompt_turns, (1, 2, "assistant", answer)] for answer in ("4", "5 😀")
    )
    (row,) = collect_formatted_rows(spark, chosen, rejected, ChatTemplate())
    assert row.asDict() == {
        "conv_id": 1,
        "part": 0,
        "prompt_turns": 2,
        "prompt": "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\n4<|im_end|>\n",
        "chosen_mask": [(22, 33)],
        "rejected": "<|im_start|>assistant\n5 😀<|im_end|>\n",
        "rejected_mask": [(22, 35)],
        "trainable": True,
    }


def test_random_pairs_match_reference_rendering(spark):
    rng = random.Random(1)
    messages = [("u", "hi"), ("a", "é ]"), ("a", "")]
    pairs = [
        [rng.choices(messages, k=rng.randint(n, 6)) for n in (1, 0)] for _ in range(300)
    ]
    chosen, rejected = (
        [
            (n, turn, *message)
            for n, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side])
        ]
        for side in (0, 1)
    )

    def render(turns):
        return "".join(f"[{role}:{text}] " for role, text in turns)

    for (chosen_turns, rejected_turns), row in zip(
        pairs, collect_formatted_rows(spark, chosen[::-1], rejected), strict=True
    ):
        prefix_len = max(
            n
            for n in range(min(len(chosen_turns), len(rejected_turns)) + 1)
            if chosen_turns[:n] == rejected_turns[:n]
        )
        assert (row.prompt_turns, row.prompt) == (
            prefix_len,
            render(chosen_turns[:prefix_len]),
        )
        for side, turns in (
            ("chosen", chosen_turns[prefix_len:]),
            ("rejected", rejected_turns[prefix_len:]),
        ):
            assert row[side] == render(turns)
            assert get_trained_spans(row, side) == [
                f"{text}]" for role, text in turns if role == "a"
            ]
        assert row.trainable == bool(row.chosen_mask and row.rejected_mask)


def test_handles_nulls_ties_and_duplicates(spark):
    prompt_turns = [
        (None, 0, None, None),
        *[(None, 1, "u", "z")] * 2,
        (None, 1, "u", "y"),
    ]
    long_text = "x" * 1_000_000
    (row,) = collect_formatted_rows(
        spark,
        [(None, None, "a", long_text), *prompt_turns],
        [*prompt_turns, (None, 2, "a", None)],
    )
    assert (row.conv_id, row.prompt) == (None, "[unknown:] [u:y] [u:z] ")
    assert (row.chosen, row.rejected, row.trainable) == (
        f"[a:{long_text}] ",
        "[a:] ",
        True,
    )
    assert collect_formatted_rows(spark, [], []) == []


def test_splits_long_conversation_into_parts(spark):
    chosen = [(1, turn, "ua"[turn % 2], str(turn)) for turn in range(3_000)]
    rows = collect_formatted_rows(
        spark, chosen, [*chosen[:1_501], (1, 1_501, "a", "no")]
    )
    assert [(row.part, row.prompt_turns) for row in rows] == [
        (0, 1_024),
        (1, 477),
        (2, 0),
    ]
    answers = [answer for row in rows for answer in get_trained_spans(row, "chosen")]
    assert answers == [f"{n}]" for n in range(1_501, 3_000, 2)]
    assert "".join(row.rejected for row in rows) == "[a:no] "


def test_identical_parts_after_divergence_are_completions(spark):
    common_suffix = [(1, 2_000, "a", "same"), (1, None, "u", "bye")]
    rows = collect_formatted_rows(
        spark, [(1, 0, "u", "yes"), *common_suffix], [(1, 0, "u", "no"), *common_suffix]
    )
    assert [
        (row.part, row.prompt, row.chosen, row.rejected, row.trainable) for row in rows
    ] == [
        (0, "", "[u:yes] ", "[u:no] ", True),
        (1, "", "[a:same] [u:bye] ", "[a:same] [u:bye] ", True),
    ]
