"""Formatting chosen and rejected conversations for preference training, in built-in functions only.

The turns that both conversations begin with are rendered once, as the prompt. The rest of each is
its completion, with a mask that marks what the assistant says, since only that is trained on.

Each text is shuffled once. What the parts of a long conversation must know of each other travels as
a few numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.expressions import running, sanitize_text
from hoopline.operators.joins import prepare_skew_lookup

LAST_TURN = (1 << 63) - 1
PART_TURN_BITS = 10
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, its role, ``after_role``, its text, ``end`` and ``separator``.

    The defaults are ChatML. A mask covers the text and ``end``, so that a model learns to stop.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` that number turns alike.

    Returns ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``,
    ``rejected``, ``rejected_mask`` and ``trainable``. A mask is an array of ``start`` and ``end``
    in code points of its completion. A pair is trainable if both completions have a turn to train
    on, which is not so if the conversations are equal or one is missing.

    A pair is one row, part 0, unless its turn numbers pass 1,023. It then has a row for each 1,024
    of them, to be joined in order, so that no conversation is too long for a task.

    A null text is empty, and a null role is ``unknown_role``. Repeated rows count once. Messages
    with the same turn number are ordered by role and text, and those without one come last, in the
    last part. A null ``conv_id`` is a conversation like any other. Markers inside texts are left as
    they are and do not affect the masks.
    """
    parts = _group_messages_by_part(
        _build_messages(chosen, True, template).union(
            _build_messages(rejected, False, template)
        )
    )
    differing = F.zip_with(*SIDES, lambda a, b: ~a.eqNullSafe(b))
    parts = parts.withColumn(
        "differs_at", F.array_position(differing, True).cast("int")
    )

    prompt_turns = (
        F.when(F.col("part") > F.col("fork_part"), 0)
        .when(F.col("part") == F.col("fork_part"), F.col("differs_at") - 1)
        .otherwise(F.size("chosen"))
    )
    completions = (
        F.slice(s, F.col("prompt_turns") + 1, F.size(s)).alias(s) for s in SIDES
    )
    # Joining on the key that the parts were gathered by leaves their texts where they are.
    divided = (
        parts.join(
            prepare_skew_lookup(_find_divergence_points(parts, template)),
            ["pair", "part"],
        )
        .withColumn("prompt_turns", prompt_turns)
        .withColumn("prompt", F.slice("chosen", 1, F.col("prompt_turns")))
        .select(
            "pair.conv_id", "part", "prompt_turns", "prompt", *completions, "trainable"
        )
    )
    return divided.select(
        "conv_id",
        "part",
        "prompt_turns",
        _render_conversation("prompt", template).alias("prompt"),
        _render_conversation("chosen", template).alias("chosen"),
        _mask("chosen", template).alias("chosen_mask"),
        _render_conversation("rejected", template).alias("rejected"),
        _mask("rejected", template).alias("rejected_mask"),
        "trainable",
    )


def _build_messages(
    turns: DataFrame, is_chosen: bool, template: ChatTemplate
) -> DataFrame:
    """A ``message`` sorts by turn, role and text. Inside the struct ``pair``, a null id joins."""
    turn = F.col("turn").cast("long")
    message = F.struct(
        F.coalesce(turn, F.lit(LAST_TURN)).alias("turn"),
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        sanitize_text("text").alias("text"),
    )
    return turns.select(
        F.struct("conv_id").alias("pair"),
        turn.alias("turn"),
        message.alias("message"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _group_messages_by_part(messages: DataFrame) -> DataFrame:
    """One row per ``pair`` and ``part``, with its ``chosen`` and ``rejected`` messages in order."""
    part = F.shiftright(F.greatest("turn", F.lit(0)), PART_TURN_BITS)
    far = messages.filter(F.col("turn") >= 1 << PART_TURN_BITS)
    last_turns = far.groupBy("pair").agg(F.max("turn").alias("turn"))
    unnumbered = messages.filter("turn IS NULL").drop("turn")
    placed = messages.filter("turn IS NOT NULL").unionByName(
        unnumbered.join(prepare_skew_lookup(last_turns), "pair", "left")
    )

    def gathered(on_side: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(on_side, F.col("message"))))

    return placed.groupBy("pair", part.alias("part")).agg(
        gathered(F.col("is_chosen")).alias("chosen"),
        gathered(~F.col("is_chosen")).alias("rejected"),
    )


def _find_divergence_points(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """For each part, the ``fork_part`` where its pair first differs, and if it is ``trainable``."""

    def place(position: Column) -> Column:
        return F.when(position > 0, F.struct("part", position.alias("position")))

    def last_trained(side: str) -> Column:
        trained = F.transform(
            side, lambda m, at: F.when(m.role == template.trained_role, at + 1)
        )
        return F.max(place(F.array_max(trained)))

    fork = F.min(place(F.col("differs_at")))
    trainable = (last_trained("chosen") >= fork) & (last_trained("rejected") >= fork)
    pairs = parts.groupBy("pair").agg(
        fork["part"].alias("fork_part"),
        F.coalesce(trainable, F.lit(False)).alias("trainable"),
    )
    return parts.select("pair", "part").join(prepare_skew_lookup(pairs), "pair")


def _render_turns(messages: str, template: ChatTemplate) -> Column:
    opening = F.lit(template.start)
    between = F.lit(template.after_role)
    closing = F.lit(template.end + template.separator)
    return F.transform(
        messages, lambda m: F.concat(opening, m.role, between, m.text, closing)
    )


def _render_conversation(messages: str, template: ChatTemplate) -> Column:
    return F.array_join(_render_turns(messages, template), "")


def _mask(messages: str, template: ChatTemplate) -> Column:
    def span(message, turn_end):
        end = turn_end - len(template.separator)
        start = end - len(template.end) - F.length(message.text)
        bounds = F.struct(start.alias("start"), end.alias("end"))
        return F.when(message.role == template.trained_role, bounds)

    lengths = F.transform(
        _render_turns(messages, template), lambda text: F.length(text)
    )
    return F.array_compact(
        F.zip_with(messages, running(lengths, lambda a, b: a + b), span)
    )
