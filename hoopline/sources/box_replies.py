"""Validate box-score replies and select the latest valid one per game and endpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.latest import newest, newest_of_wide
from hoopline.sources import documents

# The root key of each endpoint's reply.
ROOT_PATHS = {
    "traditional": ".boxScoreTraditional",
    "advanced": ".boxScoreAdvanced",
    "tabular": ".resultSets",
    "flat": ".boxScoreTraditional",
}
# Maps the ``home`` flag to that side's JSON key in a nested reply.
SIDE_KEYS = {1: "homeTeam", 0: "awayTeam"}
# The endpoints that a finished game can be archived from.
FINAL_ENDPOINTS = ("flat", "traditional")

REPLY_ORDER = ("fetched_at", "reply_id")
VALID = "valid"
MAX_BROADCAST_GAMES = 1_000_000


def side_path(endpoint: str, home: int) -> str:
    return f"{ROOT_PATHS[endpoint]}.{SIDE_KEYS[home]}"


def _build_validation_status() -> Column:
    endpoint = F.col("endpoint")
    is_traditional = endpoint == "traditional"
    home_path, away_path = (side_path("traditional", home) for home in SIDE_KEYS)
    has_root = F.coalesce(
        *[
            F.when(endpoint == name, documents.is_present(root))
            for name, root in ROOT_PATHS.items()
        ]
    )
    has_both_sides = documents.is_object(home_path) & documents.is_object(away_path)
    min_stat_count = F.least(
        *[
            F.size(documents.get_object_keys(f"{path}.statistics"))
            for path in (home_path, away_path)
        ]
    )
    result_set_count = documents.get_list_length(ROOT_PATHS["tabular"])
    flat_team_count = documents.get_list_length(f"{ROOT_PATHS['flat']}.teamStats")
    return (
        F.when(~endpoint.isin(*ROOT_PATHS), "unknown_endpoint")
        .when(~documents.is_complete_object(), "unparsable")
        .when(~has_root, "no_root")
        .when(is_traditional & ~has_both_sides, "missing_side")
        .when(is_traditional & (min_stat_count == 0), "empty_statistics")
        .when((endpoint == "tabular") & (result_set_count < 2), "too_few_sets")
        .when((endpoint == "flat") & (flat_team_count < 2), "too_few_teams")
        .otherwise(VALID)
    )


def is_valid() -> Column:
    return F.col("verdict") == VALID


def judged(replies: DataFrame, endpoints: Sequence[str] | None = None) -> DataFrame:
    """Parse the replies from ``endpoints`` (default: all) and add ``game_id`` and ``verdict``.

    ``verdict`` is ``valid`` or the first validation failure. ``game_id`` comes from the request
    key, regardless of any ID in the body.
    """
    if endpoints is not None:
        replies = replies.filter(F.col("endpoint").isin(*endpoints))
    return documents.with_parsed_document(replies).withColumns(
        {"game_id": F.col("request_key"), "verdict": _build_validation_status()}
    )


def decode_valid_replies(
    replies: DataFrame, endpoints: Sequence[str], **content: Column
) -> DataFrame:
    """Return valid replies from ``endpoints``, replacing the body with the ``content`` columns."""
    columns = [column.alias(name) for name, column in content.items()]
    valid_replies = judged(replies, endpoints).filter(is_valid())
    return valid_replies.select("game_id", "endpoint", *REPLY_ORDER, *columns)


def validate_replies(
    replies: DataFrame, endpoints: Sequence[str], **content: Column
) -> DataFrame:
    """Decode valid replies and retain invalid ones, with their verdict and body, for quarantine.

    The result can replace the raw replies as long as no other ``content`` columns are needed, so
    several jobs can share a single parse.
    """
    metadata_columns = ("game_id", "endpoint", *REPLY_ORDER, "verdict")
    if _are_validated(replies):
        return replies.filter(F.col("endpoint").isin(*endpoints)).select(
            *metadata_columns, "body", *content
        )
    return judged(replies, endpoints).select(
        *metadata_columns,
        F.when(~is_valid(), F.col("body")).alias("body"),
        *[F.when(is_valid(), column).alias(name) for name, column in content.items()],
    )


def _are_validated(replies: DataFrame) -> bool:
    return {"game_id", "verdict"} <= set(
        replies.columns
    ) and "request_key" not in replies.columns


def get_latest_replies(valid_replies: DataFrame, wide: bool = False) -> DataFrame:
    """Return the latest decoded reply per game and endpoint.

    Replies are decoded beforehand so that bodies are parsed once and not shuffled here. Set
    ``wide`` when the content is at least as large as the bodies, to exclude it from all sorts.
    """
    deduplicate = newest_of_wide if wide else newest
    return deduplicate(valid_replies, ["game_id", "endpoint"], REPLY_ORDER)


def get_latest_content(endpoint: str, content: Column | str) -> Column:
    """Aggregate a group of valid replies to the ``content`` of the latest one from ``endpoint``."""
    return F.max_by(
        content, F.when(F.col("endpoint") == endpoint, F.struct(*REPLY_ORDER))
    )


def validate_replies_for_games(
    games: DataFrame, replies: DataFrame, endpoints: Sequence[str], **content: Column
) -> DataFrame:
    """Run ``validate_replies`` for the materialized ``games`` without shuffling valid bodies.

    A small set of game IDs is broadcast so that only matching replies are parsed. For a large
    set, all replies are decoded before the shuffle and the resulting narrow rows are joined.
    """
    game_ids = games.select("game_id")
    if _are_validated(replies) or game_ids.count() > MAX_BROADCAST_GAMES:
        return validate_replies(replies, endpoints, **content).join(
            game_ids, "game_id", "left_semi"
        )
    matched_replies = replies.join(
        F.broadcast(game_ids.toDF("request_key")), "request_key", "left_semi"
    )
    return validate_replies(matched_replies, endpoints, **content)
