"""Reports on the landed feeds: ingestion volume, completeness and change detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.dates import utc_date, utc_text
from hoopline.functions.nested import deduplicate_by_id
from hoopline.functions.numbers import sum_or_zero
from hoopline.operators.timeline import Timeline
from hoopline.scratch import checkpointed
from hoopline.sources import box_layouts as layouts
from hoopline.sources.box_replies import (
    REPLY_ORDER,
    ROOT_PATHS,
    decode_valid_replies,
    is_valid,
    judged,
)
from hoopline.sources.box_scores import NESTED_ENDPOINTS
from hoopline.sources.game_log import get_completed_games
from hoopline.sources.scoreboard import is_final, build_live_rows

# Every completed game should have a response from each of these endpoints.
EXPECTED_ENDPOINTS = ("traditional", "advanced", "tabular")
# A change in any of these statistics counts as a correction.
CORRECTION_STATISTICS = ("pts", "reb", "ast")


def get_scoreboard_history(polls: DataFrame) -> DataFrame:
    """Return the status and score of every game in every poll."""
    return (
        build_live_rows(polls)
        .distinct()
        .withColumns(
            {"last_updated": utc_text(F.col("last_updated")), "is_final": is_final()}
        )
    )


def count_games_by_ingest_status(
    game_log: DataFrame, responses: DataFrame, team_stats: DataFrame, as_of: date
) -> DataFrame:
    """Count the completed games that are stored, loadable or failed, per league and season."""
    endpoint_flags_df = (
        decode_valid_replies(responses, NESTED_ENDPOINTS)
        .groupBy("game_id")
        .agg(
            *[
                F.bool_or(F.col("endpoint") == name).alias(name)
                for name in NESTED_ENDPOINTS
            ]
        )
    )
    stored_df = team_stats.select("game_id", F.lit(True).alias("stored")).distinct()
    return (
        get_completed_games(game_log, as_of)
        .join(stored_df, "game_id", "left")
        .join(endpoint_flags_df, "game_id", "left")
        .fillna(False)
        .groupBy("league_id", "season")
        .agg(
            F.expr("count(*) AS games_found"),
            F.expr("count_if(stored) AS games_stored"),
            F.expr("count_if(NOT stored AND traditional) AS games_loadable"),
            F.expr("count_if(NOT stored AND NOT traditional) AS games_failed"),
            F.expr(
                "count_if(NOT stored AND traditional AND NOT advanced) AS without_advanced"
            ),
        )
    )


def build_refetch_queue(
    game_log: DataFrame, responses: DataFrame, as_of: date
) -> DataFrame:
    """Return each completed game and endpoint with no valid response, and its attempt count."""
    attempts_df = (
        judged(responses, EXPECTED_ENDPOINTS)
        .select("game_id", "endpoint", *REPLY_ORDER, is_valid().alias("valid"))
        .distinct()
        .groupBy("game_id", "endpoint")
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.bool_or("valid").alias("answered"),
        )
    )
    expected_df = get_completed_games(game_log, as_of).select(
        "game_id",
        F.explode(F.lit(list(EXPECTED_ENDPOINTS))).alias("endpoint"),
        "game_date",
    )
    return (
        expected_df.join(attempts_df, ["game_id", "endpoint"], "left")
        .fillna({"attempts": 0, "answered": False})
        .filter("NOT answered")
        .drop("answered")
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count valid responses per endpoint and team-level field, with first and last seen times."""
    # Append a null sentinel to each response's field names to count responses in the same pass.
    field_names = F.array_append(
        layouts.extract_team_field_names(), F.lit(None).cast("string")
    )
    field_counts_df = (
        decode_valid_replies(responses, list(ROOT_PATHS), names=field_names)
        .distinct()
        .select("endpoint", "fetched_at", F.explode("names").alias("field_name"))
        .groupBy("endpoint", "field_name")
        .agg(
            F.count("*").alias("replies"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    share = F.col("replies") / F.max("replies").over(Window.partitionBy("endpoint"))
    return field_counts_df.select(
        "endpoint",
        "field_name",
        "replies",
        share.alias("reply_share"),
        "first_seen",
        "last_seen",
    ).filter("field_name IS NOT NULL")


def detect_stat_corrections(responses: DataFrame) -> DataFrame:
    """Return player stat lines added, removed or changed between consecutive valid flat responses.

    Players stay nested in one row per response, so responses can be compared without a join.
    """
    players = deduplicate_by_id(
        layouts.flat_players(["player_id", *CORRECTION_STATISTICS]), "player_id"
    )
    valid_df = checkpointed(
        decode_valid_replies(responses, ["flat"], new=players).distinct()
    )
    timeline = Timeline.of(valid_df, ["game_id"], REPLY_ORDER)
    changed_df = timeline.trailing(valid_df, 1, {"old": ("last", "new")}).filter(
        "old != new"
    )
    player_maps = [
        F.map_from_arrays(f"{version}.player_id", version) for version in ("old", "new")
    ]
    stat_exprs = [
        f"line.{version}.{stat} AS {version}_{stat}"
        for stat in CORRECTION_STATISTICS
        for version in ("old", "new")
    ]
    versions_by_player = F.map_zip_with(
        *player_maps, lambda _, old, new: F.struct(old.alias("old"), new.alias("new"))
    )
    return (
        changed_df.select(
            "reply_id",
            "game_id",
            F.explode(versions_by_player).alias("player_id", "line"),
        )
        .filter("line.old IS DISTINCT FROM line.new")
        .selectExpr(
            "reply_id",
            "player_id",
            "game_id",
            "CASE WHEN line.old IS NULL THEN 'added' WHEN line.new IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change_kind",
            *stat_exprs,
        )
    )


def compute_daily_volume(responses: DataFrame) -> DataFrame:
    """Compute response count and size per endpoint and UTC day. The input must be deduplicated."""
    return responses.groupBy(
        "endpoint", utc_date(F.col("fetched_at")).alias("fetch_date")
    ).agg(
        F.count("*").alias("replies"),
        F.count_distinct("request_key").alias("games"),
        F.min("request_key").alias("least_key"),
        F.count_if(F.col("body").isNull()).alias("null_bodies"),
        sum_or_zero(F.octet_length("body")).alias("body_bytes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
