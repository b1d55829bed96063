"""Streaming jobs that join finished games with their box scores, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopline.analytics.teams import FINAL_STATUS
from hoopline.operators.latest import newest, get_first_n_per_key
from hoopline.operators.timeline import Timeline
from hoopline.plans.game_loads import GAME_KEY, replace_box_lines
from hoopline.scratch import materialize
from hoopline.session import run_concurrently
from hoopline.sources import scoreboard
from hoopline.sources.box_replies import (
    FINAL_ENDPOINTS,
    REPLY_ORDER,
    decode_valid_replies,
    is_valid,
    judged,
)
from hoopline.sources.box_scores import build_line_columns
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming.runner import start
from hoopline.streaming.scoreboards import keep_live_games

# After this many invalid responses, a game's box score is deferred to a later fetch.
MAX_ATTEMPTS_BEFORE_DEFERRAL = 3


def _get_final_games(polls: DataFrame) -> DataFrame:
    return scoreboard.explode_games(polls).filter(scoreboard.is_final())


def _archive_finals(warehouse: Warehouse, final_games: DataFrame) -> None:
    """Archive finished games that have a ``reply_id`` and record the rest as pending."""
    matched_games = final_games.filter("reply_id IS NOT NULL")
    box_scores = warehouse.decoded_boxes.read_around(matched_games).drop("fetched_at")
    final_box_scores = materialize(
        box_scores.join(matched_games, "reply_id").selectExpr(
            "*", "fetched_at AS loaded_at"
        )
    )
    pending_games = final_games.filter("reply_id IS NULL")
    results = final_box_scores.selectExpr(
        "game_id",
        "game_date",
        f"'{FINAL_STATUS}' AS game_status_text",
        "teams[0].team_id AS home_team_id",
        "teams[1].team_id AS visitor_team_id",
        "teams[0].pts AS home_team_score",
        "teams[1].pts AS visitor_team_score",
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(replace_box_lines, warehouse, final_box_scores),
            partial(warehouse.game_results.replace, results, GAME_KEY),
            partial(
                warehouse.pending_finals.replace, pending_games, GAME_KEY, final_games
            ),
        ],
    )


def archive_finals(
    warehouse: Warehouse, polls: DataFrame, replies: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Archive each finished game from its latest valid box score, and maintain ``live_games``.

    The archive stream is stateless. Box scores are buffered in the append-only ``decoded_boxes``
    table, and ``archive_versions`` tracks each game's league, earliest scoreboard date with a final
    status, and latest response. A game is only rewritten when these change, so duplicate polls
    cause no rewrites.
    """
    versions_table = warehouse.archive_versions
    final_games = _get_final_games(polls).selectExpr(
        "game_id", "league_id", "board_date AS game_date"
    )
    box_scores = decode_valid_replies(
        replies, FINAL_ENDPOINTS, **build_line_columns(FINAL_ENDPOINTS)
    )

    def get_changed_versions(batch_df: DataFrame) -> DataFrame:
        existing = versions_table.read_matching(batch_df, GAME_KEY)
        merged = (
            existing.unionByName(batch_df.select(*existing.columns))
            .groupBy(*GAME_KEY)
            .agg(F.min("league_id"), F.min("game_date"), F.max(F.struct(*REPLY_ORDER)))
            .toDF("game_id", "league_id", "game_date", "reply")
            .select("game_id", "league_id", "game_date", "reply.*")
        )
        return materialize(merged.subtract(existing))

    def process_batch(batch_df: DataFrame) -> None:
        latest_box_scores = newest(
            batch_df.filter("reply_id IS NOT NULL"), GAME_KEY, REPLY_ORDER
        )
        tasks = [
            partial(get_changed_versions, batch_df),
            partial(warehouse.decoded_boxes.append_new, latest_box_scores),
        ]
        changed_versions, _ = run_concurrently(warehouse.spark, tasks)
        _archive_finals(warehouse, changed_versions.filter("game_date IS NOT NULL"))
        versions_table.replace(changed_versions, GAME_KEY)

    events = final_games.unionByName(box_scores, allowMissingColumns=True)
    return [
        keep_live_games(warehouse, polls, every),
        start(warehouse, "archive_versions", events, process_batch, every),
    ]


def _compute_delays(events: DataFrame) -> DataFrame:
    """Aggregate all ``final``, ``valid`` and ``invalid`` events into one row per finished game."""
    # Valid responses sort first on timestamp ties, so only strictly earlier failures count.
    flagged_events = events.withColumn("failed", F.col("kind") == "invalid")
    timeline = Timeline.of(
        flagged_events, GAME_KEY, ["fetched_at", "failed", "kind", "event_id"]
    )
    games = (
        timeline.running(
            flagged_events, {"boxes": (F.col("kind") == "valid").cast("int")}
        )
        .groupBy(*GAME_KEY)
        .agg(
            F.expr("min(fetched_at) FILTER (WHERE kind = 'final') AS final_at"),
            F.expr("min(fetched_at) FILTER (WHERE kind = 'valid') AS box_at"),
            F.expr("count_if(failed AND boxes = 0) AS failed_tries"),
        )
        .filter("final_at IS NOT NULL")
    )
    box_state = (
        F.when(F.col("box_at").isNotNull(), "ready")
        .when(F.col("failed_tries") >= MAX_ATTEMPTS_BEFORE_DEFERRAL, "deferred")
        .otherwise("waiting")
    )
    lag_seconds = F.unix_seconds("box_at") - F.unix_seconds("final_at")
    return games.withColumns({"lag_seconds": lag_seconds, "box_state": box_state})


def track_late_box_scores(
    warehouse: Warehouse, polls: DataFrame, replies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each finished game's box score delay in ``box_score_delays``.

    Games still missing a box score are also listed in ``awaited_box_scores``. A late-arriving valid
    response changes which failures count, so failures are retained in ``box_score_events``.
    """
    final_events = _get_final_games(polls).selectExpr(
        "game_id", "'final' AS kind", "poll_id AS event_id", "fetched_at"
    )
    event_type = F.when(is_valid(), "valid").otherwise("invalid").alias("kind")
    response_events = judged(replies, FINAL_ENDPOINTS).select(
        "game_id", event_type, F.col("reply_id").alias("event_id"), "fetched_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        is_failure = F.col("kind") == "invalid"
        earliest_events = get_first_n_per_key(
            batch_df.filter(~is_failure), ["game_id", "kind"], ["fetched_at"], 1, "rank"
        )
        warehouse.box_score_events.append_new(
            earliest_events.drop("rank").unionByName(batch_df.filter(is_failure))
        )
        events = materialize(
            warehouse.box_score_events.read_matching(batch_df, GAME_KEY)
        )
        delays = materialize(_compute_delays(events))
        warehouse.box_score_delays.replace(delays, GAME_KEY)
        warehouse.awaited_box_scores.replace(
            delays.filter("box_at IS NULL"), GAME_KEY, delays
        )

    return start(
        warehouse,
        "box_score_delays",
        final_events.unionByName(response_events),
        process_batch,
        every,
    )
