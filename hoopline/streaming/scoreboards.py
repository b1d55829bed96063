"""Streaming queries on scoreboard polls: live games, game progress, standings and predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopline.features.inputs import ServingForm
from hoopline.functions.dates import utc_date
from hoopline.functions.picks import pick
from hoopline.models.in_game import InGameModel, get_live_entries
from hoopline.models.win_model import WinModel
from hoopline.operators.latest import newest
from hoopline.operators.timeline import Timeline
from hoopline.scratch import materialize
from hoopline.sources import scoreboard
from hoopline.sources.scoreboard import SCOREBOARD_KEY, POLL_ORDER
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming.runner import start


def _keep_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest polled row per key in streaming state, emitting it when the key gets input."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest = F.max_by(values, F.struct(*POLL_ORDER)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def keep_live_games(
    warehouse: Warehouse, polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``live_games`` with each league's latest non-empty poll of a same-day scoreboard."""
    is_same_day = F.col("board_date") == utc_date(F.col("fetched_at"))
    latest_polls = _keep_latest_per_key(
        polls.filter(is_same_day & (F.size("games") > 0)), ["league_id"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.live_games.replace(
            scoreboard.build_live_rows(batch_df), ["league_id"], batch_df
        )

    warehouse.live_games.create()
    return start(warehouse, "live_games", latest_polls, process_batch, every)


def _summarize_game_progress(snapshots: DataFrame) -> DataFrame:
    leads = snapshots.filter("lead != 0").withColumn("leader", F.signum("lead"))
    lead_changes = (
        Timeline.of(leads, ["game_id"], POLL_ORDER)
        .trailing(leads, 1, {"previous": ("max", "leader")})
        .groupBy("game_id")
        .agg(F.count_if(F.col("leader") != F.col("previous")).alias("lead_changes"))
    )
    summary = snapshots.groupBy("game_id").agg(
        F.count("*").alias("polls"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max_by("status", F.struct(*POLL_ORDER)).alias("last_status"),
        F.max(F.abs("lead")).alias("largest_lead"),
    )
    return summary.join(lead_changes, "game_id", "left").fillna(0, ["lead_changes"])


def follow_games(
    warehouse: Warehouse, polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each game's latest status, lead changes and largest lead into ``game_progress``.

    A late poll can fall between any two others, so every snapshot of a game is needed. Snapshots
    are stored in a table so that an unbounded poll history does not have to fit in one state entry.
    """
    snapshots = scoreboard.explode_games(polls).selectExpr(
        "game_id",
        *POLL_ORDER,
        "game_status_text AS status",
        "home_team_score - visitor_team_score AS lead",
    )

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.game_sightings.append_new(batch_df)
        history = materialize(
            warehouse.game_sightings.read_matching(batch_df, ["game_id"])
        )
        warehouse.game_progress.replace(_summarize_game_progress(history), ["game_id"])

    return start(warehouse, "game_progress", snapshots, process_batch, every)


def _compute_standings(results: DataFrame) -> DataFrame:
    team_results = results.selectExpr(
        "league_id",
        """stack(2, home_team_id, home_team_score, visitor_team_score,
                    visitor_team_id, visitor_team_score, home_team_score)
        AS (team_id, scored, conceded)""",
    )
    return team_results.groupBy("league_id", "team_id").agg(
        F.expr("count(*) AS games"),
        F.expr("count_if(scored > conceded) AS wins"),
        F.expr("count_if(scored < conceded) AS losses"),
        F.expr("sum(scored) AS points_for"),
        F.expr("sum(conceded) AS points_against"),
    )


def keep_standings(
    warehouse: Warehouse, polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``live_standings``, counting each game once using its latest final score."""
    final_scores = (
        scoreboard.explode_games(polls)
        .filter(
            scoreboard.is_final() & (F.col("home_team_id") != F.col("visitor_team_id"))
        )
        .select(*warehouse.scoreboard_results.schema.names)
        .dropna()
    )
    game_key = ["league_id", "game_id"]
    results_table = warehouse.scoreboard_results

    def process_batch(batch_df: DataFrame) -> None:
        candidates = results_table.read_matching(batch_df, game_key).unionByName(
            batch_df
        )
        results_table.replace(newest(candidates, game_key, POLL_ORDER), game_key)
        league_results = results_table.read_matching(batch_df, ["league_id"])
        warehouse.live_standings.replace(
            _compute_standings(league_results), ["league_id"]
        )

    return start(warehouse, "scoreboard_results", final_scores, process_batch, every)


def score_fixtures(
    warehouse: Warehouse,
    polls: DataFrame,
    read_team_stats: Callable[[], DataFrame],
    model_dir: str,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``fixture_predictions`` with a saved model's predictions for upcoming scoreboards.

    Scores the ten days starting today, using form features from games before today. Today is
    initially ``as_of``. A long-running stream advances it whenever polls are fetched on a later
    day, then calls ``read_team_stats`` to reload the history.
    """
    model = WinModel.load(warehouse.spark, model_dir)
    today = (
        F.greatest(F.lit(as_of), utc_date(F.col("fetched_at")))
        if every
        else F.lit(as_of)
    )
    in_horizon = F.datediff("board_date", today).between(0, scoreboard.HORIZON_DAYS - 1)
    latest_polls = _keep_latest_per_key(
        polls.filter(in_horizon & F.col("games").isNotNull()), SCOREBOARD_KEY
    )
    probability = F.col("probability")
    prediction_columns = {
        "home_probability": probability,
        "picked_team_id": pick(
            probability, F.col("home_team_id"), F.col("away_team_id")
        ),
    }
    form_cache: dict[date, ServingForm] = {}
    caller_context = copy_context()

    def process_batch(batch_df: DataFrame) -> None:
        day = max([batch_df.agg(F.max(today)).first()[0] or as_of, *form_cache])
        if day not in form_cache:
            # Later batches reuse these features, so clean them up with the caller's intermediates.
            form_cache[day] = caller_context.run(
                ServingForm.as_of(read_team_stats(), day).materialized
            )
        scored = model.score(
            form_cache[day].inputs(scoreboard.extract_fixtures(batch_df))
        )
        warehouse.fixture_predictions.replace(
            scored.withColumns(prediction_columns), SCOREBOARD_KEY, batch_df
        )

    return start(warehouse, "fixture_predictions", latest_polls, process_batch, every)


def score_games_in_progress(
    warehouse: Warehouse, polls: DataFrame, model_dir: str, every: str | None = None
) -> StreamingQuery:
    """Score each poll of a live game with a saved model and append to ``in_game_probabilities``."""
    model = InGameModel.load(warehouse.spark, model_dir)
    table = warehouse.in_game_probabilities
    scored = get_live_entries(polls).withColumn(
        "home_probability", model.home_probability()
    )
    table.create()
    return start(warehouse, "in_game_probabilities", scored, table.append_new, every)
