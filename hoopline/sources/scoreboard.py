"""Extract games, scoreboards and fixtures from polls. Streaming is supported unless noted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.dates import is_within_days
from hoopline.functions.nested import is_first_occurrence
from hoopline.operators.latest import newest, get_first_n_per_key

POLL_ORDER = ("fetched_at", "poll_id")
SCOREBOARD_KEY = ("league_id", "board_date")
FIXTURE_KEY = (*SCOREBOARD_KEY, "game_id")
HORIZON_DAYS = 10


def is_final() -> Column:
    """Check whether the game status contains ``Final`` (case-sensitive), as in ``Final/OT``."""
    return F.coalesce(F.col("game_status_text").contains("Final"), F.lit(False))


def explode_games(polls: DataFrame) -> DataFrame:
    """Return one row per poll and game, keeping the first entry for duplicates within a poll."""
    exploded = polls.select(
        *SCOREBOARD_KEY,
        *POLL_ORDER,
        F.col("games.game_id").alias("game_ids"),
        F.posexplode("games").alias("entry_no", "game"),
    )
    is_first_entry = is_first_occurrence(
        F.col("game_ids"), F.col("game.game_id"), F.col("entry_no")
    )
    return exploded.filter(is_first_entry).selectExpr(
        *SCOREBOARD_KEY,
        *POLL_ORDER,
        "entry_no",
        "game.game_id",
        "game.game_status_text",
        "game.home_team.team_id AS home_team_id",
        "game.home_team.team_name AS home_team_name",
        "game.away_team.team_id AS visitor_team_id",
        "game.away_team.team_name AS visitor_team_name",
        "game.home_team.score AS home_team_score",
        "game.away_team.score AS visitor_team_score",
    )


def build_live_rows(polls: DataFrame) -> DataFrame:
    """Build live table rows with ``game_date`` and ``last_updated``, filling null scores with 0."""
    return (
        explode_games(polls)
        .withColumnsRenamed({"board_date": "game_date", "fetched_at": "last_updated"})
        .fillna(0, ["home_team_score", "visitor_team_score"])
    )


def get_upcoming_polls(
    polls: DataFrame, start_date: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the successful polls for the ``days`` dates starting at ``start_date``."""
    return polls.filter(
        is_within_days(F.col("board_date"), start_date, days)
        & F.col("games").isNotNull()
    )


def get_upcoming_scoreboards(
    polls: DataFrame, start_date: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the latest successful poll for each league and upcoming date. Batch only."""
    return newest(
        get_upcoming_polls(polls, start_date, days), SCOREBOARD_KEY, POLL_ORDER
    )


def extract_fixtures(scoreboards: DataFrame) -> DataFrame:
    """Return games eligible for prediction: unique within their scoreboard, with both team IDs."""
    exploded = scoreboards.selectExpr(
        *SCOREBOARD_KEY,
        "poll_id",
        "games.game_id AS game_ids",
        "explode(games) AS game",
    )
    return (
        exploded.filter("size(filter(game_ids, id -> id = game.game_id)) = 1")
        .selectExpr(
            *SCOREBOARD_KEY,
            "game.game_id",
            "poll_id",
            "game.home_team.team_id AS home_team_id",
            "game.home_team.team_name AS home_name",
            "game.away_team.team_id AS away_team_id",
            "game.away_team.team_name AS away_name",
        )
        .dropna(subset=["home_team_id", "away_team_id"])
    )


def get_upcoming_fixtures(
    polls: DataFrame, start_date: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the key and both team IDs of every upcoming fixture. Batch only."""
    fixtures = extract_fixtures(get_upcoming_scoreboards(polls, start_date, days))
    return fixtures.select(*FIXTURE_KEY, "home_team_id", "away_team_id")


def get_next_slate(
    polls: DataFrame, start_date: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the fixtures on each league's next non-empty scoreboard. Batch only."""
    game_days = get_upcoming_scoreboards(polls, start_date, days).filter(
        F.size("games") > 0
    )
    return extract_fixtures(
        get_first_n_per_key(game_days, ["league_id"], ["board_date"], 1, "game_day_no")
    )


def explode_teams(polls: DataFrame) -> DataFrame:
    """Unpivot each game entry into two team rows, with ``home`` set to 1 (home) or 0 (away)."""
    return explode_games(polls).selectExpr(
        *SCOREBOARD_KEY,
        *POLL_ORDER,
        "game_id",
        """stack(2, 1, home_team_id, home_team_name, home_team_score,
                    0, visitor_team_id, visitor_team_name, visitor_team_score)
        AS (home, team_id, team_name, score)""",
    )
