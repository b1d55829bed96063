"""Parse raw responses from the non-box-score feeds into the landing table schemas.

Each parser takes one row per response, with its JSON ``body`` and request metadata columns. The
metadata is copied to every parsed row and takes precedence over values in the body. A malformed
response yields no rows, or a poll with null ``games``. All parsers support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.dates import leading_date
from hoopline.sources.box_layouts import extract_tabular_lines
from hoopline.sources.box_replies import VALID, is_valid
from hoopline.sources.documents import (
    Field,
    is_complete_object,
    is_list,
    result_set,
    text_schema,
    typed_cells,
    typed_fields,
    extract_value,
    with_parsed_document,
)

# Mappings from output columns to each feed's source headers or JSON keys.
GAME_LOG_FIELDS = (
    Field("game_id", "GAME_ID", "string"),
    Field("team_id", "TEAM_ID"),
    Field("game_date", "GAME_DATE", "string"),
    Field("team_name", "TEAM_NAME", "string"),
    Field("matchup", "MATCHUP", "string"),
    Field("wl", "WL", "string"),
    Field("pts", "PTS"),
)
ROSTER_FIELDS = (
    Field("person_id", "PERSON_ID"),
    Field("display_first_last", "DISPLAY_FIRST_LAST", "string"),
    Field("is_active", "ROSTERSTATUS", "boolean"),
)
CAREER_FIELDS = (
    Field("season_id", "SEASON_ID", "string"),
    Field("team_id", "TEAM_ID"),
    Field("team_abbreviation", "TEAM_ABBREVIATION", "string"),
    Field("gp", "GP"),
    Field("pts", "PTS"),
    Field("reb", "REB"),
    Field("ast", "AST"),
)
BIOGRAPHY_FIELDS = (
    Field("team_name", "TEAM_NAME", "string"),
    Field("player_position", "POSITION", "string"),
    Field("height", "HEIGHT", "string"),
    Field("weight", "WEIGHT", "string"),
    Field("country", "COUNTRY", "string"),
    Field("birthdate", "BIRTHDATE", "string"),
    Field("draft_year", "DRAFT_YEAR", "string"),
    Field("from_year", "FROM_YEAR", "string"),
    Field("to_year", "TO_YEAR", "string"),
)
SCOREBOARD_GAME_FIELDS = (
    Field("game_id", "gameId", "string"),
    Field("game_status_text", "gameStatusText", "string"),
)
SCOREBOARD_TEAM_FIELDS = (
    Field("team_id", "teamId"),
    Field("team_name", "teamName", "string"),
    Field("score", "score"),
)

TABULAR_FEEDS = {
    "game_log": GAME_LOG_FIELDS,
    "roster": ROSTER_FIELDS,
    "career": CAREER_FIELDS,
    "biography": BIOGRAPHY_FIELDS,
}
FEEDS = (*TABULAR_FEEDS, "scoreboard")

_FIRST_RESULT_SET_PATH = ".resultSets[0]"
_GAMES_PATH = ".scoreboard.games"


def parse_tabular_rows(
    responses: DataFrame, fields: Sequence[Field], index_column: str
) -> DataFrame:
    """Explode each response's first result set, with a zero-based row index in ``index_column``."""
    metadata_columns = responses.drop("body").columns
    return (
        with_parsed_document(responses)
        .filter(is_complete_object())
        .select(*metadata_columns, result_set(0).alias("table"))
        .select(
            *metadata_columns,
            "table.headers",
            F.posexplode("table.rowSet").alias(index_column, "cells"),
        )
        .select(
            *metadata_columns,
            index_column,
            *typed_cells(F.col("headers"), F.col("cells"), fields),
        )
    )


def parse_game_log(responses: DataFrame) -> DataFrame:
    """Parse ``game_log`` rows from responses with ``league_id``, ``season`` and ``fetched_at``."""
    parsed = parse_tabular_rows(responses, GAME_LOG_FIELDS, "row_no")
    return parsed.drop("row_no").dropna(subset=["game_id", "team_id"])


def parse_roster(responses: DataFrame) -> DataFrame:
    """Parse ``roster`` rows from responses with ``league_id``. ``is_active`` defaults to true."""
    parsed = parse_tabular_rows(responses, ROSTER_FIELDS, "row_no")
    return (
        parsed.drop("row_no").dropna(subset=["person_id"]).fillna(True, ["is_active"])
    )


def read_roster_jsonl(spark: SparkSession, path: str, league_id: str) -> DataFrame:
    """Read ``roster`` rows from JSONL with ``id``, ``full_name`` and optional ``is_active``."""
    players = spark.read.schema("id bigint, full_name string, is_active boolean").json(
        path
    )
    return players.filter("id IS NOT NULL").select(
        F.col("id").alias("person_id"),
        F.col("full_name").alias("display_first_last"),
        F.lit(league_id).alias("league_id"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
    )


def parse_career_stats(responses: DataFrame) -> DataFrame:
    """Parse ``career_lines`` rows from responses with ``player_id`` and ``fetched_at``."""
    return parse_tabular_rows(responses, CAREER_FIELDS, "line_no")


def parse_biographies(responses: DataFrame) -> DataFrame:
    """Parse ``player_bios`` rows from responses with ``player_id`` and ``fetched_at``."""
    return parse_tabular_rows(responses, BIOGRAPHY_FIELDS, "row_no")


def _parse_scoreboard_games() -> Column:
    team_schema = text_schema(SCOREBOARD_TEAM_FIELDS)
    games_schema = f"array<{text_schema(SCOREBOARD_GAME_FIELDS, homeTeam=team_schema, awayTeam=team_schema)}>"

    def parse_team(raw_team: Column) -> Column:
        return F.when(
            raw_team.isNotNull(),
            F.struct(*typed_fields(raw_team, SCOREBOARD_TEAM_FIELDS)),
        )

    return F.transform(
        extract_value(_GAMES_PATH, games_schema),
        lambda game: F.struct(
            *typed_fields(game, SCOREBOARD_GAME_FIELDS),
            parse_team(game["homeTeam"]).alias("home_team"),
            parse_team(game["awayTeam"]).alias("away_team"),
        ),
    )


def parse_scoreboard_polls(responses: DataFrame) -> DataFrame:
    """Parse ``scoreboard_polls`` rows. The input must supply every column except ``games``."""
    games = F.when(is_complete_object(), _parse_scoreboard_games())
    return with_parsed_document(responses).select(
        *responses.drop("body").columns, games.alias("games")
    )


def validate_feed_responses(responses: DataFrame) -> DataFrame:
    """Validate and parse ``feed_replies`` for all five feeds in one pass.

    ``verdict`` is ``valid`` or the first validation error. Invalid responses keep their body. Valid
    ones have their request key parsed into ``season``, ``player_id`` or ``board_date``, their row
    count in ``rows_listed``, and their rows in an array column: ``games`` for scoreboards,
    otherwise the column named after the feed.
    """
    feed = F.col("endpoint")
    request_key = F.col("request_key")
    is_scoreboard = feed == "scoreboard"
    has_season_key = feed.isin("game_log", "roster") & request_key.rlike(
        r"\A[0-9]{4}-[0-9]{2}\z"
    )
    has_player_key = feed.isin("career", "biography") & request_key.rlike(r"\A[0-9]+\z")
    request_columns = {
        "season": F.when(has_season_key, request_key),
        "player_id": F.when(has_player_key, request_key.try_cast("bigint")),
        "board_date": F.when(
            is_scoreboard & (F.length(request_key) == 10), leading_date(request_key)
        ),
    }
    has_result_set = is_list(f"{_FIRST_RESULT_SET_PATH}.headers") & is_list(
        f"{_FIRST_RESULT_SET_PATH}.rowSet"
    )
    validation_status = (
        F.when(~feed.isin(*FEEDS), "unknown_endpoint")
        .when(
            F.expr(" AND ".join(f"{name} IS NULL" for name in request_columns)),
            "bad_key",
        )
        .when(~is_complete_object(), "unparsable")
        .when(
            ~F.when(is_scoreboard, is_list(_GAMES_PATH)).otherwise(has_result_set),
            "bad_shape",
        )
        .otherwise(VALID)
    )
    payload_columns = {
        name: F.when(feed == name, extract_tabular_lines(0, fields))
        for name, fields in TABULAR_FEEDS.items()
    } | {"games": F.when(is_scoreboard, _parse_scoreboard_games())}
    return (
        with_parsed_document(responses)
        .withColumns(request_columns)
        .withColumn("verdict", validation_status)
        .select(
            *responses.drop("body").columns,
            *request_columns,
            "verdict",
            F.when(~is_valid(), F.col("body")).alias("body"),
            *[
                F.when(is_valid(), rows).alias(name)
                for name, rows in payload_columns.items()
            ],
        )
        .withColumn("rows_listed", F.coalesce(*map(F.array_size, payload_columns)))
    )
