"""Column expressions that extract the four box-score layouts from a parsed reply.

Traditional and advanced replies nest players under two sides, tabular ones hold result sets, and
flat ones list players and teams with their statistics inline. The field lists below map each
output column to its source field name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopline.functions.nested import evaluated_once
from hoopline.schemas import METRIC_KEYS
from hoopline.sources.box_replies import ROOT_PATHS, SIDE_KEYS, side_path
from hoopline.sources.documents import (
    Field,
    FieldReader,
    get_entry_keys,
    get_object_keys,
    parse_records,
    result_set,
    text_schema,
    text_columns,
    typed_cells,
    typed_fields,
    extract_value,
)

LINE_ENDPOINTS = ("traditional", "tabular", "flat")

TEAM_FIELDS = (Field("team_id", "teamId"), Field("team_name", "teamName", "string"))
PERSON_FIELDS = (
    Field("player_id", "personId"),
    Field("first_name", "firstName", "string"),
    Field("family_name", "familyName", "string"),
)
TEAM_STATISTICS = (
    Field("minutes", "minutes", "string"),
    Field("points", "points"),
    Field("rebounds_total", "reboundsTotal"),
    Field("assists", "assists"),
    Field("turnovers", "turnovers"),
)
PLAYER_STATISTICS = (
    Field("minutes", "minutes", "string"),
    Field("points", "points"),
    Field("rebounds_total", "reboundsTotal"),
    Field("assists", "assists"),
    Field("steals", "steals"),
    Field("blocks", "blocks"),
    Field("turnovers", "turnovers"),
)
ADVANCED_STATISTICS = (
    Field("minutes", "minutes", "string"),
    *(Field(column, key, "double") for column, key in METRIC_KEYS.items()),
)

_PLAYER_LINE_FIELDS = (
    Field("minutes_played", "minutes", "string"),
    Field("pts", "points"),
    Field("reb", "reboundsTotal"),
    Field("ast", "assists"),
    Field("stl", "steals"),
    Field("blk", "blocks"),
    Field("tov", "turnovers"),
    Field("fg_pct", None, "double"),
)
_TEAM_LINE_FIELDS = (
    Field("pts", "points"),
    Field("reb", "reboundsTotal"),
    Field("ast", "assists"),
    Field("tov", "turnovers"),
    Field("fg_pct", "fieldGoalsPercentage", "double"),
)
_FLAT_PLAYER_FIELDS = (
    Field("player_id", "playerId"),
    Field("team_id", "teamId"),
    Field("player_name", "name", "string"),
    *_PLAYER_LINE_FIELDS,
)
TABULAR_PLAYER_FIELDS = (
    Field("player_id", "PLAYER_ID"),
    Field("team_id", "TEAM_ID"),
    Field("player_name", "PLAYER_NAME", "string"),
    Field("minutes_played", "MIN", "string"),
    Field("pts", "PTS"),
    Field("reb", "REB"),
    Field("ast", "AST"),
    Field("stl", None),
    Field("blk", None),
    Field("tov", None),
    Field("fg_pct", "FG_PCT", "double"),
)
TABULAR_TEAM_FIELDS = (
    Field("team_id", "TEAM_ID"),
    Field("team_name", "TEAM_NAME", "string"),
    Field("pts", "PTS"),
    Field("reb", "REB"),
    Field("ast", "AST"),
    Field("tov", "TURNOVERS"),
    Field("fg_pct", "FG_PCT", "double"),
    Field("home", None, "int"),
)


def _build_home_flag(position: Column) -> Column:
    return (position == 0).cast("int").alias("home")


def _extract_sides(endpoint: str, **nested: str) -> Column:
    schema = text_schema(TEAM_FIELDS, **nested)
    return F.array(
        *[extract_value(side_path(endpoint, home), schema) for home in SIDE_KEYS]
    )


def extract_nested_teams(endpoint: str, stat_fields: Sequence[Field]) -> Column:
    """Extract both teams from a nested reply, home first. Return null for other endpoints."""
    teams = F.transform(
        _extract_sides(endpoint, statistics=text_schema(stat_fields)),
        lambda side, position: F.struct(
            *typed_fields(side, TEAM_FIELDS),
            *typed_fields(side["statistics"], stat_fields),
            _build_home_flag(position),
        ),
    )
    return F.when(F.col("endpoint") == endpoint, teams)


def extract_wide_teams() -> Column:
    """Extract both teams from a traditional reply, adding their full ``statistics`` as JSON text."""
    return F.zip_with(
        extract_nested_teams("traditional", TEAM_STATISTICS),
        _extract_sides("traditional", statistics="string"),
        lambda team, side: team.withField("statistics", side["statistics"]),
    )


def extract_nested_players(endpoint: str, stat_fields: Sequence[Field]) -> Column:
    """Extract the players from a nested reply, home side first. Return null for other endpoints."""

    def build_schema(struct_schema: Callable[..., str]) -> str:
        return struct_schema(
            TEAM_FIELDS[:1],
            players=f"array<{struct_schema(PERSON_FIELDS, statistics=struct_schema(stat_fields))}>",
        )

    def build_records(sides: Column, read_fields: FieldReader) -> Column:
        def extract_side_players(side: Column, position: Column) -> Column:
            return F.transform(
                F.coalesce(side["players"], F.array()),
                lambda player: F.struct(
                    *read_fields(player, PERSON_FIELDS),
                    *read_fields(side, TEAM_FIELDS[:1]),
                    _build_home_flag(position),
                    F.struct(*read_fields(player["statistics"], stat_fields)).alias(
                        "statistics"
                    ),
                ),
            )

        return F.flatten(F.transform(sides, extract_side_players))

    def get_string_columns(player: Column) -> list[Column]:
        return [
            *text_columns(player, PERSON_FIELDS),
            *text_columns(player["statistics"], stat_fields),
        ]

    players = parse_records(
        ROOT_PATHS[endpoint],
        list(SIDE_KEYS.values()),
        build_schema,
        build_records,
        get_string_columns,
    )
    return F.when(F.col("endpoint") == endpoint, players)


def _extract_traditional_player_lines() -> Column:
    return F.transform(
        extract_nested_players("traditional", _PLAYER_LINE_FIELDS),
        lambda player: F.struct(
            player["player_id"].alias("player_id"),
            player["team_id"].alias("team_id"),
            F.concat(player["first_name"], F.lit(" "), player["family_name"]).alias(
                "player_name"
            ),
            *[
                player["statistics"][field.column].alias(field.column)
                for field in _PLAYER_LINE_FIELDS
            ],
        ),
    )


def extract_tabular_lines(result_set_index: int, fields: Sequence[Field]) -> Column:
    def build_records(table: Column) -> Column:
        return F.transform(
            table["rowSet"],
            lambda cells: F.struct(*typed_cells(table["headers"], cells, fields)),
        )

    return evaluated_once(result_set(result_set_index), build_records)


def _extract_flat_entries(key: str, fields: Sequence[Field]) -> Column:
    entries = extract_value(
        f"{ROOT_PATHS['flat']}.{key}", f"array<{text_schema(fields)}>"
    )
    return F.coalesce(entries, F.array())


def flat_players(columns: Sequence[str] | None = None) -> Column:
    """Extract the player stat lines from a flat reply, optionally limited to ``columns``."""
    fields = [
        field
        for field in _FLAT_PLAYER_FIELDS
        if columns is None or field.column in columns
    ]

    def build_records(arrays: Column, read_fields: FieldReader) -> Column:
        entries = F.coalesce(arrays[0], F.array())
        return F.transform(entries, lambda entry: F.struct(*read_fields(entry, fields)))

    return parse_records(
        ROOT_PATHS["flat"],
        ["playerStats"],
        lambda struct_schema: f"array<{struct_schema(fields)}>",
        build_records,
        lambda record: text_columns(record, fields),
    )


def _extract_flat_teams() -> Column:
    fields = (*TEAM_FIELDS, *_TEAM_LINE_FIELDS)
    return F.transform(
        _extract_flat_entries("teamStats", fields),
        lambda entry, position: F.struct(
            *typed_fields(entry, fields), _build_home_flag(position)
        ),
    )


def _select_by_endpoint(
    extractors: Mapping[str, Callable[[], Column]], endpoints: Sequence[str]
) -> Column:
    arrays = [
        F.when(F.col("endpoint") == name, extractors[name]()) for name in endpoints
    ]
    return F.coalesce(*arrays, F.array())


def player_lines(endpoints: Sequence[str]) -> Column:
    """Extract player stat lines in source order, with a common schema across ``endpoints``."""
    extractors = {
        "traditional": _extract_traditional_player_lines,
        "tabular": lambda: extract_tabular_lines(0, TABULAR_PLAYER_FIELDS),
        "flat": flat_players,
    }
    return _select_by_endpoint(extractors, endpoints)


def team_lines(endpoints: Sequence[str]) -> Column:
    """Extract team stat lines in source order, with a common schema across ``endpoints``."""
    extractors = {
        "traditional": lambda: extract_nested_teams("traditional", _TEAM_LINE_FIELDS),
        "tabular": lambda: extract_tabular_lines(1, TABULAR_TEAM_FIELDS),
        "flat": _extract_flat_teams,
    }
    return _select_by_endpoint(extractors, endpoints)


def extract_team_field_names() -> Column:
    """Extract the distinct team-level field names from a reply, including undeclared ones."""

    def get_statistics_keys(endpoint: str) -> Column:
        return F.concat(
            *[
                get_object_keys(f"{side_path(endpoint, home)}.statistics")
                for home in SIDE_KEYS
            ]
        )

    extractors = {
        "traditional": lambda: get_statistics_keys("traditional"),
        "advanced": lambda: get_statistics_keys("advanced"),
        "tabular": lambda: F.array_compact(result_set(1)["headers"]),
        "flat": lambda: get_entry_keys(f"{ROOT_PATHS['flat']}.teamStats"),
    }
    return F.array_distinct(_select_by_endpoint(extractors, list(extractors)))
