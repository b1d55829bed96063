"""Tests for parsing API responses. All payloads are synthetic, and many are deliberately malformed."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from hoopline.schemas import LANDING_SCHEMAS
from hoopline.session import create_small_dataframe
from hoopline.sources import box_layouts, box_scores, documents, raw_feeds
from hoopline.sources.box_replies import ROOT_PATHS, decode_valid_replies, judged
from hoopline.sources.open_statistics import (
    flatten_player_statistics,
    flatten_team_statistics,
)
from tests.comparing import collect_sorted_rows

NOON = datetime(2026, 3, 5, 12, tzinfo=UTC)
TEAM_PAYLOAD = {"statistics": {"points": None}}


@pytest.fixture
def replies(spark):
    def build(*responses):
        rows = [
            (
                reply_id,
                endpoint,
                "007",
                NOON,
                json.dumps(body) if isinstance(body, dict) else body,
            )
            for reply_id, (endpoint, body) in enumerate(responses)
        ]
        return create_small_dataframe(spark, rows, LANDING_SCHEMAS["box_replies"])

    return build


def make_traditional_response(home, away=TEAM_PAYLOAD):
    return "traditional", {"boxScoreTraditional": {"homeTeam": home, "awayTeam": away}}


def make_tabular_response(headers, *rows):
    return json.dumps({"resultSets": [{"headers": headers, "rowSet": rows}]})


def make_players_response(endpoint, *players):
    """Build a response with each player's JSON fields set on both the player and its statistics."""
    players_json = ", ".join(
        f'{{{fields}, "statistics": {{{fields}}}}}' for fields in players
    )
    team_json = (
        f'{{"teamId": 1, "statistics": {{"points": 9}}, "players": [{players_json}]}}'
    )
    content = f'"homeTeam": {team_json}, "awayTeam": {json.dumps(TEAM_PAYLOAD)}'
    if endpoint == "flat":
        content = f'"playerStats": [{players_json}], "teamStats": [{{}}, {{}}]'
    return endpoint, f'{{"{ROOT_PATHS[endpoint][1:]}": {{{content}}}}}'


def collect_first_players(replies_df, endpoint):
    players = {
        "traditional": box_layouts.extract_nested_players(
            "traditional", box_layouts.PLAYER_STATISTICS
        ),
        "advanced": box_layouts.extract_nested_players(
            "advanced", box_layouts.ADVANCED_STATISTICS
        ),
        "flat": box_layouts.flat_players(),
    }
    decoded_df = decode_valid_replies(
        replies_df, [endpoint], player=F.to_json(players[endpoint][0])
    )
    return [
        player for _, player in collect_sorted_rows(decoded_df, "reply_id", "player")
    ]


def test_assigns_validation_verdicts(replies):
    cases = [
        ("unknown_endpoint", ("Advanced", None)),
        *[
            ("unparsable", ("advanced", body))
            for body in (
                None,
                "",
                "null",
                "[{}]",
                '"{}"',
                "{} x",
                "{}]",
                "{},{}",
                "{'a':1}",
            )
        ],
        ("unparsable", ("advanced", '{"boxScoreAdvanced": NaN}')),
        ("unparsable", ("advanced", '{"boxScoreAdvanced": {},}')),
        ("unparsable", ("advanced", '{"boxScoreAdvanced":{}},"end"] <html>')),
        ("no_root", ("advanced", {"boxscoreadvanced": {}})),
        ("no_root", ("tabular", {"resultSets": None})),
        ("missing_side", make_traditional_response(None)),
        ("missing_side", make_traditional_response(json.dumps(TEAM_PAYLOAD))),
        ("empty_statistics", make_traditional_response({"statistics": {}})),
        (
            "empty_statistics",
            make_traditional_response(TEAM_PAYLOAD, {"statistics": [1]}),
        ),
        ("too_few_sets", ("tabular", {"resultSets": []})),
        ("too_few_sets", ("tabular", {"resultSets": {"a": 1, "b": 2}})),
        ("too_few_teams", ("flat", {"boxScoreTraditional": {"teamStats": [{}]}})),
        ("valid", ("flat", {"boxScoreTraditional": {"teamStats": [1, None]}})),
        ("valid", ("advanced", ' {"boxScoreAdvanced": false, "a": 1, "a": 2}\n')),
        ("valid", make_traditional_response(TEAM_PAYLOAD)),
    ]
    verdicts = collect_sorted_rows(
        judged(replies(*[response for _, response in cases])), "reply_id", "verdict"
    )
    assert verdicts == [
        (reply_id, verdict) for reply_id, (verdict, _) in enumerate(cases)
    ]


def test_invalid_value_nulls_only_its_own_field(replies):
    statistics = {
        "points": "101",
        "reboundsTotal": 40.5,
        "assists": True,
        "turnovers": 12.0,
    }
    home = {
        "teamId": 2**60 + 1,
        "statistics": statistics | {"fieldGoalsPercentage": "NaN"},
    }
    lines_df = box_scores.build_unified_team_lines(
        replies(make_traditional_response(home))
    )
    values = collect_sorted_rows(
        lines_df, "game_id", "team_id", "pts", "reb", "ast", "tov", "fg_pct"
    )
    assert values == [("007", 2**60 + 1, 101, None, None, 12, None)]


def test_parses_integers_in_any_notation_and_rejects_objects_as_strings(replies):
    statistics = '{"points": "40.0", "reboundsTotal": 2e1, "assists": "1e-999", "turnovers": 1e19}'
    home = f'{{"teamId": "{2**60 + 1}.0", "teamName": {{"en": "A"}}, "statistics": {statistics}}}'
    away = json.dumps({"teamId": 2, "teamName": "{B}", **TEAM_PAYLOAD})
    body = f'{{"boxScoreTraditional": {{"homeTeam": {home}, "awayTeam": {away}}}}}'
    lines_df = box_scores.build_unified_team_lines(replies(("traditional", body)))
    assert collect_sorted_rows(
        lines_df, "team_id", "team_name", "pts", "reb", "ast", "tov"
    ) == [
        (2, "{B}", None, None, None, None),
        (2**60 + 1, None, 40, 20, None, None),
    ]


@pytest.mark.parametrize("endpoint", ["traditional", "advanced", "flat"])
def test_well_typed_players_skip_per_field_conversion(replies, endpoint, monkeypatch):
    fields = (
        '"personId": 7, "playerId": 7, "minutes": "31:55", "points": 12, "pace": 99.5'
    )
    replies_df = replies(make_players_response(endpoint, fields))
    monkeypatch.setattr(
        documents,
        "_read",
        lambda _, data_type: F.raise_error("converted").cast(data_type),
    )
    (player,) = map(json.loads, collect_first_players(replies_df, endpoint))
    values = list(player.get("statistics", player).values())
    assert player["player_id"] == 7
    assert values[-2:] == ["31:55", 99.5 if endpoint == "advanced" else 12]


@pytest.mark.parametrize("endpoint", ["traditional", "advanced", "flat"])
def test_mistyped_player_does_not_affect_parsing_of_other_players(replies, endpoint):
    values = r"""null true 0 -0 -0.0 7 12.50 0.1 2e1 1e999 -1e999 9007199254740993 1e19 "" "7"
        99999999999999999999 0.1234567890123456789012 "12.50" "NaN" "Infinity" "true" "{B}" "Åda"
        "\ud83d" [] [1] {} {"en":"A"}""".split()
    keys = ("personId", "playerId", "firstName", "name", "minutes", "points", "pace")
    players = [f'"{key}": 3, "{key}" :  {value} ' for key in keys for value in values]
    players += [f'"{key}":{value}' for key in keys for value in values]
    mistyped = '"personId": "8", "playerId": "8"'
    single_player_df = replies(
        *[make_players_response(endpoint, player) for player in players]
    )
    with_mistyped_df = replies(
        *[make_players_response(endpoint, player, mistyped) for player in players]
    )
    expected = collect_first_players(with_mistyped_df, endpoint)
    assert len(expected) == len(players)
    assert collect_first_players(single_player_df, endpoint) == expected


def test_highest_reply_id_breaks_ties_and_invalid_replies_are_ignored(replies):
    responses = [
        make_traditional_response({"teamId": 1, "statistics": {"points": points}})
        for points in (90, 91)
    ]
    lines_df = box_scores.build_unified_team_lines(
        replies(*responses, ("traditional", "<html>"))
    )
    assert collect_sorted_rows(lines_df, "pts") == [(91,)]


def test_flattening_keeps_first_value_on_name_collision(replies):
    statistics = {
        "z": {"a": {"b": "-1.5"}, "e": {}},
        "z_a_b": 2,
        "T": "1e3",
        "l": [1],
        "n": None,
    }
    flat_df = flatten_team_statistics(
        replies(make_traditional_response({"statistics": statistics}))
    )
    assert collect_sorted_rows(
        flat_df.filter("home = 1"), "statistic", "number_value", "text_value"
    ) == [
        ("T", None, "1e3"),
        ("l", None, None),
        ("n", None, None),
        ("z_a_b", -1.5, None),
    ]


def test_flattening_handles_unpaired_surrogates_duplicate_keys_and_deep_nesting(
    replies,
):
    nested_json = '{"d":' * 60 + "3" + "}" * 60
    statistics = rf'{{"note": "cut \ud83d", "twice": 1, "twice": 2, "text": "{{}}", "d": {nested_json}}}'
    team_json = f'{{"statistics": {{"old": 1}}, "statistics": {statistics}}}'
    body = f'{{"boxScoreAdvanced": {{"homeTeam": [], "awayTeam": {team_json}}}}}'
    flat_df = flatten_team_statistics(replies(("advanced", body)))
    assert collect_sorted_rows(flat_df, "statistic", "number_value", "text_value") == [
        ("_".join("d" * 61), 3, None),
        ("note", None, "cut ?"),
        ("text", None, "{}"),
        ("twice", 1, None),
    ]


def test_new_player_columns_and_keys_are_flattened(replies):
    headers = ["PLAYER_ID", "ZONE", None, "PLUS", "PLUS", "PLAYER_NAME", "LATE"]
    rows = [
        [1, {"b": {"c": 1}, "a": "x", "b_c": 2}, 0, "-3", 4, "Ada"],
        [1, 0],
        [None, 0],
    ]
    tabular_body = {"resultSets": [{"headers": headers, "rowSet": rows}, {}]}
    players = [
        7,
        {"personId": 2, "statistics": '{"a":1}'},
        {"personId": 3, "statistics": {"a": 5}},
    ]
    flat_df = flatten_player_statistics(
        replies(
            ("tabular", tabular_body),
            make_traditional_response(
                TEAM_PAYLOAD, {"players": players, **TEAM_PAYLOAD}
            ),
        )
    )
    assert collect_sorted_rows(
        flat_df, "player_id", "statistic", "number_value", "text_value"
    ) == [
        (1, "LATE", None, None),
        (1, "PLUS", -3, None),
        (1, "ZONE_a", None, "x"),
        (1, "ZONE_b_c", 1, None),
        (3, "a", 5, None),
    ]


def test_deduplicates_to_latest_player_lines_without_sorting_payloads(replies, capsys):
    def make_response(points):
        return make_traditional_response(
            {
                "players": [{"personId": 1, "statistics": {"pts": points}}],
                **TEAM_PAYLOAD,
            }
        )

    replies_df = replies(make_response(4), make_response(6), ("traditional", "{"))
    flat_df = flatten_player_statistics(replies_df.union(replies_df))
    assert collect_sorted_rows(flat_df, "player_id", "statistic", "number_value") == [
        (1, "pts", 6)
    ]
    flat_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    sort_nodes = [
        node for node in plan_nodes if ") Sort" in node.strip().partition("\n")[0]
    ]
    assert sort_nodes and not any("players" in node for node in sort_nodes)


def test_tabular_feeds_are_parsed_by_header_and_keep_request_parameters(spark):
    def make_responses_df(request_ddl, value, *bodies):
        return create_small_dataframe(
            spark, [(value, body) for body in bodies], f"{request_ddl}, body string"
        )

    log = make_tabular_response(
        ["PTS", "TEAM_ID", "GAME_ID", "PTS"], ["99", 5, "007", 0], [1, None, "008"]
    )
    df = raw_feeds.parse_game_log(
        make_responses_df("season string", "2025-26", log, log[:-1], None)
    )
    assert collect_sorted_rows(df, "season", "game_id", "team_id", "pts", "wl") == [
        ("2025-26", "007", 5, 99, None)
    ]
    career = make_tabular_response(
        ["PLAYER_ID", "SEASON_ID", "GP"], [1, "2003-04", "-"], [1, 22004]
    )
    df = raw_feeds.parse_career_stats(
        make_responses_df("player_id bigint", 9, career, make_tabular_response([]))
    )
    assert collect_sorted_rows(df, "player_id", "line_no", "season_id", "gp") == [
        (9, 0, "2003-04", None),
        (9, 1, "22004", None),
    ]
    df = raw_feeds.parse_biographies(
        make_responses_df(
            "player_id bigint", 9, make_tabular_response(["HEIGHT"], ["6-9"])
        )
    )
    assert collect_sorted_rows(df, "player_id", "row_no", "height") == [(9, 0, "6-9")]
    roster = make_tabular_response(
        ["PERSON_ID", "DISPLAY_FIRST_LAST", "ROSTERSTATUS"], [1, "Ada"], [2, "Bo", 0]
    )
    df = raw_feeds.parse_roster(make_responses_df("league_id string", "00", roster))
    assert collect_sorted_rows(df) == [("00", 1, "Ada", True), ("00", 2, "Bo", False)]


def test_reads_roster_from_jsonl(spark, tmp_path):
    path = tmp_path / "players.jsonl"
    path.write_text('{"id": 1, "full_name": "Ada Quill"}\n{"full_name": "No Id"}\n')
    roster_df = raw_feeds.read_roster_jsonl(spark, str(path), "00")
    assert collect_sorted_rows(roster_df) == [(1, "Ada Quill", "00", True)]


def test_distinguishes_failed_poll_from_empty_poll(spark):
    game = {
        "gameId": "007",
        "gameStatusText": "Q1",
        "homeTeam": {"teamId": 1, "score": "12"},
    }
    bodies = [
        json.dumps({"scoreboard": {"games": games}}) for games in ([game], [])
    ] + ["<html>"]
    responses_df = create_small_dataframe(
        spark, enumerate(bodies), "poll_id bigint, body string"
    )
    polls_df = raw_feeds.parse_scoreboard_polls(responses_df)
    assert collect_sorted_rows(polls_df) == [
        (0, [("007", "Q1", (1, None, 12), None)]),
        (1, []),
        (2, None),
    ]
