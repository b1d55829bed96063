"""Tests for raw feed ingestion. All response bodies are synthetic; some are malformed on purpose."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from hoopline.defaults import CURRENT_SEASON
from hoopline.plans import careers, game_loads
from hoopline.plans.raw_landing import FeedLanding
from hoopline.schemas import LANDING_SCHEMAS
from hoopline.session import create_small_dataframe
from hoopline.sources.landed import LandingZone
from tests.comparing import assert_same_rows, list_data_files, collect_sorted_rows
from tests.stopping import stopped_before_writing

NOON = datetime(2026, 3, 5, 12, tzinfo=UTC)


def make_tabular_response(*records):
    headers = list(records[0]) if records else []
    return {
        "resultSets": [{"headers": headers, "rowSet": [[*r.values()] for r in records]}]
    }


def make_responses_df(spark, *responses):
    rows = [
        (
            reply_id,
            feed,
            league,
            key,
            NOON + timedelta(hours=reply_id),
            json.dumps(body),
        )
        for reply_id, (feed, league, key, body) in enumerate(responses)
    ]
    return create_small_dataframe(spark, rows, LANDING_SCHEMAS["feed_replies"])


@pytest.fixture
def output(spark, tmp_path):
    return FeedLanding(spark, str(tmp_path / "landed"))


def test_parses_every_field_by_its_source_name(spark, output, tmp_path):
    log = {
        "GAME_ID": "007",
        "TEAM_ID": "5.0",
        "GAME_DATE": "2026-03-05",
        "TEAM_NAME": "Newts",
    }
    log |= {"MATCHUP": "NEW @ OWL", "WL": "W", "PTS": 99}
    career = {
        "SEASON_ID": 22003,
        "TEAM_ID": 5,
        "TEAM_ABBREVIATION": "NEW",
        "PLAYER_ID": 1,
    }
    career |= {"GP": 1, "PTS": 2, "REB": 3, "AST": 4}
    biography = {
        "TEAM_NAME": "Newts",
        "POSITION": "Guard",
        "HEIGHT": "6-9",
        "WEIGHT": "215",
    }
    biography |= {"COUNTRY": "", "BIRTHDATE": "1990-01-02", "DRAFT_YEAR": "Undrafted"}
    biography |= {"FROM_YEAR": "2010", "TO_YEAR": "2025"}
    team = {"teamId": 5, "teamName": "Newts", "score": 12}
    game = {
        "gameId": "007",
        "gameStatusText": "Q1 3:00",
        "homeTeam": team,
        "awayTeam": team,
    }
    responses = [
        (
            "game_log",
            "00",
            "2025-26",
            make_tabular_response(log, log | {"PTS": 1}, log | {"TEAM_ID": "-"}),
        ),
        (
            "roster",
            "00",
            "2025-26",
            make_tabular_response({"PERSON_ID": 9, "DISPLAY_FIRST_LAST": "Ada Quill"}),
        ),
        ("career", "00", "9", make_tabular_response(career)),
        ("biography", "00", "09", make_tabular_response(biography)),
        ("scoreboard", "00", "2026-03-05", {"scoreboard": {"games": [game, 7]}}),
        ("scoreboard", "00", "2026-02-30", {}),
        ("career", "00", "9", {"resultSets": [{"headers": []}]}),
    ]
    output.land(make_responses_df(spark, *responses))

    def read_landed_rows(name):
        return collect_sorted_rows(
            LandingZone(spark, str(tmp_path / "landed")).read(name).drop("fetched_at")
        )

    assert read_landed_rows("game_log") == [
        ("007", 5, "00", "2025-26", *[*log.values()][2:])
    ]
    assert read_landed_rows("roster") == [(9, "Ada Quill", "00", True)]
    assert read_landed_rows("career_lines") == [(9, 0, "22003", 5, "NEW", 1, 2, 3, 4)]
    assert read_landed_rows("player_bios") == [(9, 0, *biography.values())]
    games = [("007", "Q1 3:00", (5, "Newts", 12), (5, "Newts", 12)), (None,) * 4]
    assert read_landed_rows("scoreboard_polls") == [(4, "00", date(2026, 3, 5), games)]
    assert [row[2:] for row in collect_sorted_rows(output.account())] == [
        ("valid", 1, 2, 0, 99),
        ("valid", 1, 0, 0, 0),
        ("valid", 1, 0, 0, 2),
        ("valid", 1, 0, 0, 0),
        ("valid", 2, 0, 8, 24),
        ("bad_key", 0, 0, 0, 0),
        ("bad_shape", 0, 0, 0, 0),
    ]


def test_only_players_in_latest_valid_league_roster_are_active(spark, output):
    def make_roster(league, *player_ids):
        return (
            "roster",
            league,
            "2025-26",
            make_tabular_response(
                *({"PERSON_ID": player_id} for player_id in player_ids)
            ),
        )

    responses = [
        make_roster("a", 1, 2, 3),
        make_roster("b", 3),
        make_roster("a", 1),
        make_roster("c", 3, 4),
        make_roster("c"),
    ]
    responses_df = make_responses_df(
        spark, *responses, ("roster", "a", "2025-26", "not ready")
    )
    for batch_df in (responses_df.filter("reply_id IN (0, 3)"), responses_df):
        output.land(batch_df)
    assert collect_sorted_rows(
        output.roster.read(), "person_id", "league_id", "is_active"
    ) == [
        (1, "a", True),
        (2, "a", False),
        (3, "b", True),
        (4, "c", False),
    ]


def test_interrupted_ingestion_recovers_and_downstream_loads_run(
    spark, odd, output, warehouse
):
    baseline = FeedLanding(spark, f"{warehouse.folder}-input")
    baseline.land(odd.feed_replies)
    with stopped_before_writing("landed_replies"):
        output.land(odd.feed_replies.filter("reply_id < 150"))
    output.land(odd.feed_replies)
    assert_same_rows(output.account(), baseline.account())
    assert_same_rows(output.roster.read(), baseline.roster.read())

    landing = LandingZone(spark, f"{warehouse.folder}-input")
    files_before = list_data_files(landing.folder)
    baseline.land(odd.feed_replies)
    assert list_data_files(landing.folder) == files_before
    assert careers.refresh_careers(warehouse, landing.roster, landing.career_lines) > 0
    feeds = (landing.game_log, odd.box_replies)
    assert game_loads.backfill_season(warehouse, *feeds, CURRENT_SEASON).loaded > 0
