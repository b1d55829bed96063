"""Synthetic landing tables for the tests, with fictional players and games and deliberately bad data.

Only the invariants the jobs may rely on hold: key columns are never null, and rows with the same key
are exact duplicates. The data is skewed: one team, one game, one player and one league each account
for about a third of a table.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hoopline.defaults import AS_OF, SEASONS
from hoopline.schemas import METRIC_KEYS

BASE_TEAM_ID = 2**40
TEAMS = [BASE_TEAM_ID + offset for offset in range(1, 9)]
PLAYERS = [2**41 + offset for offset in range(40)]
STATUSES = [
    "7:30 pm",
    "Q3 8:16",
    "Final",
    "Final",
    "Final/OT",
    "final",
    "FINAL ",
    "PPD",
    None,
]
NAMES = [
    "Ada Quill",
    ' Bo "Stilts" Vex ',
    "Çy, Jr.",
    "two\nlines",
    "a\r\nb\\",
    "#1",
    "",
    None,
]
MINUTES = [
    "34:21",
    "240:00",
    " 12 ",
    "34.000000:21",
    "7:75",
    "34:",
    "1:02:03",
    "DNP",
    "",
    None,
]
EDGE_CASE_DATES = ["2026-02-30", "2026-3-5", "2026-03-09", "TBD", "", None]
_INT32_COLUMNS = {"line_no", "row_no", "season_year", "home"}


class _DataGenerator(random.Random):
    def sometimes(self, default, *alternatives, share=0.1):
        return self.choice(alternatives or [None]) if self.random() < share else default

    def hot(self, values):
        return self.sometimes(self.choice(values), values[0], share=1 / 3)

    def count(self, low=0, high=12):
        return self.sometimes(self.randint(low, high))

    def instant(self, start_date=AS_OF - timedelta(days=12), days=12):
        start = datetime(start_date.year, start_date.month, start_date.day, tzinfo=UTC)
        timestamp = start + timedelta(hours=self.randrange(0, 24 * days, 5))
        return timestamp + timedelta(
            microseconds=self.sometimes(0, 1, 999_999, share=0.3)
        )

    def instants(self, count):
        return sorted({self.instant() for _ in range(count)})

    def metric(self):
        return self.sometimes(self.uniform(-5, 99), None, math.nan, 0.0)

    def league(self):
        return self.choice(["001", "002", "03"])

    def teams(self):
        teams = self.sample(TEAMS, self.sometimes(2, 1, 3))
        return [self.sometimes(teams[0], BASE_TEAM_ID, share=2 / 3), *teams[1:]]

    def players(self):
        return list({self.hot(PLAYERS) for _ in range(self.randint(0, 8))})

    def number(self, value):
        return self.sometimes(
            value, str(value), None, "-", "n/a", [1], {"made": 2}, share=0.2
        )

    def statistics(self, advanced=False):
        if advanced:
            values = {
                key: self.randint(-40, 400) / 4 + 0.125 for key in METRIC_KEYS.values()
            }
        else:
            keys = [
                "points",
                "reboundsTotal",
                "assists",
                "steals",
                "blocks",
                "turnovers",
            ]
            values = {key: self.randint(0, 20) for key in keys} | {
                "fieldGoalsPercentage": 0.45
            }
        stats = {
            key: self.number(value)
            for key, value in values.items()
            if self.random() > 0.03
        }
        extra_fields = [
            {
                "paint": {"made": 1, "zone": {"left": "n/a", "none": {}}},
                "paint_made": 9,
            },
            {"paint_made": 7, "paint": {"made": None}, "Points": True},
        ]
        return {
            "minutes": self.choice(MINUTES),
            **stats,
            **self.sometimes({}, *extra_fields, share=0.3),
        }

    def listed_players(self):
        players = self.players()
        return [
            self.sometimes(player, None, str(player))
            for player in players + players[:1]
        ]

    def side(self, team, advanced):
        players = [
            {
                "personId": player,
                "firstName": self.choice(NAMES),
                "familyName": self.choice(NAMES),
                "statistics": self.sometimes(self.statistics(advanced)),
            }
            for player in self.listed_players()
        ]
        team_record = {
            "teamId": self.sometimes(team, None, BASE_TEAM_ID, str(team)),
            "teamName": self.choice(NAMES),
            "statistics": self.sometimes(
                self.statistics(advanced), {}, None, [1], share=0.05
            ),
            "players": self.sometimes(players, None, [7, None, *players]),
        }
        return self.sometimes(team_record, None, "none", [], share=0.04)

    def result_set(self, records, headers):
        headers = self.sample(headers, len(headers) - self.sometimes(0, 1))
        headers += self.sometimes([], ["PTS"], [None])
        rows = [
            [record.get(name, self.count()) for name in headers] for record in records
        ]
        return {
            "headers": headers,
            "rowSet": [self.sometimes(row, row[:3]) for row in rows],
        }

    def document(self, endpoint, teams):
        home, away = teams[0], teams[-1]
        if endpoint == "tabular":
            players = [
                {
                    "PLAYER_ID": player,
                    "TEAM_ID": self.choice(teams),
                    "MIN": self.choice(MINUTES),
                }
                | {"PLAYER_NAME": self.choice(NAMES), "FG_PCT": self.number(0.5)}
                for player in self.listed_players()
            ]
            team_records = [
                {"TEAM_ID": self.number(team), "TEAM_NAME": "Newts"}
                for team in teams * 2
            ]
            common_headers = ["TEAM_ID", "PTS", "REB", "AST", "FG_PCT"]
            result_sets = [
                self.result_set(
                    players, [*common_headers, "PLAYER_ID", "PLAYER_NAME", "MIN"]
                ),
                self.result_set(
                    team_records, [*common_headers, "GAME_ID", "TEAM_NAME", "TURNOVERS"]
                ),
            ]
            return {
                "resultSets": self.sometimes(
                    result_sets, result_sets[:1], [None, result_sets[1]], {}, share=0.15
                )
            }
        if endpoint == "flat":
            players = [
                {"playerId": player, "teamId": home, "name": self.choice(NAMES)}
                | self.statistics()
                for player in self.listed_players()
            ]
            team_records = [
                {"teamId": self.number(team)} | self.statistics() for team in teams
            ]
            box_score = {
                "playerStats": self.sometimes(players),
                "teamStats": self.sometimes(team_records, []),
            }
            return {"boxScoreTraditional": box_score}
        advanced = endpoint == "advanced"
        box_score = {
            "homeTeam": self.side(home, advanced),
            "awayTeam": self.side(away, advanced),
        }
        root_key = "boxScoreAdvanced" if advanced else "boxScoreTraditional"
        return {root_key: self.sometimes(box_score, None, 5)}

    def body(self, endpoint, teams):
        text = json.dumps(
            self.document(endpoint, teams), ensure_ascii=self.random() < 0.5
        )
        invalid_bodies = [
            None,
            "",
            text[:-9],
            f"{text} x",
            f"[{text}]",
            "<html>é\r\n",
            '{"message":"no"}',
        ]
        return self.sometimes(text, *invalid_bodies, share=0.15)


def _generate_stored_team_stats(gen: _DataGenerator):
    for game_number in range(260):
        year = 2021 + game_number % 5
        league = gen.league()
        game_date = date(year, 11, 1) + timedelta(days=gen.hot(range(0, 145, 2)))
        for index, team in enumerate(gen.teams()):
            yield {
                "game_id": f"{game_number:04d}",
                "team_id": team,
                "league_id": gen.sometimes(league, "002", share=0.03),
                "season_year": gen.sometimes(year, 2023, share=0.03),
                "game_date": gen.sometimes(
                    game_date, game_date + timedelta(days=1), share=0.05
                ),
                "home": gen.sometimes(int(index == 0), 1, share=0.03),
                "minutes_played": gen.choice(MINUTES),
                "points": gen.sometimes(gen.randint(95, 105) + team % 9, share=0.04),
                "rebounds_total": gen.count(30, 50),
                "assists": gen.count(15, 30),
                **{metric: gen.metric() for metric in METRIC_KEYS},
            }


def _generate_stored_loads(gen: _DataGenerator, generate_lines):
    for game_number in gen.sample(range(200, 300), 90):
        game_rng = random.Random(game_number)
        teams = game_rng.sample(TEAMS, 2)
        league = game_rng.choice(["001", "002"])
        game_date = date(2026, 1, 20) + timedelta(days=game_number % 25)
        for loaded_at in gen.instants(gen.sometimes(1, 2, 3, share=0.4)):
            load_metadata = {
                "loaded_at": loaded_at,
                "league_id": league,
                "game_date": game_date,
            }
            for key, values in generate_lines(
                gen.sometimes(teams, teams[:1], [*teams, BASE_TEAM_ID])
            ):
                yield {
                    "game_id": f"{game_number:04d}",
                    **key,
                    **load_metadata,
                    **values,
                }


def _generate_stored_game_tables(gen: _DataGenerator) -> dict:
    def generate_log_lines(teams):
        for team, matchup in zip(teams, ["A vs. B", "B @ A", "C vs. A @ B"]):
            yield {"team_id": team}, {
                "team_name": gen.choice(NAMES),
                "matchup": gen.sometimes(matchup, None, "A VS. B", "B vs. A"),
                "wl": gen.sometimes(gen.choice("WL"), None, "w"),
                "pts": gen.count(0, 1),
            }

    def generate_team_lines(teams):
        for team in teams:
            counts = {name: gen.count(0, 1) for name in ("pts", "reb", "ast", "tov")}
            fg_pct = gen.sometimes(0.5, None, math.nan)
            yield {"team_id": team}, {"team_name": "Newts", **counts, "fg_pct": fg_pct}

    def generate_player_lines(teams):
        for player in sorted({*gen.players(), *gen.players()}):
            yield {"player_id": player, "team_id": gen.choice(teams)}, {
                "player_name": gen.choice(NAMES),
                "minutes_played": gen.choice(MINUTES),
                **{
                    name: gen.count()
                    for name in ("pts", "reb", "ast", "stl", "blk", "tov")
                },
                "fg_pct": gen.sometimes(0.5, None, math.nan),
            }

    return {
        "stored_team_games": list(_generate_stored_loads(gen, generate_log_lines)),
        "stored_team_box": list(_generate_stored_loads(gen, generate_team_lines)),
        "stored_player_box": list(_generate_stored_loads(gen, generate_player_lines)),
    }


def _generate_game_log(gen: _DataGenerator, teams_by_game: dict):
    for index, (game_id, teams) in enumerate(teams_by_game.items()):
        season = SEASONS[min(index % 8, 4)]
        game_date = date(int(season[:4]) + 1, 3, 1) + timedelta(days=gen.randrange(22))
        for team in teams:
            for fetched_at in gen.instants(gen.randint(1, 3)):
                date_variants = [f"{game_date}T19:00:00", *EDGE_CASE_DATES]
                yield {
                    "game_id": game_id,
                    "team_id": team,
                    "fetched_at": fetched_at,
                    "league_id": gen.league(),
                    "season": gen.sometimes(season, "2019-20", "2025-26", share=0.05),
                    "game_date": gen.sometimes(
                        str(game_date), *date_variants, share=0.2
                    ),
                    "team_name": gen.choice(NAMES),
                    "matchup": gen.choice(["A vs. B", "B @ A", None]),
                    "wl": gen.choice(["W", "L", "W", "L", "", None]),
                    "pts": gen.count(90, 110),
                }


def _generate_box_responses(gen: _DataGenerator, teams_by_game: dict):
    for reply_id in range(900):
        game_id = gen.hot(list(teams_by_game))
        endpoint = gen.choice(["traditional", "advanced", "tabular", "flat"])
        yield {
            "reply_id": reply_id,
            "endpoint": gen.sometimes(endpoint, "Flat", "a/b=c", "", share=0.02),
            "request_key": game_id,
            "fetched_at": gen.instant(days=4),
            "body": gen.body(endpoint, teams_by_game[game_id]),
        }


def _generate_scoreboard_polls(gen: _DataGenerator, teams_by_game: dict):
    def make_team_record():
        team = gen.sometimes(gen.hot([BASE_TEAM_ID, *TEAMS, 7]))
        name = gen.choice(NAMES)
        return gen.sometimes(
            {"team_id": team, "team_name": name, "score": gen.count(0, 4)}
        )

    def make_game_record():
        game_id = gen.sometimes(gen.hot(list(teams_by_game)))
        status = gen.choice(STATUSES)
        game_record = {
            "game_id": game_id,
            "game_status_text": status,
            "home_team": make_team_record(),
        }
        return gen.sometimes(
            game_record | {"away_team": make_team_record()}, share=0.03
        )

    for poll_id in range(250):
        board_date = AS_OF + timedelta(days=gen.randint(-3, 11))
        yield {
            "poll_id": poll_id,
            "league_id": gen.hot(["001", "002", "03", "4", "05", "6"]),
            "board_date": board_date,
            "fetched_at": gen.instant(min(board_date, AS_OF), days=gen.sometimes(1, 2)),
            "games": gen.sometimes(
                [make_game_record() for _ in range(gen.randint(0, 5))]
            ),
        }


def _generate_player_fetches(gen: _DataGenerator, row_number_col: str, make_fields):
    for player in PLAYERS[:-3]:
        for fetched_at in gen.instants(gen.randint(1, 3)):
            for row_number in range(gen.sometimes(0, 1), gen.randint(2, 7)):
                yield {
                    "player_id": player,
                    "fetched_at": fetched_at,
                    row_number_col: row_number,
                    **make_fields(),
                }


def _generate_player_tables(gen: _DataGenerator) -> dict:
    def make_career_line():
        return {
            "season_id": gen.choice(
                ["1999-00", "2003-04", "2003", "22003", "03-04", "n/a", None]
            ),
            "team_id": gen.sometimes(gen.choice(TEAMS)),
            "team_abbreviation": gen.choice(["TOT", "TOT", "tot", "NEW", None]),
            **{name: gen.count(0, 8) for name in ("gp", "pts", "reb", "ast")},
        }

    def make_biography():
        return {
            "team_name": gen.choice(NAMES),
            "player_position": gen.choice(["Guard", " guard ", "Center", " ", None]),
            "height": gen.choice(["6-9", " 6-11", "2.06 m", "6-9\n", "", None]),
            "weight": gen.choice(
                ["215", " 190.5 ", "215d", "nan", "215 lbs", "", None]
            ),
            "country": gen.choice(NAMES),
            "birthdate": gen.sometimes("1990-01-02"),
            "draft_year": gen.choice(["2010", "Undrafted"]),
            "from_year": gen.sometimes(
                "2003", " 2004 ", "20030", "-5", "", None, share=0.3
            ),
            "to_year": gen.sometimes("2025", "7"),
        }

    roster = [
        {
            "person_id": player,
            "display_first_last": gen.choice(NAMES),
            "league_id": gen.league(),
            "is_active": gen.random() < 0.85,
        }
        for player in PLAYERS[3:]
    ]
    return {
        "roster": roster,
        "career_lines": list(
            _generate_player_fetches(gen, "line_no", make_career_line)
        ),
        "player_bios": list(_generate_player_fetches(gen, "row_no", make_biography)),
    }


def _generate_feed_responses(gen: _DataGenerator, teams_by_game: dict):
    def maybe_corrupt(value):
        return gen.sometimes(gen.number(value), True, 1.5, f"{value}.0", share=0.05)

    def make_tabular_payload(headers, make_record):
        records = [
            {k: maybe_corrupt(v) for k, v in make_record().items()}
            for _ in range(gen.randint(0, 6))
        ]
        result_set = gen.result_set(records, headers.split())
        result_set["rowSet"] += gen.sometimes(
            [], [None], ["row"], result_set["rowSet"][:1], share=0.3
        )
        malformed_sets = ([], [{"rowSet": []}], {"0": result_set}, [result_set, 1])
        return {"resultSets": gen.sometimes([result_set], *malformed_sets)}

    def make_scoreboard_payload():
        team_record = {
            "teamId": maybe_corrupt(gen.choice(TEAMS)),
            "teamName": maybe_corrupt("Newts"),
            "score": maybe_corrupt(7),
        }
        game = {
            "gameId": maybe_corrupt("0300"),
            "homeTeam": team_record,
            "awayTeam": gen.sometimes(team_record, None, 1),
        }
        games = [gen.sometimes(game, None, [game]) for _ in range(gen.randint(0, 3))]
        return {"scoreboard": {"games": gen.sometimes(games, None, {})}}

    def make_log_row():
        game_id = gen.hot(list(teams_by_game))
        return {
            "GAME_ID": game_id,
            "TEAM_ID": gen.choice(teams_by_game[game_id]),
            "GAME_DATE": "2026-03-09",
        }

    def make_roster_row():
        return {"PERSON_ID": gen.hot(PLAYERS)}

    payload_factories = {
        "game_log": lambda: make_tabular_payload(
            "GAME_ID TEAM_ID GAME_DATE TEAM_NAME MATCHUP WL PTS", make_log_row
        ),
        "roster": lambda: make_tabular_payload(
            "PERSON_ID DISPLAY_FIRST_LAST", make_roster_row
        ),
        "career": lambda: make_tabular_payload(
            "SEASON_ID TEAM_ID GP PTS REB AST", lambda: {"SEASON_ID": 22003}
        ),
        "biography": lambda: make_tabular_payload(
            "TEAM_NAME POSITION HEIGHT FROM_YEAR TO_YEAR", dict
        ),
        "scoreboard": make_scoreboard_payload,
    }
    request_keys = {
        "game_log": SEASONS[-1],
        "roster": SEASONS[-1],
        "scoreboard": "2026-03-09",
    }
    for reply_id in range(300):
        feed = gen.choice(list(payload_factories))
        key = request_keys.get(feed, str(gen.hot(PLAYERS)))
        text = json.dumps(payload_factories[feed]())
        yield {
            "reply_id": reply_id,
            "endpoint": gen.sometimes(feed, "Roster", "", share=0.03),
            "league_id": gen.league(),
            "request_key": gen.sometimes(
                key, f"{key}\n", f" {key}", "9" * 20, "2026-02-30", "-1"
            ),
            "fetched_at": gen.instant(),
            "body": gen.sometimes(
                text, None, "", text[:-3], f"{text} x", '{"message":"no"}'
            ),
        }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all eleven tables to Parquet in random row order, with duplicate rows in all but the roster."""
    gen = _DataGenerator(seed)
    teams_by_game = {
        f"{game_number:04d}": gen.teams() for game_number in range(245, 340)
    }
    tables = {
        "stored_team_stats": list(_generate_stored_team_stats(gen)),
        "game_log": list(_generate_game_log(gen, teams_by_game)),
        "box_replies": list(_generate_box_responses(gen, teams_by_game)),
        "scoreboard_polls": list(_generate_scoreboard_polls(gen, teams_by_game)),
        **_generate_stored_game_tables(gen),
        **_generate_player_tables(gen),
        "feed_replies": list(
            _generate_feed_responses(_DataGenerator(seed), teams_by_game)
        ),
    }
    for name, rows in tables.items():
        if name != "roster":
            rows += gen.sample(rows, len(rows) // 10) + [rows[0]] * 30
        gen.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        target_fields = [
            f.with_type(pa.int32()) if f.name in _INT32_COLUMNS else f
            for f in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(target_fields)), output_dir / f"{name}.parquet"
        )
