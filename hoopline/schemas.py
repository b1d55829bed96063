"""Landing table schemas and source field mappings for statistics."""

# The ten advanced metrics in feature order: column name -> key in the advanced box score.
METRIC_KEYS = {
    "offensive_rating": "offensiveRating",
    "defensive_rating": "defensiveRating",
    "net_rating": "netRating",
    "true_shooting_pct": "trueShootingPercentage",
    "effective_fg_pct": "effectiveFieldGoalPercentage",
    "pace": "pace",
    "possessions": "possessions",
    "assist_to_turnover": "assistToTurnover",
    "rebound_pct": "reboundPercentage",
    "pie": "PIE",
}
METRICS = tuple(METRIC_KEYS)
METRIC_COLUMNS = ", ".join(f"{metric} double" for metric in METRICS)

# Counting statistics used to compute team form.
COUNTS = ("points", "rebounds_total", "assists")

_POLL_SIDE_SCHEMA = "struct<team_id: bigint, team_name: string, score: bigint>"
_LOAD_SCHEMA = "team_id bigint, loaded_at timestamp, league_id string, game_date date"

LANDING_SCHEMAS = {
    "game_log": """
        game_id string, team_id bigint, fetched_at timestamp, league_id string, season string,
        game_date string, team_name string, matchup string, wl string, pts bigint""",
    "box_replies": """
        reply_id bigint, endpoint string, request_key string, fetched_at timestamp, body string""",
    "feed_replies": """
        reply_id bigint, endpoint string, league_id string, request_key string,
        fetched_at timestamp, body string""",
    "scoreboard_polls": f"""
        poll_id bigint, league_id string, board_date date, fetched_at timestamp,
        games array<struct<game_id: string, game_status_text: string,
                           home_team: {_POLL_SIDE_SCHEMA}, away_team: {_POLL_SIDE_SCHEMA}>>""",
    "roster": """
        person_id bigint, display_first_last string, league_id string, is_active boolean""",
    "career_lines": """
        player_id bigint, fetched_at timestamp, line_no int, season_id string, team_id bigint,
        team_abbreviation string, gp bigint, pts bigint, reb bigint, ast bigint""",
    "player_bios": """
        player_id bigint, fetched_at timestamp, row_no int, team_name string,
        player_position string, height string, weight string, country string, birthdate string,
        draft_year string, from_year string, to_year string""",
    "stored_team_stats": f"""
        game_id string, team_id bigint, league_id string, season_year int, game_date date,
        home int, minutes_played string, points bigint, rebounds_total bigint, assists bigint,
        {METRIC_COLUMNS}""",
    "stored_team_games": f"""
        game_id string, {_LOAD_SCHEMA}, team_name string, matchup string, wl string, pts bigint""",
    "stored_team_box": f"""
        game_id string, {_LOAD_SCHEMA}, team_name string, pts bigint, reb bigint, ast bigint,
        tov bigint, fg_pct double""",
    "stored_player_box": f"""
        game_id string, player_id bigint, {_LOAD_SCHEMA}, player_name string, minutes_played string,
        pts bigint, reb bigint, ast bigint, stl bigint, blk bigint, tov bigint, fg_pct double""",
}
