"""Definitions of the jobs' output tables, all stored under one warehouse folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hoopline.schemas import COUNTS, LANDING_SCHEMAS, METRICS, METRIC_COLUMNS
from hoopline.scratch import allocate_scratch_folder
from hoopline.sources import box_layouts as layouts
from hoopline.sources.documents import Field
from hoopline.sources.tables import BUCKETS, Table, TableSpec

# Per-game team statistics and their SQL types. The modelling table includes them for both teams.
TEAM_STATISTIC_TYPES = {
    "minutes_played": "string",
    **dict.fromkeys((*COUNTS, "turnovers"), "bigint"),
    "minutes_adv": "string",
    **dict.fromkeys(METRICS, "double"),
}

_TEAM_GAME_SCHEMA = """game_id string, team_id bigint, league_id string, season_year int,
    game_date date, home int"""
_GAME_WEEK_COLUMNS = ("game_date", "loaded_at")
_MONTHLY_PARTITIONING = {"dated_by": ("game_date",), "period": "month"}


def _statistics(suffix: str = "") -> str:
    return ", ".join(
        f"{name}{suffix} {sql_type}" for name, sql_type in TEAM_STATISTIC_TYPES.items()
    )


def _fields_ddl(fields: tuple[Field, ...], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{field.column} {field.sql_type}" for field in fields)


def _sides_ddl(statistic_fields: tuple[Field, ...]) -> str:
    return f"array<struct<{_fields_ddl((*layouts.TEAM_FIELDS, *statistic_fields))}, home int>>"


class _TableDescriptor:
    """Descriptor that resolves a ``Warehouse`` attribute to the table of the same name."""

    def __init__(self, columns: str, key: tuple[str, ...], **partition_options) -> None:
        self._declaration = {"columns": columns, "key": key, **partition_options}

    def __set_name__(self, owner: type, name: str) -> None:
        self._spec = TableSpec(name, **self._declaration)

    def __get__(self, warehouse: Warehouse, owner: type) -> Table:
        if warehouse is None:
            return self
        return Table(warehouse.spark, warehouse.folder, self._spec, warehouse.buckets)


class Warehouse:
    """An output folder with one Parquet subfolder per table, named after the table's attribute."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = BUCKETS
    ) -> None:
        """New bucketed tables get ``buckets`` partitions. More buckets make upserts cheaper."""
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        self.stream_folder = f"{folder}/_streams"

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, allocate_scratch_folder(spark).path)

    def model_folder(self, name: str) -> str:
        return f"{self.folder}/models/{name}"

    # Games and box scores
    team_games = _TableDescriptor(
        LANDING_SCHEMAS["stored_team_games"],
        ("game_id", "team_id"),
        dated_by=_GAME_WEEK_COLUMNS,
    )
    team_boxscores = _TableDescriptor(
        LANDING_SCHEMAS["stored_team_box"],
        ("game_id", "team_id"),
        dated_by=_GAME_WEEK_COLUMNS,
    )
    player_boxscores = _TableDescriptor(
        LANDING_SCHEMAS["stored_player_box"],
        ("game_id", "player_id"),
        dated_by=_GAME_WEEK_COLUMNS,
    )
    player_boxscores_adv = _TableDescriptor(
        f"""game_id string, player_id bigint, team_id bigint, home int, first_name string,
        family_name string, {_fields_ddl(layouts.PLAYER_STATISTICS, "statistics_")},
        {_fields_ddl(layouts.ADVANCED_STATISTICS, "statistics_adv_")}, season string""",
        ("game_id", "player_id"),
        partition_by="season",
    )
    team_boxscores_wide = _TableDescriptor(
        f"""game_id string, home int, {_fields_ddl(layouts.TEAM_FIELDS)}, {_fields_ddl(layouts.TEAM_STATISTICS)},
        statistics string, season string""",
        ("game_id", "home"),
        partition_by="season",
    )
    player_statistics = _TableDescriptor(
        """game_id string, endpoint string, player_id bigint, statistic string,
        number_value double, text_value string""",
        ("game_id", "endpoint", "player_id", "statistic"),
    )

    # Careers
    player_career_season_stats = _TableDescriptor(
        """player_id bigint, line_no int, season_id string, player_name string, team_id bigint,
        gp bigint, pts bigint, reb bigint, ast bigint, season_year int, season_format string""",
        ("player_id", "line_no"),
        partition_by="season_year",
    )
    player_career_totals = _TableDescriptor(
        """player_id bigint, player_name string, games_played bigint, pts bigint, reb bigint,
        ast bigint, pts_per_game double""",
        ("player_id",),
    )
    career_lines = _TableDescriptor(
        LANDING_SCHEMAS["career_lines"], ("player_id", "line_no")
    )
    career_line_totals = _TableDescriptor(
        "player_id bigint, lines bigint, gp bigint, pts bigint, reb bigint, ast bigint",
        ("player_id",),
    )
    exported_profiles = _TableDescriptor(
        """player_id bigint, player_name string, team_name string, player_position string,
        height string, weight string, country string, dob string, draft_class string,
        years_in_league int""",
        ("player_id",),
    )
    skipped_profiles = _TableDescriptor(
        "player_id bigint, player_name string, reason string", ("player_id",)
    )

    # Modelling
    team_stats = _TableDescriptor(
        f"{_TEAM_GAME_SCHEMA}, {_statistics()}",
        ("game_id", "team_id"),
        **_MONTHLY_PARTITIONING,
    )
    model_dataset = _TableDescriptor(
        f"""{_TEAM_GAME_SCHEMA}, {_statistics()}, team_id_opp bigint, home_opp int,
        {_statistics("_opp")}, win int, point_diff bigint, points_rolling double,
        rebounds_total_rolling double, assists_rolling double""",
        ("game_id", "team_id", "team_id_opp"),
        **_MONTHLY_PARTITIONING,
    )
    # Variants of the two tables above with all feed statistics, keyed as "<endpoint>.<statistic>".
    team_stats_all = _TableDescriptor(
        f"{_TEAM_GAME_SCHEMA}, points bigint, statistics map<string, double>",
        ("game_id", "team_id"),
        partition_by="season_year",
    )
    model_dataset_all = _TableDescriptor(
        f"""{_TEAM_GAME_SCHEMA}, team_id_opp bigint, win int, endpoint string, statistic string,
        stat_value double, stat_value_opp double, form_team double, form_opp double,
        form_diff double, form_ratio double""",
        ("game_id", "team_id", "endpoint", "statistic"),
        partition_by="season_year",
    )
    matchup_form = _TableDescriptor(
        """game_id string, team_id bigint, team_id_opp bigint, season_year int, game_date date,
        points bigint, pie double, win int, points_rolling double, pie_rolling double,
        win_streak int, loss_streak int""",
        ("game_id", "team_id", "team_id_opp"),
        partition_by="season_year",
    )
    win_scores = _TableDescriptor(
        """game_id string, team_id bigint, team_id_opp bigint, game_date date, win int,
        probability double, prediction int""",
        ("game_id", "team_id", "team_id_opp"),
    )
    league_models = _TableDescriptor(
        "league_id string, train_rows bigint, intercept double, weights array<double>",
        ("league_id",),
    )
    predictions_today = _TableDescriptor(
        """league_id string, game_id string, date_used date, home_name string, away_name string,
        home_prob double, away_prob double, prediction string, confidence string""",
        ("league_id", "game_id"),
    )
    prediction_explanations = _TableDescriptor(
        """league_id string, board_date date, game_id string, home_team_id bigint,
        away_team_id bigint, probability double, base_probability double, feature string,
        feature_value double, contribution double, push_rank int, picked_team_id bigint""",
        ("league_id", "board_date", "game_id", "feature"),
    )

    # Maintained by streaming jobs
    live_games = _TableDescriptor(
        """league_id string, game_id string, game_date date, game_status_text string,
        home_team_id bigint, home_team_name string, visitor_team_id bigint,
        visitor_team_name string, home_team_score bigint, visitor_team_score bigint,
        last_updated timestamp""",
        ("league_id", "game_id"),
        bucket_by="league_id",
    )
    game_results = _TableDescriptor(
        """game_id string, game_date date, game_status_text string, home_team_id bigint,
        visitor_team_id bigint, home_team_score bigint, visitor_team_score bigint""",
        ("game_id",),
        dated_by=("game_date",),
    )
    pending_finals = _TableDescriptor(
        "game_id string, league_id string, game_date date",
        ("game_id",),
        bucket_by="game_id",
    )
    decoded_boxes = _TableDescriptor(
        f"""reply_id bigint, fetched_at timestamp,
        players array<struct<{_fields_ddl(layouts.TABULAR_PLAYER_FIELDS)}>>,
        teams array<struct<{_fields_ddl(layouts.TABULAR_TEAM_FIELDS)}>>""",
        ("reply_id",),
        dated_by=("fetched_at",),
    )
    archive_versions = _TableDescriptor(
        "game_id string, league_id string, game_date date, fetched_at timestamp, reply_id bigint",
        ("game_id",),
        bucket_by="game_id",
    )
    box_score_events = _TableDescriptor(
        "game_id string, kind string, event_id bigint, fetched_at timestamp",
        ("game_id", "kind", "event_id"),
        bucket_by="game_id",
    )
    box_score_delays = _TableDescriptor(
        """game_id string, final_at timestamp, box_at timestamp, lag_seconds bigint,
        failed_tries bigint, box_state string""",
        ("game_id",),
        bucket_by="game_id",
    )
    awaited_box_scores = _TableDescriptor(
        "game_id string, final_at timestamp, failed_tries bigint, box_state string",
        ("game_id",),
        bucket_by="game_id",
    )
    game_sightings = _TableDescriptor(
        "game_id string, poll_id bigint, fetched_at timestamp, status string, lead bigint",
        ("game_id", "poll_id"),
        bucket_by="game_id",
    )
    game_progress = _TableDescriptor(
        """game_id string, polls bigint, first_seen timestamp, last_seen timestamp,
        last_status string, lead_changes bigint, largest_lead bigint""",
        ("game_id",),
        bucket_by="game_id",
    )
    scoreboard_results = _TableDescriptor(
        """league_id string, game_id string, board_date date, home_team_id bigint,
        visitor_team_id bigint, home_team_score bigint, visitor_team_score bigint,
        fetched_at timestamp, poll_id bigint""",
        ("league_id", "game_id"),
        bucket_by="league_id",
    )
    live_standings = _TableDescriptor(
        """league_id string, team_id bigint, games bigint, wins bigint, losses bigint,
        points_for bigint, points_against bigint""",
        ("league_id", "team_id"),
        bucket_by="league_id",
    )
    newest_box_sides = _TableDescriptor(
        f"""game_id string, endpoint string, fetched_at timestamp, reply_id bigint,
        traditional {_sides_ddl(layouts.TEAM_STATISTICS)},
        advanced {_sides_ddl(layouts.ADVANCED_STATISTICS)}""",
        ("game_id", "endpoint"),
        bucket_by="game_id",
    )
    live_team_stats = _TableDescriptor(
        f"""game_id string, home int, team_id bigint, traditional_reply_id bigint,
        advanced_reply_id bigint, points bigint, rebounds_total bigint, assists bigint,
        {METRIC_COLUMNS}, fetched_at timestamp""",
        ("game_id", "home"),
        bucket_by="game_id",
    )
    live_team_form = _TableDescriptor(
        """team_id bigint, games int, first_game_date date, last_game_date date,
        last_game_id string, points_mean double, net_rating_mean double, pie_mean double,
        recent array<struct<game_date: date, game_id: string, points: double, net_rating: double,
                            pie: double>>""",
        ("team_id",),
        bucket_by="team_id",
    )
    reply_checks = _TableDescriptor(
        "reply_id bigint, endpoint string, window_start timestamp, invalid int, size int",
        ("reply_id",),
        dated_by=("window_start",),
    )
    feed_health = _TableDescriptor(
        """endpoint string, window_start timestamp, replies bigint, invalid_replies bigint,
        failure_rate double, body_bytes bigint""",
        ("endpoint", "window_start"),
        dated_by=("window_start",),
    )
    fixture_predictions = _TableDescriptor(
        """league_id string, board_date date, game_id string, poll_id bigint, home_team_id bigint,
        away_team_id bigint, home_probability double, picked_team_id bigint""",
        ("league_id", "board_date", "game_id"),
        bucket_by="league_id",
    )
    in_game_probabilities = _TableDescriptor(
        """poll_id bigint, game_id string, home_lead bigint, seconds_left int,
        home_probability double, fetched_at timestamp""",
        ("poll_id", "game_id"),
        dated_by=("fetched_at",),
    )

    # Load auditing: accepted records, quarantined records and failures
    accepted_replies = _TableDescriptor(
        LANDING_SCHEMAS["box_replies"], ("reply_id",), partition_by="endpoint"
    )
    quarantined_replies = _TableDescriptor(
        f"{LANDING_SCHEMAS['box_replies']}, reason string", ("reply_id",)
    )
    quarantined_log_rows = _TableDescriptor(
        f"{LANDING_SCHEMAS['game_log']}, reason string",
        ("game_id", "team_id", "fetched_at"),
    )
    failed_games = _TableDescriptor(
        "job string, season string, game_id string", ("job", "game_id")
    )
    unpaired_games = _TableDescriptor(
        "game_id string, team_rows bigint, problem string", ("game_id",)
    )
    run_log = _TableDescriptor(
        "run_id string, stage string, outcome string, detail string, ended_at timestamp",
        ("run_id", "stage", "ended_at"),
    )
