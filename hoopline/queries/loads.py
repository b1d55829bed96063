"""Queries that run a load job and return its output."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.defaults import AS_OF, CATCHUP_CUTOFF, CURRENT_SEASON, SEASONS
from hoopline.functions.numbers import sum_or_zero
from hoopline.operators.latest import latest_loads
from hoopline.operators.matchups import MATCHUP_KEY
from hoopline.plans import careers, game_loads, modelling_tables
from hoopline.plans.all_statistics import rebuild_all_statistics
from hoopline.queries import sql_parts as sql
from hoopline.schemas import COUNTS
from hoopline.session import run_concurrently
from hoopline.sources.exports import read_profiles
from hoopline.sources.landed import LandingZone
from hoopline.sources.people import rename_roster_columns
from hoopline.sources.warehouse import Warehouse

STALE_SINCE = datetime(2026, 3, 12, tzinfo=UTC)

_DATASET_KEY = (*MATCHUP_KEY, "season_year", "game_date", "home")
_DATASET_RESULT_COLUMNS = ("win", "point_diff", *(f"{name}_rolling" for name in COUNTS))


def _join_log_with_box_totals(warehouse: Warehouse) -> DataFrame:
    """Left join ``team_games`` to the team and player box score totals by game and team."""
    join_keys = ["game_id", "team_id"]
    team_totals = warehouse.team_boxscores.read().selectExpr(
        *join_keys, "pts AS box_pts"
    )
    player_totals = (
        warehouse.player_boxscores.read()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("player_lines"), F.sum("pts").alias("player_pts"))
    )
    return (
        warehouse.team_games.read()
        .drop("loaded_at", "league_id")
        .join(team_totals, join_keys, "left")
        .join(player_totals, join_keys, "left")
        .fillna(0, ["player_lines", "player_pts"])
    )


def _log_with_box_totals_sql(condition: str) -> str:
    return f"""
    WITH {sql.CURRENT_LOG}, {sql.REPLIES}, {sql.LINES}
    SELECT l.game_id, l.team_id, game_date, l.team_name, matchup, wl, l.pts, t.pts AS box_pts,
           count(player_id) AS player_lines, coalesce(sum(p.pts), 0)::BIGINT AS player_pts
    FROM current_log l
    LEFT JOIN newest r ON r.game_id = l.game_id AND endpoint = 'tabular'
    LEFT JOIN team_lines t ON t.reply_id = r.reply_id AND t.team_id = l.team_id
    LEFT JOIN player_lines p ON p.reply_id = r.reply_id AND p.team_id = l.team_id
    WHERE season = {sql.SEASON} AND {condition} GROUP BY ALL"""


def _flag_matching_rows(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    return df.join(
        keys.withColumn(flag_column, F.lit(True)), keys.columns, "left"
    ).fillna(False, [flag_column])


def season_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current season into empty game tables and return one row per game and team."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    game_loads.backfill_season(
        warehouse, landing.game_log, landing.box_replies, CURRENT_SEASON
    )
    return _join_log_with_box_totals(warehouse)


SEASON_BACKFILL_SQL = _log_with_box_totals_sql("true")


def boxscore_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recent missing games into copies of the stored game tables.

    Return one row per newly loaded game and team.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    game_loads.import_stored_tables(warehouse, landing)
    report = game_loads.load_missing_games(
        warehouse, landing.game_log, landing.box_replies, CURRENT_SEASON, CATCHUP_CUTOFF
    )
    return _join_log_with_box_totals(warehouse).join(
        report.loaded_games, "game_id", "left_semi"
    )


BOXSCORE_CATCHUP_SQL = _log_with_box_totals_sql(
    f"""game_date >= DATE '{CATCHUP_CUTOFF}' AND r.reply_id IS NOT NULL
    AND l.game_id NOT IN (SELECT game_id FROM stored_team_games)"""
)


def player_advanced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current season's wide tables and return traditional and advanced player stats."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    game_loads.load_advanced(
        warehouse, landing.game_log, landing.box_replies, CURRENT_SEASON
    )
    return warehouse.player_boxscores_adv.read().drop("season")


PLAYER_ADVANCED_LOAD_SQL = f"""
WITH {sql.REPLIES}, {sql.LINES},
people AS (SELECT game_id, p.* FROM nested_players p JOIN newest USING (reply_id))
SELECT t.game_id, t.player_id, t.team_id, t.home, t.item ->> 'firstName' AS first_name,
       t.item ->> 'familyName' AS family_name, t.stat ->> 'minutes' AS statistics_minutes,
       {sql.extract_bigint("t.stat", "points")} AS statistics_points,
       {sql.extract_bigint("t.stat", "reboundsTotal")} AS statistics_rebounds_total,
       {sql.extract_bigint("t.stat", "assists")} AS statistics_assists,
       {sql.extract_bigint("t.stat", "steals")} AS statistics_steals,
       {sql.extract_bigint("t.stat", "blocks")} AS statistics_blocks,
       {sql.extract_bigint("t.stat", "turnovers")} AS statistics_turnovers,
       a.stat ->> 'minutes' AS statistics_adv_minutes, {sql.extract_metrics("a.stat", "statistics_adv_")}
FROM people t LEFT JOIN people a
    ON a.endpoint = 'advanced' AND a.game_id = t.game_id AND a.player_id = t.player_id
WHERE t.endpoint = 'traditional'
  AND t.game_id IN (SELECT game_id FROM game_log WHERE season = {sql.SEASON})"""


def player_box_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert player lines from flat replies, replacing whole games, and return the full table."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.player_boxscores.overwrite(latest_loads(landing.stored_player_box))
    upserted_games = game_loads.upsert_final_lines(warehouse, landing.box_replies)
    player_lines = warehouse.player_boxscores.read().drop(
        "loaded_at", "league_id", "game_date", "fg_pct"
    )
    return _flag_matching_rows(player_lines, upserted_games, "replaced").selectExpr(
        *player_lines.columns, "if(replaced, 'reply', 'stored') AS origin"
    )


PLAYER_BOX_UPSERT_SQL = f"""
WITH {sql.REPLIES}, {sql.LINES}, incoming AS (SELECT * FROM newest WHERE endpoint = 'flat')
SELECT game_id, l.* EXCLUDE (reply_id, fg_pct), 'reply' AS origin
FROM incoming JOIN player_lines l USING (reply_id)
UNION ALL
SELECT * EXCLUDE (loaded_at, league_id, game_date, fg_pct), 'stored'
FROM {sql.select_latest_batch("stored_player_box")} WHERE game_id NOT IN (SELECT game_id FROM incoming)"""


def player_box_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the stored player table, keeping the latest load of each game."""
    warehouse = Warehouse.fresh(spark)
    warehouse.player_boxscores.overwrite(LandingZone(spark, data_dir).stored_player_box)
    game_loads.deduplicate_player_boxscores(warehouse)
    return warehouse.player_boxscores.read()


PLAYER_BOX_DEDUPLICATE_SQL = (
    f"SELECT * FROM {sql.select_latest_batch('stored_player_box')}"
)

_REBUILD_STATISTICS = (*COUNTS, "net_rating", "pie")


def model_dataset_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both modelling tables from raw replies.

    Return one row per game and team, with opponent stats, the label and rolling form.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    modelling_tables.rebuild_modelling_tables(
        warehouse, landing.game_log, landing.box_replies, SEASONS, AS_OF
    )
    return warehouse.model_dataset.read().select(
        *_DATASET_KEY,
        *_REBUILD_STATISTICS,
        *[f"{name}_opp" for name in _REBUILD_STATISTICS],
        *_DATASET_RESULT_COLUMNS,
    )


MODEL_DATASET_REBUILD_SQL = f"""
WITH {sql.LANDED_STATS},
dataset AS (SELECT *, {sql.season_form()} FROM {sql.select_matchups("landed_stats")})
SELECT {sql.expand_template("#", _DATASET_KEY)}, {sql.expand_template("coalesce(#, 0) AS #", _REBUILD_STATISTICS)},
       {sql.expand_template("coalesce(#_opp, 0) AS #_opp", _REBUILD_STATISTICS)},
       {sql.expand_template("coalesce(#, 0) AS #", _DATASET_RESULT_COLUMNS)}
FROM dataset"""


def model_dataset_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the modelling tables from stored history, add new games and return the full dataset."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    modelling_tables.import_history(warehouse, landing.stored_team_stats)
    new_games = modelling_tables.update(
        warehouse, landing.game_log, landing.box_replies, SEASONS, AS_OF
    )
    dataset = warehouse.model_dataset.read().select(
        *_DATASET_KEY, "points", "points_opp", "net_rating", *_DATASET_RESULT_COLUMNS
    )
    return _flag_matching_rows(dataset, new_games, "is_new")


MODEL_DATASET_UPDATE_SQL = f"""
WITH {sql.LANDED_STATS}, {sql.MATCHUPS},
added AS (SELECT * FROM landed_stats WHERE game_id NOT IN (SELECT game_id FROM matchups)),
merged AS (
    SELECT *, true AS is_new FROM added
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM stats WHERE game_id NOT IN (SELECT game_id FROM added)),
dataset AS (SELECT *, {sql.season_form()} FROM {sql.select_matchups("merged")})
SELECT {sql.expand_template("#", _DATASET_KEY)}, coalesce(points, 0) AS points,
       coalesce(points_opp, 0) AS points_opp, {sql.zero_if_missing("net_rating")} AS net_rating,
       {sql.expand_template("coalesce(#, 0) AS #", _DATASET_RESULT_COLUMNS)}, is_new
FROM dataset"""


def form_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new games into the stored 20-game rolling form and return only the affected rows."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    stored_stats = landing.stored_team_stats
    modelling_tables.build_form(warehouse, stored_stats)
    new_stats = modelling_tables.get_new_team_stats(
        landing.game_log, landing.box_replies, stored_stats, SEASONS, AS_OF
    )
    affected_rows = modelling_tables.refresh_form(warehouse, new_stats)
    form_columns = ("points_rolling", "pie_rolling", "win_streak", "loss_streak")
    return affected_rows.select(*MATCHUP_KEY, "game_date", "is_new", *form_columns)


FORM_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.LANDED_STATS},
merged AS (
    SELECT DISTINCT *, false AS is_new FROM stored_team_stats
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM landed_stats
    WHERE game_id NOT IN (SELECT game_id FROM stored_team_stats))
SELECT {sql.KEY}, game_date, is_new, avg(coalesce(points, 0)) OVER w AS points_rolling,
       avg({sql.zero_if_missing("pie")}) OVER w AS pie_rolling,
       coalesce(sum(win) OVER w, 0)::INT AS win_streak,
       coalesce(sum(1 - win) OVER w, 0)::INT AS loss_streak
FROM {sql.select_matchups("merged")} WINDOW w AS {sql.preceding_window("team_id", 20)}
QUALIFY is_new OR bool_or(is_new) OVER w"""


def all_statistics_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build modelling tables from all numeric team statistics.

    Return the values and rolling form per game, team and statistic.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    rebuild_all_statistics(
        warehouse, landing.game_log, landing.box_replies, SEASONS, AS_OF
    )
    value_columns = (
        "stat_value",
        "stat_value_opp",
        "form_team",
        "form_opp",
        "form_diff",
        "form_ratio",
    )
    dataset = warehouse.model_dataset_all.read()
    return dataset.select(
        *MATCHUP_KEY, "game_date", "endpoint", "statistic", *value_columns
    )


ALL_STATISTICS_DATASET_SQL = f"""
WITH RECURSIVE {sql.LANDED_STATS}, {sql.TEAM_LEAVES},
pairs AS (FROM {sql.select_matchups("landed_stats")}),
carried AS (
    SELECT DISTINCT endpoint, statistic FROM leaves SEMI JOIN pairs USING (game_id)
    WHERE number_value IS NOT NULL),
form AS (
    SELECT *, avg(stat_value) OVER {sql.preceding_window("team_id, endpoint, statistic", 20)} AS own,
           avg(stat_value) OVER {sql.preceding_window("team_id_opp, endpoint, statistic", 20)} AS conceded
    FROM (SELECT {sql.KEY}, game_date, endpoint, statistic, coalesce(number_value, 0) AS stat_value
          FROM (FROM pairs, carried) LEFT JOIN leaves USING (game_id, home, endpoint, statistic)))
SELECT a.* EXCLUDE (own, conceded), b.stat_value AS stat_value_opp, coalesce(a.own, 0) AS form_team,
       coalesce(a.conceded, 0) AS form_opp, coalesce(a.own - a.conceded, 0) AS form_diff,
       coalesce(a.own / nullif(a.conceded + 0.00001, 0), 0) AS form_ratio
FROM form a JOIN form b USING (game_id, endpoint, statistic) WHERE b.team_id = a.team_id_opp"""


def team_games_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload teams whose stored games are missing a result and return all ``team_games`` rows."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    game_loads.import_stored_tables(warehouse, landing, only_latest=True)
    teams_to_reload = game_loads.find_teams_missing_results(warehouse)
    feeds = (landing.game_log, landing.box_replies)
    reloaded_rows = game_loads.reload_teams(
        warehouse, *feeds, CURRENT_SEASON, teams_to_reload
    )
    join_keys = ["game_id", "team_id"]
    return _flag_matching_rows(
        _join_log_with_box_totals(warehouse),
        reloaded_rows.select(*join_keys),
        "reloaded",
    ).select(
        *join_keys,
        "game_date",
        "wl",
        "pts",
        "reloaded",
        "box_pts",
        "player_lines",
        "player_pts",
    )


TEAM_GAMES_REPAIR_SQL = f"""
WITH {sql.CURRENT_LOG}, {sql.REPLIES}, {sql.LINES},
stored AS (SELECT game_id, team_id, game_date, wl, pts FROM {sql.select_latest_batch("stored_team_games")}),
logged AS (
    SELECT game_id, team_id, game_date, wl, pts FROM current_log
    WHERE season = {sql.SEASON} AND team_id IN (SELECT team_id FROM stored WHERE wl IS NULL)),
boxes AS (FROM newest SEMI JOIN logged USING (game_id) WHERE endpoint = 'tabular'),
teams AS (
    SELECT game_id, team_id, pts FROM boxes JOIN team_lines USING (reply_id) UNION ALL
    SELECT game_id, team_id, pts FROM {sql.select_latest_batch("stored_team_box")}
    ANTI JOIN boxes USING (game_id)),
players AS (
    SELECT game_id, team_id, pts FROM boxes JOIN player_lines USING (reply_id) UNION ALL
    SELECT game_id, team_id, pts FROM {sql.select_latest_batch("stored_player_box")}
    ANTI JOIN boxes USING (game_id))
SELECT g.*, t.pts AS box_pts, count(p.game_id) AS player_lines,
       coalesce(sum(p.pts), 0)::BIGINT AS player_pts
FROM (SELECT *, true AS reloaded FROM logged UNION ALL
      SELECT *, false FROM stored ANTI JOIN logged USING (game_id, team_id)) g
LEFT JOIN teams t USING (game_id, team_id) LEFT JOIN players p USING (game_id, team_id)
GROUP BY ALL"""


def league_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the tables with stale data, then reload the league with the most active players.

    Return the row count and total points per table and league.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    roster = landing.roster
    feeds = [
        landing.game_log,
        landing.box_replies,
        landing.career_lines,
        landing.player_bios,
    ]

    def run_loads(
        game_log, replies, career_lines, bios, league_id: str | None = None
    ) -> None:
        load_jobs = [
            partial(
                game_loads.load_advanced,
                warehouse,
                game_log,
                replies,
                CURRENT_SEASON,
                league_id,
            ),
            partial(
                careers.refresh_careers, warehouse, roster, career_lines, league_id
            ),
            partial(careers.export_profiles, warehouse, roster, bios, league_id),
        ]
        run_concurrently(spark, load_jobs)

    run_loads(*[feed.filter(F.col("fetched_at") < STALE_SINCE) for feed in feeds])
    active_counts = roster.groupBy("league_id").agg(
        F.count_if("is_active").alias("active")
    )
    (largest_league_id,) = active_counts.selectExpr(
        "min_by(league_id, (-active, league_id))"
    ).first()
    if largest_league_id is not None:
        run_loads(*feeds, largest_league_id)

    games = game_loads.get_season_games(landing.game_log, CURRENT_SEASON)
    players = rename_roster_columns(roster)
    table_specs = {
        "player_boxscores_adv": (games, "statistics_points"),
        "team_boxscores_wide": (games, "points"),
        "player_career_season_stats": (players, "pts"),
        "player_career_totals": (players, "pts"),
        "player_profiles": (players, "0"),
    }

    def read_points_with_league(
        name: str, league_lookup: DataFrame, points_expr: str
    ) -> DataFrame:
        table = getattr(warehouse, name, None)
        df = table.read() if table else read_profiles(spark, warehouse.folder)
        return df.join(league_lookup, league_lookup.columns[0]).selectExpr(
            f"'{name}' AS table_name", "league_id", f"{points_expr} AS pts"
        )

    return (
        reduce(
            DataFrame.unionByName,
            [
                read_points_with_league(name, *spec)
                for name, spec in table_specs.items()
            ],
        )
        .groupBy(
            "table_name",
            "league_id",
            F.col("league_id").eqNullSafe(largest_league_id).alias("reloaded"),
        )
        .agg(F.count("*").alias("row_count"), sum_or_zero("pts").alias("pts"))
    )


def _loaded_by_league_sql(condition: str) -> str:
    """Build SQL for the three load jobs' output, with the feeds filtered by ``condition``.

    Each row holds its table name, league and points.
    """
    feeds = ("game_log", "box_replies", "career_lines", "player_bios")
    return rf"""(
    WITH {sql.expand_template(f"# AS (FROM main.# WHERE {condition})", feeds)}, {sql.REPLIES}, {sql.LINES},
    boxes AS (
        FROM newest JOIN leagues USING (game_id) WHERE endpoint = 'traditional'
        AND game_id IN (SELECT game_id FROM game_log WHERE season = {sql.SEASON})),
    seasons AS (
        FROM {sql.select_latest_batch("career_lines", "player_id", "fetched_at")} JOIN active USING (player_id)
        WHERE regexp_matches(season_id, '\d{{4}}'))
    SELECT 'player_boxscores_adv' AS table_name, league_id, {sql.extract_bigint("stat", "points")} AS pts
    FROM boxes JOIN nested_players USING (reply_id)
    UNION ALL SELECT 'team_boxscores_wide', league_id, {sql.extract_bigint("stat", "points")}
    FROM boxes JOIN sides USING (reply_id)
    UNION ALL SELECT 'player_career_season_stats', league_id, pts FROM seasons
    UNION ALL SELECT 'player_career_totals', league_id, sum(pts)
    FROM seasons GROUP BY league_id, player_id
    UNION ALL SELECT 'player_profiles', league_id, 0
    FROM {sql.select_latest_batch("player_bios", "player_id", "fetched_at")} JOIN active USING (player_id)
    WHERE row_no = 0 AND regexp_full_match(from_year, ' *\d{{1,4}} *')
        AND regexp_full_match(to_year, ' *\d{{1,4}} *'))"""


LEAGUE_RELOAD_SQL = f"""
WITH leagues AS (
    SELECT game_id, min(league_id) AS league_id FROM game_log WHERE season = {sql.SEASON}
    GROUP BY game_id),
active AS (SELECT person_id AS player_id, league_id FROM roster WHERE is_active),
chosen AS (SELECT league_id FROM active GROUP BY league_id ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT table_name, league_id, reloaded, count(*) AS row_count, coalesce(sum(pts), 0)::BIGINT AS pts
FROM (SELECT *, true AS reloaded FROM {_loaded_by_league_sql("true")}
      SEMI JOIN chosen USING (league_id)
      UNION ALL
      SELECT *, false FROM {_loaded_by_league_sql(f"fetched_at < '{STALE_SINCE.date()}'")}
      ANTI JOIN chosen USING (league_id))
GROUP BY ALL"""
