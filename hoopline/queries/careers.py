"""Queries for career statistics and player profiles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.analytics import careers
from hoopline.plans.careers import export_profiles, refresh_careers, upsert_careers
from hoopline.queries import sql_parts as sql
from hoopline.scratch import materialize
from hoopline.sources.exports import read_profiles
from hoopline.sources.landed import LandingZone
from hoopline.sources.people import get_active_season_stats
from hoopline.sources.warehouse import Warehouse

REFETCH_START = datetime(2026, 3, 18, 12, tzinfo=UTC)

_SEASON_LINES = rf"""(
    SELECT *, try_cast(regexp_extract(season_id, '\d{{4}}') AS INT) AS season_year
    FROM {sql.select_latest_batch("career_lines", "player_id", "fetched_at")} WHERE season_year IS NOT NULL)"""

_ACTIVE_BIOGRAPHIES = rf"""(
    SELECT *, regexp_full_match(trim(from_year, ' '), '\d{{1,4}}')
        AND regexp_full_match(trim(to_year, ' '), '\d{{1,4}}') AS has_years
    FROM roster LEFT JOIN {sql.select_latest_batch("player_bios", "player_id", "fetched_at")}
        ON player_id = person_id AND row_no = 0
    WHERE is_active)"""


def career_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active players' season stats with name, start year and normalized season label."""
    landing = LandingZone(spark, data_dir)
    id_columns = ("player_id", "line_no", "season_id", "player_name", "team_id")
    return get_active_season_stats(landing.roster, landing.career_lines).select(
        *id_columns, "gp", "pts", "reb", "ast", "season_year", "season_format"
    )


CAREER_SEASON_LINES_SQL = f"""
SELECT player_id, line_no, season_id, display_first_last AS player_name, team_id, gp, pts, reb, ast,
       season_year, season_year || '-' || right('0' || (season_year + 1), 2) AS season_format
FROM {_SEASON_LINES} JOIN roster ON person_id = player_id WHERE is_active"""


def career_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both career tables and return each active player's career totals."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    refresh_careers(warehouse, landing.roster, landing.career_lines)
    return warehouse.player_career_totals.read()


CAREER_STATS_REFRESH_SQL = f"""
SELECT player_id, player_name, coalesce(sum(gp), 0)::BIGINT AS games_played,
       {sql.expand_template("coalesce(sum(#), 0)::BIGINT AS #", ("pts", "reb", "ast"))},
       round_even(coalesce(sum(pts), 0)::DOUBLE / nullif(sum(gp), 0) * 100, 0) / 100 AS pts_per_game
FROM ({CAREER_SEASON_LINES_SQL}) GROUP BY player_id, player_name"""


def career_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert earlier then later career fetches; return each player's totals before and after."""
    career_lines = LandingZone(spark, data_dir).career_lines
    warehouse = Warehouse.fresh(spark)

    def read_totals(suffix: str) -> DataFrame:
        return warehouse.career_line_totals.read().selectExpr(
            "player_id", f"lines AS lines_{suffix}", f"pts AS pts_{suffix}"
        )

    upsert_careers(warehouse, career_lines.filter(F.col("fetched_at") < REFETCH_START))
    totals_before = materialize(read_totals("before"))
    refetched = upsert_careers(
        warehouse, career_lines.filter(F.col("fetched_at") >= REFETCH_START)
    )
    outcome = (
        F.when(F.col("lines_before").isNull(), "inserted")
        .when(F.col("refetched"), "replaced")
        .otherwise("kept")
    )
    return (
        read_totals("after")
        .join(totals_before, "player_id", "left")
        .join(refetched.withColumn("refetched", F.lit(True)), "player_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "player_id",
            "outcome",
            "lines_before",
            "lines_after",
            "pts_before",
            "pts_after",
        )
        .fillna(0)
    )


def _totals_sql(comparison: str) -> str:
    filtered_source = (
        f"career_lines WHERE epoch(fetched_at) {comparison} {REFETCH_START.timestamp()}"
    )
    return f"""(SELECT player_id, count(*) AS lines, sum(pts)::BIGINT AS pts
        FROM {sql.select_latest_batch(filtered_source, "player_id", "fetched_at")} GROUP BY player_id)"""


CAREER_LINES_UPSERT_SQL = f"""
SELECT player_id, CASE WHEN o.lines IS NULL THEN 'inserted' WHEN n.lines IS NULL THEN 'kept'
                       ELSE 'replaced' END AS outcome,
       coalesce(o.lines, 0) AS lines_before, coalesce(n.lines, o.lines) AS lines_after,
       coalesce(o.pts, 0) AS pts_before,
       coalesce(CASE WHEN n.lines IS NULL THEN o.pts ELSE n.pts END, 0) AS pts_after
FROM {_totals_sql("<")} o FULL JOIN {_totals_sql(">=")} n USING (player_id)"""


def career_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season and cumulative career stats without double-counting traded players' totals."""
    return careers.compute_career_progression(LandingZone(spark, data_dir).career_lines)


CAREER_PROGRESSION_SQL = f"""
WITH used AS (
    SELECT * FROM {_SEASON_LINES}
    QUALIFY rank() OVER (PARTITION BY player_id, season_year
        ORDER BY CASE WHEN team_abbreviation = 'TOT' THEN line_no END NULLS FIRST) = 1),
seasons AS (
    SELECT player_id, season_year, {sql.expand_template("coalesce(sum(#), 0)::BIGINT AS #", ("gp", "pts"))}
    FROM used GROUP BY player_id, season_year)
SELECT player_id, season_year, (row_number() OVER w)::INT AS season_no, gp, pts,
       pts / nullif(gp, 0) AS pts_per_game, (sum(gp) OVER w)::BIGINT AS career_gp,
       (sum(pts) OVER w)::BIGINT AS career_pts
FROM seasons WINDOW w AS (PARTITION BY player_id ORDER BY season_year)"""


def player_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles of active players as CSV, and read the export back."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    export_profiles(warehouse, landing.roster, landing.player_bios)
    return read_profiles(spark, warehouse.folder)


PLAYER_PROFILE_EXPORT_SQL = f"""
SELECT player_id, nullif(display_first_last, '') AS player_name, nullif(team_name, '') AS team_name,
       nullif(player_position, '') AS player_position, '''' || height AS height,
       nullif(weight, '') AS weight, nullif(country, '') AS country, nullif(birthdate, '') AS dob,
       nullif(draft_year, '') AS draft_class,
       try_cast(to_year AS INT) - try_cast(from_year AS INT) + 1 AS years_in_league
FROM {_ACTIVE_BIOGRAPHIES} WHERE has_years"""


def players_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active players the profile export skips, and why, so their bios can be refetched."""
    landing = LandingZone(spark, data_dir)
    return careers.find_players_without_profile(landing.roster, landing.player_bios)


PLAYERS_WITHOUT_PROFILE_SQL = f"""
SELECT person_id AS player_id, display_first_last AS player_name,
       CASE WHEN row_no IS NULL THEN 'no_biography' ELSE 'unreadable_years' END AS reason
FROM {_ACTIVE_BIOGRAPHIES} WHERE has_years IS NOT TRUE"""


def roster_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active players' mean height and weight by league and position."""
    landing = LandingZone(spark, data_dir)
    return careers.compute_size_by_position(landing.roster, landing.player_bios)


ROSTER_PROFILE_SUMMARY_SQL = rf"""
WITH sized AS (
    SELECT league_id, coalesce(nullif(lower(trim(player_position, ' ')), ''), 'unknown') AS role,
           CASE WHEN regexp_full_match(trim(height, ' '), '\d+-\d+')
                THEN split_part(height, '-', 1)::DOUBLE * 12 + split_part(height, '-', 2)::DOUBLE
           END AS inches,
           CASE WHEN regexp_full_match(trim(weight, ' '), '\d+(\.\d+)?') THEN weight::DOUBLE
           END AS pounds
    FROM {_ACTIVE_BIOGRAPHIES} WHERE row_no = 0)
SELECT league_id, role AS player_position, count(*) AS players, count(inches) AS heights,
       avg(inches) AS mean_height_inches, count(pounds) AS weights, avg(pounds) AS mean_weight
FROM sized GROUP BY league_id, role"""
