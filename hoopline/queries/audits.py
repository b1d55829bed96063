"""Data quality queries for the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hoopline.analytics.audits import (
    METADATA_COLUMNS,
    EXPECTED_KEYS,
    audit_key_uniqueness,
    reconcile_points,
)
from hoopline.queries import sql_parts as sql
from hoopline.sources.landed import LandingZone


def declared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting keys in each table that has an expected unique key."""
    landing = LandingZone(spark, data_dir)
    audits = [
        audit_key_uniqueness(landing.read(table_name), key).selectExpr(
            f"'{table_name}' AS table_name", "*"
        )
        for table_name, key in EXPECTED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, audits)


DECLARED_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
           coalesce(sum(copies) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
           count(*) FILTER (keyed) AS distinct_keys,
           count(*) FILTER (keyed AND copies > 1) AS repeated_keys,
           count(*) FILTER (keyed AND versions > 1) AS conflicting_keys
    FROM (SELECT {first_key} IS NOT NULL AND {second_key} IS NOT NULL AS keyed, count(*) AS copies,
                 count(DISTINCT content) AS versions
          FROM (SELECT COLUMNS(lambda c: c NOT IN {METADATA_COLUMNS}) FROM {table_name}) content
          GROUP BY {first_key}, {second_key})"""
    for table_name, (first_key, second_key) in EXPECTED_KEYS.items()
)


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games and teams with mismatched points or missing data across the three game tables."""
    landing = LandingZone(spark, data_dir)
    return reconcile_points(
        landing.stored_team_games, landing.stored_team_box, landing.stored_player_box
    )


BOX_SCORE_RECONCILIATION_SQL = f"""
SELECT game_id, team_id, l.pts AS log_pts, b.pts AS box_pts, p.pts AS player_pts,
       CASE WHEN l.loaded_at IS NULL THEN 'no_log_row' WHEN b.loaded_at IS NULL THEN 'no_team_box'
            WHEN p.lines IS NULL THEN 'no_player_lines'
            WHEN l.pts + b.pts + p.pts IS NULL THEN 'null_points'
            WHEN l.pts <> b.pts OR l.pts <> p.pts THEN 'points_differ' END AS problem
FROM {sql.select_latest_batch("stored_team_games")} l
FULL JOIN {sql.select_latest_batch("stored_team_box")} b USING (game_id, team_id)
FULL JOIN (SELECT game_id, team_id, count(*) AS lines, sum(pts)::BIGINT AS pts
           FROM {sql.select_latest_batch("stored_player_box")} GROUP BY ALL) p USING (game_id, team_id)
WHERE problem IS NOT NULL"""
