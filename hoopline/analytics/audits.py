"""Key uniqueness and cross-table reconciliation checks for the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.latest import latest_loads

# Logical key of each landed table. It would be unique if every reload replaced the earlier rows.
EXPECTED_KEYS = {
    "stored_team_games": ("game_id", "team_id"),
    "stored_team_box": ("game_id", "team_id"),
    "stored_player_box": ("game_id", "player_id"),
    "stored_team_stats": ("game_id", "team_id"),
    "career_lines": ("player_id", "season_id"),
}
# Ingestion metadata. Rows that differ only in these columns do not conflict.
METADATA_COLUMNS = ("loaded_at", "fetched_at", "line_no")


def audit_key_uniqueness(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row of key counts, distinguishing harmless duplicates from conflicting rows."""
    versions_df = df.groupBy(*df.drop(*METADATA_COLUMNS).columns).count()
    key_counts_df = versions_df.groupBy(*key_columns).agg(
        F.sum("count").alias("rows"), F.count("*").alias("versions")
    )
    has_full_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
    return key_counts_df.agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(~has_full_key, F.col("rows"))).alias("null_key_rows"),
        F.count_if(has_full_key).alias("distinct_keys"),
        F.count_if(has_full_key & (F.col("rows") > 1)).alias("repeated_keys"),
        F.count_if(has_full_key & (F.col("versions") > 1)).alias("conflicting_keys"),
    ).fillna(0)


def reconcile_points(
    team_games: DataFrame, team_box: DataFrame, player_box: DataFrame
) -> DataFrame:
    """Return each game and team with missing or mismatched points across the three tables."""
    sources = {
        "log": latest_loads(team_games, "team_id", "pts"),
        "box": latest_loads(team_box, "team_id", "pts"),
        "player": latest_loads(player_box, "team_id", "pts", "player_id").drop(
            "player_id"
        ),
    }
    tagged_dfs = [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    totals_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("game_id", "team_id")
        .agg(
            *[
                F.expr(f"count_if(source = '{name}') AS {name}_rows")
                for name in sources
            ],
            *[
                F.expr(f"sum(if(source = '{name}', pts, NULL)) AS {name}_pts")
                for name in sources
            ],
        )
    )
    problem_expr = """CASE
        WHEN log_rows = 0 THEN 'no_log_row'
        WHEN box_rows = 0 THEN 'no_team_box'
        WHEN player_rows = 0 THEN 'no_player_lines'
        WHEN log_pts IS NULL OR box_pts IS NULL OR player_pts IS NULL THEN 'null_points'
        WHEN log_pts != box_pts OR box_pts != player_pts THEN 'points_differ'
        END AS problem"""
    return totals_df.selectExpr(
        "game_id", "team_id", "log_pts", "box_pts", "player_pts", problem_expr
    ).filter("problem IS NOT NULL")
