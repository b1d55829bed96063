"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hoopline.defaults import CURRENT_SEASON
from hoopline.operators import timeline
from hoopline.operators.joins import semi_join, not_matching
from hoopline.operators.latest import latest_batch
from hoopline.plans import game_loads
from hoopline.plans.quarantine import validate_and_route_replies
from hoopline.queries import features, feeds, teams
from hoopline.sources import box_replies

# These settings make Spark treat a thousand rows like a table too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def skewed(spark):
    original_conf = {key: spark.conf.get(key) for key in LARGE_DATA_CONF}
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(0).alias("key")
    yield spark.range(20_000, numPartitions=8).select(
        "id", key, (F.col("id") % 2).alias("stamp")
    )
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    "join",
    [
        lambda df: semi_join(df, df.filter("id < 100"), ["key"]),
        lambda df: not_matching(df, df.filter("id < 100"), ["key"]),
        lambda df: latest_batch(df, "key", "stamp"),
    ],
    ids=["matching", "not_matching", "latest_batch"],
)
def test_hot_key_triggers_skew_join_optimization(skewed, plan_of, join):
    joined_df = join(skewed)
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        feeds.player_lines_unified,
        feeds.team_stats_from_replies,
        feeds.feed_schema_drift,
    ],
)
def test_bodies_are_parsed_once_and_endpoint_filter_is_pushed_down(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert plan.count("parseJson") == 1
    assert re.search(r"PushedFilters: .*In\(endpoint", plan)


def test_basic_features_use_one_pruned_scan_three_shuffles_and_no_python_udfs(
    spark, odd_dir, plan_of
):
    plan = plan_of(features.basic_features(spark, odd_dir))
    (read_schema,) = re.findall(r"ReadSchema: .*", plan)
    assert "offensive_rating" not in read_schema
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 3
    assert "Python" not in plan


def test_recent_games_are_limited_before_the_shuffle(spark, odd_dir, plan_of):
    assert "20, Partial" in plan_of(teams.team_last_games(spark, odd_dir))


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize("max_broadcast", [0, box_replies.MAX_BROADCAST_GAMES])
def test_season_loads_do_not_shuffle_raw_bodies(
    odd, warehouse, written_plans, monkeypatch, max_broadcast
):
    monkeypatch.setattr(box_replies, "MAX_BROADCAST_GAMES", max_broadcast)
    for load in (game_loads.backfill_season, game_loads.load_advanced):
        assert load(
            warehouse, odd.game_log, odd.read("box_replies"), CURRENT_SEASON
        ).loaded
    parsing_plans = [plan for plan in written_plans if "parseJson" in plan]
    assert len(parsing_plans) == 2 and not any(
        "hashpartitioning(request_key" in p for p in parsing_plans
    )


def test_validation_scans_and_parses_the_bodies_once(odd, warehouse, written_plans):
    validate_and_route_replies(warehouse, odd.read("box_replies"))
    assert "".join(written_plans).count("parseJson") == 1
    assert "".join(written_plans).count("box_replies.parquet") == 1


def test_statistics_are_flattened_without_python_udfs(spark, odd_dir, plan_of):
    assert "Python" not in plan_of(feeds.team_statistics_flatten(spark, odd_dir))


def test_matchups_are_built_once_when_hot_keys_are_split(
    spark, odd_dir, plan_of, written_plans, monkeypatch
):
    monkeypatch.setattr(timeline, "MIN_SHARE_ROWS", 10)
    plan = plan_of(features.advanced_features(spark, odd_dir))
    (matchup_plan,) = written_plans
    assert (
        "_lead_in" in plan
        and "explode(sides" not in plan
        and "explode(sides" in matchup_plan
    )
