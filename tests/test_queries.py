"""Check that every query with reference SQL returns the same result as DuckDB."""

import pytest

from hoopline.operators import timeline
from hoopline.queries.catalog import all_queries
from tests.comparing import assert_same_table, run_queries, run_sql

QUERIES = all_queries()
# The daily run is compared with its reference SQL in test_daily.py.
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if query.sql and name != "full_daily_run"
]
ORDERED_QUERIES = [
    "season_form_last5",
    "basic_features",
    "advanced_features",
    "chronological_split",
    "calibration_folds",
    "baseline_evaluation",
    "margin_form_roc_curve",
    "consecutive_streaks",
    "rest_days_effect",
    "lineup_form_features",
    "box_score_corrections",
    "form_incremental_refresh",
    "stream_game_progress",
    "stream_late_boxscores",
]


@pytest.fixture(scope="module")
def on_sample(spark, data_dir):
    return run_queries(spark, QUERIES_WITH_SQL, data_dir)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    return run_queries(spark, QUERIES_WITH_SQL, odd_dir)


@pytest.fixture(scope="module")
def with_hot_keys_cut(spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(timeline, "MIN_SHARE_ROWS", 10)
        return run_queries(spark, ORDERED_QUERIES, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_sample_data(name, on_sample, data_dir):
    result = on_sample[name].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(QUERIES[name].sql, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_edge_cases(name, on_odd_rows, odd_dir):
    result = on_odd_rows[name].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(QUERIES[name].sql, odd_dir))


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_splitting_hot_keys_preserves_results(name, with_hot_keys_cut, odd_dir):
    assert_same_table(
        with_hot_keys_cut[name].result(), run_sql(QUERIES[name].sql, odd_dir)
    )
