"""Test that streams match batch results regardless of order, batching, duplicates and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoopline.defaults import AS_OF
from hoopline.features.inputs import ServingForm
from hoopline.models.in_game import InGameModel, get_live_entries
from hoopline.queries import streams
from hoopline.sources.box_replies import is_valid, judged
from hoopline.sources.box_scores import NESTED_ENDPOINTS
from hoopline.sources.landed import LandingZone
from hoopline.sources.scoreboard import explode_games, is_final, get_upcoming_fixtures
from hoopline.streaming import finals, scoreboards, statistics
from hoopline.streaming.runner import await_all
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopped_before_writing

POLLS = "scoreboard_polls"
REPLIES = "box_replies"
TEAM_ROWS = "stored_team_stats"


@pytest.fixture
def deliver(spark, odd_dir, warehouse, tmp_path):
    """Run a job on out-of-order input in three overlapping batches, restarting it for each.

    The second run is interrupted just before it writes to ``target_table``.
    """
    landing = LandingZone(spark, str(tmp_path / "landing"))

    def write_batch(name, batch):
        table = pq.read_table(Path(odd_dir, f"{name}.parquet"))
        batch_size = table.num_rows // 3 + 1
        folder = Path(landing.folder, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.slice(batch * batch_size, batch_size + 20),
            folder / f"part-{batch}.parquet",
        )

    def run_in_batches(job, source_tables, target_table):
        def run_job():
            queries = job(warehouse, *[landing.stream(name) for name in source_tables])
            await_all(queries if isinstance(queries, list) else [queries])

        for batch in range(3):
            for name in source_tables:
                write_batch(name, batch)
            if batch == 1:
                with stopped_before_writing(target_table):
                    run_job()
            else:
                run_job()
        return getattr(warehouse, target_table).read()

    return run_in_batches


def test_live_games(deliver, odd_dir):
    actual_df = deliver(scoreboards.keep_live_games, [POLLS], "live_games")
    assert_matches_sql(actual_df, streams.LIVE_SCOREBOARD_SNAPSHOT_SQL, odd_dir)


def test_game_progress(deliver, odd_dir):
    actual_df = deliver(scoreboards.follow_games, [POLLS], "game_progress")
    assert_matches_sql(actual_df, streams.STREAM_GAME_PROGRESS_SQL, odd_dir)


def test_standings(deliver, odd_dir):
    actual_df = deliver(scoreboards.keep_standings, [POLLS], "live_standings")
    assert_matches_sql(actual_df, streams.STREAM_LIVE_STANDINGS_SQL, odd_dir)


def test_team_form(deliver, odd_dir):
    actual_df = deliver(statistics.keep_team_form, [TEAM_ROWS], "live_team_form")
    assert_matches_sql(actual_df.drop("recent"), streams.STREAM_TEAM_FORM_SQL, odd_dir)


def test_feed_health(deliver, odd_dir):
    actual_df = deliver(statistics.monitor_feeds, [REPLIES], "feed_health")
    assert_matches_sql(actual_df, streams.STREAM_FEED_HEALTH_SQL, odd_dir)


def test_upserts_team_stats_and_quarantines_invalid_responses(deliver, odd, warehouse):
    actual_df = deliver(statistics.keep_team_stats, [REPLIES], "live_team_stats").drop(
        "fetched_at"
    )
    assert_matches_sql(actual_df, streams.STREAM_TEAM_STATS_UPSERT_SQL, odd.folder)
    invalid_df = judged(odd.box_replies, NESTED_ENDPOINTS).filter(~is_valid())
    assert_same_rows(
        warehouse.quarantined_replies.read().select("reply_id", "body"),
        invalid_df.select("reply_id", "body").distinct(),
    )


def test_late_box_scores(deliver, odd_dir, warehouse):
    pending_df = deliver(
        finals.track_late_box_scores, [POLLS, REPLIES], "awaited_box_scores"
    )
    delays_df = warehouse.box_score_delays.read()
    assert_matches_sql(delays_df, streams.STREAM_LATE_BOXSCORES_SQL, odd_dir)
    assert_same_rows(
        pending_df, delays_df.filter("box_state != 'ready'").select(*pending_df.columns)
    )


def test_archive_finals_keeps_tables_consistent(deliver, odd, warehouse):
    deliver(finals.archive_finals, [POLLS, REPLIES], "player_boxscores")
    expected_sql = f"({streams.FINAL_GAMES_ARCHIVE_SQL})"
    results_df = warehouse.game_results.read()
    assert_matches_sql(
        results_df,
        f"SELECT * EXCLUDE (player_lines, team_lines) FROM {expected_sql}",
        odd.folder,
    )
    for table, count_col in [
        ("player_boxscores", "player_lines"),
        ("team_boxscores", "team_lines"),
    ]:
        assert_matches_sql(
            getattr(warehouse, table).read().groupBy("game_id").count(),
            f"SELECT game_id, {count_col} AS count FROM {expected_sql} WHERE {count_col} > 0",
            odd.folder,
        )
    finished_df = (
        explode_games(odd.scoreboard_polls).filter(is_final()).select("game_id")
    )
    assert_same_rows(
        warehouse.pending_finals.read().select("game_id"),
        finished_df.subtract(results_df.select("game_id")),
    )
    live_df = warehouse.live_games.read()
    assert_matches_sql(live_df, streams.LIVE_SCOREBOARD_SNAPSHOT_SQL, odd.folder)
    checkpoint_dir = Path(warehouse.stream_folder, "archive_versions")
    assert checkpoint_dir.exists() and not (checkpoint_dir / "state").exists()


def test_in_game_probabilities(spark, deliver, odd, warehouse):
    model = InGameModel((0.1, 0.0, 0.2))
    model_dir = warehouse.model_folder("test")
    model.save(spark, model_dir)

    def start_scoring(target_warehouse, polls_df):
        return scoreboards.score_games_in_progress(
            target_warehouse, polls_df, model_dir
        )

    actual_df = deliver(start_scoring, [POLLS], "in_game_probabilities")
    live_df = get_live_entries(odd.scoreboard_polls.distinct())
    expected_df = live_df.withColumn("home_probability", model.home_probability())
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
