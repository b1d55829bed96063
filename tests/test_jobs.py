"""Tests for batch job idempotency, recovery after interruption, and empty inputs."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hoopline.analytics.careers import compute_career_totals
from hoopline.defaults import AS_OF, CATCHUP_CUTOFF, CURRENT_SEASON, SEASONS
from hoopline.plans import careers, game_loads, modelling_tables
from hoopline.plans.quarantine import validate_and_route_replies
from hoopline.session import create_small_dataframe
from hoopline.sources import exports
from hoopline.sources.tables import Table
from hoopline.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, list_data_files, collect_sorted_rows
from tests.odd_league import BASE_TEAM_ID
from tests.stopping import stopped_before_writing

GAME_TABLES = ("team_games", "team_boxscores", "player_boxscores")


@pytest.fixture
def undisturbed(spark, tmp_path):
    """Return a separate warehouse for a baseline run with no interruptions or reruns."""
    return Warehouse(spark, str(tmp_path / "undisturbed"))


def assert_same_tables(actual, expected, table_names):
    for name in table_names:
        assert not getattr(expected, name).read().isEmpty()
        assert_same_rows(getattr(actual, name).read(), getattr(expected, name).read())


def test_backfill_recovers_from_interruption_and_records_skipped_data(
    odd, warehouse, undisturbed
):
    job_args = (odd.game_log, odd.box_replies, CURRENT_SEASON)
    game_loads.backfill_season(undisturbed, *job_args)
    with stopped_before_writing("team_boxscores"):
        game_loads.backfill_season(warehouse, *job_args)
    report = game_loads.backfill_season(warehouse, *job_args)

    error_tables = ("quarantined_log_rows", "quarantined_replies", "failed_games")
    assert_same_tables(warehouse, undisturbed, GAME_TABLES + error_tables)
    assert (
        warehouse.failed_games.read().count()
        == report.skipped
        == report.found - report.loaded
    )
    reasons = set(collect_sorted_rows(warehouse.quarantined_log_rows.read(), "reason"))
    assert reasons == {("missing_date",), ("unreadable_date",)}


def test_load_missing_games_recovers_from_interruption_and_rerun_is_noop(
    odd, warehouse, undisturbed
):
    job_args = (odd.game_log, odd.box_replies, CURRENT_SEASON, CATCHUP_CUTOFF)
    game_loads.import_stored_tables(undisturbed, odd)
    expected = game_loads.load_missing_games(undisturbed, *job_args)
    game_loads.import_stored_tables(warehouse, odd)
    with stopped_before_writing("player_boxscores"):
        game_loads.load_missing_games(warehouse, *job_args)
    assert_same_rows(warehouse.team_games.read(), odd.stored_team_games)

    assert (
        game_loads.load_missing_games(warehouse, *job_args).loaded
        == expected.loaded
        > 0
    )
    assert_same_tables(warehouse, undisturbed, GAME_TABLES)
    assert_same_rows(
        warehouse.team_games.read().join(expected.loaded_games, "game_id", "left_anti"),
        odd.stored_team_games,
    )
    files_before = list_data_files(warehouse.folder)
    rerun_report = game_loads.load_missing_games(warehouse, *job_args)
    assert (rerun_report.loaded, rerun_report.skipped) == (0, expected.skipped)
    assert list_data_files(warehouse.folder) == files_before


def test_advanced_load_applies_corrections_and_clears_stale_failures(
    odd, warehouse, undisturbed
):
    report = game_loads.load_advanced(
        undisturbed, odd.game_log, odd.box_replies, CURRENT_SEASON
    )
    for replies_df in (odd.box_replies.filter("reply_id < 400"), odd.box_replies):
        game_loads.load_advanced(warehouse, odd.game_log, replies_df, CURRENT_SEASON)
    tables = ("player_boxscores_adv", "team_boxscores_wide", "failed_games")
    assert_same_tables(warehouse, undisturbed, tables)
    teams_df = warehouse.team_boxscores_wide.read()
    assert teams_df.count() == 2 * report.loaded
    assert not teams_df.filter(F.col("statistics").contains('"paint"')).isEmpty()


def test_player_boxscore_deduplication_and_upsert_are_idempotent(odd, warehouse):
    stored_df = odd.stored_player_box
    warehouse.player_boxscores.overwrite(stored_df)
    report = game_loads.deduplicate_player_boxscores(warehouse)
    assert report.repeats == stored_df.count() - stored_df.distinct().count() > 0
    assert report.kept + report.repeats + report.superseded == stored_df.count()
    assert game_loads.deduplicate_player_boxscores(
        warehouse
    ) == game_loads.RepairReport(report.kept, 0, 0)

    game_loads.upsert_final_lines(warehouse, odd.box_replies)
    first_run_df = warehouse.player_boxscores.read().checkpoint()
    game_loads.upsert_final_lines(warehouse, odd.box_replies)
    assert_same_rows(warehouse.player_boxscores.read(), first_run_df)


def test_rebuild_fails_without_writing_when_a_season_is_empty(odd, warehouse):
    with pytest.raises(modelling_tables.EmptySeasonError, match="1990-91"):
        modelling_tables.rebuild_modelling_tables(
            warehouse, odd.game_log, odd.box_replies, ["1990-91", CURRENT_SEASON], AS_OF
        )
    assert not Path(warehouse.folder).exists()


def test_update_after_interruption_matches_full_rebuild_and_rerun_is_noop(
    odd, warehouse, undisturbed
):
    job_args = (odd.game_log, odd.box_replies, SEASONS[1:], AS_OF)
    modelling_tables.import_history(warehouse, odd.stored_team_stats)
    dataset_path = Path(warehouse.model_dataset.location.path)
    unaffected_files = set(dataset_path.glob("month=2021-*/*.parquet"))
    with stopped_before_writing("model_dataset"):
        modelling_tables.update(warehouse, *job_args)
    assert not modelling_tables.update(warehouse, *job_args).isEmpty()

    modelling_tables.import_history(undisturbed, warehouse.team_stats.read())
    assert_same_tables(warehouse, undisturbed, ["team_stats", "model_dataset"])
    assert unaffected_files and unaffected_files < list_data_files(dataset_path)
    files_before = list_data_files(warehouse.folder)
    assert modelling_tables.update(warehouse, *job_args).isEmpty()
    assert list_data_files(warehouse.folder) == files_before


def test_late_arriving_game_rewrites_only_affected_team_rows(
    odd, warehouse, undisturbed, monkeypatch
):
    job_args = (odd.box_replies, SEASONS, AS_OF)
    written_rows = []
    original_replace = Table.replace
    modelling_tables.rebuild_modelling_tables(undisturbed, odd.game_log, *job_args)
    dataset_df = undisturbed.model_dataset.read()
    late_game = (
        dataset_df.filter(f"season_year = 2025 AND team_id = {BASE_TEAM_ID}")
        .sort("game_date")
        .first()
    )
    modelling_tables.rebuild_modelling_tables(
        warehouse, odd.game_log.filter(f"game_id != '{late_game.game_id}'"), *job_args
    )

    def spy_replace(table, df, *args):
        written_rows.extend(df.collect() if table.spec.name == "model_dataset" else [])
        original_replace(table, df, *args)

    monkeypatch.setattr(Table, "replace", spy_replace)
    assert collect_sorted_rows(
        modelling_tables.update(warehouse, odd.game_log, *job_args)
    ) == [(late_game.game_id,)]
    assert {row.team_id for row in written_rows} == {
        BASE_TEAM_ID,
        late_game.team_id_opp,
    }
    assert 2 < len(written_rows) <= 12
    assert_same_tables(warehouse, undisturbed, ["team_stats", "model_dataset"])


def test_team_reload_recovers_from_interruption_and_records_skipped_games(
    odd, warehouse, undisturbed
):
    def reload(target):
        teams_df = game_loads.find_teams_missing_results(target).filter(
            f"team_id != {BASE_TEAM_ID}"
        )
        game_loads.reload_teams(
            target, odd.game_log, odd.box_replies, CURRENT_SEASON, teams_df
        )

    for target in (warehouse, undisturbed):
        game_loads.import_stored_tables(target, odd, only_latest=True)
    excluded_team_rows = collect_sorted_rows(
        warehouse.team_games.read().filter(f"team_id = {BASE_TEAM_ID}")
    )
    reload(undisturbed)
    with stopped_before_writing("team_boxscores"):
        reload(warehouse)
    reload(warehouse)
    assert_same_tables(warehouse, undisturbed, [*GAME_TABLES, "failed_games"])
    assert (
        collect_sorted_rows(
            warehouse.team_games.read().filter(f"team_id = {BASE_TEAM_ID}")
        )
        == excluded_team_rows
    )


def test_per_league_loads_match_full_load(odd, warehouse, undisturbed):
    def load(target, league):
        careers.refresh_careers(target, odd.roster, odd.career_lines, league)
        careers.export_profiles(target, odd.roster, odd.player_bios, league)

    load(undisturbed, None)
    load(warehouse, "001")
    with stopped_before_writing("skipped_profiles"):
        load(warehouse, "002")
    for league in ("002", "03"):
        load(warehouse, league)
    tables = ["player_career_season_stats", "player_career_totals", "skipped_profiles"]
    assert_same_tables(warehouse, undisturbed, tables)
    folders = (warehouse.folder, undisturbed.folder)
    assert_same_rows(*(exports.read_profiles(odd.spark, folder) for folder in folders))


def test_incremental_form_refresh_with_late_games_matches_full_build(
    odd, warehouse, undisturbed
):
    history_df = odd.stored_team_stats
    is_late = F.col("game_id").isin("0003", "0120", "0259")
    modelling_tables.build_form(undisturbed, history_df)
    modelling_tables.build_form(warehouse, history_df.filter(~is_late))
    for _ in range(2):
        affected_df = modelling_tables.refresh_form(
            warehouse, history_df.filter(is_late)
        )
        assert_same_tables(warehouse, undisturbed, ["matchup_form"])
    assert affected_df.count() < warehouse.matchup_form.read().count() / 2


def test_empty_feed_creates_career_tables_and_preserves_existing_data(odd, warehouse):
    careers.refresh_careers(warehouse, odd.roster, odd.career_lines.limit(0))
    assert (
        warehouse.player_career_totals.exists()
        and warehouse.player_career_season_stats.exists()
    )
    active_count = careers.refresh_careers(warehouse, odd.roster, odd.career_lines)
    assert active_count == odd.roster.filter("is_active").count()
    files_before = list_data_files(warehouse.folder)
    careers.refresh_careers(warehouse, odd.roster, odd.career_lines.limit(0))
    assert list_data_files(warehouse.folder) == files_before
    assert not warehouse.player_career_totals.read().isEmpty()


def test_career_totals_can_skip_total_lines(spark):
    lines_df = create_small_dataframe(
        spark,
        [
            (1, "Ada", team, gp, gp, 0, 0)
            for team, gp in [("NEW", 3), (None, 5), ("TOT", 8)]
        ],
        """player_id int, player_name string, team_abbreviation string, gp int, pts int, reb int,
        ast int""",
    )
    assert compute_career_totals(lines_df).first().games_played == 16
    assert (
        compute_career_totals(lines_df, skip_total_lines=True).first().games_played == 8
    )


def test_career_upsert_reconciles_totals_after_interruption(
    odd, warehouse, undisturbed
):
    is_first_batch = F.col("fetched_at") < date(2026, 3, 15)
    careers.upsert_careers(undisturbed, odd.career_lines)
    careers.upsert_careers(warehouse, odd.career_lines.filter(is_first_batch))
    with stopped_before_writing("career_line_totals"):
        careers.upsert_careers(warehouse, odd.career_lines.filter(~is_first_batch))
    careers.upsert_careers(warehouse, odd.career_lines.filter(~is_first_batch))
    assert_same_tables(warehouse, undisturbed, ["career_lines", "career_line_totals"])


def test_profile_export_overwrites_previous_export_with_standard_csv(
    spark, odd, warehouse
):
    for _ in range(2):
        careers.export_profiles(warehouse, odd.roster, odd.player_bios)
    records = []
    for path in Path(warehouse.folder, exports.PROFILE_FOLDER).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == list(exports.PROFILE_HEADERS.values())
        records += [(int(row[0]), row[1] or None) for row in rows]
    exported_df = exports.read_profiles(spark, warehouse.folder)
    assert sorted(records) == collect_sorted_rows(
        exported_df, "player_id", "player_name"
    )
    skipped_count = warehouse.skipped_profiles.read().count()
    assert len(records) + skipped_count == odd.roster.filter("is_active").count()


def test_archive_returns_every_reply_exactly_once(spark, odd, warehouse):
    replies_df = odd.read("box_replies")
    for batch_df in (
        replies_df.limit(0),
        replies_df.filter("reply_id < 300"),
        replies_df,
        replies_df,
    ):
        exports.append_to_archive(batch_df, warehouse.folder)
    archived_df = exports.read_archive(spark, warehouse.folder)
    assert_same_rows(archived_df.select(*replies_df.columns), replies_df.distinct())
    archive_path = Path(warehouse.folder, exports.ARCHIVE_FOLDER)
    assert list(archive_path.glob("feed=flat/fetch_date=2026-03-09/*.json"))


def test_validation_routes_every_reply_exactly_once(odd, warehouse):
    for replies_df in (odd.box_replies.filter("reply_id < 300"), odd.box_replies):
        validate_and_route_replies(warehouse, replies_df)
    quarantined_df = warehouse.quarantined_replies.read().drop("reason")
    assert_same_rows(
        warehouse.accepted_replies.read().unionByName(quarantined_df),
        odd.box_replies.distinct(),
    )
