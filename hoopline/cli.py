"""Command-line interface: ``python -m hoopline <command> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import SparkSession

from hoopline import defaults
from hoopline.features.inputs import build_model_inputs
from hoopline.models.in_game import InGameModel
from hoopline.models.win_model import (
    BASIC_BOOSTING,
    CALIBRATED_BOOSTING,
    Boosting,
    WinModel,
)
from hoopline.plans import careers, game_loads, modelling_tables, predictions
from hoopline.plans.all_statistics import rebuild_all_statistics
from hoopline.plans.daily import STAGES, DailySettings, PipelineStages, run_daily
from hoopline.plans.quarantine import validate_and_route_replies
from hoopline.plans.raw_landing import FeedLanding
from hoopline.queries.catalog import all_queries
from hoopline.scratch import tidying_up
from hoopline.session import build_session, create_small_dataframe
from hoopline.sources.exports import append_to_archive
from hoopline.sources.landed import LandingZone
from hoopline.sources.tables import BUCKETS
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming import finals, scoreboards, statistics
from hoopline.streaming.runner import await_all


class Commands(PipelineStages):
    """CLI commands for the daily pipeline stages, standalone batch jobs and streaming jobs."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        boosting_overrides = {
            field.name: value
            for field in fields(Boosting)
            if (value := getattr(options, field.name)) is not None
        }
        settings = DailySettings(
            seasons=tuple(options.seasons),
            cutoff=options.cutoff,
            as_of=options.as_of,
            basic_boosting=replace(BASIC_BOOSTING, **boosting_overrides),
            calibrated_boosting=replace(CALIBRATED_BOOSTING, **boosting_overrides),
            saved_model=options.model,
            label=options.label,
        )
        landing = LandingZone(spark, options.input)
        warehouse = Warehouse(spark, options.output, options.buckets)
        super().__init__(landing, warehouse, settings, options.every, options.league)
        self._teams = options.teams
        self._statistics = options.statistics

    def _model_folder(self, name: str) -> str:
        return self.settings.saved_model or self.warehouse.model_folder(name)

    def daily(self) -> None:
        """Run all stages in order, resuming an incomplete run if there is one."""
        paths = (self.landing.folder, self.warehouse.folder)
        counts_df = run_daily(
            self.warehouse.spark, *paths, self.settings, self.warehouse.buckets
        )
        counts_df.show(truncate=False)

    def land_raw_feeds(self) -> None:
        """Parse feed_replies into the landing tables that the other commands read."""
        FeedLanding(self.warehouse.spark, self.warehouse.folder).land(
            self.landing.feed_replies
        )

    def reload_teams(self) -> None:
        """Reload the season's games for --teams (default: teams with missing results)."""
        teams_df = game_loads.find_teams_missing_results(self.warehouse)
        if self._teams:
            teams_df = create_small_dataframe(
                self.warehouse.spark, zip(self._teams), "team_id bigint"
            )
        game_loads.reload_teams(*self._game_feeds(), self.season, teams_df)

    def all_statistics_rebuild(self) -> None:
        """Rebuild the modelling tables for --statistics (default: all statistics in the feed)."""
        scope = (self.settings.seasons, self.settings.as_of, self._statistics)
        rebuild_all_statistics(*self._game_feeds(), *scope)

    def train_on_statistics(self) -> None:
        """Train, evaluate and save a win model using rolling features of --statistics."""
        if not self._statistics:
            raise SystemExit("name the model's inputs with --statistics")
        predictions.train_on_statistics(
            self.warehouse,
            self._statistics,
            self._model_folder(predictions.CUSTOM_MODEL),
            self.settings.basic_boosting,
        )

    def explain_predictions(self) -> None:
        """Explain a saved model's predictions for upcoming fixtures, without retraining."""
        predictions.explain_fixtures(
            self.warehouse,
            self.warehouse.team_stats.read(),
            self.landing.scoreboard_polls,
            self.settings.as_of,
            self._model_folder(predictions.CALIBRATED_MODEL),
        )

    def in_game_model_train(self) -> None:
        """Train the in-game win probability model on lead and clock data from completed games."""
        model = InGameModel.fit(self.landing.scoreboard_polls)
        model.save(self.warehouse.spark, self._model_folder(predictions.IN_GAME_MODEL))

    def stream_in_game_probabilities(self) -> None:
        """Publish the home team's win probability for each poll of a game in progress."""
        inputs = (self.poll_stream, self._model_folder(predictions.IN_GAME_MODEL))
        await_all(
            [scoreboards.score_games_in_progress(self.warehouse, *inputs, self.every)]
        )

    def import_stored(self) -> None:
        """Bootstrap the game and modelling tables from the stored_* input tables."""
        game_loads.import_stored_tables(self.warehouse, self.landing)
        modelling_tables.import_history(self.warehouse, self.landing.stored_team_stats)

    def export_profiles(self) -> None:
        """Export active player profiles to CSV."""
        feeds = (self.landing.roster, self.landing.player_bios)
        careers.export_profiles(self.warehouse, *feeds, self.league)

    def upsert_careers(self) -> None:
        """Upsert career records for the fetched players."""
        careers.upsert_careers(self.warehouse, self.landing.career_lines)

    def upsert_final_lines(self) -> None:
        """Upsert player stat lines from final box scores in the flat format."""
        game_loads.upsert_final_lines(self.warehouse, self.landing.box_replies)

    def repair_player_lines(self) -> None:
        """Deduplicate player_boxscores, keeping the latest load for each game."""
        game_loads.deduplicate_player_boxscores(self.warehouse)

    def refresh_form(self) -> None:
        """Refresh matchup_form with new games from team_stats."""
        existing_df = self.warehouse.matchup_form.read()
        new_games_df = self.warehouse.team_stats.read().join(
            existing_df, "game_id", "left_anti"
        )
        modelling_tables.refresh_form(self.warehouse, new_games_df)

    def validate_replies(self) -> None:
        """Validate box score responses and route them to the accepted or quarantine table."""
        validate_and_route_replies(self.warehouse, self.landing.box_replies)

    def archive_replies(self) -> None:
        """Append new responses to the JSON Lines archive."""
        append_to_archive(self.landing.read("box_replies"), self.warehouse.folder)

    def score_history(self) -> None:
        """Score all of team_stats with a saved model, without retraining."""
        model = WinModel.load(
            self.warehouse.spark, self._model_folder(predictions.BASIC_MODEL)
        )
        inputs_df = build_model_inputs(model.features, self.warehouse.team_stats.read())
        predictions.score_history(self.warehouse, inputs_df, model)

    def stream_game_progress(self) -> None:
        """Track each game's status and lead from the scoreboard poll stream."""
        await_all(
            [scoreboards.follow_games(self.warehouse, self.poll_stream, self.every)]
        )

    def stream_standings(self) -> None:
        """Update standings from final scores in the scoreboard poll stream."""
        await_all(
            [scoreboards.keep_standings(self.warehouse, self.poll_stream, self.every)]
        )

    def stream_fixture_scores(self) -> None:
        """Score fixtures with a saved model as they appear on the scoreboard."""
        query = scoreboards.score_fixtures(
            self.warehouse,
            self.poll_stream,
            self.warehouse.team_stats.read,
            self._model_folder(predictions.CALIBRATED_MODEL),
            self.settings.as_of,
            self.every,
        )
        await_all([query])

    def stream_late_box_scores(self) -> None:
        """Track completed games until their box scores are available."""
        feeds = (self.poll_stream, self.reply_stream)
        await_all([finals.track_late_box_scores(self.warehouse, *feeds, self.every)])

    def stream_team_stats(self) -> None:
        """Update team statistics from the latest responses for each game."""
        await_all(
            [statistics.keep_team_stats(self.warehouse, self.reply_stream, self.every)]
        )

    def stream_team_form(self) -> None:
        """Maintain each team's rolling 20-game form."""
        team_stats_stream = self.landing.stream("stored_team_stats")
        await_all(
            [statistics.keep_team_form(self.warehouse, team_stats_stream, self.every)]
        )

    def stream_feed_health(self) -> None:
        """Count responses and failures per endpoint and hour."""
        await_all(
            [statistics.monitor_feeds(self.warehouse, self.reply_stream, self.every)]
        )


def _get_jobs() -> dict[str, Callable[[Commands], None]]:
    names = [*STAGES, *(name for name in vars(Commands) if not name.startswith("_"))]
    return {name.replace("_", "-"): getattr(Commands, name) for name in names}


def _build_job_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--input", required=True, help="folder of landed tables")
    add("--output", required=True, help="warehouse folder")
    add(
        "--seasons",
        nargs="+",
        default=defaults.SEASONS,
        help="the greatest is the current one",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        default=defaults.AS_OF,
        help="the run's date",
    )
    add(
        "--cutoff",
        type=date.fromisoformat,
        default=defaults.CATCHUP_CUTOFF,
        help="of catch-up",
    )
    add("--model", help="folder of a saved model to score with")
    add("--every", help="keep a stream running at this interval, such as '30 seconds'")
    add(
        "--label",
        default="",
        help="makes a daily run start anew though nothing has changed",
    )
    add(
        "--league",
        help="limits the advanced, career and profile loads to one league id",
    )
    add("--teams", nargs="+", type=int, help="ids of the teams to reload")
    add("--statistics", nargs="+", help="names as the feed sends them")
    add(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="partitions of new tables that streams keep",
    )
    for field in fields(Boosting):
        add(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            help="of boosting",
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopline")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("--input", required=True, help="folder of landed tables")
    query_parser.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )
    parent_parser = _build_job_options_parser()
    for name, job in _get_jobs().items():
        subparsers.add_parser(
            name, parents=[parent_parser], help=job.__doc__, description=job.__doc__
        )
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name].run(spark, options.input)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.summary}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hoopline").setLevel(logging.INFO)
    spark = build_session()
    with tidying_up():
        if options.command == "query":
            _run_query(spark, options)
        else:
            _get_jobs()[options.command](Commands(spark, options))
