"""Entry point for the daily pipeline, which can resume after an interruption."""

from __future__ import annotations

import hashlib
import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline import defaults
from hoopline.models.win_model import BASIC_BOOSTING, CALIBRATED_BOOSTING, Boosting
from hoopline.plans import careers, game_loads, modelling_tables, predictions
from hoopline.scratch import spilled, tidying_up
from hoopline.session import create_small_dataframe
from hoopline.sources.box_scores import validate_nested_replies
from hoopline.sources.landed import LandingZone
from hoopline.sources.tables import BUCKETS
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming.finals import archive_finals
from hoopline.streaming.runner import await_all
from hoopline.streaming.scoreboards import keep_live_games

log = logging.getLogger(__name__)

# Stages in execution order, mapped to the upstream stages whose tables they read or must overwrite.
STAGES = {
    "season_backfill": (),
    "player_advanced_load": (),
    "career_stats_refresh": (),
    "live_scoreboard_snapshot": (),
    "final_games_archive": ("season_backfill", "live_scoreboard_snapshot"),
    "boxscore_catchup": ("final_games_archive",),
    "model_dataset_rebuild": (),
    "model_dataset_update": ("model_dataset_rebuild",),
    "win_model_train": ("model_dataset_update",),
    "next_slate_predictions": ("model_dataset_update",),
}
DAILY_TABLES = (
    "team_games",
    "team_boxscores",
    "player_boxscores",
    "player_boxscores_adv",
    "team_boxscores_wide",
    "player_career_season_stats",
    "player_career_totals",
    "live_games",
    "game_results",
    "team_stats",
    "model_dataset",
    "predictions_today",
)
FINISHED = "finished"
FAILED = "failed"
BLOCKED = "blocked"


@dataclass(frozen=True)
class DailySettings:
    """Configuration for a daily run. The latest of ``seasons`` is the current season.

    The run ID is derived from the settings and input files, so a completed run is skipped and newly
    landed files start a new one. Change ``label`` to force a new run.
    """

    seasons: tuple[str, ...] = defaults.SEASONS
    cutoff: date = defaults.CATCHUP_CUTOFF
    as_of: date = defaults.AS_OF
    basic_boosting: Boosting = BASIC_BOOSTING
    calibrated_boosting: Boosting = CALIBRATED_BOOSTING
    saved_model: str | None = None
    label: str = ""


class PipelineStages:
    """The jobs in ``STAGES``, bound to a landing zone, warehouse and settings.

    Streams stop after processing all available data unless ``every`` sets a trigger interval.
    ``league`` restricts the advanced and career loads to one league.
    """

    def __init__(
        self,
        landing: LandingZone,
        warehouse: Warehouse,
        settings: DailySettings,
        every: str | None = None,
        league: str | None = None,
    ) -> None:
        self.landing = landing
        self.warehouse = warehouse
        self.settings = settings
        self.every, self.league = every, league
        self.season = max(settings.seasons)

    @property
    def poll_stream(self) -> DataFrame:
        return self.landing.stream("scoreboard_polls")

    @property
    def reply_stream(self) -> DataFrame:
        return self.landing.stream("box_replies")

    def _game_feeds(self) -> tuple[Warehouse, DataFrame, DataFrame]:
        return self.warehouse, self.landing.game_log, self.landing.box_replies

    @property
    def nested_replies(self) -> DataFrame:
        return self.landing.box_replies

    def _nested_feeds(self) -> tuple[Warehouse, DataFrame, DataFrame]:
        return self.warehouse, self.landing.game_log, self.nested_replies

    def season_backfill(self) -> None:
        """Load the current season's game log and tabular box scores, preserving archived finals."""
        game_loads.backfill_season(*self._game_feeds(), self.season, keep_archived=True)

    def player_advanced_load(self) -> None:
        """Load the current season's wide player and team tables."""
        game_loads.load_advanced(*self._nested_feeds(), self.season, self.league)

    def career_stats_refresh(self) -> None:
        """Rebuild season stats and career totals for active players."""
        feeds = (self.landing.roster, self.landing.career_lines)
        careers.refresh_careers(self.warehouse, *feeds, self.league)

    def live_scoreboard_snapshot(self) -> None:
        """Store the latest scoreboard snapshot for each league."""
        await_all([keep_live_games(self.warehouse, self.poll_stream, self.every)])

    def final_games_archive(self) -> None:
        """Archive finished games as their box scores arrive."""
        await_all(
            archive_finals(
                self.warehouse, self.poll_stream, self.reply_stream, self.every
            )
        )

    def boxscore_catchup(self) -> None:
        """Load missing games dated on or after the cutoff."""
        game_loads.load_missing_games(
            *self._game_feeds(), self.season, self.settings.cutoff
        )

    def model_dataset_rebuild(self) -> None:
        """Rebuild both modelling tables from raw API responses."""
        modelling_tables.rebuild_modelling_tables(
            *self._nested_feeds(), self.settings.seasons, self.settings.as_of
        )

    def model_dataset_update(self) -> None:
        """Incrementally load new games into both modelling tables."""
        modelling_tables.update(
            *self._nested_feeds(), self.settings.seasons, self.settings.as_of
        )

    def win_model_train(self) -> None:
        """Train, evaluate and save the 11-feature win model."""
        predictions.train_basic(
            self.warehouse.team_stats.read(),
            self.warehouse.model_folder(predictions.BASIC_MODEL),
            self.settings.basic_boosting,
        )

    def next_slate_predictions(self) -> None:
        """Predict each league's next game day using a saved or newly calibrated model."""
        predictions.predict_next_slate(
            self.warehouse,
            self.warehouse.team_stats.read(),
            self.landing.scoreboard_polls,
            self.settings.as_of,
            self.settings.saved_model,
            self.settings.calibrated_boosting,
        )


class _CachedStages(PipelineStages):
    """Pipeline stages that lazily parse the nested API responses and cache them for the run."""

    def __init__(
        self,
        landing: LandingZone,
        warehouse: Warehouse,
        settings: DailySettings,
        stack: ExitStack,
    ) -> None:
        super().__init__(landing, warehouse, settings)
        self._run = stack

    @cached_property
    def nested_replies(self) -> DataFrame:
        parsed_df = validate_nested_replies(self.landing.box_replies)
        return self._run.enter_context(spilled(self.landing.spark, parsed_df))


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` of each table in ``DAILY_TABLES``, or 0 if it was never written."""
    count_dfs = [
        getattr(warehouse, name)
        .read()
        .selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in DAILY_TABLES
    ]
    return reduce(DataFrame.unionByName, count_dfs)


class _RunLog:
    """Executes the stages of one run and records their status in the ``run_log`` table."""

    def __init__(self, stages: PipelineStages, run_id: str) -> None:
        self._stages, self._id = stages, run_id
        self._table = stages.warehouse.run_log
        entries_df = self._table.read().filter(F.col("run_id") == run_id)
        finished_df = entries_df.filter(F.col("outcome") == FINISHED).agg(
            F.collect_set("stage")
        )
        self._finished = set(finished_df.first()[0])
        self.failures: list[Exception] = []

    def attempt(self, stage: str) -> None:
        """Run ``stage`` unless it has already finished or has unfinished dependencies."""
        if stage in self._finished:
            return
        if unmet_deps := [dep for dep in STAGES[stage] if dep not in self._finished]:
            self._record(stage, BLOCKED, f"needs {', '.join(unmet_deps)}")
            return
        try:
            with tidying_up():
                getattr(self._stages, stage)()
        except Exception as error:
            self.failures.append(error)
            self._record(stage, FAILED, f"{type(error).__name__}: {error}")
        else:
            self._finished.add(stage)
            self._record(stage, FINISHED)

    def _record(self, stage: str, outcome: str, detail: str | None = None) -> None:
        log.info("run %s: %s %s", self._id, stage, outcome)
        entry = (self._id, stage, outcome, detail, datetime.now(UTC))
        self._table.append(
            create_small_dataframe(self._table.spark, [entry], self._table.spec.columns)
        )


def run_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: DailySettings = DailySettings(),
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Run the unfinished ``STAGES`` in order and return the row counts from ``count_table_rows``.

    Each outcome is appended to the ``run_log`` table. A failed stage blocks its downstream stages;
    independent stages still run, and all failures are raised together at the end.
    """
    landing = LandingZone(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, num_buckets)
    digest = hashlib.sha256(
        repr((input_dir, landing.summary(), settings)).encode()
    ).hexdigest()
    run_id = f"{settings.as_of}-{digest[:12]}"
    with ExitStack() as stack:
        run_log = _RunLog(_CachedStages(landing, warehouse, settings, stack), run_id)
        for stage in STAGES:
            run_log.attempt(stage)
    if run_log.failures:
        raise ExceptionGroup(
            f"run {run_id} is unfinished; start it again", run_log.failures
        )
    return count_table_rows(warehouse)
