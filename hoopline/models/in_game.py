"""In-game win probability for the home team, based on its lead and the time remaining.

Modeling the lead as a random walk, its effect scales with lead / sqrt(time left), and home
advantage with sqrt(time left) (Stern, 1994). A logistic regression is fitted on these two features
and the raw lead. The lead coefficients are constrained to be non-negative, so a larger lead never
lowers the probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators.joins import prepare_skew_lookup
from hoopline.operators.latest import newest
from hoopline.scratch import spilled
from hoopline.session import create_small_dataframe
from hoopline.sources import scoreboard
from hoopline.sources.tables import Table, TableSpec

QUARTERS, QUARTER_SECONDS = 4, 720
# Avoids division by zero at the buzzer, when a last shot can still change the result.
GRACE_SECONDS = 30
REG_PARAM = 1e-4

_CLOCK_PATTERN = r"(?i)\A *Q([1-4]) ([0-9]{1,2}):([0-9]{2}) *\z"
_HALFTIME_PATTERN = r"(?i)\A *Halftime *\z"
_WEIGHT_LOWER_BOUNDS = (0.0, 0.0, float("-inf"))
# Pseudo-observations (start and end of one win and one loss), so fitting works on empty input.
_PRIOR_ROWS = [(0, 2880, 1, 1), (1, 0, 1, 1), (0, 2880, 0, 1), (-1, 0, 0, 1)]
_OUTCOME_COUNTS_SCHEMA = (
    "home_lead bigint, seconds_left int, home_won int, count bigint"
)
_WEIGHTS_TABLE = TableSpec("weights", "weights array<double>", ())


def get_live_entries(polls: DataFrame) -> DataFrame:
    """Return entries with both scores and a game clock, adding ``home_lead`` and ``seconds_left``."""
    status = F.col("game_status_text")
    quarter, minutes, seconds = (
        F.regexp_extract(status, _CLOCK_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    clock_seconds = QUARTER_SECONDS * (QUARTERS - quarter) + 60 * minutes + seconds
    seconds_left = F.when(
        status.rlike(_HALFTIME_PATTERN), QUARTER_SECONDS * QUARTERS // 2
    ).otherwise(clock_seconds)
    return (
        _get_entries_with_lead(polls)
        .withColumn("seconds_left", seconds_left)
        .filter("seconds_left IS NOT NULL")
    )


@dataclass(frozen=True)
class InGameModel:
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, polls: DataFrame) -> InGameModel:
        """Fit on the live entries of games that also have a final result in ``polls``."""
        spark = polls.sparkSession
        final_entries = _get_entries_with_lead(polls).filter(scoreboard.is_final())
        outcomes = newest(final_entries, ["game_id"], scoreboard.POLL_ORDER).selectExpr(
            "game_id", "int(home_lead > 0) AS home_won"
        )
        outcome_counts = (
            get_live_entries(polls)
            .select("poll_id", "game_id", "home_lead", "seconds_left")
            .distinct()
            .join(prepare_skew_lookup(outcomes), "game_id")
            .groupBy("home_lead", "seconds_left", "home_won")
            .count()
            .unionByName(
                create_small_dataframe(spark, _PRIOR_ROWS, _OUTCOME_COUNTS_SCHEMA)
            )
        )
        regression = LogisticRegression(
            labelCol="home_won",
            weightCol="count",
            fitIntercept=False,
            regParam=REG_PARAM,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(_WEIGHT_LOWER_BOUNDS), _WEIGHT_LOWER_BOUNDS
            ),
        )
        features = array_to_vector(F.array(*_build_feature_columns()))
        with spilled(spark, outcome_counts) as train_df:
            model = regression.fit(train_df.withColumn("features", features))
        return cls(
            tuple(map(max, model.coefficients.toArray().tolist(), _WEIGHT_LOWER_BOUNDS))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> InGameModel:
        row = Table(spark, model_dir, _WEIGHTS_TABLE).read().first()
        if row is None:
            raise FileNotFoundError(f"no saved model in {model_dir}")
        return cls(tuple(row.weights))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        weights_df = create_small_dataframe(
            spark, [(self.weights,)], _WEIGHTS_TABLE.columns
        )
        Table(spark, model_dir, _WEIGHTS_TABLE).overwrite(weights_df)

    def home_probability(self) -> Column:
        """Return the home win probability given a row's ``home_lead`` and ``seconds_left``."""
        log_odds = sum(
            weight * feature
            for weight, feature in zip(self.weights, _build_feature_columns())
        )
        return 1 / (1 + F.exp(-log_odds))


def _get_entries_with_lead(polls: DataFrame) -> DataFrame:
    lead = F.try_subtract("home_team_score", "visitor_team_score")
    return (
        scoreboard.explode_games(polls)
        .withColumn("home_lead", lead)
        .filter("home_lead IS NOT NULL")
    )


def _build_feature_columns() -> list[Column]:
    sqrt_time_left = F.sqrt(
        (F.col("seconds_left") + GRACE_SECONDS) / (QUARTERS * QUARTER_SECONDS)
    )
    lead = F.col("home_lead").cast("double")
    return [lead / sqrt_time_left, lead, sqrt_time_left]
