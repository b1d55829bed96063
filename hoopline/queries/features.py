"""Queries for rolling form, model features and splits over past games and upcoming fixtures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.defaults import AS_OF
from hoopline.features import form, inputs, splits
from hoopline.features.form import BASIC_FORM_GAMES, BASIC_STATISTICS
from hoopline.operators.matchups import MATCHUP_KEY, build_matchups
from hoopline.queries import sql_parts as sql
from hoopline.schemas import COUNTS, METRICS
from hoopline.sources import scoreboard
from hoopline.sources.landed import LandingZone

_BASIC_ROWS = f"""(
    SELECT * REPLACE ({sql.expand_template("coalesce(#, 0) AS #", COUNTS)}),
           coalesce({sql.parse_minutes()}, 0) AS minutes
    FROM matchups)"""
_STREAKS = """coalesce(sum(win) OVER own, 0)::INT AS win_streak,
    coalesce(sum(1 - win) OVER own, 0)::INT AS loss_streak"""
_FIXTURE_COLUMNS = "league_id, board_date, game_id, home_team_id, away_team_id"


def _windows_sql(games: int) -> str:
    team_window = sql.preceding_window("team_id", games)
    opp_window = sql.preceding_window("team_id_opp", games)
    return f"WINDOW own AS {team_window}, against AS {opp_window}"


def _comparisons_sql(team: str, opponent: str) -> str:
    return sql.expand_template(
        f"""coalesce({team} - {opponent}, 0) AS #_diff, coalesce({team}, 0) AS #_team,
        coalesce({opponent}, 0) AS #_opp,
        coalesce({team} / nullif({opponent} + 1e-5, 0), 0) AS #_ratio"""
    )


def _recent_form_sql(key: str) -> str:
    return f"""(
        SELECT {key} AS team_id, count(*)::INT AS games, max(game_date) AS last_game_date,
               sum(win)::INT AS wins, sum(1 - win)::INT AS losses, {sql.expand_template("avg(#) AS #")}
        FROM (SELECT * FROM filled WHERE game_date < {sql.AS_OF}
              QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {sql.REVERSE_ORDER}) <= 20)
        GROUP BY 1)"""


def matchup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's game stats to its opponent's and add the outcome."""
    extra_columns = ("home", "rebounds_total", "assists")
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    paired_columns = [
        f"{name}{suffix}" for suffix in ("", "_opp") for name in ("home", *COUNTS)
    ]
    return build_matchups(
        team_stats, "season_year", *extra_columns, opponent=extra_columns
    ).select(
        *MATCHUP_KEY, "season_year", "game_date", *paired_columns, "win", "point_diff"
    )


MATCHUP_OUTCOMES_SQL = f"""
WITH {sql.MATCHUPS}
SELECT {sql.KEY}, season_year, game_date, home, {sql.expand_template("#", COUNTS)}, home_opp,
       {sql.expand_template("#_opp", COUNTS)}, win, point_diff
FROM matchups"""


def season_form_last5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling form over its previous five games in the same season."""
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    matchups = build_matchups(team_stats, "season_year", "rebounds_total", "assists")
    return form.with_season_form(
        matchups, form.build_team_timeline(team_stats, "season_year")
    ).select(
        *MATCHUP_KEY,
        "season_year",
        "game_date",
        *[f"{name}_rolling" for name in COUNTS],
    )


SEASON_FORM_LAST5_SQL = f"""
WITH {sql.MATCHUPS} SELECT {sql.KEY}, season_year, game_date, {sql.season_form()} FROM matchups"""


def _select_mean_and_stddev(df: DataFrame, suffix: str) -> DataFrame:
    return df.selectExpr(
        *MATCHUP_KEY,
        "game_date",
        f"history_rows{suffix} AS history_rows",
        *[
            f"{name}_{agg}{suffix}"
            for name in BASIC_STATISTICS
            for agg in ("rolling", "std")
        ],
    )


def _mean_and_stddev_sql(key: str, suffix: str) -> str:
    agg_template = f"""avg(#) OVER w AS #_rolling{suffix},
        coalesce(stddev_samp(#) OVER w, 0) AS #_std{suffix}"""
    return f"""
    WITH {sql.MATCHUPS}
    SELECT {sql.KEY}, game_date, (count(*) OVER w)::INT AS history_rows,
           {sql.expand_template(agg_template, BASIC_STATISTICS)}
    FROM {_BASIC_ROWS} WINDOW w AS {sql.preceding_window(key, 25)}"""


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling mean and stddev over its previous 25 games, across seasons."""
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    matchups = form.select_basic_matchups(team_stats)
    timeline = form.build_team_timeline(team_stats)
    team_form = form.with_form(matchups, timeline, BASIC_FORM_GAMES, BASIC_STATISTICS)
    return _select_mean_and_stddev(team_form, "")


TEAM_ROLLING_FORM_SQL = _mean_and_stddev_sql("team_id", "")


def conceded_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and stddev of the stats the opponent conceded in its previous 25 games."""
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    matchups = form.select_basic_matchups(team_stats)
    timeline = form.build_team_timeline(team_stats)
    conceded_form = form.with_conceded_form(
        matchups, timeline, BASIC_FORM_GAMES, BASIC_STATISTICS
    )
    return _select_mean_and_stddev(conceded_form, "_opp")


CONCEDED_ROLLING_FORM_SQL = _mean_and_stddev_sql("team_id_opp", "_opp")


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 11 features for the basic win model."""
    return inputs.basic_inputs(LandingZone(spark, data_dir).stored_team_stats)


_DIFFERENCES = """coalesce(avg(#) OVER own - avg(#) OVER against, 0) AS #_diff,
    coalesce(stddev_samp(#) OVER own, 0) - coalesce(stddev_samp(#) OVER against, 0) AS #_std_diff"""

BASIC_FEATURES_SQL = f"""
WITH {sql.MATCHUPS}
SELECT {sql.KEY}, game_date, win, {sql.expand_template(_DIFFERENCES, BASIC_STATISTICS)}, home AS is_home,
       {_STREAKS}
FROM {_BASIC_ROWS} {_windows_sql(25)}"""


def advanced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 43 features for the calibrated win model."""
    return inputs.advanced_inputs(LandingZone(spark, data_dir).stored_team_stats).drop(
        "point_diff"
    )


ADVANCED_FEATURES_SQL = f"""
WITH {sql.MATCHUPS}
SELECT {sql.KEY}, game_date, win, {_comparisons_sql("avg(#) OVER own", "avg(#) OVER against")},
       home AS is_home, {_STREAKS}
FROM filled {_windows_sql(20)}"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all matchup rows chronologically and assign an 80/20 train/test split."""
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    matchups = build_matchups(team_stats).select(*MATCHUP_KEY, "game_date")
    return splits.with_split(matchups, splits.build_global_timeline(team_stats))


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {sql.MATCHUPS} SELECT {sql.KEY}, game_date, row_no, split_name FROM matchups"""


def calibration_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three unshuffled folds, stratified by the win label."""
    team_stats = LandingZone(spark, data_dir).stored_team_stats
    timeline = splits.build_global_timeline(team_stats)
    matchups = build_matchups(team_stats).select(*inputs.KEY_AND_LABEL_COLUMNS)
    return splits.with_folds(
        matchups.filter(splits.build_training_filter(matchups, timeline)), timeline
    )


CALIBRATION_FOLDS_SQL = f"""
WITH {sql.MATCHUPS}
SELECT {sql.KEY}, game_date, win,
       (3 * (row_number() OVER (PARTITION BY win ORDER BY row_no) - 1)
           // count(*) OVER (PARTITION BY win))::INT AS fold
FROM matchups WHERE split_name = 'train'"""


def approx_split_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff date for a roughly 80/20 train/test split on a day boundary."""
    return splits.find_split_date(LandingZone(spark, data_dir).stored_team_stats)


APPROX_SPLIT_DATE_SQL = f"""
WITH {sql.MATCHUPS},
days AS (
    SELECT game_date, max(row_no) AS played, max(max(row_no)) OVER () AS total
    FROM matchups GROUP BY game_date)
SELECT total AS total_rows, game_date AS cut_date, played AS train_rows, total - played AS test_rows
FROM days WHERE played >= 0.8 * total ORDER BY game_date LIMIT 1"""


def team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win-loss record and metric averages over its last 20 games."""
    return form.compute_current_form(
        LandingZone(spark, data_dir).stored_team_stats, AS_OF
    ).selectExpr(
        "team_id",
        "history_rows AS games",
        "last_game_date",
        "history_wins AS wins",
        "history_rows - history_wins AS losses",
        *[f"{metric}_rolling AS {metric}" for metric in METRICS],
    )


TEAM_RECENT_FORM_SQL = (
    f"WITH {sql.MATCHUPS} SELECT * FROM {_recent_form_sql('team_id')}"
)


def next_game_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures on each league's next game day, looking up to ten days ahead."""
    slate = scoreboard.get_next_slate(
        LandingZone(spark, data_dir).scoreboard_polls, AS_OF
    )
    return slate.select(
        "league_id",
        "game_id",
        F.col("board_date").alias("game_date"),
        F.datediff("board_date", F.lit(AS_OF)).alias("days_ahead"),
        "home_team_id",
        "home_name",
        "away_team_id",
        "away_name",
    )


NEXT_GAME_SLATE_SQL = f"""
WITH {sql.POLLS}
SELECT league_id, game_id, board_date AS game_date, (board_date - {sql.AS_OF})::INT AS days_ahead,
       home_team_id, home_name, away_team_id, away_name
FROM fixtures WHERE poll_id IN (
    SELECT arg_min(poll_id, board_date) FROM boards WHERE len(games) > 0 GROUP BY league_id)"""


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 43 model features for each fixture in the next ten days."""
    landing = LandingZone(spark, data_dir)
    fixtures = scoreboard.get_upcoming_fixtures(landing.scoreboard_polls, AS_OF)
    return inputs.ServingForm.as_of(landing.stored_team_stats, AS_OF).inputs(fixtures)


FIXTURE_FEATURES_SQL = f"""
WITH {sql.MATCHUPS}, {sql.POLLS}
SELECT {_FIXTURE_COLUMNS}, {_comparisons_sql("h.#", "a.#")}, 1 AS is_home,
       coalesce(h.wins, 0) AS win_streak, coalesce(h.losses, 0) AS loss_streak
FROM fixtures LEFT JOIN {_recent_form_sql("team_id")} h ON h.team_id = home_team_id
LEFT JOIN {_recent_form_sql("team_id_opp")} a ON a.team_id = away_team_id"""


def fixture_form_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both teams' own recent form per metric for each fixture in the next ten days."""
    landing = LandingZone(spark, data_dir)
    fixtures = scoreboard.get_upcoming_fixtures(landing.scoreboard_polls, AS_OF)
    return inputs.ServingForm.as_of(landing.stored_team_stats, AS_OF, "own").comparison(
        fixtures
    )


FIXTURE_FORM_COMPARISON_SQL = f"""
WITH {sql.MATCHUPS}, {sql.POLLS}, form AS {_recent_form_sql("team_id")}
SELECT {_FIXTURE_COLUMNS}, unnest([{sql.expand_template("'#'")}]) AS metric,
       unnest([{sql.expand_template("coalesce(h.#, 0)")}]) AS home_form,
       unnest([{sql.expand_template("coalesce(a.#, 0)")}]) AS away_form,
       unnest([{sql.expand_template("coalesce(h.# - a.#, 0)")}]) AS form_diff
FROM fixtures LEFT JOIN form h ON h.team_id = home_team_id
LEFT JOIN form a ON a.team_id = away_team_id"""
