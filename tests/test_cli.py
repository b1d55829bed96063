import pytest

from hoopline import cli
from hoopline.queries.teams import SEASON_STANDINGS_SQL
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_queries_command_lists_names_and_descriptions(capsys):
    cli.main(["queries"])
    assert "elo_ratings: The final and peak Elo rating" in capsys.readouterr().out


def test_query_command_writes_result_to_output_dir(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "standings")
    cli.main(["query", "season_standings", "--input", odd_dir, "--output", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), SEASON_STANDINGS_SQL, odd_dir)


def test_score_history_uses_model_saved_by_train_command(odd_dir, warehouse):
    for command in (
        "import-stored",
        "refresh-form",
        "win-model-train",
        "score-history",
    ):
        cli.main(
            [command, "--input", odd_dir, "--output", warehouse.folder, "--trees", "2"]
        )
    matchup_count = warehouse.model_dataset.read().count()
    assert warehouse.win_scores.read().count() == matchup_count
    assert warehouse.matchup_form.read().count() == matchup_count


def test_saved_model_explanations_match_published_predictions(odd_dir, warehouse):
    trees_by_command = {
        "import-stored": 0,
        "next-slate-predictions": 2,
        "explain-predictions": 0,
    }
    for command, num_trees in trees_by_command.items():
        cli.main(
            [
                command,
                "--input",
                odd_dir,
                "--output",
                warehouse.folder,
                f"--trees={num_trees}",
            ]
        )
    explanations_df = warehouse.prediction_explanations.read().selectExpr(
        "*", "board_date AS date_used"
    )
    joined_df = warehouse.predictions_today.read().join(
        explanations_df, ["league_id", "date_used", "game_id"]
    )
    assert (
        joined_df.selectExpr("max(abs(home_prob - 100 * probability))").first()[0]
        <= 0.0051
    )
