from collections import defaultdict

import numpy as np
import pytest

from hoopline.analytics.sketches import PERCENTILES
from hoopline.queries.players import approx_distinct_players
from hoopline.queries.teams import approx_metric_quantiles
from hoopline.schemas import METRICS
from hoopline.sources.landed import LandingZone


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, folder):
    groups = defaultdict(list)
    for row in LandingZone(spark, folder).stored_player_box.collect():
        league = row.league_id
        month = f"{row.game_date:%Y-%m}"
        groups["league_month", league, month].append(row)
        groups["league", league, "all"].append(row)
        groups["month", "all", month].append(row)
        groups["all", "all", "all"].append(row)
    estimates = approx_distinct_players(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(groups)
    for row in estimates:
        exact = [
            len({line[key] for line in groups[row[:3]]})
            for key in ("player_id", "game_id")
        ]
        assert [row.players, row.games] == pytest.approx(exact, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    stats = LandingZone(spark, folder).stored_team_stats.distinct().toPandas()
    estimates = approx_metric_quantiles(spark, folder).collect()
    assert len(estimates) == stats.season_year.nunique() * len(METRICS) * len(
        PERCENTILES
    )
    for row in estimates:
        values = (
            stats[stats.season_year == row.season_year][row.metric].dropna().to_numpy()
        )
        assert row.value_count == len(values) and row.estimate in values
        assert 100 * np.mean(values < row.estimate) <= row.pct + 1
        assert 100 * np.mean(values <= row.estimate) >= row.pct - 1
