import numpy as np
import pytest

from hoopline.features.players import build_standardized_profiles
from hoopline.operators.neighbours import find_nearest_neighbours
from hoopline.queries.players import similar_players
from hoopline.session import create_small_dataframe
from hoopline.sources.landed import LandingZone
from tests.comparing import collect_sorted_rows


def assert_matches_brute_force(result_df, ids, points):
    expected = []
    for query_id, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [
            idx for idx in np.lexsort((ids, distances))[:6] if ids[idx] != query_id
        ][:5]
        expected += [
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, 1)
        ]
    actual = collect_sorted_rows(result_df)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def make_point_clouds():
    rng = np.random.default_rng(3)
    points = rng.lognormal(size=(2500, 6))
    return {
        "skewed": points,
        "a third are copies": np.vstack([points[:1600], np.tile(points[0], (800, 1))]),
        "ties on a grid": rng.integers(0, 6, size=(2000, 4)) * [1.0, 1.0, 1.0, 0.0],
        "fewer than asked": points[:3],
        "alone": points[:1],
        "none": points[:0],
    }


@pytest.mark.parametrize(
    ("name", "cell_points"),
    [*[(name, 50_000) for name in make_point_clouds()], ("ties on a grid", 20)],
)
def test_nearest_neighbours_match_brute_force(spark, name, cell_points):
    points = make_point_clouds()[name]
    ids = 2**60 + np.arange(len(points))
    df = create_small_dataframe(spark, zip(ids, points), "key bigint, at array<double>")
    assert_matches_brute_force(
        find_nearest_neighbours(df, "key", "at", 5, cell_points), ids, points
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_similar_players_are_exact_nearest_neighbours(spark, request, tables):
    folder = request.getfixturevalue(tables)
    profiles_df = build_standardized_profiles(
        LandingZone(spark, folder).stored_player_box
    )
    ids, game_counts, points = map(np.array, zip(*collect_sorted_rows(profiles_df)))
    assert game_counts.min() >= 10
    assert points.mean(axis=0) == pytest.approx(np.zeros(6), abs=1e-9)
    assert points.std(axis=0) == pytest.approx(np.ones(6))
    assert_matches_brute_force(similar_players(spark, folder), ids, points)
