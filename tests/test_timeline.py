import json
import random
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hoopline.operators.timeline import Timeline
from hoopline.session import create_small_dataframe
from tests.comparing import assert_same_rows


def reference_window():
    return Window.partitionBy("team").orderBy("day", "game")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: about a third share one team, a quarter a null key, and half one day."""
    rng = random.Random(1)
    teams = ["hot"] * 20 + [None] * 15 + [f"team {number}" for number in range(25)]
    records = [
        (
            rng.choice(teams),
            rng.choice([5, rng.randrange(9)]),
            game,
            rng.choice([None, 1, 4]),
        )
        for game in range(3000)
    ]
    return create_small_dataframe(
        spark, records, "team string, day int, game int, points bigint"
    )


@pytest.fixture(scope="module", params=["sampled cuts", "tiny and empty slices"])
def timeline(request, rows):
    sampled = Timeline.of(rows, ["team"], ["day", "game"], min_share=10)
    if request.param == "sampled cuts":
        return sampled
    dense_boundaries = [
        json.dumps({"c0": "hot", "c1": 5, "c2": game}) for game in range(0, 900, 7)
    ]
    return replace(
        sampled, cuts=(*dense_boundaries, *dense_boundaries[:5], *sampled.cuts)
    )


@pytest.mark.parametrize("size", [1, 25])
def test_trailing_aggregates_match_native_window(rows, timeline, size):
    window = reference_window().rowsBetween(-size, -1)
    expected_df = rows.withColumns(
        {"s": F.sum("points").over(window), "g": F.first("game").over(window)}
    )
    actual_df = timeline.trailing(
        rows, size, {"s": ("sum", "points"), "g": ("first", "game")}
    )
    assert_same_rows(actual_df, expected_df)


def test_running_totals_match_native_window(rows, timeline):
    windows = {"s": reference_window(), "s_total": Window.partitionBy("team")}
    expected_df = rows.withColumns(
        {name: F.sum("day").over(window) for name, window in windows.items()}
    )
    assert_same_rows(timeline.running(rows, {"s": F.col("day")}), expected_df)


def test_global_row_numbers_have_no_gaps(rows):
    global_timeline = Timeline.of(rows, [], ["day", "game"], min_share=10)
    assert global_timeline.cuts
    numbered_rows = global_timeline.numbered(rows, "n").orderBy("day", "game").collect()
    assert [(row.n, row.n_total) for row in numbered_rows] == [
        (n, 3000) for n in range(1, 3001)
    ]


def test_only_skewed_keys_are_split_and_slice_size_is_bounded(rows):
    sliced_df = Timeline.of(rows, ["team"], ["day", "game"], min_share=10).sliced(
        rows, "slice"
    )
    slice_counts = sliced_df.groupBy("team", "slice").count().collect()
    assert {row.team for row in slice_counts if row.slice} == {"hot", None}
    assert max(row["count"] for row in slice_counts) <= 3000 / 8


def test_slice_boundaries_are_deterministic(rows):
    first, second = (
        Timeline.of(rows, ["team"], ["day", "game"], min_share=10) for _ in range(2)
    )
    assert first == second


def test_small_and_empty_tables_are_not_split(rows):
    assert not Timeline.of(rows, ["team"], ["day", "game"]).cuts
    assert (
        Timeline.of(rows.limit(0), [], ["game"]).numbered(rows.limit(0), "n").isEmpty()
    )
