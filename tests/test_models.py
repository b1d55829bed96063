"""Tests for model training, persistence and scoring on small edge-case datasets."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.defaults import AS_OF
from hoopline.models import evaluation, roles
from hoopline.operators.matchups import MATCHUP_KEY
from hoopline.session import create_small_dataframe
from tests.comparing import collect_sorted_rows

KEY = list(MATCHUP_KEY)


@pytest.mark.parametrize("profiles", [1, 3, 6])
def test_role_cluster_count_is_distinct_profile_count_capped_at_five(odd, profiles):
    null_stats = dict.fromkeys(
        ["reb", "ast", "stl", "blk", "tov"], F.lit(None).cast("bigint")
    )
    boxscores_df = odd.stored_player_box.withColumns(
        null_stats | {"pts": F.col("player_id") % profiles}
    )
    cluster_ids = set(
        collect_sorted_rows(roles.cluster_player_roles(boxscores_df), "cluster_id")
    )
    assert cluster_ids == {(cluster_id,) for cluster_id in range(min(profiles, 5))}


def test_evaluation_gives_tied_scores_half_credit_in_auc(spark):
    scores = [("a", 0, 0.1), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.9), ("b", 1, 0.0)]
    scored_df = create_small_dataframe(
        spark, scores, "part string, win int, probability double"
    )
    two_class, single_class = collect_sorted_rows(
        evaluation.evaluate(scored_df, ["part"])
    )
    assert two_class == (
        "a",
        2,
        0,
        1,
        1,
        0.75,
        0.875,
        pytest.approx(-np.log(0.9 * 0.5) / 2),
    )
    assert single_class[:-1] == ("b", 0, 0, 1, 0, 0.0, None) and np.isfinite(
        single_class[-1]
    )
