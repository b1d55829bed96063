"""Fit team ratings to pairwise game results.

A team's expected result per game is ``link(own rating - opponent's rating)``. The fit matches each
team's expected total to its actual total, regularised by a prior of pseudo-draws against a team
rated 0. The identity link gives ridge regression on margins; the logistic link gives the
Bradley-Terry model.

Most teams play in one league, so each task solves its leagues exactly with the ratings of teams
shared between leagues held fixed. Only the shared teams need distributed iteration. With one shared
team this is Newton's method and converges in a few passes; with none it takes a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.blocks import MAX_LEAGUE_PAIRS, assign_blocks, index_teams
from hoopline.scratch import checkpointed
from hoopline.session import register_module_by_value

register_module_by_value(__name__)

MAX_PASSES = 1000
_MAX_NEWTON_STEPS = 200
_LOCAL_TOLERANCE = 1e-10


@dataclass(frozen=True)
class RatingModel:
    """Model settings: link function, number of prior pseudo-draws and rating error tolerance."""

    logistic: bool
    prior_games: int
    tolerance: float

    @property
    def max_step(self) -> float:
        """Step size limit. A full Newton step can overshoot where the logistic curve saturates."""
        return 0.75 if self.logistic else math.inf

    def link(self, rating_diff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected result per game (0 is a draw) and its slope at ``rating_diff``."""
        if not self.logistic:
            return rating_diff, np.ones_like(rating_diff)
        centred_prob = np.tanh(rating_diff / 2) / 2
        return centred_prob, 0.25 - centred_prob**2


class _RatingEquations:
    """The rating equations of one block, linearised at ``ratings``."""

    def __init__(
        self,
        model: RatingModel,
        pairs_pdf: pd.DataFrame,
        prior: np.ndarray,
        ratings: np.ndarray,
    ) -> None:
        self.a = pairs_pdf["a"].to_numpy()
        self.b = pairs_pdf["b"].to_numpy()
        self.size = len(ratings)
        games = pairs_pdf["games"].to_numpy()
        expected, slope = model.link(ratings[self.a] - ratings[self.b])
        prior_expected, prior_slope = model.link(ratings)
        residual = pairs_pdf["result"].to_numpy() - games * expected
        self.weight = games * slope
        self.prior_weight = prior * prior_slope
        self.surplus = self._per_team(residual, -residual) - prior * prior_expected
        self.diagonal = self._per_team(self.weight, self.weight) + self.prior_weight

    def _per_team(self, a_values: np.ndarray, b_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.a, a_values, self.size) + np.bincount(
            self.b, b_values, self.size
        )

    def response(self, delta: np.ndarray) -> np.ndarray:
        """Return the change in expected totals for a rating ``delta`` (Hessian-vector product)."""
        pair_change = self.weight * (delta[self.a] - delta[self.b])
        return self._per_team(pair_change, -pair_change) + self.prior_weight * delta

    def solve(self, rhs: np.ndarray, is_free: np.ndarray) -> np.ndarray:
        """Solve ``response(delta) = rhs`` for the ``is_free`` teams by conjugate gradients."""
        delta = np.zeros(self.size)
        residual = rhs * is_free
        direction = residual / self.diagonal
        norm_sq = initial_norm_sq = np.sum(residual * direction)
        while norm_sq > 1e-18 * initial_norm_sq:
            hessian_product = self.response(direction) * is_free
            step_size = norm_sq / np.sum(direction * hessian_product)
            delta += step_size * direction
            residual -= step_size * hessian_product
            prev_norm_sq = norm_sq
            norm_sq = np.sum(residual**2 / self.diagonal)
            direction = residual / self.diagonal + norm_sq / prev_norm_sq * direction
        return delta


def _solve_block(
    model: RatingModel,
    group_keys: Sequence[str],
    pairs_pdf: pd.DataFrame,
    shared_pdf: pd.DataFrame,
) -> pd.DataFrame:
    """Fit a block's local teams and compute its residuals for the teams in ``shared_pdf``.

    ``stiffness`` is the rate at which a shared team's residual (``surplus``) decreases when all
    shared ratings increase together and the local ratings are refitted. ``curvature`` is an upper
    bound on that rate when it is the only shared team whose rating increases.
    """
    teams_pdf, pairs_pdf = index_teams(pairs_pdf, group_keys)
    teams_pdf = teams_pdf.merge(shared_pdf, on=[*group_keys, "team_id"], how="left")
    teams_pdf["is_shared"] = teams_pdf["blocks"].notna()
    is_free = ~teams_pdf["is_shared"].to_numpy()
    prior = model.prior_games / teams_pdf["blocks"].to_numpy(float, na_value=1.0)
    ratings = teams_pdf["rating"].to_numpy(float, na_value=0.0)
    for _ in range(_MAX_NEWTON_STEPS):
        equations = _RatingEquations(model, pairs_pdf, prior, ratings)
        step = equations.solve(equations.surplus, is_free)
        step_norm = np.abs(step).max()
        if step_norm <= _LOCAL_TOLERANCE * (1 + np.abs(ratings).max()):
            break
        ratings = ratings + step / max(1.0, step_norm / model.max_step)
    else:
        raise ArithmeticError("the ratings of a block did not converge")

    delta = (~is_free).astype(float)
    stiffness = equations.response(
        delta - equations.solve(equations.response(delta), is_free)
    )
    has_one_shared_team = (
        teams_pdf.groupby(list(group_keys))["is_shared"].transform("sum") == 1
    )
    curvature = np.where(has_one_shared_team, stiffness, equations.diagonal)
    result_pdf = teams_pdf[[*group_keys, "team_id", "is_shared", "last_step"]]
    return result_pdf.assign(
        rating=ratings,
        surplus=equations.surplus,
        stiffness=stiffness,
        curvature=curvature,
    )


def _find_shared_teams(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per team and block for multi-block teams, with the count in ``blocks``."""
    teams_df = pairs_df.withColumn("team_id", F.explode(F.array("team_a", "team_b")))
    team_blocks_df = teams_df.select(*keys, "block").distinct()
    shared_df = (
        team_blocks_df.groupBy(*keys)
        .agg(F.count("*").alias("blocks"))
        .where("blocks > 1")
    )
    return checkpointed(
        team_blocks_df.join(shared_df, list(keys)).toDF(*keys, "block", "blocks")
    )


def _apply_momentum_step(
    model: RatingModel, df: DataFrame, min_eigenvalue: float
) -> DataFrame:
    """Update the shared teams' ratings with a heavy-ball momentum step (Polyak, 1964).

    ``min_eigenvalue`` is the mean ratio of stiffness to curvature, an estimate of the smallest
    eigenvalue of the scaled system. The largest is below 2, so any estimate is stable. A value of 1
    gives a Newton step.
    """
    low = math.sqrt(min_eigenvalue)
    high = math.sqrt(2 - min_eigenvalue)
    step_size = 4 / (high + low) ** 2
    momentum = ((high - low) / (high + low)) ** 2
    step = step_size * F.col("surplus") / F.col("curvature") + momentum * F.col(
        "last_step"
    )
    step = F.greatest(F.lit(-model.max_step), F.least(F.lit(model.max_step), step))
    return df.withColumns({"rating": F.col("rating") + step, "last_step": step})


def fit_ratings(
    pairs_df: DataFrame,
    group_keys: Sequence[str],
    model: RatingModel,
    max_league_pairs: int = MAX_LEAGUE_PAIRS,
) -> DataFrame:
    """Fit one ``rating`` per ``group_keys`` and ``team_id``.

    ``pairs_df`` must be materialized, with one row per group, ``league_id``, ``team_a`` and
    ``team_b`` holding the number of ``games`` and the summed ``result`` for ``team_a`` (0 is a
    draw). A league with more than ``max_league_pairs`` rows is split across blocks, so its teams
    become shared teams.
    """
    team_keys = [*group_keys, "team_id"]
    league_keys = list(dict.fromkeys([*group_keys, "league_id"]))
    pairs_df, any_split = assign_blocks(pairs_df, league_keys, max_league_pairs)
    may_share_teams = any_split or "league_id" not in group_keys
    team_blocks_df = _find_shared_teams(
        pairs_df if may_share_teams else pairs_df.limit(0), team_keys
    )
    shared_df = team_blocks_df.withColumns(
        {"rating": F.lit(0.0), "last_step": F.lit(0.0)}
    )
    schema = f"""{pairs_df.select(*group_keys).schema.toDDL()}, team_id bigint, is_shared boolean,
        last_step double, rating double, surplus double, stiffness double, curvature double"""

    for _ in range(MAX_PASSES):
        blocks = pairs_df.groupBy("block").cogroup(shared_df.groupBy("block"))
        solved_df = checkpointed(
            blocks.applyInPandas(
                lambda left, right: _solve_block(model, group_keys, left, right), schema
            )
        )
        residuals_df = (
            solved_df.where("is_shared")
            .groupBy(*team_keys, "rating", "last_step")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("surplus", "stiffness", "curvature")
                ]
            )
        )
        max_error, min_eigenvalue = residuals_df.selectExpr(
            "max(abs(surplus) / stiffness)", "least(1D, avg(stiffness / curvature))"
        ).first()
        if max_error is None or max_error <= model.tolerance:
            return solved_df.select(*team_keys, "rating").distinct()
        updated_df = _apply_momentum_step(model, residuals_df, min_eigenvalue)
        shared_df = team_blocks_df.join(
            updated_df.select(*team_keys, "rating", "last_step"), team_keys
        )
    raise ArithmeticError(f"ratings did not converge in {MAX_PASSES} passes")
