"""Partitioning team pairs into bounded blocks by combining small leagues and splitting large ones.

One pandas task per league would be mostly overhead for small leagues and would run out of memory
for very large ones, so each task processes a block instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.scratch import materialize
from hoopline.session import register_module_by_value

register_module_by_value(__name__)

PAIRS_PER_BLOCK = 100_000
MAX_LEAGUE_PAIRS = 1_000_000


class PairingBlocks(NamedTuple):
    """Team pairs with ``block``, ``pieces`` (1 for an unsplit league) and ``piece`` added."""

    pairs: DataFrame
    any_split: bool


def assign_blocks(
    pairs: DataFrame, league_cols: Sequence[str], max_league_pairs: int
) -> PairingBlocks:
    """Assign materialized rows of ``team_a`` and ``team_b`` to blocks.

    Rows with the same ``league_cols`` share a block, unless there are over ``max_league_pairs``.
    """
    league_sizes = pairs.groupBy(*league_cols).count()
    total_pairs, largest_size = (
        league_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    any_split = largest_size > max_league_pairs
    if any_split:
        num_pieces = F.ceil(F.col("count") / max_league_pairs).alias("pieces")
        split_leagues = materialize(
            league_sizes.select(*league_cols, num_pieces).where("pieces > 1")
        )
        pairs = pairs.join(split_leagues, list(league_cols), "left").fillna(
            1, ["pieces"]
        )
    else:
        pairs = pairs.withColumn("pieces", F.lit(1))
    num_blocks = max(
        math.ceil(total_pairs / PAIRS_PER_BLOCK),
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    pairs = pairs.withColumn(
        "piece", F.pmod(F.xxhash64("team_a", "team_b"), F.col("pieces"))
    )
    pairs = pairs.withColumn(
        "block", F.pmod(F.xxhash64(*league_cols, "piece"), F.lit(num_blocks))
    )
    return PairingBlocks(pairs, any_split)


def index_teams(
    pairs: pd.DataFrame, group_cols: Sequence[str]
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a block's distinct teams, and its pairs with team indices added as ``a`` and ``b``."""
    sides = [
        pairs[[*group_cols, s]].rename(columns={s: "team_id"})
        for s in ("team_a", "team_b")
    ]
    stacked = pd.concat(sides, ignore_index=True)
    team_indices = (
        stacked.groupby([*group_cols, "team_id"], sort=False).ngroup().to_numpy()
    )
    teams = stacked.drop_duplicates(ignore_index=True)
    return teams, pairs.assign(
        a=team_indices[: len(pairs)], b=team_indices[len(pairs) :]
    )
