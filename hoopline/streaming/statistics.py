"""Streaming queries on box scores: live team statistics, team form and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopline.features.form import ADVANCED_FORM_GAMES
from hoopline.functions.dates import truncate_to_utc_hour
from hoopline.functions.numbers import missing_as_zero, sum_or_zero
from hoopline.operators.latest import get_last_n_per_key
from hoopline.plans.quarantine import quarantine_replies
from hoopline.scratch import materialize
from hoopline.sources import box_scores
from hoopline.sources.box_replies import (
    is_valid,
    judged,
    get_latest_replies,
    validate_replies,
)
from hoopline.sources.box_scores import NESTED_ENDPOINTS
from hoopline.sources.warehouse import Warehouse
from hoopline.streaming.runner import start

FORM_STATISTICS = ("points", "net_rating", "pie")


def keep_team_stats(
    warehouse: Warehouse, replies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``live_team_stats`` from each game's latest valid traditional and advanced replies.

    Both are stored in ``newest_box_sides``, so they can arrive in either order. Reply bodies are
    parsed once for both the statistics and the quarantine.
    """

    def process_batch(batch_df: DataFrame) -> None:
        quarantine_replies(warehouse, batch_df)
        sides_table = warehouse.newest_box_sides
        valid = batch_df.filter(is_valid()).select(*sides_table.schema.names)
        existing = sides_table.read_matching(valid, ["game_id"])
        latest = materialize(get_latest_replies(valid.unionByName(existing)))
        sides_table.replace(latest, ["game_id"])
        warehouse.live_team_stats.replace(
            box_scores.build_side_rows(latest), ["game_id"]
        )

    validated = validate_replies(replies, NESTED_ENDPOINTS, **box_scores.side_content())
    return start(warehouse, "live_team_stats", validated, process_batch, every)


def keep_team_form(
    warehouse: Warehouse,
    team_stats: DataFrame,
    every: str | None = None,
    games: int = ADVANCED_FORM_GAMES,
) -> StreamingQuery:
    """Upsert each team's rolling averages over its last ``games`` rows into ``live_team_form``.

    Those rows are stored in the ``recent`` column. Each batch is merged with them and trimmed to
    the latest rows, which handles late arrivals and removes duplicates.
    """
    order_by = ["game_date", "game_id"]
    stat_columns = [missing_as_zero(name).alias(name) for name in FORM_STATISTICS]

    def process_batch(batch_df: DataFrame) -> None:
        existing = warehouse.live_team_form.read_matching(batch_df, ["team_id"])
        merged = batch_df.unionByName(
            existing.select("team_id", F.inline("recent"))
        ).distinct()
        form = (
            get_last_n_per_key(merged, ["team_id"], order_by, games)
            .groupBy("team_id")
            .agg(
                F.count("*").alias("games"),
                F.min("game_date").alias("first_game_date"),
                F.max("game_date").alias("last_game_date"),
                F.min_by("game_id", "recency").alias("last_game_id"),
                *[F.avg(name).alias(f"{name}_mean") for name in FORM_STATISTICS],
                F.sort_array(
                    F.collect_list(F.struct(*order_by, *FORM_STATISTICS))
                ).alias("recent"),
            )
        )
        warehouse.live_team_form.replace(form, ["team_id"])

    form_inputs = team_stats.select("team_id", *order_by, *stat_columns)
    return start(warehouse, "live_team_form", form_inputs, process_batch, every)


def monitor_feeds(
    warehouse: Warehouse, replies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert volume and failure metrics per endpoint and UTC hour into ``feed_health``.

    Each reply is recorded once in ``reply_checks``, and the weeks affected by a batch are
    recomputed from it. A streaming ``dropDuplicates`` would send all copies of a reply to one task.
    """
    group_keys = ["endpoint", "window_start"]
    checks = judged(replies).select(
        "reply_id",
        "endpoint",
        truncate_to_utc_hour(F.col("fetched_at")).alias("window_start"),
        (~is_valid()).cast("int").alias("invalid"),
        F.octet_length("body").alias("size"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.reply_checks.append_new(batch_df)
        metrics = (
            warehouse.reply_checks.read_around(batch_df)
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("replies"),
                F.sum("invalid").alias("invalid_replies"),
                F.avg("invalid").alias("failure_rate"),
                sum_or_zero("size").alias("body_bytes"),
            )
        )
        warehouse.feed_health.replace(metrics, group_keys)

    return start(warehouse, "feed_health", checks, process_batch, every)
