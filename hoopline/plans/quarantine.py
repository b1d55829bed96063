"""Quarantine invalid input so that loads can continue without losing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.latest import newest
from hoopline.scratch import spilled
from hoopline.session import create_small_dataframe
from hoopline.sources.box_replies import is_valid, judged
from hoopline.sources.game_log import get_invalid_date_rows
from hoopline.sources.tables import Table
from hoopline.sources.warehouse import Warehouse


def quarantine_log_rows(warehouse: Warehouse, game_log: DataFrame) -> None:
    """Quarantine current game log rows with a missing or unparseable date."""
    warehouse.quarantined_log_rows.append_new(get_invalid_date_rows(game_log))


def quarantine_replies(warehouse: Warehouse, judged_replies: DataFrame) -> None:
    """Quarantine responses that failed validation, with their body and failure reason."""
    invalid_replies = judged_replies.filter(~is_valid())
    warehouse.quarantined_replies.append_new(
        invalid_replies.withColumns(
            {"request_key": F.col("game_id"), "reason": F.col("verdict")}
        )
    )


def list_failed_games(
    warehouse: Warehouse, job: str, seasons: Sequence[str], failed: DataFrame
) -> None:
    """Record the games that ``job`` failed to load, replacing its entries for ``seasons``."""
    scope = create_small_dataframe(
        warehouse.spark, [(job, s) for s in seasons], "job string, season string"
    )
    warehouse.failed_games.replace(
        failed.withColumn("job", F.lit(job)), scope.columns, scope
    )


def relist_failed_games(
    warehouse: Warehouse, job: str, tried: DataFrame, failed: DataFrame
) -> None:
    """Like ``list_failed_games``, but replace only the entries for the games in ``tried``."""
    failed, tried = (games.withColumn("job", F.lit(job)) for games in (failed, tried))
    warehouse.failed_games.replace(failed, ["job", "season", "game_id"], tried)


def get_new_replies(
    replies: DataFrame, accepted: Table, quarantined: Table
) -> DataFrame:
    """Return responses not yet accepted or quarantined, deduplicated by ``reply_id``."""
    processed_ids = (
        accepted.read().select("reply_id").union(quarantined.read().select("reply_id"))
    )
    return newest(replies, ["reply_id"], ["fetched_at"]).join(
        processed_ids, "reply_id", "left_anti"
    )


def validate_and_route_replies(warehouse: Warehouse, replies: DataFrame) -> None:
    """Append each response exactly once to either ``quarantined_replies`` or ``accepted_replies``.

    The input is scanned once and shuffled once to deduplicate. Only new responses are validated.
    """
    accepted = warehouse.accepted_replies
    quarantined = warehouse.quarantined_replies
    new_replies = get_new_replies(replies, accepted, quarantined)
    validation_results = judged(new_replies).select(*replies.columns, "verdict")
    with spilled(warehouse.spark, validation_results) as validated:
        quarantined.append(
            validated.filter(~is_valid()).withColumn("reason", F.col("verdict"))
        )
        accepted.append(validated.filter(is_valid()), clustered=False)
