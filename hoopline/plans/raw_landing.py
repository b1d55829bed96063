"""Ingest raw game log, roster, career, biography and scoreboard responses into typed tables.

The output folder is readable by ``LandingZone``, so every load job can run on it directly.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators.joins import prepare_skew_lookup
from hoopline.operators.latest import newest, get_first_n_per_key
from hoopline.plans.quarantine import get_new_replies
from hoopline.schemas import LANDING_SCHEMAS
from hoopline.scratch import spilled
from hoopline.session import run_concurrently
from hoopline.sources.box_replies import REPLY_ORDER, VALID, is_valid
from hoopline.sources.raw_feeds import (
    FEEDS,
    SCOREBOARD_GAME_FIELDS,
    SCOREBOARD_TEAM_FIELDS,
    TABULAR_FEEDS,
    validate_feed_responses,
)
from hoopline.sources.tables import Table, TableSpec

log = logging.getLogger(__name__)

_REQUEST_SCHEMA = "reply_id bigint, league_id string, request_key string"
_POSITION_COLUMNS = {"career": "line_no"}
# Deduplication keys for rows within a response. Not every feed has one.
_ROW_KEYS = {"game_log": ["game_id", "team_id"], "roster": ["person_id"]}
_FEED_TABLES = {
    "game_log": TableSpec(
        "game_log.parquet",
        f"{LANDING_SCHEMAS['game_log']}, reply_id bigint, request_key string",
        ("reply_id", "game_id", "team_id"),
    ),
    "roster": TableSpec(
        "roster_rows.parquet",
        f"person_id bigint, display_first_last string, {_REQUEST_SCHEMA}, fetched_at timestamp",
        ("reply_id", "person_id"),
    ),
    "career": TableSpec(
        "career_lines.parquet",
        f"{LANDING_SCHEMAS['career_lines']}, {_REQUEST_SCHEMA}",
        ("reply_id", "line_no"),
    ),
    "biography": TableSpec(
        "player_bios.parquet",
        f"{LANDING_SCHEMAS['player_bios']}, {_REQUEST_SCHEMA}",
        ("reply_id", "row_no"),
    ),
    "scoreboard": TableSpec(
        "scoreboard_polls.parquet",
        f"{LANDING_SCHEMAS['scoreboard_polls']}, reply_id bigint, request_key string",
        ("reply_id",),
    ),
}
_ROSTER_TABLE = TableSpec("roster.parquet", LANDING_SCHEMAS["roster"], ("person_id",))
_AUDIT_TABLE = TableSpec(
    "landed_replies",
    f"{_REQUEST_SCHEMA}, endpoint string, fetched_at timestamp, rows_listed bigint",
    ("reply_id",),
)
_QUARANTINE_TABLE = TableSpec(
    "quarantined_feed_replies",
    f"{LANDING_SCHEMAS['feed_replies']}, reason string",
    ("reply_id",),
)


class FeedLanding:
    """An output folder with one table per feed, plus the ``roster``, audit and quarantine tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.feeds = {
            feed: Table(spark, folder, spec) for feed, spec in _FEED_TABLES.items()
        }
        self.roster, self.ledger, self.quarantine = (
            Table(spark, folder, spec)
            for spec in (_ROSTER_TABLE, _AUDIT_TABLE, _QUARANTINE_TABLE)
        )

    def land(self, replies: DataFrame) -> None:
        """Ingest responses that are not yet loaded or quarantined, including superseded ones.

        Bodies are parsed once. Game log and roster rows with a null key column are dropped, and
        duplicates within a response keep the first occurrence. The audit table (``ledger``) is
        written last, so an interrupted run is safe to retry.
        """
        new_replies = get_new_replies(replies, self.ledger, self.quarantine)
        with spilled(self.spark, validate_feed_responses(new_replies)) as validated:
            reply_count = validated.count()
            log.info("raw feeds: %d new replies", reply_count)
            if not reply_count and self.ledger.exists():
                return
            valid_replies = validated.filter(is_valid())
            invalid_replies = validated.filter(~is_valid())
            writes = [partial(self._add_rows, feed, valid_replies) for feed in FEEDS]
            quarantine_rows = invalid_replies.withColumn("reason", F.col("verdict"))
            run_concurrently(
                self.spark, [*writes, partial(self.quarantine.append, quarantine_rows)]
            )
            self.ledger.append(valid_replies)

    def account(self) -> DataFrame:
        """Return each response's validation result, row counts, null count and total points."""
        row_metrics = reduce(DataFrame.unionByName, map(self._row_figures, FEEDS))
        reply_metrics = row_metrics.groupBy("reply_id").agg(
            F.count("*").alias("rows_landed"),
            F.sum("null_values").alias("null_values"),
            F.try_sum("pts").alias("pts"),
        )
        replies = self.ledger.read().withColumn("reason", F.lit(VALID))
        return (
            replies.unionByName(self.quarantine.read(), allowMissingColumns=True)
            .join(reply_metrics, "reply_id", "left")
            .fillna(0)
            .selectExpr(
                *("reply_id", "endpoint", "reason AS verdict", "rows_landed"),
                *("rows_listed - rows_landed AS rows_dropped", "null_values", "pts"),
            )
        )

    def _add_rows(self, feed: str, valid_replies: DataFrame) -> None:
        df = replies = valid_replies.filter(F.col("endpoint") == feed)
        if feed in TABULAR_FEEDS:
            position_column = _POSITION_COLUMNS.get(feed, "row_no")
            df = df.select(
                "*", F.posexplode(feed).alias(position_column, "row")
            ).select("*", "row.*")
        if key := _ROW_KEYS.get(feed):
            df = get_first_n_per_key(
                df.dropna(subset=key), ["reply_id", *key], ["row_no"], 1, "rank"
            )
        self.feeds[feed].append_new(df.withColumn("poll_id", F.col("reply_id")))
        if feed == "roster" and not (replies.isEmpty() and self.roster.exists()):
            self.roster.overwrite(self._current_roster(replies))

    def _current_roster(self, new_replies: DataFrame) -> DataFrame:
        """Return one row per player, active if in a league's latest response (which may be empty)."""
        existing_replies = self.ledger.read().filter("endpoint = 'roster'")
        replies = existing_replies.unionByName(
            new_replies.select(*existing_replies.columns)
        )
        latest_replies = newest(replies, ["league_id"], REPLY_ORDER)
        latest_replies = latest_replies.select(
            "reply_id", F.lit(True).alias("is_active")
        )
        roster_rows = (
            self.feeds["roster"]
            .read()
            .join(prepare_skew_lookup(latest_replies), "reply_id", "left")
        )
        return newest(
            roster_rows.fillna(False), ["person_id"], ["is_active", *REPLY_ORDER]
        )

    def _row_figures(self, feed: str) -> DataFrame:
        df = self.feeds[feed].read()
        if feed in TABULAR_FEEDS:
            columns = [
                field.column
                for field in TABULAR_FEEDS[feed]
                if field.column in df.columns
            ]
            points = F.col("pts") if "pts" in columns else F.lit(0)
        else:
            df, sides = df.select("reply_id", F.inline("games")), (
                "home_team",
                "away_team",
            )
            columns = [field.column for field in SCOREBOARD_GAME_FIELDS]
            columns += [
                f"{side}.{field.column}"
                for side in sides
                for field in SCOREBOARD_TEAM_FIELDS
            ]
            points = F.try_add(
                *(F.coalesce(f"{side}.score", F.lit(0)) for side in sides)
            )
        return df.select(
            "reply_id", _count_nulls(columns).alias("null_values"), points.alias("pts")
        )


def _count_nulls(columns: list[str]) -> Column:
    return sum(F.col(name).isNull().cast("int") for name in columns)
