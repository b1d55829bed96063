"""Join helpers that avoid shuffling document text where possible and salt skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.scratch import materialize
from hoopline.session import get_shuffle_partitions

MAX_BROADCAST_ENTRIES = 1_000_000
ROWS_PER_FILE = 500_000
# A row of ids is at least this many times smaller than a document.
NARROWNESS = 32


def materialize_narrow(rows: DataFrame, about: float = 0) -> DataFrame:
    """Materialize narrow rows in fewer files, since shuffle partitions are sized for full texts.

    ``about`` is an approximate upper bound on the row count, if known.
    """
    spark = rows.sparkSession
    min_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // NARROWNESS,
    )
    return materialize(
        rows.coalesce(max(min_partitions, math.ceil(about / ROWS_PER_FILE)))
    )


def broadcast_if_small(rows: DataFrame, entry_count: int) -> DataFrame:
    """Add a broadcast hint if ``entry_count`` is small, assuming a few fixed-size values per entry."""
    return F.broadcast(rows) if entry_count <= MAX_BROADCAST_ENTRIES else rows


class IdSet:
    """The distinct values of a ``doc_id`` column, including null, for filtering document tables.

    A small set is broadcast. A large one requires shuffling the table by id.
    """

    def __init__(self, rows: DataFrame) -> None:
        ids = materialize_narrow(rows.select("doc_id").distinct())
        self._ids = broadcast_if_small(ids, ids.count())

    def among(self, docs: DataFrame) -> DataFrame:
        """Return the ``docs`` whose id is in the set."""
        return self._join(docs, "left_semi")

    def removed_from(self, docs: DataFrame) -> DataFrame:
        """Return the ``docs`` whose id is not in the set."""
        return self._join(docs, "left_anti")

    def _join(self, docs: DataFrame, how: str) -> DataFrame:
        join_condition = F.col("docs.doc_id").eqNullSafe(F.col("ids.doc_id"))
        return docs.alias("docs").join(self._ids.alias("ids"), join_condition, how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Join each row to its group's aggregates, salting by ``doc_id`` to avoid skew."""
    salt = F.pmod(
        F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted = rows.withColumn("salt", salt)
    groups = salted.groupBy(*keys).agg(*aggregates, F.collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")
