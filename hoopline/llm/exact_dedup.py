"""Exact deduplication against an index that supports inserting and deleting documents.

Texts are equal if they match after collapsing each run of ASCII whitespace to one space. The index
is sharded by digest. Each shard stores a cuckoo filter of its live keys, plus the keys themselves
so that the filter can be rebuilt at twice the size on overflow. A document that misses the filter
is new, and its text needs no further processing. Hits are grouped by key and compared by content,
so neither a false positive nor a key collision ever drops a document.

Null and empty texts are equal. Rows with the same id and equal texts count as one document. Null
ids sort last.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.cuckoo import CuckooFilter
from hoopline.llm.frames import IdSet, with_group_totals
from hoopline.operators.joins import semi_join, not_matching
from hoopline.scratch import materialize
from hoopline.session import (
    register_module_by_value,
    get_shuffle_partitions,
    create_small_dataframe,
)

register_module_by_value(__name__)

KEYS_PER_SHARD = 1_000_000
KEY_HEX_DIGITS = 15

SHARD_SCHEMA = "shard int, filter binary, keys binary"
CONTENT_SCHEMA = "key long, doc_id long, content string"


class InsertResult(NamedTuple):
    """The result of inserting documents into an index.

    ``verdicts`` has one row per document: ``doc_id``, ``keep_id`` (the indexed document with the
    same text, or else the minimum id with that text), ``group_size`` (including the indexed
    document), ``kept`` and ``text_sha256``. ``kept`` has the retained documents with all columns.
    """

    index: DedupIndex
    verdicts: DataFrame
    kept: DataFrame


def deduplicate(docs: DataFrame) -> InsertResult:
    """Deduplicate ``docs`` by inserting them into a new index sized for them."""
    spark = docs.sparkSession
    shard_count = max(
        math.ceil(docs.count() / KEYS_PER_SHARD), get_shuffle_partitions(spark)
    )
    return DedupIndex.empty(spark, shard_count).insert(docs)


@dataclass(frozen=True)
class DedupIndex:
    """An immutable index snapshot. Updates return a new one, so a failed job is safe to rerun.

    Use about one shard per million documents that the index will hold.
    """

    shard_count: int
    shards: DataFrame
    contents: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, shard_count: int) -> DedupIndex:
        shards, contents = (
            create_small_dataframe(spark, [], schema)
            for schema in (SHARD_SCHEMA, CONTENT_SCHEMA)
        )
        return cls(shard_count, shards, contents)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DedupIndex:
        return cls(
            spark.read.parquet(f"{folder}/settings").first().shard_count,
            spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards"),
            spark.read.schema(CONTENT_SCHEMA).parquet(f"{folder}/contents"),
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. It cannot be loaded until the write completes."""
        self.shards.write.parquet(f"{folder}/shards")
        partitioned = self.contents.repartition(self._shard()).sortWithinPartitions(
            "key"
        )
        partitioned.write.parquet(f"{folder}/contents")
        settings = create_small_dataframe(
            self.shards.sparkSession, [(self.shard_count,)], "shard_count int"
        )
        settings.write.parquet(f"{folder}/settings")

    def insert(self, docs: DataFrame) -> InsertResult:
        """Deduplicate ``docs`` against the index and each other, and insert the new ones."""
        digests = materialize(_with_dedup_keys(docs).select("doc_id", "key", "digest"))
        key_counts = digests.select("key").mapInArrow(
            _count_keys, "key long, copies long"
        )
        shards = self._changed(key_counts, _insert_keys)
        hits = shards.select(F.explode("hits").alias("key"))
        candidate_ids = IdSet(semi_join(digests, hits, ["key"]))
        candidates = _verify_candidates(
            candidate_ids.among(docs), semi_join(self.contents, hits, ["key"])
        )

        singleton_columns = {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1),
            "kept": F.lit(True),
        }
        columns = [
            "doc_id",
            *singleton_columns,
            F.lower(F.hex("digest")).alias("text_sha256"),
        ]
        singletons = (
            candidate_ids.removed_from(digests)
            .withColumns(singleton_columns)
            .select(*columns)
        )
        retained_docs = candidate_ids.removed_from(docs).union(
            candidates.filter("kept").select("row.*")
        )
        contents = self.contents.unionByName(
            _with_dedup_keys(retained_docs).select(*self.contents.columns)
        )
        index = replace(self, shards=shards.drop("hits"), contents=contents)
        return InsertResult(
            index, singletons.union(candidates.select(*columns)), retained_docs
        )

    def delete(self, docs: DataFrame) -> DedupIndex:
        """Delete indexed documents by ``doc_id``. Their texts are treated as new if reinserted."""
        ids = IdSet(docs)
        remaining = ids.removed_from(self.contents)
        orphaned_keys = not_matching(
            ids.among(self.contents).select("key"), remaining, ["key"]
        )
        shards = self._changed(orphaned_keys.distinct(), _delete_keys).drop("hits")
        return replace(self, shards=shards, contents=remaining)

    def _shard(self) -> Column:
        return F.pmod(F.hash("key"), F.lit(self.shard_count))

    def _changed(
        self, keys: DataFrame, change: Callable[[_Shard, pa.Table], _Shard]
    ) -> DataFrame:
        def update_shard(shard: tuple, rows: pa.Table, state: pa.Table) -> pa.Table:
            return change(_Shard.read(state), rows).written(shard[0].as_py())

        keys_by_shard = keys.withColumn("shard", self._shard()).groupBy("shard")
        cogrouped = keys_by_shard.cogroup(self.shards.groupBy("shard"))
        return materialize(
            cogrouped.applyInArrow(update_shard, f"{SHARD_SCHEMA}, hits array<long>")
        )


def _with_dedup_keys(docs: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct plus ``doc_id``, ``content``, ``digest`` and ``key``."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    content = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    key = F.conv(F.substring(F.hex("digest"), 1, KEY_HEX_DIGITS), 16, 10).cast("long")
    return (
        docs.select(
            F.struct("*").alias("row"), "doc_id", content.alias("content")
        ).withColumn("digest", F.unhex(F.sha2("content", 256)))
        # Non-nullable, so joins don't push a null check, and the hashing with it, down to the scan.
        .withColumn("key", F.coalesce(key, F.lit(0)))
    )


def _verify_candidates(candidates: DataFrame, indexed: DataFrame) -> DataFrame:
    """Compare content within each key and return ``candidates`` with their keys and dedup results."""
    distinct_docs = (
        _with_dedup_keys(candidates)
        .dropDuplicates(["doc_id", "digest"])
        .select("row.*")
    )
    combined = _with_dedup_keys(materialize(distinct_docs)).unionByName(
        indexed, allowMissingColumns=True
    )
    is_indexed = F.col("row").isNull()
    aggregates = [
        F.coalesce(F.min(F.when(is_indexed, F.col("doc_id"))), F.min("doc_id")).alias(
            "keep_id"
        ),
        F.count("*").alias("group_size"),
        F.bool_or(is_indexed).alias("known"),
    ]
    verified = with_group_totals(combined, ["key", "content"], aggregates).filter(
        ~is_indexed
    )
    return verified.withColumn(
        "kept", ~F.col("known") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts per batch so that a heavily duplicated text does not skew its shard."""
    for batch in batches:
        yield pa.record_batch(batch["key"].value_counts().flatten(), ["key", "copies"])


class _Shard(NamedTuple):
    filter: CuckooFilter
    keys: np.ndarray
    hits: np.ndarray

    @classmethod
    def read(cls, state: pa.Table) -> _Shard:
        empty_keys = np.empty(0, np.int64)
        if not len(state):
            return cls(CuckooFilter.holding(empty_keys), empty_keys, empty_keys)
        (row,) = state.to_pylist()
        return cls(
            CuckooFilter(row["filter"]), np.frombuffer(row["keys"], "<i8"), empty_keys
        )

    def written(self, shard: int) -> pa.Table:
        return pa.table(
            {
                "shard": pa.array([shard], pa.int32()),
                "filter": [self.filter.to_bytes()],
                "keys": [self.keys.astype("<i8").tobytes()],
                "hits": pa.array([self.hits], pa.list_(pa.int64())),
            }
        )


def _insert_keys(shard: _Shard, arrivals: pa.Table) -> _Shard:
    """Probe the filter and insert new keys. A key that occurs more than once is always a hit."""
    key_counts = arrivals.group_by("key", use_threads=False).aggregate(
        [("copies", "sum")]
    )
    key_counts = key_counts.sort_by("key")
    keys = key_counts["key"].to_numpy()
    counts = key_counts["copies_sum"].to_numpy()
    is_hit = shard.filter.contains(keys)
    # A false positive needs its own fingerprint, or deleting the colliding key would remove it too.
    new_keys = np.concatenate(
        [keys[~is_hit], np.setdiff1d(keys[is_hit], shard.keys, assume_unique=True)]
    )
    live_keys = np.concatenate([shard.keys, new_keys])
    overflowed = not shard.filter.insert(new_keys)
    updated_filter = (
        CuckooFilter.holding(live_keys, 2 * shard.filter.buckets)
        if overflowed
        else shard.filter
    )
    is_hit[counts > 1] = updated_filter.contains(keys[counts > 1])
    return _Shard(updated_filter, live_keys, keys[is_hit])


def _delete_keys(shard: _Shard, dead: pa.Table) -> _Shard:
    keys = dead["key"].to_numpy()
    shard.filter.delete(keys)
    return shard._replace(keys=np.setdiff1d(shard.keys, keys, assume_unique=True))
