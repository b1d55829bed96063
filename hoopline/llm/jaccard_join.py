"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

1. ``shared_segments`` finds the few documents that can have a match, and which of them to compare.
2. Documents that must be compared form a cell. Cells are packed into tasks of bounded size, where
   ``pigeonhole`` indexes subsets and their one-deletion neighbours, and verifies the candidates.
   A task returns one edge per document rather than every pair in a cluster.
3. A cell too large for one task is split into blocks that share some pivots, which connects a huge
   cluster of duplicates in linear time. Members outside that cluster are then compared, block by
   block, with every document they could still match. Splitting a cell never loses an edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.batches import rebatch_by_bytes, limit_arrow_batch_size
from hoopline.llm.components import connected_components
from hoopline.llm.expressions import sanitize_text
from hoopline.llm.frames import IdSet, broadcast_if_small, materialize_narrow
from hoopline.llm.pigeonhole import SizeBands, merge_component_labels
from hoopline.llm.shared_segments import (
    SIGNATURES_PER_BUCKET,
    SCAN_BATCH_BYTES,
    partition_by_bucket,
    choose_segments,
)
from hoopline.llm.shingles import mix64, build_shingle_sets
from hoopline.operators.joins import prepare_skew_lookup, semi_join
from hoopline.scratch import materialize, materialize_with_cleanup
from hoopline.session import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 250_000
HOT_SIGNATURE_MIN_SETS = 100_000
# Fixed per-document overhead in a block, measured in shingles.
DOCUMENT_SHINGLES = 32
# The fraction of a block taken up by its cell's pivots.
PIVOT_FRACTION = 1 / 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
    hot_sets: int = HOT_SIGNATURE_MIN_SETS,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles`` and ``component_id``.

    Two documents match if the Jaccard similarity of their sets from ``build_shingle_sets`` is at
    least ``threshold``. The component id is the minimum id in the connected component. Null and
    blank texts match nothing. Rows with a null id are dropped. Rows that share an id count as one
    document, with the matches of all its texts and the shingle count of the largest.

    ``block_shingles`` and ``hot_sets`` affect how the work is distributed, but never the result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    bands = SizeBands(threshold)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    texts = texts.filter("doc_id IS NOT NULL")

    def compute_components() -> DataFrame:
        sizes, anchors, estimated_rows = choose_segments(
            texts, shingle_words, bands, hot_sets
        )
        members = _assign_cells(anchors, block_shingles, estimated_rows)
        candidate_texts = (
            IdSet(members).among(texts).withColumn("text_key", F.xxhash64("text"))
        )
        block_join = _BlockJoin(
            materialize(candidate_texts),
            shingle_words,
            threshold,
            block_shingles,
            estimated_rows,
        )
        return sizes.join(block_join.components(members), "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )

    return materialize_with_cleanup(docs.sparkSession, compute_components)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows with each cluster's minimum id, and all rows with a null id or no words."""
    clusters = find_near_duplicates(docs, shingle_words, threshold)
    return IdSet(clusters.filter("component_id < doc_id")).removed_from(docs)


def _assign_cells(
    anchors: DataFrame, block_shingles: int, estimated_rows: float
) -> DataFrame:
    """Return ``doc_id``, ``cell``, the document's ``weight`` and the cell's number of ``blocks``.

    Documents that share an anchor go to one cell: the minimum anchor that any of them has.
    Near-duplicates are thus compared once, however many subsets they share, and cells do not grow
    without bound through transitive merges.
    """
    min_anchor = F.min("anchor").over(Window.partitionBy("doc_id"))
    anchors = materialize_narrow(
        anchors.withColumn("least", min_anchor), estimated_rows
    )
    anchor_cells = anchors.groupBy("anchor").agg(
        F.min("least").alias("cell"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    members = (
        anchors.join(prepare_skew_lookup(anchor_cells.filter("shared")), "anchor")
        .groupBy("doc_id", "cell")
        .agg((F.max("n_shingles") + DOCUMENT_SHINGLES).alias("weight"))
        .transform(materialize_narrow, estimated_rows)
    )
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    return materialize_narrow(
        members.join(prepare_skew_lookup(block_counts), "cell"), estimated_rows
    )


def _assigned_block_id(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _all_block_ids(num_blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_blocks) - 1)


def _count_unshared_signatures(parcels: pa.Table) -> pa.Table:
    """Count the signatures unique to each set. Hash collisions only undercount, which is safe."""
    signatures, set_ids = (
        pc.list_flatten(parcels[c]).to_numpy() for c in ("signatures", "owners")
    )
    _, first_indices, counts = np.unique(
        signatures, return_index=True, return_counts=True
    )
    unique_set_ids, unshared_counts = np.unique(
        set_ids[first_indices[counts == 1]], return_counts=True
    )
    return pa.table({"set": unique_set_ids, "private": unshared_counts})


class _BlockJoin:
    def __init__(
        self,
        texts: DataFrame,
        shingle_words: int,
        threshold: float,
        block_shingles: int,
        estimated_rows: float,
    ) -> None:
        self._texts = texts
        self._width = shingle_words
        self._about = estimated_rows
        self._threshold = threshold
        self._block_shingles = block_shingles

    def components(self, members: DataFrame) -> DataFrame:
        total_weight, max_blocks = (
            members.agg(F.sum("weight"), F.max("blocks")).fillna(1).first()
        )
        parallelism = members.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(math.ceil(total_weight / self._block_shingles), parallelism)
        is_pivot = (
            F.pmod(
                F.xxhash64("cell", "doc_id"), F.ceil(F.col("blocks") / PIVOT_FRACTION)
            )
            == 0
        )
        block_ids = F.when(is_pivot, _all_block_ids("blocks")).otherwise(
            F.array(_assigned_block_id("blocks"))
        )
        task_id = F.when(F.col("blocks") > 1, F.xxhash64("cell", "block")).otherwise(
            F.pmod(F.xxhash64("cell"), F.lit(num_tasks))
        )
        assignments = members.withColumn("block", F.explode(block_ids))
        assignments = assignments.withColumns(
            {"task": task_id, "component_id": F.col("doc_id")}
        )
        initial_components = connected_components(self._links(assignments), self._about)
        if max_blocks == 1:
            return initial_components
        cross_block_edges = self._links(
            self._stray_seats(members.filter("blocks > 1"), initial_components)
        )
        return connected_components(
            initial_components.union(cross_block_edges), self._about
        )

    def _stray_seats(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Co-locate members outside their cell's largest component with all possible matches."""
        labelled = members.join(components, "doc_id", "left").select(
            "doc_id",
            "cell",
            "weight",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        component_sizes = labelled.groupBy("cell", "component_id").count()
        largest_components = component_sizes.groupBy("cell").agg(
            F.max(F.struct("count", "component_id")).alias("main")
        )
        is_outlier = F.col("component_id") != F.col("main.component_id")
        labelled = self._kept(
            labelled.join(prepare_skew_lookup(largest_components), "cell").withColumn(
                "stray", is_outlier
            )
        )
        labelled = semi_join(labelled, labelled.filter("stray"), ["cell"])
        labelled = self._kept(labelled.join(self._leeway(labelled), ["doc_id", "cell"]))

        cell_bounds = labelled.groupBy("cell").agg(
            F.min("private").alias("least_private"),
            F.max(F.when(F.col("stray"), F.col("room"))).alias("most_room"),
        )
        candidates = (
            labelled.join(prepare_skew_lookup(cell_bounds), "cell")
            .filter("room >= least_private AND (stray OR private <= most_room)")
            .transform(self._kept)
        )
        outlier_weight = F.when(F.col("stray"), F.col("weight"))
        block_counts = candidates.groupBy("cell").agg(
            F.ceil(F.sum("weight") / self._block_shingles).alias("columns"),
            F.ceil(F.sum(outlier_weight) / self._block_shingles).alias("rows"),
        )
        candidates = candidates.join(
            prepare_skew_lookup(block_counts.filter("rows > 0")), "cell"
        )
        outliers = candidates.filter("stray").withColumn(
            "row", _assigned_block_id("rows")
        )
        all_candidates = candidates.withColumn("column", _assigned_block_id("columns"))
        assignments = outliers.withColumn(
            "column", F.explode(_all_block_ids("columns"))
        ).unionByName(
            all_candidates.withColumn("row", F.explode(_all_block_ids("rows")))
        )
        return assignments.withColumn("task", F.xxhash64("cell", "row", "column"))

    def _leeway(self, members: DataFrame) -> DataFrame:
        """Compute the bounds used to prune candidates within a cell.

        ``private`` counts a member's unshared shingles, and ``room`` is the most a match may have.
        X and Y can match only if X's shared shingles, divided by all of X's plus Y's unshared ones,
        reach the threshold. This prunes documents filled in from the same template, which match in
        many segments.
        """
        shingle_words = self._width
        total_weight = members.agg(F.sum("weight")).first()[0]
        num_buckets = math.ceil((total_weight or 1) / SIGNATURES_PER_BUCKET)

        def emit_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text", SCAN_BATCH_BYTES):
                shingle_sets = build_shingle_sets(batch["text"], shingle_words)
                cell_ids, set_ids = (
                    batch[c].to_numpy().repeat(shingle_sets.sizes)
                    for c in ("cell", "set")
                )
                signatures = (shingle_sets.tokens + mix64(cell_ids)).view(np.int64)
                yield pa.record_batch(
                    partition_by_bucket(signatures, set_ids, num_buckets)
                )

        member_texts = self._with_texts(members.select("doc_id", "cell", "weight"))
        member_texts = member_texts.withColumn(
            "set", F.xxhash64("doc_id", "text_key", "cell")
        )
        unshared_counts = (
            member_texts.select("set", "cell", "text")
            .mapInArrow(
                emit_signatures,
                "bucket long, signatures array<int>, owners array<long>",
            )
            .groupBy("bucket")
            .applyInArrow(_count_unshared_signatures, "set long, private long")
            .groupBy("set")
            .agg(F.sum("private").alias("private"))
        )
        num_shingles = F.col("weight") - DOCUMENT_SHINGLES
        slack = (
            F.ceil((num_shingles - F.col("private")) / self._threshold) - num_shingles
        )
        return (
            member_texts.join(unshared_counts, "set", "left")
            .fillna(0, ["private"])
            .groupBy("doc_id", "cell")
            .agg(F.min("private").alias("private"), F.max(slack).alias("room"))
        )

    def _kept(self, df: DataFrame) -> DataFrame:
        return materialize_narrow(df, self._about)

    def _with_texts(self, df: DataFrame) -> DataFrame:
        df = self._kept(df)
        return self._texts.join(broadcast_if_small(df, df.count()), "doc_id")

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Self-join each ``task`` and return edges between similar documents' component ids."""
        shingle_words = self._width
        bands = SizeBands(self._threshold)

        def find_edges(table: pa.Table) -> pa.Table:
            ids = table["component_id"].to_numpy()
            texts = table["text"].combine_chunks()
            texts = texts.dictionary_encode()
            text_indices = texts.indices.to_numpy()
            labels = np.full(len(texts.dictionary), ids.max())
            np.minimum.at(labels, text_indices, ids)
            min_ids = merge_component_labels(
                build_shingle_sets(texts.dictionary, shingle_words), labels, bands
            )[text_indices]
            return pa.table(
                {"doc_id": ids[min_ids < ids], "component_id": min_ids[min_ids < ids]}
            )

        task_texts = self._with_texts(
            assignments.select("doc_id", "task", "component_id")
        )
        tasks = task_texts.select("task", "component_id", "text").groupBy("task")
        return tasks.applyInArrow(find_edges, "doc_id long, component_id long")
