"""First stage of the Jaccard join: find candidate documents that share segment signatures.

Only signatures are shuffled, packed into arrays. A signature's cost is the number of sets that have
it, and its anchor is their minimum id. Each set allocates a budget of 1 to its cheapest segments
under a global ordering, so two similar sets always select a common signature. Most sets select only
unique signatures and need no further processing. Hot signatures are detected by sampling and
resolved map-side to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hoopline.llm.batches import rebatch_by_bytes, sizes_to_offsets
from hoopline.llm.frames import materialize_narrow
from hoopline.llm.pigeonhole import SizeBands
from hoopline.llm.shingles import mix64, build_shingle_sets
from hoopline.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

SCAN_BATCH_BYTES = 2 << 20
SIGNATURES_PER_BUCKET = 500_000
# Hot signatures over this limit are shuffled normally, which is still exact but more skewed.
MAX_HOT_SIGNATURES = 1_000_000
HOT_SAMPLE_COUNT = 20

# A row holds either a set's metadata for one of its two bands (identified by ``side``), or how many
# of its ``segments`` in that band have this anchor and cost. Payload rows may also hold signatures.
_MATCH_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("doc_id", "side", "n_shingles", "spare", "anchor", "cost", "segments")
)
_BUCKET_PAYLOAD_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("signatures", pa.list_(pa.int32())),
        ("owners", pa.list_(pa.int64())),
        *_MATCH_SCHEMA,
    ]
)


class SegmentSelection(NamedTuple):
    """``n_shingles`` per document, and ``anchor`` and ``n_shingles`` per selected shared segment.

    ``signatures`` estimates the signature count, which bounds the row count of any derived table.
    """

    sizes: DataFrame
    anchors: DataFrame
    signatures: float


def choose_segments(
    texts: DataFrame, shingle_words: int, bands: SizeBands, hot_threshold: int
) -> SegmentSelection:
    """Select segments to join on. Signatures in about ``hot_threshold`` or more sets are hot."""
    hot_signatures, signature_count = _estimate_signature_stats(
        texts, shingle_words, bands, min(1.0, HOT_SAMPLE_COUNT / hot_threshold)
    )
    num_buckets = max(
        math.ceil(signature_count / SIGNATURES_PER_BUCKET),
        get_shuffle_partitions(texts.sparkSession),
    )
    hot_signatures = texts.sparkSession.sparkContext.broadcast(hot_signatures)

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for set_metadata, signatures, owners in _generate_signatures(
            batches, shingle_words, bands
        ):
            hot_indices = pc.index_in(
                signatures, hot_signatures.value["signature"].combine_chunks()
            )
            is_hot = hot_indices.is_valid().to_numpy(zero_copy_only=False)
            hot_stats = hot_signatures.value.take(hot_indices.drop_null())
            hot_matches = _shared(
                signatures[is_hot],
                owners[is_hot],
                hot_stats["anchor"],
                hot_stats["cost"],
            )
            for columns in (set_metadata, hot_matches):
                bucket = (mix64(np.asarray(columns["doc_id"])) % num_buckets).view(
                    np.int64
                )
                yield from _build_null_padded_table(
                    columns | {"bucket": bucket}, _BUCKET_PAYLOAD_SCHEMA
                ).to_batches()
            payloads = partition_by_bucket(
                signatures[~is_hot], owners[~is_hot], num_buckets
            )
            yield from _build_null_padded_table(
                payloads, _BUCKET_PAYLOAD_SCHEMA
            ).to_batches()

    payloads = texts.mapInArrow(
        build_payloads, from_arrow_schema(_BUCKET_PAYLOAD_SCHEMA)
    )
    matches = materialize_narrow(
        payloads.groupBy("bucket").applyInArrow(
            _match_bucket, from_arrow_schema(_MATCH_SCHEMA)
        ),
        signature_count,
    )
    sizes = matches.where("n_shingles IS NOT NULL").groupBy("doc_id").max("n_shingles")

    # Skip up to ``spare`` of each set's highest-cost segments, keeping ties at the cutoff.
    set_window = Window.partitionBy("doc_id", "side")
    cumulative_segments = F.sum("segments").over(
        set_window.orderBy(F.desc("cost"), F.desc("anchor"))
    )
    anchors = matches.select(
        "doc_id",
        "anchor",
        F.max("n_shingles").over(set_window).alias("n_shingles"),
        (cumulative_segments > F.min("spare").over(set_window)).alias("chosen"),
    )
    anchors = anchors.where("chosen AND anchor IS NOT NULL").drop("chosen").distinct()
    return SegmentSelection(
        sizes.toDF("doc_id", "n_shingles"), anchors, signature_count
    )


def _generate_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: SizeBands
):
    """Yield each batch's set metadata columns, signatures and the document id of each signature.

    The lowest bit of a signature encodes its ``side``.
    """
    for batch in rebatch_by_bytes(batches, "text", SCAN_BATCH_BYTES):
        sets = build_shingle_sets(batch["text"], shingle_words)
        members, member_bands = bands.memberships(sets.sizes)
        doc_ids = batch["doc_id"].to_numpy()[members]
        sizes = sets.sizes[members]
        sides = member_bands & 1
        spare_segments = (
            bands.segment_counts[member_bands]
            - bands.max_distance(sizes, member_bands)
            - 1
        )
        set_metadata = {
            "doc_id": doc_ids,
            "side": sides,
            "n_shingles": sizes,
            "spare": spare_segments,
        }
        nonempty = np.flatnonzero(sizes)
        segments = bands.segments(sets.take(members[nonempty]), member_bands[nonempty])
        owners = nonempty[segments.owners]
        yield set_metadata, segments.signatures.view(np.int64) & ~1 | sides[
            owners
        ], doc_ids[owners]


def _estimate_signature_stats(
    texts: DataFrame, shingle_words: int, bands: SizeBands, sample_fraction: float
) -> tuple[pa.Table, float]:
    """Estimate the hot signatures and total signature count. Both affect only load balancing."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, signatures, owners in _generate_signatures(
            batches, shingle_words, bands
        ):
            yield pa.record_batch({"signature": signatures, "doc_id": owners})

    sample = texts.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 48)) < sample_fraction * (1 << 48)
    )
    signature_stats = materialize_narrow(
        sample.mapInArrow(emit_signatures, "signature long, doc_id long")
        .groupBy("signature")
        .agg(F.min("doc_id").alias("anchor"), F.count("*").alias("seen"))
        .withColumn("cost", F.ceil(F.col("seen") / sample_fraction))
    )
    hot_signatures = signature_stats.where(F.col("seen") >= HOT_SAMPLE_COUNT).orderBy(
        F.desc("seen"), "signature"
    )
    return (
        hot_signatures.limit(MAX_HOT_SIGNATURES).toArrow(),
        signature_stats.agg(F.sum("cost")).first()[0] or 0,
    )


def partition_by_bucket(
    signatures: np.ndarray, owners: np.ndarray, num_buckets: int
) -> dict:
    """Bucket signatures by their upper 32 bits, so only the lower 32 bits need to be shuffled."""
    sort_keys = np.sort(
        (signatures >> 32) % num_buckets << 32 | np.arange(len(signatures))
    )
    order = sort_keys & 0xFFFFFFFF
    bucket_ids, counts = np.unique(sort_keys >> 32, return_counts=True)
    offsets = sizes_to_offsets(counts).astype(np.int32)
    return {
        "bucket": bucket_ids,
        "signatures": pa.ListArray.from_arrays(
            offsets, signatures[order].astype(np.int32)
        ),
        "owners": pa.ListArray.from_arrays(offsets, owners[order]),
    }


def _match_bucket(parcels: pa.Table) -> pa.Table:
    signatures, owners = (
        pc.list_flatten(parcels[c]).to_numpy() for c in ("signatures", "owners")
    )
    _, signature_ids, costs = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(costs[signature_ids] > 1)
    signatures = signatures[shared_indices]
    owners = owners[shared_indices]
    signature_ids = signature_ids[shared_indices]
    anchors = np.full(len(costs), np.iinfo(np.int64).max)
    np.minimum.at(anchors, signature_ids, owners)
    matches = _build_null_padded_table(
        _shared(signatures, owners, anchors[signature_ids], costs[signature_ids]),
        _MATCH_SCHEMA,
    )
    passthrough_rows = parcels.select(_MATCH_SCHEMA.names).filter(
        parcels["doc_id"].is_valid()
    )
    return pa.concat_tables([matches, passthrough_rows.cast(_MATCH_SCHEMA)])


def _shared(signatures: np.ndarray, owners: np.ndarray, anchors, costs) -> dict:
    table = pa.table(
        {"doc_id": owners, "side": signatures & 1, "anchor": anchors, "cost": costs}
    )
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return {name: counts[name] for name in table.column_names} | {
        "segments": counts["count_all"]
    }


def _build_null_padded_table(columns: dict, schema: pa.Schema) -> pa.Table:
    """Build a table with the given schema, filling missing columns with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.table({name: columns.get(name, nulls) for name in schema.names}).cast(
        schema
    )
