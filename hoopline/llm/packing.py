"""Pack documents into fixed-size training sequences, splitting only those that are too long.

Uses sum-of-squares bin packing (Csirik et al., 2006): with N(g) open sequences that have capacity
for g more tokens, each piece is placed to minimise the sum of N(g) squared. This keeps many gap
sizes available. Pieces are placed longest first, ties go to the tightest fit, and a new sequence is
opened only when a piece fits in no existing one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.llm.batches import BATCH_BYTES
from hoopline.llm.tokenizer import TOKEN_ID_DTYPE, token_ids
from hoopline.session import register_module_by_value

register_module_by_value(__name__)

SEQUENCE_TOKENS = 2048
# At this shard size, about 0.1% of sequence capacity goes unused.
DOCUMENTS_PER_SHARD = 5_000
# Trade some tokenizer speed for lower memory use while the JVM shuffles and sorts token ids.
SHUFFLE_BATCH_BYTES = 4 << 20

NEW_SEQUENCE, NO_SEQUENCE = 1 << 60, 1 << 61


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and pack the result with ``pack_pieces``."""
    pieces = split_into_pieces(
        docs, vocabulary, end_id, max_tokens, SHUFFLE_BATCH_BYTES
    )
    return pack_pieces(pieces, compute_shard_count(docs), max_tokens)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it so only the first piece can be short.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids``. A null or empty text yields only ``end_id``. Each row is treated as a separate
    document, even if it is a duplicate or its id is null.
    """
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    end_token = F.lit(end_id.to_bytes(bytes_per_token, "little"))
    ids = F.concat(token_ids("text", vocabulary, batch_bytes), end_token)
    num_tokens = (F.length("ids") / bytes_per_token).cast("int")

    def build_piece(end):
        start = F.greatest(end - max_tokens, F.lit(0))
        return F.struct(
            ((end - 1) / max_tokens).cast("int").alias("piece"),
            start.cast("long").alias("start"),
            (end - start).cast("long").alias("length"),
            F.substring(
                "ids", start * bytes_per_token + 1, (end - start) * bytes_per_token
            ).alias("token_ids"),
        )

    end_offsets = F.sequence(
        (num_tokens - 1) % max_tokens + 1, num_tokens, F.lit(max_tokens)
    )
    tokenized = docs.select("doc_id", ids.alias("ids"))
    return tokenized.select(
        "doc_id", F.inline_outer(F.transform(end_offsets, build_piece))
    )


def compute_shard_count(docs: DataFrame) -> int:
    """Return the number of packing shards, which depends only on the data, not on the cluster."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(
    pieces: DataFrame, num_shards: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    A sequence's pieces are contiguous from offset 0. Existing columns with those two names are
    replaced, and all others pass through. A length outside 1 to ``max_tokens`` fails the job. Pieces
    are hash-partitioned into shards and streamed, so each task holds only its open sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_shards))
    sorted_pieces = (
        pieces.repartitionById(num_shards, shard_id.cast("int"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .withColumn("sequence_id", F.shiftleft(shard_id, 32))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(max_tokens)
        for batch in batches:
            placements = [
                sequences.place(length) for length in batch["length"].to_pylist()
            ]
            sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = sequence_ids + batch["sequence_id"].to_numpy()
            columns = [*batch.columns[:-1], pa.array(sequence_ids), pa.array(offsets)]
            yield pa.record_batch(columns, [*batch.schema.names, "offset"])

    added_fields = StructType.fromDDL("sequence_id long, offset long")
    return sorted_pieces.mapInArrow(pack, StructType([*pieces.schema, *added_fields]))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``token_ids`` and per-piece ``doc_ids`` and ``offsets``.

    The offsets mark attention mask boundaries. A group has at most one piece per token.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    concatenated_ids = F.reduce(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class OpenSequences:
    """The partially filled sequences of one shard, indexed by gap (remaining capacity)."""

    def __init__(self, max_tokens: int) -> None:
        self._max_tokens = max_tokens
        self._by_gap: list[list[int]] = [[] for _ in range(max_tokens)]
        self._counts = np.zeros(max_tokens + 1, np.int64)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the shard-local sequence id and the offset."""
        if not 0 < (length or 0) <= self._max_tokens:
            raise ValueError(
                f"expected a length from 1 to {self._max_tokens}, not {length}"
            )
        gap = self._best_gap(length)
        if gap == self._max_tokens:
            sequence_id = self._opened
            self._opened += 1
        else:
            sequence_id = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._max_tokens - gap

    def _best_gap(self, length: int) -> int:
        # Using gap g changes the sum by (1 - 2 N(g)) + (1 + 2 N(g - length)). The second term
        # is dropped for an exact fit, which closes the sequence.
        gap_counts = self._counts[length:]
        deltas = 2 * (1 + self._counts[: len(gap_counts)] - gap_counts)
        deltas[0] -= 1
        deltas[gap_counts == 0] = NO_SEQUENCE
        deltas[-1] = NEW_SEQUENCE
        return length + int(deltas.argmin())
