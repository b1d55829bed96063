"""Byte-level BPE from a merge ranks file, producing the same ids as tiktoken for ordinary text.

The distinct pre-tokens of a batch are stored in one linked list of bytes. A priority queue holds a
bucket of list positions per rank, and a hierarchical bitmap finds the lowest rank in use. Each
bucket is merged in bulk, skipping entries that other merges have made stale. Nothing is rescanned,
so a one-megabyte pre-token costs the same as a megabyte of short ones.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.batches import (
    rebatch_arrays_by_bytes,
    limit_arrow_batch_size,
    buffers,
    concat_by_codes,
    binary_array_from_buffers,
    split_words,
    uncut,
)
from hoopline.llm.expressions import sanitize_text
from hoopline.llm.tokenizer import TOKEN_ID_DTYPE
from hoopline.session import register_module_by_value

register_module_by_value(__name__)

# The split pattern that the GPT-2 family of vocabularies was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Ranges of letters and digits added after Unicode 16. tiktoken does not classify them as such.
NEWER_CODE_POINTS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6
187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF
2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F
"""

ENCODE_BATCH_BYTES = 6 << 20
DECODE_BATCH_BYTES = 2 << 20
NO_RANK = np.iinfo(np.int32).max


def encode(text: Column | str, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode ``text`` as a binary value of little-endian unsigned 32-bit token ids.

    ``ranks_file`` is a file on the driver with one line per token: its base64-encoded bytes and its
    rank. Each match of ``pattern``, which must not contain capturing groups, is encoded
    independently. There are no special tokens. Null and empty texts produce an empty binary value.
    """
    spark = SparkSession.active()
    ranks = read_ranks(ranks_file)
    limit_arrow_batch_size(spark)
    tables = spark.sparkContext.broadcast(
        (_build_decode_table(ranks), *_build_merge_tables(ranks))
    )

    def bpe_encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(*tables.value, pattern)
        for texts in rebatch_arrays_by_bytes(arrays, ENCODE_BATCH_BYTES):
            yield from encoder.encode(texts)

    return F.arrow_udf(bpe_encode, "binary")(sanitize_text(text))


def decode(ids: Column | str, ranks_file: str) -> Column:
    """Decode packed token ids to bytes. Null decodes to empty bytes; an unknown id fails the job."""
    spark = SparkSession.active()
    limit_arrow_batch_size(spark)
    tokens = spark.sparkContext.broadcast(_build_decode_table(read_ranks(ranks_file)))

    def bpe_decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        in_vocab = np.append(
            tokens.value.is_valid().to_numpy(zero_copy_only=False), False
        )
        for batch in rebatch_arrays_by_bytes(arrays, DECODE_BATCH_BYTES):
            data, offsets = buffers(batch)
            offsets, remainders = np.divmod(offsets, TOKEN_ID_DTYPE.itemsize)
            if (
                remainders.any()
                or not in_vocab.take(data.view(TOKEN_ID_DTYPE), mode="clip").all()
            ):
                raise ValueError("expected 32-bit ids of the vocabulary")
            yield concat_by_codes(
                tokens.value, data.view(TOKEN_ID_DTYPE), offsets
            ).cast(pa.binary())

    return F.arrow_udf(bpe_decode, "binary")(F.coalesce(ids, F.lit(b"")))


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read each token's rank, which is also its id. All 256 single bytes must be tokens."""
    lines = (
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} does not rank all 256 bytes")
    return ranks


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def _build_merge_tables(
    ranks: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each byte's id, the sorted mergeable id pairs, and the rank of each merged pair."""
    merges = sorted(
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    pairs, merge_ranks = np.array(
        [*merges, (NO_RANK << 32 | NO_RANK, NO_RANK)], np.int64
    ).T.copy()
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return byte_ids, pairs, merge_ranks.astype(np.int32)


class RankQueue:
    """A priority queue of positions, bucketed by rank and indexed by a hierarchical bitmap.

    Each bit in a level indicates whether the corresponding 64-bit word one level down is nonzero.
    """

    def __init__(self, rank_count: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels: list[list[int]] = []
        while rank_count > 1 or not self._levels:
            rank_count = (rank_count + 63) >> 6
            self._levels.append([0] * rank_count)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with ``NO_RANK``."""
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NO_RANK])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, bit: int) -> None:
        for level in self._levels:
            level[bit >> 6] |= 1 << (bit & 63)
            bit >>= 6

    def _unmark(self, bit: int) -> None:
        for level in self._levels:
            level[bit >> 6] &= ~(1 << (bit & 63))
            bit >>= 6
            if level[bit]:
                break


class _Encoder:
    def __init__(
        self,
        tokens: pa.Array,
        byte_ids: np.ndarray,
        pairs: np.ndarray,
        merge_ranks: np.ndarray,
        pattern: str,
    ) -> None:
        self._tokens = tokens
        self._byte_ids = byte_ids
        self._pairs = pairs
        self._merged = merge_ranks
        self._pattern = pattern
        # Splitting into words first is only known to be safe for the default pattern.
        self._split = split_words if pattern == SPLIT_PATTERN else uncut

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        words = self._split(texts)
        pattern = _compile_split_pattern(self._pattern, words.distinct)
        matches = map(pattern.findall, words.distinct.to_numpy(zero_copy_only=False))
        matches = pa.array(matches, pa.large_list(pa.large_string()))
        pretokens = matches.flatten().cast(pa.large_binary()).dictionary_encode()
        ids_by_pretoken = self._merge(pretokens.dictionary)
        ids_by_word = concat_by_codes(
            ids_by_pretoken, pretokens.indices.to_numpy(), matches.offsets.to_numpy()
        )
        return words.joined(ids_by_word)

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        """Apply BPE merges and return each pre-token's ids. Sentinel nodes delimit the pre-tokens."""
        data, offsets = buffers(pretokens)
        ids = np.insert(self._byte_ids[data], offsets, NO_RANK)
        sentinels = offsets + np.arange(len(offsets))
        # A pre-token in the vocabulary is emitted as one token, even if no merges lead to it.
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(NO_RANK).to_numpy()
        ids[1:][np.repeat(vocab_ids != NO_RANK, np.diff(sentinels))] = NO_RANK
        ids[sentinels[:-1][vocab_ids != NO_RANK] + 1] = vocab_ids[vocab_ids != NO_RANK]

        nodes = np.arange(len(ids), dtype=np.int32)
        prev_node, next_node = nodes - 1, nodes + 1
        ranks = np.append(self._ranks(ids[:-1], ids[1:]), np.int32(NO_RANK))
        queue = RankQueue(len(self._tokens))
        queue.push(ranks, nodes)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[ranks[candidates] == rank])
            if not len(candidates):
                continue
            positions = _drop_overlapping_pairs(candidates, next_node)
            while True:
                left = prev_node[positions]
                right = next_node[next_node[positions]]
                adjacent = 1 + np.flatnonzero(right[:-1] == positions[1:])
                left[adjacent] = positions[adjacent - 1]
                left_ids = ids[left]
                left_ids[adjacent] = rank
                left_ranks = self._ranks(left_ids, rank)
                right_ranks = self._ranks(rank, ids[right])
                selected = _select_rank_ordered_merges(
                    positions, np.minimum(left_ranks, right_ranks) < rank, sentinels
                )
                if len(selected) == len(positions):
                    break
                deferred = np.setdiff1d(candidates, selected)
                queue.push(ranks[deferred], deferred)
                positions = selected
            ids[next_node[positions]] = ranks[next_node[positions]] = NO_RANK
            ids[positions], next_node[positions], prev_node[right] = (
                rank,
                right,
                positions,
            )
            right_ranks[adjacent - 1] = NO_RANK
            ranks[positions] = right_ranks
            ranks[left] = left_ranks
            queue.push(
                np.concatenate([right_ranks, left_ranks]),
                np.concatenate([positions, left]),
            )
        live_nodes = np.flatnonzero(ids != NO_RANK)
        return binary_array_from_buffers(
            ids[live_nodes].astype(TOKEN_ID_DTYPE),
            np.searchsorted(live_nodes, sentinels),
        )

    def _ranks(
        self, left_ids: np.ndarray | int, right_ids: np.ndarray | int
    ) -> np.ndarray:
        pairs = np.asarray(left_ids, np.int64) << 32 | right_ids
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NO_RANK)


def _compile_split_pattern(pattern: str, texts: pa.Array) -> regex.Pattern:
    """Compile ``pattern`` for use on ``texts``.

    If they contain any ``NEWER_CODE_POINTS``, exclude those from the letter and digit classes.
    """
    ranges = (span.split("-") for span in NEWER_CODE_POINTS.split())
    newer_chars = (
        "["
        + "".join(
            "-".join(chr(int(code_point, 16)) for code_point in span) for span in ranges
        )
        + "]"
    )
    if not pc.any(pc.match_substring_regex(texts, newer_chars)).as_py():
        return regex.compile(pattern)
    return regex.compile(
        regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--{newer_chars}]", pattern), regex.VERSION1
    )


def _drop_overlapping_pairs(positions: np.ndarray, next_node: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each overlapping run such as "aaaa"."""
    overlapping = next_node[positions[:-1]] == positions[1:]
    if not overlapping.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, overlapping), 0, indices)
    )
    return positions[(indices - run_starts) % 2 == 0]


def _select_rank_ordered_merges(
    positions: np.ndarray, creates_lower_rank: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Select each pre-token's merges up to and including the first that creates a lower-rank pair.

    That new pair must be merged before the remaining positions.
    """
    if not creates_lower_rank.any():
        return positions
    pretoken_indices = np.searchsorted(sentinels, positions)
    prefix_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
    return positions[
        prefix_counts
        == prefix_counts[np.searchsorted(pretoken_indices, pretoken_indices)]
    ]
