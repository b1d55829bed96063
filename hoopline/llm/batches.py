"""Arrow utilities for rebatching texts by byte size and zero-copy word splitting within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from hoopline.session import register_module_by_value

register_module_by_value(__name__)

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
BATCH_BYTES = 32 << 20
# Added to each row's text size so that a batch of empty texts is also bounded.
ROW_OVERHEAD_BYTES = 64
# Chunk sizes for scanning a batch and building its results.
WINDOW_BYTES = 1 << 18
PART_WORDS = 1 << 17
# Releasing less memory than this to the OS costs more in page faults than it saves.
RELEASE_THRESHOLD_BYTES = 1 << 20

ASCII_WHITESPACE = b" \t\n\v\f\r"
TRAILING_PUNCTUATION = b",.;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_WHITESPACE_BYTES = b"\x80\x81\x9a\xc2"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets its own limit.

    By default a batch may hold 64 MB, and the JVM and each Python worker keep several copies of it.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, ARROW_BATCH_BYTES)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    _, offsets_buffer, data = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive element ``offsets``."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert slice sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def concat_by_codes(
    values: pa.Array, codes: np.ndarray, code_offsets: np.ndarray
) -> pa.Array:
    """Concatenate the binary ``values`` indexed by each slice of ``codes``."""
    data, byte_offsets = buffers(values.take(codes))
    return binary_array_from_buffers(data, byte_offsets[code_offsets])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order. A batch ends with the row that brings ``column`` to ``max_bytes``."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield _flush_batches(pending)
                remaining_bytes = max_bytes
    if pending:
        yield _flush_batches(pending)
    release_memory()


def _flush_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate and clear ``pending``, freeing its memory before the result is processed."""
    combined = pa.concat_batches(pending)
    pending.clear()
    if combined.nbytes >= RELEASE_THRESHOLD_BYTES:
        release_memory()
    return combined


def release_memory() -> None:
    """Release unused memory to the OS. A Python worker outlives its task and would retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rebatch_arrays_by_bytes(
    arrays: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """Apply ``rebatch_by_bytes`` to the arrays of a single column."""
    batches = (pa.record_batch({"value": array}) for array in arrays)
    return (batch["value"] for batch in rebatch_by_bytes(batches, "value", max_bytes))


class DictionaryEncodedWords(NamedTuple):
    """Texts stored as indices into a dictionary of ``distinct`` words.

    Text ``i`` is the concatenation of the words indexed by ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def in_parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield codes and offsets a few texts at a time to keep intermediate results small."""
        chunk_starts = np.searchsorted(
            self.bounds, np.arange(0, len(self.codes), PART_WORDS)
        )
        for start, stop in pairwise(sorted({0, *chunk_starts, len(self.bounds) - 1})):
            offsets = self.bounds[start : stop + 1]
            yield self.codes[offsets[0] : offsets[-1]], offsets - offsets[0]

    def joined(self, word_values: pa.Array) -> Iterator[pa.Array]:
        """For each text, concatenate the binary values of its words."""
        return (
            concat_by_codes(word_values, *chunk).cast(pa.binary())
            for chunk in self.in_parts()
        )


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts at boundaries no token can span, so that each distinct word is encoded once.

    Splits occur before ASCII whitespace that follows non-whitespace, and before trailing punctuation
    that follows a lowercase ASCII letter. Each word therefore keeps its leading whitespace.
    """
    data, text_offsets = buffers(texts)
    window_starts = range(0, len(data) + 1, WINDOW_BYTES)
    split_offsets = np.concatenate(
        [_find_split_offsets(data, text_offsets, start) for start in window_starts]
    )
    arrow_buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.string(), len(split_offsets) - 1, arrow_buffers
    ).dictionary_encode()
    release_memory()
    code_offsets = np.searchsorted(split_offsets, text_offsets.astype(np.int32))
    return DictionaryEncodedWords(
        words.dictionary, words.indices.to_numpy(), code_offsets
    )


def uncut(texts: pa.Array) -> DictionaryEncodedWords:
    """Dictionary-encode texts without splitting, treating each text as a single word."""
    encoded = texts.dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(texts) + 1)
    )


def _find_split_offsets(
    data: np.ndarray, text_offsets: np.ndarray, start: int
) -> np.ndarray:
    """Return the offsets of word and text boundaries in the window beginning at ``start``."""
    window = data[start : start + WINDOW_BYTES]
    is_split = np.zeros(WINDOW_BYTES, bool)
    spaces = np.flatnonzero(_isin_bytes(window, ASCII_WHITESPACE))
    prev, second_prev = (data.take(start + spaces - lag, mode="clip") for lag in (1, 2))
    is_split[spaces] = (prev > ord(" ")) & (
        (prev < 0x80) | ~_isin_bytes(second_prev, UNICODE_WHITESPACE_BYTES)
    )
    punctuation = np.flatnonzero(_isin_bytes(window, TRAILING_PUNCTUATION))
    prev = data.take(start + punctuation - 1, mode="clip")
    is_split[punctuation] = (prev >= ord("a")) & (prev <= ord("z"))
    is_split[
        text_offsets[(text_offsets >= start) & (text_offsets < start + WINDOW_BYTES)]
        - start
    ] = True
    return (start + np.flatnonzero(is_split)).astype(np.int32)


def _isin_bytes(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(b in byte_values for b in range(256))), bool
    )
