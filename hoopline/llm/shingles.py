"""Build word shingle sets for a batch of texts, stored as sorted 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hoopline.llm.batches import sizes_to_offsets, concat_ranges
from hoopline.session import register_module_by_value

register_module_by_value(__name__)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class ShingleSets(NamedTuple):
    """Shingle sets stored in a flat array. Set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return ShingleSets(
            self.tokens[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Return each text's distinct shingles of ``shingle_words`` consecutive words.

    A text with fewer words yields one shingle, and a blank text yields none. Words are split on
    ASCII whitespace, and only A to Z are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = words.indices.to_numpy()
    word_bounds = word_lists.offsets.to_numpy().astype(np.int64)
    # Splitting a blank text gives one empty word.
    has_words = (
        pc.binary_length(words.dictionary).to_numpy()[word_ids[word_bounds[:-1]]] > 0
    )
    counts = np.maximum(np.diff(word_bounds) - shingle_words + 1, 1) * has_words

    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(
        word_hashes[word_ids], np.repeat(word_bounds[1:], shingle_words - 1), 0
    )
    rolling_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    starts = word_bounds[:-1] + (shingle_words - 1) * np.arange(len(texts))
    return _distinct(
        ShingleSets(
            mix64(rolling_hashes[concat_ranges(starts, counts)]),
            sizes_to_offsets(counts),
        )
    )


def _distinct(multisets: ShingleSets) -> ShingleSets:
    for start, stop in pairwise(multisets.bounds.tolist()):
        multisets.tokens[start:stop].sort()
    is_duplicate = np.zeros(len(multisets.tokens) + 1, bool)
    is_duplicate[1:-1] = multisets.tokens[1:] == multisets.tokens[:-1]
    is_duplicate[multisets.bounds] = False
    duplicates_before = np.searchsorted(np.flatnonzero(is_duplicate), multisets.bounds)
    return ShingleSets(
        multisets.tokens[~is_duplicate[:-1]], multisets.bounds - duplicates_before
    )
