"""Token counts and token ids from a ``tokenizers`` or ``sentencepiece`` vocabulary.

Both are Arrow UDFs over batches of roughly equal byte size. Texts of any length are split into
words at safe boundaries, and each distinct word is encoded once per batch. If a probe text shows
that the vocabulary's tokens can span these boundaries, whole texts are encoded instead.

No BOS or EOS token is added, and nothing is truncated or padded. Special token strings inside a
text get the library's default handling. Null and empty texts have no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.batches import (
    BATCH_BYTES,
    rebatch_arrays_by_bytes,
    limit_arrow_batch_size,
    sizes_to_offsets,
    binary_array_from_buffers,
    release_memory,
    split_words,
    uncut,
)
from hoopline.llm.expressions import sanitize_text
from hoopline.session import register_module_by_value

register_module_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
LIBRARY_CALL_BYTES = 64 << 10
BYTE_LEVEL_SPACE = "Ġ"
# Match words with exactly one space-prefixed token, or exactly one end-of-word token, respectively.
ONE_START = r"^ [\p{L}!-~]+$"
ONE_END = r"^ \p{L}+$"
# Covers every kind of word boundary, next to characters that tokenizers often merge across one.
PROBE_TEXT = (
    "It's 12 o'clock,sharp.\n\n  Two  words;\tthen (more)!?\r\nA.b ... été \n end. "
)


def get_vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(
    text: Column | str, vocabulary_path: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Count the tokens in ``text``. Only the counts are sent back from the Python workers.

    ``vocabulary_path`` is a ``.json`` or ``.model`` file on the machine that submits the job.
    """
    return _apply_tokenizer_udf(
        _Tokenizer.counts, "long", text, vocabulary_path, batch_bytes
    )


def token_ids(
    text: Column | str, vocabulary_path: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Encode ``text`` as one binary value of little-endian unsigned 32-bit token ids."""
    return _apply_tokenizer_udf(
        _Tokenizer.ids, "binary", text, vocabulary_path, batch_bytes
    )


def _apply_tokenizer_udf(
    method: Callable[[_Tokenizer, pa.Array], Iterator[pa.Array]],
    return_type: str,
    text: Column | str,
    vocabulary_path: str,
    batch_bytes: int,
) -> Column:
    path = Path(vocabulary_path)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"expected a .json or .model vocabulary, not {vocabulary_path}"
        )
    spark = SparkSession.active()
    load_backend = _LOADERS[path.suffix]
    limit_arrow_batch_size(spark)
    content = spark.sparkContext.broadcast(path.read_bytes())

    def tokenize(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _Tokenizer(load_backend(content.value))
        for texts in rebatch_arrays_by_bytes(arrays, batch_bytes):
            yield from method(tokenizer, texts)
        tokenizer = texts = None
        release_memory()

    return F.arrow_udf(tokenize, return_type)(sanitize_text(text))


class _TokenizerBackend(NamedTuple):
    """An encoder with optional support for recovering word boundaries from token ids.

    If tokens mark word boundaries, ``word_bounds`` returns the word offsets within the ids of
    concatenated words that match the ``plain_word`` regex.
    """

    encode: Callable[[list[str]], list[list[int]]]
    word_bounds: Callable[[np.ndarray], np.ndarray] | None = None
    plain_word: str | None = None


def _load_tokenizers(content: bytes) -> _TokenizerBackend:
    from tokenizers import Tokenizer, pre_tokenizers

    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    vocab = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    covers_all_bytes = all(
        byte + suffix in vocab for byte in pre_tokenizers.ByteLevel.alphabet()
    )
    steps = tokenizer.pre_tokenizer
    steps = steps if isinstance(steps, pre_tokenizers.Sequence) else [steps]
    if not (
        covers_all_bytes
        and any(isinstance(step, pre_tokenizers.ByteLevel) for step in steps)
    ):
        return _TokenizerBackend(encode)
    is_boundary = np.zeros(max(vocab.values()) + 1, bool)
    for token, token_id in vocab.items():
        is_boundary[token_id] = (
            token.endswith(suffix) if suffix else token.startswith(BYTE_LEVEL_SPACE)
        )

    def find_word_offsets(ids: np.ndarray) -> np.ndarray:
        boundaries = np.flatnonzero(is_boundary[ids])
        return (
            np.append(0, boundaries + 1) if suffix else np.append(boundaries, len(ids))
        )

    return _TokenizerBackend(
        encode, find_word_offsets, ONE_END if suffix else ONE_START
    )


def _load_sentencepiece(content: bytes) -> _TokenizerBackend:
    from sentencepiece import SentencePieceProcessor

    return _TokenizerBackend(
        SentencePieceProcessor(model_proto=content, num_threads=1).encode
    )


_LOADERS = {".json": _load_tokenizers, ".model": _load_sentencepiece}


class _Tokenizer:
    def __init__(self, backend: _TokenizerBackend) -> None:
        self._encode, self._word_bounds, plain_word_pattern = backend
        probe = split_words(pa.array([PROBE_TEXT]))
        per_word_ids = chain.from_iterable(
            self._encode(probe.distinct.take(probe.codes).to_pylist())
        )
        can_split = [list(per_word_ids)] == self._encode([PROBE_TEXT])
        self._split = split_words if can_split else uncut
        self._plain_word = plain_word_pattern if can_split else None

    def counts(self, texts: pa.Array) -> Iterator[pa.Array]:
        words = self._split(texts)
        token_counts = (
            pc.binary_length(self._word_ids(words.distinct)).to_numpy()
            // TOKEN_ID_DTYPE.itemsize
        )
        for codes, offsets in words.in_parts():
            yield pa.array(np.diff(sizes_to_offsets(token_counts[codes])[offsets]))

    def ids(self, texts: pa.Array) -> Iterator[pa.Array]:
        words = self._split(texts)
        return words.joined(self._word_ids(words.distinct))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value."""
        is_plain = np.zeros(len(words), bool)
        if self._plain_word:
            is_plain = np.asarray(pc.match_substring_regex(words, self._plain_word))
        encoded = [
            encode(batch.to_numpy(zero_copy_only=False).tolist())
            for encode, mask in (
                (self._as_one_text, is_plain),
                (self._one_by_one, ~is_plain),
            )
            for batch in rebatch_arrays_by_bytes(
                [words.filter(mask)], LIBRARY_CALL_BYTES
            )
        ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return (
            pa.chunked_array(encoded, pa.large_binary()).combine_chunks().take(indices)
        )

    def _as_one_text(self, words: list[str]) -> pa.Array:
        """Encode the words as one string, as per-text overhead costs about as much as a word."""
        ids = np.array(self._encode(["".join(words)])[0], TOKEN_ID_DTYPE)
        offsets = self._word_bounds(ids)
        # Normalization can split a word in two, with no way to tell which word was affected.
        is_aligned = len(offsets) == len(words) + 1
        return (
            binary_array_from_buffers(ids, offsets)
            if is_aligned
            else self._one_by_one(words)
        )

    def _one_by_one(self, words: list[str]) -> pa.Array:
        id_lists = self._encode(words)
        ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
        return binary_array_from_buffers(
            ids, sizes_to_offsets(list(map(len, id_lists)))
        )
