import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hoopline.llm.batches import (
    ROW_OVERHEAD_BYTES,
    rebatch_arrays_by_bytes,
    split_words,
)
from hoopline.llm.tokenizer import token_count, token_ids, get_vocabulary_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    values,
    with_conflicting_columns,
)

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), *[generate_text(2, 40)] * 3]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_vocabulary_path(name)).encode
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_and_ids_match_reference_encoder(spark, name):
    encode = load_reference_encoder(name)
    path = get_vocabulary_path(name)
    expected = [encode(text or "") for text in TEXTS]
    assert values(spark, TEXTS, token_count("text", path, 2_000)) == list(
        map(len, expected)
    )
    actual = values(spark, TEXTS, token_ids("text", path))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_do_not_cross_split_boundaries(name):
    encode = load_reference_encoder(name)
    whitespace = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.text(
            whitespace + "     \n\nastSé'.,!;1日\N{COMBINING ACUTE ACCENT}", max_size=20
        )
    )
    def assert_split_preserves_tokens(text):
        words = split_words(pa.array([text]))
        pieces = words.distinct.take(words.codes).to_pylist()
        assert "".join(pieces) == text
        assert [token for piece in pieces for token in encode(piece)] == encode(text)

    assert_split_preserves_tokens()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_preserves_per_word_token_ids(spark, name):
    rng = random.Random(1)
    fragments = [*"      \naabstéİĠΣ日1$'", "'s", "</w>", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2_000)]
    actual = values(spark, texts, token_ids("text", get_vocabulary_path(name), 300))
    expected = list(map(load_reference_encoder(name), texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_rebatching_splits_and_merges_to_target_byte_size():
    arrays = [pa.array(["x" * 936] * count) for count in (1, 1, 25, 3)]
    batches = rebatch_arrays_by_bytes(arrays, 10 * (936 + ROW_OVERHEAD_BYTES))
    assert [len(batch) for batch in batches] == [10, 10, 10]


def test_handles_empty_input_null_ids_and_conflicting_columns(spark):
    count_col = token_count("text", get_vocabulary_path("word_bpe_49k.json"))
    assert values(spark, [], count_col) == []
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "a b"), (None, None)])
    )
    assert sorted(row[0] for row in docs.select(count_col).collect()) == [0, 2]


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match="json or .model"):
        token_count("text", get_vocabulary_path("byte_bpe_50k.tiktoken"))
