import base64
import itertools
import random

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hoopline.llm.byte_bpe import (
    NO_RANK,
    SPLIT_PATTERN,
    RankQueue,
    decode,
    encode,
    read_ranks,
)
from hoopline.llm.tokenizer import get_vocabulary_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    values,
    with_conflicting_columns,
)


@pytest.fixture
def ranks_file():
    return get_vocabulary_path("byte_bpe_multi_50k.tiktoken")


def assert_encodes_like_tiktoken(spark, texts, path, pattern=SPLIT_PATTERN):
    ranks = read_ranks(path)
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    for text, ids in zip(
        texts, values(spark, texts, encode("text", path, pattern)), strict=True
    ):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(
            text or ""
        )


def test_edge_cases_and_long_pre_tokens_match_tiktoken(spark, ranks_file):
    unspaced = generate_text(3, 20_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3_000),
        generate_text(1, 3_000),
        "a" * 200_001,
        "=" * 9_999,
        unspaced,
    ]
    assert_encodes_like_tiktoken(spark, texts, ranks_file)


def test_all_unicode_letters_and_digits_match_tiktoken(spark, ranks_file):
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    assert_encodes_like_tiktoken(spark, ["'s".join(characters)], ranks_file)


def test_custom_split_pattern_matches_tiktoken(spark, ranks_file):
    assert_encodes_like_tiktoken(spark, EDGE_CASE_TEXTS, ranks_file, r"\S+\s*|\s+")


@pytest.mark.parametrize("seed", range(4))
def test_handles_merges_that_create_lower_rank_pairs(spark, tmp_path, seed):
    rng = random.Random(seed)
    candidates = [
        bytes(p) for size in (2, 3, 4, 5) for p in itertools.product(b"ab", repeat=size)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(candidates, 40)]
    path = tmp_path / "shuffled.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(400)]
    assert_encodes_like_tiktoken(spark, texts, str(path))


def test_encode_decode_round_trip(spark, ranks_file):
    decoded = values(
        spark, EDGE_CASE_TEXTS, decode(encode("text", ranks_file), ranks_file)
    )
    assert decoded == [(text or "").encode() for text in EDGE_CASE_TEXTS]


def test_handles_null_ids_empty_input_and_conflicting_columns(spark, ranks_file):
    assert values(spark, [], encode("text", ranks_file)) == []
    docs = with_conflicting_columns(make_documents_df(spark, [(None, "x")]))
    assert docs.select(decode(F.lit(None).cast("binary"), ranks_file)).first()[0] == b""


@pytest.mark.parametrize("ids", [b"\xff\xff\xff\x00", b"\x01\x00"])
def test_decode_rejects_invalid_token_ids(spark, ranks_file, ids):
    with pytest.raises(PythonException, match="ids of the vocabulary"):
        values(spark, ["x"], decode(F.lit(ids), ranks_file))


def test_rank_queue_pops_whole_buckets_in_ascending_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, NO_RANK, 4_096, 64, 0]), np.arange(6))
    assert queue.pop()[0] == 0
    queue.push(np.array([63, 64]), np.array([6, 7]))
    popped = [queue.pop() for _ in range(4)]
    expected = [(63, [6]), (64, [1, 4, 7]), (4_096, [3]), (299_999, [0])]
    assert [(rank, positions.tolist()) for rank, positions in popped] == expected
    assert not queue
