import pytest
from pyspark.sql import functions as F

from hoopline.llm.fingerprints import (
    CHARACTER_PATTERN,
    compute_fingerprint,
    fingerprint_similarity,
    align_anchors,
    extract_syncmers,
)
from hoopline.session import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    values,
    with_conflicting_columns,
)


def evaluate_on_pair(spark, text_a, text_b, column):
    return (
        create_small_dataframe(spark, [(text_a, text_b)], "a string, b string")
        .select(column)
        .first()[0]
    )


@pytest.mark.parametrize("k", [4, 7])
def test_syncmers_are_kmers_with_minimum_smer_at_either_end(spark, k):
    text = generate_text(1, 60, vocabulary=30)
    smers = [text[pos : pos + 2] for pos in range(len(text) - 1)]
    char_hashes = (F.xxhash64(F.substring("text", pos, 1)) for pos in (1, 2))
    smer_hashes = values(spark, smers, F.xxhash64(*char_hashes))
    windows = [smer_hashes[pos : pos + k - 1] for pos in range(len(text) - k + 1)]
    expected = [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    (syncmers,) = values(
        spark, [text], extract_syncmers("text", k, 2, CHARACTER_PATTERN)
    )
    assert [anchor.position for anchor in syncmers] == expected
    kmers = {(text[pos : pos + k], anchor) for pos, anchor in syncmers}
    assert len(kmers) == len(dict(kmers)) == len({anchor for _, anchor in kmers})


def test_aligns_shared_passage_at_different_offsets(spark):
    passage = generate_text(1, 60)
    text_a = f"{generate_text(2, 10)} {passage} {generate_text(3, 50)}"
    text_b = f"{generate_text(4, 37)}\n{passage}"
    pairs = evaluate_on_pair(
        spark,
        text_a,
        text_b,
        align_anchors(extract_syncmers("a"), extract_syncmers("b")),
    )
    assert {pair.second - pair.first for pair in pairs} == {27}
    starts = [9, *(pair.first for pair in pairs), 65]
    assert max(current - previous for previous, current in zip(starts, starts[1:])) <= 4


def test_alignment_skips_ambiguous_repeated_passage(spark):
    passage = generate_text(1, 30)
    alignment = align_anchors(extract_syncmers("a"), extract_syncmers("b"))
    assert evaluate_on_pair(spark, f"{passage} {passage}", passage, alignment) == []


def test_similarity_reflects_text_overlap(spark):
    similarity = fingerprint_similarity(
        compute_fingerprint("a"), compute_fingerprint("b")
    )
    shared = generate_text(1, 2_000)
    only_a = generate_text(2, 1_000)
    only_b = generate_text(3, 1_000)
    score = evaluate_on_pair(
        spark, f"{shared} {only_a}", f"{shared} {only_b}", similarity
    )
    assert score == pytest.approx(0.5, abs=0.03)
    assert evaluate_on_pair(spark, only_a, only_b, similarity) == 0
    assert (
        evaluate_on_pair(spark, only_a, only_a, similarity)
        == evaluate_on_pair(spark, None, "", similarity)
        == 1
    )
    unspaced = "".join(chr(0x4E00 + 37 * n % 5_000) for n in range(600))
    assert evaluate_on_pair(
        spark, unspaced, unspaced[:300], similarity
    ) == pytest.approx(0.5, abs=0.08)


def test_fingerprint_handles_edge_case_inputs(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 500, generate_text(1, 200_000)]
    actual = values(spark, texts, compute_fingerprint("text"))
    assert (
        all(actual)
        and len(set(actual[:4])) == 1
        and len(set(actual[3:])) == len(texts) - 3
    )
    assert values(spark, [], compute_fingerprint("text")) == []
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "a"), (None, "a")])
    )
    assert docs.select(compute_fingerprint("text")).collect() == [(actual[4],)] * 2
