import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from hoopline.llm import frames
from hoopline.llm.components import connected_components
from hoopline.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from hoopline.llm.pigeonhole import SizeBands, merge_component_labels
from hoopline.llm.shingles import build_shingle_sets
from hoopline.session import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    make_word,
)


def reference_shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width, threshold):
    sets, labels = [reference_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and denominator * len(a & b) >= numerator * len(a | b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def make_near_duplicates(seed, num_groups, group_size, vocab_size=5_000):
    """Generate edited, truncated and extended texts with many pairs near any Jaccard threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_text(seed, 30).split()
    for _ in range(num_groups):
        size = rng.choice([2, 6, 12, 25, 60, 150])
        variants = [
            generate_text(rng.random(), size, vocab_size).split()
            + boilerplate * (size % 2)
        ]
        for _ in range(group_size - 1):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(1 + size // 20)):
                words[rng.randrange(len(words))] = make_word(rng.randrange(vocab_size))
            prefix_len = max(1, len(words) - rng.randrange(2 + size // 8))
            variants.append(
                words[:prefix_len]
                + generate_text(rng.random(), rng.randrange(3)).split()
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
@pytest.mark.parametrize("width, vocabulary", [(1, 40), (2, 12), (4, 5_000)])
def test_single_task_clusters_match_brute_force(threshold, width, vocabulary):
    texts = make_near_duplicates(width, 60, 5, vocabulary)
    sets = build_shingle_sets(pa.array(texts), width)
    labels = merge_component_labels(sets, np.arange(len(texts)), SizeBands(threshold))
    assert list(zip(range(len(texts)), sets.sizes, labels)) == brute_force_clusters(
        texts, width, threshold
    )


@pytest.mark.parametrize("width, threshold", [(5, 0.8), (1, 0.85)])
def test_distributed_clusters_match_brute_force(spark, width, threshold):
    long_text = generate_text(9, 40_000)
    texts = [
        *make_near_duplicates(1, 120, 4),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nB ",
        long_text,
        long_text[9_000:],
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    actual = find_near_duplicates(docs, width, threshold).collect()
    assert sorted(actual) == brute_force_clusters(texts, width, threshold)


def test_hot_signatures_and_block_splitting_preserve_clusters(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", 0)
    template = generate_text(5, 80)
    variants = [f"{template} {generate_text(n, 3 + n % 20)}" for n in range(150)]
    near_duplicates = [
        f"{template} {generate_text(n, 16)} {suffix}"
        for n in range(200, 230)
        for suffix in "xy"
    ]
    texts = [
        *make_near_duplicates(2, 4, 60),
        *variants,
        *near_duplicates,
        *[generate_text(6, 30)] * 200,
    ]
    actual = find_near_duplicates(
        make_documents_df(spark, texts), 4, 0.85, block_shingles=2_500, hot_sets=40
    )
    assert sorted(actual.collect()) == brute_force_clusters(texts, 4, 0.85)


def test_handles_inclusive_threshold_and_null_or_duplicate_ids(spark):
    a = generate_text(1, 24).split()
    b = generate_text(2, 25).split()
    rows = [(7, a), (3, a[:20]), (3, a[:20]), (None, a), (8, b), (9, b[:20]), (9, a)]
    rows += [(1, []), (2, [])]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(n, " ".join(words)) for n, words in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        1,
        2,
        3,
        3,
        8,
        None,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_handles_long_chains(spark):
    ids = random.Random(1).sample(range(-500, 500), 120)
    chains = [ids[:100], ids[100:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in itertools.pairwise(chain)
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "doc_id long, component_id long")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(actual.collect()) == sorted(expected)
