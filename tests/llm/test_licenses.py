import random
import re

import pytest

from hoopline.llm.license_templates import TEMPLATES
from hoopline.llm.licenses import scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def bigrams(text):
    words = re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text.lower())
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_candidate_filtering_matches_brute_force(spark, min_dice):
    rng = random.Random(1)
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    texts = []
    for _, template in templates * 2:
        words = re.findall(r"[A-Za-z0-9]+(?:\.[0-9]+)*", template)
        start = rng.randrange(len(words) // 2 + 1)
        texts.append(
            " ".join([*words[start:], generate_text(start, rng.randrange(len(words)))])
        )
    actual = sorted(
        scan_licenses(make_documents_df(spark, texts), min_dice=min_dice).collect()
    )
    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    for doc_bigrams, row in zip(map(bigrams, texts), actual, strict=True):
        neg_dice, name = min(
            (-2 * len(doc_bigrams & t) / (len(doc_bigrams) + len(t)), name)
            for name, t in template_bigrams
        )
        assert (row.license, row.dice) == (
            (name, -neg_dice) if -neg_dice >= min_dice else (None, 0)
        )


def test_detects_notices_in_lines_sentences_and_comments(spark):
    filler = generate_text(1, 200)
    comment = "\n".join(f" * {line}" for line in TEMPLATES["GPL-3.0"][0].splitlines())
    cases = {
        f"{filler}\nRELEASED under the  MIT licence\n{filler}": ["MIT"],
        f"{filler}. Licensed under CC BY-NC 4.0. {filler}": ["CC-BY-NC-4.0"],
        f"/* {filler}\n *\n{comment}\n */\n{filler}": ["GPL-3.0"],
        f"Copyright 2020 Someone\n\n{TEMPLATES['BSD-2-Clause'][0]}": ["BSD-2-Clause"],
        "# SPDX-License-Identifier: MPL-2.0\nDistributed under the ISC License": [
            "ISC",
            "MPL-2.0",
        ],
        "They were released under the old law and never had a licence.": [],
    }
    actual = sorted(scan_licenses(make_documents_df(spark, list(cases))).collect())
    assert [row.licenses for row in actual] == list(cases.values())


def test_handles_edge_case_rows_and_tied_templates(spark):
    templates = {"B": ["free for all"], "A": ["Free, for all!", "", "word"]}
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        *[(None, "free for all")] * 2,
    ]
    actual = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows)), templates
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row[1:] == (("A", 1, ["A"]) if row.doc_id is None else (None, 0, []))
    assert scan_licenses(make_documents_df(spark, []), templates).collect() == []
