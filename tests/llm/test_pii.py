"""Tests for PII detection and masking. All addresses, numbers and identifiers are synthetic."""

import random
import re

import pytest

from hoopline.llm import frames
from hoopline.llm.pii import BootstrapConfig, find_personal_data, mask_personal_data
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, with_conflicting_columns

SEEDS_ONLY = BootstrapConfig(rounds=0)
CARD_NUMBER = "4111 1111 1111 1111"


def is_card(value, digits):
    luhn_terms = (
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(map(int, "".join(luhn_terms))) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def collect_identifiers(spark, texts, config):
    rows = find_personal_data(make_documents_df(spark, texts), config).collect()
    return {
        r.text[s.start : s.end] for r in rows for s in r.spans if s.kind == "identifier"
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"a_@.-+ (0é😀",
        "x@y.z",
        "10.0.0.1",
        "256",
        "0000000000007",
        CARD_NUMBER,
        "+1 (555) 010-99",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS, "a@b.c_d@e.f"])
    )
    result_df = find_personal_data(docs, SEEDS_ONLY)
    assert result_df.columns == docs.columns
    for row in result_df.collect():
        assert row.spans == reference_spans(row.text), row.text


def test_masking_handles_long_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " 1",
        "1 " * 100_000,
        "a@" + "b." * 50_000 + "c",
        "é a@b.c " * 20_000,
    ]
    rows = sorted(
        mask_personal_data(make_documents_df(spark, texts), SEEDS_ONLY).collect()
    )
    assert [row.text for row in rows] == [*texts[:2], "<EMAIL>", "é <EMAIL> " * 20_000]


def test_each_bootstrap_round_propagates_confidence_one_hop(spark):
    texts = [f"Reach me at: user{n}@example.com today" for n in range(80)]
    texts += [
        f"reach me at: handle_{n}{n} now, or my alias handle_{n}{n}" for n in range(9)
    ]
    texts += ["their alias ghost-77", "reach me at: home", "see ticket a@example.com"]
    texts += [f"see ticket T-{1000 + n} now" for n in range(5)]
    handles = {f"handle_{n}{n}" for n in range(9)}
    assert collect_identifiers(spark, texts, BootstrapConfig(rounds=1)) == handles
    assert collect_identifiers(spark, texts, BootstrapConfig()) == {
        *handles,
        "ghost-77",
    }


def test_duplicate_seeds_do_not_inflate_pattern_confidence(spark):
    texts = [*["from a@example.com"] * 50, "from 1999-2001"]
    assert collect_identifiers(spark, texts, BootstrapConfig()) == set()


@pytest.mark.parametrize("max_broadcast", [0, frames.MAX_BROADCAST_ENTRIES])
def test_masking_handles_edge_case_rows(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", max_broadcast)
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = [
        (1, f"😀 {CARD_NUMBER}, 10.0.0.1{bom}!", f"😀 <CARD>, <IP>{bom}!"),
        (1, "root@10.0.0.1.example.com", "<EMAIL>"),
        *[(None, "+44 20 7946 0000", "<PHONE>")] * 2,
        (0, "999.1.1.1 and 4111 1111 1111 1112", "999.1.1.1 and 4111 1111 1111 1112"),
        (2, None, None),
        (3, "", ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    expected = sorted((case[::2] for case in cases), key=str)
    assert sorted((row[:2] for row in masked_df.collect()), key=str) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
