"""Synthetic texts and DataFrame helpers shared by the tests."""

import random

from hoopline.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "It's  a test,isn't it?  \n\n  We'll see.\tOK ",
    "MiXeD CaSe ÉCOLE Straße İstanbul ΟΔΟΣ ΟΔΟΣ.",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} wide\N{EM SPACE}\n\x85 next \x1c x\x1f  y",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}alone \N{ZERO WIDTH NO-BREAK SPACE}mark",
    "日本語のテキストには空白がありません。 한국어 ภาษาไทย",
    "emoji 😀👍🏽 and a null \x00 byte",
    "before <|endoftext|> after<|startoftext|>.",
    "1234567890 3.14 ... !!! ??? a.b.c",
    "ab" * 5_000,
    " " * 3_000 + "x",
]

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key content digest shard salt kept keep_id ids piece length offset sequence_id lot label "
    "score cell task anchor component_id n_shingles spans value kind text_key license dice bigrams"
).split()


def make_documents_df(spark, texts):
    """Build a documents DataFrame from (doc_id, text) tuples or texts, using their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def generate_text(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_word(word_id):
    return "".join("bcdfghjklm"[int(digit)] + "a" for digit in str(word_id))


def values(spark, texts, column):
    """Evaluate the ``column`` expression for each text and return the results in doc_id order."""
    return [
        row[1]
        for row in sorted(
            make_documents_df(spark, texts).select("doc_id", column).collect()
        )
    ]
