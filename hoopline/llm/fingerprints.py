"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions only.

A k-mer, a run of k symbols, is chosen if the least of its s-mers by hash is its first or its last.
That depends on the k-mer alone, so a passage gives the same anchors wherever it stands. About 2 in
k - s + 1 k-mers are chosen, and texts that share 2k - s - 1 symbols in a row share an anchor.

A text without a syncmer, such as a short, empty or null one, has one anchor for all its symbols.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopline.llm.expressions import index_range, let, sanitize_text

# Thai, Lao, Chinese and Japanese, which do not part their words by spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

KMER, SMER = 6, 2


def extract_syncmers(
    text: Column | str, k: int = KMER, s: int = SMER, symbols: str = WORD_PATTERN
) -> Column:
    """The text's anchors in order, as structs of ``position``, in symbols, and a 64-bit ``anchor``.

    The symbols are the matches of the pattern ``symbols``, such as ``WORDS`` or ``CHARACTERS``.
    """
    if not 0 < s < k - 1:
        raise ValueError("expected 0 < s < k - 1")
    last = k - s

    def hashed(values: Column, start: Column, count: int) -> Column:
        return F.xxhash64(*(values[start + step] for step in range(count)))

    def anchor(position: Column, value: Column) -> Column:
        return F.struct(position.alias("position"), value.alias("anchor"))

    def closed(smers: Column) -> Column:
        def at_edge(start):
            inner = [smers[start + step] for step in range(1, last)]
            least_inner = F.least(*inner) if len(inner) > 1 else inner[0]
            return F.least(smers[start], smers[start + last]) <= least_inner

        return F.filter(index_range(F.size(smers) - last), at_edge)

    def anchors(codes: Column) -> Column:
        smers = F.transform(
            index_range(F.size(codes) - s + 1), lambda at: hashed(codes, at, s)
        )
        chosen = F.transform(
            let(smers, closed), lambda at: anchor(at, hashed(codes, at, k))
        )
        whole = F.array(anchor(F.lit(0), F.xxhash64(codes)))
        return let(
            chosen, lambda found: F.when(F.size(found) > 0, found).otherwise(whole)
        )

    found = F.regexp_extract_all(sanitize_text(text), F.lit(symbols), 0)
    return let(F.transform(found, lambda symbol: F.xxhash64(symbol)), anchors)


def compute_fingerprint(
    text: Column | str, k: int = KMER, s: int = SMER, symbols: str = WORD_PATTERN
) -> Column:
    """The upper halves of the text's anchors: distinct, ascending, in hex, joined by commas."""
    anchors = extract_syncmers(text, k, s, symbols)
    halves = F.transform(
        anchors, lambda chosen: F.shiftrightunsigned(chosen.anchor, 32)
    )
    ordered = F.sort_array(F.array_distinct(halves))
    return F.array_join(F.transform(ordered, lambda half: F.hex(half)), ",")


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """The share of two fingerprints' anchors that both have, from 0 to 1."""

    def jaccard(a: Column, b: Column) -> Column:
        return let(
            F.size(F.array_intersect(a, b)), lambda n: n / (F.size(a) + F.size(b) - n)
        )

    return let(
        F.split(first, ","),
        lambda a: let(F.split(second, ","), lambda b: jaccard(a, b)),
    )


def align_anchors(first: Column, second: Column) -> Column:
    """Line up two results of ``syncmers``, as structs of ``first`` and ``second`` positions.

    Only anchors that occur once in each text are used, since the others are ambiguous. A stretch
    of pairs with equal difference is a shared passage.
    """

    def tagged(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors, lambda a: F.array(a.anchor, F.lit(side), a.position)
        )

    def pairs(both: Column) -> Column:
        def unique_pair(at):
            anchor = both[at][0]
            around = F.array(F.get(both, at - 1)[0], F.get(both, at + 2)[0])
            alone = ~F.coalesce(F.array_contains(around, anchor), F.lit(False))
            return (both[at + 1][0] == anchor) & (both[at][1] < both[at + 1][1]) & alone

        def positions(at):
            return F.struct(both[at][2].alias("first"), both[at + 1][2].alias("second"))

        matched = F.filter(index_range(F.size(both) - 1), unique_pair)
        return F.sort_array(F.transform(matched, positions))

    return let(F.sort_array(F.concat(tagged(first, 0), tagged(second, 1))), pairs)
