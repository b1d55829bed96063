"""Finding and masking personal data by bootstrapping, in built-in functions only.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The words
around them are patterns, such as "account no _". Other tokens that look like identifiers are the
candidates. Patterns and distinct values form a graph over the whole corpus, scored in rounds as in
Snowball (Agichtein and Gravano, 2000): a pattern's confidence is the mean trust in the values that
it extracts, and a candidate is trusted as far as its best confident pattern. What one round
discovers can make further patterns confident in the next.

Offsets count code points, and ends are exclusive. Null and empty texts have no spans. Every row
gets the spans of its own text, whether its id is null or repeated.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.llm.expressions import let, running, sanitize_text
from hoopline.llm.frames import broadcast_if_small
from hoopline.operators.joins import prepare_skew_lookup, semi_join
from hoopline.scratch import materialize, materialize_with_cleanup

DISCOVERED_KIND = "identifier"
CONTEXT_CHARACTERS = 64


class _PiiDetector(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn(digit, place):
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn)
    return (F.size(terms) <= 19) & (
        F.reduce(terms, F.lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(8, 15)


# Each pattern starts only where a run starts and never gives back what it took, so it needs linear
# time and no stack however long a text's words or rows of digits are.
DETECTORS = {
    "email": _PiiDetector(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _PiiDetector(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": _PiiDetector(r"[0-9](?:[ -]?+[0-9]){15,}+", _is_card_number),
    "phone": _PiiDetector(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
PII_KINDS = (*DETECTORS, DISCOVERED_KIND)

# Six or more letters, digits and joining marks, with a digit among the first 64.
_CANDIDATE_PATTERN = (
    r"(?<!\w)(?=[A-Za-z_./-]{0,63}+[0-9])(?=[\w./-]{5}[./-]?\w)\w++(?:[./-]\w++)*+"
)
_ANY_DETECTOR_PATTERN = "|".join(shape.pattern for shape in DETECTORS.values())

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# Decimals add up to the same sum in any order, so no threshold hangs on partitioning.
_SCORE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Each pattern starts with ``doubt`` untrusted values, so that few seeds prove little."""

    rounds: int = 3
    min_confidence: float = 0.7
    doubt: float = 1.0


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """``docs`` with ``spans``, which replaces a column of that name.

    It is an array of ``kind``, ``start`` and ``end``, ordered by ``KINDS`` and then by start. Spans
    of different kinds may overlap.
    """
    row = F.col("row").withField("spans", F.col("spans"))
    return _with_spans(docs, settings).select(row.alias("row")).select("row.*")


def mask_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind, as ``<EMAIL>``. Null stays null."""
    text = F.when(
        F.size("spans") > 0, mask_spans(sanitize_text("row.text"), F.col("spans"))
    )
    row = F.col("row").withField("text", text.otherwise(F.col("row.text")))
    return _with_spans(docs, settings).select(row.alias("row")).select("row.*")


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with placeholders for ``spans``. Those that overlap share the first one's."""

    def rebuilt(wide: Column, ordered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder takes off one byte-order mark, which must not be the text's own.
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        def pieces(covered: Column) -> Column:
            def piece(span, at):
                label = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
                lead = F.concat(between(covered[at], span.start), label)
                return F.when(span.start >= covered[at], lead)

            tail = between(F.element_at(covered, -1), F.length(text))
            return F.concat(F.array_join(F.transform(ordered, piece), ""), tail)

        return let(
            F.array_prepend(running(ordered.end, lambda a, b: F.greatest(a, b)), 0),
            pieces,
        )

    def earliest_then_longest(a: Column, b: Column) -> Column:
        return F.when(a.start == b.start, b.end - a.end).otherwise(a.start - b.start)

    ordered = F.array_sort(spans, earliest_then_longest)
    # With four bytes to each character, a piece is found without counting from the beginning.
    return let(
        F.encode(text, "UTF-32"), lambda wide: let(ordered, lambda o: rebuilt(wide, o))
    )


def _with_spans(docs: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Each document as the struct ``row``, beside its ``spans``."""
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    )

    def compute() -> DataFrame:
        mentions = materialize(_extract_mentions(keyed))
        found = semi_join(
            mentions.filter("NOT seed"),
            _discover_identifiers(mentions, settings),
            ["value"],
        )
        order = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("order")
        spans = F.sort_array(F.collect_set(F.struct(order, "start", "end", "kind")))
        spans = F.transform(spans, lambda s: F.struct(s.kind, s.start, s.end)).cast(
            _SPANS_TYPE
        )
        accepted = mentions.filter("seed").union(found)
        return accepted.groupBy("doc_id", "text_key").agg(spans.alias("spans"))

    spans = materialize_with_cleanup(docs.sparkSession, compute)
    spans = broadcast_if_small(spans, spans.agg(F.sum(F.size("spans"))).first()[0] or 0)
    joined = keyed.join(spans, ["doc_id", "text_key"], "left")
    return joined.select(
        "row", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def _find_matches(
    text: Column, pattern: str, kind: str, keep: Callable[[Column], Column]
) -> Column:
    """The leftmost matches that do not overlap, with their surroundings, less those not kept."""

    def located(values: Column, gaps: Column) -> Column:
        def match(end, at):
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.substring(gaps[at], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                F.substring(gaps[at + 1], 1, CONTEXT_CHARACTERS).alias("after"),
            )

        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(running(steps, lambda a, b: a + b), match)

    def if_any(values: Column) -> Column:
        found = let(F.split(text, pattern), lambda gaps: located(values, gaps))
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    found = let(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)
    return F.filter(found, lambda match: keep(match.value))


def _extract_mentions(keyed: DataFrame) -> DataFrame:
    """A row for each seed and candidate. Its value and patterns are kept only as hashes."""
    text = F.col("text")
    seeds = [
        _find_matches(text, s.pattern, kind, s.is_valid)
        for kind, s in DETECTORS.items()
    ]
    # What has a known shape is never a candidate, nor is any part of it, even if it is not valid.
    others = _find_matches(
        text,
        f"{_ANY_DETECTOR_PATTERN}|{_CANDIDATE_PATTERN}",
        DISCOVERED_KIND,
        lambda v: ~v.rlike(_ANY_DETECTOR_PATTERN),
    )

    def words(side: str, pattern: str) -> Column:
        plain = F.regexp_replace(
            F.regexp_replace(F.lower(side), "[0-9]+", "0"), r"\s+", " "
        )
        return F.nullif(F.regexp_extract(plain, pattern, 0), F.lit(""))

    one = words("before", r"\S+ ?$")
    two = words("before", r"\S+ \S+ ?$")
    around = F.concat(one, F.lit(" _ "), words("after", r"^ ?\S+"))
    patterns = F.array_compact(F.array(one, two, around))
    return (
        keyed.select("doc_id", "text_key", sanitize_text("row.text").alias("text"))
        .filter(text.rlike("[0-9@]"))
        .select("doc_id", "text_key", F.inline(F.concat(*seeds, others)))
        .select(
            *("doc_id", "text_key", "kind", "start", "end"),
            (F.col("kind") != DISCOVERED_KIND).alias("seed"),
            F.xxhash64(F.lower("value")).alias("value"),
            F.transform(patterns, lambda pattern: F.xxhash64(pattern)).alias(
                "patterns"
            ),
        )
    )


def _discover_identifiers(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """The ``value`` and ``trust`` of the candidates that confident patterns extract."""
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "value", "seed"
    ).distinct()
    edges = materialize(edges)
    totals = edges.groupBy("pattern").agg(
        F.count_if("seed").alias("seeds"),
        (F.count("*") + settings.doubt).alias("values"),
    )
    open_edges = materialize(
        edges.filter("NOT seed").join(prepare_skew_lookup(totals), "pattern")
    )
    trusted = open_edges.select(
        "value", F.lit(0).cast(_SCORE_TYPE).alias("trust")
    ).filter("false")
    state = (0, None)
    for _ in range(settings.rounds):
        support = F.max("seeds") + F.coalesce(F.sum("trust"), F.lit(0))
        confident = (
            open_edges.join(trusted, "value", "left")
            .groupBy("pattern")
            .agg((support / F.max("values")).cast(_SCORE_TYPE).alias("confidence"))
            .filter(F.col("confidence") >= settings.min_confidence)
        )
        extracted = open_edges.join(prepare_skew_lookup(confident), "pattern")
        trusted = materialize(
            extracted.groupBy("value").agg(F.max("confidence").alias("trust"))
        )
        earlier = state
        state = tuple(trusted.agg(F.count("*"), F.sum("trust")).first())
        if state == earlier:
            break
    return trusted
