"""Detect licence texts and notices by the Dice coefficient of word bigrams, using Spark built-ins.

A document's passages are its whole text, its paragraphs, its lines and its sentences. They are
compared with the templates ignoring case, punctuation, layout and the spelling of "licence".
Two filters prune nearly all comparisons with no false negatives. Size filter: with threshold t, a
passage can match a template of n distinct bigrams only if it has between n t / (2 - t) and
n (2 - t) / t of its own. Prefix filter: it must also share at least m = n t / (2 - t) bigrams with
the template, and hence at least one from any subset of more than n - m of the template's bigrams.
The longest bigrams are used for that subset because they tend to be the rarest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.expressions import index_range, let, sanitize_text
from hoopline.llm.license_templates import TEMPLATES

MIN_DICE = 0.8
MAX_TEMPLATE_CHARACTERS = 10_000_000

WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"
# Delimiters for paragraphs (any line without words, even with comment marks), lines and sentences.
PASSAGE_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"(?<=[.!?])\s")

Templates = Mapping[str, Sequence[str]]


def scan_licenses(
    docs: DataFrame, templates: Templates = TEMPLATES, min_dice: float = MIN_DICE
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` and ``dice``, and ``licenses`` for each input row.

    ``licenses`` is a sorted array of all matching licences. If nothing matches, as for a null or
    empty text, the three columns are null, 0 and empty. Ties are broken by licence name. Rows with
    the same id, even a null one, share their matches.
    """
    best_match = F.min(F.struct(-F.col("dice"), "license"))
    matches = (
        find_license_matches(docs, templates, min_dice)
        .groupBy(F.col("doc_id").alias("matched_id"))
        .agg(
            best_match.license.alias("license"),
            F.max("dice").alias("dice"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left")
        .withColumn("dice", F.coalesce("dice", F.lit(0.0)))
        .withColumn("licenses", F.coalesce("licenses", F.array()))
        .drop("matched_id")
    )


def find_license_matches(
    docs: DataFrame, templates: Templates = TEMPLATES, min_dice: float = MIN_DICE
) -> DataFrame:
    """Return the best ``license`` and ``dice`` per distinct ``doc_id`` and matching ``passage``.

    ``templates`` maps each licence name to its template texts.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"expected a threshold above 0 and at most 1, not {min_dice}")
    template_index = _build_template_index(docs.sparkSession, templates, min_dice)
    keys = {
        key for row in template_index.select("keys").collect() for key in row["keys"]
    }
    has_key = F.expr(
        f"exists(bigrams, b -> b IN ({', '.join(map(str, [0, *sorted(keys)]))}))"
    )
    text = sanitize_text("text")
    passages = F.array_distinct(
        F.concat(
            F.array(text),
            *(F.split(text, pattern) for pattern in PASSAGE_SPLIT_PATTERNS),
        )
    )
    candidate_docs = docs.select(
        "doc_id", "text", _extract_bigrams(text).alias("bigrams")
    ).filter(has_key)
    candidate_pairs = (
        candidate_docs.select("doc_id", F.explode_outer(passages).alias("passage"))
        # Explode a one-element array so the value is computed once, not once per join condition.
        .withColumn(
            "own",
            F.explode_outer(
                F.array(F.array_distinct(_extract_bigrams(F.col("passage"))))
            ),
        )
        .withColumn("size_band", _size_band(F.size("own")))
        .join(F.broadcast(template_index.drop("keys")), "size_band")
        .filter(F.size("own").between(F.col("min_size"), F.col("max_size")))
    )
    dice = (
        2
        * F.size(F.array_intersect("own", "bigrams"))
        / (F.size("own") + F.size("bigrams"))
    )
    return (
        candidate_pairs.withColumn("dice", dice)
        .filter(F.col("dice") >= min_dice)
        .groupBy("doc_id", "passage")
        .agg(
            F.min(F.struct(-F.col("dice"), "license")).license.alias("license"),
            F.max("dice").alias("dice"),
        )
    )


def _extract_words(text: Column) -> Column:
    normalized = F.regexp_replace(F.lower(text), "licenc", "licens")
    return F.regexp_extract_all(normalized, F.lit(WORD_PATTERN), 0)


def _extract_bigrams(text: Column, encode_bigram=F.xxhash64) -> Column:
    def build_bigrams(words: Column) -> Column:
        return F.transform(
            index_range(F.size(words) - 1),
            lambda i: encode_bigram(words[i], words[i + 1]),
        )

    return let(_extract_words(text), build_bigrams)


def _size_band(size: Column) -> Column:
    return F.length(F.bin(size))


def _build_template_index(
    spark: SparkSession, templates: Templates, min_dice: float
) -> DataFrame:
    """Return one row for each template and each band of passage sizes that it can match."""
    entries = [(name, text) for name, texts in templates.items() for text in texts]
    if sum(len(text) for _, text in entries) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"expected at most {MAX_TEMPLATE_CHARACTERS} characters of templates"
        )
    template_array = F.array(
        *(F.struct(F.lit(name), F.lit(text)) for name, text in entries)
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(template_array.cast("array<struct<license: string, text: string>>"))
    )

    def build_sort_key(first: Column, second: Column) -> Column:
        return F.struct(
            -F.length(F.concat(first, second)), F.xxhash64(first, second).alias("code")
        )

    bigrams = F.sort_array(
        F.array_distinct(_extract_bigrams(F.col("text"), build_sort_key))
    ).code
    # Subtract an epsilon from the ratio so that floating-point rounding never tightens a bound.
    size = F.size("bigrams")
    ratio = min_dice / (2 - min_dice) - 1e-9
    return (
        templates_df.select("license", bigrams.alias("bigrams"))
        .filter(size > 0)
        .withColumns(
            {"min_size": F.ceil(size * ratio), "max_size": F.floor(size / ratio)}
        )
        .withColumn(
            "keys", F.slice("bigrams", 1, size - F.col("min_size").cast("int") + 1)
        )
        .withColumn(
            "size_band",
            F.explode(
                F.sequence(_size_band(F.col("min_size")), _size_band(F.col("max_size")))
            ),
        )
    )
