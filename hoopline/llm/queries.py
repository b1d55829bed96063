"""Ready-made queries of ``(spark, data_dir)`` over a folder that holds ``documents.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.files import Location
from hoopline.llm import byte_bpe, packing, pii
from hoopline.llm.exact_dedup import deduplicate
from hoopline.llm.jaccard_join import find_near_duplicates
from hoopline.llm.language_id import fit_language_model, predict_language
from hoopline.llm.licenses import scan_licenses
from hoopline.llm.tokenizer import TOKEN_ID_DTYPE, token_count, get_vocabulary_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
TOKEN_COUNT_VOCABULARY_FILE = "word_bpe_49k.json"
MERGE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

INPUT_SPLIT_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so it is processed in parallel."""
    location = Location(spark, f"{data_dir}/documents.parquet")
    docs = spark.read.parquet(location.path)
    if location.is_file() and location.size() <= INPUT_SPLIT_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_documents(spark, data_dir)
    pieces = packing.split_into_pieces(
        docs, get_vocabulary_path(PACKING_VOCABULARY), END_ID
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack_pieces(checksummed_pieces, packing.compute_shard_count(docs))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of its token ids and decoded bytes."""
    ranks_path = get_vocabulary_path(MERGE_RANKS_FILE)
    # Exploding a one-element array stops the optimizer from re-encoding for each use of the ids.
    token_ids = F.explode_outer(F.array(byte_bpe.encode("text", ranks_path)))
    return (
        read_documents(spark, data_dir)
        .select("doc_id", token_ids.alias("ids"))
        .select(
            "doc_id",
            (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2(byte_bpe.decode("ids", ranks_path), 256).alias("decoded_sha256"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and a comma-separated list of all matches."""
    license_matches = scan_licenses(read_documents(spark, data_dir))
    return license_matches.withColumn("licenses", F.array_join("licenses", ","))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = read_documents(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", get_vocabulary_path(TOKEN_COUNT_VOCABULARY_FILE)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (s) GROUP BY 1, 2),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return docs.select(
        "doc_id", "held_out", predict_language("text", model).alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return deduplicate(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).verdicts


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW equal AS (PARTITION BY content)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of seed spans, and all spans as text."""
    seed_spans = F.filter("spans", lambda span: span.kind != pii.DISCOVERED_KIND)
    return pii.find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(_count_spans(kind).alias(f"n_{kind}") for kind in pii.DETECTORS),
        F.sha2(_format_spans(seed_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _count_spans(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
