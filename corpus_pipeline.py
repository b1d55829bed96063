"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage, which
is first materialized as Parquet. Every stage except the last preserves its input columns. All
stages accept an empty DataFrame; see the operator docstrings for edge cases.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.exact_dedup import deduplicate
from hoopline.llm.jaccard_join import drop_near_duplicates
from hoopline.llm.language_id import fit_language_model, filter_by_language
from hoopline.llm.packing import pack_documents
from hoopline.llm.pii import mask_personal_data
from hoopline.llm.queries import END_ID, PACKING_VOCABULARY, read_documents
from hoopline.llm.tokenizer import get_vocabulary_path
from hoopline.scratch import materialize_with_cleanup, tidying_up
from hoopline.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or no language with probability above 0.5."""
    return filter_by_language(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest ID."""
    return deduplicate(docs).kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (0.8 Jaccard threshold, five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with token IDs, their checksum and sequence position."""
    packed_df = pack_documents(docs, get_vocabulary_path(PACKING_VOCABULARY), END_ID)
    return packed_df.select(
        *("doc_id", "piece", "start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("sequence_id", "offset", "token_ids"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the directory ``sf_dir``."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 1:
            docs = read_documents(spark, sf_dir)
        else:
            # Earlier intermediate outputs are deleted once a stage's output is written.
            docs = materialize_with_cleanup(spark, partial(run_stages, num_stages - 1))
        return STAGES[num_stages - 1][1](spark, docs, sf_dir)

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the pieces"
    )
    args = parser.parse_args()
    with tidying_up():
        run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
