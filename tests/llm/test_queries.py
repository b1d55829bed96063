import hashlib
import math
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from hoopline.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.test_pii import reference_spans
from tests.llm.test_tokenizer import load_reference_encoder


@pytest.fixture(scope="module")
def docs(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "documents.parquet")).to_pylist()
    return {row["doc_id"]: row for row in rows}


def pair_with_document_text(result_df, docs):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return [(row, docs[row.doc_id]["text"]) for row in rows]


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    exact_query = queries.exact_duplicate_groups
    near_query = queries.near_duplicate_groups
    assert_matches_sql(
        exact_query(spark, data_dir), queries.EXACT_DUPLICATE_GROUPS_SQL, data_dir
    )
    assert_matches_sql(
        near_query(spark, data_dir), queries.NEAR_DUPLICATE_GROUPS_SQL, data_dir
    )


def test_packed_pieces_preserve_tokens_and_fill_sequences(spark, data_dir, docs):
    encode = load_reference_encoder(queries.PACKING_VOCABULARY)
    tokens_by_doc = {
        doc_id: np.array([*encode(doc["text"]), 0], "<u4")
        for doc_id, doc in docs.items()
    }
    rows = queries.packed_pieces(spark, data_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start :][: row.length]
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert len(validate_and_group_sequences(rows, 2048)) <= math.ceil(
        1.005 * total_tokens / 2048
    )


def test_token_counts_match_reference_encoder(spark, data_dir, docs):
    encode = load_reference_encoder(queries.TOKEN_COUNT_VOCABULARY_FILE)
    for row, text in pair_with_document_text(
        queries.token_counts(spark, data_dir), docs
    ):
        count = len(encode(text))
        assert row[1:] == (len(text.encode()), count, count > 2048)


def test_bpe_round_trip_encodes_each_text_once(spark, data_dir, docs):
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert get_physical_plan(result_df).count("bpe_encode") == 1
    assert all(
        row.decoded_sha256 == sha256(text)
        for row, text in pair_with_document_text(result_df, docs)
    )


def test_language_prediction_accuracy_on_holdout_set(spark, data_dir, docs):
    rows = [
        row
        for row, _ in pair_with_document_text(
            queries.predicted_languages(spark, data_dir), docs
        )
    ]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_detects_licenses_without_python_udfs(spark, data_dir, docs):
    result_df = queries.document_licenses(spark, data_dir)
    assert "Python" not in get_physical_plan(result_df)
    for row, text in pair_with_document_text(result_df, docs):
        if "Released under the MIT License." in text.splitlines():
            assert "MIT" in row.licenses.split(",")
        if "licens" not in text.lower() and "reserved" not in text:
            assert row.license is None


def test_personal_data_spans_include_reference_seeds(spark, data_dir, docs):
    for row, text in pair_with_document_text(
        queries.personal_data_spans(spark, data_dir), docs
    ):
        seed_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        assert row.base_sha256 == sha256(seed_spans) and row.spans.startswith(
            seed_spans
        )
        assert row[1:5] == tuple(
            map(seed_spans.count, ("email", "ip", "card", "phone"))
        )
