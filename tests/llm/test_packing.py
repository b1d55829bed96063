import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hoopline.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from hoopline.llm.tokenizer import get_vocabulary_path
from hoopline.session import create_small_dataframe
from tests.llm.test_tokenizer import load_reference_encoder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


def validate_and_group_sequences(rows, max_tokens):
    """Group pieces by sequence, asserting that they are contiguous and fit in ``max_tokens``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= max_tokens
        sequences[row.sequence_id].append(row)
    return sequences


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    sequences = OpenSequences(20)
    gaps = []

    def placement_cost(sequence_id, length):
        gap_counts = Counter(
            gap - length * (i == sequence_id) for i, gap in enumerate(gaps)
        )
        return (
            sum(count**2 for gap, count in gap_counts.items() if gap),
            gaps[sequence_id],
        )

    for length in rng.choices(range(1, 21), k=400):
        candidate_costs = [
            placement_cost(i, length) for i, gap in enumerate(gaps) if gap >= length
        ]
        sequence_id, offset = sequences.place(length)
        if candidate_costs:
            assert placement_cost(sequence_id, length) == min(candidate_costs)
        else:
            assert sequence_id == len(gaps)
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 2_000),
        " x" * 63,
        " x" * 64,
        " x" * 127,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    packed = pack_documents(
        docs, get_vocabulary_path(VOCABULARY_FILE), end_id=7, max_tokens=64
    )
    rows = sorted(packed.collect())
    encode = load_reference_encoder(VOCABULARY_FILE)
    validate_and_group_sequences(rows, 64)
    sequences_by_id = {s.sequence_id: s for s in assemble_sequences(packed).collect()}
    for doc_id, text in enumerate(texts):
        ids = []
        for piece_index, row in enumerate(row for row in rows if row.doc_id == doc_id):
            sequence = sequences_by_id[row.sequence_id]
            assert (row.piece, row.start) == (piece_index, len(ids))
            assert piece_index == 0 or row.length == 64
            assert (doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
            ids += np.frombuffer(sequence.token_ids, "<u4")[row.offset :][
                : row.length
            ].tolist()
        assert ids == [*encode(text or ""), 7]


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (n, 0, min(int(rng.lognormvariate(6.2, 0.9)) + 1, 2048)) for n in range(9_000)
    ]
    pieces = create_small_dataframe(spark, rows, "doc_id long, piece int, length long")
    packed = sorted(pack_pieces(pieces, 3).collect())
    lower_bound = math.ceil(sum(length for *_, length in rows) / 2048)
    assert len(validate_and_group_sequences(packed, 2048)) <= 1.004 * lower_bound
    assert packed == sorted(pack_pieces(pieces.repartition(5), 3).collect())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    path = get_vocabulary_path(VOCABULARY_FILE)
    rows = pack_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)]), path, 0
    ).collect()
    (sequence,) = validate_and_group_sequences(rows, 2048).values()
    assert [(row.doc_id, row.length) for row in sequence] == [(1, 2), (1, 2), (None, 1)]
    assert pack_documents(make_documents_df(spark, []), path, 0).collect() == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        OpenSequences(8).place(length)
