import numpy as np
import pytest

from hoopline.llm import exact_dedup, frames
from hoopline.llm.cuckoo import MIN_BUCKETS, CuckooFilter
from hoopline.llm.exact_dedup import DedupIndex, deduplicate
from tests.llm.texts import make_documents_df, generate_text, with_conflicting_columns


def verdicts(result):
    rows = result.verdicts.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in rows}


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys, absent_keys = np.random.default_rng(1).integers(1 << 60, size=(2, 60_000))
    cuckoo = CuckooFilter(CuckooFilter.holding(keys).to_bytes())
    assert cuckoo.buckets == 16_384
    assert cuckoo.contains(keys).all() and cuckoo.contains(absent_keys).mean() < 0.001
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).mean() < 0.001
    )


def test_keys_with_same_fingerprint_are_deleted_individually():
    colliding_keys = np.array([5, 5 + MIN_BUCKETS, 5 + 2 * MIN_BUCKETS])
    cuckoo = CuckooFilter.holding(colliding_keys)
    cuckoo.delete(colliding_keys[:2])
    assert cuckoo.contains(colliding_keys[2:]).all()
    cuckoo.delete(colliding_keys[2:])
    with pytest.raises(KeyError):
        cuckoo.delete(colliding_keys[:1])


def test_bucket_overflow_requires_larger_filter():
    colliding_keys = 5 + MIN_BUCKETS * np.arange(9)
    assert not CuckooFilter.holding(colliding_keys[:0]).insert(colliding_keys)
    assert CuckooFilter.holding(colliding_keys).contains(colliding_keys).all()


@pytest.mark.parametrize("max_broadcast", [0, frames.MAX_BROADCAST_ENTRIES])
def test_deduplicates_edge_case_rows(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", max_broadcast)
    long_text = generate_text(1, 100_000)
    rows = [
        (9, "a b"),
        (4, "a \t\n b"),
        (4, "a \t\n b"),
        (None, "a\nb"),
        (5, "a b "),
        (6, "A b"),
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " "),
        (7, long_text),
        (8, long_text),
        (10, long_text + "!"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = deduplicate(docs)
    assert verdicts(result) == {
        **{doc_id: (doc_id, 1, True) for doc_id in (3, 5, 6, 10)},
        **{doc_id: (4, 3, doc_id == 4) for doc_id in (4, 9, None)},
        **{doc_id: (1, 2, doc_id == 1) for doc_id in (1, 2)},
        **{doc_id: (7, 2, doc_id == 7) for doc_id in (7, 8)},
    }
    assert result.kept.columns == docs.columns
    assert sorted(row.doc_id for row in result.kept.collect()) == [1, 3, 4, 5, 6, 7, 10]


def test_handles_empty_input(spark):
    result = deduplicate(make_documents_df(spark, []))
    assert result.verdicts.collect() == result.kept.collect() == []


@pytest.mark.parametrize("key_digits", [1, exact_dedup.KEY_HEX_DIGITS])
def test_index_supports_insert_delete_save_and_load(
    spark, tmp_path, monkeypatch, key_digits
):
    # With one hex digit, nearly every key has hash collisions.
    monkeypatch.setattr(exact_dedup, "KEY_HEX_DIGITS", key_digits)
    first = DedupIndex.empty(spark, 2).insert(
        make_documents_df(spark, [(5_000, "old"), (5_001, "gone")])
    )
    texts = [f"text {n}" if n % 3 else "old" for n in range(3_000)]
    second = first.index.insert(make_documents_df(spark, texts))
    assert verdicts(second) == {
        n: (n, 1, True) if n % 3 else (5_000, 1_001, False) for n in range(3_000)
    }
    second.index.delete(make_documents_df(spark, [(5_001, None), (1, None)])).save(
        str(tmp_path / "index")
    )
    index = DedupIndex.load(spark, str(tmp_path / "index"))
    key_count = sum(len(row["keys"]) // 8 for row in index.shards.collect())
    assert key_count == min(2_000, 16**key_digits)
    reinserted_rows = [(-1, "gone"), (-2, "text 1"), (-3, "text  2"), (-4, "old")]
    assert verdicts(index.insert(make_documents_df(spark, reinserted_rows))) == {
        -1: (-1, 1, True),
        -2: (-2, 1, True),
        -3: (2, 2, False),
        -4: (5_000, 2, False),
    }
