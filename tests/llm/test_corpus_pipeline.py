import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from hoopline.llm.queries import PACKING_VOCABULARY
from hoopline.llm.tokenizer import get_vocabulary_path
from hoopline.scratch import materialize
from hoopline.session import create_small_dataframe
from tests.llm.texts import generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    long_text = generate_text(3, 20_000)
    # The email address is synthetic test data.
    texts = [
        first,
        first.replace(" ", "\n"),
        f"{first} more",
        f"{second} a@example.com",
        long_text,
    ]
    rows = [
        (n, text, "xx", None, None)
        for n, text in enumerate([*texts, None, "", "12 34"])
    ]
    rows += [rows[0], (None, generate_text(4, 50), None, "web", 1)]
    docs = with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        assert name == "packing" or docs.dtypes == input_dtypes
        outputs[name] = sorted(docs.collect(), key=lambda row: str(row.doc_id))

    assert [row.doc_id for row in outputs["language_id"]] == [0, 0, 1, 2, 3, 4, None]
    assert [row.doc_id for row in outputs["exact_dedup"]] == [0, 2, 3, 4, None]
    assert [row.doc_id for row in outputs["near_dedup"]] == [0, 3, 4, None]
    expected = [first, f"{second} <EMAIL>", long_text, generate_text(4, 50)]
    assert [(row.text, row.n_chars) for row in outputs["pii"]] == [
        (t, len(t)) for t in expected
    ]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    for doc in outputs["pii"]:
        pieces = sorted(
            (p.piece, p.token_ids) for p in outputs["packing"] if p.doc_id == doc.doc_id
        )
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert tokenizer.decode(ids[:-1]) == doc.text


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
