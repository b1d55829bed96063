import random
from dataclasses import replace

import numpy as np
import pytest

from hoopline.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    filter_by_language,
    load_language_model,
    predict_language,
    save_language_model,
)
from hoopline.session import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    values,
    with_conflicting_columns,
)

# Synthetic languages that share most of their syllables, so that short texts are ambiguous.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo".split(),
    "bb": "ka lo mi ne su ta pe zü".split(),
    "cc": "ka lo mi ne su ri pe шо".split(),
}
TRAINING_CONFIG = TrainingConfig(feature_bits=14)


def written(seed, count, max_words):
    rng = random.Random(seed)
    for doc_id in range(count):
        lang = rng.choice(sorted(SYLLABLES))
        words = (
            rng.choices(SYLLABLES[lang], k=2) for _ in range(rng.randint(1, max_words))
        )
        yield doc_id, " ".join(map("".join, words)), lang


def calibration_error(scores, is_correct):
    """Return the expected calibration error (ECE) over ten score bins, weighted by row count."""
    return np.abs(
        np.bincount((10 * scores).astype(int), scores - is_correct)
    ).sum() / len(scores)


def make_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def corpus(spark):
    edge_cases = [
        (None, "ka", "aa"),
        (1, None, "zz"),
        (2, "ka", None),
        (3, "", "aa"),
        (3, "", "aa"),
    ]
    return with_conflicting_columns(
        make_labelled_df(spark, [*written(1, 13_000, 12), *edge_cases])
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, TRAINING_CONFIG)


def test_scores_are_calibrated_on_held_out_texts(spark, model):
    _, texts, labels = zip(*written(2, 3_000, 12))
    predictions = values(spark, texts, predict_language("text", model))
    is_correct = np.array([row.lang == lang for row, lang in zip(predictions, labels)])
    scores = np.array([row.score for row in predictions])
    assert is_correct.mean() > 0.8
    assert calibration_error(scores, is_correct) < 0.03
    for factor in (0.5, 2):
        rescaled_model = replace(model, temperature=factor * model.temperature)
        rescaled_scores = np.array([rescaled_model.best(text)[1] for text in texts])
        assert calibration_error(rescaled_scores, is_correct) > calibration_error(
            scores, is_correct
        )


def test_model_is_independent_of_partitioning(corpus, model):
    retrained = fit_language_model(corpus.repartition(3), TRAINING_CONFIG)
    assert retrained.temperature == model.temperature
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-6)


def test_l1_penalty_zeroes_weights_and_idf_uses_all_rows(corpus, model):
    sparse_model = fit_language_model(
        corpus, TrainingConfig(rows_per_language=100, feature_bits=14, l1=0.5)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )
    np.testing.assert_array_equal(sparse_model.idf, model.idf)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = ²", "шо" * 200_000]
    predictions = values(spark, texts, predict_language("text", model))
    assert model.languages == ("aa", "bb", "cc") and predictions[-1].lang == "cc"
    for text, (lang, score) in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    save_language_model(spark, model, str(tmp_path / "model"))
    loaded = load_language_model(spark, str(tmp_path / "model"))
    assert all(
        loaded.best(text) == model.best(text) for _, text, _ in written(3, 100, 5)
    )


def test_filters_by_language_and_score(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["vovo rivo", "züzü pezü", "ka", None, "42"])
    )
    assert [row.doc_id for row in filter_by_language(docs, model, 0.9).collect()] == [
        0,
        1,
    ]
    assert filter_by_language(docs, model, 0.9, ["bb"]).collect() == docs.collect()[1:2]


def test_handles_empty_training_set(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert values(spark, ["word"], predict_language("text", empty_model)) == [
        ("und", 0)
    ]
    assert filter_by_language(
        make_documents_df(spark, ["word", "1", None]), empty_model
    ).collect() == [(0, "word")]


def test_keeps_all_documents_when_too_few_rows_to_calibrate(spark):
    docs = make_labelled_df(spark, written(1, 5, 12))
    assert (
        filter_by_language(
            docs, fit_language_model(docs, TRAINING_CONFIG), 0.99
        ).count()
        == 5
    )
