"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of the whole lower-cased text, weighted by TF-IDF and scaled to unit
length. Document frequencies come from all labelled documents. Weights are learned from a bounded
sample by FTRL-Proximal (McMahan et al., 2013) with L1 and L2 penalties: each shard of the sample is
trained in a task, and the shards' accumulators are averaged. A fifth of the sample is held out to
fit the temperature that turns the scores into calibrated probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.llm.batches import limit_arrow_batch_size
from hoopline.llm.expressions import sanitize_text
from hoopline.scratch import spilled
from hoopline.session import (
    collect_at_most,
    register_module_by_value,
    create_small_dataframe,
)

register_module_by_value(__name__)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256
ROWS_PER_SHARD = 2_000
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.02, 20, 121)

_MODEL_SCHEMA = """languages array<string>, longest_ngram int, idf array<float>,
    log_priors array<double>, temperature double, cells array<long>, weights array<float>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters. ``rows_per_language`` caps the sample used to fit the weights."""

    rows_per_language: int = 4_000
    longest_ngram: int = 4
    feature_bits: int = 18
    epochs: int = 2
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with mostly zero ``weights``: one row per feature, one column per language.

    ``temperature`` is None if no language had enough rows to hold one out for calibration.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    idf: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    temperature: float | None = None

    def logits(self, text: str) -> np.ndarray:
        features, values = _tf_idf(text, self.longest_ngram, self.idf)
        return values @ self.weights.take(features, axis=0)

    def best(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0
        scaled_logits = self.logits(text) / (self.temperature or 1.0)
        probs = np.exp(_log_softmax(scaled_logits + self.log_priors))
        return self.languages[probs.argmax()], float(probs.max())


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows in which either is null.

    The sample is chosen by a hash of ``doc_id``, so the model does not depend on partitioning.
    Rows are not deduplicated.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        F.xxhash64("doc_id").alias("lot"), "lang", sanitize_text("text").alias("text")
    )
    language_counts = collect_at_most(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    language_counts = dict(sorted(language_counts))
    counts = np.array(list(language_counts.values()))
    model = LanguageModel(
        tuple(language_counts),
        config.longest_ngram,
        _compute_idf(labelled, counts.sum(), config),
        np.zeros((1 << config.feature_bits, len(language_counts)), np.float32),
        # Correct the priors of common languages for downsampling to the per-language cap.
        np.log(np.maximum(counts / config.rows_per_language, 1)),
    )
    if not language_counts:
        return model
    num_shards = math.ceil(
        np.minimum(counts, config.rows_per_language).sum() / ROWS_PER_SHARD
    )
    with spilled(
        spark, _sample_per_language(labelled, language_counts, config.rows_per_language)
    ) as sample:
        weights = _fit_weights(sample.filter("NOT aside"), num_shards, model, config)
        model = replace(model, weights=weights)
        return replace(
            model, temperature=_fit_temperature(sample.filter("aside"), model)
        )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new Parquet directory, as one row with only the nonzero weights."""
    indices = np.flatnonzero(model.weights)
    row = (
        model.languages,
        model.longest_ngram,
        model.idf,
        model.log_priors,
        model.temperature,
    )
    model_df = create_small_dataframe(
        spark, [(*row, indices, model.weights.flat[indices])], _MODEL_SCHEMA
    )
    model_df.write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    (row,) = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
    weights = np.zeros((len(row.idf), len(row.languages)), np.float32)
    weights.flat[row.cells] = row.weights
    arrays = (np.array(row.idf, np.float32), weights, np.array(row.log_priors))
    return LanguageModel(
        tuple(row.languages), row.longest_ngram, *arrays, row.temperature
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the most likely language, ``lang``, and its probability, ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model had
    no training data. Ties are broken alphabetically.
    """
    broadcast_arrays = SparkSession.active().sparkContext.broadcast(
        (model.idf, model.weights)
    )
    stripped_model = replace(model, idf=None, weights=None)
    result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})

    def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        full_model = replace(
            stripped_model,
            idf=broadcast_arrays.value[0],
            weights=broadcast_arrays.value[1],
        )
        for texts in batches:
            yield pa.array(
                [full_model.best(text.as_py()) for text in texts], result_type
            )

    return F.arrow_udf(identify_language, "lang string, score double")(
        sanitize_text(text)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: any) with at least ``min_score``.

    ``min_score`` applies only if the model is calibrated. Null texts and texts with no letters are
    always dropped. A model with no training data drops nothing else.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = F.array(predict_language("text", model))
    threshold = min_score if model.temperature else 0
    return docs.filter(
        F.exists(
            predictions,
            lambda pred: pred.lang.isin(allowed_languages) & (pred.score >= threshold),
        )
    )


def _count_ngrams(
    text: str, longest_ngram: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    # Map all code points below "a" (whitespace, digits and most punctuation) to one word separator.
    code_points = np.maximum(code_points, ord("a") - 1)
    ngram_hashes = [code_points * np.uint32(0x9E3779B1)]
    for offset in range(1, longest_ngram):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
        )
    features = np.concatenate(ngram_hashes) >> np.uint32(33 - num_features.bit_length())
    return np.unique(features, return_counts=True)


def _tf_idf(
    text: str, longest_ngram: int, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text, longest_ngram, len(idf))
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def _collect_partial_sums(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by ``cell`` across tasks. At most ``size`` sums are collected to the driver."""
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), size)


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch(
        {"cell": indices, "value": values.flat[indices].astype(np.float64)}
    )


def _compute_idf(
    labelled: DataFrame, num_docs: int, config: TrainingConfig
) -> np.ndarray:
    num_features = 1 << config.feature_bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(num_features, np.int32)
        for text in chain.from_iterable(batch["text"] for batch in batches):
            features, _ = _count_ngrams(
                text.as_py(), config.longest_ngram, num_features
            )
            np.add.at(frequencies, features, np.int32(1))
        yield _to_sparse_batch(frequencies)

    partial_sums = labelled.select("text").mapInArrow(
        count_doc_frequencies, "cell long, value double"
    )
    return (
        1
        + np.log(
            (1 + num_docs) / (1 + _collect_partial_sums(partial_sums, num_features))
        )
    ).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, language_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows per language, shuffling only slightly more than that."""
    label = (F.array_position(F.lit(list(language_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    fractions = F.lit(
        [
            (max_rows + 4 * math.sqrt(max_rows)) / count
            for count in language_counts.values()
        ]
    )
    sampled = labelled.filter(
        F.pmod("lot", F.lit(1 << 48)) < F.get(fractions, label) * (1 << 48)
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    is_holdout = F.col("place") % CALIBRATION_STRIDE == 0
    return (
        sampled.withColumn("place", row_number)
        .filter(F.col("place") <= max_rows)
        .select("lot", "text", label.alias("label"), is_holdout.alias("aside"))
    )


def _iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            yield text.as_py(), label.as_py()


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return weights that minimise the cumulative linearised loss plus the elastic-net penalty."""
    soft_thresholded = np.clip(z, -config.l1, config.l1) - z
    return soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _fit_weights(
    sample: DataFrame, num_shards: int, model: LanguageModel, config: TrainingConfig
) -> np.ndarray:
    shape = (2, *model.weights.shape)
    longest_ngram = model.longest_ngram
    idf = model.idf

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (*_tf_idf(text, longest_ngram, idf), label)
            for text, label in _iter_examples(batches)
        ]
        state = np.zeros(shape, np.float32)
        for features, values, label in examples * config.epochs:
            z, n = state.take(features, axis=1)
            weights = _compute_ftrl_weights(z, n, config)
            errors = np.exp(_log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / config.alpha
            state[0, features], state[1, features] = (
                z + gradient - sigma * weights,
                new_n,
            )
        yield _to_sparse_batch(state)

    shard_id = F.pmod(F.hash("lot"), F.lit(num_shards))
    sort_key = F.xxhash64("lot", "text", "label")
    sharded = sample.repartitionById(num_shards, shard_id).sortWithinPartitions(
        sort_key
    )
    sums = _collect_partial_sums(
        sharded.mapInArrow(train_shard, "cell long, value double"), math.prod(shape)
    )
    return _compute_ftrl_weights(*sums.reshape(shape) / num_shards, config).astype(
        np.float32
    )


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float | None:
    """Return the temperature that minimises log loss on the holdout set, or None if it is empty."""
    num_rows = holdout.count()
    if not num_rows:
        return None
    # Platt's correction: a perfectly classified sample must not drive the temperature to zero.
    smoothing = 1 / (num_rows + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = np.zeros(len(TEMPERATURES))
        for text, label in _iter_examples(batches):
            log_probs = _log_softmax(model.logits(text) / TEMPERATURES[:, None])
            loss -= (1 - smoothing) * log_probs[:, label] + smoothing * log_probs.mean(
                axis=1
            )
        yield _to_sparse_batch(loss)

    total_loss = _collect_partial_sums(
        holdout.mapInArrow(compute_losses, "cell long, value double"), len(TEMPERATURES)
    )
    return float(TEMPERATURES[total_loss.argmin()])
