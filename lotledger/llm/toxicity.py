"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is read as lower-case letters with everything else folded to a space,
and cut into n-grams of several lengths, hashed into a fixed number of
features. Each feature's value is its log-count ratio between toxic and clean
training texts if it occurs in the text, else 0. A logistic regression over
those values gives the score.

Training reads at most ``TRAINING_ROWS`` labelled documents, the ones with
the smallest hash of their id, so the fit costs the same at any corpus size.
Scoring reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import textbytes as tb

TRAINING_ROWS = 12_000
GRAM_BYTES = (4, 5, 6)
FEATURE_BITS = 18
#: Features in fewer training texts than this say nothing reliable and stay at 0.
MIN_TEXTS = 8
#: Features whose log-count ratio is nearer to 0 than this are left out.
MIN_RATIO = 1.5
PENALTY = 1.0

_FOLD = tb.LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per feature (ratio times coefficient) and the bias."""
    weights: np.ndarray
    bias: float


def gram_features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None):
    """Distinct (text number, feature) pairs, only of the ``wanted`` features if given."""
    prefix = tb.prefix_hash(_FOLD[data])
    found = []
    for size in GRAM_BYTES:
        feature = (tb.fixed_hash(prefix, size) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        at = np.arange(len(feature)) if wanted is None else np.flatnonzero(wanted[feature])
        doc = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[doc + 1] if len(at) else np.zeros(0, bool)
        found.append((doc[inside] << FEATURE_BITS) | feature[at[inside]])
    pairs = tb.distinct(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _count_features(batches):
    """Texts of each label holding each feature: one row of fixed size for each task."""
    counts, texts = np.zeros((2, 1 << FEATURE_BITS), np.int32), np.zeros(2, np.int64)
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        texts += np.bincount(label, minlength=2)
        for first, offsets, data in tb.text_chunks(batch.column("text")):
            doc, feature = gram_features(data, offsets)
            np.add.at(counts, (label[first + doc], feature), 1)
        tb.release_memory()
    yield pa.RecordBatch.from_pydict({"texts": [texts.tobytes()], "counts": [counts.tobytes()]})


def _selected_features(wanted):
    def run(batches):
        for batch in batches:
            rows = [b""] * batch.num_rows
            for first, offsets, data in tb.text_chunks(batch.column("text")):
                doc, feature = gram_features(data, offsets, wanted.value)
                bounds = np.searchsorted(doc, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    rows[first + i] = feature[bounds[i]:bounds[i + 1]].astype(np.int32).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())],
                                             ["label", "features"])
            tb.release_memory()
    return run


def _logistic(rows: np.ndarray, features: np.ndarray, ratio: np.ndarray, label: np.ndarray):
    """Coefficients of a penalised logistic regression, by gradient steps with momentum scaling."""
    weight, bias = np.full(len(ratio), 0.3), float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    first, second = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    value = ratio[features]
    for step in range(1, 301):
        z = np.bincount(rows, value * weight[features], len(label)) + bias
        off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) / len(label)
        slope = np.append(np.bincount(features, value * off[rows], len(ratio)) + PENALTY * weight / len(label),
                          off.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - float(move[-1])
    return weight, bias


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents (doc_id, text) and their labels (doc_id, toxic 0 or 1).

    Rows with a null id or label are passed over. Without labelled texts of
    both kinds every text scores the share of toxic ones (0 if none).
    """
    marked = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    sample = (docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
              .select("label", "text").repartition(12))
    texts, counts = np.zeros(2), np.zeros((2, 1 << FEATURE_BITS))
    for row in sample.mapInArrow(_count_features, "texts binary, counts binary").collect():  # one row for each of the 12 tasks
        texts += np.frombuffer(row.texts, np.int64)
        counts += np.frombuffer(row.counts, np.int32).reshape(2, -1)
    none = np.zeros(1 << FEATURE_BITS, np.float32)
    if not texts.all():
        return ToxicityModel(none, 30.0 if texts[1] else -30.0)
    share = texts / texts.sum()
    ratio = np.log((counts[1] + share[1]) / texts[1]) - np.log((counts[0] + share[0]) / texts[0])
    wanted = (counts.sum(0) >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO)
    shared = spark.sparkContext.broadcast(wanted)
    got = sample.mapInArrow(_selected_features(shared), "label int, features binary").collect()
    label = np.array([r.label for r in got], float)
    parts = [np.frombuffer(r.features, np.int32) for r in got]
    rows = np.repeat(np.arange(len(got)), [len(p) for p in parts])
    chosen = np.flatnonzero(wanted)
    features = np.searchsorted(chosen, np.concatenate(parts))
    weight, bias = _logistic(rows, features, ratio[chosen], label)
    none[chosen] = weight * ratio[chosen]
    return ToxicityModel(none, bias)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of every whole text; null and empty texts get the bias alone."""
    shared = spark.sparkContext.broadcast((model.weights, np.abs(model.weights) > 1e-3, model.bias))

    @F.arrow_udf("double")
    @tb.memory_released
    def score(column: pa.Array) -> pa.Array:
        weights, wanted, bias = shared.value
        out = np.full(len(column), bias)
        for first, offsets, data in tb.text_chunks(column):
            doc, feature = gram_features(data, offsets, wanted)
            out[first:first + len(offsets) - 1] += np.bincount(doc, weights[feature], len(offsets) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return score(text)
