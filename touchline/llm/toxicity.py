"""Toxicity by character n-grams scaled with naive Bayes log-count ratios.

Features are the distinct 3-, 4- and 5-byte substrings of a text, hashed into a
fixed number of places.  Each is scaled by how much more often it occurs in
toxic than in other training texts, as a log ratio, and a linear classifier is
trained on the scaled features.  Ratios of rare substrings are pulled towards
zero, so long clean texts do not add up to a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm import text_hashing as th
from touchline.llm.quality_classifier import training_sample

FEATURE_BITS = 20
#: Labelled documents that a model is fitted on at most, taken by hash.
TRAINING_DOCUMENTS = 12_000
GRAMS = (4, 5)
#: Log ratios nearer to zero than this are noise and count as zero.
LEAST_RATIO = 1.0
PRIOR_DOCUMENTS = 10.0


def substring_features(text: th.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed substrings of every row, A-Z lower-cased, with the row of each."""
    data = text.data.astype(np.uint64)
    data[(text.data >= 65) & (text.data <= 90)] += np.uint64(32)
    rows, features = [], []
    row = np.repeat(np.arange(text.rows), np.diff(text.offsets))
    for size in GRAMS:
        count = len(data) - size + 1
        if count <= 0:
            continue
        gram = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            gram = (gram << np.uint64(8)) | data[k : k + count]
        whole = row[:count] == row[size - 1 :]
        gram *= np.uint64(0x9E3779B97F4A7C15)
        features.append((gram >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)[whole])
        rows.append(row[:count][whole])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(features), np.concatenate(rows)


def _distinct(feature: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = np.sort((row << FEATURE_BITS) | feature)
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    return key & ((1 << FEATURE_BITS) - 1), key >> FEATURE_BITS


@dataclass
class ToxicityModel:
    """Weight of each feature (ratio times trained weight); ``intercept`` alone scores an empty text."""

    weights: np.ndarray
    intercept: float

    def score(self, text: th.TextSlice) -> np.ndarray:
        feature, row = substring_features(text)
        telling = np.flatnonzero(self.weights[feature])
        feature, row = _distinct(feature[telling], row[telling])
        total = np.bincount(row, self.weights[feature], minlength=text.rows)
        return 1 / (1 + np.exp(-np.clip(self.intercept + total, -35, 35)))


def fit_ratios(feature: np.ndarray, row: np.ndarray, labels: np.ndarray, steps: int = 200) -> ToxicityModel:
    """Fit on distinct ``(feature, row)`` pairs by gradient descent on the regularised logistic loss."""
    size, toxic = 1 << FEATURE_BITS, labels == 1
    share = toxic.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(size), 0.0 if not len(labels) else 3.0 * (2 * share - 1))
    hits = np.bincount(feature, toxic[row], minlength=size)
    others = np.bincount(feature, minlength=size) - hits
    ratio = np.log((hits + PRIOR_DOCUMENTS * share) / share) - np.log((others + PRIOR_DOCUMENTS * (1 - share)) / (1 - share))
    ratio[np.abs(ratio) < LEAST_RATIO] = 0
    telling = np.flatnonzero(ratio[feature])
    feature, row = feature[telling], row[telling]
    scale = ratio[feature]
    weight, intercept = np.zeros(size), np.log(share / (1 - share))
    speed_w, speed_b = np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        margin = intercept + np.bincount(row, weight[feature] * scale, minlength=len(labels))
        error = 1 / (1 + np.exp(-np.clip(margin, -35, 35))) - toxic
        slope = np.bincount(feature, error[row] * scale, minlength=size) / len(labels) + 1e-5 * weight
        speed_w += slope * slope
        weight -= 0.1 * slope / np.sqrt(speed_w)
        speed_b += error.mean() ** 2
        intercept -= 0.1 * error.mean() / np.sqrt(speed_b)
    return ToxicityModel(weight * ratio, float(intercept))


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, rows, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
    for batch in batches:
        for part in th.text_slices(batch.column(0)):
            feature, row = _distinct(*substring_features(part))
            features.append(feature.astype(np.int32))
            rows.append((row + len(labels)).astype(np.int32))
            labels += batch.column(1).slice(part.first_row, part.rows).to_pylist()
    model = fit_ratios(np.concatenate(features), np.concatenate(rows), np.array(labels, dtype=np.int64))
    used = np.flatnonzero(model.weights)
    columns = [pa.array(np.append(used, -1)), pa.array(np.append(model.weights[used], model.intercept))]
    yield pa.RecordBatch.from_arrays(columns, names=["feature", "weight"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    limit: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model on at most ``limit`` labelled documents, in one task of bounded size.

    Rows without a label or an id are left out.  Without any labelled row, the
    model scores every text 0.5.
    """
    sample = training_sample(docs, labels, id_col, text_col, label_col, limit)
    found = sample.repartition(1).sortWithinPartitions("place").select("text", "label").mapInArrow(_fit_task, "feature long, weight double")
    rows = found.toPandas()
    weights = np.zeros(1 << FEATURE_BITS)
    known = rows["feature"] >= 0
    weights[rows["feature"][known]] = rows["weight"][known]
    return ToxicityModel(weights, float(rows["weight"][~known].sum()))
