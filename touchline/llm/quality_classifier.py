"""Document quality by hashed word n-grams and logistic regression.

Words, word pairs and the same for word *shapes* (letter case, digits, marks,
and whether the word just occurred) are hashed into a fixed number of
features.  Shapes let the model judge words it has never seen.  The weights
are trained by follow-the-regularised-leader updates, which leave most of
them at zero, and a document's score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import text_hashing as th

FEATURE_BITS = 18
#: Labelled documents that a model is fitted on at most, taken by hash.
TRAINING_DOCUMENTS = 8_000
PASSES = 10

_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[33:127] = 1
_KINDS[48:58] = 2
_KINDS[65:91] = 4
_KINDS[97:123] = 8
_KINDS[128:] = 8
_SHAPE_STEPS = th.odd_constants(7, 2)


def _features(text: th.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(feature, weight, bounds)``: each row's distinct features, with unit length over a row."""
    words = th.find_words(text, fold_case=True)
    count = len(words.hashes)
    if not count:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(text.rows + 1, np.int64)
    kinds = np.bitwise_or.reduceat(_KINDS[text.data], words.starts)
    last = _KINDS[text.data[words.ends - 1]]
    first = _KINDS[text.data[words.starts]]
    again = np.zeros(count, dtype=np.uint64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.row[1:] == words.row[:-1])
    shape = th.mix(
        (kinds.astype(np.uint64) << np.uint64(16)) + (first.astype(np.uint64) << np.uint64(8)) + last + (again << np.uint64(32))
    )
    pair = words.row[1:] == words.row[:-1]
    grams, rows = [], []
    for salt, unit in enumerate((words.hashes, shape)):
        grams += [unit + np.uint64(salt), (unit[:-1] * _SHAPE_STEPS[0] + unit[1:] * _SHAPE_STEPS[1])[pair]]
        rows += [words.row, words.row[1:][pair]]
    feature = th.mix(np.concatenate(grams)) >> np.uint64(64 - FEATURE_BITS)
    key = np.sort((np.concatenate(rows).astype(np.uint64) << np.uint64(FEATURE_BITS)) | feature)
    first_use = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    weight = np.log1p(np.diff(np.append(first_use, len(key))))
    key = key[first_use]
    row = (key >> np.uint64(FEATURE_BITS)).astype(np.int64)
    norm = np.sqrt(np.bincount(row, weight * weight, minlength=text.rows))
    bounds = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=text.rows))])
    return (key & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), weight / norm[row], bounds


@dataclass
class QualityModel:
    """Weights of a fitted model; ``intercept`` alone scores an empty text."""

    weights: np.ndarray
    intercept: float

    def score(self, text: th.TextSlice) -> np.ndarray:
        feature, weight, bounds = _features(text)
        total = th.reduce_rows(np.add, self.weights[feature] * weight, bounds, 0)
        return 1 / (1 + np.exp(-(self.intercept + total)))


def fit_by_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    passes: int = PASSES,
    alpha: float = 1.0,
    beta: float = 0.1,
    l1: float = 0.02,
    l2: float = 0.01,
) -> QualityModel:
    """Logistic regression on ``(features, weights, label)`` rows, one proximal update per row."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def current(at: np.ndarray) -> np.ndarray:
        pulled = z[at] - np.sign(z[at]) * l1
        return np.where(np.abs(z[at]) <= l1, 0.0, -pulled / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = [(np.append(f, size - 1), np.append(x, 1.0), y) for f, x, y in rows]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for at, x, y in (rows[k] for k in order.permutation(len(rows))):
            w = current(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    weights = current(np.arange(size))
    return QualityModel(weights[:-1], float(weights[-1]))


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for part in th.text_slices(batch.column(0)):
            feature, weight, bounds = _features(part)
            for k in range(part.rows):
                at = slice(bounds[k], bounds[k + 1])
                rows.append((feature[at].copy(), weight[at].astype(np.float32), int(labels[part.first_row + k])))
    model = fit_by_ftrl(rows)
    used = np.flatnonzero(model.weights)
    columns = [pa.array(np.append(used, -1)), pa.array(np.append(model.weights[used], model.intercept))]
    yield pa.RecordBatch.from_arrays(columns, names=["feature", "weight"])


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, limit: int) -> DataFrame:
    """``(text, label)`` of at most ``limit`` labelled documents, chosen and ordered by a hash of their ids."""
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("chosen_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("chosen_id"), "label")
        .limit(limit)
    )
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen_id"))
    return rows.select(F.col(text_col).cast("string").alias("text"), "label", F.xxhash64("chosen_id").alias("place"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    limit: int = TRAINING_DOCUMENTS,
) -> QualityModel:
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
    return QualityModel(weights, float(rows["weight"][~known].sum()))


def score_texts(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every whole text, from 0 to 1; null texts count as empty.

    ``model`` has a method ``score`` for a slice of texts.  It is broadcast;
    its size is fixed by the number of features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in th.text_slices(batch.column(1)):
                ids = batch.column(0).slice(part.first_row, part.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(shared.value.score(part))], names=["doc_id", "score"])

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double")
