"""Toxicity by a linear classifier over character n-grams.

Each n-gram is a feature that a text has or hasn't. Labelled texts give every
feature the logarithm of how much more often toxic texts have it than others
(the naive Bayes log-count ratio); the features are scaled by these ratios and a
logistic regression is fitted over them. N-grams are hashed into a fixed number
of features, so the model is one small array whatever the corpus.

The classifier is fitted on a bounded sample of the labelled texts:
``max_rows`` of each label, drawn by a hash of the id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (4, 6)
FEATURE_BITS = 20
MAX_ROWS = 2000
_MIN_DOCS = 4
_PENALTY = 0.3
_CHUNK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Hashed n-grams of a text in lower case, repeats included."""
    data = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint64)
    found, grams, size = [], data, 1
    for n in ORDERS:
        if len(data) < n:
            break
        grams = grams[: len(data) - n + 1].copy()
        while size < n:
            grams |= data[size : size + len(grams)] << np.uint64(8 * size)
            size += 1
        mixed = grams * np.uint64(0x9E3779B97F4A7C15)
        mixed >>= np.uint64(64 - FEATURE_BITS)
        found.append(mixed.astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


@dataclass
class Classifier:
    weights: np.ndarray  # of each feature, its ratio included; most are 0
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        text = text or ""
        found = []
        for at in range(0, max(1, len(text)), _CHUNK):  # chunks overlap by what an n-gram needs
            grams = features(text[at : at + _CHUNK + max(ORDERS) - 1])
            found.append(np.unique(grams[self.weights[grams] != 0]))
        total = self.bias + float(self.weights[np.unique(np.concatenate(found))].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(texts: list[str], labels: list[int], share: float, steps: int = 100) -> Classifier:
    """Fit on texts and labels. Without texts of both labels every text scores ``share``.

    The score is the probability for a text drawn as the given ones are, so with
    as many toxic texts as others a score of one half lies midway between them.
    """
    y = np.array(labels, np.float64)
    if len(set(labels)) < 2:
        odds = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return Classifier(np.zeros(1 << FEATURE_BITS, np.float32), float(odds))
    rows = [np.unique(features(t)) for t in texts]
    seen = {k: np.ones(1 << FEATURE_BITS) for k in (0, 1)}
    for row, label in zip(rows, labels):
        seen[label][row] += 1
    ratio = np.log(seen[1] / (y.sum() + 2)) - np.log(seen[0] / (len(y) - y.sum() + 2))
    # Features with a nearly even or unsure ratio are left out: scaled by it they say little.
    total = seen[0] + seen[1] - 2
    ratio[(total < _MIN_DOCS) | (np.abs(ratio) < 1) | (np.abs(ratio) * np.sqrt(total) < 4)] = 0
    rows = [r[ratio[r] != 0] for r in rows]
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    at, back = np.unique(np.concatenate(rows), return_inverse=True)
    scale = ratio[at]
    weight, bias = np.zeros(len(at)), 0.0
    # Gradient steps with momentum and a step for each feature by its share of the curvature.
    curve = np.bincount(back, minlength=len(at)) * scale**2 / 4 + _PENALTY
    reach = max((len(r) for r in rows), default=1) ** 0.5 + 1
    speed, slide = np.zeros(len(at)), 0.0
    for _ in range(steps):
        total = bias + np.bincount(of, (weight * scale)[back], len(rows))
        miss = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - y
        slope = np.bincount(back, miss[of], len(at)) * scale + _PENALTY * weight
        speed = 0.9 * speed - slope / (curve * reach)
        slide = 0.9 * slide - miss.mean()
        weight += speed
        bias += slide
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[at] = weight * scale
    return Classifier(weights, bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = MAX_ROWS,
) -> Classifier:
    """Fit on at most ``max_rows`` texts of each label.

    Rows without a label of 0 or 1 are left out, and so are ids without a text
    row; a null text counts as empty.
    """
    labelled = labels.filter(labels[label_col].isin(0, 1)).select(
        labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")
    )
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    drawn = [
        labelled.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(max_rows) for k in (0, 1)
    ]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # 2 * max_rows ids
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(chosen, "id")
    rows = texts.select("id", "text", "label").collect()
    rows.sort(key=lambda r: (r["id"], r["label"], r["text"] or ""))
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return fit([r["text"] for r in rows], [r["label"] for r in rows], share)


def score_texts(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and score from 0 to 1. Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = docs.select(docs[id_col].alias(id_col), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double")


def keep_clean(docs: DataFrame, model: Classifier, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The input's rows and columns that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [shared.value.score(t) < threshold for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
