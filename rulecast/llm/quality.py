"""Quality classifier: a linear support vector machine on Naive Bayes features.

A text's features are which words, word pairs and shapes of word runs occur
in it. Each indicator is scaled by the logarithm of how much likelier it is in
good texts than in others; dual coordinate descent fits a hinge-loss model on
these, and a logistic curve turns its margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rulecast.llm.tables import map_texts, ragged, sampled
from rulecast.llm.words import Words, mixed

BITS = 18
#: Byte classes for word shapes: 0 other letters, 1 capitals, 2 digits, and each punctuation mark its own.
_SHAPES = np.zeros(256, np.uint64)
_SHAPES[65:91] = 1
_SHAPES[48:58] = 2
_SHAPES[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = np.arange(3, 35)


def indicators(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every n-gram that occurs in it, each once."""
    words = Words(texts)
    owner = words.text_of()
    if not len(owner):
        return owner, owner
    codes = np.frombuffer(words.data, np.uint8)
    length = words.end - words.begin
    shape = _SHAPES[codes[words.begin]]
    for at in (np.minimum(words.begin + 1, words.end - 1), words.end - 1, np.maximum(words.end - 2, words.begin)):
        shape = shape * np.uint64(64) + _SHAPES[codes[at]]
    shape = shape * np.uint64(8) + np.minimum(length // 4, 7).astype(np.uint64)
    again = np.zeros(len(owner), np.uint64)
    again[1:] = words.prints[1:] == words.prints[:-1]
    shape = mixed(shape * np.uint64(2) + again, 3)
    pair = owner[1:] == owner[:-1]
    triple = owner[2:] == owner[:-2]
    found = [
        (owner, words.prints),
        (owner[1:][pair], mixed(words.prints[:-1][pair] * np.uint64(3) + words.prints[1:][pair], 1)),
        (owner, shape),
        (owner[1:][pair], mixed(shape[:-1][pair] * np.uint64(3) + shape[1:][pair], 2)),
        (owner[2:][triple], mixed((shape[:-2] * np.uint64(9) + shape[1:-1] * np.uint64(3) + shape[2:])[triple], 4)),
    ]
    cells = np.concatenate([o.astype(np.uint64) << np.uint64(BITS) | v >> np.uint64(64 - BITS) for o, v in found])
    cells.sort()
    cells = cells[np.append(True, cells[1:] != cells[:-1])].astype(np.int64)
    return cells >> BITS, cells & ((1 << BITS) - 1)


@dataclass
class QualityModel:
    """Weights with the log-count ratios multiplied in; slope and shift of the curve."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def score(self, texts: list[str | None]) -> np.ndarray:
        owner, feature = indicators(texts)
        size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        margin = np.bincount(owner, self.weights[feature], len(texts)) / np.sqrt(size) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500)))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per feature, the log of its share in label 1 over its share in label 0."""
    shares = []
    for label in (1, 0):
        own = [r for r, y in zip(rows, labels) if y == label]
        count = np.bincount(np.concatenate([*own, np.zeros(0, np.int64)]), minlength=1 << BITS) + smoothing
        shares.append(np.log(count / count.sum()))
    return shares[0] - shares[1]


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: float = 1.0, passes: int = 12
) -> tuple[np.ndarray, float]:
    """Weights and bias minimising the L2-regularised hinge loss over sparse rows."""
    weights, bias, draw = np.zeros(1 << BITS), 0.0, np.random.default_rng(11)
    signs = np.where(labels == 1, 1.0, -1.0)
    # Both labels weigh the same in all.
    bounds = cost * np.where(labels == 1, len(labels) / (2 * max((labels == 1).sum(), 1)), len(labels) / (2 * max((labels == 0).sum(), 1)))
    duals, norms = np.zeros(len(rows)), np.array([x @ x + 1 for _, x in rows])
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            at, x = rows[i]
            gradient = signs[i] * (weights[at] @ x + bias) - 1
            moved = min(max(duals[i] - gradient / norms[i], 0.0), bounds[i])
            if step := (moved - duals[i]) * signs[i]:
                weights[at] += step * x
                bias += step
                duals[i] = moved
    return weights, bias


def fitted_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins and labels (Newton steps)."""
    theta, x = np.array([1.0, 0.0]), np.stack([margins, np.ones(len(margins))], 1)
    goal = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta = theta - np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - goal) + 1e-3 * (theta - [1, 0]))
    return float(theta[0]), float(theta[1])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 8000
) -> QualityModel:
    """Fit on a sample of about `sample_rows` of the labelled documents.

    Without a labelled document every score is 0.5.
    """
    marked = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    few = marked.where(sampled(F.col("id"), sample_rows, marked.count()))
    # The sample has a set size, so it may go to every task.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(few), "id").drop("id")

    def features(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        owner, feature = indicators(texts)
        first = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(pa.array(first), pa.array(feature.astype(np.int32)))], names=["label", "features"]
        )

    found = map_texts(rows, features, "label int, features array<int>").toArrow()
    filled = [(label, f) for label, f in zip(found["label"].to_pylist(), ragged(found["features"])) if len(f)]
    if not filled:
        return QualityModel(np.zeros(1 << BITS), 0.0)
    features_of, labels_of = [f for _, f in filled], np.array([label for label, _ in filled])
    ratios = log_count_ratios(features_of, labels_of)
    inputs = [(f, ratios[f] / np.sqrt(len(f))) for f in features_of]
    # Margins for the curve come from models that have not seen the document.
    margins, fold = np.zeros(len(inputs)), np.arange(len(inputs)) % 3
    for k in range(3):
        learn = np.flatnonzero(fold != k)
        if not len(learn):
            continue
        own = log_count_ratios([features_of[i] for i in learn], labels_of[learn])
        scaled = lambda i: (features_of[i], own[features_of[i]] / np.sqrt(len(features_of[i])))
        w, b = dual_coordinate_descent([scaled(i) for i in learn], labels_of[learn])
        for i in np.flatnonzero(fold == k):
            at, x = scaled(i)
            margins[i] = w[at] @ x + b
    weights, bias = dual_coordinate_descent(inputs, labels_of)
    return QualityModel(weights * ratios, bias, *fitted_curve(margins, labels_of))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add the column score, the chance that a text is good, to every row.

    Null text counts as empty; an empty text has the score of the bare bias.
    """
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(shipped.value.score(texts))], names=schema.names)

    return map_texts(docs, rate, schema, text_col, size=1_000_000)
