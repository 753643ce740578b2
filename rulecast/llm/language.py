"""Language identification by sparse multinomial logistic regression.

Features are character 2- and 3-grams of the lower-cased text, weighted by
TF-IDF. Weights are trained with follow-the-regularised-leader (FTRL-proximal)
under an elastic-net penalty, then one temperature makes the probabilities fit
documents kept out of the training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rulecast.llm.tables import map_texts, ragged, sampled
from rulecast.llm.words import mixed

BITS = 16


def grams(texts: list[str | None]) -> list[np.ndarray]:
    """Per text, the features of its character 2- and 3-grams.

    The last ones reach into two end marks, never into the next text.
    """
    lowered = [(t or "").lower() for t in texts]
    ends = "\0\0"
    codes = np.frombuffer((ends.join(lowered) + ends).encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x01000193) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x01000193) + codes[2:]
    features = [(v * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.uint16) for v in (pairs, triples)]
    found, at = [], 0
    for t in lowered:
        found.append(np.concatenate([f[at : at + len(t)] for f in features]))
        at += len(t) + len(ends)
    return found


@dataclass
class LanguageModel:
    """`table` holds idf times weight for each feature and language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str | None]) -> np.ndarray:
        means = [np.bincount(f, minlength=1 << BITS).astype(np.float32) @ self.table / max(len(f), 1) for f in grams(texts)]
        return (np.array(means) + self.bias) / self.temperature

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability; `und` and 0 without a letter."""
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        chances = softmax(self.logits(texts))
        best = chances.argmax(1)
        names = [self.languages[k] if ok else "und" for k, ok in zip(best, lettered)]
        return names, np.where(lettered, chances.max(1), 0.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    passes: int = 4,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights [feature, class] and bias from sparse rows (features, values)."""
    lead, squares = np.zeros((2, (1 << BITS) + 1, classes))
    draw = np.random.default_rng(5)

    def weights(at) -> np.ndarray:
        z, n = lead[at], squares[at]
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            at, x = np.append(rows[i][0], 1 << BITS), np.append(rows[i][1], 1.0)
            w = weights(at)
            wrong = softmax((x @ w)[None])[0]
            wrong[labels[i]] -= 1
            gradient = x[:, None] * wrong
            before = squares[at]
            squares[at] = before + gradient**2
            lead[at] += gradient - (np.sqrt(squares[at]) - np.sqrt(before)) / rate * w
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 4000
) -> LanguageModel:
    """Fit on the labelled rows of a table.

    Document frequencies come from all labelled rows; the weights from a
    sample of about `sample_rows` of them.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def frequencies(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        count = np.zeros(1 << BITS, np.int64)
        for f in grams(texts):
            seen = np.zeros(1 << BITS, bool)
            seen[f] = True
            count += seen
        found = np.flatnonzero(count)
        return pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(count[found], len(texts)))], names=["feature", "n"])

    schema = StructType([StructField("feature", LongType()), StructField("n", LongType())])
    counted = map_texts(rows, frequencies, schema).groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    known = dict(zip(counted["feature"], counted["n"]))
    total = int(known.pop(-1, 0))
    idf = np.zeros(1 << BITS)
    if known:
        idf[list(known)] = np.log((1 + total) / (1 + np.array(list(known.values())))) + 1

    def features(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        found = [np.unique(f, return_counts=True) for f in grams(texts)]
        lists = lambda k: pa.array([row[k] for row in found], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column("lang"), lists(0), lists(1)], names=["lang", "features", "counts"])

    few = rows.where(sampled(F.col("text"), sample_rows, total))
    found = map_texts(few, features, "lang string, features array<int>, counts array<int>").toArrow()
    filled = [(lang, f, c) for lang, f, c in zip(found["lang"].to_pylist(), ragged(found["features"]), ragged(found["counts"])) if len(f)]
    filled.sort(key=lambda row: row[0])
    languages = sorted({lang for lang, _, _ in filled})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0))
    labels = np.array([languages.index(lang) for lang, _, _ in filled])
    inputs = [(f, c / c.sum() * idf[f] * SCALE) for _, f, c in filled]
    kept_out = np.arange(len(inputs)) % 5 == 4
    learn = np.flatnonzero(~kept_out)
    weights, bias = train_ftrl([inputs[i] for i in learn], labels[learn], len(languages))
    model = LanguageModel(languages, (weights * idf[:, None] * SCALE).astype(np.float32), bias)
    if kept_out.any():
        logits = np.array([x @ weights[f] + bias for (f, x), out in zip(inputs, kept_out) if out])
        model.temperature = fitted_temperature(logits, labels[kept_out])
    return model


#: Brings the entries of a text's TF-IDF vector, which add up to about 1, to a useful size for gradient steps.
SCALE = 20.0


def fitted_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    steps = np.geomspace(0.2, 20, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(losses))])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", prefix: str = "") -> DataFrame:
    """Add the columns lang_pred and score (after `prefix`) to every row.

    A text that is null or has no letter is `und` with score 0, and so is every
    text if the model has seen no labelled row. Other columns stay as they are.
    """
    columns = [StructField(f"{prefix}lang_pred", StringType()), StructField(f"{prefix}score", DoubleType())]
    schema = StructType([*docs.schema.fields, *columns])
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def label(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        names, scores = shipped.value.predict(texts)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=schema.names)

    return map_texts(docs, label, schema, text_col, 1_000_000)
