"""Quality rules: boosted trees over statistics of a document.

Statistics count words, symbols, repeated lines and repeated runs of words. Two
plain rules drop documents with too few words or too many repeated ones;
gradient-boosted trees judge the others. Trees are grown on histograms, keep to
given directions for chosen statistics (more symbols never make a document
better), and are flattened into arrays, so that all trees score all documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rulecast.llm.tables import map_texts, ragged, sampled
from rulecast.llm.words import Words, mixed, run_prints, run_sums

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5
WHITE = " \t\n\v\f\r"

#: What trees look at, and in which direction the score may go with it: 1 up, -1 down, 0 either.
FEATURES = {
    "words": 0, "word_length": 0, "symbols_a_word": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": 0,
    "digits": 0, "punctuation": 0, "words_a_line": 0, "distinct_words": 0, "words_after_punctuation": 0,
}


def _bytes(test) -> np.ndarray:
    return np.array([test(chr(b)) if b < 128 else False for b in range(256)])


_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])  # bytes that begin a character
_SYMBOLS = _bytes(lambda c: c in "#*$%&|<>")
_CAPITALS, _DIGITS = _bytes(str.isupper), _bytes(str.isdigit)
_PUNCTUATION = _bytes(lambda c: c.isprintable() and not c.isalnum() and c != " ")


def statistics(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's counts (see COUNTS) and features (see FEATURES)."""
    words = Words(texts)
    n, owner = np.diff(words.first), words.text_of()
    full = np.flatnonzero(n)
    begin, end = words.begin[words.first[:-1][full]], words.end[words.first[1:][full] - 1]
    codes, white = np.frombuffer(words.data, np.uint8), np.isin(np.arange(256), [ord(c) for c in WHITE])

    def total(of: np.ndarray) -> np.ndarray:
        upto, found = np.concatenate(([0], np.cumsum((of & ~white)[codes]))), np.zeros(len(n), np.int64)
        found[full] = upto[end] - upto[begin]
        return found

    start = np.flatnonzero(owner[: len(owner) - WINDOW + 1] == owner[WINDOW - 1 :]) if len(owner) >= WINDOW else np.zeros(0, np.int64)
    runs = mixed(run_prints(run_sums(words.prints), start, start + WINDOW)) ^ mixed(owner[start].astype(np.uint64), 1)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    again = start[order[np.append(False, same) | np.append(same, False)]] if len(start) else start
    size = len(owner) + WINDOW + 1
    covered = np.cumsum(np.bincount(again, minlength=size) - np.bincount(again + WINDOW, minlength=size))[: len(owner)] > 0
    repeated = np.bincount(owner[covered], minlength=len(n))

    lines = [[line for line in (t or "").split("\n") if line.strip(WHITE)] for t in texts]
    n_lines = np.array([len(own) for own in lines])
    dup_lines = n_lines - np.array([len(set(own)) for own in lines])
    pairs = np.unique(owner.astype(np.uint64) << np.uint64(40) | words.prints >> np.uint64(24))
    distinct = np.bincount((pairs >> np.uint64(40)).astype(np.int64), minlength=len(n))
    stops = np.bincount(owner[_PUNCTUATION[codes[words.end - 1]]], minlength=len(n)) if len(owner) else 0 * n
    chars, symbols = total(_STARTS), total(_SYMBOLS)
    some, some_chars, some_lines = np.maximum(n, 1), np.maximum(chars, 1), np.maximum(n_lines, 1)
    features = [
        np.log1p(n), chars / some, symbols / some, dup_lines / some_lines, repeated / some, total(_CAPITALS) / some_chars,
        total(_DIGITS) / some_chars, total(_PUNCTUATION) / some_chars, np.log1p(n / some_lines), distinct / some, stops / some,
    ]
    return np.stack([n, chars, symbols, dup_lines, repeated], 1), np.stack(features, 1)


@dataclass
class Trees:
    """All nodes of all trees. A leaf leads to itself; `value` holds for leaves."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    low: np.ndarray  # where rows with at most `limit` go on
    high: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that each row is good."""
        at, row = np.tile(self.roots, (len(features), 1)), np.arange(len(features))[:, None]
        for _ in range(self.depth):
            at = np.where(features[row, self.feature[at]] <= self.limit[at], self.low[at], self.high[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(1))))


def boosted_trees(
    features: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
    bins: int = 64, least: float = 1.0, ridge: float = 1.0,
) -> Trees:
    """Fit trees to labels 0 and 1 by gradient boosting on the logistic loss.

    A split on a statistic with a direction must move its sides' values that way;
    the middle between them then bounds all values further down.
    """
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0) for column in features.T]
    binned = np.stack([np.searchsorted(limit, column) for limit, column in zip(limits, features.T)], 1)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    nodes: list[list] = []  # feature, limit, low, high, value
    roots, margin = [], np.full(len(labels), np.log(share / (1 - share)))
    base = float(np.log(share / (1 - share)))

    def grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, level: int, floor: float, ceiling: float) -> int:
        worth = lambda g, h: np.clip(-g / (h + ridge), floor, ceiling)
        gain_of = lambda g, h, v: -(g * v + 0.5 * (h + ridge) * v * v)
        g, h = slope[rows].sum(), bend[rows].sum()
        own, number = float(worth(g, h)), len(nodes)
        nodes.append([0, np.inf, number, number, rate * own])
        best = (1e-6, None)
        for f, limit in enumerate(limits) if level < depth else ():
            if not len(limit):
                continue
            left_g = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(limit) + 1))[:-1]
            left_h = np.cumsum(np.bincount(binned[rows, f], bend[rows], len(limit) + 1))[:-1]
            left, right = worth(left_g, left_h), worth(g - left_g, h - left_h)
            gain = gain_of(left_g, left_h, left) + gain_of(g - left_g, h - left_h, right) - gain_of(g, h, own)
            gain[(left_h < least) | (h - left_h < least) | (directions[f] * (right - left) < 0)] = 0
            if gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], f, k, float(left[k] + right[k]) / 2)
        if best[1] is None:
            margin[rows] += rate * own
            return number
        _, f, k, middle = best
        lower = binned[rows, f] <= k
        for side, part in ((2, rows[lower]), (3, rows[~lower])):
            up = directions[f] if side == 3 else -directions[f]
            nodes[number][side] = grow(part, slope, bend, level + 1, middle if up > 0 else floor, middle if up < 0 else ceiling)
        nodes[number][:2] = f, limits[f][k]
        return number

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(labels)), chance - labels, chance * (1 - chance), 0, -np.inf, np.inf))
    columns = [np.array(column) for column in zip(*nodes)]
    return Trees(np.array(roots), *columns, depth, base)


def fit_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 8000
) -> Trees:
    """Grow trees on about `sample_rows` of the labelled documents; without any, every score is 0.5."""
    marked = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    few = marked.where(sampled(F.col("id"), sample_rows, marked.count()))
    # The sample has a set size, so it may go to every task.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(few), "id").select("label", "text")

    def measure(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(statistics(texts)[1]))], names=["label", "features"])

    found = map_texts(rows, measure, "label int, features array<double>").toArrow()
    features = np.stack([*ragged(found["features"])]) if found.num_rows else np.zeros((0, len(FEATURES)))
    return boosted_trees(features, found["label"].to_numpy().astype(float), list(FEATURES.values()))


def apply_rules(docs: DataFrame, model: Trees, least_words: int = 10, most_repeated: int = 20, least_score: float = 0.5,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents to keep.

    A document fails the plain rules with under `least_words` words, or if over
    `most_repeated` percent of them stand in runs of five words that the text
    has twice. Others are kept if the trees score them `least_score` or more.

    Null text counts as empty. Returns one row per input row: `id_col`, the
    counts of COUNTS, base_failed, kept, score.
    """
    read = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("measured_text"))
    schema = StructType([read.schema[0], *(StructField(c, LongType()) for c in COUNTS), StructField("score", DoubleType())])
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        counts, features = statistics(texts)
        columns = [batch.column(0), *(pa.array(c) for c in counts.T.astype(np.int64)), pa.array(shipped.value.score(features))]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = map_texts(read, judge, schema, text_col="measured_text")
    return judged.select(id_col, *COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= least_score)).alias("kept"), "score")
