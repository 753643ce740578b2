"""Secrets in texts: known formats, and strings that pass tests of randomness.

Every long run of encoding characters gets a p-value under "these are random
bytes in hex, base32, base36 or base64", from chi-squared tests of its
characters and of their kinds, a runs test and a serial-correlation test. Ordinary words, names
and numbers fail at least one of them. Which p-values are low enough to call a
run ordinary is settled over the whole table for each class of lengths, since
short runs can fail by chance: of the runs called ordinary, few are random.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rulecast.llm.tables import map_texts, staged

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: "=" only pads the end of an encoded string, so a setting's name and value are two runs.
RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,6}")
KINDS = ("assign", "access", "hex", "random")

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets in the order in which they are tried.
ENCODINGS = (
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
)
#: Shortest lengths of the classes within which p-values are compared.
LENGTHS = (20, 28, 40, 64, 128)


def chi_squared_tail(x: float, freedom: int) -> float:
    """Chance of at least x, by the Wilson-Hilferty approximation."""
    spread = 2 / (9 * freedom)
    return normal_tail(((x / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(run: str) -> float:
    """A p-value for "the characters are drawn evenly from their encoding".

    0 for runs that fit no encoding or hold no digit or no letter.
    """
    body = run.rstrip("=")
    alphabet = next((a for a in ENCODINGS if not set(body) - set(a)), None)
    digits = sum(map(body.count, _DIGITS))
    if alphabet is None or not digits or digits == len(body):
        return 0.0
    n, size = len(body), len(alphabet)
    places = np.array([alphabet.index(c) for c in body])
    counts = np.bincount(places, minlength=size)
    even = chi_squared_tail(float(((counts - n / size) ** 2).sum() * size / n), size - 1)
    expected = np.array([sum(c in group for c in alphabet) for group in (_DIGITS, _UPPER, _LOWER, "+/-_")]) * n / size
    found = np.array([sum(map(body.count, group)) for group in (_DIGITS, _UPPER, _LOWER, "+/-_")])
    groups = expected > 0
    kinds = chi_squared_tail(float(((found - expected)[groups] ** 2 / expected[groups]).sum()), int(groups.sum()) - 1)
    high = places >= size / 2
    ups = int(high.sum())
    downs = n - ups
    if not ups or not downs:
        return 0.0
    expected = 1 + 2 * ups * downs / n
    variance = max((expected - 1) * (expected - 2) / (n - 1), 1e-9)
    runs = 2 * normal_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - expected) / math.sqrt(variance))
    off = places - places.mean()
    serial = 2 * normal_tail(abs(float(off[1:] @ off[:-1]) / float(off @ off)) * math.sqrt(n))
    return min(1.0, 4 * min(even, kinds, runs, serial))


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every match of a known format."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_runs(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
    """Start, end, length class and p-value of runs outside known secrets."""
    found = []
    for m in RUN.finditer(text):
        if not any(start < m.end() and m.start() < end for start, _, end in known):
            kind = sum(m.end() - m.start() >= least for least in LENGTHS) - 1
            found.append((m.start(), m.end(), kind, randomness(m[0])))
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_rate: float = 0.01) -> DataFrame:
    """Spans of secrets in every text.

    Of the runs called ordinary in a length class, at most about `false_rate`
    are random (Benjamini-Hochberg over all runs of the class in the table).
    Null text counts as empty. Repeated rows get a result each. Returns
    `id_col` and spans, an array of (start, kind, end) in characters, end
    exclusive, in order; kind is an index into KINDS.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    integer = lambda name: StructField(name, LongType())
    span = StructType([integer("start"), StructField("kind", IntegerType()), integer("end")])
    run = StructType([integer("start"), integer("end"), StructField("class", IntegerType()), StructField("p", DoubleType())])
    schema = StructType([read.schema["id"], StructField("known", ArrayType(span)), StructField("runs", ArrayType(run))])
    known_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("class", pa.int32()), ("p", pa.float64())]))

    def scan(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        known = [known_secrets(t or "") for t in texts]
        runs = [random_runs(t or "", k) for t, k in zip(texts, known)]
        named = lambda rows, names: [[dict(zip(names, r)) for r in row] for row in rows]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(named(known, ("start", "kind", "end")), known_type),
                pa.array(named(runs, ("start", "end", "class", "p")), run_type),
            ],
            names=schema.names,
        )

    found = staged(map_texts(read, scan, schema), "secrets")
    ordinary = ordinary_below(found.select(F.explode("runs").alias("run")).select("run.*"), false_rate)
    limit = lambda kind: F.coalesce(F.element_at(F.array(*map(F.lit, ordinary)), kind + 1), F.lit(0.0))
    random = F.transform(
        F.filter("runs", lambda r: r["p"] > limit(r["class"])),
        lambda r: F.struct(r["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), r["end"].alias("end")),
    )
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", random)).alias("spans"))


def ordinary_below(runs: DataFrame, false_rate: float, steps: int = 50) -> list[float]:
    """For each length class, the p-value up to which runs are called ordinary.

    p-values are counted in steps of a 50th of a power of ten.
    """
    step = F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * steps), F.lit(300 * steps))
    counts = runs.groupBy("class", step.alias("step")).agg(F.count("*").alias("n"))
    lower = Window.partitionBy("class").orderBy(F.desc("step"))
    upper_edge = F.pow(F.lit(10.0), -F.col("step") / steps)
    called = upper_edge <= false_rate * F.col("up_to") / F.col("all")
    limits = (
        counts.withColumn("up_to", F.sum("n").over(lower))
        .withColumn("all", F.sum("n").over(Window.partitionBy("class")))
        .groupBy("class")
        .agg(F.max(F.when(called, upper_edge)).alias("limit"))
    )
    known = {r["class"]: r["limit"] for r in limits.collect()}
    return [float(known.get(k) or 0.0) for k in range(len(LENGTHS))]


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
