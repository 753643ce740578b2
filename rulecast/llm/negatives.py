"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of whole numbers, added up from tables. For every
eight dimensions an anchor has a table with the sum of each subset of its
components. A candidate's components are cut into bit planes; the eight bits of
one plane and group name a subset, so a plane's part of the score is one lookup
per group, and the planes are shifted and added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulecast.llm.tables import staged

_SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def whole_numbers(column: pa.Array, scale: float) -> np.ndarray:
    """Vectors as whole numbers; dimensions are filled up with zeros to a multiple of eight."""
    found = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    found = found.reshape(len(column), len(found) // max(len(column), 1))
    return np.pad(np.floor(scale * found).astype(np.int64), ((0, 0), (0, -found.shape[1] % 8)))


def subset_sums(anchor: np.ndarray) -> np.ndarray:
    """The tables of all groups of eight dimensions, one after the other."""
    return (anchor.reshape(-1, 8) @ _SUBSETS.T).ravel()


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """For each plane (sign first) and group, where each vector's subset stands in the tables."""
    planes = int(max(vectors.max(initial=0), -vectors.min(initial=0) - 1)).bit_length() + 1
    bits = vectors[None] >> np.arange(planes - 1, -1, -1)[:, None, None] & 1
    groups = np.packbits(bits.astype(np.uint8), axis=2).transpose(0, 2, 1)
    return groups + 256 * np.arange(groups.shape[1])[None, :, None]


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of one anchor with all vectors."""
    total = -tables[planes[0]].sum(0)  # the sign's plane counts negative
    for plane in planes[1:]:
        total = 2 * total + tables[plane].sum(0)
    return total


def first(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    at = np.arange(len(score))
    if len(score) > k:
        at = np.flatnonzero(score >= np.partition(score, -k)[-k])
    return at[np.lexsort((ids[at], -score[at]))[:k]]


def best_rows(rows: DataFrame, asked: pa.Table, same: bool, k: int, scale: float, low: int, high: int) -> DataFrame:
    """For each row of `asked`, the first k rows in each task that have its label, or have another.

    `asked` has id, label, vector, and bounds `at_most` for each anchor's scores:
    one answer per bound, numbered `nth`.
    """
    vectors = whole_numbers(asked["vector"].combine_chunks(), scale)
    wanted = list(zip(asked["id"].to_pylist(), asked["label"].to_pylist(), vectors, asked["at_most"].to_pylist()))
    shipped = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            label = batch.column("label").to_numpy()
            order = np.argsort(label, kind="stable")
            label, ids = label[order], batch.column("id").to_numpy()[order]
            planes = bit_planes(whole_numbers(batch.column("vector"), scale)[order])
            for i, (anchor, own, vector, bounds) in enumerate(shipped.value):
                begin, end = np.searchsorted(label, (own, own + 1))
                parts = [slice(begin, end)] if same else [slice(0, begin), slice(end, len(label))]
                tables = subset_sums(vector)
                score = np.concatenate([scores(tables, planes[:, :, part]) for part in parts])
                found = np.concatenate([ids[part] for part in parts])
                for nth, most in enumerate(bounds):
                    fits = found != anchor if most is None else (low * most <= 100 * score) & (100 * score <= high * most)
                    near = score[fits], found[fits]
                    if (i, nth) in best:
                        near = tuple(map(np.concatenate, zip(best[i, nth], near)))
                    top = first(*near, k)
                    best[i, nth] = near[0][top], near[1][top]
        sizes = [len(ids) for _, ids in best.values()]
        if sum(sizes):
            places = np.repeat(np.array(list(best)), sizes, axis=0)
            names = np.array([anchor for anchor, *_ in shipped.value])
            columns = [names[places[:, 0]], places[:, 1], *(np.concatenate([b[j] for b in best.values()]) for j in (0, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["anchor", "nth", "score", "id"])

    found = staged(rows.mapInArrow(run, "anchor long, nth long, score long, id long"), "scored")
    shipped.destroy()
    order = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: float = 256.0,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    block: int = 20_000,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score next to the positive.

    Components are multiplied by `scale` and rounded down; a row's score is its
    inner product with the anchor. Higher scores come first, ties by smaller id.
    An anchor's positives are the first rows of its label besides itself. Their
    negatives score `low` to `high` percent of what the positive does.

    `is_anchor` tells anchors by id. They are scored against all rows, `block`
    of them at a time. Rows without an id or a label, and vectors that are null,
    hold a null or non-finite number or have another length than most, take no
    part. Repeated rows each take part. Returns anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.forall("vector", number) & F.col("id").isNotNull() & F.col("label").isNotNull())
    usual = rows.select(F.mode(F.size("vector")).alias("n")).first()["n"]
    # Each row costs as much as there are anchors, so rows are spread over all cores.
    rows = staged(rows.where(F.size("vector") == F.lit(usual)).repartition(vectors.sparkSession.sparkContext.defaultParallelism), "rows")
    anchors = staged(rows.where(is_anchor(F.col("id"))).dropDuplicates(["id"]), "anchors")
    blocks = -(-anchors.count() // block)
    found = []
    for part in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == part)
        one = own.withColumn("at_most", F.array(F.lit(None).cast("long"))).toArrow()
        near = staged(best_rows(rows, one, True, positives, scale, low, high), "positives")
        bounds = near.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("at_most"))
        far = best_rows(rows, own.join(bounds, F.col("id") == F.col("anchor")).toArrow(), False, negatives, scale, low, high)
        near = near.select("anchor", (F.col("rank") - 1).alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(far.join(near, ["anchor", "nth"]))
    if not found:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
