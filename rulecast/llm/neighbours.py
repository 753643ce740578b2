"""Nearest neighbours by inner product through multi-index hashing.

Vectors become binary codes: the signs after learned rotations. Codes are cut
into bytes and each byte position is indexed. Two codes that differ in at most
r bits agree up to r / bytes bits in at least one byte, so looking up all near
values of each byte finds every code within the radius; those are ranked by
their exact inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulecast.llm.tables import sampled, staged

_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Binary codes of vectors: signs after centring and rotating."""

    mean: np.ndarray
    rotations: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotations > 0, axis=1)


def learn_codes(vectors: np.ndarray, turns: int = 2, steps: int = 30) -> Codes:
    """Rotations under which signs lose least (iterative quantisation).

    Each of the `turns` starts elsewhere and gives one bit per dimension.
    """
    mean, size = vectors.mean(0), vectors.shape[1]
    centred, draw, rotations = vectors - mean, np.random.default_rng(3), []
    for _ in range(turns):
        rotation = np.linalg.qr(draw.normal(size=(size, size)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    return Codes(mean, np.concatenate(rotations, 1))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) whose vector has only finite numbers, not all zero, and the usual length."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.forall("vector", number) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    )
    usual = rows.select(F.mode(F.size("vector")).alias("n")).first()["n"]
    return rows.where(F.size("vector") == F.lit(usual))


def search(index: DataFrame, queries: pa.Table, codes: Codes, radius: int, k: int, beyond: int = -1) -> DataFrame:
    """Each query's k best rows in each task of the index, among codes within the radius but further off than `beyond`."""
    wanted, ids = matrix(queries["vector"].combine_chunks()), queries["id"].to_numpy()
    shipped = index.sparkSession.sparkContext.broadcast((ids, wanted, codes.of(wanted)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted, keys = shipped.value
        width = keys.shape[1]
        near = [np.flatnonzero(_BITS[key] <= radius // width) for key in range(256)]
        best: list[list[np.ndarray]] = [[] for _ in ids]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, vectors = batch.column("id").to_numpy(), matrix(batch.column("vector"))
            own = codes.of(vectors)
            tables = [np.split(np.argsort(c, kind="stable"), np.searchsorted(np.sort(c), np.arange(1, 256))) for c in own.T]
            for q, (name, vector, key) in enumerate(zip(ids, wanted, keys)):
                found = np.zeros(len(rows), bool)
                for table, byte in zip(tables, key):
                    found[np.concatenate([table[b] for b in near[byte]])] = True
                at = np.flatnonzero(found & (rows != name))
                apart = np.bitwise_count(own[at] ^ key).sum(1)
                within = (apart > beyond) & (apart <= radius)
                at, apart = at[within], apart[within]
                scores = vectors[at] @ vector
                both = (scores, rows[at], apart)
                kept = [np.concatenate(x) for x in zip(best[q], both)] if best[q] else both
                top = np.lexsort((kept[1], -kept[0]))[:k]
                best[q] = [x[top] for x in kept]
        sizes = [len(b[0]) if b else 0 for b in best]
        if sum(sizes):
            columns = [np.concatenate([b[i] for b in best if b]) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, sizes)), pa.array(columns[1]), pa.array(columns[0]), pa.array(columns[2].astype(np.int32))],
                names=["query_id", "id", "score", "apart"],
            )

    return index.mapInArrow(run, "query_id long, id long, score double, apart int")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 10_000,
    sample_queries: int = 100,
    reach: float = 0.98,
    block: int = 20_000,
) -> DataFrame:
    """The k rows of `vectors` with the largest inner product for each query.

    Rotations are learned from about `sample_rows` vectors. The radius is the
    one within which `reach` of the true neighbours of about `sample_queries`
    queries lie, found by looking at all rows. Queries are answered in blocks
    of about `block`, each sent to every part of the index. Those with fewer
    than k rows within the radius go on with twice the radius, up to all rows.

    Vectors that are null or zero, hold a null or non-finite number or have
    another length than most take no part. Ids are integers; a query's own id
    is no neighbour, and ties go to the smaller id. Returns query_id, rank,
    `id_col`, score; nothing where no vector can be used.
    """
    rows = usable(vectors, id_col, vector_col)
    # Of equal vectors only the k + 1 smallest ids can be among k neighbours.
    copies = Window.partitionBy("vector").orderBy("id")
    index = staged(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "index")
    asked = staged(usable(queries, id_col, vector_col).dropDuplicates(["id"]), "asked")
    total, count = index.count(), asked.count()
    empty = index.sparkSession.createDataFrame([], "query_id long, id long, score double, apart int")
    found = []
    if total and count:
        some = index.where(sampled(F.col("id"), max(sample_rows, 100), total)).toArrow()
        some = some if some.num_rows else index.limit(100).toArrow()
        codes = learn_codes(matrix(some["vector"].combine_chunks()))
        bits = codes.rotations.shape[1]
        few = asked.where(sampled(F.col("id"), sample_queries, count)).toArrow()
        few = few if few.num_rows else asked.limit(sample_queries).toArrow()
        true = best_of(search(index, few, codes, bits, k), k)
        usual = math.ceil(true.agg(F.percentile("apart", F.lit(reach))).first()[0] or bits)
        parts = math.ceil(count / block)
        for part in range(parts):
            own = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
            beyond, radius, rings = -1, usual if total > k + 1 else bits, []
            while own.num_rows:
                rings.append(staged(search(index, own, codes, radius, k, beyond), "found"))
                if radius >= bits:
                    break
                enough = reduce(DataFrame.union, rings).groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
                own = own.filter(pc.invert(pc.is_in(own["id"], enough.select("query_id").toArrow()["query_id"])))
                beyond, radius = radius, min(2 * radius, bits)
            found += rings
    return best_of(reduce(DataFrame.union, found, empty), k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
