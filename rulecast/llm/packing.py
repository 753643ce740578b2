"""Packing documents into token sequences with minimum bin slack."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from rulecast.llm.tables import staged, text_slices


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers; the first `most` words are kept.

    Holds for tokenizers whose tokens never reach across a blank or line break.
    """

    def __init__(self, tokenizer_json: str, most: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 64 and len(self) < self.most:
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One lookup for all tasks that a Python worker runs."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Cut each document's ids (and `end_id`) after every `capacity` ids.

    `part` and `nth` number the pieces of one length: the task that made them
    and their order in it.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = (("start", LongType()), ("length", IntegerType()), ("doc_tokens", LongType()), ("ids", BinaryType()), ("part", IntegerType()), ("nth", LongType()))
    schema = StructType([read.schema["id"], *(StructField(n, t) for n, t in kinds)])
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = word_ids(shipped.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for rows, texts in text_slices(batches):
            owner, start, length, total, ids, nth = [], [], [], [], [], []
            for i, text in enumerate(texts):
                all_ids = words.of(text) + end
                n = len(all_ids) // 4
                for at in range(0, n, capacity):
                    size = min(capacity, n - at)
                    owner.append(i)
                    start.append(at)
                    length.append(size)
                    total.append(n)
                    ids.append(all_ids[4 * at : 4 * (at + size)])
                    nth.append(seen[size])
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id").take(pa.array(owner, pa.int64())),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int32()),
                    pa.array(total, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([part] * len(owner), pa.int32()),
                    pa.array(nth, pa.int64()),
                ],
                names=schema.names,
            )

    return read.mapInArrow(cut, schema)


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The multiset of lengths, the longest one included, that leaves least slack.

    Bit s of a number says whether lengths looked at so far can add up to s.
    """
    lengths = sorted(counts, reverse=True)
    bound, reach = (1 << (capacity + 1)) - 1, [1 << lengths[0]]
    for length in lengths:
        sums = shifted = reach[-1]
        for _ in range(min(counts[length] - (length == lengths[0]), capacity // length)):
            shifted = shifted << length & bound
            if not shifted:
                break
            sums |= shifted
        reach.append(sums)
        if sums >> capacity:
            break
    total, chosen = reach[-1].bit_length() - 1, Counter({lengths[0]: 1})
    for length, before in zip(reversed(lengths[: len(reach) - 1]), reversed(reach[:-1])):
        while not before >> total & 1:
            total -= length
            chosen[length] += 1
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, each, sequence, offset).

    From its `first` piece on, a length puts `each` pieces into every sequence
    from `sequence` on, one after the other from `offset`. One multiset serves
    as many sequences as the counts allow, so the plan stays small however
    many pieces there are.
    """
    counts, used, plan, sequence = {k: n for k, n in counts.items() if n}, Counter(), [], 0
    while counts:
        chosen, offset = fullest(counts, capacity), 0
        times = min(counts[k] // n for k, n in chosen.items())
        for length, each in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], each, sequence, offset))
            offset += each * length
            used[length] += each * times
            counts[length] -= each * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return plan


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most `capacity`.

    A document's ids, closed by `end_id`, are cut every `capacity` ids. The
    number of pieces of each length is all the planning needs: again and again
    it picks the lengths that fill a sequence best.

    Null and empty texts give `end_id` alone. Repeated rows are packed each on
    their own. Returns one row per piece: `id_col`, start, length, doc_tokens,
    ids (little-endian 32-bit), sequence_id, offset.
    """
    pieces = staged(token_pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col), "pieces")
    made = staged(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    by_length: dict[int, list] = {}
    for length, *place in packing_plan(counts, capacity):
        by_length.setdefault(length, []).append(tuple(place))
    plan = docs.sparkSession.createDataFrame(
        list(by_length.items()), "length int, places array<struct<first: long, each: long, sequence: long, offset: long>>"
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = staged(made.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "firsts")
    number = F.col("before") + F.col("nth")
    place = F.element_at(F.filter("places", lambda p: p["first"] <= F.col("number")), -1)
    return (
        pieces.join(firsts, ["length", "part"])
        .join(F.broadcast(plan), "length")  # at most `capacity` rows, a few places each
        .withColumn("number", number)
        .withColumn("place", place)
        .withColumn("since", F.col("number") - F.col("place.first"))
        .select(
            F.col("id").alias(id_col),
            "start",
            F.col("length").cast("long").alias("length"),
            "doc_tokens",
            "ids",
            (F.col("place.sequence") + F.floor(F.col("since") / F.col("place.each"))).alias("sequence_id"),
            (F.col("place.offset") + F.col("since") % F.col("place.each") * F.col("length")).alias("offset"),
        )
    )
