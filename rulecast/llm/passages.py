"""Removal of passages that an earlier document already has.

Every run of `length` consecutive words is a window. A window's minimiser is
the least fingerprint among its short word runs, so equal windows share it.
Consecutive windows with the same minimiser travel as one string to the
minimiser's bucket, where strings are cut into windows again and sorted, so
that equal windows stand next to each other. Buckets with very many windows,
such as those of a licence text, are not gathered: their windows go on one by
one, as hashes, and are aggregated before each shuffle.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rulecast.llm.rarity import count_prints, slots
from rulecast.llm.tables import MayBeIn, map_texts, staged
from rulecast.llm.words import Words, mixed, run_prints, run_sums

#: Words in the runs among which the minimiser is chosen.
SHORT = 8
#: Slots in which minimisers are counted. Every task gets one bit for each: 8 MB.
COUNT_BITS = 26
#: Most windows that travel in one string.
LONGEST = 1_000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, 1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def window_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window, last window and minimiser of windows that travel together."""
    owner, short = words.text_of(), min(SHORT, length)
    n = len(owner) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    start = np.arange(len(owner) - short + 1)
    least = sliding_least(mixed(run_prints(run_sums(words.prints), start, start + short)), length - short + 1)
    window = np.flatnonzero(owner[:n] == owner[length - 1 :])
    key = least[window]
    new = np.ones(len(window), bool)
    new[1:] = (key[1:] != key[:-1]) | (window[1:] != window[:-1] + 1) | (owner[window[1:]] != owner[window[:-1]])
    at = np.arange(len(window))
    first = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % LONGEST == 0)
    last = np.append(first[1:], len(window)) - 1
    return owner[window[first]], window[first], window[last], key[first]


def windows_of(packed: bytes, length: int) -> list[bytes]:
    """The windows in a string that travelled."""
    text = zlib.decompress(packed)
    ends = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == 32), len(text))
    starts = np.append(0, ends[:-1] + 1)
    return [text[a:b] for a, b in zip(starts.tolist(), ends[length - 1 :].tolist())]


def first_places(strings: dict[bytes, tuple[bytes, int]], length: int) -> pa.RecordBatch:
    """For each string, by name, the least place of each of its windows. Strings come by place."""
    windows, places, sizes = [], [], []
    for packed, place in strings.values():
        found = windows_of(packed, length)
        windows += found
        places += [place] * len(found)
        sizes.append(len(found))
    before = None
    for i in sorted(range(len(windows)), key=windows.__getitem__):  # equal windows keep their order
        if before is not None and windows[i] == windows[before]:
            places[i] = places[before]
        before = i
    borders = pa.array(np.cumsum([0, *sizes]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(list(strings), pa.binary()), pa.ListArray.from_arrays(borders, pa.array(places, pa.int64()))], names=["string", "places"])


def places_in_buckets(strings: DataFrame, length: int) -> DataFrame:
    """`first_places` of each bucket's strings, one bucket in memory at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, {}
        for batch in batches:
            for key, name, packed, place in zip(*(column.to_pylist() for column in batch.columns)):
                if key != bucket:
                    if held:
                        yield first_places(held, length)
                    bucket, held = key, {}
                held.setdefault(name, (packed, place))
        if held:
            yield first_places(held, length)

    ordered = strings.select("bucket", "string", "words", "place").repartition("bucket").sortWithinPartitions("bucket", "place")
    return ordered.mapInArrow(run, "string binary, places array<long>")


def places_by_window(strings: DataFrame, length: int) -> DataFrame:
    """The same for strings of any number in one bucket: windows meet by their 128-bit hash."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                found = [[hashlib.md5(w).digest() for w in windows_of(packed, length)] for packed in part.column("words").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("string"), part.column("place"), pa.array(found, pa.list_(pa.binary()))],
                                                 names=["string", "place", "windows"])

    cuts = strings.select("string", "place", "words").mapInArrow(cut, "string binary, place long, windows array<binary>")
    windows = cuts.select("string", "place", F.posexplode("windows").alias("at", "window"))
    windows = staged(windows.groupBy("string", "at", "window").agg(F.min("place").alias("place")), "windows")
    least = windows.groupBy("window").agg(F.min("place").alias("least"))
    found = windows.join(least, "window").groupBy("string").agg(F.sort_array(F.collect_list(F.struct("at", "least"))).alias("found"))
    return found.select("string", F.col("found.least").alias("places"))


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", gathered: int = 20_000
) -> DataFrame:
    """Leave out words in windows of `length` words that also start in a document with a smaller id.

    Windows are judged on the input, not on what is left of it. Ids are
    integers; a null id counts as larger than all others. Null text has no
    words, and texts under `length` words stay whole. Rows that repeat an id
    never shorten each other. Buckets of up to `gathered` windows are sorted in
    one task; this changes no result. Returns one row per input row: `id_col`,
    n_words, n_removed, text (the words that stay, joined by single spaces).
    """
    last_id = F.lit(2**63 - 1)
    read = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(id_col).cast("long"), last_id).alias("place"),
    ).withColumn("of", F.xxhash64("text"))

    def minimisers(texts: list[str | None]) -> np.ndarray:
        owner, _, _, key = window_runs(Words(texts), length)
        order = np.lexsort((key, owner))
        owner, key = owner[order], key[order]
        # Minimisers are small numbers; mixed again, they use all slots.
        return mixed(key[np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))[: len(key)]], 9)

    counts = docs.sparkSession.sparkContext.broadcast(np.packbits(count_prints(read, minimisers, COUNT_BITS) > 1))

    def travel(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        words = Words(texts)
        owner, first, last, key = window_runs(words, length)
        slot = slots(mixed(key, 9), COUNT_BITS)
        shared = counts.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 == 1  # no other document has the rest
        owner, first, last, key = owner[shared], first[shared], last[shared], key[shared]
        ends = zip(words.begin[first].tolist(), words.end[last + length - 1].tolist())
        strings = [zlib.compress(b" ".join(words.data[a:b].split()), 1) for a, b in ends]
        rows = pa.array(owner)
        return pa.RecordBatch.from_arrays(
            [
                batch.column("place").take(rows),
                batch.column("of").take(rows),
                pa.array(first - words.first[owner]),
                pa.array(last - first + 1),
                pa.array(key.view(np.int64)),
                pa.array(strings, pa.binary()),
            ],
            names=["place", "of", "first", "n", "bucket", "words"],
        )

    runs = staged(
        map_texts(read, travel, "place long, of long, first long, n long, bucket long, words binary").withColumn("string", F.unhex(F.md5("words"))),
        "runs",
    )
    counts.destroy()
    # Of documents with the same text only the first sends its strings, but for a few others.
    texts = staged(runs.groupBy("of").agg(F.min("place").alias("place")), "texts")
    first = MayBeIn(texts, "place", "of")
    strings = runs.where(first("place", "of"))
    large = staged(strings.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") > gathered).select("bucket"), "large")
    places = places_in_buckets(strings.join(large, "bucket", "left_anti"), length)
    places = staged(places.union(places_by_window(strings.join(large, "bucket", "left_semi"), length)), "places")
    first.free()

    covered = F.filter(
        F.transform("places", lambda p, i: F.when(p < F.col("place"), F.col("first") + i)), lambda x: x.isNotNull()
    )
    repeated = (
        runs.select("place", "of", "first", "string")
        .join(places, "string")
        .where(F.exists("places", lambda p: p < F.col("place")))
        .select("place", "of", covered.alias("windows"))
        .groupBy("place", "of")
        .agg(F.flatten(F.collect_set("windows")).alias("windows"))
    )
    schema = StructType([read.schema["id"], StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])

    def remove(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        sizes, removed, left = [], [], []
        for text, windows in zip(texts, batch.column("windows")):
            words = text.encode("utf-8", "surrogatepass").split()
            sizes.append(len(words))
            if windows.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                starts = windows.values.to_numpy()
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
                words = [w for w, over in zip(words, np.cumsum(change).tolist()) if not over]
            removed.append(sizes[-1] - len(words))
            left.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(removed), pa.array(left, pa.string())], names=schema.names)

    repeated = staged(repeated, "repeated")
    shortened = MayBeIn(repeated, "place", "of")("place", "of")
    some = read.where(shortened).join(repeated, ["place", "of"], "left").select("id", "text", "windows")
    whole = read.where(~shortened).select("id", "text", F.lit(None).cast("array<long>").alias("windows"))
    return map_texts(some.union(whole), remove, schema).withColumnRenamed("id", id_col)
