"""How many documents hold a fingerprint, counted over all documents in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rulecast.llm.tables import text_slices

_RANGE_BITS = 16


def slots(prints: np.ndarray, bits: int) -> np.ndarray:
    """Which of 2^bits slots each 64-bit fingerprint is counted in."""
    return (prints >> np.uint64(64 - bits)).astype(np.int64)


def count_prints(
    docs: DataFrame, distinct: Callable[[list[str | None]], np.ndarray], bits: int, text_col: str = "text"
) -> np.ndarray:
    """Counts up to 255 for each of 2^bits slots; fingerprints that share a slot add up.

    `distinct` gives each text's fingerprints, once per text. A slot with
    count 1 therefore holds a fingerprint that no other document has.
    """

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for _, texts in text_slices(batches, text_col):
            found.append(slots(distinct(texts), bits).astype(np.uint32))
            held += len(found[-1])
            if held > 4_000_000:
                yield packed(found)
                found, held = [], 0
        if held:
            yield packed(found)

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        every = np.sort(np.concatenate(found))
        ranges, first = np.unique(every >> np.uint32(_RANGE_BITS), return_index=True)
        places = [part.astype(np.uint16).tobytes() for part in np.split(every, first[1:])]
        return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), pa.array(places, pa.binary())], names=["range", "places"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(number, np.zeros(1 << _RANGE_BITS, np.uint8))
                new = np.bincount(np.frombuffer(places, np.uint16), minlength=1 << _RANGE_BITS)
                own[:] = np.minimum(own + new, 255)
        for number, own in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([own.tobytes()], pa.binary())], names=["range", "counts"])

    table = np.zeros((1 << (bits - _RANGE_BITS), 1 << _RANGE_BITS), np.uint8)
    parts = docs.select(text_col).mapInArrow(tally, "range int, places binary").repartition("range")
    for row in parts.mapInArrow(add, "range int, counts binary").toLocalIterator():
        table[row["range"]] = np.frombuffer(row["counts"], np.uint8)
    return table.reshape(-1)
