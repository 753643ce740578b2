"""Steps the operators share: written intermediate tables and maps over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulecast.llm.words import SLICE_BYTES, slices
from rulecast.session import FREE_SHUFFLES, remove, work_dir


def staged(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write a table to the shared checkpoint folder and return it as read back.

    Later steps read it again instead of repeating the work, also after an
    executor is lost. Spark knows the size of a written table, so it broadcasts
    small ones and shuffles (and splits hot keys of) the others. Shuffle files
    go once the table is written. `made` collects the folders of tables.
    """
    path = work_dir(df.sparkSession, name)
    if made is not None:
        made.append(path)
    df.sparkSession.conf.set(FREE_SHUFFLES, "true")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A `staged` for tables that nothing reads after the block; it removes them."""
    made: list[str] = []
    try:
        yield lambda df, name: staged(df, name, made)
    finally:
        remove(spark, made)


def text_slices(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = SLICE_BYTES, most: int = 10_000
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Groups of rows with about `size` bytes of text each, and their texts.

    Only one group's texts are Python strings at a time. A worker process outlives
    its task, so memory the task no longer needs goes back to the system at the end.
    """
    try:
        for batch in batches:
            column = batch.column(text_col)
            for begin, end in slices(pc.fill_null(pc.binary_length(column), 0).to_pylist(), size, most):
                yield batch.slice(begin, end - begin), column.slice(begin, end - begin).to_pylist()
    finally:
        batch = column = None
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    work: Callable[[pa.RecordBatch, list[str | None]], pa.RecordBatch],
    schema: StructType,
    text_col: str = "text",
    size: int = SLICE_BYTES,
    most: int = 10_000,
) -> DataFrame:
    """Apply `work` to groups of rows with about `size` characters of text each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text_col, size, most):
            yield work(part, texts)

    return df.mapInArrow(run, schema)


def held_out(id_col: Column) -> Column:
    """True for the fifth of the rows that no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 5 == 0, F.lit(False))


def sampled(key: Column, rows: int, of: int) -> Column:
    """True for about `rows` of `of` rows, the same ones in every run."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * rows / max(of, 1)


def ragged(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a collected column as arrays."""
    return [
        chunk.values.to_numpy(zero_copy_only=False)[begin:end]
        for chunk in column.chunks
        for begin, end in zip(chunk.offsets[:-1].to_pylist(), chunk.offsets[1:].to_pylist())
    ]


FILTER_BITS = 24


class MayBeIn:
    """A test that holds for every key in a table and for few others.

    Keys are marked in a table of fixed size, which goes to every task, so rows
    without a partner need not be shuffled for a join. `free` it once the rows
    tested with it are written.
    """

    def __init__(self, keys: DataFrame, *columns: str):
        marks = np.zeros(1 << FILTER_BITS, bool)
        marks[keys.select(self.slot(*columns).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
        shipped = self.shipped = keys.sparkSession.sparkContext.broadcast(np.packbits(marks))

        @F.pandas_udf("boolean")
        def marked(slots: pd.Series) -> pd.Series:
            at = slots.to_numpy()
            return pd.Series(shipped.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1)

        self.marked = marked

    @staticmethod
    def slot(*key: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*key), 64 - FILTER_BITS)

    def __call__(self, *key: str) -> Column:
        return self.marked(self.slot(*key))

    def free(self) -> None:
        self.shipped.destroy()
