"""Alignment of two tokenizers' tokens over the same text.

Each tokenizer gives a sparse matrix that says which bytes each token covers.
The product of one with the other's transpose links every two tokens that
overlap and counts their common bytes. Byte offsets where tokens of both end
cut the text into groups; the product of the matrices of tokens and groups
links every two tokens of one group.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from rulecast.llm.tables import map_texts, staged
from rulecast.llm.words import slices

#: How byte-level tokenizers cut text before they merge bytes.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A run of white space beyond this length overruns the fast encoder's search.
_LONG_GAP = re.compile(r"\s{100000}")


@dataclass
class Rows:
    """A sparse matrix by rows: row i has `values` in `columns`, both from first[i] to first[i + 1]."""

    first: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        first = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Rows(first, owner[order], self.values[order], len(self.first) - 1)

    def times(self, other: Rows) -> Rows:
        """The matrix product, row by row: the rows of `other` that a row's columns name, added up."""
        begin, size = other.first[self.columns], np.diff(other.first)[self.columns]
        taken = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        row = np.repeat(np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)), size)
        cell, value = row * other.width + other.columns[taken], np.repeat(self.values, size) * other.values[taken]
        if (cell[1:] < cell[:-1]).any():
            order = np.argsort(cell, kind="stable")
            cell, value = cell[order], value[order]
        start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[: len(cell)])
        row, column = cell[start] // max(other.width, 1), cell[start] % max(other.width, 1)
        first = np.searchsorted(row, np.arange(len(self.first)))
        return Rows(first, column, np.add.reduceat(value, start) if len(start) else value, other.width)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of every entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)), self.columns


def covered_bytes(end: np.ndarray, size: int) -> Rows:
    """Which of `size` bytes tokens cover that follow each other and end before `end`."""
    return Rows(np.concatenate(([0], end)), np.arange(size), np.ones(size, np.int64), size)


def memberships(group: np.ndarray, groups: int) -> Rows:
    """Which group each token belongs to."""
    return Rows(np.arange(len(group) + 1), group, np.ones(len(group), np.int64), groups)


@dataclass
class Alignment:
    """Tokens of two tokenizers over one stretch of bytes.

    `overlaps` holds the common bytes of each two overlapping tokens, `ending`
    those of them that end together; `group_a` and `group_b` number the groups.
    """

    overlaps: Rows
    ending: tuple[np.ndarray, np.ndarray]
    group_a: np.ndarray
    group_b: np.ndarray
    groups: int

    def shared_groups(self) -> Rows:
        """Links every two tokens of one group."""
        return memberships(self.group_a, self.groups).times(memberships(self.group_b, self.groups).transposed())


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Align tokens given their lengths in bytes, which add up to the same total."""
    end_a, end_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    size = int(end_a[-1]) if len(end_a) else 0
    overlaps = covered_bytes(end_a, size).times(covered_bytes(end_b, size).transposed())
    a, b = overlaps.pairs()
    together = end_a[a] == end_b[b]
    a, b = a[together], b[together]
    cuts = end_a[a]
    return Alignment(overlaps, (a, b), np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b), len(cuts))


class ByteTokens:
    """A byte-level tokenizer, read from its file's JSON; strings of special tokens are plain text."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.json = tokenizer_json
        # Printable characters stand for themselves, the other bytes for those from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        read = json.loads(tokenizer_json)
        special = {t["content"] for t in read["added_tokens"]}
        ranks = {bytes(letter[c] for c in token): i for token, i in read["model"]["vocab"].items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.lengths = np.array([len(token) for token in self.bytes])
        self.fast = tiktoken.Encoding("bytes", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.slow.encode(t, add_special_tokens=False).ids if len(t) > 100_000 and _LONG_GAP.search(t) else self.fast.encode_ordinary(t) for t in texts]

    @cached_property
    def slow(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.json)
        tokenizer.encode_special_tokens = True
        return tokenizer


class PieceTokens:
    """A piece tokenizer with byte fallback, read from its model file's content. It puts a blank before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
        self.lengths = np.array([len(token) for token in self.bytes])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def id_names(size: int) -> np.ndarray:
    """Each id as text, followed by each of the signs `,`, `|` and `;`."""
    return np.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], object)


@lru_cache(maxsize=1)
def tokenizers(byte_json: str, piece_model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """One pair for all tasks that a Python worker runs."""
    return ByteTokens(byte_json), PieceTokens(piece_model)


def group_texts(found: Alignment, ids_a: np.ndarray, ids_b: np.ndarray, owner: np.ndarray, texts: int) -> list[str]:
    """Each text's groups as `a1,a2|b1;a3|b2`; `owner` gives each group's text."""
    if not len(ids_a):
        return [""] * texts
    size = 1 << int(max(ids_a.max(), ids_b.max())).bit_length()
    group = np.concatenate((found.group_a, found.group_b))
    side = np.repeat([0, 1], (len(ids_a), len(ids_b)))
    order = np.argsort(2 * group + side, kind="stable")
    group, side, ids = group[order], side[order], np.concatenate((ids_a, ids_b))[order]
    last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
    mark = np.where(last, 1 + side, 0)
    words = id_names(size)[mark * size + ids].tolist()
    first = np.searchsorted(owner[group], np.arange(texts + 1)).tolist()
    return ["".join(words[begin:end])[:-1] for begin, end in zip(first[:-1], first[1:])]


def aligned_tokens(docs: DataFrame, byte_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level (A) and a piece tokenizer (B) on a blank and each text.

    Returns one row per input row: `id_col`, n_a, n_b and n_groups; groups, the
    token ids as text (`a1,a2|b1;a3|b2`); linked_a and linked_b, the ids of each
    two tokens that end at the same byte. Null and empty texts, and those that a
    tokenizer changes, have no tokens.
    """
    read = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("aligned_text"))
    numbers = [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups")]
    links = [StructField(n, ArrayType(IntegerType())) for n in ("linked_a", "linked_b")]
    schema = StructType([read.schema[0], *numbers, StructField("groups", StringType()), *links])
    shipped = docs.sparkSession.sparkContext.broadcast((byte_json, piece_model))

    def work(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
        both = tokenizers(*shipped.value)
        full = [i for i, t in enumerate(texts) if t]
        encoded = [both[0].encode([" " + texts[i] for i in full]), both[1].encode([texts[i] for i in full])]
        wanted = [(" " + texts[i]).encode() for i in full]
        same = [all(b"".join(map(t.bytes.__getitem__, ids)) == text for t, ids in zip(both, pair)) for text, *pair in zip(wanted, *encoded)]
        kept = np.flatnonzero(same)
        ids, sizes, ends = [], [], []
        for tokenizer, own in zip(both, encoded):
            own = [own[i] for i in kept]
            ids.append(np.fromiter(chain.from_iterable(own), np.int64))
            sizes.append(tokenizer.lengths[ids[-1]])
            ends.append(np.array([len(one) for one in own], np.int64))
        found = align(*sizes)
        at = np.repeat(np.arange(len(kept)), ends[0])[found.ending[0]]  # every text ends a group
        counts = np.zeros((3, len(texts)), np.int64)
        place = np.array(full, np.int64)[kept] if len(kept) else kept
        counts[0, place], counts[1, place], counts[2, place] = *ends, np.bincount(at, minlength=len(kept))
        groups = [""] * len(texts)
        for i, text in zip(place.tolist(), group_texts(found, *ids, at, len(kept))):
            groups[i] = text
        first = np.concatenate(([0], np.cumsum(counts[2]))).astype(np.int32)
        linked = [pa.ListArray.from_arrays(pa.array(first), pa.array(own[end].astype(np.int32))) for own, end in zip(ids, found.ending)]
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts), pa.array(groups, pa.string()), *linked], names=schema.names)

    # A text takes some hundred times its size while it is aligned.
    return map_texts(read, work, schema, text_col="aligned_text", size=200_000)


def link_strengths(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked, and whether it is the B id's most frequent pair.

    Of two tokens that end together, one ends the other, so there are at most as
    many pairs as the tokens of both vocabularies have bytes.
    """
    pairs = links.select(F.explode(F.arrays_zip("linked_a", "linked_b")).alias("pair"))
    counts = staged(pairs.groupBy("pair.linked_a", "pair.linked_b").agg(F.count("*").alias("n")), "pairs")
    most = counts.groupBy("linked_b").agg(F.max("n").alias("most"))
    return counts.join(most, "linked_b").select("linked_a", "linked_b", "n", (F.col("n") == F.col("most")).alias("best"))


def with_strengths(links: DataFrame, strengths: DataFrame) -> DataFrame:
    """Add n_links, n_best (links that are their B id's most frequent) and count_sum (all links' counts)."""
    table = strengths.toArrow()
    key = table["linked_a"].to_numpy().astype(np.int64) << 32 | table["linked_b"].to_numpy()
    order = np.argsort(key)
    columns = key[order], table["best"].to_numpy()[order], table["n"].to_numpy()[order]
    shipped = links.sparkSession.sparkContext.broadcast(columns)

    @F.pandas_udf("n_best long, count_sum long")
    def summed(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        key, best, n = shipped.value
        size, found = a.str.len().to_numpy().astype(np.int64), np.zeros((2, len(a)), np.int64)
        for first, last in slices(size.tolist(), 200_000):
            part, end = slice(first, last), np.cumsum(size[first:last])
            if not end[-1]:
                continue
            at = np.searchsorted(key, np.concatenate(a[part].to_list()).astype(np.int64) << 32 | np.concatenate(b[part].to_list()))
            upto = np.zeros((2, len(at) + 1), np.int64)
            np.cumsum([best[at], n[at]], axis=1, out=upto[:, 1:])
            found[:, part] = upto[:, end] - upto[:, end - size[part]]
        return pd.DataFrame({"n_best": found[0], "count_sum": found[1]})

    return links.withColumns({"strength": summed("linked_a", "linked_b"), "n_links": F.size("linked_a").cast("long")}).select("*", "strength.*").drop("strength")
