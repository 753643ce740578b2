"""Words of whole texts as arrays of 64-bit fingerprints.

A word is a maximal run of characters other than the ASCII white space in
`[\\x20\\x09-\\x0D]`. Fingerprints are polynomials modulo 2^64, so the
fingerprint of any run of consecutive words follows from two prefix sums,
whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
WHITE = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 1_000_000

_RANDOM = np.random.default_rng(20_240_229)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[32, *range(9, 14)]] = True
_BASES = {"letters": 0x9E3779B97F4A7C15, "words": 0xD6E8FEB86659FD93}
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(name: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of a base and of its inverse modulo 2^64."""
    if name not in _powers or len(_powers[name][0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        both = []
        for base in (_BASES[name], pow(_BASES[name], -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers[name] = (both[0], both[1])
    up, down = _powers[name]
    return up[:n], down[:n]


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread fingerprints evenly over 64 bits; another salt gives another order."""
    x = x ^ np.uint64((salt * 0xA0761D6478BD642F) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_sums(values: np.ndarray, name: str = "words") -> np.ndarray:
    """Prefix sums from which `run_prints` reads the fingerprint of any run."""
    up, _ = _powers_of(name, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def run_prints(sums: np.ndarray, start: np.ndarray, end: np.ndarray, name: str = "words") -> np.ndarray:
    """Fingerprints of the runs [start, end)."""
    _, down = _powers_of(name, len(sums))
    return (sums[end] - sums[start]) * down[start]


class Words:
    """Words of several texts: fingerprints, and where each text's words begin.

    `first` has one entry more than there are texts; the words of text i are
    `prints[first[i]:first[i + 1]]`. `begin` and `end` are byte positions in
    `data`, in which the texts stand one after the other.
    """

    def __init__(self, texts: Sequence[str | None], lower: bool = False):
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = b"\n".join([*raw, b""])
        codes = np.frombuffer(self.data, np.uint8)
        white = _IS_WHITE[codes]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        if len(codes) and not white[0]:
            edges = np.concatenate(([0], edges))
        self.begin, self.end = edges[0::2], edges[1::2]
        sums = run_sums((_LOWER if lower else _BYTES)[codes], "letters")
        self.prints = mixed(run_prints(sums, self.begin, self.end, "letters"))
        borders = np.zeros(len(raw) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in raw], out=borders[1:])
        self.first = np.searchsorted(self.begin, borders)

    def text_of(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts and fingerprints of all runs of `length` consecutive words."""
        sums, owner = run_sums(self.prints), self.text_of()
        n = len(owner) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        start = np.flatnonzero(owner[:n] == owner[length - 1 :])
        return owner[start], mixed(run_prints(sums, start, start + length))


def slices(lengths: Sequence[int], size: int = SLICE_BYTES, most: int = 10_000) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive groups of at most `most` texts with a total length of about `size`."""
    begin = total = 0
    for i, length in enumerate(lengths):
        total += length
        if total >= size or i + 1 - begin >= most:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(lengths):
        yield begin, len(lengths)
