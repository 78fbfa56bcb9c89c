"""Hashing of all words in a batch of UTF-8 texts with numpy.

Words are runs of word bytes. A polynomial prefix sum over the whole batch
gives the hash of every word at once, so there is no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix64(x: np.ndarray) -> np.ndarray:
    """The values that ``mix64`` turns into the given ones."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def hash_constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the same in every process."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUES = hash_constants(256, 7)


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass(frozen=True)
class WordBytes:
    """Which bytes belong to words, and the byte each one is read as."""

    inside: np.ndarray
    fold: np.ndarray

    @staticmethod
    def of(separators: list[range]) -> WordBytes:
        inside = np.ones(256, bool)
        for span in separators:
            inside[list(span)] = False
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32  # A-Z are read as a-z
        return WordBytes(inside, fold)


# Letters, digits and everything outside ASCII; A-Z count as a-z.
ALNUM_WORDS = WordBytes.of([range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80)])
# Everything between ASCII white space.
SPACED_WORDS = WordBytes.of([range(0x09, 0x0E), range(0x20, 0x21)])


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields the first row, the bytes and the offsets of each run; a null is an
    empty text. A text longer than ``max_bytes`` makes a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, words: WordBytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first word.

    The second array has one more entry than there are texts.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = words.inside[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    border[0] = border[n] = True
    starts = inside & border[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & border[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _powers_of_base(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.fold[data]] * up, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return mix64(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)
