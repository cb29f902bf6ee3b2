"""Words, word hashes and window hashes of Arrow text columns, without a loop over words.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Hashes have 64 bits and depend on the word's bytes alone, so they
agree between tasks, machines and runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Lower case, with ASCII punctuation as spaces.
PLAIN = np.array([c if chr(c).isalnum() or c >= 128 else 32 for c in LOWER], np.uint8)

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 4 << 20
#: Words beyond this many bytes are hashed one by one.
LONG_WORD = 64

_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Chunk:
    """Consecutive texts of a batch: rows ``first`` to ``last`` (excluded), their bytes,
    and per word its first byte, the byte after its last, and its text's row."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.last - self.first), self.counts)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as binary values, nulls as empty ones."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.cast(pa.large_binary()).fill_null(b"")


def chunks(texts: pa.Array, table: np.ndarray | None = None, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The words of ``texts``, a few megabytes of text at a time, each byte first replaced by
    its entry in ``table``."""
    values = as_bytes(texts)
    n = len(values)
    if n == 0:
        return
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + n + 1]
    whole = values.buffers()[2]
    whole = np.frombuffer(whole, np.uint8) if whole is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(n, max(first + 1, last))
        data = whole[offsets[first]:offsets[last]]
        if table is not None:
            data = table[data]
        yield words_of(first, last, data, offsets[first:last + 1] - offsets[first])
        first = last


def words_of(first: int, last: int, data: np.ndarray, offsets: np.ndarray) -> Chunk:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Chunk(first, last, data, none, none, np.zeros(last - first, np.int64))
    word = ~IS_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    inner = offsets[1:-1]
    cuts = inner[(inner > 0) & (inner < len(data))]
    opens[cuts] = word[cuts]
    closes[cuts - 1] = word[cuts - 1]
    starts = np.flatnonzero(opens)
    return Chunk(first, last, data, starts, np.flatnonzero(closes) + 1, np.diff(np.searchsorted(starts, offsets)))


def word_hashes(chunk: Chunk) -> np.ndarray:
    """64-bit hash of every word."""
    starts, lengths = chunk.starts, chunk.ends - chunk.starts
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([chunk.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(chunk.data) + 1, "<u8", padded, strides=(1,))
    h = mix((eights[starts] & _TAIL[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * ODD)
    left = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    at = 8
    while len(left):
        piece = eights[starts[left] + at] & _TAIL[np.minimum(lengths[left] - at, 8)]
        h[left] = mix(h[left] * ODD + piece)
        at += 8
        left = left[lengths[left] > at]
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(chunk.data[starts[i]:chunk.ends[i]].tobytes(), digest_size=8).digest()
        h[i] = np.frombuffer(digest, "<u8")[0]
    return h


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, by joining runs of doubling length."""
    if len(h) < size:
        return np.zeros(0, np.uint64)
    n = len(h) - size + 1
    out, done, run, length = None, 0, h, 1
    while True:
        if size & length:
            part = run[done:done + n]
            out = part if out is None else mix(out * ODD + part)
            done += length
        if done == size:
            return out
        run = mix(run[:-length] * ODD + run[length:])
        length *= 2


def within_text(counts: np.ndarray, size: int) -> np.ndarray:
    """For windows of ``size`` words over the words of several texts: whether a window
    lies within one text."""
    total = int(counts.sum())
    if total < size:
        return np.zeros(0, bool)
    ends = np.repeat(np.cumsum(counts), counts)
    return (np.arange(total) + size <= ends)[:total - size + 1]
