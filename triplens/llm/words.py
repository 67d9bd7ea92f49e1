"""Texts of an Arrow batch as flat numpy arrays: words, their hashes and n-grams.

A word is a maximal run of bytes other than space and 0x09-0x0D in the UTF-8
form of a text. Everything here works on one task's batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def utf8(column) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers in place so that near inputs get unrelated outputs."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; ``data`` needs seven spare bytes."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data`` (with eight spare bytes at its end)."""
    view, left = eights(data), ends - starts
    h = mix((left.astype(np.uint64) + np.uint64(1)) * FACTOR)
    h = mix((h ^ (view[starts] & LOW_BYTES[np.minimum(left, 8)])) * FACTOR)
    todo = np.flatnonzero(left > 8)
    step = 8
    while len(todo):
        part = view[starts[todo] + step] & LOW_BYTES[np.minimum(left[todo] - step, 8)]
        h[todo] = mix((h[todo] ^ part) * FACTOR)
        step += 8
        todo = todo[left[todo] > step]
    return h


def grams(h: np.ndarray, n: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A hash of each run of ``n`` consecutive numbers (runs may cross texts)."""
    size = max(0, len(h) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out *= np.uint64(factor)
        out += h[i : i + size]
    return mix(out)


class Words:
    """All words of some texts: byte spans in ``data``, and ``first[d]`` is text d's first word."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b" " + b" ".join(texts) + b" " * 9, np.uint8)
        space = SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_starts = 1 + np.concatenate([[0], np.cumsum(sizes + 1)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def whole(self, n: int) -> np.ndarray:
        """Positions from which ``n`` consecutive words lie in one text."""
        size = max(0, len(self.text) - n + 1)
        return np.flatnonzero(self.text[:size] == self.text[n - 1 :][:size])

    def kept(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words, joined by one space."""
        at = np.flatnonzero(keep)
        last = np.ones(len(at), bool)
        last[:-1] = self.text[at[1:]] != self.text[at[:-1]]
        ends = self.ends[at] + ~last  # one white-space byte follows every word but a text's last
        marks = np.zeros(len(self.data) + 1, np.int8)
        marks[self.starts[at]] += 1
        np.subtract.at(marks, ends, 1)
        data = self.data.copy()
        data[self.ends[at]] = 0x20
        sizes = np.bincount(self.text[at], weights=ends - self.starts[at], minlength=len(self.counts))
        offsets = np.concatenate([[0], np.cumsum(sizes.astype(np.int64))])
        body = data[np.cumsum(marks[:-1], dtype=np.int8).view(bool)]
        return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
