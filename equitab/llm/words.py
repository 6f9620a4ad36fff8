"""Word and word-window hashes of whole texts, computed on Arrow buffers.

A word is a maximal run of bytes that aren't separators; UTF-8 keeps ASCII
separators out of longer characters, so bytes and code points agree.
All hashes are 64-bit; callers that need certainty combine two seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, so that the 8-byte work arrays stay near 2 MB each.
SLICE = 1 << 18
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASES = (0x9E3779B97F4A7C1B, 0xC2B2AE3D27D4EB53)
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits text columns into words and hashes each word."""

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = False, seed: int = 0):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        values = np.random.default_rng(97 + seed).integers(1, 1 << 63, 256, np.uint64)
        if fold_case:
            values[65:91] = values[97:123]
        self.values, self.base = values, _BASES[seed]
        self._grow(2 * SLICE)

    def _grow(self, n: int) -> None:
        self.up = _powers(self.base, n)
        self.down = _powers(pow(self.base, -1, 1 << 64), n)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, byte starts and ends of all words, and each text's first word (one entry more than texts).

        Starts and ends count from the first text's first byte. A null text has no words.
        """
        data, offsets = text_bytes(texts)
        word = self.is_word[data]
        before, after = np.zeros(len(word), bool), np.zeros(len(word), bool)
        before[1:], after[:-1] = word[:-1], word[1:]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        before[edges] = False
        after[edges[1:] - 1] = False
        starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        hashes = np.empty(len(starts), np.uint64)
        a = 0
        while a < len(starts):
            b = max(a + 1, int(np.searchsorted(ends, starts[a] + SLICE, "right")))
            low, high = int(starts[a]), int(ends[b - 1])
            if high - low > len(self.up):
                self._grow(high - low)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.values[data[low:high]] * self.up[: high - low], out=sums[1:])
            hashes[a:b] = (sums[ends[a:b] - low] - sums[starts[a:b] - low]) * self.down[starts[a:b] - low]
            a = b
        return mix(hashes), starts, ends, np.searchsorted(starts, offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, one text after another, and the offsets of the texts."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    out = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return out, ends - ends[0]


def windows(hashes: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """The hash of each run of k consecutive words, by doubling; runs over a text's end are the caller's to drop."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, width, part = np.zeros(n, np.uint64), 0, 1, hashes
    while k:
        factor = np.uint64(pow(_BASES[seed], width, 1 << 64))
        if k & 1:
            out = out * factor + part[done : done + n]
            done += width
        k >>= 1
        if k:
            part = part[:-width] * factor + part[width:]
            width *= 2
    return mix(out)


def room(first: np.ndarray) -> np.ndarray:
    """For every word, the words from it to the end of its text, itself included."""
    sizes = np.diff(first)
    return np.repeat(first[1:], sizes) - np.arange(first[0], first[-1])


def pieces(table: pa.Table | pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.Table]:
    """The rows in runs of at most this many bytes of text, or one longer text."""
    table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
    for batch in table.to_batches():
        _, offsets = text_bytes(batch.column(column))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
            yield pa.Table.from_batches([batch.slice(a, b - a)])
            a = b
