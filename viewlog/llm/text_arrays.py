"""Numpy views of Arrow text columns: byte classes, word spans and span hashes.

The text operators work on slices of about a megabyte, so their working arrays
stay small however many rows a batch has. A text is never cut: a text longer
than a slice gets a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_RUN_BYTES = 1 << 16  # bytes hashed at once


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash as a-z


def _powers_of(base: int) -> np.ndarray:
    steps = np.full(_RUN_BYTES, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers_of(_BASE), _powers_of(pow(_BASE, -1, 1 << 64))


class Texts:
    """The bytes of a slice of texts; null counts as empty.

    ``offsets[i]:offsets[i + 1]`` are the bytes of text ``i`` in ``data``.
    """

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) \
            if len(column) else np.zeros(1, np.int64)
        body = column.buffers()[2] if len(column) else None
        data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
        self.column = column
        self.data = data[bounds[0]:bounds[-1]]
        self.offsets = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run of bytes of one non-zero class within a text."""
        kind = classes[self.data]
        edge = np.empty(len(kind) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        edge[self.offsets] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        real = kind[starts] != 0 if len(kind) else np.zeros(0, bool)
        return starts[real], ends[real]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of bytes other than white space."""
        return self.runs((~SPACES).view(np.uint8))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each span's bytes; ``fold_case`` reads A-Z as a-z.

        Spans are in ascending order, not empty, and do not overlap. The working
        arrays have a fixed size, however long a text or a span is.
        """
        table = _FOLDED_CODES if fold_case else _BYTE_CODES

        def weighted(start: int, end: int) -> np.ndarray:
            codes = table[self.data[start:end]]
            codes *= _POWERS[:len(codes)]
            return codes

        found = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            start = int(starts[at])
            to = int(np.searchsorted(ends, start + _RUN_BYTES, "right"))
            if to > at:
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted(start, int(ends[to - 1])))])
                a, b = starts[at:to] - start, ends[at:to] - start
                found[at:to] = (sums[b] - sums[a]) * _INVERSES[a]
            else:  # one span longer than a run: the sum of its parts
                to = at + 1
                found[at] = sum(int(weighted(k, min(k + _RUN_BYTES, int(ends[at]))).sum()) * pow(_BASE, k - start, 1 << 64)
                                for k in range(start, int(ends[at]), _RUN_BYTES)) % (1 << 64)
            at = to
        return mix(found)

    def counts_of(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def sums_of(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``values``, which has one entry for each byte."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.offsets])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive entries of ``hashes``."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k:k + n]
    return mix(out)


def slices(batches: Iterable[pa.RecordBatch], column: str | int,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, at least one row each."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(sizes):
            continue
        bounds = np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1, sizes.offset * 8)
        at = 0
        while at < len(sizes):
            end = int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1
            end = min(max(end, at + 1), len(sizes))
            yield batch.slice(at, end - at)
            at = end
