"""Vectorized hashes of word sequences inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row of a column of 64-bit lists, without copying the batch."""
    flat = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    ends = column.offsets.to_numpy()
    for a, b in zip(ends[:-1], ends[1:]):
        yield flat[a:b]


class Spans:
    """Hashes of all spans of a given width in a word sequence, joined from spans of powers of two."""

    def __init__(self, words: np.ndarray):
        self.powers = {1: mixed(words)}

    def _power(self, width: int) -> np.ndarray:
        if width not in self.powers:
            half = self._power(width // 2)
            self.powers[width] = self._joined(half, half, width // 2)
        return self.powers[width]

    @staticmethod
    def _joined(left: np.ndarray, right: np.ndarray, at: int) -> np.ndarray:
        n = len(right) - at
        return mixed(left[:n] * np.uint64(0x9E3779B97F4A7C15) + right[at:])

    def of(self, width: int) -> np.ndarray:
        """One hash per start; the sequence has at least ``width`` words."""
        out, done = None, 0
        while done < width:
            part = 1 << ((width - done).bit_length() - 1)
            out = self._power(part) if out is None else self._joined(out, self._power(part), done)
            done += part
        return out


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
