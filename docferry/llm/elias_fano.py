"""Elias-Fano coding of monotone sequences, for memory-mapped lookup.

Each number is split: the low bits are packed side by side, the high bits are
written in unary.  That takes about two bits more for each number than the low
bits alone, and any number can be read without decoding the others.
"""

from __future__ import annotations

import numpy as np

_ORDER = np.arange(256, dtype=np.uint8)
_BITS = np.unpackbits(_ORDER[:, None], axis=1, bitorder="little")
_RANK = np.cumsum(_BITS, axis=1)
#: Place of the k-th set bit of a byte.
_SELECT = np.array([[int(np.searchsorted(r, k + 1)) for k in range(8)] for r in _RANK], np.uint8)


def code(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Arrays that hold ascending ``values``, all below ``universe`` (at most 2^63)."""
    count = len(values)
    low = max(0, min(56, (universe // max(count, 1)).bit_length() - 1))
    values = values.astype(np.uint64)
    packed = [np.packbits(np.unpackbits(values[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low],
                          bitorder="little") for k in range(0, count, 65536)]
    high = (values >> np.uint64(low)).astype(np.int64)
    unary = np.zeros(-(-(count + (universe >> low) + 2) // 64) * 64, bool)
    unary[high + np.arange(count)] = True
    words = np.packbits(unary, bitorder="little").view(np.uint64)
    return {"low": np.concatenate([*packed, np.zeros(8, np.uint8)]), "high": words,
            "ones": np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))).astype(np.uint32),
            "size": np.array([count, low], np.int64)}


class EliasFano:
    """Reads the arrays of ``code``, which may be memory-mapped."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.count, self.low_bits = map(int, arrays["size"])
        low = arrays["low"]
        # A 64-bit word that starts at any byte.
        self.low = np.ndarray((len(low) - 7,), "<u8", low, strides=(1,))
        self.high, self.ones = arrays["high"], arrays["ones"]
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _select(self, k: np.ndarray, before: np.ndarray, flip: bool) -> np.ndarray:
        """Place of the k-th 1 (or, flipped, 0) of the unary part."""
        word = np.searchsorted(before, k, "right") - 1
        rest = k - before[word].astype(np.int64)
        bits = ~self.high[word] if flip else self.high[word]
        place = word * 64
        for width in (32, 16, 8):
            lower = bits & np.uint64((1 << width) - 1)
            count = np.bitwise_count(lower).astype(np.int64)
            above = rest >= count
            rest -= count * above
            place += width * above
            bits = np.where(above, bits >> np.uint64(width), lower)
        return place + _SELECT[bits.astype(np.int64), rest]

    def values(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        high = (self._select(at, self.ones, False) - at).astype(np.uint64)
        bit = at * self.low_bits
        low = (self.low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)
        return (high << np.uint64(self.low_bits)) | low

    def around(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive) of numbers with the same high bits."""
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        end = self._select(high, self.zeros, True) - high
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), self.zeros, True) - high + 1, 0)
        return start, end

    def find(self, wanted: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each number lies between start and end, or -1.

        A successor search: halves the range of all numbers at once.
        """
        out, low, high = np.full(len(wanted), -1), start.copy(), end.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) >> 1
            value = self.values(middle)
            out[left[value == wanted[left]]] = middle[value == wanted[left]]
            below = value < wanted[left]
            low[left[below]] = middle[below] + 1
            high[left[~below]] = middle[~below]
            left = left[(low[left] < high[left]) & (out[left] < 0)]
        return out
