"""Words of whole Arrow columns, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most so many bytes of text, or one longer text."""
    for batch in batches:
        ends = _offsets(batch.column(column))[1:]
        at = 0
        while at < len(batch):
            start = ends[at - 1] if at else ends[0] - ends[0]
            upto = max(at + 1, int(np.searchsorted(ends, start + most_bytes, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return raw - raw[0] if len(raw) else np.zeros(1, np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and ends."""
    offsets = _offsets(texts)
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    first = int(np.frombuffer(texts.buffers()[1], kind)[texts.offset]) if len(texts) else 0
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[first:first + int(offsets[-1])] if data else np.zeros(0, np.uint8)
    return flat, offsets


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary Arrow column over bytes that lie end to end."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and how many each text has.

    Words are runs of anything but U+0020 and U+0009 to U+000D.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACES[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    cuts = edges[edges > 0] - 1
    stops[cuts] = inside[cuts]
    return starts, np.flatnonzero(stops) + 1, np.diff(np.searchsorted(starts, offsets))


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For each word of ``word_spans`` its place among the distinct ones, and those."""
    packed = data[~SPACES[data]]
    found = strings(packed, np.concatenate(([0], np.cumsum(ends - starts)))).dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, … of every run, one run after another."""
    total = np.cumsum(lengths)
    if not len(total):
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - lengths), lengths)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each string of a binary column.

    The sum of a random number for each byte times a power of its place,
    modulo 2^64, for all strings at once; then mixed.
    """
    data, offsets = text_bytes(words)
    out = np.zeros(len(words), np.uint64)
    table = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    longest = int(np.diff(offsets).max(initial=0))
    power = np.uint64(0x9E3779B97F4A7C15)
    powers = np.multiply.accumulate(np.full(longest, power, np.uint64)) if longest else np.zeros(0, np.uint64)
    step = 1 << 16
    for k in range(0, len(words), step):
        own = offsets[k:k + step + 1]
        lengths = np.diff(own)
        part = table[data[own[0]:own[-1]]] * powers[ragged(np.zeros(len(lengths), np.int64), lengths)]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)))
        out[k:k + step] = sums[own[1:] - own[0]] - sums[own[:-1] - own[0]] + lengths.astype(np.uint64)
    return mixed(out)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on all of them."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and how many words each text has."""
    data, offsets = text_bytes(texts)
    starts, ends, counts = word_spans(data, offsets)
    which, distinct = distinct_words(data, starts, ends)
    return word_hashes(distinct)[which], counts
