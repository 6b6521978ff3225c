"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the ascending list of the k smallest distinct hashes of a text's
shingles.  Sketches of parts merge into the sketch of the whole, and two of
them estimate how much the shingle sets share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.words import hashed_words, mixed, ragged, slices

SIZE = 128
SHINGLE_WORDS = 5
_RANGE = float(1 << 63)


def shingle_hashes(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit hash of every shingle of all texts, and how many each text has.

    A text with fewer words is one shingle; one without words has none.
    """
    own, counts = hashed_words(texts)
    starts = np.cumsum(counts) - counts
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    at, length = ragged(starts, sizes), np.repeat(np.minimum(counts, words), sizes)
    out = np.zeros(len(at), np.uint64)
    for k in range(words):
        longer = length > k
        out[longer] = mixed(out[longer] * np.uint64(31) + own[at[longer] + k] + np.uint64(1))
    return out >> np.uint64(1), sizes


def bottom(hashes: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """The ``size`` smallest distinct hashes of each text, ascending."""
    doc = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    hashes, found = hashes[new].astype(np.int64), np.bincount(doc[new], minlength=len(counts))
    begins = np.cumsum(found) - found
    return [hashes[a:a + min(n, size)] for a, n in zip(begins, found)]


def with_sketches(df: DataFrame, sources: dict[str, str], size: int = SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with a sketch, named by the key, in place of each text column.

    The sketch of a text without words, or of a null, is empty.
    """
    others = [f for f in df.schema if f.name not in sources.values()]
    first = next(iter(sources.values()))

    def make(batches):
        for batch in slices(batches, first, 2 << 20):
            made = [pa.array(bottom(*shingle_hashes(batch.column(source), words), size), pa.list_(pa.int64()))
                    for source in sources.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *made],
                                             [*(f.name for f in others), *sources])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"`{name}` array<long>" for name in sources]
    return (df.select(*[df[f"`{f.name}`"] for f in others],
                      *[F.coalesce(df[f"`{s}`"], F.lit("")).alias(s) for s in sources.values()])
            .mapInArrow(make, ", ".join(fields)))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of both texts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of both texts that both have.

    1 if neither text has words, 0 if only one has.
    """
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * _RANGE / F.element_at(a, -1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    share = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal numbers with commas between them."""
    return F.array_join(F.transform(a, F.hex), ",")
