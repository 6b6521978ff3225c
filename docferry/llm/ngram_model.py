"""An n-gram language model in an Elias-Fano trie.

The trie has a level for single words, pairs and triples.  It is cut into
shards by the hash of what a path starts with, so that each shard is counted
and written by one task and a frequent word is spread over many.  Scoring tasks
map the files into memory; pages that are in use are shared by all tasks of a
machine, and nothing is loaded as a whole.

A word's probability mixes all lengths of context, each weighted by how often
it was seen: with c counts of a context h and s the ``STRENGTH``,
p(w | h) = (c(h w) + s p(w | shorter h)) / (c(h) + s).
Each pair and triple keeps its count in one byte: exact up to 128, then in
steps of a tenth, or in wider ones where a shard has larger counts than these reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.elias_fano import EliasFano, code
from docferry.llm.hash_files import from_planes, mounted, open_arrays, save_arrays, shard_of, summed, to_planes
from docferry.llm.rows import text_of
from docferry.llm.words import distinct_words, mixed, slices, text_bytes, word_hashes, word_spans

STRENGTH = 4.0
#: Characters of training text for each shard; a task holds one in memory.
SHARD_CHARS = 16_000_000
_END = np.uint64(0x2545F4914F6CDD1D)
_LAST = np.uint64((1 << 24) - 1)  # bits of a triple's last word
_FLUSH = 1 << 22


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, an end after each text, and counts."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, counts = word_spans(data, offsets)
    which, distinct = distinct_words(data, starts, ends)
    # 62 bits leave room for the universe of a level.
    return np.insert(word_hashes(distinct)[which] >> np.uint64(2), np.cumsum(counts), _END >> np.uint64(2)), counts + 1


def paths(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 62-bit key for each place: hash of word and next, then bits of the third.

    The last 24 bits are 0 where the text has no third word.  The second
    result is true where there is a next word at all.
    """
    last = np.cumsum(counts) - 1
    following = np.zeros((2, len(words)), np.uint64)
    following[0, :-1], following[1, :-2] = words[1:], words[2:]
    pair = (mixed(words * np.uint64(31) + following[0]) >> np.uint64(2)) & ~_LAST
    third = (following[1] & _LAST) | np.uint64(1)
    paired = np.ones(len(words), bool)
    paired[last] = False
    third[last[counts > 1] - 1] = 0
    return pair | third, paired


def _count(batches, shards: int):
    """Packed counts of single words (level 1) and of paths (level 2)."""
    waiting = {1: [], 2: []}

    def flush():
        for level, parts in waiting.items():
            keys, counts = np.unique(np.concatenate(parts or [np.zeros(0, np.uint64)]), return_counts=True)
            parts.clear()
            ends = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
            some = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_pydict({
                "level": pa.array(np.full(len(some), level), pa.int32()), "shard": pa.array(some, pa.int32()),
                "keys": pa.array([to_planes(keys[ends[s]:ends[s + 1]]) for s in some], pa.binary()),
                "counts": pa.array([counts[ends[s]:ends[s + 1]].astype("<u4").tobytes() for s in some], pa.binary())})

    for batch in slices(batches, "text"):
        words, counts = tokens(batch.column("text"))
        keys, paired = paths(words, counts)
        waiting[1].append(words)
        waiting[2].append(keys[paired])
        if sum(map(len, waiting[2])) > _FLUSH:
            yield from flush()
    yield from flush()


def _build(rows: pd.DataFrame, folder: str) -> pd.DataFrame:
    """Write one shard of a level; returns its words and distinct words."""
    level, shard = int(rows["level"].iloc[0]), int(rows["shard"].iloc[0])
    keys, counts = summed(np.concatenate([from_planes(k) for k in rows["keys"]]),
                           np.concatenate([np.frombuffer(c, "<u4") for c in rows["counts"]]).astype(np.int64))
    if level == 1:
        save_arrays(folder, f"words-{shard}", {**code(keys, 1 << 62), "counts": counts})
    else:
        pairs, at = np.unique(keys >> np.uint64(24), return_index=True)
        pair_counts = np.add.reduceat(counts, at)
        parent = np.repeat(np.arange(len(pairs)), np.diff(np.append(at, len(keys))))
        kept = (keys & _LAST) > 0
        triples = (parent[kept].astype(np.uint64) << np.uint64(24)) | (keys[kept] & _LAST)
        begins = np.searchsorted(parent[kept], np.arange(len(pairs) + 1)).astype(np.uint64)
        scale = count_scale(int(pair_counts.max(initial=0)))
        save_arrays(folder, f"pairs-{shard}", {**code(pairs, 1 << 38), "counts": _quantise(pair_counts, scale), "scale": scale})
        save_arrays(folder, f"begins-{shard}", code(begins, int(begins[-1]) + 1))
        save_arrays(folder, f"triples-{shard}", {**code(triples, len(pairs) << 24), "counts": _quantise(counts[kept], scale)})
    return pd.DataFrame({"n": [int(counts.sum()) if level == 1 else 0], "v": [len(keys) if level == 1 else 0]})


def count_scale(largest: int) -> np.ndarray:
    """The 256 counts that a byte can stand for; the last is not below ``largest``."""
    step = max(1.1, (largest / 128) ** (1 / 127))
    return np.concatenate((np.arange(129), np.ceil(128 * step ** np.arange(1, 127)), [max(np.ceil(128 * step ** 127), largest)]))


def _quantise(counts: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The place of the nearest entry of ``scale``."""
    return np.searchsorted((scale[1:] + scale[:-1]) / 2, counts).astype(np.uint8)


class Model:
    """Where a trained model lies, with its totals.  Opens files when asked."""

    def __init__(self, folder: str, shards: int, n: int, v: int):
        self.folder, self.shards, self.n, self.v = folder, shards, n, v
        self._open: dict[str, tuple[EliasFano, np.ndarray | None, np.ndarray | None] | None] = {}

    def _level(self, name: str):
        if name not in self._open:
            arrays = open_arrays(self.folder, name)
            self._open[name] = arrays and (EliasFano(arrays), arrays.get("counts"), arrays.get("scale"))
        return self._open[name]

    def _by_shard(self, keys: np.ndarray):
        """Ascending keys, shard by shard."""
        ends = np.searchsorted(shard_of(keys, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(ends)):
            yield shard, slice(ends[shard], ends[shard + 1])

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """How often each word occurs in the training texts, exactly."""
        distinct, place = np.unique(words, return_inverse=True)
        out = np.zeros(len(distinct), np.int64)
        for shard, own in self._by_shard(distinct):
            if level := self._level(f"words-{shard}"):
                at = level[0].find(distinct[own], *level[0].around(distinct[own]))
                out[own] = np.where(at >= 0, level[1][at], 0)
        return out[place]

    def path_counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of each path's pair and triple, 0 if not in the trie."""
        distinct, place = np.unique(keys, return_inverse=True)
        pairs, triples = np.zeros(len(distinct)), np.zeros(len(distinct))
        for shard, own in self._by_shard(distinct):
            if level := self._level(f"pairs-{shard}"):
                wanted = distinct[own] >> np.uint64(24)
                at = level[0].find(wanted, *level[0].around(wanted))
                known = np.flatnonzero(at >= 0)
                at = at[known]
                pairs[own.start + known] = level[2][level[1][at]]
                begins, (triple, counts, _) = self._level(f"begins-{shard}")[0], self._level(f"triples-{shard}")
                start, end = begins.values(at).astype(np.int64), begins.values(at + 1).astype(np.int64)
                relative = (at.astype(np.uint64) << np.uint64(24)) | (distinct[own][known] & _LAST)
                third = triple.find(relative, start, end)
                seen = third >= 0
                triples[own.start + known[seen]] = level[2][counts[third[seen]]]
        return pairs[place], triples[place]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each text: tokens, known ones, base score and model score (log10)."""
        words, sizes = tokens(texts)
        known = self.word_counts(words)
        keys, paired = paths(words, sizes)
        pair, triple = (np.where(paired, x, 0) for x in self.path_counts(keys))
        single = (known + 1) / (self.n + self.v + 1)
        first = np.cumsum(sizes) - sizes
        inside = np.arange(len(words)) - np.repeat(first, sizes)
        chance = single.copy()
        two = np.flatnonzero(inside >= 1)
        chance[two] = (pair[two - 1] + STRENGTH * single[two]) / (np.maximum(known[two - 1], pair[two - 1]) + STRENGTH)
        three = np.flatnonzero(inside >= 2)
        chance[three] = (triple[three - 2] + STRENGTH * chance[three]) / (
            np.maximum(pair[three - 2], triple[three - 2]) + STRENGTH)
        return {"n_tokens": sizes, "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(np.log10(single), first), "score": np.add.reduceat(np.log10(chance), first)}


def train(docs: DataFrame, folder: str) -> Model:
    """Count all texts and write the trie under ``folder``.

    The folder must be mounted under the same path on every machine, since
    its files are memory-mapped.  A null text counts as empty, and an empty
    text as its end alone.
    """
    folder = mounted(folder)
    texts = docs.select(text_of(docs).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-chars // SHARD_CHARS))
    totals = (texts.mapInArrow(lambda batches: _count(batches, shards), "level int, shard int, keys binary, counts binary")
              .groupBy("level", "shard").applyInPandas(lambda rows: _build(rows, folder), "n long, v long")
              .agg(F.sum("n"), F.sum("v")).first())
    return Model(folder, shards, totals[0] or 0, totals[1] or 0)


def score(docs: DataFrame, model: Model, *more: Column) -> DataFrame:
    """doc_id and the model's scores of every row, with the columns of ``more``."""
    kept = docs.select(docs["doc_id"].alias("doc_id"), *more, text_of(docs).alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    folder, shards, n, v = model.folder, model.shards, model.n, model.v

    def run(batches):
        own = Model(folder, shards, n, v)
        for batch in slices(batches, "text", 6 << 20):
            scores = own.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, scores.values())],
                                             [*batch.schema.names[:-1], *scores])

    return kept.mapInArrow(run, f"{fields}, n_tokens long, n_known long, base_score double, score double")
