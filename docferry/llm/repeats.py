"""Removal of passages that repeat across documents.

A window is a run of so many words.  Every word goes that lies in a window
which also starts earlier: in a document with a smaller doc_id, or further up
in the same one.

Repeats are found in suffix trees, one for each group of suffixes with a common
prefix.  Suffixes do not enter at every word.  Each window has one anchor, the
four words in it whose hash is smallest; neighbouring windows mostly share it,
and equal windows always do.  So a stretch of text is sent once for all windows
of an anchor.  A first pass counts the anchors: those that occur once have no
repeats, and only the others get a tree.  The trees are grown down to the
length of a window, by doubling the length at which suffixes are told apart;
suffixes that are still together there repeat.

A short line that many documents share can anchor windows that differ around
it.  The windows of such a crowded anchor are sent one by one, and all their
words decide on the group, so that no group grows with the number of documents
that have the line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.elias_fano import EliasFano, code
from docferry.llm.hash_files import from_planes, mounted, open_arrays, save_arrays, shard_of, summed, to_planes
from docferry.llm.rows import text_of
from docferry.llm.scratch import Scratch
from docferry.llm.words import distinct_words, mixed, ragged, slices, text_bytes, word_hashes, word_spans

WINDOW = 20
ANCHOR_WORDS = 4
#: Characters of text for each group of trees; a task holds one in memory.
GROUP_CHARS = 16_000_000
#: Stretches of text that one anchor may bring to its group.
CROWDED = 20_000
_SLICE = 8 << 20
_FLUSH = 1 << 21


def _spread(values: np.ndarray, reach: int, combine) -> np.ndarray:
    """``combine`` over ``reach`` neighbours from each place on, by doubling."""
    done, out = 1, values
    while 2 * done <= reach:
        out = combine(out[:len(out) - done], out[done:])
        done *= 2
    if done < reach:
        out = combine(out[:len(out) - (reach - done)], out[reach - done:])
    return out


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * np.uint64(31) + b)


def windows(texts: pa.Array) -> dict[str, np.ndarray]:
    """All words and windows of some texts.

    For words: data, begins and ends (bytes), counts (by text).  For windows:
    first (their first word), anchor and hash.
    """
    data, offsets = text_bytes(texts)
    begins, ends, counts = word_spans(data, offsets)
    which, distinct = distinct_words(data, begins, ends)
    words = word_hashes(distinct)[which]
    sizes = np.maximum(counts - WINDOW + 1, 0)
    first = ragged(np.cumsum(counts) - counts, sizes)
    if not len(first):
        nothing = np.zeros(0, np.uint64)
        return {"data": data, "begins": begins, "ends": ends, "counts": counts, "first": first, "anchor": nothing, "hash": nothing}
    # The smallest hashes lie close together; mixed again, they spread over all groups.
    anchors = mixed(_spread(_spread(words, ANCHOR_WORDS, _join), WINDOW - ANCHOR_WORDS + 1, np.minimum)) >> np.uint64(2)
    return {"data": data, "begins": begins, "ends": ends, "counts": counts, "first": first,
            "anchor": anchors[first], "hash": _spread(words, WINDOW, _join)[first]}


def _runs(first: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring windows with one anchor begin."""
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1] + 1) | (anchor[1:] != anchor[:-1])
    return np.flatnonzero(new)


def _count_anchors(batches, groups: int):
    waiting: list[np.ndarray] = []

    def flush():
        keys, counts = np.unique(np.concatenate(waiting or [np.zeros(0, np.uint64)]), return_counts=True)
        waiting.clear()
        bounds = np.searchsorted(shard_of(keys, groups), np.arange(groups + 1))
        some = np.flatnonzero(np.diff(bounds))
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array(some, pa.int32()),
            "keys": pa.array([to_planes(keys[bounds[s]:bounds[s + 1]]) for s in some], pa.binary()),
            "counts": pa.array([to_planes(counts[bounds[s]:bounds[s + 1]]) for s in some], pa.binary())})

    for batch in slices(batches, "text", _SLICE):
        found = windows(batch.column("text"))
        waiting.append(found["anchor"][_runs(found["first"], found["anchor"])])
        if sum(map(len, waiting)) > _FLUSH:
            yield from flush()
    yield from flush()


def _save_repeated(rows: pd.DataFrame, folder: str, most: int) -> pd.DataFrame:
    """Write the repeated anchors of one shard; returns its stretches and crowded ones."""
    keys, counts = summed(np.concatenate([from_planes(k) for k in rows["keys"]]),
                          np.concatenate([from_planes(c) for c in rows["counts"]]).astype(np.int64))
    shard = int(rows["shard"].iloc[0])
    save_arrays(folder, f"anchors-{shard}", {**code(keys[counts > 1], 1 << 62), "crowded": counts[counts > 1] > most})
    return pd.DataFrame({"n": [int(counts.sum())], "crowded": [int(counts[counts > most].sum())]})


class _Repeated:
    """The anchors that occur more than once, read from their files."""

    def __init__(self, folder: str, groups: int):
        self.folder, self.groups, self.open = folder, groups, {}

    def find(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which anchors occur more than once, and which of them are crowded."""
        distinct, place = np.unique(anchors, return_inverse=True)
        known, crowded = np.zeros((2, len(distinct)), bool)
        bounds = np.searchsorted(shard_of(distinct, self.groups), np.arange(self.groups + 1))
        for shard in np.flatnonzero(np.diff(bounds)):
            if shard not in self.open:
                arrays = open_arrays(self.folder, f"anchors-{shard}")
                self.open[shard] = arrays and (EliasFano(arrays), arrays["crowded"])
            own = slice(bounds[shard], bounds[shard + 1])
            if level := self.open[shard]:
                at = level[0].find(distinct[own], *level[0].around(distinct[own]))
                known[own] = at >= 0
                crowded[own.start + np.flatnonzero(at >= 0)] = level[1][at[at >= 0]]
        return known[place], crowded[place]


MARKS = "doc_id long, text_key long, spans binary"


def _marks(doc: np.ndarray, start: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> dict[str, list]:
    """Repeated windows as one row for each document: (first, last) starts."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    begin = np.flatnonzero(new)
    spans = np.stack((start[begin], start[np.append(begin[1:], len(doc)) - 1]), axis=1).astype("<i4") if len(doc) else np.zeros((0, 2), "<i4")
    owner = doc[begin]
    cuts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(owner))
    return {"doc_id": ids[owner[cuts]], "text_key": keys[owner[cuts]],
            "spans": [spans[a:b].tobytes() for a, b in zip(cuts, ends)]}


def _send(batches, folder: str, groups: int, more: int):
    """Stretches of text that may repeat, and what repeats within a slice.

    Of equal windows in a slice only the first is sent on.  That bounds what a
    very common passage brings to one group.  Windows of crowded anchors go to
    ``more`` groups of their own.
    """
    repeated, turn = _Repeated(folder, groups), 0
    for batch in slices(batches, "text", _SLICE):
        ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
        order = np.lexsort((keys, ids))
        # Rows with equal doc_id and text are one document.
        new = np.ones(len(order), bool)
        new[1:] = (ids[order][1:] != ids[order][:-1]) | (keys[order][1:] != keys[order][:-1])
        order = order[new]
        batch, ids, keys = batch.take(pa.array(order)), ids[order], keys[order]
        found = windows(batch.column("text"))
        doc_of = np.repeat(np.arange(len(ids)), np.maximum(found["counts"] - WINDOW + 1, 0))
        begin_of = np.cumsum(found["counts"]) - found["counts"]
        sort = np.argsort(found["hash"], kind="stable")
        again = np.zeros(len(sort), bool)
        again[sort[1:]] = found["hash"][sort[1:]] == found["hash"][sort[:-1]]
        local = np.flatnonzero(again)
        marks = _marks(doc_of[local], found["first"][local] - begin_of[doc_of[local]], ids, keys)
        turn += 1
        if len(marks["spans"]):
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([groups + more + turn % groups], pa.int32()), "ids": [marks["doc_id"].astype("<i8").tobytes()],
                "keys": [marks["text_key"].astype("<i8").tobytes()],
                "starts": [np.array([len(s) for s in marks["spans"]], "<i4").tobytes()], "sizes": pa.array([b""], pa.binary()),
                "text": [b"".join(marks["spans"])], "length": pa.array([0], pa.int64())})
        sent = np.flatnonzero(~again)
        known, crowded = repeated.find(found["anchor"][sent])
        sent, crowded = sent[known], crowded[known]
        first, key = found["first"][sent], np.where(crowded, found["hash"][sent] >> np.uint64(2), found["anchor"][sent])
        begin = _runs(first, key)
        if not len(begin):
            continue
        shard = np.where(crowded[begin], groups + shard_of(key[begin], more), shard_of(key[begin], groups)).astype(np.int64)
        size = np.diff(np.append(begin, len(first)))
        sort = np.argsort(shard, kind="stable")
        begin, size, shard = begin[sort], size[sort], shard[sort]
        word, doc = first[begin], doc_of[sent][begin]
        low, high = found["begins"][word], found["ends"][word + size + WINDOW - 2]
        padded = np.append(found["data"], np.uint8(0x20))
        bounds = np.searchsorted(shard, np.arange(groups + more + 1))
        for s in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[s], bounds[s + 1])
            lengths = high[own] - low[own] + 1
            text = padded[np.minimum(ragged(low[own], lengths), len(padded) - 1)]
            text[np.cumsum(lengths) - 1] = 0x20
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([s], pa.int32()), "ids": [ids[doc[own]].astype("<i8").tobytes()],
                "keys": [keys[doc[own]].astype("<i8").tobytes()],
                "starts": [(word[own] - begin_of[doc[own]]).astype("<i4").tobytes()], "sizes": [size[own].astype("<i4").tobytes()],
                "text": [pa.compress(text.tobytes(), codec="zstd", asbytes=True)], "length": pa.array([len(text)], pa.int64())})


def _classes(ranks: np.ndarray, other: np.ndarray, shift: int) -> np.ndarray:
    """Ranks of suffixes by two parts: their first words, then those after."""
    after = np.zeros(len(other), np.uint64)
    after[:len(other) - shift] = other[shift:]
    return np.unique((ranks << np.uint64(32)) | after, return_inverse=True)[1].astype(np.uint64)


def _grow(rows: pd.DataFrame, groups: int) -> pd.DataFrame:
    """The repeated windows of one group, from its trees."""
    ids = np.concatenate([np.frombuffer(x, "<i8") for x in rows["ids"]])
    keys = np.concatenate([np.frombuffer(x, "<i8") for x in rows["keys"]])
    starts = np.concatenate([np.frombuffer(x, "<i4") for x in rows["starts"]]).astype(np.int64)
    if rows["shard"].iloc[0] >= groups:
        data, ends = b"".join(rows["text"]), np.cumsum(starts)
        return pd.DataFrame({"doc_id": ids, "text_key": keys, "spans": [data[b - n:b] for b, n in zip(ends, starts)]})
    sizes = np.concatenate([np.frombuffer(x, "<i4") for x in rows["sizes"]]).astype(np.int64)
    text = b"".join(pa.decompress(t, n, codec="zstd", asbytes=True) for t, n in zip(rows["text"], rows["length"]))
    data = np.frombuffer(text, np.uint8)
    begins, ends, _ = word_spans(data, np.array([0, len(data)]))
    ranks = {1: distinct_words(data, begins, ends)[0].astype(np.uint64)}
    depth = 1
    while 2 * depth <= WINDOW:
        ranks[2 * depth] = _classes(ranks[depth], ranks[depth], depth)
        depth *= 2
    node, left = ranks[depth], WINDOW - depth
    while left:
        step = 1 << (left.bit_length() - 1)
        node = _classes(node, ranks[step], WINDOW - left)
        left -= step
    lengths = sizes + WINDOW - 1
    place = ragged(np.cumsum(lengths) - lengths, sizes)
    owner = np.repeat(np.arange(len(ids)), sizes)
    start = ragged(starts, sizes)
    node, doc, key = node[place], ids[owner], keys[owner]
    order = np.lexsort((start, key, doc, node))
    node, doc, key, start = node[order], doc[order], key[order], start[order]
    top = np.maximum.accumulate(np.where(np.concatenate(([True], node[1:] != node[:-1])), np.arange(len(node)), 0))
    later = np.flatnonzero((doc != doc[top]) | (key != key[top]) | (start != start[top]))
    document = np.unique(np.stack((doc[later], key[later]), axis=1), axis=0, return_inverse=True)
    return pd.DataFrame(_marks(document[1].ravel(), start[later], document[0][:, 0], document[0][:, 1]))


def stretches(docs: DataFrame) -> tuple[DataFrame, int]:
    """What goes to each group (column ``shard``), and how many of them grow trees."""
    folder = mounted(Scratch(docs.sparkSession, "repeats").new_path("anchors"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, -(-chars // GROUP_CHARS))
    most = CROWDED
    total, crowded = (docs.select("text").mapInArrow(lambda batches: _count_anchors(batches, groups), "shard int, keys binary, counts binary")
                      .groupBy("shard").applyInPandas(lambda rows: _save_repeated(rows, folder, most), "n long, crowded long")
                      .agg(F.sum("n"), F.sum("crowded")).first())
    # Sent one by one, windows hold each word up to WINDOW times.
    more = max(1, -(-chars * WINDOW * (crowded or 0) // (max(total or 0, 1) * GROUP_CHARS)))
    parts = "shard int, ids binary, keys binary, starts binary, sizes binary, text binary, length long"
    return docs.select("doc_id", "text_key", "text").mapInArrow(
        lambda batches: _send(batches, folder, groups, more), parts), groups + more


def repeated_spans(docs: DataFrame) -> DataFrame:
    """For each document with repeats, the starts of its repeated windows.

    ``docs`` has doc_id (long, not null), text_key (a hash of the text) and
    text.  ``spans`` holds pairs of 32-bit integers: first and last start of a
    run.  A document can have several rows.
    """
    sent, groups = stretches(docs)
    return sent.groupBy("shard").applyInPandas(lambda rows: _grow(rows, groups), MARKS)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Every row without the words that repeat: doc_id, n_words, n_removed, text.

    The words left are joined by single spaces.  A null text counts as empty.
    A null doc_id comes before all others.  Rows with equal doc_id and text are
    one document and get the same result; of different texts under one doc_id,
    a hash decides which is earlier.
    """
    text = text_of(docs)
    keyed = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                        F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = repeated_spans(keyed).groupBy("doc_id", "text_key").agg(F.collect_list("spans").alias("spans"))

    def remove(batches):
        for batch in slices(batches, "text", _SLICE):
            out = {"n_words": [], "n_removed": [], "text": []}
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = text.as_buffer().to_pybytes().split()
                pairs = np.frombuffer(b"".join(spans.as_py() or ()), "<i4").reshape(-1, 2)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, pairs[:, 0], 1)
                np.add.at(edges, pairs[:, 1] + WINDOW, -1)
                kept = np.cumsum(edges[:-1]) == 0
                left = [w for w, k in zip(words, kept.tolist()) if k] if len(pairs) else words
                for name, value in zip(out, (len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "replace"))):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()),
                 pa.array(out["text"], pa.string())], ["doc_id", *out])

    cleaned = keyed.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
