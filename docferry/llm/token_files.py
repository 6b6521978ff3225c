"""Token ids of a corpus in binary files, in the order of doc_id.

The documents are sorted by range, so each task codes a run of neighbours and
writes one file.  A file is a Parquet table whose rows are groups of whole
documents: their ids as Simple-8b words, where each block of the coding starts,
and each document's id and length.  Spark's committed writes make the output
whole even if executors are lost on the way, on any storage that Spark reaches.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import count, repeat
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry.llm import simple8b
from docferry.llm.rows import text_of
from docferry.llm.words import distinct_words, ragged, slices, strings, text_bytes, word_spans

FILE_SCHEMA = """part int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>,
                 words binary, block_starts binary"""


def split_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Plain words as lower-case letters and the marks after them.

    Any other word stays whole, as it is, with no marks.  Letters are followed by
    a mark of ASCII or by nothing, so lower case changes no composed letter.
    """
    try:
        words = words.cast(pa.large_string())
    except pa.ArrowInvalid:
        words = pa.array([w.decode("utf-8", "replace") for w in words.to_pylist()], pa.large_string())
    letters = pc.utf8_rtrim(words, characters=punctuation)
    # İ is the one letter whose lower case ends in a mark.
    plain = pc.and_(pc.utf8_is_alpha(letters), pc.invert(pc.match_substring(letters, "İ")))
    data, offsets = text_bytes(words)
    kept = pc.binary_length(pc.if_else(plain, letters, words)).to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets) - kept
    marks = strings(data[ragged(offsets[:-1] + kept, lengths)], np.concatenate(([0], np.cumsum(lengths))))
    return pc.if_else(plain, pc.ascii_lower(letters), words), marks.cast(pa.large_string())


class WordEncoder:
    """Encodes each distinct run of letters or marks once, for as long as it lives.

    The tokenizer must ignore case, treat white space as a border that leaves no
    trace, and split letters from marks.  A call for one piece costs more than its
    coding, so pieces are coded many at a time and told apart by the ids that
    close a part.
    """

    most_pieces = 1 << 20
    pieces_a_call = 128

    def __init__(self, tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            self.closes[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.place = {"": 0}
        self.flat, self.sizes = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Letters or marks alone are one part each; what is not is coded by itself."""
        texts = pa.array(pieces, pa.large_string())
        only_marks = pc.equal(pc.binary_length(pc.utf8_rtrim(texts, characters=punctuation)), 0)
        one_part = pc.or_(pc.utf8_is_alpha(texts), only_marks)
        plain, alone = texts.filter(one_part).to_pylist(), texts.filter(pc.invert(one_part)).to_pylist()
        groups = [plain[k:k + self.pieces_a_call] for k in range(0, len(plain), self.pieces_a_call)]
        order, flat, sizes = [], [self.flat], [self.sizes]
        for group, ids in zip(groups, self._ids([" ".join(group) for group in groups])):
            closing = np.flatnonzero(self.closes[ids])
            if len(closing) == len(group):
                order += group
                flat.append(ids)
                sizes.append(np.diff(closing, prepend=-1))
            else:
                alone += group
        coded = self._ids(alone)
        self.flat = np.concatenate(flat + coded)
        self.sizes = np.concatenate([*sizes, np.fromiter(map(len, coded), np.int64, len(coded))])
        self.place.update(zip(order + alone, count(len(self.place))))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        if len(self.place) > self.most_pieces:
            self._forget()
        found = pieces.dictionary_encode()
        distinct = found.dictionary.to_pylist()
        places = np.fromiter(map(self.place.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [distinct[k] for k in missing]
            self._learn(new)
            places[missing] = np.fromiter(map(self.place.__getitem__, new), np.int64, len(new))
        return places[found.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by ``end_id``, and their counts."""
        data, offsets = text_bytes(texts)
        starts, ends, counts = word_spans(data, offsets)
        which, distinct = distinct_words(data, starts, ends)
        # Letters and marks of each distinct word side by side, then their ids.
        parts = self._places(pa.concat_arrays(split_words(distinct))).reshape(2, -1).T
        ids = self.flat[ragged((np.cumsum(self.sizes) - self.sizes)[parts.ravel()], self.sizes[parts.ravel()])]
        sizes = self.sizes[parts].sum(axis=1)
        per_word = sizes[which]
        upto = np.concatenate(([0], np.cumsum(per_word)))[np.concatenate(([0], np.cumsum(counts)))]
        lengths = np.diff(upto) + 1
        out = np.full(int(lengths.sum()), self.end_id, np.uint32)
        inside = np.ones(len(out), bool)
        inside[np.cumsum(lengths) - 1] = False
        out[inside] = ids[ragged((np.cumsum(sizes) - sizes)[which], per_word)]
        return out, lengths


@cache
def shared_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, with what it learned."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_file(tokenizer_file), end_id)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the ids under ``path``.

    A null text counts as empty and gives only ``end_id``.  Null doc_ids come
    first; rows that repeat a doc_id follow in the order of their texts.
    """

    def code(batches):
        encoder = shared_encoder(tokenizer_file, end_id)
        part, first = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, lengths = encoder.encode(batch.column("text"))
            words, starts = simple8b.encode(ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "first_token": [first], "n_tokens": [len(ids)],
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                "block_starts": pa.array([starts.astype("<i8").tobytes()], pa.binary())})
            first += len(ids)

    (docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(code, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids as written: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    groups = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each file.
    parts = groups.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        F.col("part").alias("of_part"), (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["block_starts"], "<i8"),
                                      row["n_tokens"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": starts + row["before"] + row["first_token"], "n_tokens": ends - starts,
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return (groups.join(parts, F.col("part") == F.col("of_part"))
            .select("before", "first_token", "n_tokens", "doc_ids", "lengths", "words", "block_starts")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
