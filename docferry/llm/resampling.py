"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are fitted: one to target texts known
to be good, one to the raw corpus.  The log ratio of a text's probabilities
under both is its importance weight.  Sampling without replacement in
proportion to the weights takes the largest sums of log weight and Gumbel noise.

The n-grams are one and two words long.  Each counts twice: by its words, which
tell what a text says, and by their shapes (letter case, digits, symbols, and
whether the previous word repeats), which tell how it is written.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.rows import text_of
from docferry.llm.scratch import Scratch
from docferry.llm.words import distinct_words, mixed, slices, strings, text_bytes, word_hashes, word_spans

#: Half of them are for words, half for shapes.
BUCKETS = 1 << 17
#: A text may be sampled if the raw model explains it at most e^7, or about
#: 1,100, times better than the target model does.
LEAST_LOG_WEIGHT = -7.0


def shapes(words: pa.Array) -> pa.Array:
    """Each word with its characters replaced by classes, runs shortened.

    ``Hello!!!`` becomes upper, lower, more, ``!``, more.
    """
    text = [w.decode("utf-8", "replace") for w in words.to_pylist()]
    sizes = np.fromiter(map(len, text), np.int64, len(text))
    points = np.frombuffer("".join(text).encode("utf-32-le", "surrogatepass"), np.uint32)
    distinct, place = np.unique(points, return_inverse=True)
    kinds = np.array([1 if c.isupper() else 2 if c.isalpha() else 3 if c.isdigit() else 5 + ord(c) % 251
                      for c in map(chr, distinct.tolist())], np.uint8)
    kind = kinds[place] if len(points) else np.zeros(0, np.uint8)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    again = np.zeros(len(kind), bool)
    again[1:] = kind[1:] == kind[:-1]
    again[offsets[:-1][offsets[:-1] < len(kind)]] = False
    third = np.zeros(len(kind), bool)
    third[1:] = again[1:] & again[:-1]
    kept = np.concatenate(([0], np.cumsum(~third)))
    return strings(np.where(again, 4, kind).astype(np.uint8)[~third], kept[offsets])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both buckets of every n-gram of all texts, and the text that it is in."""
    data, offsets = text_bytes(texts)
    starts, ends, counts = word_spans(data, offsets)
    which, distinct = distinct_words(data, starts, ends)
    doc = np.repeat(np.arange(len(counts)), counts)
    follows = np.zeros(len(doc), bool)
    follows[1:] = doc[1:] == doc[:-1]
    repeats = follows.copy()
    repeats[1:] &= which[1:] == which[:-1]
    half, buckets = np.uint64(BUCKETS // 2), []
    for first, one in ((np.uint64(0), word_hashes(distinct)[which]),
                       (half, mixed(word_hashes(shapes(distinct))[which] + repeats.astype(np.uint64)))):
        two = mixed(one[:-1] * np.uint64(3) + one[1:])[follows[1:]]
        buckets += [first + one % half, first + two % half]
    return np.concatenate(buckets).astype(np.int64), np.concatenate((doc, doc[follows]) * 2)


def count_features(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(features(batch.column("text"))[0], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    rows = (docs.select(text_of(docs).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most BUCKETS rows
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for each bucket.

    The raw counts are scaled to the size of the target, then one is added to
    both.  Only what exceeds the standard error counts: words that a small target
    lacks by chance would else add up against good texts.
    """
    target, raw = target + 1, raw * (target.sum() / max(raw.sum(), 1)) + 1
    ratio = np.log(target) - np.log(raw)
    return np.sign(ratio) * np.maximum(np.abs(ratio) - np.sqrt(1 / target + 1 / raw), 0)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The log importance weight of a text; 0 without words."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
        out = [np.bincount(doc, ratios[bucket], minlength=len(part)) for part in slices([batch], "text")
               for bucket, doc in [features(part.column("text"))]]
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return weigh(text)


def gumbel(docs: DataFrame, seed: int) -> Column:
    """Gumbel noise that depends only on the row's doc_id and text."""
    ticket = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], text_of(docs)), 11)
    return -F.log(-F.log((ticket + F.lit(0.5)) / F.lit(float(1 << 53))))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of column ``key``, by ever finer histograms."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        step = (high - low) / 1000
        if low + step == low:
            break
        at = F.least(F.floor((F.col("key") - low) / step), F.lit(999))
        bins = (keys.where(F.col("key").between(low, high)).groupBy(at.alias("bin"))
                .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
                .orderBy(F.desc("bin")).collect())  # at most 1000 rows
        for row in bins:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def with_sampling_key(docs: DataFrame, target: DataFrame, seed: int = 0,
                      columns: list[str] | None = None) -> tuple[DataFrame, float]:
    """``docs`` with struct ``row``, log_weight and key, and the least key sampled.

    ``row`` has the given ``columns``, by default all; with few, no text is weighed
    twice.  ``target`` holds texts of the wanted kind.  The sample is as large as the
    number of documents that may belong to the target (``LEAST_LOG_WEIGHT``); rows that
    tie with its last one are in it.  A null text counts as empty, and an empty text has
    weight 1.  Without documents nothing is sampled.
    """
    ratios = log_ratios(count_features(target), count_features(docs))
    weighed = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns or docs.columns]).alias("row"),
                          log_weight(text_of(docs), ratios).alias("log_weight"), gumbel(docs, seed).alias("noise"))
    keyed = weighed.select("row", "log_weight", (F.col("log_weight") + F.col("noise")).alias("key"))
    scratch = Scratch(docs.sparkSession, "resampling")
    if columns:
        keyed = keys = scratch.store(keyed, "keys")
    else:  # whole rows are weighed again where they are used, rather than written with their texts
        keys = scratch.store(keyed.select("log_weight", "key"), "keys")
    size = keys.where(F.col("log_weight") >= LEAST_LOG_WEIGHT).count()
    return keyed, kth_largest(keys.select("key"), size) if size else math.inf


def resample(docs: DataFrame, target: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with all its columns, only the rows that are sampled."""
    keyed, least = with_sampling_key(docs, target, seed)
    return keyed.where(F.col("key") >= least).select("row.*")


def labelled_target(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Documents labelled as good: at most ``most``, drawn by hash of doc_id.

    The bound keeps the list of ids small enough to send to every executor.
    """
    good = (labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
            .orderBy(F.xxhash64("good_id"), "good_id").limit(most))
    return docs.join(F.broadcast(good), docs["doc_id"] == good["good_id"], "left_semi")
