"""Near-duplicate documents by SimHash and multi-index hashing.

Two texts are near copies when their 64-bit fingerprints differ in at most two
bits; groups are what such links connect.  The fingerprints are looked up in a
table keyed by each 32-bit half.  If two fingerprints differ in at most two
bits, either their upper halves differ in at most one, or their lower halves
are equal.  So each fingerprint asks for the values within one bit of its upper
half and for its own lower half, and every match is checked over all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.components import connected_components
from docferry.llm.rows import keep_rows, text_key, text_of
from docferry.llm.scratch import Scratch

MAX_BITS = 2
HASH_SEED = 42
#: Values of a half shared by more fingerprints than this are linked by
#: midpoints instead of pair by pair.
CROWDED = 32


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: the majority of its shingles' hash bits.

    Words are what white space (U+0020, U+0009 to U+000D) separates, A-Z in
    lower case.  A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined, span = b" ".join(words), min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(starts) - span], ends[span:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), 1 << 15):
        part = [digest(joined[s:e], HASH_SEED)
                for s, e in zip(starts[k:k + (1 << 15)].tolist(), ends[k:k + (1 << 15)].tolist())]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key and the fingerprint as a signed long, for every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    text = text_of(docs)
    return docs.select(docs["doc_id"].alias("doc_id"), text_key(text).alias("text_key"),
                       simhash(text).alias("fingerprint"))


def _half(value, number: int):
    return F.struct(F.lit(number).alias("half"), value.alias("value"))


def near_pairs(prints: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most 2 bits.

    ``prints`` has distinct longs in column fingerprint.  Near-copies of one
    text can put very many fingerprints under one half.  Those meet at
    midpoints instead: two fingerprints differ in at most two bits exactly if
    some value is within one bit of both, and at most 65 share such a value.
    """
    own = F.col("fingerprint")
    upper, lower = F.shiftrightunsigned(own, 32), own.bitwiseAND(0xFFFFFFFF)
    table = prints.select(own, F.explode(F.array(_half(upper, 0), _half(lower, 1))).alias("at"))
    crowded = table.groupBy("at").count().where(F.col("count") > CROWDED).select("at")
    listed = table.join(crowded, "at", "left_anti").select("at", own.alias("other")).unionByName(
        crowded.select("at", F.lit(None).cast("long").alias("other")))
    # Of two halves one bit apart, only the one with a 0 there asks for the other.
    zeros = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.expr("shiftright(fingerprint, 32)").bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), i)) == 0)
    ball = F.transform(zeros, lambda i: _half(upper.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), i)), 0))
    asked = prints.select(own, F.explode(F.concat(F.array(_half(upper, 0), _half(lower, 1)), ball)).alias("at"))
    near = F.col("other").isNull() | ((own != F.col("other"))
                                      & (F.bit_count(own.bitwiseXOR(F.col("other"))) <= MAX_BITS))
    asked, listed = asked.alias("asked"), listed.alias("listed")
    found = scratch.store(asked.join(listed, (F.col("asked.at") == F.col("listed.at")) & near)
                          .select(own, "other"), "matches")
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: own.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    meeting = (found.where("other is null").select("fingerprint").distinct()
               .select(own, F.explode(F.concat(F.array(own), flips)).alias("midpoint"))
               .groupBy("midpoint").agg(F.min(own).alias("a"), F.collect_list(own).alias("all"))
               .where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a != b"))
    return found.where("other is not null").select(own.alias("a"), F.col("other").alias("b")).unionByName(meeting)


def near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Each row with the group of near copies that it belongs to.

    Columns: doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id that links reach, its own included; null only if all are null), root
    (the group's smallest fingerprint), text_key.  A null text counts as empty; all texts without words share
    fingerprint 0.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.store(fingerprints(docs, shingle_words), "fingerprints")
    firsts = scratch.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    stars = connected_components(near_pairs(firsts.select("fingerprint"), scratch), scratch)
    rooted = firsts.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = scratch.store(rooted.select("fingerprint", "root").join(
        rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root"), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "root", "text_key")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with all its columns, one row for each group of near copies.

    The smallest doc_id stays; of several texts under that doc_id, one.
    """
    found = near_copies(docs, shingle_words).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return keep_rows(docs, found.groupBy("doc_id", "root").agg(F.min("text_key").alias("text_key")))
