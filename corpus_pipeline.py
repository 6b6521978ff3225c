"""From raw documents to token ids for training a language model.

Each stage takes (spark, docs, tables_dir) and returns a table that the next
one reads: documents of poor quality go, then exact copies, then near copies;
the rest is mixed to source weights and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm import exact_dedup, mixing, pieces, queries, resampling, simhash
from docferry.llm.scratch import Scratch
from docferry.sources.landing import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written like those that are labelled as good."""
    return resampling.resample(docs, resampling.labelled_target(docs, read_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text, the one with the largest doc_id."""
    index = exact_dedup.DigestIndex(spark, Scratch(spark, "digest-index").new_path("index"))
    return exact_dedup.drop_copies(docs, index, "first")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near copies, the one with the smallest doc_id."""
    return simhash.drop_near_copies(docs, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, in random order."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mixing.write_order(mixing.mix(mixing.sized(docs, seed=0), shards), shards)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each document, and the checksum of the text they decode to."""
    coded = pieces.encode_documents(docs, queries.load_vocabulary(), with_text=True)
    return coded.select("doc_id", "ids", "n_pieces", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its table for the next."""
    docs, scratch = read_table(spark, tables_dir, "documents"), Scratch(spark, "corpus-pipeline")
    for name, stage in STAGES[:-1]:
        docs = scratch.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
