"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  A new
batch is grouped by digest, anti-joined with the index (a sort-merge join that
reads the index in place, bucket by bucket), and what is new is appended.  The
work for a batch is one shuffle of the batch's digests, never of the index.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.rows import keep_rows, text_key, text_of
from docferry.llm.scratch import Scratch
from docferry.session import exists


class DigestIndex:
    """Digests of every distinct text seen so far, with the document kept.

    ``location`` is a folder that all executors reach.  ``buckets`` counts when
    the index is created; by default it is the session's number of shuffle
    partitions.  Each batch is a partition of the table: running a batch again
    replaces what its first run appended.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.table = "digest_index_" + hashlib.sha256(location.encode()).hexdigest()[:16]
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table}
                      (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
                      OPTIONS (partitionOverwriteMode 'dynamic')
                      PARTITIONED BY (batch)
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {count} BUCKETS
                      LOCATION '{location}'""")
        if exists(spark, location):  # this session may not know of the batches that earlier ones wrote
            spark.catalog.recoverPartitions(self.table)
        self.buckets = count

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def before(self, batch: str) -> DataFrame:
        return self.rows().where(F.col("batch") != batch)

    def append(self, groups: DataFrame, batch: str) -> None:
        """Add digests as ``batch``, one file for each bucket.

        Only this batch's partition is overwritten.
        """
        (groups.select("digest", "keep_id", F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table, overwrite=True))
        self.spark.catalog.refreshTable(self.table)


def label_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """For each row: which document stays for its text, and whether this one does.

    Texts are equal when their UTF-8 bytes are; a null text counts as empty.
    Of equal texts, the one already in the index stays, else the largest
    doc_id of the batch (null only if all are null).  A text that an earlier batch
    brought is not kept again, even from a document with the same doc_id.  Rows that repeat both
    doc_id and text get the same answer.  An empty batch gives no rows.

    Columns: doc_id, keep_id, group_size (equal texts in this batch), kept,
    text_sha256, text_key.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    text = text_of(docs)
    digests = scratch.store(docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_key(text).alias("text_key"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    fresh = scratch.store(groups.join(index.before(batch).hint("merge"), "digest", "left_anti"), "fresh")
    index.append(fresh, batch)
    # Written before the last join, so that both of its sides are shuffled and
    # Spark can split a digest that very many documents share.
    settled = scratch.store(groups.drop("keep_id").join(
        index.rows().select("digest", "keep_id", (F.col("batch") == batch).alias("fresh")).hint("merge"), "digest"), "settled")
    return digests.join(settled, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("fresh") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "text_key")


def drop_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """``docs`` with all its columns, one row for each text new to the index."""
    return keep_rows(docs, label_copies(docs, index, batch).where("kept"))
