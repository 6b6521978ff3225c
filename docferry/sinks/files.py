"""File-backed sinks with the layout and guarantees of the real systems.

* ``IndexSink``: one folder per index name (its hash where it is too long for a
  folder), documents keyed by ``_id``.  A
  batch replaces only its own files, so a retried batch adds nothing, and
  every written item is checked by reading it back.
* ``TopicSink``: keyless messages with Kafka's columns (``topic``, ``key``,
  ``value``, ``headers``); the record identity travels in a header.
* ``RejectTable``: rejected records and unroutable rows, per batch.
* ``RawArchive``: every raw record as one JSON line, before any filter.

Each sink partitions by batch number and overwrites dynamically, which makes a
replayed micro-batch idempotent.  ``batch_number`` puts the batches of a later
run after those of all earlier ones, so a new run adds to what is there and its
documents win.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docferry.functions.paths import folder_name
from docferry.session import exists
from docferry.sources.landing import IDENTITY


def _write(df: DataFrame, path: str, partitions: list[str], fmt: str = "parquet",
           options: dict | None = None) -> None:
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partitions))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.format(fmt).save(path)


#: Batches that one run can have.
RUN_BATCHES = 1 << 22


def new_run() -> int:
    """An id for a run: later runs have larger ones.  A retry passes it again."""
    return time.time_ns() // 1_000_000


def batch_number(run: int, batch_id: int = 0) -> int:
    return run * RUN_BATCHES + batch_id


class IndexSink:
    """Search-index documents: ``<root>/_folder=<name>/_batch=<id>/``."""

    SCHEMA = T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_source", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("branch", T.StringType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
        T.StructField("_index", T.StringType()),
        T.StructField("_folder", T.StringType()),
        T.StructField("_batch", T.LongType()),
    ])

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, requests: DataFrame, batch_id: int) -> None:
        """Write index requests; an ``errors`` column, when present, is kept
        beside each document."""
        errors = F.col("errors") if "errors" in requests.columns else F.lit(None).cast("array<string>")
        rows = requests.select(
            "_id", "_type", "_source", "topic", "partition", "offset", "branch",
            errors.alias("errors"), "_index", folder_name("_index").alias("_folder"),
            F.lit(batch_id).cast("long").alias("_batch"))
        # The documents of an index meet in few files; those of a large one are split.
        _write(rows.hint("rebalance", F.col("_index")), self.root, ["_folder", "_batch"])
        self.check(requests, batch_id)

    def raw(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.SCHEMA).parquet(self.root)

    def check(self, requests: DataFrame, batch_id: int) -> None:
        """Every requested (_index, _id) of the batch must read back."""
        spark = requests.sparkSession
        written = self.raw(spark).where(F.col("_batch") == batch_id).select("_index", "_id")
        missing = requests.select("_index", "_id").join(written, ["_index", "_id"], "left_anti")
        lost = missing.limit(5).collect()
        if lost:
            raise RuntimeError(f"index write lost documents, e.g. {[tuple(r) for r in lost]}")

    def documents(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """What the index holds, or got from one batch: one row per (_index, _id), latest batch wins."""
        rows = self.raw(spark)
        if batch_id is not None:
            rows = rows.where(F.col("_batch") == batch_id)
        latest = rows.groupBy("_index", "_id").agg(
            F.max(F.struct("_batch", "_type", "_source", "topic", "partition", "offset", "branch",
                           "errors")).alias("d"))
        return latest.select("_index", "_id", "d._type", "d._source", "d.topic", "d.partition",
                             "d.offset", "d.branch", "d.errors")


HEADER = "source-record"
ERRORS_HEADER = "enrichment-errors"


class TopicSink:
    """Output-topic messages: ``<root>/topic=<name>/_batch=<id>/``."""

    SCHEMA = T.StructType([
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("headers", T.ArrayType(T.StructType([
            T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
        T.StructField("topic", T.StringType()),
        T.StructField("_batch", T.LongType()),
    ])

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, messages: DataFrame, batch_id: int) -> None:
        """``messages``: destination, payload text and the record identity.

        ``errors``, when present, travel in a header of their own as a JSON list.
        """
        ident = F.concat_ws(":", "topic", F.col("partition").cast("string"),
                            F.col("offset").cast("string"), "branch")
        headers = [(HEADER, ident)] + [(ERRORS_HEADER, F.to_json("errors"))] * ("errors" in messages.columns)
        rows = messages.select(
            F.lit(None).cast("binary").alias("key"),
            F.encode(F.col("payload"), "UTF-8").alias("value"),
            F.array(*[F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value"))
                      for name, text in headers]).alias("headers"),
            F.col("destination").alias("topic"),
            F.lit(batch_id).cast("long").alias("_batch"))
        _write(rows, self.root, ["topic", "_batch"])

    def messages(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.SCHEMA).parquet(self.root)

    def delivered(self, spark: SparkSession) -> DataFrame:
        """Messages with the record identity decoded from their header."""
        m = self.messages(spark)
        ident = F.decode(F.filter("headers", lambda h: h["key"] == HEADER)[0]["value"], "UTF-8")
        parts = F.split(ident, ":")
        n = F.size(parts)
        return m.select(
            F.array_join(F.slice(parts, 1, n - 3), ":").alias("src_topic"),
            parts[n - 3].cast("int").alias("src_partition"),
            parts[n - 2].cast("long").alias("src_offset"),
            parts[n - 1].alias("src_branch"),
            "topic", "value", "_batch")


class RejectTable:
    """Rejected records and unroutable rows: ``<root>/_batch=<id>/``."""

    SCHEMA = T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("branch", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("_batch", T.LongType()),
    ])

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, rejects: DataFrame, batch_id: int) -> None:
        _write(rejects.select(*[f.name for f in self.SCHEMA.fields if f.name != "_batch"],
                              F.lit(batch_id).cast("long").alias("_batch")), self.root, ["_batch"])

    def read(self, spark: SparkSession) -> DataFrame:
        """What is still rejected: replayed records are left out."""
        rows, settled = spark.read.schema(self.SCHEMA).parquet(self.root), f"{self.root}/.replayed"
        if not exists(spark, settled):
            return rows
        done = spark.read.parquet(settled).select(*[F.col(c).alias(f"_{c}") for c in IDENTITY])
        same = [F.col(c) == F.col(f"_{c}") for c in IDENTITY]
        return rows.join(done, F.col("branch").isNull() & same[0] & same[1] & same[2], "left_anti")

    def records(self, spark: SparkSession) -> DataFrame:
        """Each rejected record once, without the rows that name no index."""
        return self.read(spark).where(F.col("branch").isNull()).select(*IDENTITY, "value").dropDuplicates(IDENTITY)

    def take_off(self, records: DataFrame) -> None:
        """Note that records were replayed, for good.

        The notes only grow: no file of an earlier run is written again, and a record
        that lands once more isn't rejected once more.
        """
        records.select(*IDENTITY).write.mode("append").parquet(f"{self.root}/.replayed")


class RawArchive:
    """Every raw record as one JSON line: ``<root>/_batch=<id>/*.json.gz``."""

    LINE = T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ])

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        lines = decoded.select(
            F.to_json(F.struct("topic", "partition", "offset", F.col("value_text").alias("line")),
                      {"ignoreNullFields": "false"}).alias("value"),
            F.lit(batch_id).cast("long").alias("_batch"))
        _write(lines, self.root, ["_batch"], fmt="text", options={"compression": "gzip"})

    def read(self, spark: SparkSession) -> DataFrame:
        text = spark.read.schema("value string, _batch long").text(self.root)
        return text.select(F.from_json("value", self.LINE).alias("r"), "_batch").select("r.*", "_batch")
