"""Delivery from the running job to the real systems.

A batch counts as done only when each of its documents and messages is settled.  If
a system stays out of reach, the batch fails and the stream stops; started again, it
repeats the batch.  Documents have fixed ids, messages wait in an outbox until they are
sent, and copied media are logged, so a repeated batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.operators.bulk_index import WRITTEN, deliver
from docferry.operators.media import only_needed
from docferry.operators.web_media import copy_media
from docferry.session import exists
from docferry.sinks.files import TopicSink


@dataclass(frozen=True)
class Systems:
    """The systems to deliver to; files stand for those that are None.

    ``cluster`` takes bulk requests (``bulk_index.HttpCluster``), ``send`` a table of
    messages (``broker.send`` with its options), and ``web`` copies media
    (``web_media.HttpWeb``).
    """

    cluster: object | None = None
    send: Callable[[DataFrame], None] | None = None
    web: object | None = None
    bulk_size: int = 500
    wait_s: float = 1.0


def deliver_documents(requests: DataFrame, cluster, path: str, size: int, wait_s: float) -> DataFrame:
    """Send index requests and return them with their answers, as written to ``path``.

    Raises if the cluster stays busy.
    """
    deliver(requests, cluster, size, wait_s=wait_s).write.mode("overwrite").parquet(path)
    return requests.sparkSession.read.parquet(path)


def refused_documents(answered: DataFrame) -> DataFrame:
    """Documents that the cluster won't have, as rows for the reject table."""
    return answered.where(~F.col("status").isin(*WRITTEN)).select(
        "topic", "partition", "offset", "branch", F.concat(F.lit("status "), "status").alias("reason"),
        F.col("_source").alias("value"))


def send_waiting(spark: SparkSession, outbox: TopicSink, send: Callable[[DataFrame], None]) -> None:
    """Send all stored batches of messages that aren't marked as sent, then mark each.

    If sending fails midway, the batch keeps no mark, and the next call sends all of it.
    """
    marks, stored = f"{outbox.root}/.sent", outbox.messages(spark)
    waiting = stored.select("_batch").distinct()
    if exists(spark, marks):
        waiting = waiting.join(spark.read.schema("_batch long").parquet(marks), "_batch", "left_anti")
    for row in waiting.orderBy("_batch").collect():  # few: a batch that isn't sent stops the job
        send(stored.where(F.col("_batch") == row["_batch"]).select("topic", "key", "value", "headers"))
        spark.createDataFrame([row], "_batch long").coalesce(1).write.mode("append").parquet(marks)


def copy_over_web(paths: DataFrame, web, log: str, batch_id: int, files: DataFrame | None = None) -> DataFrame:
    """Copy media that aren't copied yet, and return where all of ``paths`` lie.

    ``log`` keeps every transfer; failed ones are tried again when this step is
    repeated or a later record names the file.  ``files`` is for the stand-in.
    """
    spark, wanted = paths.sparkSession, paths.select("path", "url").dropDuplicates(["path"])

    def copied() -> DataFrame:
        done = spark.read.schema("path string, location string, _batch long").parquet(log).where("location is not null")
        return only_needed(done, "path", wanted, "path")

    todo = wanted
    if exists(spark, log):
        todo = wanted.join(copied().select("path"), "path", "left_anti")
    copy_media(todo, files, web).write.mode("append").parquet(f"{log}/_batch={batch_id}")
    return copied().groupBy("path").agg(F.max_by("location", "_batch").alias("location"))
