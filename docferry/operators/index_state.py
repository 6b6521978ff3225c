"""Comparing the feed's index requests with the index an earlier run left.

Documents are keyed by (index name, document id).  Ids are deterministic, so
these are plain equi-joins on a unique key: no key can be hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.functions.spelling import same_value


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and without white space.

    Texts with equal forms hold the same value; numbers of one value can still
    be written in several ways.
    """
    return J.to_json_text(J.parse_json(text))


def _requests_by_key(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("_index").alias("index_name"), F.col("_id").alias("doc_id"),
                           F.col("_source").alias("new_source")).dropDuplicates(["index_name", "doc_id"])


def index_missing_docs(requests: DataFrame, index_docs: DataFrame) -> DataFrame:
    held = index_docs.select("index_name", "doc_id")
    return requests.join(held, (requests["_index"] == held["index_name"])
                         & (requests["_id"] == held["doc_id"]), "left_anti").select(
        "topic", "partition", "offset", "branch", "_index", "_id")


def index_changed_docs(requests: DataFrame, index_docs: DataFrame) -> DataFrame:
    req = _requests_by_key(requests)
    old = index_docs.select("index_name", "doc_id", F.col("source").alias("old_source"))
    both = req.join(old, ["index_name", "doc_id"])
    # Only texts that seem to differ are compared number by number.
    differs = both.where(~canonical_json(F.col("old_source")).eqNullSafe(canonical_json(F.col("new_source"))))
    changed = differs.where(~F.coalesce(same_value("old_source", "new_source"), F.lit(False)))
    return changed.select(F.col("index_name").alias("_index"), F.col("doc_id").alias("_id"),
                          "old_source", "new_source")


def index_orphan_docs(requests: DataFrame, index_docs: DataFrame) -> DataFrame:
    req = requests.select(F.col("_index").alias("_i"), F.col("_id").alias("_d"))
    return index_docs.join(req, (index_docs["index_name"] == req["_i"])
                           & (index_docs["doc_id"] == req["_d"]), "left_anti").select(
        "index_name", "doc_id", "version")


#: Delays are ranked within spans of 2^23 microseconds (8.4 seconds).
SPAN_BITS = 23


def search_delays(requests: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Requests of each index, counted by how long they took to be searchable.

    ``delay`` is null for requests that still wait (``waiting``, the first since
    ``waiting_since``) and for documents written again since.
    """
    held = index_docs.select("index_name", "doc_id", "version", "indexed_at").dropDuplicates(["index_name", "doc_id"])
    both = requests.join(held, (F.col("_index") == F.col("index_name")) & (F.col("_id") == F.col("doc_id")), "left")
    waits = F.col("doc_id").isNull()
    delay = F.when(F.col("version") == 1, F.unix_micros("indexed_at") - F.unix_micros("timestamp"))
    return both.groupBy("_index", delay.alias("delay")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(waits, 1)).alias("waiting"),
        F.min(F.when(waits, F.col("timestamp"))).alias("waiting_since"))


def time_to_searchable(delays: DataFrame, percents: tuple[int, ...] = (50, 95)) -> DataFrame:
    """Per index: requests that are searchable, those that wait, and exact
    percentiles of the delay.

    A large index can have very many delays.  The span that holds each percentile
    is found from the spans' counts; only delays in it are ranked.
    """
    timed = delays.where(F.col("delay").isNotNull()).select(
        "_index", "delay", "requests", F.shiftright("delay", SPAN_BITS).alias("span"))
    spans = timed.groupBy("_index", "span").agg(F.sum("requests").alias("n"))
    up_to = Window.partitionBy("_index").orderBy("span")
    ranked = spans.select("*", F.sum("n").over(up_to).alias("reached"), F.sum("n").over(Window.partitionBy("_index")).alias("total"))
    wanted = ranked.select("*", F.explode(F.array(*[F.lit(p) for p in percents])).alias("percent")).select(
        "*", F.ceil(F.col("total") * F.col("percent") / 100).alias("rank")).where(
        F.col("rank").between(F.col("reached") - F.col("n") + 1, F.col("reached"))).select(
        "_index", "span", "percent", (F.col("rank") - F.col("reached") + F.col("n")).alias("rank"))
    within = Window.partitionBy("_index", "span", "percent").orderBy("delay")
    found = timed.join(wanted, ["_index", "span"]).select("*", F.sum("requests").over(within).alias("reached")).where(
        F.col("reached") >= F.col("rank")).groupBy("_index").agg(*[
            F.min(F.when(F.col("percent") == p, F.col("delay"))).alias(f"p{p}_us") for p in percents])
    totals = delays.groupBy("_index").agg(
        F.sum(F.col("requests") - F.col("waiting")).alias("searchable"), F.sum("waiting").alias("waiting"),
        F.min("waiting_since").alias("waiting_since"))
    return totals.join(found, "_index", "left")


def index_upsert_merge(requests: DataFrame, index_docs: DataFrame) -> DataFrame:
    """The index after writing every request by id over the earlier state.

    A written document takes the requested source, version + 1 (1 when new)
    and the write time; untouched documents keep all their values.
    """
    req = _requests_by_key(requests)
    old = index_docs.select("index_name", "doc_id", "source", "version", "indexed_at")
    j = old.join(req, ["index_name", "doc_id"], "full")
    written = F.col("new_source").isNotNull()
    return j.select(
        "index_name", "doc_id",
        F.when(written, F.col("new_source")).otherwise(F.col("source")).alias("source"),
        F.when(written, F.coalesce(F.col("version"), F.lit(0)) + 1).otherwise(F.col("version"))
        .cast("long").alias("version"),
        F.when(written, F.current_timestamp()).otherwise(F.col("indexed_at")).alias("indexed_at"))
