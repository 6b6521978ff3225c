"""Reporting jobs over the feed, the landing table and the earlier index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.functions.paths import folder_name
from docferry.functions.plan import fence
from docferry.operators import envelopes as E
from docferry.operators import feed_health as H
from docferry.operators import index_state as I
from docferry.operators import reports as RP
from docferry.operators import routing as R
from docferry.operators import row_history as V
from docferry.operators import row_traces as T
from docferry.operators.documents import field_text
from docferry.plans import feed
from docferry.session import exists, prepare, work_dir
from docferry.sources import landing as L


def _requests_with_doc(spark: SparkSession, tables_dir: str, copies: bool = False) -> DataFrame:
    """Index requests keeping the document map, timestamp and content text."""
    routed = R.fan_out(E.routing_split(feed.classified_records(spark, tables_dir, copies=copies)))
    rows = R.index_bound(routed).where(
        F.col("index_name").isNotNull() & (F.col("index_name") != ""))
    return rows.select(
        "topic", "partition", "offset", "branch", "timestamp", "doc",
        F.col("index_name").alias("_index"),
        field_text(rows, "content").alias("content_text"))


def _parsed(spark: SparkSession, tables_dir: str, *extra: str, copies: bool = False) -> DataFrame:
    decoded = feed.decoded_records(spark, tables_dir, copies)
    return fence(decoded.select("topic", "partition", "offset", *extra,
                                J.parse_object(F.col("value_text")).alias("_v")))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.reject_reason_counts(feed.classified_records(spark, tables_dir, copies=True))


def rejected_value_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is being rejected, for a triage dashboard."""
    return RP.rejected_values(feed.classified_records(spark, tables_dir))


def feed_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.feed_accounting(feed.classified_records(spark, tables_dir, copies=True))


def index_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.index_doc_counts(_requests_with_doc(spark, tables_dir, copies=True))


def hourly_index_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.hourly_index_throughput(_requests_with_doc(spark, tables_dir, copies=True))


def approx_distinct_rows_per_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_distinct_rows_per_index(_requests_with_doc(spark, tables_dir))


def content_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = _requests_with_doc(spark, tables_dir).where(F.col("branch") == "text")
    return RP.content_length_quantiles(text)


def document_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.document_field_types(_requests_with_doc(spark, tables_dir))


def op_mix_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.op_mix_by_table(_parsed(spark, tables_dir, copies=True))


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return H.partition_offset_summary(L.read_landing(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return H.late_records(L.load_records(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return H.consumer_lag(L.load_records(spark, tables_dir),
                          L.read_table(spark, tables_dir, "committed_offsets"))


def broker_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a live job would take over from each consumer group."""
    prepare(spark)
    return H.start_positions(L.read_landing(spark, tables_dir), L.read_table(spark, tables_dir, "committed_offsets"))


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return H.producer_retry_duplicates(L.load_records(spark, tables_dir))


def row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.row_changes(_parsed(spark, tables_dir))


def cdc_latest_row_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge all new changes into the state table and return the live rows.

    The table lies under ``state_dir`` (a new folder when not given), one
    version for each merge.  A version counts once it has written which offsets it
    merged.  Those are skipped later, so merging a slice of the feed again changes
    nothing, and slices may come in any order.
    """
    state_dir, version = state_dir or work_dir(spark, "row_state"), 0
    while exists(spark, f"{state_dir}/{version}/merged/_SUCCESS"):
        version += 1
    changes, existing = row_changes(spark, tables_dir), None
    if version:
        existing = spark.read.parquet(f"{state_dir}/{version - 1}/rows")
        changes = H.unapplied(changes, spark.read.parquet(*[f"{state_dir}/{v}/merged" for v in range(version)]))
    rows = f"{state_dir}/{version}/rows"
    H.merge_row_state(existing, H.fold_changes(changes)).write.mode("overwrite").parquet(rows)
    H.offset_bits(L.read_landing(spark, tables_dir)).write.mode("overwrite").parquet(f"{state_dir}/{version}/merged")
    return H.live_rows(spark.read.parquet(rows))


def search_index_mirror(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index as the upstream rows are now, and what led there.

    ``documents`` holds one document per upstream row, in a folder for each
    index; ``actions`` also holds the deletions.
    """
    out_dir = out_dir or work_dir(spark, "index_mirror")
    images = H.row_images(_parsed(spark, tables_dir, "value_text"))
    V.index_actions(images).write.mode("overwrite").parquet(out_dir + "/actions")
    actions = spark.read.parquet(out_dir + "/actions")
    documents = actions.where(F.col("action") == "index").drop("action").withColumn("_index", folder_name("index_name"))
    documents.hint("rebalance", F.col("_index")).write.mode("overwrite").partitionBy("_index").parquet(out_dir + "/documents")
    return actions


def row_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every upstream row as a table."""
    out_dir = out_dir or work_dir(spark, "row_versions")
    V.row_versions(row_changes(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def top_changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_changed_rows(row_changes(spark, tables_dir))


def _index_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.read_table(spark, tables_dir, "index_docs")


def index_missing_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.index_missing_docs(feed.index_requests(spark, tables_dir), _index_docs(spark, tables_dir))


def index_changed_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.index_changed_docs(feed.index_requests(spark, tables_dir), _index_docs(spark, tables_dir))


def index_orphan_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.index_orphan_docs(feed.index_requests(spark, tables_dir), _index_docs(spark, tables_dir))


def time_to_searchable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long documents take from their change message into the index."""
    routed = R.fan_out(E.routing_split(feed.classified_records(spark, tables_dir, copies=True)))
    requests = R.index_requests(routed).select("_index", "_id", "timestamp").dropDuplicates(["_index", "_id"])
    staged = work_dir(spark, "search_delays")  # written, since the report reads them three times
    I.search_delays(requests, _index_docs(spark, tables_dir)).write.mode("overwrite").parquet(staged)
    return I.time_to_searchable(spark.read.parquet(staged))


def deleted_row_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What must be erased after deletions upstream."""
    # Landed copies stay in: they change neither a row's last change nor what it left.
    gone = T.deleted_rows(H.row_images(_parsed(spark, tables_dir, copies=True)))
    left = T.left_by_inserts(E.routing_split(feed.classified_records(spark, tables_dir, copies=True)))
    staged = work_dir(spark, "row_traces")
    T.with_deletion(left, gone).write.mode("overwrite").parquet(staged)
    return T.traces(spark.read.parquet(staged), _index_docs(spark, tables_dir), L.read_table(spark, tables_dir, "blob_store_files"))


def index_upsert_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the requests into the earlier index and write the merged state."""
    out_dir = out_dir or work_dir(spark, "index_state")
    merged = I.index_upsert_merge(feed.index_requests(spark, tables_dir), _index_docs(spark, tables_dir))
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def index_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.index_name_conflicts(feed.index_requests(spark, tables_dir))
