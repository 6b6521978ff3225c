"""The whole job: change feed in, search documents and topic messages out.

``deliver_batch`` processes one batch of deduplicated records (a backfill or
one streaming micro-batch) and writes every sink from a single parse:

1. archive every raw record,
2. classify records (parsed once, cached for the batch),
3. write rejected records and unroutable rows to the reject table, with
   per-reason counts published as observed metrics,
4. write index documents (one folder per index, keyed by ``_id``),
5. write video rows to the output topic.

``deliver_enriched_batch`` does the same with media copies and service
calls; the call results are written to a staging table first, so each call
happens once even though several sinks and branches read them.

Both deliver to files, or to the real systems that ``Systems`` names.  With
``resume``, a batch that failed goes on after the last step that it finished.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docferry.functions.ids import request_id
from docferry.functions.spelling import inner_envelope
from docferry.operators import enrich as X
from docferry.operators import envelopes as E
from docferry.operators import media as M
from docferry.operators import routing as R
from docferry.operators.bulk_index import WRITTEN, StandInCluster
from docferry.operators.documents import field_text
from docferry.operators.feed_health import latest_commits
from docferry.operators.services import Services, stand_in_services
from docferry.operators.web_media import StandInWeb, copy_media
from docferry.plans import feed
from docferry.session import exists, finished, prepare, work_dir
from docferry.sinks.files import IndexSink, RawArchive, RejectTable, TopicSink, batch_number, new_run
from docferry.sinks.live import Systems, copy_over_web, deliver_documents, refused_documents, send_waiting
from docferry.sources import landing as L

log = logging.getLogger(__name__)

DELIVERED_COLUMNS = ["topic", "partition", "offset", "branch", "sink", "destination", "doc_id", "payload"]


@dataclass(frozen=True)
class Outputs:
    """Where one deployment of the job writes."""

    root: str

    @property
    def index(self) -> IndexSink:
        return IndexSink(self.root + "/index")

    @property
    def topic(self) -> TopicSink:
        return TopicSink(self.root + "/topics")

    @property
    def rejects(self) -> RejectTable:
        return RejectTable(self.root + "/rejects")

    @property
    def archive(self) -> RawArchive:
        return RawArchive(self.root + "/raw")

    @property
    def blobs(self) -> M.BlobStore:
        return M.BlobStore(self.root + "/blobs")

    @property
    def staging(self) -> str:
        return self.root + "/staging"

    @property
    def transfers(self) -> str:
        return self.root + "/transfers"

    @property
    def commits(self) -> str:
        return self.root + "/commits"


def record_rejects(classified: DataFrame) -> DataFrame:
    return E.rejected_records(classified).withColumn("branch", F.lit(None).cast("string"))


def row_rejects(routed: DataFrame) -> DataFrame:
    return R.unroutable_index_rows(routed).withColumnRenamed("data", "value")


def _reject_rows(classified: DataFrame, routed: DataFrame) -> DataFrame:
    return record_rejects(classified).unionByName(row_rejects(routed))


def _write_rejects(out: Outputs, rejects: DataFrame, batch_id: int) -> dict:
    observation = Observation(f"rejects_{batch_id}")
    counted = rejects.observe(observation, F.count(F.lit(1)).alias("rejected"), *[
        F.sum(F.when(F.col("reason") == reason, 1).otherwise(0)).alias(reason)
        for reason in (*E.REASONS, "no_index")])
    out.rejects.write(counted, batch_id)
    metrics = observation.get
    log.info("batch %s reject counts: %s", batch_id, metrics)
    return metrics


def _deliver(out: Outputs, batch_id: int, requests: DataFrame, messages: DataFrame, rejects: DataFrame,
             systems: Systems, resume: bool = False) -> dict:
    """Write or send a batch; what a search cluster refuses is rejected too.

    Returns the reject counts, or none if an earlier attempt wrote the rejects.
    """
    spark, unsent = requests.sparkSession, f"{out.staging}/unsent/_batch={batch_id}"
    if resume and systems.send and finished(spark, unsent):
        send_waiting(spark, out.topic, systems.send)
        return {}
    if systems.cluster:
        answers = f"{out.staging}/answers/_batch={batch_id}"
        if resume and finished(spark, answers):
            answered = spark.read.parquet(answers)
        else:
            answered = deliver_documents(requests, systems.cluster, answers, systems.bulk_size, systems.wait_s)
        rejects = rejects.unionByName(refused_documents(answered))
    else:
        out.index.write(requests, batch_id)
    metrics = _write_rejects(out, rejects, batch_id)
    out.topic.write(messages, batch_id)
    if systems.send:
        if resume:  # from here on, only sending can fail
            spark.range(1).coalesce(1).write.mode("overwrite").parquet(unsent)
        send_waiting(spark, out.topic, systems.send)
    return metrics


def _classified(records: DataFrame) -> DataFrame:
    """What the sinks need of each record, kept for the batch: its text and its document."""
    return E.classify(L.decode_values(records)).drop("envelope", "is_object", "unwrapped").persist(StorageLevel.MEMORY_AND_DISK)


def deliver_batch(records: DataFrame, out: Outputs, batch_id: int, systems: Systems = Systems(), resume: bool = False) -> dict:
    """Process one batch of deduplicated records into every sink."""
    classified = _classified(records)
    try:
        out.archive.write(classified, batch_id)
        routed = R.fan_out(E.routing_split(classified))
        return _deliver(out, batch_id, R.index_requests(routed).drop("timestamp"), R.topic_messages(routed),
                        _reject_rows(classified, routed), systems, resume)
    finally:
        classified.unpersist()


def _locate(spark: SparkSession, events: DataFrame, blob_files: DataFrame | None, out: Outputs, batch_id: int,
            base: str, web) -> DataFrame:
    """Copy the events' media into the store; add image/video locations."""
    ev = R.with_media_flags(events)
    ev = ev.select("*", field_text(ev, "content").alias("content_text"),
                   field_text(ev, "image").alias("_image_uri"), field_text(ev, "video").alias("_video_uri"))
    ev = ev.select("*", *[F.regexp_replace(F.col(f"_{m}_uri"), M.P.SCHEME_AND_AUTHORITY, "")
                          .alias(f"{m}_path_key") for m in ("image", "video")])
    paths = []
    for m in ("image", "video"):
        paths.append(ev.where(F.col(f"has_{m}")).select(F.col(f"{m}_path_key").alias("path")))
    media_paths = paths[0].unionByName(paths[1]).select("path", F.concat(F.lit(base), "path").alias("url"))
    if web:
        stored = copy_over_web(media_paths, web, out.transfers, batch_id, blob_files)
    else:
        stored = M.store_blobs(spark, media_paths, blob_files, out.blobs).select("path", "location")
    return X.with_locations(ev, stored)


def deliver_enriched_batch(spark: SparkSession, records: DataFrame, blob_files: DataFrame | None,
                           out: Outputs, batch_id: int, services: Services | None = None,
                           base: str = M.DEFAULT_BASE, systems: Systems = Systems(), resume: bool = False) -> dict:
    """Process one batch with media copies and service enrichment.

    Media come from ``blob_files``, or over the web if ``systems`` can do that (its
    stand-in takes them from ``blob_files`` too).

    ``resume`` is for callers whose batch numbers always stand for the same records.
    A repeated batch then copies media and calls services only if it failed before
    all replies were stored.
    """
    classified = _classified(records)
    try:
        events = E.routing_split(classified)
        routed = R.fan_out(events)
        stage = f"{out.staging}/_batch={batch_id}"
        if not (resume and finished(spark, stage)):
            out.archive.write(classified, batch_id)
            located = _locate(spark, events, blob_files, out, batch_id, base, systems.web)
            called = X.call_services(X.with_bodies(located), services or stand_in_services())
            called.drop("value_text", "content_text", "text_body", "image_body", "video_body").write.mode("overwrite").parquet(stage)
        built = X.build_documents(spark.read.parquet(stage))
        rows = X.enriched_branches(built)
        routable = F.col("index_name").isNotNull() & (F.col("index_name") != "")
        index_rows = rows.where((F.col("sink") == "index") & routable).select(
            "topic", "partition", "offset", "branch",
            F.col("index_name").alias("_index"), F.lit(R.DOC_TYPE).alias("_type"),
            request_id(F.col("topic"), F.col("partition"), F.col("offset"), F.col("branch")).alias("_id"),
            F.col("data").alias("_source"), "errors")
        messages = rows.where(F.col("sink") == "topic").select(
            "topic", "partition", "offset", "branch", F.lit(R.OUTPUT_TOPIC).alias("destination"),
            R.video_payload(F.col("index_name"), F.col("data")).alias("payload"), "errors")
        return _deliver(out, batch_id, index_rows, messages, _reject_rows(classified, routed), systems, resume)
    finally:
        classified.unpersist()


def accepted_documents(spark: SparkSession, out: Outputs) -> DataFrame:
    """What a search cluster took, by its answers: one row per (_index, _id), latest batch wins."""
    answers = spark.read.parquet(f"{out.staging}/answers").where(F.col("status").isin(*WRITTEN))
    fields = [c for c in answers.columns if c not in ("_index", "_id", "_batch")]
    return answers.groupBy("_index", "_id").agg(F.max_by(F.struct(*fields), "_batch").alias("d")).select("_index", "_id", "d.*")


def delivered(spark: SparkSession, out: Outputs, batch_id: int | None = None, documents: DataFrame | None = None) -> DataFrame:
    """Everything the sinks hold, or got from one batch, one row per delivered key.

    ``documents`` are those of a search cluster, where the job delivers to one.
    """
    docs = (documents or out.index.documents(spark, batch_id)).select(
        "topic", "partition", "offset", "branch", F.lit("index").alias("sink"),
        F.col("_index").alias("destination"), F.col("_id").alias("doc_id"),
        F.col("_source").alias("payload"))
    msgs = out.topic.delivered(spark).select(
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"), F.col("src_branch").alias("branch"),
        F.lit("topic").alias("sink"), F.col("topic").alias("destination"),
        F.lit(None).cast("string").alias("doc_id"),
        F.decode(F.col("value"), "UTF-8").alias("payload"), "_batch")
    if batch_id is not None:
        msgs = msgs.where(F.col("_batch") == batch_id)
    # The topic sink is at least once: of a record's messages, the latest counts.
    msgs = msgs.groupBy("topic", "partition", "offset", "branch").agg(
        F.max_by(F.struct("sink", "destination", "doc_id", "payload"), "_batch").alias("m")).select(
        "topic", "partition", "offset", "branch", "m.*")
    return docs.unionByName(msgs).select(*DELIVERED_COLUMNS)


def replay_rejected(spark: SparkSession, out: Outputs, run: int | None = None, systems: Systems = Systems()) -> int:
    """Run rejected records again with unwrapping, and deliver those it accepts.

    They leave the reject table once all are delivered.  If the replay fails before
    that, the next one delivers them again, under the same ids.  Returns the number
    of the batch.
    """
    batch = batch_number(run or new_run())
    opened = E.accepted(E.classify(out.rejects.records(spark).withColumnRenamed("value", "value_text"), unwrap=True))
    stage = f"{out.staging}/replay/_batch={batch}"
    # Routing reads index names and media as the text spells them, so it gets the inner text.
    opened.select(*L.IDENTITY, F.lit(None).cast("timestamp").alias("timestamp"),
                  inner_envelope("value_text").alias("value_text")).write.mode("overwrite").parquet(stage)
    replayed = spark.read.parquet(stage)
    routed = R.fan_out(E.routing_split(E.classify(replayed)))
    _deliver(out, batch, R.index_requests(routed).drop("timestamp"), R.topic_messages(routed), row_rejects(routed), systems)
    out.rejects.take_off(replayed)
    return batch


def _outputs(spark: SparkSession, out_dir: str | None, job: str) -> Outputs:
    return Outputs(out_dir or work_dir(spark, job))


def run_batch(spark: SparkSession, records: DataFrame, out: Outputs) -> DataFrame:
    deliver_batch(records, out, batch_number(new_run()))
    return delivered(spark, out)


def cdc_to_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill: the whole landing table through the job, without services."""
    prepare(spark)
    out = _outputs(spark, out_dir, "cdc_to_search_index")
    return run_batch(spark, L.load_records(spark, tables_dir), out)


def enriched_cdc_to_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 services: Services | None = None) -> DataFrame:
    """Backfill with media copies and the enrichment services."""
    prepare(spark)
    out = _outputs(spark, out_dir, "enriched_cdc_to_search_index")
    deliver_enriched_batch(spark, L.load_records(spark, tables_dir),
                           L.read_table(spark, tables_dir, "blob_files"), out, batch_number(new_run()), services)
    return delivered(spark, out)


def topic_pattern_source(spark: SparkSession, tables_dir: str, pattern: str = r"cdc\..*",
                         out_dir: str | None = None) -> DataFrame:
    """The job over every topic whose whole name matches ``pattern``."""
    prepare(spark)
    out = _outputs(spark, out_dir, "topic_pattern_source")
    records = L.records(L.pattern_records(L.read_landing(spark, tables_dir), pattern))
    return run_batch(spark, records, out)


def resume_from_committed_offsets(spark: SparkSession, tables_dir: str, group: str = "search-sync",
                                  out_dir: str | None = None, run: int | None = None) -> DataFrame:
    """Run the job from where ``group`` last committed, then commit the new ends.

    Commits are read from the given commit table plus this job's own commit
    log; per partition the latest commit wins (ties: the larger offset).
    Partitions without a commit start at their earliest record.  Output of
    earlier runs stays; a retry of a failed run passes its ``run`` again.
    """
    prepare(spark)
    out = _outputs(spark, out_dir, "resume_from_committed_offsets")
    given = L.read_table(spark, tables_dir, "committed_offsets").select(
        "group_id", "topic", "partition", "offset", "committed_at")
    if exists(spark, out.commits):
        given = given.unionByName(spark.read.parquet(out.commits).select(given.columns))
    starts = latest_commits(given.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("_start"))
    records = L.load_records(spark, tables_dir)
    pending = records.join(starts, ["topic", "partition"], "left").where(
        F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deliver_batch(pending, out, batch_number(run or new_run()))
        ends = pending.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
        ends.select(F.lit(group).alias("group_id"), "topic", "partition", "offset",
                    F.current_timestamp().alias("committed_at"),
                    F.lit(None).cast("string").alias("metadata")).write.mode("append").parquet(out.commits)
    finally:
        pending.unpersist()
    return delivered(spark, out)


def _quarantined(spark: SparkSession, rejects: DataFrame, out_dir: str | None, job: str) -> DataFrame:
    """Append to the reject table and read back what was added."""
    table, batch = _outputs(spark, out_dir, job).rejects, batch_number(new_run())
    table.write(rejects, batch)
    return table.read(spark).where(F.col("_batch") == batch)


def rejected_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record that becomes no event to the reject table."""
    rejects = record_rejects(feed.classified_records(spark, tables_dir))
    return _quarantined(spark, rejects, out_dir, "rejected_records").select(
        "topic", "partition", "offset", "value", "reason")


def rejected_record_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine what the job rejects, replay it with unwrapping, and return what that delivered."""
    prepare(spark)
    out = _outputs(spark, out_dir, "rejected_record_replay")
    out.rejects.write(record_rejects(feed.classified_records(spark, tables_dir)), batch_number(new_run()))
    return delivered(spark, out, replay_rejected(spark, out))


def unroutable_index_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write index-bound rows that name no index to the reject table."""
    return _quarantined(spark, row_rejects(feed.routed(spark, tables_dir)), out_dir, "unroutable_index_rows").select(
        "topic", "partition", "offset", "branch", F.col("value").alias("data"), "reason")


def index_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index requests into per-index folders and read them back."""
    prepare(spark)
    sink = IndexSink(_outputs(spark, out_dir, "index_sink").root)
    sink.write(feed.index_requests(spark, tables_dir), batch_number(new_run()))
    return sink.documents(spark).select("_index", "_id", "_type", "_source")


def bulk_index_delivery(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cluster=None,
                        size: int = 500) -> DataFrame:
    """Send the index requests in bulk and settle each by its own answer.

    The answers are written first, so nothing is sent twice.  Refused documents
    go to the reject table.  What the stand-in cluster accepts lies in the index
    folders; a real one keeps its own.
    """
    prepare(spark)
    out, batch = _outputs(spark, out_dir, "bulk_index_delivery"), batch_number(new_run())
    stage = f"{out.staging}/_batch={batch}"
    answered = deliver_documents(feed.index_requests(spark, tables_dir), cluster or StandInCluster(), stage, size,
                                 1.0 if cluster else 0.0)
    if cluster is None:
        out.index.write(answered.where(F.col("status").isin(*WRITTEN)), batch)
    out.rejects.write(refused_documents(answered), batch)
    return answered.drop("_type", "_source")


def web_media_copy(spark: SparkSession, tables_dir: str, out_dir: str | None = None, web=None) -> DataFrame:
    """Copy all referenced media over the web and keep a log of the transfers."""
    log_dir = (out_dir or work_dir(spark, "web_media_copy")) + f"/transfers/{new_run()}"
    paths = M.with_paths(M.media_rows(feed.routed(spark, tables_dir)))
    copy_media(paths, None if web else L.read_table(spark, tables_dir, "blob_files"), web or StandInWeb()).write.parquet(log_dir)
    return spark.read.parquet(log_dir)


def topic_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unenriched video rows to the output topic and read them back."""
    prepare(spark)
    sink = TopicSink(_outputs(spark, out_dir, "topic_sink").root)
    sink.write(R.topic_messages(feed.routed(spark, tables_dir)), batch_number(new_run()))
    return sink.messages(spark).select("topic", "value")


def raw_tap(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every raw record as text and read the archive back."""
    prepare(spark)
    archive = RawArchive(_outputs(spark, out_dir, "raw_tap").root)
    archive.write(L.decode_values(L.load_records(spark, tables_dir)), batch_number(new_run()))
    return archive.read(spark).select("topic", "partition", "offset", "line")


def topic_source(spark: SparkSession, tables_dir: str, topic: str = "cdc.cms.articles") -> DataFrame:
    """One named topic, every partition from the earliest offset, unparsed."""
    prepare(spark)
    return L.records(L.topic_records(L.read_landing(spark, tables_dir), topic))
