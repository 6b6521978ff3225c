"""The job as a Structured Streaming query over the landing files.

The stream reads landed record files (any order, any number per trigger),
drops landing copies within each micro-batch, and hands it to the same
``deliver_batch`` the backfill uses, or to ``deliver_enriched_batch`` when
services are given.  The stream keeps no state: copies in different batches
meet in the sinks, which are keyed by record.  All sinks are also keyed by run
and batch, so a batch replayed after a failure rewrites its own output.  Steps that
it had finished (service calls, answers of a search cluster) aren't repeated.

Progress lives in the checkpoint folder: a new folder replays the whole feed
from the earliest files, an existing one resumes after the last committed
batch.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docferry.operators.services import Services, stand_in_services
from docferry.operators.stand_ins import KeepingBroker, KeepingCluster
from docferry.operators.web_media import StandInWeb
from docferry.plans.jobs import Outputs, accepted_documents, deliver_batch, deliver_enriched_batch, delivered
from docferry.session import full_uri, prepare, work_dir
from docferry.sinks.files import batch_number, new_run
from docferry.sinks.live import Systems
from docferry.sources.landing import IDENTITY, RECORD_SCHEMA, read_table, records

log = logging.getLogger(__name__)

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_path(tables_dir: str) -> str:
    """A glob matching only the landing table, whether one file or a folder."""
    return f"{tables_dir.rstrip('/')}/cdc_records[.]parquet"


def landing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed records as a stream, copies included."""
    prepare(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def distinct_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed records as a stream without copies, in whatever batch they come.

    The state holds one small key per record identity; RocksDB keeps it on
    local disk beside each state partition, and the state is checkpointed.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return landing_stream(spark, path, max_files).dropDuplicates(IDENTITY)


def run_of(spark: SparkSession, checkpoint: str) -> int:
    """The run id of a checkpoint: made with it, the same after each restart."""
    path = f"{checkpoint.rstrip('/')}-run"
    spark.createDataFrame([(new_run(),)], "run long").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path).first()["run"]


def start(spark: SparkSession, source: DataFrame, out: Outputs, checkpoint: str,
          trigger: dict, name: str | None = None, services: Services | None = None,
          blob_files: Callable[[], DataFrame] | DataFrame | None = None, systems: Systems = Systems()) -> StreamingQuery:
    """Start the job: every micro-batch is delivered once, to files or to ``systems``.

    With ``services``, each is enriched first; its media come from ``blob_files``.  A
    table that is opened once doesn't see later files, so a stream that runs on needs a
    function that opens it: each micro-batch calls it.
    """
    run = run_of(spark, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if services:
            files = blob_files() if callable(blob_files) else blob_files
            deliver_enriched_batch(batch.sparkSession, records(batch), files, out, batch_number(run, batch_id), services,
                                   systems=systems, resume=True)
        else:
            deliver_batch(records(batch), out, batch_number(run, batch_id), systems, resume=True)

    writer = (source.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(spark: SparkSession, path: str, out: Outputs, checkpoint: str, max_files: int | None = None,
               services: Services | None = None, blob_files: Callable[[], DataFrame] | None = None,
               systems: Systems = Systems()) -> None:
    """Process everything present now, then stop (trigger availableNow)."""
    q = start(spark, landing_stream(spark, path, max_files), out, checkpoint, {"availableNow": True},
              services=services, blob_files=blob_files, systems=systems)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def cdc_stream_to_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """The whole job as a stream over the landing files, run until caught up."""
    out = Outputs(out_dir or work_dir(spark, "cdc_stream_to_search_index"))
    run_to_end(spark, landing_path(tables_dir), out, out.root + "/checkpoint", max_files)
    return delivered(spark, out)


def enriched_cdc_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files: int | None = None, services: Services | None = None) -> DataFrame:
    """The whole job as a stream that enriches each record as it arrives."""
    out = Outputs(out_dir or work_dir(spark, "enriched_cdc_stream"))
    run_to_end(spark, landing_path(tables_dir), out, out.root + "/checkpoint", max_files,
               services or stand_in_services(), lambda: read_table(spark, tables_dir, "blob_files"))
    return delivered(spark, out)


def through_outages(run: Callable[[], None], restarts: int, stopped: Callable[[], None] = lambda: None) -> None:
    """Call ``run`` again, at most ``restarts`` times, when its stream fails.

    A restarted stream repeats the micro-batch that failed.  ``stopped`` is called
    before each restart, e.g. to wait or to tell somebody.
    """
    for left in range(restarts, -1, -1):
        try:
            return run()
        except StreamingQueryException as failure:
            if not left:
                raise
            log.warning("the stream stopped and starts again: %s", str(failure).splitlines()[0])
            stopped()


def enriched_stream_to_live_systems(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    max_files: int | None = None, systems: Systems | None = None,
                                    services: Services | None = None, restarts: int = 3) -> DataFrame:
    """The enriched job as a stream that delivers to a search cluster, a broker and web stores.

    Without ``systems``, stand-ins keep what they get under the output folder, and
    cluster and broker each break down once, so that a run also rehearses outages.
    """
    prepare(spark)
    out, stopped = Outputs(out_dir or work_dir(spark, "enriched_stream_to_live_systems")), lambda: None
    files = None if systems else lambda: read_table(spark, tables_dir, "blob_files")
    if systems is None:
        cluster = KeepingCluster(full_uri(spark, out.root + "/cluster"))
        systems = Systems(cluster, KeepingBroker(out.root + "/broker"), StandInWeb(), wait_s=0.0)
        stopped = cluster.repair
    through_outages(lambda: run_to_end(spark, landing_path(tables_dir), out, out.root + "/checkpoint", max_files,
                                       services or stand_in_services(), files, systems), restarts, stopped)
    return delivered(spark, out, documents=accepted_documents(spark, out) if systems.cluster else None)


def replay_from_start(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reprocess the whole feed with a fresh checkpoint and stop when caught up.

    A new checkpoint folder means no earlier progress: every file is read from
    the start.  Writing into an index that already holds documents overwrites
    them by ``_id``.
    """
    out = Outputs(out_dir or work_dir(spark, "replay_from_start"))
    fresh = f"{out.root}/checkpoint-{time.time_ns()}"
    run_to_end(spark, landing_path(tables_dir), out, fresh)
    return delivered(spark, out)


def _wait_for_batches(q: StreamingQuery, n: int, timeout_s: float) -> None:
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        if q.exception():
            raise q.exception()
        done = [p for p in q.recentProgress if p.get("batchId") is not None]
        if len(done) >= n:
            return
        time.sleep(0.2)


def resume_from_checkpoint(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           interval: str = "3 seconds", max_files: int | None = 1,
                           timeout_s: float = 600.0) -> DataFrame:
    """Run the stream, stop it after its first micro-batch, restart from the
    same checkpoint and run until caught up.  Both runs write to the same
    sinks; the second reads only what the first did not commit.

    ``max_files`` limits the micro-batches before the stop.  The restarted stream
    takes all files that wait at once, as each micro-batch has its own fixed cost.
    """
    out = Outputs(out_dir or work_dir(spark, "resume_from_checkpoint"))
    checkpoint = out.root + "/checkpoint"
    path = landing_path(tables_dir)
    first = start(spark, landing_stream(spark, path, max_files), out, checkpoint,
                  {"processingTime": interval})
    _wait_for_batches(first, 1, timeout_s)
    first.stop()
    second = start(spark, landing_stream(spark, path), out, checkpoint,
                   {"processingTime": interval})
    try:
        second.processAllAvailable()
    finally:
        second.stop()
    if second.exception():
        raise second.exception()
    return delivered(spark, out)


def dedupe_landed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Landed records without copies, written by a stream and read back."""
    root = out_dir or work_dir(spark, "dedupe_landed_records")
    q = (distinct_stream(spark, landing_path(tables_dir), max_files)
         .writeStream.format("parquet")
         .option("path", root + "/records")
         .option("checkpointLocation", root + "/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.schema(RECORD_SCHEMA).parquet(root + "/records").select(
        *[F.col(f.name) for f in RECORD_SCHEMA.fields])
