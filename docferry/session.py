"""Session settings and shared work folders.

The transforms rely on a few SQL settings: JSON objects that repeat a key keep
the last value, and times are read in UTC.  ``prepare`` applies them to any
session the caller hands in; ``work_dir`` picks a folder for written tables
(sinks, lineage cuts) under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # A repeated key in a JSON object keeps its last value instead of making
    # the whole record unreadable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def _ship_helpers_by_value() -> None:
    """Send the service clients to Python workers inside the task itself.

    Executors then need no installed copy of this package to run the calls.
    """
    from pyspark import cloudpickle

    from docferry.operators import bulk_index, http, services, stand_ins, web_media
    for module in (bulk_index, http, services, stand_ins, web_media):
        cloudpickle.register_pickle_by_value(module)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the transforms depend on to ``spark``."""
    _ship_helpers_by_value()
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "docferry", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session for command-line runs and tests."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster that setting must exist, since executors on other machines
    must see what is written there.  In a local session without it a fresh
    scratch folder is taken and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    scratch = tempfile.mkdtemp(prefix="docferry-")
    spark.sparkContext.setCheckpointDir(scratch)
    spark.conf.set("spark.checkpoint.dir", scratch)
    return scratch


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage ``path`` names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark wrote the table under ``path`` to its end."""
    return exists(spark, f"{path}/_SUCCESS")


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the storage that Spark would look for it on."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toString()
    return "file:///" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else uri


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    path = f"{shared_dir(spark)}/docferry/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
