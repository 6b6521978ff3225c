"""Media rows: paths, file names, fetching bytes and copying into a blob store.

Image and video rows name a file by URI.  The URI is rebased onto the
configured source file system (scheme and host removed, base prefixed), the
file's bytes are looked up in the source listing, and each distinct file is
copied once into the blob store under ``<sha256 of path>/<file name>``.

Joins against the file listing are equi-joins on the path.  A hot file (one
referenced by a large share of rows) is handled by aggregating or
deduplicating paths before the bytes are joined, so bytes move once per file;
where rows must keep their own copy, adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docferry.functions import paths as P
from docferry.functions.plan import fence
from docferry.operators.documents import field_text
from docferry.session import exists, full_uri

MEDIA_BRANCHES = ("image", "video")

DEFAULT_BASE = "hdfs://namenode:8020"

#: Words of the filter that keeps the bytes of unwanted files in place: 2^20.
FILTER_WORDS = 1 << 20


def media_rows(routed: DataFrame) -> DataFrame:
    """Image and video rows with ``uri``: the branch's key rendered as text."""
    rows = routed.where(F.col("branch").isin(*MEDIA_BRANCHES))
    uri = F.when(F.col("branch") == "image", field_text(rows, "image")).otherwise(
        field_text(rows, "video"))
    return fence(rows.select("*", uri.alias("uri")))


def with_paths(media: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Add ``path`` (scheme and authority removed) and ``url`` (base + path)."""
    return media.select("*", P.strip_authority(F.col("uri")).alias("path")).select(
        "*", F.concat(F.lit(base), F.col("path")).alias("url"))


def rebase_paths(media: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    return with_paths(media, base).select(
        "topic", "partition", "offset", "branch", "uri", "path", "url")


def file_names(media: DataFrame) -> DataFrame:
    return media.select("topic", "partition", "offset", "branch", "uri",
                        P.file_name(F.col("uri")).alias("filename"))


def only_needed(files: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Drop files that surely aren't wanted before their bytes are moved.

    A Bloom filter with one hash: bit ``hash / FILTER_WORDS`` of word ``hash %
    FILTER_WORDS`` is set for each wanted key.  It has at most FILTER_WORDS rows of 16
    bytes, whatever the number of keys, so it can be sent to every executor.  Some
    unwanted files may pass: join the result with the keys.
    """
    def place(name: str) -> tuple:
        h = F.xxhash64(name)
        return F.pmod(h, F.lit(FILTER_WORDS)), F.pmod(F.shiftright(h, 20), F.lit(64)).cast("int")

    word, bit = place(wanted_key)
    words = wanted.where(F.col(wanted_key).isNotNull()).select(word.alias("_word"), F.expr("1L").alias("_one"), bit.alias("_bit")).select(
        "_word", F.expr("shiftleft(_one, _bit)").alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    word, bit = place(key)
    kept = files.select("*", word.alias("_at"), bit.alias("_bit")).join(F.broadcast(words), F.col("_at") == F.col("_word"))
    return kept.where(F.expr("getbit(_bits, _bit) = 1")).select(*files.columns)


def fetch_blobs(paths: DataFrame, blobs: DataFrame) -> DataFrame:
    """Each media row with the complete bytes of the file its url names."""
    blobs = only_needed(blobs, "path", paths, "url")
    files = blobs.select(F.col("path").alias("_blob_path"), F.col("content").alias("bytes"))
    joined = paths.join(files, paths["url"] == files["_blob_path"], "left")
    return joined.select("topic", "partition", "offset", "branch", "url", "bytes")


def _safe_name(name) -> F.Column:
    # A name taken from the data must not climb out of its folder.
    return (name != "") & (name != ".") & (name != "..")


def planned_copies(paths: DataFrame, blobs: DataFrame) -> DataFrame:
    """One row per distinct path whose file exists: what the store must hold.

    Paths are deduplicated before the bytes are joined, so a file referenced
    by many rows is read and shipped once, and an unreferenced one never.  Bytes
    are hashed where they are read, so callers that leave out ``content`` move none.
    """
    distinct_paths = paths.select("path", "url").dropDuplicates(["path"])
    files = only_needed(blobs, "path", distinct_paths, "url").select(
        F.col("path").alias("_blob_path"), "content", F.length("content").cast("long").alias("size"),
        F.sha2(F.col("content"), 256).alias("sha256"), F.col("modificationTime").alias("modified"))
    found = distinct_paths.join(files, distinct_paths["url"] == files["_blob_path"], "inner")
    name = P.file_name(F.col("path"))
    return found.where(_safe_name(name)).select(
        "path",
        P.store_location(F.col("path"), name).alias("location"),
        "size", "sha256", "content", "modified")


class BlobStore:
    """A folder-backed blob store written from the executors.

    ``root`` is a folder on storage that both Spark and pyarrow reach; without a
    scheme it lies on Spark's default file system.  Each file is written to a temporary name,
    moved into place, then read back and hashed in the same task, so every
    stored item is checked without listing the store.  A retried task
    rewrites the same bytes.  Spark hands files over in batches of limited size
    (``spark.sql.execution.arrow.maxBytesPerBatch``).
    """

    MANIFEST = "path string, location string, size long, sha256 string, modified timestamp, recorded timestamp, run string"

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def manifest(self, spark) -> DataFrame | None:
        """What all copies so far wrote; a path can have several rows."""
        path = f"{self.root}/.manifest"
        return spark.read.schema(self.MANIFEST).parquet(path) if exists(spark, path) else None

    def record(self, copied: DataFrame, run: str) -> None:
        """Add verified copies to the manifest."""
        copied.select("path", "location", "size", "sha256", "modified", F.current_timestamp().alias("recorded"),
                      F.lit(run).alias("run")).write.mode("append").parquet(f"{self.root}/.manifest")

    def put(self, copies: DataFrame) -> DataFrame:
        """Write ``content`` under ``location`` for each row (lazily).

        Returns the rows without their bytes, plus ``stored_size`` and
        ``stored_sha256`` of what the store returned when read back.
        """
        fields = [f for f in copies.schema.fields if f.name != "content"]
        out_schema = T.StructType(fields + [T.StructField("stored_size", T.LongType()),
                                            T.StructField("stored_sha256", T.StringType())])
        return copies.mapInArrow(file_writer(full_uri(copies.sparkSession, self.root)), out_schema)


def file_writer(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does to store files under ``root``, a full URI.

    Bytes go from the Arrow batch to the file without a copy in Python, so a task
    needs little more memory than its batches take, however large the files are.
    """
    def write(batches):
        import hashlib

        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            sizes, digests = [], []
            for location, data in zip(batch["location"], batch["content"]):
                target = f"{base}/{location.as_py()}"
                folder = target.rsplit("/", 1)[0]
                filesystem.create_dir(folder, recursive=True)
                tmp = f"{folder}/.{uuid.uuid4().hex}.part"
                with filesystem.open_output_stream(tmp) as stream:
                    stream.write(data.as_buffer())
                filesystem.move(tmp, target)
                digest, size = hashlib.sha256(), 0
                with filesystem.open_input_stream(target) as stream:
                    while chunk := stream.read(1 << 20):
                        digest.update(chunk)
                        size += len(chunk)
                sizes.append(size)
                digests.append(digest.hexdigest())
            kept = [name for name in batch.schema.names if name != "content"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                [*kept, "stored_size", "stored_sha256"])

    return write


def store_blobs(spark, paths: DataFrame, blobs: DataFrame, store: BlobStore) -> DataFrame:
    """Copy each referenced, existing file once into ``store``.

    The store keeps a manifest: what was copied, and size and time of change of
    its source.  Files that it lists unchanged are neither read nor copied again.
    Returns one row per stored path with the size and SHA-256 of the bytes read back
    from the store.  Raises if any stored file differs from its source; the
    manifest then doesn't list what this call copied.
    """
    run = uuid.uuid4().hex
    # Written, since finding the paths means parsing the feed and they are used several times.
    listed_paths = f"{store.root}/.wanted/{run}"
    paths.select("path", "url").dropDuplicates(["path"]).write.parquet(listed_paths)
    wanted = spark.read.parquet(listed_paths)
    known = store.manifest(spark)
    if known is not None:
        # Sizes and times only: the bytes of the files stay unread.
        listed = blobs.select(F.col("path").alias("url"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
        known = only_needed(known, "path", wanted, "path")
        same = wanted.join(listed, "url").join(known.select("path", "size", "modified"), ["path", "size", "modified"], "left_semi")
        todo = wanted.join(same.select("path"), "path", "left_anti")
    else:
        todo = wanted
    written = f"{store.root}/.copies/{run}"
    store.put(planned_copies(todo, blobs)).write.parquet(written)
    copied = spark.read.parquet(written)
    bad = copied.where((F.col("stored_sha256") != F.col("sha256"))
                       | (F.col("stored_size") != F.col("size"))).limit(1).count()
    if bad:
        raise RuntimeError("blob store read-back differs from the source files")
    store.record(copied, run)
    latest = only_needed(store.manifest(spark), "path", wanted, "path").groupBy("path").agg(F.max(F.struct("recorded", "location", "size", "sha256")).alias("last"))
    present = wanted.join(blobs.select(F.col("path").alias("url")), "url", "left_semi").select("path")
    return latest.select("path", "last.location", "last.size", "last.sha256").join(present, "path", "left_semi")


def refused_names(paths: DataFrame, blobs: DataFrame) -> DataFrame:
    """Paths whose file exists but is not copied, as its name would leave its folder."""
    wanted = paths.select("path", "url").dropDuplicates(["path"]).where(~_safe_name(P.file_name(F.col("path"))))
    return wanted.join(blobs.select(F.col("path").alias("url")), "url", "left_semi").select("path", "url")


def transfer_media(paths: DataFrame, stored: DataFrame) -> DataFrame:
    """Each media row with the store location of its file, null when the copy
    failed.  URIs differing only in scheme, host or port share a path."""
    locs = stored.select(F.col("path").alias("_stored_path"), "location")
    joined = paths.join(locs, paths["path"] == locs["_stored_path"], "left")
    return joined.drop("_stored_path")


def missing_media_files(paths: DataFrame, blobs: DataFrame) -> DataFrame:
    """Referenced urls the file system does not have, with rows needing each.

    Rows are counted per url before the anti-join, so a hot url is one row.
    """
    per_url = paths.groupBy("url").agg(F.count(F.lit(1)).alias("rows"))
    listing = blobs.select(F.col("path").alias("_blob_path"))
    return per_url.join(listing, per_url["url"] == listing["_blob_path"], "left_anti")


def orphan_blob_files(paths: DataFrame, blobs: DataFrame) -> DataFrame:
    """Files no accepted insert references (never copied)."""
    urls = paths.select(F.col("url").alias("_url")).distinct()
    listing = blobs.select("path", "length")
    return listing.join(urls, listing["path"] == urls["_url"], "left_anti")


def duplicate_blob_contents(blobs: DataFrame) -> DataFrame:
    """Groups of files holding identical bytes (empty files included).

    The hash is computed where the bytes are read; only (hash, path) pairs are
    shuffled.
    """
    hashed = blobs.select(F.sha2(F.col("content"), 256).alias("sha256"), "path")
    groups = hashed.groupBy("sha256").agg(
        F.count(F.lit(1)).alias("files"),
        F.sort_array(F.collect_list("path")).alias("paths"))
    return groups.where(F.col("files") >= 2)


def incremental_blob_copy(planned: DataFrame, stored_blobs: DataFrame) -> DataFrame:
    """Planned copies the store does not already hold unchanged.

    ``new``: no earlier upload has the location.  ``changed``: uploads exist
    but none has the current bytes' SHA-256.
    """
    uploads = stored_blobs.select(F.col("location").alias("_loc"), F.lower("sha256").alias("_sha"))
    plan = planned.select("path", "location", "sha256")
    matched = plan.join(uploads, plan["location"] == uploads["_loc"], "left").groupBy("path", "location").agg(
        F.count("_loc").alias("uploads"), F.count(F.when(F.col("_sha") == F.col("sha256"), 1)).alias("unchanged"))
    return matched.where(F.col("unchanged") == 0).select(
        "path", "location", F.when(F.col("uploads") == 0, F.lit("new")).otherwise(F.lit("changed")).alias("reason"))


def stored_blob_audit(stored_blobs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Each earlier upload checked against its source: ok, changed, source_missing."""
    uploads = stored_blobs.select("location", "source_path", "sha256", "size", "stored_at").distinct()
    files = blobs.select(F.col("path").alias("_src"),
                         F.sha2(F.col("content"), 256).alias("_src_sha"),
                         F.col("length").alias("_src_len"))
    joined = uploads.join(files, uploads["source_path"] == files["_src"], "left")
    status = (F.when(F.col("_src").isNull(), F.lit("source_missing"))
              .when((F.lower(F.col("sha256")) == F.col("_src_sha"))
                    & (F.col("size") == F.col("_src_len")), F.lit("ok"))
              .otherwise(F.lit("changed")))
    return joined.select("location", "source_path", "sha256", "stored_at", status.alias("status"))


def blob_copy_verification(stored_blobs: DataFrame, store_files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Uploads whose stored bytes are not those of their source file.

    Bytes are hashed where they are read; only sizes and hashes are joined.
    """
    def summed(files: DataFrame, key: str, side: str) -> DataFrame:
        return files.select(F.col(key).alias(f"_{side}"), F.length("content").cast("long").alias(f"{side}_size"),
                            F.sha2("content", 256).alias(f"_{side}_sha"))

    uploads = stored_blobs.select("location", "source_path").distinct()
    both = uploads.join(summed(store_files, "location", "stored"), F.col("location") == F.col("_stored"), "left").join(
        summed(blobs, "path", "source"), F.col("source_path") == F.col("_source"), "left")
    problem = (F.when(F.col("_stored").isNull(), F.lit("not_stored"))
               .when(F.col("_source").isNull(), F.lit("source_missing"))
               .when(F.col("stored_size") != F.col("source_size"), F.lit("size_differs"))
               .when(F.col("_stored_sha") != F.col("_source_sha"), F.lit("bytes_differ")))
    return both.select("location", "source_path", problem.alias("problem"), "stored_size", "source_size").where(
        F.col("problem").isNotNull())


def media_reference_counts(paths: DataFrame, blobs: DataFrame) -> DataFrame:
    """Rows per (branch, url), and whether the file exists."""
    per_url = paths.groupBy("branch", "url").agg(F.count(F.lit(1)).alias("rows"))
    listing = blobs.select(F.col("path").alias("_blob_path")).distinct()
    joined = per_url.join(listing, per_url["url"] == listing["_blob_path"], "left")
    return joined.select("branch", "url", "rows", F.col("_blob_path").isNotNull().alias("exists"))


def copies_to_retry(transfers: DataFrame) -> DataFrame:
    """Paths whose copy failed after every success, from a log of transfers.

    Runs may overlap, so only the end of each attempt decides; at equal times the
    success wins.  A row that was logged twice counts once.
    """
    def succeeded(status: str) -> F.Column:
        return F.coalesce(F.col(status).between(200, 299), F.lit(False))

    attempts = transfers.select("path", "run_id", "finished_at", "get_status", "post_status", "location", "sha256").distinct()
    copied = transfers.where(succeeded("post_status")).groupBy("path").agg(F.max("finished_at").alias("copied_at"))
    failed = attempts.where(~succeeded("post_status")).join(copied, "path", "left").where(
        F.col("copied_at").isNull() | (F.col("finished_at") > F.col("copied_at")))
    # A run's attempts are added up first, so that counting runs needs no list of them.
    by_run = failed.groupBy("path", "run_id").agg(
        F.count(F.lit(1)).alias("failures"), F.min("finished_at").alias("first"),
        F.max(F.struct("finished_at", succeeded("get_status").alias("downloaded"))).alias("last"))
    return by_run.groupBy("path").agg(
        F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("runs"), F.min("first").alias("first_failed_at"),
        F.max("last").alias("last")).select(
        "path", F.when(F.col("last.downloaded"), "upload").otherwise("download").alias("failed_step"), "failures", "runs",
        "first_failed_at", F.col("last.finished_at").alias("last_failed_at"))


# Reference SQL (DuckDB dialect, tables registered under their names) that
# states the same results directly; tests compare the operators with it.

DUPLICATE_BLOB_CONTENTS_SQL = """
SELECT sha256(content) AS sha256, count(*) AS files, list_sort(list(path)) AS paths
FROM blob_files
GROUP BY sha256(content)
HAVING count(*) >= 2
"""

STORED_BLOB_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT location, source_path, sha256, size, stored_at FROM stored_blobs)
SELECT s.location, s.source_path, s.sha256, s.stored_at,
       CASE WHEN b.path IS NULL THEN 'source_missing'
            WHEN lower(s.sha256) = sha256(b.content) AND s.size = b.length THEN 'ok'
            ELSE 'changed' END AS status
FROM s LEFT JOIN blob_files b ON b.path = s.source_path
"""

BLOB_COPY_VERIFICATION_SQL = """
WITH u AS (SELECT DISTINCT location, source_path FROM stored_blobs)
SELECT u.location, u.source_path,
       CASE WHEN f.location IS NULL THEN 'not_stored'
            WHEN b.path IS NULL THEN 'source_missing'
            WHEN octet_length(f.content) <> octet_length(b.content) THEN 'size_differs'
            ELSE 'bytes_differ' END AS problem,
       octet_length(f.content) AS stored_size, octet_length(b.content) AS source_size
FROM u LEFT JOIN blob_store_files f ON f.location = u.location
       LEFT JOIN blob_files b ON b.path = u.source_path
WHERE f.content IS DISTINCT FROM b.content OR f.location IS NULL
"""

COPIES_TO_RETRY_SQL = """
WITH t AS (SELECT DISTINCT * FROM media_transfers),
open AS (
    SELECT * FROM t
    WHERE (post_status BETWEEN 200 AND 299) IS NOT TRUE
      AND NOT EXISTS (SELECT 1 FROM t s WHERE s.path = t.path AND s.post_status BETWEEN 200 AND 299
                                          AND s.finished_at >= t.finished_at)),
ends AS (SELECT path, max(finished_at) AS last_failed_at FROM open GROUP BY path)
SELECT path,
       CASE WHEN bool_or(finished_at = last_failed_at AND coalesce(get_status BETWEEN 200 AND 299, false))
            THEN 'upload' ELSE 'download' END AS failed_step,
       count(*) AS failures, count(DISTINCT run_id) AS runs, min(finished_at) AS first_failed_at, last_failed_at
FROM open JOIN ends USING (path)
GROUP BY path, last_failed_at
"""
