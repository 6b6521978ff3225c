"""Paths, blob fetching, the blob store round trip and file audits."""

import datetime
import glob
import hashlib
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docferry.functions import paths as P
from docferry.operators import media as M
from docferry.plans import media

PATH_VECTORS = [
    ("hdfs://files.test:8020/scans/page 1.txt", "/scans/page 1.txt", "page 1.txt"),
    ("hdfs://nn:8020/img/18020.jpg", "/img/18020.jpg", "18020.jpg"),
    ("hdfs://nn:9000/a.jpg", "/a.jpg", "a.jpg"),
    ("hdfs://nn:8020/a b.jpg", "/a b.jpg", "a b.jpg"),
    ("hdfs://nn:8020/d/", "/d/", "d"),
    ("/a/b.jpg", "/a/b.jpg", "b.jpg"),
    ("HDFS://nn/x//y.JPG", "/x//y.JPG", "y.JPG"),
    ("name.jpg", "name.jpg", "name.jpg"),
    ("hdfs://nn", "", "nn"),
]


def test_path_vectors(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in PATH_VECTORS], "uri string")
    got = df.select(P.strip_authority("uri").alias("p"), P.file_name("uri").alias("f")).collect()
    for (uri, path, name), row in zip(PATH_VECTORS, got):
        assert (row.p, row.f) == (path, name), uri


def blob_table(spark, files):
    # Made-up file listing for the test.
    now = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    rows = [(p, now, len(b), bytearray(b)) for p, b in files.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_store_round_trip(spark, scratch):
    files = {"hdfs://namenode:8020/a/1.jpg": b"\xff\xd8one", "hdfs://namenode:8020/b/1.jpg": b"two",
             "hdfs://namenode:8020/e/empty.mp4": b"", "hdfs://namenode:8020/c/..": b"climb"}
    blobs = blob_table(spark, files)
    refs = ["hdfs://other:9000/a/1.jpg", "hdfs://namenode:8020/a/1.jpg", "/b/1.jpg",
            "hdfs://namenode:8020/e/empty.mp4", "hdfs://namenode:8020/missing.jpg", "hdfs://nn/c/.."]
    media_rows = spark.createDataFrame(
        [("t", 0, i, "image", u) for i, u in enumerate(refs)],
        "topic string, partition int, offset long, branch string, uri string")
    paths = M.with_paths(media_rows)
    store = M.BlobStore(scratch + "/store")
    stored = {r.path: r for r in M.store_blobs(spark, paths, blobs, store).collect()}
    assert set(stored) == {"/a/1.jpg", "/b/1.jpg", "/e/empty.mp4"}
    for path, row in stored.items():
        content = files["hdfs://namenode:8020" + path]
        assert row.location == hashlib.sha256(path.encode()).hexdigest() + "/" + path.rsplit("/", 1)[1]
        assert row.size == len(content)
        assert row.sha256 == hashlib.sha256(content).hexdigest()
        with open(f"{scratch}/store/{row.location}", "rb") as fh:
            assert fh.read() == content
    moved = {r.offset: r.location for r in M.transfer_media(paths, M.store_blobs(
        spark, paths, blobs, store)).collect()}
    assert moved[0] == moved[1] == stored["/a/1.jpg"].location
    assert moved[4] is None and moved[5] is None
    fetched = {r.offset: r.bytes for r in M.fetch_blobs(paths, blobs).collect()}
    assert fetched[3] == bytearray(b"") and fetched[4] is None


def brute_media_paths(spark, d):
    return [(r.branch, r.url) for r in media.rebase_paths(spark, d).collect()]


def test_missing_orphans_and_counts(spark, sf01):
    refs = brute_media_paths(spark, sf01)
    listing = {r.path: r.length for r in media.blob_files(spark, sf01).select("path", "length").collect()}
    missing = {r.url: r.rows for r in media.missing_media_files(spark, sf01).collect()}
    want = {}
    for _, url in refs:
        if url not in listing:
            want[url] = want.get(url, 0) + 1
    assert missing == want
    orphans = {r.path for r in media.orphan_blob_files(spark, sf01).collect()}
    assert orphans == set(listing) - {u for _, u in refs}
    counts = {(r.branch, r.url): (r.rows, r.exists) for r in media.media_reference_counts(spark, sf01).collect()}
    want_counts = {}
    for b, u in refs:
        n, _ = want_counts.get((b, u), (0, None))
        want_counts[(b, u)] = (n + 1, u in listing)
    assert counts == want_counts


def test_incremental_copy_plan(spark, sf01):
    plan = {r.path: r for r in media.incremental_blob_copy(spark, sf01).collect()}
    planned = {r.path: r for r in M.planned_copies(media.media_paths(spark, sf01),
                                                    media.blob_files(spark, sf01)).drop("content").collect()}
    uploads = {}
    for r in media.blob_files(spark, sf01).sparkSession.read.parquet(sf01 + "/stored_blobs.parquet").collect():
        uploads.setdefault(r.location, set()).add(r.sha256.lower())
    for path, p in planned.items():
        if p.location in uploads and p.sha256 in uploads[p.location]:
            assert path not in plan
        else:
            assert plan[path].reason == ("changed" if p.location in uploads else "new")


@pytest.mark.parametrize("name", ["duplicate_blob_contents", "stored_blob_audit", "blob_copy_verification"])
def test_blob_reports_match_sql(spark, sf01, name):
    from sql_oracle import compare
    compare(spark, sf01, getattr(media, name)(spark, sf01), getattr(M, name.upper() + "_SQL"))


def test_store_folders_resolve_as_spark_resolves_them(spark, scratch):
    # A made-up file, stored under each way to write a folder.
    copy = spark.createDataFrame([("a/b.jpg", bytearray(b"x"))], "location string, content binary")
    for root in (f"{scratch}/plain", f"file:{scratch}/short", f"file://{scratch}/long"):
        assert M.BlobStore(root).put(copy).first().stored_size == 1
        assert spark.read.format("binaryFile").load(f"{root}/a").first().length == 1


def test_files_are_stored_without_copies_in_memory(tmp_path):
    # Made-up files: 32 of 1 MB in one batch.
    files = [bytes([i]) * (1 << 20) for i in range(32)]
    batch = pa.RecordBatch.from_pydict({"location": [f"f{i}/a.jpg" for i in range(32)], "content": files})
    tracemalloc.start()
    try:
        (stored,) = M.file_writer(tmp_path.as_uri())(iter([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert stored["stored_sha256"].to_pylist() == [hashlib.sha256(f).hexdigest() for f in files]
    assert (tmp_path / "f31" / "a.jpg").read_bytes() == files[31]
    assert peak < 8 << 20


def test_a_second_batch_copies_only_what_is_new(spark, scratch):
    # Made-up files; one changes and one is added between the batches.
    def listing(files):
        rows = [(f"hdfs://namenode:8020/m/{n}", datetime.datetime(2026, 3, day, tzinfo=datetime.timezone.utc), len(b), bytearray(b))
                for n, (day, b) in files.items()]
        return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")

    def written():
        return {p: os.stat(p).st_ino for p in glob.glob(scratch + "/store/*/*")}

    paths = M.with_paths(spark.createDataFrame([(f"/m/{n}",) for n in ("a", "b", "c", "..")], "uri string"))
    store = M.BlobStore(scratch + "/store")
    files = {"a": (1, b"one"), "b": (1, b"two"), "..": (1, b"climbs"), "unused": (1, b"x")}
    M.store_blobs(spark, paths, listing(files), store)
    before = written()
    files |= {"b": (2, b"new"), "c": (2, b"three")}
    got = {r.path: r.sha256 for r in M.store_blobs(spark, paths, listing(files), store).collect()}
    assert got == {f"/m/{n}": hashlib.sha256(files[n][1]).hexdigest() for n in "abc"}
    after = written()
    assert len(before) == 2 and len(after) == 3 and sum(after.get(p) == i for p, i in before.items()) == 1
    assert [r.path for r in M.refused_names(paths, listing(files)).collect()] == ["/m/.."]


def test_unreferenced_bytes_cross_no_exchange(spark):
    wanted = spark.range(500).selectExpr("concat('f', id * 3) url")
    files = spark.range(3000).selectExpr("concat('f', id) path", "repeat('x', 10) content")
    passed = {r.path for r in M.only_needed(files, "path", wanted, "url").collect()}
    needed = {f"f{i * 3}" for i in range(500)}
    assert needed <= passed and len(passed - needed) < 10
    assert M.only_needed(files, "path", wanted.limit(0), "url").count() == 0
    plan = M.only_needed(files, "path", wanted, "url")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
