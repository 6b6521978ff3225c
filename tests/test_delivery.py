"""Bulk index requests, web copies, and streams made from broker options."""

import hashlib
import io
import json
import os
import sys
import uuid
from urllib.parse import quote, unquote

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from docferry.operators import bulk_index as B
from docferry.operators import web_media as W
from docferry.operators.services import HttpService
from docferry.plans import feed, jobs, media
from docferry.sinks import live
from docferry.sinks.files import IndexSink
from docferry.sinks.live import Systems
from docferry.sources import broker
from docferry.streaming import jobs as streaming

# The made-up systems below travel to the Python workers with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def expected_answer(index, doc_id):
    if any(c in ' ,\\/*?"<>|#' or "A" <= c <= "Z" for c in index) or index[0] in "_-+":
        return 400, 1
    return 201, 2 if doc_id.startswith("0") else 1


def test_each_document_has_its_own_answer(spark, sf01, scratch):
    asked = {r._id: r for r in feed.index_requests(spark, sf01).collect()}
    rows = jobs.bulk_index_delivery(spark, sf01, scratch).collect()
    assert {r._id: (r.status, r.attempts) for r in rows} == {k: expected_answer(r._index, k) for k, r in asked.items()}
    assert len(rows) == len(asked) and {r.status for r in rows} == {201, 400}
    held = {r._id: (r._index, r._source) for r in IndexSink(scratch + "/index").documents(spark).collect()}
    assert held == {r._id: (r._index, asked[r._id]._source) for r in rows if r.status == 201}
    refused = spark.read.parquet(scratch + "/rejects")
    assert refused.count() == sum(r.status == 400 for r in rows)


def test_bulk_requests_keep_their_size(spark, sf001, scratch):
    def recording(lines):
        # A made-up cluster that keeps each request and fails every other document for good.
        with open(f"{scratch}/{uuid.uuid4().hex}", "w") as out:
            out.write("\n".join(lines))
        return [500 if k % 2 else 201 for k in range(len(lines) // 2)]

    requests = feed.index_requests(spark, sf001)
    answered = B.deliver(requests, recording, size=7).collect()
    import glob
    sent = [open(p).read().split("\n") for p in glob.glob(scratch + "/*")]
    assert max(map(len, sent)) == 14
    documents = {json.loads(a)["index"]["_id"]: s for lines in sent for a, s in zip(lines[::2], lines[1::2])}
    assert documents == {r._id: r._source for r in answered} == {r._id: r._source for r in requests.collect()}


def test_a_cluster_that_stays_busy_fails_the_batch():
    row = {"_index": "i", "_type": "docs", "_id": "1", "_source": "{}"}
    with pytest.raises(B.ClusterUnavailable):
        B.send_all([row], lambda lines: [429], wait_s=0, most_tries=3)
    assert (row["status"], row["attempts"]) == (429, 3)
    with pytest.raises(RuntimeError):
        B.send_all([row], lambda lines: [], wait_s=0, most_tries=3)
    answer = b'{"errors":true,"items":[{"index":{"_id":"1","status":201}},{"index":{"_id":"2","status":429}}]}'
    assert B.statuses(answer) == [201, 429]


def test_web_copies_match_the_store(spark, sf01):
    files = {r.path: bytes(r.content) for r in media.blob_files(spark, sf01).collect()}
    urls = {r.path: r.url for r in media.rebase_paths(spark, sf01).collect()}
    rows = jobs.web_media_copy(spark, sf01).collect()
    assert len(rows) == len(urls)
    for r in rows:
        address = r.get_url.removeprefix("http://namenode:9870/webhdfs/v1").removesuffix("?op=OPEN")
        assert unquote(address) == r.path and address.isascii() and " " not in address
        data, digest = files.get(urls[r.path]), hashlib.sha256(r.path.encode()).hexdigest()
        if data is None:
            assert (r.get_status, r.post_status, r.location, r.sha256) == (404, None, None, None)
            continue
        assert (r.get_status, r.sha256) == (200, hashlib.sha256(data).hexdigest())
        assert r.post_status == (500 if digest[0] == "f" else 200)
        assert r.location == (None if digest[0] == "f" else f"{digest}/{r.path.rstrip('/').split('/')[-1]}")


def test_form_holds_the_file():
    from email.parser import BytesParser

    data = b"\x00\r\n--x\r\n"
    content_type, body = W.file_form("ä b.jpg", data)
    form = BytesParser().parsebytes(f"Content-Type: {content_type}\r\n\r\n".encode() + body)
    [part] = form.get_payload()
    assert part.get_param("name", header="content-disposition") == "file"
    assert 'filename="ä b.jpg"'.encode() in body and data in body


def test_enriched_stream_equals_the_batch(spark, sf001, scratch):
    import shutil

    from test_streaming import keyed, split_landing
    split_landing(sf001, scratch, 3)
    shutil.copy(sf001 + "/blob_files.parquet", scratch)
    want = jobs.enriched_cdc_to_search_index(spark, sf001).collect()
    got = streaming.enriched_cdc_stream(spark, scratch, max_files=1).collect()
    assert len(got) == len(want) and keyed(got) == keyed(want)


def test_job_runs_on_a_stream_made_from_options(spark, scratch):
    options = broker.source_options("a:9092,b:9092", pattern="cdc[.].*", starting_offsets='{"cdc.t":{"0":5}}')
    assert options == {"kafka.bootstrap.servers": "a:9092,b:9092", "subscribePattern": "cdc[.].*",
                       "startingOffsets": '{"cdc.t":{"0":5}}'}
    assert broker.sink_options("a:9092") == {"kafka.bootstrap.servers": "a:9092", "topic": "target-topic"}
    with pytest.raises(ValueError):
        broker.source_options("a:9092")
    # Spark's own test source stands for the broker: it counts rows up.
    ticks = broker.read_stream(spark, {"rowsPerSecond": "5"} | options, connector="rate")
    messages = ticks.selectExpr(
        "cast(null as binary) key", """cast('{"op":"c","after":{"indexName":"i","content":"x"}}' as binary) value""",
        "'cdc.t' topic", "0 partition", "value offset", "timestamp", "0 timestampType")
    out = jobs.Outputs(scratch + "/out")
    query = streaming.start(spark, messages, out, scratch + "/checkpoint", {"processingTime": "1 second"})
    try:
        streaming._wait_for_batches(query, 3, 60)
    finally:
        query.stop()
    assert jobs.delivered(spark, out).where("destination = 'i'").count() > 0


class FolderCluster:
    """A made-up cluster that keeps documents as files, unless its folder says that it is down."""

    def __init__(self, root):
        self.root = root
        os.makedirs(root)

    def __call__(self, lines):
        if os.path.exists(self.root + "/down"):
            return [503] * (len(lines) // 2)
        for action, source in zip(lines[::2], lines[1::2]):
            with open(f"{self.root}/{json.loads(action)['index']['_id']}", "w") as out:
                out.write(source)
        return [400 if i % 7 == 6 else 201 for i in range(len(lines) // 2)]


def test_an_outage_stops_the_stream_and_a_restart_finishes(spark, sf001, scratch):
    """Documents go to a cluster and messages to a broker; both fail at first."""
    cluster, sent = FolderCluster(scratch + "/cluster"), []

    def send(messages):
        sent.append([bytes(r.value) for r in messages.collect()])
        if len(sent) == 1:
            raise OSError("the broker went away")

    def run():
        out = jobs.Outputs(scratch + "/out")
        systems = Systems(cluster=cluster, send=send, wait_s=0.0)
        query = streaming.start(spark, streaming.landing_stream(spark, streaming.landing_path(sf001)), out,
                                scratch + "/checkpoint", {"availableNow": True}, systems=systems)
        query.awaitTermination()
        return out

    open(scratch + "/cluster/down", "w").close()
    with pytest.raises(StreamingQueryException):
        run()
    assert os.listdir(scratch + "/cluster") == ["down"] and not sent
    os.remove(scratch + "/cluster/down")
    with pytest.raises(StreamingQueryException):
        run()
    out = run()
    requests = {r._id: r._source for r in feed.index_requests(spark, sf001).collect()}
    assert {i: open(f"{scratch}/cluster/{i}").read() for i in os.listdir(scratch + "/cluster")} == requests
    messages = [bytes(r.value) for r in jobs.topic_sink(spark, sf001).collect()]
    assert len(sent) == 2 and sorted(sent[0]) == sorted(sent[1]) == sorted(messages)
    assert out.rejects.read(spark).where("reason = 'status 400'").count() > 0
    live.send_waiting(spark, out.topic, send)
    assert len(sent) == 2


class FolderWeb:
    """Made-up web interfaces that note each download."""

    def __init__(self, root):
        self.root = root

    def get(self, url, held):
        open(f"{self.root}/get-{uuid.uuid4().hex}", "w").close()
        return (404, None) if "9" in url.rsplit("/", 1)[-1] else (200, b"bytes")

    def post(self, path, content_type, body):
        return 200, "store/" + hashlib.sha256(path.encode()).hexdigest()


def test_the_enriched_job_copies_media_over_the_web_once(spark, sf001, scratch):
    from docferry.sources.landing import load_records

    out, web = jobs.Outputs(scratch + "/out"), FolderWeb(scratch)
    for batch in (0, 1):
        jobs.deliver_enriched_batch(spark, load_records(spark, sf001), None, out, batch, systems=Systems(web=web))
        downloads = len([f for f in os.listdir(scratch) if f.startswith("get-")])
        if batch == 0:
            first = downloads
    paths = {r.path for r in media.rebase_paths(spark, sf001).collect()}
    missing = sum("9" in quote(p).rsplit("/", 1)[-1] for p in paths)
    assert first == len(paths) and downloads == first + missing
    images = [json.loads(r.payload) for r in jobs.delivered(spark, out).where("branch = 'image'").collect()]
    assert any("image_path" in d for d in images)
    assert all(d["image_path"].startswith("store/") for d in images if "image_path" in d)


class KeptConnection:
    """A made-up connection that answers with how often it was used; the server closes it after three requests."""

    made = []

    def __init__(self, *where):
        self.used = 0
        self.made.append(where)

    def request(self, method, target, body, headers):
        self.used += 1
        if self.used > 3:
            raise ConnectionResetError

    def getresponse(self):
        answer = io.BytesIO(str(self.used).encode())
        answer.status, answer.headers = 200, {}
        return answer

    def close(self):
        pass


def test_calls_share_a_connection():
    KeptConnection.made.clear()
    service = HttpService("face", "http://faces.test:81/find", connector=KeptConnection)
    assert [service("{}").text for _ in range(7)] == list("1231231")
    assert KeptConnection.made == [("http", "faces.test:81", 2.0)] * 3
