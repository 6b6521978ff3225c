"""Replaying rejected records, riding out outages, retrying copies, tracing deleted
rows and measuring delays, each against a record-by-record model."""

import collections
import hashlib
import json
import math
import random
import re

import model
import pyarrow.parquet as pq
import pytest
from conftest import landing_frame
from sql_oracle import compare

from docferry.operators import index_state as I
from docferry.operators import media as M
from docferry.operators.stand_ins import KeepingCluster
from docferry.plans import jobs, media, reports
from docferry.session import full_uri
from docferry.streaming import jobs as streaming


def payload(text):
    value = json.loads(text)
    return {**value, "data": json.loads(value["data"])} if set(value) == {"indexName", "data"} else value


def replayed(path):
    """What a replay with unwrapping delivers, which rows name no index, and which records it accepts."""
    out, unnamed, accepted = {}, set(), set()
    for r in model.load_records(path):
        text = model.text(r["value"])
        top = model.parse_object(text)
        if top is None or "op" in top:
            continue
        schema = top.get("schema")
        nested = [top.get("payload"), schema.get("payload") if isinstance(schema, dict) else None]
        inner = next((n for n in nested if isinstance(n, dict)), top)
        status, doc = model.classify(json.dumps(inner))
        if status != "accepted":
            continue
        name, ident = model.render(doc.pop("indexName", None)), (r["topic"], r["partition"], r["offset"])
        accepted.add(ident)
        for branch, key in (("text", "content"), ("image", "image"), ("video", "video")):
            if key not in doc:
                continue
            if branch == "video":
                out[*ident, branch] = "topic", "target-topic", None, {"indexName": name, "data": doc}
            elif name:
                doc_id = hashlib.sha256(":".join(map(str, (*ident, branch))).encode()).hexdigest()
                out[*ident, branch] = "index", name, doc_id, doc
            else:
                unnamed.add((*ident, branch))
    return out, unnamed, accepted


def test_replay_delivers_wrapped_records_once(spark, sf01, scratch):
    want, unnamed, accepted = replayed(sf01 + "/cdc_records.parquet")
    rows = jobs.rejected_record_replay(spark, sf01, scratch).collect()
    got = {(r.topic, r.partition, r.offset, r.branch): (r.sink, r.destination, r.doc_id, payload(r.payload)) for r in rows}
    assert want and len(rows) == len(got) and got == want
    out = jobs.Outputs(scratch)
    left = {(r.topic, r.partition, r.offset, r.branch) for r in out.rejects.read(spark).collect()}
    assert unnamed == {k for k in left if k[3]}
    rejected = set(model.feed(sf01 + "/cdc_records.parquet")["rejects"])
    assert accepted < rejected and {k[:3] for k in left if not k[3]} == rejected - accepted
    again = jobs.replay_rejected(spark, out)
    assert jobs.delivered(spark, out, again).count() == 0


def test_replay_keeps_the_spelling_of_wrapped_values(spark, scratch):
    # Made-up wrapped change events.
    envelope = '{"op":"c","after":{"indexName":2.50,"content":"x","id":12345678901234567890123456789012345678901}}'
    values = ['{"payload":%s}' % envelope, ' {"schema":{"payload":%s},"payload":1}' % envelope, '{"payload":{"payload":%s}}' % envelope,
              '{"op":null,"payload":%s}' % envelope, None, "{"]
    landing_frame(spark, values).write.parquet(scratch + "/cdc_records.parquet")
    rows = jobs.rejected_record_replay(spark, scratch).collect()
    assert sorted((r.offset, r.destination) for r in rows) == [(0, "2.50"), (1, "2.50")]
    assert all("12345678901234567890123456789012345678901" in r.payload for r in rows)


@pytest.mark.parametrize("files", [1, 3])
def test_live_stream_survives_outages(spark, sf001, scratch, files):
    import shutil

    from test_streaming import split_landing
    split_landing(sf001, scratch, files)
    shutil.copy(sf001 + "/blob_files.parquet", scratch)
    rows = streaming.enriched_stream_to_live_systems(spark, scratch, scratch + "/out", max_files=1).collect()
    got = {(r.topic, r.partition, r.offset, r.branch): r for r in rows}
    assert len(got) == len(rows)

    refused = {(r.topic, r.partition, r.offset, r.branch) for r in jobs.bulk_index_delivery(spark, sf001).where("status = 400").collect()}
    plain = jobs.cdc_to_search_index(spark, sf001).collect()
    assert set(got) == {(r.topic, r.partition, r.offset, r.branch) for r in plain} - refused
    out = jobs.Outputs(scratch + "/out")
    rejects = out.rejects.read(spark).collect()
    assert {(r.topic, r.partition, r.offset, r.branch) for r in rejects if r.reason.startswith("status")} == refused
    assert not [r for r in rejects if r.reason.startswith("status") and r.reason != "status 400"]

    held = KeepingCluster(full_uri(spark, scratch + "/out/cluster")).documents(spark).collect()
    assert {(r._index, r._id, r._source) for r in held} == {(r.destination, r.doc_id, r.payload) for r in rows if r.sink == "index"}
    sent = [bytes(r.value).decode() for r in spark.read.parquet(scratch + "/out/broker").collect()]
    assert set(sent) == {r.payload for r in rows if r.sink == "topic"}

    copies = spark.read.parquet(out.transfers).where("location is not null").collect()
    assert len(copies) == len({r.path for r in copies})
    located = {r.location for r in jobs.web_media_copy(spark, sf001).where("location is not null").collect()}
    assert {r.location for r in copies} == located
    named = {json.loads(r.payload).get("image_path") for r in rows if r.branch == "image"}
    assert named - {None} and named - {None} <= located


def test_outages_repeat_no_service_calls(spark, sf001, scratch):
    import os
    import shutil
    import uuid

    from docferry.operators.services import Reply, Services

    # Made-up messages.
    values = [f'{{"op":"c","after":{{"indexName":"a","content":"text {i}","video":"v"}}}}' for i in range(6)]
    landing_frame(spark, values).write.parquet(scratch + "/cdc_records.parquet")
    shutil.copy(sf001 + "/blob_files.parquet", scratch)
    calls = scratch + "/calls"
    os.mkdir(calls)

    def answer(body):
        open(f"{calls}/{uuid.uuid4().hex}", "w").close()
        return Reply(True, "answer")

    rows = streaming.enriched_stream_to_live_systems(spark, scratch, scratch + "/out", services=Services(answer, answer, answer)).collect()
    assert sorted((r.offset, r.branch) for r in rows) == [(i, b) for i in range(6) for b in ("text", "video")]
    assert all("answer" in r.payload for r in rows)
    assert len(os.listdir(calls)) == 6


def test_outages_without_end_stop_the_job():
    from pyspark.errors import StreamingQueryException

    calls = []

    def run():
        calls.append("run")
        raise StreamingQueryException("made up for the test")

    with pytest.raises(StreamingQueryException):
        streaming.through_outages(run, 2, lambda: calls.append("stopped"))
    assert calls == ["run", "stopped", "run", "stopped", "run"]


def test_copies_to_retry(spark, sf01, odd, scratch):
    for tables in (sf01, odd):
        compare(spark, tables, media.media_copy_retries(spark, tables), M.COPIES_TO_RETRY_SQL)
    schema = "run_id string, path string, get_status int, post_status int, location string, sha256 string, finished_at timestamp"
    # Made-up transfers: (run, path, download, upload, second of its end).
    log = [("1", "tie", 200, 500, 5), ("2", "tie", 200, 200, 5), ("1", "late", 200, 200, 5), ("2", "late", None, None, 6),
           ("1", "both", 200, 503, 7), ("2", "both", 404, None, 7), ("2", "both", 404, None, 7)]
    rows = spark.createDataFrame([(r, p, g, u, None, None, None) for r, p, g, u, _ in log], schema)
    ends = spark.createDataFrame([(*entry[:4], entry[4]) for entry in log], "run_id string, path string, get_status int, post_status int, s int")
    transfers = ends.selectExpr("*", "timestamp_seconds(s) finished_at", "cast(null as string) location", "cast(null as string) sha256")
    assert M.copies_to_retry(rows.limit(0)).count() == 0
    assert sorted(tuple(r)[:4] for r in M.copies_to_retry(transfers).collect()) == [("both", "upload", 2, 2), ("late", "download", 1, 1)]


def traces(tables):
    path = tables + "/cdc_records.parquet"
    last, row_of = {}, {}
    for r in model.load_records(path):
        env = model.parse_object(model.text(r["value"]))
        op = env.get("op") if env else None
        image = env.get("before" if op == "d" else "after") if op in ("c", "r", "u", "d") else None
        if isinstance(image, str) and op != "d":
            image = model.parse_whole_object(image)
        if not isinstance(image, dict) or type(image.get("id")) is not int:
            continue
        source, ts, ident = env.get("source"), env.get("ts_ms"), (r["topic"], r["partition"], r["offset"])
        source = source if isinstance(source, dict) else {}
        row_of[ident] = row = source.get("db"), source.get("table"), image["id"]
        last[row] = max(last.get(row, ((-math.inf,), "")), ((-1 << 63 if ts is None else ts, *ident), op))
    deleted = {row for row, (_, op) in last.items() if op == "d"}
    feed, users, found = model.feed(path), collections.defaultdict(set), set()
    for *ident, branch in feed["routed"]:
        if branch != "text":
            uri = model.render(feed["events"][tuple(ident)][1][branch])
            at = re.sub("^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "", uri)
            users[hashlib.sha256(at.encode()).hexdigest() + "/" + at.rstrip("/").split("/")[-1]].add(row_of.get(tuple(ident)))
    for f in pq.read_table(tables + "/blob_store_files.parquet", columns=["location"]).to_pylist():
        if users[f["location"]] <= deleted:
            found |= {(*row, "file", None, f["location"]) for row in users[f["location"]]}
    ids = {rid: row_of.get(key[:3]) for key, (_, rid, _) in feed["requests"].items()}
    for d in pq.read_table(tables + "/index_docs.parquet", columns=["index_name", "doc_id"]).to_pylist():
        if ids.get(d["doc_id"]) in deleted:
            found.add((*ids[d["doc_id"]], "document", d["index_name"], d["doc_id"]))
    return found


def test_traces_of_deleted_rows(spark, sf01, odd):
    kinds = set()
    for tables in (sf01, odd):
        rows, want = [tuple(r) for r in reports.deleted_row_traces(spark, tables).collect()], traces(tables)
        assert len(rows) == len(set(rows)) and set(rows) == want
        kinds |= {r[3] for r in want}
    assert "document" in kinds


def micros(t):
    return round(t.timestamp() * 1_000_000)


def test_time_to_searchable(spark, sf01):
    import datetime
    as_utc = lambda t: t if t.tzinfo else t.replace(tzinfo=datetime.timezone.utc)
    times = {(r["topic"], r["partition"], r["offset"]): as_utc(r["timestamp"]) for r in model.load_records(sf01 + "/cdc_records.parquet")}
    held = {(d["index_name"], d["doc_id"]): d for d in pq.read_table(sf01 + "/index_docs.parquet").to_pylist()}
    want = collections.defaultdict(lambda: [0, 0, None, []])
    for key, (name, rid, _) in model.feed(sf01 + "/cdc_records.parquet")["requests"].items():
        row, doc, sent = want[name], held.get((name, rid)), times[key[:3]]
        if doc is None:
            row[1], row[2] = row[1] + 1, min(row[2] or sent, sent)
        else:
            row[0] += 1
            row[3] += [micros(as_utc(doc["indexed_at"])) - micros(sent)] * (doc["version"] == 1)
    rows = reports.time_to_searchable(spark, sf01).selectExpr("*", "unix_micros(waiting_since) since").collect()
    assert len(rows) == len(want)
    for r in rows:
        searchable, waiting, since, delays = want[r._index]
        ranked = [sorted(delays)[-(-len(delays) * p // 100) - 1] if delays else None for p in (50, 95)]
        assert [r.searchable, r.waiting, r.since, r.p50_us, r.p95_us] == [searchable, waiting, since and micros(since), *ranked]


def test_percentiles_of_spread_delays(spark):
    rng = random.Random(5)
    delays = {"near": [rng.randrange(-50, 50) for _ in range(400)], "far": [rng.randrange(-10**9, 10**12) for _ in range(333)],
              "one": [7], "ties": [3] * 19 + [10**10]}
    cells = [(name, d, n, 0, None) for name, ds in delays.items() for d, n in collections.Counter(ds).items()] + [("none", None, 4, 3, None)]
    table = spark.createDataFrame(cells, "_index string, delay long, requests long, waiting long, waiting_since timestamp")
    got = {r._index: (r.searchable, r.waiting, r.p50_us, r.p95_us) for r in I.time_to_searchable(table).collect()}
    want = {name: (len(ds), 0, *[sorted(ds)[-(-len(ds) * p // 100) - 1] for p in (50, 95)]) for name, ds in delays.items()}
    assert got == want | {"none": (1, 3, None, None)}
