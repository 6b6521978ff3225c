"""Stream equals batch, resume and replay, and idempotent sinks."""

import json
import os

import pyarrow.parquet as pq
import pytest

from docferry.plans import feed, jobs
from docferry.sinks.files import IndexSink
from docferry.streaming import jobs as streaming


def split_landing(src_dir, dst_dir, parts):
    """Copy the landing table into several files, shuffled across them."""
    table = pq.read_table(f"{src_dir}/cdc_records.parquet")
    import os
    os.makedirs(f"{dst_dir}/cdc_records.parquet", exist_ok=True)
    n = table.num_rows
    order = list(range(n))[::-1]
    for p in range(parts):
        idx = order[p::parts]
        pq.write_table(table.take(idx), f"{dst_dir}/cdc_records.parquet/part-{p:03d}.parquet")


def keyed(rows):
    out = {}
    for r in rows:
        payload = json.loads(r.payload)
        if r.sink == "topic":
            payload["data"] = json.loads(payload["data"])
        out[(r.topic, r.partition, r.offset, r.branch)] = (r.sink, r.destination, r.doc_id, payload)
    return out


@pytest.fixture(scope="module")
def batch_result(spark, sf001):
    return keyed(jobs.cdc_to_search_index(spark, sf001).collect())


def test_batch_result_shape(spark, sf001, batch_result):
    requests = feed.index_requests(spark, sf001).count()
    videos = feed.route_by_media(spark, sf001).where("branch = 'video'").count()
    assert len(batch_result) == requests + videos


def test_stream_equals_batch_over_many_files(spark, sf001, scratch, batch_result):
    split_landing(sf001, scratch, 4)
    got = streaming.cdc_stream_to_search_index(spark, scratch, out_dir=scratch + "/out", max_files=1)
    rows = got.collect()
    assert len(rows) == len(batch_result)
    assert keyed(rows) == batch_result


def test_resume_from_checkpoint(spark, sf001, scratch, batch_result):
    split_landing(sf001, scratch, 3)
    got = streaming.resume_from_checkpoint(spark, scratch, out_dir=scratch + "/out", interval="1 second")
    assert keyed(got.collect()) == batch_result
    again = streaming.replay_from_start(spark, scratch, out_dir=scratch + "/out")
    assert keyed(again.collect()) == batch_result


def test_a_restarted_stream_takes_waiting_files_at_once(spark, sf001, scratch, batch_result):
    split_landing(sf001, scratch, 7)
    got = streaming.resume_from_checkpoint(spark, scratch, out_dir=scratch + "/out", interval="1 second")
    assert keyed(got.collect()) == batch_result
    # The first micro-batch, one that the stop may have interrupted, and the rest.
    commits = [p for p in os.listdir(scratch + "/out/checkpoint/commits") if p.isdigit()]
    assert 2 <= len(commits) <= 3


def test_dedupe_landed_records(spark, sf001, scratch):
    split_landing(sf001, scratch, 3)
    got = streaming.dedupe_landed_records(spark, scratch, out_dir=scratch + "/out", max_files=1)
    ids = [(r.topic, r.partition, r.offset) for r in got.collect()]
    table = pq.read_table(f"{sf001}/cdc_records.parquet").to_pylist()
    assert len(ids) == len(set(ids)) == len({(r["topic"], r["partition"], r["offset"]) for r in table})


def test_index_sink_is_idempotent(spark, sf001, scratch):
    requests = feed.index_requests(spark, sf001)
    sink = IndexSink(scratch + "/index")
    sink.write(requests, 0)
    first = sorted(tuple(r) for r in sink.documents(spark).select("_index", "_id", "_source").collect())
    sink.write(requests, 0)
    sink.write(requests, 1)
    again = sorted(tuple(r) for r in sink.documents(spark).select("_index", "_id", "_source").collect())
    assert first == again
    assert len(first) == requests.count()


def test_whole_job_writes_rejects_and_archive(spark, sf001, scratch):
    out = jobs.Outputs(scratch + "/job")
    from docferry.sources.landing import load_records
    metrics = jobs.deliver_batch(load_records(spark, sf001), out, 0)
    rejects = out.rejects.read(spark)
    records = feed.decode_values(spark, sf001).count()
    assert out.archive.read(spark).count() == records
    assert rejects.where("branch is null").count() == jobs.rejected_records(spark, sf001).count()
    assert metrics["rejected"] == rejects.count()
    assert rejects.where("reason = 'no_index'").count() == jobs.unroutable_index_rows(spark, sf001).count()


def test_resume_from_committed_offsets(spark, sf001, scratch):
    got = jobs.resume_from_committed_offsets(spark, sf001, out_dir=scratch + "/out").collect()
    commits = spark.read.parquet(sf001 + "/committed_offsets.parquet").where("group_id = 'search-sync'").collect()
    latest = {}
    for c in commits:
        k = (c.topic, c.partition)
        if k not in latest or (c.committed_at, c.offset) > latest[k][0]:
            latest[k] = ((c.committed_at, c.offset), c.offset)
    full = keyed(jobs.cdc_to_search_index(spark, sf001).collect())
    want = {k: v for k, v in full.items() if k[2] >= latest.get((k[0], k[1]), (None, -1))[1]}
    assert keyed(got) == want
    again = jobs.resume_from_committed_offsets(spark, sf001, out_dir=scratch + "/out").collect()
    assert len(again) == len(got)


def slice_feed(spark, src_dir, dst_dir, low, high):
    """A landing folder with the records of an offset range, and all commits."""
    rows = spark.read.parquet(f"{src_dir}/cdc_records.parquet").where(f"offset >= {low} and offset < {high}")
    rows.write.parquet(f"{dst_dir}/cdc_records.parquet")
    spark.read.parquet(f"{src_dir}/committed_offsets.parquet").write.parquet(f"{dst_dir}/committed_offsets.parquet")
    return dst_dir


def test_resumed_runs_add_to_what_is_delivered(spark, sf001, scratch, batch_result):
    middle = spark.read.parquet(f"{sf001}/cdc_records.parquet").approxQuantile("offset", [0.5], 0.01)[0]
    first = slice_feed(spark, sf001, scratch + "/first", 0, middle)
    got = [keyed(jobs.resume_from_committed_offsets(spark, d, group="new-group", out_dir=scratch + "/out").collect())
           for d in (first, sf001)]
    assert 0 < len(got[0]) < len(got[1])
    assert got[1] == batch_result


def test_a_replay_overwrites_documents(spark, scratch):
    import datetime

    from docferry.sources.landing import RECORD_SCHEMA

    def land(content):
        value = json.dumps({"op": "c", "after": {"id": 1, "indexName": "a", "content": content, "video": "v"}}).encode()
        row = (None, value, "cdc.t.rows", 0, 5, datetime.datetime(2026, 3, 1), 0)
        spark.createDataFrame([row], RECORD_SCHEMA).write.mode("overwrite").parquet(scratch + "/cdc_records.parquet")

    for content in ("old", "new"):
        land(content)
        got = streaming.replay_from_start(spark, scratch, out_dir=scratch + "/out").collect()
        assert len(got) == 2 and all(content in r.payload for r in got)


def test_stream_with_services_equals_batch(spark, sf001, scratch):
    from docferry.operators.services import stand_in_services

    split_landing(sf001, scratch, 2)
    out, blobs = jobs.Outputs(scratch + "/out"), spark.read.parquet(f"{sf001}/blob_files.parquet")
    streaming.start(spark, streaming.landing_stream(spark, streaming.landing_path(scratch), 1), out, scratch + "/checkpoint",
                    {"availableNow": True}, services=stand_in_services(), blob_files=blobs).awaitTermination()
    want = jobs.enriched_cdc_to_search_index(spark, sf001)
    assert keyed(jobs.delivered(spark, out).collect()) == keyed(want.collect())


def test_no_record_stops_the_job(spark, scratch):
    """Names too long for a folder and deep values are delivered like all others."""
    from conftest import landing_frame

    # Made-up messages.
    names = ["x" * 300, "日" * 90, "x" * 301, "a/b:c%", "plain"]
    deep = "[" * 900 + "]" * 900
    values = [f'{{"op":"c","after":{{"indexName":"{n}","content":{deep},"n":1e999}}}}' for n in names]
    landing_frame(spark, values).write.parquet(scratch + "/cdc_records.parquet")
    for got in (jobs.cdc_to_search_index(spark, scratch), streaming.cdc_stream_to_search_index(spark, scratch)):
        assert {r.destination: r.payload for r in got.collect()} == {n: f'{{"content":{deep},"n":1e999}}' for n in names}


def test_topics_are_chosen_by_their_whole_name(spark, sf001, batch_result):
    got = keyed(jobs.topic_pattern_source(spark, sf001, pattern=r"cdc[.]cms").collect())
    assert got == {}
    got = keyed(jobs.topic_pattern_source(spark, sf001, pattern=r"cdc[.]cms[.].*").collect())
    assert got == {k: v for k, v in batch_result.items() if k[0].startswith("cdc.cms.")} and got


def test_messages_and_archive_hold_what_the_feed_says(spark, sf001):
    import model

    m = model.feed(sf001 + "/cdc_records.parquet")
    want = sorted(json.dumps([m["events"][k[:3]][0], m["events"][k[:3]][1]], sort_keys=True) for k in m["routed"] if k[3] == "video")
    got = []
    for r in jobs.topic_sink(spark, sf001).collect():
        value = json.loads(bytes(r.value))
        assert r.topic == "target-topic" and set(value) == {"indexName", "data"}
        got.append(json.dumps([value["indexName"], json.loads(value["data"])], sort_keys=True))
    assert sorted(got) == want
    lines = {(r.topic, r.partition, r.offset): r.line for r in jobs.raw_tap(spark, sf001).collect()}
    assert lines == {(r["topic"], r["partition"], r["offset"]): model.text(r["value"]) for r in model.load_records(sf001 + "/cdc_records.parquet")}
