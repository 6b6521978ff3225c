"""Service enrichment: one call per eligible row, cumulative documents."""

import hashlib
import json

from conftest import landing_frame
from pyspark.sql import functions as F

from docferry.operators import enrich as X
from docferry.operators import envelopes as E
from docferry.operators import media as M
from docferry.operators.routing import with_media_flags
from docferry.operators.services import Services, stand_in_services
from docferry.plans import enriched
from docferry.sources import landing as L


def digest(s):
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def expected_reply(service, value):
    prefix, fail = {"text": ("text:", "0"), "face": ("face:", "1"), "ocr": ("ocr:", "2")}[service]
    h = digest(value)
    return (False, "") if h.startswith(fail) else (True, prefix + h)


def test_service_lookup_matches_brute_force(spark, sf01):
    calls = enriched.service_lookup(spark, sf01).collect()
    bodies = {(r.topic, r.partition, r.offset, r.branch): json.loads(r.body)
              for r in enriched.request_bodies(spark, sf01).collect()}
    seen = set()
    for r in calls:
        key = (r.topic, r.partition, r.offset, r.branch)
        body = bodies[key]
        value = body["content"] if r.service == "text" else body["path"]
        assert (r.ok, r.reply) == expected_reply(r.service, value)
        assert (key, r.service) not in seen
        seen.add((key, r.service))
    expected_calls = sum(1 if k[3] == "text" else 2 for k in bodies)
    assert len(calls) == expected_calls


def build_one(spark, scratch, doc, files):
    # Made-up event and media files for the test.
    value = json.dumps({"op": "c", "after": doc})
    ev = with_media_flags(E.routing_split(E.classify(L.decode_values(L.records(landing_frame(spark, [value]))))))
    ev = ev.select("*", F.col("doc")["content"].cast("string").alias("content_text"))
    locs = {}
    for m in ("image", "video"):
        uri = doc.get(m)
        path = uri.split("8020", 1)[1] if uri else None
        ok = path in files
        locs[m] = (hashlib.sha256(path.encode()).hexdigest() + "/" + path.rsplit("/", 1)[1]) if ok else None
    ev = ev.select("*", *[F.lit(locs[m]).cast("string").alias(f"{m}_location") for m in locs])
    called = X.call_services(X.with_bodies(ev), stand_in_services())
    return X.build_documents(called), locs


def test_cumulative_documents(spark, scratch):
    doc = {"indexName": "i", "content": "hello", "image": "hdfs://nn:8020/a.jpg",
           "video": "hdfs://nn:8020/v.mp4", "k": 1}
    built, locs = build_one(spark, scratch, doc, {"/a.jpg", "/v.mp4"})
    rows = {r.branch: (json.loads(r.data), r.errors) for r in X.enriched_branches(built).collect()}
    ok, text = expected_reply("text", "hello")
    text_doc = dict(doc, content=text if ok else "hello")
    text_doc.pop("indexName")
    assert rows["text"][0] == text_doc
    image_doc = dict(text_doc, image_path=locs["image"],
                     image_ai_content=expected_reply("face", locs["image"])[1],
                     image_ocr_content=expected_reply("ocr", locs["image"])[1])
    assert rows["image"][0] == image_doc
    video_doc = dict(image_doc, image_ai_content=expected_reply("face", locs["video"])[1],
                     image_ocr_content=expected_reply("ocr", locs["video"])[1])
    assert rows["video"][0] == video_doc


def test_failed_copy_adds_nothing(spark, scratch):
    doc = {"indexName": "i", "image": "hdfs://nn:8020/gone.jpg", "video": "hdfs://nn:8020/v.mp4"}
    built, locs = build_one(spark, scratch, doc, {"/v.mp4"})
    rows = {r.branch: (json.loads(r.data), r.errors) for r in X.enriched_branches(built).collect()}
    assert rows["image"][0] == {"image": doc["image"], "video": doc["video"]}
    assert any("copy" in e for e in rows["image"][1])
    assert rows["video"][0]["image_ai_content"] == expected_reply("face", locs["video"])[1]
    assert "image_path" not in rows["video"][0]


def test_enriched_job_matches_parts(spark, sf01):
    from docferry.plans import jobs
    out = {(r.topic, r.partition, r.offset, r.branch): r for r in jobs.enriched_cdc_to_search_index(spark, sf01).collect()}
    text = {(r.topic, r.partition, r.offset): r for r in enriched.enrich_text(spark, sf01).collect()}
    for key, r in text.items():
        if r.index_name:
            assert json.loads(out[key + ("text",)].payload) == json.loads(r.data)
            assert (r.errors == []) == json.loads(r.data)["content"].startswith("text:")
    videos = {(r.topic, r.partition, r.offset): r for r in enriched.enrich_videos(spark, sf01).collect()}
    for key, r in videos.items():
        got = json.loads(out[key + ("video",)].payload)
        want = json.loads(r.value)
        assert got["indexName"] == want["indexName"]
        assert json.loads(got["data"]) == json.loads(want["data"])
    summary = {(r.service, r.branch): (r.calls, r.failures) for r in enriched.service_call_summary(spark, sf01).collect()}
    assert summary[("copy", "image")][0] >= summary[("face", "image")][0]


def test_media_locations_are_shared(spark, sf01):
    rows = enriched.located_events(spark, sf01).select("image_path_key", "image_location").where(
        F.col("image_location").isNotNull()).collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r.image_path_key, set()).add(r.image_location)
    assert all(len(v) == 1 for v in by_path.values())
    assert all(loc.startswith(hashlib.sha256(p.encode()).hexdigest()) for p, v in by_path.items() for loc in v)
    assert M.DEFAULT_BASE == "hdfs://namenode:8020"


def test_only_needed_services_are_called_once(spark, sf001, scratch):
    import glob
    import os
    import shutil
    import uuid

    def counting(name, answer):
        # A made-up service that leaves one file for each call.
        def call(body):
            open(f"{scratch}/{name}-{uuid.uuid4().hex}", "w").close()
            return answer(body)
        return call

    real = stand_in_services()
    services = Services(*[counting(n, getattr(real, n)) for n in ("text", "face", "ocr")], concurrency=4)

    def calls(rows):
        found = [os.path.basename(p).split("-")[0] for p in glob.glob(f"{scratch}/*-*")]
        made = {n: found.count(n) - before.get(n, 0) for n in ("text", "face", "ocr")}
        before.update({n: found.count(n) for n in made})
        return len(rows), made

    before = {}
    feed_only = f"{scratch}/feed"
    os.mkdir(feed_only)
    shutil.copy(f"{sf001}/cdc_records.parquet", feed_only)
    texts = enriched.enrich_text(spark, feed_only, services).collect()
    n, made = calls(texts)
    assert n and made == {"text": n, "face": 0, "ocr": 0}
    for name, query, column in (("face", enriched.enrich_faces, "image_ai_content"),
                                ("ocr", enriched.enrich_ocr, "image_ocr_content")):
        rows = query(spark, sf001, services).collect()
        n, made = calls(rows)
        assert n and made == {"text": 0, "face": 0, "ocr": 0} | {name: n}
        assert all(r[column] == expected_reply(name, r.location)[1] for r in rows)


def test_replies_stay_with_their_rows(spark):
    # More events than are asked about at a time, and a third of them without text.
    n = 2 * X.ROWS_AT_ONCE + 7
    events = spark.range(0, n, 1, 1).select("id", F.expr("""if(id % 3 = 0, null, concat('{"content":"', id, '"}'))""").alias("text_body"))
    rows = X.call_services(events, stand_in_services(), ("text",)).collect()
    assert len(rows) == n
    for r in rows:
        ok, reply = expected_reply("text", str(r.id)) if r.id % 3 else (None, None)
        assert (r.text_ok, r.text_reply) == (ok, reply)
        assert r.text_error == (None if ok is not False else "text: status 500")
