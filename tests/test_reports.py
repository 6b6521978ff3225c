"""Reports against reference SQL, brute force and their own laws."""

import collections
import json

import model
import pytest
from sql_oracle import compare

from docferry.operators import feed_health as H
from docferry.plans import feed, jobs, reports


@pytest.mark.parametrize("name", ["partition_offset_summary", "late_records", "consumer_lag"])
def test_feed_health_matches_sql(spark, sf01, name):
    compare(spark, sf01, getattr(reports, name)(spark, sf01), getattr(H, name.upper() + "_SQL"))


def test_topic_source_matches_sql(spark, sf01):
    compare(spark, sf01, jobs.topic_source(spark, sf01), H.TOPIC_SOURCE_SQL)


def test_late_records_with_small_buckets(spark, sf01):
    from docferry.sources.landing import load_records
    small = H.late_records(load_records(spark, sf01), bucket=7)
    compare(spark, sf01, small, H.LATE_RECORDS_SQL)
    lag = H.consumer_lag(load_records(spark, sf01), spark.read.parquet(sf01 + "/committed_offsets.parquet"),
                         bucket=3)
    compare(spark, sf01, lag, H.CONSUMER_LAG_SQL)


def test_feed_accounting_laws(spark, sf01):
    rows = reports.feed_accounting(spark, sf01).collect()
    m = model.feed(sf01 + "/cdc_records.parquet")
    per_topic = collections.Counter(k[0] for k in list(m["events"]) + list(m["rejects"]))
    for r in rows:
        assert r.records == r.accepted + r.rejected == per_topic[r.topic]
        assert r.text_rows + r.image_rows == r.requests + r.no_index
    assert sum(r.requests for r in rows) == len(m["requests"])


def test_reject_reason_counts(spark, sf01):
    got = {(r.topic, r.reason): r.rows for r in reports.reject_reason_counts(spark, sf01).collect()}
    m = model.feed(sf01 + "/cdc_records.parquet")
    want = collections.Counter((k[0], v) for k, v in m["rejects"].items())
    want.update((k[0], "no_index") for k in m["no_index"])
    assert got == dict(want)


def test_index_doc_counts_and_distinct(spark, sf01):
    m = model.feed(sf01 + "/cdc_records.parquet")
    counts = {r._index: r for r in reports.index_doc_counts(spark, sf01).collect()}
    ids = collections.defaultdict(set)
    recs = collections.defaultdict(set)
    for key, (index, _, data) in m["requests"].items():
        recs[index].add(key[:3])
        if "id" in data:
            ids[index].add(json.dumps(data["id"]))
    assert {k: v.records for k, v in counts.items()} == {k: len(v) for k, v in recs.items()}
    approx = {r._index: r.distinct_rows for r in reports.approx_distinct_rows_per_index(spark, sf01).collect()}
    for index, exact in ((k, len(ids.get(k, ()))) for k in recs):
        if exact <= 100:
            assert approx[index] == exact
        else:
            assert abs(approx[index] - exact) <= 0.05 * exact


def test_content_length_quantiles(spark, sf01):
    m = model.feed(sf01 + "/cdc_records.parquet")
    lengths = collections.defaultdict(list)
    for key, (index, _, data) in m["requests"].items():
        if key[3] == "text":
            lengths[index].append(len(model.render(data["content"])))
    for r in reports.content_length_quantiles(spark, sf01).collect():
        values = sorted(lengths[r._index])
        assert r.rows == len(values) and r.max_len == max(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            rank = sum(1 for v in values if v <= got)
            exact = next(v for v in values if sum(1 for w in values if w <= v) >= q * len(values))
            exact_rank = sum(1 for v in values if v <= exact)
            assert abs(rank - exact_rank) <= max(1, 0.01 * len(values))


def test_document_field_types(spark):
    from conftest import landing_frame
    from docferry.operators import envelopes as E
    from docferry.operators import reports as RP
    from docferry.operators import routing as R
    from docferry.sources import landing as L
    # Made-up documents exercising each JSON type.
    values = ['{"op":"c","after":{"indexName":"a","content":"x","n":1,"d":1.5,"e":1e3,"b":true,'
              '"o":{},"l":[],"z":18.0,"big":12345678901234567890}}',
              '{"op":"c","after":{"indexName":"a","content":"y","n":"one"}}']
    routed = R.fan_out(E.routing_split(E.classify(L.decode_values(L.records(landing_frame(spark, values))))))
    req = R.index_bound(routed).select("doc", "index_name").withColumnRenamed("index_name", "_index")
    got = {(r.field, r.json_type): r.docs for r in RP.document_field_types(req).collect()}
    assert got == {("content", "string"): 2, ("n", "integer"): 1, ("n", "string"): 1, ("d", "decimal"): 1,
                   ("e", "decimal"): 1, ("b", "boolean"): 1, ("o", "object"): 1, ("l", "array"): 1,
                   ("z", "decimal"): 1, ("big", "integer"): 1}


def test_retries_and_row_state(spark, sf01):
    import pyarrow.parquet as pq
    recs = model.load_records(sf01 + "/cdc_records.parquet")
    groups = collections.defaultdict(list)
    for r in recs:
        if r["value"] is not None:
            groups[(r["topic"], r["partition"], r["key"], r["value"])].append(r["offset"])
    want = {(k[0], k[1], min(v)): sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.topic, r.partition, r.first_offset): list(r.offsets)
           for r in reports.producer_retry_duplicates(spark, sf01).collect()}
    assert got == want
    state = reports.cdc_latest_row_state(spark, sf01).collect()
    top = reports.top_changed_rows(spark, sf01).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.changes >= b.changes for a, b in zip(top, top[1:]))
    assert all(r.last_op in ("c", "r", "u") for r in state)
    assert pq is not None


def test_index_state(spark, sf01):
    req = {(r._index, r._id): r._source for r in feed.index_requests(spark, sf01).collect()}
    docs = spark.read.parquet(sf01 + "/index_docs.parquet").collect()
    held = {(r.index_name, r.doc_id): r for r in docs}
    missing = {(r._index, r._id) for r in reports.index_missing_docs(spark, sf01).collect()}
    assert missing == set(req) - set(held)
    orphans = {(r.index_name, r.doc_id) for r in reports.index_orphan_docs(spark, sf01).collect()}
    assert orphans == set(held) - set(req)
    changed = {(r._index, r._id) for r in reports.index_changed_docs(spark, sf01).collect()}
    assert changed == {k for k in set(req) & set(held)
                       if json.loads(req[k]) != json.loads(held[k].source)}
    merged = {(r.index_name, r.doc_id): r for r in reports.index_upsert_merge(spark, sf01).collect()}
    assert set(merged) == set(req) | set(held)
    for k, r in merged.items():
        if k in req:
            assert r.source == req[k] and r.version == (held[k].version + 1 if k in held else 1)
        else:
            assert r.version == held[k].version and r.source == held[k].source


def test_index_name_conflicts(spark, sf01):
    names = collections.Counter(r._index for r in feed.index_requests(spark, sf01).collect())
    groups = collections.defaultdict(list)
    for n in names:
        groups[n.strip().lower()].append(n)
    want = {k: (sorted(v), sum(names[x] for x in v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized: (list(r.names), r.requests) for r in reports.index_name_conflicts(spark, sf01).collect()}
    assert got == want


def test_row_state_merges_successive_slices(spark, sf001, scratch):
    from test_streaming import slice_feed

    a, b = spark.read.parquet(f"{sf001}/cdc_records.parquet").approxQuantile("offset", [0.3, 0.7], 0.01)
    for k, (low, high) in enumerate(((0, a), (a, b), (b, 1 << 60), (a, b))):
        part = slice_feed(spark, sf001, f"{scratch}/{k}", int(low), int(high))
        got = reports.cdc_latest_row_state(spark, part, state_dir=scratch + "/state")
    want = reports.cdc_latest_row_state(spark, sf001)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_documents_that_differ_only_in_spelling_are_unchanged(spark):
    from docferry.operators import index_state as I
    # Made-up documents: stored text, requested text, whether the value changed.
    cases = [('{"n":1e3,"m":2.50}', '{"m":2.5,"n":1000}', False), ('{"n":1}', '{"n":true}', True),
             ('{"n":"1.0"}', '{"n":"1"}', True), ('{"n":100}', '{"n":10}', True), ('{"n":-0.0}', '{"n":0}', False),
             ('{"n":null}', '{}', True), ("broken", '{"n":1}', True), (None, '{"n":1}', True),
             ('{"n":12345678901234567890123456789012345678}', '{"n":12345678901234567890123456789012345677}', True)]
    held = spark.createDataFrame([("i", str(k), old) for k, (old, _, _) in enumerate(cases)], "index_name string, doc_id string, source string")
    asked = spark.createDataFrame([("i", str(k), new) for k, (_, new, _) in enumerate(cases)], "_index string, _id string, _source string")
    changed = {int(r._id) for r in I.index_changed_docs(asked, held).collect()}
    assert changed == {k for k, case in enumerate(cases) if case[2]}


def test_rejected_values(spark, sf01):
    m = model.feed(sf01 + "/cdc_records.parquet")
    reasons = m["rejects"] | {k[:3]: "no_index" for k in m["no_index"]}
    want = collections.defaultdict(list)
    for r in model.load_records(sf01 + "/cdc_records.parquet"):
        key = (r["topic"], r["partition"], r["offset"])
        if key in reasons:
            want[r["topic"], reasons[key], model.text(r["value"])].append(r["timestamp"].replace(tzinfo=None))
    rows = reports.rejected_value_samples(spark, sf01).collect()
    got = {(r.topic, r.reason, r.value): (r.records, r.first_time, r.last_time) for r in rows}
    assert len(rows) == len(got) and got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_start_positions(spark, sf01):
    landed = spark.read.parquet(sf01 + "/cdc_records.parquet")
    commits = spark.read.parquet(sf01 + "/committed_offsets.parquet")
    places = {tuple(r) for t in (landed, commits) for r in t.select("topic", "partition").distinct().collect()}
    at = {(r.group_id, r.topic, r.partition): r.committed_offset for r in reports.consumer_lag(spark, sf01).collect()}
    rows = reports.broker_start_positions(spark, sf01).collect()
    assert sorted(r.group_id for r in rows) == sorted({k[0] for k in at})
    for r in rows:
        got = {(t, int(p)): o for t, ps in json.loads(r.starting_offsets).items() for p, o in ps.items()}
        assert got == {place: at.get((r.group_id, *place), -2) for place in places}


def changes_of(path):
    """Changes of upstream rows, in order, from the landing table without Spark."""
    found = collections.defaultdict(list)
    for r in model.load_records(path):
        env = model.parse_object(model.text(r["value"]))
        op = env and env.get("op")
        if op not in ("c", "r", "u", "d"):
            continue
        image = env.get("before") if op == "d" else env.get("after")
        image = model.parse_whole_object(image) if isinstance(image, str) and op != "d" else image
        if not isinstance(image, dict) or type(image.get("id")) is not int:
            continue
        source = env.get("source") or {}
        ts = env.get("ts_ms")
        order = (ts is not None, ts or 0, r["topic"], r["partition"], r["offset"])
        found[source.get("db"), source.get("table"), image["id"]].append((order, op, image))
    return {k: sorted(v, key=lambda c: c[0]) for k, v in found.items()}


def as_state(rows):
    return {(r.db, r.table_name, r.row_id): (r.last_op, json.loads(r.doc), r.changes) for r in rows}


def test_row_state_and_top_rows_equal_the_model(spark, sf01):
    changes = changes_of(sf01 + "/cdc_records.parquet")
    want = {k: (v[-1][1], v[-1][2], len(v)) for k, v in changes.items() if v[-1][1] != "d"}
    assert as_state(reports.cdc_latest_row_state(spark, sf01).collect()) == want
    text = lambda x: (x is not None, x or "")
    ranked = sorted(changes, key=lambda k: (-len(changes[k]), text(k[0]), text(k[1]), k[2]))[:10]
    got = [(r.db, r.table_name, r.row_id, r.changes) for r in reports.top_changed_rows(spark, sf01).orderBy("rank").collect()]
    assert got == [(*k, len(changes[k])) for k in ranked]


def test_slices_merge_in_any_order(spark, sf001, scratch):
    """Late slices count, also those between offsets merged before; repeated ones don't."""
    landed = spark.read.parquet(sf001 + "/cdc_records.parquet")
    slices = []
    for i, rule in enumerate(("offset % 3 = 1", "offset % 3 = 0", "offset % 3 = 2")):
        slices.append(f"{scratch}/{i}")
        landed.where(rule).write.parquet(slices[-1] + "/cdc_records.parquet")
    for part in (slices[0], slices[1], slices[0], slices[2], sf001):
        got = reports.cdc_latest_row_state(spark, part, state_dir=scratch + "/state").collect()
    assert as_state(got) == as_state(reports.cdc_latest_row_state(spark, sf001).collect()) and got


def test_operation_mix_and_hourly_throughput(spark, sf01):
    mix, records = collections.Counter(), {}
    for r in model.load_records(sf01 + "/cdc_records.parquet"):
        records[r["topic"], r["partition"], r["offset"]] = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        env = model.parse_object(model.text(r["value"]))
        if env is not None:
            source = env.get("source") or {}
            mix[source.get("db"), source.get("table"), env.get("op")] += 1
    assert {tuple(r)[:3]: r.records for r in reports.op_mix_by_table(spark, sf01).collect()} == mix
    hours = collections.Counter((index, records[k[:3]]) for k, (index, *_) in model.feed(sf01 + "/cdc_records.parquet")["requests"].items())
    assert {(r._index, r.hour): r.requests for r in reports.hourly_index_throughput(spark, sf01).collect()} == hours


def test_copies_go_once_values_are_dropped(spark, sf001):
    """Reports shuffle a few small columns of each record, never its value."""
    for report in (reports.feed_accounting, reports.reject_reason_counts, reports.op_mix_by_table, reports.index_doc_counts,
                   reports.hourly_index_throughput):
        plan = report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plan and "Sort [" not in plan, report.__name__
