"""Feed operators against a plain-Python model of the rules, and edge vectors."""

import json

import model
import pytest
from conftest import landing_frame
from pyspark.sql import functions as F

from docferry.operators import documents as D
from docferry.operators import envelopes as E
from docferry.operators import routing as R
from docferry.plans import feed, jobs
from docferry.sources import landing as L


def classify_values(spark, values):
    decoded = L.decode_values(L.records(landing_frame(spark, values)))
    return E.classify(decoded)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_feed_matches_model(spark, request, which):
    d = request.getfixturevalue(which)
    m = model.feed(d + "/cdc_records.parquet")
    rej = {(r.topic, r.partition, r.offset): r.reason for r in jobs.rejected_records(spark, d).collect()}
    assert rej == m["rejects"]
    req = {(r.topic, r.partition, r.offset, r.branch): (r._index, r._id, json.loads(r._source))
           for r in feed.index_requests(spark, d).collect()}
    assert req == m["requests"]
    ex = {(r.topic, r.partition, r.offset): (r.content, r.image, r.video)
          for r in feed.extract_fields(spark, d).collect()}
    expected = {k: tuple(model.render(v[1].get(x)) for x in ("content", "image", "video"))
                for k, v in m["events"].items()}
    assert ex == expected
    names = {(r.topic, r.partition, r.offset): r.index_name for r in feed.split_routing_key(spark, d).collect()}
    assert names == {k: v[0] for k, v in m["events"].items()}
    unroutable = {(r.topic, r.partition, r.offset, r.branch) for r in jobs.unroutable_index_rows(spark, d).collect()}
    assert unroutable == set(m["no_index"])
    routed = sorted(tuple(r) for r in feed.route_by_media(spark, d).select(
        "topic", "partition", "offset", "branch").collect())
    assert routed == sorted(m["routed"])


def test_every_record_accepted_or_rejected_once(spark, sf01):
    decoded = feed.decode_values(spark, sf01).count()
    accepted = feed.after_image(spark, sf01).count()
    rejected = jobs.rejected_records(spark, sf01).count()
    assert accepted + rejected == decoded


EDGE_VECTORS = [
    ('{"op":"c","after":{"indexName":"a","id":1,"content":"hi"}}', "accepted", ["text"], {"content": "hi", "id": 1}),
    ('{"op":"c","after":{"indexName":"a","content":"x","image":"p","video":"q"}}', "accepted",
     ["text", "image", "video"], None),
    ('{"op":"c","after":{"indexName":"a","id":1}}', "accepted", [], {"id": 1}),
    ('{"op":"c","after":{"indexName":"a","content":null}}', "accepted", [], {}),
    ('{"op":"c","after":{"indexName":"a","content":""}}', "accepted", ["text"], {"content": ""}),
    ('{"op":"c","after":{"indexName":7,"content":{"k":1}}}', "accepted", ["text"], {"content": {"k": 1}}),
    ('{"op":"c","after":{"indexName":"a","Content":"x","o":{"image":"p"}}}', "accepted", [], None),
    ('{"op":"c","after":{"content":"x"}}', "accepted", ["text"], {"content": "x"}),
    ('{"op":"c","after":{"video":"q"}}', "accepted", ["video"], {"video": "q"}),
    ('{"op":"c","after":"{\\"indexName\\":\\"a\\",\\"content\\":\\"x\\"}"}', "accepted", ["text"], {"content": "x"}),
    ('{"op":"c","after":{"indexName":"a","content":"x","content":"中文"}}', "accepted", ["text"], {"content": "中文"}),
    ('{"op":"u","after":{"content":"x"}}', "not_create", [], None),
    ('{"op":"C","after":{}}', "not_create", [], None),
    ('{"op":1,"after":{}}', "not_create", [], None),
    ('{"op":"c","after":null}', "no_after", [], None),
    ('{"op":"c","after":[1]}', "no_after", [], None),
    ('{"op":"c","after":"not json"}', "no_after", [], None),
    ('{"op":"c"}', "no_after", [], None),
    ('{"op":null,"after":{}}', "no_op", [], None),
    ('{"schema":{},"payload":{"op":"c","after":{}}}', "no_op", [], None),
    ('{"op":', "malformed", [], None),
    ("[1]", "malformed", [], None),
    ("null", "malformed", [], None),
    ("", "malformed", [], None),
    (None, "malformed", [], None),
    ('  {"op":"c","after":{"indexName":"a","content":"t"}} trailing', "accepted", ["text"], None),
    (b'{"op":"c","after":{"indexName":"a","content":"bad \xff byte"}}', "accepted", ["text"], {"content": "bad � byte"}),
]


def test_edge_vectors(spark):
    # Message values below are made up for the test.
    values = [v for v, *_ in EDGE_VECTORS]
    classified = classify_values(spark, values)
    status = {r.offset: r.status for r in classified.select("offset", "status").collect()}
    events = E.routing_split(classified)
    routed = R.fan_out(events)
    branches = {}
    for r in routed.select("offset", "branch").collect():
        branches.setdefault(r.offset, []).append(r.branch)
    data = {r.offset: json.loads(r.data) for r in E.split_routing_key(classified).collect()}
    for i, (_, want_status, want_branches, want_data) in enumerate(EDGE_VECTORS):
        assert status[i] == want_status, (i, EDGE_VECTORS[i])
        assert sorted(branches.get(i, [])) == sorted(want_branches), (i, EDGE_VECTORS[i])
        if want_data is not None:
            assert data[i] == want_data, (i, EDGE_VECTORS[i])


def test_index_name_rendering_and_no_index(spark):
    values = ['{"op":"c","after":{"indexName":7,"content":"a"}}',
              '{"op":"c","after":{"indexName":" News ","content":"a"}}',
              '{"op":"c","after":{"indexName":"","content":"a","video":"v"}}',
              '{"op":"c","after":{"content":"a","image":"i"}}']
    routed = R.fan_out(E.routing_split(classify_values(spark, values)))
    req = {r.offset: r._index for r in R.index_requests(routed).collect()}
    assert req == {0: "7", 1: " News "}
    bad = sorted((r.offset, r.branch) for r in R.unroutable_index_rows(routed).collect())
    assert bad == [(2, "text"), (3, "image"), (3, "text")]
    videos = [r.offset for r in routed.where(F.col("branch") == "video").collect()]
    assert videos == [2]


def test_request_id_is_sha256_of_identity(spark):
    import hashlib
    routed = R.fan_out(E.routing_split(classify_values(
        spark, ['{"op":"c","after":{"indexName":"a","content":"x"}}'])))
    row = R.index_requests(routed).collect()[0]
    assert row._id == hashlib.sha256(b"cdc.t.rows:0:0:text").hexdigest()
    assert row._type == "docs"


def test_nested_content_keeps_input_order_and_characters(spark):
    # Made-up document whose content is an object with an emoji escape.
    value = '{"op":"c","after":{"indexName":"a","content":{"text":"a \\ud83d\\ude00 b","format":"md"}}}'
    events = E.routing_split(classify_values(spark, [value]))
    row = D.extract_fields(events).collect()[0]
    assert row.content == '{"text":"a \U0001F600 b","format":"md"}'


def test_unwrap_envelopes(spark):
    values = ['{"schema":{},"payload":{"op":"c","after":{"indexName":"a"}}}',
              '{"schema":{"payload":{"op":"d","before":{}}}}',
              '{"op":"c","after":{"indexName":"a"}}',
              '{"payload":{"op":"c"}}',
              '{"op":"u","schema":{"payload":{"op":"c","after":{"indexName":"a"}}}}']
    decoded = L.decode_values(L.records(landing_frame(spark, values)))
    got = {r.offset: (r.unwrapped, r.status) for r in E.unwrap_status(decoded).collect()}
    assert got == {0: (True, "accepted"), 1: (True, "not_create"), 2: (False, "accepted"),
                   3: (True, "no_after"), 4: (False, "not_create")}


def test_put_and_custom_fields(spark):
    value = ('{"op":"c","ts_ms":5,"source":{"db":"d","table":"t"},'
             '"after":{"indexName":"a","content":"x","ingest_topic":1,"k":[1,{"a":null}]}}')
    classified = classify_values(spark, [value])
    events = E.routing_split(classified)
    put = D.put_fields(events, D.ingest_members()).select(F.to_json("doc").alias("d")).collect()[0]
    assert json.loads(put.d) == {"content": "x", "k": [1, {"a": None}], "ingest_topic": "cdc.t.rows",
                                 "ingest_partition": 0, "ingest_offset": 0}
    custom = D.add_custom_fields(events).select(F.to_json("doc").alias("d")).collect()[0]
    assert json.loads(custom.d)["source_db"] == "d"
    assert json.loads(custom.d)["change_ms"] == 5
    missing = D.add_custom_fields(E.routing_split(classify_values(
        spark, ['{"op":"c","after":{"content":"x"}}']))).select(F.to_json("doc").alias("d")).collect()[0]
    assert json.loads(missing.d) == {"content": "x", "source_db": None, "source_table": None,
                                     "change_ms": None}


def test_a_string_held_object_must_be_the_whole_text(spark):
    from docferry.functions.json import parse_whole_object

    texts = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1}] {}', '{"a":1},{"b":2}', '{"a":1},"b":{}', "[1]", "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_whole_object("t").isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, False, False, True]


def test_numbers_keep_their_spelling(spark):
    # Made-up documents with numbers that can be written in several ways.
    values = ['{"op":"c","after":{"indexName":2.50,"content":1e3,"image":12345678901234567890,"video":-0.0}}',
              '{"op":"c","after":{"indexName":"a","content":{"b":1.0,"a":[2.50,true,null],"b":{"x":1E+2}},"image":true}}',
              '{"op":"c","after":{"indexName":"a","content":{"old":1},"content":{"a":1,"a":2}}}',
              json.dumps({"op": "c", "after": '{"indexName": 1e3, "content": 7.10, "n": 1}'}),
              '{"op":"c","after":{"indexName":"a","content":"2.50","image":["\\ud800"]}}']
    events = E.routing_split(classify_values(spark, values))
    got = {r.offset: (r.content, r.image, r.video) for r in D.extract_fields(events).collect()}
    assert got == {0: ("1e3", "12345678901234567890", "-0.0"),
                   1: ('{"b":{"x":1E+2},"a":[2.50,true,null]}', "true", None),
                   2: ('{"a":2}', None, None), 3: ("7.10", None, None), 4: ("2.50", '["\\ud800"]', None)}
    names = {r.offset: r.index_name for r in E.split_routing_key(classify_values(spark, values)).collect()}
    assert names == {0: "2.50", 1: "a", 2: "a", 3: "1e3", 4: "a"}


def test_parsed_envelopes_and_inserts(spark, sf001):
    texts = {(r.topic, r.partition, r.offset): r.value_text for r in feed.decode_values(spark, sf001).collect()}
    parsed = {(r.topic, r.partition, r.offset): r for r in feed.parse_envelopes(spark, sf001).collect()}
    assert parsed.keys() == texts.keys()
    inserts = {}
    for key, row in parsed.items():
        want = model.parse_object(texts[key])
        assert row.is_object == (want is not None)
        assert (json.loads(row.envelope) if row.envelope else None) == want
        if want and want.get("op") == "c":
            inserts[key] = want
    kept = {(r.topic, r.partition, r.offset): json.loads(r.envelope) for r in feed.keep_inserts(spark, sf001).collect()}
    assert kept == inserts


def test_long_numbers_stay_as_written(spark):
    # Made-up envelopes with numbers that no Spark type holds.
    digits = "1234567890" * 5
    values = [f'{{"op":"c","after":{{"indexName":"a","content":{n},"o":{{"k":[{n},"{n}","\\"{n}\\\\"]}},"n":1.5}}}}'
              for n in ("1e400", digits, f"-0.{digits}", f"{digits}.0", "1E-999", "12345678901234567.5e2")]
    values += ['{"op":"c","after":{"content":01234567890123456789012}}', '{"op":"c","after":{"content":1e4000x}}',
               '{"op":"c","after":1e400}', json.dumps({"op": "c", "after": f'{{"indexName":{digits},"content":"x"}}'})]
    classified = classify_values(spark, values).cache()
    as_text = lambda t: json.loads(t, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n))
    envelopes = {r.offset: r.envelope for r in E.parse_envelopes(L.decode_values(L.records(landing_frame(spark, values)))).collect()}
    documents = {r.offset: r.doc for r in E.after_image(classified).collect()}
    assert sorted(documents) == [0, 1, 2, 3, 4, 5, 9]
    for i in range(6):
        assert as_text(envelopes[i]) == as_text(values[i])
        assert as_text(documents[i]) == as_text(values[i])["after"]
    assert envelopes[6] is None and envelopes[7] is None
    fields = {r.offset: r.content for r in D.extract_fields(E.routing_split(classified)).collect()}
    assert fields[0] == "1e400" and fields[1] == digits and fields[3] == f"{digits}.0"
    assert {r.offset: r.index_name for r in E.split_routing_key(classified).collect()}[9] == digits


def test_an_index_name_keeps_its_own_spelling(spark):
    # Other numbers of the same value, before and after it, don't count.
    values = ['{"op":"c","after":{"indexName":2.50,"o":{"indexName":2.5}}}', '{"before":{"indexName":1.0},"op":"c","after":{"indexName":1.00}}',
              '{"op":"c","after":{"indexName":3.0,"s":"\\\\\\"indexName\\":3.000","indexName":3.00}}',
              json.dumps({"op": "c", "after": '{"indexName": 1.10, "o": {"indexName": 1.1}}'})]
    names = {r.offset: r.index_name for r in E.split_routing_key(classify_values(spark, values)).collect()}
    assert names == {0: "2.50", 1: "1.00", 2: "3.00", 3: "1.10"}


def test_deep_values_are_fields_too(spark):
    deep = '{"a":[' * 450 + "1.50" + "]}" * 450
    values = [f'{{"op":"c","after":{{"indexName":"a","content":{deep},"image":"i"}}}}', '{"op":"c","after":{"indexName":"a","content":"x"}}']
    got = {r.offset: (r.content, r.image) for r in D.extract_fields(E.routing_split(classify_values(spark, values))).collect()}
    assert got == {0: (deep, "i"), 1: ("x", None)}
