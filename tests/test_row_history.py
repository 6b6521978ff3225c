"""The index mirror and row versions against a record-by-record model."""

import collections
import json

import model
from pyspark.sql import functions as F

from docferry.operators import row_history as V
from docferry.plans import reports


def changes(path):
    """Each upstream row's changes in order: (ts_ms, op, after image)."""
    rows = collections.defaultdict(list)
    for r in model.load_records(path):
        env = model.parse_object(model.text(r["value"]))
        op = env.get("op") if env else None
        image = env.get("before" if op == "d" else "after") if op in ("c", "r", "u", "d") else None
        if isinstance(image, str) and op != "d":
            image = model.parse_whole_object(image)
        if not isinstance(image, dict) or type(image.get("id")) is not int:
            continue
        source = env.get("source") if isinstance(env.get("source"), dict) else {}
        ts = env.get("ts_ms")
        order = (-1 << 63 if ts is None else ts, r["topic"], r["partition"], r["offset"])
        rows[source.get("db"), source.get("table"), image["id"]].append((order, ts, op, image))
    return {k: [c[1:] for c in sorted(v, key=lambda c: c[0])] for k, v in rows.items()}


def value(doc):
    """A form that equal JSON values share, whatever their numbers look like."""
    if isinstance(doc, dict):
        return tuple(sorted((k, value(v)) for k, v in doc.items()))
    if isinstance(doc, list):
        return ("list", *map(value, doc))
    return ("number", float(doc)) if type(doc) in (int, float) else (type(doc).__name__, doc)


def versions(rows):
    out = {}
    for key, history in rows.items():
        n, open_, state = 0, None, None
        for ts, op, image in history:
            now = None if op == "d" else value(image)
            if now == state:
                continue
            if open_:
                out[open_][1:3] = ts, False
            open_, state = None, now
            if now is not None:
                n += 1
                open_ = (*key, n)
                out[open_] = [ts, None, True, now]
    return out


def as_versions(df):
    rows = df.collect()
    got = {(r.db, r.table_name, r.row_id, r.version): [
        r.valid_from_ms, r.valid_to_ms, r.is_current, value(json.loads(r.doc))] for r in rows}
    assert len(got) == len(rows)
    return got


def test_versions_match_the_model(spark, sf01, odd):
    for tables in (sf01, odd):
        want = versions(changes(tables + "/cdc_records.parquet"))
        got = as_versions(reports.row_version_history(spark, tables))
        assert want and got == want
        current = reports.cdc_latest_row_state(spark, tables).count()
        assert sum(v[2] for v in got.values()) == current


def test_versions_do_not_depend_on_the_span(spark, sf001):
    want = versions(changes(sf001 + "/cdc_records.parquet"))
    for span in (1, 10**15):
        assert as_versions(V.row_versions(reports.row_changes(spark, sf001), span_ms=span)) == want


def test_versions_of_made_up_changes(spark, scratch):
    from conftest import landing_frame

    def change(op, doc, ts):
        return json.dumps({"op": op, "before" if op == "d" else "after": "DOC", "ts_ms": ts}).replace('"DOC"', doc)

    # Made-up changes: other spelling, a null key, a deletion, a change without time.
    feed = [change("c", '{"id":1,"n":1000,"s":"2.0 E1"}', 5), change("u", '{"s":"2.0 E1","n":1e3,"id":1}', 6),
            change("u", '{"id":1,"n":1000.00,"s":"2.0 E1"}', 70_000), change("u", '{"id":1,"n":1000,"s":"2.0 E1","x":null}', 80_000),
            change("d", '{"id":1}', 200_000), change("d", '{"id":1}', 200_001), change("r", '{"id":1,"n":true}', 300_000),
            change("c", '{"id":1,"n":0}', None), change("d", '{"id":2}', 1)]
    landing_frame(spark, feed).write.parquet(scratch + "/cdc_records.parquet")
    got = as_versions(reports.row_version_history(spark, scratch))
    assert {k[2:]: v[:3] for k, v in got.items()} == {
        (1, 1): [None, 5, False], (1, 2): [5, 80_000, False], (1, 3): [80_000, 200_000, False], (1, 4): [300_000, None, True]}


def test_mirror_matches_the_model(spark, sf01, odd, scratch):
    for n, tables in enumerate((sf01, odd)):
        want = {}
        for key, history in changes(tables + "/cdc_records.parquet").items():
            for place, (_, op, image) in enumerate(history, 1):
                doc = {k: v for k, v in image.items() if v is not None}
                name = model.render(doc.pop("indexName", None))
                belongs = op != "d" and name and ("content" in doc or "image" in doc)
                if belongs:
                    want[*key, name] = ("delete", None)
                if belongs and place == len(history):
                    want[*key, name] = ("index", doc)
        out = f"{scratch}/{n}"
        rows = reports.search_index_mirror(spark, tables, out).collect()
        got = {(r.db, r.table_name, r.row_id, r.index_name): (r.action, r.source and json.loads(r.source)) for r in rows}
        assert len(got) == len(rows) and got == want
        documents = spark.read.parquet(out + "/documents")
        assert documents.count() == sum(r.action == "index" for r in rows)
        assert documents.groupBy("db", "table_name", "row_id").count().where(F.col("count") > 1).count() == 0
