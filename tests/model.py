"""A plain-Python model of the feed rules, used as a brute-force check.

It reads the landing table with pyarrow and applies the rules record by record,
without Spark, so that the Spark operators can be compared with an independent
implementation on small tables.
"""

from __future__ import annotations

import hashlib
import json
import re

import pyarrow.parquet as pq

WS = " \t\n\r"


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_no_constants)


def load_records(path):
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def parse_object(s):
    if s is None:
        return None
    t = s.lstrip(WS)
    if not t.startswith("{"):
        return None
    try:
        obj, _ = _DECODER.raw_decode(t)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def parse_whole_object(s):
    t = s.strip(WS)
    if not t.startswith("{"):
        return None
    try:
        obj = _DECODER.decode(t)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def classify(value_text):
    env = parse_object(value_text)
    if env is None:
        return "malformed", None
    if "op" not in env or env["op"] is None:
        return "no_op", None
    if env["op"] != "c":
        return "not_create", None
    after = env.get("after")
    if isinstance(after, str):
        after = parse_whole_object(after)
    if not isinstance(after, dict):
        return "no_after", None
    return "accepted", {k: v for k, v in after.items() if v is not None}


def render(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def feed(path):
    """Classify, route and shape every record of a landing table."""
    out = {"rejects": {}, "events": {}, "routed": [], "requests": {}, "no_index": {}}
    for r in load_records(path):
        ident = (r["topic"], r["partition"], r["offset"])
        vt = text(r["value"])
        status, doc = classify(vt)
        if status != "accepted":
            out["rejects"][ident] = status
            continue
        index_name = render(doc.get("indexName")) if "indexName" in doc else None
        data = {k: v for k, v in doc.items() if k != "indexName"}
        out["events"][ident] = (index_name, data)
        for branch, key in (("text", "content"), ("image", "image"), ("video", "video")):
            if key not in data:
                continue
            out["routed"].append(ident + (branch,))
            if branch == "video":
                continue
            if index_name is None or index_name == "":
                out["no_index"][ident + (branch,)] = data
            else:
                rid = hashlib.sha256(":".join(map(str, ident + (branch,))).encode()).hexdigest()
                out["requests"][ident + (branch,)] = (index_name, rid, data)
    return out
