"""Feed jobs: from landed messages to events, routes and index requests.

Each function takes a session and the folder holding the landing tables and
returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.operators import documents as D
from docferry.operators import envelopes as E
from docferry.operators import routing as R
from docferry.session import prepare
from docferry.sources import landing as L


def decoded_records(spark: SparkSession, tables_dir: str, copies: bool = False) -> DataFrame:
    """Records as text.  With ``copies``, callers remove landed copies themselves,
    once only a few small columns are left to shuffle."""
    prepare(spark)
    return L.decode_values(L.read_landing(spark, tables_dir) if copies else L.load_records(spark, tables_dir))


def classified_records(spark: SparkSession, tables_dir: str, unwrap: bool = False, copies: bool = False) -> DataFrame:
    return E.classify(decoded_records(spark, tables_dir, copies), unwrap=unwrap)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events: identity, timestamp, index_name, doc map, value_text."""
    return E.routing_split(classified_records(spark, tables_dir))


def routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.fan_out(events(spark, tables_dir))


def decode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_records(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp", "key_text", "value_text")


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.parse_envelopes(decoded_records(spark, tables_dir))


def keep_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.keep_inserts(decoded_records(spark, tables_dir))


def after_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.after_image(classified_records(spark, tables_dir))


def split_routing_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.split_routing_key(classified_records(spark, tables_dir))


def unwrap_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.unwrap_status(decoded_records(spark, tables_dir))


def classify_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.classify_media(events(spark, tables_dir))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_fields(events(spark, tables_dir))


def route_by_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_by_media(events(spark, tables_dir))


def merge_index_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.merge_index_branches(routed(spark, tables_dir))


def index_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.index_requests(routed(spark, tables_dir)).drop("timestamp")


def put_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp each document with the identity of the record it came from."""
    ev = D.put_fields(events(spark, tables_dir), D.ingest_members())
    return ev.select("topic", "partition", "offset", "index_name",
                     J.to_json_text(F.col("doc")).alias("data"))


def add_custom_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source db, table and change time copied into every routed document."""
    ev = D.add_custom_fields(events(spark, tables_dir))
    return R.route_by_media(ev).drop("sink")
