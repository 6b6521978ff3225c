"""Figures an operator watches: rejects, routing volumes, index profiles.

All reports are single aggregations with partial (map-side) aggregation, so a
hot topic or index collapses to one partial row per task before the shuffle.
Where a report takes landed copies, it reduces each record to a few small columns
first; copies are then equal rows, and ``distinct`` removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.operators.envelopes import ACCEPTED, REASONS, ROUTING_KEY

HOUR_US = 3_600_000_000


def _flag(c: Column) -> Column:
    return F.when(c, 1).otherwise(0)


def _routing_columns(classified: DataFrame) -> DataFrame:
    """Per record: accepted flag, media flags and whether the name is usable."""
    acc = F.col("status") == ACCEPTED
    doc = F.col("doc")
    name = J.scalar_text(doc[ROUTING_KEY])
    return classified.select(
        "topic", "partition", "offset", "status",
        acc.alias("acc"),
        (acc & F.map_contains_key(doc, "content")).alias("t"),
        (acc & F.map_contains_key(doc, "image")).alias("i"),
        (acc & F.map_contains_key(doc, "video")).alias("v"),
        (name.isNotNull() & (name != "")).alias("routable")).distinct()


def feed_accounting(classified: DataFrame) -> DataFrame:
    """Per topic: records, accepted, rejected and rows per branch and sink."""
    r = _routing_columns(classified)
    index_rows = _flag(F.col("t")) + _flag(F.col("i"))
    return r.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(_flag(F.col("acc"))).cast("long").alias("accepted"),
        F.sum(_flag(~F.col("acc"))).cast("long").alias("rejected"),
        F.sum(_flag(F.col("t"))).cast("long").alias("text_rows"),
        F.sum(_flag(F.col("i"))).cast("long").alias("image_rows"),
        F.sum(_flag(F.col("v"))).cast("long").alias("video_rows"),
        F.sum(F.when(~F.col("routable"), index_rows).otherwise(0)).cast("long").alias("no_index"),
        F.sum(F.when(F.col("routable"), index_rows).otherwise(0)).cast("long").alias("requests"))


def rejected_values(classified: DataFrame) -> DataFrame:
    """Every distinct rejected value per topic and reason, with how often and
    when it came.  A record whose rows name no index counts once."""
    doc = F.col("doc")
    name = J.scalar_text(doc[ROUTING_KEY])
    unnamed = (F.map_contains_key(doc, "content") | F.map_contains_key(doc, "image")) & (name.isNull() | (name == ""))
    reason = F.when(F.col("status") != ACCEPTED, F.col("status")).when(unnamed, F.lit("no_index"))
    return (classified.select("topic", reason.alias("reason"), F.col("value_text").alias("value"), "timestamp")
            .where(F.col("reason").isNotNull()).groupBy("topic", "reason", "value").agg(
                F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time")))


def reject_reasons(classified: DataFrame) -> DataFrame:
    """One row per reject: record reasons, and no_index per unroutable row."""
    r = _routing_columns(classified)
    unroutable = F.when(F.col("acc") & ~F.col("routable"),
                        _flag(F.col("t")) + _flag(F.col("i"))).otherwise(0)
    reasons = F.when(~F.col("acc"), F.array(F.col("status"))).otherwise(
        F.array_repeat(F.lit("no_index"), unroutable))
    return r.select("topic", F.explode(reasons).alias("reason"))


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Rejected input per topic and reason; the totals of each reason are also
    published as the observed metrics ``reject_reasons``."""
    counts = reject_reasons(classified).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rows"))
    return counts.observe("reject_reasons", *[
        F.coalesce(F.sum(F.when(F.col("reason") == reason, F.col("rows"))), F.lit(0)).alias(reason)
        for reason in (*REASONS, "no_index")])


def index_doc_counts(requests: DataFrame) -> DataFrame:
    """Per index: requests, per branch, and distinct records.

    Records are counted exactly by first grouping on (index, record), a
    shuffle keyed by the record identity, which a hot index cannot skew.
    """
    per_record = requests.select("_index", "topic", "partition", "offset", "branch").distinct().groupBy("_index", "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_flag(F.col("branch") == "text")).alias("nt"),
        F.sum(_flag(F.col("branch") == "image")).alias("ni"))
    return per_record.groupBy("_index").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum("nt").cast("long").alias("text_requests"),
        F.sum("ni").cast("long").alias("image_requests"),
        F.count(F.lit(1)).alias("records"))


def utc_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour in UTC, whatever the session zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_US) * HOUR_US)


def hourly_index_throughput(requests: DataFrame) -> DataFrame:
    hours = requests.select("_index", "topic", "partition", "offset", "branch", utc_hour(F.col("timestamp")).alias("hour"))
    return hours.distinct().groupBy("_index", "hour").agg(
        F.count(F.lit(1)).alias("requests"))


def approx_distinct_rows_per_index(requests: DataFrame) -> DataFrame:
    """Distinct upstream ids per index, from one theta sketch for each.

    A sketch of 2^14 entries is exact up to that many ids and within about 1%
    beyond.  Rows without an id count for nothing, but every index shows.
    """
    ids = requests.select("_index", J.to_json_text(F.col("doc")["id"]).alias("id_json"))
    return ids.groupBy("_index").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("id_json", 14)).cast("long").alias("distinct_rows"))


def content_length_quantiles(text_requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of content length (code points) per index.

    ``percentile_approx`` with ``accuracy`` 10000 keeps ranks within 0.01%
    of the row count; rows and max_len are exact.
    """
    lengths = text_requests.select("_index", F.char_length("content_text").alias("len"))
    q = lengths.groupBy("_index").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("len", [0.5, 0.95], accuracy).alias("q"),
        F.max("len").cast("long").alias("max_len"))
    return q.select("_index", "rows", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p95"), "max_len")


def json_type_name(v: Column) -> Column:
    """JSON type of a variant: string, integer, decimal, boolean, object, array."""
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(J.is_number_text(v), F.when(J.scalar_text(v).rlike("[.eE]"), F.lit("decimal")).otherwise(F.lit("integer")))
            .when(t == "STRING", F.lit("string"))
            # An integer beyond 64 bits is held as a decimal without places.
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\((19|[23]\d),0\)"),
                  F.lit("integer"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .otherwise(F.lower(t)))


def document_field_types(requests: DataFrame) -> DataFrame:
    """Count documents per (index, top-level key, JSON type)."""
    members = requests.select("_index", F.explode(F.col("doc")).alias("field", "value"))
    return members.groupBy("_index", "field", json_type_name(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("docs"))


def op_mix_by_table(parsed: DataFrame) -> DataFrame:
    """Change records per (source db, table, op), over parsed objects."""
    v = F.col("_v")
    objs = parsed.where(v.isNotNull()).select(
        "topic", "partition", "offset",
        F.try_variant_get(v, "$.source.db", "string").alias("db"),
        F.try_variant_get(v, "$.source.table", "string").alias("table_name"),
        F.try_variant_get(v, "$.op", "string").alias("op")).distinct()
    return objs.groupBy("db", "table_name", "op").agg(F.count(F.lit(1)).alias("records"))


def index_name_conflicts(requests: DataFrame) -> DataFrame:
    """Destination names that differ only in letter case or surrounding white
    space, which a search cluster would reject or silently merge.

    One row per normalized name used under two or more spellings, with the
    spellings (sorted) and the requests they received.
    """
    per_name = requests.groupBy("_index").agg(F.count(F.lit(1)).alias("n"))
    norm = per_name.select(F.lower(F.regexp_replace("_index", r"(?U)^\s+|\s+$", "")).alias("normalized"), "_index", "n")
    groups = norm.groupBy("normalized").agg(
        F.sort_array(F.collect_list("_index")).alias("names"),
        F.sum("n").cast("long").alias("requests"))
    return groups.where(F.size("names") >= 2)
