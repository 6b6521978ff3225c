"""Upstream rows over time: an index kept in step with them, and their versions.

One upstream row can hold a large share of all changes.  Its changes are first
reduced within short spans of change time, so no task ever gets them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.functions.spelling import plain_numbers
from docferry.operators.envelopes import ROUTING_KEY
from docferry.operators.feed_health import LONG_MIN, ROW_KEY
from docferry.operators.routing import INDEX_BRANCHES, MEDIA_KEYS


def index_actions(images: DataFrame) -> DataFrame:
    """What a search index must do to match the upstream rows.

    One row per upstream row and index that it was ever part of: ``index`` with
    the document where its last change belongs there, else ``delete``.
    """
    doc = J.drop_null_members(F.col("image"))
    name = J.spelled_member(F.col("image")[ROUTING_KEY], ROUTING_KEY, F.col("value_text"))
    searchable = [F.map_contains_key(doc, F.lit(MEDIA_KEYS[b])) for b in INDEX_BRANCHES]
    belongs = (F.col("op") != "d") & (name != "") & (searchable[0] | searchable[1])
    placed = images.select(*ROW_KEY, "order", F.when(belongs, name).alias("index_name"),
                           F.when(belongs, J.to_json_text(J.without_keys(doc, [ROUTING_KEY]))).alias("source"))
    last = placed.groupBy(*ROW_KEY, "index_name").agg(F.max(F.struct("order", "source")).alias("last"))
    newest = F.max("last.order").over(Window.partitionBy(*ROW_KEY))
    current = F.col("last.order") == F.col("newest")
    return last.select("*", newest.alias("newest")).where(F.col("index_name").isNotNull()).select(
        *ROW_KEY, "index_name", F.when(current, F.lit("index")).otherwise(F.lit("delete")).alias("action"),
        F.when(current, F.col("last.source")).alias("source"))


def _state(doc: Column) -> Column:
    """A digest that documents share when they are equal as JSON values.

    Spark writes keys in order and decimals without closing zeros.  Only a
    double can look unlike an equal integer.
    """
    doubles = doc.rlike(r"[0-9]\.0[^0-9]|[0-9]E-?[0-9]")
    plain = J.to_json_text(J.parse_json(plain_numbers(F.when(doubles, doc))))
    return F.sha2(F.coalesce(plain, doc), 256)


def row_versions(changes: DataFrame, span_ms: int = 60_000) -> DataFrame:
    """Each version of each row: a run of changes that leave the same document.

    A deletion ends a run.  Runs are found within spans of ``span_ms`` of change
    time; a summary of each span then tells how its first run joins on.
    """
    ts = F.col("order.ts")
    untimed = ts == LONG_MIN
    span = F.struct(F.floor(ts / span_ms).alias("time"), F.when(untimed, F.col("order.topic")).alias("topic"),
                    F.when(untimed, F.col("order.partition")).alias("partition"),
                    F.when(untimed, F.floor(F.col("order.offset") / span_ms)).alias("offsets"))
    row = F.struct(*ROW_KEY).alias("row")
    own = Window.partitionBy("row", "span").orderBy("order")
    edges = changes.select(row, span.alias("span"), "order", "doc", _state(F.col("doc")).alias("state")).select(
        "*", F.lag("state").over(own).alias("before"), (F.row_number().over(own) == 1).alias("opens")).where(
        F.col("opens") | ~F.col("state").eqNullSafe(F.col("before"))).drop("before")

    inner = F.when(~F.col("opens"), F.col("order"))
    spans = edges.groupBy("row", "span").agg(
        F.max(F.struct("order", "state"))["state"].alias("leaves"),
        F.max(F.when(F.col("opens"), F.struct("order", "state"))).alias("first"),
        F.min(inner).alias("second"), F.count(F.when(F.col("state").isNotNull(), inner)).alias("versions"))
    forward, back = (Window.partitionBy("row").orderBy(o) for o in (F.col("span"), F.col("span").desc()))
    earlier = Window.unboundedPreceding, -1
    turns = ~F.col("first.state").eqNullSafe(F.lag("leaves").over(forward))
    spans = spans.select("*", turns.alias("turns")).select(
        F.col("row").alias("_row"), F.col("span").alias("_span"), "turns",
        F.coalesce(F.sum(F.col("versions") + (F.col("turns") & F.col("first.state").isNotNull()).cast("int"))
                   .over(forward.rowsBetween(*earlier)), F.lit(0)).alias("past"),
        F.last(F.when(F.col("turns"), F.col("first.order")).otherwise(F.col("second")), ignorenulls=True)
        .over(back.rowsBetween(*earlier)).alias("upcoming"))

    kept = edges.join(spans, (F.col("row") == F.col("_row")) & (F.col("span") == F.col("_span"))).where(
        ~F.col("opens") | F.col("turns"))
    timed = kept.select(
        "row.*", "doc", "order", (F.col("past") + F.count("state").over(own)).alias("version"),
        F.coalesce(F.lead("order").over(own), "upcoming").alias("next"))
    return timed.where(F.col("doc").isNotNull()).select(
        *ROW_KEY, "version", F.nullif("order.ts", F.lit(LONG_MIN)).alias("valid_from_ms"),
        F.nullif("next.ts", F.lit(LONG_MIN)).alias("valid_to_ms"), F.col("next").isNull().alias("is_current"), "doc")
