"""From raw change envelopes to accepted events and rejected records.

A record becomes an *event* when its value is one JSON object whose top-level
``op`` is exactly the string ``"c"`` (an insert) and whose ``after`` is an
object, or a string holding one.  Every other record is *rejected* with the
first reason that applies::

    malformed   the value is not one JSON object (tombstones included)
    no_op       no top-level op, or op is null (wrapped envelopes land here)
    not_create  op is anything but "c"
    no_after    after is missing, null, or neither an object nor a string
                holding one

Each record is either accepted or rejected, exactly once.

``classify`` does all parsing in one pass so that the accepted and the
rejected side can be split from the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.functions.plan import fence

REASONS = ("malformed", "no_op", "not_create", "no_after")
ACCEPTED = "accepted"
ROUTING_KEY = "indexName"


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _unwrapped(top: Column) -> tuple[Column, Column]:
    """Envelope and flag after optionally unwrapping one level of nesting."""
    payload = J.field(top, "$.payload")
    schema_payload = J.field(top, "$.schema.payload")
    no_op = J.field(top, "$.op").isNull()
    use_payload = no_op & _is_object(payload)
    use_schema = no_op & ~use_payload & _is_object(schema_payload)
    env = (F.when(use_payload, payload)
           .when(use_schema, schema_payload)
           .otherwise(top))
    return env, (use_payload | use_schema)


def classify(decoded: DataFrame, unwrap: bool = False) -> DataFrame:
    """Parse every decoded record and decide whether it is accepted.

    Input columns: topic, partition, offset, timestamp, value_text.
    Output adds: is_object, envelope (variant), unwrapped, status and, for
    accepted records, doc (``MAP<STRING, VARIANT>`` of the after image with
    null-valued top-level keys removed).
    """
    top = J.parse_object(F.col("value_text"))
    keep = [c for c in ("topic", "partition", "offset", "timestamp", "value_text") if c in decoded.columns]
    stage1 = decoded.select(*keep, top.alias("_top"))
    if unwrap:
        env, flag = _unwrapped(F.col("_top"))
    else:
        env, flag = F.col("_top"), F.lit(False)
    stage2 = stage1.select(
        "*",
        env.alias("envelope"),
        flag.alias("unwrapped"),
    ).drop("_top")

    op = J.field(F.col("envelope"), "$.op")
    after = J.field(F.col("envelope"), "$.after")
    stage3 = stage2.select(
        "*",
        F.col("envelope").isNotNull().alias("is_object"),
        op.alias("_op"),
        after.alias("_after"),
    )
    after_obj = J.as_map(F.col("_after"))
    after_is_text = F.schema_of_variant(F.col("_after")) == F.lit("STRING")
    after_text = F.try_variant_get(F.col("_after"), "$", "string")
    doc = F.when(after_obj.isNotNull(), after_obj).when(
        after_is_text, J.parse_whole_object(after_text))

    stage4 = stage3.select(
        "*",
        F.when(F.col("is_object") & (F.try_variant_get(F.col("_op"), "$", "string") == "c"),
               J.drop_null_members(doc)).alias("doc"),
    )
    status = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(F.col("_op").isNull() | F.is_variant_null(F.col("_op")), F.lit("no_op"))
              .when(F.coalesce(F.try_variant_get(F.col("_op"), "$", "string"), F.lit("")) != "c",
                    F.lit("not_create"))
              .when(F.col("doc").isNull(), F.lit("no_after"))
              .otherwise(F.lit(ACCEPTED)))
    cols = [c for c in stage4.columns if c not in ("_op",)]
    out = stage4.select(*[F.col(c) for c in cols], status.alias("status"))
    return fence(out.drop("_after"))


def parse_envelopes(decoded: DataFrame) -> DataFrame:
    """Each record's value parsed as a JSON change envelope.

    ``is_object`` is true when the value (after leading white space) begins
    with one complete JSON object; ``envelope`` is that object as JSON text.
    """
    parsed = decoded.select(
        "topic", "partition", "offset",
        J.parse_object(F.col("value_text")).alias("_v"))
    return parsed.select(
        "topic", "partition", "offset",
        F.col("_v").isNotNull().alias("is_object"),
        J.to_json_text(F.col("_v")).alias("envelope"))


def keep_inserts(decoded: DataFrame) -> DataFrame:
    """Envelopes whose top-level op is exactly the JSON string "c"."""
    parsed = fence(decoded.select(
        "topic", "partition", "offset",
        J.parse_object(F.col("value_text")).alias("_v")))
    is_insert = F.try_variant_get(J.field(F.col("_v"), "$.op"), "$", "string") == "c"
    # Only strings render as "c", so a number or boolean op never passes.
    is_string = F.schema_of_variant(J.field(F.col("_v"), "$.op")) == "STRING"
    return parsed.where(is_insert & is_string).select(
        "topic", "partition", "offset", J.to_json_text(F.col("_v")).alias("envelope"))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == ACCEPTED)


def after_image(classified: DataFrame) -> DataFrame:
    """The after image of each accepted insert as JSON text."""
    return accepted(classified).select(
        "topic", "partition", "offset", J.to_json_text(F.col("doc")).alias("doc"))


def routing_split(classified: DataFrame) -> DataFrame:
    """Accepted events with the routing key moved into ``index_name``.

    Columns: topic, partition, offset, timestamp, index_name, doc (the
    document map without indexName), value_text.
    """
    acc = accepted(classified)
    cols = ["topic", "partition", "offset", "timestamp"]
    extra = [c for c in ("value_text", "envelope") if c in acc.columns]
    return acc.select(
        *cols,
        J.spelled_member(F.col("doc")[ROUTING_KEY], ROUTING_KEY, F.col("value_text")).alias("index_name"),
        J.without_keys(F.col("doc"), [ROUTING_KEY]).alias("doc"),
        *extra)


def split_routing_key(classified: DataFrame) -> DataFrame:
    """index_name and the remaining document as JSON text (``data``)."""
    return routing_split(classified).select(
        "topic", "partition", "offset", "index_name",
        J.to_json_text(F.col("doc")).alias("data"))


def rejected_records(classified: DataFrame) -> DataFrame:
    """Records that did not become events, with the first reason that applies."""
    return classified.where(F.col("status") != ACCEPTED).select(
        "topic", "partition", "offset",
        F.col("value_text").alias("value"),
        F.col("status").alias("reason"))


def unwrap_status(decoded: DataFrame) -> DataFrame:
    """Each record's status after unwrapping payload or schema.payload."""
    return classify(decoded, unwrap=True).select(
        "topic", "partition", "offset", "unwrapped", "status")
