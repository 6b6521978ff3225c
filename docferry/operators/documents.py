"""Reading and editing fields of accepted documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.functions.spelling import after_member


def field_text(events: DataFrame, key: str) -> Column:
    """The top-level ``key`` of each event's document as text: a string as it
    is, any other value as compact JSON with the input's spelling."""
    value = events["doc"][key]
    other = F.when(value.isNotNull() & ~J.is_string(value), events["value_text"])
    return F.when(J.is_string(value), J.scalar_text(value)).otherwise(after_member(other, key))


def extract_fields(events: DataFrame, keys: tuple[str, ...] = ("content", "image", "video")) -> DataFrame:
    """Each key's value as text: strings as given, numbers as JSON text,
    objects and arrays as compact JSON; a missing key gives null."""
    return events.select("topic", "partition", "offset",
                         *[field_text(events, k).alias(k) for k in keys])


def put_fields(events: DataFrame, members: dict[str, Column]) -> DataFrame:
    """Add or overwrite top-level document keys from VARIANT columns."""
    return events.withColumn("doc", J.put_members(F.col("doc"), members))


def ingest_members() -> dict[str, Column]:
    """Record identity as document keys: topic as a string, partition and
    offset as numbers."""
    return {
        "ingest_topic": J.string_variant(F.col("topic")),
        "ingest_partition": F.col("partition").cast("variant"),
        "ingest_offset": F.col("offset").cast("variant"),
    }


def envelope_members(spec: dict[str, str]) -> dict[str, Column]:
    """Document keys taken from the change envelope by JSON path.

    A missing member becomes JSON null, so the key is always set.
    """
    json_null = F.parse_json(F.lit("null"))
    return {key: F.coalesce(J.field(F.col("envelope"), path), json_null)
            for key, path in spec.items()}


CUSTOM_FIELDS = {
    "source_db": "$.source.db",
    "source_table": "$.source.table",
    "change_ms": "$.ts_ms",
}


def add_custom_fields(events: DataFrame, spec: dict[str, str] | None = None) -> DataFrame:
    """Copy chosen envelope members into every document before routing."""
    return put_fields(events, envelope_members(spec or CUSTOM_FIELDS))
