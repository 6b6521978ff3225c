"""Routing accepted events by the media they carry.

An event fans out into one row per top-level media key it has: ``content``
(branch text), ``image`` and ``video``.  Text and image rows go to the search
index named by the event; video rows go to the output topic.  An event with
both text and image is indexed twice, once per branch, each under its own id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.functions.ids import request_id

MEDIA_KEYS = {"text": "content", "image": "image", "video": "video"}
INDEX_BRANCHES = ("text", "image")
DOC_TYPE = "docs"
OUTPUT_TOPIC = "target-topic"


def with_media_flags(events: DataFrame) -> DataFrame:
    """Add has_text, has_image, has_video: is the key present at top level.

    Case-sensitive, top level only; any non-null value counts (null-valued
    keys were removed when the document was read).
    """
    return events.select(
        "*",
        *[F.map_contains_key(F.col("doc"), F.lit(key)).alias(f"has_{branch}")
          for branch, key in MEDIA_KEYS.items()])


def classify_media(events: DataFrame) -> DataFrame:
    return with_media_flags(events).select(
        "topic", "partition", "offset", "has_text", "has_image", "has_video")


def fan_out(events: DataFrame) -> DataFrame:
    """One row per media key present, with ``branch`` and ``sink``.

    All event columns are kept, so later stages can still reach the document
    map.  No shuffle: this is a generator over each row.
    """
    flagged = with_media_flags(events)
    branches = F.array_compact(F.array(
        *[F.when(F.col(f"has_{b}"), F.lit(b)) for b in MEDIA_KEYS]))
    out = flagged.select("*", F.explode(branches).alias("branch"))
    return out.select(
        "*", F.when(F.col("branch") == "video", F.lit("topic")).otherwise(F.lit("index")).alias("sink"))


def route_by_media(events: DataFrame) -> DataFrame:
    return fan_out(events).select(
        "topic", "partition", "offset", "branch", "sink", "index_name",
        J.to_json_text(F.col("doc")).alias("data"))


def index_bound(routed: DataFrame) -> DataFrame:
    """Text and image rows: the union of both index branches, repeats kept."""
    return routed.where(F.col("branch").isin(*INDEX_BRANCHES))


def merge_index_branches(routed: DataFrame) -> DataFrame:
    return index_bound(routed).select(
        "topic", "partition", "offset", "branch", "index_name",
        J.to_json_text(F.col("doc")).alias("data"))


def _routable(index_name) -> F.Column:
    return index_name.isNotNull() & (index_name != F.lit(""))


def index_requests(routed: DataFrame) -> DataFrame:
    """Index requests for index-bound rows that name a usable index.

    The id is derived from the record identity and branch, so a rerun or a
    retried batch overwrites the same documents.
    """
    rows = index_bound(routed).where(_routable(F.col("index_name")))
    return rows.select(
        "topic", "partition", "offset", "branch",
        F.col("index_name").alias("_index"),
        F.lit(DOC_TYPE).alias("_type"),
        request_id(F.col("topic"), F.col("partition"), F.col("offset"), F.col("branch")).alias("_id"),
        J.to_json_text(F.col("doc")).alias("_source"),
        *[c for c in ("timestamp",) if c in routed.columns])


def unroutable_index_rows(routed: DataFrame) -> DataFrame:
    """Index-bound rows whose index name is null or empty (reason no_index).

    Only index-bound rows are tested: a video row goes out whatever its name.
    """
    rows = index_bound(routed).where(~_routable(F.col("index_name")))
    return rows.select(
        "topic", "partition", "offset", "branch",
        J.to_json_text(F.col("doc")).alias("data"),
        F.lit("no_index").alias("reason"))


def topic_messages(routed: DataFrame) -> DataFrame:
    """Video rows as output-topic payloads ``{"indexName": …, "data": "…"}``."""
    videos = routed.where(F.col("branch") == "video")
    return videos.select(
        "topic", "partition", "offset", "branch",
        F.lit(OUTPUT_TOPIC).alias("destination"),
        video_payload(F.col("index_name"), J.to_json_text(F.col("doc"))).alias("payload"))


def video_payload(index_name, data) -> F.Column:
    """JSON object with indexName (null kept) and data as a JSON string."""
    return F.to_json(F.struct(index_name.alias("indexName"), data.alias("data")),
                     {"ignoreNullFields": "false"})
