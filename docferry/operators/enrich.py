"""Enrichment through outside services, with cumulative documents.

For each accepted event, every call it needs is made exactly once, in one pass
over the event rows:

* text service for ``content`` (text branch),
* face and OCR services for the copied image location,
* face and OCR services for the copied video location.

Replies land in side columns; the per-branch documents are then built with
map expressions, so fanning out into branches never repeats a call:

=====  ==================================================================
text   content replaced by the text reply (kept when the call failed)
image  text document + image_path, image_ai_content, image_ocr_content
video  image document (or text document) with face and OCR replies for
       the video overwriting image_ai_content and image_ocr_content
=====  ==================================================================

A failed copy adds no keys and makes no face or OCR call; a failed face or
OCR call gives the empty string.  Each row keeps its errors in ``errors``.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docferry.functions import json as J
from docferry.operators.routing import OUTPUT_TOPIC, video_payload
from docferry.operators.services import Services

# (result prefix, service attribute, body column) for each call an event can need.
CALLS = (
    ("text", "text", "text_body"),
    ("image_face", "face", "image_body"),
    ("image_ocr", "ocr", "image_body"),
    ("video_face", "face", "video_body"),
    ("video_ocr", "ocr", "video_body"),
)

#: Events whose replies a task holds before it hands them on.
ROWS_AT_ONCE = 500


def text_body() -> Column:
    return F.when(F.col("has_text"), F.to_json(F.struct(F.col("content_text").alias("content"))))


def with_locations(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Add where the store holds each event's image and video; null if nowhere.

    Expects image_path_key and video_path_key.  Most events have no such path.
    They get keys of their own, which match nothing, so that they do not all
    meet in one task.
    """
    own = F.concat_ws(":", F.lit("none"), "topic", "partition", "offset")
    for m in ("image", "video"):
        side = stored.select(F.col("path").alias("_path"), F.lit(True).alias("_has"), F.col("location").alias(f"{m}_location"))
        keyed = events.withColumn("_key", F.coalesce(f"{m}_path_key", own)).withColumn("_has", F.col(f"{m}_path_key").isNotNull())
        events = keyed.join(side, (keyed["_key"] == side["_path"]) & (keyed["_has"] == side["_has"]), "left").drop(
            "_key", "_has", "_path")
    return events


def with_bodies(events: DataFrame) -> DataFrame:
    """Request bodies: {"content": …} for text, {"path": location} for media.

    Expects content_text, has_text, image_location and video_location.
    """
    return events.select("*", text_body().alias("text_body"), *[
        F.when(F.col(f"{m}_location").isNotNull(), F.to_json(F.struct(F.col(f"{m}_location").alias("path"))))
        .alias(f"{m}_body") for m in ("image", "video")])


def call_services(events: DataFrame, services: Services, only: tuple[str, ...] = ("text", "face", "ocr")) -> DataFrame:
    """Make every call the events need to the services in ``only``, once.

    Rows with a null body make no call.  Only the bodies go to Python; the
    documents stay where they are.  Calls run on a small thread pool
    (``services.concurrency``), for ROWS_AT_ONCE rows at a time, so a task never
    holds the replies to a whole batch.
    """
    calls = [c for c in CALLS if c[1] in only]
    bodies = list(dict.fromkeys(body for _, _, body in calls))
    transports = {name: getattr(services, name) for name in only}
    workers = max(1, int(services.concurrency))
    schema = T.StructType([T.StructField(f"{prefix}_{part}", kind) for prefix, _, _ in calls for part, kind in (
        ("ok", T.BooleanType()), ("reply", T.StringType()), ("error", T.StringType()))])

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for batch in batches:
                for start in range(0, len(batch[0]), ROWS_AT_ONCE):
                    out = []
                    for _, name, body in calls:
                        texts = batch[bodies.index(body)].slice(start, ROWS_AT_ONCE).to_pylist()
                        sent = [t for t in texts if t is not None]
                        done = iter(list((pool.map if workers > 1 else map)(transports[name], sent)))
                        replies = [None if t is None else next(done) for t in texts]
                        out += [pa.array([r and r.ok for r in replies], pa.bool_()),
                                pa.array([r and r.text for r in replies], pa.string()),
                                pa.array([r and r.error for r in replies], pa.string())]
                    yield pa.StructArray.from_arrays(out, schema.names)

    # A call has effects outside, so the plan must not repeat it.
    ask = F.arrow_udf(run, schema).asNondeterministic()
    nulls = [F.lit(None).cast("string")] if len(bodies) == 1 else []
    return events.select("*", ask(*bodies, *nulls).alias("_replies")).select("*", "_replies.*").drop("_replies")


def _reply_or_empty(prefix: str) -> Column:
    return F.when(F.col(f"{prefix}_ok"), F.col(f"{prefix}_reply")).otherwise(F.lit(""))


def _errors(*parts: Column) -> Column:
    return F.array_compact(F.array(*parts))


def copy_error(media: str) -> Column:
    return F.when(F.col(f"has_{media}") & F.col(f"{media}_location").isNull(),
                  F.lit(f"copy: {media} not copied"))


def text_document() -> Column:
    """The document with the text service's reply as its content."""
    return J.put_members(F.col("doc"), {"content": F.when(F.col("text_ok"), J.string_variant(F.col("text_reply")))})


def build_documents(called: DataFrame) -> DataFrame:
    """Per-event enriched documents for each branch, plus their errors."""
    image_copied = F.col("image_location").isNotNull()
    video_copied = F.col("video_location").isNotNull()
    image_doc = J.put_members(F.col("doc_text"), {
        "image_path": F.when(image_copied, J.string_variant(F.col("image_location"))),
        "image_ai_content": F.when(image_copied, J.string_variant(_reply_or_empty("image_face"))),
        "image_ocr_content": F.when(image_copied, J.string_variant(_reply_or_empty("image_ocr"))),
    })
    video_base = F.when(F.col("has_image"), F.col("doc_image")).otherwise(F.col("doc_text"))
    video_doc = J.put_members(video_base, {
        "image_ai_content": F.when(video_copied, J.string_variant(_reply_or_empty("video_face"))),
        "image_ocr_content": F.when(video_copied, J.string_variant(_reply_or_empty("video_ocr"))),
    })
    staged = called.select("*", text_document().alias("doc_text"))
    staged = staged.select("*", image_doc.alias("doc_image"))
    staged = staged.select("*", video_doc.alias("doc_video"))
    return staged.select(
        "*",
        _errors(F.col("text_error")).alias("errors_text"),
        _errors(F.col("text_error"), copy_error("image"), F.col("image_face_error"),
                F.col("image_ocr_error")).alias("errors_image"),
        _errors(F.col("text_error"), copy_error("image"), F.col("image_face_error"),
                F.col("image_ocr_error"), copy_error("video"), F.col("video_face_error"),
                F.col("video_ocr_error")).alias("errors_video"))


def enriched_branches(built: DataFrame) -> DataFrame:
    """Fan enriched events out into one row per branch with its document."""
    branches = F.array_compact(F.array(
        F.when(F.col("has_text"), F.lit("text")),
        F.when(F.col("has_image"), F.lit("image")),
        F.when(F.col("has_video"), F.lit("video"))))
    rows = built.select("*", F.explode(branches).alias("branch"))
    doc = (F.when(F.col("branch") == "text", F.col("doc_text"))
           .when(F.col("branch") == "image", F.col("doc_image"))
           .otherwise(F.col("doc_video")))
    errors = (F.when(F.col("branch") == "text", F.col("errors_text"))
              .when(F.col("branch") == "image", F.col("errors_image"))
              .otherwise(F.col("errors_video")))
    return rows.select(
        "topic", "partition", "offset", "timestamp", "branch", "index_name",
        J.to_json_text(doc).alias("data"), errors.alias("errors"),
        F.when(F.col("branch") == "video", F.lit("topic")).otherwise(F.lit("index")).alias("sink"))


def service_calls(called: DataFrame) -> DataFrame:
    """One row per call made: (identity, branch, service, ok, reply).

    ``reply`` is the answer, or the empty string when the call failed.
    """
    calls = F.array(
        F.struct(F.lit("text").alias("branch"), F.lit("text").alias("service"),
                 F.col("text_ok").alias("ok"), F.col("text_reply").alias("reply")),
        F.struct(F.lit("image").alias("branch"), F.lit("face").alias("service"),
                 F.col("image_face_ok").alias("ok"), F.col("image_face_reply").alias("reply")),
        F.struct(F.lit("image").alias("branch"), F.lit("ocr").alias("service"),
                 F.col("image_ocr_ok").alias("ok"), F.col("image_ocr_reply").alias("reply")),
        F.struct(F.lit("video").alias("branch"), F.lit("face").alias("service"),
                 F.col("video_face_ok").alias("ok"), F.col("video_face_reply").alias("reply")),
        F.struct(F.lit("video").alias("branch"), F.lit("ocr").alias("service"),
                 F.col("video_ocr_ok").alias("ok"), F.col("video_ocr_reply").alias("reply")))
    rows = called.select("topic", "partition", "offset", F.inline(calls))
    return rows.where(F.col("ok").isNotNull()).select(
        "topic", "partition", "offset", "branch", "service", "ok",
        F.when(F.col("ok"), F.col("reply")).otherwise(F.lit("")).alias("reply"))


def request_bodies(called_or_bodies: DataFrame) -> DataFrame:
    """One row per request: text rows with content, media rows with a location."""
    bodies = F.array(
        F.struct(F.lit("text").alias("branch"), F.col("text_body").alias("body")),
        F.struct(F.lit("image").alias("branch"), F.col("image_body").alias("body")),
        F.struct(F.lit("video").alias("branch"), F.col("video_body").alias("body")))
    rows = called_or_bodies.select("topic", "partition", "offset", F.inline(bodies))
    return rows.where(F.col("body").isNotNull())


def media_replies(called: DataFrame, service: str, column: str) -> DataFrame:
    """Face or OCR replies per copied media row (location not null)."""
    media = F.array(*[F.struct(
        F.lit(m).alias("branch"), F.col(f"{m}_location").alias("location"),
        _reply_or_empty(f"{m}_{service}").alias(column)) for m in ("image", "video")])
    return called.select("topic", "partition", "offset", F.inline(media)).where(F.col("location").isNotNull())


def text_rows(called: DataFrame) -> DataFrame:
    """Text rows with their enriched document, after the text calls."""
    return called.where(F.col("has_text")).select(
        "topic", "partition", "offset", "index_name",
        J.to_json_text(text_document()).alias("data"), _errors(F.col("text_error")).alias("errors"))


def image_rows(built: DataFrame) -> DataFrame:
    return built.where(F.col("has_image")).select(
        "topic", "partition", "offset", "index_name", J.to_json_text(F.col("doc_image")).alias("data"))


def video_messages(built: DataFrame) -> DataFrame:
    return built.where(F.col("has_video")).select(
        "topic", "partition", "offset", F.lit(OUTPUT_TOPIC).alias("destination"),
        video_payload(F.col("index_name"), J.to_json_text(F.col("doc_video"))).alias("value"))
