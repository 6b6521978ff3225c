"""Enrichment jobs: copy media, call the services, build enriched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions import paths as P
from docferry.operators import enrich as X
from docferry.operators import media as M
from docferry.operators.documents import field_text
from docferry.operators.routing import with_media_flags
from docferry.operators.services import Services, stand_in_services
from docferry.plans import feed, media


def located_events(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                   base: str = M.DEFAULT_BASE) -> DataFrame:
    """Accepted events with content text and the store location of their
    image and video (null when the copy failed).  Copies the files."""
    ev = with_media_flags(feed.events(spark, tables_dir))
    ev = ev.select(
        "*",
        field_text(ev, "content").alias("content_text"),
        P.strip_authority(field_text(ev, "image")).alias("image_path_key"),
        P.strip_authority(field_text(ev, "video")).alias("video_path_key"))
    stored = media.copy_media(spark, tables_dir, store_root)
    return X.with_locations(ev, stored)


def called_events(spark: SparkSession, tables_dir: str, services: Services | None = None,
                  store_root: str | None = None, only: tuple[str, ...] = ("text", "face", "ocr")) -> DataFrame:
    ev = X.with_bodies(located_events(spark, tables_dir, store_root))
    return X.call_services(ev, services or stand_in_services(), only)


def built_events(spark: SparkSession, tables_dir: str, services: Services | None = None,
                 store_root: str | None = None) -> DataFrame:
    return X.build_documents(called_events(spark, tables_dir, services, store_root))


def request_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    bodies = X.with_bodies(located_events(spark, tables_dir))
    return X.request_bodies(bodies)


def service_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.service_calls(called_events(spark, tables_dir))


def enrich_text(spark: SparkSession, tables_dir: str, services: Services | None = None) -> DataFrame:
    """Text rows with the text service's reply; no media is read."""
    ev = with_media_flags(feed.events(spark, tables_dir))
    ev = ev.where("has_text").withColumn("content_text", field_text(ev, "content"))
    return X.text_rows(X.call_services(
        ev.withColumn("text_body", X.text_body()), services or stand_in_services(), ("text",)))


def enrich_faces(spark: SparkSession, tables_dir: str, services: Services | None = None) -> DataFrame:
    return X.media_replies(called_events(spark, tables_dir, services, only=("face",)), "face", "image_ai_content")


def enrich_ocr(spark: SparkSession, tables_dir: str, services: Services | None = None) -> DataFrame:
    return X.media_replies(called_events(spark, tables_dir, services, only=("ocr",)), "ocr", "image_ocr_content")


def enrich_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.image_rows(built_events(spark, tables_dir))


def enrich_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.video_messages(built_events(spark, tables_dir))


def service_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and failures per service and branch, plus the media copies."""
    called = called_events(spark, tables_dir).persist()
    calls = X.service_calls(called).groupBy("service", "branch").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).cast("long").alias("failures"))
    copies = []
    for m in ("image", "video"):
        copies.append(called.where(F.col(f"has_{m}")).select(
            F.lit("copy").alias("service"), F.lit(m).alias("branch"),
            F.col(f"{m}_location").isNull().alias("failed")))
    copy_counts = copies[0].unionByName(copies[1]).groupBy("service", "branch").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.when(F.col("failed"), 1).otherwise(0)).cast("long").alias("failures"))
    return calls.unionByName(copy_counts)
