"""Media jobs: locate, fetch, copy and audit the files records point at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.operators import media as M
from docferry.plans import feed
from docferry.session import work_dir
from docferry.sources.landing import read_table


def media_paths(spark: SparkSession, tables_dir: str, base: str = M.DEFAULT_BASE) -> DataFrame:
    """Image and video rows with uri, path and url."""
    return M.with_paths(M.media_rows(feed.routed(spark, tables_dir)), base)


def blob_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blob_files")


def rebase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rebase_paths(M.media_rows(feed.routed(spark, tables_dir)))


def file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.file_names(M.media_rows(feed.routed(spark, tables_dir)))


def fetch_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fetch_blobs(media_paths(spark, tables_dir), blob_files(spark, tables_dir))


def copy_media(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Copy every referenced file once into a blob store; rows read back."""
    store = M.BlobStore(store_root or work_dir(spark, "blob_store"))
    return M.store_blobs(spark, media_paths(spark, tables_dir), blob_files(spark, tables_dir), store)


def store_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copy_media(spark, tables_dir)


def transfer_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = copy_media(spark, tables_dir)
    moved = M.transfer_media(media_paths(spark, tables_dir), stored)
    return moved.select("topic", "partition", "offset", "branch", "location")


def missing_media_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.missing_media_files(media_paths(spark, tables_dir), blob_files(spark, tables_dir))


def orphan_blob_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.orphan_blob_files(media_paths(spark, tables_dir), blob_files(spark, tables_dir))


def duplicate_blob_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_blob_contents(blob_files(spark, tables_dir))


def incremental_blob_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    planned = M.planned_copies(media_paths(spark, tables_dir), blob_files(spark, tables_dir))
    return M.incremental_blob_copy(planned, read_table(spark, tables_dir, "stored_blobs"))


def stored_blob_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.stored_blob_audit(read_table(spark, tables_dir, "stored_blobs"),
                               blob_files(spark, tables_dir))


def blob_copy_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that the store no longer holds as their source file is now."""
    return M.blob_copy_verification(read_table(spark, tables_dir, "stored_blobs"),
                                    read_table(spark, tables_dir, "blob_store_files"), blob_files(spark, tables_dir))


def media_reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.media_reference_counts(media_paths(spark, tables_dir), blob_files(spark, tables_dir))


def media_copy_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that a later run should copy again."""
    return M.copies_to_retry(read_table(spark, tables_dir, "media_transfers"))
