"""What deleted upstream rows left behind: indexed documents and stored files.

An index that only ever takes inserts keeps the content of rows that are deleted
later.  These functions find it, so that it can be erased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions import paths as P
from docferry.functions.ids import request_id
from docferry.operators import media as M
from docferry.operators import routing as R
from docferry.operators.feed_health import ROW_KEY


def deleted_rows(images: DataFrame) -> DataFrame:
    """Keys of the upstream rows whose last change is a deletion."""
    last = images.groupBy(*ROW_KEY).agg(F.max(F.struct("order", "op"))["op"].alias("op"))
    return last.where(F.col("op") == "d").select(*ROW_KEY)


def left_by_inserts(events: DataFrame) -> DataFrame:
    """Each document id and file location that an insert leads to.

    ``row_id`` is null for inserts without an integer id: they belong to no row.
    """
    row_id = F.col("doc")["id"]
    keyed = events.select(
        "*", F.try_variant_get("envelope", "$.source.db", "string").alias("db"),
        F.try_variant_get("envelope", "$.source.table", "string").alias("table_name"),
        F.when(F.schema_of_variant(row_id) == "BIGINT", F.try_variant_get(row_id, "$", "bigint")).alias("row_id"))
    routed = R.fan_out(keyed)
    documents = R.index_bound(routed).where(F.col("index_name") != "").select(
        *ROW_KEY, F.lit("document").alias("kind"), request_id(*map(F.col, ("topic", "partition", "offset", "branch"))).alias("name"))
    files = M.with_paths(M.media_rows(routed)).select(
        *ROW_KEY, F.lit("file").alias("kind"), P.store_location("path", P.file_name("path")).alias("name"))
    return documents.unionByName(files).distinct()


def with_deletion(left: DataFrame, deleted: DataFrame) -> DataFrame:
    """Add ``gone``: is the row deleted?"""
    keys = deleted.select(*[F.col(k).alias(f"_{k}") for k in ROW_KEY])
    same = (F.col("row_id") == F.col("_row_id")) & F.col("db").eqNullSafe(F.col("_db")) & F.col("table_name").eqNullSafe(
        F.col("_table_name"))
    return left.join(keys, same, "left").select(*ROW_KEY, "kind", "name", F.col("_row_id").isNotNull().alias("gone"))


def traces(left: DataFrame, index_docs: DataFrame, store_files: DataFrame) -> DataFrame:
    """Documents and files that still hold a deleted row's content.

    A file that an insert of no deleted row names as well is still needed.
    """
    documents = left.where((F.col("kind") == "document") & F.col("gone")).join(
        index_docs.select("index_name", F.col("doc_id").alias("name")).distinct(), "name")
    files = left.where(F.col("kind") == "file")
    unneeded = files.groupBy("name").agg(F.bool_and("gone").alias("unneeded")).where("unneeded").select("name").join(
        store_files.select(F.col("location").alias("name")), "name", "left_semi")
    held = files.join(unneeded, "name").withColumn("index_name", F.lit(None).cast("string"))
    columns = [*ROW_KEY, "kind", "index_name", "name"]
    return documents.select(*columns).unionByName(held.select(*columns))
