"""Picking whole rows of a table by key, whatever other columns it has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_of(docs: DataFrame) -> Column:
    """The document text; a null text counts as empty."""
    return F.coalesce(docs["text"], F.lit(""))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text when rows are matched."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose (doc_id, text) is in ``kept``, one for each.

    ``kept`` has the columns doc_id and text_key.  The row travels as one
    struct, so that no column of ``docs`` can clash with the keys.
    """
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                         docs["doc_id"].alias("id"), text_key(text_of(docs)).alias("key"))
    wanted = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    found = packed.join(wanted, packed["id"].eqNullSafe(wanted["kept_id"])
                        & (packed["key"] == wanted["kept_key"]), "left_semi")
    repeat = F.row_number().over(Window.partitionBy("id", "key").orderBy("id"))
    return found.withColumn("repeat", repeat).where("repeat = 1").select("row.*")
