"""The landed topic feed: one row per delivered message, Kafka's columns.

A landing table can hold the same message more than once (a whole row landed
twice).  Copies share topic, partition and offset, so ``records`` keeps one
row per identity; producer retries carry new offsets and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docferry.functions.text import utf8_text

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

IDENTITY = ["topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages exactly as stored, with the message record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, "cdc_records"))


def records(landed: DataFrame) -> DataFrame:
    """One row per message identity (topic, partition, offset).

    Landed copies are identical, so any one is kept.  The shuffle is keyed by
    the full identity, which spreads even a hot upstream row evenly.
    """
    return landed.dropDuplicates(IDENTITY)


def topic_records(landed: DataFrame, topic: str) -> DataFrame:
    """Records of one named topic (the name is used whole, never split)."""
    return landed.where(F.col("topic") == F.lit(topic))


def pattern_records(landed: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern``."""
    anchored = f"^(?:{pattern})$"
    return landed.where(F.col("topic").rlike(anchored))


def decode_values(recs: DataFrame) -> DataFrame:
    """Message key and value as text, before any parsing."""
    return recs.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )


def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated records of the landing table under ``tables_dir``."""
    return records(read_landing(spark, tables_dir))
