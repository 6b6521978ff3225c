"""Health of the landed feed: offsets, lateness, lag, retries, row state.

Per-partition orderings (lateness, lag) are computed over offset *buckets*:
a topic partition can hold a large share of all rows, so no step sorts a
whole partition in one task.  Buckets are summarized first, then each bucket
is processed on its own with the summary of the buckets before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions import json as J
from docferry.functions.text import utf8_text

HOUR_US = 3_600_000_000
DEFAULT_BUCKET = 1 << 16
LONG_MIN = -(1 << 63)
#: How a broker source names the earliest record of a partition.
EARLIEST = -2


def partition_offset_summary(landed: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, landed copies, ranges.

    Grouping by the full identity first collapses copies with a skew-free
    shuffle; the per-partition step then aggregates partials.
    """
    per_offset = landed.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    return per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("n") - 1).cast("long").alias("landed_copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"))


def late_records(records: DataFrame, threshold_us: int = HOUR_US,
                 bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Records more than ``threshold_us`` older than an earlier offset's time.

    prior_max is the largest timestamp at a smaller offset in the same topic
    partition: the max over earlier buckets (a window over bucket summaries)
    combined with a running max inside the record's own bucket.
    """
    r = records.select("topic", "partition", "offset", "timestamp",
                       F.floor(F.col("offset") / bucket).alias("b"))
    summary = r.groupBy("topic", "partition", "b").agg(F.max("timestamp").alias("bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("b").rowsBetween(
        Window.unboundedPreceding, -1)
    before = summary.select("topic", "partition", "b", F.max("bmax").over(earlier).alias("before"))
    inside = Window.partitionBy("topic", "partition", "b").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    running = r.select("*", F.max("timestamp").over(inside).alias("within"))
    joined = running.join(before, ["topic", "partition", "b"], "left")
    prior = F.greatest(F.col("within"), F.col("before"))
    lateness = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    out = joined.select("topic", "partition", "offset", "timestamp",
                        prior.alias("prior_max"), lateness.alias("lateness_us"))
    return out.where(F.col("lateness_us") > threshold_us)


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition); ties go to the larger offset."""
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "offset")).alias("m"))
    return latest.select("group_id", "topic", "partition",
                         F.col("m.offset").alias("committed_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """How many records each group has yet to read on each committed partition.

    Records at or above the committed offset are counted from per-bucket
    counts for whole buckets above it, plus an exact count inside the one
    bucket that holds it, so no record is joined to every commit.
    """
    latest = latest_commits(commits).select("*", F.floor(F.col("committed_offset") / bucket).alias("cb"))
    r = records.select("topic", "partition", "offset", F.floor(F.col("offset") / bucket).alias("b"))
    ends = r.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    hist = r.groupBy("topic", "partition", "b").agg(F.count(F.lit(1)).alias("n"))
    keys = ["group_id", "topic", "partition"]
    above = (latest.join(hist, ["topic", "partition"])
             .where(F.col("b") > F.col("cb"))
             .groupBy(*keys).agg(F.sum("n").alias("above")))
    edge = (latest.join(r, (latest["topic"] == r["topic"]) & (latest["partition"] == r["partition"])
                        & (latest["cb"] == r["b"]))
            .where(r["offset"] >= latest["committed_offset"])
            .groupBy(latest["group_id"], latest["topic"], latest["partition"])
            .agg(F.count(F.lit(1)).alias("edge")))
    out = (latest.join(ends, ["topic", "partition"], "left")
           .join(above, keys, "left").join(edge, keys, "left"))
    return out.select(*keys, "committed_offset", "end_offset",
                      (F.coalesce("above", F.lit(0)) + F.coalesce("edge", F.lit(0))).cast("long")
                      .alias("lag_records"))


def producer_retry_duplicates(records: DataFrame) -> DataFrame:
    """Messages sent again (same topic, partition, key and value) at later offsets.

    A 64-bit hash of key and value finds candidate groups first, so only
    candidates' bytes are shuffled for the exact grouping.
    """
    msgs = records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "key", "value",
        F.xxhash64(F.coalesce(F.col("key"), F.lit(b"")), F.col("key").isNull(), F.col("value")).alias("h"))
    candidates = (msgs.groupBy("topic", "partition", "h").agg(F.count(F.lit(1)).alias("c"))
                  .where(F.col("c") >= 2).select("topic", "partition", "h"))
    rows = msgs.join(candidates, ["topic", "partition", "h"], "left_semi")
    groups = rows.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("offset")).alias("offsets"))
    return groups.where(F.col("copies") >= 2).select(
        "topic", "partition", utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"), "first_offset", "copies", "offsets")


def row_images(parsed: DataFrame) -> DataFrame:
    """Changes to upstream rows found in parsed envelopes (no unwrapping).

    Inserts, snapshot reads and updates carry their after image; deletes are
    identified by their before image.  The row id must be a JSON integer.
    Columns: db, table_name, row_id, op, image, the ordering key, and
    value_text where given.
    """
    kept = [c for c in ("value_text",) if c in parsed.columns]
    v = F.col("_v")
    op = F.try_variant_get(J.field(v, "$.op"), "$", "string")
    op_is_text = F.schema_of_variant(J.field(v, "$.op")) == "STRING"
    after = J.field(v, "$.after")
    after_map = F.coalesce(J.as_map(after), F.when(
        F.schema_of_variant(after) == "STRING",
        J.parse_whole_object(F.try_variant_get(after, "$", "string"))))
    before_map = J.as_map(J.field(v, "$.before"))
    image = (F.when(op_is_text & op.isin("c", "r", "u"), after_map)
             .when(op_is_text & (op == "d"), before_map))
    staged = parsed.where(v.isNotNull()).select(
        "topic", "partition", "offset", *kept, v.alias("v"), op.alias("op"), image.alias("image"))
    row_id = F.col("image")["id"]
    return staged.where(F.col("image").isNotNull() & (F.schema_of_variant(row_id) == "BIGINT")).select(
        F.try_variant_get(F.col("v"), "$.source.db", "string").alias("db"),
        F.try_variant_get(F.col("v"), "$.source.table", "string").alias("table_name"),
        F.try_variant_get(row_id, "$", "bigint").alias("row_id"),
        "op", "image", *kept,
        F.struct(F.coalesce(F.try_variant_get(F.col("v"), "$.ts_ms", "bigint"), F.lit(LONG_MIN)).alias("ts"),
                 "topic", "partition", "offset").alias("order"))


def row_changes(parsed: DataFrame) -> DataFrame:
    """``row_images`` with the after image as JSON text, null for a delete."""
    return row_images(parsed).select(
        *ROW_KEY, "op", F.when(F.col("op") != "d", J.to_json_text(F.col("image"))).alias("doc"), "order")


ROW_KEY = ["db", "table_name", "row_id"]


def fold_changes(changes: DataFrame) -> DataFrame:
    """Per upstream row: the last change (by ordering key) and the count.

    ``max(struct)`` aggregates partially on each task, so a hot row does not
    gather its history in one place.
    """
    return changes.groupBy(*ROW_KEY).agg(
        F.max(F.struct("order", "op", "doc")).alias("last"),
        F.count(F.lit(1)).alias("changes"))


def offset_bits(records: DataFrame) -> DataFrame:
    """Which offsets there are, as one bitmap for every 64 in a row."""
    bit = F.pmod("offset", F.lit(64)).cast("int")
    return records.select("topic", "partition", F.floor(F.col("offset") / 64).alias("word"), F.expr("1L").alias("one"),
                          bit.alias("bit")).groupBy("topic", "partition", "word").agg(
        F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))


def unapplied(changes: DataFrame, merged: DataFrame) -> DataFrame:
    """Changes whose offset is not in ``merged`` (rows of ``offset_bits``)."""
    known = merged.groupBy("topic", "partition", "word").agg(F.bit_or("bits").alias("bits")).select(
        F.struct("topic", "partition", "word").alias("known"), "bits")
    own = F.struct("order.topic", "order.partition", F.floor(F.col("order.offset") / 64).alias("word"))
    bit = F.pmod(F.col("order.offset"), F.lit(64)).cast("int")
    return changes.withColumn("own", own).withColumn("bit", bit).join(known, F.col("own") == F.col("known"), "left").where(
        F.expr("bits IS NULL OR getbit(bits, bit) = 0")).drop("own", "bit", "known", "bits")


def merge_row_state(state: DataFrame | None, folded: DataFrame) -> DataFrame:
    """Merge folded changes into an existing state table keyed by row.

    A row's newer change wins; change counts add up.  Deleted rows stay in
    the state (last op d) so that a later merge can still order against them.
    """
    if state is None:
        return folded
    s = state.select(*[F.col(k).alias(f"s_{k}") for k in ROW_KEY], F.col("last").alias("s_last"),
                     F.col("changes").alias("s_changes"))
    same = [F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in ROW_KEY]
    j = s.join(folded, same[0] & same[1] & same[2], "full").select(
        # The row id is never null, so it tells which side has the row.
        *[F.when(F.col("row_id").isNull(), F.col(f"s_{k}")).otherwise(F.col(k)).alias(k) for k in ROW_KEY],
        "last", "changes", "s_last", "s_changes")
    newer = F.when(F.col("last").isNull(), F.col("s_last")).when(
        F.col("s_last").isNull(), F.col("last")).otherwise(F.greatest("s_last", "last"))
    return j.select(*ROW_KEY, newer.alias("last"),
                    (F.coalesce("s_changes", F.lit(0)) + F.coalesce("changes", F.lit(0))).alias("changes"))


def live_rows(state: DataFrame) -> DataFrame:
    """Rows whose last change is not a delete, in the published shape."""
    return state.where(F.col("last.op") != "d").select(
        *ROW_KEY, F.col("last.op").alias("last_op"), F.col("last.doc").alias("doc"), "changes")


def start_positions(landed: DataFrame, commits: DataFrame) -> DataFrame:
    """Where each consumer group would go on, as a broker source's option.

    Every group lists all partitions; -2 stands for the earliest record.
    """
    topics = landed.select("topic", "partition").union(commits.select("topic", "partition")).distinct().groupBy(
        "topic").agg(F.collect_list("partition").alias("partitions"))
    # One row, as long as the list of partitions that the broker keeps itself.
    everywhere = topics.agg(F.collect_list(F.struct("topic", "partitions")).alias("topics"))
    def place(topic, partition):
        return F.concat_ws(":", partition.cast("string"), topic)

    groups = latest_commits(commits).groupBy("group_id").agg(
        F.map_from_entries(F.collect_list(F.struct(place(F.col("topic"), F.col("partition")), "committed_offset"))).alias("offsets"))

    def positions(t):
        return F.struct(t["topic"], F.map_from_entries(F.transform(t["partitions"], lambda p: F.struct(
            p.cast("string"), F.coalesce(F.try_element_at("offsets", place(t["topic"], p)), F.lit(EARLIEST))))))

    return groups.join(F.broadcast(everywhere)).select(
        "group_id", F.to_json(F.map_from_entries(F.transform("topics", positions))).alias("starting_offsets"))


def top_changed_rows(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the most changes, ranked 1..n (a top-k report)."""
    counts = changes.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.desc("changes"), "db", "table_name", "row_id").limit(n)
    ranked = top.select("*", F.row_number().over(
        Window.orderBy(F.desc("changes"), "db", "table_name", "row_id")).alias("rank"))
    return ranked.select(F.col("rank").cast("int"), *ROW_KEY, "changes")


# Reference SQL (DuckDB dialect, tables registered under their names) that
# states the same results directly; tests compare the operators with it.

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, partition,
       count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS landed_copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM cdc_records
GROUP BY topic, partition
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM cdc_records),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM r)
SELECT topic, partition, "offset", "timestamp", prior_max,
       epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM w
WHERE epoch_us(prior_max) - epoch_us("timestamp") > 3600000000
"""

CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset" FROM cdc_records),
c AS (
  SELECT group_id, topic, partition, "offset" AS committed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                     ORDER BY committed_at DESC, "offset" DESC) AS rn
        FROM committed_offsets)
  WHERE rn = 1)
SELECT c.group_id, c.topic, c.partition, c.committed_offset,
       (SELECT max(r."offset") + 1 FROM r
        WHERE r.topic = c.topic AND r.partition = c.partition) AS end_offset,
       (SELECT count(*) FROM r WHERE r.topic = c.topic AND r.partition = c.partition
                                 AND r."offset" >= c.committed_offset) AS lag_records
FROM c
"""

TOPIC_SOURCE_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp", "timestampType"
FROM cdc_records
WHERE topic = 'cdc.cms.articles'
"""
