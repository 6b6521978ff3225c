"""Mixing sources to target weights, spread evenly over output shards.

Documents are hashed into blocks, so that a block is a random part of its
source.  A source that must give more words than it has gives all its blocks
several times; for the rest it gives blocks in random order.  How many blocks
of each source an output shard gets is drawn from a multivariate
hypergeometric distribution by halving the set of shards again and again: the
counts add up exactly, and each shard is a fair sample of the mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from docferry.llm.rows import text_of
from docferry.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
#: Blocks over all sources.  The plan has a row for each block, so this bounds
#: what is sent to every executor.
BLOCKS = 1 << 15
#: Documents that a block should have at least, so that some of them fit what
#: a source still has to give.
BLOCK_ROWS = 256


@dataclass
class Share:
    source: str | None
    words: int
    target: float


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
              most_repeats: int = MOST_REPEATS) -> list[Share]:
    """Words that each source should give, in the order of source names.

    The weights repeat over the sources by code point order, null last.  The
    total is the size of all sources.  None gives more than ``most_repeats``
    times its size; what it can't give goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), list(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > most_repeats * sizes[s]]
        if not full:
            target |= {s: weight[s] * unit for s in free}
            break
        for s in full:
            target[s] = float(most_repeats * sizes[s])
            left -= target[s]
        free = [s for s in free if s not in full]
    return [Share(s, sizes[s], target[s]) for s in order]


def split_quotas(quotas: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: an array of shards by sources.

    Every column adds up to its quota, and the shards' totals differ by less
    than the depth of the tree.
    """
    if shards == 1 or not quotas:
        return np.array([quotas] * shards, dtype=np.int64).reshape(shards, len(quotas))
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, sum(quotas) * left // shards, method="marginals")
    return np.concatenate([split_quotas(list(drawn), left, rng),
                           split_quotas(list(np.array(quotas) - drawn), shards - left, rng)])


def sized(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` as struct ``row``, with its source, size in words and ticket.

    The ticket is a random number that depends only on the row's content.
    """
    text = text_of(docs)
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       docs["source"].alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), docs["doc_id"], text).alias("ticket"))


def _block(blocks: int) -> Column:
    return F.pmod("ticket", F.lit(blocks)).cast("int")


def mix(rows: DataFrame, shards: int, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
        most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add to each row of ``sized`` the places that it takes in the mix.

    ``rows`` is read several times: store it first, unless it is cheap to make
    from a stored table.  Adds source_size,
    target (words its source should give) and places: an array of output
    shards, one entry each time the document is used, empty if it isn't.  Rows
    with the same content get the same places.  An empty table, and a table
    without words, give no places.  Runs with equal seeds agree.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "mixing")
    sources = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    shares = share_out({r["source"]: r["words"] for r in sources}, weights, most_repeats)
    fitting = min(BLOCKS, sum(r["n"] for r in sources) // BLOCK_ROWS)
    blocks = max(1, fitting // max(1, len(shares)))
    plan = spark.createDataFrame(
        [(s.source, s.words, s.target, int(s.target // s.words) if s.words else 0) for s in shares],
        "source string, source_size long, target double, rounds int")
    plan = plan.withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))

    in_order = Window.partitionBy("source").orderBy("block")
    filled = (rows.groupBy("source", _block(blocks).alias("block")).agg(F.sum("size").alias("words"))
              .withColumn("end", F.sum("words").over(in_order))
              .join(F.broadcast(plan.select(F.col("source").alias("s"), "rounds", "rest")),
                    F.col("source").eqNullSafe(F.col("s")))
              .withColumn("start", F.col("end") - F.col("words")).where("rounds > 0 or start < rest"))
    # The last block of a source is cut at the ticket where its words would
    # exceed the target, passing over documents that are longer than all that is
    # missing; one more, of a size that fits best, follows.
    last = filled.where("start < rest and end > rest").select("s", F.col("block").alias("b"), F.expr("rest - start as room"))
    theirs = rows.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("s"))).where(_block(blocks) >= F.col("b"))
    inside = Window.partitionBy("source").orderBy("ticket")
    cut = scratch.store(theirs.where((_block(blocks) == F.col("b")) & F.expr("size <= room")).withColumn("sum", F.sum("size").over(inside))
                        .where("sum <= room").groupBy("source")
                        .agg(F.max("ticket").alias("cut"), F.max("sum").alias("sum"), F.max("room").alias("most")), "cuts")
    spare = (theirs.join(F.broadcast(cut.select(F.col("source").alias("c"), "cut", "sum")), F.col("source").eqNullSafe(F.col("c")), "left")
             .withColumn("missing", F.expr("room - coalesce(sum, 0)"))
             .where((_block(blocks) > F.col("b")) | F.col("cut").isNull() | (F.col("ticket") > F.col("cut"))
                    | (F.col("size") > F.col("room")))
             .where("abs(missing - size) < missing").groupBy("source")
             .agg(F.min_by("ticket", F.struct(F.expr("abs(missing - size)"), "ticket")).alias("ticket"))
             .select("source", _block(blocks).alias("block"), F.col("ticket").alias("low"), F.col("ticket").alias("high"),
                     F.lit(None).cast("double").alias("most")))
    partial = F.expr("start < rest and end > rest")
    whole = F.explode(F.expr("sequence(1, rounds + if(start < rest, 1, 0))"))
    draws = (filled.join(F.broadcast(cut.select(F.col("source").alias("c"), "cut", "most")), F.col("source").eqNullSafe(F.col("c")), "left")
             .select("source", "block", whole.alias("round"), "rounds", partial.alias("partial"), "cut", "most")
             .where("round <= rounds or not partial or cut is not null")
             .select("source", "block", "round", F.lit(None).cast("long").alias("low"),
                     F.expr("if(partial and round > rounds, cut, null)").alias("high"),
                     F.expr("if(partial and round > rounds, most, null)").alias("most"))
             .unionByName(spare.withColumn("round", F.lit(0))))
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block", "round"), "block", "round")
    draws = scratch.store(draws.withColumn("turn", F.row_number().over(shuffled)), "draws")

    quotas = {r["source"]: r["n"] for r in draws.groupBy("source").agg(F.count("*").alias("n")).collect()}
    names = [s.source for s in shares if s.source in quotas]
    counts = split_quotas([quotas[s] for s in names], shards, np.random.default_rng(seed))
    ends = counts.cumsum(axis=0)
    bounds = spark.createDataFrame([(s, ends[:, i].tolist()) for i, s in enumerate(names)],
                                   "source string, ends array<long>")
    placed = (draws.join(F.broadcast(bounds.withColumnRenamed("source", "b")), F.col("source").eqNullSafe(F.col("b")))
              .withColumn("shard", F.expr("size(filter(ends, e -> e < turn))"))
              .groupBy("source", "block")
              .agg(F.collect_list(F.struct("shard", "low", "high", "most")).alias("draws"))
              .select(F.col("source").alias("p"), F.col("block").alias("b"), "draws"))
    if len(shares) <= BLOCKS:
        placed = F.broadcast(placed)
    at = F.col("source").eqNullSafe(F.col("p")) & (_block(blocks) == F.col("b"))
    used = F.expr("transform(filter(draws, d -> (d.low is null or ticket >= d.low) and "
                  "(d.high is null or ticket <= d.high) and (d.most is null or size <= d.most)), "
                  "d -> d.shard)")
    return (rows.join(placed, at, "left")
            .join(F.broadcast(plan.select(F.col("source").alias("s"), "source_size", "target")),
                  F.col("source").eqNullSafe(F.col("s")))
            .select(*rows.columns, "source_size", "target",
                    F.coalesce(used, F.array().cast("array<int>")).alias("places")))


def write_order(mixed: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The original rows in shards, in random order within each shard."""
    return (mixed.select("row", "ticket", F.posexplode("places").alias("use", "shard"))
            .repartitionById(shards, "shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 1), "ticket", "use"))
            .select("row.*"))
