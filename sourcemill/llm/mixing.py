"""Mixing sources to target weights, in DataFrame functions only.

Every source gets a target number of words by its weight, at most a fixed number of times what it holds. Its documents
lie in blocks. The blocks are drawn in a random order, again from the start where the target exceeds the source, and the
last one only as far as the target goes.

How many blocks of each source go to which output shard is settled first, by a splitting tree: the quotas of all sources
are split between two halves of the shards by a multivariate hypergeometric draw, and each half again, down to one shard.
Every shard so gets the same number of blocks, of sources as chance would have it, and each quota is met exactly. Within
its shard, each copy of a document has a random place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcemill.llm.common import saved, word_count
from sourcemill.session import shuffle_parallelism

WEIGHTS = (1, 2, 3)  # of the sources in the order of their names, again from the start; NULL comes last
MOST_REPEATS = 3
BLOCK_DOCUMENTS = 1000  # mean documents of all sources in a block number
SHARDS = 16
SEED = 11


def chance(*by: Column | str) -> Column:
    """A number from 0 to below 1 that depends only on the given values."""
    return F.pmod(F.xxhash64(F.lit(SEED), *by), F.lit(1 << 30)) / (1 << 30)


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to (source, source_key, source_size, ...).

    The sources share the sum of all sizes by weight. A source stops at ``MOST_REPEATS`` times its size, and the others
    share the excess by weight, until none is above. So each target is the lesser of that limit and weight * level, where
    the level is what remains after the sources that reach their limit first.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(place - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    limit = F.col("source_size") * MOST_REPEATS
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(limit / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(limit / F.col("weight"), "source_key").rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = sources.withColumn("weight", weight).withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(limit.cast("double"), F.max("level").over(everywhere) * F.col("weight"))
    return levels.withColumn("target", target).drop("weight", "level")


def drawn(count: Column, places: Column, total: Column, *by: Column) -> Column:
    """How many of ``count`` blocks are among ``places`` drawn from ``total`` without replacement."""

    def next_block(taken: Column, i: Column) -> Column:
        return taken + F.when(chance(*by, i) * (total - i + 1) < places - taken, 1).otherwise(0)

    return F.when(count > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(count, F.lit(1))), F.lit(0).cast("long"), next_block)).otherwise(F.lit(0))


def shard_quotas(sources: DataFrame, shards: int) -> DataFrame:
    """(source_key, ends): the running total of each source's blocks over the shards, which ``draws`` sets in all."""
    if shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    node = sources.select(F.sort_array(F.collect_list(F.struct("source_key", F.col("draws").cast("long").alias("n")))).alias("quotas")).withColumn(
        "shard", F.lit(0)
    )
    for level in range(int(math.log2(shards))):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["n"])
        node = node.withColumn("total", total).withColumn("half", F.floor((F.col("total") + F.pmod("shard", F.lit(2))) / 2).cast("long"))
        nothing = F.lit(0).cast("long")
        start = F.struct(
            F.col("half").alias("places"), F.col("total").alias("total"), nothing.alias("last"), F.expr("cast(array() as array<bigint>)").alias("done")
        )

        def split(state: Column, quota: Column) -> Column:
            places = state["places"] - state["last"]
            return F.struct(
                places.alias("places"),
                (state["total"] - quota["n"]).alias("total"),
                drawn(quota["n"], places, state["total"], F.col("depth"), F.col("shard"), quota["source_key"]).alias("last"),
                F.concat(state["done"], F.array(state["last"])).alias("done"),
            )

        both = F.aggregate("quotas", start, split, lambda s: F.concat(s["done"], F.array(s["last"])))
        node = node.withColumn("depth", F.lit(level)).withColumn("left", both).withColumn("left", F.slice("left", 2, F.size("quotas")))
        sides = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.zip_with("quotas", "left", lambda q, n: F.struct(q["source_key"], n.alias("n"))).alias("quotas")),
            F.struct(
                (F.col("shard") * 2 + 1).alias("shard"), F.zip_with("quotas", "left", lambda q, n: F.struct(q["source_key"], (q["n"] - n).alias("n"))).alias("quotas")
            ),
        )
        node = node.select(F.inline(sides))
    running = F.sum("n").over(Window.partitionBy("source_key").orderBy("shard"))
    each = node.select("shard", F.inline("quotas")).withColumn("end", running)
    return each.groupBy("source_key").agg(F.sort_array(F.collect_list("end")).alias("ends"))


def mixed(documents: DataFrame, carried: list[str] | None = None, shards: int = SHARDS, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Each document as ``row``, with all its columns or those in ``carried``, and what the mix takes of it.

    size: its words (NULL text: 0). source_size, target: words that its source has, and should give. taken: words that the
    mix takes, repeats counted; a source's sum is its target to the word. copies: (shard, place) of each copy, the last of
    which is cut where ``taken`` isn't a multiple of ``size``. Repeated rows count as documents of their own.
    Rows are told apart by id and text, so that a NULL or repeated id is like any other.
    """
    blocks_each = max(shards, math.ceil(documents.count() / block_documents))  # a source of one block would lie in one shard
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carried or documents.columns]).alias("row"),
        F.xxhash64("doc_id", "text").alias("doc"),  # ids may be missing or repeat
        F.col("source").alias("source"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text"), F.lit(blocks_each)).alias("block"),
        word_count(F.col("text")).alias("size"),
    )
    blocks = saved(rows.groupBy("source_key", "block").agg(F.sum("size").alias("block_size"), F.first("source").alias("source")))
    sources = blocks.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("block_size").alias("source_size"), F.count("block").alias("blocks"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("goal") / F.col("source_size"))).otherwise(0)
    planned = source_targets(sources).withColumn("goal", F.round("target").cast("long")).withColumn("whole", whole.cast("long"))
    planned = planned.withColumn("rest", F.col("goal") - F.col("whole") * F.col("source_size"))

    order = Window.partitionBy("source_key").orderBy(chance("source_key", "block"), "block")
    start = F.coalesce(F.sum("block_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.select("source_key", "block", "block_size").withColumn("nth", F.row_number().over(order) - 1).withColumn("block_start", start)
    placed = saved(placed.join(planned, "source_key").withColumn("drawn", F.col("whole") + (F.col("block_start") < F.col("rest")).cast("long")))
    quotas = shard_quotas(placed.groupBy("source_key").agg(F.sum("drawn").alias("draws")), shards)
    known = placed.join(quotas, "source_key").select("source_key", "block", "source_size", "target", "whole", "rest", "block_start", "nth", "blocks", "ends")

    inside = Window.partitionBy("source_key", "block").orderBy(chance("doc"), "doc").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("block_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    more = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("at")))
    joined = rows.drop("source").join(known, ["source_key", "block"]).withColumn("at", at).withColumn("more", more)

    def copy(k: Column) -> Column:
        draw = k * F.col("blocks") + F.col("nth")
        return F.struct(F.size(F.filter("ends", lambda end: end <= draw)).alias("shard"), chance("doc", k, F.lit("place")).alias("place"))

    number = F.when(F.col("size") > 0, F.col("whole") + (F.col("more") > 0).cast("long")).otherwise(0)
    copies = F.transform(F.slice(F.array(*[F.lit(k).cast("long") for k in range(MOST_REPEATS + 1)]), F.lit(1), number.cast("int")), copy)
    return joined.select("row", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("more")).alias("taken"), copies.alias("copies"))


def mixed_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mix as documents, each as often as the mix takes it. A document at the end of its source's target stays whole,
    or goes if less than half of it is wanted.

    The rows come shard by shard, and in a shard by their random places, so that neighbours are of sources as chance would
    have it. A shard is cut by place into several partitions where the session has more of them than there are shards.
    """
    number = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mixed(documents, shards=shards).filter("taken > 0").withColumn("copy", F.explode(F.slice("copies", F.lit(1), number)))
    parts = math.ceil(shuffle_parallelism(documents.sparkSession) / shards)
    part = F.col("copy.shard") * parts + F.floor(F.col("copy.place") * parts)
    dealt = taken.select("row", "copy").repartitionById(shards * parts, part.cast("int"))
    return dealt.sortWithinPartitions("copy.place").select("row.*")
