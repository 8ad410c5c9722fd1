"""Mixing sources to target weights.

Every source gets a target number of words. Sources below their target repeat documents, sources
above it leave some out. The mixture is dealt to output shards in blocks: a splitting tree halves
the shards again and again and draws, at each node, how many blocks of every source go left, as a
multivariate hypergeometric draw without replacement does. Each source then hands its permuted
blocks out in that order, so no block is used twice and every shard has the mixture's proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import count_words, join_lookup, saved

# Two histogram levels of 4,096 cells resolve a source's cut to 1 in 16 million of its words.
CELLS = 4096


def draw_key(seed: int) -> Column:
    """Position of a document in its source's random permutation, from 0 to CELLS squared - 1."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(CELLS * CELLS))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, NULL last, take the weights in turn and share the total size
    by weight. A target stops at ``max_repeats`` times its source; what is left over goes to the
    others by weight. Filling sources in order of cap per weight, the common level of the
    unfilled ones is the largest that any prefix of filled sources leaves.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    filled = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    open_words = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("fill", F.col("cap") / F.col("weight"))
            .withColumn("level", open_words / open_weight)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal whole blocks of (source, blocks) to shards; returns (source, dealt: shard of each block).

    At each level a node's blocks are put in random order and its left half of shards takes as
    many as it has room for, so the counts per source follow the multivariate hypergeometric
    law. The table has one row per block, a number fixed by the shard and block parameters.
    """
    total = F.sum("blocks").over(Window.partitionBy())
    nodes = (quotas.coalesce(1).withColumn("total", total).where("blocks > 0")
             .withColumn("low", F.lit(0)).withColumn("high", F.lit(shards)))
    while shards > 1:
        shards = (shards + 1) // 2
        middle = F.floor((F.col("low") + F.col("high") + 1) / 2)
        room = (F.floor(F.col("total") * F.col("middle") / F.col("shards"))
                - F.floor(F.col("total") * F.col("low") / F.col("shards")))
        order = Window.partitionBy("low").orderBy(F.xxhash64(F.lit(seed), "low", "high", "source", "block"), "source", "block")
        nodes = (nodes.withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks").cast("int"))))
                 .withColumn("shards", F.max("high").over(Window.partitionBy()))
                 .withColumn("middle", middle).withColumn("left", F.row_number().over(order) <= room)
                 .withColumn("low", F.when(F.col("left"), F.col("low")).otherwise(F.col("middle")))
                 .withColumn("high", F.when(F.col("left"), F.col("middle")).otherwise(F.col("high")))
                 .groupBy("source", "total", "low", "high").agg(F.count("*").alias("blocks")))
    dealt = F.sort_array(F.collect_list(F.struct("low", "blocks")))
    return nodes.groupBy("source").agg(
        F.flatten(F.transform(dealt, lambda x: F.array_repeat(x["low"].cast("int"), x["blocks"].cast("int")))).alias("dealt"))


def plan_mixture(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, shards: int = 16,
                 blocks_per_shard: int = 64, seed: int = 1) -> DataFrame:
    """One row per source: size, target, whole repeats, the cut of the last partial repeat, blocks.

    ``sized`` has source, size and the permutation position ``draw`` of every document. The cut
    is found from per-cell word sums, first over coarse cells, then inside the cell that holds it.
    """
    coarse = F.floor(F.col("draw") / CELLS)
    cells = saved(sized.groupBy("source", coarse.alias("cell")).agg(F.sum("size").alias("words")))
    sources = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = saved(sources.withColumn("repeats", repeats)
                    .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size")))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("cell")) - F.col("words")

    def until_rest(parts: DataFrame) -> DataFrame:
        named = sources.select(F.col("source").alias("of"), "rest")
        return parts.withColumn("before", before).join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    edge = (until_rest(cells).where("before <= rest and rest < before + words")
            .select(F.col("source").alias("of"), F.col("cell").alias("edge"), F.col("before").alias("taken_before")))
    inside = (join_lookup(sized, edge, F.col("source").eqNullSafe(F.col("of")) & (coarse == F.col("edge")))
              .groupBy("source", "taken_before", F.col("draw").alias("cell")).agg(F.sum("size").alias("words")))
    cut = (until_rest(inside).where("taken_before + before + words / 2 <= rest")
           .groupBy(F.col("source").alias("of")).agg((F.max("cell") + 1).alias("cut")))
    start = edge.select(F.col("of").alias("at"), (F.col("edge") * CELLS).alias("start"))
    sources = (sources.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
               .join(start, F.col("source").eqNullSafe(F.col("at")), "left")
               .withColumn("cut", F.coalesce("cut", "start", F.lit(0))))
    block = F.sum("target").over(Window.partitionBy()) / (shards * blocks_per_shard)
    quotas = saved(sources.select("source", F.when(F.col("target") > 0, F.greatest(F.lit(1), F.round(F.col("target") / block)))
                                  .otherwise(0).cast("long").alias("blocks")))
    dealt = split_quotas(quotas, shards, seed).withColumnRenamed("source", "to")
    return saved(sources.join(dealt, F.col("source").eqNullSafe(F.col("to")), "left")
                 .select(F.col("source").alias("mix_source"), "source_size", "target", "repeats", "cut", "dealt"))


def copies() -> Column:
    """How often the mixture takes a document, given its source's plan."""
    return (F.col("repeats") + (F.col("draw") < F.col("cut")).cast("long")).cast("long")


def place_in_source(copy: Column) -> Column:
    """Position of one copy of a document in the random order in which its source fills its blocks."""
    return F.pmod(F.xxhash64("draw", copy), F.lit(CELLS * CELLS))


def dealt_shard(place: Column) -> Column:
    """Shard that the splitting tree dealt the block at this position to."""
    return F.get("dealt", F.floor(place * F.size("dealt") / (CELLS * CELLS)).cast("int"))


def mixture_counts(docs: DataFrame, seed: int = 1, **plan) -> DataFrame:
    """Words that the mixture takes from every document, and where they go.

    Returns doc_id, source, size, source_size, target (the source's), copies, taken, and shards:
    the output shard of each copy, as ``mix_sources`` places them. A text
    without words has size 0 and takes 0. Rows that agree in doc_id and text are taken alike.
    An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    sized = saved(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), draw_key(seed).alias("draw")))
    mixed = join_lookup(sized, plan_mixture(sized, seed=seed, **plan), F.col("source").eqNullSafe(F.col("mix_source")))
    taken = F.when(copies() > 0, F.sequence(F.lit(1), copies().cast("int"))).otherwise(F.array().cast("array<int>"))
    shards = F.transform(taken, lambda copy: dealt_shard(place_in_source(copy)))
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies().alias("copies"),
                        (copies() * F.col("size")).alias("taken"), shards.alias("shards"))


def mix_sources(docs: DataFrame, seed: int = 1, **plan) -> DataFrame:
    """The mixed corpus: documents as often as the mixture takes them, shuffled within shards.

    Keeps the columns of ``docs``, whatever their names; repeated documents are repeated rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, "source", draw_key(seed).alias("draw"))
    sized = saved(docs.select("source", count_words(F.col("text")).alias("size"), draw_key(seed).alias("draw")))
    mixed = join_lookup(keyed, plan_mixture(sized, seed=seed, **plan), F.col("source").eqNullSafe(F.col("mix_source")))
    place = place_in_source(F.col("copy"))
    return (mixed.where(copies() > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies().cast("int"))))
            .select("row", dealt_shard(place).alias("shard"), place.alias("place"))
            .repartition("shard", F.col("place") % 64)
            .sortWithinPartitions("shard", "place").select("row.*"))
