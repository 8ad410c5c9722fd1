"""Sharding a corpus into parts of nearly equal bytes that keep equal texts together.

Documents are ordered by a hash of their text and cut into contiguous shards. The hash range is
divided into a fixed number of slices; a slice is never cut, so equal texts share a shard. A binary
search finds the smallest capacity for which the slices fit into the shards, filling them greedily.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.ranking import with_global_index
from tillsight.llm.common import saved

# Atomic groups: slices of the hash range. The search handles this many sizes, whatever the corpus.
SLICES = 65_536


@dataclass
class ShardPlan:
    """Largest shard in bytes, and for each shard its first slice and first row in hash order."""

    capacity: int
    slices: list[int]
    rows: list[int]

    def shard(self, slice_number: Column) -> Column:
        """Shard of a slice: the number of later shards that have begun."""
        return sum((slice_number >= first).cast("int") for first in self.slices[1:]) + F.lit(0)


def text_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def slice_of(key: Column) -> Column:
    """Slice number of a hash; slices follow the order of the hashes."""
    return (F.shiftright(key, 48) + SLICES // 2).cast("int")


def size_of(text: Column) -> Column:
    """Bytes of a text in UTF-8, plus 1 for its end; a NULL text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _fill(capacity: Column, shards: int, even: bool) -> Column:
    """Cut the ordered groups, opening a shard whenever the next group would exceed the capacity.

    With ``even``, a shard is also closed once it has an even share of what was left when it began.
    """
    def add(a: Column, g: Column) -> Column:
        to_come = F.lit(shards) - F.size(a["slices"])
        enough = F.lit(even) & (to_come > 0) & ((a["load"] + g["bytes"] / 2) * (to_come + 1) > a["left"])
        opened = F.struct(F.concat(a["slices"], F.array(g["slice"])).alias("slices"),
                          F.concat(a["rows"], F.array(a["seen"])).alias("rows"), g["bytes"].alias("load"),
                          (a["left"] - a["load"]).alias("left"), (a["seen"] + g["n"]).alias("seen"))
        grown = F.struct(a["slices"].alias("slices"), a["rows"].alias("rows"), (a["load"] + g["bytes"]).alias("load"),
                         a["left"].alias("left"), (a["seen"] + g["n"]).alias("seen"))
        return F.when((a["load"] > 0) & ((a["load"] + g["bytes"] > capacity) | enough), opened).otherwise(grown)

    zero = F.lit(0).cast("long")
    none = F.struct(F.array(F.lit(0)).alias("slices"), F.array(zero).alias("rows"), zero.alias("load"),
                    F.col("total").alias("left"), zero.alias("seen"))
    return F.aggregate("groups", none, add)


def _search(shards: int) -> Column:
    """Smallest capacity for which greedy filling needs no more than the given shards."""
    def fits(capacity: Column) -> Column:
        none = F.struct(F.lit(1).alias("used"), F.lit(0).cast("long").alias("load"))
        return F.aggregate("loads", none, lambda a, x: F.when(
            a["load"] + x <= capacity, F.struct(a["used"].alias("used"), (a["load"] + x).alias("load")))
            .otherwise(F.struct((a["used"] + 1).alias("used"), x.alias("load"))))["used"] <= shards

    def halve(span: Column, _: Column) -> Column:
        middle = F.shiftright(span["low"] + span["high"], 1)
        return F.when(span["low"] >= span["high"], span).when(
            fits(middle), F.struct(span["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), span["high"].alias("high")))

    even = F.ceil(F.col("total") / shards).cast("long")
    span = F.struct(F.greatest(even, F.col("largest")).alias("low"), (even + F.col("largest")).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), span, halve)["high"]


def plan_shards(groups: DataFrame, shards: int) -> ShardPlan:
    """Minimax contiguous cut of (slice, bytes, n) groups, ordered by slice, into ``shards`` parts.

    No cut has a smaller largest shard. Where the capacity leaves room, shards are closed early to
    stay even, so that one huge group does not leave later shards empty.
    """
    listed = groups.coalesce(1).agg(F.sort_array(F.collect_list(F.struct("slice", "bytes", "n"))).alias("groups"))
    total = F.aggregate("loads", F.lit(0).cast("long"), lambda a, x: a + x)
    found = saved(listed.withColumn("loads", F.transform("groups", lambda g: g["bytes"]))
                  .select("groups", "loads", total.alias("total"), F.array_max("loads").alias("largest")))
    found = saved(found.select("groups", "total", _search(shards).alias("capacity")))
    cuts = found.select("capacity", _fill(F.col("capacity"), shards, True).alias("even"),
                        _fill(F.col("capacity"), shards, False).alias("full")).first()
    if cuts.capacity is None:
        return ShardPlan(0, [0], [0])
    cut = cuts.even if len(cuts.even.slices) <= shards else cuts.full
    return ShardPlan(cuts.capacity, cut.slices, cut.rows)


def _groups(sized: DataFrame) -> DataFrame:
    return sized.groupBy(slice_of(F.col("key")).alias("slice")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))


def shard_rows(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and position of every document.

    Returns doc_id, size, text_crc32 (0 for no text), shard (from 0) and slot, the gapless position
    inside the shard in the order of text hash and doc_id. NULL and empty texts count as equal.
    Other columns are ignored. Fewer texts than shards leave shards empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = saved(docs.select("doc_id", size_of(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
                              text_key().alias("key")).withColumn("tie", F.monotonically_increasing_id()))
    plan = plan_shards(_groups(sized), shards)
    # Rows that agree in hash and doc_id are interchangeable; the tie-break spreads them over tasks.
    order = [F.col("key"), F.col("doc_id").asc_nulls_first(), F.col("tie")]
    first = F.element_at(F.array(*[F.lit(r).cast("long") for r in plan.rows]), F.col("shard") + 1)
    return (with_global_index(sized, order, "row").withColumn("shard", plan.shard(slice_of(F.col("key"))))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - first).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The documents with their ``shard``; a column of that name is replaced."""
    plan = plan_shards(_groups(docs.select(size_of(F.col("text")).alias("size"), text_key().alias("key"))), shards)
    return docs.withColumn("shard", plan.shard(slice_of(text_key())))
