"""Exact positions, tiles and running totals over a global order, without one-task windows.

A window with no PARTITION BY (``ntile().over(Window.orderBy(...))``) or a window over a
hot group puts every row through a single task. Here the rows are range-partitioned on the
full sort key instead, so a frequent value is split across partitions; each row gets its
position inside its partition, and the small table of per-partition counts (one row per
partition) supplies the offsets. The sorted rows are checkpointed first because range
boundaries are sampled and must not change between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import ensure_checkpoint_dir

_ROW = "_rowid"
_PART = "_part"
_LOCAL = "_local"


def sorted_partitions(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order`` and materialise it in the checkpoint folder.

    ``num_partitions`` fixes the number of ranges; by default Spark picks it.

    Adds ``_part`` (partition number, in sort order) and ``_local`` (0-based position inside
    the partition). ``order`` must be a total order: end it with a unique key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without an explicit count, adaptive execution sizes the range partitions from the data;
    # merged partitions hold adjacent ranges, so partition order is still sort order.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ordered = (ranged
               .sortWithinPartitions(*order)
               .withColumn(_ROW, F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col(_ROW), 33)
    return (ordered.withColumn(_PART, part.cast("int"))
            .withColumn(_LOCAL, F.col(_ROW) - F.shiftleft(part, 33))
            .drop(_ROW))


def with_global_index(df: DataFrame, order: list[Column], index_col: str = "_index",
                      total_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    Optionally adds the total row count as ``total_col``. The only data moved besides the
    range shuffle is one count per partition, broadcast back.
    """
    ranked = sorted_partitions(df, order, num_partitions)
    counts = ranked.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    every = Window.orderBy(_PART)
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_n").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    out = ranked.join(F.broadcast(offsets), _PART).withColumn(index_col, F.col("_offset") + F.col(_LOCAL))
    out = out.drop(_PART, _LOCAL, "_offset")
    if total_col:
        return out.withColumnRenamed("_total", total_col)
    return out.drop("_total")


def tile_of(index: Column, total: Column, tiles: int) -> Column:
    """Tile number (1..tiles) of a 0-based position among ``total`` rows, as SQL NTILE does.

    Tile sizes differ by at most one and the larger tiles come first.
    """
    q = (total - total % tiles) / tiles
    q = q.cast("long")
    r = (total % tiles).cast("long")
    big = r * (q + 1)
    in_big = ((index - index % (q + 1)) / (q + 1)).cast("long") + 1
    rest = index - big
    q_nz = F.nullif(q, F.lit(0).cast("long"))
    in_small = r + ((rest - rest % q_nz) / q_nz).cast("long") + 1
    return F.when(index < big, in_big).otherwise(in_small).cast("int")


def exact_ntile(df: DataFrame, order: list[Column], tiles: int, out_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = NTILE(tiles) over the total order ``order``, computed in parallel."""
    indexed = with_global_index(df, order, "_index", "_count", num_partitions)
    return indexed.withColumn(out_col, tile_of(F.col("_index"), F.col("_count"), tiles)).drop("_index", "_count")


def running_total(df: DataFrame, group: list[str], order: list[Column], value: str, out_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` within each group along ``order`` (ROWS UNBOUNDED PRECEDING).

    NULL values are skipped; the total stays NULL until the first non-NULL value, as SQL
    SUM does. Rows are range-partitioned on (group, order), so one group may span many
    partitions. Each partition sums its share of every group; a group continues from the
    sums of its earlier partitions. Only groups that cross a partition boundary carry a
    value over, so that table has fewer rows than there are partitions and is broadcast.
    """
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranked = sorted_partitions(df, keys, num_partitions)
    sums = ranked.groupBy(_PART, *group).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {g: f"_carry_key{i}" for i, g in enumerate(group)}
    carry = (sums.select(F.col(_PART).alias("_carry_part"), *[F.col(g).alias(renamed[g]) for g in group],
                         F.sum("_s").over(earlier).alias("_carry"),
                         F.sum("_c").over(earlier).alias("_carried"))
             .where(F.col("_carried") > 0)
             .drop("_carried"))
    within = Window.partitionBy(_PART, *group).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    local = ranked.withColumn("_run", F.sum(value).over(within))
    cond = [F.col(_PART) == F.col("_carry_part")] + [F.col(g).eqNullSafe(F.col(renamed[g])) for g in group]
    joined = local.join(F.broadcast(carry), cond, "left").drop("_carry_part", *renamed.values())
    total = F.when(F.col("_run").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_run"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    return joined.withColumn(out_col, total).drop("_run", "_carry", _PART, _LOCAL)
