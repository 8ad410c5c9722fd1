"""Shared cleaning steps: one row per transaction, each customer's current segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import utc_date


# Narrow rows that a task groups or sorts at once.
TASK_ROWS = 1_000_000


def spread(df: DataFrame, column: str | list[str], rows: int = 0) -> DataFrame:
    """Deal rows out by ``column``, or several, to all of the session's shuffle partitions.

    Adaptive execution otherwise merges partitions up to a size in compressed bytes. Of narrow rows such
    as purchases that is millions, and a task that groups or sorts them needs a multiple of it in memory.
    Given the number of ``rows``, partitions are added so that each holds about ``TASK_ROWS`` at most.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // TASK_ROWS)), column)


def distinct_transactions(transactions: DataFrame, columns: list[str] | None = None, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per transactionid.

    Rows loaded twice are identical copies, so any copy stands for the transaction. The
    deduplication hashes on transactionid, which is never skewed, and combines map-side.
    Callers filter and project first so that only the needed columns are shuffled.

    Copies are also alike in the columns ``dealt_by``. If the rows are already dealt out by these,
    copies lie together and no row is moved.
    """
    df = transactions.select(*columns) if columns else transactions
    return df.dropDuplicates(["transactionid", *dealt_by])


def purchases(transactions: DataFrame, columns: list[str], dealt_by: Sequence[str] = ()) -> DataFrame:
    """Distinct transactions with the UTC purchase date in ``purchasedate``.

    ``columns`` lists the source columns to keep besides transactionid; for ``dealt_by`` see
    ``distinct_transactions``.
    """
    cols = ["transactionid"] + [c for c in columns if c != "transactionid"]
    df = distinct_transactions(transactions, cols, dealt_by)
    if "transactiondate" in cols:
        df = df.withColumn("purchasedate", utc_date("transactiondate"))
    return df


def current_segments(segmentation: DataFrame) -> DataFrame:
    """Each customer's current segmentation row: latest segmentationdate, then highest id.

    A max over a struct is a partial aggregate, so the reduction combines map-side and a
    customer with many rows never gathers them in one place.
    """
    latest = segmentation.groupBy("customerid").agg(
        F.max(F.struct("segmentationdate", "segmentationid", "clusterid", "segmentlabel")).alias("_s"))
    return latest.select(
        "customerid",
        F.col("_s.segmentationid").alias("segmentationid"),
        F.col("_s.clusterid").alias("clusterid"),
        F.col("_s.segmentlabel").alias("segmentlabel"),
        F.col("_s.segmentationdate").alias("segmentationdate"),
    )

