"""Recency-frequency-monetary (RFM) scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments
from tillsight.functions.columns import full_name
from tillsight.functions.ranking import exact_ntile


def _top(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    df = df.orderBy(*order)
    return df.limit(limit) if limit is not None else df


def _scored(metrics: DataFrame, tiles: int, higher_is_better: bool) -> DataFrame:
    """Active metrics rows with the three exact tiles and their sum."""
    cid = F.col("customerid").asc()
    scored = exact_ntile(metrics, [F.col("recencyofpurchase").asc_nulls_last(), cid], tiles, "recencyscore")
    scored = exact_ntile(scored, [F.col("purchasefrequency").desc_nulls_last(), cid], tiles, "frequencyscore")
    scored = exact_ntile(scored, [F.col("averagespending").desc_nulls_first(), cid], tiles, "monetaryscore")
    if higher_is_better:
        for c in ("recencyscore", "frequencyscore", "monetaryscore"):
            scored = scored.withColumn(c, (F.lit(tiles + 1) - F.col(c)).cast("int"))
    return scored.withColumn(
        "rfm_score", (F.col("recencyscore") + F.col("frequencyscore") + F.col("monetaryscore")).cast("int"))


def rfm_scores(metrics: DataFrame, customers: DataFrame, segmentation: DataFrame, tiles: int = 3,
               limit: int | None = 50, higher_is_better: bool = False) -> DataFrame:
    """Score active customers 1..tiles on recency, frequency and spending by global tiles.

    Tile 1 is best on each measure (most recent, most orders, highest spending), so the sum
    ``rfm_score`` is lowest for the best customers; rows come highest score first, which
    lists the weakest customers. ``higher_is_better`` reverses the tiles so that the
    highest scores are the best customers. Each tile is an exact NTILE over all active
    customers, computed with range partitioning rather than a single-partition window.
    """
    base = (metrics.where(F.col("purchasefrequency") > 0)
            .join(customers.select("customerid", full_name().alias("fullname")), "customerid")
            .join(current_segments(segmentation).select("customerid", "segmentlabel"), "customerid"))
    scored = _scored(base, tiles, higher_is_better)
    top = _top(scored, [F.col("rfm_score").desc(), F.col("customerid").asc()], limit)
    return top.select("customerid", "fullname", "segmentlabel", "recencyofpurchase", "purchasefrequency",
                      "averagespending", "recencyscore", "frequencyscore", "monetaryscore", "rfm_score")


RFM_SCORES_SQL = """
WITH cs AS (
  SELECT * FROM segmentation_results
  QUALIFY row_number() OVER (PARTITION BY customerid
                             ORDER BY segmentationdate DESC, segmentationid DESC) = 1),
b AS (
  SELECT bm.*, c.firstname || ' ' || c.lastname AS fullname, cs.segmentlabel
  FROM behavioral_metrics bm JOIN customers c ON c.customerid = bm.customerid
  JOIN cs ON cs.customerid = bm.customerid WHERE bm.purchasefrequency > 0),
s AS (
  SELECT *,
    CAST(ntile(3) OVER (ORDER BY recencyofpurchase ASC NULLS LAST, customerid) AS INTEGER) AS recencyscore,
    CAST(ntile(3) OVER (ORDER BY purchasefrequency DESC NULLS LAST, customerid) AS INTEGER) AS frequencyscore,
    CAST(ntile(3) OVER (ORDER BY averagespending DESC NULLS FIRST, customerid) AS INTEGER) AS monetaryscore
  FROM b)
SELECT customerid, fullname, segmentlabel, recencyofpurchase, purchasefrequency, averagespending,
       recencyscore, frequencyscore, monetaryscore,
       CAST(recencyscore + frequencyscore + monetaryscore AS INTEGER) AS rfm_score
FROM s ORDER BY rfm_score DESC, customerid LIMIT 50
"""


def customer_rfm(metrics: DataFrame, segmentation: DataFrame, customerid: int,
                 among_active: bool = False, tiles: int = 3) -> DataFrame:
    """One customer's metrics, current segment and RFM tiles, as the customer card shows them.

    By default the tiles rank the customer's row on its own, so they are always 1. With ``among_active`` they are the customer's tiles among all active
    customers (those of ``rfm_scores``); a customer without purchases then has no tiles.
    """
    seg = current_segments(segmentation.where(F.col("customerid") == F.lit(customerid)))
    cols = ["purchasefrequency", "averagespending", "recencyofpurchase", "segmentlabel", "clusterid",
            "recencyscore", "frequencyscore", "monetaryscore"]
    bm = metrics.where(F.col("customerid") == F.lit(customerid))
    if among_active:
        ranked = _scored(metrics.where(F.col("purchasefrequency") > 0), tiles, False).where(
            F.col("customerid") == F.lit(customerid)).select(
            "customerid", "recencyscore", "frequencyscore", "monetaryscore")
        return bm.join(seg, "customerid").join(ranked, "customerid", "left").select(*cols)
    one = F.lit(1).cast("int")
    return bm.join(seg, "customerid").select(
        *cols[:5], one.alias("recencyscore"), one.alias("frequencyscore"), one.alias("monetaryscore"))


def customer_rfm_sql(customerid: int | str) -> str:
    """DuckDB text; ``customerid`` is a number or a scalar SQL expression."""
    return f"""
WITH cs AS (
  SELECT * FROM segmentation_results WHERE customerid = {customerid}
  QUALIFY row_number() OVER (PARTITION BY customerid
                             ORDER BY segmentationdate DESC, segmentationid DESC) = 1)
SELECT bm.purchasefrequency, bm.averagespending, bm.recencyofpurchase, cs.segmentlabel, cs.clusterid,
       1 AS recencyscore, 1 AS frequencyscore, 1 AS monetaryscore
FROM behavioral_metrics bm JOIN cs ON cs.customerid = bm.customerid
WHERE bm.customerid = {customerid}
"""


def approx_rfm_tertile_cutoffs(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate tertile cut-offs of recency, frequency and spending among active customers.

    One pass of ``percentile_approx`` sketches (rank error about n / ``accuracy``); the
    cut-offs let a very large customer base be scored without sorting it.
    """
    active = metrics.where(F.col("purchasefrequency") > 0)
    marks = F.array(F.lit(1.0 / 3.0), F.lit(2.0 / 3.0))
    cut = active.agg(
        F.percentile_approx("recencyofpurchase", marks, accuracy).alias("r"),
        F.percentile_approx("purchasefrequency", marks, accuracy).alias("f"),
        F.percentile_approx("averagespending", marks, accuracy).alias("m"))
    rows = F.array(
        F.struct(F.lit("recency").alias("metric"), F.col("r")[0].cast("double").alias("q1"),
                 F.col("r")[1].cast("double").alias("q2")),
        F.struct(F.lit("frequency").alias("metric"), F.col("f")[0].cast("double").alias("q1"),
                 F.col("f")[1].cast("double").alias("q2")),
        F.struct(F.lit("monetary").alias("metric"), F.col("m")[0].cast("double").alias("q1"),
                 F.col("m")[1].cast("double").alias("q2")))
    return cut.select(F.inline(rows))


# The card of the smallest customer id present in both the metrics and the segmentation.
FIRST_CUSTOMER_RFM_SQL = customer_rfm_sql(
    "(SELECT min(b.customerid) FROM behavioral_metrics b WHERE b.customerid IN "
    "(SELECT customerid FROM segmentation_results))")
