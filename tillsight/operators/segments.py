"""Segment listings and segment-level spending comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments
from tillsight.functions.columns import full_name, mean_2dp, ratio_half_even
from tillsight.functions.topk import top_known
from tillsight.schema import HIGH_VALUE_LABELS

_CURRENT_SEGMENT_CTE = """cs AS (
  SELECT * FROM segmentation_results
  QUALIFY row_number() OVER (PARTITION BY customerid
                             ORDER BY segmentationdate DESC, segmentationid DESC) = 1)"""


def _top(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    df = df.orderBy(*order)
    return df.limit(limit) if limit is not None else df


def segment_contacts(customers: DataFrame, segmentation: DataFrame, label: str = "High Value",
                     limit: int | None = 100) -> DataFrame:
    """Contact data of the customers whose current segment is ``label``, by customer id."""
    seg = current_segments(segmentation).where(F.col("segmentlabel") == F.lit(label))
    people = customers.select("customerid", full_name().alias("fullname"), "email")
    top = top_known(seg, [F.col("customerid").asc()], limit, [(people, "customerid")])
    return top.select("customerid", "fullname", "email", "segmentlabel", "clusterid")


SEGMENT_CONTACTS_SQL = f"""
WITH {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname || ' ' || c.lastname AS fullname, c.email, cs.segmentlabel, cs.clusterid
FROM customers c JOIN cs ON cs.customerid = c.customerid
WHERE cs.segmentlabel = 'High Value' ORDER BY c.customerid LIMIT 100
"""


def customer_segments(customers: DataFrame, segmentation: DataFrame, limit: int | None = 100) -> DataFrame:
    """Customers with their current segment, by cluster, then last name (code point order)."""
    out = customers.join(current_segments(segmentation), "customerid").select(
        "customerid", full_name().alias("customername"), "age", "gender", "clusterid", "segmentlabel",
        "segmentationdate", "lastname")
    top = _top(out, [F.col("clusterid").asc(), F.col("lastname").asc_nulls_last(), F.col("customerid").asc()],
               limit)
    return top.drop("lastname")


CUSTOMER_SEGMENTS_SQL = f"""
WITH {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname || ' ' || c.lastname AS customername, c.age, c.gender, cs.clusterid,
       cs.segmentlabel, cs.segmentationdate
FROM customers c JOIN cs ON cs.customerid = c.customerid
ORDER BY cs.clusterid, c.lastname NULLS LAST, c.customerid LIMIT 100
"""


def customers_by_segment(customers: DataFrame, segmentation: DataFrame, label: str = "High Value") -> DataFrame:
    """All customers whose current segment label is ``label``; no order or limit."""
    seg = current_segments(segmentation).where(F.col("segmentlabel") == F.lit(label))
    return customers.join(seg, "customerid").select(
        "customerid", "firstname", "lastname", "clusterid", "segmentlabel", "segmentationdate")


CUSTOMERS_BY_SEGMENT_SQL = f"""
WITH {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname, c.lastname, cs.clusterid, cs.segmentlabel, cs.segmentationdate
FROM customers c JOIN cs ON cs.customerid = c.customerid WHERE cs.segmentlabel = 'High Value'
"""


def register_customers_by_segment_function(spark, segments_view: str = "current_segments",
                                           customers_view: str = "customers") -> None:
    """Register SQL table function ``get_customers_by_segment(label)`` over two views.

    ``segments_view`` must hold one current row per customer (see ``current_segments``).
    """
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_customers_by_segment(label STRING)
RETURNS TABLE (customerid BIGINT, firstname STRING, lastname STRING, clusterid INT,
               segmentlabel STRING, segmentationdate DATE)
RETURN SELECT c.customerid, c.firstname, c.lastname, s.clusterid, s.segmentlabel, s.segmentationdate
       FROM {customers_view} c JOIN {segments_view} s ON c.customerid = s.customerid
       WHERE s.segmentlabel = get_customers_by_segment.label""")


def customer_segmentation_view(customers: DataFrame, metrics: DataFrame, segmentation: DataFrame,
                               view_name: str | None = "customersegmentationview") -> DataFrame:
    """Every customer with behavioral metrics and current segment, NULL where missing.

    Registered as a temporary view (``customersegmentationview`` by default) for SQL users.
    """
    out = (customers.select("customerid", "firstname", "lastname")
           .join(metrics.select("customerid", "purchasefrequency", "averagespending", "recencyofpurchase"),
                 "customerid", "left")
           .join(current_segments(segmentation).select("customerid", "clusterid", "segmentlabel",
                                                        "segmentationdate"), "customerid", "left"))
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


CUSTOMER_SEGMENTATION_VIEW_SQL = f"""
WITH {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname, c.lastname, bm.purchasefrequency, bm.averagespending, bm.recencyofpurchase,
       cs.clusterid, cs.segmentlabel, cs.segmentationdate
FROM customers c LEFT JOIN behavioral_metrics bm ON bm.customerid = c.customerid
LEFT JOIN cs ON cs.customerid = c.customerid
"""


def segment_spending(segmentation: DataFrame, metrics: DataFrame, above: float | None = 600) -> DataFrame:
    """Average spending and frequency per current segment, for segments whose unrounded mean
    spending is strictly above ``above`` (all segments when ``above`` is None)."""
    base = current_segments(segmentation).select("customerid", "segmentlabel").join(
        metrics.select("customerid", "purchasefrequency", "averagespending"), "customerid")
    per = base.groupBy("segmentlabel").agg(
        F.count(F.lit(1)).alias("customercount"),
        F.sum("averagespending").alias("_ms"), F.count("averagespending").alias("_mn"),
        F.sum("purchasefrequency").alias("_fs"), F.count("purchasefrequency").alias("_fn"))
    if above is not None:
        per = per.where(F.col("_ms") > F.lit(above).cast("decimal(38,2)") * F.col("_mn"))
    return per.select(
        "segmentlabel", "customercount",
        mean_2dp(F.col("_ms"), F.col("_mn")).alias("avgspending"),
        mean_2dp(F.col("_fs"), F.col("_fn")).alias("avgfrequency"),
    ).orderBy(F.col("avgspending").desc_nulls_first())


SEGMENT_SPENDING_SQL = f"""
WITH {_CURRENT_SEGMENT_CTE}
SELECT cs.segmentlabel, CAST(count(*) AS BIGINT) AS customercount,
       CAST(CAST(sign(sum(bm.averagespending)) * ((2 * abs(CAST(sum(bm.averagespending) * 100 AS HUGEINT))
            + count(bm.averagespending)) // (2 * count(bm.averagespending))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS avgspending,
       CAST(CAST(((2 * CAST(sum(bm.purchasefrequency) * 100 AS HUGEINT)) + count(bm.purchasefrequency))
            // (2 * count(bm.purchasefrequency)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avgfrequency
FROM cs JOIN behavioral_metrics bm ON bm.customerid = cs.customerid
GROUP BY cs.segmentlabel
HAVING sum(bm.averagespending) > 600 * count(bm.averagespending)
ORDER BY avgspending DESC NULLS FIRST
"""


def segment_share(spending: DataFrame) -> DataFrame:
    """Add each segment's share of customers (percent, 1 place) and estimated total value.

    The spending comparison has at most one row per segment, so its total is a scalar.
    Both roundings are half to even on exact values.
    """
    total = spending.agg(F.sum("customercount")).scalar()
    return spending.select(
        "segmentlabel", "customercount", "avgspending", "avgfrequency",
        ratio_half_even(F.col("customercount") * 100, total, 1).alias("share"),
        F.bround(F.col("customercount").cast("decimal(20,0)") * F.col("avgspending"), 0).cast("double").alias(
            "est_value"),
    ).orderBy(F.col("avgspending").desc_nulls_first())


def high_value_count(segmentation: DataFrame) -> DataFrame:
    """Customers whose current segment is High Value or VIP Loyalists, as column ``v``."""
    seg = current_segments(segmentation)
    return seg.where(F.col("segmentlabel").isin(HIGH_VALUE_LABELS)).agg(F.count(F.lit(1)).alias("v"))


HIGH_VALUE_COUNT_SQL = f"""
WITH {_CURRENT_SEGMENT_CTE}
SELECT CAST(count(*) AS BIGINT) AS v FROM cs WHERE segmentlabel IN ('High Value', 'VIP Loyalists')
"""


def segment_migration(segmentation: DataFrame) -> DataFrame:
    """Customers per (previous label, current label) between their two latest segmentations.

    The current row is the latest (segmentationdate, segmentationid); the previous one is the
    latest row dated before it. Customers with a single segmentation date are left out.
    Both steps are partial aggregates per customer, so no customer's rows are gathered.
    """
    cur = current_segments(segmentation)
    earlier = (segmentation.join(cur.select("customerid", F.col("segmentationdate").alias("_cur_date")),
                                 "customerid")
               .where(F.col("segmentationdate") < F.col("_cur_date")))
    prev = current_segments(earlier.drop("_cur_date")).select(
        "customerid", F.col("segmentlabel").alias("previouslabel"))
    return (prev.join(cur.select("customerid", F.col("segmentlabel").alias("currentlabel")), "customerid")
            .groupBy("previouslabel", "currentlabel").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), "previouslabel", "currentlabel"))


SEGMENT_MIGRATION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY segmentationdate DESC, segmentationid DESC) AS rn
  FROM segmentation_results),
cur AS (SELECT * FROM r WHERE rn = 1),
prev AS (
  SELECT s.customerid, s.segmentlabel,
         row_number() OVER (PARTITION BY s.customerid ORDER BY s.segmentationdate DESC, s.segmentationid DESC) AS rn
  FROM segmentation_results s JOIN cur c ON c.customerid = s.customerid
  WHERE s.segmentationdate < c.segmentationdate)
SELECT p.segmentlabel AS previouslabel, c.segmentlabel AS currentlabel, CAST(count(*) AS BIGINT) AS customers
FROM prev p JOIN cur c ON c.customerid = p.customerid
WHERE p.rn = 1
GROUP BY 1, 2 ORDER BY customers DESC, previouslabel, currentlabel
"""
