"""Sales by month, category and segment with every subtotal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments, purchases, spread
from tillsight.functions.columns import utc_date, year_month

DIMENSIONS = {"by_month": "month", "by_category": "category", "by_segment": "segmentlabel"}

SALES_CUBE_SQL = """
WITH segments AS (
    SELECT customerid, arg_max(segmentlabel, (segmentationdate, segmentationid)) AS segmentlabel
    FROM segmentation_results GROUP BY customerid),
sales AS (
    SELECT strftime(t.transactiondate AT TIME ZONE 'UTC', '%Y-%m') AS month, p.category, s.segmentlabel, t.customerid, t.totalamount
    FROM (SELECT DISTINCT * FROM transactions) t LEFT JOIN products p USING (productid) LEFT JOIN segments s ON s.customerid = t.customerid)
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(segmentlabel) = 0 AS by_segment,
       month, category, segmentlabel, count(*) AS orders, CAST(sum(totalamount) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT customerid) AS buyers
FROM sales GROUP BY CUBE (month, category, segmentlabel) HAVING count(*) > 0
"""


def _first_in(*columns: str) -> Column:
    """1 for one of a known customer's rows with the same values in ``columns``, 0 for the others."""
    rest = [c for c in ("month", "category") if c not in columns]
    each = Window.partitionBy("customerid", *columns).orderBy(*rest)
    return (F.col("customerid").isNotNull() & (F.row_number().over(each) == 1)).cast("long")


def sales_cube(products: DataFrame, transactions: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Orders, revenue and distinct buyers for every choice of month, category and segment.

    ``by_month``, ``by_category`` and ``by_segment`` tell a group without a category, say, from the total
    over all categories. Buyers are counted exactly at each level, since one customer buys in many groups:
    sales are first added up per customer, month and category, and one row of each customer is marked to
    count in a month, in a category and in all. A customer has one segment, so the eight levels are plain
    sums of these marks, and no task holds the customers of a level.

    Copies of a transaction fall into the same month, category and customer, so they are dropped where
    these are added up. Months are dates, which take less room than text, until the sums are made.
    """
    group = ["month", "category", "customerid"]
    sold = (transactions.select("transactionid", "customerid", "productid", "totalamount", F.trunc(utc_date(), "month").alias("month"))
            .join(products.select("productid", "category"), "productid", "left"))
    named = (purchases(spread(sold, group), [*group, "totalamount"], dealt_by=group)
             .groupBy(*group).agg(F.count("*").alias("orders"), F.sum("totalamount").alias("revenue")))
    labelled = spread(named, "customerid").join(current_segments(segmentation).select("customerid", "segmentlabel"), "customerid", "left")
    marked = labelled.select(*DIMENSIONS.values(), "orders", "revenue", F.col("customerid").isNotNull().cast("long").alias("in_both"),
                             _first_in("month").alias("in_month"), _first_in("category").alias("in_category"), _first_in().alias("in_all"))
    buyers = (F.when(F.col("by_month") & F.col("by_category"), F.col("in_both")).when(F.col("by_month"), F.col("in_month"))
              .when(F.col("by_category"), F.col("in_category")).otherwise(F.col("in_all")))
    return marked.cube(*DIMENSIONS.values()).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in DIMENSIONS.items()], F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        *[F.sum(mark).alias(mark) for mark in ("in_both", "in_month", "in_category", "in_all")]).select(
        *DIMENSIONS, year_month("month").alias("month"), "category", "segmentlabel", "orders", "revenue", buyers.alias("buyers"))
