"""Distinct buyers of any period from small daily summaries.

Distinct counts of single days cannot be added up, since customers come back. A sketch of each day's
buyers can: the union of two sketches is the sketch of all customers in either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import utc_date

# 2^14 registers, at most 16 KB a sketch; the standard error is below 1 %.
SKETCH_SIZE = 14

DAILY_BUYERS = "day date, category string, buyers binary"


def daily_buyers(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """(day, category, buyers): a sketch of the customers who bought from each category on each UTC day.

    Repeated rows change nothing, and neither do several purchases of one customer.
    """
    bought = transactions.where("customerid is not null").select("customerid", "productid", utc_date().alias("day"))
    return (bought.join(products.select("productid", "category"), "productid").groupBy("day", "category")
            .agg(F.hll_sketch_agg("customerid", F.lit(SKETCH_SIZE)).alias("buyers")))


def buyers_in_period(summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Estimated number of customers who bought from each category from ``start`` to ``end``, both included."""
    within = summary.where(F.col("day").between(F.lit(start), F.lit(end)))
    return within.groupBy("category").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_buyers"))
