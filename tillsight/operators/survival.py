"""How long customers keep buying: survival curves per segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments, purchases
from tillsight.functions.columns import day_or_today

CUSTOMER_SURVIVAL_SQL = """
WITH bought AS (
    SELECT customerid, count(*) AS orders, min(day) AS first, max(day) AS last
    FROM (SELECT DISTINCT transactionid, customerid, CAST(transactiondate AT TIME ZONE 'UTC' AS DATE) AS day FROM transactions)
    WHERE day <= DATE '2026-01-01' AND customerid IN (SELECT customerid FROM customers)
    GROUP BY customerid HAVING count(*) > 1),
segments AS (
    SELECT customerid, arg_max(segmentlabel, (segmentationdate, segmentationid)) AS segmentlabel
    FROM segmentation_results GROUP BY customerid),
counted AS (
    SELECT segmentlabel, last - first AS lifetime, count(*) AS customers,
           count(*) FILTER (WHERE DATE '2026-01-01' - last > 180) AS churned
    FROM bought JOIN segments USING (customerid) GROUP BY ALL),
exposed AS (
    SELECT *, sum(customers) OVER (PARTITION BY segmentlabel ORDER BY lifetime DESC) AS at_risk FROM counted)
SELECT segmentlabel, CAST(lifetime AS INT) AS lifetime, CAST(at_risk AS BIGINT) AS at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY segmentlabel ORDER BY lifetime) AS survival
FROM exposed WHERE churned > 0
"""


def customer_survival(customers: DataFrame, transactions: DataFrame, segmentation: DataFrame,
                      as_of: dt.date | None = None, days: int = 180) -> DataFrame:
    """Share of each segment's repeat customers still buying so many days after their first purchase.

    A customer has churned after more than ``days`` without a purchase at ``as_of`` (today by default).
    All others may go on, so they count as at risk for as long as they have been seen, and then drop out
    without counting as churned (the Kaplan-Meier estimate). One row per segment and lifetime at which
    someone churned.
    """
    day, today = F.col("purchasedate"), day_or_today(as_of)
    bought = purchases(transactions, ["customerid", "transactiondate"]).where(F.col("customerid").isNotNull() & (day <= today))
    each = bought.groupBy("customerid").agg(F.count("*").alias("orders"), F.min(day).alias("first"), F.max(day).alias("last")).where("orders > 1")
    known = each.join(customers.select("customerid"), "customerid", "left_semi").join(
        current_segments(segmentation).select("customerid", "segmentlabel"), "customerid")
    churned = F.count_if(F.datediff(today, "last") > days)
    counts = known.groupBy("segmentlabel", F.datediff("last", "first").alias("lifetime")).agg(F.count("*").alias("customers"), churned.alias("churned"))
    # From here on there is one row per segment and day of lifetime.
    longer = Window.partitionBy("segmentlabel").orderBy(F.desc("lifetime"))
    so_far = Window.partitionBy("segmentlabel").orderBy("lifetime")
    exposed = counts.withColumn("at_risk", F.sum("customers").over(longer)).where("churned > 0")
    return exposed.select("segmentlabel", "lifetime", "at_risk", "churned",
                          F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far).alias("survival"))
