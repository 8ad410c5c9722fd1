"""Days whose revenue is far from what their weekday and month let expect."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import purchases

# Days of a weekday in a month that make a norm of their own; fewer are judged by all days of the month.
MIN_DAYS = 3

# A day stands out if its revenue is at least doubled or halved, and further off than usual: twice as far
# (in logarithms) as nineteen of twenty days are.
FACTOR, USUAL_SHARE = 2.0, 0.95

REVENUE_ANOMALIES_SQL = """
WITH sales AS (SELECT DISTINCT transactionid, CAST(transactiondate AT TIME ZONE 'UTC' AS DATE) AS day, totalamount FROM transactions),
sums AS (SELECT day, coalesce(sum(totalamount), 0) AS revenue FROM sales GROUP BY day),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sums),
daily AS (SELECT day, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN sums USING (day)),
judged AS (
    SELECT day, revenue, CASE WHEN count(*) OVER w >= 3 THEN median(CAST(revenue AS DOUBLE)) OVER w
                              ELSE median(CAST(revenue AS DOUBLE)) OVER (PARTITION BY date_trunc('month', day)) END AS expected
    FROM daily WINDOW w AS (PARTITION BY date_trunc('month', day), dayofweek(day))),
distances AS (
    SELECT *, CASE WHEN revenue > 0 AND expected > 0 THEN abs(ln(CAST(revenue AS DOUBLE) / expected))
                   WHEN revenue <= 0 AND expected <= 0 THEN 0 ELSE 1e9 END AS distance FROM judged)
SELECT day, CAST(revenue AS DECIMAL(38, 2)) AS revenue, expected AS expected_revenue,
       distance >= greatest(ln(2), 2 * (SELECT quantile_cont(distance, 0.95) FROM distances)) AS anomaly
FROM distances
"""


def daily_revenue(transactions: DataFrame) -> DataFrame:
    """(day, revenue) for every UTC day from the first purchase to the last; 0 where nothing was sold."""
    sums = (purchases(transactions, ["transactiondate", "totalamount"]).groupBy(F.col("purchasedate").alias("sold"))
            .agg(F.sum("totalamount").cast("decimal(38,2)").alias("amount")))
    days = sums.agg(F.min("sold").alias("first"), F.max("sold").alias("last")).where("first is not null")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(sums, F.col("day") == F.col("sold"), "left").select(
        "day", F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def _distance(revenue: Column, expected: Column) -> Column:
    """How many times revenue is above or below what was expected, as a logarithm."""
    return (F.when((revenue > 0) & (expected > 0), F.abs(F.log(revenue.cast("double") / expected)))
            .when((revenue <= 0) & (expected <= 0), 0.0).otherwise(1e9))


def revenue_anomalies(transactions: DataFrame) -> DataFrame:
    """Revenue of every day, what was to be expected, and whether the day stands out.

    Expected is the median of the month's days with the same weekday, so busy seasons and weekdays are
    normal, and one odd day does not move its own norm. In tables where revenue jumps from day to day,
    a day must be further off to stand out.
    """
    daily = daily_revenue(transactions).select("day", "revenue", F.trunc("day", "month").alias("month"), F.weekday("day").alias("weekday"))
    median = lambda: F.percentile(F.col("revenue").cast("double"), F.lit(0.5))
    own = daily.groupBy("month", "weekday").agg(F.count("*").alias("days"), median().alias("own"))
    whole = daily.groupBy("month").agg(median().alias("whole"))
    expected = F.when(F.col("days") >= MIN_DAYS, F.col("own")).otherwise(F.col("whole"))
    judged = (daily.join(own, ["month", "weekday"]).join(whole, "month").withColumn("expected_revenue", expected)
              .withColumn("distance", _distance(F.col("revenue"), F.col("expected_revenue"))))
    usual = judged.agg(F.percentile("distance", F.lit(USUAL_SHARE))).scalar()
    return judged.select("day", "revenue", "expected_revenue",
                         (F.col("distance") >= F.greatest(F.lit(math.log(FACTOR)), 2 * usual)).alias("anomaly"))
