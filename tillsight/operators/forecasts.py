"""Forecast of customers who stop buying, learned from what customers did after earlier dates."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import purchases

HORIZON = 180
FEATURES = ["log_recency", "log_orders", "log_gap", "log_tenure", "lateness", "recency_orders"]


def histories(customers: DataFrame, transactions: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Each customer's purchases before each date, and whether one followed within the horizon.

    Returns (customerid, at, first, last, orders, stayed) for customers with at least two
    purchases before ``at``, the latest at most ``HORIZON`` days earlier. All dates are
    counted in one pass over the transactions, one row per customer.
    """
    day = F.col("purchasedate")

    def counted(at: dt.date) -> Column:
        before = day < F.lit(at)
        after = (day >= F.lit(at)) & (day <= F.lit(at + dt.timedelta(days=HORIZON)))
        return F.struct(F.lit(at).alias("at"), F.min(F.when(before, day)).alias("first"), F.max(F.when(before, day)).alias("last"),
                        F.count(F.when(before, 1)).alias("orders"), F.coalesce(F.max(after), F.lit(False)).alias("stayed"))

    bought = purchases(transactions, ["customerid", "transactiondate"]).where("customerid IS NOT NULL")
    each = bought.groupBy("customerid").agg(F.array(*[counted(at) for at in dates]).alias("seen"))
    return (each.join(customers.select("customerid"), "customerid", "left_semi")
            .select("customerid", F.inline("seen"))
            .where((F.col("orders") >= 2) & (F.datediff("at", "last") <= HORIZON)))


def _with_features(seen: DataFrame) -> DataFrame:
    recency, span = F.datediff("at", "last"), F.datediff("last", "first")
    gap = span / (F.col("orders") - 1)
    return (seen.withColumn("log_recency", F.log1p(recency)).withColumn("log_orders", F.log("orders"))
            .withColumn("log_gap", F.log1p(gap)).withColumn("log_tenure", F.log1p(F.datediff("at", "first")))
            .withColumn("lateness", recency / (recency + gap + 1))
            .withColumn("recency_orders", F.col("log_recency") * F.col("log_orders")))


def churn_forecast(customers: DataFrame, transactions: DataFrame, as_of: dt.date | None = None,
                   past_dates: int = 3, spacing: int = 60) -> tuple[DataFrame, DataFrame]:
    """Chance that each active customer buys nothing from ``as_of`` to ``HORIZON`` days later.

    A logistic regression learns from ``past_dates`` earlier dates, ``spacing`` days apart, whose
    outcome was known before ``as_of`` (today by default). A fifth of the customers is left out
    of the fit. Returns the forecast and a table of its quality on those customers: their number,
    the share who churned, the mean forecast and the mean squared error. Where the past shows
    one outcome only, that outcome's smoothed share is everyone's forecast.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    latest = as_of - dt.timedelta(days=HORIZON + 1)
    dates = [latest - dt.timedelta(days=spacing * i) for i in range(past_dates)]
    past = _with_features(histories(customers, transactions, dates)).withColumn("label", (~F.col("stayed")).cast("double"))
    held_out = F.pmod(F.xxhash64("customerid"), F.lit(5)) == 0
    known = past.where(~held_out)
    n, churned = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < churned < n:
        fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known))
        odds = sum((F.col(f) * float(c) for f, c in zip(FEATURES, fitted.coefficients)), F.lit(float(fitted.intercept)))
        chance = 1 / (1 + F.exp(-odds))
    else:
        chance = F.lit((churned + 1) / (n + 2))
    quality = past.where(held_out).withColumn("p", chance).agg(
        F.count("*").alias("customers"), F.avg("label").alias("churned_share"), F.avg("p").alias("mean_forecast"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("squared_error"))
    until = transactions.where(F.col("transactiondate") < F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)))
    now = _with_features(histories(customers, until, [as_of]))
    return now.select("customerid", F.datediff("at", "last").alias("recencyofpurchase"),
                      F.col("orders").alias("purchasefrequency"), chance.alias("churn_probability")), quality
