"""Per-customer value reports: spend, lifetime value, purchase cadence and behavioral metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments, purchases
from tillsight.functions.columns import day_or_today, full_name, half_up_quotient, mean_2dp, utc_date, year_month
from tillsight.functions.topk import top_known
from tillsight.schema import MONEY, MONEY_SUM

_DEDUP_CTE = "t AS (SELECT DISTINCT * FROM transactions)"
_CURRENT_SEGMENT_CTE = """cs AS (
  SELECT * FROM segmentation_results
  QUALIFY row_number() OVER (PARTITION BY customerid
                             ORDER BY segmentationdate DESC, segmentationid DESC) = 1)"""
_UTC_DATE = "CAST({c} AT TIME ZONE 'UTC' AS DATE)"


def _duck_mean_2dp(x: str) -> str:
    return (f"CAST(CAST(sign(sum({x}) * 100) * ((2 * abs(CAST(sum({x}) * 100 AS HUGEINT)) + count({x}))"
            f" // (2 * count({x}))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))")


def _top(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    df = df.orderBy(*order)
    return df.limit(limit) if limit is not None else df


def active_customers(customers: DataFrame, metrics: DataFrame, limit: int | None = 100) -> DataFrame:
    """Metrics of customers with at least one purchase, highest average spending first."""
    active = metrics.where(F.col("purchasefrequency") > 0)
    people = customers.select("customerid", full_name().alias("fullname"))
    top = top_known(active, [F.col("averagespending").desc_nulls_first(), F.col("customerid").asc()], limit,
                    [(people, "customerid")])
    return top.select("customerid", "fullname", "purchasefrequency", "averagespending", "recencyofpurchase")


ACTIVE_CUSTOMERS_SQL = """
SELECT c.customerid, c.firstname || ' ' || c.lastname AS fullname, bm.purchasefrequency, bm.averagespending,
       bm.recencyofpurchase
FROM customers c JOIN behavioral_metrics bm ON bm.customerid = c.customerid
WHERE bm.purchasefrequency > 0
ORDER BY bm.averagespending DESC NULLS FIRST, c.customerid LIMIT 100
"""


def customers_with_metrics(customers: DataFrame, metrics: DataFrame, limit: int | None = 100) -> DataFrame:
    """Every customer with its metrics (NULL when missing), highest average spending first."""
    order = [F.col("averagespending").desc_nulls_last(), F.col("customerid").asc()]
    cols = ["customerid", "customername", "email", "purchasefrequency", "averagespending", "recencyofpurchase"]
    people = customers.select("customerid", full_name().alias("customername"), "email")
    values = metrics.select("customerid", "purchasefrequency", "averagespending", "recencyofpurchase")
    out = people.join(values, "customerid", "left")
    return _top(out, order, limit).select(*cols)


CUSTOMERS_WITH_METRICS_SQL = """
SELECT c.customerid, c.firstname || ' ' || c.lastname AS customername, c.email, bm.purchasefrequency,
       bm.averagespending, bm.recencyofpurchase
FROM customers c LEFT JOIN behavioral_metrics bm ON bm.customerid = c.customerid
ORDER BY bm.averagespending DESC NULLS LAST, c.customerid LIMIT 100
"""


def above_average_spenders(customers: DataFrame, metrics: DataFrame, limit: int | None = 100) -> DataFrame:
    """Customers whose average spending exceeds the mean over all positive spenders.

    The mean is a one-row aggregate used as a scalar subquery; the comparison
    ``M * count > sum`` is exact, with no division.
    """
    positive = metrics.where(F.col("averagespending") > 0)
    stats = positive.agg(F.struct(F.sum("averagespending").alias("total"),
                                  F.count("averagespending").alias("count"))).scalar()
    above = metrics.where(F.col("averagespending").cast("decimal(38,2)") * stats.getField("count")
                          > stats.getField("total"))
    people = customers.select("customerid", full_name().alias("fullname"))
    top = top_known(above, [F.col("averagespending").desc(), F.col("customerid").asc()], limit,
                    [(people, "customerid")])
    return top.select("customerid", "fullname", "averagespending")


ABOVE_AVERAGE_SPENDERS_SQL = """
SELECT c.customerid, c.firstname || ' ' || c.lastname AS fullname, bm.averagespending
FROM customers c JOIN behavioral_metrics bm ON bm.customerid = c.customerid
WHERE bm.averagespending * (SELECT count(*) FROM behavioral_metrics WHERE averagespending > 0)
      > (SELECT sum(averagespending) FROM behavioral_metrics WHERE averagespending > 0)
ORDER BY bm.averagespending DESC, c.customerid LIMIT 100
"""


def _customer_totals(transactions: DataFrame) -> DataFrame:
    """Orders, spend, priced orders, first and last purchase date per customerid (NULL too)."""
    t = purchases(transactions, ["customerid", "totalamount", "transactiondate"])
    return t.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("totalamount").alias("spend"),
        F.count("totalamount").alias("priced"),
        F.min("purchasedate").alias("firstdate"),
        F.max("purchasedate").alias("lastdate"))


def above_average_total_spend(customers: DataFrame, transactions: DataFrame,
                              limit: int | None = 100) -> DataFrame:
    """Customers whose total spend exceeds the mean total over all buyer groups.

    Every customerid group counts for the mean, the NULL (guest) group and unknown ids
    included; the comparison ``total * groups > sum of totals`` is exact.
    """
    totals = _customer_totals(transactions).select("customerid", "spend")
    stats = totals.agg(F.struct(F.sum("spend").alias("grand"), F.count("spend").alias("groups"))).scalar()
    above = totals.where(F.col("customerid").isNotNull()
                         & (F.col("spend").cast("decimal(38,2)") * stats.getField("groups") > stats.getField("grand")))
    people = customers.select("customerid", full_name().alias("customername"))
    top = top_known(above, [F.col("spend").desc(), F.col("customerid").asc()], limit,
                    [(people, "customerid")])
    return top.select("customerid", "customername", F.col("spend").cast(MONEY_SUM).alias("totalspent"))


ABOVE_AVERAGE_TOTAL_SPEND_SQL = f"""
WITH {_DEDUP_CTE},
g AS (SELECT customerid, sum(totalamount) AS total FROM t GROUP BY customerid)
SELECT c.customerid, c.firstname || ' ' || c.lastname AS customername, CAST(g.total AS DECIMAL(38,2)) AS totalspent
FROM g JOIN customers c ON c.customerid = g.customerid
WHERE g.total * (SELECT count(total) FROM g) > (SELECT sum(total) FROM g)
ORDER BY g.total DESC, c.customerid LIMIT 100
"""


def frequent_buyers(transactions: DataFrame, customers: DataFrame, more_than: int = 3,
                    limit: int | None = 100) -> DataFrame:
    """Customers with more than ``more_than`` orders, with their total spend."""
    totals = _customer_totals(transactions).where(F.col("customerid").isNotNull() & (F.col("orders") > more_than))
    people = customers.select("customerid", full_name().alias("fullname"))
    top = top_known(totals, [F.col("orders").desc(), F.col("customerid").asc()], limit,
                    [(people, "customerid")])
    return top.select("customerid", "fullname", F.col("orders").alias("totaltransactions"),
                      F.col("spend").cast(MONEY_SUM).alias("totalspent"))


FREQUENT_BUYERS_SQL = f"""
WITH {_DEDUP_CTE}
SELECT c.customerid, c.firstname || ' ' || c.lastname AS fullname, CAST(count(*) AS BIGINT) AS totaltransactions,
       CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS totalspent
FROM t JOIN customers c ON c.customerid = t.customerid
GROUP BY c.customerid, fullname HAVING count(*) > 3
ORDER BY totaltransactions DESC, c.customerid LIMIT 100
"""


def _value_lookups(customers: DataFrame, segmentation: DataFrame) -> list[tuple[DataFrame, str]]:
    """Name and current segment lookups, both keyed by customerid."""
    seg = current_segments(segmentation).select("customerid", "segmentlabel")
    people = customers.select("customerid", full_name().alias("fullname"))
    return [(people, "customerid"), (seg, "customerid")]


def _top_values(customers: DataFrame, transactions: DataFrame, segmentation: DataFrame, order: list,
                limit: int | None, where=None) -> DataFrame:
    """Per-customer totals of known customers with a current segment, first ``limit`` in
    ``order``. The name and segment lookups only touch the customers a limited report
    needs, instead of joining every customer's totals."""
    totals = _customer_totals(transactions).where(F.col("customerid").isNotNull())
    if where is not None:
        totals = totals.where(where)
    return top_known(totals, order, limit, _value_lookups(customers, segmentation))


def customer_ltv(customers: DataFrame, transactions: DataFrame, segmentation: DataFrame,
                 as_of: dt.date | None = None, limit: int | None = 100) -> DataFrame:
    """Lifetime value (past spend), orders, average order and days from the last order to ``as_of``,
    today by default."""
    top = _top_values(customers, transactions, segmentation,
                      [F.col("spend").desc_nulls_first(), F.col("customerid").asc()], limit)
    return top.select(
        "customerid", F.col("fullname").alias("customername"), F.col("orders").alias("totalorders"),
        F.col("spend").cast(MONEY_SUM).alias("lifetimevalue"),
        mean_2dp(F.col("spend"), F.col("priced")).alias("avgordervalue"),
        F.datediff(day_or_today(as_of), F.col("lastdate")).cast("int").alias("dayssincelastorder"),
        "segmentlabel")


CUSTOMER_LTV_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname || ' ' || c.lastname AS customername, CAST(count(*) AS BIGINT) AS totalorders,
       CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS lifetimevalue, {_duck_mean_2dp('t.totalamount')} AS avgordervalue,
       CAST(DATE '2026-01-01' - max({_UTC_DATE.format(c='t.transactiondate')}) AS INTEGER) AS dayssincelastorder,
       cs.segmentlabel
FROM t JOIN customers c ON c.customerid = t.customerid JOIN cs ON cs.customerid = t.customerid
GROUP BY c.customerid, customername, cs.segmentlabel
ORDER BY lifetimevalue DESC NULLS FIRST, c.customerid LIMIT 100
"""


def top_customers_overall(transactions: DataFrame, customers: DataFrame, segmentation: DataFrame,
                          limit: int | None = 20) -> DataFrame:
    """Top customers by lifetime value with segment, orders, average order and last purchase."""
    top = _top_values(customers, transactions, segmentation,
                      [F.col("spend").desc_nulls_first(), F.col("customerid").asc()], limit)
    return top.select(
        "customerid", "fullname", "segmentlabel", "orders",
        F.col("spend").cast(MONEY_SUM).alias("lifetime_value"),
        mean_2dp(F.col("spend"), F.col("priced")).alias("avg_order"),
        F.col("lastdate").alias("last_purchase"))


TOP_CUSTOMERS_OVERALL_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname || ' ' || c.lastname AS fullname, cs.segmentlabel, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS lifetime_value, {_duck_mean_2dp('t.totalamount')} AS avg_order,
       max({_UTC_DATE.format(c='t.transactiondate')}) AS last_purchase
FROM t JOIN customers c ON c.customerid = t.customerid JOIN cs ON cs.customerid = t.customerid
GROUP BY c.customerid, fullname, cs.segmentlabel
ORDER BY lifetime_value DESC NULLS FIRST, c.customerid LIMIT 20
"""


def avg_days_between_purchases(transactions: DataFrame, customers: DataFrame, segmentation: DataFrame,
                               limit: int | None = 30) -> DataFrame:
    """Customers with the shortest average gap in days between orders.

    The average gap is (last date - first date) / (orders - 1), rounded half up; it needs
    only the first and last dates, so no window over each customer's purchases is needed.
    """
    gap = half_up_quotient(F.datediff(F.col("lastdate"), F.col("firstdate")), F.col("orders") - 1)
    totals = _customer_totals(transactions).where(F.col("customerid").isNotNull() & (F.col("orders") > 1))
    totals = totals.withColumn("avg_days_between_orders", gap.cast("long"))
    top = top_known(totals, [F.col("avg_days_between_orders").asc(), F.col("customerid").asc()], limit,
                    _value_lookups(customers, segmentation))
    return top.select("customerid", "fullname", "segmentlabel", "orders", "avg_days_between_orders")


AVG_DAYS_BETWEEN_PURCHASES_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE},
g AS (SELECT customerid, count(*) AS orders,
             max({_UTC_DATE.format(c='transactiondate')}) - min({_UTC_DATE.format(c='transactiondate')}) AS span
      FROM t GROUP BY customerid HAVING count(*) > 1)
SELECT c.customerid, c.firstname || ' ' || c.lastname AS fullname, cs.segmentlabel, CAST(g.orders AS BIGINT) AS orders,
       CAST((2 * g.span + g.orders - 1) // (2 * (g.orders - 1)) AS BIGINT) AS avg_days_between_orders
FROM g JOIN customers c ON c.customerid = g.customerid JOIN cs ON cs.customerid = g.customerid
ORDER BY avg_days_between_orders, c.customerid LIMIT 30
"""


def cadence_histogram(cadence: DataFrame, bins: int = 20, value: str = "avg_days_between_orders") -> DataFrame:
    """Customers per equal-width bin of purchase cadence, empty bins included.

    Bin b of ``bins`` covers [lo + (b-1)w, lo + bw) with w = (hi - lo) / bins; the last bin
    also holds hi. When all values are equal there is one bin. No input gives no rows.
    """
    spark = cadence.sparkSession
    x = cadence.select(F.col(value).cast("double").alias("x"))
    span = x.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    edges = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
             .where(F.col("bin") <= F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1)))
             .where(lo.isNotNull())
             .select("bin",
                     (lo + (F.col("bin") - 1) * width).alias("lower"),
                     F.when(hi > lo, lo + F.col("bin") * width).otherwise(lo).alias("upper")))
    slot = F.when(hi > lo, F.least(F.floor((F.col("x") - lo) * bins / (hi - lo)) + 1, F.lit(bins))).otherwise(F.lit(1))
    counts = (x.where(F.col("x").isNotNull()).withColumn("bin", slot.cast("int"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("customers")))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"))
            .orderBy("bin"))


def compute_behavioral_metrics(customers: DataFrame, transactions: DataFrame,
                               as_of: dt.date | None = None) -> DataFrame:
    """Each customer's order count, average spend per order and days from the last purchase to
    ``as_of``, today by default.

    One row per customer: customers without orders get 0, 0.00 and NULL recency; a customer
    whose amounts are all NULL gets a NULL average. Guest (NULL) and unknown customer ids
    are ignored. Transactions are reduced per customer before the join with customers.
    """
    totals = _customer_totals(transactions.where(F.col("customerid").isNotNull()))
    joined = customers.select("customerid").join(totals, "customerid", "left")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    average = (F.when(orders == 0, F.lit(0).cast(MONEY))
               .otherwise(mean_2dp(F.col("spend"), F.col("priced")).cast(MONEY)))
    return joined.select(
        "customerid",
        orders.alias("purchasefrequency"),
        average.alias("averagespending"),
        F.datediff(day_or_today(as_of), F.col("lastdate")).cast("int").alias("recencyofpurchase"))


COMPUTE_BEHAVIORAL_METRICS_SQL = f"""
WITH {_DEDUP_CTE},
g AS (SELECT customerid, count(*) AS orders, sum(totalamount) AS spend, count(totalamount) AS priced,
             max({_UTC_DATE.format(c='transactiondate')}) AS lastdate
      FROM t WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT c.customerid, CAST(coalesce(g.orders, 0) AS BIGINT) AS purchasefrequency,
       CAST(CASE WHEN g.orders IS NULL THEN 0
                 ELSE CAST(sign(g.spend * 100) * ((2 * abs(CAST(g.spend * 100 AS HUGEINT)) + g.priced)
                      // (2 * g.priced)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(18,2)) AS averagespending,
       CAST(DATE '2026-01-01' - g.lastdate AS INTEGER) AS recencyofpurchase
FROM customers c LEFT JOIN g ON g.customerid = c.customerid
"""


def cohort_retention(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Share of each registration-month cohort that buys in each later month.

    cohort is the 'YYYY-MM' of registrationdate (customers without one are left out);
    month_offset counts calendar months from the cohort month to the purchase month (0 is
    the registration month; earlier purchases are ignored); customers is the number of the
    cohort's customers with a purchase in that month; retention = customers / cohort_size
    * 100. Repeated transaction rows need no extra step: only distinct (customer, month)
    pairs are kept, reduced map-side before the shuffle.
    """
    pairs = (transactions.where(F.col("customerid").isNotNull())
             .select("customerid", F.trunc(utc_date("transactiondate"), "month").alias("pmonth"))
             .distinct())
    cohorts = customers.where(F.col("registrationdate").isNotNull()).select(
        "customerid", F.trunc("registrationdate", "month").alias("cmonth"))
    sizes = cohorts.groupBy("cmonth").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = ((F.year("pmonth") - F.year("cmonth")) * 12 + F.month("pmonth") - F.month("cmonth")).cast("int")
    active = (pairs.join(cohorts, "customerid").withColumn("month_offset", offset)
              .where(F.col("month_offset") >= 0)
              .groupBy("cmonth", "month_offset").agg(F.count(F.lit(1)).alias("customers")))
    return (active.join(sizes, "cmonth")
            .select(year_month("cmonth").alias("cohort"), "month_offset", "customers", "cohort_size",
                    (F.col("customers") * 100.0 / F.col("cohort_size")).alias("retention"))
            .orderBy("cohort", "month_offset"))


COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customerid, date_trunc('month', CAST(transactiondate AT TIME ZONE 'UTC' AS DATE)) AS pm
  FROM transactions WHERE customerid IS NOT NULL),
c AS (SELECT customerid, date_trunc('month', registrationdate) AS cm FROM customers WHERE registrationdate IS NOT NULL),
s AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm),
j AS (SELECT c.cm, (year(a.pm) - year(c.cm)) * 12 + month(a.pm) - month(c.cm) AS k
      FROM a JOIN c ON c.customerid = a.customerid)
SELECT strftime(j.cm, '%Y-%m') AS cohort, CAST(j.k AS INTEGER) AS month_offset, CAST(count(*) AS BIGINT) AS customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, count(*) * 100.0 / s.cohort_size AS retention
FROM j JOIN s ON s.cm = j.cm WHERE j.k >= 0
GROUP BY j.cm, j.k, s.cohort_size ORDER BY 1, 2
"""
