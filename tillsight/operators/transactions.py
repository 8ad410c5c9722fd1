"""Transaction listings, running spend and one customer's purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.cleaning import distinct_transactions, purchases
from tillsight.functions.columns import full_name, utc_date
from tillsight.functions.ranking import running_total
from tillsight.functions.topk import Leading, first_matching
from tillsight.schema import MONEY_SUM

_DEDUP_CTE = "t AS (SELECT DISTINCT * FROM transactions)"
_UTC_DATE = "CAST({c} AT TIME ZONE 'UTC' AS DATE)"


def _top(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    df = df.orderBy(*order)
    return df.limit(limit) if limit is not None else df


def transaction_details(transactions: DataFrame, customers: DataFrame, products: DataFrame,
                        limit: int | None = 100) -> DataFrame:
    """Latest purchases with customer name, product name and category.

    Only transactions of a known customer and a known product count; newest purchase date
    first, then transaction id. With a limit, the first rows are found before any join
    (see ``tillsight.functions.topk``); without one, all distinct rows are joined.
    """
    cols = ["transactionid", "customerid", "productid", "quantity", "totalamount", "transactiondate"]
    order = [F.col("purchasedate").desc(), F.col("transactionid").asc()]
    people = customers.select("customerid", full_name().alias("customername"))
    items = products.select("productid", "productname", "category")
    if limit is not None:
        raw = (transactions.where(F.col("customerid").isNotNull() & F.col("productid").isNotNull())
               .select(*cols).withColumn("purchasedate", utc_date("transactiondate")))
        newest = Leading("purchasedate", True,
                         lambda day: F.col("transactiondate") >= F.lit(_utc_midnight(day)))
        top = first_matching(raw, order, limit, [(people, "customerid"), (items, "productid")], leading=newest)
    else:
        t = purchases(transactions, cols[1:])
        top = t.join(people, "customerid").join(items, "productid").orderBy(*order)
    return top.select("transactionid", "customername", "productname", "category", "quantity", "totalamount",
                      F.col("purchasedate").alias("transactiondate"))


TRANSACTION_DETAILS_SQL = f"""
WITH {_DEDUP_CTE}
SELECT t.transactionid, c.firstname || ' ' || c.lastname AS customername, p.productname, p.category,
       t.quantity, t.totalamount, {_UTC_DATE.format(c='t.transactiondate')} AS transactiondate
FROM t JOIN customers c ON c.customerid = t.customerid JOIN products p ON p.productid = t.productid
ORDER BY transactiondate DESC, t.transactionid LIMIT 100
"""


def transaction_history(transactions: DataFrame, customers: DataFrame, products: DataFrame,
                        limit: int | None = 100) -> DataFrame:
    """The transaction_details rows with the purchase date as the second column."""
    return transaction_details(transactions, customers, products, limit).select(
        "transactionid", "transactiondate", "customername", "productname", "category", "quantity",
        "totalamount")


TRANSACTION_HISTORY_SQL = f"""
SELECT transactionid, transactiondate, customername, productname, category, quantity, totalamount
FROM ({TRANSACTION_DETAILS_SQL})
"""


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def transactions_in_period(transactions: DataFrame, products: DataFrame,
                           start: dt.date = dt.date(2025, 7, 1), end: dt.date = dt.date(2025, 12, 31),
                           limit: int | None = 100) -> DataFrame:
    """Purchases whose UTC date lies in ``start..end`` (inclusive), earliest first.

    The bounds are also stated on the raw timestamp, so the Parquet scan skips row groups
    outside the period. With a limit, the first rows are found before the product join.
    """
    lo = _utc_midnight(start)
    hi = _utc_midnight(end + dt.timedelta(days=1))
    raw = (transactions.where((F.col("transactiondate") >= F.lit(lo)) & (F.col("transactiondate") < F.lit(hi)))
           .select("transactionid", "customerid", "productid", "totalamount", "transactiondate")
           .withColumn("purchasedate", utc_date("transactiondate"))
           .where(F.col("purchasedate").between(F.lit(start), F.lit(end))))
    order = [F.col("purchasedate").asc(), F.col("transactionid").asc()]
    items = products.select("productid", "productname")
    if limit is not None:
        earliest = Leading("purchasedate", False,
                           lambda day: F.col("transactiondate") < F.lit(_utc_midnight(day + dt.timedelta(days=1))))
        top = first_matching(raw.where(F.col("productid").isNotNull()), order, limit, [(items, "productid")],
                             leading=earliest)
    else:
        top = distinct_transactions(raw).join(items, "productid").orderBy(*order)
    return top.select("transactionid", "customerid", "productname", "totalamount",
                      F.col("purchasedate").alias("transactiondate"))


TRANSACTIONS_IN_PERIOD_SQL = f"""
WITH {_DEDUP_CTE}
SELECT t.transactionid, t.customerid, p.productname, t.totalamount,
       {_UTC_DATE.format(c='t.transactiondate')} AS transactiondate
FROM t JOIN products p ON p.productid = t.productid
WHERE {_UTC_DATE.format(c='t.transactiondate')} BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
ORDER BY transactiondate, t.transactionid LIMIT 100
"""


def cumulative_spend(transactions: DataFrame, customers: DataFrame, limit: int | None = 100) -> DataFrame:
    """Running spend per customer over time, ordered by customer, date and transaction.

    With a limit, only the first ``limit`` rows of that order are needed, and a row's
    running total depends only on earlier rows of its customer, which all come before it
    in the same order. So the first rows are found first (see ``tillsight.functions.topk``)
    and the running sum is computed over them alone. Without a limit the running sum is
    computed for every customer with a range-partitioned prefix sum, so a very active
    customer is spread over many tasks.
    """
    order = [F.col("customerid").asc(), F.col("purchasedate").asc(), F.col("transactionid").asc()]
    people = customers.select("customerid", full_name().alias("customername"))
    if limit is not None:
        raw = (transactions.where(F.col("customerid").isNotNull())
               .select("transactionid", "customerid", "totalamount", "transactiondate")
               .withColumn("purchasedate", utc_date("transactiondate")))
        smallest = Leading("customerid", False, lambda cid: F.col("customerid") <= F.lit(cid), buckets=4096)
        top = first_matching(raw, order, limit, [(people, "customerid")], leading=smallest)
        w = (Window.partitionBy("customerid").orderBy("purchasedate", "transactionid")
             .rowsBetween(Window.unboundedPreceding, 0))
        out = top.withColumn("cumulativespend", F.sum("totalamount").over(w))
    else:
        t = purchases(transactions, ["customerid", "totalamount", "transactiondate"])
        t = t.join(customers.select("customerid"), "customerid", "left_semi")
        run = running_total(t, ["customerid"], [F.col("purchasedate").asc(), F.col("transactionid").asc()],
                            "totalamount", "cumulativespend")
        out = run.join(people, "customerid")
    return out.select("customerid", "customername", F.col("purchasedate").alias("transactiondate"),
                      "totalamount", F.col("cumulativespend").cast(MONEY_SUM).alias("cumulativespend"),
                      "transactionid").orderBy(*order).drop("transactionid")


CUMULATIVE_SPEND_SQL = f"""
WITH {_DEDUP_CTE}
SELECT t.customerid, c.firstname || ' ' || c.lastname AS customername,
       {_UTC_DATE.format(c='t.transactiondate')} AS transactiondate, t.totalamount,
       CAST(sum(t.totalamount) OVER (PARTITION BY t.customerid
            ORDER BY {_UTC_DATE.format(c='t.transactiondate')}, t.transactionid
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulativespend
FROM t JOIN customers c ON c.customerid = t.customerid
ORDER BY t.customerid, transactiondate, t.transactionid LIMIT 100
"""


def customer_transactions(transactions: DataFrame, products: DataFrame, customerid: int) -> DataFrame:
    """One customer's purchases with product, category and running spend, newest first.

    The running spend accumulates oldest first. It is a range-partitioned prefix sum, so
    even a customer holding a large share of all rows is processed by many tasks.
    """
    mine = transactions.where(F.col("customerid") == F.lit(customerid))
    t = purchases(mine, ["productid", "quantity", "totalamount", "transactiondate"])
    t = t.join(products.select("productid", "productname", "category"), "productid")
    run = running_total(t, [], [F.col("purchasedate").asc(), F.col("transactionid").asc()],
                        "totalamount", "cumulativespend")
    return run.select("transactionid", F.col("purchasedate").alias("transactiondate"), "productname",
                      "category", "quantity", "totalamount",
                      F.col("cumulativespend").cast(MONEY_SUM).alias("cumulativespend")).orderBy(
        F.col("transactiondate").desc(), F.col("transactionid").desc())


def customer_transactions_sql(customerid: int | str) -> str:
    """DuckDB text; ``customerid`` is a number or a scalar SQL expression."""
    return f"""
WITH {_DEDUP_CTE}
SELECT t.transactionid, {_UTC_DATE.format(c='t.transactiondate')} AS transactiondate, p.productname,
       p.category, t.quantity, t.totalamount,
       CAST(sum(t.totalamount) OVER (ORDER BY {_UTC_DATE.format(c='t.transactiondate')}, t.transactionid
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulativespend
FROM t JOIN products p ON p.productid = t.productid
WHERE t.customerid = {customerid}
ORDER BY transactiondate DESC, t.transactionid DESC
"""


def customer_category_spend(transactions: DataFrame, products: DataFrame, customerid: int) -> DataFrame:
    """One customer's spend and units per product category, highest spend first."""
    mine = transactions.where(F.col("customerid") == F.lit(customerid))
    t = purchases(mine, ["productid", "quantity", "totalamount"])
    t = t.join(products.select("productid", "category"), "productid")
    return (t.groupBy("category")
            .agg(F.sum("totalamount").cast(MONEY_SUM).alias("spent"), F.sum("quantity").cast("long").alias("units"))
            .orderBy(F.col("spent").desc_nulls_first()))


def customer_category_spend_sql(customerid: int | str) -> str:
    """DuckDB text; ``customerid`` is a number or a scalar SQL expression."""
    return f"""
WITH {_DEDUP_CTE}
SELECT p.category, CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS spent, CAST(sum(t.quantity) AS BIGINT) AS units
FROM t JOIN products p ON p.productid = t.productid
WHERE t.customerid = {customerid}
GROUP BY p.category ORDER BY spent DESC NULLS FIRST
"""


def busiest_customer(transactions: DataFrame) -> DataFrame:
    """The customer id with the most distinct transactions (ties to the smaller id)."""
    t = purchases(transactions.where(F.col("customerid").isNotNull()), ["customerid"])
    return (t.groupBy("customerid").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("customerid").asc()).limit(1).select("customerid"))


BUSIEST_CUSTOMER_SQL = f"""
WITH {_DEDUP_CTE}
SELECT customerid FROM t WHERE customerid IS NOT NULL
GROUP BY customerid ORDER BY count(*) DESC, customerid LIMIT 1
"""


# The drill-downs of the busiest customer, as the standard report set shows them.
BUSIEST_CUSTOMER_TRANSACTIONS_SQL = customer_transactions_sql(f"({BUSIEST_CUSTOMER_SQL})")
BUSIEST_CUSTOMER_CATEGORY_SPEND_SQL = customer_category_spend_sql(f"({BUSIEST_CUSTOMER_SQL})")
