"""Revenue reports: by category, by month, by segment, and buyer tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments, distinct_transactions, purchases, spread
from tillsight.functions.columns import mean_2dp, utc_date, year_month
from tillsight.schema import BUYER_TIERS, CATEGORIES, MONEY_SUM

_DEDUP_CTE = "t AS (SELECT DISTINCT * FROM transactions)"
_CURRENT_SEGMENT_CTE = """cs AS (
  SELECT * FROM segmentation_results
  QUALIFY row_number() OVER (PARTITION BY customerid
                             ORDER BY segmentationdate DESC, segmentationid DESC) = 1)"""
_MEAN_2DP = ("CAST(sign(sum({x}) * 100) * ((2 * abs(CAST(sum({x}) * 100 AS HUGEINT)) + count({x}))"
             " // (2 * count({x}))) AS DECIMAL(38,0)) * 0.01")


def _duck_mean_2dp(x: str) -> str:
    """DuckDB text for the half-up 2-place mean of a money column, in integer cents."""
    return f"CAST({_MEAN_2DP.format(x=x)} AS DECIMAL(38,2))"


def category_revenue(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per product category.

    Sales are first summed per product, so the catalog join sees one row per product and
    the best-selling product's rows are combined map-side before any shuffle.
    """
    t = distinct_transactions(transactions, ["transactionid", "productid", "totalamount"])
    per_product = t.groupBy("productid").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("totalamount").alias("_revenue"),
        F.count("totalamount").alias("_priced"))
    by_category = (per_product.join(products.select("productid", "category"), "productid")
                   .groupBy("category")
                   .agg(F.sum("_orders").alias("totalorders"), F.sum("_revenue").alias("_rev"),
                        F.sum("_priced").alias("_n")))
    return by_category.select(
        "category", F.col("totalorders").cast("long").alias("totalorders"),
        F.col("_rev").cast(MONEY_SUM).alias("totalrevenue"),
        mean_2dp(F.col("_rev"), F.col("_n")).alias("avgordervalue"),
    ).orderBy(F.col("totalrevenue").desc_nulls_first())


CATEGORY_REVENUE_SQL = f"""
WITH {_DEDUP_CTE}
SELECT p.category, CAST(count(*) AS BIGINT) AS totalorders,
       CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS totalrevenue,
       {_duck_mean_2dp('t.totalamount')} AS avgordervalue
FROM t JOIN products p ON p.productid = t.productid
GROUP BY p.category ORDER BY totalrevenue DESC NULLS FIRST
"""


def _monthly_base(transactions: DataFrame) -> DataFrame:
    return purchases(transactions, ["customerid", "totalamount", "transactiondate"]).withColumn(
        "month", year_month("purchasedate"))


def monthly_revenue_all(transactions: DataFrame) -> DataFrame:
    """Revenue, distinct buyers and orders per 'YYYY-MM' purchase month (UTC), ascending."""
    return (_monthly_base(transactions).groupBy("month")
            .agg(F.sum("totalamount").cast(MONEY_SUM).alias("revenue"),
                 F.count_distinct("customerid").alias("active_customers"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy("month"))


MONTHLY_REVENUE_ALL_SQL = f"""
WITH {_DEDUP_CTE}
SELECT strftime(CAST(transactiondate AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT customerid) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS orders
FROM t GROUP BY 1 ORDER BY 1
"""


def mom_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Add month-over-month revenue growth in percent against the previous month present.

    The monthly series has one row per month, so ordering it in one partition is cheap.
    Growth is NULL for the first month and when the previous revenue is 0.
    """
    prev = F.lag("revenue").over(Window.orderBy("month"))
    growth = (F.col("revenue").cast("double") / F.nullif(prev, F.lit(0)).cast("double") - 1.0) * 100.0
    return monthly.withColumn("mom_growth", growth).orderBy("month")


MOM_REVENUE_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_ALL_SQL})
SELECT month, revenue, active_customers, orders,
       (CAST(revenue AS DOUBLE) / CAST(nullif(lag(revenue) OVER (ORDER BY month), 0) AS DOUBLE) - 1) * 100
         AS mom_growth
FROM m ORDER BY month
"""


def approx_monthly_buyers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly revenue and orders with a HyperLogLog estimate of distinct buyers.

    The estimate keeps a fixed-size sketch per month instead of every (month, customer)
    pair; ``rsd`` is its relative standard deviation.
    """
    return (_monthly_base(transactions).groupBy("month")
            .agg(F.sum("totalamount").cast(MONEY_SUM).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customerid", rsd).cast("double").alias("approx_buyers"))
            .orderBy("month"))


def _segment_purchases(transactions: DataFrame, segmentation: DataFrame, keys: list[str],
                       columns: list[str]) -> DataFrame:
    """Distinct purchases summed per (keys, customer), joined to the customer's segment."""
    t = purchases(transactions, columns)
    if "purchasedate" in t.columns:
        t = t.withColumn("month", year_month("purchasedate"))
    per_customer = (t.where(F.col("customerid").isNotNull())
                    .groupBy(*keys, "customerid").agg(F.sum("totalamount").alias("_revenue")))
    seg = current_segments(segmentation).select("customerid", "segmentlabel")
    return per_customer.join(seg, "customerid")


def revenue_per_segment_monthly(transactions: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Monthly revenue split by the buyer's current segment."""
    base = _segment_purchases(transactions, segmentation, ["month"],
                              ["customerid", "totalamount", "transactiondate"])
    return (base.groupBy("month", "segmentlabel")
            .agg(F.sum("_revenue").cast(MONEY_SUM).alias("revenue"))
            .orderBy(F.col("month").asc(), F.col("revenue").desc_nulls_first()))


REVENUE_PER_SEGMENT_MONTHLY_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE}
SELECT strftime(CAST(t.transactiondate AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month, cs.segmentlabel,
       CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS revenue
FROM t JOIN cs ON cs.customerid = t.customerid
GROUP BY 1, 2 ORDER BY 1, revenue DESC NULLS FIRST
"""


def segment_revenue_share(transactions: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Each segment's share, in percent, of monthly revenue and of the month's active customers.

    Buyers without a segment are left out of the totals too. Shares of revenue are NULL where a
    segment has no known amount or the month's revenue is 0.
    """
    base = _segment_purchases(transactions, segmentation, ["month"], ["customerid", "totalamount", "transactiondate"])
    parts = base.groupBy("month", "segmentlabel").agg(F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
                                                      F.count("*").alias("active_customers"))
    month = Window.partitionBy("month")
    whole = F.nullif(F.sum("revenue").over(month).cast("double"), F.lit(0.0))
    return parts.select(
        "month", "segmentlabel", "revenue", (F.col("revenue").cast("double") / whole * 100).alias("revenue_share"),
        "active_customers", (F.col("active_customers") / F.sum("active_customers").over(month) * 100).alias("customer_share"),
    ).orderBy(F.col("month").asc(), F.col("revenue").desc())


SEGMENT_REVENUE_SHARE_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE},
g AS (SELECT strftime(CAST(t.transactiondate AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month, cs.segmentlabel,
             CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT t.customerid) AS active_customers
      FROM t JOIN cs ON cs.customerid = t.customerid GROUP BY 1, 2)
SELECT month, segmentlabel, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER m AS DOUBLE), 0) * 100 AS revenue_share,
       active_customers, CAST(active_customers AS DOUBLE) / sum(active_customers) OVER m * 100 AS customer_share
FROM g WINDOW m AS (PARTITION BY month) ORDER BY month, revenue DESC NULLS LAST
"""


def _category_segment_base(transactions: DataFrame, products: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Per (category, customer) revenue of known products, with the customer's segment.

    Products are looked up in a hash table of the catalog: sorting purchases by product would take
    memory for all purchases of a best-seller in one task.
    """
    rows = transactions.count()
    t = distinct_transactions(spread(transactions, "transactionid", rows), ["transactionid", "productid", "customerid", "totalamount"])
    with_category = t.join(products.select("productid", "category").hint("shuffle_hash"), "productid")
    per_customer = (spread(with_category.where(F.col("customerid").isNotNull()), "customerid", rows)
                    .groupBy("category", "customerid").agg(F.sum("totalamount").alias("_revenue")))
    seg = current_segments(segmentation).select("customerid", "segmentlabel")
    return per_customer.join(seg, "customerid")


def category_segment_heatmap(transactions: DataFrame, products: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Revenue and distinct buyers for every (category, segment) pair present."""
    base = _category_segment_base(transactions, products, segmentation)
    return (base.groupBy("category", "segmentlabel")
            .agg(F.sum("_revenue").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("buyers"))
            .orderBy(F.col("category").asc_nulls_last(), F.col("revenue").desc_nulls_first()))


CATEGORY_SEGMENT_HEATMAP_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE}
SELECT p.category, cs.segmentlabel, CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT t.customerid) AS BIGINT) AS buyers
FROM t JOIN products p ON p.productid = t.productid JOIN cs ON cs.customerid = t.customerid
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, revenue DESC NULLS FIRST
"""


def segment_category_pivot(transactions: DataFrame, products: DataFrame, segmentation: DataFrame,
                           categories: list[str] | None = None) -> DataFrame:
    """Segment by category revenue matrix: one row per segment, one column per category.

    The category list is fixed (alphabetical), so the pivot needs no extra pass to find
    its values and the output schema does not depend on the data.
    """
    cats = sorted(categories or CATEGORIES)
    base = _category_segment_base(transactions, products, segmentation)
    wide = base.groupBy("segmentlabel").pivot("category", cats).agg(F.sum("_revenue"))
    return wide.select("segmentlabel", *[
        F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast(MONEY_SUM).alias(c) for c in cats])


SEGMENT_CATEGORY_PIVOT_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE},
b AS (SELECT cs.segmentlabel, p.category, t.totalamount
      FROM t JOIN products p ON p.productid = t.productid JOIN cs ON cs.customerid = t.customerid)
SELECT segmentlabel,
""" + ",\n".join(
    f"  CAST(coalesce(sum(totalamount) FILTER (WHERE category = '{c}'), 0) AS DECIMAL(38,2)) AS \"{c}\""
    for c in sorted(CATEGORIES)) + "\nFROM b GROUP BY segmentlabel\n"


def buyer_tier(count: str = "cnt"):
    c = F.col(count)
    return (F.when(c == 1, F.lit(BUYER_TIERS[0])).when(c <= 3, F.lit(BUYER_TIERS[1]))
            .when(c <= 6, F.lit(BUYER_TIERS[2])).otherwise(F.lit(BUYER_TIERS[3])))


def repeat_vs_onetime(transactions: DataFrame) -> DataFrame:
    """Buyers grouped into tiers by order count, with tier size and average total spend."""
    t = distinct_transactions(transactions, ["transactionid", "customerid", "totalamount"])
    per_buyer = (t.where(F.col("customerid").isNotNull()).groupBy("customerid")
                 .agg(F.count(F.lit(1)).alias("cnt"), F.sum("totalamount").alias("total")))
    return (per_buyer.groupBy(buyer_tier().alias("buyer_type"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("total").alias("_s"), F.count("total").alias("_n"))
            .select("buyer_type", "customers", mean_2dp(F.col("_s"), F.col("_n")).alias("avg_spend"))
            .orderBy(F.col("customers").desc()))


REPEAT_VS_ONETIME_SQL = f"""
WITH {_DEDUP_CTE},
b AS (SELECT customerid, count(*) AS cnt, sum(totalamount) AS total FROM t
      WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT CASE WHEN cnt = 1 THEN 'One-time buyers' WHEN cnt <= 3 THEN 'Occasional (2-3×)'
            WHEN cnt <= 6 THEN 'Regular (4-6×)' ELSE 'Loyal (7×+)' END AS buyer_type,
       CAST(count(*) AS BIGINT) AS customers, {_duck_mean_2dp('total')} AS avg_spend
FROM b GROUP BY 1 ORDER BY customers DESC
"""


def category_monthly_revenue(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue and orders per product category, with growth in percent against the
    category's previous month present (NULL for its first month or a zero base).

    Sales are summed per (product, month) before the catalog join; the growth window runs
    per category over its months only.
    """
    t = purchases(transactions, ["productid", "totalamount", "transactiondate"]).withColumn(
        "month", year_month("purchasedate"))
    per_product = t.groupBy("productid", "month").agg(
        F.sum("totalamount").alias("_revenue"), F.count(F.lit(1)).alias("_orders"))
    monthly = (per_product.join(products.select("productid", "category"), "productid")
               .groupBy("category", "month")
               .agg(F.sum("_revenue").cast(MONEY_SUM).alias("revenue"), F.sum("_orders").cast("long").alias("orders")))
    prev = F.lag("revenue").over(Window.partitionBy("category").orderBy("month"))
    growth = (F.col("revenue").cast("double") / F.nullif(prev, F.lit(0)).cast("double") - 1.0) * 100.0
    return (monthly.select("month", "category", "revenue", "orders", growth.alias("mom_growth"))
            .orderBy(F.col("month").asc(), F.col("category").asc_nulls_last()))


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {_DEDUP_CTE},
m AS (
  SELECT strftime(CAST(t.transactiondate AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month, p.category,
         CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS orders
  FROM t JOIN products p ON p.productid = t.productid GROUP BY 1, 2)
SELECT month, category, revenue, orders,
       (CAST(revenue AS DOUBLE) / CAST(nullif(lag(revenue) OVER (PARTITION BY category ORDER BY month), 0) AS DOUBLE)
        - 1) * 100 AS mom_growth
FROM m ORDER BY month, category NULLS LAST
"""


def category_affinity(transactions: DataFrame, products: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """How often two product categories are bought by the same customer in the same month.

    A basket is a (customer, month) with at least one purchase of a known product by a known
    customer id. For each pair of listed categories: customer_months = baskets holding both,
    support = that share of all baskets, lift = support / (share holding a) / (share holding
    b); lift above 1 means the pair goes together more often than by chance. A basket is one
    number with a bit per listed category, and baskets are counted by that number, so no pairs
    are ever generated per basket and a task keeps little of each.
    """
    cats = sorted(categories or CATEGORIES)
    day = utc_date("transactiondate")
    listed = F.create_map(*[F.lit(x) for i, c in enumerate(cats) for x in (c, 1 << i)])
    bits = products.select("productid", F.coalesce(F.try_element_at(listed, "category"), F.lit(0)).cast("long").alias("_bit"))
    baskets = (transactions.where(F.col("customerid").isNotNull())
               .select("customerid", "productid", (F.year(day) * 12 + F.month(day)).alias("month"))
               .join(bits, "productid").groupBy("customerid", "month").agg(F.bit_or("_bit").alias("_bits")))
    kinds = baskets.groupBy("_bits").agg(F.count(F.lit(1)).alias("_n"))
    holds = lambda *found: F.coalesce(F.sum(F.when(F.col("_bits").bitwiseAND(sum(1 << i for i in found)) == sum(1 << i for i in found), F.col("_n"))), F.lit(0))
    pairs = [(a, b) for i, a in enumerate(cats) for b in cats[i + 1:]]
    sums = kinds.agg(
        F.sum("_n").alias("_baskets"),
        *[holds(i).alias(f"_n_{i}") for i in range(len(cats))],
        *[holds(cats.index(a), cats.index(b)).alias(f"_p_{k}") for k, (a, b) in enumerate(pairs)])
    index = {c: i for i, c in enumerate(cats)}
    rows = F.array(*[
        F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b"),
                 F.col(f"_p_{k}").alias("customer_months"),
                 F.col(f"_n_{index[a]}").alias("_na"), F.col(f"_n_{index[b]}").alias("_nb"))
        for k, (a, b) in enumerate(pairs)])
    out = sums.where(F.col("_baskets") > 0).select("_baskets", F.inline(rows))
    baskets = F.col("_baskets").cast("double")
    return out.select(
        "category_a", "category_b", F.col("customer_months").cast("long").alias("customer_months"),
        (F.col("customer_months") / baskets).alias("support"),
        (F.col("customer_months") * baskets / F.nullif(F.col("_na") * F.col("_nb"), F.lit(0))).cast("double").alias(
            "lift"),
    ).orderBy(F.col("lift").desc_nulls_last(), "category_a", "category_b")


CATEGORY_AFFINITY_SQL = """
WITH b AS (
  SELECT DISTINCT t.customerid, strftime(CAST(t.transactiondate AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS m, p.category
  FROM transactions t JOIN products p ON p.productid = t.productid WHERE t.customerid IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customerid, m FROM b)),
cats AS (SELECT unnest(['Beauty', 'Books', 'Clothing', 'Electronics', 'Home', 'Other', 'Sports']) AS c),
single AS (SELECT c, (SELECT count(*) FROM b WHERE b.category = cats.c) AS n FROM cats),
pairs AS (SELECT x.c AS a, y.c AS b FROM cats x JOIN cats y ON x.c < y.c),
both_ AS (SELECT pairs.a, pairs.b,
                 (SELECT count(*) FROM b b1 JOIN b b2 ON b1.customerid = b2.customerid AND b1.m = b2.m
                  WHERE b1.category = pairs.a AND b2.category = pairs.b) AS n
          FROM pairs)
SELECT both_.a AS category_a, both_.b AS category_b, CAST(both_.n AS BIGINT) AS customer_months,
       both_.n / (SELECT n FROM total)::DOUBLE AS support,
       CAST(both_.n * (SELECT n FROM total)::DOUBLE / nullif(sa.n * sb.n, 0) AS DOUBLE) AS lift
FROM both_ JOIN single sa ON sa.c = both_.a JOIN single sb ON sb.c = both_.b
ORDER BY lift DESC NULLS LAST, category_a, category_b
"""
