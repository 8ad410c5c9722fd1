"""Catalog listings, product search, product drill-down and best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments, distinct_transactions, purchases
from tillsight.functions.columns import contains_ci, full_name, year_month
from tillsight.functions.topk import top_known
from tillsight.schema import MONEY_SUM

_DEDUP_CTE = "t AS (SELECT DISTINCT * FROM transactions)"
_CURRENT_SEGMENT_CTE = """cs AS (
  SELECT * FROM segmentation_results
  QUALIFY row_number() OVER (PARTITION BY customerid
                             ORDER BY segmentationdate DESC, segmentationid DESC) = 1)"""


def _top(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    df = df.orderBy(*order)
    return df.limit(limit) if limit is not None else df


def product_catalog(products: DataFrame, limit: int | None = 100) -> DataFrame:
    """The catalog from most to least expensive; unknown prices first."""
    return _top(products, [F.col("price").desc_nulls_first(), F.col("productid").asc()], limit).select(
        "productid", "productname", "category", "price")


PRODUCT_CATALOG_SQL = """
SELECT productid, productname, category, price FROM products
ORDER BY price DESC NULLS FIRST, productid LIMIT 100
"""


def products_under_price(products: DataFrame, category: str = "Electronics", below: float = 300,
                         limit: int | None = 100) -> DataFrame:
    """Cheapest products of one category strictly below a price, for promotions."""
    hits = products.where((F.col("category") == F.lit(category)) & (F.col("price") < F.lit(below)))
    return _top(hits, [F.col("price").asc(), F.col("productid").asc()], limit).select(
        "productid", "productname", "price")


PRODUCTS_UNDER_PRICE_SQL = """
SELECT productid, productname, price FROM products
WHERE category = 'Electronics' AND price < 300
ORDER BY price, productid LIMIT 100
"""


def recent_products(products: DataFrame, limit: int | None = 10) -> DataFrame:
    """Most recently added products: highest id first."""
    return _top(products, [F.col("productid").desc()], limit).select(
        "productid", "productname", "category", "price")


RECENT_PRODUCTS_SQL = """
SELECT productid, productname, category, price FROM products ORDER BY productid DESC LIMIT 10
"""


def _sales_by_product(transactions: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Revenue, units and distinct buyers per product, for the products in ``product_ids``.

    The transactions are cut down to the chosen products before deduplication, so a narrow
    search only shuffles the matching rows. The distinct-buyer count aggregates on
    (product, customer) first, which keeps a best-selling product spread over many tasks.
    """
    t = distinct_transactions(
        transactions.join(product_ids, "productid", "left_semi"),
        ["transactionid", "productid", "customerid", "quantity", "totalamount"])
    return t.groupBy("productid").agg(
        F.sum("totalamount").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count_distinct("customerid").alias("_buyers"))


def product_search(products: DataFrame, transactions: DataFrame, term: str = "electronics",
                   limit: int | None = 30) -> DataFrame:
    """Products whose name or category contains ``term``, with sales; unsold show zeros."""
    hits = products.where(contains_ci("productname", term) | contains_ci("category", term))
    sales = _sales_by_product(transactions, hits.select("productid"))
    out = hits.join(sales, "productid", "left").select(
        "productid", "productname", "category", "price",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("totalrevenue"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("unitssold"),
        F.coalesce(F.col("_buyers"), F.lit(0)).cast("long").alias("uniquebuyers"))
    return _top(out, [F.col("totalrevenue").desc(), F.col("productid").asc()], limit)


PRODUCT_SEARCH_SQL = f"""
WITH {_DEDUP_CTE},
hits AS (SELECT * FROM products
         WHERE contains(lower(productname), 'electronics') OR contains(lower(category), 'electronics'))
SELECT h.productid, h.productname, h.category, h.price,
       CAST(coalesce(sum(t.totalamount), 0) AS DECIMAL(38,2)) AS totalrevenue,
       CAST(coalesce(sum(t.quantity), 0) AS BIGINT) AS unitssold,
       CAST(count(DISTINCT t.customerid) AS BIGINT) AS uniquebuyers
FROM hits h LEFT JOIN t ON t.productid = h.productid
GROUP BY h.productid, h.productname, h.category, h.price
ORDER BY totalrevenue DESC, h.productid LIMIT 30
"""


def product_profile(products: DataFrame, transactions: DataFrame,
                    name: str = "Reusable Tote Bag") -> DataFrame:
    """Sales card of the product named exactly ``name`` (the best-selling one if repeated)."""
    named = products.where(F.col("productname") == F.lit(name))
    sales = _sales_by_product(transactions, named.select("productid"))
    cards = named.join(sales, "productid", "left").select(
        "productid", "category",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("totalrevenue"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("unitssold"),
        F.coalesce(F.col("_buyers"), F.lit(0)).cast("long").alias("uniquebuyers"))
    return cards.orderBy(F.col("totalrevenue").desc(), F.col("productid").asc()).limit(1)


PRODUCT_PROFILE_SQL = f"""
WITH {_DEDUP_CTE},
named AS (SELECT * FROM products WHERE productname = 'Reusable Tote Bag')
SELECT n.productid, n.category,
       CAST(coalesce(sum(t.totalamount), 0) AS DECIMAL(38,2)) AS totalrevenue,
       CAST(coalesce(sum(t.quantity), 0) AS BIGINT) AS unitssold,
       CAST(count(DISTINCT t.customerid) AS BIGINT) AS uniquebuyers
FROM named n LEFT JOIN t ON t.productid = n.productid
GROUP BY n.productid, n.category
ORDER BY totalrevenue DESC, n.productid LIMIT 1
"""


def _matching_purchases(products: DataFrame, transactions: DataFrame, name: str,
                        columns: list[str], exact: bool = False) -> DataFrame:
    """Distinct purchases of the products whose name contains ``name`` (any case), or whose
    name equals it when ``exact``."""
    match = F.col("productname") == F.lit(name) if exact else contains_ci("productname", name)
    hits = products.where(match).select("productid")
    return purchases(transactions.join(hits, "productid", "left_semi"), columns)


def product_monthly(products: DataFrame, transactions: DataFrame, name: str = "tote",
                    exact: bool = False) -> DataFrame:
    """Monthly revenue, units and distinct buyers of products whose name contains ``name``
    (a literal, case-insensitive match; ``exact`` compares whole names instead)."""
    t = _matching_purchases(products, transactions, name,
                            ["productid", "customerid", "quantity", "totalamount", "transactiondate"], exact)
    return (t.groupBy(year_month("purchasedate").alias("month"))
            .agg(F.sum("totalamount").cast(MONEY_SUM).alias("revenue"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.count_distinct("customerid").alias("unique_buyers"))
            .orderBy("month"))


PRODUCT_MONTHLY_SQL = f"""
WITH {_DEDUP_CTE}
SELECT strftime(CAST(t.transactiondate AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month,
       CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(t.quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT t.customerid) AS BIGINT) AS unique_buyers
FROM t JOIN products p ON p.productid = t.productid
WHERE contains(lower(p.productname), 'tote')
GROUP BY 1 ORDER BY 1
"""


def product_buyers(transactions: DataFrame, customers: DataFrame, products: DataFrame,
                   segmentation: DataFrame, name: str = "tote", limit: int | None = 50,
                   exact: bool = False) -> DataFrame:
    """Top buyers of products whose name contains ``name`` (or equals it when ``exact``),
    with contact data and segment.

    Purchases are reduced to one row per customer before the customer and segment joins.
    """
    t = _matching_purchases(products, transactions, name,
                            ["productid", "customerid", "quantity", "totalamount", "transactiondate"], exact)
    per_customer = t.groupBy("customerid").agg(
        F.sum("totalamount").cast(MONEY_SUM).alias("totalspent"),
        F.sum("quantity").cast("long").alias("unitsbought"),
        F.count(F.lit(1)).alias("orders"),
        F.max("purchasedate").alias("lastpurchase"))
    seg = current_segments(segmentation).select("customerid", "segmentlabel")
    people = customers.select("customerid", full_name().alias("customername"), "email")
    top = top_known(per_customer.where(F.col("customerid").isNotNull()),
                    [F.col("totalspent").desc_nulls_first(), F.col("customerid").asc()], limit,
                    [(people, "customerid"), (seg, "customerid")])
    return top.select("customerid", "customername", "email", "segmentlabel", "totalspent", "unitsbought", "orders",
                      "lastpurchase")


PRODUCT_BUYERS_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname || ' ' || c.lastname AS customername, c.email, cs.segmentlabel,
       CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS totalspent,
       CAST(sum(t.quantity) AS BIGINT) AS unitsbought,
       CAST(count(*) AS BIGINT) AS orders,
       max(CAST(t.transactiondate AT TIME ZONE 'UTC' AS DATE)) AS lastpurchase
FROM t JOIN products p ON p.productid = t.productid
JOIN customers c ON c.customerid = t.customerid
JOIN cs ON cs.customerid = t.customerid
WHERE contains(lower(p.productname), 'tote')
GROUP BY c.customerid, customername, c.email, cs.segmentlabel
ORDER BY totalspent DESC NULLS FIRST, c.customerid LIMIT 50
"""


def product_by_segment(transactions: DataFrame, products: DataFrame, segmentation: DataFrame,
                       name: str = "tote", exact: bool = False) -> DataFrame:
    """Revenue, units and distinct buyers of matching products per current segment."""
    t = _matching_purchases(products, transactions, name,
                            ["productid", "customerid", "quantity", "totalamount"], exact)
    per_customer = t.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.sum("totalamount").alias("_revenue"), F.sum("quantity").alias("_units"))
    seg = current_segments(segmentation).select("customerid", "segmentlabel")
    return (per_customer.join(seg, "customerid")
            .groupBy("segmentlabel")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
                 F.sum("_units").cast("long").alias("units"))
            .orderBy(F.col("revenue").desc_nulls_first()))


PRODUCT_BY_SEGMENT_SQL = f"""
WITH {_DEDUP_CTE}, {_CURRENT_SEGMENT_CTE}
SELECT cs.segmentlabel, CAST(count(DISTINCT t.customerid) AS BIGINT) AS buyers,
       CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS revenue, CAST(sum(t.quantity) AS BIGINT) AS units
FROM t JOIN products p ON p.productid = t.productid
JOIN cs ON cs.customerid = t.customerid
WHERE contains(lower(p.productname), 'tote')
GROUP BY cs.segmentlabel ORDER BY revenue DESC NULLS FIRST
"""


def top_products_by_units(transactions: DataFrame, products: DataFrame, limit: int | None = 5) -> DataFrame:
    """Best sellers by units (returns subtract), per product id, so namesakes stay apart."""
    t = distinct_transactions(transactions, ["transactionid", "productid", "quantity"])
    units = t.groupBy("productid").agg(F.sum("quantity").cast("long").alias("totalsold"))
    out = units.join(products.select("productid", "productname", "category"), "productid")
    top = _top(out, [F.col("totalsold").desc_nulls_first(), F.col("productid").asc()], limit)
    return top.select("productname", "category", "totalsold")


TOP_PRODUCTS_BY_UNITS_SQL = f"""
WITH {_DEDUP_CTE}
SELECT p.productname, p.category, CAST(sum(t.quantity) AS BIGINT) AS totalsold
FROM t JOIN products p ON p.productid = t.productid
GROUP BY p.productid, p.productname, p.category
ORDER BY totalsold DESC NULLS FIRST, p.productid LIMIT 5
"""


def top_product_per_category(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Best-selling product name by revenue in each category, ties included.

    Products sharing a name within a category are merged. Sales are summed per product
    before the join, so the catalog join and the ranking see one row per product.
    """
    t = distinct_transactions(transactions, ["transactionid", "productid", "quantity", "totalamount"])
    per_product = t.groupBy("productid").agg(F.sum("totalamount").alias("_r"), F.sum("quantity").alias("_u"))
    named = (per_product.join(products.select("productid", "productname", "category"), "productid")
             .groupBy("category", "productname")
             .agg(F.sum("_r").cast(MONEY_SUM).alias("totalrevenue"),
                  F.sum("_u").cast("long").alias("totalunitssold")))
    best = Window.partitionBy("category").orderBy(F.col("totalrevenue").desc_nulls_first())
    return (named.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") == 1)
            .select("category", "productname", "totalrevenue", "totalunitssold"))


TOP_PRODUCT_PER_CATEGORY_SQL = f"""
WITH {_DEDUP_CTE},
named AS (
  SELECT p.category, p.productname, CAST(sum(t.totalamount) AS DECIMAL(38,2)) AS totalrevenue,
         CAST(sum(t.quantity) AS BIGINT) AS totalunitssold
  FROM t JOIN products p ON p.productid = t.productid
  GROUP BY p.category, p.productname)
SELECT category, productname, totalrevenue, totalunitssold FROM named
QUALIFY rank() OVER (PARTITION BY category ORDER BY totalrevenue DESC NULLS FIRST) = 1
"""
