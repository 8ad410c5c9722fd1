"""Churn risk: candidates, scores, summary, worklist, and the overview KPIs."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments
from tillsight.functions.columns import full_name, ratio_half_even
from tillsight.functions.topk import top_known
from tillsight.operators.metrics import active_customers
from tillsight.operators.revenue import category_revenue
from tillsight.operators.segments import high_value_count
from tillsight.operators.customers import customer_count
from tillsight.schema import MONEY_SUM

_CURRENT_SEGMENT_CTE = """cs AS (
  SELECT * FROM segmentation_results
  QUALIFY row_number() OVER (PARTITION BY customerid
                             ORDER BY segmentationdate DESC, segmentationid DESC) = 1)"""


def _at_risk(metrics: DataFrame, days: int, min_orders: int) -> DataFrame:
    return metrics.where((F.col("recencyofpurchase") > days) & (F.col("purchasefrequency") >= min_orders))


def churn_count(metrics: DataFrame, days: int = 180, min_orders: int = 2) -> DataFrame:
    """Customers inactive for more than ``days`` after at least ``min_orders`` orders, as ``v``."""
    return _at_risk(metrics, days, min_orders).agg(F.count(F.lit(1)).alias("v"))


CHURN_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS v FROM behavioral_metrics
WHERE recencyofpurchase > 180 AND purchasefrequency >= 2
"""


def churn_candidates(metrics: DataFrame, customers: DataFrame, segmentation: DataFrame, days: int = 180,
                     min_orders: int = 2, limit: int | None = 300) -> DataFrame:
    """Churn-risk customers, longest inactive first, with contact data, segment and metrics."""
    risky = _at_risk(metrics, days, min_orders)
    people = customers.select("customerid", full_name().alias("fullname"), "email")
    seg = current_segments(segmentation).select("customerid", "segmentlabel")
    out = top_known(risky, [F.col("recencyofpurchase").desc(), F.col("customerid").asc()], limit,
                    [(people, "customerid"), (seg, "customerid")])
    return out.select("customerid", "fullname", "email", "segmentlabel", "recencyofpurchase",
                      "purchasefrequency", "averagespending")


CHURN_CANDIDATES_SQL = f"""
WITH {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname || ' ' || c.lastname AS fullname, c.email, cs.segmentlabel,
       bm.recencyofpurchase, bm.purchasefrequency, bm.averagespending
FROM behavioral_metrics bm JOIN customers c ON c.customerid = bm.customerid JOIN cs ON cs.customerid = bm.customerid
WHERE bm.recencyofpurchase > 180 AND bm.purchasefrequency >= 2
ORDER BY bm.recencyofpurchase DESC, c.customerid LIMIT 300
"""


def churn_risk_scores(candidates: DataFrame) -> DataFrame:
    """Add ``risk_score`` (0-100) and ``risk_level`` to churn candidates.

    score = min(R/365, 1) * 50 + max(0, (7 - F)/7) * 30 + bonus, rounded half to even,
    with bonus 20 above 1000 average spending, 10 above 500. Level from the rounded score:
    Critical at 75 or more, High at 50 or more, else Medium.
    """
    r = F.col("recencyofpurchase").cast("double")
    f = F.col("purchasefrequency").cast("double")
    m = F.col("averagespending")
    bonus = F.when(m > 1000, F.lit(20.0)).when(m > 500, F.lit(10.0)).otherwise(F.lit(0.0))
    raw = F.least(r / 365.0, F.lit(1.0)) * 50.0 + F.greatest(F.lit(0.0), (7.0 - f) / 7.0) * 30.0 + bonus
    score = F.bround(raw, 0).cast("int")
    level = F.when(F.col("risk_score") >= 75, F.lit("Critical")).when(
        F.col("risk_score") >= 50, F.lit("High")).otherwise(F.lit("Medium"))
    return candidates.withColumn("risk_score", score).withColumn("risk_level", level)


CHURN_RISK_SCORES_SQL = f"""
WITH c AS ({CHURN_CANDIDATES_SQL}),
s AS (
  SELECT *, CAST(round_even(least(recencyofpurchase / 365.0, 1.0) * 50
         + greatest(0.0, (7 - purchasefrequency) / 7.0) * 30
         + CASE WHEN averagespending > 1000 THEN 20 WHEN averagespending > 500 THEN 10 ELSE 0 END, 0) AS INTEGER)
         AS risk_score FROM c)
SELECT *, CASE WHEN risk_score >= 75 THEN 'Critical' WHEN risk_score >= 50 THEN 'High' ELSE 'Medium' END
          AS risk_level
FROM s
"""


def churn_summary(scored: DataFrame) -> DataFrame:
    """One row: total, counts per risk level, mean days inactive (truncated) and spending at risk."""
    n = F.count(F.lit(1))
    return scored.agg(
        n.alias("total"),
        F.count_if(F.col("risk_level") == "Critical").alias("critical"),
        F.count_if(F.col("risk_level") == "High").alias("high"),
        F.count_if(F.col("risk_level") == "Medium").alias("medium"),
        F.sum("recencyofpurchase").alias("_rs"),
        F.count("recencyofpurchase").alias("_rn"),
        F.coalesce(F.sum("averagespending"), F.lit(0)).cast(MONEY_SUM).alias("revenue_at_risk"),
    ).select(
        "total", "critical", "high", "medium",
        # The mean truncated toward zero, in integers.
        ((F.col("_rs") - F.col("_rs") % F.nullif(F.col("_rn"), F.lit(0)))
         / F.nullif(F.col("_rn"), F.lit(0))).cast("int").alias("avg_days_inactive"),
        "revenue_at_risk")


CHURN_SUMMARY_SQL = f"""
WITH s AS ({CHURN_RISK_SCORES_SQL})
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE risk_level = 'Critical') AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE risk_level = 'Medium') AS BIGINT) AS medium,
       CAST(trunc(avg(recencyofpurchase)) AS INTEGER) AS avg_days_inactive,
       CAST(coalesce(sum(averagespending), 0) AS DECIMAL(38,2)) AS revenue_at_risk
FROM s
"""

_SORTABLE = ("recencyofpurchase", "risk_score", "averagespending")


def churn_worklist(scored: DataFrame, level: str | None = "Critical", sort_by: str = "risk_score") -> DataFrame:
    """Scored candidates of one risk level (all when None), sorted for follow-up."""
    if sort_by not in _SORTABLE:
        raise ValueError(f"sort_by must be one of {', '.join(_SORTABLE)}")
    if level is not None:
        scored = scored.where(F.col("risk_level") == F.lit(level))
    return scored.orderBy(F.col(sort_by).desc_nulls_last(), F.col("customerid").asc())


CHURN_WORKLIST_SQL = f"""
SELECT * FROM ({CHURN_RISK_SCORES_SQL}) WHERE risk_level = 'Critical'
ORDER BY risk_score DESC NULLS LAST, customerid
"""


def high_ltv_at_risk(ltv: DataFrame, candidates: DataFrame) -> DataFrame:
    """Lifetime-value rows whose customer is also a churn candidate."""
    return ltv.join(candidates.select("customerid"), "customerid", "left_semi").select(
        "customerid", "customername", "totalorders", "lifetimevalue", "dayssincelastorder", "segmentlabel")


def overview_kpis(spark: SparkSession, customers: DataFrame, products: DataFrame, transactions: DataFrame,
                  metrics: DataFrame, segmentation: DataFrame, days: int = 180, min_orders: int = 2,
                  active_limit: int | None = 100) -> DataFrame:
    """One-row overview: customers, revenue, revenue per customer, average spend, churn,
    high-value count and retention.

    Each figure is a one-row aggregate used as a scalar subquery. Average spend is the mean
    over the first ``active_limit`` rows of the active-customer list (None for all of them).
    Ratios are 0 when there are no customers.
    """
    n_customers = customer_count(customers).scalar()
    revenue = category_revenue(transactions, products).agg(
        F.coalesce(F.sum("totalrevenue"), F.lit(0)).cast(MONEY_SUM)).scalar()
    avg_spend = active_customers(customers, metrics, active_limit).agg(
        F.coalesce(F.avg(F.col("averagespending").cast("double")), F.lit(0.0))).scalar()
    churn = churn_count(metrics, days, min_orders).scalar()
    high = high_value_count(segmentation).scalar()
    per_customer = F.when(n_customers > 0, revenue.cast("double") / n_customers).otherwise(F.lit(0.0))
    retention = F.when(n_customers > 0, ratio_half_even((n_customers - churn) * 100, n_customers, 1)).otherwise(
        F.lit(0.0))
    return spark.range(1).select(
        n_customers.alias("customers"), revenue.alias("revenue"), per_customer.alias("revenue_per_customer"),
        avg_spend.cast("double").alias("avg_spend"), churn.alias("churn"), high.alias("high_value"),
        retention.alias("retention"))
