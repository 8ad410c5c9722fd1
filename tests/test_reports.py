"""Report rules on hand-built rows, and the shape of the physical plans."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tillsight.operators import churn, metrics, segments
from tillsight.plans import reports
from tillsight.sources.tables import Tables

CAND = ("customerid long, fullname string, email string, segmentlabel string, recencyofpurchase int, "
        "purchasefrequency long, averagespending decimal(18,2)")


def test_risk_scores_and_levels(spark):
    rows = [(1, "A B", None, "At Risk", 400, 2, Decimal("1200.00")),   # 50 + 21.43 + 20 -> 91 Critical
            (2, "C D", None, "At Risk", 181, 7, Decimal("501.00")),    # 24.79 + 0 + 10 -> 35 Medium
            (3, "E F", None, "At Risk", 300, 3, None),                 # 41.10 + 17.14 + 0 -> 58 High
            (4, "G H", None, "At Risk", 365, 9, Decimal("1000.00"))]   # 50 + 0 + 10 -> 60 High
    scored = churn.churn_risk_scores(spark.createDataFrame(rows, CAND))
    got = {r.customerid: (r.risk_score, r.risk_level) for r in scored.collect()}
    assert got == {1: (91, "Critical"), 2: (35, "Medium"), 3: (58, "High"), 4: (60, "High")}
    summary = churn.churn_summary(scored).first()
    assert (summary.total, summary.critical, summary.high, summary.medium) == (4, 1, 2, 1)
    assert summary.avg_days_inactive == 311 and summary.revenue_at_risk == Decimal("2701.00")
    work = churn.churn_worklist(scored, None, "averagespending")
    assert [r.customerid for r in work.collect()] == [1, 4, 2, 3]
    with pytest.raises(ValueError):
        churn.churn_worklist(scored, None, "email")


def test_churn_summary_of_no_rows(spark):
    empty = churn.churn_risk_scores(spark.createDataFrame([], CAND))
    s = churn.churn_summary(empty).first()
    assert (s.total, s.critical, s.high, s.medium, s.avg_days_inactive, s.revenue_at_risk) == (
        0, 0, 0, 0, None, Decimal("0.00"))


def test_cadence_histogram_edges(spark):
    one = spark.createDataFrame([(5,), (5,)], "avg_days_between_orders long")
    assert [tuple(r) for r in metrics.cadence_histogram(one).collect()] == [(1, 5.0, 5.0, 2)]
    none = spark.createDataFrame([], "avg_days_between_orders long")
    assert metrics.cadence_histogram(none).count() == 0
    spread = spark.createDataFrame([(0,), (10,), (19,), (20,)], "avg_days_between_orders long")
    got = {r.bin: r.customers for r in metrics.cadence_histogram(spread, bins=4).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 2}


def test_segment_share_rounds_half_to_even(spark):
    spending = spark.createDataFrame(
        [("A", 1, Decimal("700.50"), Decimal("1.00")), ("B", 7, Decimal("650.25"), Decimal("2.00"))],
        "segmentlabel string, customercount long, avgspending decimal(38,2), avgfrequency decimal(38,2)")
    got = {r.segmentlabel: (r.share, r.est_value) for r in segments.segment_share(spending).collect()}
    # 1/8 = 12.5% exactly; 7 * 650.25 = 4551.75 -> 4552; 700.50 -> 700 (half to even)
    assert got == {"A": (12.5, 700.0), "B": (87.5, 4552.0)}


def test_overview_kpis_on_empty_tables(spark):
    t = Tables(spark, folder("sf0.001"))

    def none(df):
        return df.where(F.lit(False))

    row = churn.overview_kpis(spark, none(t.customers), none(t.products), none(t.transactions),
                              none(t.behavioral_metrics), none(t.segmentation_results)).first()
    assert tuple(row) == (0, Decimal("0.00"), 0.0, 0.0, 0, 0, 0.0)


def test_customers_by_segment_sql_function(spark):
    t = Tables(spark, folder("sf0.001"))
    from tillsight.functions.cleaning import current_segments
    t.customers.createOrReplaceTempView("customers")
    current_segments(t.segmentation_results).createOrReplaceTempView("current_segments")
    segments.register_customers_by_segment_function(spark)
    via_sql = spark.sql("SELECT * FROM get_customers_by_segment('High Value')")
    via_df = segments.customers_by_segment(t.customers, t.segmentation_results, "High Value")
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, via_df.collect()))


PLAN_REPORTS = ["category_revenue", "monthly_revenue_all", "customer_ltv", "rfm_scores", "churn_risk_scores",
                "transaction_details", "cumulative_spend", "product_search", "category_segment_heatmap",
                "avg_days_between_purchases", "repeat_vs_onetime", "above_average_total_spend"]


@pytest.mark.parametrize("name", PLAN_REPORTS)
def test_plans_stay_in_the_jvm_and_parallel(spark, name):
    df = getattr(reports, name)(spark, folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only one row per partition may be gathered: per-partition counts for exact
            # ranks, or the partial results of a global aggregate.
            below = lines[i + 1]
            assert "keys=[_part" in below or "keys=[], functions=[partial_" in below, line


def test_transaction_reads_are_pruned(spark):
    df = reports.transactions_in_period(spark, folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(transactiondate," in plan
    assert "ReadSchema: struct<transactionid:bigint,customerid:bigint,productid:bigint,totalamount" in plan


def test_customers_with_metrics_when_few_have_spending(spark):
    # Made-up customers and emails.
    people = spark.createDataFrame([(i, f"F{i}", f"L{i}", None, None, f"e{i}@x.org", None, None) for i in range(1, 7)],
                                   "customerid long, firstname string, lastname string, age int, gender string, "
                                   "email string, phone string, registrationdate date")
    bm = spark.createDataFrame([(2, 3, Decimal("10.00"), 5), (5, 1, Decimal("30.00"), 9), (6, 0, None, None),
                                (99, 4, Decimal("50.00"), 1)],
                               "customerid long, purchasefrequency long, averagespending decimal(18,2), "
                               "recencyofpurchase int")
    got = [(r.customerid, r.averagespending) for r in metrics.customers_with_metrics(people, bm, 4).collect()]
    assert got == [(5, Decimal("30.00")), (2, Decimal("10.00")), (1, None), (3, None)]
    top = [r.customerid for r in metrics.customers_with_metrics(people, bm, 2).collect()]
    assert top == [5, 2]
