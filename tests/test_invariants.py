"""Invariants that tie reports together, on the shared tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tillsight.operators import ingest, metrics, products, revenue, rfm, transactions
from tillsight.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, folder("odd"))


def test_revenue_has_one_total(spark, tables):
    t = tables
    by_category = revenue.category_revenue(t.transactions, t.products).agg(F.sum("totalrevenue")).first()[0]
    by_month = revenue.category_monthly_revenue(t.transactions, t.products).agg(F.sum("revenue")).first()[0]
    assert by_category == by_month
    heat = revenue.category_segment_heatmap(t.transactions, t.products, t.segmentation_results)
    pivot = revenue.segment_category_pivot(t.transactions, t.products, t.segmentation_results)
    cats = [c for c in pivot.columns if c != "segmentlabel"]
    row_totals = pivot.select(sum(F.col(f"`{c}`") for c in cats).alias("row_total"))
    pivot_total = row_totals.agg(F.sum("row_total")).first()[0]
    heat_total = heat.where(F.col("category").isNotNull()).agg(F.sum("revenue")).first()[0]
    assert pivot_total == heat_total
    all_months = revenue.monthly_revenue_all(t.transactions).agg(F.sum("revenue")).first()[0]
    ltv = metrics.customer_ltv(t.customers, t.transactions, t.segmentation_results, AS_OF, None)
    assert ltv.agg(F.sum("lifetimevalue")).first()[0] <= all_months


def test_last_running_total_equals_lifetime_value(spark, tables):
    t = tables
    run = transactions.cumulative_spend(t.transactions, t.customers, None)
    last = {}
    for r in run.collect():
        last[r.customerid] = r.cumulativespend
    totals = {r.customerid: r.lifetimevalue for r in metrics.customer_ltv(
        t.customers, t.transactions, t.segmentation_results, AS_OF, None).collect()}
    for cid, value in totals.items():
        assert last[cid] == value


def test_tile_sizes_differ_by_at_most_one(spark, tables):
    scored = rfm.rfm_scores(tables.behavioral_metrics, tables.customers, tables.segmentation_results, limit=None)
    for col in ("recencyscore", "frequencyscore", "monetaryscore"):
        sizes = Counter(r[0] for r in scored.select(col).collect())
        assert set(sizes) == {1, 2, 3}
        assert max(sizes.values()) - min(sizes.values()) <= 1
        assert sizes[1] >= sizes[2] >= sizes[3]
    flipped = rfm.rfm_scores(tables.behavioral_metrics, tables.customers, tables.segmentation_results,
                             limit=None, higher_is_better=True)
    a = {r.customerid: r.rfm_score for r in scored.collect()}
    b = {r.customerid: r.rfm_score for r in flipped.collect()}
    assert all(a[c] + b[c] == 12 for c in a)


def test_customer_card_can_rank_among_active(spark, tables):
    scored = rfm.rfm_scores(tables.behavioral_metrics, tables.customers, tables.segmentation_results, limit=None)
    row = scored.orderBy("customerid").first()
    card = rfm.customer_rfm(tables.behavioral_metrics, tables.segmentation_results, row.customerid,
                            among_active=True).first()
    assert (card.recencyscore, card.frequencyscore, card.monetaryscore) == (
        row.recencyscore, row.frequencyscore, row.monetaryscore)


def test_accepted_plus_rejected_is_the_input(spark, tables):
    subs = tables.product_submissions.select("submissionid").distinct().count()
    result = ingest.append_products(tables.products, tables.product_submissions)
    assert result.count() == subs
    assert result.where("accepted").count() + result.where("NOT accepted").count() == subs
    signups = tables.customer_signups.select("signupid").distinct().count()
    people = ingest.append_customers(tables.customers, tables.customer_signups, AS_OF)
    assert people.count() == signups
    accepted = people.where("accepted")
    assert accepted.select("email").distinct().count() == accepted.count()


def test_exact_product_drill_down(spark, tables):
    name = tables.products.select("productname").first()[0]
    exact = products.product_monthly(tables.products, tables.transactions, name, exact=True)
    loose = products.product_monthly(tables.products, tables.transactions, name)
    assert exact.agg(F.sum("units")).first()[0] <= loose.agg(F.sum("units")).first()[0]
