"""Writing jobs, merged accounts, the churn forecast and product recommendations."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tillsight.operators import accounts, forecasts, ingest
from tillsight.plans import jobs
from tillsight.schema import SCHEMAS
from tillsight.sources.snapshots import read_snapshot
from tillsight.sources.tables import Tables

DAY = dt.date(2025, 3, 1)
NOON = dt.datetime(2025, 3, 1, 12)


def test_product_batches_get_new_ids_and_a_retry_adds_nothing(spark, scratch):
    root = f"{scratch}/product_batches"
    products = spark.createDataFrame([(7, "Lamp", "Home", None)], SCHEMAS["products"])

    def submit(batch, *names):
        rows = [(i, NOON, name, "Home", 5.0) for i, name in enumerate(names)]
        return jobs.append_products(products, spark.createDataFrame(rows, SCHEMAS["product_submissions"]), root, batch)

    assert sorted((r.productname, r.productid, r.reason) for r in submit("monday", "Rug", " ").collect()) == [
        ("", None, "missing product name"), ("Rug", 8, None)]
    submit("tuesday", "Vase", "Clock")
    assert {r.productname: r.productid for r in submit("tuesday", "Vase", "Clock").collect()} == {"Vase": 9, "Clock": 10}
    assert sorted(r.productid for r in jobs.stored_products(products, root).collect()) == [7, 8, 9, 10]


def test_customer_batches_know_emails_of_earlier_ones(spark, scratch):
    root = f"{scratch}/customer_batches"
    customers = spark.createDataFrame([], SCHEMAS["customers"])
    # Made-up signup.
    signup = spark.createDataFrame([(1, NOON, "Ann", "Lee", "ann@example.com", None, 30, "Other", None)],
                                   SCHEMAS["customer_signups"])
    assert jobs.append_customers(customers, signup, root, "one", DAY).first().customerid == 1
    again = jobs.append_customers(customers, signup, root, "two", DAY).first()
    assert (again.accepted, again.reason) == (False, "email already registered")
    assert [r.registrationdate for r in jobs.stored_customers(customers, root).collect()] == [DAY]


def test_dropped_transactions_keep_their_reason(spark, scratch):
    root = f"{scratch}/checked"
    customers = spark.createDataFrame([(1,)], "customerid long")
    products = spark.createDataFrame([(1,)], "productid long")
    rows = [(1, 1, 1), (1, 1, 1), (2, None, 1), (3, 9, 1), (4, 1, None), (5, 1, 9), (6, None, None)]
    t = spark.createDataFrame([(*r, 1, None, NOON, NOON) for r in rows], SCHEMAS["transactions"])
    clean = jobs.publish_transactions(ingest.validate_transactions(t, customers, products), root)
    assert [r.transactionid for r in clean.collect()] == [1]
    stored = read_snapshot(spark, root).where("reason IS NOT NULL")
    assert {r.transactionid: r.reason for r in stored.collect()} == {
        2: "NULL customer", 3: "unknown customer", 4: "NULL product", 5: "unknown product", 6: "NULL customer"}


def test_refused_prices_are_kept_aside(spark, scratch):
    rows = [(1, NOON, "Rug", "Home", -1.0), (2, NOON, "Rug", "Home", None), (3, NOON, "Rug", "Home", 0.0)]
    passing = jobs.apply_price_guard(spark.createDataFrame(rows, SCHEMAS["product_submissions"]), f"{scratch}/refused")
    assert sorted(r.submissionid for r in passing.collect()) == [2, 3]
    assert [r.message for r in spark.read.parquet(f"{scratch}/refused").collect()] == ["Price cannot be negative"]


def test_nightly_run_that_fails_leaves_both_tables(spark, scratch, monkeypatch):
    root = f"{scratch}/nightly"
    t = Tables(spark, folder("sf0.001"))
    jobs.nightly_customer_refresh(t.customers, t.transactions, DAY, root)
    before = read_snapshot(spark, f"{root}/behavioral_metrics").collect()
    monkeypatch.setattr(jobs, "segment", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.nightly_customer_refresh(t.customers, t.transactions, dt.date(2026, 1, 1), root)
    assert read_snapshot(spark, f"{root}/behavioral_metrics").collect() == before


def test_accounts_with_one_email_are_merged(spark, scratch):
    root = f"{scratch}/merged"
    # Made-up accounts: 2 and 5 are one person, blank and missing emails match nobody.
    emails = {2: "Bo@example.com", 5: "\u2003bo@EXAMPLE.com ", 6: " ", 7: "", 8: None, 9: "cy@example.com"}
    customers = spark.createDataFrame([(i, None, None, None, None, e, None, None) for i, e in emails.items()],
                                      SCHEMAS["customers"])
    bought = [(1, 5), (1, 5), (2, 5), (3, 2), (4, None), (5, 77)]
    t = spark.createDataFrame([(i, c, 1, 1, None, NOON, NOON) for i, c in bought], SCHEMAS["transactions"])
    report = {r.customerid: (r.survivorid, r.movedorders) for r in jobs.merge_duplicate_customers(customers, t, root).collect()}
    assert report == {2: (2, 0), 5: (2, 2), 6: (6, 0), 7: (7, 0), 8: (8, 0), 9: (9, 0)}
    people, moved = read_snapshot(spark, f"{root}/customers"), read_snapshot(spark, f"{root}/transactions")
    assert sorted(r.customerid for r in people.collect()) == [2, 6, 7, 8, 9]
    assert sorted((r.transactionid, r.customerid or 0) for r in moved.collect()) == [
        (1, 2), (1, 2), (2, 2), (3, 2), (4, 0), (5, 77)]
    assert accounts.merged_accounts(people).count() == 0


def test_audit_names_each_broken_rule(spark):
    # Made-up rows that break the entry rules.
    customers = spark.createDataFrame(
        [(1, "Al", "Oz", 30, "Male", "a@x.org", None, None), (2, " ", None, 17, "male", "A@X.org", None, None),
         (3, "Di", "Ek", 18, None, None, None, None)], SCHEMAS["customers"])
    products = spark.createDataFrame([(1, "\u00a0", "home", None)], SCHEMAS["products"])
    metrics = spark.createDataFrame([(1, 0, None, None), (8, 0, None, None)], SCHEMAS["behavioral_metrics"])
    seg = spark.createDataFrame([(1, 9, 1, "x", DAY), (2, 9, 1, "x", DAY), (3, 1, 1, "x", DAY)], SCHEMAS["segmentation_results"])
    got = sorted(map(tuple, accounts.audit_stored_tables(customers, products, metrics, seg).collect()))
    assert got == sorted(
        [("customers", 1, "duplicate email"), ("customers", 2, "duplicate email")]
        + [("customers", 2, r) for r in ("firstname", "lastname", "age", "gender")]
        + [("customers", 3, r) for r in ("email", "gender")]
        + [("products", 1, r) for r in ("productname", "category", "price")]
        + [("behavioral_metrics", 8, "unknown customer"), ("segmentation_results", 9, "unknown customer"),
           ("segmentation_results", 9, "several segments")])


def test_churn_forecast_ranks_and_ignores_the_future(spark):
    t = Tables(spark, folder("sf0.01"))
    as_of = dt.date(2025, 7, 1)
    forecast, quality = forecasts.churn_forecast(t.customers, t.transactions, as_of)
    truth = forecasts.histories(t.customers, t.transactions, [as_of]).select("customerid", "stayed")
    pairs = [(r.churn_probability, r.stayed) for r in forecast.join(truth, "customerid").collect()]
    churned, stayed = [p for p, s in pairs if not s], [p for p, s in pairs if s]
    better = sum((c > s) + (c == s) / 2 for c in churned for s in stayed)
    assert better >= 0.75 * len(churned) * len(stayed)
    assert quality.first().customers > 0
    past = t.transactions.where(F.col("transactiondate") < F.lit(dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)))
    same, _ = forecasts.churn_forecast(t.customers, past, as_of)
    assert {r.customerid for r in same.collect()} == {r.customerid for r in forecast.collect()}
    none, _ = forecasts.churn_forecast(t.customers, t.transactions.limit(0), as_of)
    assert none.count() == 0
