"""Forecasts, duplicates, anomalies, sequences and buyer summaries against planted cases and plain loops."""

import datetime as dt
import decimal
import random
import re
import tracemalloc
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tillsight.functions import cleaning
from tillsight.functions.formatting import format_report
from tillsight.operators import anomalies, churn, cube, revenue, sequences, sketches, survival, value_forecasts
from tillsight.plans import jobs
from tillsight.schema import SCHEMAS
from tillsight.sources import snapshots
from tillsight.sources.tables import Tables

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def sales(spark, rows):
    """Transactions from (customerid, productid, day or days after NOON, amount)."""
    at = lambda d: dt.datetime.combine(d, dt.time(9), dt.timezone.utc) if isinstance(d, dt.date) else NOON + dt.timedelta(days=d)
    return spark.createDataFrame([(i, c, p, 1, a, at(d), NOON) for i, (c, p, d, a) in enumerate(rows)], SCHEMAS["transactions"])


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_planted_days_stand_out(spark):
    r = random.Random(3)
    level = {(m, w): r.choice([500, 900, 4000]) * (5 if m == 12 else 1) for m in range(1, 13) for w in range(7)}
    odd, rows, expected = set(), [], {}
    for i in range(731):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        normal = expected[day] = level[day.month, day.weekday()] * (1 + day.year - 2024)
        amount = normal * r.uniform(0.8, 1.2)
        if day.day == 1 + day.month * 2:
            odd.add(day)
            amount = normal * r.choice([3, 10, 1 / 3, 0])
        if amount:
            rows.append((1, 1, day, Decimal(f"{amount:.2f}")))
    got = {x.day: x for x in anomalies.revenue_anomalies(sales(spark, rows)).collect()}
    assert len(got) == 731 and {d for d, x in got.items() if x.anomaly} == odd
    assert all(abs(x.expected_revenue / expected[d] - 1) <= 0.3 for d, x in got.items())
    assert anomalies.revenue_anomalies(sales(spark, [])).count() == 0


def test_sequences_equal_trying_them_all(spark):
    r = random.Random(9)
    categories = {1: "Books", 2: "Home", 3: "books", 4: None, 5: "Home"}
    rows = [(r.choice([*range(12), None]), r.randint(1, 6), r.randint(0, 9), None) for _ in range(160)]
    bought = {}
    for c, p, d, _ in rows:
        if c is not None and categories.get(p):
            bought.setdefault(c, set()).add((d, categories[p]))

    def follows(visits, sequence):
        day = -1
        for category in sequence:
            day = min((d for d, c in visits if c == category and d > day), default=None)
            if day is None:
                return False
        return True

    count = {s: sum(follows(v, s) for v in bought.values()) for n in range(1, 8) for s in product(["Books", "Home", "books"], repeat=n)}
    expected = {s: (n, n / count[s[:-1]]) for s, n in count.items() if len(s) > 1 and n >= 0.3 * len(bought)}
    products = spark.createDataFrame([(p, "x", c, None) for p, c in categories.items()], SCHEMAS["products"])
    got = sequences.next_purchases(products, sales(spark, rows + rows[:5]), 0.3).collect()
    assert {(*x.history, x.nextcategory): (x.customers, pytest.approx(x.likelihood)) for x in got} == expected and len(got) == len(expected)
    assert sequences.next_purchases(products, sales(spark, [])).count() == 0


def test_value_forecast_meets_the_next_half_year(spark, scratch):
    t, at = Tables(spark, folder("sf0.1")), dt.date(2025, 7, 1)
    forecast = jobs.customer_value_forecast(t.customers, t.transactions, at, f"{scratch}/value")
    bought = t.transactions.dropDuplicates(["transactionid"]).withColumn("day", F.to_date("transactiondate"))
    counted = bought.groupBy("customerid").agg(
        F.count_if(F.col("day") < F.lit(at)).alias("before"), F.count_if(F.col("day").between(F.lit(at), F.lit(at + dt.timedelta(days=180)))).alias("orders"),
        F.sum(F.when(F.col("day").between(F.lit(at), F.lit(at + dt.timedelta(days=180))), F.col("totalamount"))).cast("double").alias("revenue"))
    rows = forecast.join(counted, "customerid").collect()
    total = lambda name: sum(r[name] or 0 for r in rows)
    assert abs(total("expected_orders") / total("orders") - 1) < 0.1 and abs(total("expected_revenue") / total("revenue") - 1) < 0.1
    fifth = lambda key: sum(r.orders for r in sorted(rows, key=key)[:len(rows) // 5])
    assert fifth(lambda r: -r.expected_orders) >= 0.95 * fifth(lambda r: (-r.before, r.customerid))
    assert min(r.expected_orders for r in rows) >= 0
    quality = snapshots.read_snapshot(spark, f"{scratch}/value/quality").first()
    assert abs(quality.expected_orders / quality.orders - 1) < 0.1
    past = t.transactions.where(F.col("transactiondate") < F.lit(dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)))
    same, _ = value_forecasts.customer_value_forecast(t.customers, past, at)
    assert same.agg(F.sum("expected_orders")).first()[0] == pytest.approx(total("expected_orders"))


def test_value_forecast_with_little_history(spark):
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customerid long")
    few = sales(spark, [(1, 1, 0, None), (2, 1, 1, Decimal(5)), (2, 1, 1, Decimal(5)), (9, 1, 1, Decimal(5))])
    forecast, _ = value_forecasts.customer_value_forecast(customers, few, dt.date(2025, 4, 1))
    assert sorted(r.customerid for r in forecast.collect()) == [1, 2]
    none, quality = value_forecasts.customer_value_forecast(customers, few.limit(0), dt.date(2025, 4, 1))
    assert none.count() == 0 and quality.first().customers == 0


def test_buyers_of_any_period_come_from_the_summary(spark, scratch):
    t = Tables(spark, folder("sf0.1"))
    day = dt.date(2025, 12, 5)
    jobs.buyers_in_any_period(t.products, t.transactions, day, day, f"{scratch}/buyers")
    summary = snapshots.read_snapshot(spark, f"{scratch}/buyers")
    bought = t.transactions.where("customerid is not null").join(t.products, "productid").withColumn("day", F.to_date("transactiondate"))
    for start, end in ((day, day), (dt.date(2024, 11, 15), dt.date(2025, 2, 14)), (dt.date(2023, 1, 1), dt.date(2025, 12, 31))):
        exact = bought.where(F.col("day").between(F.lit(start), F.lit(end))).groupBy("category").agg(F.count_distinct("customerid").alias("n"))
        got = {r.category: r.approx_buyers for r in sketches.buyers_in_period(summary, start, end).collect()}
        assert got == {r.category: pytest.approx(r.n, rel=0.05) for r in exact.collect()}


def test_survival_by_hand(spark):
    """Of five repeat customers, two churn after 10 days, one after 30; one is still active after 20 and one after 400."""
    spans = {1: (0, 10), 2: (5, 15), 3: (0, 30), 4: (480, 500), 5: (100, 500), 6: (0, 0)}
    rows = [(c, 1, d, None) for c, days in spans.items() for d in dict.fromkeys(days)]
    customers = spark.createDataFrame([(c,) for c in spans], "customerid long")
    day = dt.date(2025, 1, 1)
    segmentation = spark.createDataFrame([(c, c, 1, "A", day) for c in spans], SCHEMAS["segmentation_results"])
    got = survival.customer_survival(customers, sales(spark, rows), segmentation, (NOON + dt.timedelta(days=510)).date())
    assert [(r.lifetime, r.at_risk, r.churned, round(r.survival, 6)) for r in got.orderBy("lifetime").collect()] == [
        (10, 5, 2, 0.6), (30, 2, 1, 0.3)]


def test_tables_committed_together_change_together(spark, scratch, monkeypatch):
    root = f"{scratch}/pair"
    write = lambda n: [snapshots.write_version(spark.range(n), f"{root}/{name}") for name in ("a", "b")]
    sizes = lambda: [snapshots.read_snapshot(spark, f"{root}/{name}").count() for name in ("a", "b")]
    snapshots.commit_together(spark, root, write(2))
    newer = write(3)
    monkeypatch.setattr(spark, "createDataFrame", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        snapshots.commit_together(spark, root, newer)
    monkeypatch.undo()
    assert sizes() == [2, 2]
    snapshots.commit_together(spark, root, newer)
    assert sizes() == [3, 3]
    snapshots.publish_snapshot(spark.range(4), f"{root}/a")
    assert sizes() == [4, 3]


def test_display_text(spark):
    df = spark.createDataFrame([(1234.5, 12.345, 1234.0, 12.55, 200, "x"), (2500000.0, 1000.0, 50.0, 0.0, 0, None), (None,) * 6],
                               "total double, price double, big double, share double, idle int, note string")
    shown = format_report(df, {"total": "dollars", "price": "cents", "big": "thousands", "share": "percent", "idle": "days"}, {"idle": "Days idle"})
    assert shown.columns == ["total", "price", "big", "share", "Days idle", "note"]
    assert list(map(tuple, shown.collect())) == [("$1,234", "$12.35", "$1.2k", "12.6%", "200d", "x"),
                                                 ("$2,500,000", "$1,000.00", "$0.1k", "0.0%", "0d", None), (None,) * 6]


def test_valuable_customers_at_risk(spark):
    ltv = spark.createDataFrame([(1, "A B", 3, Decimal("90.00"), Decimal("30.00"), 200, "At Risk"), (2, "C D", 2, Decimal("80.00"), Decimal("40.00"), 5, "High Value")],
                                "customerid long, customername string, totalorders long, lifetimevalue decimal(38,2), avgordervalue decimal(38,2), "
                                "dayssincelastorder int, segmentlabel string")
    found = churn.high_ltv_at_risk(ltv, spark.createDataFrame([(1, "x"), (3, "y")], "customerid long, fullname string"))
    assert [tuple(r) for r in found.collect()] == [(1, "A B", 3, Decimal("90.00"), 200, "At Risk")]


def test_cube_keeps_no_customers_per_level(spark):
    t = Tables(spark, folder("sf0.001"))
    steps = plan(cube.sales_cube(t.products, t.transactions, t.segmentation_results))
    assert not [x for x in steps.splitlines() if "spark_grouping_id" in x and "Aggregate" in x and "customerid" in x]
    assert steps.count("REPARTITION_BY_NUM") == 2


def test_forecast_gathers_purchases_before_summing_up_customers(spark):
    t = Tables(spark, folder("sf0.001"))
    steps = plan(value_forecasts.purchase_histories(t.customers, t.transactions, dt.date(2025, 7, 1)))
    assert steps.count("REPARTITION_BY_NUM") == 2


def test_baskets_are_one_number_each(spark):
    t = Tables(spark, folder("sf0.001"))
    steps = plan(revenue.category_affinity(t.transactions, t.products))
    assert "pivotfirst" not in steps and "bit_or" in steps


def test_heatmap_tasks_do_not_grow_with_merged_partitions(spark):
    t = Tables(spark, folder("sf0.001"))
    assert plan(revenue.category_segment_heatmap(t.transactions, t.products, t.segmentation_results)).count("REPARTITION_BY_NUM") == 2


def test_pivot_tasks_do_not_grow_with_merged_partitions(spark):
    t = Tables(spark, folder("sf0.001"))
    assert plan(revenue.segment_category_pivot(t.transactions, t.products, t.segmentation_results)).count("REPARTITION_BY_NUM") == 2


def test_pivot_keeps_purchases_of_a_bestseller_out_of_memory(spark, monkeypatch):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    t, before = Tables(spark, folder("sf0.001")), spark.conf.get(limit)
    monkeypatch.setattr(cleaning, "TASK_ROWS", 100)
    spark.conf.set(limit, "-1")
    try:
        found = plan(revenue.segment_category_pivot(t.transactions, t.products, t.segmentation_results))
    finally:
        spark.conf.set(limit, before)
    assert re.search(r"ShuffledHashJoin \[productid#\d+L?\], \[productid#\d+L?\], Inner, BuildRight", found)
    assert found.count(f", {-(-t.transactions.count() // 100)}), REPARTITION_BY_NUM") == 2


def test_sequences_are_counted_without_a_row_for_each_customer_and_sequence(spark):
    """Two customers buy a, b, a on three days; a third buys both on one day."""
    visits = [np.array([0, 3, 4]), np.array([4, 0, 3]), np.array([10, 11])]
    first = (np.array([0, 0]), np.array([0, 1]))
    assert sequences.count_followers(visits, 2, []).tolist() == [[3, 3]]
    assert sequences.count_followers(visits, 2, [first]).tolist() == [[2, 2], [2, 0]]


def test_cube_drops_copies_where_sales_are_added_up(spark):
    """Sales in March and April, copies included, some without a customer, product, category, segment or amount."""
    products = spark.createDataFrame([(1, "x", "Books", None), (2, "x", None, None)], SCHEMAS["products"])
    labels = spark.createDataFrame([(1, 1, 1, "A", NOON.date())], SCHEMAS["segmentation_results"])
    two = Decimal(2)
    frame = sales(spark, [(1, 1, 0, two), (1, 1, 0, two), (1, 1, 40, two), (2, 2, 0, None), (None, 9, 0, two), (None, None, 0, two)])
    found = cube.sales_cube(products, frame.union(frame), labels)
    assert "hashpartitioning(transactionid" not in plan(found)
    rows = {tuple(r)[:6]: (r.orders, r.revenue, r.buyers) for r in found.collect()}
    assert rows[True, True, True, "2025-03", "Books", "A"] == (2, 4, 1) and rows[True, True, True, "2025-03", None, None] == (3, 4, 1)
    assert rows[True, False, False, "2025-03", None, None] == (5, 8, 2) and rows[True, False, False, "2025-04", None, None] == (1, 2, 1)
    assert rows[False, True, False, None, "Books", None] == (3, 6, 1) and rows[False, False, False, None, None, None] == (6, 10, 2)
