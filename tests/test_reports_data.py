"""Reports without reference SQL, checked on the shared tables against brute force or laws."""

import csv
import datetime as dt
import io
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, folder
from tillsight.operators import metrics, revenue
from tillsight.plans import reports
from tillsight.sources.tables import Tables


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_monthly_buyers_within_five_percent(spark, data):
    approx = {r.month: r for r in reports.approx_monthly_buyers(spark, folder(data)).collect()}
    exact = {r.month: r for r in reports.monthly_revenue_all(spark, folder(data)).collect()}
    assert approx.keys() == exact.keys()
    for month, e in exact.items():
        a = approx[month]
        assert (a.revenue, a.orders) == (e.revenue, e.orders)
        assert abs(a.approx_buyers - e.active_customers) <= 0.05 * e.active_customers


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_tertile_cutoffs_rank_error(spark, data):
    bm = pd.read_parquet(f"{folder(data)}/behavioral_metrics.parquet")
    active = bm[bm["purchasefrequency"] > 0]
    got = {r.metric: r for r in reports.approx_rfm_tertile_cutoffs(spark, folder(data)).collect()}
    for metric, column in [("recency", "recencyofpurchase"), ("frequency", "purchasefrequency"),
                           ("monetary", "averagespending")]:
        values = sorted(float(v) for v in active[column].dropna())
        n = len(values)
        for q, target in ((got[metric].q1, math.ceil(n / 3)), (got[metric].q2, math.ceil(2 * n / 3))):
            assert q in values
            first = values.index(q) + 1
            last = n - values[::-1].index(q)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_cadence_histogram_brute_force(spark):
    cadence = reports.avg_days_between_purchases(spark, folder("sf0.01"))
    xs = [float(r.avg_days_between_orders) for r in cadence.collect()]
    lo, hi = min(xs), max(xs)
    w = (hi - lo) / 20
    counts = [0] * 20
    for x in xs:
        counts[min(int((x - lo) // w), 19)] += 1
    got = metrics.cadence_histogram(cadence).collect()
    assert [r.customers for r in got] == counts
    assert [r.bin for r in got] == list(range(1, 21))
    assert got[0].lower == lo and got[-1].upper == pytest.approx(hi)


def test_overview_kpis_from_parts(spark):
    path = folder("sf0.01")
    con = duck(path)
    customers = con.execute("SELECT count(*) FROM customers").fetchone()[0]
    revenue_total = con.execute(revenue.CATEGORY_REVENUE_SQL.replace(
        "SELECT p.category,", "SELECT sum(totalrevenue) FROM (SELECT p.category,", 1) + ")").fetchone()[0]
    churn = con.execute("SELECT count(*) FROM behavioral_metrics WHERE recencyofpurchase > 180 "
                        "AND purchasefrequency >= 2").fetchone()[0]
    spend = con.execute(f"SELECT avg(CAST(averagespending AS DOUBLE)) FROM ({metrics.ACTIVE_CUSTOMERS_SQL})").fetchone()[0]
    row = reports.overview_kpis(spark, path).first()
    assert row.customers == customers and row.churn == churn
    assert row.revenue == revenue_total
    assert row.revenue_per_customer == pytest.approx(float(revenue_total) / customers)
    assert row.avg_spend == pytest.approx(spend)
    assert row.retention == round((customers - churn) / customers * 100, 1)


def test_kmeans_laws_on_shared_tables(spark):
    path = folder("sf0.01")
    scaled = reports.standardize_features(spark, path)
    clusters = reports.kmeans_clusters(spark, path)
    pts = scaled.join(clusters, "customerid").toPandas()
    assert len(pts) == scaled.count() == pts["customerid"].nunique()
    assert pts["cluster"].nunique() == 6
    cols = ["recency_z", "frequency_z", "monetary_z"]
    means = pts.groupby("cluster")[cols].mean()
    d = {c: ((pts[cols] - means.loc[c].values) ** 2).sum(axis=1) for c in means.index}
    own = pd.Series([d[c][i] for i, c in zip(pts.index, pts["cluster"])], index=pts.index)
    nearest = pd.concat(d, axis=1).min(axis=1)
    assert (own <= nearest + 1e-9).all()
    same = pts.groupby(cols)["cluster"].nunique()
    assert (same == 1).all()


def test_segment_customers_job(spark):
    stored = reports.segment_customers(spark, folder("sf0.01"))
    rows = stored.toPandas()
    bm = pd.read_parquet(f"{folder('sf0.01')}/behavioral_metrics.parquet")
    active = bm[(bm["purchasefrequency"] > 0) & bm["recencyofpurchase"].notna() & bm["averagespending"].notna()]
    dormant = bm[bm["purchasefrequency"] == 0]
    assert set(rows["customerid"]) == set(active["customerid"]) | set(dormant["customerid"])
    assert rows["segmentationid"].is_unique and rows["customerid"].is_unique
    assert (rows["segmentationdate"] == dt.date(2026, 1, 1)).all()
    merged = rows.merge(active, on="customerid")
    summary = merged.groupby("clusterid").agg(r=("recencyofpurchase", "mean"), f=("purchasefrequency", "mean"),
                                              m=("averagespending", lambda s: float(s.astype(float).mean())))
    score = -summary["r"] + 50 * summary["f"] + 0.1 * summary["m"]
    assert list(score.sort_index().values) == sorted(score.values, reverse=True)


def test_export_csv_round_trip(spark):
    lines = reports.export_csv(spark, folder("odd")).collect()
    text = "\n".join(r.line for r in lines) + "\n"
    parsed = list(csv.reader(io.StringIO(text)))
    view = reports.customer_segmentation_view(spark, folder("odd")).orderBy("customerid").collect()
    assert parsed[0] == ["customerid", "firstname", "lastname", "purchasefrequency", "averagespending",
                         "recencyofpurchase", "clusterid", "segmentlabel", "segmentationdate"]
    assert len(parsed) == len(view) + 1
    for row, rec in zip(view, parsed[1:]):
        assert rec == ["" if v is None else str(v) for v in row]
    assert [r.lineno for r in lines] == list(range(1, len(lines) + 1))


def test_streaming_free_reports_agree(spark):
    path = folder("odd")
    t = Tables(spark, path)
    direct = metrics.compute_behavioral_metrics(t.customers, t.transactions, dt.date(2026, 1, 1))
    published = reports.compute_behavioral_metrics(spark, path)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, published.collect()))
    assert published.where(F.col("purchasefrequency") == 0).where(F.col("averagespending") != 0).count() == 0
