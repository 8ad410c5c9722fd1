"""Snapshots, label layout, CSV export and the query catalog."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tillsight.plans import catalog, jobs
from tillsight.sources.export import export_csv, read_lines
from tillsight.sources.snapshots import read_snapshot
from tillsight.sources.tables import Tables, table_scan

SEG_SCHEMA = "segmentationid long, customerid long, clusterid int, segmentlabel string, segmentationdate date"


def test_replace_leaves_no_stale_row_and_failed_write_keeps_old(spark, scratch):
    root = f"{scratch}/seg_replace"
    day = dt.date(2025, 6, 14)
    old = spark.createDataFrame([(0, 1, 6, "Dormant / No Purchases", day), (5, 2, 1, "VIP Loyalists", day)], SEG_SCHEMA)
    jobs.replace_segmentation(old, root)
    new = spark.createDataFrame([(2, 2, 2, "High Value", dt.date(2025, 12, 15))], SEG_SCHEMA)
    stored = jobs.replace_segmentation(new, root)
    assert [tuple(r) for r in stored.collect()] == [(2, 2, 2, "High Value", dt.date(2025, 12, 15))]
    broken = new.withColumn("clusterid", F.raise_error(F.lit("boom")).cast("int"))
    with pytest.raises(Exception):
        jobs.replace_segmentation(broken, root)
    assert [tuple(r) for r in read_snapshot(spark, root).collect()] == [(2, 2, 2, "High Value", dt.date(2025, 12, 15))]


def test_label_layout_round_trips_and_prunes(spark, scratch):
    seg = Tables(spark, folder("odd")).segmentation_results
    stored = jobs.replace_segmentation(seg, f"{scratch}/seg_layout", by_label=True)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, seg.collect()))
    one = stored.where(F.col("segmentlabel") == "Dormant / No Purchases")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*segmentlabel#\d+, \) = Dormant", plan)
    assert one.count() == seg.where(F.col("segmentlabel") == "Dormant / No Purchases").count()


def test_csv_export_quotes_and_nulls(spark, scratch):
    # Made-up rows with commas, quotes, a line break, an empty string and NULLs.
    df = spark.createDataFrame(
        [(1, "plain", "422.65", dt.date(2025, 1, 2)), (2, 'say "hi", ok', None, None), (3, "two\nlines", None, None),
         (4, "", None, None)],
        "id long, txt string, amount string, d date").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    path = export_csv(df.repartition(3), f"{scratch}/export.csv", ["id"])
    lines = [r.line for r in read_lines(spark, path).collect()]
    assert lines == ["id,txt,amount,d", "1,plain,422.65,2025-01-02", '2,"say ""hi"", ok",,', '3,"two', 'lines",,',
                     '4,,,']


def test_lines_are_numbered_in_the_order_of_file_names(spark, scratch):
    os.makedirs(f"{scratch}/lines")
    for name, count in (("b.txt", 500), ("a.txt", 3)):
        with open(f"{scratch}/lines/{name}", "w") as f:
            f.writelines(f"{name} {i}\n" for i in range(count))
    got = [r.line for r in read_lines(spark, f"{scratch}/lines").collect()]
    assert got == [f"a.txt {i}" for i in range(3)] + [f"b.txt {i}" for i in range(500)]


def test_table_scan_prunes_and_filters(spark):
    df = table_scan(spark, folder("sf0.01"), "transactions", ["transactionid", "totalamount"], ("productid", 17))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(productid), EqualTo(productid,17)]" in plan
    assert df.columns == ["transactionid", "totalamount"]


def test_named_query_by_number_and_name(spark):
    t = Tables(spark, folder("sf0.001"))
    assert catalog.named_query(t, 9).columns == ["category", "totalorders", "totalrevenue", "avgordervalue"]
    monthly = catalog.named_query(t, "product_monthly", name="it's")
    assert monthly.columns == ["month", "revenue", "units", "unique_buyers"]
    monthly.collect()
    whole = catalog.named_query(t, "product_buyers", name="no such product", exact=True)
    assert whole.count() == 0
    with pytest.raises(KeyError):
        catalog.named_query(t, 99)
    with pytest.raises(KeyError):
        catalog.named_query(t, "no_such_report")


def test_sql_query_trims_and_raises(spark):
    t = Tables(spark, folder("sf0.001"))
    assert catalog.sql_query(t, "  SELECT count(*) AS n FROM customers ;  ").first().n > 0
    with pytest.raises(Exception):
        catalog.sql_query(t, "SELECT nope FROM customers").collect()
