"""Values and failures at the edges: long names, bin edges, odd labels, default dates, failed jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tillsight.functions.columns import ratio_half_even
from tillsight.operators import metrics
from tillsight.plans import catalog, jobs
from tillsight.schema import SCHEMAS
from tillsight.sources.catalog_file import parse_catalog_lines
from tillsight.sources.snapshots import read_snapshot
from tillsight.sources.tables import Tables

DAY = dt.date(2026, 1, 1)


def test_long_and_unclosed_catalog_names(spark):
    name = 'x""' * 40_000
    lines = spark.createDataFrame([(1, "header"), (2, f'7;"{name}";"Home";1.50'), (3, f'8;"{name};"Home";1.50')], "lineno long, line string")
    products, malformed = parse_catalog_lines(lines)
    assert [(r.productid, len(r.productname)) for r in products.collect()] == [(7, 80_000)]
    assert [r.lineno for r in malformed.collect()] == [3]


def test_value_on_a_bin_edge_opens_the_bin(spark):
    days = spark.createDataFrame([(0,), (33,), (44,)], "avg_days_between_orders int")
    filled = [r.bin for r in metrics.cadence_histogram(days).collect() if r.customers]
    assert filled == [1, 16, 20]


def test_half_even_below_zero(spark):
    rows = spark.createDataFrame([(-127, 100), (127, 100), (-125, 100), (0, 5)], "a long, b long")
    assert [r[0] for r in rows.select(ratio_half_even(F.col("a"), F.col("b"), 1)).collect()] == [-1.3, 1.3, -1.2, 0.0]


def test_labels_survive_the_layout_by_label(spark, tmp_path):
    rows = [(1, 1, 1, "02", DAY), (2, 2, 1, "1", DAY), (3, 3, 1, "", DAY), (4, 4, 1, "At Risk", DAY)]
    stored = jobs.replace_segmentation(spark.createDataFrame(rows, SCHEMAS["segmentation_results"]), str(tmp_path / "s"), by_label=True)
    assert sorted(map(tuple, stored.collect())) == rows


@pytest.mark.parametrize("text", ["CREATE TABLE made AS SELECT 1 AS a", "DROP TABLE customers", "INSERT INTO customers SELECT 1"])
def test_free_sql_runs_queries_only(spark, text):
    with pytest.raises(Exception, match="PARSE"):
        catalog.sql_query(Tables(spark, folder("sf0.001")), text)


def test_metrics_count_days_up_to_today_by_default(spark):
    t = Tables(spark, folder("sf0.001"))
    then = metrics.compute_behavioral_metrics(t.customers, t.transactions, DAY).agg(F.max("recencyofpurchase")).first()[0]
    now, today = metrics.compute_behavioral_metrics(t.customers, t.transactions).agg(F.max("recencyofpurchase"), F.current_date()).first()
    assert now - then == (today - DAY).days


def test_failed_refresh_leaves_both_tables(spark, tmp_path, monkeypatch):
    t, root = Tables(spark, folder("sf0.001")), str(tmp_path)
    segments = sorted(map(tuple, jobs.nightly_customer_refresh(t.customers, t.transactions, DAY, root).collect()))
    counts = read_snapshot(spark, f"{root}/segmentation_results_counts")
    active = read_snapshot(spark, f"{root}/behavioral_metrics").where("recencyofpurchase is not null and averagespending is not null")
    assert counts.agg(F.sum("customers")).first()[0] == active.count()
    before = read_snapshot(spark, f"{root}/behavioral_metrics").inputFiles()

    def fail(*_):
        raise RuntimeError("no segments")

    monkeypatch.setattr(jobs, "segment", fail)
    with pytest.raises(RuntimeError):
        jobs.nightly_customer_refresh(t.customers, t.transactions, dt.date(2026, 2, 1), root)
    assert read_snapshot(spark, f"{root}/behavioral_metrics").inputFiles() == before
    assert sorted(map(tuple, jobs.read_segmentation(spark, f"{root}/segmentation_results").collect())) == segments
