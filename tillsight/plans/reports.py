"""Every report as a function of (spark, folder): read the folder's tables, run the operator.

These are the entry points for running the standard report set over one folder of Parquet
tables. Parameters take the standard values of the report set: the report date
``REPORT_DATE``, the search terms and the standard row limits; the operators in
``tillsight.operators`` take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions import formatting
from tillsight.functions.cleaning import current_segments
from tillsight.operators import (accounts, activity, anomalies, churn, cube, customers, duplicates, ingest, metrics, products,
                                 recommendations, revenue, rfm, segmentation, segments, sequences, survival, transactions)
from tillsight.plans import catalog, jobs
from tillsight.session import output_root
from tillsight.sources import catalog_file, export, tables
from tillsight.sources.snapshots import new_version
from tillsight.sources.tables import Tables

REPORT_DATE = dt.date(2026, 1, 1)
FORECAST_DATE = dt.date(2025, 7, 1)
SEASON = dt.date(2024, 11, 15), dt.date(2025, 2, 14)
CUSTOMER_TERM = "ra"
PRODUCT_TERM = "tote"
PRODUCT_NAME = "Reusable Tote Bag"
CATEGORY_TERM = "electronics"
SEGMENT_LABEL = "High Value"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def first_customer_id(tables: Tables) -> int:
    """The smallest customer id."""
    row = tables.customers.agg({"customerid": "min"}).first()
    return int(row[0])


def first_customer_with_metrics_and_segment(tables: Tables) -> int:
    """The smallest customer id present in both the metrics and the segmentation table."""
    ids = tables.behavioral_metrics.select("customerid").join(
        tables.segmentation_results.select("customerid").distinct(), "customerid")
    return int(ids.agg({"customerid": "min"}).first()[0])


def busiest_customer_id(tables: Tables) -> int:
    """The customer with the most distinct transactions, ties to the smaller id."""
    return int(transactions.busiest_customer(tables.transactions).first()[0])


# Customers

def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_list(_t(spark, folder).customers)


def customers_by_demographic(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_by_demographic(_t(spark, folder).customers)


def customer_search(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customer_search(t.customers, t.segmentation_results, t.behavioral_metrics, CUSTOMER_TERM)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customer_profile(t.customers, t.segmentation_results, t.behavioral_metrics,
                                      first_customer_id(t))


def recent_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.recent_customers(_t(spark, folder).customers)


def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_count(_t(spark, folder).customers)


def age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return customers.age_distribution(_t(spark, folder).customers)


def gender_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return customers.gender_distribution(_t(spark, folder).customers)


def new_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_customers_monthly(_t(spark, folder).customers)


# Products

def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_catalog(_t(spark, folder).products)


def products_under_price(spark: SparkSession, folder: str) -> DataFrame:
    return products.products_under_price(_t(spark, folder).products)


def recent_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.recent_products(_t(spark, folder).products)


def product_search(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.product_search(t.products, t.transactions, CATEGORY_TERM)


def product_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.product_profile(t.products, t.transactions, PRODUCT_NAME)


def product_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.product_monthly(t.products, t.transactions, PRODUCT_TERM)


def product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.product_buyers(t.transactions, t.customers, t.products, t.segmentation_results, PRODUCT_TERM)


def product_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.product_by_segment(t.transactions, t.products, t.segmentation_results, PRODUCT_TERM)


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.top_products_by_units(t.transactions, t.products)


def top_product_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.top_product_per_category(t.products, t.transactions)


# Transactions

def transaction_details(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return transactions.transaction_details(t.transactions, t.customers, t.products)


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return transactions.transaction_history(t.transactions, t.customers, t.products)


def transactions_in_period(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return transactions.transactions_in_period(t.transactions, t.products)


def cumulative_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return transactions.cumulative_spend(t.transactions, t.customers)


def customer_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return transactions.customer_transactions(t.transactions, t.products, busiest_customer_id(t))


def customer_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return transactions.customer_category_spend(t.transactions, t.products, busiest_customer_id(t))


# Revenue

def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.category_revenue(t.transactions, t.products)


def monthly_revenue_all(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue_all(_t(spark, folder).transactions)


def mom_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.mom_revenue_growth(revenue.monthly_revenue_all(_t(spark, folder).transactions))


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.approx_monthly_buyers(_t(spark, folder).transactions)


def revenue_per_segment_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.revenue_per_segment_monthly(t.transactions, t.segmentation_results)


def category_segment_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.category_segment_heatmap(t.transactions, t.products, t.segmentation_results)


def segment_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.segment_category_pivot(t.transactions, t.products, t.segmentation_results)


def repeat_vs_onetime(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.repeat_vs_onetime(_t(spark, folder).transactions)


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.category_affinity(t.transactions, t.products)


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.category_monthly_revenue(t.transactions, t.products)


# Customer value

def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.active_customers(t.customers, t.behavioral_metrics)


def customers_with_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.customers_with_metrics(t.customers, t.behavioral_metrics)


def above_average_spenders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.above_average_spenders(t.customers, t.behavioral_metrics)


def above_average_total_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.above_average_total_spend(t.customers, t.transactions)


def frequent_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.frequent_buyers(t.transactions, t.customers)


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.customer_ltv(t.customers, t.transactions, t.segmentation_results, REPORT_DATE)


def top_customers_overall(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.top_customers_overall(t.transactions, t.customers, t.segmentation_results)


def avg_days_between_purchases(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.avg_days_between_purchases(t.transactions, t.customers, t.segmentation_results)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return metrics.cohort_retention(t.customers, t.transactions)


def cadence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cadence_histogram(avg_days_between_purchases(spark, folder))


def behavioral_metrics_from_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics recomputed from transactions, without publishing them."""
    t = _t(spark, folder)
    return metrics.compute_behavioral_metrics(t.customers, t.transactions, REPORT_DATE)


# Segments

def segment_contacts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return segments.segment_contacts(t.customers, t.segmentation_results, SEGMENT_LABEL)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return segments.customer_segments(t.customers, t.segmentation_results)


def customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return segments.customers_by_segment(t.customers, t.segmentation_results, SEGMENT_LABEL)


def customer_segmentation_view(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return segments.customer_segmentation_view(t.customers, t.behavioral_metrics, t.segmentation_results)


def segment_spending(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return segments.segment_spending(t.segmentation_results, t.behavioral_metrics)


def segment_share(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_share(segment_spending(spark, folder))


def high_value_count(spark: SparkSession, folder: str) -> DataFrame:
    return segments.high_value_count(_t(spark, folder).segmentation_results)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_migration(_t(spark, folder).segmentation_results)


# RFM

def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rfm.rfm_scores(t.behavioral_metrics, t.customers, t.segmentation_results)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rfm.customer_rfm(t.behavioral_metrics, t.segmentation_results,
                            first_customer_with_metrics_and_segment(t))


def approx_rfm_tertile_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.approx_rfm_tertile_cutoffs(_t(spark, folder).behavioral_metrics)


# Churn

def churn_count(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_count(_t(spark, folder).behavioral_metrics)


def churn_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return churn.churn_candidates(t.behavioral_metrics, t.customers, t.segmentation_results)


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_risk_scores(churn_candidates(spark, folder))


def churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_summary(churn_risk_scores(spark, folder))


def churn_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_worklist(churn_risk_scores(spark, folder), "Critical", "risk_score")


def high_ltv_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    return churn.high_ltv_at_risk(customer_ltv(spark, folder), churn_candidates(spark, folder))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return churn.overview_kpis(spark, t.customers, t.products, t.transactions, t.behavioral_metrics,
                               t.segmentation_results)


# Segmentation steps

def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.rfm_features(_t(spark, folder).behavioral_metrics)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    features = segmentation.rfm_features(_t(spark, folder).behavioral_metrics)
    return segmentation.standardize_features(features)


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.kmeans_clusters(standardize_features(spark, folder))


def _stored_assignment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return segmentation.stored_assignment(t.behavioral_metrics, t.segmentation_results)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.cluster_summary(_stored_assignment(spark, folder))


def rank_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.rank_clusters(cluster_summary(spark, folder))


def assign_segments(spark: SparkSession, folder: str) -> DataFrame:
    assigned = _stored_assignment(spark, folder)
    ranks = segmentation.rank_clusters(segmentation.cluster_summary(assigned))
    return segmentation.assign_segments(assigned, ranks, REPORT_DATE)


def add_dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.add_dormant_customers(assign_segments(spark, folder),
                                              _t(spark, folder).behavioral_metrics, REPORT_DATE)


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_distribution(assign_segments(spark, folder))


# Catalog and free SQL

EXAMPLE_SQL = """
  SELECT p.category, count(*) AS orders, sum(t.totalamount) AS revenue
  FROM (SELECT DISTINCT * FROM transactions) t JOIN products p ON p.productid = t.productid
  GROUP BY p.category ORDER BY revenue DESC ;
"""


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Single-unit purchases: a projected scan of the whole transactions table with an
    equality filter pushed to Parquet."""
    return tables.table_scan(spark, folder, "transactions",
                             ["transactionid", "customerid", "productid", "totalamount"], ("quantity", 1))


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sql_query(_t(spark, folder), EXAMPLE_SQL)


def named_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.named_query(_t(spark, folder), "product_monthly", name=PRODUCT_TERM)


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """The scored churn list formatted for export."""
    scored = churn_risk_scores(spark, folder)
    return formatting.format_report(
        scored, {"averagespending": "cents", "recencyofpurchase": "days"},
        {"fullname": "Customer", "segmentlabel": "Segment", "recencyofpurchase": "Days inactive",
         "purchasefrequency": "Orders", "averagespending": "Avg spend", "risk_score": "Risk score",
         "risk_level": "Risk level"})


# Jobs that write. Each run writes under its own new folder below the session's output root.

def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/runs/{name}-{new_version()}"


def compute_behavioral_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    root = _run_folder(spark, "behavioral_metrics")
    return jobs.refresh_behavioral_metrics(t.customers, t.transactions, REPORT_DATE, f"{root}/behavioral_metrics")


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    root = _run_folder(spark, "segment_customers")
    return jobs.segment_customers(_t(spark, folder).behavioral_metrics, REPORT_DATE, f"{root}/segmentation_results")


def nightly_customer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.nightly_customer_refresh(t.customers, t.transactions, REPORT_DATE,
                                         _run_folder(spark, "nightly_customer_refresh"))


def replace_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a stored segmentation with the current rows of the folder's segmentation."""
    t = _t(spark, folder)
    root = f"{_run_folder(spark, 'replace_segmentation')}/segmentation_results"
    jobs.replace_segmentation(t.segmentation_results, root)
    current = current_segments(t.segmentation_results)
    return jobs.replace_segmentation(current, root)


def segment_layout(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    root = f"{_run_folder(spark, 'segment_layout')}/segmentation_results"
    return jobs.replace_segmentation(t.segmentation_results, root, by_label=True)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The customer segmentation view exported as CSV, read back as numbered lines."""
    view = customer_segmentation_view(spark, folder)
    path = export.export_csv(view, f"{_run_folder(spark, 'export_csv')}/customersegmentationview.csv", ["customerid"])
    return export.read_lines(spark, path)


def append_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    stored = jobs.append_products(t.products, t.product_submissions, _run_folder(spark, "append_products"), "first")
    return stored.select("submissionid", "accepted", "productid", "productname", "category", "price")


def append_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    stored = jobs.append_customers(t.customers, t.customer_signups, _run_folder(spark, "append_customers"), "first",
                                   REPORT_DATE)
    return stored.select("signupid", "accepted", "customerid", "firstname", "lastname", "email", "phone", "age",
                         "gender", "registrationdate")


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.merge_duplicate_customers(t.customers, t.transactions, _run_folder(spark, "merge_duplicate_customers"))


def churn_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.churn_forecast(t.customers, t.transactions, FORECAST_DATE, _run_folder(spark, "churn_forecast"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return recommendations.product_recommendations(t.customers, t.products, t.transactions, FORECAST_DATE)


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.customer_value_forecast(t.customers, t.transactions, FORECAST_DATE, _run_folder(spark, "customer_value_forecast"))


def buyers_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers per category in the winter season, from the stored daily summary."""
    t = _t(spark, folder)
    return jobs.buyers_in_any_period(t.products, t.transactions, *SEASON, _run_folder(spark, "daily_buyers"))


def probable_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.probable_duplicate_customers(_t(spark, folder).customers)


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.revenue_anomalies(_t(spark, folder).transactions)


def next_purchases(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sequences.next_purchases(t.products, t.transactions)


def customer_survival(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return survival.customer_survival(t.customers, t.transactions, t.segmentation_results, REPORT_DATE)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return cube.sales_cube(t.products, t.transactions, t.segmentation_results)


def purchase_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.purchase_bursts(_t(spark, folder).transactions)


def audit_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return accounts.audit_stored_tables(t.customers, t.products, t.behavioral_metrics, t.segmentation_results)


def segment_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return revenue.segment_revenue_share(t.transactions, t.segmentation_results)


def price_guard(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.apply_price_guard(t.product_submissions, f"{_run_folder(spark, 'price_guard')}/refused")


def products_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Products parsed from the catalog export; unparsable lines go to a report table."""
    parsed, malformed = catalog_file.parse_catalog_lines(_t(spark, folder).catalog_lines)
    malformed.write.mode("errorifexists").parquet(f"{_run_folder(spark, 'products_csv_scan')}/malformed")
    return parsed


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    checked = ingest.validate_transactions(t.transactions, t.customers, t.products)
    return jobs.publish_transactions(checked, f"{_run_folder(spark, 'validate_transactions')}/transactions")
