"""The query catalog: numbered and named reports, and free SQL over the five tables.

``named_query`` runs a report chosen by its number (1-25) or its name, with values such as
a product name, a search term or a customer id passed as arguments; they become literals
of the plan, never pasted SQL text. ``sql_query`` runs a user's SELECT over the five
tables registered as views.
"""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import DataFrame

from tillsight.operators import churn, customers, ingest, metrics, products, revenue, rfm, segments, transactions
from tillsight.sources.tables import Tables

Runner = Callable[..., DataFrame]


def _q(fn: Callable[..., DataFrame], *tables: str, **fixed) -> Runner:
    def run(t: Tables, **params):
        return fn(*[getattr(t, name) for name in tables], **{**fixed, **params})
    run.__doc__ = fn.__doc__
    return run


NUMBERED: dict[int, tuple[str, Runner]] = {
    1: ("customer_list", _q(customers.customer_list, "customers")),
    2: ("transaction_details", _q(transactions.transaction_details, "transactions", "customers", "products")),
    3: ("segment_contacts", _q(segments.segment_contacts, "customers", "segmentation_results")),
    4: ("product_catalog", _q(products.product_catalog, "products")),
    5: ("transactions_in_period", _q(transactions.transactions_in_period, "transactions", "products")),
    6: ("active_customers", _q(metrics.active_customers, "customers", "behavioral_metrics")),
    7: ("customers_by_demographic", _q(customers.customers_by_demographic, "customers")),
    8: ("products_under_price", _q(products.products_under_price, "products")),
    9: ("category_revenue", _q(revenue.category_revenue, "transactions", "products")),
    10: ("frequent_buyers", _q(metrics.frequent_buyers, "transactions", "customers")),
    11: ("segment_spending", _q(segments.segment_spending, "segmentation_results", "behavioral_metrics")),
    12: ("above_average_spenders", _q(metrics.above_average_spenders, "customers", "behavioral_metrics")),
    13: ("top_products_by_units", _q(products.top_products_by_units, "transactions", "products")),
    14: ("rfm_scores", _q(rfm.rfm_scores, "behavioral_metrics", "customers", "segmentation_results")),
    15: ("cumulative_spend", _q(transactions.cumulative_spend, "transactions", "customers")),
    16: ("transaction_history", _q(transactions.transaction_history, "transactions", "customers", "products")),
    17: ("customer_segments", _q(segments.customer_segments, "customers", "segmentation_results")),
    18: ("customers_with_metrics", _q(metrics.customers_with_metrics, "customers", "behavioral_metrics")),
    19: ("above_average_total_spend", _q(metrics.above_average_total_spend, "customers", "transactions")),
    20: ("top_product_per_category", _q(products.top_product_per_category, "products", "transactions")),
    21: ("customer_ltv", _q(metrics.customer_ltv, "customers", "transactions", "segmentation_results")),
    22: ("price_guard", lambda t: ingest.price_guard(t.product_submissions)[0]),
    23: ("customers_by_segment", _q(segments.customers_by_segment, "customers", "segmentation_results")),
    24: ("segments_by_label", lambda t, label="High Value": segments.customers_by_segment(
        t.customers, t.segmentation_results, label)),
    25: ("customer_segmentation_view", _q(segments.customer_segmentation_view, "customers",
                                         "behavioral_metrics", "segmentation_results")),
}

# Drill-down reports; the keyword each one takes is in brackets:
# product reports [name, and exact=True for whole-name matches], searches [term], customer cards [cid].
NAMED: dict[str, Runner] = {
    "product_monthly": lambda t, name, exact=False: products.product_monthly(
        t.products, t.transactions, name, exact=exact),
    "product_buyers": lambda t, name, exact=False: products.product_buyers(
        t.transactions, t.customers, t.products, t.segmentation_results, name, exact=exact),
    "product_by_segment": lambda t, name, exact=False: products.product_by_segment(
        t.transactions, t.products, t.segmentation_results, name, exact=exact),
    "product_search": lambda t, term: products.product_search(t.products, t.transactions, term),
    "category_segment_heatmap": _q(revenue.category_segment_heatmap, "transactions", "products",
                                   "segmentation_results"),
    "customer_search": lambda t, term: customers.customer_search(
        t.customers, t.segmentation_results, t.behavioral_metrics, term),
    "customer_transactions": lambda t, cid: transactions.customer_transactions(t.transactions, t.products, cid),
    "customer_rfm": lambda t, cid: rfm.customer_rfm(t.behavioral_metrics, t.segmentation_results, cid),
    "customer_category_spend": lambda t, cid: transactions.customer_category_spend(
        t.transactions, t.products, cid),
    "monthly_revenue_all": _q(revenue.monthly_revenue_all, "transactions"),
    "revenue_per_segment_monthly": _q(revenue.revenue_per_segment_monthly, "transactions", "segmentation_results"),
    "repeat_vs_onetime": _q(revenue.repeat_vs_onetime, "transactions"),
    "top_customers_overall": _q(metrics.top_customers_overall, "transactions", "customers", "segmentation_results"),
    "new_customers_monthly": _q(customers.new_customers_monthly, "customers"),
    "avg_days_between_purchases": _q(metrics.avg_days_between_purchases, "transactions", "customers",
                                     "segmentation_results"),
    "churn_candidates": _q(churn.churn_candidates, "behavioral_metrics", "customers", "segmentation_results"),
}


def named_query(tables: Tables, key: int | str, **params) -> DataFrame:
    """Run catalog report ``key`` (a number 1-25 or a name) with ``params`` bound as values.

    Unknown keys raise ``KeyError``; unexpected parameters raise ``TypeError``.
    """
    if isinstance(key, int) or (isinstance(key, str) and key.isdigit()):
        number = int(key)
        if number not in NUMBERED:
            raise KeyError(f"no catalog query number {number}")
        return NUMBERED[number][1](tables, **params)
    by_name = {name: run for name, run in NUMBERED.values()}
    by_name.update(NAMED)
    if key not in by_name:
        raise KeyError(f"no catalog query named {key!r}")
    return by_name[key](tables, **params)


_TRAILING = re.compile(r";\s*$")


def sql_query(tables: Tables, text: str) -> DataFrame:
    """Run a SELECT over customers, products, transactions, behavioral_metrics and
    segmentation_results, in Spark SQL. Outer white space and one trailing ';' are ignored;
    errors raise. The text runs as a subquery, so statements that change anything do not parse."""
    statement = _TRAILING.sub("", text.strip()).strip()
    if not statement:
        raise ValueError("empty query")
    tables.register_views()
    return tables.spark.sql(f"SELECT * FROM (\n{statement}\n)")
