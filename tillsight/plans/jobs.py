"""Jobs that publish tables: metrics refresh, segmentation, ingestion and exports.

Whole-table results are published as snapshots (``tillsight.sources.snapshots``): a new
version is written and becomes current only after the write committed, so a failed run
leaves the previous table readable. Appends add a named batch in one committed write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import accounts, forecasts, ingest, sketches, value_forecasts
from tillsight.operators.metrics import compute_behavioral_metrics
from tillsight.operators.segmentation import FEATURES, rfm_features, segment, segment_distribution
from tillsight.schema import SCHEMAS
from tillsight.session import ensure_checkpoint_dir
from tillsight.sources.snapshots import (add_batch, commit_together, publish_snapshot, read_batches, read_snapshot,
                                         write_version)


def refresh_behavioral_metrics(customers: DataFrame, transactions: DataFrame, as_of: dt.date,
                               root: str) -> DataFrame:
    """Recompute behavioral metrics from transactions and publish them as the new snapshot."""
    metrics = compute_behavioral_metrics(customers, transactions, as_of)
    publish_snapshot(metrics, root)
    return read_snapshot(customers.sparkSession, root, SCHEMAS["behavioral_metrics"])


def replace_segmentation(rows: DataFrame, root: str, by_label: bool = False) -> DataFrame:
    """Replace the stored segmentation as a whole with ``rows`` and read it back.

    With ``by_label`` the files are laid out by segmentlabel, so a lookup of one label reads
    only that label's folder.
    """
    cols = ["segmentationid", "customerid", "clusterid", "segmentlabel", "segmentationdate"]
    publish_snapshot(rows.select(*cols), root, ["segmentlabel"] if by_label else None)
    return read_segmentation(rows.sparkSession, root)


def read_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """The stored segmentation. Labels are read as text; a folder name cannot tell an empty label
    from NULL, and labels are never NULL."""
    stored = read_snapshot(spark, root, SCHEMAS["segmentation_results"])
    return (stored.withColumn("segmentlabel", F.coalesce("segmentlabel", F.lit("")))
            .select("segmentationid", "customerid", "clusterid", "segmentlabel", "segmentationdate"))


def segment_customers(metrics: DataFrame, as_of: dt.date, root: str, k: int = 6, starts: int = 10,
                      seed: int = 42, by_label: bool = False) -> DataFrame:
    """Cluster active customers into k RFM segments, add dormant customers, replace the
    stored segmentation and publish the active customers per segment label.

    The counts go to a snapshot of their own at ``<root>_counts``."""
    rows = segment(metrics, as_of, k, starts, seed)
    stored = replace_segmentation(rows, root, by_label)
    publish_snapshot(_active_counts(stored, metrics), f"{root}_counts")
    return stored


def _active_counts(stored: DataFrame, metrics: DataFrame) -> DataFrame:
    active = stored.join(rfm_features(metrics).dropna(subset=FEATURES).select("customerid"), "customerid",
                         "left_semi")
    return segment_distribution(active)


def nightly_customer_refresh(customers: DataFrame, transactions: DataFrame, as_of: dt.date, root: str,
                             k: int = 6) -> DataFrame:
    """Recompute metrics from transactions, re-segment on them, publish both tables.

    Metrics go to ``<root>/behavioral_metrics``; the segmentation, laid out by label, to
    ``<root>/segmentation_results``, with active customers per label beside it. All become current
    together, so a failure leaves the previous tables, which fit together.
    """
    spark = customers.sparkSession
    written = [write_version(compute_behavioral_metrics(customers, transactions, as_of), f"{root}/behavioral_metrics")]
    metrics = spark.read.schema(SCHEMAS["behavioral_metrics"]).parquet(written[0])
    written.append(write_version(segment(metrics, as_of, k), f"{root}/segmentation_results", ["segmentlabel"]))
    rows = spark.read.schema(SCHEMAS["segmentation_results"]).parquet(written[1])
    written.append(write_version(_active_counts(rows, metrics), f"{root}/segmentation_results_counts"))
    commit_together(spark, root, written)
    return read_segmentation(spark, f"{root}/segmentation_results")


SUBMISSION_RESULT = ("submissionid long, productid long, productname string, category string, price decimal(18,2), "
                     "reason string, accepted boolean")
SIGNUP_RESULT = ("signupid long, customerid long, firstname string, lastname string, email string, phone string, "
                 "age int, gender string, registrationdate date, reason string, accepted boolean")


def _grown(table: DataFrame, root: str, schema: str) -> DataFrame:
    added = read_batches(table.sparkSession, root, schema).where("accepted")
    return table.unionByName(added.select(*table.columns))


def stored_products(products: DataFrame, root: str) -> DataFrame:
    """The products table with every accepted submission stored at ``root``."""
    return _grown(products, root, SUBMISSION_RESULT)


def append_products(products: DataFrame, submissions: DataFrame, root: str, batch: str) -> DataFrame:
    """Validate a batch of submissions and store accepted and rejected ones at ``root``.

    One committed write holds both, laid out by ``accepted``: accepted rows join the products
    (``stored_products``), rejected ones stay aside with their reason. New ids lie above all ids
    stored so far, and a batch that was stored before is not stored again. A negative price fails
    the write. Returns the stored batch.
    """
    result = ingest.append_products(stored_products(products, root), submissions)
    guarded = F.when(F.col("accepted"), ingest.guard_price(F.col("price"))).otherwise(F.col("price"))
    add_batch(result.withColumn("price", guarded), root, batch, ["accepted"])
    return read_batches(products.sparkSession, root, SUBMISSION_RESULT, batch)


def stored_customers(customers: DataFrame, root: str) -> DataFrame:
    """The customers table with every accepted signup stored at ``root``."""
    return _grown(customers, root, SIGNUP_RESULT)


def append_customers(customers: DataFrame, signups: DataFrame, root: str, batch: str,
                     as_of: dt.date | None = None) -> DataFrame:
    """Validate a batch of signups and store accepted and rejected ones, as ``append_products`` does."""
    add_batch(ingest.append_customers(stored_customers(customers, root), signups, as_of), root, batch, ["accepted"])
    return read_batches(customers.sparkSession, root, SIGNUP_RESULT, batch)


def publish_transactions(checked: DataFrame, root: str) -> DataFrame:
    """Publish checked transactions as a snapshot in one write, laid out by ``accepted``.

    Returns the clean rows; the dropped ones, with their reason, are those of the snapshot that
    are not accepted.
    """
    judged = checked.withColumn("accepted", F.col("reason").isNull())
    publish_snapshot(judged, root, ["accepted"])
    return ingest.clean_transactions(read_snapshot(checked.sparkSession, root, judged.schema).where("accepted"))


def merge_duplicate_customers(customers: DataFrame, transactions: DataFrame, root: str) -> DataFrame:
    """Merge accounts that share an email and move their purchases to the account that stays.

    Writes ``<root>/customers`` with one row per person and ``<root>/transactions`` with the
    surviving ids; both become current together. Returns one row per
    account: the id its person keeps and the number of transactions moved.
    """
    spark = customers.sparkSession
    ensure_checkpoint_dir(spark)
    merged = accounts.merged_accounts(customers).checkpoint(eager=True)
    written = [write_version(accounts.survivors(customers, merged), f"{root}/customers"),
               write_version(accounts.reassigned_transactions(transactions, merged), f"{root}/transactions")]
    commit_together(spark, root, written)
    return accounts.merge_report(customers, transactions, merged)


def churn_forecast(customers: DataFrame, transactions: DataFrame, as_of: dt.date | None, root: str) -> DataFrame:
    """Forecast who stops buying; the forecast's quality on held-out customers goes to ``<root>/quality``."""
    forecast, quality = forecasts.churn_forecast(customers, transactions, as_of)
    publish_snapshot(quality, f"{root}/quality")
    return forecast


def customer_value_forecast(customers: DataFrame, transactions: DataFrame, as_of: dt.date | None, root: str) -> DataFrame:
    """Forecast orders and spending per customer; the error on the last half-year goes to ``<root>/quality``."""
    forecast, quality = value_forecasts.customer_value_forecast(customers, transactions, as_of)
    publish_snapshot(quality, f"{root}/quality")
    return forecast


def buyers_in_any_period(products: DataFrame, transactions: DataFrame, start: dt.date, end: dt.date, root: str) -> DataFrame:
    """Store the daily buyer summary at ``root`` and answer one period from it; other periods need only
    ``sketches.buyers_in_period`` over the stored summary."""
    publish_snapshot(sketches.daily_buyers(products, transactions), root)
    return sketches.buyers_in_period(read_snapshot(products.sparkSession, root), start, end)


def apply_price_guard(submissions: DataFrame, refused_path: str) -> DataFrame:
    """Rows that may be written to products; refused rows are appended to ``refused_path``
    with the message 'Price cannot be negative'."""
    passing, refused = ingest.price_guard(submissions)
    refused.write.mode("append").parquet(refused_path)
    return passing
