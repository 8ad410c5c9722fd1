"""tillsight: retail customer analytics on Spark.

Sales and product reports, recency-frequency-monetary (RFM) scoring, k-means customer
segmentation, churn risk, lifetime value, purchase cadence, validated ingestion and
exports, written as plain functions from Spark DataFrames to a DataFrame.

Layout:

* ``tillsight.sources``    reading tables, the catalog export parser, snapshot storage, CSV export
* ``tillsight.functions``  column helpers, transaction cleaning, current segments, exact ranks
* ``tillsight.operators``  the reports and analytics, one module per subject
* ``tillsight.plans``      jobs that chain operators and write results, the query catalog
* ``tillsight.streaming``  Structured Streaming ingestion and continuously kept aggregates
"""

__all__ = ["session"]
