"""Table schemas and the fixed value lists of the retail data model."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

# Segment labels by clusterid 1..6, best first; 6 is shared by the worst active cluster
# and by customers without purchases.
SEGMENT_LABELS = [
    "VIP Loyalists",
    "High Value",
    "Regular Customers",
    "Medium Value",
    "At Risk",
    "Dormant / No Purchases",
]
DORMANT_LABEL = "Dormant / No Purchases"
HIGH_VALUE_LABELS = ["High Value", "VIP Loyalists"]

# Product categories accepted by the catalog form.
CATEGORIES = ["Books", "Sports", "Electronics", "Beauty", "Home", "Clothing", "Other"]

# Gender values accepted by the customer form.
GENDERS = ["Male", "Female", "Other", "Prefer not to say"]

# Churn risk levels, most urgent first.
RISK_LEVELS = ["Critical", "High", "Medium"]

# Buyer tiers by order count; the sign is U+00D7 MULTIPLICATION SIGN.
BUYER_TIERS = ["One-time buyers", "Occasional (2-3×)", "Regular (4-6×)", "Loyal (7×+)"]

SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customerid", T.LongType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("registrationdate", T.DateType()),
    ]),
    "products": T.StructType([
        T.StructField("productid", T.LongType()),
        T.StructField("productname", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
    ]),
    "transactions": T.StructType([
        T.StructField("transactionid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("productid", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("totalamount", MONEY),
        T.StructField("transactiondate", T.TimestampType()),
        T.StructField("recordedat", T.TimestampType()),
    ]),
    "behavioral_metrics": T.StructType([
        T.StructField("customerid", T.LongType()),
        T.StructField("purchasefrequency", T.LongType()),
        T.StructField("averagespending", MONEY),
        T.StructField("recencyofpurchase", T.IntegerType()),
    ]),
    "segmentation_results": T.StructType([
        T.StructField("segmentationid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("clusterid", T.IntegerType()),
        T.StructField("segmentlabel", T.StringType()),
        T.StructField("segmentationdate", T.DateType()),
    ]),
    "product_submissions": T.StructType([
        T.StructField("submissionid", T.LongType()),
        T.StructField("submittedat", T.TimestampType()),
        T.StructField("productname", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "customer_signups": T.StructType([
        T.StructField("signupid", T.LongType()),
        T.StructField("submittedat", T.TimestampType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("registrationdate", T.DateType()),
    ]),
    "catalog_lines": T.StructType([
        T.StructField("lineno", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}
