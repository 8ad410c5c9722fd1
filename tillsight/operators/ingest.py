"""Validated ingestion: product submissions, customer signups and raw transactions.

Each function returns one result row per input record (accepted or not, with cleaned
values) and leaves writing to the publishing jobs in ``tillsight.plans.jobs``. New keys are
the current maximum key plus the record's position in processing order, computed with a
range-partitioned index rather than a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import distinct_transactions
from tillsight.functions.columns import day_or_today, price_2dp, strip_space, utc_date
from tillsight.functions.ranking import with_global_index
from tillsight.schema import CATEGORIES, GENDERS

PRICE_MIN = 0.01
PRICE_MAX = 9999.99
AGE_MIN = 18
AGE_MAX = 100
NEGATIVE_PRICE_MESSAGE = "Price cannot be negative"


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for ok, reason in checks:
        fail = ~F.coalesce(ok, F.lit(False))
        expr = F.when(fail, F.lit(reason)) if expr is None else expr.when(fail, F.lit(reason))
    return expr


def _new_keys(accepted: DataFrame, existing_max: Column, order: list[Column], id_col: str,
              key_col: str) -> DataFrame:
    """Assign ``key_col`` = existing maximum + 1 + position in ``order`` to accepted rows."""
    indexed = with_global_index(accepted.select(id_col, *[c for c in accepted.columns if c != id_col]),
                                order, "_pos")
    return indexed.select(id_col, (F.coalesce(existing_max, F.lit(0)) + F.col("_pos") + 1).cast("long").alias(key_col))


def validate_products(submissions: DataFrame) -> DataFrame:
    """Cleaned submissions with ``reason`` (NULL when acceptable), one row per submissionid.

    The name is trimmed of outer white space (tabs and Unicode spaces too); the category
    must be one of the catalog categories exactly; the price must lie in 0.01..9999.99.
    The stored price is the cent nearest the submitted double's exact value.
    """
    subs = submissions.dropDuplicates(["submissionid"])
    name = strip_space("productname")
    reason = _first_failure([
        (name.isNotNull() & (F.length(name) > 0), "missing product name"),
        (F.col("category").isin(CATEGORIES), "unknown category"),
        (F.col("price").isNotNull(), "missing price"),
        ((F.col("price") >= PRICE_MIN) & (F.col("price") <= PRICE_MAX), "price out of range"),
    ])
    return subs.select("submissionid", "submittedat", name.alias("productname"), "category",
                       price_2dp("price").alias("price"), reason.alias("reason"))


def append_products(products: DataFrame, submissions: DataFrame) -> DataFrame:
    """Validate submissions and give accepted ones new product ids above every existing id.

    Ids increase in (submittedat, submissionid) order. Returns submissionid, accepted,
    productid (NULL when rejected), productname, category, price and the rejection reason.
    """
    checked = validate_products(submissions)
    top = products.agg(F.max("productid")).scalar()
    keys = _new_keys(checked.where(F.col("reason").isNull()), top,
                     [F.col("submittedat").asc(), F.col("submissionid").asc()], "submissionid", "productid")
    return checked.join(keys, "submissionid", "left").select(
        "submissionid", F.col("reason").isNull().alias("accepted"), "productid", "productname", "category",
        "price", "reason")


def guard_price(price: Column) -> Column:
    """The price, or a failed write with 'Price cannot be negative' when it is below 0."""
    return F.when(price < 0, F.raise_error(F.lit(NEGATIVE_PRICE_MESSAGE))).otherwise(price)


def price_guard(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows bound for products into (passing, refused) by the negative-price rule.

    NULL and 0 pass and there is no upper bound. Refused rows carry ``message``
    'Price cannot be negative'. Repeated rows count once.
    """
    subs = submissions.dropDuplicates(["submissionid"])
    negative = F.col("price") < 0
    passing = subs.where(~F.coalesce(negative, F.lit(False))).select(
        "submissionid", "submittedat", "productname", "category", "price")
    refused = subs.where(negative).withColumn("message", F.lit(NEGATIVE_PRICE_MESSAGE))
    return passing, refused


def validate_customers(customers: DataFrame, signups: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Cleaned signups with ``reason`` (NULL when accepted), one row per signupid.

    Names, email and phone are trimmed (Unicode white space too) and the email lower-cased.
    A signup needs both names, an email with '@', age 18..100 and a listed gender; its email
    must not belong to a stored customer, and only the first signup (by submittedat, then
    signupid) among acceptable ones with the same email gets in. The first signup per email
    is a partial aggregate (a min over a struct), so a very common email is not gathered in
    one task. A missing registration date becomes ``as_of``, today by default.
    """
    s = signups.dropDuplicates(["signupid"])
    cleaned = s.select(
        "signupid", "submittedat",
        strip_space("firstname").alias("firstname"),
        strip_space("lastname").alias("lastname"),
        F.lower(strip_space("email")).alias("email"),
        strip_space("phone").alias("phone"),
        "age", "gender",
        F.coalesce(F.col("registrationdate"), day_or_today(as_of)).alias("registrationdate"))
    basic = _first_failure([
        (F.length("firstname") > 0, "missing first name"),
        (F.length("lastname") > 0, "missing last name"),
        ((F.length("email") > 0) & F.col("email").contains("@"), "invalid email"),
        (F.col("age").between(AGE_MIN, AGE_MAX), "age out of range"),
        (F.col("gender").isin(GENDERS), "unknown gender"),
    ])
    checked = cleaned.withColumn("reason", basic)
    stored = (customers.select(F.lower(strip_space("email")).alias("email"))
              .where(F.col("email").isNotNull()).distinct())
    candidates = checked.where(F.col("reason").isNull())
    fresh = candidates.join(stored, "email", "left_anti")
    firsts = (fresh.groupBy("email").agg(F.min(F.struct("submittedat", "signupid")).alias("_w"))
              .select(F.col("_w.signupid").alias("signupid")))
    winners = fresh.join(firsts, "signupid", "left_semi").select("signupid", F.lit(True).alias("_first"))
    registered = candidates.join(stored, "email", "left_semi").select("signupid", F.lit(True).alias("_taken"))
    return (checked.join(registered, "signupid", "left").join(winners, "signupid", "left")
            .withColumn("reason", F.coalesce(
                F.col("reason"),
                F.when(F.col("_taken"), F.lit("email already registered")),
                F.when(F.col("_first").isNull(), F.lit("email repeated in batch"))))
            .drop("_taken", "_first"))


def append_customers(customers: DataFrame, signups: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Validate signups and give accepted ones new customer ids above every existing id.

    Ids increase in (submittedat, signupid) order. Returns signupid, accepted, customerid
    (NULL when rejected), the cleaned fields and the rejection reason.
    """
    checked = validate_customers(customers, signups, as_of)
    top = customers.agg(F.max("customerid")).scalar()
    keys = _new_keys(checked.where(F.col("reason").isNull()), top,
                     [F.col("submittedat").asc(), F.col("signupid").asc()], "signupid", "customerid")
    return checked.join(keys, "signupid", "left").select(
        "signupid", F.col("reason").isNull().alias("accepted"), "customerid", "firstname", "lastname", "email",
        "phone", "age", "gender", "registrationdate", "reason")


def validate_transactions(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct transactions with the UTC purchase date and ``reason`` (NULL when clean).

    Reasons, first failing wins: NULL customer, unknown customer, NULL product, unknown
    product. The product lookup is broadcast when the catalog is small; the customer
    lookup is a shuffle join, split by adaptive execution when one customer is hot.
    """
    known_c = customers.select("customerid", F.lit(True).alias("_kc"))
    known_p = products.select("productid", F.lit(True).alias("_kp"))
    # Purchases without a customer are set aside, so they are not gathered under one join key.
    guests = distinct_transactions(transactions.where(F.col("customerid").isNull())).withColumn("_kc", F.lit(None).cast("boolean"))
    named = distinct_transactions(transactions.where(F.col("customerid").isNotNull())).join(known_c, "customerid", "left")
    flagged = named.unionByName(guests).join(known_p, "productid", "left")
    reason = (F.when(F.col("customerid").isNull(), F.lit("NULL customer"))
              .when(F.col("_kc").isNull(), F.lit("unknown customer"))
              .when(F.col("productid").isNull(), F.lit("NULL product"))
              .when(F.col("_kp").isNull(), F.lit("unknown product")))
    return flagged.select("transactionid", "customerid", "productid", "quantity", "totalamount",
                          utc_date("transactiondate").alias("transactiondate"), "recordedat",
                          reason.alias("reason"))


def clean_transactions(checked: DataFrame) -> DataFrame:
    """The accepted rows of ``validate_transactions`` in the clean table's columns."""
    return checked.where(F.col("reason").isNull()).select(
        "transactionid", "customerid", "productid", "quantity", "totalamount", "transactiondate")
