"""Care of stored accounts: merging duplicate customers and auditing stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import strip_space
from tillsight.operators.ingest import AGE_MAX, AGE_MIN, PRICE_MAX, PRICE_MIN
from tillsight.schema import CATEGORIES, GENDERS


def _email_key() -> Column:
    """The email without outer white space and case; NULL when it is missing or blank."""
    return F.nullif(F.lower(strip_space("email")), F.lit(""))


def _shared_emails(customers: DataFrame) -> DataFrame:
    """(customerid, survivorid) of every account whose email another account has too.

    Only shared emails are joined back, so a table with few duplicates is hardly shuffled twice.
    """
    keyed = customers.select("customerid", _email_key().alias("key")).where("key IS NOT NULL")
    shared = (keyed.groupBy("key").agg(F.min("customerid").alias("survivorid"), F.count("*").alias("accounts"))
              .where("accounts > 1"))
    return keyed.join(shared, "key").select("customerid", "survivorid")


def merged_accounts(customers: DataFrame) -> DataFrame:
    """(customerid, survivorid) of the accounts that give way to an older one with the same email."""
    return _shared_emails(customers).where("customerid <> survivorid")


def survivors(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """The customers table with one row per person."""
    return customers.join(merged, "customerid", "left_anti")


def reassigned_transactions(transactions: DataFrame, merged: DataFrame) -> DataFrame:
    """The transactions with merged ids replaced by the surviving ones; no row is added or lost.

    Purchases without a customer are set aside, so they are not gathered under one join key.
    """
    known = transactions.where("customerid IS NOT NULL").join(merged, "customerid", "left")
    moved = known.withColumn("customerid", F.coalesce("survivorid", "customerid")).select(*transactions.columns)
    return moved.unionByName(transactions.where("customerid IS NULL"))


def merge_report(customers: DataFrame, transactions: DataFrame, merged: DataFrame) -> DataFrame:
    """Per account, the account its person keeps and how many transactions move there."""
    moved = (transactions.select("transactionid", "customerid").join(merged.select("customerid"), "customerid", "left_semi")
             .dropDuplicates(["transactionid"]).groupBy("customerid").agg(F.count("*").alias("moved")))
    return (customers.select("customerid").join(merged, "customerid", "left").join(moved, "customerid", "left")
            .select("customerid", F.coalesce("survivorid", "customerid").alias("survivorid"),
                    F.coalesce("moved", F.lit(0)).cast("long").alias("movedorders")))


def _broken(table: DataFrame, name: str, key: str, rules: dict[str, Column]) -> DataFrame:
    """One row per row of ``table`` and rule that it does not keep; a NULL outcome counts as broken."""
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(rule)) for rule, ok in rules.items()]))
    return table.select(F.lit(name).alias("tablename"), F.col(key).alias("id"), F.explode(failed).alias("rule"))


def audit_stored_tables(customers: DataFrame, products: DataFrame, metrics: DataFrame,
                        segmentation: DataFrame) -> DataFrame:
    """Stored rows that break the rules of the entry forms, and rows of unknown or doubled customers.

    Returns (tablename, id, rule). Accounts that share an email are all listed.
    """
    people = _broken(customers, "customers", "customerid", {
        "firstname": F.length(strip_space("firstname")) > 0,
        "lastname": F.length(strip_space("lastname")) > 0,
        "email": F.col("email").contains("@"),
        "age": F.col("age").between(AGE_MIN, AGE_MAX),
        "gender": F.col("gender").isin(GENDERS)})
    goods = _broken(products, "products", "productid", {
        "productname": F.length(strip_space("productname")) > 0,
        "category": F.col("category").isin(CATEGORIES),
        "price": F.col("price").between(PRICE_MIN, PRICE_MAX)})

    def listed(ids: DataFrame, table: str, rule: str) -> DataFrame:
        return ids.select(F.lit(table).alias("tablename"), F.col("customerid").alias("id"), F.lit(rule).alias("rule"))

    per_customer = segmentation.groupBy("customerid").agg(F.count("*").alias("n"))
    known = customers.select("customerid")
    return reduce(DataFrame.unionByName, [
        people, goods,
        listed(_shared_emails(customers), "customers", "duplicate email"),
        listed(metrics.join(known, "customerid", "left_anti"), "behavioral_metrics", "unknown customer"),
        listed(per_customer.join(known, "customerid", "left_anti"), "segmentation_results", "unknown customer"),
        listed(per_customer.where("n > 1"), "segmentation_results", "several segments")])
