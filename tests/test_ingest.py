"""Validated ingestion on small made-up rows, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.operators import ingest
from tillsight.sources.catalog_file import parse_catalog_lines

SUBMITTED = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def _products(spark):
    return spark.createDataFrame([(5, "Lamp", "Home", Decimal("10.00")), (9, "Pen", "Books", None)],
                                 "productid long, productname string, category string, price decimal(18,2)")


def test_append_products_rules(spark):
    # Made-up product submissions covering each rule.
    rows = [
        (1, SUBMITTED + dt.timedelta(hours=3), "  Desk Lamp\t", "Home", 2.675),
        (2, SUBMITTED + dt.timedelta(hours=1), "Mug", "home", 5.0),
        (3, SUBMITTED + dt.timedelta(hours=2), "  ", "Books", 5.0),
        (4, SUBMITTED, "Chair", "Home", 0.01),
        (5, SUBMITTED, "Sofa", "Home", 10000.0),
        (6, SUBMITTED, "Rug", "Home", None),
        (7, SUBMITTED + dt.timedelta(hours=1), "Atlas", "Books", 9999.99),
        (7, SUBMITTED + dt.timedelta(hours=1), "Atlas", "Books", 9999.99),
        (8, SUBMITTED, None, "Other", 3.0),
        (9, SUBMITTED, "Cup", "Other", -1.0),
    ]
    subs = spark.createDataFrame(rows, "submissionid long, submittedat timestamp, productname string, "
                                       "category string, price double")
    got = {r.submissionid: r for r in ingest.append_products(_products(spark), subs).collect()}
    assert len(got) == 9
    accepted = {k for k, r in got.items() if r.accepted}
    assert accepted == {1, 4, 7}
    assert got[4].productid == 10 and got[7].productid == 11 and got[1].productid == 12
    assert got[1].productname == "Desk Lamp" and got[1].price == Decimal("2.67")
    assert got[3].productname == "" and got[2].category == "home"
    assert got[9].price == Decimal("-1.00") and got[8].productname is None
    assert all(r.productid is None for k, r in got.items() if k not in accepted)


def test_price_guard_refuses_negative_prices(spark):
    subs = spark.createDataFrame([(1, SUBMITTED, "A", "Home", -0.01), (2, SUBMITTED, "B", "Home", 0.0),
                                  (3, SUBMITTED, "C", "Home", None), (3, SUBMITTED, "C", "Home", None)],
                                 "submissionid long, submittedat timestamp, productname string, category string, price double")
    passing, refused = ingest.price_guard(subs)
    assert sorted(r.submissionid for r in passing.collect()) == [2, 3]
    assert [(r.submissionid, r.message) for r in refused.collect()] == [(1, "Price cannot be negative")]
    with pytest.raises(Exception, match="Price cannot be negative"):
        subs.select(ingest.guard_price(F.col("price"))).collect()


def test_append_customers_rules(spark):
    customers = spark.createDataFrame(
        [(100, "Ann", "Lee", 30, "Female", " Taken@Example.com ", None, dt.date(2020, 1, 1))],
        "customerid long, firstname string, lastname string, age int, gender string, email string, "
        "phone string, registrationdate date")
    # Made-up signups; emails and phones are invented for the test.
    rows = [
        (1, SUBMITTED, " Bo ", "Ng", "BO@x.org ", " 555 ", 18, "Male", None),
        (2, SUBMITTED, "Cy", "Ox", "taken@example.com", None, 40, "Other", dt.date(2025, 1, 2)),
        (3, SUBMITTED + dt.timedelta(minutes=5), "Di", "Py", "bo@x.org", None, 40, "Female", None),
        (4, SUBMITTED, "Ed", "Qu", "no-at-sign", None, 40, "Male", None),
        (5, SUBMITTED, "Fa", "Ru", "fa@x.org", None, 17, "Male", None),
        (6, SUBMITTED, "Gi", "Su", "gi@x.org", None, 101, "Male", None),
        (7, SUBMITTED, "Hu", "Tv", "hu@x.org", None, 50, "male", None),
        (8, SUBMITTED, "\t", "Uw", "iv@x.org", None, 50, "Male", None),
        (9, SUBMITTED - dt.timedelta(minutes=1), "Jo", "Vx", "jo@x.org", None, 100, "Prefer not to say", None),
        (9, SUBMITTED - dt.timedelta(minutes=1), "Jo", "Vx", "jo@x.org", None, 100, "Prefer not to say", None),
        (10, SUBMITTED, "Ka", "Wy", None, None, 30, "Female", None),
    ]
    signups = spark.createDataFrame(rows, "signupid long, submittedat timestamp, firstname string, lastname string, "
                                          "email string, phone string, age int, gender string, registrationdate date")
    as_of = dt.date(2026, 1, 1)
    got = {r.signupid: r for r in ingest.append_customers(customers, signups, as_of).collect()}
    assert len(got) == 10
    assert {k for k, r in got.items() if r.accepted} == {1, 9}
    assert got[9].customerid == 101 and got[1].customerid == 102
    assert (got[1].firstname, got[1].email, got[1].phone, got[1].registrationdate) == ("Bo", "bo@x.org", "555", as_of)
    assert got[2].reason == "email already registered" and got[3].reason == "email repeated in batch"
    assert got[7].reason == "unknown gender" and got[8].reason == "missing first name"
    assert got[2].registrationdate == dt.date(2025, 1, 2)


def test_catalog_lines_parse(spark):
    # Made-up export lines, with malformed ones.
    lines = [
        (1, '"productid";"productname";"category";"price"'),
        (2, '800001;"Lamp";"Home";12.5'),
        (3, '800002;"Say ""hi"" mug; large";"Home";3'),
        (4, ''),
        (5, '800003;"Cup";"Other";n/a'),
        (6, '800004;"Cup";9.99'),
        (7, '800005;"Kettle";"Home";-4.00   '),
        (8, '800006;"Bad";"Home";1.999'),
        (9, 'x;"Bad";"Home";1.00'),
    ]
    df = spark.createDataFrame(lines, "lineno long, line string")
    parsed, malformed = parse_catalog_lines(df)
    got = {r.lineno: (r.productid, r.productname, r.category, r.price) for r in parsed.collect()}
    assert got == {2: (800001, "Lamp", "Home", Decimal("12.50")),
                   3: (800002, 'Say "hi" mug; large', "Home", Decimal("3.00")),
                   7: (800005, "Kettle", "Home", Decimal("-4.00"))}
    assert sorted(r.lineno for r in malformed.collect()) == [5, 6, 8, 9]


def test_validate_transactions_reasons(spark):
    customers = spark.createDataFrame([(1,)], "customerid long")
    products = spark.createDataFrame([(7,)], "productid long")
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 7, 1, Decimal("2.00"), ts, ts), (1, 1, 7, 1, Decimal("2.00"), ts, ts),
            (2, None, 7, 1, None, ts, ts), (3, 2, 7, -1, Decimal("-2.00"), ts, ts),
            (4, 1, None, 1, Decimal("1.00"), ts, ts), (5, 1, 8, 1, Decimal("1.00"), ts, ts)]
    t = spark.createDataFrame(rows, "transactionid long, customerid long, productid long, quantity int, "
                                    "totalamount decimal(18,2), transactiondate timestamp, recordedat timestamp")
    got = {r.transactionid: r.reason for r in ingest.validate_transactions(t, customers, products).collect()}
    assert got == {1: None, 2: "NULL customer", 3: "unknown customer", 4: "NULL product", 5: "unknown product"}


def test_catalog_export_file_round_trip(spark, scratch):
    from tillsight.sources.catalog_file import read_catalog_export
    # Made-up export file contents.
    text = ['"productid";"productname";"category";"price"', '900001;"Desk; Lamp";"Home";12.5', '',
            '900002;"Mug";"Home"', '900003;"Tea ""Gold""";"Other";4']
    path = f"{scratch}/catalog_export"
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(path)
    parsed, malformed = read_catalog_export(spark, path)
    assert [tuple(r) for r in parsed.orderBy("lineno").collect()] == [
        (2, 900001, "Desk; Lamp", "Home", Decimal("12.50")), (5, 900003, 'Tea "Gold"', "Other", Decimal("4.00"))]
    assert [(r.lineno, r.line) for r in malformed.collect()] == [(4, '900002;"Mug";"Home"')]
