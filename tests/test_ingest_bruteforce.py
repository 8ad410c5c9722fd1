"""Ingestion reports against brute-force pandas versions written from the rules, on the
shared test tables (including the one with NULLs, repeated rows and repeated keys)."""

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from tests.conftest import folder
from tillsight.operators import ingest
from tillsight.schema import CATEGORIES, GENDERS
from tillsight.sources.catalog_file import parse_catalog_lines
from tillsight.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)
DATASETS = ["odd", "sf0.01"]


def _pdf(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def _cents(x):
    if x is None or x != x or abs(x) >= 1e16:
        return None
    return Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


@pytest.mark.parametrize("data", DATASETS)
def test_append_products_matches_rules(spark, data):
    path = folder(data)
    subs = _pdf(path, "product_submissions").drop_duplicates("submissionid")
    top = int(_pdf(path, "products")["productid"].max())
    rows = []
    for r in subs.itertuples():
        name = None if r.productname is None else r.productname.strip()
        price = _none(r.price)
        ok = bool(name) and r.category in CATEGORIES and price is not None and 0.01 <= price <= 9999.99
        rows.append([r.submissionid, ok, name, r.category, _cents(price), r.submittedat])
    accepted = sorted((r for r in rows if r[1]), key=lambda r: (r[5], r[0]))
    ids = {r[0]: top + i + 1 for i, r in enumerate(accepted)}
    expected = sorted((r[0], r[1], ids.get(r[0]), r[2], r[3], r[4]) for r in rows)
    t = Tables(spark, path)
    got = sorted(tuple(x) for x in ingest.append_products(t.products, t.product_submissions).drop("reason").collect())
    assert got == expected


def _strip(v):
    return None if v is None else v.strip()


@pytest.mark.parametrize("data", DATASETS)
def test_append_customers_matches_rules(spark, data):
    path = folder(data)
    signups = _pdf(path, "customer_signups").drop_duplicates("signupid")
    stored = {e.strip().lower() for e in _pdf(path, "customers")["email"] if e is not None}
    top = int(_pdf(path, "customers")["customerid"].max())
    rows = []
    for r in signups.sort_values(["submittedat", "signupid"]).itertuples():
        first, last, phone = _strip(r.firstname), _strip(r.lastname), _strip(r.phone)
        email = None if r.email is None else r.email.strip().lower()
        age = None if pd.isna(r.age) else int(r.age)
        reg = AS_OF if r.registrationdate is None or pd.isna(r.registrationdate) else r.registrationdate
        ok = (bool(first) and bool(last) and bool(email) and "@" in email and age is not None
              and 18 <= age <= 100 and r.gender in GENDERS and email not in stored)
        rows.append([r.signupid, ok, first, last, email, phone, age, r.gender, reg])
    seen, next_id, expected = set(), top, []
    for r in rows:
        if r[1] and r[4] in seen:
            r[1] = False
        cid = None
        if r[1]:
            seen.add(r[4])
            next_id += 1
            cid = next_id
        expected.append((r[0], r[1], cid, *r[2:]))
    t = Tables(spark, path)
    got = ingest.append_customers(t.customers, t.customer_signups, AS_OF).drop("reason").collect()
    got = sorted((r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9]) for r in got)
    assert got == sorted(expected, key=lambda r: r[0])


_LINE = re.compile(r'^(-?\d+);"((?:[^"]|"")*)";"((?:[^"]|"")*)";(-?\d+(?:\.\d{1,2})?) *$')


@pytest.mark.parametrize("data", DATASETS)
def test_catalog_export_matches_rules(spark, data):
    path = folder(data)
    lines = _pdf(path, "catalog_lines")
    expected, bad = [], []
    for r in lines.itertuples():
        if r.lineno == 1 or r.line == "":
            continue
        m = _LINE.match(r.line)
        if m:
            expected.append((r.lineno, int(m.group(1)), m.group(2).replace('""', '"'), m.group(3).replace('""', '"'),
                             Decimal(m.group(4)).quantize(Decimal("0.01"))))
        else:
            bad.append(r.lineno)
    parsed, malformed = parse_catalog_lines(Tables(spark, path).catalog_lines)
    assert sorted(tuple(x) for x in parsed.collect()) == sorted(expected)
    assert sorted(r.lineno for r in malformed.collect()) == sorted(bad)


@pytest.mark.parametrize("data", DATASETS)
def test_validate_transactions_matches_rules(spark, data):
    path = folder(data)
    t = _pdf(path, "transactions").drop_duplicates("transactionid")
    known_c = set(_pdf(path, "customers")["customerid"])
    known_p = set(_pdf(path, "products")["productid"])
    keep = t[t["customerid"].isin(known_c) & t["productid"].isin(known_p)]
    expected = sorted(int(x) for x in keep["transactionid"])
    tables = Tables(spark, path)
    checked = ingest.validate_transactions(tables.transactions, tables.customers, tables.products)
    got = sorted(r.transactionid for r in ingest.clean_transactions(checked).select("transactionid").collect())
    assert got == expected
    dates = {r.transactionid: r.transactiondate for r in ingest.clean_transactions(checked).collect()}
    sample = keep.head(50)
    for r in sample.itertuples():
        assert dates[r.transactionid] == r.transactiondate.tz_convert("UTC").date()


@pytest.mark.parametrize("data", DATASETS)
def test_price_guard_matches_rules(spark, data):
    path = folder(data)
    subs = _pdf(path, "product_submissions").drop_duplicates("submissionid")
    expected = sorted(int(r.submissionid) for r in subs.itertuples() if _none(r.price) is None or r.price >= 0)
    passing, _ = ingest.price_guard(Tables(spark, path).product_submissions)
    assert sorted(r.submissionid for r in passing.collect()) == expected
