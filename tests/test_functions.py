"""Column helpers and exact ranking primitives on small rows built here."""

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.functions.columns import (contains_ci, full_name, mean_2dp, price_2dp, ratio_half_even,
                                         strip_space, utc_date)
from tillsight.functions.ranking import exact_ntile, running_total, with_global_index


def test_price_rounds_the_exact_binary_value(spark):
    values = [19.995, 0.125, 0.375, 2.675, 1.005, -19.995, 9999.99, 0.01, 12.3456, 1e20, None, 0.0]
    rng = random.Random(7)
    values += [round(rng.uniform(-50, 10000), 3) for _ in range(1500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.p for r in df.select("i", price_2dp("x").alias("p")).collect()}
    for i, v in enumerate(values):
        if v is None or abs(v) >= 1e16:
            assert got[i] is None
        else:
            assert got[i] == Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_EVEN), v
    assert (got[0], got[1], got[2], got[3]) == (Decimal("20.00"), Decimal("0.12"), Decimal("0.38"), Decimal("2.67"))


def test_mean_2dp_is_exact_half_up(spark):
    cases = [("0.05", 2, "0.03"), ("-0.05", 2, "-0.03"), ("10.00", 3, "3.33"), ("0.01", 3, "0.00"),
             ("2.00", 3, "0.67"), ("100.00", 0, None), ("1.25", 1, "1.25")]
    df = spark.createDataFrame([(Decimal(s), n) for s, n, _ in cases], "s decimal(28,2), n long")
    got = [r[0] for r in df.select(mean_2dp(F.col("s"), F.col("n"))).collect()]
    assert got == [None if e is None else Decimal(e) for _, _, e in cases]


def test_ratio_half_even(spark):
    df = spark.createDataFrame([(1, 8), (135, 1000), (125, 1000), (2, 3), (0, 5), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_even(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [0.12, 0.14, 0.12, 0.67, 0.0, None]


def test_strip_space_matches_python(spark):
    # Made-up strings with assorted white space.
    texts = ["  a b  ", "\tname\t", " \u3000x\u00a0", "", "   ", "\u200bkeep\u200b", None, "\x1fz\x1c"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_space("t")).collect()]
    assert got == [None if t is None else t.strip() for t in texts]


def test_utc_date_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 2, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_contains_ci_is_literal(spark):
    df = spark.createDataFrame([("50% OFF",), ("5_0",), ("Lamp 10",), (None,)], "t string")
    assert df.where(contains_ci("t", "% off")).count() == 1
    assert df.where(contains_ci("t", "_")).count() == 1
    assert df.where(contains_ci("t", "lamp 1")).count() == 1


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Lee"), ("O'Neil", None)], "firstname string, lastname string")
    assert [r[0] for r in df.select(full_name()).collect()] == ["Ann Lee", None, None]


def test_exact_ntile_equals_sql_ntile(spark):
    rng = random.Random(3)
    for n in [1, 2, 3, 4, 5, 7, 10, 29, 200]:
        rows = [(i, rng.choice([None, 1, 2, 2, 3, 5])) for i in range(n)]
        df = spark.createDataFrame(rows, "id long, v int")
        order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
        for parts in (1, 3, 7, None):
            got = {r.id: r.t for r in exact_ntile(df, order, 3, "t", num_partitions=parts).collect()}
            ref = {r.id: r.t for r in df.withColumn("t", F.ntile(3).over(Window.orderBy(*order))).collect()}
            assert got == ref, (n, parts)


def test_global_index_is_dense(spark):
    df = spark.range(0, 500).withColumn("k", (F.col("id") * 7919) % 500)
    got = sorted((r.k, r._index) for r in with_global_index(df, [F.col("k").asc()], "_index", num_partitions=5).collect())
    assert [i for _, i in got] == list(range(500))


def test_running_total_matches_window_with_a_hot_group(spark):
    rng = random.Random(11)
    rows = []
    for tid in range(600):
        group = 1 if tid % 3 else rng.randint(2, 20)  # group 1 holds two thirds of the rows
        amount = None if rng.random() < 0.1 else Decimal(rng.randint(-500, 5000)) / 100
        rows.append((tid, group, dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 30)), amount))
    rows.append((1000, 99, dt.date(2024, 1, 1), None))
    df = spark.createDataFrame(rows, "tid long, g long, d date, a decimal(18,2)")
    order = [F.col("d").asc(), F.col("tid").asc()]
    got = {r.tid: r.run for r in running_total(df, ["g"], order, "a", "run", num_partitions=6).collect()}
    w = Window.partitionBy("g").orderBy("d", "tid").rowsBetween(Window.unboundedPreceding, 0)
    ref = {r.tid: r.run for r in df.withColumn("run", F.sum("a").over(w)).collect()}
    assert got == ref
    assert got[1000] is None


def test_first_matching_widens_until_enough_rows_match(spark):
    from tillsight.functions.topk import first_matching
    # 300 rows; only every 7th has a known customer, and row 5 appears three times.
    rows = [(i, i % 50, 1000 - i) for i in range(300)] + [(5, 5, 995), (5, 5, 995)]
    facts = spark.createDataFrame(rows, "transactionid long, customerid long, score long")
    known = spark.createDataFrame([(c, f"c{c}") for c in range(0, 50, 7)], "customerid long, name string")
    order = [F.col("score").desc(), F.col("transactionid").asc()]
    got = [r.transactionid for r in first_matching(facts, order, 30, [(known, "customerid")]).collect()]
    expected = [i for i in range(300) if (i % 50) % 7 == 0][:30]
    assert got == expected
    none = first_matching(facts.where(F.col("customerid") == 1), order, 5, [(known, "customerid")])
    assert none.count() == 0


def test_first_matching_looks_at_every_row_when_matches_are_rare(spark):
    from tillsight.functions.topk import first_matching
    rows = [(i, i % 500, 10_000 - i) for i in range(3000)]
    facts = spark.createDataFrame(rows, "transactionid long, customerid long, score long")
    known = spark.createDataFrame([(499,)], "customerid long")
    order = [F.col("score").desc(), F.col("transactionid").asc()]
    assert [r.transactionid for r in first_matching(facts, order, 5, [(known, "customerid")]).collect()] == [
        499, 999, 1499, 1999, 2499]
    assert first_matching(facts, order, 50, [(known, "customerid")]).count() == 6


def test_first_matching_with_a_leading_key_cut(spark):
    from tillsight.functions.topk import Leading, first_matching
    # Scores repeat (ties at the cut keep every row of the last value); copies of row 5 too.
    rows = [(i, i % 50, (1000 - i) // 3) for i in range(300)] + [(5, 5, 331), (5, 5, 331)]
    facts = spark.createDataFrame(rows, "transactionid long, customerid long, score long")
    known = spark.createDataFrame([(c,) for c in range(0, 50, 7)], "customerid long")
    order = [F.col("score").desc(), F.col("transactionid").asc()]
    plain = [r.transactionid for r in first_matching(facts, order, 30, [(known, "customerid")]).collect()]
    lead = Leading("score", True, lambda v: F.col("score") >= v)
    cut = [r.transactionid for r in first_matching(facts, order, 30, [(known, "customerid")], leading=lead).collect()]
    assert cut == plain == [i for i in range(300) if (i % 50) % 7 == 0][:30]


def test_leading_buckets_keep_every_row_before_the_cut(spark):
    from tillsight.functions.topk import Leading, first_matching
    rows = [(i, (i * 37) % 1000, 1) for i in range(500)]
    facts = spark.createDataFrame(rows, "transactionid long, customerid long, one long")
    known = spark.createDataFrame([(c,) for c in range(0, 1000, 3)], "customerid long")
    for descending, direction in ((False, F.col("customerid").asc()), (True, F.col("customerid").desc())):
        order = [direction, F.col("transactionid").asc()]
        bound = (lambda v: F.col("customerid") >= v) if descending else (lambda v: F.col("customerid") <= v)
        lead = Leading("customerid", descending, bound, buckets=16)
        got = [r.transactionid for r in first_matching(facts, order, 20, [(known, "customerid")], leading=lead).collect()]
        want = [r.transactionid for r in first_matching(facts, order, 20, [(known, "customerid")]).collect()]
        assert got == want and len(got) == 20
