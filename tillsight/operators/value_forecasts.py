"""Forecast of each customer's orders and spending.

Customers buy at rates of their own and may stop for good after any purchase. The spread of the rates
(gamma) and of the chances to stop (beta) are fitted by maximum likelihood to the number of repeat
purchases, the day of the last one and the time since the first. Customers are grouped by these three
numbers, so the fit handles a bounded table whatever the number of customers.

Growth and season are taken from the past: the forecast is scaled by how far the same forecast was off a
year earlier, and by how much that has changed from the year before to the last half-year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import purchases, spread
from tillsight.session import ensure_checkpoint_dir

# A forecast covers its first day and this many more. Forecast dates half a year apart see every season at the same weekdays.
HORIZON, HALF_YEAR = 180, 182

# Groups for the fit: time is cut into this many steps, and numbers of purchases into steps of about 5 %.
TIME_STEPS, COUNT_STEPS = 50, 20

# Orders at the mean price that are added to a customer's own when estimating what an order is worth.
PRIOR_ORDERS = 3


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series at z + 8."""
    shift = sum(np.log(z + i) for i in range(8))
    z = z + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) - shift


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)


def minimise(f: Callable[[np.ndarray], float], start: list[float], steps: int = 300) -> np.ndarray:
    """Lowest point of a smooth function near ``start``, by moving a simplex downhill."""
    points = [np.array(start, dtype=float)] + [np.array(start, dtype=float) + 0.7 * row for row in np.eye(len(start))]
    simplex = sorted(((f(p), tuple(p)) for p in points))
    for _ in range(steps):
        (best, first), (worst, last) = simplex[0], simplex[-1]
        if worst - best < 1e-8:
            break
        centre = np.mean([p for _, p in simplex[:-1]], axis=0)
        step = centre - np.array(last)
        tried = sorted((f(p), tuple(p)) for p in (centre + step, centre + 2 * step, centre - step / 2))
        if tried[0][0] < simplex[-2][0]:
            simplex[-1] = tried[0]
        else:
            halved = [(np.array(p) + first) / 2 for _, p in simplex[1:]]
            simplex[1:] = [(f(p), tuple(p)) for p in halved]
        simplex.sort()
    return np.array(simplex[0][1])


@dataclass
class PurchaseRates:
    """Gamma distribution of the daily rates (shape, scale) and beta distribution of stopping (stop, go_on)."""

    shape: float
    scale: float
    stop: float
    go_on: float

    @classmethod
    def fit(cls, repeats: np.ndarray, last: np.ndarray, age: np.ndarray, customers: np.ndarray) -> PurchaseRates:
        """Most likely distributions for groups of customers; times in days since the first purchase."""
        again = np.maximum(repeats, 1)

        def surprise(logs: np.ndarray) -> float:
            shape, scale, stop, go_on = np.exp(np.clip(logs, -12, 12))
            rate = _log_gamma(shape + repeats) - _log_gamma(shape) + shape * np.log(scale)
            stays = _log_beta(stop, go_on + repeats) - (shape + repeats) * np.log(scale + age)
            stopped = np.where(repeats > 0, _log_beta(stop + 1, go_on + again - 1) - (shape + repeats) * np.log(scale + last), -np.inf)
            return -float((customers * (rate - _log_beta(stop, go_on) + np.logaddexp(stays, stopped))).sum() / customers.sum())

        return cls(*np.exp(np.clip(minimise(surprise, [0.0, 4.0, 0.0, 1.0]), -12, 12)).tolist())

    def expected_orders(self) -> Column:
        """Orders within the horizon, from the columns orders, last and age."""
        repeats, days = F.col("orders") - 1, F.lit(HORIZON + 1.0)
        odds = self.stop / (self.go_on + F.greatest(repeats - 1, F.lit(0))) * F.exp(
            (self.shape + repeats) * F.log((self.scale + F.col("age")) / (self.scale + F.col("last"))))
        active = F.when(repeats > 0, 1 / (1 + odds)).otherwise(1.0)
        return active * (self.shape + repeats) / (self.scale + F.col("age")) * days


def past_forecast_dates(as_of: dt.date) -> list[dt.date]:
    return [as_of - dt.timedelta(days=HALF_YEAR * i) for i in range(5)]


def purchase_histories(customers: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Purchases of each customer before ``as_of`` and before four earlier dates, and what followed by ``as_of``.

    One row per customer and ``back`` (half-years before ``as_of``) with orders, last and age (days from the
    first purchase to the last and to the date), spent, next_orders and next_spent (within the horizon).
    """
    day, amount = F.col("purchasedate"), F.coalesce(F.col("totalamount").cast("double"), F.lit(0.0))

    def seen(back: int, at: dt.date) -> Column:
        before, after = day < F.lit(at), day.between(F.lit(at), F.lit(at + dt.timedelta(days=HORIZON)))
        first, last = F.min(F.when(before, day)), F.max(F.when(before, day))
        return F.struct(F.lit(back).alias("back"), F.count(F.when(before, 1)).alias("orders"), F.datediff(last, first).alias("last"),
                        F.datediff(F.lit(at), first).alias("age"), F.coalesce(F.sum(F.when(before, amount)), F.lit(0.0)).alias("spent"),
                        F.count(F.when(after, 1)).alias("next_orders"), F.coalesce(F.sum(F.when(after, amount)), F.lit(0.0)).alias("next_spent"))

    until = transactions.where(F.col("transactiondate") < F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc)))
    bought = purchases(spread(until, "transactionid"), ["customerid", "transactiondate", "totalamount"]).where("customerid is not null")
    # The summary of a customer is wide: purchases are brought together first, so that a task holds it for its own customers only.
    bought = spread(bought.select("customerid", "purchasedate", "totalamount"), "customerid")
    each = bought.groupBy("customerid").agg(F.array(*[seen(i, at) for i, at in enumerate(past_forecast_dates(as_of))]).alias("seen"))
    return each.join(customers.select("customerid"), "customerid", "left_semi").select("customerid", F.inline("seen")).where("orders > 0")


def _fit(histories: DataFrame, back: int) -> PurchaseRates:
    known = histories.where(F.col("back") == back)
    width = (known.agg(F.max("age")).first()[0] or 0) / TIME_STEPS + 1
    middle = lambda c: F.when(F.col(c) > 0, (F.floor(F.col(c) / width) + 0.5) * width).otherwise(0.0)
    repeats = F.round(F.exp(F.round(F.log(F.col("orders").cast("double")) * COUNT_STEPS) / COUNT_STEPS)) - 1
    groups = known.groupBy(repeats.alias("repeats"), middle("last").alias("last"), middle("age").alias("age")).count().toPandas()
    return PurchaseRates.fit(*(groups[c].to_numpy(dtype=float) for c in ("repeats", "last", "age", "count")))


def _forecast(histories: DataFrame, back: int) -> tuple[DataFrame, float, float]:
    """Forecasts at all dates with the rates known at ``back``, and the scales for orders and revenue there."""
    known = histories.where(F.col("back") >= back)
    price = known.where(F.col("back") == back).agg(F.sum("spent") / F.sum("orders")).first()[0] or 0.0
    each = (F.col("spent") + PRIOR_ORDERS * price) / (F.col("orders") + PRIOR_ORDERS)
    rated = known.withColumn("expected_orders", _fit(histories, back).expected_orders()).withColumn("expected_revenue", F.col("expected_orders") * each)
    past = rated.where(F.col("back") > back).groupBy("back").agg(
        (F.sum("next_orders") / F.sum("expected_orders")).alias("orders"), F.try_divide(F.sum("next_spent"), F.sum("expected_revenue")).alias("revenue"))
    off = {r.back - back: r for r in past.collect()}

    def scale(kind: str) -> float:
        half, year, before = (off[i][kind] if i in off and (off[i][kind] or 0) > 0 else None for i in (1, 2, 3))
        change = min(max(half / before, 0.5), 2.0) if half and before else 1.0
        return (year or half or 1.0) * (change if year else 1.0)

    return rated.where(F.col("back") == back), scale("orders"), scale("revenue")


def customer_value_forecast(customers: DataFrame, transactions: DataFrame, as_of: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Expected orders and revenue of every customer from ``as_of`` (today by default) to ``HORIZON`` days later.

    Returns the forecast and its error on the last half-year, forecast from what was known before it:
    customers, total orders and revenue, their forecasts, and the mean absolute error of a customer's orders.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    histories = purchase_histories(customers, transactions, as_of).checkpoint()
    present = {r.back for r in histories.select("back").distinct().collect()}
    columns = lambda found, orders, revenue: found.select(
        "customerid", (F.col("expected_orders") * orders).alias("expected_orders"), (F.col("expected_revenue") * revenue).alias("expected_revenue"),
        "next_orders", "next_spent")
    nothing = histories.withColumn("expected_orders", F.lit(0.0)).withColumn("expected_revenue", F.lit(0.0)).limit(0)
    now, held_out = (columns(*(_forecast(histories, back) if back in present else (nothing, 1.0, 1.0))) for back in (0, 1))
    quality = held_out.agg(F.count("*").alias("customers"), F.sum("next_orders").alias("orders"), F.sum("expected_orders").alias("expected_orders"),
                           F.sum("next_spent").alias("revenue"), F.sum("expected_revenue").alias("expected_revenue"),
                           F.avg(F.abs(F.col("next_orders") - F.col("expected_orders"))).alias("orders_error"))
    return now.select("customerid", "expected_orders", "expected_revenue"), quality
