"""Exact top-k of rows that must match dimension tables.

A report such as "the latest 100 purchases of known customers and products" only needs the
first rows in its order. Instead of deduplicating and joining the whole fact table, the
first ``n`` raw rows are taken (a scan keeping a small heap per partition), their copies
are removed, and the rest is joined with the dimension tables. Repeated rows are identical,
so they are adjacent in any order that ends with the row key, and the distinct rows of the
first ``n`` raw rows are the first distinct rows overall. If fewer than ``k`` of them match,
``n`` grows fourfold until enough do or every row was looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Leading:
    """The first sort key of a top-k, used to cut the scan before the heap.

    ``column`` is that key (never NULL), ``descending`` its direction, and ``bound(value)``
    a filter keeping the rows on the near side of ``value``, inclusive; it may be stated on a
    raw column so that it reaches the Parquet scan. A key with few distinct values (such as
    a date) is counted per value; an integer key with many values is counted per bucket of
    equal width between its minimum and maximum, at most ``buckets`` of them.
    """

    def __init__(self, column: str, descending: bool, bound, buckets: int | None = None):
        self.column, self.descending, self.bound, self.buckets = column, descending, bound, buckets

    def _counts(self, rows: DataFrame) -> list[tuple]:
        """(boundary value, rows) pairs, nearest first; a boundary holds its whole group."""
        key = F.col(self.column)
        if not self.buckets:
            counts = [(r[0], r[1]) for r in rows.groupBy(key).count().collect() if r[0] is not None]
            return sorted(counts, key=lambda vc: vc[0], reverse=self.descending)
        lo, hi = rows.agg(F.min(key), F.max(key)).first()
        if lo is None:
            return []
        width = (hi - lo) // self.buckets + 1
        slot = F.floor((key - F.lit(lo)) / F.lit(width)).cast("long")
        counts = sorted(((r[0], r[1]) for r in rows.groupBy(slot).count().collect()), reverse=self.descending)
        if self.descending:
            return [(lo + b * width, n) for b, n in counts]
        return [(lo + (b + 1) * width - 1, n) for b, n in counts]

    def cut(self, rows: DataFrame):
        """A function from a row count to ``rows`` narrowed to the nearest groups holding at
        least that many rows, every row of the last group included."""
        counts = self._counts(rows)

        def narrowed(size: int) -> DataFrame:
            seen = 0
            for value, n in counts:
                seen += n
                if seen >= size:
                    return rows.where(self.bound(value))
            return rows
        return narrowed


def _joined(rows: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    for table, column in lookups:
        rows = rows.join(table, column)
    return rows


def first_matching(rows: DataFrame, order: list[Column], limit: int,
                   lookups: list[tuple[DataFrame, str]], key: str = "transactionid",
                   leading: Leading | None = None) -> DataFrame:
    """The first ``limit`` distinct rows (by ``key``) in ``order`` whose lookup columns exist
    in their tables, inner-joined with those tables. ``order`` must end with ``key``.

    ``lookups`` pairs each dimension table with its join column; dimension keys are unique.
    With ``leading``, one pass counts rows per value of the first sort key (one row per
    value), and each candidate search reads only the rows up to the value that holds
    enough of them; the rows before that value are all kept, so the result is unchanged.
    """
    narrowed = leading.cut(rows) if leading is not None else (lambda size: rows)
    size, total = 2 * limit + 16, None
    while True:
        candidates = narrowed(size).orderBy(*order).limit(size).dropDuplicates([key])
        found = _joined(candidates, lookups).orderBy(*order).limit(limit)
        if found.count() >= limit:
            return found
        if total is None:
            total = rows.count()
        if size >= total:
            return found
        size *= 4


def top_known(rows: DataFrame, order: list[Column], limit: int | None,
              lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """``rows`` inner-joined with ``lookups``, in ``order``, first ``limit`` rows (all without one)."""
    ordered = _joined(rows, lookups).orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered
