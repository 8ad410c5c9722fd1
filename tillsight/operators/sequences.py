"""What customers go on to buy: sequences of product categories that many customers follow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import utc_date
from tillsight.session import ensure_checkpoint_dir

# Numbers that a task holds at once in each of its tables while it steps through sequences.
CELLS = 4_000_000


def category_days(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """(customerid, category, days): the different days on which a customer bought from a category, in order."""
    bought = transactions.where("customerid is not null").select("customerid", "productid", utc_date().alias("day")).distinct()
    known = products.where("category is not null").select("productid", "category")
    return bought.join(known, "productid").groupBy("customerid", "category").agg(F.array_sort(F.collect_set("day")).alias("days"))


def count_followers(visits: list[np.ndarray], n_categories: int, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """How many customers follow each sequence of the last level, and go on to each category.

    A visit is the number day * n_categories + category. Each level extends sequences of the one before it:
    by place of the shorter sequence, and category. All customers and sequences are stepped through at once.
    """
    total = np.zeros((len(levels[-1][0]) if levels else 1, n_categories), dtype=np.int64)
    widest = max([len(parents) for parents, _ in levels] + [n_categories * (max(map(len, visits), default=0) + 2)])
    size = max(1, CELLS // widest)
    for start in range(0, len(visits), size):
        some = visits[start:start + size]
        who = np.repeat(np.arange(len(some)), [len(v) for v in some])
        day, category = np.divmod(np.concatenate(some), n_categories)
        order = np.lexsort((day, who))
        who, day, category = who[order], day[order], category[order]
        # Days are numbered from 1 for each customer; a number past the last means never.
        fresh = np.r_[True, (who[1:] != who[:-1]) | (day[1:] != day[:-1])].cumsum()
        number = fresh - fresh[np.searchsorted(who, who)] + 1
        never = int(number.max()) + 1
        bought = np.full((len(some), never + 1, n_categories), never, dtype=np.int32)
        bought[who, number, category] = number
        later = np.full_like(bought, never)
        later[:, :-1] = np.minimum.accumulate(bought[:, ::-1], axis=1)[:, ::-1][:, 1:]
        rows, reached = np.arange(len(some))[:, None], np.zeros((len(some), 1), dtype=np.int32)
        for parents, categories in levels:
            reached = later[rows, reached[:, parents], categories]
        for c in range(n_categories):
            total[:, c] += (later[rows, reached, c] < never).sum(axis=0)
    return total


def next_purchases(products: DataFrame, transactions: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Sequences of two or more categories that at least ``min_share`` of all buyers follow, however long.

    A customer follows a sequence by buying from each category on a later day than from the one before.
    Sequences grow by one category a round. Of each customer only the earliest day on which a sequence can
    be completed matters: whatever can follow at all can follow from there. A sequence that too few
    customers follow is dropped, since no longer one can have more. ``likelihood`` is the share of the
    customers with that history who go on to the next category.

    A customer's purchases are gathered once, in one row. Each round reads these rows and exchanges only
    counts. The sequences that are kept are few, however many customers there are: each takes its share of them.
    """
    spark = products.sparkSession
    ensure_checkpoint_dir(spark)
    shelves = category_days(products, transactions).checkpoint()
    needed = min_share * shelves.select("customerid").distinct().count() - 1e-9
    names = sorted(r.category for r in shelves.groupBy("category").count().where(F.col("count") >= needed).collect())
    schema = "history array<string>, nextcategory string, customers long, likelihood double"
    if not names:
        return spark.createDataFrame([], schema)
    n = len(names)
    code = F.array_position(F.array(*map(F.lit, names)), F.col("category")) - 1
    visits = (shelves.withColumn("code", code).where("code >= 0")
              .select("customerid", F.transform("days", lambda d: F.unix_date(d).cast("long") * n + F.col("code")).alias("visits"))
              .groupBy("customerid").agg(F.flatten(F.collect_list("visits")).alias("visits")).select("visits").checkpoint())
    levels, found, before = [], [], [((), None)]
    while before:
        def count(batches: Iterator[pd.DataFrame], levels=tuple(levels)) -> Iterator[pd.DataFrame]:
            total = sum(count_followers(list(batch.visits), n, levels) for batch in batches)
            if np.ndim(total):
                parent, category = np.nonzero(total)
                yield pd.DataFrame({"parent": parent, "category": category, "customers": total[parent, category]})

        common = (visits.mapInPandas(count, "parent long, category long, customers long").groupBy("parent", "category")
                  .agg(F.sum("customers").alias("customers")).where(F.col("customers") >= needed).collect())
        found += [(list(before[r.parent][0]), names[r.category], r.customers, r.customers / before[r.parent][1]) for r in common if levels]
        levels.append((np.array([r.parent for r in common], dtype=int), np.array([r.category for r in common], dtype=int)))
        before = [((*before[r.parent][0], names[r.category]), r.customers) for r in common]
    return spark.createDataFrame(found, schema)
