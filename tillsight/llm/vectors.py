"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are sorted by the cells of a grid laid over their leading principal dimensions, with cells as
wide as two linked vectors may be apart. The sequence is cut into intervals of equal size. Pairs of
intervals are joined recursively: each is halved until it is a small block, and a pair is dropped as
soon as the boxes around its two parts are too far from each other. Only what remains is compared.

Copies of a vector are joined as one. Of a group of similar vectors, only counts and a common member
leave a task, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.ranking import with_global_index
from tillsight.llm.common import join_lookup, saved
from tillsight.llm.components import connected_components

# Vectors from which the principal dimensions are estimated. They decide the order, not the links.
SAMPLE = 10_000

DIMENSIONS = 8

# Bytes of an interval, of which a task holds two; fewer vectors still make this many intervals.
INTERVAL_BYTES, MIN_INTERVALS = 32_000_000, 4

# Vectors of a block, the smallest part of an interval.
BLOCK = 1024


def is_comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, filled up with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_dimensions(units: np.ndarray) -> np.ndarray:
    """Orthonormal directions (columns) of the largest spread."""
    centred = units - units.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :DIMENSIONS]


def grid_cells(basis: np.ndarray, side: float) -> Callable[[Column], Column]:
    """Column function giving the grid cell of a vector."""
    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.floor(unit_rows(vectors, len(basis)) @ basis / side).astype(np.int32)))
    return cells


def _halves(places: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Boxes (lowest and highest place) of the blocks of a sequence, of pairs of blocks, and so on up to one."""
    starts = np.arange(0, len(places), BLOCK)
    levels = [(np.minimum.reduceat(places, starts), np.maximum.reduceat(places, starts))]
    while len(levels[-1][0]) > 1:
        low, high = levels[-1]
        pairs = np.arange(0, len(low), 2)
        levels.append((np.minimum.reduceat(low, pairs), np.maximum.reduceat(high, pairs)))
    return levels


def near_blocks(left: np.ndarray, right: np.ndarray, reach: float) -> np.ndarray:
    """Pairs of blocks of two sequences of places whose boxes are within ``reach`` of each other."""
    left_levels, right_levels = _halves(left), _halves(right)
    depth = max(len(left_levels), len(right_levels))
    pairs = np.zeros((1, 2), dtype=np.int64)
    for level in range(depth - 1, -1, -1):
        (a_low, a_high), (b_low, b_high) = (levels[min(level, len(levels) - 1)] for levels in (left_levels, right_levels))
        a, b = pairs.T
        gap = np.maximum(np.maximum(a_low[a] - b_high[b], b_low[b] - a_high[a]), 0)
        pairs = pairs[(gap ** 2).sum(axis=1) <= reach ** 2]
        if level:
            a_next, b_next = (2 if level < len(levels) else 1 for levels in (left_levels, right_levels))
            steps = np.array([(i, j) for i in range(a_next) for j in range(b_next)])
            pairs = (pairs[:, None] * [a_next, b_next] + steps).reshape(-1, 2)
            sizes = [len(levels[min(level - 1, len(levels) - 1)][0]) for levels in (left_levels, right_levels)]
            pairs = pairs[(pairs < sizes).all(axis=1)]
    return pairs


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i] for every i; the parent of each member is its group's smallest."""
    while True:
        x, y = parent[a], parent[b]
        if (x == y).all():
            return
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def link_intervals(tile: pd.DataFrame, basis: np.ndarray, min_cosine: float) -> pd.DataFrame:
    """Compare the vectors of two intervals (or of one with itself).

    ``tile`` has node, interval, copies and vector, in grid order within an interval. Returns every
    node with links here: the number of vectors it is linked to, copies counted, and its group.
    """
    tile = tile.sort_values("node", ignore_index=True)
    units = unit_rows(tile["vector"], len(basis))
    length, copies = tile["vector"].map(len).to_numpy(), tile["copies"].to_numpy()
    single, places = units.astype(np.float32), units @ basis
    split = int((tile["interval"] == tile["interval"].iloc[0]).sum())
    one = split == len(tile)
    left, right = (slice(0, split), slice(0 if one else split, len(tile)))
    slack = 2e-7 * (len(basis) + 8)  # more than single precision can be off
    reach = np.sqrt(2 - 2 * min_cosine) * (1 + 1e-9)
    links, parent = np.zeros(len(tile), dtype=np.int64), np.arange(len(tile))
    for i, j in near_blocks(places[left], places[right], reach):
        if one and i > j:
            continue
        a0, b0 = i * BLOCK, right.start + j * BLOCK
        a1, b1 = min(a0 + BLOCK, left.stop), min(b0 + BLOCK, right.stop)
        a, b = np.nonzero(single[a0:a1] @ single[b0:b1].T >= min_cosine - slack)
        a, b = a + a0, b + b0
        keep = (length[a] == length[b]) & ((a < b) if one else True)
        a, b = a[keep], b[keep]
        for first in range(0, len(a), BLOCK):
            x, y = a[first:first + BLOCK], b[first:first + BLOCK]
            linked = np.einsum("ij,ij->i", units[x], units[y]) >= min_cosine
            x, y = x[linked], y[linked]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            unite(parent, x, y)
    found = np.flatnonzero(links)
    node = tile["node"].to_numpy()
    return pd.DataFrame({"node": node[found], "links": links[found], "group": node[parent[found]]})


def _distinct(rows: DataFrame) -> DataFrame:
    """One row per different vector: its keys, smallest vec_id and number of copies.

    Only vectors that have copies are moved.
    """
    copied = saved(rows.groupBy(F.col("key").alias("k"), F.col("check").alias("c")).count().where("count > 1").select("k", "c"))
    same = (F.col("key") == F.col("k")) & (F.col("check") == F.col("c"))
    single = join_lookup(rows, copied, same, "left_anti").select("key", "check", F.col("vec_id").alias("first_id"),
                                                                 F.lit(1).cast("long").alias("copies"), "vector")
    return single.unionByName(join_lookup(rows, copied, same, "left_semi").groupBy("key", "check").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))


def _near_intervals(placed: DataFrame, side: float) -> DataFrame:
    """Pairs (left, right) of intervals whose cells are not provably too far apart, matched on the first dimension."""
    cells = [F.col("cell")[i] for i in range(DIMENSIONS)]
    boxes = saved(placed.groupBy("interval").agg(F.array(*map(F.min, cells)).alias("low"), F.array(*map(F.max, cells)).alias("high")))
    a = boxes.select(F.col("interval").alias("left"), F.col("low").alias("a_low"), F.col("high").alias("a_high"),
                     F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("at"))
    b = boxes.select(F.col("interval").alias("right"), F.col("low").alias("b_low"), F.col("high").alias("b_high"),
                     F.explode(F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)).alias("at"))
    gaps = [F.greatest(F.col("a_low")[i] - F.col("b_high")[i], F.col("b_low")[i] - F.col("a_high")[i], F.lit(1)) - 1
            for i in range(DIMENSIONS)]
    return a.join(b, "at").where((F.col("left") <= F.col("right")) & (sum(g * g for g in gaps) <= 1)).select("left", "right").distinct()


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Links and group of every vector of (vec_id, embedding); one row per row.

    Two vectors are linked if their cosine is ``min_cosine`` or more. Returns vec_id, n_links (other
    vectors linked to it), component_id (the smallest vec_id that links reach, its own included) and
    kept (whether it has that id). Vectors without a direction (NULL, zero, or with a NULL or
    non-finite component) and vectors of different lengths are not linked. Repeated rows are linked
    like any others. Other columns are ignored.
    """
    vector = F.col("embedding")
    key = lambda *seed: F.when(is_comparable(vector), F.xxhash64(*seed, vector))
    rows = vectors.select("vec_id", key().alias("key"), key(F.lit(1)).alias("check"), vector.alias("vector"))
    known = rows.where("key is not null")
    total, width = known.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = known.where(F.pmod("check", F.lit(total // SAMPLE + 1)) == 0).limit(2 * SAMPLE).select("vector").toPandas()
    width = max(width or 0, DIMENSIONS)
    basis = principal_dimensions(unit_rows(sample["vector"], width) if len(sample) else np.eye(width))

    side = float(np.sqrt(2 - 2 * min_cosine) * (1 + 1e-6))
    celled = _distinct(known).withColumn("cell", grid_cells(basis, side)("vector"))
    order = [F.col(c) for c in ("cell", "key", "check")]
    ranked = with_global_index(celled, order, "node", "total")
    intervals = F.greatest(F.lit(MIN_INTERVALS), F.ceil(F.col("total") * (4 * width) / INTERVAL_BYTES))
    placed = ranked.withColumn("interval", F.floor(F.col("node") * intervals / F.col("total")).cast("int"))

    tiles = saved(_near_intervals(placed, side))
    members = tiles.select(F.col("left").alias("member"), "left", "right").union(
        tiles.where("left < right").select("right", "left", "right"))
    compared = join_lookup(placed.select("node", "interval", "copies", "vector"), members, F.col("interval") == F.col("member"))
    found = saved(compared.drop("member").groupBy("left", "right").applyInPandas(
        lambda tile: link_intervals(tile, basis, min_cosine), "node long, links long, `group` long"))

    links = found.groupBy(F.col("node").alias("of")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "group")).withColumnRenamed("node", "member")
    nodes = (placed.select("node", "key", "check", "first_id", "copies").join(links, F.col("node") == F.col("of"), "left")
             .where("links is not null or copies > 1").join(roots, F.col("node") == F.col("member"), "left"))
    nodes = saved(nodes.select(F.col("key").alias("k"), F.col("check").alias("c"), "first_id", F.coalesce("root", "node").alias("root"),
                               (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    smallest = nodes.groupBy(F.col("root").alias("of")).agg(F.min("first_id").alias("component_id"))
    linked = nodes.join(smallest, F.col("root") == F.col("of")).select("k", "c", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return join_lookup(rows.drop("vector"), linked, (F.col("key") == F.col("k")) & (F.col("check") == F.col("c")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
