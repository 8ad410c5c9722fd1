"""Short codes for vectors: each part of a vector is replaced by the number of a similar codebook entry.

The codebooks are fitted by Lloyd's rounds, which assign every part to its nearest entry and move every
entry to the mean of its parts. Both sides are kept in trees. A pair of nodes, one of parts and one of
entries, is dropped when the boxes around them are so far apart that another entry is nearer for sure.
Where one entry is left, all parts below the node are assigned at once with their stored sum. Leaves
that stay uncertain are compared entry by entry, in integers, so that results never depend on rounding
or on how the rows are distributed.

The trees over the parts are built once, over blocks of rows, and stored; rounds only read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.common import stored

# Components are multiplied by SCALE and rounded down. They are held within +-LIMIT, which keeps squared
# distances exact in double precision.
SCALE, LIMIT = 1024, 1 << 20

# Rows of a tree, and parts in a leaf.
TREE_ROWS, LEAF = 8192, 64


def integer_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled vectors as rows of whole numbers; short ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(rows * SCALE), -LIMIT, LIMIT).astype(np.int32)


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Order in which nearby points share a leaf, nearby leaves a parent, and so on.

    Nodes are split in the dimension in which they are widest.
    """
    order, size = np.arange(len(points)), leaf
    while size < len(points):
        size *= 2
    while size > leaf:
        half = size // 2
        for start in range(0, len(points) - half, size):
            node = order[start:start + size]
            here = points[node]
            order[start:start + size] = node[np.argpartition(here[:, np.ptp(here, axis=0).argmax()], half)]
        size = half
    return order


@dataclass
class Tree:
    """Points in tree order; for each level, from the leaves up, the nodes' boxes and sums."""

    points: np.ndarray
    leaf: int
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        parts, levels, size = (points, points, points), [], leaf
        while not levels or len(parts[0]) > 1:
            starts = np.arange(0, len(parts[0]), size)
            parts = tuple(f.reduceat(p, starts) for f, p in zip((np.minimum, np.maximum, np.add), parts))
            levels.append(parts)
            size = 2
        return cls(points, leaf, levels)

    def span(self, level: int, node: int) -> slice:
        """Places of the points below a node."""
        size = self.leaf << level
        return slice(node * size, min((node + 1) * size, len(self.points)))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Children of nodes, as rows of two; -1 where there is no second one."""
        children = 2 * nodes[:, None] + [0, 1]
        return np.where(children < len(self.levels[level - 1][0]), children, -1)


def _prune(parts: tuple[np.ndarray, ...], entries: tuple[np.ndarray, ...], pairs: np.ndarray) -> np.ndarray:
    """Pairs of nodes that may hold a part and its nearest entry."""
    (low, high, _), (entry_low, entry_high, _) = parts, entries
    p, e = pairs.T
    above, beneath = entry_high[e] - low[p], high[p] - entry_low[e]
    nearest = (np.maximum(np.maximum(-above, -beneath), 0) ** 2).sum(axis=1)
    farthest = (np.maximum(above, beneath) ** 2).sum(axis=1)
    bound = np.full(len(low), np.inf)
    np.minimum.at(bound, p, farthest)
    return pairs[nearest <= bound[p]]


def assign(tree: Tree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every point (ties to the lower number), and the sum of each entry's points."""
    order = tree_order(codebook, 1)
    entries = Tree.over(codebook[order], 1)
    level, entry_level = len(tree.levels) - 1, len(entries.levels) - 1
    chosen, sums = np.full(len(tree.points), -1), np.zeros(codebook.shape)
    pairs = np.zeros((1, 2), dtype=np.int64)
    while True:
        pairs = _prune(tree.levels[level], entries.levels[entry_level], pairs)
        if entry_level == 0:
            alone = np.bincount(pairs[:, 0])[pairs[:, 0]] == 1
            for node, entry in pairs[alone]:
                chosen[tree.span(level, node)] = order[entry]
                sums[order[entry]] += tree.levels[level][2][node]
            pairs = pairs[~alone]
        if len(pairs) == 0 or level == entry_level == 0:
            break
        # Entries are fewer: they go down two levels at a time, so that whole nodes meet single entries.
        for _ in range(min(2, entry_level)):
            children = entries.below(entry_level, pairs[:, 1])
            pairs = np.stack([np.repeat(pairs[:, 0], 2), children.ravel()], axis=1)[children.ravel() >= 0]
            entry_level -= 1
        if level:
            children = tree.below(level, pairs[:, 0])
            pairs = np.stack([children.ravel(), np.repeat(pairs[:, 1], 2)], axis=1)[children.ravel() >= 0]
            level -= 1
    unsure = np.flatnonzero(chosen < 0)
    points = tree.points[unsure]
    distances = (codebook ** 2).sum(axis=1) - 2 * (points @ codebook.T)  # whole numbers, but for what a point adds to all
    chosen[unsure] = distances.argmin(axis=1)
    for i in range(codebook.shape[1]):
        sums[:, i] += np.bincount(chosen[unsure], weights=points[:, i], minlength=len(codebook))
    return chosen, sums


def plant_trees(parts: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn rows (row, vector) into blocks: their rows, whole numbers, and the tree order of each part."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TREE_ROWS):
                block = batch.slice(start, TREE_ROWS)
                numbers = integer_rows(block.column("vector"), parts * width)
                orders = np.stack([tree_order(p, LEAF) for p in np.split(numbers, parts, axis=1)])
                rows = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column("row"))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([numbers.tobytes()]), pa.array([orders.astype(np.int32).tobytes()])], ["rows", "numbers", "orders"])
    return blocks


def _trees(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.Array, np.ndarray, list[Tree]]]:
    """Rows, tree orders and trees of each stored block."""
    for batch in batches:
        for i in range(len(batch)):
            rows = batch.column("rows").slice(i, 1).flatten()
            numbers = np.frombuffer(batch.column("numbers")[i].as_py(), dtype=np.int32).reshape(len(rows), -1).astype(float)
            orders = np.frombuffer(batch.column("orders")[i].as_py(), dtype=np.int32).reshape(parts, -1)
            yield rows, orders, [Tree.over(p[o], LEAF) for p, o in zip(np.split(numbers, parts, axis=1), orders)]


def entry_sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and sum of the parts nearest to each entry, one row per entry in use and task."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, dtype=np.int64), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for _, _, trees in _trees(batches, len(codebooks)):
            for part, tree in enumerate(trees):
                chosen, found = assign(tree, codebooks[part])
                sums[part] += found.astype(np.int64)
                counts[part] += np.bincount(chosen, minlength=codebooks.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])
    return summed


def encode(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entry number of each part, and the squared distance to the entries, for every row."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, orders, trees in _trees(batches, len(codebooks)):
            codes, error = np.zeros((len(rows), len(codebooks)), dtype=np.int32), np.zeros(len(rows), dtype=np.int64)
            for part, (order, tree) in enumerate(zip(orders, trees)):
                chosen, _ = assign(tree, codebooks[part])
                codes[order, part] = chosen
                error[order] += ((tree.points - codebooks[part][chosen]) ** 2).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([rows, pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)], ["row", "codes", "error"])
    return encoded


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of (vec_id, embedding), and the codebooks (part, entry, position).

    Vectors are cut into equal consecutive parts. The codebooks start from the vectors with the smallest
    vec_id, fewer than ``entries`` if there are no more. Each round moves every entry in use to the mean
    of its parts, rounded down. Returns the columns of ``vectors`` but for embedding, with ``codes`` (entry
    number of each part, ties to the lower one) and ``error`` (squared distance). Vectors that are NULL or
    have a NULL or non-finite component are left out; short ones are filled up with zeros, and components
    beyond +-1024 count as that. Repeated rows are coded like any others.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != "embedding"])
    rows = vectors.where(is_finite(F.col("embedding"))).select(others.alias("row"), F.col("embedding").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(-(-longest // parts), 1)
    first = rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()
    start = integer_rows(first.column("vector").combine_chunks(), parts * width).astype(float)
    codebooks = np.stack(np.split(start, parts, axis=1))

    block = T.StructType().add("rows", T.ArrayType(rows.schema["row"].dataType)).add("numbers", "binary").add("orders", "binary")
    trees = stored(rows.mapInArrow(plant_trees(parts, width), block))
    sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    for _ in range(rounds if len(start) else 0):
        found = trees.mapInArrow(entry_sums(codebooks), "part int, entry int, n long, sums array<long>")
        for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *sums).collect():
            codebooks[part, entry] = [s // n for s in total]
    coded = T.StructType().add(rows.schema["row"]).add("codes", T.ArrayType(T.IntegerType())).add("error", "long")
    return trees.mapInArrow(encode(codebooks), coded).select("row.*", "codes", "error"), codebooks.astype(np.int64)
