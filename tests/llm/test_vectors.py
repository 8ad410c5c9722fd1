"""Embedding links and codes, on small made-up vectors, against plain loops."""

import math
import random

import numpy as np
import pytest

from tillsight.llm import codes, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, `row` string, node int"


@pytest.fixture(scope="module")
def rows():
    """Random directions, near copies, exact and scaled copies, and vectors without a direction."""
    r = random.Random(8)
    made = [[r.gauss(0, 1) for _ in range(12)] for _ in range(120)]
    made += [[x + r.gauss(0, 0.12) for x in made[i % 5]] for i in range(80)]
    made += [made[3], made[3], [2 * x for x in made[4]], [0.0] * 12, None, [], [1.0, None] * 6, [math.nan] * 12, [math.inf] + [0.0] * 11,
             made[7][:6], made[7][:6]]
    made = [v and [None if x is None else float(np.float32(x)) for x in v] for v in made]
    return [(500 - i, v, None if i % 4 == 0 else i % 3, "x", i) for i, v in enumerate(made)]


def has_direction(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


def test_links_and_groups(spark, rows):
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    links = {i: {j for j, w, *_ in rows if j != i and has_direction(v) and has_direction(w) and len(v) == len(w)
                 and np.dot(v, w) >= 0.95 * np.linalg.norm(v) * np.linalg.norm(w)} for i, v, *_ in rows}
    root = {i: i for i in links}
    for _ in root:
        root = {i: min(root[j] for j in {i} | links[i]) for i in root}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (len(links[i]), root[i], root[i] == i) for i in links}
    assert len(set(root.values())) < len(rows) - 50


def test_near_blocks_lose_no_pair(monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 4)
    r = np.random.default_rng(1)
    for n, m in ((1, 1), (37, 5), (64, 64), (3, 50)):
        a, b = (x[np.lexsort(np.floor(x.T[::-1] / 0.3))] for x in (r.normal(size=(n, 3)), r.normal(size=(m, 3))))
        kept = set(map(tuple, vectors.near_blocks(a, b, 0.3).tolist()))
        near = {(i // 4, j // 4) for i in range(n) for j in range(m) if np.linalg.norm(a[i] - b[j]) <= 0.3}
        assert near <= kept and (n < 64 or len(kept) < 200)


def lloyd(points, entries, rounds):
    """Codebook, codes and errors of one part by comparing every point with every entry."""
    book = [list(p) for p in points[:entries]]
    distance = lambda p, e: sum((x - y) ** 2 for x, y in zip(p, e))
    nearest = lambda: [min(range(len(book)), key=lambda k: (distance(p, book[k]), k)) for p in points]
    for _ in range(rounds):
        chosen = nearest()
        for k in set(chosen):
            mine = [p for p, c in zip(points, chosen) if c == k]
            book[k] = [sum(x) // len(mine) for x in zip(*mine)]
    chosen = nearest()
    return book, chosen, [distance(p, book[c]) for p, c in zip(points, chosen)]


@pytest.mark.parametrize("spread", [1.0, 0.001])
def test_codes_equal_plain_rounds(spark, spread):
    r = random.Random(2)
    centres = [[r.gauss(0, 1) for _ in range(7)] for _ in range(9)]
    made = [[float(np.float32(x + spread * r.gauss(0, 1))) for x in centres[i % 9]] for i in range(150)] + [[0.5], []]
    frame = spark.createDataFrame([(i, v, 0, None, 0) for i, v in enumerate(made)] + [(900, None, 0, None, 0), (901, [1.0, None], 0, None, 0)], SCHEMA)
    coded, books = codes.compress_vectors(frame.repartition(2), parts=2, entries=12, rounds=3)
    got = {r.vec_id: r for r in coded.collect()}
    whole = [[math.floor(1024 * x) for x in v + [0.0] * (8 - len(v))] for v in made]
    parts = [lloyd([v[i:i + 4] for v in whole], 12, 3) for i in (0, 4)]
    assert books.tolist() == [book for book, _, _ in parts]
    assert {i: (r.codes, r.error) for i, r in got.items()} == {
        i: ([chosen[i] for _, chosen, _ in parts], sum(error[i] for _, _, error in parts)) for i in range(len(made))}
    assert coded.columns == ["vec_id", "label", "row", "node", "codes", "error"]


def test_tight_groups_are_assigned_by_their_sums():
    r = np.random.default_rng(3)
    points = np.concatenate([r.integers(0, 5, (400, 3)) + 1000 * k for k in range(3)]).astype(float)
    order = codes.tree_order(points, 8)
    book = np.array([[0.0, 0, 0], [1000, 1000, 1000], [2000, 2000, 2000], [2000, 2000, 2000]])
    chosen, sums = codes.assign(codes.Tree.over(points[order], 8), book)
    assert sorted(np.bincount(chosen, minlength=4)) == [0, 400, 400, 400] and np.bincount(chosen)[-1] == 400
    assert (sums.sum(axis=0) == points.sum(axis=0)).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    coded, books = codes.compress_vectors(none)
    assert vectors.near_duplicate_vectors(none).count() == coded.count() == books.size == 0
