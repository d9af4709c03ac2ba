"""Vector codes against plain k-means over all points."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from basketry.llm.vector_codes import build_balls, compress, entry_sums, squares, with_group_error

VECTORS = "vec_id long, embedding array<float>, label int, error string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    usable = [(i, [math.floor(1024 * np.float32(x).item()) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(usable[0][1]) // parts
    split = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in usable}
    books = [[split[i][p] for i in sorted(split)[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = {}
            for vector in split.values():
                owned.setdefault(nearest(vector[p], book)[1], []).append(vector[p])
            books[p] = [[sum(c) // len(owned[k]) for c in zip(*owned[k], strict=True)] if k in owned else entry for k, entry in enumerate(book)]
    found = {i: [nearest(vector[p], books[p]) for p in range(parts)] for i, vector in split.items()}
    return {i: ([k for _, k in pairs], sum(d for d, _ in pairs)) for i, pairs in found.items()}, books


def made_up_rows(width=8):
    """Made-up vectors: clusters, very many equal ones, coarse ones with ties, and unusable ones."""
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 7, 0.1) for _ in range(width)], i % 3) for i in range(0, 800, 2)]
    rows += [(i, [1.5] * width, None) for i in range(1, 401, 2)]
    rows += [(i, [rng.choice([-0.001, 0.0, 0.25]) for _ in range(width)], 1) for i in range(401, 800, 2)]
    rows += [(900, None, 1), (901, [None] * width, 1), (902, [float("nan")] * width, 1), (903, [float("inf")] * width, 1), (904, [], None)]
    return [(*row, "clash") for row in rows]


def test_equal_to_plain_k_means(spark):
    rows = made_up_rows()
    coded, books = compress(spark.createDataFrame(rows, VECTORS).repartition(3), keep=("label",), parts=4, entries=20, rounds=3)
    found = with_group_error(coded, "label", "label_error").collect()
    expected, expected_books = plain(rows, 4, 20, 3)
    assert {r.vec_id: (r.codes, r.error) for r in found} == expected and len(found) == len(expected)
    assert books.tolist() == expected_books
    errors = {label: sum(r.error for r in found if r.label == label) for label in (None, 0, 1, 2)}
    assert all(r.label_error == errors[r.label] for r in found)


@pytest.mark.parametrize("spread", [1, 50, 100_000])
def test_trees_hold_every_point_once_and_add_up_exactly(spread):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(3000, 4)) * spread + rng.integers(0, 9, size=(3000, 1)) * 40 * spread).astype(np.int64)
    tree = build_balls(points)
    assert sorted(tree.order) == list(range(3000))
    entries = points[:50]
    nearest = squares(points, entries).argmin(axis=1)
    count, total = entry_sums(tree, points, entries)
    assert count.tolist() == np.bincount(nearest, minlength=50).tolist()
    assert all(total[k].tolist() == points[nearest == k].sum(axis=0).tolist() for k in range(50))


def test_odd_tables(spark):
    none, books = compress(spark.createDataFrame([], VECTORS), keep=("label",))
    assert none.collect() == [] and with_group_error(none, "label", "label_error").count() == 0 and books.shape[1] == 0
    uneven = [(1, [1.0, 2.0, 3.0], 0, ""), (2, [1.0, 2.0, 3.0], 0, ""), (2, [1.0, 2.0, 3.0], 0, ""), (None, [4e30, 0.0, -1e30], 0, ""), (5, [1.0], 0, "")]
    coded, _ = compress(spark.createDataFrame(uneven, VECTORS), entries=2)
    found = coded.collect()
    assert len(found) == 4 and all(r.error >= 0 for r in found)
