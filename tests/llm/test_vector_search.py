import math

import numpy as np
import pytest

from gridiron.llm import vector_search as V

VECTORS = "vec_id bigint, embedding array<double>, score int"


def expected(rows, is_query, k):
    """Every query against every vector, in whole numbers without a limit."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for i in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)
        for rank, (score, j) in enumerate(scores[:k], 1):
            yield i, rank, j, min(max(-score, -2 ** 63), 2 ** 63 - 1)


@pytest.fixture()
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8)) * 3
    near = [c + rng.normal(size=8) * s for c in centres for s in [0.05] * 30 + [1.0] * 10]
    odd = [[], None, [1.0, None], [float("nan")] * 8, [float("inf")], [0.0] * 8, [1e12, -1e12], [3e9] * 8, [0.25, 0.5]]
    return dict(enumerate([*map(list, np.array(near).tolist()), *[near[0].tolist()] * 90, *odd]))


def test_neighbours_equal_brute_force(spark, monkeypatch, rows):
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows.items()], VECTORS)
    queries = vectors.where("vec_id % 7 = 0 or vec_id > 565")
    want = sorted(expected(rows, lambda i: i % 7 == 0 or i > 565, 5))
    for annulus in (V.ANNULUS, 20):  # one annulus, and many of which some are fuller than a part
        monkeypatch.setattr(V, "ANNULUS", annulus)
        assert sorted(tuple(r) for r in V.top_products(vectors, queries).collect()) == want
    assert V.top_products(vectors.limit(0), queries.limit(0)).count() == 0
    assert V.top_products(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2


def test_bounds_leave_out_far_annuli(spark, monkeypatch, rows):
    monkeypatch.setattr(V, "ANNULUS", 20)
    groups = {i: v for i, v in rows.items() if i < 480 and i % 40 < 30}
    vectors = V.usable(spark.createDataFrame([(i, v, 1) for i, v in groups.items()], VECTORS))
    _, annuli, width = V.build_index(vectors)
    asked = np.floor(256 * np.array([groups[0], groups[40]]))
    least = [sorted(asked[i] @ np.floor(256 * np.array(list(groups.values()))).T)[-6] for i in (0, 1)]
    assert ((annuli.bounds(asked) >= np.array(least)[:, None]).mean(axis=1) < 0.6).all()
