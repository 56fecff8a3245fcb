import numpy as np
from postlens.llm import vector_search


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 90)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 12)) * rng.choice([1e-3, 1, 50], size=(400, 1))).astype(np.float32)
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(1000, None, "null"), (1010, [0.0] * 12, "zero"), (1020, [None, *[1.0] * 11], "part null"),
           (1030, [float("nan"), *[1.0] * 11], "nan"), (1040, [float("inf"), *[1.0] * 11], "inf"), (1050, [], "none"),
           (1060, [1.0, 2.0], "other size"), (None, [1.0] * 12, "no key")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string")
    got = vector_search.nearest(table.filter("vec_id % 10 = 0"), table, 10).collect()
    exact = vectors.astype(np.float64)
    want = {}
    for q in range(0, 400, 10):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        for rank, i in enumerate([i for i in np.lexsort((np.arange(400), distance)) if i != q][:10]):
            want[q, rank + 1] = (i, distance[i])
    assert {(r.query_id, r.rank): r.vec_id for r in got} == {k: v[0] for k, v in want.items()}
    assert all(abs(r.score - want[r.query_id, r.rank][1]) < 1e-12 * max(1, r.score) for r in got)


def test_bounds_hold_the_distances():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(30, 1500)), rng.normal(size=(40, 1500)) * 7
    b[:5] = a[:5]
    low, high = vector_search.distance_bounds(a, b)
    exact = np.sqrt(((a[:, None] - b) ** 2).sum(axis=2))
    assert (low <= exact).all() and (exact <= high).all() and (high - low).max() < 0.05 * exact.max()


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert vector_search.nearest(table, table, 10).count() == 2
    assert vector_search.nearest(table.limit(0), table, 10).count() == 0
    assert vector_search.nearest(table, table.limit(0), 10).count() == 0
