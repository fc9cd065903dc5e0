import math

import numpy as np

from adpulse.llm import vector_search


def _plain(rows, k):
    known = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in known.items():
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in known.items() if i != q and len(a) == len(b))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best[:k])]
    return sorted(out)


def _search(spark, rows, k=5):
    vectors = vector_search.stored_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    return sorted(tuple(r) for r in vector_search.nearest_vectors(vectors, vectors, k).collect())


def test_results_equal_comparing_with_every_vector(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_TILE", 60)
    monkeypatch.setattr(vector_search, "QUERIES_PER_TILE", 50)
    draw = np.random.Generator(np.random.PCG64(1))
    base = draw.normal(size=(200, 16))
    rows = [(3 * k, v.tolist()) for k, v in enumerate(base)]
    rows += [(1000 + k, base[0].tolist()) for k in range(40)]  # equal scores
    rows += [(2000, None), (2001, [1.0] * 15 + [None]), (2002, [float("nan")] * 16), (2003, [float("inf")] + [0.0] * 15)]
    rows += [(2004, [0.0] * 16), (2004, [0.0] * 16)]
    assert _search(spark, rows) == _plain(rows, 5)


def test_few_or_no_vectors(spark):
    assert _search(spark, []) == []
    assert _search(spark, [(1, [0.5])]) == []
    assert _search(spark, [(1, [0.5]), (2, [-0.25])]) == [(1, 1, 2, -128 * 64), (2, 1, 1, -128 * 64)]


def test_bounds_spare_most_exact_vectors():
    draw = np.random.Generator(np.random.PCG64(2))
    exact = draw.integers(-300, 300, (3000, 32))
    query = exact[7]

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            out = np.asarray(super().__getitem__(at))
            Counted.read += len(out)
            return out

    cells = exact // vector_search.CELL * vector_search.CELL
    ids, scores = vector_search.best_of_tile(np.arange(3000), exact.view(Counted), 7, query, cells @ query, 5)
    every = exact @ query
    every[7] = np.iinfo(np.int64).min
    assert sorted(scores.tolist()) == sorted(np.partition(every, -5)[-5:].tolist())
    assert Counted.read < 1000
