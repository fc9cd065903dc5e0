import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import hard_negatives
from adpulse.llm.hard_negatives import labelled_vectors, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, size string"


def _mine(spark, rows):
    vectors = labelled_vectors(spark.createDataFrame([(*r, "other column") for r in rows], SCHEMA))
    return sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()))


def _plain(rows):
    known = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in v])
            known[i] = min(row, known.get(i, row))
    out = []
    for a, (label, v) in known.items():
        if a % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, positive, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fitting)]
    return sorted(out)


def test_results_equal_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 200)  # several blocks of anchors
    draw = np.random.Generator(np.random.PCG64(3))
    centres = draw.normal(size=(6, 12))
    rows = [(k, (centres[k % 6] + draw.normal(size=12) * 0.6).tolist(), int(draw.integers(3))) for k in range(240)]
    rows += [(1000 + k, rows[0][1], k % 2) for k in range(30)]  # equal scores
    rows += [(2000, None, 1), (2005, [1.0] * 11 + [None], 1), (2010, [float("nan")] * 12, 1), (2015, [float("inf")] + [0.0] * 11, 1), (2020, [], 1)]
    rows += [(2025, [0.0] * 12, 1), (2030, rows[3][1], None), (None, rows[3][1], 1), rows[5], rows[5], (10, rows[7][1], 2), (2035, [1.0, 2.0], 1), (2036, [1.0, 1.5], 1), (2037, [1.0, 1.0], 0)]
    found = _mine(spark, rows)
    assert found == _plain(rows) and len(found) > 100


def test_few_or_no_vectors(spark):
    assert _mine(spark, []) == []
    assert _mine(spark, [(5, [1.0], 1), (6, [0.5], 2)]) == []  # no positive
    assert _mine(spark, [(5, [1.0], 1), (6, [1.0], 1), (7, [0.5], 2), (8, [0.99], 2)]) == [(5, 6, 1, 7, 65536, 32768)]


def test_scores_beyond_64_bits_are_an_error(spark):
    with pytest.raises(Exception, match="64 bits"):
        _mine(spark, [(5, [1e15], 1), (6, [1e15], 1)])


def test_bounds_hold_and_spare_groups_in_other_directions():
    draw = np.random.Generator(np.random.PCG64(4))
    near, far = draw.normal(size=(2, 40, 16)) * 3 + np.eye(16)[:2, None] * 100
    references = np.stack([near[0], far[0]])
    anchors = hard_negatives.Anchors.__new__(hard_negatives.Anchors)
    anchors.norms, anchors.angles = np.linalg.norm(near, axis=1), hard_negatives.angles(near, references)
    for group in (near, far):
        lower, upper = hard_negatives.score_bounds(anchors, hard_negatives.angles(group, references), np.linalg.norm(group, axis=1))
        scores = near @ group.T
        assert (lower <= scores.min(axis=1)).all() and (upper >= scores.max(axis=1)).all()
    assert upper.max() < 0.6 * (near @ near.T).min()
