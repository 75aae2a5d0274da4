"""Hard negatives against a loop over all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm.negatives import exact_products, mine_hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, slot string, score string"


@pytest.mark.parametrize("dims, largest", [(0, 1), (1, 2), (3, 1e7), (64, 256), (64, 1e6), (1500, 300)])
def test_products_are_exact(dims, largest):
    rng = np.random.default_rng(dims)
    a, b = (np.floor(rng.uniform(-largest, largest, (n, dims))) for n in (20, 30))
    assert (exact_products(a, b) == a.astype(np.int64) @ b.astype(np.int64).T).all()


def test_scores_too_large_for_exact_comparison_are_an_error():
    with pytest.raises(OverflowError, match="scale"):
        exact_products(np.full((1, 2), 1e9), np.full((1, 2), 1e9))


def _loop(rows):
    rows = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, label, v in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            found += [(anchor, positive_id, k, i, -positive, -score) for k, (score, i, _) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("per_pass", [3, 1000])
def test_negatives_equal_those_of_all_pairs(spark, per_pass):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.round(rng.normal(0.1, 0.2, 6), 1)]) for i in range(150)]
    rows += [(rows[7]), (rows[20]), (200, 1, [0.5, 0.5]), (210, 1, []), (220, 1, None), (230, None, [0.1] * 6), (None, 1, [0.1] * 6),
             (240, 1, [0.1, None, 0.1]), (250, 2, [0.1, float("nan")]), (260, 2, [float("inf"), 0.1]), (270, 2, [9.0] * 6)]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, anchors_per_pass=per_pass)
    assert sorted(map(tuple, got.collect())) == _loop(rows)


def test_no_vectors_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0
