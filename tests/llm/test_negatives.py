"""Hard negatives against a plain search of all rows. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seglab.llm import jobs, negatives

ROWS = "id long, label int, vector array<double>, anchor_id string"


def plain(rows, is_anchor, positives=5, count=5, percent=80):
    found = []
    for a, label, vector in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(int(x) * int(y) for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and percent * -minus <= 100 * -s[0] <= 100 * -minus][:count]
            found += [(a, p, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(found)


def mined(spark, rows, is_anchor):
    found = negatives.mine(spark.createDataFrame(rows, ROWS), is_anchor)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("spiky", [False, True])
def test_equals_a_plain_search(spark, spiky, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 20)  # several blocks of anchors
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(700, 12)) * (draw.random((700, 12)) < 0.2 if spiky else 1)
    vectors = np.floor(vectors * draw.choice([1, 10, 40], (700, 1)))
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, int(draw.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    assert mined(spark, [(*r, None) for r in rows], F.col("id") % 10 == 0) == plain(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = [(1, 0, [3.0, 0.0]), (2, 0, [3.0]), (3, 1, [3.0, 1.0]), (4, 1, [0.0, 0.0]), (5, 1, [2.0, 9.0]), (6, 2, [-3.0, 0.0])]
    odd = [(None, 0, [3.0]), (7, None, [3.0]), (8, 1, None), (9, 1, [2.0**40]), rows[0], (1, 5, [9.0])]
    whole = [(i, label, (v + [0.0])[:2]) for i, label, v in rows]
    expected = plain(whole, lambda i: True)
    assert (1, 2, 1, 3, 9, 9) in expected
    assert mined(spark, [(*r, "x") for r in rows + odd], F.col("id") > 0) == expected
    assert mined(spark, [], F.col("id") > 0) == mined(spark, [(1, 1, [], "x")], F.col("id") > 0) == []


def test_ranges_hold_all_vectors_at_the_least_cosine():
    draw = np.random.default_rng(6)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in draw.normal(size=(2, 5000, 3)))
    low, high = negatives.feasible(a, (a * b).sum(axis=1)[:, None])
    assert ((low <= b) & (b <= high)).all()


def test_embeddings_job(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    rows = {}
    for r in table.where("vec_id is not null and label is not null").collect():
        if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding):
            value = (r.label, [float(np.floor(256 * x)) for x in r.embedding])
            rows[r.vec_id] = min(rows.get(r.vec_id, value), value)
    expected = plain([(i, *v) for i, v in rows.items()], lambda i: i % 100 == 0)
    assert sorted(map(tuple, jobs.hard_negatives(table).collect())) == expected
