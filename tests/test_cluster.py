import numpy as np
import pytest
from pyspark.sql import functions as F

from seglab.operators import cluster, restarts


def check_fixed_point(rows, features, centres, labels):
    x = np.array([[r[f] for f in features] for r in rows])
    c = np.array(centres)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)
    for i in range(len(c)):
        assert np.any(labels == i)
        assert np.allclose(x[labels == i].mean(axis=0), c[i], rtol=1e-9, atol=1e-12)
    assert [tuple(v) for v in c] == sorted(tuple(v) for v in c)


def test_two_obvious_clusters(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 10.0, 10.0), (4, 10.0, 11.0)],
                               "id int, a double, b double")
    res = cluster.kmeans(df, ["id"], ["a", "b"], 2)
    assert res.centres == [[0.0, 0.5], [10.0, 10.5]]
    assert res.inertia == pytest.approx(1.0) and res.sizes == [2, 2]
    got = {r["id"]: r["cluster"] for r in res.assignments.collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1}


def test_random_data_reaches_a_fixed_point_and_repeats(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(m, 1.0, (60, 3)) for m in (0, 4, 9)])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)] + [(999, None, 1.0, 1.0)],
                               "id int, a double, b double, c double")
    res = cluster.kmeans(df, ["id"], ["a", "b", "c"], 4)
    rows = sorted(res.assignments.collect(), key=lambda r: r["id"])
    assert len(rows) == 180
    check_fixed_point(rows, ["a", "b", "c"], res.centres, np.array([r["cluster"] for r in rows]))
    again = cluster.kmeans(df.repartition(3), ["id"], ["a", "b", "c"], 4)
    assert np.allclose(np.array(again.centres), np.array(res.centres), rtol=1e-9)


def test_lloyd_from_given_centres_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = rng.uniform(0, 10, (120, 2))
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id int, a double, b double")
    start = [(1.0, 1.0), (5.0, 5.0), (9.0, 9.0)]
    res = cluster.kmeans_from_centres(df, ["id"], ["a", "b"], start)
    c = np.array(start)
    for _ in range(300):
        lab = ((pts[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([pts[lab == i].mean(axis=0) if np.any(lab == i) else c[i] for i in range(3)])
        if np.allclose(new, c, rtol=0, atol=0):
            break
        c = new
    assert np.allclose(np.array(res.centres), c, rtol=1e-12)
    got = np.array([r["cluster"] for r in sorted(res.assignments.collect(), key=lambda r: r["id"])])
    assert np.array_equal(got, lab)


def test_assign_to_centres_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 0.5), (2, None), (3, 2.0)], "id int, a double")
    out = {r["id"]: (r["cluster"], r["distance"]) for r in
           cluster.assign_to_centres(df, ["a"], [(0.0,), (1.0,)]).collect()}
    assert out == {1: (0, 0.5), 2: (None, None), 3: (1, 1.0)}


def test_elbow_rows(spark):
    df = spark.range(0, 50).select("id", (F.col("id") % 7).cast("double").alias("a"))
    rows = cluster.elbow(df, ["id"], ["a"], [2, 3]).collect()
    assert sorted((r["k"], r["cluster"]) for r in rows) == [(2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]
    assert sum(r["size"] for r in rows if r["k"] == 3) == 50


def test_all_elbow_fits_share_their_passes(spark, monkeypatch):
    together, step = [], restarts.step
    monkeypatch.setattr(restarts, "step", lambda points, centres: together.append(len(centres)) or step(points, centres))
    df = spark.range(0, 60).select("id", F.sqrt("id").alias("a"))
    cluster.elbow(df, ["id"], ["a"], [2, 3, 4])
    assert together[0] == 3 and together == sorted(together, reverse=True)
