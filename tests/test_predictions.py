"""Neighbours against brute force, and least squares against numpy."""

import numpy as np
import pytest

from seglab.operators.neighbours import nearest_neighbours
from seglab.operators.regression import fit_lines
from seglab.plans import parcels as P
from seglab.plans import predictions

POINTS = "id long, x double, y double"


def plain_neighbours(ids, xy, k):
    squares = ((xy[:, None] - xy) ** 2).sum(axis=2)
    order = [[j for j in np.lexsort((ids, row)) if j != i][:k] for i, row in enumerate(squares)]
    return {int(i): [(np.sqrt(squares[n, j]), int(ids[j])) for j in near] for n, (i, near) in enumerate(zip(ids, order, strict=True))}


def neighbours_of(spark, ids, xy, k):
    df = spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(ids, xy, strict=True)], POINTS)
    return {r.id: [(n.distance, n.id) for n in r.neighbours] for r in nearest_neighbours(df, "id", "x", "y", k).collect()}


def test_dense_places_lone_points_and_ties(spark):
    draw = np.random.default_rng(8)
    xy = np.concatenate([draw.integers(0, 6, (150, 2)), draw.integers(0, 100_000, (60, 2)), draw.normal(50_000, 1, (80, 2)),
                         np.full((40, 2), 777.0), [[-10**7, 10**7]]]).astype(float)
    ids = draw.permutation(1000)[:len(xy)]
    found, expected = neighbours_of(spark, ids, xy, 5), plain_neighbours(ids, xy, 5)
    assert {i: [n for _, n in near] for i, near in found.items()} == {i: [n for _, n in near] for i, near in expected.items()}
    assert all(near[-1][0] == pytest.approx(expected[i][-1][0]) for i, near in found.items())


def test_few_points(spark):
    assert neighbours_of(spark, [3, 4], np.array([[0.0, 0], [3, 4]]), 5) == {3: [(5.0, 4)], 4: [(5.0, 3)]}
    assert neighbours_of(spark, [3], np.array([[0.0, 0]]), 5) == {3: []}
    assert neighbours_of(spark, [], np.zeros((0, 2)), 5) == {}


def test_nearest_sales_match_brute_force(spark, small_dir):
    rows = P.clean_features(spark, small_dir).toPandas().sort_values("id").drop_duplicates("parcelid").set_index("id")
    near = plain_neighbours(rows.index.to_numpy(), rows[["latitude", "longitude"]].to_numpy(float), 5)
    found = predictions.nearest_sales_regression(spark, small_dir).collect()
    assert {r.id: list(r.neighbour_ids) for r in found} == {i: [n for _, n in others] for i, others in near.items()}
    for r in found:
        assert r.prediction == pytest.approx(rows.logerror[r.neighbour_ids].mean())
        assert r.radius == pytest.approx(near[r.id][-1][0]) and r.logerror == rows.logerror[r.id]


def least_error(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    return ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()


def test_dependent_and_badly_scaled_features(spark):
    draw = np.random.default_rng(9)
    a = draw.normal(1e6, 1, (500, 3))
    x = np.column_stack([a, a.sum(axis=1), a[:, 0] * 1e-9, np.ones(500), draw.random(500) < 0.01])
    y = a @ [1, 2, 3] + draw.normal(size=500)
    df = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y, strict=True)], "f array<double>, y double")
    whole, part = fit_lines(df, "f", "y", [range(7), [1, 5]])
    for line, used in ((whole, range(7)), (part, [1, 5])):
        predicted = line.intercept + x[:, used] @ line.weights
        assert ((y - predicted) ** 2).sum() == pytest.approx(least_error(x[:, used], y), rel=1e-6)
    assert fit_lines(df.limit(0), "f", "y", [[0]])[0].weights.tolist() == [0]


def test_cluster_regression_reaches_the_least_error(spark, small_dir):
    report = predictions.cluster_regression(spark, small_dir)
    rows = report.result.toPandas().set_index("id").sort_index()
    train = rows.split == "train"
    x = np.stack(P.model_matrix(spark, small_dir).toPandas().set_index("id").sort_index().features)
    members = predictions.segments.parcel_group_clusters(spark, small_dir).toPandas().set_index("id").sort_index()
    more = np.column_stack([x, *[members[g] == c for g in predictions.GROUPS for c in range(1, 5)]]).astype(float)
    y = rows.logerror.to_numpy()
    assert np.allclose(rows.baseline, y[train].mean())
    for name, features in (("plain_prediction", x), ("cluster_prediction", more)):
        assert ((rows[name] - y)[train] ** 2).sum() == pytest.approx(least_error(features[train], y[train]), rel=1e-6)
    weights = report.side["weights"].toPandas()
    assert (weights.model == "cluster_prediction").sum() == more.shape[1] + 1
    quality = report.side["quality"].toPandas().set_index(["model", "split"])
    assert quality.r2["baseline", "train"] == pytest.approx(0, abs=1e-12)
    assert quality.rmse["plain_prediction", "train"] == pytest.approx(np.sqrt(((rows.plain_prediction - y)[train] ** 2).mean()))


def test_lines_far_from_zero_with_empty_partitions(spark):
    draw = np.random.default_rng(9)
    x = draw.normal(size=(40, 2)) + [1e6, -3.0]
    y = 2 * x[:, 0] - x[:, 1] + 5
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y, strict=True)], "features array<double>, y double")
    both, second = fit_lines(rows.repartition(60), "features", "y", [[0, 1], [1]])
    assert both.weights == pytest.approx([2, -1]) and both.intercept == pytest.approx(5, abs=1e-2)
    assert second.weights == pytest.approx([np.polyfit(x[:, 1], y, 1)[0]])
