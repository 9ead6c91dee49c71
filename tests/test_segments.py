"""Every clustering is a fixed point; saved models are read, not fitted, while their rows stay the same."""

import warnings

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from seglab.operators import cluster, restarts
from seglab.plans import  shoppers
from seglab.plans import parcels as P
from seglab.session import fresh_dir


def check_fixed_point(x, labels, centres=None, k=5):
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(k))
    means = np.stack([x[labels == c].mean(axis=0) for c in range(k)])
    squares = ((x[:, None] - means) ** 2).sum(axis=2)
    own = squares[np.arange(len(x)), labels]
    assert (own <= squares.min(axis=1) * (1 + 1e-9) + 1e-12).all()
    rounded = [tuple(np.round(m, 9)) for m in means]
    assert rounded == sorted(rounded)
    if centres is not None:
        assert np.allclose(means, centres, rtol=1e-9, atol=1e-9)
    return own.sum()


def standard(x):
    x = np.asarray(x, float)
    spread = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)


def parcel_features(spark, folder):
    rows = P.clean_features(spark, folder).toPandas().set_index("id").sort_index()
    rows["lot_by_sqft"] = rows.lotsizesquarefeet / rows.calculatedfinishedsquarefeet.where(rows.calculatedfinishedsquarefeet != 0)
    rows["basement_plus_garage"] = rows.basementsqft + rows.garagetotalsqft
    return rows.dropna(subset=P.SEGMENT_FEATURES)


def test_a_model_is_fitted_again_only_when_something_changed(spark, monkeypatch):
    fits, root = [], fresh_dir(spark, "models")
    fit = cluster.kmeans
    monkeypatch.setattr(cluster, "kmeans", lambda *args, **more: fits.append(1) or fit(*args, **more))
    df = spark.range(40).select("id", (F.col("id") % 9).cast("double").alias("a"), F.lit(7.0).alias("b"))

    def clusters(df, k=3, seed=1):
        return cluster.saved_clusters(df, "x", "id", ["a", "b"], k, seed, root=root)

    first = clusters(df)
    assert clusters(df.repartition(5)).centres == first.centres and len(fits) == 1
    clusters(df, k=2), clusters(df, seed=2), clusters(df.withColumn("a", F.when(F.col("id") == 3, 0.5).otherwise(F.col("a"))))
    assert len(fits) == 4
    assert {r.spread for r in first.extra["table"].where("feature = 'b'").collect()} == {1.0}


def test_too_few_distinct_points_give_fewer_clusters_and_a_warning(spark):
    df = spark.range(12).select("id", (F.col("id") % 2).cast("double").alias("a"))
    with pytest.warns(UserWarning, match="only 2 clusters"):
        assert cluster.kmeans(df, ["id"], ["a"], 4).centres == [[0.0], [1.0]]
    with pytest.warns(UserWarning, match="only 2 clusters"):
        found, = restarts.fit(restarts.distinct_points(df, F.array("a")), 4, 1)
    assert found.centres.tolist() == [[0.0], [1.0]] and found.sizes.tolist() == [6, 6]


def test_lost_clusters_start_again(spark):
    points = spark.createDataFrame([([float(x)], 1) for x in (0, 1, 2, 100, 101, 1000)], "x array<double>, n long")
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        for found in restarts.fit(points, 3, 8):
            x = np.array([[0.0], [1], [2], [100], [101], [1000]])
            check_fixed_point(x, restarts.nearest(x, found.centres[None])[0][:, 0], found.centres, k=3)


@pytest.mark.parametrize("job, k", [(P.elbow, 14), (shoppers.elbow, 11)])
def test_elbow_tables(spark, small_dir, job, k):
    table = job(spark, small_dir).toPandas()
    assert [(k, len(part)) for k, part in table.groupby("k")] == [(i, i) for i in range(2, k + 1)]
    assert table.groupby("k")["size"].sum().nunique() == 1 and (table["size"] > 0).all()
    inertia = table.groupby("k").inertia.first()
    assert inertia.iloc[-1] < inertia.iloc[0]


def test_scaling_comparison_and_scoring(spark, small_dir):
    used = pd.read_parquet(f"{small_dir}/mall_shoppers.parquet").dropna(subset=shoppers.MEASURES).set_index("customer_id").sort_index()
    found = shoppers.scaling_comparison_rows(spark, small_dir).toPandas().set_index("customer_id").sort_index()
    x = used[shoppers.MEASURES].to_numpy(float)
    check_fixed_point(x, found.raw_cluster)
    check_fixed_point((x - x.min(axis=0)) / (x.max(axis=0) - x.min(axis=0)), found.scaled_cluster)

    features = ["age", "annual_income", "Male"]
    prepared = shoppers.modeling_prep_rows(spark, small_dir).toPandas().dropna(subset=features).set_index("customer_id").sort_index()
    scored = shoppers.cluster_scoring_rows(spark, small_dir).toPandas().set_index("customer_id").sort_index()
    train = prepared.split == "train"
    check_fixed_point(prepared[train][features].to_numpy(), scored[train].cluster)
    centres = prepared[train][features].groupby(scored[train].cluster).mean().to_numpy()
    squares = ((prepared[features].to_numpy()[:, None] - centres) ** 2).sum(axis=2)
    assert (squares[np.arange(len(scored)), scored.cluster] <= squares.min(axis=1) + 1e-12).all()


def test_members_are_the_nearest_centres_ties_included():
    draw = np.random.default_rng(5)
    x = np.vstack([draw.normal(size=(300, 3)), np.zeros((2, 3)), np.full((1, 3), 1e6)])
    starts = [draw.normal(size=(4, 3)), np.array([[1.0, 0, 0], [-1, 0, 0]]), np.array([[0, 1.0, 0], [0, 1, 0], [5, 5, 5]])]
    for centres, found in zip(starts, np.split(restarts.members(x, starts), [4, 6]), strict=True):
        assert (found.sum(axis=0) == 1).all()
        assert (found.argmax(axis=0) == restarts.nearest(x, centres[None])[0][:, 0]).all()


def test_a_part_of_many_points_moves_the_centres_first(spark, monkeypatch):
    draw = np.random.default_rng(6)
    x = np.vstack([draw.normal(at, 1, (400, 2)) for at in (0, 3, 7)])
    points = restarts.distinct_points(spark.createDataFrame([(p.tolist(),) for p in x], "x array<double>"), F.col("x"))
    monkeypatch.setattr(restarts, "FEW", 300)
    for found in restarts.fit(points, 3, 2):
        labels = restarts.nearest(x, found.centres[None])[0][:, 0]
        assert check_fixed_point(x, labels, found.centres, k=3) == pytest.approx(found.inertia)
        assert found.sizes.tolist() == np.bincount(labels).tolist()


def test_scaler_weighs_points_by_their_rows(spark):
    rows = [([1.0, 5.0, 7.0], 3), ([2.0, 5.0, -1.0], 1), ([4.0, 5.0, 0.5], 2)]
    points = spark.createDataFrame(rows, "x array<double>, n long")
    x = np.repeat([r[0] for r in rows], [r[1] for r in rows], axis=0)
    shift, spread = restarts.fit_scaler(points)
    assert np.allclose(shift, x.mean(axis=0)) and np.allclose(spread, [x[:, 0].std(), 1, x[:, 2].std()])
    assert restarts.fit_scaler(points.limit(0))[0].size == 0
