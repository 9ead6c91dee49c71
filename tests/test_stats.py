import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seglab.operators import stats

A = [1, 2, 3, 4, 5]
B = [2, 4, 6, 8, 10]
C = [-30, -10, 10, 30, 50]


def test_pearson_spearman_and_line(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [5.0, 6.0, 7.0, 8.0, 7.0])), "x double, y double")
    r = stats.pearson_pairs(df, ["x", "y"]).first()
    assert (r["x"], r["y"]) == ("x", "y") and r["r"] == pytest.approx(0.832050, abs=1e-6)
    s = stats.spearman_pairs(df, [("x", "y")]).first()
    assert s["rho"] == pytest.approx(0.820783, abs=1e-6)
    assert s["p"] == pytest.approx(0.088587, abs=1e-6)
    assert s["slope"] == pytest.approx(0.6) and s["intercept"] == pytest.approx(4.8)
    assert s["reject"] is False


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert stats.pearson_pairs(df, ["x", "y"]).first()["r"] is None
    assert stats.linear_trends(df, ["x"], "y").first()["slope"] is None


def group_frame(spark):
    rows = [("A", float(v)) for v in A] + [("B", float(v)) for v in B] + [("C", float(v)) for v in C]
    return spark.createDataFrame(rows, "g string, v double")


def test_pairwise_group_tests(spark):
    df = group_frame(spark)
    long = stats.levels_long(df, {"g": F.struct(F.col("g").alias("sort"), F.col("g").alias("label"))}, ["v"])
    got = {(r["level_a"], r["level_b"]): r for r in stats.pairwise_group_tests(long).collect()}
    ab, ac, bc = got[("A", "B")], got[("A", "C")], got[("B", "C")]
    assert ab["levene_w"] == pytest.approx(2.057143, abs=1e-6)
    assert ab["levene_p"] == pytest.approx(0.189404, abs=1e-6)
    assert ab["equal_var"] and ab["t"] == pytest.approx(-1.897367, abs=1e-6) and ab["df"] == 8
    assert ab["p"] == pytest.approx(0.094350, abs=1e-6) and ab["reject"] is False
    assert ac["levene_w"] == pytest.approx(9.259708, abs=1e-6) and not ac["equal_var"]
    assert ac["t"] == pytest.approx(-0.494357, abs=1e-6) and ac["df"] == pytest.approx(4.02, abs=1e-6)
    assert ac["p"] == pytest.approx(0.646851, abs=1e-6)
    assert bc["levene_p"] == pytest.approx(0.020762, abs=1e-6)
    assert bc["df"] == pytest.approx(4.079992, abs=1e-6) and bc["p"] == pytest.approx(0.792073, abs=1e-6)


def test_undefined_pairs_are_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0), ("c", 5.0), ("c", 5.0)], "g string, v double")
    long = stats.levels_long(df, {"g": F.struct(F.col("g").alias("sort"), F.col("g").alias("label"))}, ["v"])
    got = {(r["level_a"], r["level_b"]): r for r in stats.pairwise_group_tests(long).collect()}
    assert got[("a", "b")]["t"] is None and got[("a", "b")]["reject"] is None
    assert got[("b", "c")]["levene_p"] is None and got[("b", "c")]["equal_var"] is False
    assert got[("b", "c")]["t"] is not None


def test_numeric_levels_sort_by_value(spark):
    df = spark.createDataFrame([(10.0, 1.0), (10.0, 2.0), (2.0, 3.0), (2.0, 5.0)], "lv double, v double")
    v = F.col("lv")
    long = stats.levels_long(df, {"lv": F.struct(v.alias("sort"), v.cast("string").alias("label"))}, ["v"])
    r = stats.pairwise_group_tests(long).first()
    assert (r["level_a"], r["level_b"]) == ("2.0", "10.0")


def test_one_sample_ttest(spark):
    df = group_frame(spark)
    r = stats.one_sample_ttest(df, "v", F.col("g") == "A").first()
    assert r["population_mean"] == pytest.approx(6.333333, abs=1e-6)
    assert r["t"] == pytest.approx(-4.714045, abs=1e-6) and r["p"] == pytest.approx(0.009212, abs=1e-6)


def test_kernel_density_matches_brute_force(spark):
    rows = [("A", float(v)) for v in A] + [("B", 1.0), ("B", 1.0)]
    out = stats.kernel_densities(spark.createDataFrame(rows, "g string, v double"), "g", "v")
    got = sorted(out.collect(), key=lambda r: r["point"])
    assert {r["grp"] for r in got} == {"A"} and len(got) == 200
    x = np.array(A, dtype=float)
    h = x.std(ddof=1) * len(x) ** -0.2
    assert h == pytest.approx(1.145977, abs=1e-6)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    dens = [np.mean(np.exp(-0.5 * ((g - x) / h) ** 2) / (h * math.sqrt(2 * math.pi))) for g in grid]
    assert [r["x"] for r in got] == pytest.approx(list(grid), rel=1e-12)
    assert [r["density"] for r in got] == pytest.approx(dens, rel=1e-9)
    at3 = np.mean(np.exp(-0.5 * ((3 - x) / h) ** 2) / (h * math.sqrt(2 * math.pi)))
    assert at3 == pytest.approx(0.195149, abs=1e-6)


def test_average_ranks_match_pandas_across_slices(spark):
    import pandas as pd
    rng = np.random.default_rng(9)
    vals = rng.integers(0, 300, 3000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = {r["x"]: r["rank"] for r in stats.average_ranks(df, "x", slices=7).collect()}
    want = pd.Series(vals).rank(method="average")
    for v, r in zip(vals, want):
        assert got[v] == pytest.approx(r)
