import numpy as np
import pytest
from pyspark.sql import functions as F

from seglab.operators.quantiles import approx_quantiles, exact_quantiles, unpivot_numeric


def test_interpolated_quartiles_of_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    qt = exact_quantiles(unpivot_numeric(df, ["x"]), ["column_name"], "value", [0.25, 0.5])
    assert qt.value(("x",), 0) == pytest.approx(1.75)
    assert qt.value(("x",), 1) == pytest.approx(2.5)


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_matches_numpy_on_groups_with_ties_nulls_and_nan(spark, accuracy):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 37), ("d", 2500)]:
        vals = rng.integers(0, 40, n).astype(float) if g != "d" else rng.lognormal(3, 2, n)
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("c", float("nan")), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    # A tiny sketch accuracy forces brackets to miss and be widened; results stay exact.
    qt = exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy)
    for g in "abcd":
        vals = np.array([v for gg, v in rows if gg == g and v is not None and not np.isnan(v)])
        assert qt.count((g,)) == len(vals)
        for i, p in enumerate(probs):
            assert qt.value((g,), i) == pytest.approx(np.percentile(vals, p * 100), rel=1e-12)
    assert qt.count(("e",)) == 0


def test_approx_quantiles_are_values_within_rank_error(spark):
    vals = [float(i * i % 997) for i in range(5000)]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    row = approx_quantiles(df, ["g"], "v", [0.5], accuracy=1000).first()
    ordered = sorted(vals)
    assert row["n"] == 5000
    assert row["q0"] in vals
    lo = sum(1 for v in ordered if v < row["q0"])
    hi = sum(1 for v in ordered if v <= row["q0"])
    assert lo - 5 <= 2500 <= hi + 5


def test_exact_quantiles_on_skewed_group(spark):
    # One key holds most rows; the bracket keeps the exact answer cheap.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 10007).cast("double").alias("v"))
    pdf = df.toPandas()
    qt = exact_quantiles(df, ["g"], "v", [0.5])
    for g in ["hot", "1", "49"]:
        assert qt.value((g,), 0) == pytest.approx(np.percentile(pdf[pdf.g == g].v, 50))


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_narrowed_brackets_stay_exact(spark, accuracy):
    # A tiny narrowing threshold makes every bracket go through bucket rounds first.
    rng = np.random.default_rng(11)
    groups = {
        "spread": rng.lognormal(0, 3, 3000),
        "ties": rng.integers(-5, 5, 2000).astype(float),
        "one_value": np.full(500, 2.5),
        "two_values": np.array([1.0] * 999 + [1e300]),
        "negative": -rng.exponential(1e6, 1500),
        "tiny_steps": 1.0 + rng.integers(0, 50, 1200) * np.finfo(float).eps,
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    qt = exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy, narrow_above=5)
    for g, vals in groups.items():
        for i, p in enumerate(probs):
            assert qt.value((g,), i) == pytest.approx(np.quantile(vals, p), rel=1e-12), (g, p)


def test_null_is_a_group_like_any_other(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 5.0), (None, None)], "g string, v double")
    table = exact_quantiles(df, ["g"], "v", [0.5])
    assert table.value((None,), 0) == 1.5 and table.value(("a",), 0) == 5.0
