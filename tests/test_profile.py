import pytest

from seglab.operators import profile

SEVEN = "a double, b double, c double, d double, e double, f double, g double"


def five_rows(spark):
    filled = [7, 6, 4, 3, 5]
    rows = [tuple(float(j) if j < k else None for j in range(7)) for k in filled]
    return spark.createDataFrame(rows, SEVEN)


def test_nulls_by_column_and_cell_rate(spark):
    df = five_rows(spark)
    got = {r["column_name"]: r["num_rows_missing"] for r in profile.nulls_by_column(df).collect()}
    assert [got[c] for c in "abcdefg"] == [0, 0, 0, 1, 2, 3, 4]
    rate = profile.null_cell_rate(df).first()
    assert rate["missing_cells"] == 10
    assert rate["percent_cells_missing"] == pytest.approx(28.571429, rel=1e-6)


def test_nulls_by_row_distribution(spark):
    got = {r["num_cols_missing"]: r["count"] for r in profile.nulls_by_row(five_rows(spark)).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1}


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (1.0, None), (None, "")], "v double, s string")
    got = {r["column_name"]: r["num_rows_missing"] for r in profile.nulls_by_column(df).collect()}
    assert got == {"v": 2, "s": 1}


def test_right_closed_binned_counts(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    rows = sorted(profile.binned_counts(df, ["x"]).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in rows] == [2] + [1] * 9
    assert rows[0]["lower"] == pytest.approx(-0.01)


def test_binned_counts_hold_the_maximum(spark):
    # 0.86 + 10 * (1.91 - 0.86) / 10 is less than 1.91 in double precision
    df = spark.createDataFrame([(0.86,), (1.2,), (1.91,)], "x double")
    assert sum(r["count"] for r in profile.binned_counts(df, ["x"]).collect()) == 3


def test_left_closed_histogram(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)] + [(None,)], "x double")
    rows = sorted(profile.histogram(df, ["x"]).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in rows] == [1] * 9 + [2]


def test_constant_column_bins(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    hist = profile.histogram(df, ["x"]).collect()
    assert sum(r["count"] for r in hist) == 2
    assert min(r["lower"] for r in hist) == pytest.approx(4.5)
    binned = profile.binned_counts(df, ["x"]).collect()
    assert sum(r["count"] for r in binned) == 2


def test_describe_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profile.describe(df, ["x"]).first()
    assert (r["count"], r["q25"], r["q50"], r["q75"]) == (4, 1.75, 2.5, 3.25)
    assert r["std"] == pytest.approx(1.2909944)


def test_table_info_and_distinct_counts(spark):
    df = spark.createDataFrame([(1, "A "), (2, "a"), (2, None)], "k bigint, s string")
    info = {r["column_name"]: r for r in profile.table_info(df).collect()}
    assert info["s"]["non_null_count"] == 2 and info["k"]["data_type"] == "bigint"
    assert info["k"]["row_count"] == 3 and info["k"]["column_count"] == 2
    d = {r["column_name"]: r["d"] for r in profile.distinct_counts(df).collect()}
    assert d == {"k": 2, "s": 2}


def test_group_moments_total_row(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), (None, 5.0)], "g string, v double")
    rows = {(r["g"], r["is_total"]): r for r in profile.group_moments(df, "g", "v").collect()}
    assert rows[(None, True)]["n"] == 3 and rows[(None, False)]["n"] == 1
    assert rows[(None, False)]["std"] is None
    assert rows[("x", False)]["low3"] == pytest.approx(2.0 - 3 * 2 ** 0.5)


def test_bins_agree_with_brute_force_on_edges(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    vals = list(rng.normal(0, 3, 400)) + [0.1 * i for i in range(-30, 31)]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    a, b = min(vals), max(vals)
    e = [a + i * (b - a) / 10 for i in range(11)]
    e[-1] = b
    want_left = [sum(1 for v in vals if (e[i] <= v < e[i + 1]) or (i == 9 and v == b)) for i in range(10)]
    got = sorted(profile.histogram(df, ["x"]).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in got] == want_left and [r["lower"] for r in got] == e[:-1]
    r = b - a
    e2 = [a + i * r / 10 for i in range(11)]
    e2[0] = a - 0.001 * r
    want_right = [sum(1 for v in vals if e2[i] < v <= e2[i + 1]) for i in range(10)]
    got2 = sorted(profile.binned_counts(df, ["x"]).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in got2] == want_right
