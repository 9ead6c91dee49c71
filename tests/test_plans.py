import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seglab.plans import  parcels as P, shoppers
from seglab.session import fresh_dir
from seglab.sources.files import cached_extract
from seglab.streaming import sales as S


def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def canon(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else float(f"{v:.9g}")
        return v
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_features_properties(spark, request, folder):
    data = request.getfixturevalue(folder)
    cf = P.clean_features(spark, data).toPandas()
    assert cf.id.is_unique
    n = len(cf)
    test = (n + 4) // 5
    assert (cf.split == "test").sum() == test
    assert (cf.split == "validate").sum() == (n - test + 3) // 4
    assert not cf.drop(columns=["state", "county", "tract", "block"]).isna().any().any()
    assert set(cf.fips) <= {"Los Angeles Cnty", "Orange Cnty", "Ventura Cnty"}
    again = P.clean_features(spark, data).select("id", "split").toPandas()
    assert again.sort_values("id").split.tolist() == cf.sort_values("id").split.tolist()


def test_describe_matches_pandas(spark, small_dir):
    got = {r["column_name"]: r for r in P.describe(spark, small_dir).collect()}
    pdf = pd.read_parquet(f"{small_dir}/parcels.parquet")
    for c in ["bathroomcnt", "lotsizesquarefeet", "taxamount", "yearbuilt"]:
        s = pdf[c].astype(float).dropna()
        r = got[c]
        assert r["count"] == len(s)
        assert r["q25"] == pytest.approx(s.quantile(0.25)) and r["q75"] == pytest.approx(s.quantile(0.75))
        assert r["std"] == pytest.approx(s.std()) and r["max"] == s.max()


def test_parcel_outlier_scores_match_pandas(spark, small_dir):
    got = P.parcel_outlier_scores(spark, small_dir).toPandas().set_index("id").sort_index()
    pdf = pd.read_parquet(f"{small_dir}/parcels.parquet").set_index("id").sort_index()
    for c in P.OUTLIER_COLUMNS:
        s = pdf[c].astype(float)
        q1, q3 = s.dropna().quantile(0.25), s.dropna().quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        want = np.where(s > hi, s - hi, np.where(s < lo, lo - s, 0.0))
        assert np.allclose(got[f"{c}_outlier"].to_numpy(), want)


def test_shopper_segments_are_a_fixed_point(spark, small_dir):
    res = shoppers.segments(spark, small_dir)
    rows = res.assignments.toPandas()
    x = rows[shoppers.MEASURES].to_numpy()
    c = np.array(res.centres)
    d = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
    lab = rows.cluster.to_numpy()
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) * (1 + 1e-9) + 1e-12)
    for i in range(5):
        assert np.allclose(x[lab == i].mean(axis=0), c[i])


def test_stream_extract_equals_batch_extract(spark, small_dir):
    base = fresh_dir(spark, "stream-plan-test")
    src = P.sales(spark, small_dir)
    quarter = F.date_trunc("quarter", "recorded_at")
    for i, q in enumerate(sorted(r[0] for r in src.select(quarter).distinct().collect())):
        src.where(quarter == F.lit(q)).coalesce(1).write.parquet(f"{base}/src/q{i:03d}")
    out = S.stream_extract(spark, small_dir, f"{base}/src/*", f"{base}/tables", f"{base}/ck", max_files=1)
    want = P.enriched_single_family_sales(spark, small_dir)
    assert canon(out.collect()) == canon(want.select(*out.columns).collect())


def rank_window(values, v):
    s = np.sort(values)
    return np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")


def test_approx_queries_within_their_bounds(spark, small_dir):
    pdf = pd.read_parquet(f"{small_dir}/parcels.parquet")
    exact = {r["column_name"]: r["distinct_count"] for r in P.distinct_counts(spark, small_dir).collect()}
    for r in P.approx_distinct_counts(spark, small_dir).collect():
        assert abs(r["approx_distinct"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]
    for c in ["taxamount", "bathroomcnt"]:
        s = pdf[c].astype(float)
        assert exact[c] == s.dropna().nunique()
    for r in P.approx_parcel_quartiles(spark, small_dir).collect():
        vals = pdf[r["column_name"]].astype(float).dropna().to_numpy()
        assert r["n"] == len(vals)
        for j, q in enumerate([r["q1"], r["q2"], r["q3"]], start=1):
            lo, hi = rank_window(vals, q)
            target = j * len(vals) / 4
            assert q in vals and lo - 0.001 * len(vals) - 1 <= target <= hi + 0.001 * len(vals) + 1
    for r in P.approx_outlier_screen(spark, small_dir).collect():
        vals = pdf[r["column_name"]].astype(float).dropna().to_numpy()
        assert r["n_high"] == int((vals > r["upper"]).sum()) and r["n_low"] == int((vals < r["lower"]).sum())


def test_approx_zip_medians_within_rank_bound(spark, small_dir):
    ext = P.enriched_located_sales(spark, small_dir).select("regionidzip", "logerror").toPandas()
    for r in P.approx_zip_error_medians(spark, small_dir).collect():
        g = ext[ext.regionidzip.isna()] if r["regionidzip"] is None else ext[ext.regionidzip == r["regionidzip"]]
        vals = g.logerror.to_numpy()
        assert r["n"] == len(vals)
        lo, hi = rank_window(vals, r["median_logerror"])
        slack = max(1, 0.01 * len(vals))
        assert lo - slack <= len(vals) / 2 <= hi + slack


def _betainc(a, b, x):
    """Regularized incomplete beta by Lentz's continued fraction (independent check)."""
    if x <= 0 or x >= 1:
        return 0.0 if x <= 0 else 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)) / a
    f, c, d = 1.0, 1.0, 0.0
    for i in range(400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + num / (c if abs(c) > 1e-300 else 1e-300)
        f *= c * d
        if abs(1.0 - c * d) < 1e-15:
            break
    return front * (f - 1.0)


def _t_p(t, df):
    return _betainc(df / 2, 0.5, df / (df + t * t))


def test_shopper_level_tests_match_brute_force(spark, small_dir):
    got = {(r["category"], r["level_a"], r["level_b"]): r for r in
           shoppers.level_tests(spark, small_dir).collect()}
    pdf = pd.read_parquet(f"{small_dir}/mall_shoppers.parquet")
    g = pdf.gender.str.strip().str.lower()
    pdf["g"] = g.where(g.isin(["female", "male"]))
    cats = {"gender": pdf.g,
            "age_bin": pd.cut(pdf.age, [0, 33, 40, 80], labels=["(0, 33]", "(33, 40]", "(40, 80]"]).astype(object),
            "income_bin": pd.cut(pdf.annual_income, [0, 40, 66, 140],
                                 labels=["(0, 40]", "(40, 66]", "(66, 140]"]).astype(object)}
    checked = 0
    for cat, lv in cats.items():
        levels = [x for x in ["female", "male", "(0, 33]", "(33, 40]", "(40, 80]", "(0, 40]", "(40, 66]", "(66, 140]"]
                  if x in set(lv.dropna())]
        for i, a in enumerate(levels):
            for b in levels[i + 1:]:
                xa = pdf.spending_score[lv == a].astype(float).to_numpy()
                xb = pdf.spending_score[lv == b].astype(float).to_numpy()
                r = got[(cat, a, b)]
                assert (r["n_a"], r["n_b"]) == (len(xa), len(xb))
                if len(xa) < 2 or len(xb) < 2:
                    assert r["t"] is None
                    continue
                za, zb = np.abs(xa - np.median(xa)), np.abs(xb - np.median(xb))
                n1, n2 = len(xa), len(xb)
                sp = ((n1 - 1) * za.var(ddof=1) + (n2 - 1) * zb.var(ddof=1)) / (n1 + n2 - 2)
                w = ((za.mean() - zb.mean()) / math.sqrt(sp * (1 / n1 + 1 / n2))) ** 2
                assert r["levene_w"] == pytest.approx(w, rel=1e-9)
                lp = _t_p(math.sqrt(w), n1 + n2 - 2)
                assert r["levene_p"] == pytest.approx(lp, abs=1e-9)
                if lp > 0.05:
                    s2 = ((n1 - 1) * xa.var(ddof=1) + (n2 - 1) * xb.var(ddof=1)) / (n1 + n2 - 2)
                    t, dof = (xa.mean() - xb.mean()) / math.sqrt(s2 * (1 / n1 + 1 / n2)), n1 + n2 - 2
                else:
                    u1, u2 = xa.var(ddof=1) / n1, xb.var(ddof=1) / n2
                    t = (xa.mean() - xb.mean()) / math.sqrt(u1 + u2)
                    dof = (u1 + u2) ** 2 / (u1 ** 2 / (n1 - 1) + u2 ** 2 / (n2 - 1))
                assert r["t"] == pytest.approx(t, rel=1e-9) and r["df"] == pytest.approx(dof, rel=1e-9)
                assert r["p"] == pytest.approx(_t_p(t, dof), abs=1e-9)
                assert r["reject"] == (r["p"] <= 0.05)
                checked += 1
    assert checked >= 5


def test_shopper_rank_correlations_match_brute_force(spark, small_dir):
    pdf = pd.read_parquet(f"{small_dir}/mall_shoppers.parquet")
    for r in shoppers.rank_correlations(spark, small_dir).collect():
        both = pdf[[r["x"], r["y"]]].dropna().astype(float)
        n = len(both)
        rho = np.corrcoef(both[r["x"]].rank(), both[r["y"]].rank())[0, 1]
        assert r["n"] == n and r["rho"] == pytest.approx(rho, rel=1e-9)
        t = rho * math.sqrt((n - 2) / (1 - rho * rho))
        assert r["p"] == pytest.approx(_t_p(t, n - 2), abs=1e-9)
        slope, intercept = np.polyfit(both[r["x"]], both[r["y"]], 1)
        assert r["slope"] == pytest.approx(slope, rel=1e-7) and r["intercept"] == pytest.approx(intercept, rel=1e-7)


def test_condo_ttest_matches_brute_force(spark, small_dir):
    cf = P.clean_features(spark, small_dir).select("logerror", "propertylandusedesc").toPandas()
    r = P.condo_vs_all_ttest(spark, small_dir).first()
    x = cf.logerror[cf.propertylandusedesc == "Condo Unit"].to_numpy()
    mu = cf.logerror.mean()
    assert r["n"] == len(x) and r["population_mean"] == pytest.approx(mu)
    if len(x) >= 2 and x.var(ddof=1) > 0:
        t = (x.mean() - mu) / math.sqrt(x.var(ddof=1) / len(x))
        assert r["t"] == pytest.approx(t, rel=1e-9)
        assert r["p"] == pytest.approx(_t_p(t, len(x) - 1), abs=1e-9)


def test_parcel_correlations_and_lines_match_numpy(spark, small_dir):
    cf = P.clean_features(spark, small_dir).toPandas()
    cols = P.CONTINUOUS + ["logerror"]
    got = {(r["x"], r["y"]): r for r in P.correlations(spark, small_dir).collect()}
    assert len(got) == len(cols) * (len(cols) - 1) // 2
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            r = got[(a, b)]
            xa, xb = cf[a].astype(float), cf[b].astype(float)
            if xa.std() == 0 or xb.std() == 0:
                assert r["r"] is None
            else:
                assert r["r"] == pytest.approx(np.corrcoef(xa, xb)[0, 1], rel=1e-9, abs=1e-12)
    for r in P.trend_lines(spark, small_dir).collect():
        x = cf[r["feature"]].astype(float)
        if x.std() == 0:
            assert r["slope"] is None
            continue
        slope, intercept = np.polyfit(x, cf.logerror, 1)
        assert r["slope"] == pytest.approx(slope, rel=1e-7) and r["intercept"] == pytest.approx(intercept, rel=1e-7)


def test_parcel_densities_match_numpy(spark, small_dir):
    cf = P.clean_features(spark, small_dir).select("fips", "logerror").toPandas()
    got = P.group_densities(spark, small_dir).toPandas()
    groups = {"all": cf.logerror.to_numpy(), **{k: g.logerror.to_numpy() for k, g in cf.groupby("fips")}}
    for name, x in groups.items():
        rows = got[got.grp == name].sort_values("point")
        if len(x) < 2 or x.var(ddof=1) == 0:
            assert rows.empty
            continue
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert np.allclose(rows.x.to_numpy(), grid, rtol=1e-12)
        assert np.allclose(rows.density.to_numpy(), dens, rtol=1e-9, atol=1e-300)
        assert rows.group_mean.iloc[0] == pytest.approx(x.mean())


def write_sales(spark, folder, sold):
    spark.createDataFrame(sold, "parcelid long, logerror double, transactiondate date").withColumn(
        "recorded_at", F.lit(None).cast("timestamp_ntz")).write.mode("overwrite").parquet(f"{folder}/parcel_sales.parquet")


def three_parcels(spark, small_dir):
    """A folder of tables with parcels 1 to 3: the second is a condo, the third has no latitude."""
    folder = fresh_dir(spark, "hand-made")
    real = spark.read.parquet(f"{small_dir}/parcels.parquet")
    cells = {"id": "id", "parcelid": "id", "latitude": "if(id = 3, null, 1.0)", "longitude": "1.0",
             "propertylandusetypeid": "if(id = 2, 266, 261)", "heatingorsystemtypeid": "id"}
    spark.range(1, 4).select(*[F.expr(cells.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in real.schema]
                             ).write.parquet(f"{folder}/parcels.parquet")
    for name in ("aircon", "arch_style", "building_class", "heating", "land_use", "story", "construction"):
        spark.read.parquet(f"{small_dir}/{name}_types.parquet").write.parquet(f"{folder}/{name}_types.parquet")
    return folder


def test_wide_extracts_on_hand_made_sales(spark, small_dir):
    """Three parcels; latest dates per error value decide which rows the extracts hold."""
    folder = three_parcels(spark, small_dir)
    day = dt.date
    sold = [(1, 0.5, day(2017, 3, 1)), (1, 0.5, day(2017, 8, 1)), (1, 0.7, day(2018, 1, 2)), (1, 0.7, day(2017, 2, 1)),
            (2, 0.1, day(2017, 12, 31)), (3, 0.2, day(2017, 1, 1)), (3, 0.3, day(2016, 12, 31)), (9, 0.4, day(2017, 5, 5))]
    write_sales(spark, folder, sold)

    def rows(df):
        return {(r.id, r.logerror, r.transactiondate, r.propertylandusedesc) for r in df.collect()}

    home, condo = "Single Family Home", "Condo Unit"
    described = P.parcel_lookup_join(spark, folder)
    assert {(r.id, r.propertylandusedesc) for r in described.collect()} == {(1, home), (2, condo), (3, home)}
    assert P.single_family_sales_2017(spark, folder).count() == 4  # parcel 1 three times in 2017, parcel 3 once
    assert rows(P.enriched_single_family_sales(spark, folder)) == {
        (1, 0.5, day(2017, 8, 1), home), (3, 0.2, day(2017, 1, 1), home)}
    assert rows(P.enriched_located_sales(spark, folder)) == {
        (1, 0.5, day(2017, 8, 1), home), (2, 0.1, day(2017, 12, 31), condo)}
    audit = {(r.parcelid, r.logerror): tuple(r)[2:] for r in P.located_sales_audit(spark, folder).collect()}
    assert audit == {
        (1, 0.5): (day(2017, 8, 1), 2, 1, "extracted"), (1, 0.7): (day(2018, 1, 2), 2, 0, "other year"),
        (2, 0.1): (day(2017, 12, 31), 1, 1, "extracted"), (3, 0.2): (day(2017, 1, 1), 1, 0, "no coordinates"),
        (3, 0.3): (day(2016, 12, 31), 1, 0, "other year"), (9, 0.4): (day(2017, 5, 5), 1, 0, "no parcel")}


def test_refresh_replaces_the_saved_extract(spark, small_dir):
    """Sales made up so that one key each is kept, redated, removed and added."""
    folder, day = three_parcels(spark, small_dir), dt.date
    before = [(1, 0.1, day(2017, 1, 1)), (1, 0.2, day(2017, 1, 1)), (1, 0.3, day(2017, 1, 1))]
    write_sales(spark, folder, before)
    assert P.enriched_single_family_sales(spark, folder).count() == 3
    write_sales(spark, folder, [*before, (1, 0.2, day(2017, 5, 1)), (1, 0.3, day(2018, 1, 1)), (3, 0.4, day(2017, 6, 1))])
    assert P.enriched_single_family_sales(spark, folder).count() == 3  # the saved copy, until a refresh
    changes = {tuple(r) for r in P.refresh_single_family(spark, folder).collect()}
    assert changes == {(1, 0.2, "redated", day(2017, 1, 1), day(2017, 5, 1)), (1, 0.3, "removed", day(2017, 1, 1), None),
                       (3, 0.4, "added", None, day(2017, 6, 1))}
    found = {(r.id, r.logerror): r.transactiondate for r in P.enriched_single_family_sales(spark, folder).collect()}
    assert found == {(1, 0.1): day(2017, 1, 1), (1, 0.2): day(2017, 5, 1), (3, 0.4): day(2017, 6, 1)}
    assert P.refresh_single_family(spark, folder).count() == 0


def test_failed_refresh_keeps_the_old_copy(spark):
    root = fresh_dir(spark, "failed-refresh")
    cached_extract(spark, "x", [1], lambda: spark.range(3), root)
    with pytest.raises(Exception, match="no luck"):
        cached_extract(spark, "x", [1], lambda: spark.range(9).select(F.raise_error(F.lit("no luck")).cast("long").alias("id")), root, refresh=True)
    assert cached_extract(spark, "x", [1], lambda: spark.range(9), root).count() == 3


def test_audit_accounts_for_both_tables(spark, odd_dir):
    audit = P.located_sales_audit(spark, odd_dir).toPandas()
    assert not audit.duplicated(["parcelid", "logerror"]).any()
    assert audit.source_rows.sum() == P.sales(spark, odd_dir).count()
    assert audit.extract_rows.sum() == P.enriched_located_sales(spark, odd_dir).count()
    assert ((audit.extract_rows > 0) == (audit.outcome == "extracted")).all()


def test_fitted_values_lie_on_the_trend_lines(spark, small_dir):
    rows = P.clean_features(spark, small_dir).toPandas().set_index("id")
    for feature, part in P.trend_fitted(spark, small_dir).toPandas().set_index("id").groupby("feature"):
        x = rows[feature].astype(float)
        assert part.x.sort_index().equals(x.sort_index().rename("x"))
        if x.std() > 0:
            assert np.allclose(part.fitted, np.polyval(np.polyfit(x, rows.logerror, 1), part.x), atol=1e-6)
            assert part.fitted.mean() == pytest.approx(part.logerror.mean())
        else:
            assert part.fitted.isna().all()


def test_columns_without_values_and_empty_extracts_get_rows(spark, small_dir):
    folder = three_parcels(spark, small_dir)  # eleven columns without any value
    for job in (P.quartiles, P.approx_parcel_quartiles, P.approx_outlier_screen):
        rows = job(spark, folder).collect()
        assert sorted(r.column_name for r in rows) == sorted(P.OUTLIER_COLUMNS) and {(r.n, r.q1) for r in rows} == {(0, None)}
    write_sales(spark, folder, [])
    preview = P.extract_preview(spark, folder).collect()
    assert [r.column_name for r in preview] == P.enriched_schema(spark, folder).names and {r.row_1 for r in preview} == {None}
