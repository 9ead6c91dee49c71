"""Statistics as Spark jobs: correlation, lines, rank correlation, t-tests, densities.

Every test reduces the data to a small table of moments per group in one or two
aggregate passes (median, then moments of distances to it), so a sweep over many
measures and level pairs costs the same two passes. Pairs come from a join of that
small moments table with itself, and p-values from the regularized incomplete beta
function evaluated on the small result table only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.functions.columns import nan_to_null, student_t_p
from seglab.operators.quantiles import BROADCAST_GROUP_LIMIT, exact_quantiles
from seglab.session import fresh_dir

GRID_POINTS = 200
KERNEL_REACH = 40.0


def _clamp_unit(r: Column) -> Column:
    """Clamp rounding noise into [-1, 1]; null stays null (greatest/least skip nulls)."""
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def _d(name: str, df: DataFrame) -> Column:
    return nan_to_null(name, df.schema[name].dataType).cast("double")


def pearson_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for each pair x before y, over rows where both are present.

    One aggregate of co-moments for every pair; r is null when n < 2 or a variance is 0.
    """
    columns = list(columns)
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i + 1:]]
    aggs = []
    for j, (x, y) in enumerate(pairs):
        xv, yv = _d(x, df), _d(y, df)
        aggs += [F.regr_count(yv, xv).alias(f"n{j}"), F.regr_sxy(yv, xv).alias(f"sxy{j}"),
                 F.regr_sxx(yv, xv).alias(f"sxx{j}"), F.regr_syy(yv, xv).alias(f"syy{j}")]
    one = df.agg(*aggs)
    entries = []
    for j, (x, y) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{j}") * F.col(f"syy{j}"))
        r = F.when((F.col(f"n{j}") >= 2) & (denom > 0), F.try_divide(F.col(f"sxy{j}"), denom))
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                F.col(f"n{j}").cast("bigint").alias("n"),
                                _clamp_unit(r).alias("r")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def linear_trends(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Least-squares line target = slope * x + intercept per feature (one pass)."""
    yv = _d(target, df)
    aggs = []
    for j, x in enumerate(features):
        xv = _d(x, df)
        aggs += [F.regr_count(yv, xv).alias(f"n{j}"), F.regr_sxx(yv, xv).alias(f"sxx{j}"),
                 F.regr_sxy(yv, xv).alias(f"sxy{j}"), F.regr_avgx(yv, xv).alias(f"ax{j}"),
                 F.regr_avgy(yv, xv).alias(f"ay{j}")]
    one = df.agg(*aggs)
    entries = []
    for j, x in enumerate(features):
        ok = (F.col(f"n{j}") >= 2) & (F.col(f"sxx{j}") > 0)
        slope = F.when(ok, F.try_divide(F.col(f"sxy{j}"), F.col(f"sxx{j}")))
        entries.append(F.struct(F.lit(x).alias("feature"), F.col(f"n{j}").cast("bigint").alias("n"),
                                slope.alias("slope"),
                                (F.col(f"ay{j}") - slope * F.col(f"ax{j}")).alias("intercept")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def average_ranks(df: DataFrame, value: str, partition: Sequence[str] = (),
                  slices: int | None = None) -> DataFrame:
    """Average rank of each distinct value (ties share the mean rank), per partition.

    The data is first reduced to (value, count). The distinct values are then range
    partitioned into ``slices`` ordered slices (boundaries from Spark's sampling, so the
    slices are balanced); each slice gets its running counts locally, and a small table
    of slice totals supplies the offsets. No task ever holds more than one slice, however
    many distinct values a column has. Returns (partition..., value, rank).
    """
    part = list(partition)
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*part, value).count()
    # saved, since the running counts and the offsets must see the same slices
    path = fresh_dir(spark, "rank_slices")
    counts.repartitionByRange(slices, *part, value).withColumn("__slice", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    totals = ranged.groupBy(*part, "__slice").agg(F.sum("count").alias("__tot"))
    before = (Window.partitionBy(*part).orderBy("__slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__tot").over(before), F.lit(0))).drop("__tot")
    w = (Window.partitionBy(*part, "__slice").orderBy(value)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__cum", F.sum("count").over(w))
    joined = local.join(F.broadcast(offsets), [*part, "__slice"])
    rank = F.col("__off") + F.col("__cum") - (F.col("count") - 1) / 2.0
    return joined.select(*part, value, rank.alias("rank"))


def spearman_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], alpha: float = 0.05) -> DataFrame:
    """Spearman rho, two-sided p, decision and least-squares line for each (x, y) pair.

    Ranks are taken over the rows where both values are present. rho is the Pearson r
    of average ranks; t = rho sqrt((n - 2) / (1 - rho^2)) with n - 2 degrees of
    freedom, and p = 0 when |rho| = 1.
    """
    results = []
    for x, y in pairs:
        both = df.select(_d(x, df).alias("x"), _d(y, df).alias("y")).dropna()
        rx = average_ranks(both, "x").withColumnRenamed("rank", "rx")
        ry = average_ranks(both, "y").withColumnRenamed("rank", "ry")
        ranked = both.join(rx, "x").join(ry, "y")
        agg = ranked.agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_sxy("ry", "rx").alias("rsxy"), F.regr_sxx("ry", "rx").alias("rsxx"),
            F.regr_syy("ry", "rx").alias("rsyy"),
            F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
            F.regr_avgx("y", "x").alias("ax"), F.regr_avgy("y", "x").alias("ay"))
        denom = F.sqrt(F.col("rsxx") * F.col("rsyy"))
        rho = F.when((F.col("n") >= 2) & (denom > 0), F.try_divide(F.col("rsxy"), denom))
        rho = _clamp_unit(rho)
        slope = F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.try_divide(F.col("sxy"), F.col("sxx")))
        results.append(agg.select(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                  F.col("n").cast("bigint").alias("n"), rho.alias("rho"),
                                  slope.alias("slope"),
                                  (F.col("ay") - slope * F.col("ax")).alias("intercept")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    dof = (F.col("n") - 2).cast("double")
    t = F.col("rho") * F.sqrt(F.try_divide(dof, 1 - F.col("rho") * F.col("rho")))
    p = (F.when(F.abs(F.col("rho")) == 1.0, F.lit(0.0))
         .when(F.col("n") > 2, student_t_p(t, dof)))
    return out.select("x", "y", "n", "rho", p.alias("p"), (p <= alpha).alias("reject"),
                      "slope", "intercept")


def levels_long(df: DataFrame, categories: dict[str, Column], measures: Sequence[str]) -> DataFrame:
    """Long table (measure, category, level_sort, level, value) for group tests.

    ``categories`` maps a name to a struct column (sort, label): levels are ordered by
    ``sort`` (numeric or text) and reported as ``label``. Rows with a null level or a
    null value are dropped.
    """
    cat_entries = []
    for name, expr in categories.items():
        sort_type = df.select(expr.getField("sort")).schema.fields[0].dataType
        numeric = not isinstance(sort_type, T.StringType)
        cat_entries.append(F.struct(
            F.lit(name).alias("category"),
            (expr.getField("sort").cast("double") if numeric else F.lit(0.0)).alias("sort_num"),
            (F.lit("") if numeric else expr.getField("sort")).alias("sort_txt"),
            expr.getField("label").cast("string").alias("level")))
    val_entries = [F.struct(F.lit(m).alias("measure"), _d(m, df).alias("value")) for m in measures]
    return (df.select(F.explode(F.array(*cat_entries)).alias("c"), F.array(*val_entries).alias("vs"))
            .select("c.*", F.explode("vs").alias("v")).select(
                "v.measure", "category", "sort_num", "sort_txt", "level", "v.value")
            .where(F.col("level").isNotNull() & F.col("value").isNotNull()))


def pairwise_group_tests(long: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Levene (median-centred) then pooled or Welch t for every pair of levels a < b.

    Input is ``levels_long`` output. Pass 1 finds the exact median of every group;
    pass 2 collects n, mean and variance of the values and of their distances to the
    group median. The pair table is the small moments table (one row per level)
    joined with itself, so its size depends on the number of levels, never on rows.
    """
    spark = long.sparkSession
    gkeys = ["measure", "category", "sort_num", "sort_txt", "level"]
    meds = exact_quantiles(long, gkeys, "value", [0.5])
    schema = T.StructType([T.StructField("measure", T.StringType()), T.StructField("category", T.StringType()),
                           T.StructField("sort_num", T.DoubleType()), T.StructField("sort_txt", T.StringType()),
                           T.StructField("level", T.StringType()), T.StructField("med", T.DoubleType())])
    med_df = spark.createDataFrame([k + (v[1][0],) for k, v in meds.rows.items()], schema)
    if len(meds.rows) <= BROADCAST_GROUP_LIMIT:
        med_df = F.broadcast(med_df)
    with_med = long.join(med_df, gkeys)
    z = F.abs(F.col("value") - F.col("med"))
    mom = with_med.groupBy(*gkeys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"),
        F.avg(z).alias("zmean"), F.var_samp(z).alias("zvar"))
    a, b = mom.alias("a"), mom.alias("b")
    order = ((F.col("a.sort_num") < F.col("b.sort_num"))
             | ((F.col("a.sort_num") == F.col("b.sort_num")) & (F.col("a.sort_txt") < F.col("b.sort_txt"))))
    pairs = a.join(b, (F.col("a.measure") == F.col("b.measure"))
                   & (F.col("a.category") == F.col("b.category")) & order)
    n1, n2 = F.col("a.n").cast("double"), F.col("b.n").cast("double")
    defined = (F.col("a.n") >= 2) & (F.col("b.n") >= 2)
    dof_p = n1 + n2 - 2
    # Levene for two groups: W is the square of the pooled t statistic on the distances.
    zs2 = F.try_divide((n1 - 1) * F.col("a.zvar") + (n2 - 1) * F.col("b.zvar"), dof_p)
    zt = F.try_divide(F.col("a.zmean") - F.col("b.zmean"), F.sqrt(zs2 * (1 / n1 + 1 / n2)))
    lev_w = F.when(defined & (zs2 > 0), zt * zt)
    lev_p = F.when(lev_w.isNotNull(), student_t_p(F.sqrt(lev_w), dof_p))
    equal_var = F.coalesce(lev_p > alpha, F.lit(False))
    s2 = F.try_divide((n1 - 1) * F.col("a.var") + (n2 - 1) * F.col("b.var"), dof_p)
    t_pooled = F.when(s2 > 0, F.try_divide(F.col("a.mean") - F.col("b.mean"),
                                           F.sqrt(s2 * (1 / n1 + 1 / n2))))
    u1, u2 = F.col("a.var") / n1, F.col("b.var") / n2
    t_welch = F.when(u1 + u2 > 0, F.try_divide(F.col("a.mean") - F.col("b.mean"), F.sqrt(u1 + u2)))
    df_welch = F.try_divide((u1 + u2) * (u1 + u2), u1 * u1 / (n1 - 1) + u2 * u2 / (n2 - 1))
    staged = pairs.select(
        F.col("a.measure").alias("measure"), F.col("a.category").alias("category"),
        F.col("a.level").alias("level_a"), F.col("b.level").alias("level_b"),
        F.col("a.n").cast("bigint").alias("n_a"), F.col("b.n").cast("bigint").alias("n_b"),
        F.col("a.mean").alias("mean_a"), F.col("b.mean").alias("mean_b"),
        lev_w.alias("levene_w"), lev_p.alias("levene_p"), equal_var.alias("equal_var"),
        F.when(defined, F.when(equal_var, t_pooled).otherwise(t_welch)).alias("t"),
        F.when(defined, F.when(equal_var, dof_p).otherwise(df_welch)).alias("df0"))
    dfv = F.when(F.col("t").isNotNull(), F.col("df0"))
    p = F.when(F.col("t").isNotNull() & (dfv > 0), student_t_p(F.col("t"), dfv))
    return staged.select("measure", "category", "level_a", "level_b", "n_a", "n_b", "mean_a", "mean_b",
                         "levene_w", "levene_p", "equal_var", "t", dfv.alias("df"), p.alias("p"),
                         (p <= alpha).alias("reject"))


def one_sample_ttest(df: DataFrame, value: str, in_sample: Column, alpha: float = 0.05) -> DataFrame:
    """Test a subgroup's mean against the overall mean (subgroup included), in one pass."""
    v = _d(value, df)
    s = F.when(in_sample, v)
    one = df.agg(F.count(s).alias("n"), F.avg(s).alias("m"), F.var_samp(s).alias("v"),
                 F.avg(v).alias("mu"), F.stddev_samp(v).alias("sd"))
    ok = (F.col("n") >= 2) & (F.col("v") > 0)
    t = F.when(ok, (F.col("m") - F.col("mu")) / F.sqrt(F.col("v") / F.col("n")))
    dof = (F.col("n") - 1).cast("double")
    p = F.when(ok, student_t_p(t, dof))
    return one.select(F.col("n").cast("bigint").alias("n"), F.col("m").alias("sample_mean"),
                      F.sqrt(F.col("v")).alias("sample_std"), F.col("mu").alias("population_mean"),
                      F.col("sd").alias("population_std"), t.alias("t"), dof.alias("df"),
                      p.alias("p"), (p <= alpha).alias("reject"))


def kernel_densities(df: DataFrame, group_col: str, value: str, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per group on a grid, with group means.

    Scott's bandwidth h = sqrt(var) n^(-1/5); ``points`` grid points from min - 3h to
    max + 3h; density(g) = mean of phi((g - x)/h)/h. Values are first reduced to
    (group, value, count). Each distinct value only meets the grid points within
    40 h of it: beyond that phi is exactly 0 in double precision, so the result is
    exact while the work per value stays bounded as the data grows. Groups with fewer
    than 2 values or no variance are skipped.
    """
    v = _d(value, df)
    vals = df.select(F.col(group_col).alias("grp"), v.alias("x")).where(F.col("x").isNotNull())
    counts = vals.groupBy("grp", "x").count()
    stats = counts.groupBy("grp").agg(
        F.sum("count").alias("n"), F.min("x").alias("lo_x"), F.max("x").alias("hi_x"))
    var = (vals.groupBy("grp").agg(F.var_samp("x").alias("var"), F.avg("x").alias("group_mean")))
    stats = stats.join(var, "grp").where((F.col("n") >= 2) & (F.col("var") > 0))
    h = F.sqrt(F.col("var")) * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.select("grp", "n", "group_mean", h.alias("h"), "lo_x", "hi_x").select(
        "*", (F.col("lo_x") - 3 * F.col("h")).alias("g0"), (F.col("hi_x") + 3 * F.col("h")).alias("g1"))
    stats = stats.withColumn("step", (F.col("g1") - F.col("g0")) / (points - 1))
    # One row per group; adaptive execution broadcasts it once its measured size is small.
    joined = counts.join(stats, "grp")
    first = F.greatest(F.lit(0), F.ceil((F.col("x") - KERNEL_REACH * F.col("h") - F.col("g0")) / F.col("step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("x") + KERNEL_REACH * F.col("h") - F.col("g0")) / F.col("step")).cast("int"))
    near = joined.where(first <= last).select("grp", "x", "count", "h", "g0", "g1", "step", "n",
                                               F.explode(F.sequence(first, last)).alias("point"))
    gx = F.when(F.col("point") == points - 1, F.col("g1")).otherwise(F.col("g0") + F.col("point") * F.col("step"))
    u = (gx - F.col("x")) / F.col("h")
    contrib = F.col("count") * F.exp(-0.5 * u * u) / (F.col("h") * math.sqrt(2 * math.pi))
    dens = near.groupBy("grp", "point").agg((F.sum(contrib)).alias("s"))
    grid = stats.select("grp", "n", "group_mean", "g0", "g1", "step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(dens, ["grp", "point"], "left")
    gx2 = F.when(F.col("point") == points - 1, F.col("g1")).otherwise(F.col("g0") + F.col("point") * F.col("step"))
    return out.select("grp", F.col("point").cast("int"), gx2.alias("x"),
                      (F.coalesce(F.col("s"), F.lit(0.0)) / F.col("n")).alias("density"), "group_mean")
