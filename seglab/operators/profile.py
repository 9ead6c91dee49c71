"""Profiling: shape, missing values, summaries, value counts, distinct counts, bins.

Each report is one wide aggregate (one pass over the table, combined map-side) whose
single result row is turned long with ``unpivot``. A cell is missing when it is null,
or NaN in a floating-point column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.functions.columns import is_float_type, is_missing, is_numeric_type, nan_to_null
from seglab.operators.quantiles import exact_quantiles, unpivot_numeric
from seglab.session import spread


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Int, bigint, double (and other numeric) columns, minus keys and other exclusions."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if is_numeric_type(f.dataType) and f.name not in skip]


def columns_of_type(df: DataFrame, kind: str = "numeric", exclude: Sequence[str] = (),
                    suffix: str | None = None) -> list[str]:
    """Column names by kind: 'numeric', 'text', or any kind ending in ``suffix``."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in skip or (suffix is not None and not f.name.endswith(suffix)):
            continue
        if kind == "numeric" and not is_numeric_type(f.dataType):
            continue
        if kind == "text" and not isinstance(f.dataType, T.StringType):
            continue
        out.append(f.name)
    return out


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows under an explicit order (a top-n, no full sort)."""
    return df.orderBy(*order_by).limit(n)


def profile_report(df: DataFrame, keys: Sequence[str] = (), with_value_counts: bool = True,
                   bins: int = 10) -> dict[str, DataFrame]:
    """The whole profile of a table as named reports (keys are not data columns).

    head, table info, numeric summary, missing values per column and per row, and
    optionally value counts and right-closed binned counts. Each report is a lazy
    DataFrame; the numeric summary runs its quantile passes when requested.
    """
    data_cols = [c for c in df.columns if c not in set(keys)]
    numeric = numeric_columns(df.select(*data_cols))
    reports = {
        "head": head_rows(df, list(keys) or data_cols[:1], 5),
        "table_info": table_info(df.select(*data_cols)),
        "column_nulls": nulls_by_column(df, data_cols),
        "row_nulls": nulls_by_row(df, data_cols),
    }
    if with_value_counts:
        reports["value_counts"] = value_counts_many(df, data_cols)
        reports["binned_counts"] = binned_counts(df, numeric, bins)
    reports["numeric_summary"] = describe(df, numeric)
    return reports


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: name, position, type, non-missing count, row and column counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"c{i}").alias("non_null_count")) for i, f in enumerate(fields)]
    return (one.select(F.explode(F.array(*entries)).alias("e"), F.col("__rows"))
            .select("e.column_name", F.col("e.position").cast("int").alias("position"),
                    "e.data_type", F.col("e.non_null_count").cast("bigint").alias("non_null_count"),
                    F.col("__rows").cast("bigint").alias("row_count"),
                    F.lit(len(fields)).cast("int").alias("column_count")))


def nulls_by_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: num_rows_missing and percent_rows_missing (0 to 100)."""
    fields = [f for f in df.schema.fields if columns is None or f.name in set(columns)]
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("m"))
               for i, f in enumerate(fields)]
    return (one.select(F.explode(F.array(*entries)).alias("e"), F.col("__rows"))
            .select(F.col("e.column_name").alias("column_name"),
                    F.col("e.m").cast("bigint").alias("num_rows_missing"),
                    (F.try_divide(F.col("e.m") * 100.0, F.col("__rows"))).cast("double")
                    .alias("percent_rows_missing")))


def missing_count_expr(df: DataFrame, columns: Sequence[str] | None = None):
    fields = [f for f in df.schema.fields if columns is None or f.name in set(columns)]
    if not fields:
        return F.lit(0)
    return sum((is_missing(f.name, f.dataType).cast("int") for f in fields), F.lit(0))


def nulls_by_row(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distribution of missing cells per row: num_cols_missing, percent_cols_missing, count."""
    ncols = len([f for f in df.schema.fields if columns is None or f.name in set(columns)])
    k = missing_count_expr(df, columns).alias("num_cols_missing")
    return (df.select(k).groupBy("num_cols_missing").count()
            .select(F.col("num_cols_missing").cast("int"),
                    (F.col("num_cols_missing") * 100.0 / F.lit(ncols)).alias("percent_cols_missing"),
                    F.col("count").cast("bigint")))


def null_cell_rate(df: DataFrame) -> DataFrame:
    """row_count, column_count, missing_cells and percent_cells_missing of a whole table."""
    ncols = len(df.columns)
    one = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(missing_count_expr(df)).alias("missing_cells"))
    return one.select(F.col("row_count").cast("bigint"), F.lit(ncols).cast("int").alias("column_count"),
                      F.coalesce(F.col("missing_cells"), F.lit(0)).cast("bigint").alias("missing_cells"),
                      F.try_divide(F.col("missing_cells") * 100.0,
                                   F.col("row_count") * F.lit(ncols)).alias("percent_cells_missing"))


def describe(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
             quantile_names: Sequence[str] = ("q25", "q50", "q75")) -> DataFrame:
    """count, mean, std (sample), min, exact interpolated quartiles and max per column.

    The columns are unpivoted into one long (column_name, value) table; the moments ride
    along in the first pass of ``exact_quantiles``, so the whole report costs two passes
    whatever the number of columns. Null and NaN are skipped; a column with no values
    gets count 0 and nulls. One result row per column reaches the driver.
    """
    columns = list(columns)
    spark = df.sparkSession
    clean = spread(df.select(*[nan_to_null(c, df.schema[c].dataType).cast("double").alias(c) for c in columns]))
    qt = exact_quantiles(unpivot_numeric(clean, columns), ["column_name"], "value", probs,
                         extra_aggs={"mean": F.avg("v"), "std": F.stddev_samp("v"),
                                     "min": F.min("v"), "max": F.max("v")})
    rows = []
    for c in columns:
        n = qt.count((c,))
        ex = qt.extras.get((c,), {})
        qs = [qt.value((c,), i) for i in range(len(probs))]
        rows.append((c, n, ex.get("mean"), ex.get("std") if n >= 2 else None, ex.get("min"), *qs, ex.get("max")))
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType())]
                          + [T.StructField(nm, T.DoubleType()) for nm in ["mean", "std", "min", *quantile_names, "max"]])
    return spark.createDataFrame(rows, schema)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value: (value, count)."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
            .select("value", F.col("count").cast("bigint")))


def value_counts_many(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value counts of several columns at once: (column_name, value as text, count)."""
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = cast.unpivot([], list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(column).distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None,
                    approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-missing values per column (exact, or HyperLogLog++ with ``approx_rsd``).

    The columns are unpivoted to (column_name, value as text) first, so each column gets
    its own group: the exact count is two grouped aggregates instead of one distinct
    aggregate per column, and the sketch mode keeps one sketch per group instead of one
    very wide aggregation buffer. Text of a value is unique per value, so counts match.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in set(columns)]

    def as_text(f):
        if not is_float_type(f.dataType):
            return F.col(f.name).cast("string")
        x = nan_to_null(f.name, f.dataType)
        # -0.0 equals 0.0 as a number, so both get the same text.
        return F.when(x == 0.0, F.lit(0.0)).otherwise(x).cast("string")

    texts = spread(df.select(*[as_text(f).alias(f.name) for f in fields]))
    long = texts.unpivot([], [f.name for f in fields], "column_name", "value").where(F.col("value").isNotNull())
    if approx_rsd is not None:
        counted = long.groupBy("column_name").agg(F.approx_count_distinct("value", approx_rsd).alias("d"))
    else:
        counted = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("d"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    return F.broadcast(names).join(counted, "column_name", "left").select(
        "column_name", F.coalesce(F.col("d"), F.lit(0)).alias("d"))


def _min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    clean = df.select(*[nan_to_null(c, df.schema[c].dataType).cast("double").alias(c)
                        for c in columns])
    row = clean.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def _bin_report(df: DataFrame, columns: Sequence[str], edges: dict[str, list[float]],
                 right_closed: bool) -> DataFrame:
    """Counts per (column, bin) for the given edges, empty bins included.

    The columns are unpivoted once and joined to a small broadcast table of edges. A bin
    is first estimated by arithmetic, then moved by at most one step so that it agrees
    with the comparisons against the exact reported edges. One small expression serves
    every column.
    """
    spark = df.sparkSession
    used = [c for c in columns if c in edges]
    schema = "column_name string, bin int, lower double, upper double, count bigint"
    if not used:
        return spark.createDataFrame([], schema)
    clean = spread(df.select(*[nan_to_null(c, df.schema[c].dataType).cast("double").alias(c) for c in used]))
    long = clean.unpivot([], used, "column_name", "v").where(F.col("v").isNotNull())
    params = F.broadcast(spark.createDataFrame(
        [(c, [float(x) for x in edges[c]], len(edges[c]) - 1) for c in used],
        "column_name string, e array<double>, nb int"))
    j = long.join(params, "column_name")
    e0, en, nb, v = F.col("e")[0], F.element_at("e", -1), F.col("nb"), F.col("v")
    pos = (v - e0) / (en - e0) * nb
    guess = F.least(F.greatest((F.ceil(pos) if right_closed else F.floor(pos) + 1).cast("int"), F.lit(1)), nb)
    lower_edge = F.element_at("e", guess)          # e_(guess-1)
    upper_edge = F.element_at("e", guess + 1)      # e_guess
    if right_closed:
        fixed = (F.when((v <= lower_edge) & (guess > 1), guess - 1)
                 .when((v > upper_edge) & (guess < nb), guess + 1).otherwise(guess))
        inside = (v > e0) & (v <= en)
    else:
        fixed = (F.when((v < lower_edge) & (guess > 1), guess - 1)
                 .when((v >= upper_edge) & (guess < nb), guess + 1).otherwise(guess))
        inside = (v >= e0) & (v <= en)
    counts = j.where(inside).groupBy("column_name", fixed.alias("bin")).count()
    grid = spark.createDataFrame(
        [(c, i, float(edges[c][i - 1]), float(edges[c][i])) for c in used for i in range(1, len(edges[c]))],
        "column_name string, bin int, lower double, upper double")
    return (F.broadcast(grid).join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width, left-closed bins per column (the last bin also holds the maximum).

    Edges e_i = a + i(b - a)/bins from the column's min a and max b; a constant column
    gets edges a - 0.5 .. a + 0.5. Empty bins count 0; a column with no values has no rows.
    """
    mm = _min_max(df, columns)
    edges = {}
    for c in columns:
        a, b = mm[c]
        if a is None:
            continue
        if a == b:
            a, b = a - 0.5, b + 0.5
        edges[c] = [a + i * (b - a) / bins for i in range(bins + 1)]
        edges[c][-1] = b
    return _bin_report(df, columns, edges, right_closed=False)


def binned_counts(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width, right-closed bins per column, the first edge lowered by 0.1% of the range.

    Bin i holds e_(i-1) < v <= e_i. A constant column a gets edges from a - 0.001|a| to
    a + 0.001|a| (plus or minus 0.001 at zero). Empty bins count 0.
    """
    mm = _min_max(df, columns)
    edges = {}
    for c in columns:
        a, b = mm[c]
        if a is None:
            continue
        if a == b:
            lo = a - 0.001 * abs(a) if a != 0 else -0.001
            hi = b + 0.001 * abs(b) if b != 0 else 0.001
            e = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
            e[-1] = hi
        else:
            r = b - a
            e = [a + i * r / bins for i in range(bins + 1)]
            e[0], e[-1] = a - 0.001 * r, b  # the sum may round to less than the maximum
        edges[c] = e
    return _bin_report(df, columns, edges, right_closed=True)


def group_moments(df: DataFrame, group_col: str, value_col: str,
                  total_flag: str = "is_total") -> DataFrame:
    """n, mean, sample std and mean +/- 3 std per group, plus one overall row.

    One ``rollup`` pass; ``grouping`` tells the overall row from a null group.
    """
    v = nan_to_null(value_col, df.schema[value_col].dataType)
    agg = (df.select(F.col(group_col), v.alias("__v")).rollup(group_col)
           .agg(F.grouping(group_col).alias("__g"), F.count("__v").alias("n"),
                F.avg("__v").alias("mean"), F.stddev_samp("__v").alias("std")))
    std = F.when(F.col("n") >= 2, F.col("std"))
    return agg.select(F.col(group_col), (F.col("__g") == 1).alias(total_flag),
                      F.col("n").cast("bigint"), "mean", std.alias("std"),
                      (F.col("mean") - 3 * std).alias("low3"), (F.col("mean") + 3 * std).alias("high3"))


def group_range(df: DataFrame, keys: Sequence[str], value_col: str, prefix: str = "") -> DataFrame:
    """Count, min, max of a value per combination of keys; rows with a null key are dropped."""
    keys = list(keys)
    return (df.dropna(subset=keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.min(value_col).alias(f"min_{prefix}"),
                 F.max(value_col).alias(f"max_{prefix}")))
