"""Cleaning: sparse columns and rows, dedupe, fills, Tukey outlier scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.functions.columns import is_missing, nan_to_null
from seglab.operators.profile import describe, missing_count_expr
from seglab.operators.quantiles import exact_quantiles, unpivot_numeric
from seglab.operators.relational import likely_matches


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error rather than silently ignored."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns: {unknown}")
    return df.drop(*columns)


def non_missing_counts(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    fields = [df.schema[c] for c in columns]
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}")
                   for i, f in enumerate(fields)]).first()
    return row["__n"], {f.name: row[f"c{i}"] for i, f in enumerate(fields)}


def drop_sparse_columns(df: DataFrame, prop: float = 0.5, keys: Sequence[str] = ()) -> DataFrame:
    """Keep columns with at least round(prop * rows) non-missing cells (halves to even)."""
    data_cols = [c for c in df.columns if c not in set(keys)]
    n, counts = non_missing_counts(df, data_cols)
    t = round(prop * n)
    return df.select(*[c for c in df.columns if c in set(keys) or counts[c] >= t])


def drop_sparse_rows(df: DataFrame, prop: float = 0.75, keys: Sequence[str] = ()) -> DataFrame:
    """Keep rows with at least round(prop * C) non-missing cells among the C data columns."""
    data_cols = [c for c in df.columns if c not in set(keys)]
    t = round(prop * len(data_cols))
    present = F.lit(len(data_cols)) - missing_count_expr(df, data_cols)
    return df.where(present >= F.lit(t))


def fill_constants(df: DataFrame, values: dict) -> DataFrame:
    """Fill missing cells (null, and NaN in floating-point columns) per column."""
    return df.fillna(values)


@dataclass
class PruneResult:
    df: DataFrame
    kept_columns: list[str]
    dropped_columns: list[str]
    column_threshold: int
    row_threshold: int


def prune_missing(df: DataFrame, column_prop: float = 0.5, row_prop: float = 0.75,
                  keys: Sequence[str] = (), drop: Sequence[str] = ()) -> PruneResult:
    """Drop listed columns, then sparse columns, then sparse rows.

    A column stays with at least round(column_prop * rows) non-missing cells; then a row
    stays with at least round(row_prop * C) non-missing cells among the C kept data
    columns. Rounding takes halves to even. Key columns are kept and not counted.
    """
    if drop:
        df = drop_columns(df, drop)
    keys = list(keys)
    data_cols = [c for c in df.columns if c not in keys]
    n, counts = non_missing_counts(df, data_cols)
    col_t = round(column_prop * n)
    kept = [c for c in data_cols if counts[c] >= col_t]
    row_t = round(row_prop * len(kept))
    pruned = df.select(*keys, *kept) if keys else df.select(*[c for c in df.columns if c in kept])
    present = F.lit(len(kept)) - missing_count_expr(pruned, kept)
    pruned = pruned.where(present >= F.lit(row_t))
    return PruneResult(pruned, kept, [c for c in data_cols if c not in kept], col_t, row_t)


def drop_by_missing_pct(df: DataFrame, max_pct: float = 75.0) -> DataFrame:
    """Drop columns strictly more than ``max_pct`` percent missing (no rounding)."""
    n, counts = non_missing_counts(df, df.columns)
    if n == 0:
        return df
    keep = [c for c in df.columns if 100.0 * (n - counts[c]) / n <= max_pct]
    return df.select(*keep)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any null, or NaN in a floating-point column."""
    cond = missing_count_expr(df) == 0
    return df.where(cond)


def _sort_key(df: DataFrame, column: str, ascending: bool) -> Column:
    """A struct whose natural (ascending) order is the wanted order of ``column``.

    Ascending puts nulls first, as Spark's ``asc`` does; descending puts nulls last and
    NaN before every number, as ``desc`` does. Descending values are reversed without
    overflow: bitwise NOT for integers, days and microseconds, negation otherwise.
    """
    c, t = F.col(column), df.schema[column].dataType
    if ascending:
        return F.struct(c.isNotNull(), c)
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        rev = F.bitwise_not(c.cast("long"))
    elif isinstance(t, T.BooleanType):
        rev = F.bitwise_not(c.cast("int"))
    elif isinstance(t, T.DateType):
        rev = F.bitwise_not(F.unix_date(c).cast("long"))
    elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        rev = F.bitwise_not(F.unix_micros(c.cast("timestamp")))
    elif isinstance(t, (T.FloatType, T.DoubleType)):
        return F.struct(c.isNull(), ~F.isnan(c), -c)
    elif isinstance(t, T.DecimalType):
        rev = -c
    else:
        raise TypeError(f"descending order on {t.simpleString()} is not supported")
    return F.struct(c.isNull(), rev)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str],
                      order_by: Sequence[tuple[str, bool]]) -> DataFrame:
    """Keep the first row per key under ``order_by``, a list of (column, ascending).

    Rows with a key of their own stay where they are; only the others are shuffled. For
    these, one aggregate takes the smallest (sort key, row) struct per key. It is combined
    map-side, so a key holding a third of the rows costs one small buffer per task
    instead of a sort of all its rows in one task. Rows tied on the order are broken by
    their values, so the result does not depend on partitioning. ``df`` is read three
    times, so it should be a saved table.
    """
    repeated = df.groupBy(*keys).count().where("count > 1")
    several = likely_matches(df, repeated, keys)
    sort = F.struct(*[_sort_key(df, c, asc).alias(f"k{i}") for i, (c, asc) in enumerate(order_by)])
    best = F.min(F.struct(sort.alias("__sort"), F.struct(*df.columns).alias("__row")))
    firsts = several.groupBy(*keys).agg(best.alias("__best")).select("__best.__row.*")
    return likely_matches(df, repeated, keys, others=True).unionByName(firsts)


@dataclass
class Fences:
    """Tukey fences per column: (n, q1, q3, lower, upper)."""

    values: dict[str, tuple[int, float, float, float, float]]


def tukey_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> Fences:
    """Exact interpolated quartiles and the fences q1 - k*iqr, q3 + k*iqr per column."""
    qt = exact_quantiles(unpivot_numeric(df, columns), ["column_name"], "value", [0.25, 0.75])
    out = {}
    for c in columns:
        q1, q3 = qt.value((c,), 0), qt.value((c,), 1)
        if q1 is None:
            continue
        iqr = q3 - q1
        out[c] = (qt.count((c,)), q1, q3, q1 - k * iqr, q3 + k * iqr)
    return Fences(out)


def outlier_scores(df: DataFrame, columns: Sequence[str], k: float = 1.5, signed: bool = False,
                   fences: Fences | None = None, suffix: str = "_outlier") -> tuple[DataFrame, list[str]]:
    """Add ``<col>_outlier``: distance beyond the Tukey fence, 0 inside or when missing.

    Above the upper fence the score is x - upper. Below the lower fence it is lower - x
    (a positive magnitude) or, with ``signed``, x - lower (negative). Null and NaN score 0.
    Columns already ending in the suffix are not scored again.
    """
    columns = [c for c in columns if not c.endswith(suffix)]
    fences = fences or tukey_fences(df, columns, k)
    added, exprs = [], []
    for c in columns:
        name = f"{c}{suffix}"
        added.append(name)
        if c not in fences.values:
            exprs.append(F.lit(0.0).alias(name))
            continue
        _, _, _, lower, upper = fences.values[c]
        x = nan_to_null(c, df.schema[c].dataType).cast("double")
        below = (x - F.lit(lower)) if signed else (F.lit(lower) - x)
        exprs.append(F.when(x > F.lit(upper), x - F.lit(upper))
                     .when(x < F.lit(lower), below).otherwise(F.lit(0.0)).alias(name))
    return df.select("*", *exprs), added


def outlier_rows(df: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Rows whose outlier scores sum to more than zero."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in score_columns), F.lit(0.0))
    return df.where(total > 0)


def outlier_summary(df: DataFrame, score_columns: Sequence[str], suffix: str = "_outlier") -> DataFrame:
    """Describe the strictly positive scores per column (count 0 and nulls when none)."""
    positive = df.select(*[F.when(F.col(c) > 0, F.col(c)).alias(c[: -len(suffix)] if c.endswith(suffix) else c)
                           for c in score_columns])
    return describe(positive, positive.columns)
