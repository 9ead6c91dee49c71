"""Exact and approximate quantiles that scale to very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, which does not survive billions of rows in one group. ``exact_quantiles``
instead finds the interpolated quantile (position 1 + (n - 1)p of the sorted values,
as pandas and DuckDB's ``quantile_cont`` do) in two light passes:

1. one aggregate per group: the exact count and a ``percentile_approx`` bracket
   [p - d, p + d] around every wanted probability (bounded sketch, map-side combined);
2. one aggregate that keeps only the rows inside a bracket (a few per thousand) and
   a single "below" counter per group, then a running count over the bracket values
   finds the exact order statistics.

A bracket that misses its rank is widened and the pass repeated, up to the whole
range, so the answer is always exact. Only one small row per group and probability
reaches the driver.

In a very large group even a narrow bracket holds many values (a thousandth of a
billion rows is a million). Before ranking, such a bracket is narrowed with exact
counts: its range is cut into equal-width buckets, one map-side combined aggregate
counts the rows per bucket, and only the bucket(s) holding the wanted ranks are kept.
A few rounds bring every bracket under ``NARROW_ABOVE`` rows, so the ranking window
never holds more than that, however large the group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10000
BROADCAST_GROUP_LIMIT = 100_000
# Brackets holding more rows than this are narrowed before their values are ranked.
NARROW_ABOVE = 1_000_000
NARROW_BUCKETS = 1024
NARROW_ROUNDS = 16


@dataclass
class QuantileTable:
    """Quantiles per group: ``rows`` maps a group tuple to (n, [q per probability])."""

    group_cols: list[str]
    probs: list[float]
    rows: dict[tuple, tuple[int, list[float | None]]]
    extras: dict[tuple, dict] = field(default_factory=dict)

    def value(self, group: tuple, prob_index: int) -> float | None:
        entry = self.rows.get(tuple(group))
        return None if entry is None else entry[1][prob_index]

    def count(self, group: tuple) -> int:
        entry = self.rows.get(tuple(group))
        return 0 if entry is None else entry[0]

    def to_df(self, spark, group_types: Sequence[T.DataType] | None = None,
              names: Sequence[str] | None = None) -> DataFrame:
        names = list(names or [f"q{i}" for i in range(len(self.probs))])
        gtypes = list(group_types or [T.StringType()] * len(self.group_cols))
        schema = T.StructType(
            [T.StructField(g, t) for g, t in zip(self.group_cols, gtypes)]
            + [T.StructField("n", T.LongType())]
            + [T.StructField(nm, T.DoubleType()) for nm in names])
        data = [tuple(k) + (v[0],) + tuple(v[1]) for k, v in self.rows.items()]
        return spark.createDataFrame(data, schema)


def _clean_values(long_df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    v = F.col(value_col).cast("double")
    return (long_df.select(*[F.col(g) for g in group_cols], v.alias("v"))
            .where(F.col("v").isNotNull() & ~F.isnan(F.col("v"))))


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY,
                    margin: float = 4.0, extra_aggs: dict | None = None,
                    narrow_above: int = NARROW_ABOVE) -> QuantileTable:
    """Exact interpolated quantiles of ``value_col`` per group; null and NaN skipped.

    ``long_df`` holds one row per value, e.g. the ``unpivot`` of many columns with the
    column name as the group. Groups without values are absent from the result.
    ``extra_aggs`` (name -> aggregate over the clean value column ``v``) ride along in
    the first pass; their values land in ``extras``.
    """
    group_cols, probs = list(group_cols), [float(p) for p in probs]
    base = _clean_values(long_df, group_cols, value_col)
    spark = long_df.sparkSession
    delta = margin / accuracy
    pending = None
    result: dict[tuple, tuple[int, list[float | None]]] = {}
    extras: dict[tuple, dict] = {}
    extra_aggs = dict(extra_aggs or {})
    while True:
        lo_p = [max(0.0, p - delta) for p in probs]
        hi_p = [min(1.0, p + delta) for p in probs]
        stats = base.groupBy(*group_cols).agg(
            F.count("v").alias("n"),
            F.percentile_approx("v", lo_p + hi_p, accuracy).alias("br"),
            *[agg.alias(f"__x_{name}") for name, agg in extra_aggs.items()])
        stats_rows = stats.collect()
        if pending is None:
            extras = {tuple(r[g] for g in group_cols): {name: r[f"__x_{name}"] for name in extra_aggs}
                      for r in stats_rows}
        if pending is not None:
            stats_rows = [r for r in stats_rows if tuple(r[g] for g in group_cols) in pending]
        if not stats_rows:
            break
        found, failed = _bracket_pass(spark, base, group_cols, probs, stats_rows, narrow_above)
        result.update(found)
        if not failed or delta >= 1.0:
            for key in failed:
                raise RuntimeError(f"quantile bracket failed for group {key}")
            break
        pending, delta = failed, min(1.0, delta * 16)
    return QuantileTable(group_cols, probs, result, extras)


def _join_groups(rows: DataFrame, table: DataFrame, group_cols: list[str]) -> DataFrame:
    """Join on the group columns, where null is a group like any other."""
    renamed = table.withColumnsRenamed({g: f"__g_{g}" for g in group_cols})
    same = [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group_cols]
    return rows.join(renamed, same).drop(*(f"__g_{g}" for g in group_cols))


def _narrow(spark, base: DataFrame, group_cols: list[str], schema: T.StructType,
            targets: list[tuple], limit: int) -> list[tuple]:
    """Shrink brackets that may hold more than ``limit`` rows, keeping them exact.

    A target is (group..., n, i, lo, hi, k0, k1, frac). Each round cuts [lo, hi] of every
    wide target into equal-width buckets and counts rows below lo and per bucket, with
    each bucket's smallest and largest value. The new bracket runs from the smallest
    value of the bucket holding rank k0 to the largest of the bucket holding rank k1;
    bucket numbers grow with the value, so no row outside those buckets lies inside it.
    A bracket that misses its ranks is left as it is for the ranking pass to report.
    """
    g = len(group_cols)
    n_i, i_i, lo_i, hi_i, k0_i, k1_i = g, g + 1, g + 2, g + 3, g + 4, g + 5
    targets = [list(t) for t in targets]
    inside = {tuple(t[:g]) + (t[i_i],): t[n_i] for t in targets}
    for _ in range(NARROW_ROUNDS):
        wide = [t for t in targets if inside[tuple(t[:g]) + (t[i_i],)] > limit and t[lo_i] < t[hi_i]]
        if not wide:
            break
        wide_df = spark.createDataFrame([tuple(t) for t in wide], schema)
        if len(wide) <= BROADCAST_GROUP_LIMIT:
            wide_df = F.broadcast(wide_df)
        v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
        bucket = F.when(v < lo, F.lit(-1)).otherwise(
            F.least(F.floor((v - lo) / (hi - lo) * NARROW_BUCKETS), F.lit(NARROW_BUCKETS - 1))).cast("int")
        counts = (_join_groups(base, wide_df, group_cols).where(v <= hi)
                  .groupBy(*group_cols, "i", bucket.alias("b"))
                  .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("vmin"), F.max("v").alias("vmax"))
                  .collect())
        per_target: dict[tuple, list] = {}
        for r in counts:
            per_target.setdefault(tuple(r[c] for c in group_cols) + (r["i"],), []).append(r)
        for t in wide:
            key = tuple(t[:g]) + (t[i_i],)
            rows = sorted(per_target.get(key, []), key=lambda r: r["b"])
            cum = sum(r["c"] for r in rows if r["b"] < 0)
            first, last, kept = None, None, 0
            if cum < t[k0_i]:
                for r in (r for r in rows if r["b"] >= 0):
                    cum += r["c"]
                    if first is None and cum >= t[k0_i]:
                        first = r
                    if first is not None:
                        kept += r["c"]
                    if cum >= t[k1_i]:
                        last = r
                        break
            if first is None or last is None:
                inside[key] = 0
                continue
            t[lo_i], t[hi_i] = float(first["vmin"]), float(last["vmax"])
            inside[key] = kept
    return [tuple(t) for t in targets]


def _bracket_pass(spark, base: DataFrame, group_cols: list[str], probs: list[float],
                  stats_rows, narrow_above: int = NARROW_ABOVE) -> tuple[dict, set]:
    m = len(probs)
    schema = T.StructType(
        [base.schema[g] for g in group_cols]
        + [T.StructField("n", T.LongType()), T.StructField("i", T.IntegerType()),
           T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
           T.StructField("k0", T.LongType()), T.StructField("k1", T.LongType()),
           T.StructField("frac", T.DoubleType())])
    targets = []
    for r in stats_rows:
        n, br = r["n"], r["br"]
        for i, p in enumerate(probs):
            # Zero-based position (n - 1) p, split as pandas and DuckDB do.
            idx = (n - 1) * p
            k0 = int(math.floor(idx)) + 1
            frac = idx - math.floor(idx)
            k1 = k0 if frac == 0 else min(k0 + 1, n)
            targets.append(tuple(r[g] for g in group_cols)
                           + (n, i, float(br[i]), float(br[m + i]), k0, k1, frac))
    targets = _narrow(spark, base, group_cols, schema, targets, narrow_above)
    target_df = spark.createDataFrame(targets, schema)
    if len(targets) <= BROADCAST_GROUP_LIMIT:
        target_df = F.broadcast(target_df)
    tagged = _join_groups(base, target_df, group_cols)
    tagged = (tagged.where(F.col("v") <= F.col("hi"))
              .withColumn("x", F.when(F.col("v") >= F.col("lo"), F.col("v"))))
    keys = group_cols + ["i", "k0", "k1", "frac"]
    counted = tagged.groupBy(*keys, "x").count()
    w = (Window.partitionBy(*group_cols, "i").orderBy(F.col("x").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumn("cum", F.sum("count").over(w))
    picked = ranked.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(F.col("x").isNull(), F.col("cum"))), F.lit(0)).alias("below"),
        F.min(F.when(F.col("x").isNotNull() & (F.col("cum") >= F.col("k0")), F.col("x"))).alias("x0"),
        F.min(F.when(F.col("x").isNotNull() & (F.col("cum") >= F.col("k1")), F.col("x"))).alias("x1"),
    ).collect()
    found: dict[tuple, tuple[int, list[float | None]]] = {}
    n_of = {tuple(r[g] for g in group_cols): r["n"] for r in stats_rows}
    failed: set = set()
    for r in picked:
        key = tuple(r[g] for g in group_cols)
        if r["below"] >= r["k0"] or r["x0"] is None or r["x1"] is None:
            failed.add(key)
            continue
        entry = found.setdefault(key, (n_of[key], [None] * len(probs)))
        x0, x1, frac = r["x0"], r["x1"], r["frac"]
        entry[1][r["i"]] = x0 if frac == 0 or x1 == x0 else x0 + frac * (x1 - x0)
    for key in n_of:
        if key not in failed and (key not in found or any(q is None for q in found[key][1])):
            failed.add(key)
    for key in failed:
        found.pop(key, None)
    return found, failed


def approx_quantiles(long_df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-pass approximate quantiles per group: (group..., n, q0, q1, ...).

    Each q is a value of the group whose rank is within n/accuracy of the wanted rank.
    The sketch is combined map-side, so a group holding a third of the rows costs no
    more than any other.
    """
    group_cols, probs = list(group_cols), [float(p) for p in probs]
    base = _clean_values(long_df, group_cols, value_col)
    agg = base.groupBy(*group_cols).agg(
        F.count("v").alias("n"), F.percentile_approx("v", probs, accuracy).alias("qs"))
    return agg.select(*group_cols, "n",
                      *[F.col("qs")[i].alias(f"q{i}") for i in range(len(probs))])


def unpivot_numeric(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                    name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long (ids..., column_name, value) view of numeric columns, values as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name_col, value_col)
