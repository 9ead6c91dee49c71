"""Scaling, bands and column roles, fitted by one small aggregate and applied as a projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.functions.columns import cut_right_closed


@dataclass
class MinMaxModel:
    """Per-column (min, max) learned on fitting rows; applied to any rows."""

    bounds: dict[str, tuple[float | None, float | None]]

    def column(self, name: str, source: Column | None = None) -> Column:
        lo, hi = self.bounds[name]
        x = (source if source is not None else F.col(name)).cast("double")
        if lo is None:
            return F.lit(None).cast("double")
        rng = hi - lo
        return (x - F.lit(lo)) / F.lit(rng) if rng != 0 else F.when(x.isNotNull(), F.lit(0.0))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.bounds})


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> MinMaxModel:
    """Min and max per column over the given rows (nulls skipped)."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return MinMaxModel({c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)})


@dataclass
class StandardModel:
    """Per-column (mean, population std); a zero std is replaced by 1."""

    stats: dict[str, tuple[float | None, float | None]]

    def column(self, name: str, source: Column | None = None) -> Column:
        mean, std = self.stats[name]
        x = (source if source is not None else F.col(name)).cast("double")
        if mean is None:
            return F.lit(None).cast("double")
        return (x - F.lit(mean)) / F.lit(std if std not in (None, 0.0) else 1.0)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column(c) for c in self.stats})


def fit_standard(df: DataFrame, columns: Sequence[str]) -> StandardModel:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return StandardModel({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)})


def cast_discrete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark numeric codes as categories: cast to text, whole-number doubles via bigint.

    A double code 6037.0 becomes '6037', not '6037.0'; a fractional value keeps its
    decimals; null stays null.
    """
    out = {}
    for c in columns:
        x = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            whole = x.isNotNull() & ~F.isnan(x) & (x == F.floor(x))
            out[c] = F.when(whole, x.try_cast("bigint").cast("string")).otherwise(x.cast("string"))
        else:
            out[c] = x.cast("string")
    return df.withColumns(out)


def features_and_target(df: DataFrame, target: str, keys: Sequence[str] = (),
                        exclude: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split a table into (keys + features) and (keys + target).

    ``exclude`` names columns derived from the target that must not stay among the
    features.
    """
    drop = {target, *exclude}
    features = df.select(*[c for c in df.columns if c not in drop])
    return features, df.select(*keys, target)


def sigma_bands(df: DataFrame, column: str, lo: float, hi: float, labels: Sequence[str],
                out_col: str) -> DataFrame:
    """Three right-closed bands on edges lo, mean - sd, mean + sd, hi (sample sd).

    The mean and deviation are learned in one small aggregate; outside lo..hi is null.
    """
    row = df.agg(F.avg(column).alias("m"), F.stddev_samp(column).alias("s")).first()
    if row["m"] is None or row["s"] is None:
        return df.withColumn(out_col, F.lit(None).cast("string"))
    m, s = row["m"], row["s"]
    return df.withColumn(out_col, cut_right_closed(F.col(column), [lo, m - s, m + s, hi], list(labels)))
