"""Least squares on feature arrays, from one pass that adds up products of features.

The products of all feature pairs are all that a fit needs, and one pass serves several models
that use different features. Features may depend on each other: the equations are solved on
standardized features, and directions without any spread get no weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.operators.arrays import table

#: Spread of a direction, relative to the widest, below which it is rounding noise.
NOISE = 1e-13
#: Tasks that add up the tables of all others.
MERGERS = 16


@dataclass(frozen=True)
class Line:
    """A linear model: an intercept and a weight for each feature."""

    intercept: float
    weights: np.ndarray

    def predict(self, features: Column) -> Column:
        terms = F.zip_with(features, F.lit(self.weights.tolist()), lambda x, w: x * w)
        return F.aggregate(terms, F.lit(self.intercept), lambda total, term: total + term)


def _added(rows: DataFrame, size: int, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``add(x)``, ``size`` numbers, summed over all rows; ``x`` holds the features and the target."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += add(np.column_stack([table(batch["features"]), batch["target"].to_numpy(zero_copy_only=False)])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            for sums in batch["sums"]:
                total += np.frombuffer(sums)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = rows.mapInArrow(add_up, "sums binary").repartition(MERGERS).mapInPandas(merge, "sums binary").toPandas()["sums"]
    return sum((np.frombuffer(p) for p in parts), np.zeros(size))


def _products(rows: DataFrame, shift: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs among 1, the features and the target, less ``shift``."""
    def add(x: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(x)), x - shift])
        return x.T @ x

    return _added(rows, (len(shift) + 1) ** 2, add).reshape(len(shift) + 1, -1)


def fit_lines(rows: DataFrame, features: str, target: str, models: Sequence[Sequence[int]]) -> list[Line]:
    """Least-squares lines of ``target`` on ``features``, one for each list of feature places.

    Rows need all features and the target. Without rows, a line is 0 throughout.
    """
    rows = rows.select(F.col(features).alias("features"), F.col(target).cast("double").alias("target"))
    first = rows.first()
    if first is None:
        return [Line(0.0, np.zeros(len(used))) for used in models]
    # sums about the means keep their digits; the first pass finds the means
    totals = _added(rows, len(first["features"]) + 2, lambda x: np.append(x.sum(axis=0), len(x)))
    means = totals[:-1] / totals[-1]
    sums = _products(rows, means)
    n, centre, sums = sums[0, 0], sums[0, 1:] / sums[0, 0], sums[1:, 1:]
    spread = sums - n * np.outer(centre, centre)
    lines = []
    for used in models:
        used = np.asarray(used, int)
        size = np.sqrt(np.maximum(np.diag(spread)[used], 0))
        size = np.where(size > 0, size, np.inf)
        values, directions = np.linalg.eigh(spread[np.ix_(used, used)] / np.outer(size, size))
        kept = values > NOISE * values.max(initial=0) * len(used)
        directions = directions[:, kept]
        weights = directions @ (directions.T @ (spread[used, -1] / size) / values[kept]) / size
        lines.append(Line(float(means[-1] + centre[-1] - (means[used] + centre[used]) @ weights), weights))
    return lines


def fit_quality(df: DataFrame, group: str, target: str, predictions: Sequence[str]) -> DataFrame:
    """``model, group, n, rmse, r2`` of each prediction column; r2 is null where the target is constant."""
    cells = F.inline(F.array(*[F.struct(F.lit(p).alias("model"), F.col(p).alias("predicted")) for p in predictions]))
    error = F.col(target) - F.col("predicted")
    return (df.select(group, target, cells).groupBy("model", group)
            .agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.sum(error * error).alias("__sse"),
                 (F.var_pop(target) * F.count("*")).alias("__sst"))
            .select("model", group, "n", "rmse", (1 - F.try_divide("__sse", "__sst")).alias("r2")))
