"""k-means from several random starts at once, on weighted points of any length.

Rows are first reduced to distinct points with their number of rows, which shrinks indicator
features a lot. Then all starts improve together: each pass over the points finds every start's
nearest centres and adds up its clusters, until no centre moves. Of many points, a part moves the
centres first, so that fewer passes over all of them follow. A pass sends the Spark driver one
number per task, start, cluster and coordinate, however many points there are.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.operators.arrays import table
from seglab.session import default_parallelism

#: Points whose distances to all centres are held at once.
STEP = 1024
#: Points that one task adds up in each pass, at least.
TASK = 25_000
#: About so many points bring the starting centres near their final places.
FEW = 200_000
#: Centres that move by less, relative to their size, stand still.
TOLERANCE = 1e-13
#: Squared distances that differ by less, relative to the squares they come from, may be equal.
ROUNDING = 1e-13


@dataclass(frozen=True)
class Clusters:
    """Centres in ascending order, in scaled units; sizes in rows; and the sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float


def distinct_points(rows: DataFrame, x: Column) -> DataFrame:
    """Distinct values of ``x``, an array of doubles, with their number of rows in ``n``."""
    return rows.select(x.alias("x")).groupBy("x").agg(F.count("*").alias("n"))


def fit_scaler(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each coordinate over all rows; 1 where that is 0."""
    first = points.select(F.size("x")).first()
    x = [F.get("x", F.lit(i)) for i in range(first[0] if first else 0)]
    if not x:
        return np.zeros(0), np.ones(0)
    mean = points.agg(*[F.sum(F.col("n") * value) / F.sum("n") for value in x]).first()
    apart = [value - F.lit(by) for value, by in zip(x, mean, strict=True)]
    deviation = np.array(points.agg(*[F.sqrt(F.sum(F.col("n") * d * d) / F.sum("n")) for d in apart]).first(), float)
    return np.array(mean, float), np.where(deviation > 0, deviation, 1.0)


def scale(x: Column, shift: np.ndarray, spread: np.ndarray) -> Column:
    centred = F.zip_with(x, F.lit(shift.tolist()), lambda value, by: value - by)
    return F.zip_with(centred, F.lit(spread.tolist()), lambda value, by: value / by)


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre (the first of equal ones) and squared distance, for each point and start."""
    labels, distances = [], []
    for at in range(0, len(x), STEP):
        squares = ((x[at:at + STEP, None, None, :] - centres) ** 2).sum(axis=3)
        labels.append(squares.argmin(axis=2))
        distances.append(squares.min(axis=2))
    return np.concatenate(labels), np.concatenate(distances)


def packed(points: DataFrame) -> DataFrame:
    """The points in blocks of numbers, which pass to numpy as they are.

    Passes are many and short, so each of their tasks gets a fair number of points.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, n = table(batch["x"]), batch["n"].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([v.astype(np.float64).tobytes()], pa.binary()) for v in (x, n)], ["x", "n"])

    tasks = min(points.count() // TASK, 2 * default_parallelism(points.sparkSession))
    return points.select("x", "n").coalesce(max(1, tasks)).mapInArrow(pack, "x binary, n binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points and their rows, ``STEP`` at a time."""
    for batch in batches:
        for x, n in zip(batch["x"], batch["n"], strict=True):
            n = np.frombuffer(n.as_buffer())
            x = np.frombuffer(x.as_buffer()).reshape(len(n), -1)
            for at in range(0, len(n), STEP):
                yield x[at:at + STEP], n[at:at + STEP]


def members(x: np.ndarray, centres: Sequence[np.ndarray]) -> np.ndarray:
    """For each centre of each start, 1 at the points that it is nearest to (the first of equal ones).

    Distances come from products of matrices. Where rounding could decide between two centres,
    they are worked out from the differences.
    """
    every = np.concatenate(centres)
    norms = (every ** 2).sum(axis=1)
    far = np.column_stack([-2 * every, norms]) @ np.column_stack([x, np.ones(len(x))]).T
    doubt = ROUNDING * ((x ** 2).sum(axis=1) + norms.max())
    found, places = np.empty(far.shape), np.cumsum([0, *map(len, centres)])
    for lo, hi in zip(places, places[1:]):
        np.less_equal(far[lo:hi], far[lo:hi].min(axis=0) + doubt, out=found[lo:hi], casting="unsafe")
    if found.sum() != len(centres) * len(x):
        for some, mine in zip(centres, np.split(found, places[1:-1]), strict=True):
            unsure = np.flatnonzero(mine.sum(axis=0) != 1)
            mine[:, unsure] = 0
            mine[nearest(x[unsure], some[None])[0][:, 0] if len(unsure) else [], unsure] = 1
    return found


def _added(points: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``add(x, n)``, a table of ``shape``, summed over all points."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for x, n in _unpacked(batches):
            sums += add(x, n)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    parts = points.mapInArrow(add_up, "sums binary").toPandas()["sums"]  # one table from each of a few tasks
    return sum((np.frombuffer(part) for part in parts), np.zeros(int(np.prod(shape)))).reshape(shape)


def step(points: DataFrame, centres: Sequence[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and rows of every start's clusters, in one pass; a cluster without rows keeps its centre."""
    def add(x: np.ndarray, n: np.ndarray) -> np.ndarray:
        return members(x, centres) @ (np.column_stack([np.ones(len(n)), x]) * n[:, None])

    sums = _added(points, (sum(map(len, centres)), centres[0].shape[1] + 1), add)
    parts = np.split(sums, np.cumsum([len(c) for c in centres])[:-1])
    return [(np.where(part[:, :1] > 0, part[:, 1:] / np.maximum(part[:, :1], 1), old), part[:, 0])
            for part, old in zip(parts, centres, strict=True)]


def still(moved: np.ndarray, centres: np.ndarray) -> bool:
    return np.allclose(moved, centres, rtol=TOLERANCE, atol=TOLERANCE)


def settle(points: DataFrame, centres: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Centres of every start, moved to the means of their clusters until they stand still."""
    centres = list(centres)
    active = list(range(len(centres)))
    while active:
        found = step(points, [centres[s] for s in active])
        moving = [s for s, (moved, _) in zip(active, found, strict=True) if not still(moved, centres[s])]
        for s, (moved, _) in zip(active, found, strict=True):
            centres[s] = moved
        active = moving
    return centres


def approach(points: DataFrame, centres: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Centres that stand still on a part of the points, chosen by hash; passes over all must follow.

    Few points are left to those passes.
    """
    share = points.count() // FEW
    if share < 2:
        return list(centres)
    some = packed(points.where(F.pmod(F.xxhash64("x"), F.lit(share)) == 0)).persist(StorageLevel.MEMORY_AND_DISK)
    near = settle(some, centres)
    some.unpersist()
    return near


def _farthest(points: DataFrame, centres: np.ndarray, n: int) -> np.ndarray:
    """The n points farthest from their centres."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, _ in _unpacked(batches):
            distances = nearest(x, centres[None])[1][:, 0]
            top = np.lexsort([*x.T[::-1], -distances])[:n]
            yield pa.RecordBatch.from_arrays([pa.array(distances[top]), pa.array(x[top].tolist(), pa.list_(pa.float64()))], ["distance", "x"])

    return np.stack(points.mapInArrow(find, "distance double, x array<double>").orderBy(F.desc("distance"), "x").limit(n).toPandas()["x"])


def fit(points: DataFrame, k: int, starts: int, seed: int = 123) -> list[Clusters]:
    """One clustering from each of ``starts`` sets of k random points, each run to a fixed point.

    ``points`` has distinct ``x`` (scaled arrays of doubles) and their rows ``n``. A cluster that
    loses all its rows starts again at the farthest point. With fewer than k distinct points,
    each is a cluster, and a warning says so. The same points and seed give the same result.
    """
    held = points.persist(StorageLevel.MEMORY_AND_DISK)
    drawn = held.orderBy(F.xxhash64(F.lit(seed), "x"), "x").limit(k * starts).toPandas()["x"]
    if drawn.empty:
        return []
    drawn = np.stack(drawn.to_numpy())
    if len(drawn) < k:
        warnings.warn(f"only {len(drawn)} clusters: the rows hold too few distinct points", stacklevel=2)
        k = len(drawn)
    centres = np.stack(approach(held, drawn[np.arange(starts * k) % len(drawn)].reshape(starts, k, -1)))
    blocks = packed(held).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    held.unpersist()
    sizes: dict[int, np.ndarray] = {}
    while len(sizes) < starts:
        active = [s for s in range(starts) if s not in sizes]
        for s, (moved, n) in zip(active, step(blocks, centres[active]), strict=True):
            if (n == 0).any():
                moved[n == 0] = _farthest(blocks, centres[s], int((n == 0).sum()))
            elif still(moved, centres[s]):
                order = np.lexsort(moved.T[::-1])
                moved, sizes[s] = moved[order], n[order].astype(np.int64)
            centres[s] = moved
    inertia = _added(blocks, (starts,), lambda x, n: n @ nearest(x, centres)[1])
    blocks.unpersist()
    return [Clusters(centres[s], sizes[s], float(inertia[s])) for s in range(starts)]


def best(found: Sequence[Clusters]) -> int:
    """Number of the clustering with the lowest inertia, the first of equal ones."""
    return min(range(len(found)), key=lambda s: found[s].inertia)


def assign(rows: DataFrame, key: str, models: dict[str, Clusters]) -> DataFrame:
    """``key`` and, for each model, the nearest centre to the scaled array in the column of its name."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({key: batch[key], **{
                    name: nearest(np.stack(batch[name].to_numpy()), m.centres[None])[0][:, 0] for name, m in models.items()}})

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, *models).mapInPandas(label, ", ".join([f"{key} {kind}", *(f"{name} int" for name in models)]))
