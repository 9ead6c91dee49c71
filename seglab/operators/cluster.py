"""k-means segmentation that ends at an exact fixed point.

MLlib's k-means|| (seeded) draws the start, and passes over blocks of points move the centres
until they stand still; Lloyd rounds written as DataFrame aggregates then confirm that no row
changes cluster, so every centre is the mean
of its rows and every row sits at its nearest centre. Each round broadcasts the k
centres inside one projection (distances are built-in expressions) and reduces k rows
of partial sums; nothing but centres reaches the driver. Clusters are numbered by
ascending centre, coordinate by coordinate, so reruns on the same rows agree.

``saved_clusters`` fits once and keeps centres and scaler; later calls on the same rows, and
rows that arrive later, read them.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import count

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seglab.operators import restarts
from seglab.session import default_parallelism
from seglab.sources.files import cached_extract

RELATIVE_TOL = 1e-12
VECTOR = "__features"


@dataclass
class KMeansResult:
    """Rows with their cluster, the ordered centres, their sizes and the inertia."""

    assignments: DataFrame
    features: list[str]
    centres: list[list[float]]
    sizes: list[int]
    inertia: float
    rounds: int = 0
    extra: dict = field(default_factory=dict)

    def centre_table(self, spark) -> DataFrame:
        """One row per cluster: cluster, size and a column per feature."""
        schema = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("size", T.LongType())]
                              + [T.StructField(f, T.DoubleType()) for f in self.features])
        return spark.createDataFrame(
            [(i, self.sizes[i], *[float(v) for v in c]) for i, c in enumerate(self.centres)], schema)

    def elbow_rows(self, k: int) -> list[tuple]:
        return [(k, i, self.sizes[i], [float(v) for v in c], float(self.inertia))
                for i, c in enumerate(self.centres)]


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
                for f, c in zip(features, centre)), F.lit(0.0))


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (d2, cluster) of the nearest centre; ties go to the lower cluster id."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(features, c).alias("d2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)]))


def prepare_features(df: DataFrame, key_cols: Sequence[str], features: Sequence[str],
                     extra_cols: Sequence[str] = ()) -> DataFrame:
    """Rows with every feature present, hash-partitioned and sorted by key, persisted.

    The fixed partitioning and order make MLlib's seeded start repeatable. The features are
    also assembled once into the vector column that MLlib reads.
    """
    spark = df.sparkSession
    cols = list(dict.fromkeys([*key_cols, *features, *extra_cols]))
    data = df.select(*cols)
    for f in features:
        data = data.where(F.col(f).isNotNull() & ~F.isnan(F.col(f)))
    data = (data.repartition(default_parallelism(spark), *key_cols)
            .sortWithinPartitions(*key_cols))
    vectors = VectorAssembler(inputCols=list(features), outputCol=VECTOR).transform(data)
    return vectors.persist(StorageLevel.MEMORY_AND_DISK)


def _round(data: DataFrame, features: list[str], centres: list[list[float]]):
    near = nearest_centre(features, centres)
    rows = (data.select(near.alias("nc"), *features)
            .groupBy(F.col("nc.cluster").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("nc.d2").alias("sse"),
                 *[F.avg(f).alias(f) for f in features]).collect())
    return {r["cluster"]: r for r in rows}


def _farthest_row(data: DataFrame, features: list[str], centres, key_cols: Sequence[str]):
    near = nearest_centre(features, centres)
    row = (data.select(*key_cols, *features, near.getField("d2").alias("__d2"))
           .orderBy(F.col("__d2").desc(), *key_cols).limit(1).first())
    return row["__d2"], [float(row[f]) for f in features]


def _close(a: list[list[float]], b: list[list[float]]) -> bool:
    for ca, cb in zip(a, b):
        for x, y in zip(ca, cb):
            if abs(x - y) > RELATIVE_TOL * max(1.0, abs(x), abs(y)):
                return False
    return True


def lloyd(data: DataFrame, features: list[str], centres: list[list[float]], key_cols: Sequence[str],
          max_rounds: int | None = None, reseed_empty: bool = True):
    """Lloyd rounds from ``centres`` until the centres stop moving, or for ``max_rounds``.

    An empty cluster is re-seeded at the row farthest from its centre (or, without
    ``reseed_empty``, keeps its centre). It is given up where every row lies on a centre.
    Returns (centres, sizes, inertia, rounds).
    """
    k = len(centres)
    centres = [list(map(float, c)) for c in centres]
    for rounds in range(1, max_rounds + 1) if max_rounds else count(1):
        stats = _round(data, features, centres)
        new = [([float(stats[i][f]) for f in features] if i in stats else centres[i]) for i in range(k)]
        empty = [i for i in range(k) if i not in stats]
        if empty and reseed_empty and len(stats) > 0:
            for i in empty:
                distance, new[i] = _farthest_row(data, features, new, key_cols)
                if distance == 0:
                    warnings.warn(f"only {len(stats)} clusters: the rows hold too few distinct points", stacklevel=2)
                    return lloyd(data, features, [new[j] for j in sorted(stats)], key_cols, max_rounds)
            centres = new
            continue
        if _close(new, centres):
            # The assignment did not change, so this round's sizes and errors are final.
            sizes = [int(stats[i]["n"]) if i in stats else 0 for i in range(k)]
            inertia = float(sum(r["sse"] for r in stats.values()))
            return new, sizes, inertia, rounds
        centres = new
    final = _round(data, features, centres)
    sizes = [int(final[i]["n"]) if i in final else 0 for i in range(k)]
    return centres, sizes, float(sum(r["sse"] for r in final.values())), max_rounds


def mllib_start(data: DataFrame, k: int, seed: int) -> np.ndarray:
    """Starting centres from MLlib's k-means|| on the persisted features."""
    model = KMeans(k=k, seed=seed, maxIter=0, featuresCol=VECTOR, initMode="k-means||").fit(data)
    centres = np.array(model.clusterCenters(), float)
    if len(centres) < k:
        warnings.warn(f"only {len(centres)} clusters: the rows hold too few distinct points", stacklevel=3)
    return centres


def settled(data: DataFrame, features: list[str], ks: Sequence[int], seed: int, concurrent_fits: int = 4) -> list[list[list[float]]]:
    """For each k, centres that stand still; all of them move in the same passes over the rows.

    The exact DataFrame rounds that follow usually only confirm the fixed point.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_fits, len(ks)))) as pool:
        starts = list(pool.map(lambda k: mllib_start(data, k, seed), ks))
    if not all(len(start) for start in starts):
        return [start.tolist() for start in starts]
    rows = data.select(F.array(*features).alias("x"), F.lit(1).alias("n"))
    near = restarts.approach(rows, starts)
    points = restarts.packed(rows).persist(StorageLevel.MEMORY_AND_DISK)
    centres = restarts.settle(points, near)
    points.unpersist()
    return [c.tolist() for c in centres]


def kmeans(df: DataFrame, key_cols: Sequence[str], features: Sequence[str], k: int, seed: int = 123,
           extra_cols: Sequence[str] = (), data: DataFrame | None = None,
           cluster_col: str = "cluster", start: list[list[float]] | None = None) -> KMeansResult:
    """Fit k clusters, from ``start`` if given, and assign every row with all features present.

    Returns the rows (keys, features, extra columns, cluster) and the ordered centres.
    Clusters are numbered by ascending centre, coordinate by coordinate.
    """
    features = list(features)
    data = data if data is not None else prepare_features(df, key_cols, features, extra_cols)
    start = start if start is not None else settled(data, features, [k], seed)[0]
    centres, sizes, inertia, rounds = lloyd(data, features, start, key_cols)
    return ordered_result(data, key_cols, features, centres, sizes, inertia, rounds, extra_cols, cluster_col)


def ordered_result(data: DataFrame, key_cols, features, centres, sizes, inertia, rounds,
                   extra_cols=(), cluster_col: str = "cluster") -> KMeansResult:
    order = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
    centres = [centres[i] for i in order]
    sizes = [sizes[i] for i in order]
    near = nearest_centre(features, centres)
    cols = list(dict.fromkeys([*key_cols, *features, *extra_cols]))
    assigned = data.select(*cols, near.getField("cluster").cast("int").alias(cluster_col))
    return KMeansResult(assigned, list(features), centres, sizes, inertia, rounds)


def kmeans_from_centres(df: DataFrame, key_cols: Sequence[str], features: Sequence[str],
                        centres: Sequence[Sequence[float]], max_rounds: int = 300) -> KMeansResult:
    """Deterministic Lloyd k-means from given starting centres.

    An empty cluster keeps its centre; ties go to the lower id; stops when no row
    changes cluster or after ``max_rounds`` rounds. Cluster ids follow the given centres.
    """
    features = list(features)
    data = prepare_features(df, key_cols, features)
    final, sizes, inertia, rounds = lloyd(data, features, [list(c) for c in centres], key_cols,
                                          max_rounds=max_rounds, reseed_empty=False)
    near = nearest_centre(features, final)
    assigned = data.select(*key_cols, *features, near.getField("cluster").cast("int").alias("cluster"))
    return KMeansResult(assigned, features, final, sizes, inertia, rounds)


def assign_to_centres(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower id) and ``distance`` to it.

    Both are null when any feature is null. A map-only projection: no shuffle.
    """
    features = list(features)
    near = nearest_centre(features, centres)
    present = F.lit(True)
    for f in features:
        present = present & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return df.withColumns({"cluster": F.when(present, near.getField("cluster")).cast("int"),
                           "distance": F.when(present, F.sqrt(near.getField("d2")))})


def elbow(df: DataFrame, key_cols: Sequence[str], features: Sequence[str], ks: Sequence[int],
          seed: int = 123, concurrent_fits: int = 4) -> DataFrame:
    """One clustering per k on features persisted once: (k, cluster, size, centre, inertia).

    The centres of all k move in the same passes. Starts and last rounds are independent, so up
    to ``concurrent_fits`` of them run as concurrent Spark jobs over the same persisted rows.
    """
    features = list(features)
    data = prepare_features(df, key_cols, features)

    starts = dict(zip(ks, settled(data, features, ks, seed, concurrent_fits), strict=True))

    def fit(k):
        return kmeans(df, key_cols, features, k, seed, data=data, start=starts[k]).elbow_rows(k)

    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_fits, len(ks)))) as pool:
        results = list(pool.map(fit, ks))
    data.unpersist()
    rows = [r for part in results for r in part]
    schema = "k int, cluster int, size bigint, centre array<double>, inertia double"
    return df.sparkSession.createDataFrame(rows, schema)


MODEL_COLUMNS = ["model", "cluster", "feature", "size", "centre", "shift", "spread", "raw_centre"]


def saved_clusters(df: DataFrame, name: str, key: str, features: Sequence[str], k: int, seed: int = 123,
                   scaling: str = "standard", extra_cols: Sequence[str] = (), root: str | None = None) -> KMeansResult:
    """Clusters of ``df`` on scaled features, from a saved model where one exists.

    ``scaling`` is 'standard' (mean and population deviation), 'range' (minimum and width) or
    'none'. Rows with a missing feature are left out. The model belongs to these very rows:
    their number and a sum of their hashes are part of its name, beside k, seed and scaling, so
    any change leads to a new fit. ``extra['table']`` is the saved model with MODEL_COLUMNS.
    """
    features = list(features)
    raw = [F.col(f).cast("double") for f in features]
    used = df.select(key, *[c.alias(f) for c, f in zip(raw, features)], *extra_cols)
    used = used.where(~F.exists(F.array(*features), lambda x: x.isNull() | F.isnan(x)))
    shift, spread = {"standard": (F.avg, F.stddev_pop), "range": (F.min, lambda c: F.max(c) - F.min(c)),
                     "none": (lambda c: F.lit(0.0), lambda c: F.lit(1.0))}[scaling]
    state = used.agg(F.count("*").alias("rows"), F.sum(F.xxhash64(key, *features).cast("decimal(20,0)")).alias("hashes"),
                     *[f(c).alias(f"{part}{i}") for i, c in enumerate(features) for part, f in (("shift", shift), ("spread", spread))]).first()

    def scaled(by: dict) -> DataFrame:
        return used.select(key, *[((F.col(f) - by[f][0]) / by[f][1]).alias(f) for f in features], *extra_cols)

    def build() -> DataFrame:
        by = {f: (state[f"shift{i}"] or 0.0, state[f"spread{i}"] or 1.0) for i, f in enumerate(features)}
        data = prepare_features(scaled(by), [key], features)
        fit = kmeans(data, [key], features, k, seed, data=data)
        data.unpersist()
        rows = [(name, i, f, size, x, *by[f], x * by[f][1] + by[f][0], fit.inertia)
                for i, (size, centre) in enumerate(zip(fit.sizes, fit.centres)) for f, x in zip(features, centre)]
        return df.sparkSession.createDataFrame(rows, "model string, cluster int, feature string, size bigint, centre double, "
                                                     "shift double, spread double, raw_centre double, inertia double")

    identity = [key, features, k, seed, scaling, state["rows"], state["hashes"]]
    table = cached_extract(df.sparkSession, f"clusters-{name}", identity, build, root)
    found = {(r["cluster"], r["feature"]): r for r in table.collect()}
    clusters = sorted({i for i, _ in found})
    centres = [[found[i, f]["centre"] for f in features] for i in clusters]
    rows = scaled({f: (found[0, f]["shift"], found[0, f]["spread"]) for f in features})
    rows = rows.withColumn("cluster", nearest_centre(features, centres)["cluster"].cast("int"))
    return KMeansResult(rows.select(key, *features, "cluster", *extra_cols), features, centres, [found[i, features[0]]["size"] for i in clusters],
                        found[0, features[0]]["inertia"], extra={"table": table.select(MODEL_COLUMNS)})
