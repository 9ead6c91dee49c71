"""Exact top-k inner-product search with a uniform score threshold, in three phases.

First every task gathers short local score lists from a slice of the vectors; the k-th best
score seen for a query is a cutoff that its final list can't fall below. The cutoffs are
broadcast, and every task then collects all entries that reach them, by fast approximate
scores with a safe margin. Last, these entries' exact scores are resolved and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seglab.llm.common import saved

#: Queries handled together: what a broadcast holds is bounded by it.
QUERY_BLOCK = 8192
#: One in so many vectors takes part in the first phase.
SLICE = 8
STEP = 4096


def usable(vector: Column) -> Column:
    """Whether a vector exists and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= bar)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.array([sum(int(a) * int(b) for a, b in zip(query, v, strict=True)) for v in vectors], object)


def _search_block(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    spark = vectors.sparkSession
    ids = queries["vec_id"].to_numpy(np.int64)
    matrix = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    shared = spark.sparkContext.broadcast((ids, matrix))

    def entries(batches: Iterator[pd.DataFrame], cutoffs=None) -> Iterator[pd.DataFrame]:
        ids, matrix = shared.value
        bars = cutoffs.value if cutoffs else np.full(len(ids), -np.inf)
        size_q = np.abs(matrix).sum(axis=1)
        for whole in batches:
            for at in range(0, len(whole), STEP):
                batch = whole.iloc[at:at + STEP]
                rows = batch["vec_id"].to_numpy(np.int64)
                held = np.stack(batch["vector"].to_numpy()).astype(np.float64)
                scores = matrix @ held.T
                # sums below 2 ** 53 are exact whole numbers; beyond, rounding needs a margin
                margin = 1e-12 * size_q * np.abs(held).max() if size_q.max() * np.abs(held).max() >= 2**53 else 0 * size_q
                out = []
                for q in np.flatnonzero((scores >= (bars - margin)[:, None]).any(axis=1)):
                    near = np.flatnonzero((scores[q] >= bars[q] - margin[q]) & (rows != ids[q]))
                    exact = scores[q, near].astype(np.int64) if not margin[q] else _exact(matrix[q], held[near])
                    best = _best(exact, rows[near], k)
                    out += [(ids[q], rows[near[i]], int(exact[i])) for i in best]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    schema = "query_id long, vec_id long, score long"
    top = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    sampled = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(SLICE)) == 0).mapInPandas(entries, schema)
    floor = (sampled.withColumn("rank", top).where(F.col("rank") == k)
             .select("query_id", "score").toPandas().set_index("query_id")["score"])
    cutoffs = spark.sparkContext.broadcast(floor.reindex(ids).to_numpy(np.float64, na_value=-np.inf))
    return (vectors.mapInPandas(lambda batches: entries(batches, cutoffs), schema)
            .withColumn("rank", top).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest inner products for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` holds ``vec_id`` (long) and ``vector`` (whole numbers as doubles); all of
    one length. Rows marked by ``is_query`` are the queries, and every row with another id
    is a candidate. Ties go to the smaller id. Fewer than k candidates are all returned. Of
    rows that repeat an id, the smallest vector counts. Rows without an id take no part.
    """
    spark = vectors.sparkSession
    once = saved(vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")), "search-vectors")
    queries = once.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = [spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if len(part):
            found.append(saved(_search_block(once, part, k), "search-results"))
    return reduce(DataFrame.union, found)
