"""Hard negatives: for an anchor and a row of its class, the best scored rows of other classes.

Inner products are searched by length and coordinate, as in LEMP. Vectors are sorted by length
and cut into buckets. A score that counts needs a least angle between the anchor and the
bucket's vectors, and so a range of values in each coordinate. The anchor's largest coordinates
are its focus: their ranges, looked up in the bucket's sorted coordinate lists, are intersected,
and only what is left is scored.

Each search runs twice: over a slice of the vectors, whose k-th best score is a safe bar for
the whole, and then over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seglab.llm.common import saved
from seglab.session import fresh_dir

#: Anchors searched together: what a broadcast holds is bounded by it.
ANCHORS = 4096
#: Vectors in a bucket, and the anchors whose scores are held at once.
BUCKET, STEP = 4096, 512
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: One in so many vectors takes part in the search for bars.
SLICE = 8
#: Lengths and angles are rounded; ranges are widened by this.
MARGIN = 1e-9
#: Whole numbers are exact in double precision up to here.
EXACT = 2.0**53


def feasible(focus: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of a unit vector's coordinate, given another's and the least cosine between them."""
    at, apart = np.arccos(np.clip(focus, -1, 1)), np.arccos(np.clip(least - MARGIN, -1, 1))
    return np.cos(np.minimum(at + apart, np.pi)) - MARGIN, np.cos(np.maximum(at - apart, 0)) + MARGIN


class _Search:
    """The k best rows for each wish of a block of anchors: same class or another, between two scores."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, wishes: pd.DataFrame, k: int):
        self.vectors, self.ids, self.labels, self.k = vectors, ids, labels, k
        self.size = np.sqrt((vectors**2).sum(axis=1))
        self.unit = vectors / np.maximum(self.size, 1)[:, None]
        self.focus = np.argsort(-np.abs(self.unit), axis=1)[:, :FOCUS]
        self.anchor, self.same = wishes["anchor"].to_numpy(), wishes["same"].to_numpy()
        self.low, self.high = wishes["low"].to_numpy(np.float64).copy(), wishes["high"].to_numpy(np.float64)
        self.first = np.searchsorted(self.anchor, np.arange(len(ids) + 1))
        self.best = [(np.zeros(0), np.zeros(0, np.int64))] * len(wishes)

    def _take(self, a: int, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        for w in range(self.first[a], self.first[a + 1]):
            fits = (scores >= self.low[w]) & (scores <= self.high[w]) & ((labels == self.labels[a]) == self.same[w]) & (ids != self.ids[a])
            if fits.any():
                score, row = (np.concatenate([held, new[fits]]) for held, new in zip(self.best[w], (scores, ids), strict=True))
                if len(score) > 4 * self.k:  # only what reaches the k-th best needs sorting
                    some = score >= np.partition(score, -self.k)[-self.k]
                    score, row = score[some], row[some]
                order = np.lexsort((row, -score))[:self.k]
                self.best[w] = score[order], row[order]
                if len(order) == self.k:
                    self.low[w] = max(self.low[w], score[order[-1]])

    def bucket(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search vectors of similar length."""
        size = np.sqrt((vectors**2).sum(axis=1))
        unit = vectors / np.maximum(size, 1)[:, None]
        wished = np.flatnonzero(np.diff(self.first))
        low = np.minimum.reduceat(self.low, self.first[wished]) if len(wished) else self.low
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.where(low > 0, low / (self.size[wished] * size.max()), np.where(low < 0, -1.0, 0.0))
        live = least <= 1 + MARGIN
        wished, least = wished[live], least[live]
        focus = self.focus[wished]
        below, above = feasible(np.take_along_axis(self.unit[wished], focus, axis=1), least[:, None])
        starts, stops, lists = np.zeros_like(focus), np.zeros_like(focus), {}
        for f in np.unique(focus):
            lists[f] = np.argsort(unit[:, f])
            values, here = unit[lists[f], f], focus == f
            starts[here], stops[here] = np.searchsorted(values, below[here]), np.searchsorted(values, above[here], "right")
        width = stops - starts
        few = width.min(axis=1, initial=len(ids)) < len(ids) // 8
        for i in np.flatnonzero(few):
            f = width[i].argmin()
            rows = lists[focus[i, f]][starts[i, f]:stops[i, f]]
            inside = (unit[rows[:, None], focus[i]] >= below[i]) & (unit[rows[:, None], focus[i]] <= above[i])
            rows = rows[inside.all(axis=1)]
            self._take(wished[i], ids[rows], labels[rows], vectors[rows] @ self.vectors[wished[i]])
        # where the ranges leave most of a bucket, one product of matrices scores it all
        many = wished[~few]
        for at in range(0, len(many), STEP):
            scores = self.vectors[many[at:at + STEP]] @ vectors.T
            for a, row in zip(many[at:at + STEP], scores, strict=True):
                some = np.flatnonzero(row >= self.low[self.first[a]:self.first[a + 1]].min())
                if len(some):
                    self._take(a, ids[some], labels[some], row[some])


def _search(index: DataFrame, anchors: pd.DataFrame, wishes: pd.DataFrame, k: int) -> DataFrame:
    """``wish, id, score, rank`` of the k best rows for each wish."""
    context = index.sparkSession.sparkContext
    held = context.broadcast((np.stack(anchors["vector"].to_numpy()), anchors["id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)))

    def ranked(rows: DataFrame, wishes: pd.DataFrame) -> DataFrame:
        asked = context.broadcast(wishes)

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            search = _Search(*held.value, asked.value, k)
            for batch in batches:
                for at in range(0, len(batch), BUCKET):
                    part = batch.iloc[at:at + BUCKET]
                    search.bucket(part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), np.stack(part["vector"].to_numpy()))
            counts = [len(ids) for _, ids in search.best]
            if sum(counts):
                scores, ids = (np.concatenate(x) for x in zip(*search.best, strict=True))
                yield pd.DataFrame({"wish": np.repeat(np.arange(len(counts)), counts), "id": ids, "score": scores.astype(np.int64)})

        rank = F.row_number().over(Window.partitionBy("wish").orderBy(F.desc("score"), "id"))
        return rows.mapInPandas(look, "wish long, id long, score long").withColumn("rank", rank).where(F.col("rank") <= k)

    bars = ranked(index.where(F.pmod(F.xxhash64("id"), F.lit(SLICE)) == 0), wishes).where(F.col("rank") == k).toPandas()
    bars = bars.set_index("wish")["score"].reindex(range(len(wishes))).to_numpy(np.float64)
    return ranked(index, wishes.assign(low=np.fmax(wishes["low"], bars)))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id`` (long), ``label`` (whole number) and ``vector`` (whole numbers as
    doubles). Scores are inner products, higher ones first, ties by smaller id. An anchor's
    positives are its first other rows of the same label. For each, the first rows of other
    labels follow whose score is at most the positive's and at least ``percent`` of it.

    Rows without id, label or vector take no part, nor do vectors so long (about 2 ** 26) that
    scores would lose digits. Of rows that repeat an id, the smallest label and vector counts.
    Shorter vectors count as if they went on with zeros.
    """
    spark = vectors.sparkSession
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    once = saved(vectors.where("id is not null and label is not null and vector is not null")
                 .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*")
                 .withColumn("length", squared).where(F.col("length") < EXACT / 2), "negatives-vectors")
    width = once.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    index = saved(once.withColumn("vector", F.concat("vector", zeros)).repartitionByRange("length", "id")
                  .sortWithinPartitions(F.desc("length"), "id").drop("length"), "negatives-index")
    anchors = index.where(is_anchor)
    blocks = -(-anchors.count() // ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = fresh_dir(spark, "negatives")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if some.empty:
            continue
        wishes = pd.DataFrame({"anchor": np.arange(len(some)), "same": True, "low": -np.inf, "high": np.inf})
        near = _search(index, some, wishes, positives).toPandas()
        # below zero, no score lies between a part of the positive's and the whole
        near = near[near["score"] >= 0].sort_values(["wish", "rank"], ignore_index=True)
        if near.empty:
            continue
        wishes = pd.DataFrame({"anchor": near["wish"], "same": False, "low": -(-percent * near["score"] // 100), "high": near["score"]})
        pairs = spark.createDataFrame(pd.DataFrame({
            "wish": near.index, "anchor_id": some["id"].to_numpy()[near["wish"]], "positive_id": near["id"], "positive_score": near["score"]}))
        hard = _search(index, some, wishes, negatives).join(F.broadcast(pairs), "wish")  # a few rows for each anchor of the block
        (hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)
