"""Near-duplicate documents by min-max hashing.

Each permutation of a document's word shingles gives two signature values, the smallest
and the largest, so half as many hash evaluations fill the bands. Texts that share a band
become candidates; every link is then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import saved
from seglab.llm.components import connected_components

ROWS, BANDS = 4, 24
#: Two signature values each; odd multipliers permute the 64-bit hashes.
_draw = np.random.default_rng(11)
FACTORS = _draw.integers(0, 2**62, ROWS * BANDS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SALTS = _draw.integers(0, 2**63, ROWS * BANDS // 2, dtype=np.uint64)
BYTE_CODES = _draw.integers(0, 2**63, 256, dtype=np.uint64)
#: Base of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
PIECE_BYTES = 1 << 20
#: Sets compared in one task: blocks of a cluster hold at least and at most so many.
BLOCK_MIN, BLOCK_MAX, BLOCKS = 64, 2048, 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB) ^ x >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: A-Z in lower case, parted by blanks, tabs and line ends."""
    hashes, rest = [], text.encode("utf-8", "surrogatepass")
    at = 0
    while at < len(rest):
        end = len(rest)
        if end - at > PIECE_BYTES:  # cut long texts between words
            cuts = np.flatnonzero(SPACE[np.frombuffer(rest, np.uint8, PIECE_BYTES, at)])
            if len(cuts):
                end = at + int(cuts[-1]) + 1
        data = LOWER[np.frombuffer(rest, np.uint8, end - at, at)]
        at = end
        word = np.concatenate([[False], ~SPACE[data], [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        start, stop = edges[::2], edges[1::2]
        if len(start):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * _powers(BASE, len(data)))])
            hashes.append(_mix((sums[stop] - sums[start]) * _powers(INVERSE, len(data) + 1)[start]))
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = _mix(total * np.uint64(BASE) + words[i:len(words) - width + 1 + i])
    return np.unique(total)


def set_key(shingles: np.ndarray) -> bytes:
    """16 bytes that equal sets share."""
    return b"".join(int(_mix(shingles + np.uint64(salt)).sum(dtype=np.uint64)).to_bytes(8, "big") for salt in (1, 2))


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of ROWS signature values; the values are minima and maxima in turn."""
    low, high = np.empty((2, len(FACTORS)), np.uint64)
    for i, (factor, salt) in enumerate(zip(FACTORS, SALTS, strict=True)):
        order = (shingles ^ salt) * factor
        low[i], high[i] = order.min(), order.max()
    values = np.stack([low, high], axis=1).reshape(BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        total = _mix(total * np.uint64(BASE) + values[:, i])
    return total.view(np.int64)


def _links_between(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join up all similar sets, numbered left then right; no more than it takes.

    Without ``right``, compares the left sets with each other.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column) > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    n_left = len(left)
    common = np.zeros((n_left, len(sets) - n_left if right else n_left), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(shared.sum()), 4096):  # a slice of the shingles at a time
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has[:n_left] @ (has[n_left:] if right else has).T
    sizes_right = sizes[n_left:] if right else sizes
    union = sizes[:n_left, None] + sizes_right - common
    similar = 100 * common.astype(np.int64) >= percent * union.astype(np.int64)
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in np.argwhere(similar):
        b += n_left if right else 0
        if (ra := find(a)) != (rb := find(b)):
            root[max(ra, rb)] = min(ra, rb)
            yield int(a), int(b)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text).

    Texts are linked if 100 * shared shingles >= ``percent`` * all shingles of both. A
    component is everything reachable over links; its smallest id names it and is kept.
    Null texts and texts without words have no shingles and stay alone. Rows that repeat an
    id count as one document. Equal sets are compared once, as one class.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_set(text, width)
                full = len(shingles) > 0
                rows.append((doc_id, len(shingles), set_key(shingles) if full else None,
                             band_hashes(shingles) if full else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "key", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    named = docs.where("doc_id is not null").select("doc_id", "text")
    signed = saved(named.mapInPandas(sign, f"doc_id {kind}, n_shingles long, key binary, bands array<long>"),
                   "neardup-signatures")
    classes = signed.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"),
                                                                 F.first("bands").alias("bands"))
    buckets = classes.select("key", F.explode("bands").alias("band"))
    lowest = buckets.groupBy("band").agg(F.min("key").alias("a"), F.count("*").alias("n")).where("n > 1")
    clusters = saved(connected_components(buckets.join(lowest, "band").select("a", F.col("key").alias("b"))),
                     "neardup-clusters")

    sized = clusters.join(clusters.groupBy("component").agg(F.count("*").alias("n")), "component")
    block = F.least(F.greatest(F.ceil(F.col("n") / BLOCKS), F.lit(BLOCK_MIN)), F.lit(BLOCK_MAX))
    blocks = F.ceil(F.col("n") / block).cast("int")
    members = (sized.select("component", F.col("node").alias("key"), blocks.alias("blocks"))
               .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
               .join(classes.select("key", "doc_id"), "key"))

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shingles"] = [shingle_set(t, width).tobytes() for t in batch.pop("text")]
            batch["own"] = [set_key(np.frombuffer(s, np.uint64)) for s in batch["shingles"]]
            yield batch[batch["own"] == batch["key"]].drop(columns="own")

    # an id may come with several texts; the key tells which one is meant
    sets = saved(members.join(named.hint("merge"), "doc_id").select("component", "key", "blocks", "block", "text")
                 .mapInPandas(load, "component binary, key binary, blocks int, block int, shingles binary")
                 .dropDuplicates(["key"]), "neardup-sets")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = (sets.select("component", "key", "block", "shingles", other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "key"])
        sides = [[np.frombuffer(s, np.uint64) for s in part] for _, part in group.groupby("block")["shingles"]]
        keys = group["key"].to_numpy()
        found = _links_between(sides[0], sides[1] if len(sides) > 1 else None, percent)
        return pd.DataFrame([(keys[a], keys[b]) for a, b in found], columns=["a", "b"])

    links = pairs.groupBy("component", "low", "high").applyInPandas(compare, "a binary, b binary")
    joined = connected_components(links)
    # components of ids: an id whose rows hold different texts belongs to all of their classes
    merged = signed.join(joined.select(F.col("node").alias("key"), "component"), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "key").alias("component"))
    named_by = merged.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (merged.join(named_by, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
