"""Language model scores: interpolated modified Kneser-Ney over word n-grams.

Spark counts n-grams of the highest order; each lower order counts in how many different
n-grams a sequence continues another word. Counts, and the totals and back-off weights of
contexts, are stored as sorted hash arrays. Workers map these into memory and score whole
texts without a shuffle.

Words are numbered by their place in the sorted array of word hashes, so that n-grams are rows
of whole numbers. Every text opens with order - 1 start marks and closes with one end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import LOWER, packed, runs, saved
from seglab.llm.hasharrays import HashArrays, write

#: Bytes of text that are handled together; a longer text is handled by itself.
CHUNK = 1 << 22
#: No UTF-8 text holds this byte; as a word of its own, it marks the end of a text.
END = b" \xff "
#: Bytes that part words.
PARTED = np.ones(256, bool)
PARTED[[0x20, *range(0x09, 0x0E)]] = False
#: Discounts for counts of one, two and more where a corpus is too small to estimate them.
FALLBACK = (0.5, 1.0, 1.5)
#: Constants of the xxHash algorithm, as Spark's function xxhash64 uses it.
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def hash_numbers(*columns: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for columns of longs."""
    p1, p2, p3, p4, p5 = PRIMES
    state = np.full(len(columns[0]), 42, np.uint64)
    for column in columns:
        x = state + p5 + np.uint64(8) ^ _turn(column.astype(np.uint64) * p2, 31) * p1
        x = _turn(x, 27) * p1 + p4
        x = (x ^ x >> np.uint64(33)) * p2
        x = (x ^ x >> np.uint64(29)) * p3
        state = x ^ x >> np.uint64(32)
    return state.view(np.int64)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` and of the end mark after each; and where each text's begin."""
    text = LOWER[np.frombuffer(END.join([*texts, bytes(16)]), np.uint8)]
    starts, sizes = runs(PARTED[text[:-16]])
    first = packed(text, starts, sizes)
    second = np.zeros_like(first)
    more = np.flatnonzero(sizes > 8)
    second[more] = packed(text, starts[more] + 8, sizes[more] - 8)
    hashes = hash_numbers(first, second, sizes)
    for i in np.flatnonzero(sizes > 16):
        hashes[i] = xxhash.xxh64_intdigest(text[starts[i]:starts[i] + sizes[i]].tobytes()) - (1 << 63)
    ends = np.flatnonzero((sizes == 1) & (text[starts] == END[1]))
    return hashes, np.concatenate([[0], ends + 1])


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from (rows for _, rows in batch.groupby(batch["text"].map(len).cumsum() // CHUNK))


def _counted(keys: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each distinct key, with its columns and number of occurrences."""
    _, at, n = np.unique(keys, return_index=True, return_counts=True)
    return pd.DataFrame({**{name: column[at] for name, column in columns.items()}, "n": n})


def _sequences(words: np.ndarray, begins: np.ndarray, order: int, start: int) -> list[np.ndarray]:
    """For every word, the ``order - 1`` words before it in its text and the word itself."""
    place = np.arange(len(words)) - np.repeat(begins[:-1], np.diff(begins))
    return [np.where(place >= back, np.roll(words, back), start) for back in range(order - 1, 0, -1)] + [words]


@dataclass(frozen=True)
class Level:
    """n-grams of one order: counts by n-gram, and total and back-off weight by context."""

    counts: HashArrays
    contexts: HashArrays | None
    total: float
    weight: float
    discounts: tuple[float, float, float]


@dataclass(frozen=True)
class Model:
    """A fitted model: its words with their counts, their total, and one level for each order."""

    words: HashArrays
    tokens: int
    levels: tuple[Level, ...]

    def probabilities(self, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Probability of each word after those before it."""
        sequence = _sequences(words, begins, len(self.levels), self.words.size + 1)
        p = np.full(len(words), 1 / (self.words.size + 1))
        for order, level in enumerate(self.levels, 1):
            grams = sequence[-order:]
            n, = level.counts.find(hash_numbers(*grams), ("n",))
            total, weight = level.total, level.weight
            if level.contexts:
                total, weight = level.contexts.find(hash_numbers(*grams[:-1]), ("total", "weight"))
            kept = n - np.array([0, *level.discounts])[np.minimum(n, 3)]
            p = np.where(total > 0, kept / np.maximum(total, 1) + weight * p, p)
        return p


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Chen and Goodman's discounts from the numbers of n-grams seen once to four times."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return found if all(0 < d <= i for i, d in enumerate(found, 1)) else FALLBACK


def _level(grams: DataFrame, words: list[str]) -> Level:
    seen = grams.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5)), F.count_if(F.col("n") > 2), F.sum("n")).first()
    discounts = estimate_discounts(*seen[:4])
    counts = write(grams.select(F.xxhash64(*words).alias("key"), "n"), f"ngrams-{len(words)}")
    if len(words) == 1:
        given = sum(d * n for d, n in zip(discounts, (seen[0], seen[1], seen[4]), strict=True))
        return Level(counts, None, seen[5] or 0, given / seen[5] if seen[5] else 1.0, discounts)
    given = sum(F.lit(d) * F.count_if(x) for d, x in zip(discounts, (F.col("n") == 1, F.col("n") == 2, F.col("n") > 2), strict=True))
    contexts = grams.groupBy(*words[:-1]).agg(F.sum("n").cast("double").alias("total"), given.alias("given"))
    return Level(counts, write(contexts.select(F.xxhash64(*words[:-1]).alias("key"), "total", (F.col("given") / F.col("total")).alias("weight")),
                               f"contexts-{len(words)}"), 0, 0, discounts)


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def fit(docs: DataFrame, order: int = 2) -> Model:
    """Count all n-grams of ``docs.text`` up to ``order`` and store the model in the shared folder.

    Words are runs of anything but white space, with A to Z in lower case. Null texts count as
    empty: an end mark alone. Repeated rows count each time. Without any rows, every word is
    equally likely.
    """
    texts = _texts(docs)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _chunks(batches):
            hashes, _ = hash_words(rows["text"].tolist())
            yield _counted(hashes, key=hashes)

    words = write(texts.mapInPandas(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    names = [f"w{i}" for i in range(1, order + 1)]

    def count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _chunks(batches):
            hashes, begins = hash_words(rows["text"].tolist())
            sequence = _sequences(words.find(hashes, ("place",))[0], begins, order, words.size + 1)
            yield _counted(hash_numbers(*sequence), **dict(zip(names, sequence, strict=True)))

    schema = ", ".join(f"{name} long" for name in [*names, "n"])
    grams = saved(texts.mapInPandas(count_sequences, schema).groupBy(*names).agg(F.sum("n").alias("n")), "ngram-counts")
    tokens = grams.agg(F.sum("n")).first()[0] or 0
    levels = [_level(grams, names)]
    while len(names) > 1:
        names = names[1:]
        grams = saved(grams.groupBy(*names).agg(F.count("*").alias("n")), "ngram-continuations")
        levels.append(_level(grams, names))
    return Model(words, tokens, tuple(reversed(levels)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without ``text``, with the log10 probability of each text in ``score``.

    Also adds ``n_tokens`` (words and the end mark), ``n_known`` (of these, in the model),
    ``train_tokens``, and ``base_score``: the log10 probability by word counts alone, each
    raised by a half. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["n_tokens long", "n_known long", "train_tokens long", "base_score double", "score double"]
    taken = {name.split()[0] for name in added} | {"text"}
    others = [c for c in docs.columns if c not in taken]

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        half = model.tokens + 0.5 * (model.words.size + 1)
        for rows in _chunks(batches):
            hashes, begins = hash_words(rows["text"].tolist())
            place, n = model.words.find(hashes, ("place", "n"))

            def total(values, begins=begins):
                return np.add.reduceat(values, begins[:-1])

            yield rows[others].assign(
                n_tokens=np.diff(begins), n_known=total((n > 0).astype(np.int64)), train_tokens=model.tokens,
                base_score=total(np.log10((n + 0.5) / half)), score=total(np.log10(model.probabilities(place, begins))))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(others).schema), *added])
    return _texts(docs, *others).mapInPandas(rate, schema)
