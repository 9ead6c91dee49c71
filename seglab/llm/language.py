"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import text_pieces

UNDETERMINED = "und"
BUCKET_BITS = 16
#: Multipliers that turn two and three neighbouring code points into a bucket.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
PIECE_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every n-gram bucket in each language."""

    languages: list[str]
    log_prob: np.ndarray  # (2 ** BUCKET_BITS, languages), float32


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter bigrams and trigrams of the pieces, and each gram's piece.

    Runs of other characters act as one blank; a gram never spans two pieces.
    """
    lowered = [" " + piece.lower() + " " for piece in pieces]
    sizes = np.array([len(piece) for piece in lowered])
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first blank after a word
    keep[np.cumsum(sizes) - sizes] = True
    owner = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)[keep]
    points = np.where(letter, points, np.uint32(32))[keep]
    if len(points) < 3:
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    pair = points[:-1] * MIX[0] ^ points[1:] * MIX[1]
    triple = pair[:-1] * MIX[2] + points[2:] * MIX[0] + np.uint32(1)
    inside_pair = (owner[:-1] == owner[1:]) & ((points[:-1] != 32) | (points[1:] != 32))
    inside_triple = (owner[:-2] == owner[2:]) & inside_pair[:-1] & inside_pair[1:]
    grams = np.concatenate([pair[inside_pair], triple[inside_triple]])
    grams ^= grams >> np.uint32(15)
    return (grams * MIX[1]) >> np.uint32(32 - BUCKET_BITS), np.concatenate(
        [owner[:-1][inside_pair], owner[:-2][inside_triple]])


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}

    def emit() -> Iterator[pd.DataFrame]:
        for lang, row in counts.items():
            used = np.flatnonzero(row)
            yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": row[used]})
        counts.clear()

    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for _, pieces in text_pieces(texts, PIECE_CHARS, overlap=2):
                total += np.bincount(_grams(pieces)[0], minlength=1 << BUCKET_BITS)
        if len(counts) > 50:
            yield from emit()
    yield from emit()


def fit(docs: DataFrame, max_docs_per_language: int = 3000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled rows.

    The fit reads about ``max_docs_per_language`` whole texts of each language, chosen by
    a hash of the text; every text if there are fewer. Rows without text or language are
    left out. Without any labelled row the model knows no language.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                            for x in (lang, min(1.0, max_docs_per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chance[F.col("lang")] * 1_000_000)
    counts = (drawn.mapInPandas(_count_grams, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def score_texts(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    """Most likely language and its posterior probability for each text."""
    total = np.zeros((len(texts), len(model.languages)))
    grams_in = np.zeros(len(texts), np.int64)
    for rows, pieces in text_pieces(texts, PIECE_CHARS, overlap=2):
        buckets, owner = _grams(pieces)
        row = np.asarray(rows)[owner]
        grams_in += np.bincount(row, minlength=len(texts))
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(row, weights=model.log_prob[:, k][buckets], minlength=len(texts))
    known = (grams_in > 0) & (len(model.languages) > 0)
    if not model.languages:
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
    best = total.argmax(axis=1)
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return pd.DataFrame({"lang_pred": np.where(known, np.array(model.languages, object)[best], UNDETERMINED),
                         "score": np.where(known, share, 0.0)})


def identify(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and its probability to ``docs``, replacing columns of those ``names``.

    Texts that are null or hold no letter get ``und`` and a score of 0. Every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield score_texts(shared.value, texts)

    guessed = docs.withColumn("_guess", guess("text"))
    return guessed.withColumns({names[0]: F.col("_guess.lang_pred"), names[1]: F.col("_guess.score")}).drop("_guess")
