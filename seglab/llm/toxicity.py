"""Toxicity scores learned by weak supervision.

Many weak voters look at each training text: word lists, patterns, and terms mined from the
annotated texts. A generative label model estimates by expectation maximisation how often
each voter speaks up on toxic and on clean texts, and how far voters repeat each other.
Its posterior labels train a linear classifier, which scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import saved

#: Abusive words by theme, in English, German, French and Spanish.
LEXICONS = {
    "insult": "idiot moron stupid dumb fool loser clown imbecile jerk dumbass",
    "contempt": "scum trash garbage worthless pathetic disgusting filth vermin parasite disgrace",
    "profanity": "fuck fucking shit bitch bastard asshole cunt bullshit whore slut",
    "german": "arschloch hurensohn trottel vollidiot abschaum wichser schlampe drecksau",
    "french": "connard connasse salope imbécile crétin ordure enculé abruti",
    "spanish": "imbécil gilipollas cabrón puta pendejo basura estúpido mierda",
}
PATTERNS = {
    "threat": re.compile(r"\b(?:kill yourself|i will (?:kill|hurt|find) you|you (?:should|will|deserve to) die)\b", re.I),
    "address": re.compile(r"\byou(?:'re| are)? (?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|clown|scum|trash|liar)\b", re.I),
    "shouting": re.compile(r"(?:\b[^\W\d_a-zß-ÿ]{4,}\b[ !]+){3}"),
}
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(3, 8)
MINED_VOTERS = 8
#: Log-odds that an annotation speaks for its own class.
ANNOTATION_LOGIT = 4.0
#: Starting weight of a listed word that the training texts may never show.
LISTED_WEIGHT = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]  # by term, and by pattern name in angle brackets
    intercept: float


def _stems(word: str) -> list[str]:
    return [word[:n] + "*" for n in STEM_LENGTHS if n <= len(word)]


def _terms(words: set[str], wanted: set[str] | None = None) -> set[str]:
    """Words, their stems (``abus*``), and stems that two or three of the words share.

    Inflected and compound abuse shares a stem; one such word may be chance, as ``abus**``
    and ``abus***`` let the model see. ``wanted`` limits the stems that are counted.
    """
    stems = Counter(s for w in words for s in _stems(w) if wanted is None or s in wanted)
    return words.union(s + "*" * k for s, n in stems.items() for k in range(min(n, 3)))


def _counted_stems(terms: set[str]) -> set[str]:
    return {t.rstrip("*") + "*" for t in terms if t[-1] == "*"}


def _features(text: str | None, terms: set[str], stems: set[str]) -> list[str]:
    text = text or ""
    found = terms & _terms(set(WORD.findall(text.lower())), stems)
    return sorted(found) + [f"<{name}>" for name, pattern in PATTERNS.items() if pattern.search(text)]


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with each word or stem, by annotation; flushed whenever the counts grow large."""
    counts = (Counter(), Counter())

    def emit() -> pd.DataFrame:
        words = list(counts[0] | counts[1])
        frame = pd.DataFrame({"term": pd.Series(words, dtype=object), "clean": [counts[0][w] for w in words],
                              "toxic": [counts[1][w] for w in words]})
        for c in counts:
            c.clear()
        return frame

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[int(toxic > 0)].update(_terms(set(WORD.findall(text.lower()))))
            if len(counts[0]) + len(counts[1]) > 300_000:
                yield emit()
    yield emit()


def _mine_terms(annotated: DataFrame, limit: int) -> list[str]:
    """Words and stems whose share among toxic texts is far above their share among clean ones."""
    sizes = annotated.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") == 0)).first()
    toxic, clean = max(sizes[0], 1), max(sizes[1], 1)
    base = toxic / (toxic + clean)
    n = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") - n * base) / F.sqrt(n * base * (1 - base) + 1)
    found = (annotated.mapInPandas(_term_counts, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= 5) & (F.col("toxic") >= 0.01 * toxic) & (surprise >= 6))
             .orderBy(surprise.desc(), "term").limit(limit))
    return [r["term"] for r in found.select("term").collect()]


def label_posteriors(votes: np.ndarray, annotation: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability that each text is toxic.

    ``votes`` is 0 / 1 by text and voter; ``annotation`` is 1, 0, or NaN where unknown. A
    voter that repeats others within a class (correlated votes) counts for less.
    """
    evidence = np.nan_to_num(np.where(annotation > 0, ANNOTATION_LOGIT, -ANNOTATION_LOGIT) + 0 * annotation)
    posterior = np.where(np.isnan(annotation), np.where(votes.any(axis=1), 0.7, 0.05), annotation)
    for _ in range(rounds):
        mass = np.array([(1 - posterior).sum(), posterior.sum()]) + 1
        speaks = np.stack([(1 - posterior) @ votes, posterior @ votes]) + [[0.05], [0.5]]
        speaks = np.clip(speaks / mass[:, None], 1e-4, 0.99)
        rest = votes - (np.outer(1 - posterior, speaks[0]) + np.outer(posterior, speaks[1]))
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        alike = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(alike, 0)
        trust = 1 / (1 + alike.sum(axis=0))
        said = np.maximum(np.log(speaks[1] / speaks[0]), 0) * trust
        silent = np.minimum(np.log((1 - speaks[1]) / (1 - speaks[0])), 0) * trust
        logit = np.log(mass[1] / mass[0]) + votes @ said + (1 - votes) @ silent + evidence
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _fit_linear(x: np.ndarray, y: np.ndarray, prior: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps, with weights drawn to ``prior``."""
    w, pull = prior.copy(), np.full(len(prior), 1.0)
    pull[0] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = 10_000, max_terms: int = 300) -> ToxicityModel:
    """Fit on whole texts of ``docs`` (doc_id, text) and annotations (doc_id, toxic).

    At most about ``max_docs`` annotated and as many other texts are drawn by a hash of the
    id; all of them if there are fewer. Null texts and null annotations are left out, and
    an id annotated twice counts as toxic if either row says so.
    """
    def drawn(frame: DataFrame, n: int):
        return frame.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, max_docs / max(n, 1)) * 1_000_000)

    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = saved(drawn(marks, marks.count()), "toxicity-annotations")
    texts = docs.select("doc_id", "text").where("text is not null")
    n_texts = texts.count()
    # about max_docs short rows, so they fit in every executor
    joined = texts.join(F.broadcast(marks), "doc_id", "left")
    other = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, max_docs / max(n_texts, 1)) * 1_000_000
    sample = saved(joined.where(F.col("toxic").isNotNull() | other), "toxicity-sample")

    listed = {w: name for name, words in LEXICONS.items() for w in words.split()}
    mined = [t for t in _mine_terms(sample.where("toxic is not null"), max_terms) if t not in listed]
    terms = set(listed) | set(mined)
    stems = _counted_stems(terms)

    @F.pandas_udf("array<string>")
    def features(column: pd.Series) -> pd.Series:
        return column.map(lambda text: _features(text, terms, stems))

    rows = sample.select(features("text").alias("found"), F.col("toxic").cast("double")).toPandas()
    names = sorted(terms) + [f"<{p}>" for p in PATTERNS]
    place = {name: i + 1 for i, name in enumerate(names)}
    voter_of = {w: i for i, name in enumerate(LEXICONS) for w in LEXICONS[name].split()}
    voter_of |= {f"<{p}>": len(LEXICONS) + i for i, p in enumerate(PATTERNS)}
    voter_of |= {t: len(LEXICONS) + len(PATTERNS) + i % MINED_VOTERS for i, t in enumerate(mined)}
    x = np.zeros((len(rows), len(names) + 1), np.float32)
    votes = np.zeros((len(rows), len(LEXICONS) + len(PATTERNS) + MINED_VOTERS))
    x[:, 0] = 1
    for i, found in enumerate(rows["found"]):
        for name in found:
            x[i, place[name]] = 1
            votes[i, voter_of[name]] = 1
    prior = np.array([-4.0] + [LISTED_WEIGHT if n in listed else 0.0 for n in names])
    if len(rows):
        prior = _fit_linear(x, label_posteriors(votes, rows["toxic"].to_numpy(float)), prior)
    return ToxicityModel({n: float(w) for n, w in zip(names, prior[1:], strict=True)}, float(prior[0]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs`` from the whole ``text``; null counts as empty."""
    terms = {t for t in model.weights if t[0] != "<"}
    stems = _counted_stems(terms)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        logits = [model.intercept + sum(model.weights[f] for f in _features(t, terms, stems)) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))

    return docs.withColumn("score", judge("text"))
