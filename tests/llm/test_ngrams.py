"""Language model scores against a plain model with dictionaries. All texts are made up."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seglab.llm import jobs, ngrams

DOCS = "doc_id long, text string, score string"
START, END = "<start>", "<end>"


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [END]


class PlainModel:
    """Interpolated modified Kneser-Ney, straight from its definition."""

    def __init__(self, texts, order):
        self.order, self.words = order, Counter(w for t in texts for w in tokens(t))
        self.levels = [Counter(g for t in texts for g in self.grams(tokens(t)))]
        for _ in range(order - 1):
            self.levels.insert(0, Counter(g[1:] for g in self.levels[0]))
        self.parts = []
        for level in self.levels:
            seen = Counter(level.values())
            cut = (0, *ngrams.estimate_discounts(*(seen[i] for i in range(1, 5))))
            total, given = defaultdict(int), defaultdict(float)
            for gram, n in level.items():
                total[gram[:-1]] += n
                given[gram[:-1]] += cut[min(n, 3)]
            self.parts.append((level, cut, total, given))

    def grams(self, words):
        padded = [START] * (self.order - 1) + words
        return [tuple(padded[i:i + self.order]) for i in range(len(words))]

    def p(self, gram):
        p = 1 / (len(self.words) + 1)
        for k, (level, cut, total, given) in enumerate(self.parts, 1):
            part = gram[-k:]
            if total.get(part[:-1]):
                p = (level[part] - cut[min(level[part], 3)] + given[part[:-1]] * p) / total[part[:-1]]
        return p


def made_up_texts(n, seed):
    draw = random.Random(seed)
    vocabulary = ["A", "a", "é", "É", "straßenbahnhaltestelle", "seventeen-letters", "sixteen-letters.", "eightlet", "nineletrs", "x\0", "x"]
    vocabulary += ["".join(draw.choices("abc", k=3)) for _ in range(20)]
    return [draw.choice([" ", "\n", "\x0b", "  "]).join(draw.choices(vocabulary, range(len(vocabulary), 0, -1), k=draw.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_a_plain_model(spark, order):
    learned, new = made_up_texts(200, 1), [*made_up_texts(30, 2), None, "", "never seen", " a\tA ", "a\xa0b"]
    plain = PlainModel(learned, order)
    model = ngrams.fit(spark.createDataFrame([(i, t, "x") for i, t in enumerate(learned)], DOCS), order)
    found = {r.doc_id: r for r in ngrams.score(spark.createDataFrame([(i, t, "x") for i, t in enumerate(new)], DOCS), model).collect()}
    total = sum(plain.words.values())
    for i, text in enumerate(new):
        words = tokens(text)
        assert found[i].n_tokens == len(words) and found[i].train_tokens == total
        assert found[i].n_known == sum(w in plain.words for w in words)
        base = sum(math.log10((plain.words[w] + 0.5) / (total + 0.5 * (len(plain.words) + 1))) for w in words)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score == pytest.approx(sum(math.log10(plain.p(g)) for g in plain.grams(words)))
    after = tokens("a")[0]
    assert sum(plain.p((after,) * (order - 1) + (w,)) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_empty_tables_and_long_texts(spark, monkeypatch):
    none = spark.createDataFrame([], DOCS)
    model = ngrams.fit(none)
    assert ngrams.score(none, model).count() == 0
    row, = ngrams.score(spark.createDataFrame([(1, "a b", None)], DOCS), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)
    long = spark.createDataFrame([(1, "word " * 1_000_000, None), (2, "w" * 5_000_000, None), (2, "word", None)], DOCS)
    rows = ngrams.score(long, ngrams.fit(long)).orderBy("doc_id", "n_tokens").collect()
    assert [r.n_tokens for r in rows] == [1_000_001, 2, 2] and rows[0].score > rows[0].base_score * 1.1


def test_hashes_equal_those_of_spark(spark):
    numbers = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, (100, 3))
    rows = spark.createDataFrame([tuple(map(int, r)) for r in numbers], "a long, b long, c long")
    assert [r[0] for r in rows.select(F.xxhash64("a", "b", "c")).collect()] == ngrams.hash_numbers(*numbers.T).tolist()


def test_held_out_documents_score_better_than_by_words_alone(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = jobs.language_model_scores(spark, odd_dir).collect()
    assert len(rows) == table.count()
    learned = Counter(w for r in table.collect() if zlib.crc32(str(r.doc_id).encode()) % 5 != 1 for w in tokens(r.text))
    assert {r.train_tokens for r in rows} == {sum(learned.values())}
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
