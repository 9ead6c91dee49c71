"""Source divergence against plain counting. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from seglab.llm import divergence, jobs

DOCS = "doc_id long, text string, lang string, source string, value string"
WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, top=200):
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        counts[lang or "", source or ""].update(words)
        texts[lang or ""].update(set(words))
    rows = []
    for lang, seen in texts.items():
        kept = [w for w, n in seen.items() if n >= 3]

        def share(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 1) // total for w in kept}

        sources = {s: share(n) for (other, s), n in counts.items() if other == lang}
        whole = share(sum((n for (other, _), n in counts.items() if other == lang), Counter()))
        for s, p in sources.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), o.encode(), o) for o, q in sources.items() if o != s]
            terms = [(-((p[w] - whole[w]) ** 2 // whole[w]), w.encode(), w) for w in kept if counts[lang, s][w] and p[w] > whole[w]]
            rows += [(lang, s, "pair", o, -value, rank) for rank, (value, _, o) in enumerate(sorted(pairs), 1)]
            rows += [(lang, s, "term", w, -value, rank) for rank, (value, _, w) in enumerate(sorted(terms)[:top], 1)]
    return sorted(rows)


def test_equals_plain_counting(spark):
    draw = random.Random(4)
    vocabulary = ["Eins", "eins", "ÉCOLE", "École", "日本語", "a" * 8, "a" * 9, "b" * 16, "b" * 17, "ü" * 40, "z" * 5000, "x1y", "x_y", "😀"]
    vocabulary += ["".join(draw.choices("abcde", k=draw.randint(1, 4))) for _ in range(60)]
    docs = [(" ".join(draw.choices(vocabulary, k=draw.randint(0, 30))), draw.choice(["de", "en", None, ""]), draw.choice(["s1", "s2", "s3", None]))
            for _ in range(300)]
    docs += [(None, "de", "empty"), ("once", "fr", "s1"), ("12 !?", "fr", "s2"), ("word " * 400_000, "en", "s1"), ("lone", "it", "only")]
    table = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(docs)], DOCS)
    found = divergence.source_divergence(table, top=20)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(docs, top=20)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_documents_job(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, jobs.source_divergence(spark, odd_dir).collect())) == plain(table)


def test_shares_are_exact_for_large_counts():
    counts = [0, 1, 10**14 + 7, 8 * 10**15]
    total = 9 * 10**15 + 1
    assert divergence.shares(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * (n + 1) // total for n in counts]


def test_radix_order_is_stable():
    draw = np.random.default_rng(7)
    a, b = draw.integers(0, 3, 5000), draw.integers(0, 1 << 63, 50, dtype=np.uint64)[draw.integers(0, 50, 5000)]
    assert (divergence.radix_order(a, b) == np.lexsort((b, a))).all()


def test_words_are_shuffled_once(spark, capsys):
    counts = divergence.word_counts(spark.createDataFrame([(1, "a word", "en", "s1", "x")], DOCS))
    counts.groupBy("lang", "term").agg({"n": "sum"}).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
