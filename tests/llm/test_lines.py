"""Line deduplication against a plain search for repeated windows of words. All texts are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from seglab.llm import jobs, lines

DOCS = "doc_id long, text string, score string"


def repeated_words(texts, size):
    """For each text, the numbers of words in windows of ``size`` words that stood before."""
    seen, found = {}, []
    for text in texts:
        words = (text or "").split()
        spans = [(tuple(words[i:i + size]), i) for i in range(len(words) - size + 1)]
        hit = set()
        for window, i in spans:
            n, at = seen.get(window, (None, 0))
            if n is not None and (n != len(found) or at + size <= i):
                hit.update(range(i, i + size))
            seen.setdefault(window, (len(found), i))
        found.append(hit)
    return found


def test_every_long_repetition_goes_and_nothing_else(spark):
    draw = random.Random(21)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(3000)]
    passages = [draw.choices(vocabulary, k=draw.randint(55, 120)) for _ in range(12)]
    texts = []
    for i in range(150):
        parts = [draw.choices(vocabulary, k=draw.randint(5, 80)) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(draw.randint(0, 3), draw.choice(passages))
        if i % 5 == 0:
            a = draw.randint(0, 20)
            parts.append(draw.choice(passages)[a:a + 30])
        texts.append(draw.choice([" ", "  ", "\n"]).join(w + draw.choice(["", " "]) for p in parts for w in p))
    texts += [texts[0], None, ""]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()}
    surely, perhaps = repeated_words(texts, 50), repeated_words(texts, lines.FEW_WORDS)
    missed = 0
    for i, text in enumerate(texts):
        if text is None:
            assert found[i].text is None
            continue
        kept, words = found[i].text.split(), text.split()
        assert len(text) - len(found[i].text) == found[i].n_removed
        assert len(kept) >= len(words) - len(perhaps[i])
        missed += len(kept) > len(words) - len(surely[i])
        if not perhaps[i]:
            assert found[i].text == text
    assert missed == 0 and sum(map(bool, surely)) > 30 and found[150].text == ""


def test_very_long_texts(spark):
    draw = random.Random(22)
    long = " ".join("".join(draw.choices("abcdef", k=6)) for _ in range(1_000_000))
    rows = [(1, long, None), (2, f"opening words {long}", None), (3, "x" * 5_000_000, None), (4, "again " * 1_000_000, None)]
    found = {r.doc_id: (r.n, r.start) for r in lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).select(
        "doc_id", F.length("text").alias("n"), F.substring("text", 1, 20).alias("start")).collect()}
    assert found[1][0] == len(long) and found[2] == (14, "opening words ") and found[3][0] == 5_000_000


def test_scripts_without_blanks(spark):
    draw = random.Random(23)
    signs = [chr(0x4E00 + i) for i in range(2000)]
    first, second, shared = ("".join(draw.choices(signs, k=n)) for n in (300, 300, 250))
    rows = [(1, first + shared, None), (2, second + shared, None)]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: first + shared, 2: second}


def test_documents_job(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = jobs.documents_without_repeated_lines(spark, odd_dir)
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert all((r.text is None) == (texts[r.doc_id] is None) for r in found.where("doc_id is not null").collect() if r.n_removed == 0 and r.text is None)


def test_cut_texts_can_be_filtered_in_time_that_grows_with_their_length(spark):
    draw = random.Random(24)
    shared, own = (" ".join("".join(draw.choices("abcdef", k=6)) for _ in range(20_000)) for _ in range(2))
    rows = spark.createDataFrame([(1, shared, None), (2, f"{own} {shared}", None), (3, shared, None)], DOCS)
    start = time.monotonic()
    left = lines.drop_repeated_lines(rows).where("n_removed = 0 or btrim(text) != ''").collect()
    assert {r.doc_id: r.text.strip() for r in left} == {1: shared, 2: own}
    assert time.monotonic() - start < 60


def test_texts_without_repetition_are_not_shuffled(spark):
    draw = random.Random(25)
    texts = [" ".join("".join(draw.choices("abcdef", k=6)) for _ in range(80)) for _ in range(60)]
    rows = [(i, text, None) for i, text in reversed(list(enumerate(texts)))] + [(100, texts[7], None)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).select("doc_id", "text", "n_removed").collect()
    assert [tuple(r) for r in found if r.n_removed == 0] == [(i, text, 0) for i, text, _ in rows[:-1]]
    assert [tuple(r) for r in found if r.n_removed] == [(100, "", len(texts[7]))]


def test_words_of_a_text_are_worked_through_once(spark):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    words = spark.createDataFrame([(1, 2, [3, 4, 5])], "doc_id long, text_hash long, words array<smallint>")
    assert plan(lines._marks(words)).count("% 3) = 0") == 1
    text = " ".join(f"word{i}" for i in range(100))
    found = lines.repeated_runs(spark.createDataFrame([(1, text, None), (2, f"other words {text}", None)], DOCS))
    assert len(re.findall(r"source_words#\d+\[", plan(found))) == 1
    assert [(r.doc_id, [tuple(run) for run in r.runs]) for r in found.collect()] == [(2, [(2, 101)])]
