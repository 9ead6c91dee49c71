"""Corpus operators against brute force, round trips and hand-made rows. All texts are made up."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seglab.llm import (
    archive,
    decontamination,
    extraction,
    language,
    lines,
    neardup,
    packing,
    private,
    search,
    toxicity,
)

DOCS = "doc_id long, text string, score string"


def words(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) + draw.choice(["", "", "", ",", "."])
                    for _ in range(n))


def test_language_of_unseen_texts_and_of_none(spark):
    draw = random.Random(1)
    of = {"xx": "the then this that there", "yy": "schon auch nicht ich durch"}
    rows = [(" ".join(draw.choices(of[k].split(), k=8)), k) for k in of for _ in range(20)]
    model = language.fit(spark.createDataFrame([*rows, (None, "xx"), ("nur", None)], "text string, lang string"))
    new = [(1, "There that", "old"), (2, "NICHT durch", "old"), (3, None, None), (4, "12 + 3", None), (5, "", None)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(spark.createDataFrame(new, DOCS), model).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["xx", "yy", "und", "und", "und"]
    assert found[1][1] > 0.5 and found[3][1] == 0


def test_toxicity_of_listed_and_mined_words(spark):
    draw = random.Random(2)
    rows, marks = [], []
    for i in range(400):
        bad = i % 4 == 0
        extra = draw.choice(["you idiot", "what a moron", "grobnik wurst", "grobnak"]) if bad else "fine"
        rows.append((i, f"{words(draw, 20)} {extra}", None))
        marks.append((i, int(bad)))
    docs = spark.createDataFrame([*rows, (900, None, None)], DOCS)
    model = toxicity.fit(docs, spark.createDataFrame([*marks, (3, None)], "doc_id long, toxic int"))
    new = spark.createDataFrame([(1, "he is an idiot", "x"), (2, "a calm day", "x"), (3, None, "x"), (4, "", "x"), (5, "grobnak", "x")], DOCS)
    score = {r.doc_id: r.score for r in toxicity.score(new, model).collect()}
    assert min(score[1], score[5]) > 0.6 > 0.3 > max(score[2], score[3], score[4])


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, found):
        digits = re.sub(r"\D", "", found)
        return (kind == "email" or kind == "ip" and all(int(x) < 256 for x in found.split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and private.passes_luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15)

    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m.group())]


def test_base_spans_match_plain_patterns():
    draw = random.Random(3)
    texts = ["".join(draw.choice("a1.@+- (9_") for _ in range(draw.randint(0, 50))) for _ in range(20_000)]
    texts += ["card 4111 1111 1111 1111, ip 1.2.3.4", "é a@b.co\n+1 (555) 010-9999", "@" * 50, "0" * 5000 + ".1.1.1"]
    assert all(private.base_spans(t) == plain_spans(t) for t in texts[:-1])
    assert private.base_spans(texts[-1]) == [("ip", 0, 5006)]


def test_revealing_neighbours_are_spans_too(spark):
    rows = [(i, f"note {i}: ask Quillon at q@mail.example about the plan", None) for i in range(4)]
    rows += [(10 + i, f"the plan {i} is to ask about the note at noon", None) for i in range(40)] + [(60, None, None), (61, "", None)]
    found = {r.doc_id: r for r in private.find_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert private.redact(rows[0][1], found[0].spans) == "note 0: ask [TERM] at [EMAIL] about the plan"
    assert len(found) == len(rows) and found[60].spans == found[61].spans == found[10].spans == ""


def test_values_of_one_text_are_revealed_by_rare_words(spark):
    far = "the plan is to ask about the note at noon " * 5
    text = f"Quillon {far}and write to q@mail.example"  # made-up address
    rows = [(i, text, None) for i in range(20)] + [(100 + i, f"{far}and write to {i}", None) for i in range(40)]
    found = {r.doc_id: r.spans for r in private.find_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert {private.redact(text, found[i]) for i in range(20)} == {f"[TERM] {far}and write to [EMAIL]"}
    assert found[100] == ""


def test_many_values_and_rare_words_in_one_text(spark):
    n, letters = 10_000, str.maketrans("0123456789", "abcdefghij")
    long = " ".join(f"rare{str(i).translate(letters)} u{i}@a.example" for i in range(n))
    rows = [(1, long, None), (2, "common words", None), *((i, f"common words {i}", None) for i in range(3, 40))]
    got = {r.doc_id: r for r in private.find_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].base.count("email:") == n and got[1].spans.count("term:") == n and got[2].spans == ""


def test_packing_is_gapless_and_tight(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(4)
    rows = [(i, words(draw, draw.choice([1, 5, 20, 60])), None) for i in range(150)] + [(7, None, None), (None, "a\tb", None)]
    got = packing.pack(spark.createDataFrame(rows, DOCS), tokenizer, 64).toPandas()
    encoder = packing.WordEncoder(tokenizer)
    total = sum(len(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    assert got["length"].sum() == total and got["length"].max() <= 64
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert [0, *ends[:-1]] == list(sequence["offset"]) and ends.iloc[-1] <= 64
    assert got["sequence_id"].nunique() <= 1.05 * total / 64 + 1


@pytest.mark.parametrize("capacity", [10, 2048])
def test_plan_places_every_piece_once(capacity):
    draw = np.random.default_rng(5)
    sizes = Counter(map(int, draw.integers(1, capacity + 1, 3000)))
    plan, used, placed = packing.plan_sequences(dict(sizes), capacity), Counter(), Counter()
    for length, first, n, sequence, _ in plan.runs:
        assert first == placed[length]
        placed[length] += n
        used.update({s: length for s in range(sequence, sequence + n)})
    assert placed == sizes and max(used.values()) <= capacity


def test_near_duplicates_match_brute_force(spark):
    draw, rows = random.Random(6), []
    for _ in range(12):
        text = words(draw, 60).split()
        for _ in range(draw.randint(1, 8)):
            rows.append((len(rows), " ".join(text).upper() if draw.random() < 0.3 else "\t".join(text), None))
            for _ in range(draw.randint(0, 2)):
                text[draw.randrange(60)] = "new"
    rows += [(100, None, None), (101, "  ", None), (102, "Two words", None), (103, "two\nwords", None), (103, "two\nwords", None)]
    sets = {}
    for i, text, _ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS), width=3, percent=85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_archives_round_trip(spark):
    pages = [(3, "http://a.example/", "same\r\n\r\nWARC/1.1\r\n"), (1, None, "same\r\n\r\nWARC/1.1\r\n"), (2, "u", "é ü"), (4, "u", None), (5, "u", "")]
    got = {int(r.record_id): r for r in archive.rewrite(
        spark.createDataFrame(pages, "record_id long, url string, payload string")).collect()}
    for i, _, text in pages:
        data = (text or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: "1", 4: None, 5: "4"}
    assert got[1].payload == pages[0][2] and got[2].payload == "é ü" and got[3].payload is None


def test_top_k_with_ties(spark):
    draw = np.random.default_rng(7)
    vectors = draw.integers(-3, 4, (60, 4)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, [9.0] * 4)]
    got = search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, 5)
    vectors[5] = min(vectors[5].tolist(), [9.0] * 4)
    want = []
    for q in (0, 20, 40):
        order = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title></head><body><header>Top</header><div class="cookie-notice">ok</div><div class=story>'
            "<h2>A &lt; b {0}</h2>Some <b>bold</b>text {0}<p>one\n {0}<p>two {0}<ul><li>x{0}</ul></div><aside>ad</aside>"
            '<section class="comments"><p>nice {0}</section><p>All rights</body>')
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(9, None, None)]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].startswith("A < b 1\nSome boldtext 1\none 1\ntwo 1\nx1") and got[9] == ""
    assert not {"Top", "ok", "ad", "nice 1"} & set(got[1].split("\n"))


def test_pages_without_article_on_a_host_with_articles(spark):
    pages = ["<body><nav>Menu</nav><article><p>story</p></article></body>", "<body><nav>Menu</nav><div><p>first text</p></div></body>",
             "<body><nav>Menu</nav><div><p>second text</p></div></body>"]
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "story", 1: "first text", 2: "second text"}


def test_blocks_beside_articles_are_left_out_elsewhere_too(spark):
    page = "<body><div><h6>Rain {0} mm</h6></div>{1}</body>"
    rows = [(i, "http://a.example/x", page.format(i, f"<article><p>story {i}</p></article>" if i < 2 else f"<section><p>text {i}</p></section>"))
            for i in range(4)]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "story 0", 1: "story 1", 2: "text 2", 3: "text 3"}


def test_wrappers_stay_short():
    draw = random.Random(12)
    wrapper = extraction.page_tokens([("?p", "a")])
    for _ in range(300):
        page = [(f"?{draw.choice('pqrstu')}", str(draw.random())) for _ in range(30)]
        wrapper = extraction.align(wrapper, extraction.page_tokens(page))
    assert {t[0] for t in wrapper} == {f"?{x}" for x in "pqrstu"} and len(wrapper) <= 40


def test_blocks_that_only_one_page_has_are_content(spark):
    page = "<body><div><p>text {0}</p>{1}</div><h6>All rights</h6></body>"
    rows = [(i, "http://a.example/x", page.format(i, "<blockquote>said once</blockquote>" if i == 1 else "")) for i in range(4)]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "text 0", 1: "text 1\nsaid once", 2: "text 2", 3: "text 3"}


def test_repeated_passages_are_cut_once(spark):
    draw = random.Random(8)
    passage = words(draw, 70) + "."
    texts = [words(draw, 30) + f". {passage} " + words(draw, 30) for _ in range(3)] + [words(draw, 80), None, "", passage]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert [got[i].text for i in (0, 3, 4, 5)] == [texts[0], *texts[3:6]]
    assert got[1].n_removed > 150 and got[2].n_removed > 150 and got[2].score == "kept"
    assert texts[1].startswith(got[1].text[:60]) and texts[1].endswith(got[1].text[-60:])


def test_repeated_rows_keep_their_text(spark):
    draw = random.Random(9)
    passage = words(draw, 70) + "."
    twin = f"{words(draw, 40)}. {passage} {words(draw, 40)}"
    rows = [(1, f"{words(draw, 30)}. {passage}", None), (2, twin, None), (2, twin, None), (3, words(draw, 60), None)]
    got = [r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).where("doc_id = 2").collect()]
    assert len(got) == 2 and got[0] == got[1]
    assert passage[20:-20] not in got[0] and got[0].startswith(twin[:100]) and got[0].endswith(twin[-100:])


def test_repeated_passages_without_punctuation_are_cut(spark):
    draw = random.Random(10)
    plain = [words(draw, n).replace(",", "").replace(".", "") for n in (60, 20, 20, 20, 20)]
    texts = [f"{plain[1]} {plain[0]} {plain[2]}", f"{plain[3]} {plain[0]} {plain[4]}"]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(
        spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)).collect()}
    assert got == {0: texts[0], 1: f"{plain[3]} {plain[4]}"}


def test_passages_around_a_common_line_are_cut(spark):
    draw = random.Random(11)
    common = [words(draw, 12).replace(",", "").replace(".", "") + "." for _ in range(6)]
    passage = " ".join(common)
    alone = [f"{words(draw, 30)}. {line} {words(draw, 30)}" for line in common]
    texts = [*alone, f"{words(draw, 30)}. {passage} {words(draw, 30)}", f"{words(draw, 30)}. {passage} {words(draw, 30)}"]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(
        spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)).collect()}
    assert [got[i] for i in range(7)] == texts[:7]
    assert not any(line in got[7] for line in common)


def test_questions_with_other_numbers_and_names(spark):
    item = "Every morning our Anna buys 12 apples for 3 dollars, then sells 12 pears and the rest of the fruit at noon"
    texts = [f"before that {item} and after", item.replace("12", "45").replace("Anna", "Berta"),
             item.replace("buys 12", "buys 45"), "Every morning our Anna buys nothing at all for them", None, ""]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(0, 1), (1, 1)}


def test_questions_whose_sentences_open_with_names(spark):
    item = ("Anna has 3 apples and a large basket of ripe pears. Ben has 5 plums and eats two of them at noon. "
            "How many pieces of fruit are left for the evening")
    texts = [item.replace("Anna", "Clara").replace("Ben", "David"), item.lower(), item, "Anna has nothing. Ben has no plums at all. How many are left"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.share for r in found} == {0: 1, 1: 1, 2: 1}


def test_one_row_of_a_repeated_document_stays(spark):
    draw = random.Random(12)
    text, other = words(draw, 60), words(draw, 60)
    docs = spark.createDataFrame([(1, text, None), (1, text, None), (2, text, None), (3, other, None)], DOCS)
    got = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, text), (3, other)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language.fit(docs.withColumn("lang", F.lit("xx")))
    results = [language.identify(docs, model), private.find_spans(docs), packing.pack(docs, tokenizer), neardup.near_duplicates(docs),
               lines.drop_repeated_lines(docs), decontamination.contaminated(docs, docs.withColumnRenamed("doc_id", "item_id")),
               toxicity.score(docs, toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))),
               search.top_k(spark.createDataFrame([], "vec_id long, vector array<double>"), F.lit(True)),
               extraction.extract(spark.createDataFrame([], "page_id long, url string, html string")),
               archive.rewrite(spark.createDataFrame([], "record_id long, url string, payload string"))]
    assert [r.count() for r in results] == [0] * len(results)
