"""The corpus jobs on tables with nulls, repeated rows and repeated keys, against plain Python."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from seglab.llm import jobs
from seglab.llm.common import read_table


def fold(doc_id, modulus):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % modulus


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return read_table(spark, odd_dir, "documents").collect()


def test_languages_of_held_out_documents(spark, odd_dir, documents):
    got = jobs.document_languages(spark, odd_dir).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in documents)
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) for r in got if r.doc_id is not None)
    texts = defaultdict(set)
    for r in documents:
        texts[r.doc_id].add((r.text, r.lang))
    known = {i: next(iter(x)) for i, x in texts.items() if len(x) == 1}
    tried = [r.lang_pred == known[r.doc_id][1] for r in got if r.held_out and r.doc_id in known and all(known[r.doc_id])]
    assert len(tried) > 100 and sum(tried) >= 0.97 * len(tried)
    assert all(r.lang_pred == "und" for r in got if r.doc_id in known and not re.search(r"[^\W\d_]", known[r.doc_id][0] or ""))


def test_toxicity_folds_and_threshold(spark, odd_dir, documents):
    got = jobs.document_toxicity(spark, odd_dir).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in documents)
    assert all(r.held_out == (fold(r.doc_id, 3) == 1) for r in got if r.doc_id is not None)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


def test_private_spans_are_counted_and_digested(spark, odd_dir, documents):
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    got = jobs.document_private_spans(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.n_email) for r in got) == Counter(
        (r.doc_id, sum(1 for _ in address.finditer(r.text or ""))) for r in documents)
    for r in got:
        base = [x for x in r.spans.split(",") if x and not x.startswith("term:")]
        assert len(base) == r.n_email + r.n_ip + r.n_card + r.n_phone
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()


def test_near_duplicates_by_full_comparison(spark, odd_dir, documents):
    sets, owners = {}, defaultdict(set)
    for r in documents:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = frozenset(tuple(found[i:i + 3]) for i in range(max(len(found) - 2, 1))) if found else frozenset()
        if r.doc_id is not None:
            owners[shingles].add(r.doc_id)
            sets.setdefault(r.doc_id, set()).add(len(shingles))
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    def link(a, b):
        a, b = sorted([find(a), find(b)])
        root[b] = a

    holders = defaultdict(list)
    classes = [s for s in owners if s]
    for n, shingles in enumerate(classes):
        first = min(owners[shingles])
        for other in owners[shingles]:
            link(first, other)
        common = Counter(m for shingle in shingles for m in holders[shingle])
        for m, both in common.items():
            if 100 * both >= 85 * (len(shingles) + len(classes[m]) - both):
                link(first, min(owners[classes[m]]))
        for shingle in shingles:
            holders[shingle].append(n)
    got = [r for r in jobs.near_duplicate_documents(spark, odd_dir).collect() if r.doc_id is not None]
    assert {r.doc_id: r.component_id for r in got} == {i: find(i) for i in sets}
    assert all(r.n_shingles in sets[r.doc_id] and r.kept == (r.doc_id == r.component_id) for r in got)


def test_archived_pages_refer_to_the_first_copy(spark, odd_dir):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, odd_dir, "pages").collect()]
    first = {}
    for page_id, payload in pages:
        if page_id is not None:
            first[payload] = min(page_id, first.get(payload, page_id))
    expected = Counter()
    for page_id, payload in pages:
        original = first.get(payload) if page_id is not None and first[payload] != page_id else None
        expected[page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                 "response" if original is None else "revisit", original] += 1
    assert Counter(map(tuple, jobs.archived_pages(spark, odd_dir).collect())) == expected


def test_page_texts_hold_articles_only(spark, odd_dir):
    got = jobs.page_texts(spark, odd_dir).collect()
    pages = read_table(spark, odd_dir, "pages").collect()
    assert Counter((r.page_id, r.url) for r in got) == Counter((r.page_id, r.url) for r in pages)
    assert all(r.n_chars == len(r.text) and "</" not in r.text for r in got)
    assert sum(r.n_chars > 0 for r in got) == sum("<article" in (r.html or "") or "<main" in (r.html or "") for r in pages)


def test_nearest_embeddings_by_full_comparison(spark, odd_dir):
    rows = [(r.vec_id, np.floor(np.array(r.embedding, float) * 1024)) for r in read_table(spark, odd_dir, "embeddings").collect()
            if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    ids, vectors = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    expected = Counter()
    for query in np.flatnonzero(ids % 100 == 0):
        scores = (vectors @ vectors[query]).astype(int)
        others = sorted((-scores[i], ids[i]) for i in range(len(ids)) if ids[i] != ids[query])
        expected.update((int(ids[query]), rank, -int(score)) for rank, (score, _) in enumerate(others[:10], 1))
    got = jobs.nearest_embeddings(spark, odd_dir).select("query_id", "rank", "score").collect()
    assert set(map(tuple, got)) == set(expected)
