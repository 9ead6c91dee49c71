"""Token ids and places of packed documents. All texts are made up."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seglab.llm import jobs, packing
from seglab.llm.common import read_table

TEXTS = ["It's. 'THE rock's' IT'S5. don't!!", "<|endoftext|>. <|ENDOFTEXT|>X x<|endoftext|>, ab<|start. oftext|>", "²3. a². ΑΣ. É. İ. ſ. ﬁ.",
         "e\u0301. a\u0301 \u00bb., \u00bb).", "\t a.\tb, c\u00a0d. 12,5 (a) [b]. `x`_y_", "", None, " ", "\n\n", "\U00011f04. \U00031350."]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_words_encode_as_whole_texts_do(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)  # words leave the cache and come back
    monkeypatch.setattr(packing, "TEXTS_AT_ONCE", 2)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert list(packing.WordEncoder(tokenizer_file).encode(TEXTS * 2)) == [plain_ids(tokenizer, t) for t in TEXTS * 2]


def test_tokenizers_that_keep_blanks_are_refused(tokenizer_file):
    with pytest.raises(ValueError, match="tells cases apart"):
        packing.WordEncoder(os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_50k.json"))


def test_documents_job(spark, odd_dir, tokenizer_file):
    """Every piece of every document, with the checksum of its ids, fills its sequence without gaps."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect():
        ids = plain_ids(tokenizer, text) + bytes(4)
        expected += [(doc_id, at // 8192, at // 4, len(ids[at:at + 8192]) // 4, zlib.crc32(ids[at:at + 8192]))
                     for at in range(0, len(ids), 8192)]
    got = jobs.packed_sequences(spark, odd_dir).collect()
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)[:5]) for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        ends = [offset + length for offset, length in places]
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1.01 * sum(r.length for r in got) / 2048 + 1


def test_new_words_go_to_the_tokenizer_in_rows(tokenizer_file):
    encoder = packing.WordEncoder(tokenizer_file)
    words = ["", ".", "a.b", "don't", "...", "é", "\u0301x", "\t", "12", "<|endoftext|>", "東京", *(f"word{i}" for i in range(1000))]
    assert encoder._ids_of_words(words) == encoder._ids(words)
    calls, ids = [], encoder._ids
    encoder._ids = lambda texts: calls.append(len(texts)) or ids(texts)
    list(encoder.encode([" ".join(f"{a}{b}{c}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyz")]))
    assert sum(calls) < 20
