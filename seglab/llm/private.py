"""Personal data in texts, and the words around it that would still give it away.

Base detectors find e-mail addresses, IP addresses, payment cards and phone numbers. Then
corpus-wide co-occurrence measures how much another word of the text reveals of the protected
value: the pointwise mutual information of word and value, as a share of all information
that the value carries. Words above the disclosure threshold are spans to remove too. A value
that only one text holds is revealed by the words that hardly any other text has.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import saved

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``, which keeps the search linear in long unbroken runs."""
    free = 0  # nothing before it can belong to the next address
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Base detections as (kind, start, end), by kind and then by start."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.group().split(".")))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _words_beside(text: str, spans: list[Span]) -> list[dict[str, str | int]]:
    """Word, start and stop of every word outside the base spans."""
    parts, free = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        parts += [text[free:start], " " * (end - max(start, free))]
        free = max(free, end)
    return [{"word": m.group().lower(), "start": m.start(), "stop": m.end()} for m in WORD.finditer("".join(parts) + text[free:])]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with each word, each text counted ``weight`` times; flushed whenever the counts grow large."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text, weight in zip(batch["text"], batch["weight"], strict=True):
            found = set(WORD.findall(text.lower()))
            counts.update(found if weight == 1 else dict.fromkeys(found, int(weight)))
            if len(counts) > 300_000:
                yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": list(counts.values())})


def _detect(texts: pd.Series) -> pd.DataFrame:
    texts = [t or "" for t in texts]
    found = [base_spans(t) for t in texts]
    return pd.DataFrame({
        "spans": pd.Series([join_spans(s) for s in found], dtype=object),
        "values": pd.Series([sorted({t[a:b].lower() for _, a, b in s}) for t, s in zip(texts, found, strict=True)], dtype=object),
        "words": pd.Series([_words_beside(t, s) if s else [] for t, s in zip(texts, found, strict=True)], dtype=object)})


def _texts_per_word(docs: DataFrame) -> DataFrame:
    """``word, n_word``: distinct texts with each word.

    All rows are counted, then the further copies of repeated texts are taken off again, so
    that only repeated texts are shuffled.
    """
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_hash"))
    copies = saved(texts.groupBy("text_hash").agg(F.count("*").alias("n")).where("n > 1"), "private-copies")
    extra = (texts.join(copies, "text_hash", "left_semi").groupBy("text_hash")
             .agg(F.first("text").alias("text"), (1 - F.count("*")).alias("weight")).select("text", "weight"))
    counted = texts.select("text", F.lit(1).cast("long").alias("weight")).union(extra)
    return counted.mapInPandas(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_word"))


def find_spans(docs: DataFrame, disclosure: float = 0.8, support: int = 1) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` for every row of ``docs``, as ``kind:start:end`` lists.

    ``spans`` adds ``term`` spans: words in a text with a protected value, at any distance,
    that occur with it in at least ``support`` different texts and carry at least
    ``disclosure`` of its information. Null texts count as empty. Positions are code points,
    ends exclusive. Rows that repeat a text all get the same
    spans, and count as one text.
    """
    detect = F.pandas_udf(_detect, "spans string, values array<string>, words array<struct<word:string,start:int,stop:int>>")
    found = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), detect("text").alias("found"))
                  .select("doc_id", "text_hash", "found.*"), "private-base")
    n_texts = max(found.select("text_hash").distinct().count(), 2)
    holding = found.where(F.size("values") > 0).groupBy("text_hash").agg(F.first("values").alias("values"), F.first("words").alias("words"))
    held = holding.select("text_hash", F.explode("values").alias("value"))
    held = held.join(held.groupBy("value").agg(F.count("*").alias("n_value")), "value")
    words = holding.select("text_hash", F.explode(F.array_distinct(F.transform("words", lambda x: x["word"]))).alias("word"))
    # No word can tell more of a value than if it stood in all texts with that value. Most words
    # are too frequent even then, and go before values and words are paired.
    all_told = disclosure * (math.log(n_texts) - F.log("n_value"))
    most = held.groupBy("text_hash").agg(F.min(all_told).alias("least"))
    rare = saved(words.join(_texts_per_word(docs), "word").join(most, "text_hash")
                 .where(math.log(n_texts) - F.log("n_word") >= F.col("least") - 1e-9).select("text_hash", "word", "n_word"), "private-rare-words")
    # All values that stand in one text only have the same revealing words, so these need no pairs.
    single = held.where("n_value = 1").select("text_hash").distinct()
    beside_single = rare.join(single, "text_hash").where(
        (F.lit(support) <= 1) & (math.log(n_texts) - F.log("n_word") >= disclosure * math.log(n_texts) - 1e-9)).select("text_hash", "word")
    pairs = saved(held.where("n_value > 1").join(rare, "text_hash").where(
        math.log(n_texts) - F.log("n_word") >= all_told - 1e-9), "private-pairs")
    shared = F.log(F.col("both") * n_texts / (F.col("n_word") * F.col("n_value")))
    revealing = saved(pairs.groupBy("value", "word", "n_word", "n_value").agg(F.count("*").alias("both"))
                      .where((F.col("both") >= support) & (all_told > 0) & (shared >= all_told - 1e-9)).select("value", "word"), "private-terms")
    telling = (pairs.join(revealing, ["value", "word"]).select("text_hash", "word").union(beside_single)
               .groupBy("text_hash").agg(F.collect_set("word").alias("telling")))
    terms = holding.join(telling, "text_hash").select("text_hash", F.concat_ws(",", F.transform(
        F.filter("words", lambda x: F.array_contains("telling", x["word"])),
        lambda x: F.concat_ws(":", F.lit("term"), x["start"], x["stop"]))).alias("terms"))
    return found.join(terms, "text_hash", "left").select(
        "doc_id", F.col("spans").alias("base"),
        F.concat_ws(",", F.nullif("spans", F.lit("")), F.nullif("terms", F.lit(""))).alias("spans"))


def redact(text: str | None, spans: str) -> str | None:
    """The text with every span replaced by its kind in brackets; overlaps merge."""
    if text is None or not spans:
        return text
    cuts = sorted((int(s), int(e), kind) for kind, s, e in (x.split(":") for x in spans.split(",")))
    parts, free = [], 0
    for start, end, kind in cuts:
        if start >= free:
            parts += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join(parts) + text[free:]
