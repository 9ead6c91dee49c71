"""How far the sources of each language diverge in their words.

Every word's share in a source is set against its share in each other source and in the whole
language, by the squared difference over the latter (the chi-square divergence), in whole
numbers throughout.

Words are counted by sorting. Up to eight bytes are packed into one 64-bit number and up to
sixteen into two; numpy sorts these by radix, 16 bits at a time, and counts the runs. Longer
words go to buckets by length, which are sorted as bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seglab.llm.common import LOWER, packed, runs, saved

#: Shares are counted in billionths.
SCALE = 1_000_000_000
#: Bytes of text that are counted together; a longer text is counted by itself.
CHUNK = 1 << 23
#: Cells of the table of shares that is compared at once.
CELLS = 1 << 20
#: ASCII letters, and all bytes of characters beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def radix_order(*keys: np.ndarray) -> np.ndarray:
    """Stable order by several columns of whole numbers, the first one foremost."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        key = key.astype(np.uint64)
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if digit.size and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _tally(keys: list[np.ndarray], text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, length and number of texts of each run of equal, sorted keys."""
    new = np.ones(len(text_of), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    firsts = np.flatnonzero(new)
    new[1:] |= text_of[1:] != text_of[:-1]
    return firsts, np.diff(firsts, append=len(text_of)), np.add.reduceat(new.astype(np.int64), firsts)


def count_words(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Group, word, occurrences and texts of all words in ``texts``, bucket by bucket of lengths."""
    text = LOWER[np.frombuffer(b"\n".join([*texts, bytes(16)]), np.uint8)]
    starts, sizes = runs(WORD[text])
    ends = np.cumsum([len(t) + 1 for t in texts])
    text_of = np.searchsorted(ends, starts, side="right")
    group_of = groups[text_of]
    # 8 and 16 bytes, then doubling, so that padding takes at most as much room as the words
    width = 8 << np.ceil(np.log2(np.maximum(sizes, 8) / 8)).astype(np.int64)
    for bucket in np.unique(width):
        rows = np.flatnonzero(width == bucket)
        at, long, group = starts[rows], sizes[rows], group_of[rows]
        if bucket <= 16:
            keys = [packed(text, at + skip, long - skip) for skip in range(0, bucket, 8)]
            order = radix_order(group, *keys)
            keys = [key[order] for key in keys]
            words = np.stack(keys, axis=1).astype(">u8").view(f"S{bucket}").ravel()
        else:
            words = np.array([text[a:a + n].tobytes() for a, n in zip(at, long, strict=True)], f"S{bucket}")
            order = np.argsort(words, kind="stable")
            order = order[radix_order(group[order])]
            keys = [words := words[order]]
        firsts, n, in_texts = _tally([group[order], *keys], text_of[rows][order])
        yield group[order][firsts], words[firsts], n, in_texts


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, texts``: how often, and in how many texts, a source has a word.

    Words are runs of ASCII letters and characters beyond ASCII, with A to Z in lower case.
    Nulls count as empty text. Repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pd.MultiIndex.from_arrays([batch["lang"].to_pandas(), batch["source"].to_pandas()])
            chunk = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // CHUNK
            for rows in np.split(np.arange(len(chunk)), np.flatnonzero(np.diff(chunk)) + 1):
                codes, found = names[rows].factorize()
                langs, sources = (pa.array(found.get_level_values(i), pa.string()) for i in (0, 1))
                for group, words, n, in_texts in count_words(batch["text"].take(pa.array(rows)).to_pylist(), codes):
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(group)), sources.take(pa.array(group)), pa.array(words, pa.binary()),
                         pa.array(n, pa.int64()), pa.array(in_texts, pa.int64())], ["lang", "source", "term", "n", "texts"])

    whole = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # all sources of a word meet in one task, so that adding them up later needs no second shuffle
    return (whole.mapInArrow(count, "lang string, source string, term binary, n long, texts long")
            .withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total), exact for totals up to 2 ** 53."""
    whole, rest = np.zeros_like(count), count + 1
    for _ in range(3):  # three decimal places at a time stay within 64 bits
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // total, rest % total
    return whole + 1


def _compare(places: pa.ListArray, lang_count: np.ndarray, sources: pd.DataFrame, lang: pd.Series):
    """Divergence summed over words for each pair of sources; then, word by word, from the language."""
    row = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy(zero_copy_only=False))
    held = places.flatten()
    source = pc.index_in(held.field("source"), pa.array(sources["source"], pa.string())).to_numpy(zero_copy_only=False)
    counts = np.zeros((len(places), len(sources)), np.int64)
    counts[row, source] = held.field("n").to_numpy(zero_copy_only=False)
    own = shares(counts, sources["n"].to_numpy(np.int64) + lang["terms"])
    pairs = np.stack([((own[:, [a]] - own) ** 2 // own).sum(axis=0) for a in range(len(sources))])
    whole = shares(lang_count, np.int64(lang["n"] + lang["terms"]))[row]
    own = own[row, source]
    more = own > whole
    return pairs, row[more], source[more], ((own - whole) ** 2 // whole)[more]


def source_divergence(docs: DataFrame, min_texts: int = 3, top: int = 200) -> DataFrame:
    """Divergence of each source from the others of its language, and the words behind it.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty text. Only words in at
    least ``min_texts`` texts of a language count there. Returns ``lang, source, part, item,
    value, rank``. Part ``pair`` has a row for every other source of the language, with the
    divergence summed over all words (0 without any). Part ``term`` has the ``top`` words that
    the source uses more than the language does. Ranks go by falling value, then by item.

    What each task is given of all sources is one number apiece, while the result has a row for
    each pair of them.
    """
    spark = docs.sparkSession
    kept = saved(word_counts(docs).groupBy("lang", "term").agg(
        F.sum("texts").alias("texts"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("places"))
        .where(F.col("texts") >= min_texts).drop("texts"), "source-kept-words")
    used = kept.select("lang", F.explode("places").alias("x")).groupBy("lang", "x.source").agg(F.sum("x.n").alias("n"))
    groups = saved(docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
                   .join(used, ["lang", "source"], "left").fillna(0, "n"), "sources")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n")).toPandas().set_index("lang")
    shared = spark.sparkContext.broadcast(({lang: rows.reset_index() for lang, rows in groups.toPandas().groupby("lang")}, langs))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, langs = shared.value
        sums = defaultdict(int)

        def rows(part, lang, source, item, value):
            return pa.RecordBatch.from_arrays(
                [pa.array([x] * len(value), pa.string()) for x in (part, lang)] + [source, item, pa.array(value, pa.int64())],
                ["part", "lang", "source", "item", "value"])

        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                some = batch.filter(pc.equal(batch["lang"], lang))
                names = pa.array(sources[lang]["source"], pa.string())
                step = max(1, CELLS // len(names))
                for at in range(0, len(some), step):
                    piece = some.slice(at, step)
                    pairs, word, source, value = _compare(piece["places"], piece["n"].to_numpy(), sources[lang], langs.loc[lang])
                    sums[lang] += pairs
                    yield rows("term", lang, names.take(pa.array(source)), piece["term"].take(pa.array(word)), value)
        for lang, pairs in sums.items():
            names = pa.array(sources[lang]["source"], pa.string())
            for a, values in enumerate(pairs):
                yield rows("pair", lang, names.take(pa.array(np.full(len(names), a))), names, values)

    found = saved(kept.mapInArrow(compare, "part string, lang string, source string, item string, value long"), "source-differences")
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    summed = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = others.join(summed, ["lang", "source", "item"], "left").fillna(0, "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns).union(terms.select(columns))
