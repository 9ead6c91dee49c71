"""Removal of passages that repeat earlier text.

Texts are cut into lines by their content: a line starts at every word whose hash is divisible
by three, so equal passages have equal lines wherever they stand, with or without punctuation.
Hashes of four lines in a row are winnowed: the smallest of each four neighbours is a mark, and
every passage of seven lines (about twenty words) is sure to hold one.

Marks are joined with the first place that has the same one. That gives two texts and how far
they are shifted against each other, and the match is extended both ways by comparing them word
by word. Runs of equal words that are long enough are cut from the later text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import saved
from seglab.operators.relational import likely_matches

BLANKS = " \n\r\t"
#: Characters of scripts that write words without blanks; each counts as a word.
UNPARTED = "[฀-࿿က-႟ក-៿⺀-鿿豈-﫿]"
#: What lies between words, and where a word begins.
GAPS = {False: r"\s+", True: rf"\s+|(?<={UNPARTED})(?=\S)"}
STARTS = {False: r"(?<=\s)(?=\S)", True: rf"(?<=\s)(?=\S)|(?<={UNPARTED})(?=\S)"}
#: Lines hashed together, and words on either side of its marks that a match is compared over.
LINES, REACH = 4, 64
#: Equal words in a row that are worth measuring.
FEW_WORDS = 8
#: Last word of a run that is a whole text.
WHOLE = 2**31 - 1
TEXT = ["doc_id", "text_hash"]


def _split(by: dict[bool, str]) -> Column:
    """``text`` split by a pattern; texts mostly of three-byte characters have their own."""
    return F.when(F.octet_length("text") > 2 * F.length("text"), F.split("text", by[True])).otherwise(F.split("text", by[False]))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where a later filter takes over the expression.

    Spark may copy a column's expression into each place that reads it. Within a loop over the
    words of a text, it would be worked out again for each word.
    """
    return F.transform(F.array(value), use)[0]


def _words(texts: DataFrame) -> DataFrame:
    """``doc_id, text_hash, words``: a short hash of every word; a match needs many equal ones in a row."""
    return texts.select(*TEXT, F.transform(_split(GAPS), lambda word: (F.hash(word) % 32768).cast("smallint")).alias("words"))


def _marks(words: DataFrame) -> DataFrame:
    """``mark, doc_id, text_hash, at``: winnowed hashes of lines, and the word where each begins.

    Every line becomes a row that still has the whole text's words, since Spark compiles what is
    done with rows but not what is done with the entries of an array.
    """
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) % 3 == 0)
    # the outer form, as Spark would work out the array once more to leave out empty ones
    lines = words.withColumn("starts", starts).select("*", F.posexplode_outer("starts").alias("line", "start"))
    lines = lines.select(*TEXT, "words", *(F.get("starts", F.col("line") + n).alias(f"start_{n}") for n in range(-1, 2 * LINES)))

    def hashed(n: int) -> Column:
        start, end = F.col(f"start_{n}"), F.col(f"start_{n + LINES}")
        return F.when(start.isNotNull() & end.isNotNull(), F.xxhash64(F.slice("words", start + 1, end - start)))

    near = [f"hash_{n}" for n in range(-1, LINES)]
    hashes = lines.select("*", *(hashed(n).alias(name) for n, name in enumerate(near, -1)))
    least = hashes.withColumns({"mark": F.least(*near[1:]), "before": F.when(F.col(near[0]).isNotNull(), F.least(*near[:-1]))})
    at = F.coalesce(*(F.when(F.col(name) == F.col("mark"), F.col(f"start_{n}")) for n, name in enumerate(near[1:])))
    # where the smallest changes, a new mark begins
    new = F.col(near[1]).isNotNull() & ~F.col("mark").eqNullSafe(F.col("before"))
    return least.select("mark", *TEXT, F.explode(F.when(new, F.array(at))).alias("at"))


def _equal_runs(pairs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, runs``: first and last word of each long run, if any, that ``words`` shares with ``source_words``."""
    spans = pairs.withColumns({
        "first": F.greatest(F.col("low") - REACH, F.col("shift"), F.lit(0)),
        "end": F.least(F.col("high") + REACH, F.size("words"), F.size("source_words") + F.col("shift"))})
    unequal = F.filter(F.sequence("first", F.col("end") - 1), lambda i: F.get("words", i) != F.get("source_words", i - F.col("shift")))
    # a column of its own, so that the words are compared once and not for each use
    breaks = spans.select(*TEXT, F.concat(F.array(F.col("first") - 1), unequal, F.array("end")).alias("breaks"))
    runs = F.zip_with("breaks", F.slice("breaks", F.lit(2), F.size("breaks")), lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    return breaks.select(*TEXT, F.filter(runs, lambda run: run["last"] - run["first"] + 1 >= FEW_WORDS).alias("runs"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, runs``: numbers [first, last] of words that repeat earlier text.

    Texts count by ascending ``doc_id``; a passage may also repeat within one. Rows that repeat
    an id and text are one text. A whole text that stands under an earlier id is one run. Rows
    without id or text take no part.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    keys = saved(texts.select(*TEXT), "passage-texts")
    copied = keys.groupBy("text_hash").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last")).where("original < last").drop("last")
    copies = saved(keys.join(copied, "text_hash").where("doc_id > original").select(*TEXT), "passage-copies")

    marks = saved(_marks(_words(texts)), "passage-marks")
    place = F.struct(*TEXT, "at")
    firsts = saved(marks.groupBy("mark").agg(F.min(place).alias("source"), F.count("*").alias("places")).where("places > 1").drop("places"), "passage-sources")
    same_id = F.col("doc_id") == F.col("source.doc_id")
    same_text = F.col("text_hash") == F.col("source.text_hash")
    matches = saved(marks.join(firsts, "mark").where((place > F.col("source")) & (same_id == same_text))
                    .groupBy(*TEXT, F.col("source.doc_id").alias("source_id"), F.col("source.text_hash").alias("source_hash"),
                             (F.col("at") - F.col("source.at")).alias("shift"))
                    .agg(F.min("at").alias("low"), F.max("at").alias("high")).join(copies, TEXT, "left_anti"), "passage-matches")
    # only the words of texts that have matches are shuffled
    later = _words(likely_matches(texts, matches, TEXT))
    earlier = _words(likely_matches(texts, matches.select(F.col("source_id").alias("doc_id"), F.col("source_hash").alias("text_hash")), TEXT))
    sources = earlier.select(F.col("doc_id").alias("source_id"), F.col("text_hash").alias("source_hash"), F.col("words").alias("source_words"))
    runs = _equal_runs(matches.join(later, TEXT).join(sources, ["source_id", "source_hash"]))
    whole = copies.select(*TEXT, F.array(F.struct(F.lit(0).alias("first"), F.lit(WHOLE).alias("last"))).alias("runs"))
    found = runs.unionByName(whole).groupBy(*TEXT).agg(F.array_distinct(F.flatten(F.collect_set("runs"))).alias("runs"))
    # not before the aggregate, where Spark would compare the words again for the filter
    return found.where("size(runs) > 0")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the characters cut in ``n_removed``.

    The first occurrence stays, and so does any passage of fewer than ``min_chars`` characters.
    A text that repeats earlier text throughout becomes empty. Every row and every other column
    is kept, and texts without repetition stay as they are. Rows that repeat an id and text all
    get the same text.
    """
    found = saved(repeated_runs(docs), "passage-runs")
    runs = found.select(F.col("doc_id").alias("_line_id"), F.col("text_hash").alias("_line_hash"), F.col("runs").alias("_line_runs")).hint("merge")
    same = (F.col("doc_id") == F.col("_line_id")) & (F.xxhash64("text") == F.col("_line_hash"))
    def long(words: Column) -> Column:
        return F.filter("_line_runs", lambda r: F.length(F.array_join(F.slice(
            words, r["first"] + 1, F.least(r["last"], F.size(words)) - r["first"] + 1), "")) >= min_chars)

    def without(words: Column, cuts: Column) -> Column:
        return F.array_join(F.filter(words, lambda _, i: ~F.exists(cuts, lambda r: (r["first"] <= i) & (i <= r["last"]))), "")

    parts = _once(_split(STARTS), lambda words: _once(long(words), lambda cuts: F.when(F.size(cuts) > 0, without(words, cuts))))
    left = F.when(F.get("_line_runs", F.lit(0))["last"] == WHOLE, F.when(F.length("text") >= min_chars, "")).otherwise(parts)
    # only texts that may have such runs are shuffled
    cut = (likely_matches(docs, found, ["doc_id"]).join(runs, same, "left")
           .withColumn("_line_kept", F.coalesce(F.when(F.col("_line_runs").isNotNull(), left), "text")))
    removed = F.coalesce(F.length("text") - F.length("_line_kept"), F.lit(0)).cast("long")
    cut = (cut.withColumn("n_removed", removed).withColumn("text", F.col("_line_kept"))
           .drop("_line_id", "_line_hash", "_line_runs", "_line_kept"))
    return cut.union(likely_matches(docs, found, ["doc_id"], others=True).withColumn("n_removed", F.lit(0).cast("long")))
