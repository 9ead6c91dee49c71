"""Benchmark passages in documents, also with other numbers, names or units.

Both sides become templates: numbers, units and names turn into typed placeholders. A hash
join of template windows finds candidates, whose windows are then compared one by one. A
placeholder must be filled consistently: wherever the benchmark repeats a value, the
document repeats its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.llm.common import saved

WIDTH = 5
UNITS = ("km|cm|mm|m|miles?|feet|foot|inch(?:es)?|kg|g|mg|grams?|pounds?|lbs?|ounces?|l|ml|lit(?:er|re)s?|gallons?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?|mph|kmh")
#: Share of a match's value pairs that may contradict an earlier pair; it must stay below.
CONTRADICTIONS = 0.2


def template(text: Column, values: bool = False) -> Column:
    """The text as lower-case words parted by single blanks, with ``unit_``, ``num_`` and
    ``name_`` for units, numbers and names; ``values`` appends what each one stands for.

    A name is a capitalised word that follows another word within a sentence. One that opens
    a sentence may be a name or not, and becomes ``open_`` with the word itself.
    """
    value = "$1" if values else ""
    text = F.regexp_replace(text, r"_|(?<=\d)[.,:/](?=\d)", "")
    text = F.regexp_replace(text, rf"(?<=\d)[ -]?({UNITS})\b", f" unit_{value} ")
    text = F.regexp_replace(text, r"(\d+)", f" num_{value} ")
    text = F.regexp_replace(text, r"(?<=[\p{L}\d_,;] )(\p{Lu}\p{Ll}+)", f"name_{value}")
    text = F.regexp_replace(text, r"(?<![\p{L}\d_])(\p{Lu}\p{Ll}+)", "open_$1")
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}_]+", " "))


def _readings(words: Column) -> Column:
    """Hashes of a window with sentence openings read as plain words and, if it has any, as names."""
    def bare(text: Column) -> Column:
        return F.xxhash64(F.regexp_replace(text, r"_[^ ]+", "_"))

    plain = bare(F.replace(words, F.lit("open_"), F.lit("")))
    return F.when(F.contains(words, F.lit("open_")), F.array(plain, bare(F.replace(words, F.lit("open_"), F.lit("name_"))))).otherwise(F.array(plain))


def _windows(frame: DataFrame, *keys: str) -> DataFrame:
    """``keys, at, window, reading, words`` for every run of WIDTH template words in ``text``.

    ``window`` tells windows apart; they match where any ``reading`` of theirs is equal.
    """
    words = frame.select(*keys, F.split(template(F.col("text"), values=True), " ").alias("words"))
    starts = F.sequence(F.lit(1), F.size("words") - WIDTH + 1)
    placed = (words.where(F.size("words") >= WIDTH).select(*keys, "words", F.explode(starts).alias("at"))
              .select(*keys, "at", F.slice("words", F.col("at"), WIDTH).alias("words")))
    read = placed.select(*keys, "at", "words", _readings(F.array_join("words", " ")).alias("readings"))
    return read.select(*keys, "at", F.get("readings", F.lit(0)).alias("window"), F.explode("readings").alias("reading"), "words")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, share`` for each document that holds a benchmark item.

    ``share`` is the part of the item's five-word template windows found in the document,
    at least ``similarity``. Items shorter than nine words are too short to tell a passage
    by and match nothing. Rows that share an id count as one. Null ids and texts take no part.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = saved(_windows(benchmark.where("item_id is not null and text is not null"), "item_id"), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.countDistinct("window").alias("n")).where(F.col("n") >= WIDTH)
    # Neighbouring windows of a document that don't overlap are enough to find candidates:
    # a passage of nine words holds one of them wherever it starts.
    steps = F.regexp_extract_all(template(F.col("text")), F.lit(rf"(?:[^ ]+ ){{{WIDTH - 1}}}[^ ]+"), F.lit(0))
    probes = docs.select("doc_id", F.explode(steps).alias("words")).select("doc_id", F.explode(_readings(F.col("words"))).alias("reading"))
    pairs = saved(probes.join(items.select("item_id", "reading").distinct(), "reading")
                  .select("doc_id", "item_id").distinct(), "benchmark-candidates")

    # saved first, or the optimizer would make templates of all texts before the join
    suspects = _windows(saved(docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"), "benchmark-suspects"), "doc_id").drop("window")
    wanted = items.select("item_id", "window", "reading", F.col("at").alias("item_at"), F.col("words").alias("item_words"))
    matches = suspects.join(wanted, "reading").withColumn("shift", F.col("at") - F.col("item_at"))
    # an opening word that stays the same says nothing of names
    slots = F.filter(F.zip_with("item_words", "words", lambda a, b: F.struct(
        F.replace(a, F.lit("open_"), F.lit("name_")).alias("item_words"), F.replace(b, F.lit("open_"), F.lit("name_")).alias("words"),
        (F.contains(a, F.lit("_")) & ~(F.startswith(a, F.lit("open_")) & (F.substring_index(a, "_", -1) == F.substring_index(b, "_", -1)))).alias("filled"))),
        lambda x: x["filled"])
    laid = (matches.groupBy("doc_id", "item_id", "shift")
            .agg(F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots")))
    values = F.size(F.array_distinct(F.transform("slots", lambda x: x["item_words"])))
    return (laid.where(F.size("slots") - values < CONTRADICTIONS * F.greatest(F.size("slots"), F.lit(1)))
            .select("doc_id", "item_id", F.explode("windows").alias("window")).distinct()
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("found"))
            .join(sizes, "item_id").select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("share"))
            .where(F.col("share") >= similarity))
