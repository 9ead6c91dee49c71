"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in turn. Each one's result is written as Parquet below the shared
folder and read again as the next one's documents, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab.llm import decontamination, language, lines, neardup, packing
from seglab.llm.common import read_table, saved

LEAST_CONFIDENCE = 0.5
SEQUENCE_TOKENS = 2048


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages; drop those without words."""
    guessed = language.identify(docs, language.fit(docs), names=("_language", "_confidence"))
    known = (F.col("_language") != language.UNDETERMINED) & (F.col("_confidence") >= LEAST_CONFIDENCE)
    return guessed.where(known).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text; documents that hold nothing else go."""
    cut = lines.drop_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | (F.btrim("text", F.lit(lines.BLANKS)) != "")
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows that repeat a kept id and text are copies of that document, and one of them stays.
    """
    groups = saved(neardup.near_duplicates(docs, width=5, percent=80), "near-duplicates")
    gone = groups.where(~F.col("kept")).select("doc_id").distinct().hint("merge")  # grows with the corpus
    left = docs.join(gone, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = saved(decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")), "contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
