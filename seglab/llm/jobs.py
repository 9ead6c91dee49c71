"""Corpus jobs over a folder of Parquet tables, with production parameters.

Each takes a session and the folder and returns the whole result of one operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab.llm import (
    archive,
    decontamination,
    divergence,
    extraction,
    language,
    lines,
    neardup,
    negatives,
    ngrams,
    packing,
    private,
    search,
    toxicity,
)
from seglab.llm.common import id_remainder, read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language.fit(docs.where(~F.coalesce(held_out, F.lit(True))))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    learn = ~F.coalesce(held_out, F.lit(True))
    model = toxicity.fit(docs.where(learn), read_table(spark, folder, "labels").where(learn))
    scored = toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    found = private.find_spans(read_table(spark, folder, "documents"))
    count = {f"n_{kind}": F.coalesce(F.regexp_count("base", F.lit(f"{kind}:")), F.lit(0)).cast("long")
             for kind in private.KINDS}
    return found.select("doc_id", *(c.alias(name) for name, c in count.items()),
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, folder, "documents"), tokenizer, 2048)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document: 85 % of three-word shingles shared."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated web archives and list the records read back."""
    pages = read_table(spark, folder, "pages")
    records = archive.rewrite(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest inner products for every hundredth embedding, in steps of 1/1024."""
    rows = read_table(spark, folder, "embeddings").where(search.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    return search.top_k(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it found."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with passages cut that repeat earlier text."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth labelled embedding, with scores in steps of 1/256."""
    rows = embeddings.where(search.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return negatives.mine(rows.select(F.col("vec_id").alias("id"), "label", whole.alias("vector")), F.col("id") % 100 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is held out of the model."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    model = ngrams.fit(docs.where(~F.coalesce(held_out, F.lit(True))))
    return ngrams.score(docs.select("doc_id", "text", held_out.alias("held_out")), model)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of every source of a language from the others, and the words behind it."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
