"""Training corpus pipeline: from raw documents to token ids.

Each stage takes the documents that its predecessor left and returns those
that stay, with the columns of ``documents``; the last one returns their
tokens.  Every stage's result is written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, corpus_queries, fuzzy_lines, near_duplicates, phrase_index, quality_votes
from strata.llm.staging import discard, settled


def _matching(docs: DataFrame, found: Callable[[], DataFrame], how: str) -> DataFrame:
    """A semi or anti join on the document id in which nulls are equal.

    Only the ids found are stored, so what it took to find them is deleted
    before the next stage needs the space.
    """
    other = settled(lambda: found().select(F.col("doc_id").alias("_id")).distinct(), "found-documents")
    return docs.join(other, docs["doc_id"].eqNullSafe(other["_id"]), how).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _matching(docs, lambda: quality_votes.judge_documents(docs).where("kept"), "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which nothing is left."""
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    left = fuzzy_lines.dedupe_lines(docs).where("n_dropped = 0 or trim(text) != ''")
    return left.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _matching(docs, lambda: near_duplicates.near_duplicates(docs).where("not kept"), "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _matching(docs, lambda: phrase_index.contamination(docs, benchmark).where("contaminated"), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    ranks = corpus_queries.tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; only the last one's result stays on disk."""
    docs, stored = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in STAGES:
        docs = settled(lambda: stage(spark, docs, folder), name.replace(" ", "-"))
        discard(*stored)
        stored = [docs]
    return docs
