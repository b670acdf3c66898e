"""Corpus jobs over a folder of tables: ``documents``, ``benchmark``, ``labels`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_bpe, fuzzy_lines, heap_clusters, near_duplicates, personal_data, phrase_index, quality_votes, ranked_search,
                        source_mix, token_files, toxic_passages, url_filter, web_archive)
from strata.llm.staging import scratch_folder

# host, path and verdict of the standing crawl rules
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents nearly repeat each other (four-word shingles), and which one of each group stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each training document repeats benchmark items."""
    found = phrase_index.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("item_ids", ","), 256)).drop("item_ids")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.digests(byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return fuzzy_lines.dedupe_lines(_table(spark, folder, "documents")).select("doc.doc_id", "text", "n_lines", "n_dropped")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, rule votes and the resulting verdict on each document."""
    return quality_votes.judge_documents(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, by rule or else by the learned model."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    manifest = web_archive.write_archive(_table(spark, folder, "pages"), scratch_folder(spark, "archive"))
    return web_archive.read_archive(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels; the rest is marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxic_passages.score_documents(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("probability").alias("score"),
                         (F.col("probability") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in all documents."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as compressed token ids and read back, with each document's place and checksum."""
    manifest = token_files.write_files(_table(spark, folder, "documents"), scratch_folder(spark, "token-ids"),
                                       tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_files(manifest, with_ids=False)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten training documents that resemble each benchmark item most by their words."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What one and a half passes over the corpus take of each document if sources weigh 3, 1 and 2 in turn."""
    in_turn = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("rank") % 3 + 1).cast("int"))
    return source_mix.mix_sources(_table(spark, folder, "documents"), in_turn, share=1.5)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 40 clusters, with each vector's squared distance to its centroid."""
    return heap_clusters.cluster_vectors(_table(spark, folder, "embeddings"), clusters=40, rounds=5, dim=64, seed=2)
