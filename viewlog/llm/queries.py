"""The text operators applied to whole tables: each function takes (spark, folder of tables).

Tokenizer files are read from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog import settings
from viewlog.llm import (byte_pairs, chat_repair, chat_windows, language, mixing, nearest, quality_model,
                         quality_rules, sentence_pieces, shingle_join, source_terms, token_counts, web_archive)
from viewlog.llm.columns import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted as budgeted windows, and what those say when read back."""
    windows = chat_windows.format_windows(conversations, tokenizer_file("byte_bpe_50k.json"))
    return chat_windows.digest_windows(windows)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a new content-addressed archive in the shared folder, then read back from it."""
    path = f"{settings.shared_dir(spark)}/archive-{uuid.uuid4().hex}"
    web_archive.write_archive(table(spark, folder, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 512."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                     limit=512, keep=["doc_id"])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a classifier that learned from the labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    weights = quality_model.train(docs, table(spark, folder, "labels"), "quality", where=~held_out(F.col("doc_id")))
    scored = quality_model.score(docs, weights, keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to ids and decoded again, with digests of both."""
    return byte_pairs.round_trip_digests(table(spark, folder, "documents"),
                                         tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep=["doc_id"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the rule cascade."""
    return quality_rules.judge(table(spark, folder, "documents"), keep=["doc_id"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner products, in steps of 1/64."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & ~bad).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return nearest.top_scores(vectors, F.col("vec_id") % 20 == 0, k=20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates: five-word shingles, similarity of 80% or more."""
    return shingle_join.find_similar(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    return mixing.words_taken(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted by context trees that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = language.train(docs, where=~held_out(F.col("doc_id")))
    found = language.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, with digests of both."""
    return sentence_pieces.round_trip_digests(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                              keep=["doc_id"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of the conversations in ``turns`` and their cheapest repair.

    There is a row for each ``conv_id`` of ``conversations``; one without turns
    has no faults and nothing to repair.
    """
    found = (conversations.select("conv_id").distinct().join(chat_repair.turn_gaps(turns), "conv_id", "left")
             .join(chat_repair.summarize(chat_repair.repair(turns)), "conv_id", "left"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's wording differs from the other sources of its language, and which terms it prefers."""
    return source_terms.compare_sources(table(spark, folder, "documents"))
