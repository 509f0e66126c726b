"""The operators of this package, applied to the text tables of a folder.

Each function takes (spark, folder) and returns one row per document, page or turn. The folder holds
``documents``, ``benchmark``, ``pages``, ``labels`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    chat_roles, collocations, decontamination, html_wrappers, languages, lm_scoring, mixing, quality, ranked_search, sharding, simhash,
    token_files, toxicity,
)
from orderlens.session import fresh_work_dir

SHARDS = 8


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, plus one for its end; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 13-word passages of benchmark items, and of which items."""
    found = decontamination.contamination(
        read(spark, folder, "documents"), "doc_id", "text", read(spark, folder, "benchmark"), "item_id", "text"
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    found = html_wrappers.extract_main_text(pages, "url", "html")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat turn with its repaired role and its part of the formatted conversation."""
    return chat_roles.repair_roles(read(spark, folder, "conversations"), "conv_id", "turn", "role", "text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its slot there, and its shard if there were one more."""
    documents = read(spark, folder, "documents").select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(documents, "doc_id", [1.0] * SHARDS)
    placed = sharding.assign_shards(placed, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    numbered = sharding.number_slots(placed, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score. A third of the ids is never learned from, to measure accuracy."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, folder, "labels").where(~held_out)
    model = toxicity.fit_toxicity(documents, "doc_id", "text", labels, "doc_id", "toxic")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether it passes the quality rules."""
    judged = quality.judge_documents(read(spark, folder, "documents"), "doc_id", "source", "text")
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.size("removed_lines").alias("n_frequent_lines"),
    )


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, read the files back, and return each document's place and checksum.

    ``tokenizer`` is the path of a tokenizer file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = fresh_work_dir(spark, "token-blocks")
    token_files.write_token_blocks(read(spark, folder, "documents"), "doc_id", "text", path, files)
    return token_files.document_tokens(token_files.read_token_blocks(spark, files))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies, named by the group's smallest id."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"), "doc_id", "text")
    return groups.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, with sources weighted 3, 1, 2 in turn."""
    documents = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(documents, "source", "size", ["doc_id", "size"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a network trained on all documents."""
    scored = lm_scoring.pseudo_likelihood(read(spark, folder, "documents"), "doc_id", "text")
    return scored.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language. A fifth of the ids is never learned from, to measure accuracy."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.fit_languages(documents.where(~held_out), "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"), languages.identify_languages(F.col("text"), model).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.language").alias("lang_pred"), F.col("f.share").alias("score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    found = collocations.collocations(read(spark, folder, "documents"), "lang", "text")
    return found.withColumnRenamed("group", "lang").withColumn("rank", F.col("rank").cast("long"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = read(spark, folder, "benchmark").select("item_id", "text").distinct()
    found = ranked_search.search(read(spark, folder, "documents"), "doc_id", "text", items, "item_id", "text")
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
