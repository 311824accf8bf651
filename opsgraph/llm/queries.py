"""The corpus operators over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgraph.llm import (decontamination, exact_dedup, language, mixing, ngram_join, packing, passages, phrases,
                          scoring, sharding, token_files, url_filter)
from opsgraph.llm.text import one_spaced, word_count
from opsgraph.session import run_dir
from opsgraph.tables import load

SHARDS = 24
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS, END_OF_PACKED = 2048, 0
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _fold(key: str = "doc_id") -> Column:
    """One of five folds for each document, by the checksum of its doc_id as text."""
    return F.crc32(F.col(key).cast("string")) % 5


def sampled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, in shards of near-equal bytes."""
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    return (sharding.assign_shards(docs, SHARDS, F.col("size"), F.col("text_hash")).drop("text_hash")
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages that an earlier document already has, with their offsets."""
    return passages.repeated_passages(load(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return ngram_join.near_duplicates(load(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, length and checksum of every document's token ids, read back from the written files."""
    path = run_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(load(spark, tables_dir, "documents"), path, tokenizer, END_OF_DOCUMENT)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times all words takes."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.schedule(docs, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of the training."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_fold() != 0))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score", "rejected")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document; a fifth of them is held out of the training."""
    return scoring.score(load(spark, tables_dir, "documents"), _fold() == 1)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to block or allow every page, by rules and by the model for the others."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return decontamination.matches(docs, load(spark, tables_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of every group of equal texts."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text").withColumn(
        "text_sha256", F.sha2(one_spaced(F.col("text")), 256))
    return exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pieces(load(spark, tables_dir, "documents"), ranks, SEQUENCE_TOKENS, END_OF_PACKED)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def phrase_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of two or three words in each language."""
    return phrases.collocations(load(spark, tables_dir, "documents"))
