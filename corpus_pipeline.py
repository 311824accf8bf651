"""From raw documents to the shards of a training corpus.

Each stage takes all documents that the one before kept, as a Parquet table. run() writes the
stages' tables to the shared work folder and returns the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgraph.llm import decontamination, language, mixing, ngram_join, sharding
from opsgraph.llm.queries import SHARDS
from opsgraph.llm.text import word_count
from opsgraph.session import checked_broadcast, materialize, passing_tables
from opsgraph.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters and doubtful ones go."""
    return language.identify(docs, language.train(docs)).where("NOT rejected").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the least doc_id.

    Rows are told apart by a stored number, so repeated and NULL doc_ids do no harm.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    found = ngram_join.near_duplicates(numbered.withColumn("_place", place), key="_place")
    copies = materialize(found.where("component_id._row != doc_id._row").select("doc_id._row"), "near-copies")
    return numbered.join(checked_broadcast(copies, copies.count()), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their weights; a document can be taken twice or left out."""
    scheduled = mixing.schedule(docs.withColumn("_words", word_count(F.col("text"))), "_words")
    return mixing.mix(scheduled).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard, all shards of near-equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    return sharding.assign_shards(docs, SHARDS, size, F.col("text")).drop("slot")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with passing_tables(spark) as keep:
            docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
