"""Streaming ingestion of invoice exports into a cleaned table plus a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgraph import schemas
from opsgraph.functions.money import parse_amount
from opsgraph.streaming import runner


def ingest_invoices(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str,
                    quarantine_dir: str, file_format: str = "parquet") -> None:
    """Drain the invoice files in `landing_dir` into `table_dir` (parsed amounts) and
    `quarantine_dir` (rows whose present money text does not parse, kept as text).

    Repeats are removed across the whole stream before parsing. Each micro-batch
    writes its own batch_id partition of both tables, so a replayed batch replaces
    its earlier attempt and a restart neither loses nor repeats rows.
    """
    stream = runner.export_stream(spark, landing_dir, schemas.INVOICES, file_format).dropDuplicates()

    def store(batch: DataFrame, batch_id: int) -> None:
        # Both tables are written from the stored batch, so repeats are looked up once.
        batch = batch.withColumn("Parsed", parse_amount("Amount")).persist()
        runner.write_batch_partition(
            batch.select("Customer_Name", "Invoice_Number", F.col("Parsed").alias("Amount"), "Date"),
            table_dir, batch_id)
        runner.write_batch_partition(
            batch.where(F.col("Amount").isNotNull() & F.col("Parsed").isNull())
            .select("Customer_Name", "Invoice_Number", "Amount", "Date"),
            quarantine_dir, batch_id)
        batch.unpersist()

    runner.run_foreach_batch(stream, checkpoint_dir, store)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return runner.read_batches(spark, table_dir, schemas.CLEAN_INVOICES)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return runner.read_batches(spark, quarantine_dir, schemas.INVOICES)
