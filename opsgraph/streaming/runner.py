"""Shared pieces of the streaming jobs: file sources, sinks and restart-safe writes.

Progress lives in a checkpoint folder per query. Sinks are either Spark's file sink
(exactly-once through its commit log) or foreachBatch writers that key every write
by the micro-batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def export_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                  file_format: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in `landing_dir`, oldest first, read with the declared schema.

    A micro-batch takes all files that have landed, or `max_files_per_trigger` of them.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        reader = reader.option("header", True).option("escape", '"').option("enforceSchema", False)
    return reader.load(landing_dir)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write `df` as partition batch_id=<batch_id> of `path`, replacing only that partition."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by write_batch_partition, without the batch column (empty if none)."""
    try:
        with_batch = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
        return spark.read.schema(with_batch).parquet(path).select(*schema.fieldNames())
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def run_complete(stream: DataFrame, checkpoint_dir: str, table_path: str) -> None:
    """Run an aggregate to the end of the available input, storing its full result
    after every micro-batch (complete mode, so each write replaces the last)."""
    def store(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    run_foreach_batch(stream, checkpoint_dir, store, output_mode="complete")


def run_append(stream: DataFrame, checkpoint_dir: str, table_path: str) -> None:
    """Append a stream's rows to a Parquet table through the exactly-once file sink."""
    query = (stream.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_foreach_batch(stream: DataFrame, checkpoint_dir: str,
                      handler: Callable[[DataFrame, int], None], output_mode: str = "append",
                      available_now: bool = True, processing_time: str | None = None):
    """Start `stream` with `handler` per micro-batch; with `available_now` it drains
    the available input and returns, otherwise the running query is returned."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=processing_time or "1 second").start()
