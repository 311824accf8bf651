"""SparkSession settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed join
    # partitions (one customer can hold a large share of all time entries) and
    # switch to broadcast joins only once a side's real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (exact de-duplication across a whole stream) lives in RocksDB
    # so it spills to disk instead of filling executor heaps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Spark's own setting: shuffle files go when the query that wrote them has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "opsgraph",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with RECOMMENDED_CONF applied.

    On a cluster leave `master` as None so spark-submit decides; size
    `shuffle_partitions` so one partition holds roughly 100-200 MB of shuffle data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder that holds checkpoints and intermediate tables.

    It is the one that spark.checkpoint.dir names, else a folder below
    spark.sql.warehouse.dir, which the driver and all executors share as well.
    """
    path = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below shared_dir for one run of the job `name`."""
    return f"{shared_dir(spark)}/opsgraph/{name}-{uuid.uuid4().hex[:12]}"


def prefiltered(rows: int) -> dict[str, str]:
    """Settings for `materialize` when few of a large table's rows match the `rows` it is joined to.

    Spark then builds a Bloom filter of these, if a condition selects them, and the shuffle
    carries little more than the matching rows. The filter takes a byte for each row, 32 MB at most.
    """
    bits = min(8 * max(rows, 1), 1 << 28)
    return {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in {
        "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1TB", "expectedNumItems": str(max(rows, 1)),
        "maxNumItems": str(max(rows, 1)), "numBits": str(bits), "maxNumBits": str(bits)}.items()}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Spark runs the queries inside the block with `settings`; afterwards the earlier ones hold again."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


# Settings that keep the memory and reads of a task bounded while the tables grow: shuffles start with
# many partitions, and Spark joins neighbours up to 16 MB, which take some hundred MB of memory. A small
# fixed number of partitions would give each task a share of the whole input instead.
SMALL_TASKS = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "512",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def materialize(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Run `df` once, store its rows as a Parquet table in a new run_dir and read it back.

    Later plans start from the stored files, so they stay short, and a lost executor
    costs only a reread. Compressed columns take far less room than checkpointed rows.
    Nobody needs the shuffle files once the table is stored, so executors delete them then;
    jobs of many steps would otherwise fill their disks. See also `passing_tables`.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    store_part(df, path, settings)
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def store_part(df: DataFrame, path: str, settings: dict[str, str] | None = None) -> None:
    """Store `df` at the new `path` as `materialize` does, for a table that grows by one folder at a time."""
    with session_settings(df.sparkSession, {SHUFFLE_CLEANUP: "true"} | (settings or {})):
        df.write.option("compression", "zstd").parquet(path)


_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """When the block ends, the tables that `materialize` stored inside it are emptied.

    A table that is read later is stored with the yielded function instead, which takes the same
    arguments; it stays, or goes with the block around this one.
    """
    outer, made = _PASSING.get(), []

    def keep(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
        inside = _PASSING.set(outer)
        try:
            return materialize(df, name, settings)
        finally:
            _PASSING.reset(inside)

    block = _PASSING.set(made)
    try:
        yield keep
    finally:
        _PASSING.reset(block)
    for path in made:
        spark.range(0, 0, 1, 1).write.mode("overwrite").parquet(path)


def checked_broadcast(df: DataFrame, rows: int, max_rows: int = 500_000) -> DataFrame:
    """`df` marked for a broadcast join if its counted `rows` are few, else as it is.

    Without the mark Spark joins by its own choice, which holds at any size. Meant for
    tables of a few numeric columns, where 500,000 rows take some tens of MB.
    """
    return F.broadcast(df) if rows <= max_rows else df
