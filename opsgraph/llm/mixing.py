"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served again from the start
when it is through. A document's virtual finish time is the number of words its source
has served up to its end, divided by the source's weight. Taking documents in the order of
these times gives every waiting source words in proportion to its weight, and the mix ends
at the time at which the total budget is spent. A source that has been served as often as
allowed drops out, and the others share what it would have got.

That last time follows from the sizes of the sources alone, so documents are compared with
it where they are; only the finished mix is range-sorted by its times. A source's running
word counts are made in buckets of the shuffled order, so a source that holds a third of
all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.llm.text import share_of_hash
from opsgraph.session import checked_broadcast, materialize


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, passes: int) -> DataFrame:
    """(source, source_size) plus weight and target, both doubles.

    Sources take the `weights` in turn, by code point with NULL last. They share `budget`
    times all words in proportion to them, but none more than `passes` times its own size.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    full_at = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, 0)
    known = (sizes.withColumn("weight", F.get(cycle, place % len(weights)))
             .withColumns({"limit": F.col("source_size") * float(passes)})
             .withColumn("full_at", F.col("limit") / F.col("weight"))
             .withColumns({"spent": F.sum("limit").over(full_at),
                           "waiting": F.sum("weight").over(everything) - F.sum("weight").over(full_at),
                           "budget": F.sum("source_size").over(everything) * budget})
             # the words served in all at the time at which this source is through
             .withColumn("served", F.col("spent") + F.col("full_at") * F.col("waiting")))
    last = F.max(F.when(F.col("served") <= F.col("budget"),
                        F.struct("full_at", "served", "waiting"))).over(everything)
    start = F.sum("weight").over(everything)
    end = (F.coalesce(F.col("last.full_at"), F.lit(0.0))
           + F.coalesce(F.try_divide(F.col("budget") - F.coalesce("last.served", F.lit(0.0)),
                                     F.coalesce("last.waiting", F.col("start"))), F.lit(0.0)))
    return (known.withColumns({"last": last, "start": start})
            .select("source", "source_size", "weight", F.least("limit", end * F.col("weight")).alias("target")))


def schedule(docs: DataFrame, size: str, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
             passes: int = 2, rows_per_bucket: int = 100_000) -> DataFrame:
    """`docs` plus source_size, weight, target, served and copies.

    `docs` has a column `source` and the words of each document in column `size`. served
    counts the words of its source up to the document's end in the first pass; copies says
    how often the mix takes the document, 0 to `passes`. Documents are taken whole, so a
    source gets its target less a part of one document. NULL sources are one source.
    Repeated rows are rows of their own; a document without words costs nothing. The order
    is a hash of the rows, so reruns agree. Columns named _at or _bucket must not occur.
    """
    rows = docs.withColumn("_at", share_of_hash(*docs.columns))
    sizes = materialize(rows.groupBy("source").agg(F.sum(size).alias("source_size"), F.count("*").alias("n")),
                        "mix-sources")
    sources, n = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    targets = materialize(source_targets(sizes.drop("n"), weights, budget, passes), "mix-targets")
    rows = rows.withColumn("_bucket", F.floor(F.col("_at") * max(64, n // rows_per_bucket)))
    order = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(
        rows.groupBy("source", "_bucket").agg(F.sum(size).alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0))).drop("words")
        .alias("b").join(checked_broadcast(targets, sources).alias("t"), F.expr("b.source <=> t.source"))
        .select(F.col("b.source").alias("s"), F.col("_bucket").alias("k"), "before", "source_size", "weight",
                "target"), "mix-buckets")
    queue = Window.partitionBy("source", "_bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("served", F.sum(size).over(queue))
            .join(checked_broadcast(before, before.count()), F.expr("source <=> s AND _bucket = k")))
    left = F.try_divide(F.col("target") - F.col("before") - F.col("served"), "source_size")
    return (rows.withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(passes), F.floor(
                F.coalesce(left, F.lit(0.0))) + 1)).cast("int"))
            .withColumn("served", F.col("before") + F.col("served"))
            .drop("_at", "_bucket", "s", "k", "before"))


def mix(scheduled: DataFrame) -> DataFrame:
    """The mix itself: a row for each copy taken, range-sorted by its virtual finish time."""
    again = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return (scheduled.where("copies > 0").withColumn("pass", again)
            .withColumn("finish", (F.col("served") + F.col("pass") * F.col("source_size")) / F.col("weight"))
            .orderBy("finish"))
