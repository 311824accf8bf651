"""Shards of near-equal size by sampled splitters.

Rows get a total order: a group key (documents with equal texts share one), then the row.
A sample in which a row's chance grows with its size gives quantile boundaries, which cut
that order into many ranges of similar size. Ranges that still hold too many rows are cut
again with boundaries drawn from them alone. Each range is then numbered by itself, and
the sums of the ranges before it turn its numbers into global positions, so no task ever
sorts more than a range. The shards are runs of that order.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.llm.text import share_of_hash
from opsgraph.session import materialize

DRAWS_PER_RANGE = 30


def _bounds_passed(order: Column, bounds: list[str]) -> Column:
    """How many of the sorted `bounds` are at most `order`, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.split(F.lit(",".join(bounds)), ",")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= order, at + step).otherwise(at))


def _looked_up(values: list[int], index: Column) -> Column:
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), index)


def _every(draws: DataFrame) -> list[str]:
    """Each DRAWS_PER_RANGE-th of the drawn orders, sorted."""
    return sorted(r[0] for r in draws.select("_order").collect())[DRAWS_PER_RANGE - 1::DRAWS_PER_RANGE]


def _range_bounds(rows: DataFrame, n: int, size: int, ranges: int) -> list[str]:
    """Boundaries of about `ranges` ranges, none with more than four times its share of rows."""
    chance = F.col("_size") * (ranges * DRAWS_PER_RANGE / max(size, 1))
    bounds = _every(rows.where(share_of_hash("_order") < chance))
    most, draw = 4 * n / ranges + DRAWS_PER_RANGE, 0
    while True:
        placed = rows.withColumn("_range", _bounds_passed(F.col("_order"), bounds))
        full = [r[0] for r in placed.groupBy("_range").count().where(F.col("count") > most).collect()]
        if not full:
            return bounds
        draw += 1
        chance = ranges * DRAWS_PER_RANGE / n
        bounds = sorted({*bounds, *_every(placed.where(F.col("_range").isin(full)).where(
            share_of_hash("_order", F.lit(draw)) < chance))})


def assign_shards(docs: DataFrame, shards: int, size: Column, group: Column,
                  slack: float = 0.05, rows_per_range: int = 1_000_000) -> DataFrame:
    """`docs` plus shard (0 to shards - 1) and slot (0, 1, 2... within the shard).

    `size` is what the shards share evenly, NULL as 0. Rows with equal `group` values stay
    in one shard unless a boundary falls so deep in the group that moving it to the group's
    nearer end would change a shard by more than `slack` of its share; only then is the
    group split. Repeated rows and NULLs are rows like any other; an empty table gives no
    rows. If the rows are few, shards can be empty. Columns named _order, _group, _size,
    _range or _rank are used internally and must not occur in `docs`.
    """
    digits = lambda c: F.lpad(F.hex(c), 16, "0")
    rows = materialize(
        docs.withColumns({"_size": F.coalesce(size.cast("long"), F.lit(0)), "_group": F.xxhash64(group)})
        .withColumn("_order", F.concat(digits(F.col("_group")), digits(F.monotonically_increasing_id()))),
        "shard-rows")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("_size"), F.lit(0))).first()
    if not n:
        return rows.drop("_size", "_group", "_order").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    lean = rows.select("_order", "_group", "_size")
    bounds = _range_bounds(lean, n, total, max(16 * shards, n // rows_per_range))
    in_range = Window.partitionBy("_range").orderBy("_order")
    placed = lean.withColumn("_range", _bounds_passed(F.col("_order"), bounds))
    sums = {r["_range"]: (r["n"], r["size"]) for r in placed.groupBy("_range").agg(
        F.count("*").alias("n"), F.sum("_size").alias("size")).collect()}
    each = [sums.get(i, (0, 0)) for i in range(len(bounds) + 1)]
    rows_before = list(accumulate((x[0] for x in each), initial=0))
    size_before = list(accumulate((x[1] for x in each), initial=0))
    rank = _looked_up(rows_before, F.col("_range")) + F.row_number().over(in_range) - 1

    ranked = materialize(placed.withColumns({
        "_rank": rank, "end": _looked_up(size_before, F.col("_range")) + F.sum("_size").over(
            in_range.rowsBetween(Window.unboundedPreceding, 0))})
        .withColumn("start", F.col("end") - F.col("_size")), "shard-ranks")
    cuts = _shard_cuts(ranked, shards, total, slack)
    shard = _bounds_passed(F.col("_order"), [order for order, _ in cuts])
    return (rows.withColumn("_range", _bounds_passed(F.col("_order"), bounds))
            .withColumns({"shard": shard, "_rank": rank})
            .withColumn("slot", F.col("_rank") - _looked_up([0, *(at for _, at in cuts)], F.col("shard")))
            .drop("_order", "_group", "_size", "_range", "_rank"))


def _shard_cuts(ranked: DataFrame, shards: int, total: int, slack: float) -> list[tuple[str, int]]:
    """Where each shard but the first begins: the least order in it and its rank."""
    part = lambda c: F.floor(F.col(c).cast("decimal(38,0)") * shards / F.lit(max(total, 1)).cast("decimal(38,0)"))
    crossed = ranked.where(part("start") < part("end")).collect()  # one row for each boundary at most
    groups = {r["_group"]: r for r in ranked.where(F.col("_group").isin([r["_group"] for r in crossed])).groupBy(
        "_group").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("_rank").alias("first"),
                      F.max("_rank").alias("last"), F.min("_order").alias("least"),
                      F.max("_order").alias("most")).collect()}
    cuts = []
    for row in sorted(crossed, key=lambda r: r["_rank"]):
        group = groups[row["_group"]]
        whole = [(group["start"], group["least"], group["first"]), (group["end"], group["most"] + "!", group["last"] + 1)]
        single = [(row["start"], row["_order"], row["_rank"]), (row["end"], row["_order"] + "!", row["_rank"] + 1)]
        for k in range(row["start"] * shards // total + 1, min(row["end"] * shards // total, shards - 1) + 1):
            off = lambda edge: abs(edge[0] * shards - k * total)
            cut = min(whole, key=off)
            if off(cut) > slack * total:
                cut = min(single, key=off)
            cuts.append(max(cut[1:], cuts[-1] if cuts else ("", 0), key=lambda c: c[1]))
    return cuts + [("~", ranked.count())] * (shards - 1 - len(cuts))
