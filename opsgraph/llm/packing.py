"""Documents packed into as few token sequences of one length as possible.

Only how many pieces there are of each length matters for the packing, so that histogram, which has
at most `capacity` entries, is solved on its own; the pieces themselves never leave the cluster.

A configuration is a set of lengths that fit into one sequence. How often to use each is a linear
program: cover all pieces with the fewest sequences. It is solved by multiplicative weights. Every
length has a price that falls as its pieces get covered; a knapsack over all sizes up to the capacity
finds the configurations of the greatest price, and these cover a share of the lengths that lag.
The fractional uses are then rounded, as far as the pieces last, and what is left goes best fit.

The plan says which places the first, second, third... piece of each length gets. Pieces are numbered
within their length by counting in every task and adding the counts of the tasks before.
"""

from __future__ import annotations

import base64
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.session import checked_broadcast, materialize

# How byte-level BPE vocabularies of this family split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "piece int, start long, length long, ids binary"
_BATCH_BYTES = 8 << 20

Configuration = tuple[int, ...]  # lengths that share a sequence, ascending


def pieces(docs: DataFrame, ranks: str, capacity: int, end_id: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(`key`, piece, start, length, ids) of every document's token ids, cut into pieces of at most `capacity`.

    `ranks` is the path of a byte-level BPE vocabulary as ranks; the id after its last stands for the text
    <|endoftext|>. Each document ends with `end_id`, also a NULL or empty one. Only documents longer than
    `capacity` are cut, and only their first piece can be shorter than it. ids is binary, as little-endian
    unsigned 32-bit integers; start counts the document's ids before the piece.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})
        for batch in batches:
            found, size = defaultdict(list), 0
            for i, value in enumerate(batch.column("text").to_pylist()):
                ids = np.r_[encoding.encode_to_numpy(value or "", allowed_special="all"), end_id].astype("<u4")
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for k, stop in enumerate(stops):
                    start = max(stop - capacity, 0)
                    for name, x in zip(("row", "piece", "start", "length", "ids"), (i, k, start, stop - start, ids[start:stop].tobytes())):
                        found[name].append(x)
                size += ids.nbytes
                if size > _BATCH_BYTES:
                    yield made(batch, found)
                    found, size = defaultdict(list), 0
            if found:
                yield made(batch, found)

    def made(batch: pa.RecordBatch, found: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(key).take(pa.array(found["row"])), pa.array(found["piece"], pa.int32()), pa.array(found["start"], pa.int64()),
             pa.array(found["length"], pa.int64()), pa.array(found["ids"], pa.binary())], [key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).alias("text")).mapInArrow(cut, f"{key} {kind}, {PIECES}")


def _best_fills(price: np.ndarray) -> np.ndarray:
    """For each size, a length that its most valuable filling has, 0 where a token stays free."""
    best, chosen = np.zeros(len(price)), np.zeros(len(price), int)
    for size in range(1, len(price)):
        value = price[1:size + 1] + best[size - 1::-1][:size]
        at = value.argmax()
        best[size], chosen[size] = (value[at], at + 1) if value[at] > best[size - 1] else (best[size - 1], 0)
    return chosen


def configurations(counts: np.ndarray, rounds: int = 8, batches: int = 32, rate: float = 2.0) -> dict[Configuration, float]:
    """How often to use which configuration so that counts[length] pieces of every length are covered."""
    lengths, capacity = np.flatnonzero(counts), len(counts) - 1
    need, covered, uses = counts.astype(float), np.zeros(len(counts)), defaultdict(float)
    for share in np.arange(1, rounds + 1) / rounds:
        for lagging in np.array_split(lengths[::-1], batches):
            price = np.zeros(len(counts))
            price[lengths] = lengths * np.exp(-rate * (covered[lengths] / need[lengths] - share))
            chosen = _best_fills(price) if len(lagging) else None
            for length in lagging:
                short = need[length] * share - covered[length]
                if short <= 1e-9 * need[length]:
                    continue
                filling, left = [length], capacity - length
                while left:
                    filling += [chosen[left]] if chosen[left] else []
                    left -= chosen[left] or 1
                kinds, times = np.unique(filling, return_counts=True)
                use = short / times[kinds == length][0]
                uses[tuple(np.repeat(kinds, times).tolist())] += use
                covered[kinds] += times * use
    return uses


def plan(counts: np.ndarray) -> list[tuple[Configuration, int]]:
    """(configuration, number of sequences) that hold exactly counts[length] pieces of each length."""
    left, capacity = counts.copy(), len(counts) - 1
    found: list[tuple[Configuration, int]] = []
    for filling, use in sorted(configurations(counts).items(), key=lambda item: (-item[1], item[0])):
        kinds, times = np.unique(filling, return_counts=True)
        n = min(int(use), int((left[kinds] // times).min()))
        if n:
            left[kinds] -= times * n
            found.append((filling, n))
    # Best fit, longest first, for all pieces of a length and all sequences with the same room at once.
    room: dict[int, Counter[Configuration]] = defaultdict(Counter)
    for filling, n in found:
        room[capacity - sum(filling)][filling] += n
    for length in reversed(np.flatnonzero(left).tolist()):
        n = int(left[length])
        while n:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                each = min(capacity // length, n)
                room[capacity - each * length][(length,) * each] += n // each
                n %= each
                continue
            filling, held = room[free].popitem()
            put = min(held, n)
            if held > put:
                room[free][filling] = held - put
            if not room[free]:
                del room[free]
            room[free - length][(*filling, length)] += put
            n -= put
    return [(filling, n) for fillings in room.values() for filling, n in fillings.items()]


def _places(planned: list[tuple[Configuration, int]]) -> dict[str, np.ndarray]:
    """For the pieces of each length, in order: from which rank on, how many a sequence, which sequence, where."""
    rows, ranks, sequence = [], Counter(), 0
    for filling, n in planned:
        offset = 0
        for length, each in Counter(filling).items():
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += each * n
            offset += each * length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "sequence", "offset"), table.T))


def _numbered(rows: DataFrame, length: str, capacity: int) -> DataFrame:
    """`rows` plus _task and _rank, their place among the task's rows of the same length."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(length).to_numpy(zero_copy_only=False)
            if len(lengths) and not (lengths.min() >= 1 and lengths.max() <= capacity):
                raise ValueError(f"{length} must be from 1 to {capacity}")
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order].astype(np.int64)
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(ordered, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(ranks)],
                                             [*batch.schema.names, "_task", "_rank"])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return materialize(rows.mapInArrow(number, f"{columns}, _task int, _rank long"), "numbered-pieces")


def pack(rows: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """`rows` plus sequence_id and offset, their place in sequences of at most `capacity` tokens.

    Offsets have no gaps. A length that is NULL, below 1 or above `capacity` is an error. Repeated rows are
    rows like any other; an empty table gives no rows. Columns named _task, _rank or _before are used
    internally and must not occur in `rows`.
    """
    numbered = _numbered(rows, length, capacity)
    tasks = materialize(numbered.groupBy("_task", length).agg(F.count("*").alias("_n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for r in tasks.groupBy(length).agg(F.sum("_n").alias("n")).collect():  # one row for each length at most
        counts[r[0]] = r[1]
    places = _places(plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        first = np.searchsorted(places["length"], np.arange(capacity + 2))
        wide = int(places["rank"].max()) + 1  # one sorted key for (length, rank), exact while it fits into 64 bits
        size, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        at = np.searchsorted(places["length"] * wide + places["rank"], size * wide + np.minimum(rank, wide - 1), side="right") - 1
        at = np.maximum(at, first[size])
        into = rank - places["rank"][at]
        return pd.DataFrame({"sequence_id": places["sequence"][at] + into // places["each"][at],
                             "offset": places["offset"][at] + into % places["each"][at] * size})

    earlier = Window.partitionBy(length).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (numbered.join(checked_broadcast(before, tasks.count()), ["_task", length])
            .withColumn("_place", placed(F.col(length).cast("long"), F.col("_rank") + F.col("_before")))
            .select(*rows.columns, "_place.sequence_id", "_place.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of every sequence of packed pieces(), ready for training."""
    held = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(
        held, F.lit(b""), lambda made, piece: F.concat(made, piece["ids"])).alias("ids"))
