"""Passages that repeat across documents, found by hashing every run of words.

A passage is what is covered by windows of `min_words` words that occur earlier in the table, so it
may begin and end anywhere, inside sentences as well. Words are compared lower-cased. In scripts
without spaces, such as Chinese, each character counts as a word.

Only few windows are looked up. Each has an anchor, the shorter run of words in it with the least
hash. Equal windows have equal anchors, so windows whose anchor occurs once can't repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.session import checked_broadcast, materialize, passing_tables, prefiltered

ANCHORS = ("row long, doc_id {}, at int, digest long, base int, "
           "windows array<int>, again array<boolean>, starts array<int>, stops array<int>")
_WHITE, _LETTER, _WORD = 0, 1, 2
_KINDS = np.full(0x110000, _LETTER, np.uint8)
_KINDS[[i for i in range(0x3001) if chr(i).isspace()]] = _WHITE
for _first, _last in ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF),
                      (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)):
    _KINDS[_first:_last + 1] = _WORD
_BATCH = 1 << 18  # windows in a batch at least


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def hashed_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the text starts, and its hash."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    letters = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _KINDS[letters]
    begins = kinds == _WORD
    begins[:1] |= kinds[:1] == _LETTER
    begins[1:] |= (kinds[1:] == _LETTER) & (kinds[:-1] != _LETTER)
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    hashes = _mixed(letters[starts[0]:] + (place.astype(np.uint64) << np.uint64(32)))
    hashes[kinds[starts[0]:] == _WHITE] = 0
    return starts, np.add.reduceat(hashes, starts - starts[0])


def hashed_runs(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every `width` words in a row."""
    made, done, power, size = np.zeros(len(words) + 1, np.uint64), 0, words, 1
    while size <= width:
        if width & size:
            n = len(words) - done - size + 1
            made, done = _mixed(made[:n] * np.uint64(3) + power[done:done + n]), done + size
        power, size = _mixed(power[:-size] * np.uint64(3) + power[size:]), 2 * size
    return made


def _anchored(text: str, min_words: int) -> tuple[np.ndarray, ...] | None:
    """(first window, digest) of each anchor and (hash, again, start, stop) of each window; None for short texts.

    again says whether an earlier window of the text, not overlapping, is equal.
    """
    starts, words = hashed_words(text)
    if len(words) < min_words:
        return None
    width = (min_words + 1) // 2
    runs, windows = hashed_runs(words, width), hashed_runs(words, min_words)
    anchors = np.arange(len(windows)) + np.lib.stride_tricks.sliding_window_view(runs, min_words - width + 1).argmin(1)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    _, earliest, kind = np.unique(windows, return_index=True, return_inverse=True)
    again = np.arange(len(windows)) - earliest[kind] >= min_words
    return (first, runs[anchors[first]].view(np.int64), (windows >> np.uint64(32)).astype(np.uint32).view(np.int32),
            again, starts[:len(windows)], np.append(starts, len(text))[min_words:])


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 40) -> DataFrame:
    """(doc_id, start, stop, words, first_doc_id): a row for each passage to remove.

    start and stop are offsets in characters of the original text; white space after the passage
    belongs to it. first_doc_id has the earliest occurrence of the passage's beginning; it is the
    row's own doc_id if the text repeats itself. Every run of at least `min_words` words that
    occurred before is in a passage. NULL and empty texts have none. Of repeated rows the first
    stays whole. The order is that of the table's rows.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, size = [], [], 0
            for i, value in enumerate(batch.column("text").to_pylist()):
                if made := _anchored(value or "", min_words):
                    found.append(made)
                    owners.append(i)
                    size += len(made[2])
                if found and (size >= _BATCH or i == batch.num_rows - 1):
                    yield packed(batch, found, owners)
                    found, owners, size = [], [], 0
            if found:
                yield packed(batch, found, owners)

    def packed(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]], owners: list[int]) -> pa.RecordBatch:
        first, digest, windows, again, starts, stops = (np.concatenate(c) for c in zip(*found, strict=True))
        anchors, sizes = [len(f[0]) for f in found], [len(f[2]) for f in found]
        begin = first + np.repeat(np.cumsum([0, *sizes[:-1]]), anchors)
        ends = np.append(begin, len(windows))
        base = np.repeat(starts[begin], np.diff(ends))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c))
                 for c in (windows, again, (starts - base).astype(np.int32), (stops - base).astype(np.int32))]
        own = pa.array(np.repeat(owners, anchors))
        return pa.RecordBatch.from_arrays(
            [batch.column("row").take(own), batch.column("doc_id").take(own), pa.array(first, pa.int32()),
             pa.array(digest), pa.array(starts[begin], pa.int32()), *lists],
            ["row", "doc_id", "at", "digest", "base", "windows", "again", "starts", "stops"])

    with passing_tables(docs.sparkSession) as keep:
        found = materialize(rows.mapInArrow(cut, ANCHORS.format(rows.schema["doc_id"].dataType.simpleString())), "text-anchors")
        runs = _repeated_runs(found, min_words)
        n = runs.count()
        # the offsets are with the anchors of the first and the last window
        anchor = lambda end: (F.col(f"{end}.at") - F.col(f"{end}.inside")).alias("at")
        heads = found.select("row", "at", "doc_id", "base", "starts").join(
            checked_broadcast(runs.select("*", anchor("head")), n), ["row", "at"]).select(
            "row", "run", "doc_id", (F.col("base") + F.get("starts", F.col("head.inside"))).alias("start"), "first",
            (F.col("tail.at") - F.col("head.at") + min_words).cast("long").alias("words"))
        tails = found.select("row", "at", "base", "stops").join(
            checked_broadcast(runs.select("row", "run", "tail", anchor("tail")), n), ["row", "at"]).select(
            "row", "run", (F.col("base") + F.get("stops", F.col("tail.inside"))).alias("stop"))
        names = found.where("at = 0").select(F.col("row").alias("first"), F.col("doc_id").alias("first_doc_id"))
        spans = materialize(heads, "passage-heads").join(materialize(tails, "passage-tails"), ["row", "run"])
        wanted = runs.select("first").distinct()
        names = materialize(names.join(checked_broadcast(wanted, n), "first"), "passage-names")
        return keep(spans.join(names, "first").select("doc_id", "start", "stop", "words", "first_doc_id"), "repeated-passages")


def _repeated_runs(found: DataFrame, min_words: int) -> DataFrame:
    """(row, run, head, tail, first): the windows that a passage begins and ends with, and the row that first has it."""
    with passing_tables(found.sparkSession) as keep:
        several = F.col("n") > 1  # asked again of the stored tables, as only selected rows make a filter
        anchors = materialize(found.groupBy("digest").agg(F.count("*").alias("n")).where(several), "repeated-anchors")
        n = anchors.count()
        # stored, as its windows are read twice and the join may shuffle those of every text
        anchored = materialize(found.join(checked_broadcast(anchors.where(several).select("digest"), n), "digest")
                               .select("row", "digest", "at", "windows", "again"), "anchored-windows", prefiltered(n))
        windows = (anchored.select("row", "digest", "at", F.posexplode(F.arrays_zip("windows", "again")).alias("inside", "w"))
                   .select("row", (F.col("at") + F.col("inside")).alias("at"), "inside", "w.again",
                           F.xxhash64("digest", "w.windows").alias("window")))
        first = materialize(windows.groupBy("window").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                            .where(several), "repeated-windows")
        n = first.count()
        repeated = windows.join(checked_broadcast(first.where(several).drop("n"), n), "window").where("again OR row != first")
        in_text = Window.partitionBy("row").orderBy("at")
        begins = F.coalesce(F.col("at") - F.lag("at").over(in_text) > min_words, F.lit(True))
        place = F.struct("at", "inside")
        return keep(
            repeated.select("row", "at", "inside", "first").withColumn("begins", begins.cast("int"))
            .withColumn("run", F.sum("begins").over(in_text)).groupBy("row", "run").agg(
                F.min(place).alias("head"), F.max(place).alias("tail"), F.min_by("first", "at").alias("first")), "passages", prefiltered(n))


def remove_passages(docs: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` with the `passages` cut out of their texts; `key` must tell the rows apart."""
    spans = passages.groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_spans"))

    @F.pandas_udf("string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def cut(value: str | None, gone: list | None) -> str | None:
            for span in reversed(gone if gone is not None else []):
                value = value[:span["start"]] + value[span["stop"]:]
            return value
        return pd.Series([cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    return docs.join(spans, key, "left").withColumn(text, kept(text, "_spans")).select(*docs.columns)
