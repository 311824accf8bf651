"""Phrases of two and three words that occur together more often than their parts suggest.

Counts are kept in weighted acyclic automata. A path of an automaton spells a language and three words
in a row (fewer at the end of a piece), its weight says how often they occur; the weight of a shorter
phrase is that of all paths that begin with it.

1. Each task builds an automaton from the sorted words in a row of some megabytes of text.
2. The automata are cut at common boundaries, drawn from a sample, so that each range of paths is of
   similar size however often its words occur. The parts of a range are joined to one automaton with
   the sums of their weights.
3. Phrases below the least count are dropped; since a phrase never occurs more often than its parts,
   no part of a frequent phrase is lost. A phrase's parts are looked up by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.llm.text import share_of_hash
from opsgraph.session import materialize

UNKNOWN = "und"
PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
WORDS = 3
_CHUNK = 8 << 20  # bytes of text for one automaton
_SAMPLE, _DRAWS = 1 / 16, 8  # share of texts to draw boundaries from; draws for each range
_PART = "range int, symbols string, depths binary, arcs binary, weights binary"
_PART_FIELDS = pa.schema([("range", pa.int32()), ("symbols", pa.string()), ("depths", pa.binary()), ("arcs", pa.binary()),
                          ("weights", pa.binary())])
_FREQUENT = "lang string, phrase string, words int, f long"


class Automaton(NamedTuple):
    """Distinct paths in order: numbers of symbols for each step, and each path's weight."""

    symbols: pa.Array  # sorted; the first is empty and ends a path early
    steps: list[np.ndarray]
    weights: np.ndarray


def _numbers(*texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """All distinct strings in order, and for each array the numbers of its strings."""
    coded = pa.concat_arrays([pa.array([""]), *texts]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    rank = np.empty(len(order), np.int32)
    rank[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
    codes = rank[coded.indices.to_numpy()]
    return coded.dictionary.take(order), np.split(codes[1:], np.cumsum([len(t) for t in texts])[:-1])


def _built(symbols: pa.Array, steps: list[np.ndarray], weights: np.ndarray) -> Automaton:
    """The automaton of the given paths, the weights of equal ones added up."""
    key, span = np.zeros(len(weights), np.int64), 1
    for step in steps:
        dense = np.cumsum(np.bincount(step, minlength=1) > 0) - 1  # only numbers in use, so that keys stay small
        size = int(dense[-1]) + 1
        if span * size >= 1 << 63:
            found, key = np.unique(key, return_inverse=True)
            span = len(found)
        key, span = key * size + dense[step], span * size
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return Automaton(symbols, [step[order[first]] for step in steps], np.add.reduceat(weights[order], first))


def _paths(langs: pa.Array, texts: pa.Array, *others: pa.Array) -> tuple[pa.Array, list[np.ndarray], list[np.ndarray]]:
    """(symbols, the steps of a path from every word, the numbers of the `others`)."""
    spaced = pc.replace_substring_regex(pc.ascii_lower(pc.binary_join_element_wise(texts, ".", "")), PIECE_ENDS, " . ")
    split = pc.ascii_split_whitespace(spaced)
    words = split.flatten()
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    symbols, (word, lang, end, *numbers) = _numbers(words, langs, pa.array(["."]), *others)
    word = np.r_[np.where(word == end[0], 0, word), np.zeros(WORDS - 1, np.int32)]
    at = np.flatnonzero(word)
    steps, goes_on = [lang[doc[at]], word[at]], np.ones(len(at), bool)
    for k in range(1, WORDS):
        goes_on = goes_on & (word[at + k] != 0)
        steps.append(np.where(goes_on, word[at + k], 0))
    return symbols, steps, numbers


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(lang, text) of some megabytes at a time."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(int(np.searchsorted(ends, before + _CHUNK - size)), start + 1)
            held.append(batch.slice(start, stop - start))
            size += int(ends[min(stop, batch.num_rows) - 1]) - before
            start = stop
            if size >= _CHUNK * 0.9:
                yield _joined(held)
                held, size = [], 0
                pa.default_memory_pool().release_unused()  # several tasks share an executor's memory
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return tuple(pa.concat_arrays(table.column(name).chunks) for name in ("lang", "text"))


def _place(steps: list[np.ndarray], path: list[int]) -> int:
    """How many of the sorted paths come before `path`."""
    low, high = 0, len(steps[0])
    for step, symbol in zip(steps, path, strict=True):
        low, high = low + np.searchsorted(step[low:high], [symbol, symbol + 1])
    return int(low)


def _narrow(values: np.ndarray) -> bytes:
    """`values` in as few bytes each as the greatest needs, after a byte with that number."""
    kind = np.min_scalar_type(values.max())
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _wide(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"u{stored[0]}", offset=1).astype(np.int64)


def _part(number: int, made: Automaton, start: int, stop: int) -> dict:
    """Paths `start` to `stop` as a row: only what differs from the path before."""
    steps = [step[start:stop] for step in made.steps]
    depth = np.full(stop - start, len(steps), np.uint8)
    for k in reversed(range(len(steps))):
        depth[np.r_[True, steps[k][1:] != steps[k][:-1]]] = k
    arcs = np.concatenate([step[depth <= k] for k, step in enumerate(steps)])
    used = np.bincount(arcs) > 0
    arcs = (np.cumsum(used) - 1)[arcs]
    return {"range": number, "symbols": "\t".join(made.symbols.take(pa.array(np.flatnonzero(used))).to_pylist()), "depths": depth.tobytes(),
            "arcs": _narrow(arcs), "weights": _narrow(made.weights[start:stop])}


def _unpacked(row: dict) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """The symbols, steps and weights that _part stored."""
    depth, arcs, steps, at = np.frombuffer(row["depths"], np.uint8), _wide(row["arcs"]), [], 0
    for k in range(WORDS + 1):
        new = np.flatnonzero(depth <= k)
        steps.append(np.repeat(arcs[at:at + len(new)], np.diff(np.r_[new, len(depth)])))
        at += len(new)
    return pa.array(row["symbols"].split("\t")), steps, _wide(row["weights"])


def _union(rows: list[dict]) -> Automaton:
    """One automaton with all paths of the parts and the sums of their weights."""
    parts = [_unpacked(row) for row in rows]
    symbols, numbers = _numbers(*(p[0] for p in parts))
    return _built(symbols, [np.concatenate([number[p[1][k]] for number, p in zip(numbers, parts)]) for k in range(WORDS + 1)],
                  np.concatenate([p[2] for p in parts]))


def _frequent(made: Automaton, least: int) -> pa.Table:
    """Every beginning of a path with at least the weight `least`, its language alone included.

    Beginnings that the range's first or last path has may go on in other ranges, so they are all kept.
    """
    new, columns = np.zeros(len(made.weights), bool), {"lang": [], "phrase": [], "words": [], "f": []}
    new[0] = True
    for k, step in enumerate(made.steps):
        new[1:] |= step[1:] != step[:-1]
        first = np.flatnonzero(new)
        total = np.add.reduceat(made.weights, first)
        keep = total >= least
        keep[[0, -1]] = True
        keep &= (step[first] != 0) | (k == 0)
        at = pa.array(first[keep])
        spelled = [made.symbols.take(pa.array(s)).take(at) for s in made.steps[:k + 1]]
        columns["lang"].append(spelled[0])
        columns["phrase"].append(pc.binary_join_element_wise(*spelled[1:], " ") if k else pa.array([""] * len(at), pa.string()))
        columns["words"].append(pa.array(np.full(len(at), k, np.int32)))
        columns["f"].append(pa.array(total[keep]))
    return pa.table({name: pa.chunked_array(parts) for name, parts in columns.items()})


def _boundaries(docs: DataFrame, range_words: int) -> list[tuple[str, ...]]:
    """Paths that cut all words in a row into ranges of about `range_words` words."""
    share = _DRAWS / range_words / _SAMPLE

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _chunks(batches):
            symbols, steps, _ = _paths(langs, texts)
            drawn = np.flatnonzero(np.random.default_rng(len(steps[0])).random(len(steps[0])) < share)
            yield pa.RecordBatch.from_arrays([symbols.take(pa.array(step[drawn])) for step in steps], ["_0", "_1", "_2", "_3"])

    drawn = docs.where(share_of_hash("text") < _SAMPLE).mapInArrow(draw, "_0 string, _1 string, _2 string, _3 string").collect()
    ordered = sorted((tuple(r) for r in drawn), key=lambda path: [s.encode() for s in path])
    return list(dict.fromkeys(ordered[_DRAWS - 1::_DRAWS]))


def phrase_counts(docs: DataFrame, least: int = 10, text: str = "text", lang: str = "lang",
                  range_words: int = 2_000_000) -> DataFrame:
    """(lang, phrase, words, f) of all phrases of up to three words that occur `least` times in a language.

    Words are what stands between spaces and tabs, A-Z lower-cased; a phrase doesn't pass . , ; : ! ? or a
    line end. The empty phrase counts all words of a language. A NULL text has no words, a NULL lang counts
    as und. Memory in a task grows with `range_words`, and the boundaries on the driver with all words over it.
    """
    docs = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text IS NOT NULL")
    bounds = _boundaries(docs, range_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = pa.array([symbol for path in bounds for symbol in path], pa.string())
        for langs, texts in _chunks(batches):
            symbols, steps, (cuts,) = _paths(langs, texts, flat)
            if not len(steps[0]):
                continue
            made = _built(symbols, steps, np.ones(len(steps[0]), np.int64))
            places = [0, *(_place(made.steps, path) for path in cuts.reshape(-1, WORDS + 1).tolist()), len(made.weights)]
            parts = [_part(i, made, *places[i:i + 2]) for i in range(len(places) - 1) if places[i] < places[i + 1]]
            yield pa.RecordBatch.from_pylist(parts, _PART_FIELDS)

    def union(parts: pa.Table) -> pa.Table:
        return _frequent(_union(parts.to_pylist()), least)

    found = docs.mapInArrow(count, _PART).groupBy("range").applyInArrow(union, _FREQUENT)
    return materialize(found.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least), "phrase-counts")


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, contained: int = 50, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `most` best phrases of two or three words.

    a is how often the phrase occurs, l and r its parts at the weakest cut, n all words of the language.
    score is a * a / (l * r) in millionths, rounded down; the cut with the lowest score counts, then the first.
    A phrase is left out if a longer one of at least `least` occurrences holds it and has `contained` percent
    of its occurrences. Ties in score go to the greater a, then to the phrase first in byte order. See
    phrase_counts for NULLs; an empty table gives no rows.
    """
    counts = phrase_counts(docs, least, text, lang)
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = (counts.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumns({"above": exact("f") * exact("f") * F.lit(1_000_000).cast("decimal(7,0)"), "below": exact("l") * exact("r")})
            .withColumn("score", F.expr("above div below")))
    weakest = cuts.groupBy("lang", "phrase", "words", F.col("f").alias("a")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = counts.where(F.col("words") == WORDS).select("lang", F.explode(F.array(
        F.substring_index("phrase", " ", WORDS - 1), F.substring_index("phrase", " ", 1 - WORDS))).alias("phrase"), "f").groupBy(
        "lang", "phrase").agg(F.max("f").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .join(counts.where("words = 0").select("lang", F.col("f").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
