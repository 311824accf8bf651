"""Language-model scores of documents by online logistic context mixing.

The model predicts a text word by word, each word by a few yes-or-no decisions: the turns on the way
to the word in a Huffman tree of the commonest words. Other words are spelled, each letter by the
turns in a tree of letters. For every turn, several predictors look up how often it was taken after
their context, which is hashed to a slot of a table: nothing, the word before, the two words before
and others; for letters, the last 1 to 6 letters of the word. Their predictions are mixed in the
logistic domain with weights that are learned online: every document starts with the weights learned
from all training texts and, in the order of its text, corrects them by the errors made so far.

Training is online too. Each task predicts its texts by what it has counted before and corrects the
weights, then counts them. The counts of all tasks are added up and their weights averaged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgraph.session import materialize

VOCABULARY = 1 << 17  # commonest words, which needn't be spelled
PREDICTORS = 4
ORDERS = (1, 2, 3, 5)  # letters of context, for each predictor
MARKERS = 32  # commonest words; the last of them tells the language
TABLE_BITS = 20
SLOTS = 1 << TABLE_BITS
GATES = 6  # weights differ for words and letters, and by how much of the context was seen
RATE, BLOCK = 0.01, 32  # step of learning; words or letters before the first correction of the weights
PRIOR = 1  # turns of both kinds that every slot starts with
_SCALE = 12  # stored predictions for a unit in the logistic domain
_CHUNK = 1 << 19  # bytes of text predicted at once
_PIECES = 256  # that the tables are cut into to add them up
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _slot(*keys: np.ndarray) -> np.ndarray:
    """A slot for each row of the keys."""
    mixed = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        mixed = (mixed + key.astype(np.uint64) + np.uint64(1)) * _STEP
        mixed ^= mixed >> np.uint64(32)
    return ((mixed * _STEP) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _huffman(weights: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(leaf, node, turn) of all turns from the root to each leaf, in this order."""
    heap = [(w, i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    parent, side, new = np.zeros(2 * len(weights), np.int64), np.zeros(2 * len(weights), np.int8), len(weights)
    while len(heap) > 1:
        (a, left), (b, right) = heapq.heappop(heap), heap[0]
        parent[[left, right]], side[right] = new, 1
        heapq.heapreplace(heap, (a + b, new))
        new += 1
    leaf = at = np.arange(len(weights))
    turns = []
    while len(at := at[going := at != new - 1]):
        leaf = leaf[going]
        turns.append((leaf, parent[at] - len(weights), side[at]))
        at = parent[at]
    leaf, node, turn = (np.concatenate(t[::-1]) for t in zip(*turns, strict=True))
    order = np.argsort(leaf, kind="stable")
    return leaf[order], node[order], turn[order]


class Vocabulary:
    """The commonest words with their counts, and the turns that lead to words and letters.

    Symbols are the words by their place, then the sign that a word is spelled, then all bytes. A
    space ends a spelled word; the empty word ends a document.
    """

    def __init__(self, counts: dict[bytes, int], total: int) -> None:
        self.words = pa.array(list(counts), pa.binary())
        self.counts = np.array(list(counts.values()), np.int64)
        self.spelled = len(counts)
        letters = np.bincount(np.frombuffer(b" ".join([*counts, b""]), np.uint8), minlength=256) + 1
        words = _huffman([*counts.values(), max(total - int(self.counts.sum()), 1)])
        spelling = _huffman(letters.tolist())
        symbol = np.r_[words[0], spelling[0] + self.spelled + 1]
        self.nodes = np.r_[words[1], spelling[1] + self.spelled]
        self.turns = np.r_[words[2], spelling[2]]
        self.sizes = np.bincount(symbol, minlength=self.spelled + 257)
        self.starts = np.cumsum(self.sizes) - self.sizes


class Texts:
    """Some texts as words and symbols. `doc` is each word's text, `known` its place in the vocabulary or -1."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary) -> None:
        split = split_words(texts)
        self.count, self.words = len(texts), split.flatten()
        self.doc = np.repeat(np.arange(self.count), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        self.known = pc.fill_null(pc.index_in(self.words, vocabulary.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        self.lengths = pc.binary_length(self.words).to_numpy(zero_copy_only=False).astype(np.int64)
        self._spell(vocabulary)

    def _spell(self, vocabulary: Vocabulary) -> None:
        rare = np.flatnonzero(self.known < 0)
        letters = np.frombuffer(b" ".join([*self.words.take(pa.array(rare)).to_pylist(), b""]), np.uint8).astype(np.int64)
        sizes = np.ones(len(self.doc), np.int64)
        sizes[rare] += self.lengths[rare] + 1
        first = np.cumsum(sizes) - sizes
        is_letter = np.ones(int(sizes.sum()), bool)
        is_letter[first] = False
        self.symbols, self.contexts = np.empty(len(is_letter), np.int64), np.empty((PREDICTORS, len(is_letter)), np.int64)
        self.symbols[first] = np.where(self.known < 0, vocabulary.spelled, self.known)
        self.symbols[is_letter] = letters + vocabulary.spelled + 1
        self.contexts[:, first] = self._words_before()
        self.contexts[:, is_letter] = self._letters_before(letters, self.lengths[rare] + 1)
        doc = np.repeat(self.doc, sizes)
        place = np.arange(len(doc)) - np.searchsorted(doc, np.arange(self.count))[doc]
        block = np.log2(place / BLOCK + 1).astype(np.int8)
        order = np.argsort(block, kind="stable")
        self.symbols, self.contexts, self.symbol_doc = self.symbols[order], self.contexts[:, order], doc[order]
        self.blocks = np.cumsum(np.bincount(block)) if len(block) else block

    def _words_before(self) -> np.ndarray:
        """Each word's contexts. Of a rare word only the ending counts."""
        letters, ends = self._letters()
        ending = np.where(self.lengths > 1, letters.take(ends - 2, mode="clip") * 256, 0) + np.where(
            self.lengths > 0, letters.take(ends - 1, mode="clip"), 0)
        word = np.where(self.known < 0, -2 - ending, self.known)
        place = np.arange(len(word))
        start = np.searchsorted(self.doc, np.arange(self.count))[self.doc]
        marker = np.maximum.accumulate(np.where((self.known >= 0) & (self.known < MARKERS) & (self.lengths > 0), place, -1))
        before = lambda key, at: np.where(at >= start, key.take(at, mode="clip"), -1)
        last, second = before(word, place - 1), before(word, place - 2)
        return np.stack([_slot(before(word, np.r_[-1, marker[:-1]][:len(word)])), _slot(last), _slot(last, second),
                         _slot(before(ending, place - 1), before(ending, place - 2))])

    def _letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The letters of all words, and where each word ends."""
        _, offsets, data = self.words.buffers()
        ends = np.frombuffer(offsets, np.int32)[self.words.offset + 1:][:len(self.words)].astype(np.int64)
        return np.frombuffer(data or b"\0", np.uint8).astype(np.int64), ends

    @staticmethod
    def _letters_before(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        before = [np.where(place >= back, np.roll(letters, back), 0) for back in range(1, max(ORDERS) + 1)]
        for i in range(1, len(before)):
            before[i] = (before[i] << (8 * i)) + before[i - 1]
        return np.stack([_slot(before[order - 1]) for order in ORDERS])


class ContextMixer:
    """Each predictor's table of predictions in the logistic domain, and the mixing weights of each gate."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.tables = np.zeros((PREDICTORS, SLOTS), np.int8)
        self.weights = np.full((PREDICTORS, GATES), 0.3, np.float32)

    def log10(self, texts: Texts, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each text, and the weights that each text ended with.

        All texts advance together, a block at a time. Their turns are added to `counts`.
        """
        known, start = self.vocabulary, 0
        weights, cost = np.tile(self.weights, texts.count), np.zeros(texts.count)
        for block, stop in enumerate(texts.blocks):
            symbols, doc = texts.symbols[start:stop], texts.symbol_doc[start:stop]
            sizes = known.sizes[symbols]
            of = np.repeat(np.arange(len(symbols)), sizes)
            turn = (known.starts[symbols] - np.cumsum(sizes) + sizes).take(of) + np.arange(len(of))
            node, taken, doc = known.nodes.take(turn), known.turns.take(turn), doc.take(of)
            inputs = np.empty((PREDICTORS, len(turn)), np.int8)
            for k in range(PREDICTORS):
                slots = (texts.contexts[k, start:stop].take(of) + node) & (SLOTS - 1)
                inputs[k] = self.tables[k].take(slots)
                if counts is not None:
                    np.add.at(counts[k], 2 * slots + taken, np.ones(len(slots), np.uint32))
            gate = doc * GATES + (node >= known.spelled) * 3 + (inputs[1] != 0) + (inputs[2] != 0)
            x, away = inputs * np.float32(1 / _SCALE), 1 - 2 * taken.astype(np.float32)
            mixed = sum(weights[k].take(gate) * x[k] for k in range(PREDICTORS))
            odds = np.exp(np.clip(mixed * away, -30, 30))
            cost += np.bincount(doc, np.log1p(odds), texts.count)
            error = away * odds / (1 + odds) * np.float32(-RATE / 2 ** block)
            for k in range(PREDICTORS):
                weights[k] += np.bincount(gate, error * x[k], weights.shape[1])
            start = stop
        return -cost / math.log(10), weights.reshape(PREDICTORS, texts.count, GATES)


def predictions(counts: np.ndarray) -> np.ndarray:
    """Stored predictions by the `counts` of both turns in each slot."""
    some = counts.reshape(-1, 2).astype(np.float32) + np.float32(PRIOR)
    return np.clip(np.rint(np.log(some[:, 1] / some[:, 0]) * _SCALE), -127, 127).astype(np.int8)


def split_words(texts: pa.Array) -> pa.Array:
    """The words of each text, A-Z lower-cased, and an empty one that stands for its end. NULL is an empty text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ended = pc.binary_join_element_wise(trimmed, "", " ")
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), "", ended))
    return split.cast(pa.list_(pa.binary()))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in order, with about half a megabyte of text at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // _CHUNK, prepend=0))
        for start, stop in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            if start < stop:
                yield batch.slice(start, stop - start)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, c): how often each word occurs in the column text; the empty word ends a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                found = pc.value_counts(split_words(batch.column("text").slice(at, 5000)).flatten())
                yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "c"])

    return docs.select("text").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def train(docs: DataFrame, vocabulary: Vocabulary) -> ContextMixer:
    """A mixer that has counted, and learned its weights from, the whole column text of `docs`."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, counts = ContextMixer(vocabulary), np.zeros((PREDICTORS, 2 * SLOTS), np.uint32)
        done = looked_up = 0
        for chunk in chunks(batches):
            _, weights = mixer.log10(Texts(chunk.column("text"), vocabulary), counts)
            mixer.weights = weights.mean(1)
            done += chunk.num_rows
            if done > 1.5 * looked_up:
                mixer.tables, looked_up = predictions(counts).reshape(mixer.tables.shape), done
        if done:
            pieces = [p.tobytes() for p in np.split(counts.ravel(), _PIECES)]
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(range(-1, _PIECES), pa.int32()), "n": pa.array([done] * (_PIECES + 1), pa.int64()),
                "data": pa.array([mixer.weights.astype(np.float64).tobytes(), *pieces], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        piece, rows = parts["piece"][0].as_py(), zip(parts["n"].to_pylist(), parts["data"], strict=True)
        if piece < 0:
            data = sum(n * np.frombuffer(d.as_buffer(), np.float64) for n, d in rows) / sum(parts["n"].to_pylist())
        else:
            data = predictions(sum(np.frombuffer(d.as_buffer(), np.uint32).astype(np.int64) for _, d in rows))
        return pa.table({"piece": pa.array([piece], pa.int32()), "data": pa.array([data.tobytes()], pa.binary())})

    # Each task sends whole tables, so there are fewer tasks than a plain scan has.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions() // 8)
    parts = docs.select("text").coalesce(tasks).mapInArrow(learn, "piece int, n long, data binary")
    learned = {r.piece: r.data for r in parts.groupBy("piece").applyInArrow(add, "piece int, data binary").collect()}
    mixer = ContextMixer(vocabulary)
    if learned:
        mixer.weights = np.frombuffer(learned.pop(-1), np.float64).reshape(PREDICTORS, GATES).astype(np.float32)
        mixer.tables = np.frombuffer(b"".join(learned[i] for i in range(_PIECES)), np.int8).reshape(PREDICTORS, SLOTS)
    return mixer


def score(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key`, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte of each row.

    Tokens are the words and one end. The model learns from the rows that aren't `held_out`. n_known
    counts tokens seen in training, base_score is the log10 probability by their smoothed frequencies,
    score the model's. NULL counts as an empty text, whose only token is its end. Repeated rows and
    NULL keys are rows of their own. If all rows are held out, the model knows nothing and still
    scores. An empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    training = rows.where("NOT held_out").select("text")
    counts = materialize(word_counts(training), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = {bytes(r.word): r.c for r in counts.orderBy(F.desc("c"), "word").limit(VOCABULARY).collect()}
    vocabulary = Vocabulary(common or {b"": 0}, total)
    mixer = train(training, vocabulary)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.log10((vocabulary.counts + 0.5) / (total + 0.5 * (kinds + 1)))
        for chunk in chunks(batches):
            texts = Texts(chunk.column("text"), vocabulary)
            common, rare = np.flatnonzero(texts.known >= 0), np.flatnonzero(texts.known < 0)
            known, doc, n = texts.known[common], texts.doc[common], texts.count
            own = chunk.column("row")
            totals = {"n_tokens": np.bincount(texts.doc, minlength=n), "n_known": np.bincount(doc, vocabulary.counts[known] > 0, n).astype(np.int64),
                      "base_score": np.bincount(doc, base[known], n), "score": mixer.log10(texts)[0],
                      "bytes": np.bincount(texts.doc, texts.lengths + 1, n).astype(np.int64)}
            yield pa.RecordBatch.from_arrays(
                [own, pa.array([b" %d" % r for r in own.to_pylist()], pa.binary()), chunk.column("key"), chunk.column("held_out"),
                 *(pa.array(t) for t in totals.values())], ["row", "word", "key", "held_out", *totals])
            yield pa.RecordBatch.from_arrays(
                [own.take(pa.array(texts.doc[rare])), texts.words.take(pa.array(rare)),
                 *(pa.nulls(len(rare), t) for t in (chunk.column("key").type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))],
                ["row", "word", "key", "held_out", *totals])

    # A row for each text, whose `word` has a space and so is none, and one for each rare word in it.
    kind = rows.schema["key"].dataType.simpleString()
    told = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        scored, f"row long, word binary, key {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, bytes long")
    rare = F.col("n_tokens").isNull()
    base = F.log10((F.coalesce("c", F.lit(0)) + 0.5) / (total + 0.5 * (kinds + 1)))
    return told.join(counts, "word", "left").groupBy("row").agg(
        F.first("key", True).alias(key), F.first("held_out", True).alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(rare, F.col("c").isNotNull().cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum(F.when(rare, base).otherwise(F.col("base_score"))).alias("base_score"),
        F.sum("score").alias("score"), F.sum("bytes").alias("bytes")).withColumn(
        "bits_per_byte", -F.col("score") * math.log2(10) / F.col("bytes")).drop("row", "bytes")
