"""Token ids of documents in binary files that can be read at any document.

A file holds one zstandard frame for each document, with its ids as little-endian unsigned
32-bit integers. Two skippable frames follow: the documents' keys as little-endian signed
64-bit integers, and the seek table of the zstandard seekable format, with every frame's
compressed size, size and checksum. Ordinary zstandard tools decompress such a file to all
its ids in a row; a reader that wants some documents reads the table and their frames only.
The table `manifest` beside the files lists those that belong to the data set, in order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEYS_MAGIC, SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80  # flag in the seek table's footer
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER, HEADER = "<IBI", "<II"  # number of frames, flags, magic; magic, size
MANIFEST = "file string, docs long, tokens long, first_key long, last_key long"
BATCH_BYTES = 8 << 20


class WordTokenizer:
    """Encodes texts word by word, remembering the ids of words and of their pieces.

    Right for tokenizers that drop white space and join nothing across it; then the ids of a
    text are those of its words in a row. New words are normalised and cut by the tokenizer's
    own steps. Many differ only in case or punctuation, so few pieces are new, and the model
    encodes each once. Texts that spell an added token go through whole, as do those with one
    of the four control characters that split() alone takes for white space.
    """

    def __init__(self, path: str, remembered: int = 1_000_000) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.whole = [*"\x1c\x1d\x1e\x1f", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.id_bytes = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if any(part in text for part in self.whole):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split()
        found = list(map(self.words.get, words))
        if None in found:
            new = {w for w, ids in zip(words, found, strict=True) if ids is None}
            if len(self.words) + len(new) > self.remembered:
                self.words, new = {}, set(words)
            self._learn(list(new))
            found = map(self.words.__getitem__, words)
        return b"".join(found)

    def _learn(self, new: list[str]) -> None:
        line = self.tokenizer.normalizer.normalize_str(" ".join(new))
        ends = np.cumsum([len(word) + 1 for word in line.split(" ")])
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(line)
        pieces = [piece for piece, _ in found]
        if len(self.pieces) > self.remembered:
            self.pieces = {}
        for piece in set(pieces).difference(self.pieces):
            self.pieces[piece] = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(piece)])
        packed = list(map(self.pieces.__getitem__, pieces))
        cuts = np.searchsorted([start for _, (start, _) in found], ends).tolist()
        self.words.update((w, b"".join(packed[i:j])) for w, i, j in zip(new, [0, *cuts], cuts, strict=False))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One for each worker process, so the tasks that it runs share the remembered words."""
    return WordTokenizer(path)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text",
                 key: str = "doc_id") -> None:
    """Writes the ids of every document of `docs`, then `end_id`, to files in the new folder `path`.

    Documents are in ascending order of the integer `key` across the files. A NULL text counts
    as empty; a row with a NULL key is an error, as nobody could ask for it. Repeated keys keep
    all their rows. Every attempt of a task writes a file of its own, and only the files of those
    that succeed are listed, so lost executors and repeated tasks do no harm.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _tokenizer(tokenizer), zstandard.ZstdCompressor(level=1)
        store, folder = _file_system(path)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        keys, entries = [], []
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for doc, value in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    ids = encoder.encode(value or "") + end
                    frame = packer.compress(ids)
                    out.write(frame)
                    keys.append(doc)
                    entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
            names = np.array(keys, "<i8").tobytes()
            table = np.array(entries, ENTRY).tobytes() + struct.pack(FOOTER, len(entries), CHECKSUMS, SEEKABLE_MAGIC)
            out.write(struct.pack(HEADER, KEYS_MAGIC, len(names)) + names + struct.pack(HEADER, SKIPPABLE_MAGIC, len(table)) + table)
        if keys:
            yield pa.RecordBatch.from_pylist([{
                "file": name, "docs": len(keys), "tokens": sum(e[1] for e in entries) // 4,
                "first_key": keys[0], "last_key": keys[-1]}])

    store, folder = _file_system(path)
    store.create_dir(folder)
    named = F.when(F.col(key).isNotNull(), F.col(key).cast("long")).otherwise(
        F.raise_error(F.lit(f"{key} is NULL")).cast("long"))
    (docs.select(named.alias("key"), F.col(text).alias("text")).repartitionByRange("key")
     .sortWithinPartitions("key").mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest"))


def _frames(store: fs.FileSystem, file: str, wanted: set[int] | None) -> Iterator[tuple[int, int, bytes]]:
    """(key, ids before it in the file, ids) of the wanted documents, each checked."""
    with store.open_input_file(file) as data:
        end = data.size()
        count, _, magic = struct.unpack(FOOTER, data.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{file} has no seek table")
        table_at = end - 9 - count * ENTRY.itemsize
        entries = np.frombuffer(data.read_at(count * ENTRY.itemsize, table_at), ENTRY)
        keys = np.frombuffer(data.read_at(count * 8, table_at - 8 - count * 8), "<i8")
        at = np.r_[0, np.cumsum(entries["packed"], dtype=np.int64)]
        before = np.r_[0, np.cumsum(entries["size"], dtype=np.int64)] // 4
        unpacker = zstandard.ZstdDecompressor()
        for i in range(count) if wanted is None else np.flatnonzero(np.isin(keys, list(wanted))):
            ids = unpacker.decompress(data.read_at(int(entries["packed"][i]), int(at[i])))
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entries["checksum"][i]:
                raise ValueError(f"{file}: wrong checksum in frame {i}")
            yield int(keys[i]), int(before[i]), ids


def read_tokens(spark: SparkSession, path: str, keys: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of the documents in `path`, all or those with the given `keys`.

    start counts the ids of all documents before it, ids is binary as stored. Files without a
    wanted document aren't opened, and only wanted frames are decompressed. A frame that doesn't
    match its checksum is an error.
    """
    wanted = None if keys is None else set(keys)
    before = Window.orderBy("first_key", "last_key", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(MANIFEST).parquet(f"{path}/manifest").withColumn(
        "before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    if wanted is not None:
        span: Column = F.lit(False)
        for k in wanted:
            span = span | F.lit(k).between(F.col("first_key"), F.col("last_key"))
        files = files.where(span)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _file_system(path)
        for listed in (row for batch in batches for row in batch.to_pylist()):
            rows, size = [], 0
            for key, start, ids in _frames(store, f"{folder}/{listed['file']}", wanted):
                rows.append({"doc_id": key, "start": listed["before"] + start, "ids": ids})
                size += len(ids)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    spread = files.select("file", "before").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
