"""Packed sequences hold every document's ids, as few sequences as can be."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsgraph.llm import packing

CAPACITY = 64


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["some", "Words", "naïve", "12,5", "\n", "中文"]) for _ in range(rng.randrange(90))) for _ in range(300)]
    texts += [None, "", "   ", "a<|endoftext|>b", "x" * 5000, "é!" * 400, texts[0], texts[0]]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).cache()


def test_sequences_hold_all_ids(docs, ranks):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    packed = packing.pack(packing.pieces(docs, ranks, CAPACITY, 0), CAPACITY).cache()
    held = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert max(map(len, held.values())) <= CAPACITY
    got, lengths = {}, {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.piece == len(lengths.setdefault(r.doc_id, [])) and r.start == len(got.setdefault(r.doc_id, []))
        got[r.doc_id] += held[r.sequence_id][r.offset:r.offset + r.length]
        lengths[r.doc_id].append(r.length)
    want = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    assert got == want
    assert all(set(x[1:]) <= {CAPACITY} for x in lengths.values())
    total = sum(map(len, want.values()))
    assert sum(map(len, held.values())) == total and len(held) <= 1.01 * total / CAPACITY + 1


def test_thirds_are_joined():
    # Lengths around a third of the capacity: best fit alone needs over a tenth more than the least possible.
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(600, 760, 20000), minlength=2049)
    planned = packing.plan(counts)
    held = np.zeros_like(counts)
    for filling, n in planned:
        assert sum(filling) <= 2048
        np.add.at(held, list(filling), n)
    assert (held == counts).all()
    assert sum(n for _, n in planned) < 1.03 * (counts * np.arange(2049)).sum() / 2048


def test_odd_tables(spark, docs, ranks):
    none = packing.pack(packing.pieces(docs.limit(0), ranks, CAPACITY, 0), CAPACITY)
    assert none.count() == 0 and packing.sequences(none).count() == 0
    same = packing.pack(spark.range(1000).select(F.lit(7).alias("length")), 15).groupBy("sequence_id").count().collect()
    assert len(same) == 500 and {r["count"] for r in same} == {2}
    with pytest.raises(Exception, match="must be from 1 to 5"):
        packing.pack(spark.range(3).select(F.lit(7).alias("length")), 5)
