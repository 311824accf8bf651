"""Hash trees against a plain recursion, on small made-up rows."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from opsgraph.llm import merkle

ROWS = "doc_id long, source string, text string, path string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """(top, the digests beside each leaf's way up as (before, after) for each level)."""
    paths, held = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, holding = [], []
        for at in range(0, len(digests), 3):
            run = digests[at:at + 3]
            for k in range(len(run)):
                for i in held[at + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(sha("".join(run)))
            holding.append(list(itertools.chain(*held[at:at + 3])))
        digests, held = above, holding
    return digests[0], paths


@pytest.fixture(scope="module")
def rows(spark):
    """One source larger than a block, small ones, a lone leaf, NULLs, repeated rows and a clashing column name."""
    rows = [(i, "big", f"text {i}\n" if i % 2 else f"é{i}", "x") for i in range(1700)]
    rows += [(i, f"s{i % 4}", None if i % 5 else "", None) for i in range(1700, 1730)]
    rows += [(5000, None, "a", None), (5001, "alone", "b", None), (6000, "twice", "c", None), (6000, "twice", "c", None)]
    return spark.createDataFrame(rows, ROWS).repartition(5)


def expected(rows):
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    found, subroots = [], []
    for source in sources:
        own = sorted((r for r in rows if r.source == source), key=lambda r: r.doc_id)
        top, paths = tree([leaf(r.doc_id, r.source, r.text) for r in own])
        subroots.append(top)
        found.append([(r.doc_id, top, path) for r, path in zip(own, paths)])
    root, above = tree(subroots)
    return root, sorted((i, top, sha("".join(b + a for b, a in path + up)))
                        for part, up in zip(found, above) for i, top, path in part)


def test_proofs_equal_a_plain_recursion(rows):
    fields = ["doc_id", "source", "text"]
    changed = rows.withColumn("received", F.replace("text", F.lit("\n"), F.lit("")))
    got = merkle.verify(changed, fields, ["doc_id", "source", "received"]).collect()
    root, want = expected(rows.collect())
    assert sorted((r.doc_id, r.subroot, r.proof_sha256) for r in got) == want
    assert {r.root for r in got} == {root}
    altered = {r.doc_id for r in rows.collect() if "\n" in (r.text or "")}
    assert len(altered) == 850 and all(r.verified == (r.doc_id not in altered) == (r.folded_root == root) for r in got)


def test_manifest_lists_every_node(rows):
    leaves = rows.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    nodes = merkle.manifest(leaves).where("source = 'big'").collect()
    levels = {}
    for n in nodes:
        levels.setdefault(n.level, []).append((n.lo, n.hi))
    assert [len(levels[k]) for k in sorted(levels)] == [1700, 567, 189, 63, 21, 7, 3, 1]
    assert all([lo for lo, _ in sorted(v)] == [0, *(hi for _, hi in sorted(v))][:-1] for v in levels.values())
    subroots = {r.subroot for r in merkle.proofs(leaves).where("row.source = 'big'").collect()}
    assert [n.digest for n in nodes if n.level == 7] == list(subroots)


def test_no_rows(rows):
    none = rows.limit(0)
    assert merkle.verify(none, ["doc_id", "text"], ["doc_id", "text"]).count() == 0
    assert merkle.manifest(none.withColumn("leaf", F.lit(""))).count() == 0
