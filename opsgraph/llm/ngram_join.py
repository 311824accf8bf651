"""Jaccard join of documents on five-word shingles with a token-group matrix.

Documents link when their shingle sets have a Jaccard similarity of at least 0.75. No link
between different texts is missed, and the result doesn't depend on sampling:

1. Documents with equal sets become one class.
2. Shingles are put in one order, those seen often in a sample last. Two linked sets share a
   shingle among the first quarter of each (its head), so only heads are compared. The order
   keeps passages that many documents share out of the heads; any order gives the same links.
3. Similar documents form groups: every document is compared with a few leaders, the documents
   that come first among those that share a head shingle with it, and verified links are joined.
4. The token-group matrix holds which head shingles the members of a group have in all. A
   document's overlap with that union bounds its overlap with every member. Only groups whose
   bound allows a link are opened, and only for documents that are not in the group already.

So a group of thousands of near copies costs a few comparisons for each copy instead of one
for each pair. Whole sets are made again from the texts, for the compared documents only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgraph.llm.shingles import shingle_set
from opsgraph.llm.text import share_of_hash
from opsgraph.operators.graph_algorithms import component_roots
from opsgraph.session import checked_broadcast, materialize, passing_tables

PERCENT = 75


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.r_[0, np.cumsum([len(v) for v in values])].astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _shingled(docs: DataFrame) -> DataFrame:
    """(key, tokens): the whole shingle set of each document, with numpy in the tasks."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shingle_set(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), _lists(made)], ["key", "tokens"])
    return docs.mapInArrow(sets, "key long, tokens array<long>")


def _common_tokens(docs: DataFrame, share: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles seen in several different texts of a sample, sorted, and how often.

    The sample is `share` of all texts. At most `most` shingles return, the commonest; this
    bounds what every task gets. They only decide the order of shingles.
    """
    sample = _shingled(docs.where(share_of_hash("text") < share).select("key", "text").dropDuplicates(["key"]))
    counts = materialize(sample.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n")).where("n > 2"), "common-shingles")
    least, kept = 3, 0
    for n, tokens in sorted(((r["n"], r["tokens"]) for r in counts.groupBy("n").agg(
            F.count("*").alias("tokens")).collect()), reverse=True):
        kept += tokens
        if kept > most:
            least = n + 1
            break
    found = counts.where(F.col("n") >= least).toArrow().to_pandas()
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy(np.int64)[order]


def _heads(common: tuple[np.ndarray, np.ndarray]) -> Callable:
    """For mapInArrow: size and digest of each document's set, and its first shingles in order."""
    tokens, counts = common

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, first = [], [], []
            for text in batch.column("text").to_pylist():
                made = shingle_set(text)
                sizes.append(len(made))
                digests.append(hashlib.blake2b(made.tobytes(), digest_size=16).digest())
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, made), len(tokens) - 1)
                    made = made[np.argsort(np.where(tokens[at] == made, counts[at], 0), kind="stable")]
                first.append(made[:len(made) - (PERCENT * len(made) + 99) // 100 + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), _lists(first)], ["doc_id", "key", "size", "digest", "head"])
    return heads


def _may_link(overlap: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes a and b can link when their heads share `overlap` shingles.

    Beyond its head a set has fewer than 75% of its shingles, so the sets share fewer than
    `overlap` plus 75% of the larger size; a link needs 3/7 of both sizes together.
    """
    least = lambda n: F.ceil(n * PERCENT / 100)
    return ((F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT)
            & ((overlap + least(F.greatest(a, b)) - 1) * (100 + PERCENT) >= (a + b) * PERCENT))


def _may_link_group(overlap: Column, size: Column, least: Column, most: Column) -> Column:
    """Whether a set can link with any size from `least` to `most`, if it shares `overlap` head shingles.

    The bound of _may_link without rounding. It is convex in the other size, so if it holds at a
    size between the two, it holds at one of them.
    """
    at = lambda n: (overlap * 100 + F.greatest(size, n) * PERCENT) * (100 + PERCENT) >= (size + n) * PERCENT * 100
    return at(least) | at(most)


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The (a, b) of `pairs` of classes whose whole shingle sets link."""
    with passing_tables(docs.sparkSession) as keep:
        compared = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                               .join(classes, "id").select("id", "key"), "compared")
        texts = docs.select("key", "text").join(checked_broadcast(compared, compared.count()), "key")
        sets = materialize(_shingled(texts.dropDuplicates(["id"]).select(F.col("id").alias("key"), "text")),
                           "compared-sets")
        side = lambda k: sets.select(F.col("key").alias(k), F.col("tokens").alias(f"{k}s"))
        shared = F.size(F.array_intersect("as", "bs"))
        return keep(pairs.join(side("a"), "a").join(side("b"), "b").where(
            shared * 100 >= (F.size("as") + F.size("bs") - shared) * PERCENT).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: float = 0.125,
                    most_common: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    component_id is the least doc_id that links lead to, the row's own if it has none. Texts
    that are NULL or without words have no shingles and link with nothing. Rows are compared
    by their texts, so repeated and NULL doc_ids are harmless; a group in which all are NULL
    has a NULL component_id. An empty table gives no rows.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    with passing_tables(docs.sparkSession) as keep:
        sized = materialize(docs.mapInArrow(
            _heads(_common_tokens(docs, sample, most_common)),
            f"doc_id {id_type}, key long, size long, digest binary, head array<long>")
            .withColumn("id", F.monotonically_increasing_id()), "shingle-heads")
        classes = materialize(sized.where("size > 0").groupBy("digest").agg(
            F.min("id").alias("id"), F.min("key").alias("key"), F.min("size").alias("size")), "shingle-classes")
        n = classes.count()
        sizes = checked_broadcast(classes.select("id", "size"), n)
        rows = sized.select("id", "head").join(checked_broadcast(classes.select("id"), n), "id").select(
            "id", F.explode("head").alias("token"))
        shared = rows.groupBy("token").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
        heads = materialize(rows.join(shared.select("token"), "token"), "shared-heads")

        links = _links(docs, classes, _near_leaders(heads, sizes))
        links = links.unionByName(_links(docs, classes, _opened(heads, sizes, component_roots(links))))
        roots = materialize(component_roots(links), "near-roots")
        grouped = materialize(
            classes.join(checked_broadcast(roots, roots.count()).withColumnRenamed("key", "id"), "id", "left")
            .select("digest", F.coalesce("root", "id").alias("root")), "near-groups")
        members = sized.select("doc_id", "size", "digest").join(checked_broadcast(grouped, n), "digest", "left")
        named = materialize(members.where("root IS NOT NULL").groupBy("root").agg(
            F.min("doc_id").alias("component_id")), "near-names")
        return keep(members.join(checked_broadcast(named, named.count()), "root", "left").select(
            "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")), "near-duplicates")


def _near_leaders(heads: DataFrame, sizes: DataFrame) -> DataFrame:
    """(a, b): every class with the leaders of its shingles that it may link to.

    The leaders of a shingle are the first of its classes in several orders, each made by
    flipping other bits of their ids.
    """
    flips = [0, -1, 0x5555555555, 0x3333333333]
    leaders = heads.groupBy("token").agg(F.array_distinct(F.array(*(
        F.min(F.col("id").bitwiseXOR(F.lit(x).cast("long"))).bitwiseXOR(F.lit(x).cast("long")) for x in flips))).alias("leaders"))
    named = lambda c: sizes.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"))
    return materialize(
        heads.join(leaders, "token").select(F.col("id").alias("a"), F.explode("leaders").alias("b")).where("a != b")
        .groupBy("a", "b").agg(F.count("*").alias("n")).join(named("a"), "a").join(named("b"), "b")
        # a leader of only some of the shingles that it shares counts too few of them
        .where(_may_link(2 * F.col("n"), F.col("size_a"), F.col("size_b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-leaders")


def _opened(heads: DataFrame, sizes: DataFrame, roots: DataFrame) -> DataFrame:
    """(a, b) in different groups that can still link, by the token-group matrix."""
    with passing_tables(heads.sparkSession) as keep:
        roots = materialize(roots.withColumnRenamed("key", "id"), "leader-groups")
        grouped = materialize(
            heads.join(sizes, "id").join(checked_broadcast(roots, roots.count()), "id", "left")
            .select("id", "token", "size", F.coalesce("root", "id").alias("group")), "grouped-heads")
        several = grouped.groupBy("token").agg(F.min("group").alias("least"), F.max("group").alias("most")).where(
            "least < most").select("token")
        asking = materialize(grouped.join(several, "token"), "open-heads")
        matrix = asking.groupBy("token", F.col("group").alias("other")).agg(
            F.min("size").alias("least"), F.max("size").alias("most"))
        size, low, high = F.col("size"), F.ceil(F.col("size") * PERCENT / 100), F.floor(F.col("size") * 100 / PERCENT)
        met = materialize(
            asking.join(matrix, "token").where("other < group").groupBy("id", "size", "other")
            .agg(F.count("*").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"))
            .where((F.col("least") <= high) & (F.col("most") >= low))
            .where(_may_link_group(F.col("n"), size, F.greatest("least", low), F.least("most", high))).select("id", "other"), "open-groups")
        members = asking.select("token", F.col("group").alias("other"), F.col("id").alias("b"), F.col("size").alias("size_b"))
        return keep(
            asking.select("id", "token", "size").join(checked_broadcast(met, met.count()), "id")
            .join(members, ["token", "other"]).groupBy("id", "size", "b", "size_b").agg(F.count("*").alias("n"))
            .where(_may_link(F.col("n"), size, F.col("size_b"))).select(F.col("id").alias("a"), "b"), "open-pairs")
