"""A manifest of a data set as hash trees, with a proof for every row.

The rows of each group (a source, say) are the leaves of a tree, in order of their key. Each run of
three nodes has a parent that hashes their digests, up to the group's subroot; the subroots are the
leaves of one more tree, whose top is the root. Whoever knows the root can check a single row with
the digests beside its way up.

Every node carries the interval of leaf ranks below it. Nodes are kept in blocks: one row holds all
nodes of six levels that stand over the same 729 nodes. A block's ancestors come by a join with the
block whose interval contains its own, so a tree of n leaves needs log(n) / log(729) joins. A node's
siblings are the children of its parent whose intervals don't hold the leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.session import checked_broadcast, materialize

RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS
PATH = "array<struct<before: string, after: string>>"
_ROW_BITS = 33  # monotonically_increasing_id: the partition above, the row's place in it below


def digest(*digests: Column) -> Column:
    """The hash of texts or of other digests in a row, as lowercase hex."""
    return F.sha2(F.concat(*digests), 256)


def leaf_digest(*columns: Column) -> Column:
    """The hash of a row's values.

    Each value has its number of UTF-8 bytes before it, so values can't run into each other; NULL is
    a dash alone. Numbers count as decimal text.
    """
    value = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                                 F.lit("-"))
    return digest(*(value(c) for c in columns))


def _ranked(rows: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """`rows` plus lo, their place from 0 within each group, without gathering a group in one task.

    The sorted rows are stored with their place in their partition; the groups' parts in earlier
    partitions are then counted in.
    """
    at = F.col("_at")
    rows = materialize(
        rows.repartitionByRange(*(F.asc_nulls_first(g) for g in groups), *order)
        .sortWithinPartitions(*(F.asc_nulls_first(g) for g in groups), *order)
        .withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright(at, _ROW_BITS)
    parts = materialize(rows.groupBy(*groups, part.alias("_part")).agg(
        F.count("*").alias("_n"), F.min("_at").alias("_first")), f"{name}-parts")
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*(F.col(g).alias(f"_{g}") for g in groups), F.col("_part"), (
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    same = part == F.col("_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (rows.join(checked_broadcast(starts, parts.count()), same)
            .withColumn("lo", at + F.col("_start")).drop("_at", "_part", "_start", *(f"_{g}" for g in groups)))


def _parents(nodes: Column) -> Column:
    """The nodes one level up: one for each run of three."""
    def parent(i: Column) -> Column:
        run = F.slice(nodes, i * RUN + 1, RUN)
        return F.struct(F.get(run, F.lit(0))["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"),
                        digest(F.array_join(run["digest"], "")).alias("digest"))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int")), parent)


def _siblings(nodes: Column, lo: Column) -> Column:
    """The digests before and after the node that holds rank `lo`, among its parent's children.

    All nodes of a level are equally wide, but for the last, so intervals tell where the run is.
    """
    first = F.get(nodes, F.lit(0))
    run = F.slice(nodes, (F.floor((lo - first["lo"]) / ((first["hi"] - first["lo"]) * RUN)) * RUN + 1).cast("int"), RUN)
    joined = lambda keep: F.array_join(F.filter(run, keep)["digest"], "")
    return F.struct(joined(lambda x: x["hi"] <= lo).alias("before"), joined(lambda x: x["lo"] > lo).alias("after"))


def _height(leaves: Column) -> Column:
    """How many levels a tree has above its leaves."""
    return F.size(F.filter(F.array(*(F.lit(RUN ** k) for k in range(39))), lambda most: most < leaves))


def _blocks(nodes: DataFrame, level: int, carried: list[str]) -> DataFrame:
    """Blocks of the (tree, leaves, lo, hi, digest) nodes of a `level`, with the levels over them.

    levels holds those levels of the block that have another above, from the bottom; top is the block's uppermost node.
    """
    blocks = nodes.groupBy("tree", F.floor(F.col("lo") / (RUN ** level * BLOCK)).alias("block")).agg(
        F.max("leaves").alias("leaves"),
        F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", *carried))).alias("units")).withColumn(
        "_0", F.transform("units", lambda u: F.struct(u["lo"].alias("lo"), u["hi"].alias("hi"), u["digest"].alias("digest"))))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"_{k + 1}", F.when(_height(F.col("leaves")) > level + k, _parents(F.col(f"_{k}"))))
    below = [F.when(F.col(f"_{k + 1}").isNotNull(), F.col(f"_{k}")) for k in range(LEVELS)]
    top = F.coalesce(*(F.col(f"_{k}") for k in reversed(range(LEVELS + 1))))
    return materialize(blocks.select("tree", "leaves", "units", F.array_compact(F.array(*below)).alias("levels"),
                                     F.get(top, F.lit(0)).alias("top")), "tree-blocks")


def _bands(nodes: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The blocks over the leaves, those over their tops and so on; in the last each tree has one block."""
    most, bands = nodes.agg(F.max("leaves")).first()[0] or 0, []
    while not bands or most > RUN ** (len(bands) * LEVELS):
        bands.append(_blocks(nodes, len(bands) * LEVELS, [] if bands else carried))
        nodes = bands[-1].select("tree", "leaves", "top.*")
    return bands


def _attached(bands: list[DataFrame], carried: list[str]) -> DataFrame:
    """(tree, upmost, lo, digest, carried..., path) of every leaf, from the last band down to the first."""
    found = bands[-1].select("tree", F.col("top.lo").alias("from"), F.col("top.digest").alias("upmost"),
                             F.array().cast(PATH).alias("rest"))
    for i, blocks in reversed(list(enumerate(bands))):
        own = [] if i else carried
        held = blocks.withColumn("from", F.col("top.lo")).join(found, ["tree", "from"])
        unit = lambda u: F.struct(u["lo"].alias("lo"), u["digest"].alias("digest"), *(u[c].alias(c) for c in own), F.concat(
            F.transform("levels", lambda level: _siblings(level, u["lo"])), F.col("rest")).alias("path"))
        units = held.select("tree", "upmost", F.explode(F.transform("units", unit)).alias("unit")).select("tree", "upmost", "unit.*")
        found = units.select("tree", F.col("lo").alias("from"), "upmost", F.col("path").alias("rest"))
    return units


def _trees(rows: DataFrame, group: str, key: str, leaf: str) -> tuple[DataFrame, DataFrame]:
    """(the groups with their numbers in order, the rows as leaves of their group's tree)."""
    named = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                        F.struct(*rows.columns).alias("row"))
    ranked = _ranked(named, ["group"], [F.asc_nulls_first("key"), F.asc("digest")], "tree-leaves")
    sizes = ranked.groupBy(F.col("group").alias("name")).agg(F.count("*").alias("leaves"))
    groups = materialize(_ranked(sizes, [], [F.asc_nulls_first("name")], "tree-groups")
                         .withColumnRenamed("lo", "tree"), "tree-numbers")
    return groups, ranked.withColumn("hi", F.col("lo") + 1).join(
        checked_broadcast(groups, groups.count()), F.col("group").eqNullSafe(F.col("name")))


def proofs(rows: DataFrame, group: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """(row, subroot, root, path) of every row: `row` as a struct, and the siblings' digests up to the root.

    `leaf` is the column with leaf_digest. Groups are ordered by name, NULL first, and leaves by `key`,
    NULL first, then digest, so repeated rows are leaves of their own and the root doesn't depend on
    the order of the rows. A lone leaf is its group's subroot. An empty table gives no rows.
    """
    groups, leaves = _trees(rows, group, key, leaf)
    n, bands = groups.count(), _bands(leaves, ["row"])
    subroots = bands[-1].select(F.lit(0).alias("tree"), F.lit(n).alias("leaves"), F.col("tree").alias("lo"),
                                (F.col("tree") + 1).alias("hi"), F.col("top.digest").alias("digest"))
    above = materialize(_attached(_bands(subroots, []), []).select(
        F.col("lo").alias("tree"), F.col("upmost").alias("root"), F.col("path").alias("rest")), "tree-subroots")
    return _attached(bands, ["row"]).join(checked_broadcast(above, n), "tree").select(
        "row", F.col("upmost").alias("subroot"), "root", F.concat("path", "rest").alias("path"))


def manifest(rows: DataFrame, group: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """(`group`, level, lo, hi, digest) of every node of the groups' trees, to be stored with the data.

    Leaves have level 0; lo to hi - 1 are the ranks of the leaves below a node.
    """
    groups, leaves = _trees(rows.select(group, key, leaf), group, key, leaf)
    bands = _bands(leaves, [])
    nodes = bands[-1].select("tree", _height(F.col("leaves")).alias("level"), "top.*")
    for i, blocks in enumerate(bands):
        nodes = nodes.unionByName(blocks.select("tree", F.posexplode("levels").alias("k", "nodes")).select(
            "tree", (F.col("k") + i * LEVELS).alias("level"), F.explode("nodes").alias("node")).select("tree", "level", "node.*"))
    return nodes.join(checked_broadcast(groups, groups.count()), "tree").select(
        F.col("name").alias(group), "level", "lo", "hi", "digest")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path give; the true root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda below, beside: digest(beside["before"], below, beside["after"]))


def path_digest(path: Column) -> Column:
    """One hash for all digests of a path, in order."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""))


def verify(rows: DataFrame, columns: list[str], received: list[str], group: str = "source", key: str = "doc_id") -> DataFrame:
    """Whether each row, as received, still leads to the root of the original rows.

    `columns` are the original values, `received` those to check, in the same order. Returns (`key`, leaf,
    subroot, root, proof_sha256, folded_root, verified): a row whose values changed has another folded_root.
    """
    leaves = rows.select(key, group, leaf_digest(*map(F.col, columns)).alias("leaf"),
                         leaf_digest(*map(F.col, received)).alias("received"))
    return proofs(leaves, group, key).select("row.*", "subroot", "root", "path").select(
        key, "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
