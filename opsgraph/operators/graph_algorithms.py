"""Iterative graph algorithms as repeated DataFrame joins and aggregates.

Vertex ids are long strings (project names can run to hundreds of characters), so
both algorithms first give every vertex a long key in the byte order of its id: a
distributed sort followed by monotonically_increasing_id, which grows with the
partition index and the row position, so comparing keys is comparing ids.

Both loops run until nothing changes. Every round is stored as a Parquet table in the
shared work folder, so plans stay short and a lost executor repeats one round at most.
A vertex with very many edges is safe: its least neighbour is pre-aggregated in every
task, and the joins leave the partitioning to adaptive execution, which splits the
partition of such a vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.operators.graph import GRAPH_VIEWS_SQL
from opsgraph.session import SMALL_TASKS, materialize, prefiltered, run_dir, store_part


def keyed_vertices(vertices: DataFrame) -> DataFrame:
    """(id, label, key): key is a long whose order is the byte order of id."""
    ordered = vertices.select("id", "label").orderBy("id")
    return materialize(ordered.withColumn("key", F.monotonically_increasing_id()), "vertex-keys", SMALL_TASKS)


def keyed_edges(edges: DataFrame, keys: DataFrame) -> DataFrame:
    """Every edge between distinct vertices once, as (a, b) keys."""
    src = keys.select(F.col("id").alias("src"), F.col("key").alias("a"))
    dst = keys.select(F.col("id").alias("dst"), F.col("key").alias("b"))
    return edges.select("src", "dst").join(src, "src").join(dst, "dst").select("a", "b")


def _downward(edges: DataFrame) -> DataFrame:
    """The edges as (hi, lo), from the greater to the lesser key, without loops."""
    return (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .where("hi != lo").distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """(key, root) for every vertex on an edge of (a, b) keys that isn't the least key
    of its component; root is that least key.

    Star contraction: first every vertex links its greater neighbours to its least
    neighbour, then its lesser ones. The number of rounds grows with the logarithm of
    the number of vertices, not with the length of the longest path, and the edges
    shrink to one per vertex. The loop ends when a round leaves the edges as they were.
    """
    def state(stored: DataFrame) -> tuple:
        return tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())

    links = materialize(_downward(edges), "components")
    before, after = None, state(links)
    while before != after:
        both = links.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
            links.select(F.col("lo").alias("a"), F.col("hi").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        raised = (links.select(F.col("lo").alias("a"), F.col("hi").alias("b")).join(least, "a")
                  .select("b", F.col("least").alias("a")))
        raised = _downward(raised)
        lowest = raised.groupBy("hi").agg(F.min("lo").alias("least"))
        lowered = raised.join(lowest, "hi").select(F.col("lo").alias("a"), F.col("least").alias("b"))
        tops = lowest.select(F.col("hi").alias("a"), F.col("least").alias("b"))
        links = materialize(_downward(lowered.unionByName(tops)), "components")
        before, after = after, state(links)
    return links.select(F.col("hi").alias("key"), F.col("lo").alias("root"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label, component, size): component is the least vertex id of its group."""
    keys = keyed_vertices(vertices)
    links = materialize(keyed_edges(edges, keys), "keyed-edges", SMALL_TASKS)
    roots = materialize(keys.join(component_roots(links), "key", "left")
                        .select("key", F.coalesce("root", "key").alias("root"), "id", "label"),
                        "component-members", SMALL_TASKS)
    groups = (roots.groupBy("root").agg(F.count("*").alias("size"))
              .join(keys.select(F.col("key").alias("root"), F.col("id").alias("component")), "root"))
    return roots.join(groups, "root").select("id", "label", "component", "size")


def hop_distance(vertices: DataFrame, edges: DataFrame, source_id: str) -> DataFrame:
    """(id, label, hops) for every vertex reachable from `source_id`, edges undirected.

    Breadth-first search: the frontier is joined to the edge list, new vertices are
    those not yet reached (anti-join), and the search ends when the frontier is empty.
    Each hop appends its new vertices to the table of those reached. Only edges of the
    frontier are shuffled, so all hops together shuffle the edge list about once.
    """
    spark = vertices.sparkSession
    keys = keyed_vertices(vertices)
    pairs = keyed_edges(edges, keys)
    adjacent = materialize(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                           .where("a != b").distinct(), "adjacent", SMALL_TASKS)
    path = run_dir(spark, "reached")
    frontier = keys.where(F.col("id") == F.lit(source_id)).select(F.col("key").alias("a"))
    hop, found = 0, 1
    while True:
        store_part(frontier, f"{path}/hops={hop}", prefiltered(found))
        reached = spark.read.schema("a long, hops int").parquet(path)
        newest = reached.where(F.col("hops") == hop)
        found = newest.count()
        if not found:
            break
        frontier = (adjacent.join(newest.select("a"), "a").select(F.col("b").alias("a")).distinct()
                    .join(reached.select("a"), "a", "left_anti"))
        hop += 1
    return reached.join(keys.select(F.col("key").alias("a"), "id", "label"), "a").select("id", "label", "hops")


# DuckDB statements over the graph views, for cross-checking. USING KEY keeps one
# row per vertex; each step sees only the rows changed in the step before (the
# frontier), and `recurring` the accumulated table.
_UNDIRECTED_SQL = ", und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges)"
_RECURSIVE_GRAPH_VIEWS_SQL = ("WITH RECURSIVE " + GRAPH_VIEWS_SQL.strip()[len("WITH "):]
                              + _UNDIRECTED_SQL)

GRAPH_COMPONENTS_SQL = _RECURSIVE_GRAPH_VIEWS_SQL + """,
cc(id, comp) USING KEY (id) AS (
  SELECT id, id FROM all_vertices
  UNION
  SELECT und.b, MIN(cc.comp) FROM cc JOIN und ON cc.id = und.a
  GROUP BY und.b
  HAVING MIN(cc.comp) < (SELECT r.comp FROM recurring.cc r WHERE r.id = und.b))
SELECT cc.id, v.label, cc.comp AS component, COUNT(*) OVER (PARTITION BY cc.comp) AS size
FROM cc JOIN all_vertices v ON v.id = cc.id
"""


def hop_distance_sql(source_id: str) -> str:
    source = source_id.replace("'", "''")
    return _RECURSIVE_GRAPH_VIEWS_SQL + f""",
bfs(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM all_vertices WHERE id = '{source}'
  UNION
  SELECT und.b, MIN(bfs.hops) + 1 FROM bfs JOIN und ON bfs.id = und.a
  WHERE und.b NOT IN (SELECT id FROM recurring.bfs)
  GROUP BY und.b)
SELECT bfs.id, v.label, CAST(bfs.hops AS INTEGER) AS hops FROM bfs JOIN all_vertices v ON v.id = bfs.id
"""
