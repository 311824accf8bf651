"""Applying the next exports to a stored graph while they stream in.

The three exports are read as one stream of tagged rows with one writer, and repeats
are removed across the whole stream. Every micro-batch stores only what its own rows
add: vertices, customer locations and edges, as partition batch_id of the delta tables,
which a replayed batch replaces. Nothing stored earlier is read for that, so a batch
costs the same however many came before it.

What depends on other rows is settled when the graph is read: hours are stored for every
named project and count once the project is registered, and the edges to companies follow
from the merged customers. So the result is the same in whatever order rows arrive.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgraph import schemas
from opsgraph.functions.ids import named_id, natural_key
from opsgraph.operators import cleaning, graph, graph_ops
from opsgraph.sources import graph_store
from opsgraph.streaming import runner

EXPORTS = ("projects", "invoices", "time_entries")


@dataclass(frozen=True)
class RefreshPaths:
    base_graph: str      # the stored graph the exports are merged into (read only)
    checkpoint: str      # the stream's progress
    delta: str           # what the exports add, a partition for each micro-batch


def store_delta(rows: DataFrame, paths: RefreshPaths, batch_id: int) -> None:
    """Store what the tagged `rows` of one micro-batch add to the graph."""
    clean = {name: cleaning.clean_table(rows.where(F.col("export") == name)
                                        .select(*schemas.TABLES[name].fieldNames()), dedup=False)
             for name in EXPORTS}
    parts = graph.build_graph(clean["projects"], clean["invoices"], clean["time_entries"])
    hours = graph.hours_on_projects(graph.kept_time_entries(clean["time_entries"]))
    locations = (graph.kept_projects(clean["projects"]).groupBy("Customer_Name")
                 .agg(F.min(F.struct("Project_Name", "lat", "lon")).alias("first"))
                 .select("first.Project_Name", "Customer_Name", "first.lat", "first.lon"))
    edges = graph.edges_table(parts.owns, parts.has_invoice, parts.worked_for, hours, None, None)
    for name, table in (("vertices", parts.vertices()), ("locations", locations), ("edges", edges)):
        runner.write_batch_partition(table, f"{paths.delta}/{name}", batch_id)


def _new_vertices(spark: SparkSession, paths: RefreshPaths) -> DataFrame:
    """The vertices of all micro-batches; a customer is where its first project is."""
    stored = runner.read_batches(spark, f"{paths.delta}/vertices", schemas.VERTICES)
    locations = (runner.read_batches(spark, f"{paths.delta}/locations", schemas.PROJECTS)
                 .groupBy(named_id("Customer", "Customer_Name").alias("id"))
                 .agg(F.min(F.struct("Project_Name", "lat", "lon")).alias("first"))
                 .select("id", "first.lat", "first.lon"))
    return (stored.drop("lat", "lon").distinct().join(locations, "id", "left")
            .select(*schemas.VERTICES.fieldNames()))


def merged_graph(spark: SparkSession, paths: RefreshPaths, companies: DataFrame,
                 links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of the base graph with everything merged in that has streamed so far."""
    vertices = graph_ops.upsert_vertices(graph_store.read_vertices(spark, paths.base_graph),
                                         _new_vertices(spark, paths))
    old_edges = graph_store.read_edges(spark, paths.base_graph)
    new_edges = runner.read_batches(spark, f"{paths.delta}/edges", schemas.EDGES)
    projects = vertices.where(F.col("label") == "Project").select(F.col("id").alias("dst"))
    booked = (new_edges.where(F.col("type") == "WORKED_ON").groupBy("src", "dst", "type")
              .agg(graph.voided_sum("hours").alias("hours")).join(projects, "dst", "left_semi"))

    owned = graph.company_links(links, companies)
    served = (old_edges.select("dst", "type").unionByName(new_edges.select("dst", "type"))
              .where(F.col("type") == "WORKED_FOR").select(natural_key("Customer", "dst").alias("Customer_Name")))
    customers = vertices.where(F.col("label") == "Customer").select(F.col("name").alias("customer_name"))
    to_companies = [
        pairs.select(named_id("Customer", "customer_name").alias("src"), named_id("Company", "company_name").alias("dst"),
                     F.lit(kind).alias("type"), F.lit(None).cast("double").alias("hours"))
        for kind, pairs in (("BELONGS_TO", graph.belongs_to_edges(owned, served)),
                            ("OWNS", graph.company_owns_edges(owned, customers)))]
    added = reduce(DataFrame.unionByName, [new_edges.where(F.col("type") != "WORKED_ON"), booked, *to_companies])
    return vertices, graph_ops.upsert_edges(old_edges, added)


def refresh_stream(spark: SparkSession, landing_dirs: Mapping[str, str], paths: RefreshPaths,
                   available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream the exports into the delta tables from `landing_dirs`.

    It names an existing folder for each of EXPORTS. With `available_now` the landed files
    are drained, otherwise the running query is returned. A restart goes on from the
    checkpoint; no row is lost or counts twice.
    """
    tagged = [runner.export_stream(spark, landing_dirs[name], schemas.TABLES[name],
                                   max_files_per_trigger=max_files_per_trigger)
              .withColumn("export", F.lit(name)) for name in EXPORTS]
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged).dropDuplicates()

    def apply(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()  # all tables are written from it; repeats are looked up once
        store_delta(rows, paths, batch_id)
        rows.unpersist()

    return runner.run_foreach_batch(stream, paths.checkpoint, apply, available_now=available_now)
