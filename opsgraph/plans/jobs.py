"""Batch jobs over a folder of exports.

Every job writes with overwrite semantics to paths it is given, so a rerun after a
stop leaves the same outputs. Cleaned exports that feed several outputs are
written once as Parquet tables next to the job's output and read back, so later
stages read compact columnar data and a lost executor never forces the cleaning
to be recomputed; counts are taken from the stored outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgraph import schemas, tables
from opsgraph.operators import cleaning, graph, graph_ops, reports
from opsgraph.session import SMALL_TASKS, materialize, session_settings
from opsgraph.sources import csv, graph_store, mixed_csv

EXPORTS = ("projects", "invoices", "expenses", "time_entries")
TOP_CUSTOMERS = ("top_billed_customer", "top_roi_customer")
BATCH_EXPORTS = {"projects": "project_updates", "invoices": "invoice_updates",
                 "time_entries": "time_entry_updates"}


class MissingEndError(RuntimeError):
    """A stored edge names a vertex id that is not stored."""


def stage_cleaned(spark: SparkSession, sources: dict[str, DataFrame], stage_dir: str) -> dict[str, DataFrame]:
    """Clean each raw table, store it as `<stage_dir>/<name>` and return the stored tables."""
    staged = {}
    for name, raw in sources.items():
        path = f"{stage_dir}/{name}"
        with session_settings(spark, SMALL_TASKS):
            cleaning.clean_table(raw).write.mode("overwrite").parquet(path)
        staged[name] = spark.read.schema(cleaning.clean_table(raw).schema).parquet(path)
    return staged


def store_graph_checked(spark: SparkSession, root: str, parts: graph.GraphParts) -> DataFrame:
    """Write vertices, edges and rejects below `root` (replacing what was there),
    check the stored edges against the stored vertices, and return their counts."""
    with session_settings(spark, SMALL_TASKS):
        graph_store.write_graph(root, parts.vertices(), parts.edges(), parts.rejects)
    return _check_and_count(spark, root)


def _check_and_count(spark: SparkSession, root: str) -> DataFrame:
    vertices = graph_store.read_vertices(spark, root)
    edges = graph_store.read_edges(spark, root)
    missing = graph_ops.missing_ends(vertices, edges).first()
    if missing:
        end = F.lit(missing["id"])
        row = edges.where(F.col("src").eqNullSafe(end) | F.col("dst").eqNullSafe(end)).first()
        raise MissingEndError(f"stored edge {row['src']} -> {row['dst']} ({row['type']}) lacks an end")
    return graph_store.graph_counts(vertices, edges)


def _staged(spark: SparkSession, tables_dir: str, stage_dir: str, names=EXPORTS) -> dict[str, DataFrame]:
    return stage_cleaned(spark, {name: tables.load(spark, tables_dir, name) for name in names}, stage_dir)


def graph_rebuild_job(spark: SparkSession, tables_dir: str, graph_root: str) -> DataFrame:
    """Replace the graph stored at `graph_root` with one built from the current exports.

    Returns (kind, name, rows) for each vertex label and edge type stored.
    """
    clean = _staged(spark, tables_dir, f"{graph_root}/cleaned", ("projects", "invoices", "time_entries"))
    parts = graph.build_graph(clean["projects"], clean["invoices"], clean["time_entries"],
                              tables.load(spark, tables_dir, "companies"),
                              tables.load(spark, tables_dir, "company_links"))
    return store_graph_checked(spark, graph_root, parts)


def graph_refresh_job(spark: SparkSession, tables_dir: str, graph_root: str,
                      new_root: str) -> DataFrame:
    """Merge the next exports (the *_updates tables) into the graph stored at
    `graph_root` and store the result at `new_root`, never over the graph it reads.

    Rerunning recomputes from the unchanged old graph and overwrites `new_root`, so
    the batch counts once however often the job is restarted.
    """
    if graph_root.rstrip("/") == new_root.rstrip("/"):
        raise ValueError("the refreshed graph must be stored in a new place")
    old_vertices = graph_store.read_vertices(spark, graph_root)
    old_edges = graph_store.read_edges(spark, graph_root)
    batch = stage_cleaned(spark, {base: tables.load(spark, tables_dir, name)
                                  for base, name in BATCH_EXPORTS.items()}, f"{new_root}/cleaned")
    merged_vertices, batch_edges = graph_ops.batch_graph(
        old_vertices, old_edges, batch["projects"], batch["invoices"], batch["time_entries"],
        tables.load(spark, tables_dir, "companies"), tables.load(spark, tables_dir, "company_links"))
    edges = graph_ops.upsert_edges(old_edges, batch_edges)
    rejects = graph.graph_rejects(batch["projects"], batch["invoices"], batch["time_entries"])
    graph_store.write_graph(new_root, merged_vertices, edges, rejects)
    return _check_and_count(spark, new_root)


def ops_report_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean the four exports, write the three CSV reports, find the top billed and
    top billing-per-hour customers, and rebuild the graph below `out_dir`.

    Returns (output, rows) per output.
    """
    # All four exports are cleaned and stored, expenses included, although the
    # expense export feeds no report.
    clean = _staged(spark, tables_dir, f"{out_dir}/cleaned")
    return _write_reports(spark, clean, out_dir, tables.load(spark, tables_dir, "companies"),
                          tables.load(spark, tables_dir, "company_links"))


def csv_report_job(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """ops_report_job from the headed CSV files `<csv_dir>/<table>.csv` of the four exports.

    A missing file or header column fails the job. No file lists parent companies, so the
    graph has none. Returns (output, rows, Customer_Name, Total_Amount); the last two name
    the winner in the two top-customer rows and are NULL in all others.
    """
    raw = {name: csv.read_export(spark, f"{csv_dir}/{name}.csv", schemas.TABLES[name]) for name in EXPORTS}
    counts = _write_reports(spark, stage_cleaned(spark, raw, f"{out_dir}/cleaned"), out_dir)
    winners = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{out_dir}/{name}").select(F.lit(name).alias("output"), "Customer_Name", "Total_Amount")
        for name in TOP_CUSTOMERS])
    return counts.join(winners, "output", "left")


def _write_reports(spark: SparkSession, clean: dict[str, DataFrame], out_dir: str,
                   companies: DataFrame | None = None, links: DataFrame | None = None) -> DataFrame:
    """Write the reports, top customers and graph of the cleaned exports; (output, rows)."""
    # Two reports are written from it, so the join runs once.
    hours_report = materialize(reports.project_hours(clean["projects"], clean["time_entries"]), "project-hours")
    csv_outputs = {
        "task_management": clean["projects"],
        "hours_per_project_per_employee": hours_report,
        "hours_per_project_per_employee_no_location": reports.drop_location(hours_report),
    }
    for name, df in csv_outputs.items():
        csv.write_report(df, f"{out_dir}/{name}")

    billing = reports.billing_by_customer(clean["invoices"])
    hours = reports.hours_by_customer(clean["time_entries"])
    top_billed = reports.top_billed_customer(billing)
    top_roi = reports.top_roi_customer(reports.roi_by_customer(reports.customer_totals(billing, hours)))
    for name, df in (("top_billed_customer", top_billed), ("top_roi_customer", top_roi)):
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    parts = graph.build_graph(clean["projects"], clean["invoices"], clean["time_entries"], companies, links)
    graph_counts = store_graph_checked(spark, f"{out_dir}/graph", parts)

    counted = [spark.read.option("header", True).csv(f"{out_dir}/{name}")
               .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
               for name in csv_outputs]
    counted += [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("output"), "rows")
                for name in TOP_CUSTOMERS]
    counted.append(graph_store.read_rejects(spark, f"{out_dir}/graph")
                   .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("graph_rejects").alias("output"), "rows"))
    counted.append(graph_counts.select(
        F.concat(F.when(F.col("kind") == "vertex", F.lit("vertices:")).otherwise(F.lit("edges:")),
                 F.col("name")).alias("output"), "rows"))
    return reduce(DataFrame.unionByName, counted).select(
        "output", F.col("rows").cast("bigint").alias("rows"))


def export_cleaning_job(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Read `<csv_dir>/<table>.csv` for the four exports with their declared schemas,
    clean each and store it as Parquet at `<out_dir>/<table>`, replacing earlier output.

    A missing file or header column fails the job. Returns (table_name, raw_rows,
    clean_rows, bad_amounts) per table, counted from what was read and stored.
    """
    results = []
    for name in EXPORTS:
        raw = csv.read_export(spark, f"{csv_dir}/{name}.csv", schemas.TABLES[name])
        raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
        with session_settings(spark, SMALL_TASKS):
            cleaning.clean_table(raw).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        stored = spark.read.parquet(f"{out_dir}/{name}")
        bad = (F.sum(F.when(F.col("Amount").isNull(), 1).otherwise(0)) if "Amount" in stored.columns
               else F.lit(0))
        clean_counts = stored.agg(F.count(F.lit(1)).alias("clean_rows"),
                                  F.coalesce(bad, F.lit(0)).cast("bigint").alias("bad_amounts"))
        row = raw_rows.collect()[0]
        results.append(clean_counts.select(F.lit(name).alias("table_name"),
                                           F.lit(row["raw_rows"]).cast("bigint").alias("raw_rows"),
                                           "clean_rows", "bad_amounts"))
    return reduce(DataFrame.unionByName, results)


def mixed_export_ingest_job(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Clean the invoice exports in `csv_dir`, whose headers may differ, into one table at `<out_dir>/invoices`.

    Files without a customer or an amount column are listed at `<out_dir>/set_aside` with what they lack.
    Both tables replace those of earlier runs. Returns the cleaned table as stored.
    """
    raw, aside = mixed_csv.read_mixed(spark, csv_dir, schemas.INVOICES, ["Customer_Name", "Amount"])
    aside.write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    cleaning.clean_invoices(raw).write.mode("overwrite").parquet(f"{out_dir}/invoices")
    return spark.read.schema(schemas.CLEAN_INVOICES).parquet(f"{out_dir}/invoices")


# DuckDB statements for cross-checking the jobs' count outputs.
_GRAPH_COUNTS = """
SELECT 'vertex' AS kind, label AS name, COUNT(*) AS rows FROM {vertices} GROUP BY label
UNION ALL
SELECT 'edge', type, COUNT(*) FROM {edges} GROUP BY type
"""
GRAPH_REBUILD_JOB_SQL = graph.GRAPH_VIEWS_SQL + _GRAPH_COUNTS.format(vertices="all_vertices", edges="edges")
GRAPH_REFRESH_JOB_SQL = graph.UPSERT_VIEWS_SQL + _GRAPH_COUNTS.format(vertices="merged_vertices",
                                                                     edges="merged_edges")
OPS_REPORT_JOB_SQL = graph.GRAPH_VIEWS_SQL + """,
billing AS (SELECT Customer_Name, SUM(Amount) AS Total_Amount FROM ci GROUP BY 1),
hours AS (SELECT Customer_Name, SUM(Hours) AS Total_Hours FROM ct GROUP BY 1),
report AS (SELECT cp.Project_Name FROM cp JOIN ct
           ON cp.Project_Name = ct.Project_Name AND cp.Customer_Name = ct.Customer_Name),
rejects AS (SELECT 1 FROM cp WHERE Customer_Name IS NULL OR Project_Name IS NULL
            UNION ALL SELECT 1 FROM ci WHERE Customer_Name IS NULL OR Invoice_Number IS NULL
                                          OR Date IS NULL OR Amount IS NULL
            UNION ALL SELECT 1 FROM ct WHERE Employee_Name IS NULL OR Customer_Name IS NULL)
SELECT 'task_management' AS output, COUNT(*) AS rows FROM cp
UNION ALL SELECT 'hours_per_project_per_employee', COUNT(*) FROM report
UNION ALL SELECT 'hours_per_project_per_employee_no_location', COUNT(*) FROM report
UNION ALL SELECT 'top_billed_customer', LEAST(COUNT(*), 1) FROM billing
UNION ALL SELECT 'top_roi_customer', LEAST(COUNT(*), 1)
          FROM billing b JOIN hours h ON b.Customer_Name = h.Customer_Name
UNION ALL SELECT 'graph_rejects', COUNT(*) FROM rejects
UNION ALL SELECT 'vertices:' || label, COUNT(*) FROM all_vertices GROUP BY label
UNION ALL SELECT 'edges:' || type, COUNT(*) FROM edges GROUP BY type
"""
