"""Every named query as a function of (spark, tables_dir) -> DataFrame.

`tables_dir` is a folder holding the exports as `<name>.parquet`. Jobs that store
output write below a new folder inside spark.checkpoint.dir and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsgraph import tables
from opsgraph.operators import (analytics, approx, cleaning, graph, graph_algorithms, graph_ops,
                                merge, quality, reports, unified, workforce)
from opsgraph.plans import jobs, standings
from opsgraph.session import SMALL_TASKS, materialize, run_dir, session_settings
from opsgraph.sources import graph_files

HOP_SOURCE = "Customer:Quorvanta Industries"


def _t(spark, tables_dir, name):
    return tables.load(spark, tables_dir, name)


def _clean(spark, tables_dir, name):
    return cleaning.clean_table(_t(spark, tables_dir, name))


def _billing(spark, d):
    return reports.billing_by_customer(_clean(spark, d, "invoices"))


def _hours(spark, d):
    return reports.hours_by_customer(_clean(spark, d, "time_entries"))


def _graph(spark, d) -> graph.GraphParts:
    return graph.build_graph(_clean(spark, d, "projects"), _clean(spark, d, "invoices"),
                             _clean(spark, d, "time_entries"), _t(spark, d, "companies"),
                             _t(spark, d, "company_links"))


def _stored_clean_graph(spark, d) -> graph.GraphParts:
    """_graph for queries that need most of its tables: the exports are cleaned once and stored."""
    clean = (materialize(_clean(spark, d, n), f"clean-{n}") for n in ("projects", "invoices", "time_entries"))
    return graph.build_graph(*clean, _t(spark, d, "companies"), _t(spark, d, "company_links"))


# ---------------------------------------------------------------- cleaning

def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_rows(_t(spark, tables_dir, "time_entries"))


def parse_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_amounts(_t(spark, tables_dir, "invoices"))


def fill_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_coordinates(_t(spark, tables_dir, "projects"))


def backfill_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.backfill_coordinates(_t(spark, tables_dir, "projects"), _t(spark, tables_dir, "project_updates"))


def drop_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_table(_t(spark, tables_dir, "projects"), coordinates="drop_missing")


def drop_sparse_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_table(_t(spark, tables_dir, "projects"), coordinates="drop_sparse")


def clean_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_projects(_t(spark, tables_dir, "projects"))


def clean_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_invoices(_t(spark, tables_dir, "invoices"))


def clean_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_expenses(_t(spark, tables_dir, "expenses"))


def clean_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_time_entries(_t(spark, tables_dir, "time_entries"))


def cast_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cast_hours(_clean(spark, tables_dir, "time_entries"))


# ---------------------------------------------------------------- reports

def billing_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing(spark, tables_dir)


def hours_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hours(spark, tables_dir)


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_totals(_billing(spark, tables_dir), _hours(spark, tables_dir))


def roi_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.roi_by_customer(customer_totals(spark, tables_dir))


def top_billed_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_billed_customer(_billing(spark, tables_dir))


def top_billed_customers_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_billed_customers_k(_billing(spark, tables_dir), k=10)


def top_roi_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_roi_customer(roi_by_customer(spark, tables_dir))


def expenses_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.expenses_by_customer(_clean(spark, tables_dir, "expenses"))


def margin_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.margin_by_customer(_billing(spark, tables_dir),
                                      expenses_by_customer(spark, tables_dir))


def project_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.project_hours(_clean(spark, tables_dir, "projects"),
                                 _clean(spark, tables_dir, "time_entries"))


def drop_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.drop_location(project_hours(spark, tables_dir))


# ---------------------------------------------------------------- analytics

def monthly_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_billing(_clean(spark, tables_dir, "invoices"))


def billing_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.billing_rollup(_clean(spark, tables_dir, "invoices"))


def billing_by_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.billing_by_year_pivot(_clean(spark, tables_dir, "invoices"))


def running_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.running_billing(_clean(spark, tables_dir, "invoices"))


def invoice_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.invoice_intervals(_clean(spark, tables_dir, "invoices"))


def hours_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hours_by_project(_clean(spark, tables_dir, "time_entries"))


def hours_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hours_by_employee(_clean(spark, tables_dir, "time_entries"))


def top_projects_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_projects_per_customer(hours_by_project(spark, tables_dir), k=3)


def employee_rank_in_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.employee_rank_in_customer(_clean(spark, tables_dir, "time_entries"))


def employee_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.employee_utilization(_clean(spark, tables_dir, "time_entries"))


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_activity(*[_clean(spark, tables_dir, n) for n in jobs.EXPORTS])


# ---------------------------------------------------------------- approximate

def approx_distinct_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_employees(_clean(spark, tables_dir, "time_entries"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(_clean(spark, tables_dir, "invoices"))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_customers(_clean(spark, tables_dir, "time_entries"))


# ---------------------------------------------------------------- data quality

def customers_without_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customers_without_projects(_clean(spark, tables_dir, "projects"),
                                              _clean(spark, tables_dir, "invoices"),
                                              _clean(spark, tables_dir, "time_entries"))


def time_on_unknown_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.time_on_unknown_projects(_clean(spark, tables_dir, "projects"),
                                            _clean(spark, tables_dir, "time_entries"))


def projects_without_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.projects_without_time(_clean(spark, tables_dir, "projects"),
                                         _clean(spark, tables_dir, "time_entries"))


def shared_project_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_project_names(_clean(spark, tables_dir, "projects"))


def conflicting_project_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_project_locations(_t(spark, tables_dir, "projects"))


def repeated_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_invoice_numbers(_clean(spark, tables_dir, "invoices"))


def amount_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.amount_parse_rejects(_t(spark, tables_dir, "invoices"),
                                        _t(spark, tables_dir, "expenses"))


def export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.export_quality_report({n: _t(spark, tables_dir, n) for n in jobs.EXPORTS})


def hours_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hours_out_of_range(_clean(spark, tables_dir, "time_entries"))


def customer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_name_variants([_t(spark, tables_dir, n) for n in jobs.EXPORTS])


def missing_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_invoice_numbers(_t(spark, tables_dir, "invoices"))


def dedup_hours_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _t(spark, tables_dir, "time_entries")
    return quality.dedup_hours_lost(raw, cleaning.clean_time_entries(raw))


def customer_location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_location_conflicts(
        graph.kept_projects(_clean(spark, tables_dir, "projects")))


def shared_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_invoices(graph.kept_invoices(_clean(spark, tables_dir, "invoices")))


# ---------------------------------------------------------------- graph tables

def customer_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).customers


def project_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).projects


def invoice_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).invoices


def employee_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).employees


def company_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.company_nodes(_t(spark, tables_dir, "companies"))


def owns_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).owns


def has_invoice_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).has_invoice


def worked_for_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).worked_for


def worked_on_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).worked_on


def belongs_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).belongs_to


def graph_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).rejects


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).vertices()


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).edges()


def append_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_ops.append_projects(_t(spark, tables_dir, "projects"))


def project_staffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = _graph(spark, tables_dir)
    return graph_ops.project_staffing(parts.projects, parts.owns, parts.worked_on)


def customer_overlap_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_ops.customer_overlap_by_employee(_graph(spark, tables_dir).worked_for)


def worked_for_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_ops.worked_for_hours(graph.kept_time_entries(_clean(spark, tables_dir, "time_entries")))


def company_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_ops.company_billing(_t(spark, tables_dir, "companies"),
                                     _t(spark, tables_dir, "company_links"),
                                     _billing(spark, tables_dir))


def unified_customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    spellings = unified.customer_spellings([_t(spark, tables_dir, n) for n in jobs.EXPORTS])
    return unified.unified_customer_report(
        materialize(spellings, "customer-spellings"),
        *(_clean(spark, tables_dir, n) for n in ("invoices", "expenses", "time_entries")))


def hours_and_billing_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = analytics.hours_and_billing_by_period(_clean(spark, tables_dir, "timesheets"),
                                                    _clean(spark, tables_dir, "invoice_terms"))
    return materialize(periods, "period-totals", SMALL_TASKS)


def project_backup_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = _graph(spark, tables_dir)
    return graph_ops.project_backup_staff(materialize(parts.owns, "owns"), materialize(parts.worked_on, "worked-on"),
                                          materialize(worked_for_hours(spark, tables_dir), "worked-for"))


def invoice_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.invoice_aging(_clean(spark, tables_dir, "invoices"))


def project_cost_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.project_cost_rate(hours_by_project(spark, tables_dir), billing_by_customer(spark, tables_dir))


def merge_invoice_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(merge.merge_new_rows(_clean(spark, tables_dir, "invoices"),
                                            _clean(spark, tables_dir, "invoice_updates")), "merged-invoices")


def recover_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.recover_amounts(_t(spark, tables_dir, "invoices"), _t(spark, tables_dir, "expenses"))


def unbilled_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unbilled_work(_clean(spark, tables_dir, "timesheets"), _clean(spark, tables_dir, "invoice_terms"))


def employee_departure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workforce.employee_departure_impact(*(_clean(spark, tables_dir, n) for n in ("projects", "invoices", "time_entries")))


def graph_report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = graph.build_graph(*(_clean(spark, tables_dir, n) for n in ("projects", "invoices", "time_entries")))
    return graph_ops.graph_report_gaps(parts, _billing(spark, tables_dir), _hours(spark, tables_dir))


# ---------------------------------------------------------------- sinks and jobs


def graph_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = f"{run_dir(spark, 'graph_rebuild_job')}/graph"
    return jobs.graph_rebuild_job(spark, tables_dir, root)


def graph_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "graph_refresh_job")
    jobs.graph_rebuild_job(spark, tables_dir, f"{base}/graph")
    return jobs.graph_refresh_job(spark, tables_dir, f"{base}/graph", f"{base}/graph-refreshed")


def customer_standings_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "customer_standings_refresh_job")
    known = {n: _t(spark, tables_dir, n) for n in ("invoices", "time_entries")}
    batch = {"invoices": _t(spark, tables_dir, "invoice_updates"), "time_entries": _t(spark, tables_dir, "time_entry_updates")}
    standings.store_totals(known["invoices"], known["time_entries"], f"{base}/totals")
    return standings.refresh_standings(spark, f"{base}/totals", known, batch, f"{base}/totals-refreshed")


def ops_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.ops_report_job(spark, tables_dir, f"{run_dir(spark, 'ops_report_job')}/output")


# DuckDB statements for the sinks: what reading the stored output back returns.
# CSV text comes back trimmed of outer spaces, with empty text as NULL.
CSV_SINK_SQL = reports.CLEANED_VIEWS_SQL + """
SELECT NULLIF(trim(cp.Project_Name), '') AS Project_Name, NULLIF(trim(cp.Customer_Name), '') AS Customer_Name,
       cp.lat, cp.lon, NULLIF(trim(ct.Employee_Name), '') AS Employee_Name, ct.Hours
FROM cp JOIN ct ON cp.Project_Name = ct.Project_Name AND cp.Customer_Name = ct.Customer_Name
"""
GRAPH_SINK_SQL = graph.GRAPH_VERTICES_SQL
GRAPH_IMPORT_FILES_JOB_SQL = graph.GRAPH_VIEWS_SQL + """
SELECT label AS file, id, NULL AS end_id, name, lat, lon, invoice_number, invoice_date, invoice_amount, NULL AS hours FROM all_vertices
UNION ALL SELECT type, src, dst, NULL, NULL, NULL, NULL, NULL, NULL, hours FROM edges
"""
CUSTOMER_HOP_DISTANCE_SQL = graph_algorithms.hop_distance_sql(HOP_SOURCE)
