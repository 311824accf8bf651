"""The customer / project / invoice / employee / company property graph as tables.

A node label or edge type is a DataFrame keyed by its identity columns. Merging a
node means `distinct` over its identity; matching a node that must exist is a
semi-join; the generic `vertices(id, label, ...)` and `edges(src, dst, type, hours)`
tables are unions of the typed ones with ids built from the natural keys.

Identity rules:
- Customer: the name. Its lat/lon come together from the least kept project row
  by (Project_Name, lat, lon); a customer with no project row has NULL location.
- Project: the name alone, shared by customers using the same name.
- Invoice: (number, date, parsed amount), without the customer.
- Employee: the name. Company: the listed company name.
- WORKED_ON hours: the group's sum, but NULL if any entry is NULL.
Rows with a NULL identity value are left out and reported as rejects.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph import schemas
from opsgraph.functions.ids import invoice_id, named_id
from opsgraph.operators.cleaning import PARSE_AMOUNT_SQL_EXPR

LOADED_LABELS = ("Customer", "Project", "Invoice", "Employee")


def _present(df: DataFrame, *cols: str) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def kept_projects(clean_projects: DataFrame) -> DataFrame:
    return _present(clean_projects, "Customer_Name", "Project_Name")


def kept_invoices(clean_invoices: DataFrame) -> DataFrame:
    return _present(clean_invoices, "Customer_Name", "Invoice_Number", "Date", "Amount")


def kept_time_entries(clean_time_entries: DataFrame) -> DataFrame:
    return _present(clean_time_entries, "Employee_Name", "Customer_Name")


def graph_rejects(clean_projects: DataFrame, clean_invoices: DataFrame,
                  clean_time_entries: DataFrame) -> DataFrame:
    """Cleaned rows with a NULL identity value, tagged by source table."""
    def missing(*cols):
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])

    def shaped(df, source):
        return df.select(*[(F.lit(source) if f.name == "source" else
                            F.col(f.name) if f.name in df.columns else F.lit(None))
                           .cast(f.dataType).alias(f.name) for f in schemas.REJECTS.fields])

    return reduce(DataFrame.unionByName, [
        shaped(clean_projects.where(missing("Customer_Name", "Project_Name")), "projects"),
        shaped(clean_invoices.where(missing("Customer_Name", "Invoice_Number", "Date", "Amount")),
               "invoices"),
        shaped(clean_time_entries.where(missing("Employee_Name", "Customer_Name")), "time_entries"),
    ])


def customer_nodes(kept_projects_df: DataFrame, kept_invoices_df: DataFrame,
                   kept_time_df: DataFrame) -> DataFrame:
    """One row per customer name in any of the three kept tables.

    All three are stacked and reduced by one grouping: the project rows carry a
    (Project_Name, lat, lon) struct whose minimum picks the location, the other
    rows carry NULL, which min() skips.
    """
    location = F.struct("Project_Name", "lat", "lon")
    none = F.lit(None).cast(location_type(kept_projects_df))
    stacked = (kept_projects_df.select("Customer_Name", location.alias("loc"))
               .unionByName(kept_invoices_df.select("Customer_Name", none.alias("loc")))
               .unionByName(kept_time_df.select("Customer_Name", none.alias("loc"))))
    return (stacked.groupBy("Customer_Name").agg(F.min("loc").alias("loc"))
            .select(F.col("Customer_Name").alias("customer_name"),
                    F.col("loc.lat").alias("lat"), F.col("loc.lon").alias("lon")))


def location_type(projects_df: DataFrame):
    return projects_df.select(F.struct("Project_Name", "lat", "lon").alias("s")).schema["s"].dataType


def project_nodes(kept_projects_df: DataFrame) -> DataFrame:
    return kept_projects_df.select(F.col("Project_Name").alias("project_name")).distinct()


def invoice_nodes(kept_invoices_df: DataFrame) -> DataFrame:
    return kept_invoices_df.select(F.col("Invoice_Number").alias("invoice_number"),
                                   F.col("Date").alias("invoice_date"),
                                   F.col("Amount").alias("invoice_amount")).distinct()


def employee_nodes(kept_time_df: DataFrame) -> DataFrame:
    return kept_time_df.select(F.col("Employee_Name").alias("employee_name")).distinct()


def company_nodes(companies: DataFrame) -> DataFrame:
    return companies.select(F.col("Company_Name").alias("company_name"),
                            F.col("Sector").alias("sector"),
                            F.col("Country").alias("country")).distinct()


def owns_edges(kept_projects_df: DataFrame) -> DataFrame:
    return kept_projects_df.select(F.col("Customer_Name").alias("customer_name"),
                                   F.col("Project_Name").alias("project_name")).distinct()


def has_invoice_edges(kept_invoices_df: DataFrame) -> DataFrame:
    return kept_invoices_df.select(F.col("Customer_Name").alias("customer_name"),
                                   F.col("Invoice_Number").alias("invoice_number"),
                                   F.col("Date").alias("invoice_date"),
                                   F.col("Amount").alias("invoice_amount")).distinct()


def worked_for_edges(kept_time_df: DataFrame) -> DataFrame:
    return kept_time_df.select(F.col("Employee_Name").alias("employee_name"),
                               F.col("Customer_Name").alias("customer_name")).distinct()


def voided_sum(values: str, entries: str | None = None) -> F.Column:
    """Sum that is NULL as soon as one value is NULL (hours accumulated on an edge)."""
    total = F.count(F.lit(1)) if entries is None else F.sum(entries)
    return F.when(F.count(values) == total, F.sum(values))


def worked_on_edges(kept_time_df: DataFrame, project_names: DataFrame) -> DataFrame:
    """Employee -> registered project with hours added up (NULL if any entry is NULL).

    Entries are reduced to one row per (employee, project) first, so the semi-join
    against the project names only sees pre-aggregated rows; a hot project is
    already collapsed map-side.
    """
    return (hours_on_projects(kept_time_df)
            .join(project_names.select("project_name"), "project_name", "left_semi")
            .select("employee_name", "project_name", "hours"))


def hours_on_projects(kept_time_df: DataFrame) -> DataFrame:
    """Hours of each employee on each named project, whether or not it is registered."""
    return (kept_time_df.where(F.col("Project_Name").isNotNull())
            .groupBy(F.col("Employee_Name").alias("employee_name"), F.col("Project_Name").alias("project_name"))
            .agg(voided_sum("Hours").alias("hours")))


def company_links(links: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct (customer, company) ownership pairs, both present, company listed."""
    listed = companies.select("Company_Name")
    return (_present(links, "Customer_Name", "Company_Name")
            .select("Customer_Name", "Company_Name").distinct()
            .join(listed, "Company_Name", "left_semi"))


def belongs_to_edges(owned: DataFrame, time_customers: DataFrame) -> DataFrame:
    """Customers with kept time -> each listed company they own."""
    booked = time_customers.select("Customer_Name").distinct()
    return (owned.join(booked, "Customer_Name", "left_semi")
            .select(F.col("Customer_Name").alias("customer_name"),
                    F.col("Company_Name").alias("company_name")))


def company_owns_edges(owned: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer vertex -> owned company (OWNS edges whose far end is a Company)."""
    known = customers.select(F.col("customer_name").alias("Customer_Name"))
    return (owned.join(known, "Customer_Name", "left_semi")
            .select(F.col("Customer_Name").alias("customer_name"),
                    F.col("Company_Name").alias("company_name")))


def _vertex(df: DataFrame, label: str, **cols) -> DataFrame:
    return df.select(*[(cols[f.name] if f.name in cols else
                        F.lit(label) if f.name == "label" else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schemas.VERTICES.fields])


def vertices_table(customers: DataFrame, projects: DataFrame, invoices: DataFrame,
                   employees: DataFrame, companies: DataFrame | None) -> DataFrame:
    parts = [
        _vertex(customers, "Customer", id=named_id("Customer", "customer_name"),
                name=F.col("customer_name"), lat=F.col("lat"), lon=F.col("lon")),
        _vertex(projects, "Project", id=named_id("Project", "project_name"),
                name=F.col("project_name")),
        _vertex(invoices, "Invoice",
                id=invoice_id("invoice_number", "invoice_date", "invoice_amount"),
                invoice_number=F.col("invoice_number"), invoice_date=F.col("invoice_date"),
                invoice_amount=F.col("invoice_amount")),
        _vertex(employees, "Employee", id=named_id("Employee", "employee_name"),
                name=F.col("employee_name")),
    ]
    if companies is not None:
        parts.append(_vertex(companies, "Company", id=named_id("Company", "company_name"),
                             name=F.col("company_name")))
    return reduce(DataFrame.unionByName, parts)


def _edge(df: DataFrame, edge_type: str, src: F.Column, dst: F.Column,
          hours: F.Column | None = None) -> DataFrame:
    return df.select(src.alias("src"), dst.alias("dst"), F.lit(edge_type).alias("type"),
                     (hours if hours is not None else F.lit(None)).cast("double").alias("hours"))


def edges_table(owns: DataFrame, has_invoice: DataFrame, worked_for: DataFrame,
                worked_on: DataFrame, belongs_to: DataFrame | None,
                company_owns: DataFrame | None) -> DataFrame:
    parts = [
        _edge(owns, "OWNS", named_id("Customer", "customer_name"), named_id("Project", "project_name")),
        _edge(has_invoice, "HAS_INVOICE", named_id("Customer", "customer_name"),
              invoice_id("invoice_number", "invoice_date", "invoice_amount")),
        _edge(worked_for, "WORKED_FOR", named_id("Employee", "employee_name"),
              named_id("Customer", "customer_name")),
        _edge(worked_on, "WORKED_ON", named_id("Employee", "employee_name"),
              named_id("Project", "project_name"), F.col("hours")),
    ]
    if belongs_to is not None:
        parts.append(_edge(belongs_to, "BELONGS_TO", named_id("Customer", "customer_name"),
                           named_id("Company", "company_name")))
    if company_owns is not None:
        parts.append(_edge(company_owns, "OWNS", named_id("Customer", "customer_name"),
                           named_id("Company", "company_name")))
    return reduce(DataFrame.unionByName, parts)


@dataclass
class GraphParts:
    """The typed node and edge tables of one graph build."""
    customers: DataFrame
    projects: DataFrame
    invoices: DataFrame
    employees: DataFrame
    companies: DataFrame | None
    owns: DataFrame
    has_invoice: DataFrame
    worked_for: DataFrame
    worked_on: DataFrame
    belongs_to: DataFrame | None
    company_owns: DataFrame | None
    rejects: DataFrame

    def vertices(self) -> DataFrame:
        return vertices_table(self.customers, self.projects, self.invoices, self.employees,
                              self.companies)

    def edges(self) -> DataFrame:
        return edges_table(self.owns, self.has_invoice, self.worked_for, self.worked_on,
                           self.belongs_to, self.company_owns)


def build_graph(clean_projects: DataFrame, clean_invoices: DataFrame,
                clean_time_entries: DataFrame, companies: DataFrame | None = None,
                links: DataFrame | None = None) -> GraphParts:
    """All node and edge tables from the cleaned exports (and the company lists)."""
    kp = kept_projects(clean_projects)
    ki = kept_invoices(clean_invoices)
    kt = kept_time_entries(clean_time_entries)
    customers = customer_nodes(kp, ki, kt)
    projects = project_nodes(kp)
    company_table = company_nodes(companies) if companies is not None else None
    belongs_to = company_owns = None
    if companies is not None and links is not None:
        owned = company_links(links, companies)
        belongs_to = belongs_to_edges(owned, kt)
        company_owns = company_owns_edges(owned, customers)
    return GraphParts(
        customers=customers, projects=projects, invoices=invoice_nodes(ki),
        employees=employee_nodes(kt), companies=company_table,
        owns=owns_edges(kp), has_invoice=has_invoice_edges(ki), worked_for=worked_for_edges(kt),
        worked_on=worked_on_edges(kt, projects), belongs_to=belongs_to, company_owns=company_owns,
        rejects=graph_rejects(clean_projects, clean_invoices, clean_time_entries))


# ---------------------------------------------------------------- cross-check SQL

def _graph_views_sql(s: str, projects: str, invoices: str, time_entries: str,
                     registered_projects: str, time_customers: str, known_customers: str,
                     between: str = "") -> str:
    """DuckDB views of one graph build; `s` suffixes every view name.

    `between` holds extra views placed after the vertex views and before the edge
    views, for edge rules that depend on other vertices.
    """
    amount = PARSE_AMOUNT_SQL_EXPR
    return f"""
ci{s} AS (SELECT Customer_Name, Invoice_Number, {amount} AS Amount, Date
          FROM (SELECT DISTINCT * FROM {invoices})),
cp{s} AS (SELECT Project_Name, Customer_Name,
                 CASE WHEN lat IS NULL OR isnan(lat) THEN 0.0 ELSE lat END AS lat,
                 CASE WHEN lon IS NULL OR isnan(lon) THEN 0.0 ELSE lon END AS lon
          FROM (SELECT DISTINCT * FROM {projects})),
ct{s} AS (SELECT DISTINCT * FROM {time_entries}),
kp{s} AS (SELECT * FROM cp{s} WHERE Customer_Name IS NOT NULL AND Project_Name IS NOT NULL),
ki{s} AS (SELECT * FROM ci{s} WHERE Customer_Name IS NOT NULL AND Invoice_Number IS NOT NULL
                                AND Date IS NOT NULL AND Amount IS NOT NULL),
kt{s} AS (SELECT * FROM ct{s} WHERE Employee_Name IS NOT NULL AND Customer_Name IS NOT NULL),
customers{s} AS (
  SELECT n.Customer_Name AS customer_name, f.lat, f.lon
  FROM (SELECT Customer_Name FROM kp{s} UNION SELECT Customer_Name FROM ki{s}
        UNION SELECT Customer_Name FROM kt{s}) n
  LEFT JOIN (SELECT Customer_Name, arg_min(lat, (Project_Name, lat, lon)) AS lat,
                    arg_min(lon, (Project_Name, lat, lon)) AS lon
             FROM kp{s} GROUP BY 1) f ON n.Customer_Name = f.Customer_Name),
projects{s}_n AS (SELECT DISTINCT Project_Name AS project_name FROM kp{s}),
invoices{s}_n AS (SELECT DISTINCT Invoice_Number AS invoice_number, Date AS invoice_date,
                         Amount AS invoice_amount FROM ki{s}),
employees{s}_n AS (SELECT DISTINCT Employee_Name AS employee_name FROM kt{s}),
vertices{s} AS (
  SELECT 'Customer:' || customer_name AS id, 'Customer' AS label, customer_name AS name, lat, lon,
         CAST(NULL AS BIGINT) AS invoice_number, CAST(NULL AS DATE) AS invoice_date,
         CAST(NULL AS DECIMAL(18,2)) AS invoice_amount FROM customers{s}
  UNION ALL SELECT 'Project:' || project_name, 'Project', project_name, NULL, NULL, NULL, NULL, NULL
            FROM projects{s}_n
  UNION ALL SELECT 'Invoice:' || CAST(invoice_number AS VARCHAR) || '/' || strftime(invoice_date, '%Y-%m-%d')
                   || '/' || CAST(invoice_amount AS VARCHAR), 'Invoice', NULL, NULL, NULL,
                   invoice_number, invoice_date, invoice_amount FROM invoices{s}_n
  UNION ALL SELECT 'Employee:' || employee_name, 'Employee', employee_name, NULL, NULL, NULL, NULL, NULL
            FROM employees{s}_n),
{between}owns{s} AS (SELECT DISTINCT Customer_Name AS customer_name, Project_Name AS project_name FROM kp{s}),
has_invoice{s} AS (SELECT DISTINCT Customer_Name AS customer_name, Invoice_Number AS invoice_number,
                          Date AS invoice_date, Amount AS invoice_amount FROM ki{s}),
worked_for{s} AS (SELECT DISTINCT Employee_Name AS employee_name, Customer_Name AS customer_name
                  FROM kt{s}),
worked_on{s} AS (SELECT Employee_Name AS employee_name, Project_Name AS project_name,
                        CASE WHEN COUNT(Hours) = COUNT(*) THEN SUM(Hours) END AS hours
                 FROM kt{s} WHERE Project_Name IN (SELECT project_name FROM {registered_projects})
                 GROUP BY 1, 2),
owned{s} AS (SELECT DISTINCT Customer_Name, Company_Name FROM company_links
             WHERE Customer_Name IS NOT NULL AND Company_Name IS NOT NULL
               AND Company_Name IN (SELECT Company_Name FROM companies)),
belongs_to{s} AS (SELECT Customer_Name AS customer_name, Company_Name AS company_name FROM owned{s}
                  WHERE Customer_Name IN (SELECT Customer_Name FROM {time_customers})),
company_owns{s} AS (SELECT Customer_Name AS customer_name, Company_Name AS company_name FROM owned{s}
                    WHERE Customer_Name IN (SELECT customer_name FROM {known_customers})),
edges{s} AS (
  SELECT 'Customer:' || customer_name AS src, 'Project:' || project_name AS dst, 'OWNS' AS type,
         CAST(NULL AS DOUBLE) AS hours FROM owns{s}
  UNION ALL SELECT 'Customer:' || customer_name, 'Invoice:' || CAST(invoice_number AS VARCHAR) || '/'
                   || strftime(invoice_date, '%Y-%m-%d') || '/' || CAST(invoice_amount AS VARCHAR),
                   'HAS_INVOICE', NULL FROM has_invoice{s}
  UNION ALL SELECT 'Employee:' || employee_name, 'Customer:' || customer_name, 'WORKED_FOR', NULL
            FROM worked_for{s}
  UNION ALL SELECT 'Employee:' || employee_name, 'Project:' || project_name, 'WORKED_ON', hours
            FROM worked_on{s}
  UNION ALL SELECT 'Customer:' || customer_name, 'Company:' || company_name, 'BELONGS_TO', NULL
            FROM belongs_to{s}
  UNION ALL SELECT 'Customer:' || customer_name, 'Company:' || company_name, 'OWNS', NULL
            FROM company_owns{s})"""


COMPANY_VERTICES_SQL = """
  SELECT DISTINCT 'Company:' || Company_Name AS id, 'Company' AS label, Company_Name AS name,
         CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS lon, CAST(NULL AS BIGINT) AS invoice_number,
         CAST(NULL AS DATE) AS invoice_date, CAST(NULL AS DECIMAL(18,2)) AS invoice_amount
  FROM companies"""

# The graph built from projects, invoices and time_entries plus the company lists.
GRAPH_VIEWS_SQL = ("WITH " + _graph_views_sql("", "projects", "invoices", "time_entries",
                                              "projects_n", "kt", "customers")
                   + ",\nall_vertices AS (SELECT * FROM vertices UNION ALL" + COMPANY_VERTICES_SQL + ")\n")

CUSTOMER_NODES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM customers"
PROJECT_NODES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM projects_n"
INVOICE_NODES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM invoices_n"
EMPLOYEE_NODES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM employees_n"
COMPANY_NODES_SQL = """
SELECT DISTINCT Company_Name AS company_name, Sector AS sector, Country AS country FROM companies
"""
OWNS_EDGES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM owns"
HAS_INVOICE_EDGES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM has_invoice"
WORKED_FOR_EDGES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM worked_for"
WORKED_ON_EDGES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM worked_on"
BELONGS_TO_EDGES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM belongs_to"
GRAPH_VERTICES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM all_vertices"
GRAPH_EDGES_SQL = GRAPH_VIEWS_SQL + "SELECT * FROM edges"
GRAPH_REJECTS_SQL = GRAPH_VIEWS_SQL + """
SELECT 'projects' AS source, Project_Name, Customer_Name, CAST(NULL AS VARCHAR) AS Employee_Name,
       CAST(NULL AS BIGINT) AS Invoice_Number, CAST(NULL AS DECIMAL(18,2)) AS Amount,
       CAST(NULL AS DATE) AS Date, lat, lon, CAST(NULL AS DOUBLE) AS Hours
FROM cp WHERE Customer_Name IS NULL OR Project_Name IS NULL
UNION ALL
SELECT 'invoices', NULL, Customer_Name, NULL, Invoice_Number, Amount, Date, NULL, NULL, NULL
FROM ci WHERE Customer_Name IS NULL OR Invoice_Number IS NULL OR Date IS NULL OR Amount IS NULL
UNION ALL
SELECT 'time_entries', Project_Name, Customer_Name, Employee_Name, NULL, NULL, NULL, NULL, NULL, Hours
FROM ct WHERE Employee_Name IS NULL OR Customer_Name IS NULL
"""

# The graph after merging the update exports into the one above.
UPSERT_VIEWS_SQL = (GRAPH_VIEWS_SQL.rstrip() + ",\n" + _graph_views_sql(
    "_b", "project_updates", "invoice_updates", "time_entry_updates",
    "registered", "time_customers", "merged_customers", between="""
registered AS (SELECT project_name FROM projects_n UNION SELECT project_name FROM projects_b_n),
time_customers AS (SELECT Customer_Name FROM kt UNION SELECT Customer_Name FROM kt_b),
merged_vertices AS (SELECT * FROM all_vertices UNION ALL
                    SELECT * FROM vertices_b WHERE id NOT IN (SELECT id FROM all_vertices)),
merged_customers AS (SELECT name AS customer_name FROM merged_vertices WHERE label = 'Customer'),
""") + """,
merged_edges AS (
  SELECT src, dst, type,
         CASE WHEN type = 'WORKED_ON' AND COUNT(hours) = COUNT(*) THEN SUM(hours) END AS hours
  FROM (SELECT * FROM edges UNION ALL SELECT * FROM edges_b) GROUP BY src, dst, type)
""")
GRAPH_UPSERT_VERTICES_SQL = UPSERT_VIEWS_SQL + "SELECT * FROM merged_vertices"
GRAPH_UPSERT_EDGES_SQL = UPSERT_VIEWS_SQL + "SELECT * FROM merged_edges"
