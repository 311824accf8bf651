"""Operations on a built graph: merge a batch in, wipe loaded labels, and graph reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.functions.ids import natural_key
from opsgraph.operators import cleaning
from opsgraph.operators import graph as g
from opsgraph.operators.cleaning import CLEANED_VIEWS_SQL

LOADED_TYPES = ("HAS_INVOICE", "WORKED_FOR", "WORKED_ON")


class DanglingEdgeError(RuntimeError):
    """Deleting the loaded labels would leave an edge without one of its ends."""


# ---------------------------------------------------------------- upsert

def upsert_vertices(old_vertices: DataFrame, batch_vertices: DataFrame) -> DataFrame:
    """Old vertices unchanged, plus batch vertices whose id is new (anti-join on id)."""
    new = batch_vertices.join(old_vertices.select("id"), "id", "left_anti")
    return old_vertices.unionByName(new)


def batch_graph(old_vertices: DataFrame, old_edges: DataFrame, clean_project_batch: DataFrame,
                clean_invoice_batch: DataFrame, clean_time_batch: DataFrame,
                companies: DataFrame | None, links: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(merged vertices, batch edges) when a batch is merged into an existing graph.

    See batch_delta for the rules; the merged vertices are the old ones plus the
    batch's new ones.
    """
    new_vertices, edges = batch_delta(old_vertices, old_edges, clean_project_batch,
                                      clean_invoice_batch, clean_time_batch, companies, links)
    return old_vertices.unionByName(new_vertices), edges


def batch_delta(old_vertices: DataFrame, old_edges: DataFrame, clean_project_batch: DataFrame,
                clean_invoice_batch: DataFrame, clean_time_batch: DataFrame,
                companies: DataFrame | None, links: DataFrame | None,
                new_vertices: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(new vertices, batch edges): what a batch adds to an existing graph.

    New vertices are the batch's vertices whose id is not old (old customers keep
    their location); pass them as `new_vertices` when already stored, so the edge
    rules read them instead of recomputing them.
    WORKED_ON edges count projects registered in the old graph or the batch; company
    OWNS edges count the merged customers; BELONGS_TO counts customers with kept time
    in the old graph (their WORKED_FOR edges) or the batch.
    """
    parts = g.build_graph(clean_project_batch, clean_invoice_batch, clean_time_batch)
    if new_vertices is None:
        new_vertices = vertices_of(parts).join(old_vertices.select("id"), "id", "left_anti")
    kt = g.kept_time_entries(clean_time_batch)
    old_projects = (old_vertices.where(F.col("label") == "Project")
                    .select(F.col("name").alias("project_name")))
    registered = old_projects.unionByName(parts.projects)
    worked_on = g.worked_on_edges(kt, registered)
    belongs_to = company_owns = None
    if companies is not None and links is not None:
        owned = g.company_links(links, companies)
        old_time_customers = (old_edges.where(F.col("type") == "WORKED_FOR")
                              .select(natural_key("Customer", "dst").alias("Customer_Name")))
        time_customers = old_time_customers.unionByName(kt.select("Customer_Name"))
        belongs_to = g.belongs_to_edges(owned, time_customers)
        customers = (old_vertices.unionByName(new_vertices).where(F.col("label") == "Customer")
                     .select(F.col("name").alias("customer_name")))
        company_owns = g.company_owns_edges(owned, customers)
    edges = g.edges_table(parts.owns, parts.has_invoice, parts.worked_for, worked_on,
                          belongs_to, company_owns)
    return new_vertices, edges


def vertices_of(parts: g.GraphParts) -> DataFrame:
    return g.vertices_table(parts.customers, parts.projects, parts.invoices, parts.employees,
                            parts.companies)


def upsert_edges(old_edges: DataFrame, batch_edges: DataFrame) -> DataFrame:
    """One row per (src, dst, type); WORKED_ON hours add up, a NULL side voids the sum."""
    both = old_edges.unionByName(batch_edges)
    return (both.groupBy("src", "dst", "type")
            .agg(F.when(F.col("type") == "WORKED_ON", g.voided_sum("hours")).alias("hours")))


# ---------------------------------------------------------------- wipe

def wipe(vertices: DataFrame, edges: DataFrame, detach: bool = False,
         labels=g.LOADED_LABELS) -> tuple[DataFrame, DataFrame]:
    """Delete the loaded labels and their edges; return the remaining (vertices, edges).

    Deleted: OWNS edges touching a Customer at either end, every HAS_INVOICE,
    WORKED_FOR and WORKED_ON edge, then the vertices labelled Customer, Project,
    Invoice or Employee. If another edge still touches a deleted vertex, raise
    DanglingEdgeError (strict) or drop it too (detach=True).
    """
    customer_ids = vertices.where(F.col("label") == "Customer").select("id")
    owns = edges.where(F.col("type") == "OWNS")
    owns_kept = (owns.join(customer_ids.withColumnRenamed("id", "src"), "src", "left_anti")
                 .join(customer_ids.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    others = edges.where(~F.col("type").isin("OWNS", *LOADED_TYPES))
    remaining_edges = others.unionByName(owns_kept.select(*edges.columns))
    deleted_ids = vertices.where(F.col("label").isin(*labels)).select("id")
    remaining_vertices = vertices.where(~F.col("label").isin(*labels))
    dangling = (remaining_edges.join(deleted_ids.withColumnRenamed("id", "src"), "src", "left_semi")
                .unionByName(remaining_edges.join(deleted_ids.withColumnRenamed("id", "dst"),
                                                  "dst", "left_semi")))
    if detach:
        remaining_edges = (remaining_edges
                           .join(deleted_ids.withColumnRenamed("id", "src"), "src", "left_anti")
                           .join(deleted_ids.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    elif not dangling.isEmpty():
        example = dangling.first()
        raise DanglingEdgeError(
            f"wiping {', '.join(labels)} would leave {example['type']} edge "
            f"{example['src']} -> {example['dst']} dangling; use detach=True to delete such edges")
    return remaining_vertices, remaining_edges.select(*edges.columns)


def dangling_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with an end that is not a vertex id."""
    ids = vertices.select("id")
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_anti")
            .unionByName(edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti")))


def missing_ends(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each id at an end of an edge that is not a vertex id, once.

    The ends are reduced to distinct ids first, so the edges themselves are never shuffled.
    """
    return (edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
            .join(vertices.select("id"), "id", "left_anti"))


# ---------------------------------------------------------------- reports

def vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    ends = (edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i"))
            .unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
            .groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                               F.sum("i").cast("bigint").alias("in_degree")))
    return (vertices.select("id", "label").join(ends, "id", "left")
            .select("id", "label", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def project_staffing(project_nodes: DataFrame, owns: DataFrame, worked_on: DataFrame) -> DataFrame:
    stacked = (owns.select("project_name", F.lit(1).alias("own"), F.lit(0).alias("work"),
                           F.lit(None).cast("double").alias("hours"), F.lit(0).alias("null_hours"))
               .unionByName(worked_on.select("project_name", F.lit(0).alias("own"), F.lit(1).alias("work"),
                                             "hours", F.when(F.col("hours").isNull(), 1)
                                             .otherwise(0).alias("null_hours"))))
    per_project = stacked.groupBy("project_name").agg(
        F.sum("own").cast("bigint").alias("owners"), F.sum("work").cast("bigint").alias("employees"),
        F.sum("hours").alias("known_hours"), F.sum("null_hours").cast("bigint").alias("null_hour_edges"))
    zero = F.lit(0).cast("bigint")
    return (project_nodes.join(per_project, "project_name", "left")
            .select("project_name", F.coalesce("owners", zero).alias("owners"),
                    F.coalesce("employees", zero).alias("employees"), "known_hours",
                    F.coalesce("null_hour_edges", zero).alias("null_hour_edges")))


def customer_overlap_by_employee(worked_for: DataFrame, block: int = 1000) -> DataFrame:
    """Customer pairs sharing employees, each pair once with customer_a < customer_b.

    The self-join on employee emits one row per (employee, pair), which is exactly
    what the shared counts add up, so the work is proportional to the output sums.
    Every employee's customers are dealt into blocks of about `block`, and each pair of
    blocks is a join key of its own, so the pairs of one employee are built by many tasks.
    """
    sizes = worked_for.groupBy("employee_name").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    rows = (worked_for.join(sizes, "employee_name")
            .withColumn("own", F.pmod(F.xxhash64("customer_name"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    a = rows.select("employee_name", F.col("own").alias("i"), F.col("other").alias("j"),
                    F.col("customer_name").alias("customer_a"))
    b = rows.select("employee_name", F.col("other").alias("i"), F.col("own").alias("j"),
                    F.col("customer_name").alias("customer_b"))
    return (a.join(b, ["employee_name", "i", "j"]).where(F.col("customer_a") < F.col("customer_b"))
            .groupBy("customer_a", "customer_b")
            .agg(F.count(F.lit(1)).alias("shared_employees")))


def worked_for_hours(kept_time_entries: DataFrame) -> DataFrame:
    """Hours each employee booked per customer: the weight a WORKED_FOR edge does not carry.

    One row per WORKED_FOR edge (employee and customer present). entries counts
    the cleaned rows, projects the distinct present project names, and Total_Hours
    sums Hours with NULL skipped (NULL if all are NULL). Unlike WORKED_ON, one
    missing value does not void the total.
    """
    return (kept_time_entries.groupBy(F.col("Employee_Name").alias("employee_name"),
                                      F.col("Customer_Name").alias("customer_name"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("Project_Name").alias("projects"),
                 F.sum("Hours").alias("Total_Hours")))


def project_backup_staff(owns: DataFrame, worked_on: DataFrame, worked_for: DataFrame, k: int = 3) -> DataFrame:
    """For each project, the `k` employees with the most hours for its owners who never worked on it.

    `worked_for` has Total_Hours (see worked_for_hours). Employees are ranked once for each set of
    owners, which most projects share with others. A project with n workers has its stand-ins among
    the first n + k ranks. One customer can own projects with thousands of others, so the owner with
    the most staff is ranked once, whatever the set. A set adds up the hours of its other owners'
    staff and takes no more of that ranking than can be among its first n + k.
    """
    team = ["team", "check"]  # two order-free hashes of the set of owners
    known = worked_for.where("Total_Hours IS NOT NULL").select("customer_name", "employee_name", "Total_Hours")
    staff = known.groupBy("customer_name").agg(F.count(F.lit(1)).alias("staff"))
    workers = worked_on.groupBy("project_name").agg(F.count(F.lit(1)).cast("int").alias("workers"))
    projects = (owns.groupBy("project_name").agg(F.bit_xor(F.xxhash64("customer_name")).alias("team"),
                                                 F.bit_xor(F.xxhash64("customer_name", F.lit(1))).alias("check"))
                .join(workers, "project_name", "left").withColumn("places", F.coalesce("workers", F.lit(0)) + k))
    largest = Window.partitionBy(team).orderBy(F.desc("staff"), "customer_name")
    owners = (projects.groupBy(team).agg(F.min("project_name").alias("project_name"), F.max("places").alias("places"))
              .join(owns, "project_name").join(staff, "customer_name")
              .select(*team, "places", "customer_name", F.row_number().over(largest).alias("nth")))
    main = owners.where("nth = 1").select(*team, "places", "customer_name")

    hours = lambda total: F.round(total, 6).alias("Owner_Hours")
    others = (owners.where("nth > 1").join(known, "customer_name").groupBy(*team, "employee_name")
              .agg(F.sum("Total_Hours").alias("elsewhere"))
              .join(main.select(*team, "customer_name"), team).join(known, ["customer_name", "employee_name"], "left")
              .select(*team, "employee_name", hours(F.col("elsewhere") + F.coalesce("Total_Hours", F.lit(0.0))),
                      F.col("Total_Hours").isNotNull().cast("int").alias("shared")))
    shared = others.groupBy(team).agg(F.sum("shared").alias("shared"))
    in_order = Window.partitionBy("customer_name").orderBy(F.desc("Owner_Hours"), "employee_name")
    ranking = (known.select("customer_name", "employee_name", hours(F.col("Total_Hours")))
               .withColumn("place", F.row_number().over(in_order)))
    first = F.explode(F.sequence(F.lit(1), (F.col("places") + F.coalesce("shared", F.lit(0))).cast("int")))
    alone = (main.join(shared, team, "left").select(*team, "customer_name", first.alias("place"))
             .join(ranking, ["customer_name", "place"])
             .join(others.select(*team, "employee_name"), [*team, "employee_name"], "left_anti"))

    columns = [*team, "employee_name", "Owner_Hours"]
    best = Window.partitionBy(team).orderBy(F.desc("Owner_Hours"), "employee_name")
    ranked = alone.select(columns).unionByName(others.select(columns)).withColumn("place", F.row_number().over(best))
    rank = F.row_number().over(Window.partitionBy("project_name").orderBy("place"))
    return (projects.withColumn("place", F.explode(F.sequence(F.lit(1), "places")))
            .join(ranked, [*team, "place"])
            .join(worked_on.select("project_name", "employee_name"), ["project_name", "employee_name"], "left_anti")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("project_name", "rank", "employee_name", "Owner_Hours"))


def graph_report_gaps(parts: g.GraphParts, billing: DataFrame, hours: DataFrame) -> DataFrame:
    """Billing and hours of each customer node as the graph gives them, against the reports.

    The gaps come from the graph's identity rules: equal invoices merge, rows without an identity are
    left out, and a shared project counts in full for each owner. Work edges are summed by project
    before they meet the owners.
    """
    billed = parts.has_invoice.groupBy("customer_name").agg(F.sum("invoice_amount").alias("amount"))
    worked = parts.worked_on.groupBy("project_name").agg(F.sum("hours").alias("hours"))
    owned = parts.owns.join(worked, "project_name").groupBy("customer_name").agg(F.round(F.sum("hours"), 6).alias("Graph_Hours"))
    reported = lambda df, column: df.where("Customer_Name IS NOT NULL").select(F.col("Customer_Name").alias("customer_name"), column)
    cents = lambda c: F.coalesce(F.col(c).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    return (parts.customers.select("customer_name").join(billed, "customer_name", "left").join(owned, "customer_name", "left")
            .join(reported(billing, "Total_Amount"), "customer_name", "left").join(reported(hours, "Total_Hours"), "customer_name", "left")
            .withColumn("Total_Hours", F.round("Total_Hours", 6))
            .select("customer_name", F.col("amount").cast("double").alias("Graph_Amount"), "Total_Amount",
                    (cents("Total_Amount") - cents("amount")).cast("double").alias("Amount_Gap"), "Graph_Hours", "Total_Hours",
                    F.round(F.coalesce("Total_Hours", F.lit(0.0)) - F.coalesce("Graph_Hours", F.lit(0.0)), 6).alias("Hours_Gap")))


def company_billing(companies: DataFrame, links: DataFrame, billing: DataFrame) -> DataFrame:
    owned = (links.where(F.col("Customer_Name").isNotNull() & F.col("Company_Name").isNotNull())
             .select("Company_Name", "Customer_Name").distinct())
    totals = billing.where(F.col("Customer_Name").isNotNull())
    per_company = (owned.join(totals, "Customer_Name", "left")
                   .groupBy("Company_Name")
                   .agg(F.count(F.lit(1)).alias("customers"),
                        F.count("Total_Amount").alias("billed_customers"),
                        F.sum("Total_Amount").alias("Total_Amount")))
    zero = F.lit(0).cast("bigint")
    return (companies.select("Company_Name").join(per_company, "Company_Name", "left")
            .select("Company_Name", F.coalesce("customers", zero).alias("customers"),
                    F.coalesce("billed_customers", zero).alias("billed_customers"), "Total_Amount"))


def append_projects(projects: DataFrame) -> DataFrame:
    """One new Project node per cleaned project row with a name, without merging.

    `projects` is the raw export; it is cleaned here (repeats removed, then
    coordinates filled) because the node id is taken from the de-duplicated row
    before filling: 'Project#' + the row's customer and raw coordinates as JSON +
    ':' + the name. De-duplicated rows are distinct, and a JSON object is
    self-delimiting, so ids are unique, reproducible, never equal a merged
    'Project:' id, and need no numbering window, which a project name holding many
    rows would skew.
    """
    distinct_rows = cleaning.dedup_rows(projects).where(F.col("Project_Name").isNotNull())
    node_id = F.concat(F.lit("Project#"), F.to_json(F.struct("Customer_Name", "lat", "lon")),
                       F.lit(":"), F.col("Project_Name"))
    named = distinct_rows.withColumn("id", node_id)
    return (cleaning.fill_coordinates(named)
            .select(F.col("Project_Name").alias("project_name"), "id",
                    F.concat(F.col("Project_Name"), F.lit(", from node "), F.col("id")).alias("message")))


# DuckDB statements for cross-checking, over the views of GRAPH_VIEWS_SQL.
VERTEX_DEGREES_SQL = g.GRAPH_VIEWS_SQL + """
SELECT v.id, v.label,
       (SELECT COUNT(*) FROM edges e WHERE e.src = v.id) AS out_degree,
       (SELECT COUNT(*) FROM edges e WHERE e.dst = v.id) AS in_degree
FROM all_vertices v
"""
PROJECT_STAFFING_SQL = g.GRAPH_VIEWS_SQL + """
SELECT p.project_name,
       (SELECT COUNT(*) FROM owns o WHERE o.project_name = p.project_name) AS owners,
       (SELECT COUNT(*) FROM worked_on w WHERE w.project_name = p.project_name) AS employees,
       (SELECT SUM(hours) FROM worked_on w WHERE w.project_name = p.project_name) AS known_hours,
       (SELECT COUNT(*) FROM worked_on w WHERE w.project_name = p.project_name AND w.hours IS NULL)
         AS null_hour_edges
FROM projects_n p
"""
PROJECT_BACKUP_STAFF_SQL = g.GRAPH_VIEWS_SQL.rstrip() + """,
known AS (SELECT o.project_name, t.Employee_Name AS employee_name, round(SUM(t.Hours), 6) AS hours
          FROM owns o JOIN kt t ON t.Customer_Name = o.customer_name GROUP BY 1, 2),
ranked AS (SELECT k.project_name, row_number() OVER (PARTITION BY k.project_name ORDER BY k.hours DESC, k.employee_name)
                  AS rank, k.employee_name, k.hours
           FROM known k ANTI JOIN worked_on w ON w.project_name = k.project_name AND w.employee_name = k.employee_name
           WHERE k.hours IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 3
"""
CUSTOMER_OVERLAP_BY_EMPLOYEE_SQL = g.GRAPH_VIEWS_SQL + """
SELECT a.customer_name AS customer_a, b.customer_name AS customer_b, COUNT(*) AS shared_employees
FROM worked_for a JOIN worked_for b ON a.employee_name = b.employee_name
WHERE a.customer_name < b.customer_name
GROUP BY 1, 2
"""
COMPANY_BILLING_SQL = CLEANED_VIEWS_SQL + """,
links AS (SELECT DISTINCT Company_Name, Customer_Name FROM company_links
          WHERE Company_Name IS NOT NULL AND Customer_Name IS NOT NULL)
SELECT c.Company_Name, COUNT(l.Customer_Name) AS customers, COUNT(b.Total_Amount) AS billed_customers,
       SUM(b.Total_Amount) AS Total_Amount
FROM companies c LEFT JOIN links l ON c.Company_Name = l.Company_Name
LEFT JOIN billing b ON b.Customer_Name = l.Customer_Name
GROUP BY c.Company_Name
"""
WORKED_FOR_HOURS_SQL = CLEANED_VIEWS_SQL + """
SELECT Employee_Name AS employee_name, Customer_Name AS customer_name, COUNT(*) AS entries,
       COUNT(DISTINCT Project_Name) AS projects, SUM(Hours) AS Total_Hours
FROM kt GROUP BY 1, 2
"""
GRAPH_WIPE_DETACH_SQL = g.GRAPH_VIEWS_SQL + """
SELECT * FROM all_vertices WHERE label NOT IN ('Customer', 'Project', 'Invoice', 'Employee')
"""
GRAPH_REPORT_GAPS_SQL = g.GRAPH_VIEWS_SQL + """,
ga AS (SELECT customer_name, CAST(SUM(invoice_amount) AS DOUBLE) AS v FROM has_invoice GROUP BY 1),
w AS (SELECT project_name, SUM(hours) AS h FROM worked_on GROUP BY 1),
gh AS (SELECT customer_name, round(SUM(h), 6) AS v FROM owns JOIN w USING (project_name) GROUP BY 1),
ta AS (SELECT Customer_Name AS customer_name, CAST(SUM(Amount) AS DOUBLE) AS v FROM ci GROUP BY 1),
th AS (SELECT Customer_Name AS customer_name, round(SUM(Hours), 6) AS v FROM ct GROUP BY 1)
SELECT c.customer_name, ga.v, ta.v, round(COALESCE(ta.v, 0) - COALESCE(ga.v, 0), 2), gh.v, th.v, round(COALESCE(th.v, 0) - COALESCE(gh.v, 0), 6)
FROM customers c LEFT JOIN ga ON ga.customer_name = c.customer_name LEFT JOIN ta ON ta.customer_name = c.customer_name
LEFT JOIN gh ON gh.customer_name = c.customer_name LEFT JOIN th ON th.customer_name = c.customer_name
"""
