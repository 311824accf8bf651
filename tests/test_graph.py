import datetime

import pytest

from opsgraph.operators import cleaning, graph, graph_ops

P = "Project_Name string, Customer_Name string, lat double, lon double"
I = "Customer_Name string, Invoice_Number long, Amount string, Date date"
T = "Employee_Name string, Project_Name string, Customer_Name string, Hours double"
DAY = datetime.date(2021, 1, 1)


def build(spark, projects=(), invoices=(), times=(), companies=None, links=None):
    cp = cleaning.clean_projects(spark.createDataFrame(list(projects), P))
    ci = cleaning.clean_invoices(spark.createDataFrame(list(invoices), I))
    ct = cleaning.clean_time_entries(spark.createDataFrame(list(times), T))
    comp = spark.createDataFrame(companies, "Company_Name string, Sector string, Country string") \
        if companies is not None else None
    link = spark.createDataFrame(links, "Customer_Name string, Company_Name string") \
        if links is not None else None
    return graph.build_graph(cp, ci, ct, comp, link)


def test_customer_location_from_least_project(spark):
    parts = build(spark, projects=[("b", "C", 1.0, 9.0), ("a", "C", 2.0, 3.0)],
                  invoices=[("D", 1, "$5", DAY)])
    got = {r.customer_name: (r.lat, r.lon) for r in parts.customers.collect()}
    assert got == {"C": (2.0, 3.0), "D": (None, None)}


def test_shared_invoice_is_one_node_two_edges(spark):
    day = datetime.date(2021, 3, 1)
    parts = build(spark, invoices=[("A", 7, "$120.50", day), ("B", 7, "120.5", day)])
    assert parts.invoices.count() == 1
    assert parts.has_invoice.count() == 2
    ids = [r.id for r in parts.vertices().where("label = 'Invoice'").collect()]
    assert ids == ["Invoice:7/2021-03-01/120.50"]


def test_worked_on_needs_a_registered_project_and_voids_null_hours(spark):
    parts = build(spark, projects=[("P", "C", None, None)],
                  times=[("e", "P", "X", 1.0), ("e", "P", "X", None), ("f", "P", "C", 2.0),
                         ("g", "U", "C", 3.0)])
    hours = {(r.employee_name, r.project_name): r.hours for r in parts.worked_on.collect()}
    assert hours == {("e", "P"): None, ("f", "P"): 2.0}
    assert {r.employee_name for r in parts.employees.collect()} == {"e", "f", "g"}
    assert parts.worked_for.count() == 3


def test_null_keys_are_rejected_not_loaded(spark):
    parts = build(spark, projects=[(None, "C", 1.0, 1.0)], invoices=[("A", 1, "N/A", None)],
                  times=[("e", None, "C", 1.0), (None, "P", "C", 1.0)])
    rejects = sorted(r.source for r in parts.rejects.collect())
    assert rejects == ["invoices", "projects", "time_entries"]
    assert {r.customer_name for r in parts.customers.collect()} == {"C"}


def test_no_dangling_edges_and_unique_ids(spark, data_root):
    from opsgraph import queries
    d = f"{data_root}/sf0.001"
    vertices, edges = queries.graph_vertices(spark, d), queries.graph_edges(spark, d)
    assert graph_ops.dangling_edges(vertices, edges).count() == 0
    assert vertices.count() == vertices.select("id").distinct().count()
    assert edges.count() == edges.select("src", "dst", "type").distinct().count()


def test_worked_on_hours_equal_input_hours(spark, data_root):
    from pyspark.sql import functions as F
    from opsgraph import queries
    d = f"{data_root}/sf0.001"
    parts = queries._graph(spark, d)
    known = parts.projects.select(F.col("project_name").alias("Project_Name"))
    kept = graph.kept_time_entries(queries.clean_time_entries(spark, d)).join(known, "Project_Name", "left_semi")
    voided = kept.groupBy("Employee_Name", "Project_Name").agg(F.count("Hours").alias("n"), F.count("*").alias("m")) \
        .where("n = m").select("Employee_Name", "Project_Name")
    expected = kept.join(voided, ["Employee_Name", "Project_Name"], "left_semi").agg(F.sum("Hours")).first()[0]
    got = parts.worked_on.agg(F.sum("hours")).first()[0]
    assert got == pytest.approx(expected)


def test_company_edges_and_wipes(spark):
    parts = build(spark, projects=[("P", "C", 1.0, 1.0)], times=[("e", "P", "C", 1.0)],
                  invoices=[("D", 1, "$5", DAY)],
                  companies=[("Co", "Tech", "US"), ("Other", None, "DE")],
                  links=[("C", "Co"), ("C", "Co"), ("D", "Co"), ("C", "Missing"), ("C", None)])
    assert [tuple(r) for r in parts.belongs_to.collect()] == [("C", "Co")]
    assert sorted(tuple(r) for r in parts.company_owns.collect()) == [("C", "Co"), ("D", "Co")]
    vertices, edges = parts.vertices(), parts.edges()
    with pytest.raises(graph_ops.DanglingEdgeError):
        graph_ops.wipe(vertices, edges)
    left_vertices, left_edges = graph_ops.wipe(vertices, edges, detach=True)
    assert sorted(r.id for r in left_vertices.collect()) == ["Company:Co", "Company:Other"]
    assert left_edges.count() == 0


def test_strict_wipe_without_other_edges(spark):
    parts = build(spark, projects=[("P", "C", 1.0, 1.0)], times=[("e", "P", "C", 1.0)])
    left_vertices, left_edges = graph_ops.wipe(parts.vertices(), parts.edges())
    assert left_vertices.count() == 0 and left_edges.count() == 0


def test_upsert_keeps_old_properties_and_adds_hours(spark):
    old = build(spark, projects=[("P", "C", 1.0, 1.0)], times=[("e", "P", "C", 1.0)],
                companies=[], links=[])
    cp = cleaning.clean_projects(spark.createDataFrame([("P", "C", 5.0, 5.0), ("Q", "N", 2.0, 2.0)], P))
    ci = cleaning.clean_invoices(spark.createDataFrame([], I))
    ct = cleaning.clean_time_entries(spark.createDataFrame([("e", "P", "C", 2.0), ("e", "Q", "N", 1.0)], T))
    merged, batch_edges = graph_ops.batch_graph(old.vertices(), old.edges(), cp, ci, ct, None, None)
    locs = {r.name: (r.lat, r.lon) for r in merged.where("label = 'Customer'").collect()}
    assert locs == {"C": (1.0, 1.0), "N": (2.0, 2.0)}
    edges = graph_ops.upsert_edges(old.edges(), batch_edges)
    hours = {(r.src, r.dst): r.hours for r in edges.where("type = 'WORKED_ON'").collect()}
    assert hours == {("Employee:e", "Project:P"): 3.0, ("Employee:e", "Project:Q"): 1.0}


def test_replaying_a_batch_counts_hours_again(spark):
    old = build(spark, projects=[("P", "C", 1.0, 1.0)], times=[("e", "P", "C", 1.0)])
    cp = cleaning.clean_projects(spark.createDataFrame([], P))
    ci = cleaning.clean_invoices(spark.createDataFrame([], I))
    ct = cleaning.clean_time_entries(spark.createDataFrame([("e", "P", "C", 1.0)], T))
    _, batch_edges = graph_ops.batch_graph(old.vertices(), old.edges(), cp, ci, ct, None, None)
    once = graph_ops.upsert_edges(old.edges(), batch_edges)
    twice = graph_ops.upsert_edges(once, batch_edges)
    def get(df):
        return df.where("type = 'WORKED_ON'").first().hours
    assert (get(once), get(twice)) == (2.0, 3.0)
    assert once.count() == twice.count()


def test_upsert_into_empty_graph_equals_fresh_build(spark):
    rows = dict(projects=[("P", "C", 1.0, 1.0), ("Q", "D", None, None)],
                invoices=[("C", 1, "$5", DAY)], times=[("e", "P", "C", 1.0), ("f", "Q", "D", None)])
    fresh = build(spark, **rows)
    empty = build(spark)
    cp = cleaning.clean_projects(spark.createDataFrame(rows["projects"], P))
    ci = cleaning.clean_invoices(spark.createDataFrame(rows["invoices"], I))
    ct = cleaning.clean_time_entries(spark.createDataFrame(rows["times"], T))
    merged, batch_edges = graph_ops.batch_graph(empty.vertices(), empty.edges(), cp, ci, ct, None, None)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, fresh.vertices().collect()))
    assert sorted(map(tuple, graph_ops.upsert_edges(empty.edges(), batch_edges).collect()), key=str) == \
        sorted(map(tuple, fresh.edges().collect()), key=str)


def test_append_projects_gives_new_ids(spark):
    df = spark.createDataFrame([("P", "C", None, None), ("P", "C", 0.0, 0.0), ("P", "C", 0.0, 0.0),
                                (None, "C", 1.0, 1.0)], P)
    rows = graph_ops.append_projects(df).collect()
    assert len(rows) == 2 and len({r.id for r in rows}) == 2
    assert rows == graph_ops.append_projects(df).collect() or \
        sorted(r.id for r in rows) == sorted(r.id for r in graph_ops.append_projects(df).collect())
    assert all(r.message == f"P, from node {r.id}" for r in rows)
    assert all(not r.id.startswith("Project:") for r in rows)
