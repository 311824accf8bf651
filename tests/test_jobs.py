from opsgraph import queries
from opsgraph.operators import graph_ops
from opsgraph.plans import jobs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ops_report_job_is_repeatable(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    first = rows(jobs.ops_report_job(spark, d, str(tmp_path / "out")))
    second = rows(jobs.ops_report_job(spark, d, str(tmp_path / "out")))
    assert first == second
    outputs = dict(first)
    assert outputs["top_billed_customer"] == 1 and outputs["top_roi_customer"] == 1
    assert outputs["hours_per_project_per_employee"] == outputs["hours_per_project_per_employee_no_location"]
    assert {"vertices:Customer", "edges:WORKED_ON", "graph_rejects", "task_management"} <= outputs.keys()


def test_ops_report_counts_match_the_queries(spark, data_root, tmp_path):
    from opsgraph import queries
    d = f"{data_root}/sf0.001"
    outputs = dict(rows(jobs.ops_report_job(spark, d, str(tmp_path / "out"))))
    want = {"task_management": queries.clean_projects(spark, d).count(),
            "hours_per_project_per_employee": queries.project_hours(spark, d).count(),
            "hours_per_project_per_employee_no_location": queries.drop_location(spark, d).count(),
            "top_billed_customer": 1, "top_roi_customer": 1,
            "graph_rejects": queries.graph_rejects(spark, d).count()}
    for r in queries.graph_vertices(spark, d).groupBy("label").count().collect():
        want[f"vertices:{r['label']}"] = r["count"]
    for r in queries.graph_edges(spark, d).groupBy("type").count().collect():
        want[f"edges:{r['type']}"] = r["count"]
    assert outputs == want


def test_command_line_runs_a_job(spark, data_root, tmp_path, capsys):
    from opsgraph.__main__ import main
    main(["rebuild-graph", "--tables", f"{data_root}/sf0.001", "--graph", str(tmp_path / "graph")])
    printed = capsys.readouterr().out
    assert "WORKED_ON" in printed and "Customer" in printed


def test_reports_from_csv_exports(spark, tmp_path, capsys):
    from opsgraph.__main__ import main
    # Made-up exports; one invoice and one time entry are repeated.
    files = {"projects": ["Project_Name,Customer_Name,lat,lon", "P,A,1.5,", 'Q,"B, Inc",2.0,3.0'],
             "invoices": ["Customer_Name,Invoice_Number,Amount,Date", 'A,1,"$1,000.00",2021-03-01',
                          'A,1,"$1,000.00",2021-03-01', '"B, Inc",2,$600,2021-03-02', "A,,$1,2021-03-02"],
             "expenses": ["Customer_Name,Amount,Date", "A,$5,2021-03-01"],
             "time_entries": ["Employee_Name,Project_Name,Customer_Name,Hours", "e,P,A,10", "e,P,A,10", 'e,Q,"B, Inc",2']}
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines))
    want = {("task_management", 2, None, None), ("hours_per_project_per_employee", 2, None, None),
            ("hours_per_project_per_employee_no_location", 2, None, None), ("graph_rejects", 1, None, None),
            ("top_billed_customer", 1, "A", 1001.0), ("top_roi_customer", 1, "B, Inc", 600.0),
            ("vertices:Customer", 2, None, None), ("vertices:Project", 2, None, None),
            ("vertices:Invoice", 2, None, None), ("vertices:Employee", 1, None, None),
            ("edges:OWNS", 2, None, None), ("edges:HAS_INVOICE", 2, None, None),
            ("edges:WORKED_FOR", 2, None, None), ("edges:WORKED_ON", 2, None, None)}
    for _ in range(2):
        assert {tuple(r) for r in jobs.csv_report_job(spark, str(tmp_path), str(tmp_path / "out")).collect()} == want
    main(["ops-report", "--csv", str(tmp_path), "--out", str(tmp_path / "out")])
    assert "B, Inc" in capsys.readouterr().out


def test_stored_graph_reads_each_export_once(spark, data_root):
    parts = queries._stored_clean_graph(spark, f"{data_root}/sf0.001")
    read = {path.split("/")[-1] for df in (parts.vertices(), parts.edges(), parts.rejects) for path in df.inputFiles()}
    assert "companies.parquet" in read
    assert not read & {"projects.parquet", "invoices.parquet", "time_entries.parquet"}


def test_missing_ends(spark):
    vertices = spark.createDataFrame([("a",), ("b",)], "id string")
    edges = spark.createDataFrame([("a", "b"), ("a", "x"), ("x", "b"), (None, "a")], "src string, dst string")
    assert {r["id"] for r in graph_ops.missing_ends(vertices, edges).collect()} == {"x", None}
