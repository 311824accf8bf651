import datetime

from opsgraph.operators import analytics, cleaning, graph_ops, merge, quality, unified
from opsgraph.session import materialize

INVOICES = "Customer_Name string, Invoice_Number long, Amount string, Date date"


def day(text):
    return datetime.date.fromisoformat(text)


def test_invoice_aging(spark):
    rows = [("A", 1, "$10", day("2024-12-30")), ("A", 2, "-$2.50", day("2024-01-01")), ("A", 3, "-$9", day("2025-01-01")),
            ("B", 1, "N/A", day("2024-12-31")), ("C", 1, "$5", None), (None, 1, "$5", day("2024-01-01"))]
    got = analytics.invoice_aging(cleaning.clean_invoices(spark.createDataFrame(rows, INVOICES)))
    assert sorted(map(tuple, got.collect())) == [("A", day("2024-12-30"), 1, 1, -2.5), ("B", day("2024-12-31"), 0, 0, None)]


def test_project_cost_rate(spark):
    hours = spark.createDataFrame([("P", "A", 1.0), ("Q", "A", 3.0), ("P", "B", 2.0), ("R", "C", 4.0), ("S", "A", None),
                                   ("T", "D", 1.0), ("U", "D", -1.0)], "Project_Name string, Customer_Name string, Total_Hours double")
    billing = spark.createDataFrame([("A", 100.0), ("B", 10.0), ("D", 7.0)], "Customer_Name string, Total_Amount double")
    got = {r[0]: tuple(r)[1:] for r in analytics.project_cost_rate(hours, billing).collect()}
    assert got == {"P": (2, 3.0, 35.0, 35.0 / 3), "Q": (1, 3.0, 75.0, 25.0)}


def test_merging_a_batch_twice_changes_nothing(spark):
    old = cleaning.clean_invoices(spark.createDataFrame([("A", 1, "$1", None), ("B", None, None, None)], INVOICES))
    new = cleaning.clean_invoices(spark.createDataFrame([("A", 1, "$1.00", None), ("C", 2, "$3", None)], INVOICES))
    once = materialize(merge.merge_new_rows(old, new), "merged")
    assert once.count() == 3
    assert merge.merge_new_rows(once, new).count() == 3


def test_quality_report_of_an_empty_table_counts_zero(spark):
    empty = spark.createDataFrame([], INVOICES)
    rows = quality.export_quality_report({"invoices": empty}).collect()
    assert {(r["rows"], r["nulls"], r["distinct_values"]) for r in rows} == {(0, 0, 0)}


def test_overlap_pairs_meet_once_in_any_blocks(spark):
    # Made-up edges: one employee serves every customer, another serves two.
    rows = [("busy", f"c{i:02d}") for i in range(30)] + [("quiet", "c01"), ("quiet", "c02")]
    edges = spark.createDataFrame(rows, "employee_name string, customer_name string")
    got = {(r[0], r[1]): r[2] for r in graph_ops.customer_overlap_by_employee(edges, block=4).collect()}
    assert len(got) == 30 * 29 // 2 and got.pop(("c01", "c02")) == 2 and set(got.values()) == {1}


def test_spellings_become_one_customer(spark):
    # Made-up names: one customer in three spellings, one without amounts.
    invoices = cleaning.clean_invoices(spark.createDataFrame(
        [("Acme", 1, "$10", None), ("ACME ", 2, "$5.50", None), ("Acme", 1, "$10", None), (None, 3, "$9", None)], INVOICES))
    expenses = spark.createDataFrame([("acme", "$2", None)], "Customer_Name string, Amount string, Date date")
    hours = spark.createDataFrame([("e", "p", "acme", 2.0), ("e", "p", "Zed", None)],
                                  "Employee_Name string, Project_Name string, Customer_Name string, Hours double")
    spellings = unified.customer_spellings([invoices, expenses, hours])
    got = unified.unified_customer_report(spellings, invoices, cleaning.clean_expenses(expenses), hours)
    assert sorted(map(tuple, got.collect())) == [("acme", "acme", 3, 15.5, 2.0, 2.0, 7.75), ("zed", "Zed", 1, None, None, None, None)]


def test_periods_take_each_date_for_its_measure(spark):
    sheets = spark.createDataFrame([("A", 4.0, day("2024-01-31")), ("A", 1.0, None), (None, 1.0, day("2024-01-31"))],
                                   "Customer_Name string, Hours double, Entry_Date date")
    terms = cleaning.clean_table(spark.createDataFrame(
        [("A", "$8", day("2024-02-01"), day("2024-02-05"))], "Customer_Name string, Amount string, Date date, Due_Date date"))
    got = sorted(map(tuple, analytics.hours_and_billing_by_period(sheets, terms).collect()), key=lambda r: r[1:3])
    assert got == [("A", "month", day("2024-01-01"), 4.0, None, None, None), ("A", "month", day("2024-02-01"), None, 8.0, 8.0, None),
                   ("A", "week", day("2024-01-29"), 4.0, 8.0, None, 2.0), ("A", "week", day("2024-02-05"), None, None, 8.0, None)]


def test_backup_staff_never_worked_on_the_project(spark):
    owns = spark.createDataFrame([("A", "P"), ("A", "Q"), ("B", "Q"), ("C", "R")], "customer_name string, project_name string")
    worked_on = spark.createDataFrame([("e1", "P"), ("e2", "P"), ("e9", "Q")], "employee_name string, project_name string")
    hours = spark.createDataFrame([("e1", "A", 9.0), ("e2", "A", 8.0), ("e3", "A", 7.0), ("e4", "A", 7.0), ("e5", "A", None),
                                   ("e4", "B", 3.0)], "employee_name string, customer_name string, Total_Hours double")
    got = sorted(map(tuple, graph_ops.project_backup_staff(owns, worked_on, hours).collect()))
    assert got == [("P", 1, "e3", 7.0), ("P", 2, "e4", 7.0), ("Q", 1, "e4", 10.0), ("Q", 2, "e1", 9.0), ("Q", 3, "e2", 8.0)]


def rows_made(df):
    """The most rows that one step of the plan that ran for `df` put out."""
    def steps(plan):
        yield plan
        if plan.nodeName().startswith("Adaptive"):
            yield from steps(plan.executedPlan())
        elif "QueryStage" in plan.nodeName():
            yield from steps(plan.plan())
        children = plan.children()
        for i in range(children.size()):
            yield from steps(children.apply(i))

    counts = [plan.metrics().get("numOutputRows") for plan in steps(df._jdf.queryExecution().executedPlan())]
    return max(found.get().value() for found in counts if found.isDefined())


def test_backup_staff_of_an_owner_with_many_partners(spark):
    n = 150
    owns = spark.createDataFrame([(c, f"P{i}") for i in range(n) for c in ("Big", f"C{i}")], "customer_name string, project_name string")
    worked_on = spark.createDataFrame([(f"e{i:03}", f"P{i}") for i in range(n)] + [("e149", "P0")], "employee_name string, project_name string")
    hours = spark.createDataFrame([(f"e{i:03}", "Big", float(i)) for i in range(n)] + [(f"e{i:03}", f"C{i}", 500.0) for i in range(n)]
                                  + [("new", "C7", 148.5), ("less", "C7", -1.0)], "employee_name string, customer_name string, Total_Hours double")
    got = graph_ops.project_backup_staff(owns, worked_on, hours)
    found = {(r[0], r[1]): (r[2], r[3]) for r in got.collect()}
    assert len(found) == 3 * n
    assert [found["P0", r] for r in (1, 2, 3)] == [("e148", 148.0), ("e147", 147.0), ("e146", 146.0)]
    assert [found["P7", r] for r in (1, 2, 3)] == [("e149", 149.0), ("new", 148.5), ("e148", 148.0)]
    assert [found["P149", r] for r in (1, 2, 3)] == [("e148", 148.0), ("e147", 147.0), ("e146", 146.0)]
    assert rows_made(got) < n * n / 4  # the staff of the large owner doesn't meet each of its partners
