from opsgraph.operators import cleaning, reports

INVOICE_SCHEMA = "Customer_Name string, Invoice_Number long, Amount string, Date date"
TIME_SCHEMA = "Employee_Name string, Project_Name string, Customer_Name string, Hours double"


def invoices(spark, rows):
    return cleaning.clean_invoices(spark.createDataFrame(rows, INVOICE_SCHEMA))


def times(spark, rows):
    return cleaning.clean_time_entries(spark.createDataFrame(rows, TIME_SCHEMA))


def test_credit_notes_lower_the_billing_that_ranks_customers(spark):
    billed = invoices(spark, [("Norr", 1, "$9,000.00", None), ("Norr", 2, "-$8,500.50", None),
                              ("Sund", 1, "$700.25", None), ("Vik", 1, "N/A", None), (None, 3, "$1", None)])
    top = reports.top_billed_customer(reports.billing_by_customer(billed)).collect()
    assert [tuple(r) for r in top] == [("Sund", 700.25)]


def test_negative_hour_totals_rank_below_positive_ones(spark):
    billed = invoices(spark, [("Norr", 1, "$60.00", None), ("Sund", 1, "$90.00", None)])
    hours = times(spark, [("e", "p", "Norr", 6.5), ("e", "q", "Norr", 1.0), ("f", "p", "Sund", -3.0)])
    roi = reports.roi_by_customer(reports.customer_totals(reports.billing_by_customer(billed),
                                                          reports.hours_by_customer(hours)))
    assert [tuple(r) for r in reports.top_roi_customer(roi).collect()] == [("Norr", 60.0, 7.5, 8.0)]


def test_zero_hours_gives_null_roi_ranked_last(spark):
    billed = invoices(spark, [("A", 1, "$100", None), ("B", 1, "$5", None)])
    hours = times(spark, [("e", "p", "A", 0.0), ("e", "p", "B", 1.0)])
    roi = reports.roi_by_customer(reports.customer_totals(reports.billing_by_customer(billed),
                                                          reports.hours_by_customer(hours)))
    by_name = {r.Customer_Name: r.ROI for r in roi.collect()}
    assert by_name == {"A": None, "B": 5.0}
    assert reports.top_roi_customer(roi).collect()[0].Customer_Name == "B"


def test_one_sided_customer(spark):
    billed = reports.billing_by_customer(invoices(spark, [("A", 1, "$100", None), ("B", 1, "$5", None)]))
    hours = reports.hours_by_customer(times(spark, [("e", "p", "B", 1.0)]))
    assert reports.top_billed_customer(billed).collect()[0].Customer_Name == "A"
    assert [r.Customer_Name for r in reports.customer_totals(billed, hours).collect()] == ["B"]


def test_ties_and_empty_input(spark):
    billed = reports.billing_by_customer(invoices(spark, [("B", 1, "$5", None), ("A", 1, "$5", None),
                                                          (None, 1, "$5", None)]))
    assert reports.top_billed_customer(billed).collect()[0].Customer_Name == "A"
    ranked = reports.top_billed_customers_k(billed, 10).collect()
    assert [(r.rank, r.Customer_Name) for r in ranked] == [(1, "A"), (2, "B"), (3, None)]
    empty = reports.billing_by_customer(invoices(spark, []))
    assert reports.top_billed_customer(empty).collect() == []


def test_null_totals_rank_below_numbers(spark):
    billed = reports.billing_by_customer(invoices(spark, [("A", 1, "N/A", None), ("B", 1, "-$5", None)]))
    assert reports.top_billed_customer(billed).collect()[0].Customer_Name == "B"


def test_bad_hours_are_skipped(spark):
    df = spark.createDataFrame([("e", "p", "c", "x"), ("e", "p", "c", "2")],
                               "Employee_Name string, Project_Name string, Customer_Name string, Hours string")
    assert reports.hours_by_customer(df).collect()[0].Total_Hours == 2.0


def test_project_hours_fan_out_and_customer_match(spark):
    projects = cleaning.clean_projects(spark.createDataFrame(
        [("P", "C", 1.0, 2.0), ("P", "C", 3.0, 4.0), ("Q", "D", None, None)],
        "Project_Name string, Customer_Name string, lat double, lon double"))
    entries = times(spark, [("e", "P", "C", 1.0), ("f", "Q", "X", 2.0), ("g", None, "C", 1.0)])
    report = reports.project_hours(projects, entries)
    assert report.count() == 2
    assert reports.drop_location(report).count() == 2
    assert reports.drop_location(report).columns == ["Project_Name", "Customer_Name", "Employee_Name", "Hours"]


def test_margin_counts_missing_side_as_zero(spark):
    billed = reports.billing_by_customer(invoices(spark, [("A", 1, "$10", None), (None, 1, "$1", None)]))
    spent = reports.expenses_by_customer(cleaning.clean_expenses(spark.createDataFrame(
        [("B", "$3", None), ("A", "$4", None)], "Customer_Name string, Amount string, Date date")))
    got = {r.Customer_Name: (r.Total_Amount, r.Total_Expenses, r.Margin)
           for r in reports.margin_by_customer(billed, spent).collect()}
    assert got == {"A": (10.0, 4.0, 6.0), "B": (None, 3.0, -3.0)}
