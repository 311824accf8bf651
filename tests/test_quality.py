import datetime

import pytest

from opsgraph import schemas
from opsgraph.operators import cleaning, quality
from opsgraph.plans import jobs

D = datetime.date(2021, 3, 1)


def test_name_variants_trim_and_lower_by_unicode_rules(spark):
    # Made-up customer names differing only in case and outer spaces.
    a = spark.createDataFrame([(" Zoë GmbH",), ("ZOË GMBH",), ("Zoë  GmbH",), ("Other",), (None,)],
                              "Customer_Name string")
    b = spark.createDataFrame([("zoë gmbh\t",), ("Other",)], "Customer_Name string")
    got = {(r.normal, r.Customer_Name, r.rows) for r in quality.customer_name_variants([a, b]).collect()}
    assert got == {("zoë gmbh", " Zoë GmbH", 1), ("zoë gmbh", "ZOË GMBH", 1), ("zoë gmbh", "zoë gmbh\t", 1)}


def test_parse_rejects_keep_text_and_skip_nulls(spark):
    inv = spark.createDataFrame([("A", 1, "($5.00)", D), ("A", 1, "($5.00)", D), ("B", 2, None, D),
                                 ("C", 3, "$5", D), (None, 4, "N/A", D)], schemas.INVOICES)
    exp = spark.createDataFrame([("A", "", D)], schemas.EXPENSES)
    got = sorted(tuple(r) for r in quality.amount_parse_rejects(inv, exp).collect())
    assert got == [("expenses", "", 1, 1), ("invoices", "($5.00)", 2, 1), ("invoices", "N/A", 1, 0)]


def test_hours_out_of_range_labels(spark):
    rows = [("e", "p", "c", None), ("e", "p", "c", float("nan")), ("e", "p", "c", 0.0),
            ("e", "p", "c", -1.5), ("e", "p", "c", 60.0), ("e", "p", "c", 60.5), ("e", "p", "c", 8.0)]
    df = cleaning.clean_time_entries(spark.createDataFrame(rows, schemas.TIME_ENTRIES))
    got = sorted(r.problem for r in quality.hours_out_of_range(df).collect())
    assert got == ["missing", "missing", "not_positive", "not_positive", "too_high"]


def test_repeated_numbers_count_null_pairs_once(spark):
    rows = [("A", 1, "$5", D), ("A", 1, "$5", D), ("A", 1, "N/A", D), ("A", 1, "x", D),
            ("A", 1, "$5", None), ("B", 2, "$1", D)]
    df = cleaning.clean_invoices(spark.createDataFrame(rows, schemas.INVOICES))
    got = [tuple(r) for r in quality.repeated_invoice_numbers(df).collect()]
    assert got == [("A", 1, 3, D, D)]


def test_dedup_losses_per_customer(spark):
    rows = [("e", "p", "A", 2.0), ("e", "p", "A", 2.0), ("e", "p", None, 1.0), ("e", "p", None, 1.0),
            ("f", "p", "B", None)]
    raw = spark.createDataFrame(rows, schemas.TIME_ENTRIES)
    got = {r.Customer_Name: tuple(r)[1:] for r in
           quality.dedup_hours_lost(raw, cleaning.clean_time_entries(raw)).collect()}
    assert got == {"A": (2, 1, 4.0, 2.0, 2.0), None: (2, 1, 2.0, 1.0, 1.0), "B": (1, 1, 0.0, 0.0, 0.0)}


def test_export_cleaning_fails_on_missing_file_or_header(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for name, header in [("projects", "Project_Name,Customer_Name,lat,lon"),
                         ("invoices", "Customer_Name,Invoice_Number,Amount,Date"),
                         ("expenses", "Customer_Name,Amount,Date")]:
        (csv_dir / f"{name}.csv").write_text(header + "\r\n", encoding="utf-8")
    with pytest.raises(Exception):
        jobs.export_cleaning_job(spark, str(csv_dir), str(tmp_path / "out")).collect()
    (csv_dir / "time_entries.csv").write_text("Employee_Name,Project_Name,Customer_Name\r\ne,p,c",
                                              encoding="utf-8")
    with pytest.raises(Exception):
        jobs.export_cleaning_job(spark, str(csv_dir), str(tmp_path / "out")).collect()
    (csv_dir / "time_entries.csv").write_text(
        "Employee_Name,Project_Name,Customer_Name,Hours\r\ne,p,c,1.5\r\ne,p,c,1.5", encoding="utf-8")
    got = {r.table_name: tuple(r)[1:] for r in
           jobs.export_cleaning_job(spark, str(csv_dir), str(tmp_path / "out")).collect()}
    assert got["time_entries"] == (2, 1, 0) and got["invoices"] == (0, 0, 0)


def test_missing_invoice_numbers_across_buckets(spark):
    rows = [("A", 3), (" a", 4), ("A", 4), ("A", 25), ("B", 1), ("B", 2), (None, 9), ("C", 0), ("C", None)]
    invoices = spark.createDataFrame(rows, "Customer_Name string, Invoice_Number long")
    for bucket in (2, 10, 100):
        got = sorted(map(tuple, quality.missing_invoice_numbers(invoices, bucket).collect()))
        assert got == [("a", 1, 2, 2), ("a", 5, 24, 20)]
