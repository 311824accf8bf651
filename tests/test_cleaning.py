import math
from decimal import Decimal

from pyspark.sql import functions as F

from opsgraph.functions.money import parse_amount
from opsgraph.operators import cleaning


def amounts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "Amount string")
    return [r[0] for r in df.select(parse_amount("Amount")).collect()]


def test_money_forms(spark):
    got = amounts(spark, ["$1,234.50", " $1,234.50 ", "-$5", "($5.00)", "N/A", "", None,
                          "USD 1,200.00", "1.234,56", "$1234", "+3", ".5", "5."])
    assert got == [Decimal("1234.50"), Decimal("1234.50"), Decimal("-5.00"), None, None, None, None,
                   None, Decimal("1.23"), Decimal("1234.00"), Decimal("3.00"), Decimal("0.50"),
                   Decimal("5.00")]


def test_sub_cent_rounds_half_up(spark):
    assert amounts(spark, ["$0.005", "$0.004", "-$0.005"]) == [Decimal("0.01"), Decimal("0.00"),
                                                              Decimal("-0.01")]


def test_money_as_double_keeps_sub_cents(spark):
    df = spark.createDataFrame([("$0.005",), ("N/A",)], "Amount string")
    assert [r[0] for r in df.select(parse_amount("Amount", exact=False)).collect()] == [0.005, None]
    table = spark.createDataFrame([("A", "$0.005", None)], "Customer_Name string, Amount string, Date date")
    assert cleaning.clean_table(table, exact_money=False).first().Amount == 0.005


def test_too_many_digits_is_null(spark):
    assert amounts(spark, ["12345678901234567890", "9999999999999999.99"]) == [
        None, Decimal("9999999999999999.99")]


def test_dedup_comes_before_parsing(spark):
    df = spark.createDataFrame([("A", 1, "$1,000", None), ("A", 1, "$1000", None),
                                ("A", 1, "$1000", None)], "Customer_Name string, Invoice_Number long, Amount string, Date date")
    rows = cleaning.clean_table(df).collect()
    assert len(rows) == 2
    assert {r.Amount for r in rows} == {Decimal("1000.00")}


def test_rules_select_exact_column_names(spark):
    df = spark.createDataFrame([("$5", None)], "amount string, Lat double")
    assert cleaning.clean_table(df).collect()[0].asDict() == {"amount": "$5", "Lat": None}


def test_coordinates_filled_each_on_its_own(spark):
    df = spark.createDataFrame([("p", "c", None, 2.0), ("q", "c", float("nan"), None),
                                ("r", "c", 1.0, float("nan"))], "Project_Name string, Customer_Name string, lat double, lon double")
    got = sorted((r.Project_Name, r.lat, r.lon) for r in cleaning.fill_coordinates(df).collect())
    assert got == [("p", 0.0, 2.0), ("q", 0.0, 0.0), ("r", 1.0, 0.0)]


def test_wholly_empty_text_column_is_filled(spark):
    df = spark.createDataFrame([("p", None), ("q", None)], "Project_Name string, lat string")
    rows = cleaning.fill_coordinates(df).collect()
    assert [r.lat for r in rows] == [0.0, 0.0]


def test_null_and_zero_location_both_survive(spark):
    df = spark.createDataFrame([("p", "c", None, None), ("p", "c", 0.0, 0.0)],
                               "Project_Name string, Customer_Name string, lat double, lon double")
    assert cleaning.clean_projects(df).count() == 2


def test_dedup_treats_nan_and_null_as_equal_values(spark):
    df = spark.createDataFrame([("e", "p", "c", float("nan")), ("e", "p", "c", float("nan")),
                                ("e", None, "c", None), ("e", None, "c", None), ("E", None, "c", None)],
                               "Employee_Name string, Project_Name string, Customer_Name string, Hours double")
    assert cleaning.dedup_rows(df).count() == 3
    assert cleaning.dedup_rows(cleaning.dedup_rows(df)).count() == 3


def test_drop_policies(spark):
    df = spark.createDataFrame([("p", "c", None, None), ("q", "c", 1.0, None), ("r", "c", 1.0, 2.0),
                                ("s", None, float("nan"), 2.0)],
                               "Project_Name string, Customer_Name string, lat double, lon double")
    missing = {r.Project_Name for r in cleaning.clean_table(df, coordinates="drop_missing").collect()}
    sparse = {r.Project_Name for r in cleaning.clean_table(df, coordinates="drop_sparse").collect()}
    kept = cleaning.clean_table(df, coordinates="keep").where(F.col("lat").isNull()).count()
    assert missing == {"r"}
    assert sparse == {"q", "r"}
    assert kept == 1


def test_cast_hours_keeps_values_and_nan(spark):
    df = spark.createDataFrame([("e", "p", "c", "x"), ("e", "p", "c", "2"), ("e", "p", "c", "NaN")],
                               "Employee_Name string, Project_Name string, Customer_Name string, Hours string")
    got = [r.Hours for r in cleaning.cast_hours(df).collect()]
    assert got[0] is None and got[1] == 2.0 and math.isnan(got[2])


def test_backfilled_locations(spark):
    nan = float("nan")
    schema = "Project_Name string, Customer_Name string, lat double, lon double"
    now = spark.createDataFrame([("P", "A", 1.0, None), ("P", "A", 1.0, None), ("P", "A", 5.0, 6.0), ("Q", "A", nan, 2.0),
                                 ("R", "A", None, 7.0), ("R", "A", 8.0, 9.0), ("R", "A", 8.0, 1.0), (None, "A", None, 3.0)], schema)
    later = spark.createDataFrame([("P", "A", 9.0, 0.0), (None, "A", 4.0, 4.0), ("Q", "B", 4.0, 4.0)], schema)
    assert {tuple(r) for r in cleaning.backfill_coordinates(now, later).collect()} == {
        ("P", "A", 9.0, 0.0, "update"), ("P", "A", 5.0, 6.0, "own"), ("Q", "A", 0.0, 2.0, "placeholder"),
        ("R", "A", 8.0, 1.0, "export"), ("R", "A", 8.0, 9.0, "own"), ("R", "A", 8.0, 1.0, "own"),
        (None, "A", 0.0, 3.0, "placeholder")}
