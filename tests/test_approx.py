import math

from pyspark.sql import functions as F

from opsgraph import queries
from opsgraph.operators import approx


def exact_quantile(values, p):
    values = sorted(values)
    n = len(values)
    if p <= 0:
        return values[0]
    if p >= 1:
        return values[-1]
    need = math.ceil(p * n - 1e-9)
    return values[max(need, 1) - 1]


def test_quantiles_within_rank_band(spark, data_root):
    for folder in ("sf0.001", "sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        amounts = [float(r.Amount) for r in queries.clean_invoices(spark, d).where("Amount IS NOT NULL").collect()]
        got = {r.q: r.amount for r in queries.approx_amount_quantiles(spark, d).collect()}
        assert sorted(got) == [0.5, 0.9, 0.99]
        for q, value in got.items():
            assert exact_quantile(amounts, q - 0.01) <= value <= exact_quantile(amounts, q + 0.01)


def test_quantiles_of_nothing(spark):
    empty = spark.createDataFrame([], "Amount decimal(18,2)")
    assert approx.approx_amount_quantiles(empty).count() == 0


def test_distinct_employees_within_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    clean = queries.clean_time_entries(spark, d).where("Customer_Name IS NOT NULL")
    exact = {r.Customer_Name: r.n for r in clean.groupBy("Customer_Name")
             .agg(F.countDistinct("Employee_Name").alias("n")).collect()}
    got = {r.Customer_Name: r.employees_estimate for r in queries.approx_distinct_employees(spark, d).collect()}
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(got[name] - n) <= max(1, n / 10)


def test_heavy_customers_band(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        d = f"{data_root}/{folder}"
        clean = queries.clean_time_entries(spark, d)
        n = clean.count()
        shares = {r.Customer_Name: r.c / n for r in clean.groupBy("Customer_Name").agg(F.count("*").alias("c"))
                  .collect() if r.Customer_Name is not None}
        got = {r.Customer_Name: r.share for r in queries.approx_heavy_customers(spark, d).collect()}
        assert {c for c, s in shares.items() if s >= 0.05} <= got.keys()
        assert all(shares[c] >= 0.04 and abs(got[c] - shares[c]) <= 0.005 for c in got)
