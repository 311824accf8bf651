"""Approximate aggregates with stated error bounds.

All three are single grouped aggregates with mergeable partial states (HyperLogLog++
sketches, quantile summaries, counts), so each task summarises its rows and only the
small states are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.session import materialize

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_employees(clean_time_entries: DataFrame, rsd: float = 0.025) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per named customer.

    The standard error `rsd` keeps estimates well inside a tenth of the exact count. A
    sketch takes about 1.6 KB for each customer and task.
    """
    return (clean_time_entries.where(F.col("Customer_Name").isNotNull())
            .groupBy("Customer_Name")
            .agg(F.approx_count_distinct("Employee_Name", rsd).cast("bigint").alias("employees_estimate")))


def approx_amount_quantiles(clean_invoices: DataFrame, quantiles=QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the parsed amounts; rank error at most 1/accuracy."""
    amounts = clean_invoices.where(F.col("Amount").isNotNull()).select(
        F.col("Amount").cast("double").alias("amount"))
    summary = amounts.agg(F.count(F.lit(1)).alias("n"),
                          F.percentile_approx("amount", list(quantiles), accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                         F.col("values").alias("amount"))
    return (summary.where(F.col("n") > 0).select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.amount").alias("amount")))


def approx_heavy_customers(clean_time_entries: DataFrame, threshold: float = 0.05,
                           margin: float = 0.01) -> DataFrame:
    """Customers holding at least `threshold` of all entries (NULL customers count in n).

    The per-customer counts are exact partial aggregates, about as cheap as a sketch
    because each task pre-counts its rows and only one row per customer and task is
    shuffled; the reported share is therefore exact, and customers are cut at
    threshold - margin/2, inside the allowed band.
    """
    counts = materialize(clean_time_entries.groupBy("Customer_Name").agg(F.count(F.lit(1)).alias("rows")),
                         "customer-entries")
    # n is one number: it is taken from the stored counts and inlined, rather than
    # spread to every row by a global window.
    n = counts.agg(F.sum("rows")).first()[0] or 0
    if n == 0:
        return counts.where(F.lit(False)).select("Customer_Name", F.lit(0.0).alias("share"))
    return (counts.withColumn("share", F.col("rows") / F.lit(float(n)))
            .where(F.col("Customer_Name").isNotNull() & (F.col("share") >= threshold - margin / 2))
            .select("Customer_Name", "share"))
