"""The operations reports: billing and hours per customer, ROI, top customers and
the hours-per-project report.

Each aggregate is grouped before any join, so joins are one-to-one on customer and
sums are never inflated; Spark plans them as partial + final hash aggregates, so a
customer holding a large share of the rows is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.functions.money import money_sum
from opsgraph.operators.cleaning import CLEANED_VIEWS_SQL


def billing_by_customer(clean_invoices: DataFrame) -> DataFrame:
    """Total parsed amount per customer (exact in cents, as double); NULL names are a group."""
    return (clean_invoices.groupBy("Customer_Name")
            .agg(money_sum("Amount").alias("Total_Amount")))


def hours_by_customer(clean_time_entries: DataFrame) -> DataFrame:
    """Total hours per customer over all cleaned entries, known project or not."""
    return (clean_time_entries.select("Customer_Name", F.col("Hours").try_cast("double").alias("Hours"))
            .groupBy("Customer_Name").agg(F.sum("Hours").alias("Total_Hours")))


def expenses_by_customer(clean_expenses: DataFrame) -> DataFrame:
    return (clean_expenses.groupBy("Customer_Name")
            .agg(F.count(F.lit(1)).alias("expense_rows"),
                 money_sum("Amount").alias("Total_Expenses")))


def customer_totals(billing: DataFrame, hours: DataFrame) -> DataFrame:
    """Customers present in both sides; the NULL-name groups never match (plain equi-join)."""
    return (billing.join(hours, "Customer_Name", "inner")
            .select("Customer_Name", "Total_Amount", "Total_Hours"))


def roi_by_customer(totals: DataFrame) -> DataFrame:
    """Billing per hour; NULL for zero or NULL hours instead of a division error."""
    return totals.withColumn("ROI", F.try_divide(F.col("Total_Amount"),
                                                 F.nullif(F.col("Total_Hours"), F.lit(0.0))))


def top_k(df: DataFrame, metric: str, k: int = 1, name: str = "Customer_Name") -> DataFrame:
    """The k rows with the largest `metric`, NULL last, ties by least name (NULL name last).

    orderBy + limit plans as TakeOrderedAndProject: each partition keeps its own k
    best rows and only those reach the final merge, so no full sort or single-task
    window is needed.
    """
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(name).asc_nulls_last()).limit(k)


def top_billed_customer(billing: DataFrame, k: int = 1) -> DataFrame:
    return top_k(billing, "Total_Amount", k).select("Customer_Name", "Total_Amount")


def top_billed_customers_k(billing: DataFrame, k: int = 10) -> DataFrame:
    """Ranked top k; the rank is assigned after the top-k cut, on at most k rows."""
    best = top_billed_customer(billing, k)
    order = Window.orderBy(F.col("Total_Amount").desc_nulls_last(),
                           F.col("Customer_Name").asc_nulls_last())
    return best.select(F.row_number().over(order).alias("rank"), "Customer_Name", "Total_Amount")


def top_roi_customer(roi: DataFrame, k: int = 1) -> DataFrame:
    return top_k(roi, "ROI", k).select("Customer_Name", "Total_Amount", "Total_Hours", "ROI")


def project_hours(clean_projects: DataFrame, clean_time_entries: DataFrame) -> DataFrame:
    """Each time entry matched to its project rows on project and customer; nothing summed.

    An inner equi-join: NULL keys match nothing and a project listed at two
    locations doubles its entries. Adaptive execution splits the partition of a project
    that holds a large share of the entries.
    """
    keys = ["Project_Name", "Customer_Name"]
    joined = clean_projects.join(clean_time_entries, keys, "inner")
    return joined.select("Project_Name", "Customer_Name", "lat", "lon", "Employee_Name", "Hours")


def drop_location(report: DataFrame) -> DataFrame:
    """The report without lat and lon; no second dedup."""
    return report.drop("lat", "lon")


def margin_by_customer(billing: DataFrame, expenses: DataFrame) -> DataFrame:
    """Billing minus expenses for every named customer on either side (NULL counted as 0)."""
    left = billing.where(F.col("Customer_Name").isNotNull())
    right = expenses.where(F.col("Customer_Name").isNotNull()).select("Customer_Name", "Total_Expenses")
    return (left.join(right, "Customer_Name", "full_outer")
            .select("Customer_Name", "Total_Amount", "Total_Expenses",
                    (F.coalesce("Total_Amount", F.lit(0.0)) - F.coalesce("Total_Expenses", F.lit(0.0)))
                    .alias("Margin")))


# DuckDB statements over the raw exports, one per report, for cross-checking.
BILLING_BY_CUSTOMER_SQL = CLEANED_VIEWS_SQL + "SELECT * FROM billing"
HOURS_BY_CUSTOMER_SQL = CLEANED_VIEWS_SQL + "SELECT * FROM hours"
CUSTOMER_TOTALS_SQL = CLEANED_VIEWS_SQL + "SELECT Customer_Name, Total_Amount, Total_Hours FROM roi"
ROI_BY_CUSTOMER_SQL = CLEANED_VIEWS_SQL + "SELECT * FROM roi"
TOP_BILLED_CUSTOMER_SQL = CLEANED_VIEWS_SQL + """
SELECT Customer_Name, Total_Amount FROM billing
ORDER BY Total_Amount DESC NULLS LAST, Customer_Name ASC NULLS LAST LIMIT 1
"""
TOP_BILLED_CUSTOMERS_K_SQL = CLEANED_VIEWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Total_Amount DESC NULLS LAST, Customer_Name ASC NULLS LAST)
            AS INTEGER) AS rank, Customer_Name, Total_Amount
FROM billing ORDER BY rank LIMIT 10
"""
TOP_ROI_CUSTOMER_SQL = CLEANED_VIEWS_SQL + """
SELECT * FROM roi ORDER BY ROI DESC NULLS LAST, Customer_Name ASC NULLS LAST LIMIT 1
"""
EXPENSES_BY_CUSTOMER_SQL = CLEANED_VIEWS_SQL + "SELECT * FROM expense_totals"
MARGIN_BY_CUSTOMER_SQL = CLEANED_VIEWS_SQL + """
SELECT COALESCE(b.Customer_Name, e.Customer_Name) AS Customer_Name, b.Total_Amount, e.Total_Expenses,
       COALESCE(b.Total_Amount, 0.0) - COALESCE(e.Total_Expenses, 0.0) AS Margin
FROM (SELECT * FROM billing WHERE Customer_Name IS NOT NULL) b
FULL OUTER JOIN (SELECT * FROM expense_totals WHERE Customer_Name IS NOT NULL) e
  ON b.Customer_Name = e.Customer_Name
"""
PROJECT_HOURS_SQL = CLEANED_VIEWS_SQL + """
SELECT cp.Project_Name, cp.Customer_Name, cp.lat, cp.lon, ct.Employee_Name, ct.Hours
FROM cp JOIN ct ON cp.Project_Name = ct.Project_Name AND cp.Customer_Name = ct.Customer_Name
"""
DROP_LOCATION_SQL = CLEANED_VIEWS_SQL + """
SELECT cp.Project_Name, cp.Customer_Name, ct.Employee_Name, ct.Hours
FROM cp JOIN ct ON cp.Project_Name = ct.Project_Name AND cp.Customer_Name = ct.Customer_Name
"""
