"""What depends on single employees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.functions.money import money_sum
from opsgraph.operators.cleaning import CLEANED_VIEWS_SQL
from opsgraph.operators.quality import normal_name


def _sole(pairs: DataFrame, of: str) -> DataFrame:
    """`pairs` of (employee, `of`, hours), with whether the employee is the only one."""
    alone = pairs.groupBy(of).agg(F.count(F.lit(1)).alias("n")).where("n = 1").select(of, F.lit(True).alias("sole"))
    return pairs.join(alone, of, "left")


def employee_departure_impact(clean_projects: DataFrame, clean_invoices: DataFrame, clean_time_entries: DataFrame) -> DataFrame:
    """Projects and customers that nobody but one employee has worked for, with their hours and billing.

    Names that differ only in case or outer spaces are one. Entries are summed to one row for each
    employee and project or customer before anything is joined.
    """
    entries = clean_time_entries.where("Employee_Name IS NOT NULL").select(
        normal_name("Employee_Name").alias("employee"), normal_name("Project_Name").alias("project"),
        normal_name("Customer_Name").alias("customer"), "Hours")
    listed = clean_projects.select(normal_name("Project_Name").alias("project")).where("project IS NOT NULL").distinct()
    worked = entries.groupBy("employee", "project").agg(F.sum("Hours").alias("hours")).join(listed, "project", "left_semi")
    served = entries.where("customer IS NOT NULL").select("employee", "customer").distinct()
    billed = clean_invoices.groupBy(normal_name("Customer_Name").alias("customer")).agg(F.sum("Amount").alias("amount"))
    on_projects = _sole(worked, "project").groupBy("employee").agg(
        F.count(F.lit(1)).alias("projects"), F.count("sole").alias("sole_projects"),
        F.round(F.sum(F.when(F.col("sole"), F.col("hours"))), 6).alias("Sole_Hours"))
    for_customers = _sole(served, "customer").join(billed, "customer", "left").groupBy("employee").agg(
        F.count(F.lit(1)).alias("customers"), F.count("sole").alias("sole_customers"),
        money_sum(F.when(F.col("sole"), F.col("amount"))).alias("Sole_Billing"))
    none = {"projects": 0, "sole_projects": 0, "customers": 0, "sole_customers": 0}
    return (entries.select("employee").distinct().join(on_projects, "employee", "left").join(for_customers, "employee", "left")
            .fillna(none).select("employee", "projects", "sole_projects", "Sole_Hours", "customers", "sole_customers", "Sole_Billing"))


_NORMAL = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))".format
EMPLOYEE_DEPARTURE_IMPACT_SQL = CLEANED_VIEWS_SQL + f""",
e AS (SELECT {_NORMAL('Employee_Name')} AS employee, {_NORMAL('Project_Name')} AS project, {_NORMAL('Customer_Name')} AS customer, Hours
      FROM ct WHERE Employee_Name IS NOT NULL),
ep AS (SELECT employee, project, SUM(Hours) AS h, COUNT(*) OVER (PARTITION BY project) = 1 AS sole
       FROM e WHERE project IN (SELECT {_NORMAL('Project_Name')} FROM cp WHERE Project_Name IS NOT NULL) GROUP BY 1, 2),
ec AS (SELECT employee, customer, COUNT(*) OVER (PARTITION BY customer) = 1 AS sole FROM e WHERE customer IS NOT NULL GROUP BY 1, 2),
b AS (SELECT {_NORMAL('Customer_Name')} AS customer, SUM(Amount) AS a FROM ci GROUP BY 1),
p AS (SELECT employee, COUNT(*) AS n, COUNT(*) FILTER (sole) AS s, round(SUM(h) FILTER (sole), 6) AS h FROM ep GROUP BY 1),
c AS (SELECT employee, COUNT(*) AS n, COUNT(*) FILTER (sole) AS s, CAST(SUM(a) FILTER (sole) AS DOUBLE) AS a
      FROM ec LEFT JOIN b ON b.customer = ec.customer GROUP BY 1)
SELECT x.employee, COALESCE(p.n, 0), COALESCE(p.s, 0), p.h, COALESCE(c.n, 0), COALESCE(c.s, 0), c.a
FROM (SELECT DISTINCT employee FROM e) x LEFT JOIN p ON p.employee = x.employee LEFT JOIN c ON c.employee = x.employee
"""
