"""Billing and hours analytics over the cleaned exports.

Windows are only ever applied after a grouped aggregate, so a window partition
holds one customer's days or projects, never its raw rows. Top-k per group uses
row_number with a rank filter, which Spark turns into a WindowGroupLimit that keeps
only k rows per group on each side of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.functions.money import money_sum
from opsgraph.operators.cleaning import CLEANED_VIEWS_SQL, PARSE_AMOUNT_SQL_EXPR

YEARS = (2020, 2021, 2022, 2023, 2024)


def _dated(clean_invoices: DataFrame) -> DataFrame:
    return clean_invoices.where(F.col("Customer_Name").isNotNull() & F.col("Date").isNotNull())


def invoice_aging(clean_invoices: DataFrame, reference: str = "2024-12-31") -> DataFrame:
    """Days from each customer's latest invoice to `reference`, with its open credit notes.

    Credit notes are rows with a negative amount. Later and undated invoices are left out.
    """
    credit = F.when(F.col("Amount") < 0, F.col("Amount"))
    return (clean_invoices.where(F.col("Customer_Name").isNotNull() & (F.col("Date") <= F.lit(reference).cast("date")))
            .groupBy("Customer_Name")
            .agg(F.max("Date").alias("latest_invoice"), F.count(credit).alias("credit_notes"),
                 F.sum(credit).cast("double").alias("Credit_Amount"))
            .select("Customer_Name", "latest_invoice",
                    F.date_diff(F.lit(reference).cast("date"), "latest_invoice").alias("days_since_latest"),
                    "credit_notes", "Credit_Amount"))


def project_cost_rate(project_hours: DataFrame, billing: DataFrame) -> DataFrame:
    """Billing per hour of each project, each customer's billing divided over its hours.

    `project_hours` has Total_Hours per Project_Name and Customer_Name, `billing` Total_Amount
    per Customer_Name. Customers without billing, or whose hours add up to 0, divide nothing.
    """
    pairs = (project_hours.where("Customer_Name IS NOT NULL AND Total_Hours IS NOT NULL")
             .select("Project_Name", "Customer_Name", F.round("Total_Hours", 6).alias("Total_Hours")))
    rates = (pairs.groupBy("Customer_Name").agg(F.round(F.sum("Total_Hours"), 6).alias("hours"))
             .where("hours != 0").join(billing.where("Total_Amount IS NOT NULL"), "Customer_Name")
             .select("Customer_Name", "hours", "Total_Amount"))
    return (pairs.join(rates, "Customer_Name").groupBy("Project_Name")
            .agg(F.count(F.lit(1)).alias("customers"), F.round(F.sum("Total_Hours"), 6).alias("Total_Hours"),
                 F.sum(F.col("Total_Amount") * F.col("Total_Hours") / F.col("hours")).alias("Allocated_Amount"))
            .withColumn("Billing_Per_Hour", F.try_divide("Allocated_Amount", "Total_Hours")))


def unbilled_work(timesheets: DataFrame, clean_terms: DataFrame) -> DataFrame:
    """Dated work of each customer by the invoice day that followed it; invoice_date is NULL for unbilled work.

    Both tables are summed by customer and day before they meet, so the window that looks for the next
    invoice day holds one row a day, however many entries a customer has. Entries and invoices without
    a customer or a date are left out.
    """
    work = (timesheets.where("Customer_Name IS NOT NULL AND Entry_Date IS NOT NULL")
            .groupBy("Customer_Name", F.col("Entry_Date").alias("day")).agg(F.count(F.lit(1)).alias("entries"), F.sum("Hours").alias("hours")))
    billed = _dated(clean_terms).groupBy("Customer_Name", F.col("Date").alias("day")).agg(
        F.sum("Amount").alias("amount"), F.lit(True).alias("invoiced"))
    later = Window.partitionBy("Customer_Name").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    days = work.join(billed, ["Customer_Name", "day"], "full_outer").withColumn(
        "invoice_date", F.min(F.when(F.col("invoiced"), F.col("day"))).over(later))
    return (days.groupBy("Customer_Name", "invoice_date")
            .agg(F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"), F.min(F.when(F.col("entries") > 0, F.col("day"))).alias("first_entry"),
                 F.round(F.sum("hours"), 6).alias("Total_Hours"), money_sum("amount").alias("Total_Amount"))
            .withColumn("Billing_Per_Hour", F.try_divide("Total_Amount", F.nullif("Total_Hours", F.lit(0.0)))))


def monthly_billing(clean_invoices: DataFrame) -> DataFrame:
    return (_dated(clean_invoices)
            .groupBy("Customer_Name", F.trunc("Date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("invoices"), money_sum("Amount").alias("Total_Amount")))


def billing_rollup(clean_invoices: DataFrame) -> DataFrame:
    """Year x customer totals with per-year subtotals (level 1) and a grand total (level 2).

    Rows are first reduced to one per (year, customer); the rollup's Expand then
    multiplies only those partial results, not the invoices.
    """
    per_customer = (_dated(clean_invoices)
                    .groupBy(F.year("Date").alias("year"), "Customer_Name")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount")))
    return (per_customer.rollup("year", "Customer_Name")
            .agg((F.grouping("year") + F.grouping("Customer_Name")).cast("int").alias("level"),
                 F.sum("n").alias("invoices"), F.sum("amount").cast("double").alias("Total_Amount"))
            .select("level", F.col("year").cast("int").alias("year"), "Customer_Name",
                    "invoices", "Total_Amount"))


def billing_by_year_pivot(clean_invoices: DataFrame, years=YEARS) -> DataFrame:
    """One row per named customer, one billing column per year (NULL where no amount)."""
    named = clean_invoices.where(F.col("Customer_Name").isNotNull())
    pivoted = (named.withColumn("year", F.year("Date"))
               .groupBy("Customer_Name").pivot("year", list(years)).agg(F.sum("Amount")))
    return pivoted.select("Customer_Name",
                          *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def running_billing(clean_invoices: DataFrame) -> DataFrame:
    daily = (_dated(clean_invoices).groupBy("Customer_Name", "Date")
             .agg(F.coalesce(F.sum("Amount"), F.lit(0).cast("decimal(18,2)")).alias("day")))
    upto = (Window.partitionBy("Customer_Name").orderBy("Date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("Customer_Name", "Date", F.col("day").cast("double").alias("day_amount"),
                        F.sum("day").over(upto).cast("double").alias("running_amount"))


def invoice_intervals(clean_invoices: DataFrame) -> DataFrame:
    daily = _dated(clean_invoices).groupBy("Customer_Name", "Date").agg(
        F.count(F.lit(1)).alias("invoices"))
    order = Window.partitionBy("Customer_Name").orderBy("Date")
    return daily.select("Customer_Name", "Date", "invoices",
                        F.datediff("Date", F.lag("Date").over(order)).cast("int")
                        .alias("days_since_previous"))


def hours_by_project(clean_time_entries: DataFrame) -> DataFrame:
    return (clean_time_entries.where(F.col("Project_Name").isNotNull())
            .groupBy("Project_Name", "Customer_Name")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("Employee_Name").alias("employees"),
                 F.sum("Hours").alias("Total_Hours")))


def hours_by_employee(clean_time_entries: DataFrame) -> DataFrame:
    return (clean_time_entries.where(F.col("Employee_Name").isNotNull())
            .groupBy("Employee_Name")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("Customer_Name").alias("customers"),
                 F.countDistinct("Project_Name").alias("projects"),
                 F.sum("Hours").alias("Total_Hours")))


def top_projects_per_customer(project_totals: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's k projects with most hours (totals compared at six decimals)."""
    order = Window.partitionBy("Customer_Name").orderBy(
        F.round("Total_Hours", 6).desc_nulls_last(), F.col("Project_Name").asc())
    return (project_totals.where(F.col("Customer_Name").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("Customer_Name", F.col("rank").cast("int"), "Project_Name", "Total_Hours"))


def employee_rank_in_customer(clean_time_entries: DataFrame) -> DataFrame:
    totals = (clean_time_entries
              .where(F.col("Customer_Name").isNotNull() & F.col("Employee_Name").isNotNull())
              .groupBy("Customer_Name", "Employee_Name").agg(F.sum("Hours").alias("Total_Hours")))
    order = Window.partitionBy("Customer_Name").orderBy(F.round("Total_Hours", 6).desc_nulls_last())
    whole = Window.partitionBy("Customer_Name")
    return totals.select(
        "Customer_Name", "Employee_Name", "Total_Hours",
        F.dense_rank().over(order).cast("int").alias("hours_rank"),
        F.try_divide(F.col("Total_Hours"),
                     F.nullif(F.sum("Total_Hours").over(whole), F.lit(0.0))).alias("share"))


def employee_utilization(clean_time_entries: DataFrame) -> DataFrame:
    """Each employee's hours per customer and their share of the employee's total hours.

    Entries without a customer form a row of their own. Missing hours are skipped; the share
    is NULL where there are no hours or they add up to 0.
    """
    pairs = (clean_time_entries.where(F.col("Employee_Name").isNotNull())
             .groupBy("Employee_Name", "Customer_Name").agg(F.sum("Hours").alias("hours")))
    totals = pairs.groupBy("Employee_Name").agg(F.round(F.sum("hours"), 6).alias("Employee_Hours"),
                                                F.count("Customer_Name").alias("customers"))
    return (pairs.join(totals, "Employee_Name").withColumn("Total_Hours", F.round("hours", 6))
            .select("Employee_Name", "Customer_Name", "Total_Hours", "Employee_Hours",
                    F.try_divide("Total_Hours", "Employee_Hours").alias("share"), "customers"))


def customer_activity(clean_projects: DataFrame, clean_invoices: DataFrame,
                      clean_expenses: DataFrame, clean_time_entries: DataFrame) -> DataFrame:
    """One profile row per named customer across the four exports.

    Each export is aggregated per customer on its own, then the four small results
    are stacked and merged by one more grouping, instead of chaining full outer joins.
    """
    zero = F.lit(0).cast("bigint")
    no_money = F.lit(None).cast("decimal(28,2)")
    no_hours = F.lit(None).cast("double")

    def named(df):
        return df.where(F.col("Customer_Name").isNotNull())

    def part(df, **cols):
        base = {"projects": zero, "invoice_rows": zero, "amount": no_money,
                "expense_rows": zero, "expenses": no_money, "time_rows": zero, "hours": no_hours}
        base.update(cols)
        return df.select("Customer_Name", *[c.alias(n) for n, c in base.items()])

    projects = part(named(clean_projects).groupBy("Customer_Name")
                    .agg(F.countDistinct("Project_Name").alias("p")), projects=F.col("p"))
    invoices = part(named(clean_invoices).groupBy("Customer_Name")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("a")),
                    invoice_rows=F.col("n"), amount=F.col("a").cast("decimal(28,2)"))
    expenses = part(named(clean_expenses).groupBy("Customer_Name")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("a")),
                    expense_rows=F.col("n"), expenses=F.col("a").cast("decimal(28,2)"))
    hours = part(named(clean_time_entries).groupBy("Customer_Name")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("Hours").alias("h")),
                 time_rows=F.col("n"), hours=F.col("h"))
    stacked = projects.unionByName(invoices).unionByName(expenses).unionByName(hours)
    return (stacked.groupBy("Customer_Name").agg(
        F.sum("projects").alias("projects"), F.sum("invoice_rows").alias("invoice_rows"),
        F.sum("amount").cast("double").alias("Total_Amount"),
        F.sum("expense_rows").alias("expense_rows"),
        F.sum("expenses").cast("double").alias("Total_Expenses"),
        F.sum("time_rows").alias("time_rows"), F.sum("hours").alias("Total_Hours")))


def hours_and_billing_by_period(clean_timesheets: DataFrame, clean_terms: DataFrame) -> DataFrame:
    """Hours, billing and amounts falling due per customer, by calendar month and by week.

    Weeks begin on Monday. Each date counts for its own measure, so an invoice is billed in one
    period and due in another. Rows without a customer are left out, as is a measure without a date.
    """
    none = lambda kind: F.lit(None).cast(kind)
    booked = clean_timesheets.select("Customer_Name", F.col("Entry_Date").alias("day"), "Hours",
                                     none("decimal(18,2)").alias("billed"), none("decimal(18,2)").alias("due"))
    dated = F.explode(F.array(
        F.struct(F.col("Date").alias("day"), F.col("Amount").alias("billed"), none("decimal(18,2)").alias("due")),
        F.struct(F.col("Due_Date").alias("day"), none("decimal(18,2)").alias("billed"), F.col("Amount").alias("due"))))
    invoiced = clean_terms.select("Customer_Name", dated.alias("d")).select(
        "Customer_Name", "d.day", none("double").alias("Hours"), "d.billed", "d.due")
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start"))
                                  for p in ("month", "week"))))
    return (booked.unionByName(invoiced).where("Customer_Name IS NOT NULL AND day IS NOT NULL")
            .withColumn("p", periods).groupBy("Customer_Name", "p.period", "p.period_start")
            .agg(F.round(F.sum("Hours"), 6).alias("Total_Hours"), money_sum("billed").alias("Total_Amount"),
                 money_sum("due").alias("Due_Amount"))
            .withColumn("Billing_Per_Hour", F.try_divide("Total_Amount", F.nullif("Total_Hours", F.lit(0.0)))))


# DuckDB statements for cross-checking, over the views of CLEANED_VIEWS_SQL.
MONTHLY_BILLING_SQL = CLEANED_VIEWS_SQL + """
SELECT Customer_Name, CAST(date_trunc('month', Date) AS DATE) AS month, COUNT(*) AS invoices,
       CAST(SUM(Amount) AS DOUBLE) AS Total_Amount
FROM ci WHERE Customer_Name IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2
"""
BILLING_ROLLUP_SQL = CLEANED_VIEWS_SQL + """,
d AS (SELECT year(Date) AS year, Customer_Name, Amount FROM ci
      WHERE Customer_Name IS NOT NULL AND Date IS NOT NULL)
SELECT 0 AS level, year, Customer_Name, COUNT(*) AS invoices, CAST(SUM(Amount) AS DOUBLE) AS Total_Amount
FROM d GROUP BY year, Customer_Name
UNION ALL
SELECT 1, year, NULL, COUNT(*), CAST(SUM(Amount) AS DOUBLE) FROM d GROUP BY year
UNION ALL
SELECT 2, NULL, NULL, COUNT(*), CAST(SUM(Amount) AS DOUBLE) FROM d HAVING COUNT(*) > 0
"""
BILLING_BY_YEAR_PIVOT_SQL = CLEANED_VIEWS_SQL + """
SELECT Customer_Name,
       CAST(SUM(CASE WHEN year(Date) = 2020 THEN Amount END) AS DOUBLE) AS y2020,
       CAST(SUM(CASE WHEN year(Date) = 2021 THEN Amount END) AS DOUBLE) AS y2021,
       CAST(SUM(CASE WHEN year(Date) = 2022 THEN Amount END) AS DOUBLE) AS y2022,
       CAST(SUM(CASE WHEN year(Date) = 2023 THEN Amount END) AS DOUBLE) AS y2023,
       CAST(SUM(CASE WHEN year(Date) = 2024 THEN Amount END) AS DOUBLE) AS y2024
FROM ci WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name
"""
RUNNING_BILLING_SQL = CLEANED_VIEWS_SQL + """,
daily AS (SELECT Customer_Name, Date, COALESCE(SUM(Amount), 0) AS day FROM ci
          WHERE Customer_Name IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2)
SELECT Customer_Name, Date, CAST(day AS DOUBLE) AS day_amount,
       CAST(SUM(day) OVER (PARTITION BY Customer_Name ORDER BY Date) AS DOUBLE) AS running_amount
FROM daily
"""
INVOICE_INTERVALS_SQL = CLEANED_VIEWS_SQL + """,
daily AS (SELECT Customer_Name, Date, COUNT(*) AS invoices FROM ci
          WHERE Customer_Name IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2)
SELECT Customer_Name, Date, invoices,
       CAST(Date - lag(Date) OVER (PARTITION BY Customer_Name ORDER BY Date) AS INTEGER)
         AS days_since_previous
FROM daily
"""
HOURS_BY_PROJECT_SQL = CLEANED_VIEWS_SQL + """
SELECT Project_Name, Customer_Name, COUNT(*) AS entries, COUNT(DISTINCT Employee_Name) AS employees,
       SUM(Hours) AS Total_Hours
FROM ct WHERE Project_Name IS NOT NULL GROUP BY 1, 2
"""
HOURS_BY_EMPLOYEE_SQL = CLEANED_VIEWS_SQL + """
SELECT Employee_Name, COUNT(*) AS entries, COUNT(DISTINCT Customer_Name) AS customers,
       COUNT(DISTINCT Project_Name) AS projects, SUM(Hours) AS Total_Hours
FROM ct WHERE Employee_Name IS NOT NULL GROUP BY 1
"""
TOP_PROJECTS_PER_CUSTOMER_SQL = CLEANED_VIEWS_SQL + """,
hp AS (SELECT Project_Name, Customer_Name, SUM(Hours) AS Total_Hours FROM ct
       WHERE Project_Name IS NOT NULL AND Customer_Name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT Customer_Name, CAST(row_number() OVER (PARTITION BY Customer_Name
             ORDER BY round(Total_Hours, 6) DESC NULLS LAST, Project_Name ASC) AS INTEGER) AS rank,
             Project_Name, Total_Hours FROM hp)
SELECT * FROM r WHERE rank <= 3
"""
EMPLOYEE_RANK_IN_CUSTOMER_SQL = CLEANED_VIEWS_SQL + """,
e AS (SELECT Customer_Name, Employee_Name, SUM(Hours) AS Total_Hours FROM ct
      WHERE Customer_Name IS NOT NULL AND Employee_Name IS NOT NULL GROUP BY 1, 2)
SELECT Customer_Name, Employee_Name, Total_Hours,
       CAST(dense_rank() OVER (PARTITION BY Customer_Name ORDER BY round(Total_Hours, 6) DESC NULLS LAST)
            AS INTEGER) AS hours_rank,
       Total_Hours / NULLIF(SUM(Total_Hours) OVER (PARTITION BY Customer_Name), 0.0) AS share
FROM e
"""
CUSTOMER_ACTIVITY_SQL = CLEANED_VIEWS_SQL + """,
names AS (SELECT Customer_Name FROM cp UNION SELECT Customer_Name FROM ci
          UNION SELECT Customer_Name FROM ce UNION SELECT Customer_Name FROM ct),
p AS (SELECT Customer_Name, COUNT(DISTINCT Project_Name) AS projects FROM cp GROUP BY 1),
i AS (SELECT Customer_Name, COUNT(*) AS n, SUM(Amount) AS a FROM ci GROUP BY 1),
x AS (SELECT Customer_Name, COUNT(*) AS n, SUM(Amount) AS a FROM ce GROUP BY 1),
t AS (SELECT Customer_Name, COUNT(*) AS n, SUM(Hours) AS h FROM ct GROUP BY 1)
SELECT names.Customer_Name, COALESCE(p.projects, 0) AS projects, COALESCE(i.n, 0) AS invoice_rows,
       CAST(i.a AS DOUBLE) AS Total_Amount, COALESCE(x.n, 0) AS expense_rows,
       CAST(x.a AS DOUBLE) AS Total_Expenses, COALESCE(t.n, 0) AS time_rows, t.h AS Total_Hours
FROM names LEFT JOIN p USING (Customer_Name) LEFT JOIN i USING (Customer_Name)
LEFT JOIN x USING (Customer_Name) LEFT JOIN t USING (Customer_Name)
WHERE names.Customer_Name IS NOT NULL
"""
EMPLOYEE_UTILIZATION_SQL = CLEANED_VIEWS_SQL + """,
pairs AS (SELECT Employee_Name, Customer_Name, SUM(Hours) AS h FROM ct WHERE Employee_Name IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT Employee_Name, round(SUM(Hours), 6) AS h, COUNT(DISTINCT Customer_Name) AS customers
           FROM ct WHERE Employee_Name IS NOT NULL GROUP BY 1)
SELECT p.Employee_Name, p.Customer_Name, round(p.h, 6) AS Total_Hours, t.h AS Employee_Hours,
       round(p.h, 6) / NULLIF(t.h, 0.0) AS share, t.customers
FROM pairs p JOIN totals t ON p.Employee_Name = t.Employee_Name
"""
HOURS_AND_BILLING_BY_PERIOD_SQL = f"""
WITH terms AS (SELECT Customer_Name, {PARSE_AMOUNT_SQL_EXPR} AS Amount, Date, Due_Date
               FROM (SELECT DISTINCT * FROM invoice_terms)),
days AS (
  SELECT Customer_Name, Entry_Date AS day, Hours, NULL AS billed, NULL AS due FROM (SELECT DISTINCT * FROM timesheets)
  UNION ALL SELECT Customer_Name, Date, NULL, Amount, NULL FROM terms
  UNION ALL SELECT Customer_Name, Due_Date, NULL, NULL, Amount FROM terms),
periods AS (
  SELECT *, 'month' AS period, CAST(date_trunc('month', day) AS DATE) AS period_start FROM days
  UNION ALL SELECT *, 'week', CAST(date_trunc('week', day) AS DATE) FROM days),
sums AS (SELECT Customer_Name, period, period_start, round(SUM(Hours), 6) AS hours,
                CAST(SUM(billed) AS DOUBLE) AS billed, CAST(SUM(due) AS DOUBLE) AS due
         FROM periods WHERE Customer_Name IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, billed / NULLIF(hours, 0.0) FROM sums
"""
UNBILLED_WORK_SQL = f"""
WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM timesheets) WHERE Customer_Name IS NOT NULL AND Entry_Date IS NOT NULL),
i AS (SELECT Customer_Name, Date, CAST(SUM({PARSE_AMOUNT_SQL_EXPR}) AS DOUBLE) AS amount
      FROM (SELECT DISTINCT * FROM invoice_terms) WHERE Customer_Name IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT t.Customer_Name, i.Date, t.Entry_Date, t.Hours
      FROM t ASOF LEFT JOIN i ON t.Customer_Name = i.Customer_Name AND t.Entry_Date <= i.Date),
s AS (SELECT Customer_Name, Date, COUNT(*) AS n, MIN(Entry_Date) AS first_entry, round(SUM(Hours), 6) AS h FROM a GROUP BY 1, 2)
SELECT COALESCE(s.Customer_Name, i.Customer_Name), COALESCE(s.Date, i.Date), COALESCE(n, 0), first_entry, h, amount, amount / NULLIF(h, 0.0)
FROM s FULL OUTER JOIN i ON s.Customer_Name = i.Customer_Name AND s.Date = i.Date
"""
