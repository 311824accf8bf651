"""One customer per name: resolving the spellings that the exports use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.functions.money import money_sum
from opsgraph.operators.cleaning import CLEANED_VIEWS_SQL
from opsgraph.operators.quality import normal_name


def customer_spellings(tables: list[DataFrame]) -> DataFrame:
    """(spelling, normal, Customer_Name, spellings): every spelling in `tables` with its customer.

    Customer_Name is the spelling with the most rows, the least in byte order among equals.
    """
    names = reduce(DataFrame.unionByName, [t.select("Customer_Name") for t in tables])
    found = (names.where(F.col("Customer_Name").isNotNull()).groupBy(F.col("Customer_Name").alias("spelling"))
             .agg(F.count(F.lit(1)).alias("rows")).withColumn("normal", normal_name("spelling")))
    chosen = found.groupBy("normal").agg(F.min(F.struct(-F.col("rows"), "spelling")).alias("first"),
                                         F.count(F.lit(1)).alias("spellings"))
    return found.join(chosen, "normal").select(
        "spelling", "normal", F.col("first.spelling").alias("Customer_Name"), "spellings")


def unified_customer_report(spellings: DataFrame, clean_invoices: DataFrame, clean_expenses: DataFrame,
                            clean_time_entries: DataFrame) -> DataFrame:
    """Billing, expenses, hours and billing per hour of each customer under one name.

    Every export is summed by spelling before it meets the map from customer_spellings, so the
    joined rows are one for each spelling and export. Customers without amounts keep NULL sums.
    """
    sums = lambda df, value, name: df.groupBy(F.col("Customer_Name").alias("spelling")).agg(F.sum(value).alias(name))
    parts = [sums(clean_invoices, "Amount", "billed"), sums(clean_expenses, "Amount", "spent"),
             sums(clean_time_entries, "Hours", "hours")]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = (spellings.join(stacked, "spelling", "left").groupBy("normal", "Customer_Name", "spellings")
              .agg(money_sum("billed").alias("Total_Amount"), money_sum("spent").alias("Total_Expenses"),
                   F.round(F.sum("hours"), 6).alias("Total_Hours")))
    return totals.withColumn("ROI", F.try_divide("Total_Amount", F.nullif("Total_Hours", F.lit(0.0))))


# ---------------------------------------------------------------- cross-check SQL

UNIFIED_CUSTOMER_REPORT_SQL = CLEANED_VIEWS_SQL + """,
names AS (SELECT Customer_Name AS spelling, COUNT(*) AS n,
                 lower(regexp_replace(Customer_Name, '^\\s+|\\s+$', '', 'g')) AS normal
          FROM (SELECT Customer_Name FROM projects UNION ALL SELECT Customer_Name FROM invoices
                UNION ALL SELECT Customer_Name FROM expenses UNION ALL SELECT Customer_Name FROM time_entries)
          WHERE Customer_Name IS NOT NULL GROUP BY 1),
best AS (SELECT normal, spelling, COUNT(*) OVER (PARTITION BY normal) AS spellings,
                row_number() OVER (PARTITION BY normal ORDER BY n DESC, spelling) AS place FROM names),
b AS (SELECT normal, CAST(SUM(Amount) AS DOUBLE) AS v FROM ci JOIN names ON spelling = Customer_Name GROUP BY 1),
e AS (SELECT normal, CAST(SUM(Amount) AS DOUBLE) AS v FROM ce JOIN names ON spelling = Customer_Name GROUP BY 1),
h AS (SELECT normal, round(SUM(Hours), 6) AS v FROM ct JOIN names ON spelling = Customer_Name GROUP BY 1)
SELECT best.normal, spelling AS Customer_Name, spellings, b.v, e.v, h.v, b.v / NULLIF(h.v, 0.0)
FROM best LEFT JOIN b ON b.normal = best.normal LEFT JOIN e ON e.normal = best.normal
LEFT JOIN h ON h.normal = best.normal WHERE place = 1
"""
