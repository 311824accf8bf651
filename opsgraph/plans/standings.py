"""Customer standings: stored totals that the next exports are added to, and who moved up or down."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsgraph.operators.cleaning import PARSE_AMOUNT_SQL_EXPR, clean_table, dedup_rows
from opsgraph.operators.merge import null_safe_match
from opsgraph.session import materialize

TOTALS = "Customer_Name string, amount decimal(28,2), hours double, billed boolean, worked boolean"


def customer_sums(invoices: DataFrame, time_entries: DataFrame) -> DataFrame:
    """Billing and hours of each named customer over distinct raw rows, and which of the two exports name it."""
    billed = clean_table(invoices, dedup=False).groupBy("Customer_Name").agg(
        F.sum("Amount").cast("decimal(28,2)").alias("amount"), F.lit(True).alias("billed"))
    worked = time_entries.groupBy("Customer_Name").agg(F.sum("Hours").alias("hours"), F.lit(True).alias("worked"))
    return _added([billed, worked])


def _added(parts: list[DataFrame]) -> DataFrame:
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.where("Customer_Name IS NOT NULL").groupBy("Customer_Name").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("hours").alias("hours"),
        F.coalesce(F.bool_or("billed"), F.lit(False)).alias("billed"), F.coalesce(F.bool_or("worked"), F.lit(False)).alias("worked"))


def _new_rows(batch: DataFrame, known: DataFrame) -> DataFrame:
    batch = dedup_rows(batch)
    known = dedup_rows(known.select(*batch.columns))
    return batch.join(known, null_safe_match(batch, known, batch.columns), "left_anti")


def _ranked(totals: DataFrame, value: str, rank: str) -> DataFrame:
    """`totals` plus 1 and the number of rows with a greater `value`; NULL for NULL.

    Rows are dealt to tasks by ranges of the value, so each task ranks its own range and adds the
    sizes of the ranges above.
    """
    dealt = materialize(totals.repartitionByRange(F.desc_nulls_last(value)).withColumn("_part", F.spark_partition_id()), "ranked")
    above = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    place = F.rank().over(Window.partitionBy("_part").orderBy(F.desc_nulls_last(value))) + F.col("_above")
    return dealt.join(sizes, "_part").withColumn(rank, F.when(F.col(value).isNotNull(), place)).drop("_part", "_above")


def standings(sums: DataFrame) -> DataFrame:
    """Billing, hours, billing per hour and both ranks of every customer; the last two need both exports."""
    hours = F.round("hours", 6)
    totals = sums.select("Customer_Name", F.col("amount").cast("double").alias("Total_Amount"), hours.alias("Total_Hours"),
                         F.when(F.col("billed") & F.col("worked"), F.try_divide(F.col("amount").cast("double"), F.nullif(hours, F.lit(0.0)))).alias("ROI"))
    return _ranked(_ranked(totals, "Total_Amount", "Amount_Rank"), "ROI", "ROI_Rank")


def store_totals(invoices: DataFrame, time_entries: DataFrame, path: str) -> None:
    """Store the customers' sums over all exports so far at `path`, replacing earlier ones."""
    customer_sums(dedup_rows(invoices), dedup_rows(time_entries)).write.mode("overwrite").parquet(path)


def refresh_standings(spark: SparkSession, stored: str, known: dict[str, DataFrame], batch: dict[str, DataFrame],
                      refreshed: str) -> DataFrame:
    """Add a batch to the sums stored at `stored`, store the result at `refreshed` and compare the standings.

    `known` and `batch` hold `invoices` and `time_entries`: those that the stored sums count, and the next
    exports. Batch rows that are known already add nothing. The stored sums are only read, so a rerun after a
    stop gives the same result. Columns with Old_ in front are the standings before.
    """
    old = spark.read.schema(TOTALS).parquet(stored)
    fresh = customer_sums(*(_new_rows(batch[name], known[name]) for name in ("invoices", "time_entries")))
    _added([old, fresh]).write.mode("overwrite").parquet(refreshed)
    before = standings(old)
    before = before.withColumnsRenamed({c: f"Old_{c}" for c in before.columns if c != "Customer_Name"})
    order = ["Total_Amount", "Total_Hours", "ROI", "Amount_Rank", "ROI_Rank"]
    return standings(spark.read.schema(TOTALS).parquet(refreshed)).join(before, "Customer_Name", "left").select(
        "Customer_Name", *order, *(f"Old_{c}" for c in order))


def _standings_sql(name: str, invoices: str, time_entries: str) -> str:
    return f"""
b{name} AS (SELECT Customer_Name, CAST(SUM({PARSE_AMOUNT_SQL_EXPR}) AS DOUBLE) AS a FROM ({invoices}) WHERE Customer_Name IS NOT NULL GROUP BY 1),
h{name} AS (SELECT Customer_Name, round(SUM(Hours), 6) AS h FROM ({time_entries}) WHERE Customer_Name IS NOT NULL GROUP BY 1),
t{name} AS (SELECT COALESCE(b.Customer_Name, h.Customer_Name) AS c, a, h, a / NULLIF(h, 0.0) AS r
            FROM b{name} b FULL OUTER JOIN h{name} h ON b.Customer_Name = h.Customer_Name),
s{name} AS (SELECT c, a, h, r, CASE WHEN a IS NOT NULL THEN rank() OVER (ORDER BY a DESC NULLS LAST) END AS ar,
                   CASE WHEN r IS NOT NULL THEN rank() OVER (ORDER BY r DESC NULLS LAST) END AS rr FROM t{name})"""


CUSTOMER_STANDINGS_REFRESH_JOB_SQL = "WITH " + _standings_sql(
    "_new", "SELECT * FROM invoices UNION SELECT * FROM invoice_updates", "SELECT * FROM time_entries UNION SELECT * FROM time_entry_updates") + "," + _standings_sql(
    "_old", "SELECT DISTINCT * FROM invoices", "SELECT DISTINCT * FROM time_entries") + """
SELECT n.*, o.a, o.h, o.r, o.ar, o.rr FROM s_new n LEFT JOIN s_old o ON o.c = n.c
"""
