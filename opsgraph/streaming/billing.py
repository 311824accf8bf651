"""Streaming billing and hours: running totals, weekly billing, and late-row handling.

Exact repeats are removed across the whole stream with dropDuplicates over every
column; its state is kept in the state store (RocksDB in the recommended session),
partitioned by row hash across the shuffle partitions, so it scales with the cluster
rather than with one executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.functions.money import parse_amount


def billing_totals(invoice_stream: DataFrame) -> DataFrame:
    """Running billing per customer (NULL names one group), repeats counted once."""
    return (invoice_stream.dropDuplicates()
            .withColumn("Amount", parse_amount("Amount"))
            .groupBy("Customer_Name")
            .agg(F.sum("Amount").cast("double").alias("Total_Amount")))


def hours_totals(time_stream: DataFrame) -> DataFrame:
    """Running hours per customer over distinct streamed entries."""
    return (time_stream.dropDuplicates()
            .groupBy("Customer_Name")
            .agg(F.sum(F.col("Hours").try_cast("double")).alias("Total_Hours")))


def week_start(date_col: str = "Date"):
    """The Monday on or before the date (dayofweek: 1 is Sunday, 2 Monday, ...),
    computed on dates alone, so the session time zone plays no part."""
    return F.date_sub(F.col(date_col), (F.dayofweek(date_col) + 5) % 7)


def weekly_billing(invoice_stream: DataFrame) -> DataFrame:
    """Billing per customer and calendar week; late rows always count (no watermark)."""
    return (invoice_stream.dropDuplicates()
            .where(F.col("Customer_Name").isNotNull() & F.col("Date").isNotNull())
            .withColumn("Amount", parse_amount("Amount"))
            .groupBy("Customer_Name", week_start().alias("week_start"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("Amount").cast("double").alias("Total_Amount")))


def late_weekly_billing(invoice_stream: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Weekly billing that closes a week once the stream's event time passes its end
    plus `lateness`; invoices arriving for a closed week are dropped.

    Weeks are Monday-aligned event-time windows (epoch day 0 is a Thursday, hence
    the 4-day offset). The watermark bounds both the de-duplication state and the
    window state, so state stays proportional to the open weeks. Append mode emits
    each week once, when it closes. As for any chain of stateful operators, a row
    is judged late against the watermark of the previous micro-batch.
    """
    # Event time is midnight UTC of the invoice date, built from the epoch day so the
    # session time zone cannot move a date into a neighbouring week.
    timed = (invoice_stream.where(F.col("Customer_Name").isNotNull() & F.col("Date").isNotNull())
             .withColumn("event_time", F.timestamp_seconds(F.unix_date("Date").cast("bigint") * 86400))
             .withWatermark("event_time", lateness)
             .dropDuplicates(["Customer_Name", "Invoice_Number", "Amount", "Date", "event_time"])
             .withColumn("Amount", parse_amount("Amount")))
    return (timed.groupBy("Customer_Name", F.window("event_time", "7 days", "7 days", "4 days"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("Amount").cast("double").alias("Total_Amount"))
            .select("Customer_Name",
                    F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86400).cast("int"))
                    .alias("week_start"),
                    "invoices", "Total_Amount"))
