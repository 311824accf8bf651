"""Merging a cleaned export batch into a cleaned table without duplicating rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.operators.cleaning import PARSE_AMOUNT_SQL_EXPR


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    """Join condition equal on every column, NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def merge_new_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """`stored` as it is, plus each batch row not already in it (all columns, NULL = NULL).

    The anti-join uses null-safe equality on every column, which Spark plans as an
    equi-join on all columns (hash or sort-merge), never a nested loop.
    """
    columns = stored.columns
    fresh = batch.select(*columns).alias("b")
    known = stored.select(*columns).distinct().alias("s")
    new_rows = fresh.join(known, null_safe_match(fresh, known, columns), "left_anti")
    return stored.unionByName(new_rows.select(*[F.col(f"b.{c}").alias(c) for c in columns]))


MERGE_INVOICE_UPDATES_SQL = f"""
WITH ci AS (SELECT Customer_Name, Invoice_Number, {PARSE_AMOUNT_SQL_EXPR} AS Amount, Date
            FROM (SELECT DISTINCT * FROM invoices)),
cu AS (SELECT Customer_Name, Invoice_Number, {PARSE_AMOUNT_SQL_EXPR} AS Amount, Date
       FROM (SELECT DISTINCT * FROM invoice_updates))
SELECT * FROM ci
UNION ALL
SELECT * FROM cu WHERE NOT EXISTS (
  SELECT 1 FROM ci WHERE ci.Customer_Name IS NOT DISTINCT FROM cu.Customer_Name
    AND ci.Invoice_Number IS NOT DISTINCT FROM cu.Invoice_Number
    AND ci.Amount IS NOT DISTINCT FROM cu.Amount AND ci.Date IS NOT DISTINCT FROM cu.Date)
"""
