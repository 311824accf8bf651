"""Vertex ids: the label, a colon and the natural key, reproducible anywhere.

Ids are built from the data alone (no generated numbers), so the same input gives
the same ids on any partitioning and in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsgraph.functions.money import plain_amount_text


def named_id(label: str, name: Column | str) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(f"{label}:"), name)


def natural_key(label: str, vertex_id: Column | str) -> Column:
    """The natural key part of a '<label>:<key>' id (the inverse of named_id)."""
    vertex_id = F.col(vertex_id) if isinstance(vertex_id, str) else vertex_id
    return F.substring(vertex_id, len(label) + 2, 1 << 30)


def invoice_id(number: Column | str, date: Column | str, amount: Column | str) -> Column:
    """'Invoice:' + number + '/' + yyyy-MM-dd + '/' + amount with two decimals."""
    number = F.col(number) if isinstance(number, str) else number
    date = F.col(date) if isinstance(date, str) else date
    return F.concat(F.lit("Invoice:"), number.cast("string"), F.lit("/"),
                    F.date_format(date, "yyyy-MM-dd"), F.lit("/"), plain_amount_text(amount))
