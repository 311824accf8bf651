"""Compare a Spark result with a DuckDB statement over the same Parquet exports."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("projects", "invoices", "expenses", "time_entries", "project_updates", "invoice_updates",
          "time_entry_updates", "timesheets", "invoice_terms", "companies", "company_links")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, float(f"{value:.9g}"))
    if isinstance(value, (datetime.date, datetime.datetime)):
        return (3, value.isoformat())
    if isinstance(value, bool):
        return (4, int(value))
    if isinstance(value, int):
        return (2, float(f"{float(value):.9g}"))
    return (5, str(value))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def compare(spark_rows, duck_rows) -> str | None:
    """None if equal as multisets (floats within tolerance), else a short description."""
    left, right = normalise(spark_rows), normalise(duck_rows)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        if len(x) != len(y) or not all(close(a, b) for a, b in zip(x, y)):
            return f"row {i} differs: spark {x} vs duckdb {y}"
    return None
