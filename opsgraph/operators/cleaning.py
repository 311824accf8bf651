"""Cleaning rules for the raw exports.

Order matters and is kept on purpose: exact repeats are removed first, on the raw
values, and only then is money parsed and are coordinates filled. So '$1,000' and
'$1000' both survive, as do a NULL and a 0.0 location, and become equal rows.
Rules are chosen by exact, case-sensitive column name: `Amount`, `lat`, `lon`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgraph.functions.coordinates import filled, is_missing
from opsgraph.functions.money import parse_amount

COORDINATES = ("lat", "lon")
COORDINATE_POLICIES = ("fill", "keep", "drop_missing", "drop_sparse")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL, NaN equals NaN).

    Planned as a partial aggregate before the shuffle, so heavily repeated rows are
    collapsed map-side and never pile up in one reducer.
    """
    return df.dropDuplicates()


def parse_amounts(df: DataFrame, column: str = "Amount", exact: bool = True) -> DataFrame:
    """Replace money text in `column` by its decimal(18,2) value (NULL if unparseable),
    or by an unrounded double with exact=False."""
    return df.withColumn(column, parse_amount(column, exact))


def fill_coordinates(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace NULL or NaN in lat and lon by `value`, each on its own; keep every row.

    The column is cast to double first, so a wholly empty column read as text is
    filled too.
    """
    for name in COORDINATES:
        if name in df.columns:
            df = df.withColumn(name, filled(name, value))
    return df


def backfill_coordinates(projects: DataFrame, next_projects: DataFrame) -> DataFrame:
    """Distinct project rows, a missing location taken from another row of the same project.

    A location is known if lat and lon are both present. Others come from `next_projects`,
    else from `projects`, for the same project and customer, the least (lat, lon) of
    several; location_source says 'own', 'update', 'export', or 'placeholder' where each
    missing coordinate became 0.0. The known locations are reduced to one row per project
    before the join.
    """
    rows = dedup_rows(projects)
    keys = ["Project_Name", "Customer_Name"]
    known = (next_projects.withColumn("place", F.lit(0)).unionByName(projects.withColumn("place", F.lit(1)))
             .where(~is_missing("lat") & ~is_missing("lon") & F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
             .groupBy(*keys).agg(F.min(F.struct("place", "lat", "lon")).alias("found")))
    own = ~is_missing("lat") & ~is_missing("lon")
    found = F.col("found").isNotNull()

    def chosen(name: str) -> F.Column:
        return F.when(own, F.col(name)).when(found, F.col(f"found.{name}")).otherwise(filled(name)).alias(name)

    source = (F.when(own, "own").when(~found, "placeholder").when(F.col("found.place") == 0, "update")
              .otherwise("export"))
    return rows.join(known, keys, "left").select(*keys, chosen("lat"), chosen("lon"), source.alias("location_source"))


def drop_missing_coordinates(df: DataFrame) -> DataFrame:
    """Keep only rows whose lat and lon are both present and not NaN."""
    keep = F.lit(True)
    for name in COORDINATES:
        if name in df.columns:
            keep = keep & ~is_missing(name)
    return df.where(keep)


def drop_sparse_rows(df: DataFrame, min_present: int = 3) -> DataFrame:
    """Keep rows with at least `min_present` values present; NULL and NaN count as missing."""
    present = F.lit(0)
    for field in df.schema.fields:
        missing = F.col(field.name).isNull()
        if field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(field.name)
        present = present + F.when(missing, 0).otherwise(1)
    return df.where(present >= min_present)


def clean_table(df: DataFrame, dedup: bool = True, coordinates: str = "fill",
                exact_money: bool = True) -> DataFrame:
    """Dedup, then parse `Amount` and apply the coordinate policy, by the columns present.

    coordinates: 'fill' (0.0 for missing), 'keep' (leave NULL), 'drop_missing' (drop
    rows lacking a coordinate) or 'drop_sparse' (keep rows with 3 of 4 values).
    exact_money=False parses money as unrounded doubles instead of decimal(18,2).
    """
    if coordinates not in COORDINATE_POLICIES:
        raise ValueError(f"unknown coordinate policy {coordinates!r}")
    if dedup:
        df = dedup_rows(df)
    if "Amount" in df.columns:
        df = parse_amounts(df, exact=exact_money)
    if coordinates == "fill":
        df = fill_coordinates(df)
    elif coordinates == "drop_missing":
        df = drop_missing_coordinates(df)
    elif coordinates == "drop_sparse":
        df = drop_sparse_rows(df)
    return df


def clean_projects(projects: DataFrame) -> DataFrame:
    return clean_table(projects)


def clean_invoices(invoices: DataFrame) -> DataFrame:
    return clean_table(invoices)


def clean_expenses(expenses: DataFrame) -> DataFrame:
    return clean_table(expenses)


def clean_time_entries(time_entries: DataFrame) -> DataFrame:
    return clean_table(time_entries)


def cast_hours(time_entries: DataFrame, column: str = "Hours") -> DataFrame:
    """Coerce hours to double; text that is not a number becomes NULL instead of failing."""
    return time_entries.withColumn(column, F.col(column).try_cast("double"))


CLEAN_PROJECTS_SQL = """
SELECT Project_Name, Customer_Name,
       CASE WHEN lat IS NULL OR isnan(lat) THEN 0.0 ELSE lat END AS lat,
       CASE WHEN lon IS NULL OR isnan(lon) THEN 0.0 ELSE lon END AS lon
FROM (SELECT DISTINCT * FROM projects)
"""

FILL_COORDINATES_SQL = """
SELECT Project_Name, Customer_Name,
       CASE WHEN lat IS NULL OR isnan(lat) THEN 0.0 ELSE lat END AS lat,
       CASE WHEN lon IS NULL OR isnan(lon) THEN 0.0 ELSE lon END AS lon
FROM projects
"""

DROP_MISSING_COORDINATES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM projects)
WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
"""

DROP_SPARSE_PROJECTS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM projects)
WHERE (CASE WHEN Project_Name IS NULL THEN 0 ELSE 1 END)
    + (CASE WHEN Customer_Name IS NULL THEN 0 ELSE 1 END)
    + (CASE WHEN lat IS NULL OR isnan(lat) THEN 0 ELSE 1 END)
    + (CASE WHEN lon IS NULL OR isnan(lon) THEN 0 ELSE 1 END) >= 3
"""

# DuckDB form of parse_amount over a column named Amount.
PARSE_AMOUNT_SQL_EXPR = """CASE WHEN regexp_full_match(
    regexp_replace(regexp_replace(Amount, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g'),
    '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
  THEN TRY_CAST(regexp_replace(regexp_replace(Amount, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g')
                AS DECIMAL(18,2)) END"""

PARSE_AMOUNT_SQL = f"""
SELECT Customer_Name, Invoice_Number, {PARSE_AMOUNT_SQL_EXPR} AS Amount, Date FROM invoices
"""

CLEAN_INVOICES_SQL = f"""
SELECT Customer_Name, Invoice_Number, {PARSE_AMOUNT_SQL_EXPR} AS Amount, Date
FROM (SELECT DISTINCT * FROM invoices)
"""

CLEAN_EXPENSES_SQL = f"""
SELECT Customer_Name, {PARSE_AMOUNT_SQL_EXPR} AS Amount, Date
FROM (SELECT DISTINCT * FROM expenses)
"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM time_entries"
CLEAN_TIME_ENTRIES_SQL = DEDUP_ROWS_SQL
CAST_HOURS_SQL = """
SELECT Employee_Name, Project_Name, Customer_Name, TRY_CAST(Hours AS DOUBLE) AS Hours
FROM (SELECT DISTINCT * FROM time_entries)
"""

# DuckDB views of the cleaned and kept exports, shared by the cross-check statements
# of the other operator modules: ci/ce/cp/ct are the cleaned invoices, expenses,
# projects and time entries; ki/kp/kt the rows the graph keeps.
CLEANED_VIEWS_SQL = f"""
WITH ci AS (SELECT Customer_Name, Invoice_Number, {PARSE_AMOUNT_SQL_EXPR} AS Amount, Date
            FROM (SELECT DISTINCT * FROM invoices)),
ce AS (SELECT Customer_Name, {PARSE_AMOUNT_SQL_EXPR} AS Amount, Date
       FROM (SELECT DISTINCT * FROM expenses)),
cp AS (SELECT Project_Name, Customer_Name,
              CASE WHEN lat IS NULL OR isnan(lat) THEN 0.0 ELSE lat END AS lat,
              CASE WHEN lon IS NULL OR isnan(lon) THEN 0.0 ELSE lon END AS lon
       FROM (SELECT DISTINCT * FROM projects)),
ct AS (SELECT DISTINCT * FROM time_entries),
kp AS (SELECT * FROM cp WHERE Customer_Name IS NOT NULL AND Project_Name IS NOT NULL),
ki AS (SELECT * FROM ci WHERE Customer_Name IS NOT NULL AND Invoice_Number IS NOT NULL
                          AND Date IS NOT NULL AND Amount IS NOT NULL),
kt AS (SELECT * FROM ct WHERE Employee_Name IS NOT NULL AND Customer_Name IS NOT NULL),
billing AS (SELECT Customer_Name, CAST(SUM(Amount) AS DOUBLE) AS Total_Amount
            FROM ci GROUP BY Customer_Name),
hours AS (SELECT Customer_Name, SUM(TRY_CAST(Hours AS DOUBLE)) AS Total_Hours
          FROM ct GROUP BY Customer_Name),
roi AS (SELECT b.Customer_Name, b.Total_Amount, h.Total_Hours,
               b.Total_Amount / NULLIF(h.Total_Hours, 0.0) AS ROI
        FROM billing b JOIN hours h ON b.Customer_Name = h.Customer_Name),
expense_totals AS (SELECT Customer_Name, COUNT(*) AS expense_rows,
                          CAST(SUM(Amount) AS DOUBLE) AS Total_Expenses
                   FROM ce GROUP BY Customer_Name)
"""
BACKFILL_COORDINATES_SQL = """
WITH known AS (
  SELECT Project_Name, Customer_Name, lat, lon, source,
         row_number() OVER (PARTITION BY Project_Name, Customer_Name ORDER BY source DESC, lat, lon) AS n
  FROM (SELECT *, 'update' AS source FROM project_updates UNION ALL SELECT *, 'export' FROM projects)
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
p AS (SELECT *, lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AS own
      FROM (SELECT DISTINCT * FROM projects))
SELECT p.Project_Name, p.Customer_Name,
       CASE WHEN own THEN p.lat WHEN k.n = 1 THEN k.lat WHEN p.lat IS NULL OR isnan(p.lat) THEN 0.0 ELSE p.lat END AS lat,
       CASE WHEN own THEN p.lon WHEN k.n = 1 THEN k.lon WHEN p.lon IS NULL OR isnan(p.lon) THEN 0.0 ELSE p.lon END AS lon,
       CASE WHEN own THEN 'own' ELSE COALESCE(k.source, 'placeholder') END AS location_source
FROM p LEFT JOIN known k ON k.n = 1 AND k.Project_Name = p.Project_Name AND k.Customer_Name = p.Customer_Name
"""
