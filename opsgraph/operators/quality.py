"""Data-quality findings over the raw and cleaned exports.

These explain what the cleaning and the graph's identity rules do to the data:
rows lost to dedup, unknown projects, unparseable money, names that differ only in
case or spaces, shared identities that the graph merges. Each one is a grouped
aggregate or a semi/anti join, so it distributes like the reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.functions.coordinates import is_missing
from opsgraph.functions.money import parse_amount, recover_amount
from opsgraph.operators.cleaning import CLEANED_VIEWS_SQL, PARSE_AMOUNT_SQL_EXPR


MAX_HOURS = 60.0
# Leading or trailing white space by Unicode rules.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def normal_name(name: str) -> F.Column:
    """The lower-cased name without outer white space."""
    return F.lower(F.regexp_replace(name, OUTER_SPACE, ""))


def _present(df: DataFrame, *cols: str) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def customers_without_projects(clean_projects: DataFrame, clean_invoices: DataFrame,
                               clean_time_entries: DataFrame) -> DataFrame:
    counts = (clean_invoices.select("Customer_Name", F.lit(1).alias("i"), F.lit(0).alias("t"))
              .unionByName(clean_time_entries.select("Customer_Name", F.lit(0).alias("i"),
                                                     F.lit(1).alias("t")))
              .where(F.col("Customer_Name").isNotNull())
              .groupBy("Customer_Name")
              .agg(F.sum("i").cast("bigint").alias("invoice_rows"),
                   F.sum("t").cast("bigint").alias("time_rows")))
    owners = clean_projects.select("Customer_Name").where(F.col("Customer_Name").isNotNull()).distinct()
    return counts.join(owners, "Customer_Name", "left_anti")


def time_on_unknown_projects(clean_projects: DataFrame, clean_time_entries: DataFrame) -> DataFrame:
    known = clean_projects.select("Project_Name").where(F.col("Project_Name").isNotNull()).distinct()
    return (clean_time_entries.where(F.col("Project_Name").isNotNull())
            .groupBy("Project_Name")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("Employee_Name").alias("employees"),
                 F.sum("Hours").alias("Total_Hours"))
            .join(known, "Project_Name", "left_anti"))


def projects_without_time(clean_projects: DataFrame, clean_time_entries: DataFrame) -> DataFrame:
    keys = ["Project_Name", "Customer_Name"]
    assignments = _present(clean_projects.select(*keys), *keys).distinct()
    booked = _present(clean_time_entries.select(*keys), *keys).distinct()
    return assignments.join(booked, keys, "left_anti")


def shared_project_names(clean_projects: DataFrame) -> DataFrame:
    return (_present(clean_projects, "Project_Name", "Customer_Name")
            .groupBy("Project_Name").agg(F.countDistinct("Customer_Name").alias("customers"))
            .where(F.col("customers") >= 2))


def conflicting_project_locations(projects: DataFrame) -> DataFrame:
    located = _present(projects, "Project_Name", "Customer_Name", "lat", "lon").where(
        ~F.isnan("lat") & ~F.isnan("lon"))
    return (located.groupBy("Project_Name", "Customer_Name")
            .agg(F.countDistinct("lat", "lon").alias("locations"),
                 F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                 F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"))
            .where(F.col("locations") >= 2))


def repeated_invoice_numbers(clean_invoices: DataFrame) -> DataFrame:
    """(customer, number) used on two or more distinct (date, amount) pairs, NULL equal to NULL."""
    variants = (_present(clean_invoices, "Customer_Name", "Invoice_Number")
                .select("Customer_Name", "Invoice_Number", "Date", "Amount").distinct())
    return (variants.groupBy("Customer_Name", "Invoice_Number")
            .agg(F.count(F.lit(1)).alias("variants"), F.min("Date").alias("first_date"),
                 F.max("Date").alias("last_date"))
            .where(F.col("variants") >= 2))


def amount_parse_rejects(invoices: DataFrame, expenses: DataFrame) -> DataFrame:
    """Raw money text that parses to NULL, per source table, kept unchanged."""
    def rejects(df, source):
        return (df.where(F.col("Amount").isNotNull() & parse_amount("Amount").isNull())
                .select(F.lit(source).alias("source"), "Amount", "Customer_Name"))
    return (rejects(invoices, "invoices").unionByName(rejects(expenses, "expenses"))
            .groupBy("source", "Amount")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("Customer_Name").alias("customers")))


def recover_amounts(invoices: DataFrame, expenses: DataFrame) -> DataFrame:
    """Distinct rows whose money text recover_amount reads otherwise than parse_amount, with both values."""
    def recovered(df: DataFrame, source: str) -> DataFrame:
        number = F.col("Invoice_Number") if "Invoice_Number" in df.columns else F.lit(None)
        return df.distinct().select(
            F.lit(source).alias("source"), "Customer_Name", number.cast("bigint").alias("Invoice_Number"), "Date", "Amount",
            parse_amount("Amount").alias("Parsed"), recover_amount("Amount").alias("Recovered"))
    both = recovered(invoices, "invoices").unionByName(recovered(expenses, "expenses"))
    return both.where(F.col("Recovered").isNotNull() & ~F.col("Recovered").eqNullSafe(F.col("Parsed")))


def misspelt_customers(tables: list[DataFrame]) -> DataFrame:
    """Pairs of normal customer names that one typing error turns into each other.

    An error is a character inserted, left out or replaced, or two neighbours swapped. Each name is
    listed with every form that lacks one of its characters; names one error apart share a form, so an
    equi-join finds them without comparing all pairs. common_name has more rows, or is first in byte order.
    """
    names = reduce(DataFrame.unionByName, [t.select(normal_name("Customer_Name").alias("name")) for t in tables])
    counted = names.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    forms = counted.select("name", "rows", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at")).withColumns({
        "dropped": F.when(F.col("at") > 0, F.expr("substring(name, at, 1)")),  # at 0 stands for the whole name
        "form": F.when(F.col("at") == 0, F.col("name")).otherwise(
            F.expr("concat(substring(name, 1, at - 1), substring(name, at + 1))"))})
    near = (F.expr("a.at = 0 OR b.at = 0 OR a.at = b.at OR (abs(a.at - b.at) = 1 AND a.dropped = b.dropped)"))
    pairs = forms.alias("a").join(forms.alias("b"), F.expr("a.form = b.form AND a.name != b.name")).where(near)
    rarer = F.expr("a.rows < b.rows OR (a.rows = b.rows AND a.name > b.name)")
    return pairs.where(rarer).select(F.col("a.name").alias("rare_name"), F.col("b.name").alias("common_name"),
                                     F.col("a.rows").alias("rare_rows"), F.col("b.rows").alias("common_rows")).distinct()


def export_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and distinct counts per column, plus one whole-row line per table.

    Per table a single aggregate computes all counts; Spark expands the rows once per
    distinct column (and once for the whole row) and pre-aggregates each copy before
    the shuffle. The one-row result is reshaped with stack().
    """
    parts = []
    for table_name, df in tables.items():
        cols = df.columns
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(any_null).alias("null_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
                        *[F.countDistinct(c).alias(f"d{i}") for i, c in enumerate(cols)],
                        # A struct is never NULL, so NULL fields compare equal here.
                        F.countDistinct(F.struct(*cols)).alias("distinct_rows"))
        stacked = ", ".join([f"'{c}', n{i}, d{i}" for i, c in enumerate(cols)]
                            + ["'*', null_rows, distinct_rows"])
        parts.append(counts.selectExpr(
            f"'{table_name}' AS table_name", "rows",
            f"stack({len(cols) + 1}, {stacked}) AS (column_name, nulls, distinct_values)"))
    result = reduce(DataFrame.unionByName, parts)
    return result.select("table_name", "column_name", "rows", "nulls", "distinct_values")


def hours_out_of_range(clean_time_entries: DataFrame, max_hours: float = MAX_HOURS) -> DataFrame:
    hours = F.col("Hours")
    problem = (F.when(is_missing(hours), F.lit("missing"))
               .when(hours <= 0, F.lit("not_positive"))
               .when(hours > max_hours, F.lit("too_high")))
    return clean_time_entries.withColumn("problem", problem).where(F.col("problem").isNotNull())


def customer_name_variants(tables: list[DataFrame]) -> DataFrame:
    """Raw customer names whose trimmed, lower-cased form is shared by another raw name."""
    names = reduce(DataFrame.unionByName, [t.select("Customer_Name") for t in tables])
    per_name = (names.where(F.col("Customer_Name").isNotNull())
                .groupBy("Customer_Name").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("normal", normal_name("Customer_Name")))
    return (per_name.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("normal")))
            .where(F.col("spellings") >= 2)
            .select("normal", "Customer_Name", "rows"))


def missing_invoice_numbers(invoices: DataFrame, bucket: int = 100_000) -> DataFrame:
    """Runs of invoice numbers that a customer's export skips, counted from 1.

    One row per gap between numbers present; customers are told apart by normal_name, and
    numbers below 1 are ignored. Every number is compared with the one before it inside
    its `bucket` of numbers, and the first of a bucket with the last of the bucket before,
    so a customer with very many invoices is spread over many tasks.
    """
    numbers = (invoices.where(F.col("Customer_Name").isNotNull() & (F.col("Invoice_Number") >= 1))
               .select(normal_name("Customer_Name").alias("normal"), F.col("Invoice_Number").alias("number"))
               .distinct().withColumn("bucket", F.floor(F.col("number") / bucket)))
    ends = (numbers.groupBy("normal", "bucket").agg(F.max("number").alias("last"))
            .select("normal", "bucket", F.lag("last", 1, 0).over(Window.partitionBy("normal").orderBy("bucket"))
                    .alias("before")))
    inside = F.lag("number").over(Window.partitionBy("normal", "bucket").orderBy("number"))
    return (numbers.withColumn("previous", inside).join(ends, ["normal", "bucket"])
            .withColumn("previous", F.coalesce("previous", "before"))
            .where(F.col("number") > F.col("previous") + 1)
            .select("normal", (F.col("previous") + 1).alias("first_missing"), (F.col("number") - 1).alias("last_missing"),
                    (F.col("number") - F.col("previous") - 1).alias("missing")))


def dedup_hours_lost(time_entries: DataFrame, clean_time_entries: DataFrame) -> DataFrame:
    raw = time_entries.select("Customer_Name", F.lit(1).alias("raw"), F.lit(0).alias("clean"),
                              F.col("Hours").alias("raw_h"), F.lit(None).cast("double").alias("clean_h"))
    clean = clean_time_entries.select("Customer_Name", F.lit(0).alias("raw"), F.lit(1).alias("clean"),
                                      F.lit(None).cast("double").alias("raw_h"),
                                      F.col("Hours").alias("clean_h"))
    return (raw.unionByName(clean).groupBy("Customer_Name")
            .agg(F.sum("raw").cast("bigint").alias("raw_entries"),
                 F.sum("clean").cast("bigint").alias("clean_entries"),
                 F.coalesce(F.sum("raw_h"), F.lit(0.0)).alias("raw_hours"),
                 F.coalesce(F.sum("clean_h"), F.lit(0.0)).alias("clean_hours"))
            .withColumn("lost_hours", F.col("raw_hours") - F.col("clean_hours")))


def customer_location_conflicts(kept_projects: DataFrame) -> DataFrame:
    """Customers whose kept project rows give two or more (lat, lon) pairs.

    lat and lon are the ones the Customer node takes: from the least row by
    (Project_Name, lat, lon), computed in the same aggregate.
    """
    return (kept_projects.groupBy("Customer_Name")
            .agg(F.countDistinct("lat", "lon").alias("locations"),
                 F.countDistinct("Project_Name").alias("projects"),
                 F.min(F.struct("Project_Name", "lat", "lon")).alias("first"))
            .where(F.col("locations") >= 2)
            .select("Customer_Name", "locations", "projects",
                    F.col("first.lat").alias("lat"), F.col("first.lon").alias("lon")))


def shared_invoices(kept_invoices: DataFrame) -> DataFrame:
    """Invoice identities (number, date, amount) held by two or more customers."""
    return (kept_invoices.groupBy(F.col("Invoice_Number").alias("invoice_number"),
                                  F.col("Date").alias("invoice_date"),
                                  F.col("Amount").alias("invoice_amount"))
            .agg(F.countDistinct("Customer_Name").alias("customers"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("customers") >= 2))


# DuckDB statements for cross-checking, over the views of CLEANED_VIEWS_SQL.
CUSTOMERS_WITHOUT_PROJECTS_SQL = CLEANED_VIEWS_SQL + """,
c AS (SELECT Customer_Name, 1 AS i, 0 AS t FROM ci UNION ALL SELECT Customer_Name, 0, 1 FROM ct)
SELECT Customer_Name, CAST(SUM(i) AS BIGINT) AS invoice_rows, CAST(SUM(t) AS BIGINT) AS time_rows
FROM c WHERE Customer_Name IS NOT NULL
  AND Customer_Name NOT IN (SELECT Customer_Name FROM cp WHERE Customer_Name IS NOT NULL)
GROUP BY 1
"""
TIME_ON_UNKNOWN_PROJECTS_SQL = CLEANED_VIEWS_SQL + """
SELECT Project_Name, COUNT(*) AS entries, COUNT(DISTINCT Employee_Name) AS employees,
       SUM(Hours) AS Total_Hours
FROM ct WHERE Project_Name IS NOT NULL
  AND Project_Name NOT IN (SELECT Project_Name FROM cp WHERE Project_Name IS NOT NULL)
GROUP BY 1
"""
PROJECTS_WITHOUT_TIME_SQL = CLEANED_VIEWS_SQL + """
SELECT DISTINCT Project_Name, Customer_Name FROM kp
WHERE NOT EXISTS (SELECT 1 FROM ct WHERE ct.Project_Name = kp.Project_Name
                                     AND ct.Customer_Name = kp.Customer_Name)
"""
SHARED_PROJECT_NAMES_SQL = CLEANED_VIEWS_SQL + """
SELECT Project_Name, COUNT(DISTINCT Customer_Name) AS customers FROM kp
GROUP BY 1 HAVING COUNT(DISTINCT Customer_Name) >= 2
"""
CONFLICTING_PROJECT_LOCATIONS_SQL = """
SELECT Project_Name, Customer_Name, COUNT(DISTINCT (lat, lon)) AS locations,
       MIN(lat) AS min_lat, MAX(lat) AS max_lat, MIN(lon) AS min_lon, MAX(lon) AS max_lon
FROM projects
WHERE Project_Name IS NOT NULL AND Customer_Name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND NOT isnan(lat) AND NOT isnan(lon)
GROUP BY 1, 2 HAVING COUNT(DISTINCT (lat, lon)) >= 2
"""
REPEATED_INVOICE_NUMBERS_SQL = CLEANED_VIEWS_SQL + """
SELECT Customer_Name, Invoice_Number, COUNT(DISTINCT (Date, Amount)) AS variants,
       MIN(Date) AS first_date, MAX(Date) AS last_date
FROM ci WHERE Customer_Name IS NOT NULL AND Invoice_Number IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT (Date, Amount)) >= 2
"""
AMOUNT_PARSE_REJECTS_SQL = f"""
WITH r AS (SELECT 'invoices' AS source, Amount, Customer_Name, {PARSE_AMOUNT_SQL_EXPR} AS parsed
           FROM invoices
           UNION ALL
           SELECT 'expenses', Amount, Customer_Name, {PARSE_AMOUNT_SQL_EXPR} FROM expenses)
SELECT source, Amount, COUNT(*) AS rows, COUNT(DISTINCT Customer_Name) AS customers
FROM r WHERE Amount IS NOT NULL AND parsed IS NULL GROUP BY 1, 2
"""
HOURS_OUT_OF_RANGE_SQL = CLEANED_VIEWS_SQL + """
SELECT * FROM (
  SELECT *, CASE WHEN Hours IS NULL OR isnan(Hours) THEN 'missing'
                 WHEN Hours <= 0 THEN 'not_positive'
                 WHEN Hours > 60 THEN 'too_high' END AS problem
  FROM ct) WHERE problem IS NOT NULL
"""
CUSTOMER_NAME_VARIANTS_SQL = """
WITH n AS (SELECT Customer_Name FROM projects UNION ALL SELECT Customer_Name FROM invoices
           UNION ALL SELECT Customer_Name FROM expenses UNION ALL SELECT Customer_Name FROM time_entries),
c AS (SELECT Customer_Name, COUNT(*) AS rows,
             lower(regexp_replace(Customer_Name, '^\\s+|\\s+$', '', 'g')) AS normal
      FROM n WHERE Customer_Name IS NOT NULL GROUP BY Customer_Name)
SELECT normal, Customer_Name, rows FROM c
WHERE normal IN (SELECT normal FROM c GROUP BY normal HAVING COUNT(*) >= 2)
"""
DEDUP_HOURS_LOST_SQL = CLEANED_VIEWS_SQL + """,
r AS (SELECT Customer_Name, COUNT(*) AS raw_entries, COALESCE(SUM(Hours), 0.0) AS raw_hours
      FROM time_entries GROUP BY 1),
c AS (SELECT Customer_Name, COUNT(*) AS clean_entries, COALESCE(SUM(Hours), 0.0) AS clean_hours
      FROM ct GROUP BY 1)
SELECT r.Customer_Name, raw_entries, clean_entries, raw_hours, clean_hours,
       raw_hours - clean_hours AS lost_hours
FROM r JOIN c ON r.Customer_Name IS NOT DISTINCT FROM c.Customer_Name
"""
CUSTOMER_LOCATION_CONFLICTS_SQL = CLEANED_VIEWS_SQL + """,
first AS (SELECT Customer_Name, arg_min(lat, (Project_Name, lat, lon)) AS lat,
                 arg_min(lon, (Project_Name, lat, lon)) AS lon
          FROM kp GROUP BY 1)
SELECT kp.Customer_Name, COUNT(DISTINCT (kp.lat, kp.lon)) AS locations,
       COUNT(DISTINCT kp.Project_Name) AS projects, first.lat, first.lon
FROM kp JOIN first USING (Customer_Name)
GROUP BY kp.Customer_Name, first.lat, first.lon HAVING COUNT(DISTINCT (kp.lat, kp.lon)) >= 2
"""
SHARED_INVOICES_SQL = CLEANED_VIEWS_SQL + """
SELECT Invoice_Number AS invoice_number, Date AS invoice_date, Amount AS invoice_amount,
       COUNT(DISTINCT Customer_Name) AS customers, COUNT(*) AS rows
FROM ki GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT Customer_Name) >= 2
"""


def _quality_sql(table: str, columns: list[str]) -> str:
    per_column = "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
        f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values FROM {table}"
        for c in columns)
    any_null = " OR ".join(f"{c} IS NULL" for c in columns)
    return (per_column + f"\nUNION ALL\nSELECT '{table}', '*', COUNT(*), COUNT(*) FILTER (WHERE {any_null}), "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}")


EXPORT_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _quality_sql("projects", ["Project_Name", "Customer_Name", "lat", "lon"]),
    _quality_sql("invoices", ["Customer_Name", "Invoice_Number", "Amount", "Date"]),
    _quality_sql("expenses", ["Customer_Name", "Amount", "Date"]),
    _quality_sql("time_entries", ["Employee_Name", "Project_Name", "Customer_Name", "Hours"]),
])
MISSING_INVOICE_NUMBERS_SQL = """
WITH n AS (SELECT DISTINCT lower(regexp_replace(Customer_Name, '^\\s+|\\s+$', '', 'g')) AS normal, Invoice_Number AS number
           FROM invoices WHERE Customer_Name IS NOT NULL AND Invoice_Number >= 1),
p AS (SELECT normal, number, lag(number, 1, 0) OVER (PARTITION BY normal ORDER BY number) AS previous FROM n)
SELECT normal, previous + 1 AS first_missing, number - 1 AS last_missing, number - previous - 1 AS missing
FROM p WHERE number > previous + 1
"""

_TRIMMED = "regexp_replace(replace(Amount, '$', ''), '^\\s+|\\s+$', '', 'g')"
RECOVER_AMOUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT 'invoices' AS source, Customer_Name, Invoice_Number, Date, Amount FROM invoices
           UNION ALL SELECT DISTINCT 'expenses', Customer_Name, NULL, Date, Amount FROM expenses),
p AS (SELECT *, {PARSE_AMOUNT_SQL_EXPR} AS Parsed, {_TRIMMED} AS t, regexp_full_match({_TRIMMED}, '\\(.*\\)', 's') AS negative FROM r),
h AS (SELECT *, CASE WHEN negative THEN t[2:-2] ELSE t END AS held FROM p),
b AS (SELECT *, CASE WHEN regexp_matches(held, '^[A-Z]{{3}}') THEN regexp_replace(held, '^[A-Z]{{3}}\\s*', '')
                ELSE regexp_replace(held, '\\s*[A-Z]{{3}}$', '') END AS bare FROM h),
c AS (SELECT *, CASE WHEN regexp_matches(bare, ',[0-9]{{1,2}}$')
                THEN regexp_replace(regexp_replace(bare, ',[0-9]{{1,2}}$', ''), '[,.]', '', 'g') || '.' || regexp_extract(bare, ',([0-9]{{1,2}})$', 1)
                ELSE bare END AS pointed FROM b),
v AS (SELECT source, Customer_Name, Invoice_Number, Date, Amount AS original, Parsed, negative, pointed AS Amount FROM c),
f AS (SELECT *, {PARSE_AMOUNT_SQL_EXPR} AS value FROM v),
g AS (SELECT *, CASE WHEN NOT negative THEN value WHEN NOT regexp_matches(Amount, '^\\s*[+-]') THEN -value END AS Recovered FROM f)
SELECT source, Customer_Name, Invoice_Number, Date, original, Parsed, Recovered FROM g
WHERE Recovered IS NOT NULL AND Recovered IS DISTINCT FROM Parsed
"""
