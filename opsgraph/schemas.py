"""Declared schemas of the raw exports and of the graph tables.

Column names keep the exports' mixed case; the cleaning rules select columns by
these exact names.
"""

from pyspark.sql.types import (DateType, DecimalType, DoubleType, LongType, StringType,
                               StructField, StructType)

MONEY = DecimalType(18, 2)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


PROJECTS = _fields(("Project_Name", StringType()), ("Customer_Name", StringType()),
                   ("lat", DoubleType()), ("lon", DoubleType()))
INVOICES = _fields(("Customer_Name", StringType()), ("Invoice_Number", LongType()),
                   ("Amount", StringType()), ("Date", DateType()))
EXPENSES = _fields(("Customer_Name", StringType()), ("Amount", StringType()),
                   ("Date", DateType()))
TIME_ENTRIES = _fields(("Employee_Name", StringType()), ("Project_Name", StringType()),
                       ("Customer_Name", StringType()), ("Hours", DoubleType()))
TIMESHEETS = _fields(("Employee_Name", StringType()), ("Project_Name", StringType()),
                     ("Customer_Name", StringType()), ("Hours", DoubleType()), ("Entry_Date", DateType()))
INVOICE_TERMS = _fields(("Customer_Name", StringType()), ("Invoice_Number", LongType()),
                        ("Amount", StringType()), ("Date", DateType()), ("Due_Date", DateType()))
COMPANIES = _fields(("Company_Name", StringType()), ("Sector", StringType()),
                    ("Country", StringType()))
COMPANY_LINKS = _fields(("Customer_Name", StringType()), ("Company_Name", StringType()))

# Raw export name -> declared schema. The update exports share their base table's schema.
TABLES = {
    "projects": PROJECTS,
    "invoices": INVOICES,
    "expenses": EXPENSES,
    "time_entries": TIME_ENTRIES,
    "project_updates": PROJECTS,
    "invoice_updates": INVOICES,
    "time_entry_updates": TIME_ENTRIES,
    "timesheets": TIMESHEETS,
    "invoice_terms": INVOICE_TERMS,
    "companies": COMPANIES,
    "company_links": COMPANY_LINKS,
}

CLEAN_INVOICES = _fields(("Customer_Name", StringType()), ("Invoice_Number", LongType()),
                         ("Amount", MONEY), ("Date", DateType()))

VERTICES = _fields(("id", StringType()), ("label", StringType()), ("name", StringType()),
                   ("lat", DoubleType()), ("lon", DoubleType()),
                   ("invoice_number", LongType()), ("invoice_date", DateType()),
                   ("invoice_amount", MONEY))
EDGES = _fields(("src", StringType()), ("dst", StringType()), ("type", StringType()),
                ("hours", DoubleType()))
REJECTS = _fields(("source", StringType()), ("Project_Name", StringType()),
                  ("Customer_Name", StringType()), ("Employee_Name", StringType()),
                  ("Invoice_Number", LongType()), ("Amount", MONEY), ("Date", DateType()),
                  ("lat", DoubleType()), ("lon", DoubleType()), ("Hours", DoubleType()))
