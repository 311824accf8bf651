"""The graph as headed CSV files, in the layout that graph databases load in bulk.

`<root>/data/file=<label or edge type>/` holds the records and `<root>/headers/` a file with the header
line of each, so that any number of data files shares one header. An unquoted empty field is NULL, a
quoted one is empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgraph import schemas

# Column of the vertex or edge table -> name in the header, per file.
ENDS = {"src": ":START_ID", "dst": ":END_ID"}
NAMES = {"Customer": "customer_name", "Project": "project_name", "Employee": "employee_name", "Company": "company_name"}
VERTEX_FIELDS = {label: {"id": "id:ID", "name": name} for label, name in NAMES.items()}
VERTEX_FIELDS["Customer"] |= {"lat": "lat:double", "lon": "lon:double"}
VERTEX_FIELDS["Invoice"] = {"id": "id:ID", "invoice_number": "invoice_number:long", "invoice_date": "invoice_date:date",
                            "invoice_amount": "invoice_amount:double"}
EDGE_FIELDS = {name: dict(ENDS) for name in ("OWNS", "HAS_INVOICE", "WORKED_FOR", "BELONGS_TO")}
EDGE_FIELDS["WORKED_ON"] = {**ENDS, "hours": "hours:double"}
CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _lines(rows: DataFrame, kind: str, fields: dict[str, dict[str, str]]) -> DataFrame:
    """(file, line) of every row, with the fields of its label or type."""
    line: Column = F.raise_error(F.concat(F.lit(f"no CSV fields for {kind} "), kind)).cast("string")
    for name, columns in fields.items():
        line = F.when(F.col(kind) == name, F.to_csv(F.struct(*columns, kind), CSV)).otherwise(line)
    return rows.select(F.col(kind).alias("file"), line.alias("line"))


def write_import_files(root: str, vertices: DataFrame, edges: DataFrame) -> None:
    """Write both tables as CSV files below `root`, replacing all files of earlier runs there.

    Every edge end must be one of the vertices, else nothing is written.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().join(vertices.select("id"), "id", "left_anti")
    missing = ends.first()
    if missing:
        raise ValueError(f"an edge names {missing['id']}, which is no vertex")
    lines = _lines(vertices, "label", VERTEX_FIELDS).unionByName(_lines(edges, "type", EDGE_FIELDS))
    headers = [(name, ",".join([*columns.values(), end])) for fields, end in ((VERTEX_FIELDS, ":LABEL"), (EDGE_FIELDS, ":TYPE"))
               for name, columns in fields.items()]
    spark = vertices.sparkSession
    replacing = lambda df: df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file")
    replacing(lines).text(f"{root}/data")
    written = spark.read.text(f"{root}/data").select("file").distinct()
    replacing(spark.createDataFrame(headers, "file string, line string").join(written, "file").coalesce(1)).text(f"{root}/headers")


def read_import_files(spark: SparkSession, root: str) -> DataFrame:
    """All records of the data files: (file, id, end_id) and the columns that a file lacks as NULL."""
    types = {f.name: f.dataType.simpleString() for f in [*schemas.VERTICES, *schemas.EDGES]}
    found = []
    for (name,) in spark.read.text(f"{root}/headers").select("file").distinct().collect():  # one row for each file kind
        columns = (VERTEX_FIELDS | EDGE_FIELDS)[name]
        schema = ", ".join(f"{c} {types[c]}" for c in columns) + ", kind string"
        # A nullValue that no field has: an unquoted empty field is NULL then, a quoted one stays empty text.
        rows = spark.read.options(**CSV).option("nullValue", "\0").option("multiLine", True).option("mode", "FAILFAST").schema(schema).csv(f"{root}/data/file={name}")
        found.append(rows.withColumnsRenamed({"src": "id", "dst": "end_id", "kind": "file"}))
    order = ["file", "id", "end_id", *schemas.VERTICES.fieldNames()[2:], "hours"]
    empty = spark.createDataFrame([], f"file string, id string, end_id string, hours {types['hours']}, " + ", ".join(
        f"{c} {types[c]}" for c in schemas.VERTICES.fieldNames()[2:]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found, empty).select(*order)
