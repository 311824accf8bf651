"""CSV exports whose headers differ, read into one table by column name."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OPTIONS = {"quote": '"', "escape": '"', "header": "true", "mode": "FAILFAST"}


def read_mixed(spark: SparkSession, folder: str, schema: StructType, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(the rows of all usable CSV files in `folder`, the files set aside with the columns they lack).

    A header name stands for the column of `schema` that it equals without case and outer spaces. Unknown
    columns are ignored and missing ones are NULL, but a file without one of the `required` columns is set
    aside whole. Values that don't fit their column's type are NULL, as is an empty field. Empty files are skipped. Only header lines
    are read file by file; files with the same header are then read together.
    """
    known = {name.lower(): name for name in schema.fieldNames()}
    layouts, aside = defaultdict(list), []
    for (path,) in spark.read.format("binaryFile").option("recursiveFileLookup", True).option(
            "pathGlobFilter", "*.csv").load(folder).select("path").orderBy("path").collect():
        header = tuple(c.strip().lower() for c in spark.read.options(**OPTIONS).csv(path).columns)
        missing = [c for c in required if c.lower() not in header]
        if missing:
            aside.append((path, missing))
        else:
            layouts[header].append(path)
    tables = [spark.createDataFrame([], schema)]
    for header, paths in layouts.items():
        columns = [f"c{i}" for i in range(len(header))]
        raw = spark.read.options(**OPTIONS).schema(", ".join(f"{c} string" for c in columns)).csv(paths)
        at = {known[name]: columns[i] for i, name in reversed(list(enumerate(header))) if name in known}
        tables.append(raw.select(*(
            (F.col(at[f.name]).try_cast(f.dataType) if f.name in at else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema)))
    return reduce(DataFrame.unionByName, tables), spark.createDataFrame(aside, "file string, missing array<string>")
