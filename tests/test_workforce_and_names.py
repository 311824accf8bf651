"""Misspelt names, recovered money, import files and mixed CSV headers, on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from opsgraph import schemas
from opsgraph.functions.money import recover_amount
from opsgraph.operators import quality
from opsgraph.sources import graph_files, mixed_csv


def one_error(a, b):
    """Whether one inserted, missing, replaced or swapped character turns a into b."""
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_misspelt_customers_equal_all_pairs(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abé", k=rng.randrange(6))) for _ in range(150)] + ["Sizazo Capital", " sizazo capitol", None]
    rows = spark.createDataFrame([(n,) for n in names], "Customer_Name string")
    found = {(r.rare_name, r.common_name): (r.rare_rows, r.common_rows) for r in quality.misspelt_customers([rows, rows.limit(9)]).collect()}
    counts = {r.n: r["count"] for r in rows.union(rows.limit(9)).groupBy(quality.normal_name("Customer_Name").alias("n")).count().collect() if r.n is not None}
    order = lambda n: (-counts[n], n.encode())
    want = {(a, b): (counts[a], counts[b]) for a in counts for b in counts if order(a) > order(b) and one_error(a, b)}
    assert found == want and ("sizazo capitol", "sizazo capital") in want


@pytest.mark.parametrize("text, amount", [
    ("($5.00)", "-5.00"), ("USD 1,200.00", "1200.00"), ("1.234,56", "1234.56"), ("1,234", "1234.00"), ("12,5 EUR", "12.50"),
    ("(-5.00)", None), ("N/A", None), ("", None), (None, None), ("USD 5 EUR", None), (" $-7 ", "-7.00"), ("1.234.567,8", "1234567.80")])
def test_recovered_amounts(spark, text, amount):
    got = spark.createDataFrame([(text,)], "t string").select(recover_amount("t").cast("string")).first()[0]
    assert got == amount


def test_import_files_keep_every_character_and_replace_old_files(spark, tmp_path):
    names = ["a,b", 'say "hi"', " outer ", "two\nlines", "cr\r\nlf", "中文 é", "", None, "\\", '\\"', "#x", "tab\t"]
    vertex = lambda label, i, name: (f"{label}:{i}", label, name, None, None, None, None, None)
    vertices = spark.createDataFrame([vertex("Employee", i, n) for i, n in enumerate(names)] + [vertex("Company", 0, "c")], schemas.VERTICES)
    edges = spark.createDataFrame([("Employee:1", "Company:0", "WORKED_ON", 1.5), ("Employee:2", "Company:0", "OWNS", None)], schemas.EDGES)
    root = str(tmp_path / "files")
    graph_files.write_import_files(root, vertices, edges)
    got = graph_files.read_import_files(spark, root)
    assert {r.id: r.name for r in got.where("file = 'Employee'").collect()} == {f"Employee:{i}": n for i, n in enumerate(names)}
    assert [tuple(r) for r in got.where("end_id IS NOT NULL").select("file", "id", "end_id", "hours").orderBy("file").collect()] == [
        ("OWNS", "Employee:2", "Company:0", None), ("WORKED_ON", "Employee:1", "Company:0", 1.5)]
    header = spark.read.text(f"{root}/headers").where("file = 'WORKED_ON'").first()
    assert header.value == ":START_ID,:END_ID,hours:double,:TYPE"
    graph_files.write_import_files(root, vertices.where("label = 'Company'"), edges.limit(0))
    assert sorted(p.name for p in (tmp_path / "files" / "data").glob("file=*")) == ["file=Company"]
    with pytest.raises(ValueError, match="no vertex"):
        graph_files.write_import_files(root, vertices.where("label = 'Company'"), edges)


def test_mixed_headers_match_by_name(spark, tmp_path):
    files = {"a.csv": "Amount, customer_NAME,Extra,Date\n$5,Ann,x,2024-01-02\n,,,bad", "b.csv": "Customer_Name,Total\nBob,7",
             "c.csv": 'Invoice_Number,Customer_Name,Amount\nx7,"Cy, jr",8\n9,,\n', "d.csv": ""}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    rows, aside = mixed_csv.read_mixed(spark, str(tmp_path), schemas.INVOICES, ["Customer_Name", "Amount"])
    got = rows.withColumn("Date", F.col("Date").cast("string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("Ann", None, "$5", "2024-01-02"), (None, None, None, None), ("Cy, jr", None, "8", None), (None, 9, None, None)], key=str)
    assert {r.file.rsplit("/")[-1]: r.missing for r in aside.collect()} == {"b.csv": ["Amount"]}
