"""Stored intermediate tables and the joins that fill them."""

from pathlib import Path

from pyspark.sql import functions as F

from opsgraph import queries, schemas
from opsgraph.operators import graph_algorithms
from opsgraph.session import materialize, passing_tables, prefiltered, session_settings


def test_passing_tables_are_emptied_and_kept_ones_stay(spark):
    with passing_tables(spark) as keep_all:
        with passing_tables(spark) as keep:
            passing = materialize(spark.range(1000), "passing")
            kept = keep(passing.where("id < 10"), "kept")
        folder = lambda table: str(Path(table.inputFiles()[0]).parent).replace("file:/", "/")
        assert kept.count() == 10 and spark.read.parquet(folder(passing)).count() == 0
        last = keep_all(kept.where("id < 5"), "last")
    assert last.count() == 5 and spark.read.parquet(folder(kept)).count() == 0


def test_rows_without_a_match_are_dropped_before_the_shuffle(spark, capsys):
    large = materialize(spark.range(5000).select("id", F.array("id").alias("load")), "large")
    few = materialize(spark.range(0, 5000, 50).withColumn("n", F.lit(2)), "few")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"} | prefiltered(100)
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        large.join(few.where("n > 1"), "id").explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "might_contain" in capsys.readouterr().out
    joined = materialize(large.join(few.where("n > 1"), "id"), "joined", settings)
    assert joined.count() == 100 and {k: spark.conf.get(k) for k in settings} == before


def test_each_hop_shuffles_only_the_edges_of_its_frontier(spark, monkeypatch, capsys):
    plans, store = [], graph_algorithms.store_part

    def explained(df, path, settings):
        with session_settings(spark, settings):
            df.explain()
        plans.append(capsys.readouterr().out)
        store(df, path, settings)

    monkeypatch.setattr(graph_algorithms, "store_part", explained)
    vertices = spark.createDataFrame([(f"V:{c}", "V") for c in "abcd"], "id string, label string")
    edges = spark.createDataFrame([("V:a", "V:b"), ("V:b", "V:c")], "src string, dst string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        hops = {r.id: r.hops for r in graph_algorithms.hop_distance(vertices, edges, "V:a").collect()}
    assert hops == {"V:a": 0, "V:b": 1, "V:c": 2}
    assert len(plans) == 4 and all("might_contain" in plan for plan in plans[1:])


def test_tasks_stay_small_with_few_shuffle_partitions(spark, tmp_path):
    # Made-up timesheets. With two shuffle partitions, a task would take half of the rows.
    spark.range(60_000).selectExpr(
        "concat('e', id) AS Employee_Name", "'p' AS Project_Name", "concat('c', id) AS Customer_Name",
        "1.0D AS Hours", "date_add(DATE'2024-01-01', cast(id % 300 AS int)) AS Entry_Date").write.parquet(f"{tmp_path}/timesheets.parquet")
    spark.createDataFrame([], schemas.TABLES["invoice_terms"]).write.parquet(f"{tmp_path}/invoice_terms.parquet")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}):
        periods = queries.hours_and_billing_by_period(spark, str(tmp_path))
    assert periods.count() == 120_000 and len(periods.inputFiles()) > 2
