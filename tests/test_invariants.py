"""Results do not depend on the number of partitions or the order of input rows."""

import pytest

from opsgraph import queries
from opsgraph.operators import analytics, cleaning, graph, reports
from tests import oracle

NAMES = ["customer_nodes", "worked_on_edges", "top_billed_customers_k", "top_projects_per_customer",
         "running_billing", "employee_rank_in_customer", "graph_edges"]


@pytest.mark.parametrize("name", NAMES)
def test_partition_count_does_not_change_results(spark, data_root, name):
    d = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(queries, name)(spark, d).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = getattr(queries, name)(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert oracle.compare(few, many) is None


def test_shuffled_input_gives_the_same_graph_and_reports(spark, data_root):
    from pyspark.sql import functions as F
    from opsgraph import tables
    d = f"{data_root}/sf0.001"

    def load(name, shuffled):
        df = tables.load(spark, d, name)
        return df.orderBy(F.rand(7)).repartition(5) if shuffled else df

    results = []
    for shuffled in (False, True):
        cp = cleaning.clean_projects(load("projects", shuffled))
        ci = cleaning.clean_invoices(load("invoices", shuffled))
        ct = cleaning.clean_time_entries(load("time_entries", shuffled))
        parts = graph.build_graph(cp, ci, ct)
        results.append([parts.vertices().collect(), parts.edges().collect(),
                        reports.top_roi_customer(reports.roi_by_customer(reports.customer_totals(
                            reports.billing_by_customer(ci), reports.hours_by_customer(ct)))).collect(),
                        analytics.top_projects_per_customer(analytics.hours_by_project(ct)).collect()])
    for a, b in zip(*results):
        assert oracle.compare(a, b) is None
