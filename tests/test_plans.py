"""The physical plans are the ones the operators are designed for."""

import pytest

from opsgraph import queries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_one_is_take_ordered(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(queries.top_billed_customer(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan(queries.hours_by_customer(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<Employee_Name:string,Project_Name:string,Customer_Name:string,Hours:double>" in text


def test_filters_reach_the_scan(spark, data_root):
    text = plan(queries.conflicting_project_locations(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(Project_Name), IsNotNull(Customer_Name), IsNotNull(lat), IsNotNull(lon)" in text


def test_rank_filter_becomes_group_limit(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(queries.top_projects_per_customer(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text
