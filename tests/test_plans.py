"""Physical plans of every query: no cartesian products or nested-loop joins, Python only where needed."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from salesmart import jobs
from salesmart.plans import (
    analyses, approx, customers, insights, model, quality,
)
from salesmart.sources import Sources


@pytest.mark.parametrize("fn", [analyses.best_year, model.fact_sales, customers.customer_summary])
def test_order_lines_are_shuffled_once(spark, fn):
    """De-duplication and the join to the orders share one exchange of the lines."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fn(Sources(spark, folder))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\), (\w+)", plan)
    lines = [keys for keys, why in exchanges if why == "REPARTITION_BY_COL"]
    assert len(lines) == 1 and lines[0].startswith("order_id#")
    assert [keys for keys, _ in exchanges].count(lines[0]) == 1
    assert not any("line_id#" in keys for keys, _ in exchanges)


@pytest.mark.parametrize("fn", [
    model.fact_sales,
    insights.price_realisation_by_product,
    quality.cost_history_gaps,
    insights.margin_by_channel_month,
    quality.below_cost_lines,
    insights.customer_lifetime_value,
    model.fact_sales_historical_cost,
])
def test_no_task_holds_order_lines_in_hash_tables(spark, fn):
    """Copies of lines are found by sorting, and a line that needs one cost or price stays one row."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fn(Sources(spark, folder))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "line_id#" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*line_id#", plan)


def test_the_report_shuffles_each_line_once_and_by_its_order(spark):
    """The snapshot's rows carry no aggregation state through the shuffle."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs._line_snapshot(Sources(spark, folder))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("order_id#") and "partial_first" not in plan
