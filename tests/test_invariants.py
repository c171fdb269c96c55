"""Laws the results obey whatever the data: conservation, consecutive keys, partitioning independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import analyses, customers, model, trends
from salesmart.plans.base import sales_lines
from salesmart.sources import Sources


def test_channel_units_add_up_to_all_matched_units(spark, sf001):
    src = Sources(spark, sf001)
    total = sales_lines(src, ["order_qty"], []).agg(F.sum("order_qty")).first()[0]
    assert analyses.sales_by_channel(src).agg(F.sum("units")).first()[0] == total


def test_product_keys_are_consecutive_from_210(spark, sf001):
    keys = sorted(r[0] for r in model.dim_product(Sources(spark, sf001)).select("product_key").collect())
    assert keys == list(range(210, 210 + len(keys)))


def test_rollup_subtotals_equal_their_parts(spark, sf001):
    rows = trends.sales_rollup_category(Sources(spark, sf001)).collect()
    total = next(r for r in rows if r.level == "total")
    assert total.units == sum(r.units for r in rows if r.level == "category")
    assert total.units == sum(r.units for r in rows if r.level == "subcategory")


def test_cohort_offset_zero_is_the_whole_cohort(spark, sf001):
    rows = customers.cohort_retention(Sources(spark, sf001)).where(F.col("month_offset") == 0).collect()
    assert rows and all(r.active == r.cohort_size and r.retention_pct == 100 for r in rows)


def test_ytd_of_the_last_month_is_the_year_total(spark, sf001):
    src = Sources(spark, sf001)
    rows = trends.cumulative_sales_by_month(src).collect()
    for year in {r.year for r in rows}:
        last = max((r for r in rows if r.year == year), key=lambda r: r.month)
        exact = (sales_lines(src, ["line_total"], ["order_date"]).where(F.year("order_date") == year)
                 .agg(F.round(F.sum("line_total"), 2)).first()[0])
        assert last.ytd_sales == exact


@pytest.mark.parametrize("query", [analyses.top_profit_products, analyses.reseller_sales_by_country,
                                   model.dim_product, customers.customer_rfm_scores, trends.abc_product_classes,
                                   trends.reseller_rank_by_year])
def test_results_do_not_depend_on_the_partition_count(spark, sf001, query):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(map(tuple, query(Sources(spark, sf001)).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert run(1) == run(7)
