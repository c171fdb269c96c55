"""Strict loading of the sources and the jobs that write tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.sinks import Warehouse
from salesmart.sources import SchemaMismatch, Sources


def test_declared_schemas_match_the_files(spark, sf001):
    src = Sources(spark, sf001)
    for name in ("order_header", "order_line", "product", "cost_history", "entity_address"):
        src.table(name).schema  # raises on a mismatch


def test_missing_or_mistyped_column_fails(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/territory.parquet")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        Sources(spark, frames={"territory": raw.drop("name")}).table("territory")
    with pytest.raises(SchemaMismatch, match="territory_id is int"):
        Sources(spark, frames={"territory": raw.withColumn("territory_id", F.col("territory_id").cast("int"))}).table("territory")


def test_a_column_lost_between_two_loads_fails_the_second(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/territory.parquet")
    raw.write.parquet(f"{tmp_path}/a/territory.parquet")
    Sources(spark, f"{tmp_path}/a").table("territory")
    raw.drop("name").write.mode("overwrite").parquet(f"{tmp_path}/a/territory.parquet")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        Sources(spark, f"{tmp_path}/a").table("territory")


def test_one_deviating_file_fails_the_check_of_every_file(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/territory.parquet").coalesce(1)
    for rows in (raw, raw, raw.drop("name")):
        rows.write.mode("append").parquet(f"{tmp_path}/territory.parquet")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        Sources(spark, str(tmp_path)).check_every_file("territory")


def test_load_sources_counts_every_stored_row(spark, sf001, tmp_path):
    out = {r.table_name: r.row_count for r in
           jobs.load_sources(spark, sf001, Warehouse(spark, str(tmp_path))).collect()}
    assert len(out) == 12
    for name, n in out.items():
        assert n == spark.read.parquet(f"{sf001}/{name}.parquet").count()


def test_report_writes_fifteen_answers_in_order(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    wh = Warehouse(spark, str(tmp_path))
    counts = jobs.sales_questions_report(spark, folder, wh).collect()
    assert [r.table_name for r in counts] == [name for name, _ in jobs.QUESTIONS]
    stored = spark.read.parquet(wh.path("best_month_per_year")).collect()
    assert [r.year for r in stored] == sorted([r.year for r in stored], reverse=True)


def test_star_schema_and_quality_jobs_write_tables(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    wh = Warehouse(spark, str(tmp_path))
    counts = {r.table_name: r.row_count for r in jobs.build_star_schema(spark, folder, wh).collect()}
    assert set(counts) == {"dim_territory", "dim_customer", "dim_product", "dim_reseller", "dim_date", "fact_sales"}
    lines = jobs.write_clean_order_lines(spark, folder, wh)
    assert lines.count() == spark.read.parquet(f"{folder}/order_line.parquet").select("line_id").distinct().count()
    assert spark.read.parquet(wh.path("order_line_quarantine")).where(F.col("reason").isNull()).count() == 0
    merged = jobs.upsert_current_orders(spark, folder, wh)
    again = jobs.upsert_current_orders(spark, folder, Warehouse(spark, str(tmp_path)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_a_second_run_merges_into_the_stored_orders(spark, tmp_path):
    """Later feeds hold other orders, and an older revision that arrives late."""
    header = Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).order_header
    one = header.limit(1)
    feeds = [one.withColumn("order_id", F.lit(i).cast("long")).withColumn("revision_number", F.lit(r)) for i, r in ((1, 2), (2, 1), (1, 1), (2, 3))]
    for part in (feeds[0].union(feeds[1]), feeds[2], feeds[3]):
        table = jobs.upsert_current_orders(Sources(spark, frames={"order_header": part}), warehouse=Warehouse(spark, str(tmp_path)))
    assert {(r.order_id, r.revision_number) for r in table.collect()} == {(1, 2), (2, 3)}
    Warehouse(spark, str(tmp_path)).write("current_orders", feeds[0])  # a run that ends before it is finished
    assert Warehouse(spark, str(tmp_path)).last("current_orders").count() == 2
