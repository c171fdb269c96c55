"""Batch jobs that persist their results as tables.

Each job takes a SparkSession and the folder of the raw source files, writes its
tables through a `Warehouse` (a new run folder under the warehouse root) and
returns a DataFrame over what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import distinct_lines, latest_revisions
from salesmart.plans import analyses, mart, model, quality
from salesmart.sinks import Warehouse
from salesmart.sources import TABLE_NAMES, Sources

# The fifteen business questions, in the order the questions are numbered.
QUESTIONS = (
    ("best_month_per_year", analyses.best_month_per_year),
    ("best_year", analyses.best_year),
    ("top_countries", analyses.top_countries),
    ("bottom_regions", analyses.bottom_regions),
    ("restock_subcategory", analyses.restock_subcategory),
    ("least_sold_products", analyses.least_sold_products),
    ("payment_method_usage", analyses.payment_method_usage),
    ("top_resellers", analyses.top_resellers),
    ("reseller_sales_by_country", analyses.reseller_sales_by_country),
    ("sales_by_channel", analyses.sales_by_channel),
    ("category_margin", analyses.category_margin),
    ("top_category", analyses.top_category),
    ("catalog_margin", analyses.catalog_margin),
    ("top_profit_products", analyses.top_profit_products),
    ("sales_by_color", analyses.sales_by_color),
)

STAR_SCHEMA = (
    ("dim_territory", model.dim_territory),
    ("dim_customer", model.dim_customer),
    ("dim_product", model.dim_product),
    ("dim_reseller", model.dim_reseller),
    ("dim_date", model.dim_date),
    ("fact_sales", model.fact_sales),
)


def _row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    return reduce(DataFrame.unionByName, counts)


def load_sources(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Read the twelve raw sources with their declared schemas and write each as a typed table.

    A missing or mistyped column fails that table's load; rows are copied as they
    are, copies included.  Returns one row per table with the rows written.
    """
    wh = warehouse or Warehouse(spark)
    src = Sources(spark, path)
    written = [(name, wh.write(name, src.check_every_file(name))) for name in TABLE_NAMES]
    return _row_counts(written)


def build_star_schema(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the sources, then write the dimensions and the sales fact; returns their row counts."""
    wh = warehouse or Warehouse(spark)
    typed = {name: wh.write(f"source_{name}", Sources(spark, path).table(name)) for name in TABLE_NAMES}
    src = Sources(spark, frames=typed)
    return _row_counts([(name, wh.write(name, build(src))) for name, build in STAR_SCHEMA])


def _line_snapshot(src: Sources) -> DataFrame:
    """One row per order line, the lines of an order side by side: they take less room when written and shuffled."""
    return distinct_lines(src.order_line, cluster_by_order=True).select(*src.order_line.columns)


def sales_questions_report(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Answer the fifteen business questions over one snapshot and write each answer as a table.

    The snapshot is written once at the start: the current revision of every
    order and one row per order line, so every answer sees the same rows and
    none repeats the de-duplication.  The catalogue tables are read once through
    the same Sources.  Each answer is small and keeps its question's row order
    in a single file.
    """
    wh = warehouse or Warehouse(spark)
    base = Sources(spark, path)
    frames = {name: base.table(name) for name in TABLE_NAMES}
    frames["order_header"] = wh.write("snapshot_current_orders", latest_revisions(base.order_header))
    frames["order_line"] = wh.write("snapshot_order_lines", _line_snapshot(base))
    src = Sources(spark, frames=frames, normalized=True)
    written = [(name, wh.write(name, question(src).coalesce(1))) for name, question in QUESTIONS]
    return _row_counts(written)


def _write_one(table: str, build):
    def job(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
        return (warehouse or Warehouse(spark)).write(table, build(spark, path))
    job.__name__ = f"write_{table}"
    job.__doc__ = f"Build {table} from the sources in `path` and write it as a table."
    return job


write_dim_territory = _write_one("dim_territory", model.dim_territory)
write_dim_customer = _write_one("dim_customer", model.dim_customer)
write_dim_product = _write_one("dim_product", model.dim_product)
write_dim_reseller = _write_one("dim_reseller", model.dim_reseller)
write_dim_date = _write_one("dim_date", model.dim_date)
write_dim_product_history = _write_one("dim_product_history", model.dim_product_history)
write_fact_sales = _write_one("fact_sales", model.fact_sales)
write_fact_sales_historical_cost = _write_one("fact_sales_historical_cost", model.fact_sales_historical_cost)
write_sales_mart = _write_one("sales_mart", mart.sales_mart)
write_late_order_report = _write_one("late_orders", quality.late_order_report)


def upsert_current_orders(source: SparkSession | Sources, path: str | None = None,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the order header feed into the current-orders table of the warehouse.

    The table that the last finished run left is read, an arriving revision replaces an order only
    if it is higher, and the result is a new version of the table.  A run that fails before its end
    leaves the last version as it was.
    """
    src = Sources.of(source, path)
    warehouse = warehouse or Warehouse(src.spark)
    written = warehouse.write("current_orders", quality.merge_current_orders(warehouse.last("current_orders"), src.order_header))
    warehouse.finish("current_orders")
    return written


def write_clean_order_lines(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write valid lines and rejected lines (with reason); return every distinct line with its reason."""
    wh = warehouse or Warehouse(spark)
    clean, rejected = quality.split_order_lines(Sources(spark, path))
    clean = wh.write("clean_order_lines", clean)
    rejected = wh.write("order_line_quarantine", rejected)
    cols = ["line_id", "order_id", "product_id"]
    return clean.select(*cols, F.lit(None).cast("string").alias("reason")).unionByName(
        rejected.select(*cols, "reason"))


def write_validated_orders(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write failing current orders with their reason to a quarantine table; return every order's reason."""
    wh = warehouse or Warehouse(spark)
    src = Sources(spark, path)
    wh.write("order_quarantine", quality.order_quarantine(src))
    return quality.validate_orders(src)
