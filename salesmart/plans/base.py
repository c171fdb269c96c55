"""Building blocks shared by the query plans.

Every query is a function of a `Sources` snapshot and keyword parameters that
returns a lazy DataFrame.  The `query` decorator also lets it be called as
fn(spark, folder) on a folder of source files.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.history import distinct_versions, with_cost_versions
from salesmart.operators.orders import distinct_lines, latest_revisions
from salesmart.sources import Sources


def query(fn):
    """Accept either a Sources snapshot or (SparkSession, folder of source files)."""

    @functools.wraps(fn)
    def run(source, path: str | None = None, **params) -> DataFrame:
        return fn(Sources.of(source, path), **params)

    return run


def current_orders_of(src: Sources, cols: Sequence[str]) -> DataFrame:
    """Each order's current revision with the given columns (a projection on a normalised snapshot)."""
    cols = list(dict.fromkeys(["order_id", *cols]))
    if src.normalized:
        return src.order_header.select(*cols)
    return latest_revisions(src.order_header, cols)


def lines_of(src: Sources, cols: Sequence[str], cluster_by_order: bool = False) -> DataFrame:
    """One row per line_id with the given columns (a projection on a normalised snapshot)."""
    if src.normalized:
        return src.order_line.select(*dict.fromkeys(["line_id", *cols]))
    return distinct_lines(src.order_line, cols, cluster_by_order=cluster_by_order)


def sales_lines(src: Sources, line_cols: Sequence[str], order_cols: Sequence[str],
                how: str = "inner") -> DataFrame:
    """Distinct order lines joined on order_id to the latest revision of their order.

    Copies of lines and of order revisions are collapsed by aggregates with a
    map-side step before any shuffle; the join then meets both on order_id.
    """
    lines = lines_of(src, ["order_id", *line_cols], cluster_by_order=True)
    orders = current_orders_of(src, order_cols)
    return lines.join(orders, "order_id", how)


def catalog_lines(src: Sources, line_cols: Sequence[str], product_cols: Sequence[str],
                  categorised: bool = False) -> DataFrame:
    """Distinct order lines (orders not read) joined to their product.

    categorised keeps products whose subcategory_name and category_name are both set.
    """
    lines = lines_of(src, ["product_id", *line_cols])
    product = products(src, product_cols, categorised)
    return lines.join(product, "product_id")


def products(src: Sources, cols: Sequence[str], categorised: bool = False) -> DataFrame:
    """The product catalogue (broadcast once its size is checked), optionally categorised only."""
    product = src.lookup("product")
    if categorised:
        product = product.where(F.col("subcategory_name").isNotNull() & F.col("category_name").isNotNull())
    return product.select(*dict.fromkeys(["product_id", *cols]))


def costed_products(src: Sources, cols: Sequence[str] = ()) -> DataFrame:
    """Each product once, with its current cost and its cost versions as one array; see cost_at."""
    product = products(src, ["standard_cost", *cols]).dropDuplicates(["product_id"])
    costed = with_cost_versions(product, distinct_versions(src.lookup("cost_history")))
    return F.broadcast(costed) if src.is_small("product") else costed


def order_totals(src: Sources, order_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Per current order: its distinct lines' count, units and sales, with order columns.

    Lines are de-duplicated first; the per-order aggregate and the join to the
    orders then share a hash partitioning on order_id.  With how='right' orders without lines are kept
    (lines 0, units 0, sales 0).
    """
    lines = lines_of(src, ["order_id", "order_qty", "line_total"], cluster_by_order=True)
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_qty").cast("long").alias("units"),
        F.sum("line_total").alias("sales"))
    orders = current_orders_of(src, order_cols)
    out = per_order.join(orders, "order_id", how)
    if how in ("right", "right_outer"):
        out = out.fillna({"lines": 0, "units": 0}).withColumn(
            "sales", F.coalesce("sales", F.lit(0).cast("decimal(38,6)")))
    return out
