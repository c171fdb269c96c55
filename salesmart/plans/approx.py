"""Approximate answers for dashboards, and reproducible sampling for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import round_half_up
from salesmart.operators import latest_revisions
from salesmart.operators.materialize import materialize
from salesmart.operators.orders import distinct_lines
from salesmart.plans.base import order_totals, query
from salesmart.sources import Sources


@query
def approx_distinct_customers_by_month(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per month from HyperLogLog++ sketches (relative s.d. `rsd`)."""
    orders = latest_revisions(src.order_header, ["order_id", "customer_id", "order_date"])
    return (orders.groupBy(F.year("order_date").cast("int").alias("year"),
                           F.month("order_date").cast("int").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers_approx")))


@query
def approx_order_value_quantiles(src: Sources, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per year: exact order count and approximate order-value quantiles (rank error about N / accuracy).

    percentile_approx keeps a mergeable summary per year and partition, so it
    needs no sort of the year's orders; every returned value is an order's value.
    """
    per_order = order_totals(src, ["order_date"])
    g = per_order.groupBy(F.year("order_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("sales", list(quantiles), accuracy).alias("q"))
    names = [f"p{round(p * 100)}" for p in quantiles]
    return g.select("year", "orders", *[round_half_up(F.col("q")[i]).alias(nm) for i, nm in enumerate(names)])


@query
def approx_top_products(src: Sources, min_share: float = 0.01) -> DataFrame:
    """Products carrying at least `min_share` of all distinct order lines, with their line counts.

    Counting distinct lines per product is a partial aggregate after the one
    de-duplication shuffle; the counts are exact, which is within any error bound.
    """
    per_product = materialize(distinct_lines(src.order_line, ["product_id"])
                              .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_approx")))
    total = per_product.agg(F.sum("lines_approx")).scalar()
    return per_product.where(F.col("lines_approx") >= F.lit(min_share) * total)


def keep_with_probability(key, rate: float, seed: int) -> F.Column:
    """A reproducible Bernoulli draw per key: hash(key, seed) mapped to [0, 1) is below `rate`.

    The draw depends only on the key, so a task retried after an executor loss
    keeps exactly the same rows.
    """
    unit = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return unit < F.lit(rate)


@query
def audit_sample_lines(src: Sources, rate: float = 0.01, seed: int = 17) -> DataFrame:
    """A uniform random sample of distinct order lines, each kept independently with probability `rate`."""
    lines = distinct_lines(src.order_line)
    return lines.where(keep_with_probability(F.col("line_id"), rate, seed))
