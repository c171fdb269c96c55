"""Demand planning: smoothed restocking forecasts per subcategory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.operators.materialize import materialize
from salesmart.plans import sqltext as q
from salesmart.plans.base import products, query, sales_lines
from salesmart.sources import Sources


def _monthly_units(src: Sources) -> DataFrame:
    lines = (sales_lines(src, ["product_id", "order_qty"], ["order_date"])
             .join(products(src, ["subcategory_name", "category_name"], categorised=True), "product_id"))
    return lines.groupBy(F.col("subcategory_name").alias("subcategory"), F.col("category_name").alias("category"),
                         month_start("order_date").alias("month")).agg(F.sum("order_qty").alias("units"))


@query
def restock_forecast(src: Sources, alpha: float = 0.3) -> DataFrame:
    """Next month's units per subcategory by simple exponential smoothing of monthly units.

    With months t = 1..T over the whole sales period (0 units where a group has
    none), s_1 = x_1 and s_t = α x_t + (1 − α) s_(t−1) unroll to
    s_T = (1 − α)^(T−1) x_1 + Σ_(t≥2) α (1 − α)^(T−t) x_t, a plain weighted sum per
    group, so months without sales need no rows and no sequential pass is run.
    """
    monthly = materialize(_monthly_units(src))
    first = monthly.agg(F.min("month")).scalar()
    last = monthly.agg(F.max("month")).scalar()
    big_t = F.months_between(last, first).cast("int") + 1
    t = F.months_between("month", first).cast("int") + 1
    decay = F.lit(1.0 - alpha)
    weight = F.when(t == 1, F.pow(decay, big_t - 1)).otherwise(F.lit(alpha) * F.pow(decay, big_t - t))
    g = monthly.groupBy("subcategory", "category").agg(
        F.sum(weight * F.col("units").cast("double")).alias("forecast_units"))
    return g.select("subcategory", "category", F.add_months(last, 1).alias("next_month"), "forecast_units")


RESTOCK_FORECAST_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + """
, m AS (SELECT p.subcategory_name AS subcategory, p.category_name AS category,
               CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(l.order_qty) AS units
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        WHERE p.subcategory_name IS NOT NULL AND p.category_name IS NOT NULL GROUP BY 1, 2, 3)
, span AS (SELECT min(month) AS lo, max(month) AS hi, date_diff('month', min(month), max(month)) + 1 AS n_months FROM m)
, w AS (SELECT m.*, date_diff('month', span.lo, m.month) + 1 AS t, span.n_months, span.hi FROM m, span)
SELECT subcategory, category, CAST(hi + INTERVAL 1 MONTH AS DATE) AS next_month,
       sum(CASE WHEN t = 1 THEN pow(0.7, n_months - 1) ELSE 0.3 * pow(0.7, n_months - t) END * units) AS forecast_units
FROM w GROUP BY subcategory, category, hi
"""
