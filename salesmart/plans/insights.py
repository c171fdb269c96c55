"""Further sales questions on the same model: price realisation, store geography roll-ups
and customer lifetime value at historical cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import pct, round_half_up
from salesmart.functions.dates import month_start
from salesmart.operators import attach_geography, cost_at
from salesmart.operators.history import value_at, with_versions
from salesmart.plans import sqltext as q
from salesmart.plans.base import costed_products, products, query, sales_lines
from salesmart.sources import Sources


@query
def price_realisation_by_product(src: Sources) -> DataFrame:
    """Per product and month: sales against the list price in force on the order date.

    The list price of a line is that of the price version in force on its order
    date (start <= date <= end, NULL end open; versions without a start are
    ignored; with several in force the latest start wins, then the higher price),
    else the product's current list price.  realisation_pct = 100 × sales /
    Σ order_qty × list price, NULL when that is 0.
    """
    prices = src.lookup("price_history").where(F.col("start_date").isNotNull()).withColumnRenamed("list_price", "version_price")
    catalogue = with_versions(products(src, ["list_price"]).dropDuplicates(["product_id"]), prices, "version_price", "price_versions")
    priced = (sales_lines(src, ["product_id", "order_qty", "line_total"], ["order_date"])
              .join(F.broadcast(catalogue) if src.is_small("product") else catalogue, "product_id"))
    unit_list = value_at("price_versions", "order_date", "list_price")
    g = priced.groupBy("product_id", F.year("order_date").cast("int").alias("year"),
                       F.month("order_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_qty").cast("long").alias("units"),
        F.sum("line_total").alias("sales"), F.sum(F.col("order_qty") * unit_list).alias("list_value"))
    return g.select("product_id", "year", "month", "lines", "units", round_half_up("sales").alias("sales"),
                    round_half_up("list_value").alias("list_value"),
                    pct(F.col("sales"), F.col("list_value")).alias("realisation_pct"))


PRICE_REALISATION_BY_PRODUCT_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, j AS (SELECT l.line_id, l.product_id, o.order_date, l.order_qty, l.line_total, p.list_price,
               max_by(ph.list_price, (ph.start_date, ph.list_price)) AS vp
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        LEFT JOIN price_history ph ON ph.product_id = l.product_id AND ph.start_date IS NOT NULL
             AND o.order_date >= ph.start_date AND (ph.end_date IS NULL OR o.order_date <= ph.end_date)
        GROUP BY 1, 2, 3, 4, 5, 6)
, g AS (SELECT product_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
               count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS units, sum(line_total) AS s,
               sum(order_qty * coalesce(vp, list_price)) AS lv FROM j GROUP BY 1, 2, 3)
SELECT product_id, year, month, lines, units, {q.r2('s')} AS sales, {q.r2('lv')} AS list_value,
       {q.ratio('s', 'lv')} AS realisation_pct FROM g
"""


@query
def store_sales_by_state_rollup(src: Sources) -> DataFrame:
    """Store sales by country and state of the store's addresses, with country subtotals and a total.

    A line counts once per address row of its store, as in reseller_sales_by_country.
    Sales are summed per store before the address fan-out.
    """
    per_customer = (sales_lines(src, ["order_qty", "line_total"], ["customer_id"])
                    .groupBy("customer_id").agg(F.sum("line_total").alias("sales"), F.sum("order_qty").alias("units")))
    customers = src.sales_customer.where(F.col("store_id").isNotNull()).select("customer_id", "store_id")
    stores = src.store.select(F.col("entity_id").alias("store_id"))
    per_store = (per_customer.join(customers, "customer_id").join(stores, "store_id")
                 .groupBy("store_id").agg(F.sum("sales").alias("sales"), F.sum("units").alias("units")))
    located = attach_geography(per_store, "store_id", src.entity_address, src.lookup("state_province"))
    leaf = located.groupBy(F.col("country_region").alias("country"), "state_province").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"))
    rolled = leaf.rollup("country", "state_province").agg(
        F.sum("sales").alias("sales"), F.sum("units").cast("long").alias("units"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "state").when(F.col("gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "state_province", round_half_up("sales").alias("sales"),
                         "units")


STORE_SALES_BY_STATE_ROLLUP_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT CASE grouping(sp.country_name, sp.name) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       sp.country_name AS country, sp.name AS state_province, {q.r2('sum(l.line_total)')} AS sales,
       CAST(sum(l.order_qty) AS BIGINT) AS units
FROM l JOIN o ON l.order_id = o.order_id JOIN sales_customer c ON o.customer_id = c.customer_id
JOIN store s ON c.store_id = s.entity_id JOIN entity_address a ON a.entity_id = s.entity_id
JOIN state_province sp ON a.state_province_id = sp.state_province_id
GROUP BY ROLLUP (sp.country_name, sp.name)
"""


@query
def customer_lifetime_value(src: Sources) -> DataFrame:
    """Per customer with a matched line: orders, active months, sales, cost at historical cost and margin.

    Each line is costed once, at the cost version in force on its order date
    (latest start when several are), else at the product's current cost.
    """
    costed = (sales_lines(src, ["product_id", "order_qty", "line_total"], ["customer_id", "order_date"])
              .join(costed_products(src), "product_id"))
    per_order = costed.groupBy("order_id", "customer_id", month_start("order_date").alias("month")).agg(
        F.sum("line_total").alias("sales"), F.sum(F.col("order_qty") * cost_at("order_date")).alias("cost"))
    g = per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), F.countDistinct("month").alias("months_active"),
        F.sum("sales").alias("sales"), F.sum("cost").alias("cost"))
    profit = F.col("sales") - F.col("cost")
    return g.select("customer_id", "orders", F.col("months_active").cast("long"),
                    round_half_up("sales").alias("sales"), round_half_up("cost").alias("cost"),
                    round_half_up(profit).alias("profit"), pct(profit, F.col("sales")).alias("margin_pct"))


CUSTOMER_LIFETIME_VALUE_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES, q.DISTINCT_COSTS) + f"""
, j AS (SELECT l.line_id, l.order_id, o.customer_id, o.order_date, l.line_total, l.order_qty, p.standard_cost,
               max_by(ch.standard_cost, ch.start_date) AS vc
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        LEFT JOIN ch ON ch.product_id = l.product_id AND o.order_date >= ch.start_date
             AND (ch.end_date IS NULL OR o.order_date <= ch.end_date)
        GROUP BY 1, 2, 3, 4, 5, 6, 7)
, g AS (SELECT customer_id, count(DISTINCT order_id) AS orders, count(DISTINCT date_trunc('month', order_date)) AS months_active,
               sum(line_total) AS s, sum(order_qty * coalesce(vc, standard_cost)) AS c FROM j GROUP BY 1)
SELECT customer_id, orders, CAST(months_active AS BIGINT) AS months_active, {q.r2('s')} AS sales, {q.r2('c')} AS cost,
       {q.r2('s - c')} AS profit, {q.ratio('s - c', 's')} AS margin_pct FROM g
"""


@query
def margin_by_channel_month(src: Sources) -> DataFrame:
    """Monthly sales, cost at historical cost, profit and margin per stored online flag (NULL apart).

    Each line is costed once, at the cost version in force on its order date
    (latest start when several are), else at the product's current cost.
    """
    costed = (sales_lines(src, ["product_id", "order_qty", "line_total"], ["order_date", "online_order_flag"])
              .join(costed_products(src), "product_id"))
    g = costed.groupBy(F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month"),
                       F.col("online_order_flag").alias("is_online")).agg(
        F.sum("line_total").alias("sales"), F.sum(F.col("order_qty") * cost_at("order_date")).alias("cost"))
    profit = F.col("sales") - F.col("cost")
    return g.select("year", "month", "is_online", round_half_up("sales").alias("sales"),
                    round_half_up("cost").alias("cost"), round_half_up(profit).alias("profit"),
                    pct(profit, F.col("sales")).alias("margin_pct"))


MARGIN_BY_CHANNEL_MONTH_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES, q.DISTINCT_COSTS) + f"""
, j AS (SELECT l.line_id, o.order_date, o.online_order_flag, l.line_total, l.order_qty, p.standard_cost,
               max_by(ch.standard_cost, ch.start_date) AS vc
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        LEFT JOIN ch ON ch.product_id = l.product_id AND o.order_date >= ch.start_date
             AND (ch.end_date IS NULL OR o.order_date <= ch.end_date)
        GROUP BY 1, 2, 3, 4, 5, 6)
, g AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
               online_order_flag AS is_online, sum(line_total) AS s, sum(order_qty * coalesce(vc, standard_cost)) AS c
        FROM j GROUP BY 1, 2, 3)
SELECT year, month, is_online, {q.r2('s')} AS sales, {q.r2('c')} AS cost, {q.r2('s - c')} AS profit,
       {q.ratio('s - c', 's')} AS margin_pct FROM g
"""
