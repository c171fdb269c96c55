"""The wide sales table for dashboards, what a load of the fact lost, and stock levels against demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import round_half_up
from salesmart.functions.text import full_name
from salesmart.operators import cost_at, distinct_versions, with_cost_versions
from salesmart.plans import sqltext as q
from salesmart.plans.analyses import INTERNET_LABEL, RESELLER_LABEL
from salesmart.plans.base import current_orders_of, lines_of, products, query, sales_lines
from salesmart.sources import Sources


@query
def sales_mart(src: Sources) -> DataFrame:
    """Every sales line with its date, channel, buyer, region, product, cost and profit, ready without further joins.

    The buyer is resolved per customer before orders are joined, and products carry their cost
    versions as an array, so each line is looked up once and stays one row.
    """
    stores = src.store.select(F.col("entity_id").alias("store_id"), F.col("name").alias("store_name"))
    people = src.person.select(F.col("entity_id").alias("person_id"), full_name("first_name", "middle_name", "last_name").alias("person_name"))
    buyers = (src.sales_customer.select("customer_id", "store_id", "person_id").join(stores, "store_id", "left")
              .join(people, "person_id", "left").select("customer_id", F.coalesce("store_name", "person_name").alias("buyer")))
    regions = src.lookup("territory").select("territory_id", F.col("name").alias("region"), F.col("country_name").alias("country"))
    orders = (current_orders_of(src, ["order_date", "online_order_flag", "customer_id", "territory_id"])
              .join(regions, "territory_id").join(buyers, "customer_id"))
    catalogue = with_cost_versions(products(src, ["product_number", "name", "subcategory_name", "category_name", "standard_cost"]),
                                   distinct_versions(src.lookup("cost_history")))
    lines = (lines_of(src, ["order_id", "product_id", "order_qty", "line_total"], cluster_by_order=True)
             .join(orders, "order_id").join(F.broadcast(catalogue) if src.is_small("product") else catalogue, "product_id"))
    cost = (F.col("order_qty") * cost_at("order_date")).cast("decimal(30,4)")
    return lines.select(
        "line_id", "order_id", "order_date", F.when(~F.col("online_order_flag"), RESELLER_LABEL).otherwise(INTERNET_LABEL).alias("channel"),
        "buyer", "region", "country", F.col("product_number").alias("sku"), F.col("name").alias("product"),
        F.col("subcategory_name").alias("subcategory"), F.col("category_name").alias("category"), F.col("order_qty").alias("units"),
        F.col("line_total").alias("sales"), cost.alias("cost"), (F.col("line_total") - cost).cast("decimal(38,6)").alias("profit"))


SALES_MART_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES, q.DISTINCT_COSTS) + f"""
, v AS (SELECT l.line_id, max_by(ch.standard_cost, ch.start_date) AS cost
        FROM l JOIN o ON l.order_id = o.order_id JOIN ch ON ch.product_id = l.product_id AND o.order_date >= ch.start_date
             AND (ch.end_date IS NULL OR o.order_date <= ch.end_date) GROUP BY 1)
SELECT l.line_id, l.order_id, o.order_date, CASE WHEN o.online_order_flag = false THEN '{RESELLER_LABEL}' ELSE '{INTERNET_LABEL}' END AS channel,
       coalesce(s.name, CASE WHEN n.entity_id IS NOT NULL THEN coalesce(n.first_name, '') || ' ' || coalesce(n.middle_name || ' ', '')
                || coalesce(n.last_name, '') END) AS buyer, t.name AS region, t.country_name AS country, p.product_number AS sku,
       p.name AS product, p.subcategory_name AS subcategory, p.category_name AS category, l.order_qty AS units, l.line_total AS sales,
       CAST(l.order_qty * coalesce(v.cost, p.standard_cost) AS DECIMAL(30,4)) AS cost,
       CAST(l.line_total - l.order_qty * coalesce(v.cost, p.standard_cost) AS DECIMAL(38,6)) AS profit
FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id JOIN sales_customer c ON o.customer_id = c.customer_id
JOIN territory t ON o.territory_id = t.territory_id LEFT JOIN store s ON c.store_id = s.entity_id
LEFT JOIN person n ON c.person_id = n.entity_id LEFT JOIN v ON l.line_id = v.line_id
"""

#: What can become of a line on its way into the sales fact, in the order in which reasons count.
OUTCOMES = ("no_order", "no_product", "no_customer", "no_territory", "in_fact")


@query
def fact_sales_reconciliation(src: Sources) -> DataFrame:
    """How many lines, units and sales reached the sales fact, and what each missing match cost.

    Customers and territories are matched once per order, not per line.
    """
    orders = (current_orders_of(src, ["customer_id", "territory_id"])
              .join(src.sales_customer.select("customer_id", F.lit(True).alias("has_customer")), "customer_id", "left")
              .join(src.lookup("territory").select("territory_id", F.lit(True).alias("has_territory")), "territory_id", "left")
              .select("order_id", F.lit(True).alias("has_order"), "has_customer", "has_territory"))
    lines = (lines_of(src, ["order_id", "product_id", "order_qty", "line_total"], cluster_by_order=True).join(orders, "order_id", "left")
             .join(products(src, []).withColumn("has_product", F.lit(True)), "product_id", "left"))
    outcome = F.lit(OUTCOMES[-1])
    for name in reversed(OUTCOMES[:-1]):
        outcome = F.when(F.col(f"has_{name.removeprefix('no_')}").isNull(), name).otherwise(outcome)
    found = lines.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_qty").alias("units"), round_half_up(F.sum("line_total")).alias("sales"))
    every = src.spark.range(1).select(F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
    return every.join(found, "outcome", "left").select(
        "outcome", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("sales", F.lit(0).cast("decimal(38,2)")).alias("sales"))


FACT_SALES_RECONCILIATION_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, x AS (SELECT l.*, CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN p.product_id IS NULL THEN 'no_product'
               WHEN c.customer_id IS NULL THEN 'no_customer' WHEN t.territory_id IS NULL THEN 'no_territory' ELSE 'in_fact' END AS outcome
        FROM l LEFT JOIN o ON l.order_id = o.order_id LEFT JOIN product p ON l.product_id = p.product_id
        LEFT JOIN sales_customer c ON o.customer_id = c.customer_id LEFT JOIN territory t ON o.territory_id = t.territory_id)
SELECT e.outcome, count(x.line_id) AS lines, CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS units, {q.r2('coalesce(sum(line_total), 0)')} AS sales
FROM (SELECT unnest({list(OUTCOMES)}) AS outcome) e LEFT JOIN x ON x.outcome = e.outcome GROUP BY 1
"""


@query
def reorder_point_review(src: Sources, lead_days: int = 30) -> DataFrame:
    """Each product's reorder point beside its highest demand over one replenishment time of `lead_days` days.

    Units are summed per product and day first, so a window only spans a product's selling days.
    """
    daily = (sales_lines(src, ["product_id", "order_qty"], ["order_date"])
             .groupBy("product_id", F.to_date("order_date").alias("day")).agg(F.sum("order_qty").alias("units")))
    ahead = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(0, lead_days - 1)
    peaks = (daily.withColumn("units", F.sum("units").over(ahead)).groupBy("product_id")
             .agg(F.max("units").alias("peak"), F.min(F.struct((-F.col("units")).alias("minus"), "day"))["day"].alias("peak_start")))
    peak = F.coalesce("peak", F.lit(0)).cast("long")
    return products(src, ["name", "reorder_point"]).join(peaks, "product_id", "left").select(
        "product_id", F.col("name").alias("product"), "reorder_point", peak.alias("peak_units"), "peak_start",
        F.greatest(F.lit(0), peak - F.col("reorder_point")).cast("long").alias("short_units"))


REORDER_POINT_REVIEW_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + """
, d AS (SELECT l.product_id, CAST(o.order_date AS DATE) AS day, sum(order_qty) AS u FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
, w AS (SELECT a.product_id, a.day, sum(b.u) AS u FROM d a JOIN d b ON a.product_id = b.product_id AND b.day BETWEEN a.day AND a.day + 29 GROUP BY 1, 2)
, m AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY u DESC, day) = 1)
SELECT p.product_id, p.name AS product, p.reorder_point, CAST(coalesce(m.u, 0) AS BIGINT) AS peak_units, m.day AS peak_start,
       CAST(greatest(0, coalesce(m.u, 0) - p.reorder_point) AS BIGINT) AS short_units
FROM product p LEFT JOIN m ON p.product_id = m.product_id
"""
