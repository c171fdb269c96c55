"""Operational reports: payment methods, discounts, shipping, sales people and ship methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import mean, pct, round_half_up
from salesmart.operators import latest_revisions
from salesmart.operators.orders import distinct_lines
from salesmart.plans import sqltext as q
from salesmart.plans.base import current_orders_of, order_totals, products, query, sales_lines
from salesmart.sources import Sources


def unified_card_type(card_type) -> F.Column:
    """Card type without edge white space and in lower case; NULL when NULL or blank."""
    t = F.lower(F.regexp_replace(card_type, r"^\s+|\s+$", ""))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


@query
def payment_method_sales(src: Sources) -> DataFrame:
    """Orders with lines, units and sales per unified card type, one bucket for no known card."""
    per_card = (order_totals(src, ["credit_card_id"])
                .groupBy("credit_card_id")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                     F.sum("sales").alias("sales")))
    cards = src.credit_card.select(F.col("card_id").alias("credit_card_id"), "card_type")
    g = (per_card.join(cards, "credit_card_id", "left")
         .groupBy(unified_card_type(F.col("card_type")).alias("payment_method"))
         .agg(F.sum("orders").cast("long").alias("orders"), F.sum("units").cast("long").alias("units"),
              F.sum("sales").alias("sales")))
    return g.select("payment_method", "orders", "units", round_half_up("sales").alias("sales"))


PAYMENT_METHOD_SALES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, po AS (SELECT o.order_id, o.credit_card_id, sum(l.order_qty) AS u, sum(l.line_total) AS s
         FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT nullif(lower(regexp_replace(c.card_type, '^\\s+|\\s+$', '', 'g')), '') AS payment_method,
       count(*) AS orders, CAST(sum(po.u) AS BIGINT) AS units, {q.r2('sum(po.s)')} AS sales
FROM po LEFT JOIN credit_card c ON po.credit_card_id = c.card_id GROUP BY 1
"""


@query
def discount_impact_by_category(src: Sources) -> DataFrame:
    """Gross, net and discounted revenue per category (NULL its own group), with the discount share."""
    per_product = (distinct_lines(src.order_line, ["product_id", "unit_price", "order_qty", "line_total"])
                   .groupBy("product_id")
                   .agg(F.sum(F.col("unit_price") * F.col("order_qty")).alias("gross"),
                        F.sum("line_total").alias("net")))
    g = (per_product.join(products(src, ["category_name"]), "product_id")
         .groupBy(F.col("category_name").alias("category"))
         .agg(F.sum("gross").alias("gross"), F.sum("net").alias("net")))
    discount = F.col("gross") - F.col("net")
    return g.select("category", round_half_up("gross").alias("gross"), round_half_up("net").alias("net"),
                    round_half_up(discount).alias("discount"), pct(discount, F.col("gross")).alias("discount_pct"))


DISCOUNT_IMPACT_BY_CATEGORY_SQL = q.with_(q.DISTINCT_LINES) + f"""
, g AS (SELECT p.category_name AS category, sum(l.unit_price * l.order_qty) AS gross, sum(l.line_total) AS net
        FROM l JOIN product p ON l.product_id = p.product_id GROUP BY 1)
SELECT category, {q.r2('gross')} AS gross, {q.r2('net')} AS net, {q.r2('gross - net')} AS discount,
       {q.ratio('gross - net', 'gross')} AS discount_pct FROM g
"""


@query
def shipping_lead_time_by_territory(src: Sources) -> DataFrame:
    """Shipped orders, mean calendar days from order to shipment and share shipped after due, per territory."""
    orders = latest_revisions(src.order_header, ["order_id", "order_date", "due_date", "ship_date", "territory_id"])
    territory = src.lookup("territory").select("territory_id", F.col("name").alias("region"))
    shipped = (orders.where(F.col("ship_date").isNotNull()).join(territory, "territory_id")
               .withColumn("lead", F.datediff(F.to_date("ship_date"), F.to_date("order_date")))
               .withColumn("late", F.col("ship_date") > F.col("due_date")))
    g = shipped.groupBy("territory_id", "region").agg(
        F.count(F.lit(1)).alias("shipped_orders"), F.sum("lead").alias("lead_sum"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"))
    return g.select("territory_id", "region", "shipped_orders",
                    mean(F.col("lead_sum").cast("decimal(20,0)"), "shipped_orders").alias("avg_lead_days"),
                    "late_orders", pct("late_orders", "shipped_orders").alias("late_pct"))


SHIPPING_LEAD_TIME_BY_TERRITORY_SQL = q.with_(q.CURRENT_ORDERS) + f"""
, s AS (SELECT o.territory_id, t.name AS region, date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE)) AS lead,
               o.ship_date > o.due_date AS late
        FROM o JOIN territory t ON t.territory_id = o.territory_id WHERE o.ship_date IS NOT NULL)
SELECT territory_id, region, count(*) AS shipped_orders, {q.ratio('CAST(sum(lead) AS DECIMAL(20,0))', 'count(*)', 1)} AS avg_lead_days,
       count(*) FILTER (WHERE late) AS late_orders, {q.ratio('count(*) FILTER (WHERE late)', 'count(*)')} AS late_pct
FROM s GROUP BY 1, 2
"""


@query
def late_shipments(src: Sources) -> DataFrame:
    """Current orders shipped after their due date, with calendar days late."""
    orders = latest_revisions(src.order_header, ["order_id", "customer_id", "order_date", "due_date", "ship_date"])
    return (orders.where(F.col("ship_date").isNotNull() & (F.col("ship_date") > F.col("due_date")))
            .select("order_id", "customer_id", "order_date", "due_date", "ship_date",
                    F.datediff(F.to_date("ship_date"), F.to_date("due_date")).cast("int").alias("days_late")))


LATE_SHIPMENTS_SQL = q.with_(q.CURRENT_ORDERS) + """
SELECT order_id, customer_id, order_date, due_date, ship_date,
       CAST(date_diff('day', CAST(due_date AS DATE), CAST(ship_date AS DATE)) AS INTEGER) AS days_late
FROM o WHERE ship_date IS NOT NULL AND ship_date > due_date
"""


@query
def salesperson_sales(src: Sources) -> DataFrame:
    """Orders with lines, distinct stores served, units and sales per sales person."""
    per_pc = (order_totals(src, ["sales_person_id", "customer_id"])
              .where(F.col("sales_person_id").isNotNull())
              .groupBy("sales_person_id", "customer_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("sales").alias("sales")))
    customers = src.sales_customer.select("customer_id", "store_id")
    g = (per_pc.join(customers, "customer_id", "left").groupBy("sales_person_id")
         .agg(F.sum("orders").cast("long").alias("orders"), F.countDistinct("store_id").alias("stores"),
              F.sum("units").cast("long").alias("units"), F.sum("sales").alias("sales")))
    return g.select("sales_person_id", "orders", "stores", "units", round_half_up("sales").alias("sales"))


SALESPERSON_SALES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT o.sales_person_id, count(DISTINCT o.order_id) AS orders, count(DISTINCT c.store_id) AS stores,
       CAST(sum(l.order_qty) AS BIGINT) AS units, {q.r2('sum(l.line_total)')} AS sales
FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN sales_customer c ON c.customer_id = o.customer_id
WHERE o.sales_person_id IS NOT NULL GROUP BY 1
"""


@query
def sales_by_ship_method(src: Sources) -> DataFrame:
    """Current orders (with or without lines), freight and line sales per shipping method."""
    per_order = order_totals(src, ["ship_method", "freight"], how="right")
    g = per_order.groupBy("ship_method").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("freight").alias("freight"), F.sum("sales").alias("sales"))
    return g.select("ship_method", "orders", round_half_up("freight").alias("freight"),
                    round_half_up("sales").alias("sales"))


SALES_BY_SHIP_METHOD_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, pl AS (SELECT order_id, sum(line_total) AS s FROM l GROUP BY 1)
SELECT o.ship_method, count(*) AS orders, {q.r2('sum(o.freight)')} AS freight, {q.r2('coalesce(sum(pl.s), 0)')} AS sales
FROM o LEFT JOIN pl ON pl.order_id = o.order_id GROUP BY 1
"""


@query
def delivery_time_by_ship_method(src: Sources) -> DataFrame:
    """Shipped orders, mean days from order to shipment and share shipped late, per method and year."""
    shipped = current_orders_of(src, ["ship_method", "order_date", "ship_date", "due_date"]).where("ship_date is not null")
    g = shipped.groupBy("ship_method", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("shipped_orders"), F.sum(F.datediff("ship_date", "order_date")).alias("days"),
        F.count_if(F.col("ship_date") > F.col("due_date")).alias("late"))
    return g.select("ship_method", "year", "shipped_orders", mean(F.col("days"), F.col("shipped_orders")).alias("avg_lead_days"),
                    pct(F.col("late"), F.col("shipped_orders")).alias("late_pct"))


DELIVERY_TIME_BY_SHIP_METHOD_SQL = q.with_(q.CURRENT_ORDERS) + """
SELECT ship_method, CAST(year(order_date) AS INT) AS year, count(*) AS shipped_orders,
       CAST(round(CAST(sum(date_diff('day', order_date, ship_date)) AS DECIMAL(18,0)) / count(*), 2) AS DECIMAL(38,2)) AS avg_lead_days,
       CAST(round(100.0 * count(*) FILTER (ship_date > due_date) / count(*), 2) AS DECIMAL(38,2)) AS late_pct
FROM o WHERE ship_date IS NOT NULL GROUP BY 1, 2
"""


@query
def promotion_sales_by_offer(src: Sources) -> DataFrame:
    """Monthly lines, units, sales and discount given per special offer, unknown offers included."""
    lines = sales_lines(src, ["special_offer_id", "unit_price", "order_qty", "line_total"], ["order_date"])
    g = lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "special_offer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_qty").cast("long").alias("units"), F.sum("line_total").alias("sales"),
        F.sum(F.col("unit_price") * F.col("order_qty")).alias("gross"))
    offers = src.lookup("special_offer").select(F.col("special_offer_id").cast("int").alias("special_offer_id"), "description")
    return g.join(offers, "special_offer_id", "left").select(
        "year", "month", "special_offer_id", "description", "lines", "units", round_half_up("sales").alias("sales"),
        round_half_up(F.col("gross") - F.col("sales")).alias("discount"))


PROMOTION_SALES_BY_OFFER_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT CAST(year(o.order_date) AS INT) AS year, CAST(month(o.order_date) AS INT) AS month, l.special_offer_id,
       any_value(s.description) AS description, count(*) AS lines, CAST(sum(l.order_qty) AS BIGINT) AS units,
       {q.r2('sum(l.line_total)')} AS sales, {q.r2('sum(l.unit_price * l.order_qty - l.line_total)')} AS discount
FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN special_offer s ON s.special_offer_id = l.special_offer_id GROUP BY 1, 2, 3
"""


@query
def promotion_discount_audit(src: Sources) -> DataFrame:
    """Discounted lines that their special offer does not cover, with the first rule that they break."""
    lines = sales_lines(src, ["special_offer_id", "unit_price", "order_qty", "unit_price_discount", "line_total"],
                        ["order_date"]).where("unit_price_discount > 0")
    offers = src.lookup("special_offer").select(
        F.col("special_offer_id").cast("int").alias("special_offer_id"), "max_discount", "start_date", "end_date",
        F.lit(True).alias("known"))
    reason = (F.when(F.col("known").isNull(), "unknown_offer")
              .when((F.col("order_date") < F.col("start_date")) | (F.col("order_date") > F.col("end_date")), "outside_dates")
              .when(F.col("unit_price_discount") > F.col("max_discount"), "discount_too_high"))
    amount = (F.col("unit_price") * F.col("order_qty") - F.col("line_total")).cast("decimal(38,6)")
    return lines.join(offers, "special_offer_id", "left").withColumn("reason", reason).where("reason is not null").select(
        "line_id", "order_id", "special_offer_id", "order_date", "unit_price_discount", amount.alias("discount_amount"), "reason")


PROMOTION_DISCOUNT_AUDIT_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + """
, checked AS (
    SELECT l.line_id, l.order_id, l.special_offer_id, o.order_date, l.unit_price_discount,
           CAST(l.unit_price * l.order_qty - l.line_total AS DECIMAL(38,6)) AS discount_amount,
           CASE WHEN s.special_offer_id IS NULL THEN 'unknown_offer'
                WHEN o.order_date < s.start_date OR o.order_date > s.end_date THEN 'outside_dates'
                WHEN l.unit_price_discount > s.max_discount THEN 'discount_too_high' END AS reason
    FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN special_offer s ON s.special_offer_id = l.special_offer_id
    WHERE l.unit_price_discount > 0)
SELECT * FROM checked WHERE reason IS NOT NULL
"""
