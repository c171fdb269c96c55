"""The dimensional model: territory, customer, product, reseller and date dimensions and the sales fact.

The keys keep the source's meaning.  The fact's product_key is the product id,
while the product dimension numbers its rows from 210; the fact's customer_key
and reseller_key are both the customer id, while the customer dimension carries
a text code and the reseller dimension the store id.  Only the territory key
matches its dimension, so the fact must not be joined to the other dimensions on
these keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import customer_code, date_key, full_name
from salesmart.functions.dates import day_name, iso_day_of_week, month_name
from salesmart.operators import (
    align_versions, attach_geography, cost_at, distinct_lines, latest_revisions, surrogate_keys, versions_in_force,
    with_cost_versions,
)
from salesmart.operators.history import distinct_versions
from salesmart.plans import sqltext as q
from salesmart.plans.base import products, query
from salesmart.sources import Sources

FACT_COLUMNS = (
    "sales_order_line_key", "reseller_key", "customer_key", "product_key", "order_date_key",
    "due_date_key", "ship_date_key", "sales_territory_key", "order_quantity", "unit_price",
    "extended_amount", "unit_price_discount_pct", "product_standard_cost", "total_product_cost",
    "sales_amount",
)


@query
def dim_territory(src: Sources) -> DataFrame:
    """One row per territory; country_region is the country code, not its name."""
    return src.territory.select(
        "territory_id", F.col("name").alias("region"),
        F.col("country_code").alias("country_region"), F.col("territory_group").alias("group"))


DIM_TERRITORY_SQL = """
SELECT territory_id, name AS region, country_code AS country_region, territory_group AS "group" FROM territory
"""


@query
def dim_customer(src: Sources, prefix: str = "AW", width: int = 8) -> DataFrame:
    """One row per person customer and address row, with a padded code, full name and geography."""
    people = src.person.select(
        F.col("entity_id").alias("person_id"), "first_name", "middle_name", "last_name")
    customers = src.sales_customer.select("customer_id", "person_id").join(people, "person_id")
    located = attach_geography(customers, "person_id", src.entity_address, src.lookup("state_province"))
    return located.select(
        customer_code("customer_id", prefix, width).alias("customer_id"),
        full_name("first_name", "middle_name", "last_name").alias("customer"),
        "city", "state_province", "country_region", "postal_code")


DIM_CUSTOMER_SQL = """
SELECT 'AW' || right('00000000' || CAST(c.customer_id AS VARCHAR), 8) AS customer_id,
       coalesce(p.first_name, '') || ' ' || coalesce(p.middle_name || ' ', '') || coalesce(p.last_name, '') AS customer,
       a.city, sp.name AS state_province, sp.country_name AS country_region, a.postal_code
FROM sales_customer c JOIN person p ON c.person_id = p.entity_id
JOIN entity_address a ON a.entity_id = p.entity_id
JOIN state_province sp ON a.state_province_id = sp.state_province_id
"""


@query
def dim_product(src: Sources, key_offset: int = 209) -> DataFrame:
    """One row per cost version of each categorised product, keyed 210, 211, ... without gaps.

    A product without versions gives one row.  Each row takes the price versions
    starting on its version's start (a versionless row takes price rows with no
    start); several matches multiply the row.  Cost and price fall back to the
    product's current values.
    """
    product = products(src, ["product_number", "name", "standard_cost", "color", "list_price",
                             "model_name", "subcategory_name", "category_name"])
    product = product.where(F.col("subcategory_name").isNotNull())
    costs = src.lookup("cost_history").select("product_id", "start_date", "standard_cost")
    prices = src.lookup("price_history").select("product_id", "start_date", "list_price")
    priced = align_versions(product, costs, prices, key="product_id", start="start_date")
    keyed = surrogate_keys(priced, [F.col("product_id"), F.col("v_start_date").asc_nulls_first()],
                           key="product_key", offset=key_offset)
    return keyed.select(
        "product_key", F.col("product_number").alias("sku"), F.col("name").alias("product"),
        F.coalesce("v_standard_cost", "standard_cost").alias("standard_cost"), "color",
        F.coalesce("w_list_price", "list_price").alias("list_price"),
        F.col("model_name").alias("model"), F.col("subcategory_name").alias("subcategory"),
        F.col("category_name").alias("category"))


DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.product_id, ch.start_date NULLS FIRST) + 209 AS BIGINT) AS product_key,
       p.product_number AS sku, p.name AS product, coalesce(ch.standard_cost, p.standard_cost) AS standard_cost,
       p.color, coalesce(ph.list_price, p.list_price) AS list_price, p.model_name AS model,
       p.subcategory_name AS subcategory, p.category_name AS category
FROM product p LEFT JOIN cost_history ch ON p.product_id = ch.product_id
LEFT JOIN price_history ph ON ph.product_id = p.product_id AND ch.start_date IS NOT DISTINCT FROM ph.start_date
WHERE p.subcategory_name IS NOT NULL
"""


@query
def dim_reseller(src: Sources) -> DataFrame:
    """One row per store and address row, with the constant business type 'Reseller'."""
    stores = src.store.select("entity_id", F.col("name").alias("reseller"))
    located = attach_geography(stores, "entity_id", src.entity_address, src.lookup("state_province"))
    return located.select(
        F.col("entity_id").alias("reseller_key"), F.col("entity_id").alias("reseller_id"),
        F.lit("Reseller").alias("business_type"), "reseller", "city", "state_province",
        "country_region", "postal_code")


DIM_RESELLER_SQL = """
SELECT s.entity_id AS reseller_key, s.entity_id AS reseller_id, 'Reseller' AS business_type, s.name AS reseller,
       a.city, sp.name AS state_province, sp.country_name AS country_region, a.postal_code
FROM store s JOIN entity_address a ON a.entity_id = s.entity_id
JOIN state_province sp ON a.state_province_id = sp.state_province_id
"""


def _fact_orders(src: Sources) -> DataFrame:
    """Current orders whose customer is known and whose territory exists.

    The customer check is a semi join on the (narrow) orders, before the lines
    meet them, so the wide line rows are shuffled only once, on order_id.
    """
    orders = latest_revisions(src.order_header, [
        "order_id", "order_date", "due_date", "ship_date", "customer_id", "territory_id"])
    known = src.sales_customer.select("customer_id")
    territories = src.lookup("territory").select("territory_id")
    return orders.join(known, "customer_id", "left_semi").join(territories, "territory_id", "left_semi")


def _fact_lines(src: Sources) -> DataFrame:
    lines = distinct_lines(src.order_line, [
        "order_id", "product_id", "order_qty", "unit_price", "unit_price_discount", "line_total"],
        cluster_by_order=True)
    return (lines.join(_fact_orders(src), "order_id")
            .join(products(src, ["standard_cost"]), "product_id"))


def _fact_select(df: DataFrame, cost: str) -> DataFrame:
    return df.select(
        F.col("line_id").alias("sales_order_line_key"),
        F.col("customer_id").alias("reseller_key"), F.col("customer_id").alias("customer_key"),
        F.col("product_id").alias("product_key"),
        date_key("order_date").alias("order_date_key"), date_key("due_date").alias("due_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        F.col("territory_id").alias("sales_territory_key"),
        F.col("order_qty").alias("order_quantity"), "unit_price",
        F.col("line_total").alias("extended_amount"),
        F.col("unit_price_discount").alias("unit_price_discount_pct"),
        F.col(cost).alias("product_standard_cost"),
        (F.col(cost) * F.col("order_qty")).cast(T.DecimalType(30, 4)).alias("total_product_cost"),
        F.col("line_total").alias("sales_amount"))


@query
def fact_sales(src: Sources) -> DataFrame:
    """One row per line matching its current order, a product, a known customer and a territory.

    total_product_cost is the product's current standard cost times the quantity.
    """
    return _fact_select(_fact_lines(src), "standard_cost")


_FACT_BASE_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + """
, f AS (SELECT l.*, o.order_date, o.due_date, o.ship_date, o.customer_id, o.territory_id, p.standard_cost AS p_cost
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        WHERE o.customer_id IN (SELECT customer_id FROM sales_customer)
          AND o.territory_id IN (SELECT territory_id FROM territory))
"""


def _fact_sql(cost: str) -> str:
    def key(c):
        return f"CAST(strftime({c}, '%Y%m%d') AS INTEGER)"
    return f"""
SELECT line_id AS sales_order_line_key, customer_id AS reseller_key, customer_id AS customer_key,
       product_id AS product_key, {key('order_date')} AS order_date_key, {key('due_date')} AS due_date_key,
       {key('ship_date')} AS ship_date_key, territory_id AS sales_territory_key, order_qty AS order_quantity,
       unit_price, line_total AS extended_amount, unit_price_discount AS unit_price_discount_pct,
       {cost} AS product_standard_cost, CAST({cost} * order_qty AS DECIMAL(30,4)) AS total_product_cost,
       line_total AS sales_amount
"""


FACT_SALES_SQL = _FACT_BASE_SQL + _fact_sql("p_cost") + "FROM f"


@query
def fact_sales_historical_cost(src: Sources) -> DataFrame:
    """The sales fact costed at the version in force on the order date, one row per line.

    Where versions overlap, the one with the latest start wins; with none in
    force, the product's current cost.  A product brings its versions as one
    array, so lines are neither multiplied nor shuffled for the lookup.
    """
    versions = with_cost_versions(src.lookup("product").select("product_id"), distinct_versions(src.lookup("cost_history")))
    costed = _fact_lines(src).join(F.broadcast(versions) if src.is_small("product") else versions, "product_id")
    return _fact_select(costed.withColumn("unit_cost", cost_at("order_date")), "unit_cost")


FACT_SALES_HISTORICAL_COST_SQL = _FACT_BASE_SQL + """
, ch AS (SELECT DISTINCT * FROM cost_history)
, pick AS (SELECT f.line_id, max_by(ch.standard_cost, ch.start_date) AS v_cost
           FROM f JOIN ch ON ch.product_id = f.product_id AND f.order_date >= ch.start_date
                         AND (ch.end_date IS NULL OR f.order_date <= ch.end_date) GROUP BY f.line_id)
, f2 AS (SELECT f.*, coalesce(pick.v_cost, f.p_cost) AS h_cost FROM f LEFT JOIN pick ON f.line_id = pick.line_id)
""" + _fact_sql("h_cost") + "FROM f2"


@query
def line_cost_at_order_date(src: Sources) -> DataFrame:
    """Each line once per cost version in force on its order date, or once at the current cost."""
    lines = (distinct_lines(src.order_line, ["order_id", "product_id", "order_qty"], cluster_by_order=True)
             .join(latest_revisions(src.order_header, ["order_id", "order_date"]), "order_id")
             .join(products(src, ["standard_cost"]), "product_id"))
    costed = versions_in_force(lines, distinct_versions(src.lookup("cost_history")), at="order_date")
    unit_cost = F.coalesce("version_cost", "standard_cost")
    return costed.select(
        "line_id", "product_id", "order_date", F.col("version_start"),
        unit_cost.alias("unit_cost"),
        (F.col("order_qty") * unit_cost).cast(T.DecimalType(30, 4)).alias("line_cost"))


LINE_COST_AT_ORDER_DATE_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES, q.DISTINCT_COSTS) + """
SELECT l.line_id, l.product_id, o.order_date, ch.start_date AS version_start,
       coalesce(ch.standard_cost, p.standard_cost) AS unit_cost,
       CAST(l.order_qty * coalesce(ch.standard_cost, p.standard_cost) AS DECIMAL(30,4)) AS line_cost
FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
LEFT JOIN ch ON ch.product_id = l.product_id AND o.order_date >= ch.start_date
            AND (ch.end_date IS NULL OR o.order_date <= ch.end_date)
"""


@query
def dim_product_history(src: Sources) -> DataFrame:
    """Effective-dated product rows: one per distinct cost version of each categorised product."""
    product = products(src, ["product_number", "name", "standard_cost", "subcategory_name"]).where(
        F.col("subcategory_name").isNotNull())
    versions = distinct_versions(src.lookup("cost_history")).select(
        "product_id", F.col("start_date").alias("valid_from"), F.col("end_date").alias("valid_to"),
        F.col("standard_cost").alias("v_cost"))
    rows = product.join(versions, "product_id", "left")
    latest = F.max("valid_from").over(Window.partitionBy("product_id"))
    return rows.select(
        "product_id", F.col("product_number").alias("sku"), F.col("name").alias("product"),
        "valid_from", "valid_to", F.coalesce("v_cost", "standard_cost").alias("standard_cost"),
        (F.col("valid_from").isNull() | (F.col("valid_from") == latest)).alias("is_current"))


DIM_PRODUCT_HISTORY_SQL = q.with_(q.DISTINCT_COSTS) + """
SELECT p.product_id, p.product_number AS sku, p.name AS product, ch.start_date AS valid_from,
       ch.end_date AS valid_to, coalesce(ch.standard_cost, p.standard_cost) AS standard_cost,
       (ch.start_date IS NULL OR ch.start_date = max(ch.start_date) OVER (PARTITION BY p.product_id)) AS is_current
FROM product p LEFT JOIN ch ON ch.product_id = p.product_id WHERE p.subcategory_name IS NOT NULL
"""


@query
def dim_date(src: Sources) -> DataFrame:
    """One row per calendar day from the earliest to the latest day the current orders touch."""
    orders = latest_revisions(src.order_header, ["order_id", "order_date", "due_date", "ship_date"])
    days = [F.to_date(c) for c in ("order_date", "due_date", "ship_date")]
    span = orders.agg(F.least(*[F.min(d) for d in days]).alias("lo"),
                      F.greatest(*[F.max(d) for d in days]).alias("hi"))
    cal = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return cal.select(
        date_key("date").alias("date_key"), "date", F.year("date").alias("year"),
        F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        month_name("date").alias("month_name"), F.dayofmonth("date").alias("day_of_month"),
        iso_day_of_week("date").alias("day_of_week"), day_name("date").alias("day_name"))


DIM_DATE_SQL = q.with_(q.CURRENT_ORDERS) + """
, span AS (SELECT least(min(CAST(order_date AS DATE)), min(CAST(due_date AS DATE)), min(CAST(ship_date AS DATE))) AS lo,
                  greatest(max(CAST(order_date AS DATE)), max(CAST(due_date AS DATE)), max(CAST(ship_date AS DATE))) AS hi FROM o)
, d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(isodow(date) AS INTEGER) AS day_of_week, dayname(date) AS day_name
FROM d
"""


@query
def customer_surrogate_keys(src: Sources, offset: int = 0) -> DataFrame:
    """Gap-free integer keys for customers in ascending customer_id order."""
    return surrogate_keys(src.sales_customer.select("customer_id"), ["customer_id"],
                          key="customer_key", offset=offset)


CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key FROM sales_customer
"""
