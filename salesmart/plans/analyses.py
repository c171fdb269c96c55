"""The fifteen business questions on sales, margin, channel and geography.

Each question reads the source tables through its own joins: inner joins filter
(a line without a territory counts in the yearly total but not per country),
groups are keyed by the stored names, and amounts are exact decimal sums rounded
once to two places, halves away from zero.  Lines count once per line_id and
orders at their latest revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import mean, pct, round_half_up
from salesmart.functions.dates import month_name
from salesmart.operators import (
    attach_geography, rank_groups, share_of_total, top_n_per_group, versions_in_force,
)
from salesmart.operators.history import distinct_versions
from salesmart.plans import sqltext as q
from salesmart.plans.base import catalog_lines, current_orders_of, lines_of, products, query, sales_lines
from salesmart.sources import Sources

# Result labels: the channel of an offline order and of an online one, the bucket of products
# without a colour and the bucket of orders without a known card.
RESELLER_LABEL = "Reseller (B2B / Distribuidores)"
INTERNET_LABEL = "Internet (B2C / Venta Directa)"
NO_COLOUR_LABEL = "Sin Color / N/A"
NO_CARD_LABEL = "Sin tarjeta / Otro método"


def _sales_units():
    return [F.sum("line_total").alias("sales"), F.sum("order_qty").cast("long").alias("units")]


# ---------------------------------------------------------------- by period

@query
def best_month_per_year(src: Sources) -> DataFrame:
    """For each year, the calendar month with the highest (unrounded) sales."""
    monthly = (sales_lines(src, ["line_total"], ["order_date"])
               .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
               .agg(F.sum("line_total").alias("sales")))
    best = top_n_per_group(monthly, ["year"], [F.desc("sales"), F.asc("month")], n=1)
    return (best.select(
        F.col("year").cast("int"),
        month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        round_half_up("sales").alias("sales"))
        .orderBy(F.desc("year")))


BEST_MONTH_PER_YEAR_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, m AS (SELECT year(o.order_date) AS y, month(o.order_date) AS mo, sum(l.line_total) AS s
        FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT CAST(y AS INTEGER) AS year, monthname(make_date(CAST(y AS BIGINT), CAST(mo AS BIGINT), 1)) AS month_name,
       {q.r2('s')} AS sales
FROM m QUALIFY row_number() OVER (PARTITION BY y ORDER BY s DESC, mo) = 1
ORDER BY year DESC
"""


@query
def best_year(src: Sources, n: int = 1) -> DataFrame:
    """The n years with the highest rounded sales, ties to the earlier year."""
    return rank_groups(sales_lines(src, ["line_total"], ["order_date"]),
                       [F.year("order_date").cast("int").alias("year")],
                       [round_half_up(F.sum("line_total")).alias("sales")],
                       [F.desc("sales"), F.asc("year")], n)


BEST_YEAR_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS year, {q.r2('sum(l.line_total)')} AS sales
FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1 ORDER BY sales DESC, year LIMIT 1
"""


# ---------------------------------------------------------------- by geography

def _territory_lines(src: Sources) -> DataFrame:
    territory = src.lookup("territory").select(
        "territory_id", F.col("name").alias("region"), F.col("country_name").alias("country"))
    return (sales_lines(src, ["order_qty", "line_total"], ["territory_id"])
            .join(territory, "territory_id"))


@query
def top_countries(src: Sources, n: int = 3) -> DataFrame:
    """The n countries (of the order's territory) with the highest rounded sales."""
    by_country = (_territory_lines(src).groupBy("country").agg(*_sales_units())
                  .select("country", round_half_up("sales").alias("sales"), "units"))
    return by_country.orderBy(F.desc("sales"), F.asc("country")).limit(n)


TOP_COUNTRIES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT t.country_name AS country, {q.r2('sum(l.line_total)')} AS sales, CAST(sum(l.order_qty) AS BIGINT) AS units
FROM l JOIN o ON l.order_id = o.order_id JOIN territory t ON o.territory_id = t.territory_id
GROUP BY 1 ORDER BY sales DESC, country LIMIT 3
"""


@query
def bottom_regions(src: Sources, n: int = 5) -> DataFrame:
    """The n territories with the lowest rounded sales, among territories that sold."""
    by_region = (_territory_lines(src).groupBy("region", "country").agg(*_sales_units())
                 .select("region", "country", round_half_up("sales").alias("sales"), "units"))
    return by_region.orderBy(F.asc("sales"), F.asc("region"), F.asc("country")).limit(n)


BOTTOM_REGIONS_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT t.name AS region, t.country_name AS country, {q.r2('sum(l.line_total)')} AS sales,
       CAST(sum(l.order_qty) AS BIGINT) AS units
FROM l JOIN o ON l.order_id = o.order_id JOIN territory t ON o.territory_id = t.territory_id
GROUP BY 1, 2 ORDER BY sales, region, country LIMIT 5
"""


# ---------------------------------------------------------------- by product

@query
def restock_subcategory(src: Sources, n: int = 1) -> DataFrame:
    """The n subcategories (with their category) that sold the most units."""
    lines = catalog_lines(src, ["order_qty", "line_total"], ["subcategory_name", "category_name"],
                          categorised=True)
    groups = (lines.groupBy(F.col("subcategory_name").alias("subcategory"),
                            F.col("category_name").alias("category"))
              .agg(*_sales_units())
              .select("subcategory", "category", "units", round_half_up("sales").alias("sales")))
    return groups.orderBy(F.desc("units"), F.asc("subcategory"), F.asc("category")).limit(n)


RESTOCK_SUBCATEGORY_SQL = q.with_(q.DISTINCT_LINES) + f"""
SELECT p.subcategory_name AS subcategory, p.category_name AS category,
       CAST(sum(l.order_qty) AS BIGINT) AS units, {q.r2('sum(l.line_total)')} AS sales
FROM l JOIN product p ON l.product_id = p.product_id
WHERE p.subcategory_name IS NOT NULL AND p.category_name IS NOT NULL
GROUP BY 1, 2 ORDER BY units DESC, subcategory, category LIMIT 1
"""


@query
def least_sold_products(src: Sources, n: int = 10) -> DataFrame:
    """The n products with the fewest units, then lowest sales, among products sold."""
    lines = catalog_lines(src, ["order_qty", "line_total"], ["name"])
    groups = (lines.groupBy("product_id", F.col("name").alias("product")).agg(*_sales_units())
              .select("product_id", "product", "units", round_half_up("sales").alias("sales")))
    return groups.orderBy(F.asc("units"), F.asc("sales"), F.asc("product_id")).limit(n)


LEAST_SOLD_PRODUCTS_SQL = q.with_(q.DISTINCT_LINES) + f"""
SELECT p.product_id, p.name AS product, CAST(sum(l.order_qty) AS BIGINT) AS units,
       {q.r2('sum(l.line_total)')} AS sales
FROM l JOIN product p ON l.product_id = p.product_id
GROUP BY 1, 2 ORDER BY units, sales, product_id LIMIT 10
"""


@query
def top_category(src: Sources, n: int = 1) -> DataFrame:
    """The n categories with the highest rounded sales, with their units."""
    lines = catalog_lines(src, ["order_qty", "line_total"], ["subcategory_name", "category_name"],
                          categorised=True)
    groups = (lines.groupBy(F.col("category_name").alias("category")).agg(*_sales_units())
              .select("category", round_half_up("sales").alias("sales"), "units"))
    return groups.orderBy(F.desc("sales"), F.asc("category")).limit(n)


TOP_CATEGORY_SQL = q.with_(q.DISTINCT_LINES) + f"""
SELECT p.category_name AS category, {q.r2('sum(l.line_total)')} AS sales, CAST(sum(l.order_qty) AS BIGINT) AS units
FROM l JOIN product p ON l.product_id = p.product_id
WHERE p.subcategory_name IS NOT NULL AND p.category_name IS NOT NULL
GROUP BY 1 ORDER BY sales DESC, category LIMIT 1
"""


@query
def catalog_margin(src: Sources) -> DataFrame:
    """Catalogue profitability per category and subcategory, from current price and cost."""
    cat = products(src, ["subcategory_name", "category_name", "list_price", "standard_cost"],
                   categorised=True)
    g = (cat.groupBy(F.col("category_name").alias("category"),
                     F.col("subcategory_name").alias("subcategory"))
         .agg(F.sum("list_price").alias("lp"), F.count("list_price").alias("n_lp"),
              F.sum("standard_cost").alias("sc"), F.count("standard_cost").alias("n_sc"),
              F.sum(F.col("list_price") - F.col("standard_cost")).alias("up"),
              F.count(F.col("list_price") - F.col("standard_cost")).alias("n_up")))
    return (g.select(
        "category", "subcategory",
        mean("lp", "n_lp").alias("avg_list_price"),
        mean("sc", "n_sc").alias("avg_standard_cost"),
        mean("up", "n_up").alias("avg_unit_profit"),
        # ratio of the two means: (up / n_up) / (lp / n_lp)
        pct(F.col("up") * F.col("n_lp"), F.col("lp") * F.col("n_up")).alias("margin_pct"))
        .orderBy(F.desc_nulls_last("margin_pct"), "category", "subcategory"))


CATALOG_MARGIN_SQL = f"""
SELECT category_name AS category, subcategory_name AS subcategory,
       {q.ratio('sum(list_price)', 'count(list_price)', 1)} AS avg_list_price,
       {q.ratio('sum(standard_cost)', 'count(standard_cost)', 1)} AS avg_standard_cost,
       {q.ratio('sum(list_price - standard_cost)', 'count(list_price - standard_cost)', 1)} AS avg_unit_profit,
       {q.ratio('sum(list_price - standard_cost) * count(list_price)', 'sum(list_price) * count(list_price - standard_cost)')} AS margin_pct
FROM product WHERE subcategory_name IS NOT NULL AND category_name IS NOT NULL
GROUP BY 1, 2 ORDER BY margin_pct DESC NULLS LAST, category, subcategory
"""


@query
def sales_by_color(src: Sources) -> DataFrame:
    """Units, sales and share of all line sales per colour, NULL colour in its own labelled bucket.

    Lines are summed per product, then per colour with one extra group for lines
    of unknown products; the grand total is a sum over that handful of groups, so
    the lines are read and de-duplicated once.
    """
    per_product = (lines_of(src, ["product_id", "order_qty", "line_total"])
                   .groupBy("product_id")
                   .agg(F.sum("order_qty").alias("units"), F.sum("line_total").alias("sales")))
    known = products(src, ["color"]).withColumn("_known", F.lit(True))
    groups = (per_product.join(known, "product_id", "left")
              .groupBy("_known", "color").agg(F.sum("units").cast("long").alias("units"),
                                              F.sum("sales").alias("sales")))
    colours = share_of_total(groups, "sales").where(F.col("_known"))
    return (colours.select(
        F.coalesce("color", F.lit(NO_COLOUR_LABEL)).alias("color"),
        "units", round_half_up("sales").alias("sales"),
        pct(F.col("sales"), F.col("_total")).alias("share_pct"),
        F.col("color").alias("_raw"))
        .orderBy(F.desc("sales"), F.asc_nulls_first("_raw")).drop("_raw"))


SALES_BY_COLOR_SQL = q.with_(q.DISTINCT_LINES) + f"""
, g AS (SELECT p.color, sum(l.order_qty) AS units, sum(l.line_total) AS sales
        FROM l JOIN product p ON l.product_id = p.product_id GROUP BY 1)
SELECT coalesce(color, '{NO_COLOUR_LABEL}') AS color, CAST(units AS BIGINT) AS units, {q.r2('sales')} AS sales,
       {q.ratio('sales', '(SELECT sum(line_total) FROM l)')} AS share_pct
FROM g ORDER BY g.sales DESC, g.color NULLS FIRST
"""


# ---------------------------------------------------------------- margin at historical cost

def _costed_lines(src: Sources, product_cols, categorised: bool) -> DataFrame:
    """Lines with their order date and product, once per cost version in force (or once at current cost)."""
    lines = (sales_lines(src, ["product_id", "order_qty", "line_total"], ["order_date"])
             .join(products(src, ["standard_cost", *product_cols], categorised), "product_id"))
    versions = distinct_versions(src.lookup("cost_history"))
    costed = versions_in_force(lines, versions, at="order_date")
    return costed.withColumn("unit_cost", F.coalesce("version_cost", "standard_cost"))


def _margin_aggs():
    return [F.sum("line_total").alias("sales"),
            F.sum(F.col("order_qty") * F.col("unit_cost")).alias("cost"),
            F.sum("order_qty").cast("long").alias("units")]


@query
def category_margin(src: Sources) -> DataFrame:
    """Realised sales, profit and margin per category, costed at the cost in force on the order date."""
    g = (_costed_lines(src, ["subcategory_name", "category_name"], categorised=True)
         .groupBy(F.col("category_name").alias("category")).agg(*_margin_aggs()))
    profit = F.col("sales") - F.col("cost")
    return (g.select("category", round_half_up("sales").alias("sales"),
                     round_half_up(profit).alias("profit"),
                     pct(profit, F.col("sales")).alias("margin_pct"))
            .orderBy(F.desc_nulls_last("margin_pct"), "category"))


_COSTED_LINES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES, q.DISTINCT_COSTS) + """
, c AS (SELECT l.order_qty, l.line_total, p.*, coalesce(ch.standard_cost, p.standard_cost) AS unit_cost
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        LEFT JOIN ch ON ch.product_id = l.product_id AND o.order_date >= ch.start_date
                    AND (ch.end_date IS NULL OR o.order_date <= ch.end_date))
"""

CATEGORY_MARGIN_SQL = _COSTED_LINES_SQL + f"""
, g AS (SELECT category_name AS category, sum(line_total) AS sales, sum(order_qty * unit_cost) AS cost
        FROM c WHERE subcategory_name IS NOT NULL AND category_name IS NOT NULL GROUP BY 1)
SELECT category, {q.r2('sales')} AS sales, {q.r2('sales - cost')} AS profit, {q.ratio('sales - cost', 'sales')} AS margin_pct
FROM g ORDER BY margin_pct DESC NULLS LAST, category
"""


@query
def top_profit_products(src: Sources, n: int = 10) -> DataFrame:
    """The n products (by name and SKU) with the highest realised profit at historical cost."""
    g = (_costed_lines(src, ["name", "product_number"], categorised=False)
         .groupBy(F.col("name").alias("product"), F.col("product_number").alias("sku"))
         .agg(*_margin_aggs()))
    profit = F.col("sales") - F.col("cost")
    return (g.select("product", "sku", "units", round_half_up("sales").alias("sales"),
                     round_half_up("cost").alias("cost"), round_half_up(profit).alias("profit"),
                     pct(profit, F.col("sales")).alias("margin_pct"))
            .orderBy(F.desc("profit"), "product", "sku").limit(n))


TOP_PROFIT_PRODUCTS_SQL = _COSTED_LINES_SQL + f"""
, g AS (SELECT name AS product, product_number AS sku, sum(order_qty) AS units, sum(line_total) AS sales,
               sum(order_qty * unit_cost) AS cost FROM c GROUP BY 1, 2)
SELECT product, sku, CAST(units AS BIGINT) AS units, {q.r2('sales')} AS sales, {q.r2('cost')} AS cost,
       {q.r2('sales - cost')} AS profit, {q.ratio('sales - cost', 'sales')} AS margin_pct
FROM g ORDER BY profit DESC, product, sku LIMIT 10
"""


# ---------------------------------------------------------------- by channel and payment

@query
def sales_by_channel(src: Sources) -> DataFrame:
    """Sales and units per stored online flag, labelled reseller (false) or internet (true or NULL)."""
    g = (sales_lines(src, ["order_qty", "line_total"], ["online_order_flag"])
         .groupBy("online_order_flag").agg(*_sales_units()))
    label = F.when(~F.col("online_order_flag"), F.lit(RESELLER_LABEL)).otherwise(F.lit(INTERNET_LABEL))
    return (g.select(label.alias("channel"), round_half_up("sales").alias("sales"), "units",
                     "online_order_flag")
            .orderBy(F.desc("sales"), F.asc_nulls_first("online_order_flag")).drop("online_order_flag"))


SALES_BY_CHANNEL_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT CASE WHEN NOT o.online_order_flag THEN '{RESELLER_LABEL}' ELSE '{INTERNET_LABEL}' END AS channel,
       {q.r2('sum(l.line_total)')} AS sales, CAST(sum(l.order_qty) AS BIGINT) AS units
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.online_order_flag
ORDER BY sales DESC, o.online_order_flag NULLS FIRST
"""


@query
def payment_method_usage(src: Sources) -> DataFrame:
    """Number of current orders per stored card type; no card, unknown card and NULL type share a bucket."""
    per_card = (current_orders_of(src, ["credit_card_id"])
                .groupBy("credit_card_id").agg(F.count(F.lit(1)).alias("orders")))
    cards = src.credit_card.select(F.col("card_id").alias("credit_card_id"), "card_type")
    g = (per_card.join(cards, "credit_card_id", "left")
         .groupBy("card_type").agg(F.sum("orders").cast("long").alias("orders")))
    return (g.select(F.coalesce("card_type", F.lit(NO_CARD_LABEL)).alias("payment_method"), "orders",
                     F.col("card_type").alias("_raw"))
            .orderBy(F.desc("orders"), F.asc_nulls_first("_raw")).drop("_raw"))


PAYMENT_METHOD_USAGE_SQL = q.with_(q.CURRENT_ORDERS) + f"""
SELECT coalesce(c.card_type, '{NO_CARD_LABEL}') AS payment_method, count(*) AS orders
FROM o LEFT JOIN credit_card c ON o.credit_card_id = c.card_id
GROUP BY c.card_type ORDER BY orders DESC, c.card_type NULLS FIRST
"""


# ---------------------------------------------------------------- resellers

def _customer_sales(src: Sources) -> DataFrame:
    """Sales and units per ordering customer, aggregated before any customer-side join."""
    return (sales_lines(src, ["order_qty", "line_total"], ["customer_id"])
            .groupBy("customer_id")
            .agg(F.sum("line_total").alias("sales"), F.sum("order_qty").alias("units")))


def _store_sales(src: Sources) -> DataFrame:
    customers = (src.sales_customer.where(F.col("store_id").isNotNull())
                 .select("customer_id", "store_id"))
    stores = src.store.select(F.col("entity_id").alias("store_id"), F.col("name").alias("reseller"))
    return (_customer_sales(src).join(customers, "customer_id").join(stores, "store_id")
            .groupBy(F.col("store_id").alias("reseller_id"), "reseller")
            .agg(F.sum("sales").alias("sales"), F.sum("units").cast("long").alias("units")))


@query
def top_resellers(src: Sources, n: int = 10) -> DataFrame:
    """The n stores with the highest rounded sales through their customer accounts."""
    return (_store_sales(src)
            .select("reseller_id", "reseller", round_half_up("sales").alias("sales"), "units")
            .orderBy(F.desc("sales"), F.asc("reseller_id")).limit(n))


TOP_RESELLERS_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT s.entity_id AS reseller_id, s.name AS reseller, {q.r2('sum(l.line_total)')} AS sales,
       CAST(sum(l.order_qty) AS BIGINT) AS units
FROM l JOIN o ON l.order_id = o.order_id JOIN sales_customer c ON o.customer_id = c.customer_id
JOIN store s ON c.store_id = s.entity_id
GROUP BY 1, 2 ORDER BY sales DESC, reseller_id LIMIT 10
"""


@query
def reseller_sales_by_country(src: Sources) -> DataFrame:
    """Store sales by the country of the store's address; a line counts once per store address."""
    per_store = _store_sales(src).select("reseller_id", "sales", "units")
    located = attach_geography(per_store, "reseller_id", src.entity_address, src.lookup("state_province"))
    g = located.groupBy(F.col("country_region").alias("country")).agg(
        F.sum("sales").alias("sales"), F.sum("units").cast("long").alias("units"))
    return (g.select("country", round_half_up("sales").alias("sales"), "units")
            .orderBy(F.desc("sales"), "country"))


RESELLER_SALES_BY_COUNTRY_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT sp.country_name AS country, {q.r2('sum(l.line_total)')} AS sales, CAST(sum(l.order_qty) AS BIGINT) AS units
FROM l JOIN o ON l.order_id = o.order_id JOIN sales_customer c ON o.customer_id = c.customer_id
JOIN store s ON c.store_id = s.entity_id JOIN entity_address a ON a.entity_id = s.entity_id
JOIN state_province sp ON a.state_province_id = sp.state_province_id
GROUP BY 1 ORDER BY sales DESC, country
"""
