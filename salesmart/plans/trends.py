"""Sales over time and across hierarchies: monthly series, growth, running and moving totals,
pivots, roll-ups, cubes, Pareto classes and exact order-value percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import mean, pct, round_half_up
from salesmart.operators import cumulative_sum, rank_within, share_of_total, surrogate_keys, top_n_per_group
from salesmart.operators.materialize import materialize
from salesmart.plans import sqltext as q
from salesmart.plans.base import order_totals, products, query, sales_lines
from salesmart.sources import Sources

def _zero():
    return F.lit(0).cast("decimal(38,6)")


@query
def monthly_sales(src: Sources) -> DataFrame:
    """Orders, lines, units and sales per calendar month of the order date."""
    per_order = order_totals(src, ["order_date"])
    g = per_order.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"), F.sum("sales").alias("sales"))
    return g.select(F.col("year").cast("int"), F.col("month").cast("int"), "orders", "lines", "units",
                    round_half_up("sales").alias("sales"))


MONTHLY_SALES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       count(DISTINCT o.order_id) AS orders, count(*) AS lines, CAST(sum(l.order_qty) AS BIGINT) AS units,
       {q.r2('sum(l.line_total)')} AS sales
FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2
"""


@query
def monthly_sales_by_category_channel(src: Sources) -> DataFrame:
    """Monthly units and sales per category (NULL its own group) and stored online flag."""
    lines = (sales_lines(src, ["product_id", "order_qty", "line_total"], ["order_date", "online_order_flag"])
             .join(products(src, ["category_name"]), "product_id"))
    g = lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                      F.col("category_name").alias("category"),
                      F.col("online_order_flag").alias("is_online")).agg(
        F.sum("order_qty").cast("long").alias("units"), F.sum("line_total").alias("sales"))
    return g.select(F.col("year").cast("int"), F.col("month").cast("int"), "category", "is_online", "units",
                    round_half_up("sales").alias("sales"))


MONTHLY_SALES_BY_CATEGORY_CHANNEL_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       p.category_name AS category, o.online_order_flag AS is_online, CAST(sum(l.order_qty) AS BIGINT) AS units,
       {q.r2('sum(l.line_total)')} AS sales
FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id GROUP BY 1, 2, 3, 4
"""


def _category_year_sales(src: Sources) -> DataFrame:
    lines = (sales_lines(src, ["product_id", "line_total"], ["order_date"])
             .join(products(src, ["category_name"]).where(F.col("category_name").isNotNull()), "product_id"))
    return lines.groupBy(F.col("category_name").alias("category"),
                         F.year("order_date").cast("int").alias("year")).agg(F.sum("line_total").alias("sales"))


@query
def sales_growth_by_category_year(src: Sources) -> DataFrame:
    """Sales per category and year with the previous calendar year's sales and the growth in percent."""
    g = _category_year_sales(src)
    prior = g.select("category", (F.col("year") + 1).alias("year"), F.col("sales").alias("prior"))
    j = g.join(prior, ["category", "year"], "left")
    return j.select("category", "year", round_half_up("sales").alias("sales"),
                    round_half_up("prior").alias("prior_sales"),
                    pct(F.col("sales") - F.col("prior"), F.col("prior")).alias("growth_pct"))


SALES_GROWTH_BY_CATEGORY_YEAR_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, g AS (SELECT p.category_name AS category, CAST(year(o.order_date) AS INTEGER) AS year, sum(l.line_total) AS s
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        WHERE p.category_name IS NOT NULL GROUP BY 1, 2)
SELECT g.category, g.year, {q.r2('g.s')} AS sales, {q.r2('pr.s')} AS prior_sales,
       {q.ratio('g.s - pr.s', 'pr.s')} AS growth_pct
FROM g LEFT JOIN g pr ON pr.category = g.category AND pr.year = g.year - 1
"""


@query
def cumulative_sales_by_month(src: Sources) -> DataFrame:
    """Monthly sales with the running year-to-date total (a year has at most twelve rows)."""
    per_order = order_totals(src, ["order_date"])
    g = per_order.groupBy(F.year("order_date").cast("int").alias("year"),
                          F.month("order_date").cast("int").alias("month")).agg(F.sum("sales").alias("sales"))
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select("year", "month", round_half_up("sales").alias("sales"),
                    round_half_up(F.sum("sales").over(w)).alias("ytd_sales"))


CUMULATIVE_SALES_BY_MONTH_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, g AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
               sum(l.line_total) AS s FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT year, month, {q.r2('s')} AS sales,
       {q.r2('sum(s) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS ytd_sales
FROM g
"""


@query
def moving_avg_daily_sales(src: Sources, days: int = 7) -> DataFrame:
    """Daily sales over every day of the sales period with a trailing moving average.

    Each day's sales are sent to the `days` days whose window contains it and
    summed there, so no window spans the whole calendar in one partition.  The
    average divides by the number of period days in the window.
    """
    per_order = order_totals(src, ["order_date"])
    # one row per sales day, written once and read by the span, the calendar and the windows
    daily = materialize(per_order.groupBy(F.to_date("order_date").alias("day"))
                        .agg(F.sum("sales").alias("day_sales")))
    first_day = daily.agg(F.min("day")).scalar()
    last_day = daily.agg(F.max("day")).scalar()
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    dense = calendar.join(daily, "day", "left").withColumn("day_sales", F.coalesce("day_sales", _zero()))
    shifted = (dense.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
               .select(F.date_add("day", F.col("k")).alias("day"), F.col("day_sales").alias("s")))
    window_sum = (shifted.where(F.col("day") <= last_day)
                  .groupBy("day").agg(F.sum("s").alias("window_sales")))
    in_period = F.least(F.lit(days), F.datediff("day", first_day) + 1)
    return (dense.join(window_sum, "day")
            .select("day", round_half_up("day_sales").alias("day_sales"),
                    mean("window_sales", in_period).alias("avg_7d")))


MOVING_AVG_DAILY_SALES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, d AS (SELECT CAST(o.order_date AS DATE) AS day, sum(l.line_total) AS s FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1)
, cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
, x AS (SELECT cal.day, coalesce(d.s, 0) AS s FROM cal LEFT JOIN d ON d.day = cal.day)
SELECT day, {q.r2('s')} AS day_sales,
       {q.ratio('sum(s) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)',
                'count(*) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', 1)} AS avg_7d
FROM x
"""


@query
def territory_sales_share(src: Sources) -> DataFrame:
    """Each territory's sales and share of all sales matched to orders (NULL or unknown territories included)."""
    per_order = order_totals(src, ["territory_id"])
    per_territory = per_order.groupBy("territory_id").agg(F.sum("sales").alias("sales"))
    territory = src.lookup("territory").select("territory_id", F.col("name").alias("region"))
    # a handful of groups (the territories, NULL and unknown ids): the total is summed over them
    located = share_of_total(per_territory.join(territory, "territory_id", "left"), "sales")
    return (located.where(F.col("region").isNotNull())
            .select("territory_id", "region", round_half_up("sales").alias("sales"),
                    pct(F.col("sales"), F.col("_total")).alias("share_pct")))


TERRITORY_SALES_SHARE_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, j AS (SELECT o.territory_id, l.line_total FROM l JOIN o ON l.order_id = o.order_id)
SELECT t.territory_id, t.name AS region, {q.r2('sum(j.line_total)')} AS sales,
       {q.ratio('sum(j.line_total)', '(SELECT sum(line_total) FROM j)')} AS share_pct
FROM j JOIN territory t ON t.territory_id = j.territory_id GROUP BY 1, 2
"""


@query
def top_products_per_category(src: Sources, n: int = 3) -> DataFrame:
    """The n best-selling products of each category in each year, ties to the lower product_id."""
    lines = (sales_lines(src, ["product_id", "line_total"], ["order_date"])
             .join(products(src, ["name", "category_name"]).where(F.col("category_name").isNotNull()),
                   "product_id"))
    g = lines.groupBy(F.year("order_date").cast("int").alias("year"), F.col("category_name").alias("category"),
                      "product_id", F.col("name").alias("product")).agg(F.sum("line_total").alias("sales"))
    top = top_n_per_group(g, ["year", "category"], [F.desc("sales"), F.asc("product_id")], n=n)
    return top.select("year", "category", F.col("rank").cast("int"), "product_id", "product",
                      round_half_up("sales").alias("sales"))


TOP_PRODUCTS_PER_CATEGORY_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, g AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, p.category_name AS category, p.product_id,
               p.name AS product, sum(l.line_total) AS s
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        WHERE p.category_name IS NOT NULL GROUP BY 1, 2, 3, 4)
, r AS (SELECT *, row_number() OVER (PARTITION BY year, category ORDER BY s DESC, product_id) AS rank FROM g)
SELECT year, category, CAST(rank AS INTEGER) AS rank, product_id, product, {q.r2('s')} AS sales FROM r WHERE rank <= 3
"""


@query
def sales_pivot_category_by_year(src: Sources, years=(2021, 2022, 2023, 2024, 2025)) -> DataFrame:
    """One row per category, one rounded sales column per year (NULL for a year without lines)."""
    years = [int(y) for y in years]
    g = _category_year_sales(src)
    wide = g.groupBy("category").pivot("year", years).agg(F.first("sales"))
    return wide.select("category", *[round_half_up(F.col(str(y))).alias(f"sales_{y}") for y in years])


SALES_PIVOT_CATEGORY_BY_YEAR_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + ", g AS (" + f"""
SELECT p.category_name AS category, year(o.order_date) AS y, l.line_total
FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id WHERE p.category_name IS NOT NULL)
SELECT category, """ + ", ".join(
    f"{q.r2(f'sum(line_total) FILTER (WHERE y = {y})')} AS sales_{y}" for y in range(2021, 2026)) + """
FROM g GROUP BY 1
"""


@query
def reseller_rank_by_year(src: Sources) -> DataFrame:
    """Every store's rounded yearly sales and its competition rank within the year."""
    per_order = order_totals(src, ["customer_id", "order_date"])
    per_cy = per_order.groupBy("customer_id", F.year("order_date").cast("int").alias("year")).agg(
        F.sum("sales").alias("sales"))
    customers = src.sales_customer.where(F.col("store_id").isNotNull()).select("customer_id", "store_id")
    stores = src.store.select(F.col("entity_id").alias("store_id"), F.col("name").alias("reseller"))
    g = (per_cy.join(customers, "customer_id").join(stores, "store_id")
         .groupBy("year", F.col("store_id").alias("reseller_id"), "reseller")
         .agg(round_half_up(F.sum("sales")).alias("sales")))
    return rank_within(g, ["year"], "sales").select("year", "reseller_id", "reseller", "sales", "rank")


RESELLER_RANK_BY_YEAR_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, g AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, s.entity_id AS reseller_id, s.name AS reseller,
               {q.r2('sum(l.line_total)')} AS sales
        FROM l JOIN o ON l.order_id = o.order_id JOIN sales_customer c ON o.customer_id = c.customer_id
        JOIN store s ON c.store_id = s.entity_id GROUP BY 1, 2, 3)
SELECT year, reseller_id, reseller, sales, CAST(rank() OVER (PARTITION BY year ORDER BY sales DESC) AS INTEGER) AS rank FROM g
"""


@query
def sales_rollup_category(src: Sources) -> DataFrame:
    """Sales per subcategory with category subtotals and a grand total, labelled by level."""
    from salesmart.plans.base import catalog_lines
    lines = catalog_lines(src, ["order_qty", "line_total"], ["subcategory_name", "category_name"],
                          categorised=True)
    leaf = lines.groupBy(F.col("category_name").alias("category"),
                         F.col("subcategory_name").alias("subcategory")).agg(
        F.sum("order_qty").alias("units"), F.sum("line_total").alias("sales"))
    rolled = leaf.rollup("category", "subcategory").agg(
        F.sum("units").cast("long").alias("units"), F.sum("sales").alias("sales"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "subcategory").when(F.col("gid") == 1, "category").otherwise("total"))
    return rolled.select(level.alias("level"), "category", "subcategory", "units",
                         round_half_up("sales").alias("sales"))


SALES_ROLLUP_CATEGORY_SQL = q.with_(q.DISTINCT_LINES) + f"""
SELECT CASE grouping(p.category_name, p.subcategory_name) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       p.category_name AS category, p.subcategory_name AS subcategory, CAST(sum(l.order_qty) AS BIGINT) AS units,
       {q.r2('sum(l.line_total)')} AS sales
FROM l JOIN product p ON l.product_id = p.product_id
WHERE p.subcategory_name IS NOT NULL AND p.category_name IS NOT NULL
GROUP BY ROLLUP (p.category_name, p.subcategory_name)
"""


@query
def sales_cube_channel_territory(src: Sources) -> DataFrame:
    """Sales for every combination of stored online flag and territory, with all subtotals."""
    lines = sales_lines(src, ["order_qty", "line_total"], ["online_order_flag", "territory_id"])
    leaf = lines.groupBy("online_order_flag", "territory_id").agg(
        F.sum("order_qty").alias("units"), F.sum("line_total").alias("sales"))
    cubed = leaf.cube("online_order_flag", "territory_id").agg(
        F.sum("units").cast("long").alias("units"), F.sum("sales").alias("sales"),
        F.grouping("online_order_flag").alias("g_flag"), F.grouping("territory_id").alias("g_terr"))
    return cubed.select((F.col("g_flag") == 1).alias("all_channels"), (F.col("g_terr") == 1).alias("all_territories"),
                        F.col("online_order_flag").alias("is_online"), "territory_id", "units",
                        round_half_up("sales").alias("sales"))


SALES_CUBE_CHANNEL_TERRITORY_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
SELECT grouping(o.online_order_flag) = 1 AS all_channels, grouping(o.territory_id) = 1 AS all_territories,
       o.online_order_flag AS is_online, o.territory_id, CAST(sum(l.order_qty) AS BIGINT) AS units,
       {q.r2('sum(l.line_total)')} AS sales
FROM l JOIN o ON l.order_id = o.order_id GROUP BY CUBE (o.online_order_flag, o.territory_id)
"""


@query
def abc_product_classes(src: Sources, a_limit: int = 80, b_limit: int = 95) -> DataFrame:
    """Pareto classes of products by the share of sales of the products ranked before them."""
    from salesmart.operators.orders import distinct_lines
    per_product = materialize(distinct_lines(src.order_line, ["product_id", "line_total"])
                              .groupBy("product_id").agg(F.sum("line_total").alias("sales"))
                              .join(products(src, []), "product_id"))
    total = per_product.agg(F.sum("sales")).scalar()
    ordered = cumulative_sum(per_product, [F.desc("sales"), F.asc("product_id")], "sales",
                             out="before", inclusive=False)
    share = F.lit(100) * F.col("before")
    cls = (F.when(share < F.lit(a_limit) * total, "A").when(share < F.lit(b_limit) * total, "B").otherwise("C"))
    return ordered.select("product_id", round_half_up("sales").alias("sales"), cls.alias("class"))


ABC_PRODUCT_CLASSES_SQL = q.with_(q.DISTINCT_LINES) + f"""
, g AS (SELECT l.product_id, sum(l.line_total) AS s FROM l JOIN product p ON l.product_id = p.product_id GROUP BY 1)
, c AS (SELECT *, coalesce(sum(s) OVER (ORDER BY s DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
               sum(s) OVER () AS total FROM g)
SELECT product_id, {q.r2('s')} AS sales,
       CASE WHEN 100 * before < 80 * total THEN 'A' WHEN 100 * before < 95 * total THEN 'B' ELSE 'C' END AS class FROM c
"""


@query
def order_value_percentiles(src: Sources, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of order value per year.

    The p-th percentile is the value at position ceil(p N) of the year's sorted
    order values.  Positions come from a distributed gap-free numbering in
    (year, value) order, so no year is gathered into one task.
    """
    per_order = order_totals(src, ["order_date"]).select(
        "order_id", F.year("order_date").cast("int").alias("year"), F.col("sales").alias("value"))
    # order_id breaks ties, so a heavily repeated value can span range partitions
    pos = surrogate_keys(per_order, ["year", "value", "order_id"], key="pos")
    years = pos.groupBy("year").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("orders"))
    names = [f"p{round(p * 100)}" for p in quantiles]
    targets = years.select("year", "orders", *[
        (F.col("first") - 1 + F.ceil(F.lit(p) * F.col("orders"))).alias(nm) for p, nm in zip(quantiles, names)])
    out = targets
    for nm in names:
        picked = pos.select("year", F.col("pos").alias(nm), F.col("value").alias(f"{nm}_value"))
        out = out.join(picked, ["year", nm])
    return out.select("year", F.col("orders").cast("long"),
                      *[round_half_up(f"{nm}_value").alias(nm) for nm in names])


ORDER_VALUE_PERCENTILES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, v AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, sum(l.line_total) AS value
        FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.order_id, 1)
, r AS (SELECT year, value, row_number() OVER (PARTITION BY year ORDER BY value) AS rn, count(*) OVER (PARTITION BY year) AS n FROM v)
SELECT year, CAST(max(n) AS BIGINT) AS orders,
       {q.r2('max(value) FILTER (WHERE rn = ceil(0.5 * n))')} AS p50,
       {q.r2('max(value) FILTER (WHERE rn = ceil(0.9 * n))')} AS p90,
       {q.r2('max(value) FILTER (WHERE rn = ceil(0.99 * n))')} AS p99
FROM r GROUP BY year
"""
