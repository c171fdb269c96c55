"""Customer analytics: lifetime summaries, RFM scores, cohorts and purchase rhythm.

Customer-level groups are formed from per-order totals, so a customer holding a
large share of all orders is pre-aggregated on the map side rather than gathered
raw into one task.  Orders count at their latest revision and lines once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import mean, pct, round_half_up
from salesmart.functions.dates import month_start
from salesmart.operators import latest_revisions, surrogate_keys, top_n_per_group
from salesmart.operators.materialize import materialize
from salesmart.plans import sqltext as q
from salesmart.plans.base import order_totals, query
from salesmart.sources import Sources


@query
def customer_summary(src: Sources) -> DataFrame:
    """Per ordering customer: orders, first and last order date, lines, units and sales."""
    per_order = order_totals(src, ["customer_id", "order_date"], how="right")
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"), F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"), round_half_up(F.sum("sales")).alias("sales"))


CUSTOMER_SUMMARY_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, pl AS (SELECT order_id, count(*) AS n, sum(order_qty) AS u, sum(line_total) AS s FROM l GROUP BY 1)
SELECT o.customer_id, count(*) AS orders, min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
       CAST(coalesce(sum(pl.n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(pl.u), 0) AS BIGINT) AS units,
       {q.r2('coalesce(sum(pl.s), 0)')} AS sales
FROM o LEFT JOIN pl ON o.order_id = pl.order_id GROUP BY 1
"""


def _quintile(position: str, n) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(position) - 1) / n)).cast("int")


@query
def customer_rfm_scores(src: Sources, as_of=None) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5) per customer with a matched line.

    Scores come from each customer's position p in a sort over all customers,
    score = 1 + floor(5 (p - 1) / N); positions are gap-free keys computed
    without gathering the customers into one partition.
    """
    per_order = order_totals(src, ["customer_id", "order_date"])
    # one row per customer, written once: the three orderings, the count and the final join read it
    per_customer = materialize(per_order.groupBy("customer_id").agg(
        F.max(F.to_date("order_date")).alias("last_day"), F.count(F.lit(1)).alias("frequency"),
        F.sum("sales").alias("monetary_exact")))
    as_of_col = (F.lit(as_of).cast("date") if as_of is not None
                 else per_customer.agg(F.max("last_day")).scalar())
    n = per_customer.agg(F.count(F.lit(1))).scalar()
    base = per_customer.withColumn("recency_days", F.datediff(as_of_col, "last_day").cast("int"))
    r = surrogate_keys(base.select("customer_id", "recency_days"),
                       [F.desc("recency_days"), F.asc("customer_id")], key="r_pos")
    f = surrogate_keys(base.select("customer_id", "frequency"),
                       [F.asc("frequency"), F.asc("customer_id")], key="f_pos")
    m = surrogate_keys(base.select("customer_id", "monetary_exact"),
                       [F.asc("monetary_exact"), F.asc("customer_id")], key="m_pos")
    return (base.join(r.select("customer_id", "r_pos"), "customer_id")
            .join(f.select("customer_id", "f_pos"), "customer_id")
            .join(m.select("customer_id", "m_pos"), "customer_id")
            .select("customer_id", "recency_days", F.col("frequency").cast("long").alias("frequency"),
                    round_half_up("monetary_exact").alias("monetary"),
                    _quintile("r_pos", n).alias("r_score"), _quintile("f_pos", n).alias("f_score"),
                    _quintile("m_pos", n).alias("m_score")))


CUSTOMER_RFM_SCORES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, po AS (SELECT o.order_id, o.customer_id, o.order_date, sum(l.line_total) AS s
         FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2, 3)
, c AS (SELECT customer_id, max(CAST(order_date AS DATE)) AS last_day, count(*) AS frequency, sum(s) AS monetary FROM po GROUP BY 1)
, k AS (SELECT c.*, CAST(date_diff('day', last_day, (SELECT max(CAST(order_date AS DATE)) FROM po)) AS INTEGER) AS recency_days,
               (SELECT count(*) FROM c) AS n FROM c)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency, {q.r2('monetary')} AS monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INTEGER) AS m_score
FROM k
"""


def _customer_months(src: Sources) -> DataFrame:
    """Distinct (customer, order month) over orders with a matched line, with sales."""
    per_order = order_totals(src, ["customer_id", "order_date"])
    return (per_order.groupBy("customer_id", month_start("order_date").alias("month"))
            .agg(F.sum("sales").alias("sales")))


@query
def cohort_retention(src: Sources) -> DataFrame:
    """Share of each first-purchase month cohort that orders again k months later."""
    cm = _customer_months(src)
    cm = cm.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    g = (cm.groupBy("cohort_month",
                    F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
         .agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return (g.withColumn("cohort_size", size)
            .select("cohort_month", "month_offset", F.col("cohort_size").cast("long"),
                    F.col("active").cast("long"), pct("active", "cohort_size").alias("retention_pct")))


COHORT_RETENTION_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, cm AS (SELECT DISTINCT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month
         FROM l JOIN o ON l.order_id = o.order_id)
, c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm)
, g AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, count(*) AS active
        FROM c GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, CAST(s.active AS BIGINT) AS cohort_size, CAST(g.active AS BIGINT) AS active,
       {q.ratio('g.active', 's.active')} AS retention_pct
FROM g JOIN g s ON s.cohort_month = g.cohort_month AND s.month_offset = 0
"""


@query
def new_vs_returning_sales(src: Sources) -> DataFrame:
    """Monthly customers and sales split between first-time and returning customers."""
    cm = _customer_months(src)
    cm = cm.withColumn("is_new", F.col("month") == F.min("month").over(Window.partitionBy("customer_id")))
    zero = F.lit(0).cast("decimal(38,6)")
    g = cm.groupBy(F.year("month").alias("year"), F.month("month").alias("month")).agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("sales"))), zero).alias("new_sales"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("sales"))), zero).alias("returning_sales"))
    return g.select(F.col("year").cast("int"), F.col("month").cast("int"), "new_customers",
                    "returning_customers", round_half_up("new_sales").alias("new_sales"),
                    round_half_up("returning_sales").alias("returning_sales"))


NEW_VS_RETURNING_SALES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, cm AS (SELECT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(l.line_total) AS s
         FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
, c AS (SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new FROM cm)
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month,
       count(*) FILTER (WHERE is_new) AS new_customers, count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       {q.r2('coalesce(sum(s) FILTER (WHERE is_new), 0)')} AS new_sales,
       {q.r2('coalesce(sum(s) FILTER (WHERE NOT is_new), 0)')} AS returning_sales
FROM c GROUP BY 1, 2
"""


@query
def distinct_customers_by_month(src: Sources) -> DataFrame:
    """Exact distinct ordering customers and orders per calendar month (orders without lines count)."""
    orders = latest_revisions(src.order_header, ["order_id", "customer_id", "order_date"])
    per_cm = orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                            "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_cm.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").cast("long").alias("orders")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "customers", "orders")


DISTINCT_CUSTOMERS_BY_MONTH_SQL = q.with_(q.CURRENT_ORDERS) + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(DISTINCT customer_id) AS customers, count(*) AS orders FROM o GROUP BY 1, 2
"""


@query
def repeat_purchase_interval(src: Sources) -> DataFrame:
    """Average and longest gap in days between consecutive order days, for repeat customers.

    A customer's rows are its distinct order days, bounded by the calendar span,
    so the per-customer window stays small however many orders it places.
    """
    orders = latest_revisions(src.order_header, ["order_id", "customer_id", "order_date"])
    days = orders.select("customer_id", F.to_date("order_date").alias("day")).distinct()
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    g = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.sum("gap").alias("gap_sum"),
        F.count("gap").alias("gap_n"), F.max("gap").alias("max_gap_days"))
    return (g.where(F.col("order_days") >= 2)
            .select("customer_id", F.col("order_days").cast("long"),
                    mean(F.col("gap_sum").cast("decimal(20,0)"), "gap_n").alias("avg_gap_days"),
                    F.col("max_gap_days").cast("int")))


REPEAT_PURCHASE_INTERVAL_SQL = q.with_(q.CURRENT_ORDERS) + f"""
, d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM o)
, g AS (SELECT customer_id, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_days,
       {q.ratio('CAST(sum(gap) AS DECIMAL(20,0))', 'count(gap)', 1)} AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""


@query
def top_customers_per_territory(src: Sources, n: int = 5) -> DataFrame:
    """The n customers with the highest sales in each territory, ties to the lower customer_id."""
    per_order = order_totals(src, ["customer_id", "territory_id"])
    territories = src.lookup("territory").select("territory_id")
    g = (per_order.join(territories, "territory_id", "left_semi")
         .groupBy("territory_id", "customer_id")
         .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("orders")))
    top = top_n_per_group(g, ["territory_id"], [F.desc("sales"), F.asc("customer_id")], n=n)
    return top.select("territory_id", F.col("rank").cast("int"), "customer_id",
                      F.col("orders").cast("long"), round_half_up("sales").alias("sales"))


TOP_CUSTOMERS_PER_TERRITORY_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, g AS (SELECT o.territory_id, o.customer_id, sum(l.line_total) AS s, count(DISTINCT o.order_id) AS orders
        FROM l JOIN o ON l.order_id = o.order_id JOIN territory t ON t.territory_id = o.territory_id GROUP BY 1, 2)
, r AS (SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY s DESC, customer_id) AS rank FROM g)
SELECT territory_id, CAST(rank AS INTEGER) AS rank, customer_id, CAST(orders AS BIGINT) AS orders, {q.r2('s')} AS sales
FROM r WHERE rank <= 5
"""
