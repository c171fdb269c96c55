"""Data quality: current orders, line and order validation, reconciliation and history checks.

The raw extracts carry resent copies, orphans, unknown references and
overlapping history versions.  These jobs make each problem visible as rows with
a reason, rather than silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import pct, round_half_up
from salesmart.functions.text import name_key
from salesmart.operators import cost_at, distinct_versions, latest_revisions
from salesmart.operators.history import count_at
from salesmart.operators.orders import ORDER_COLUMNS, distinct_lines
from salesmart.plans import sqltext as q
from salesmart.plans.base import costed_products, products, query
from salesmart.sources import Sources

LINE_REASONS = ("orphan_order", "unknown_product", "bad_quantity", "bad_total")
ORDER_REASONS = ("unknown_customer", "unknown_territory", "unknown_card", "ship_before_order", "due_before_order")


@query
def current_orders(src: Sources) -> DataFrame:
    """Each order's row at its highest revision_number, all 21 columns; nothing else is filtered."""
    return latest_revisions(src.order_header, ORDER_COLUMNS)


CURRENT_ORDERS_SQL = q.with_(q.CURRENT_ORDERS) + "SELECT * FROM o"


def merge_current_orders(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert a batch of order revisions into a current-orders table.

    An older revision never replaces a newer one and applying a batch twice
    changes nothing, so batches may be replayed after a failure.
    """
    both = changes if current is None else current.unionByName(changes)
    return latest_revisions(both.select(*ORDER_COLUMNS), ORDER_COLUMNS)


def _first_reason(checks) -> F.Column:
    """The name of the first check that holds, else NULL; a NULL check does not hold."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def expected_line_total(unit_price, discount, qty) -> F.Column:
    """unit_price × (1 − discount) × qty, exact, rounded to 6 places, halves away from zero."""
    gross = (unit_price * qty.cast("decimal(10,0)")).cast(T.DecimalType(30, 4))
    keep = (F.lit(1) - discount).cast(T.DecimalType(20, 4))
    return F.round(gross * keep, 6)


def _checked_lines(src: Sources) -> DataFrame:
    lines = distinct_lines(src.order_line)
    orders = src.order_header.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    known = products(src, []).withColumn("_has_product", F.lit(True))
    checked = lines.join(orders, "order_id", "left").join(known, "product_id", "left")
    reason = _first_reason([
        ("orphan_order", F.col("_has_order").isNull()),
        ("unknown_product", F.col("_has_product").isNull()),
        ("bad_quantity", F.col("order_qty") <= 0),
        ("bad_total", F.col("line_total") != expected_line_total(
            F.col("unit_price"), F.col("unit_price_discount"), F.col("order_qty"))),
    ])
    return checked.withColumn("reason", reason).drop("_has_order", "_has_product")


@query
def clean_order_lines(src: Sources) -> DataFrame:
    """Distinct lines with the first rejection reason that applies, NULL for a valid line."""
    return _checked_lines(src).select("line_id", "order_id", "product_id", "reason")


def split_order_lines(src: Sources) -> tuple[DataFrame, DataFrame]:
    """(valid lines with all order_line columns, rejected lines with their reason)."""
    checked = _checked_lines(src)
    cols = src.order_line.columns
    return (checked.where(F.col("reason").isNull()).select(*cols),
            checked.where(F.col("reason").isNotNull()).select(*cols, "reason"))


CLEAN_ORDER_LINES_SQL = q.with_(q.DISTINCT_LINES) + """
SELECT l.line_id, l.order_id, l.product_id,
       CASE WHEN l.order_id NOT IN (SELECT order_id FROM order_header) THEN 'orphan_order'
            WHEN l.product_id NOT IN (SELECT product_id FROM product) THEN 'unknown_product'
            WHEN l.order_qty <= 0 THEN 'bad_quantity'
            WHEN l.line_total <> round(CAST(l.unit_price * l.order_qty AS DECIMAL(30,4)) * (1 - l.unit_price_discount), 6) THEN 'bad_total'
       END AS reason
FROM l
"""


def _checked_orders(src: Sources) -> DataFrame:
    orders = latest_revisions(src.order_header, ORDER_COLUMNS)
    customers = src.sales_customer.select("customer_id", F.lit(True).alias("_c"))
    territories = src.lookup("territory").select("territory_id", F.lit(True).alias("_t"))
    cards = src.credit_card.select(F.col("card_id").alias("credit_card_id"), F.lit(True).alias("_k"))
    j = orders.join(customers, "customer_id", "left").join(territories, "territory_id", "left")
    # orders without a card id (possibly a large share) skip the card join instead of piling into one task
    with_card = j.where(F.col("credit_card_id").isNotNull()).join(cards, "credit_card_id", "left")
    j = with_card.unionByName(j.where(F.col("credit_card_id").isNull()).withColumn("_k", F.lit(None).cast("boolean")))
    order_day = F.to_date("order_date").cast("timestamp_ntz")
    reason = _first_reason([
        ("unknown_customer", F.col("_c").isNull()),
        ("unknown_territory", F.col("territory_id").isNotNull() & F.col("_t").isNull()),
        ("unknown_card", F.col("credit_card_id").isNotNull() & F.col("_k").isNull()),
        ("ship_before_order", F.col("ship_date") < order_day),
        ("due_before_order", F.col("due_date") < order_day),
    ])
    return j.withColumn("reason", reason).select(*ORDER_COLUMNS, "reason")


@query
def validate_orders(src: Sources) -> DataFrame:
    """Each current order with the first rule it breaks, NULL when it breaks none."""
    return _checked_orders(src).select("order_id", "reason")


def order_quarantine(src: Sources) -> DataFrame:
    """Current orders that break a rule, with all their columns and the reason."""
    return _checked_orders(src).where(F.col("reason").isNotNull())


VALIDATE_ORDERS_SQL = q.with_(q.CURRENT_ORDERS) + """
SELECT order_id,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM sales_customer) THEN 'unknown_customer'
            WHEN territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM territory) THEN 'unknown_territory'
            WHEN credit_card_id IS NOT NULL AND credit_card_id NOT IN (SELECT card_id FROM credit_card) THEN 'unknown_card'
            WHEN ship_date IS NOT NULL AND ship_date < CAST(CAST(order_date AS DATE) AS TIMESTAMP) THEN 'ship_before_order'
            WHEN due_date < CAST(CAST(order_date AS DATE) AS TIMESTAMP) THEN 'due_before_order'
       END AS reason
FROM o
"""


@query
def header_line_reconciliation(src: Sources) -> DataFrame:
    """Current orders whose header sub_total differs from the sum of their lines (rounded to 4 places)."""
    lines = distinct_lines(src.order_line, ["order_id", "line_total"], cluster_by_order=True)
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("s"))
    orders = latest_revisions(src.order_header, ["order_id", "sub_total"])
    j = orders.join(sums, "order_id", "left").withColumn(
        "line_sum", round_half_up(F.coalesce("s", F.lit(0).cast("decimal(38,6)")), 4))
    return (j.where(F.col("sub_total") != F.col("line_sum"))
            .select("order_id", "sub_total", "line_sum",
                    (F.col("sub_total") - F.col("line_sum")).cast("decimal(38,4)").alias("difference")))


HEADER_LINE_RECONCILIATION_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + """
, s AS (SELECT order_id, sum(line_total) AS s FROM l GROUP BY 1)
, j AS (SELECT o.order_id, o.sub_total, CAST(round(coalesce(s.s, 0), 4) AS DECIMAL(38,4)) AS line_sum
        FROM o LEFT JOIN s ON s.order_id = o.order_id)
SELECT order_id, sub_total, line_sum, CAST(sub_total - line_sum AS DECIMAL(38,4)) AS difference FROM j WHERE sub_total <> line_sum
"""


@query
def orders_without_lines(src: Sources) -> DataFrame:
    """Current orders that no order line refers to."""
    orders = latest_revisions(src.order_header, ["order_id", "customer_id", "order_date", "status", "sub_total"])
    return orders.join(src.order_line.select("order_id"), "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = q.with_(q.CURRENT_ORDERS) + """
SELECT order_id, customer_id, order_date, status, sub_total FROM o
WHERE order_id NOT IN (SELECT order_id FROM order_line)
"""


@query
def late_order_report(src: Sources, hours: int = 168) -> DataFrame:
    """Orders whose first arrival came more than `hours` after their (latest) order date."""
    g = src.order_header.groupBy("order_id").agg(
        F.max_by("order_date", "revision_number").alias("order_date"),
        F.min("modified_date").alias("first_seen"))
    late = g.where(F.col("first_seen") > F.col("order_date") + F.make_dt_interval(hours=F.lit(hours)))
    return late.select("order_id", "order_date", "first_seen",
                       F.timestamp_diff("HOUR", "order_date", "first_seen").cast("long").alias("delay_hours"))


LATE_ORDER_REPORT_SQL = q.with_(q.CURRENT_ORDERS) + """
, f AS (SELECT order_id, min(modified_date) AS first_seen FROM order_header GROUP BY 1)
SELECT o.order_id, o.order_date, f.first_seen,
       CAST(floor(epoch(f.first_seen - o.order_date) / 3600) AS BIGINT) AS delay_hours
FROM o JOIN f ON f.order_id = o.order_id WHERE f.first_seen > o.order_date + INTERVAL 168 HOUR
"""


@query
def cost_history_overlaps(src: Sources) -> DataFrame:
    """Pairs of cost versions of one product whose inclusive validity periods share an instant."""
    v = distinct_versions(src.lookup("cost_history")).select("product_id", "start_date", "end_date")
    first = v.select("product_id", F.col("start_date").alias("first_start"), F.col("end_date").alias("first_end"))
    second = v.select(F.col("product_id").alias("p2"), F.col("start_date").alias("second_start"))
    cond = ((F.col("product_id") == F.col("p2")) & (F.col("first_start") < F.col("second_start"))
            & (F.col("first_end").isNull() | (F.col("second_start") <= F.col("first_end"))))
    return first.join(second, cond).select("product_id", "first_start", "first_end", "second_start")


COST_HISTORY_OVERLAPS_SQL = q.with_(q.DISTINCT_COSTS) + """
SELECT a.product_id, a.start_date AS first_start, a.end_date AS first_end, b.start_date AS second_start
FROM ch a JOIN ch b ON a.product_id = b.product_id AND a.start_date < b.start_date
 AND (a.end_date IS NULL OR b.start_date <= a.end_date)
"""


def _costed_lines(src: Sources) -> DataFrame:
    """Distinct lines with order date, product and the array of its product's cost versions."""
    lines = distinct_lines(src.order_line, ["order_id", "product_id", "order_qty", "line_total"], cluster_by_order=True)
    return (lines.join(latest_revisions(src.order_header, ["order_id", "order_date"]), "order_id")
            .join(costed_products(src), "product_id"))


@query
def cost_coverage_by_product(src: Sources) -> DataFrame:
    """Per sold product: lines with exactly one, several or no cost version in force on the order date."""
    per_line = _costed_lines(src).select("product_id", count_at("cost_versions", "order_date").alias("k"))
    g = per_line.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("k") == 1, 1)).alias("single_lines"),
        F.count(F.when(F.col("k") >= 2, 1)).alias("multi_lines"),
        F.count(F.when(F.col("k") == 0, 1)).alias("unmatched_lines"))
    with_history = src.lookup("cost_history").select("product_id").distinct().withColumn("h", F.lit(True))
    return (g.join(with_history, "product_id", "left")
            .select("product_id", F.coalesce("h", F.lit(False)).alias("has_history"), "lines",
                    "single_lines", "multi_lines", "unmatched_lines"))


COST_COVERAGE_BY_PRODUCT_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES, q.DISTINCT_COSTS) + """
, k AS (SELECT l.line_id, l.product_id, count(ch.start_date) AS k
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        LEFT JOIN ch ON ch.product_id = l.product_id AND o.order_date >= ch.start_date
                    AND (ch.end_date IS NULL OR o.order_date <= ch.end_date) GROUP BY 1, 2)
SELECT product_id, product_id IN (SELECT product_id FROM cost_history) AS has_history, count(*) AS lines,
       count(*) FILTER (WHERE k = 1) AS single_lines, count(*) FILTER (WHERE k >= 2) AS multi_lines,
       count(*) FILTER (WHERE k = 0) AS unmatched_lines
FROM k GROUP BY 1
"""


@query
def below_cost_lines(src: Sources) -> DataFrame:
    """Lines sold for less than quantity × the cost in force on the order date (latest start wins)."""
    line_cost = (F.col("order_qty") * cost_at("order_date")).cast(T.DecimalType(30, 4))
    return (_costed_lines(src).withColumn("line_cost", line_cost).where(F.col("line_total") < F.col("line_cost"))
            .select("line_id", "order_id", "product_id", "order_date", "line_total", "line_cost"))


BELOW_COST_LINES_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES, q.DISTINCT_COSTS) + """
, v AS (SELECT l.line_id, max_by(ch.standard_cost, ch.start_date) AS vc
        FROM l JOIN o ON l.order_id = o.order_id
        JOIN ch ON ch.product_id = l.product_id AND o.order_date >= ch.start_date
               AND (ch.end_date IS NULL OR o.order_date <= ch.end_date) GROUP BY 1)
, c AS (SELECT l.line_id, l.order_id, l.product_id, o.order_date, l.line_total,
               CAST(l.order_qty * coalesce(v.vc, p.standard_cost) AS DECIMAL(30,4)) AS line_cost
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        LEFT JOIN v ON v.line_id = l.line_id)
SELECT * FROM c WHERE line_total < line_cost
"""


@query
def price_change_log(src: Sources) -> DataFrame:
    """Each list-price version with the previous price (lowest at the latest earlier start) and the change."""
    rows = (src.lookup("price_history").where(F.col("start_date").isNotNull())
            .select("product_id", "start_date", "list_price").distinct())
    starts = rows.groupBy("product_id", "start_date").agg(F.min("list_price").alias("lowest"))
    w = Window.partitionBy("product_id").orderBy("start_date")
    prev = starts.select("product_id", "start_date", F.lag("lowest").over(w).alias("previous_price"))
    return (rows.join(prev, ["product_id", "start_date"])
            .select("product_id", "start_date", "list_price", "previous_price",
                    pct(F.col("list_price") - F.col("previous_price"), F.col("previous_price")).alias("change_pct")))


PRICE_CHANGE_LOG_SQL = f"""
WITH r AS (SELECT DISTINCT product_id, start_date, list_price FROM price_history WHERE start_date IS NOT NULL)
, s AS (SELECT product_id, start_date, min(list_price) AS lowest FROM r GROUP BY 1, 2)
, p AS (SELECT product_id, start_date, lag(lowest) OVER (PARTITION BY product_id ORDER BY start_date) AS previous_price FROM s)
SELECT r.product_id, r.start_date, r.list_price, p.previous_price,
       {q.ratio('r.list_price - p.previous_price', 'p.previous_price')} AS change_pct
FROM r JOIN p ON p.product_id = r.product_id AND p.start_date = r.start_date
"""


@query
def address_coverage(src: Sources) -> DataFrame:
    """Stores and person customers by number of address rows: none, one or several."""
    counts = src.entity_address.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    stores = src.store.select("entity_id", F.lit("store").alias("kind"))
    people = (src.person.select("entity_id")
              .join(src.sales_customer.select(F.col("person_id").alias("entity_id")), "entity_id", "left_semi")
              .withColumn("kind", F.lit("person_customer")))
    entities = stores.unionByName(people).join(counts, "entity_id", "left").fillna({"n": 0})
    return entities.groupBy("kind").agg(
        F.count(F.lit(1)).alias("entities"), F.count(F.when(F.col("n") == 0, 1)).alias("no_address"),
        F.count(F.when(F.col("n") == 1, 1)).alias("one_address"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("multi_address"))


ADDRESS_COVERAGE_SQL = """
WITH n AS (SELECT entity_id, count(*) AS n FROM entity_address GROUP BY 1)
, e AS (SELECT entity_id, 'store' AS kind FROM store
        UNION ALL SELECT entity_id, 'person_customer' FROM person WHERE entity_id IN (SELECT person_id FROM sales_customer))
SELECT kind, count(*) AS entities, count(*) FILTER (WHERE coalesce(n, 0) = 0) AS no_address,
       count(*) FILTER (WHERE n = 1) AS one_address, count(*) FILTER (WHERE n >= 2) AS multi_address
FROM e LEFT JOIN n USING (entity_id) GROUP BY 1
"""


@query
def duplicate_person_names(src: Sources) -> DataFrame:
    """Groups of two or more people whose names match after Unicode, case and white-space folding."""
    people = src.person.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    keyed = people.select("entity_id", name_key("first_name", "last_name").alias("name_key"))
    g = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("persons"), F.min("entity_id").alias("min_entity_id"),
        F.max("entity_id").alias("max_entity_id"))
    return g.where(F.col("persons") >= 2)


@query
def cost_history_gaps(src: Sources) -> DataFrame:
    """Per product with cost history: sold lines that found no version in force, by where they fell.

    A line of such a product with no version in force on its order date is
    'before_first' (earlier than the first version's start), 'after_last' (later
    than the end of the last version, when every version is closed) or 'gap'
    (between versions).  These lines fall back to the current cost in the margin
    queries.  Columns: product_id, and lines and sales (rounded once) per class.
    """
    versions = distinct_versions(src.lookup("cost_history"))
    span = versions.groupBy("product_id").agg(
        F.min("start_date").alias("first_start"),
        F.when(F.count(F.when(F.col("end_date").isNull(), 1)) == 0, F.max("end_date")).alias("last_end"))
    missed = _costed_lines(src).where(count_at("cost_versions", "order_date") == 0).join(span, "product_id")
    where = (F.when(F.col("order_date") < F.col("first_start"), "before_first")
             .when(F.col("last_end").isNotNull() & (F.col("order_date") > F.col("last_end")), "after_last")
             .otherwise("gap"))
    c = missed.withColumn("where", where)
    aggs = []
    for name in ("before_first", "gap", "after_last"):
        hit = F.col("where") == name
        aggs += [F.count(F.when(hit, 1)).alias(f"{name}_lines"),
                 F.coalesce(F.sum(F.when(hit, F.col("line_total"))), F.lit(0).cast("decimal(38,6)")).alias(f"{name}_s")]
    g = c.groupBy("product_id").agg(*aggs)
    return g.select("product_id", *[x for name in ("before_first", "gap", "after_last")
                                    for x in (F.col(f"{name}_lines"),
                                              round_half_up(f"{name}_s").alias(f"{name}_sales"))])


COST_HISTORY_GAPS_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES, q.DISTINCT_COSTS) + f"""
, k AS (SELECT l.line_id, l.product_id, o.order_date, l.line_total, count(ch.start_date) AS k
        FROM l JOIN o ON l.order_id = o.order_id JOIN product p ON l.product_id = p.product_id
        LEFT JOIN ch ON ch.product_id = l.product_id AND o.order_date >= ch.start_date
                    AND (ch.end_date IS NULL OR o.order_date <= ch.end_date) GROUP BY 1, 2, 3, 4)
, span AS (SELECT product_id, min(start_date) AS first_start,
                  CASE WHEN count(*) FILTER (WHERE end_date IS NULL) = 0 THEN max(end_date) END AS last_end
           FROM ch GROUP BY 1)
, c AS (SELECT k.*, CASE WHEN order_date < first_start THEN 'before_first'
                         WHEN last_end IS NOT NULL AND order_date > last_end THEN 'after_last' ELSE 'gap' END AS w
        FROM k JOIN span USING (product_id) WHERE k = 0)
SELECT product_id,
       count(*) FILTER (WHERE w = 'before_first') AS before_first_lines,
       {q.r2("coalesce(sum(line_total) FILTER (WHERE w = 'before_first'), 0)")} AS before_first_sales,
       count(*) FILTER (WHERE w = 'gap') AS gap_lines,
       {q.r2("coalesce(sum(line_total) FILTER (WHERE w = 'gap'), 0)")} AS gap_sales,
       count(*) FILTER (WHERE w = 'after_last') AS after_last_lines,
       {q.r2("coalesce(sum(line_total) FILTER (WHERE w = 'after_last'), 0)")} AS after_last_sales
FROM c GROUP BY 1
"""
