"""Market-basket analysis: products bought together and the rules they support.

A basket is the set of distinct products on one current order.  Baskets are
built inside the order_id partitions of the de-duplicated lines.  Products on
fewer than min_orders orders cannot be in a pair counted min_orders times, so
they are removed before pairing; the pairs of one order are bounded by the
square of its product count, and orders hold a bounded number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import latest_revisions
from salesmart.operators.materialize import materialize
from salesmart.operators.orders import distinct_lines
from salesmart.plans import sqltext as q
from salesmart.plans.base import query
from salesmart.sources import Sources


def baskets(src: Sources) -> DataFrame:
    """Distinct (order_id, product_id) over lines matched to a current order."""
    lines = distinct_lines(src.order_line, ["order_id", "product_id"], cluster_by_order=True)
    orders = latest_revisions(src.order_header, ["order_id"])
    return lines.join(orders, "order_id", "left_semi").select("order_id", "product_id").distinct()


def _product_orders(b: DataFrame) -> DataFrame:
    return b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def _pair_counts(b: DataFrame, min_orders: int) -> DataFrame:
    frequent = _product_orders(b).where(F.col("n") >= min_orders).select("product_id")
    fb = b.join(frequent, "product_id", "left_semi")
    left = fb.select("order_id", F.col("product_id").alias("product_a"))
    right = fb.select("order_id", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


@query
def basket_product_pairs(src: Sources, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs (product_a < product_b) on at least min_orders current orders."""
    return _pair_counts(baskets(src), min_orders)


_BASKETS_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + """
, b AS (SELECT DISTINCT l.order_id, l.product_id FROM l JOIN o ON l.order_id = o.order_id)
, pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
            FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
"""

BASKET_PRODUCT_PAIRS_SQL = _BASKETS_SQL + "SELECT * FROM pairs WHERE orders >= 20"


@query
def association_rules(src: Sources, min_orders: int = 20, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent → consequent with support, confidence and lift, above both thresholds.

    The baskets (two narrow columns) are written once; the order count, the
    product counts and the pairs all read them.
    """
    b = materialize(baskets(src))
    n = b.agg(F.countDistinct("order_id")).scalar()
    single = _product_orders(b)
    pairs = _pair_counts(b, min_orders)
    both_ways = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"),
                             "orders").unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "orders"))
    ante = single.select(F.col("product_id").alias("antecedent"), F.col("n").alias("ante"))
    cons = single.select(F.col("product_id").alias("consequent"), F.col("n").alias("cons"))
    rules = both_ways.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("orders").cast("double") / F.col("ante")
    return (rules.select("antecedent", "consequent", "orders",
                         (F.col("orders").cast("double") / n).alias("support"),
                         confidence.alias("confidence"),
                         (confidence / (F.col("cons").cast("double") / n)).alias("lift"))
            .where(F.col("confidence") >= min_confidence))


ASSOCIATION_RULES_SQL = _BASKETS_SQL + """
, single AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
, both_ways AS (SELECT product_a AS antecedent, product_b AS consequent, orders FROM pairs
                UNION ALL SELECT product_b, product_a, orders FROM pairs)
, r AS (SELECT w.antecedent, w.consequent, w.orders, w.orders / (SELECT count(DISTINCT order_id) FROM b) AS support,
               w.orders / a.n AS confidence, (w.orders / a.n) / (c.n / (SELECT count(DISTINCT order_id) FROM b)) AS lift
        FROM both_ways w JOIN single a ON a.product_id = w.antecedent JOIN single c ON c.product_id = w.consequent)
SELECT antecedent, consequent, orders, support, confidence, lift FROM r WHERE orders >= 20 AND confidence >= 0.1
"""
