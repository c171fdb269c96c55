"""How buying and demand change over time: spells, sequences, shifts, and sales restated after a month's close."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import pct, round_half_up
from salesmart.functions.dates import month_start
from salesmart.operators.materialize import materialize
from salesmart.plans import sqltext as q
from salesmart.plans.base import order_totals, products, query, sales_lines
from salesmart.sources import Sources


@query
def buying_spells(src: Sources, pause_days: int = 90) -> DataFrame:
    """Each customer's orders in spells of steady buying; a gap of `pause_days` or more begins a new one.

    Orders are first summed over calendar stretches of that many days.  No gap within a stretch is
    long enough to end a spell, so only the few stretches of a customer are put in order, however
    many orders it placed.
    """
    orders = order_totals(src, ["customer_id", "order_date"], how="right")
    stretch = F.floor(F.datediff("order_date", F.lit("1970-01-01").cast("date")) / pause_days)
    stretches = orders.groupBy("customer_id", stretch.alias("stretch")).agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales"))
    in_time = Window.partitionBy("customer_id").orderBy("stretch")
    begins = F.col("first") >= F.lag("last").over(in_time) + F.make_dt_interval(F.lit(pause_days))
    spells = stretches.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
    return (spells.withColumn("spell", F.sum("begins").over(in_time).cast("int")).groupBy("customer_id", "spell").agg(
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"),
        F.sum("orders").alias("orders"), round_half_up(F.sum("sales")).alias("sales")))


BUYING_SPELLS_SQL = q.with_(q.CURRENT_ORDERS, q.DISTINCT_LINES) + f"""
, pl AS (SELECT order_id, sum(line_total) AS s FROM l GROUP BY 1)
, g AS (SELECT o.customer_id, o.order_date, o.order_id, coalesce(pl.s, 0) AS s,
               coalesce(o.order_date >= lag(o.order_date) OVER w + INTERVAL 90 DAY, true) AS begins
        FROM o LEFT JOIN pl ON o.order_id = pl.order_id
        WINDOW w AS (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id))
, n AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS spell FROM g)
SELECT customer_id, CAST(spell AS INTEGER) AS spell, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders, {q.r2('sum(s)')} AS sales FROM n GROUP BY 1, 2
"""


@query
def month_close_restatement(src: Sources) -> DataFrame:
    """Each month's sales as known when the month closed, beside what they are known to be now.

    An order's revision was in force from its arrival until a higher one arrived.  Each revision is
    judged once, at the close of the month it is dated in, so all months are restated in one pass.
    Reads the raw feeds, so a normalised snapshot gives no restatement.
    """
    arrived = Window.partitionBy("order_id").orderBy("revision_number")
    revisions = (src.order_header.groupBy("order_id", "revision_number")
                 .agg(F.min("modified_date").alias("seen"), F.min("order_date").alias("order_date"))
                 .withColumn("replaced", F.min("seen").over(arrived.rowsBetween(1, Window.unboundedFollowing)))
                 .withColumn("is_last", F.lead("order_id").over(arrived).isNull())
                 .withColumn("month", month_start("order_date"))
                 .withColumn("close", F.add_months("month", 1).cast("timestamp_ntz")))
    at_close = (F.col("seen") < F.col("close")) & (F.col("replaced").isNull() | (F.col("replaced") >= F.col("close")))
    revisions = revisions.select("order_id", "month", "close", "is_last", at_close.alias("at_close")).where("is_last or at_close")
    lines = src.order_line.groupBy("order_id", "line_id").agg(
        F.min("modified_date").alias("line_seen"), F.min("line_total").alias("line_total"))
    known = (lines.join(revisions, "order_id").withColumn("at_close", F.col("at_close") & (F.col("line_seen") < F.col("close")))
             .where("is_last or at_close"))
    zero = F.lit(0).cast("decimal(38,6)")
    months = known.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("at_close"), F.col("line_total"))), zero).alias("closed"),
        F.coalesce(F.sum(F.when(F.col("is_last"), F.col("line_total"))), zero).alias("final"))
    change = F.col("final") - F.col("closed")
    return months.select(F.year("month").alias("year"), F.month("month").alias("month"),
                         round_half_up("closed").alias("closed_sales"), round_half_up("final").alias("final_sales"),
                         round_half_up(change).alias("change"), pct(change, F.col("closed")).alias("change_pct"))


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH m AS (SELECT DISTINCT date_trunc('month', order_date) AS month FROM order_header),
t AS (SELECT month, month + INTERVAL 1 MONTH AS known FROM m UNION ALL SELECT month, TIMESTAMP '9999-01-01' FROM m),
o AS (SELECT t.*, h.order_id, h.order_date FROM t JOIN order_header h ON h.modified_date < t.known
      QUALIFY row_number() OVER (PARTITION BY t.month, t.known, h.order_id ORDER BY h.revision_number DESC) = 1),
l AS (SELECT line_id, order_id, line_total, min(modified_date) AS seen FROM order_line GROUP BY 1, 2, 3),
s AS (SELECT o.month, sum(line_total) FILTER (known < TIMESTAMP '9999-01-01') AS c, sum(line_total) FILTER (known = TIMESTAMP '9999-01-01') AS f
      FROM o JOIN l ON l.order_id = o.order_id AND l.seen < o.known WHERE date_trunc('month', o.order_date) = o.month GROUP BY 1),
r AS (SELECT month, coalesce(c, 0) AS c, coalesce(f, 0) AS f FROM s)
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month, {q.r2('c')} AS closed_sales, {q.r2('f')} AS final_sales,
       {q.r2('f - c')} AS change, {q.ratio('f - c', 'c')} AS change_pct FROM r
"""


def shifts_in(series: list[int], strength: Fraction) -> list[int]:
    """Positions at which the level of a series changes for good, found by halving it at each change.

    A cut after k of T values is a change when the running sum of deviations from the mean has its
    highest size there and that exceeds strength * s * sqrt(T), compared exactly in integers.
    """
    found, open_ = [], [(0, len(series))]
    while open_:
        start, end = open_.pop()
        part, count = series[start:end], end - start
        total, running, best, cut = sum(part), 0, -1, 0
        for k in range(1, count):
            running += part[k - 1]
            if (size := abs(count * running - k * total)) > best:
                best, cut = size, k
        spread = count * sum(x * x for x in part) - total * total
        if best > 0 and best * best > strength * strength * count * spread:
            found.append(start + cut)
            open_ += [(start, start + cut), (start + cut, end)]
    return sorted(found)


@query
def demand_shifts(src: Sources, strength: str = "1.36") -> DataFrame:
    """Months in which a product's monthly demand moved to a lasting new level.

    Units are summed per product and month first; a product's short series is then cut in one task.
    Means are taken from shift to shift.
    """
    lines = sales_lines(src, ["product_id", "order_qty"], ["order_date"]).join(products(src, []), "product_id")
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = lines.groupBy("product_id", number.alias("month")).agg(F.sum("order_qty").alias("units"))
    series = monthly.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("month", "units"))).alias("months"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for product, months in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sold = {m["month"]: m["units"] for m in months}
                first = months[0]["month"]
                units = [sold.get(m, 0) for m in range(first, months[-1]["month"] + 1)]
                cuts = shifts_in(units, Fraction(strength))
                for before, at, after in zip([0, *cuts], cuts, [*cuts[1:], len(units)], strict=False):
                    rows.append((product, first + at, sum(units[before:at]) / (at - before), sum(units[at:after]) / (after - at)))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["product_id", "month", "units_before", "units_after"])

    found = series.mapInArrow(cut, "product_id long, month long, units_before double, units_after double")
    return found.select("product_id", F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
                        .alias("shift_month"), "units_before", "units_after")


@query
def purchase_sequences(src: Sources, min_pct: int = 10) -> DataFrame:
    """Sequences of product sets that at least `min_pct` percent of customers buy on ever later days.

    Products that too few customers buy can't be part of a sequence and go first, so histories stay
    short.  The sequences are then found by Spark's PrefixSpan, with no limit on their length.
    """
    bought = materialize(sales_lines(src, ["product_id"], ["customer_id", "order_date"])
                         .select("customer_id", F.to_date("order_date").alias("day"), "product_id").distinct())
    customers = bought.select("customer_id").distinct().count()
    least = max(1, -(-customers * min_pct // 100))
    common = (bought.select("product_id", "customer_id").distinct().groupBy("product_id").count()
              .where(F.col("count") >= least).select("product_id"))
    days = (bought.join(common, "product_id", "left_semi").groupBy("customer_id", "day")
            .agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    histories = materialize(days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("day", "products"))).alias("days"))
                            .select(F.col("days.products").alias("sequence")))
    followers = histories.count()
    if not followers:
        return histories.select(F.col("sequence").alias("pattern"), F.lit(0).cast("long").alias("customers"), F.lit(0.0).alias("support"))
    miner = PrefixSpan(minSupport=(least - 0.5) / followers, maxPatternLength=2**31 - 1, maxLocalProjDBSize=32_000_000)
    return miner.findFrequentSequentialPatterns(histories).select(
        F.transform("sequence", lambda products: F.array_sort(products)).alias("pattern"), F.col("freq").alias("customers"),
        (F.col("freq") / F.lit(customers)).alias("support"))
