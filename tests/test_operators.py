"""Operators against brute force, exact rounding, and the shape of the physical plans."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import customer_code, date_key, full_name, pct, rounded_ratio
from salesmart.functions.text import _fold
from salesmart.operators import cumulative_sum, distinct_lines, latest_revisions, rank_within, surrogate_keys, top_n_per_group
from salesmart.plans import analyses
from salesmart.sources import Sources


def _half_up(n: Decimal, d: Decimal) -> Decimal:
    q = abs(n) * 100 / abs(d)
    whole = math.floor(q)
    if (q - whole) * 2 >= 1:
        whole += 1
    sign = -1 if (n < 0) != (d < 0) else 1
    return Decimal(sign * whole) / 100


amounts = st.decimals(min_value=Decimal("-99999999.999999"), max_value=Decimal("99999999.999999"), places=6,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(amounts, amounts), min_size=1, max_size=30))
def test_rounded_ratio_is_exact(spark, pairs):
    from decimal import getcontext
    getcontext().prec = 80
    schema = T.StructType([T.StructField("n", T.DecimalType(38, 6)), T.StructField("d", T.DecimalType(38, 6))])
    df = spark.createDataFrame(pairs, schema)
    got = [r[0] for r in df.select(rounded_ratio("n", "d", factor=100)).collect()]
    want = [None if d == 0 else _half_up(100 * n, d) for n, d in pairs]
    assert got == want


def test_ratio_on_half_boundaries(spark):
    # the fourth quotient is 1.2349999999999: dividing at 6 places first would give 1.235000 and then 1.24
    rows = [(Decimal("1.005"), Decimal("100")), (Decimal("-1.005"), Decimal("100")),
            (Decimal("0.123449"), Decimal("1")), (Decimal("12349999999999"), Decimal("1000000000000000")),
            (Decimal("2"), Decimal("3")), (Decimal("1"), Decimal("0"))]
    schema = T.StructType([T.StructField("n", T.DecimalType(38, 6)), T.StructField("d", T.DecimalType(38, 6))])
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("12.34"), Decimal("1.23"), Decimal("66.67"), None]
    naive = spark.createDataFrame(rows[3:4], schema).select(F.round(F.lit(100) * F.col("n") / F.col("d"), 2)).first()[0]
    assert naive == Decimal("1.24")


def test_text_rules(spark):
    # made-up names for the test
    df = spark.createDataFrame([(1, "Ana", None, "Ruiz"), (123456789, "Bo", "K", None), (7, None, "Q", "Li")],
                               "id long, f string, m string, l string")
    got = df.select(customer_code("id"), full_name("f", "m", "l")).collect()
    assert [tuple(r) for r in got] == [("AW00000001", "Ana Ruiz"), ("AW23456789", "Bo K "), ("AW00000007", " Q Li")]


def test_name_folding():
    assert _fold("  Ａna  ") == "ana"
    assert _fold("José  Ruiz") == _fold("JOSÉ ruiz") == "josé ruiz"


def test_date_key_keeps_null(spark):
    df = spark.createDataFrame([("2021-02-03 10:00:00",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    assert [r[0] for r in df.select(date_key("t")).collect()] == [20210203, None]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_surrogate_keys_are_gap_free_in_order(spark, parts):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("v"), F.col("id"))
    keyed = surrogate_keys(df, ["v", "id"], key="k", offset=209, num_partitions=parts)
    brute = df.withColumn("bf", F.row_number().over(Window.orderBy("v", "id")) + 209)
    assert keyed.join(brute, ["v", "id"]).where(F.col("k") != F.col("bf")).count() == 0
    assert keyed.count() == 5000


def test_rank_within_matches_rank(spark):
    df = spark.range(0, 3000).select((F.col("id") % 5).alias("g"), ((F.col("id") * 31) % 97).alias("v"))
    ranked = rank_within(df.distinct(), ["g"], "v")
    brute = df.distinct().withColumn("bf", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    assert ranked.join(brute, ["g", "v"]).where(F.col("rank") != F.col("bf")).count() == 0


def test_cumulative_sum_matches_running_window(spark):
    df = spark.range(0, 4000).select(F.col("id"), ((F.col("id") * 13) % 101).cast("decimal(20,2)").alias("x"))
    out = cumulative_sum(df, [F.desc("x"), F.asc("id")], "x", out="before", inclusive=False)
    w = Window.orderBy(F.desc("x"), F.asc("id")).rowsBetween(Window.unboundedPreceding, -1)
    brute = df.withColumn("bf", F.coalesce(F.sum("x").over(w), F.lit(0)))
    assert out.join(brute, ["id", "x"]).where(F.col("before") != F.col("bf")).count() == 0


def test_latest_revisions_pick_highest(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "x"), (2, 1, "x")],
                               "order_id long, revision_number int, v string")
    assert sorted(tuple(r) for r in latest_revisions(df, ["order_id", "v"]).collect()) == [(1, "c"), (2, "x")]


def test_top_n_per_group(spark):
    df = spark.createDataFrame([(1, 5), (1, 9), (1, 7), (2, 1)], "g int, v int")
    got = top_n_per_group(df, ["g"], [F.desc("v")], n=2).orderBy("g", "rank").collect()
    assert [(r.g, r.v, r.rank) for r in got] == [(1, 9, 1), (1, 7, 2), (2, 1, 1)]


# ---------------------------------------------------------------- plans

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_collapse_on_the_map_side_before_any_shuffle(spark, sf001):
    df = analyses.best_year(Sources(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" in plan and "partial_max_by" in plan, plan
    assert "REPARTITION_BY_COL" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_few_lines_are_combined_before_a_shuffle_even_if_the_session_broadcasts_less(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        plan = _plan(analyses.best_year(Sources(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "partial_first" in plan and "REPARTITION_BY_COL" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(analyses.sales_by_channel(Sources(spark, sf001)))
    assert "ReadSchema: struct<line_id:bigint,order_id:bigint,order_qty:int,line_total:decimal(38,6)>" in plan
    assert "comment" not in plan


def test_history_lookup_is_a_hash_join_with_a_residual(spark, sf001):
    plan = _plan(analyses.category_margin(Sources(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_in_sales_questions(spark, sf001):
    src = Sources(spark, sf001)
    for q in (analyses.top_profit_products, analyses.reseller_sales_by_country, analyses.sales_by_color):
        plan = _plan(q(src))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_n_uses_a_partial_group_limit(spark, sf001):
    from salesmart.plans.customers import top_customers_per_territory
    df = top_customers_per_territory(Sources(spark, sf001))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_point_in_time_lookup_matches_brute_force(spark):
    import datetime as dt
    from salesmart.operators import point_in_time_lookup
    def day(d):
        return dt.datetime(2021, 1, 1) + dt.timedelta(days=d)
    hist = [(1, day(0), day(9), 10), (1, day(5), None, 11), (1, day(20), day(20), 12), (2, day(3), day(4), 20)]
    facts = [(i, k, day(t) + dt.timedelta(hours=h), 99) for i, (k, t, h) in
             enumerate([(1, 0, 0), (1, 7, 0), (1, 9, 0), (1, 9, 1), (1, 20, 0), (1, 20, 5), (2, 2, 0), (3, 5, 0)])]
    h = spark.createDataFrame(hist, "k long, s timestamp_ntz, e timestamp_ntz, v int")
    f = spark.createDataFrame(facts, "id int, k long, at timestamp_ntz, cur int")
    got = sorted(tuple(r) for r in point_in_time_lookup(f, h, "k", "at", "s", "e", "v", fallback="cur")
                 .select("id", "v").collect())
    want = []
    for i, k, at, cur in facts:
        hits = [v for hk, s, e, v in hist if hk == k and s <= at and (e is None or at <= e)]
        want += [(i, v) for v in hits] or [(i, cur)]
    assert got == sorted(want)


def test_align_versions_matches_null_starts(spark):
    from salesmart.operators import align_versions
    base = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    first = spark.createDataFrame([(1, "a", 5), (1, "b", 6)], "k long, start string, cost int")
    second = spark.createDataFrame([(1, "a", 50), (2, None, 70), (3, "a", 80)], "k long, start string, price int")
    got = sorted((r.k, r.v_start, r.w_price) for r in align_versions(base, first, second, "k", "start").collect())
    assert got == [(1, "a", 50), (1, "b", None), (2, None, 70), (3, None, None)]


def test_rank_groups_and_share_of_total(spark):
    from salesmart.operators import rank_groups, share_of_total
    df = spark.createDataFrame([("a", 5), ("b", 7), ("a", 4), ("c", 1)], "g string, v int")
    top = rank_groups(df, ["g"], [F.sum("v").alias("s")], [F.desc("s"), F.asc("g")], n=2).collect()
    assert [(r.g, r.s) for r in top] == [("a", 9), ("b", 7)]
    shares = share_of_total(df.groupBy("g").agg(F.sum("v").alias("s")), "s").collect()
    assert {r._total for r in shares} == {17}


def test_a_line_resent_very_often_counts_once(spark):
    rows = [(7, 1, 5)] * 20_000 + [(i, i // 3, i) for i in range(100, 400)] * 2
    lines = spark.createDataFrame(rows, "line_id long, order_id long, order_qty int")
    for together in (False, True):
        got = distinct_lines(lines, ["order_id", "order_qty"], cluster_by_order=together)
        assert sorted(map(tuple, got.select("line_id", "order_id", "order_qty").collect())) == sorted(set(rows))


def test_many_lines_are_dealt_to_more_tasks_than_the_session_has_partitions(spark, monkeypatch):
    from salesmart.operators import orders

    rows = [(i, i // 3, i % 7) for i in range(3000)]
    lines = spark.createDataFrame(rows * 2, "line_id long, order_id long, order_qty int")
    monkeypatch.setattr(orders, "_are_few", lambda lines: False)
    monkeypatch.setattr(orders, "TASK_BYTES", orders.estimated_bytes(lines) // 20)
    got = distinct_lines(lines, ["order_id", "order_qty"], cluster_by_order=True)
    assert got.rdd.getNumPartitions() >= 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, got.select("line_id", "order_id", "order_qty").collect())) == rows
