"""Approximate, sampled and learned results, checked against exact answers and held-out data."""

from __future__ import annotations

import math
import unicodedata

from pyspark.sql import functions as F

from salesmart.plans import approx, customers, quality, trends
from salesmart.sources import Sources


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    src = Sources(spark, sf001)
    exact = {(r.year, r.month): r.customers for r in customers.distinct_customers_by_month(src).collect()}
    got = {(r.year, r.month): r.customers_approx for r in approx.approx_distinct_customers_by_month(src).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    src = Sources(spark, sf001)
    from salesmart.plans.base import order_totals
    values = {}
    for r in order_totals(src, ["order_date"]).select(F.year("order_date").alias("y"), "sales").collect():
        values.setdefault(r.y, []).append(round(r.sales, 2))
    for r in approx.approx_order_value_quantiles(src).collect():
        vals = sorted(values[r.year])
        n = len(vals)
        assert r.orders == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_exact_percentiles_use_nearest_rank(spark, sf001):
    src = Sources(spark, sf001)
    from salesmart.plans.base import order_totals
    values = {}
    for r in order_totals(src, ["order_date"]).select(F.year("order_date").alias("y"), "sales").collect():
        values.setdefault(r.y, []).append(r.sales)
    for r in trends.order_value_percentiles(src).collect():
        vals = sorted(values[r.year])
        assert r.p90 == round(vals[math.ceil(0.9 * len(vals)) - 1], 2)


def test_heavy_hitters_cover_every_product_above_one_percent(spark, sf001):
    src = Sources(spark, sf001)
    lines = src.order_line.dropDuplicates(["line_id"])
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines_approx for r in approx.approx_top_products(src).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_audit_sample_size_and_rows(spark, sf001):
    src = Sources(spark, sf001)
    n = src.order_line.select("line_id").distinct().count()
    sample = approx.audit_sample_lines(src, rate=0.05)
    k = sample.count()
    assert abs(k - 0.05 * n) <= 5 * math.sqrt(n * 0.05 * 0.95)
    assert sample.select("line_id").distinct().count() == k
    lines = set(map(tuple, src.order_line.collect()))
    assert all(tuple(r) in lines for r in sample.collect())
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, approx.audit_sample_lines(src, rate=0.05).collect()))


def test_duplicate_names_match_brute_force(spark, sf001):
    src = Sources(spark, sf001)
    groups = {}
    for r in src.person.collect():
        if r.first_name is None or r.last_name is None:
            continue
        key = " ".join(unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", r.first_name + " " + r.last_name)
                                             .casefold()).split())
        groups.setdefault(key, []).append(r.entity_id)
    want = sorted((k, len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2)
    got = sorted(tuple(r) for r in quality.duplicate_person_names(src).collect())
    assert got == want


def test_duplicate_names_ignore_case_space_and_unicode_form(spark):
    import fixtures as fx
    # made-up people for the test
    people = [dict(entity_id=i, person_type="IN", first_name=f, last_name=l, email_promotion=0,
                   modified_date=fx.ts("2020-01-01"))
              for i, (f, l) in enumerate([("José", "Núñez"), (" josé ", "NÚÑEZ"),
                                          ("Ana", "Li"), ("Ana", None)], start=1)]
    got = [tuple(r) for r in quality.duplicate_person_names(fx.sources(spark, person=people)).collect()]
    assert got == [("josé núñez", 2, 1, 2)]
