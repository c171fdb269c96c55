"""Spells, sequences, demand shifts, surveys and store matching, against brute force on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.types import StructField, StructType

from salesmart.plans import lifecycle
from salesmart.sources import SCHEMAS, Sources

T0 = dt.datetime(2024, 1, 1)


def frame(spark, name, rows):
    """A source table with the given columns filled and all others NULL."""
    schema = StructType([StructField(f.name, f.dataType) for f in SCHEMAS[name].fields])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def orders(spark, rows):
    """(order_id, customer_id, order_date[, revision, arrival])"""
    return frame(spark, "order_header", [
        {"order_id": r[0], "customer_id": r[1], "order_date": r[2], "revision_number": r[3] if len(r) > 3 else 1,
         "modified_date": r[4] if len(r) > 4 else r[2]} for r in rows])


def lines(spark, rows):
    """(line_id, order_id, product_id, units[, arrival])"""
    return frame(spark, "order_line", [
        {"line_id": r[0], "order_id": r[1], "product_id": r[2], "order_qty": r[3], "line_total": Decimal(r[3]),
         "modified_date": r[4] if len(r) > 4 else T0} for r in rows])


def test_a_gap_of_exactly_the_pause_splits_a_spell(spark):
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    dates = [T0, T0 + 90 * day - tick, T0 + 180 * day - 2 * tick, T0 + 270 * day - 2 * tick, T0 + 271 * day]
    rows = [(i, 7, d) for i, d in enumerate(dates)]
    src = Sources(spark, frames={"order_header": orders(spark, rows + rows[:2]), "order_line": lines(spark, [(1, 0, 1, 3), (1, 0, 1, 3), (2, 4, 1, 2)])})
    got = lifecycle.buying_spells(src).orderBy("spell").collect()
    assert [(r.spell, r.first_order_date, r.last_order_date, r.orders, r.sales) for r in got] == [
        (1, dates[0], dates[2], 3, Decimal(3)), (2, dates[3], dates[4], 2, Decimal(2))]


def _restated(header, line):
    """What each month was known to have sold, month by month."""
    def known(at):
        best, seen = {}, {}
        for o, _, date, revision, arrival in header:
            if arrival < at and (o not in best or revision > best[o][0]):
                best[o] = revision, date
        for i, o, _, units, arrival in line:
            if arrival < at:
                seen[i] = o, units
        sums = {}
        for o, units in seen.values():
            if o in best:
                month = best[o][1].replace(day=1, hour=0)
                sums[month] = sums.get(month, 0) + units
        return sums

    final, out = known(dt.datetime.max), {}
    for month in {h[2].replace(day=1, hour=0) for h in header}:
        closed = known((month + dt.timedelta(days=32)).replace(day=1)).get(month)
        if closed is not None or month in final:
            out[month.year, month.month] = closed or 0, final.get(month, 0)
    return out


def test_restatement_matches_a_month_by_month_brute_force(spark):
    days = [T0 + dt.timedelta(days=9 * i) for i in range(16)]
    header = [(o, 1, days[(o * 5 + r) % 12], r, days[(o * 3 + r * (o % 4) * 2) % 16] + dt.timedelta(hours=r)) for o in range(40) for r in (1, 2, 3)[:o % 3 + 1]]
    header += [(90, 1, T0, 1, dt.datetime(2024, 2, 1)), (91, 1, T0, 1, dt.datetime(2024, 1, 31, 23)), (91, 1, T0, 1, dt.datetime(2024, 5, 1))]
    line = [(i, i % 44, 1, i % 7 + 1, days[(i * 7) % 16]) for i in range(150)]
    line += [(200, 90, 1, 5, T0), (201, 91, 1, 6, T0), (201, 91, 1, 6, dt.datetime(2024, 6, 1))]
    src = Sources(spark, frames={"order_header": orders(spark, header), "order_line": lines(spark, line)})
    got = {(r.year, r.month): (int(r.closed_sales), int(r.final_sales)) for r in lifecycle.month_close_restatement(src).collect()}
    assert got == _restated(header, line)


@pytest.mark.parametrize(("series", "cuts"), [
    ([5] * 30, []), ([3] * 12 + [30] * 12, [12]), ([3] * 12 + [30] * 12 + [3] * 12, [12, 24]), ([1], []), ([0, 0, 9], []), ([2, 3] * 20, [])])
def test_shifts_are_found_where_the_level_moves(series, cuts):
    assert lifecycle.shifts_in(series, Fraction("1.36")) == cuts


def test_demand_shifts_fill_months_without_sales(spark):
    months = [dt.datetime(2023 + m // 12, m % 12 + 1, 5) for m in range(24)]
    sold = [(m, 40 if m >= 12 else 2) for m in range(24) if m not in (3, 7)]
    src = Sources(spark, frames={
        "order_header": orders(spark, [(m, 1, months[m]) for m, _ in sold]), "order_line": lines(spark, [(m, m, 5, n) for m, n in sold]),
        "product": frame(spark, "product", [{"product_id": 5}])})
    got = lifecycle.demand_shifts(src).collect()
    assert [tuple(r) for r in got] == [(5, dt.date(2024, 1, 1), 20 / 12, 40.0)]


def _follows(history, pattern):
    at = 0
    for products in history:
        if at < len(pattern) and set(pattern[at]) <= products:
            at += 1
    return at == len(pattern)


def test_sequences_match_brute_force(spark):
    baskets = {0: [{1, 2}, {3}, {1}], 1: [{1}, {2}, {3, 1}], 2: [{2, 1}, {1, 3}], 3: [{3}, {1, 2}], 4: [{9}], 5: [{1, 2, 3}, {1, 2, 3}], 6: [{8}, {7}]}
    rows = [(c * 10 + d, c, T0 + dt.timedelta(days=d, hours=h), p) for c, days in baskets.items() for d, ps in enumerate(days) for h, p in enumerate(ps)]
    header = [(i, c, date) for i, (_, c, date, _) in enumerate(rows)]
    line = [(i, i, p, 1) for i, (*_, p) in enumerate(rows)]
    src = Sources(spark, frames={"order_header": orders(spark, header), "order_line": lines(spark, line + line[:5])})
    sets = [s for n in (1, 2, 3) for s in itertools.combinations((1, 2, 3), n)]
    want = {}
    for length in (1, 2, 3):
        for pattern in itertools.product(sets, repeat=length):
            count = sum(_follows(h, pattern) for h in baskets.values())
            if 100 * count >= 25 * len(baskets):
                want[pattern] = count
    got = {tuple(map(tuple, r.pattern)): r.customers for r in lifecycle.purchase_sequences(src, min_pct=25).collect()}
    assert got == want and len(want) > 10
    assert lifecycle.purchase_sequences(src, min_pct=100).count() == 0
