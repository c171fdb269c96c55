"""Hand-worked results on a small snapshot, including row order and the edge cases of each question."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

import fixtures as fx
from salesmart.plans import analyses as A
from salesmart.plans import model as M
from salesmart.plans import quality as Q

NO_CARD = "Sin tarjeta / Otro método"
NO_COLOUR = "Sin Color / N/A"
INTERNET = "Internet (B2C / Venta Directa)"
RESELLER = "Reseller (B2B / Distribuidores)"


def rows(df):
    return [tuple(r) for r in df.collect()]


def bag(df):
    return sorted(rows(df), key=repr)


@pytest.fixture(scope="module")
def src(spark):
    return fx.golden(spark)


def rebuilt(spark, src, **changes):
    """The golden snapshot with some tables replaced by the given rows."""
    frames = {name: src.table(name) for name in fx.SCHEMAS}
    for name, rs in changes.items():
        frames[name] = fx.frame(spark, name, rs)
    return fx.Sources(spark, frames=frames)


def table_rows(src, name):
    return [r.asDict() for r in src.table(name).collect()]


def test_best_month_per_year(src):
    assert rows(A.best_month_per_year(src)) == [(2021, "February", D("100.00")), (2020, "June", D("290.01"))]


def test_best_year(src):
    assert rows(A.best_year(src)) == [(2020, D("290.01"))]


def test_top_countries_drops_orders_without_territory(src):
    assert rows(A.top_countries(src)) == [("United States", D("290.01"), 8), ("France", D("100.00"), 1)]


def test_bottom_regions(src):
    assert rows(A.bottom_regions(src)) == [("Paris", "France", D("100.00"), 1),
                                           ("North", "United States", D("290.01"), 8)]


def test_restock_subcategory_ranks_units_not_sales(src):
    assert rows(A.restock_subcategory(src)) == [("Chains", "Parts", 10, D("100.00"))]


def test_least_sold_products(src):
    assert rows(A.least_sold_products(src)) == [(1, "Racer", 4, D("380.00")), (3, "Bolt", 5, D("10.01")),
                                                (2, "Chain", 10, D("100.00"))]


def test_payment_method_usage_counts_orders_without_lines(src):
    assert rows(A.payment_method_usage(src)) == [(NO_CARD, 3), ("Blue", 2)]


def test_top_resellers(src):
    assert rows(A.top_resellers(src)) == [(20, "Gear Hut", D("190.01"), 7), (21, "Web Only", D("100.00"), 10)]


def test_reseller_sales_by_country_counts_each_address(src):
    assert rows(A.reseller_sales_by_country(src)) == [("United States", D("380.01"), 14)]


def test_sales_by_channel_keeps_null_flag_apart(src):
    assert rows(A.sales_by_channel(src)) == [(INTERNET, D("200.00"), 2), (RESELLER, D("190.01"), 7),
                                             (INTERNET, D("100.00"), 10)]


def test_category_margin_at_historical_cost(src):
    assert rows(A.category_margin(src)) == [("Parts", D("100.00"), D("60.00"), D("60.00")),
                                            ("Bikes", D("380.00"), D("155.00"), D("40.79"))]


def test_top_category(src):
    assert rows(A.top_category(src)) == [("Bikes", D("380.00"), 4)]


def test_catalog_margin_is_ratio_of_means(src):
    assert rows(A.catalog_margin(src)) == [
        ("Parts", "Chains", D("10.00"), D("4.00"), D("6.00"), D("60.00")),
        ("Bikes", "Road", D("75.01"), D("45.01"), D("30.00"), D("40.00"))]


def test_top_profit_products_includes_uncategorised(src):
    assert rows(A.top_profit_products(src)) == [
        ("Racer", "P-1", 4, D("380.00"), D("225.00"), D("155.00"), D("40.79")),
        ("Chain", "P-2", 10, D("100.00"), D("40.00"), D("60.00"), D("60.00")),
        ("Bolt", "P-3", 5, D("10.01"), D("5.00"), D("5.01"), D("50.02"))]


def test_sales_by_color(src):
    assert rows(A.sales_by_color(src)) == [("Red", 4, D("380.00"), D("77.55")),
                                           (NO_COLOUR, 15, D("110.01"), D("22.45"))]


def test_dim_territory(src):
    assert bag(M.dim_territory(src)) == [(1, "North", "US", "Americas"), (2, "Paris", "FR", "Europe")]


def test_dim_customer_codes_names_and_fan_out(src):
    assert bag(M.dim_customer(src)) == sorted([
        ("AW00000001", "Ana Ruiz", "Akron", "Ohio", "United States", "44301"),
        ("AW23456789", "Bo K Li", "Akron", "Ohio", "United States", "44301"),
        ("AW23456789", "Bo K Li", "Tours", "Loire", "France", "37000")], key=repr)


def test_dim_product_versions_prices_and_keys(src):
    got = rows(M.dim_product(src).orderBy("product_key"))
    assert [r[0] for r in got] == [210, 211, 212, 213, 214]
    assert got[0] == (210, "P-1", "Racer", D("50.0000"), "Red", D("90.0000"), "R1", "Road", "Bikes")
    assert got[1][1:] == got[2][1:] == ("P-1", "Racer", D("55.0000"), "Red", D("100.0000"), "R1", "Road", "Bikes")
    assert got[3] == (213, "P-2", "Chain", D("4.0000"), None, D("10.0000"), None, "Chains", "Parts")
    assert got[4] == (214, "P-4", "Tourer", D("30.0100"), "Red", D("50.0100"), "R1", "Road", "Bikes")


def test_fact_sales(src):
    got = {r[0]: r for r in rows(M.fact_sales(src))}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[1] == (1, 1, 1, 1, 20200630, 20200712, 20200707, 1, 1, D("100.0000"), D("100.000000"),
                      D("0.0000"), D("60.0000"), D("60.0000"), D("100.000000"))
    assert got[3][6] is None and got[3][1] == 123456789
    assert got[5][-3:] == (D("1.0000"), D("5.0000"), D("10.005000"))


def test_fact_sales_historical_cost_picks_version_in_force(src):
    got = {r[0]: (r[12], r[13]) for r in rows(M.fact_sales_historical_cost(src))}
    assert got == {1: (D("50.0000"), D("50.0000")), 2: (D("60.0000"), D("120.0000")),
                   3: (D("55.0000"), D("55.0000")), 5: (D("1.0000"), D("5.0000"))}


def test_dim_reseller_fan_out(src):
    assert bag(M.dim_reseller(src)) == [
        (20, 20, "Reseller", "Gear Hut", "Akron", "Ohio", "United States", "44301"),
        (20, 20, "Reseller", "Gear Hut", "Dayton", "Ohio", "United States", "45402")]


def test_current_orders_take_the_highest_revision(src):
    got = {r["order_id"]: r for r in Q.current_orders(src).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[2]["revision_number"] == 2 and got[2]["online_order_flag"] is False


def test_validate_orders(src):
    assert dict(rows(Q.validate_orders(src))) == {1: None, 2: None, 3: "unknown_card", 4: None, 5: None}


def test_dim_date_spans_every_touched_day(src):
    got = rows(M.dim_date(src).orderBy("date"))
    assert got[0][1] == dt.date(2020, 6, 30) and got[-1][1] == dt.date(2021, 4, 13)
    assert len(got) == (dt.date(2021, 4, 13) - dt.date(2020, 6, 30)).days + 1
    assert got[0] == (20200630, dt.date(2020, 6, 30), 2020, 2, 6, "June", 30, 2, "Tuesday")


# ---------------------------------------------------------------- one change each

def test_overlapping_versions_count_a_line_twice(spark, src):
    extra = dict(product_id=1, start_date=fx.ts("2021-01-15"), end_date=None, standard_cost=D(58),
                 modified_date=fx.ts("2021-01-15"))
    s = rebuilt(spark, src, cost_history=table_rows(src, "cost_history") + [extra])
    assert rows(A.top_profit_products(s))[0] == ("Racer", "P-1", 5, D("480.00"), D("283.00"), D("197.00"), D("41.04"))


def test_a_stored_colour_equal_to_the_label_stays_apart(spark, src):
    ps = table_rows(src, "product")
    ps[2]["color"] = NO_COLOUR
    got = rows(A.sales_by_color(rebuilt(spark, src, product=ps)))
    assert [r[0] for r in got] == ["Red", NO_COLOUR, NO_COLOUR]


def test_share_of_colour_counts_lines_of_unknown_products(spark, src):
    ls = table_rows(src, "order_line") + [fx.line(6, 1, 999, 1, 100, 100)]
    got = rows(A.sales_by_color(rebuilt(spark, src, order_line=ls)))
    assert [r[3] for r in got] == [D("64.41"), D("18.64")]


def test_best_month_ranks_unrounded_sums(spark, src):
    ls = table_rows(src, "order_line")
    for r in ls:
        if r["line_id"] == 4:
            r["line_total"] = D("100.004")
    assert rows(A.best_month_per_year(rebuilt(spark, src, order_line=ls)))[0] == (2021, "March", D("100.00"))


def test_equal_category_names_merge(spark, src):
    ps = table_rows(src, "product")
    ps[1]["category_name"] = "Bikes"
    assert rows(A.top_category(rebuilt(spark, src, product=ps))) == [("Bikes", D("480.00"), 14)]


def test_zero_sales_margin_is_null_and_sorts_last(spark, src):
    ls = table_rows(src, "order_line")
    for r in ls:
        if r["line_id"] == 4:
            r["line_total"] = D(0)
    got = rows(A.category_margin(rebuilt(spark, src, order_line=ls)))
    assert got[-1] == ("Parts", D("0.00"), D("-40.00"), None)


def test_null_last_name_leaves_a_trailing_space(spark, src):
    ps = table_rows(src, "person")
    ps[1]["last_name"] = None
    names = {r[1] for r in rows(M.dim_customer(rebuilt(spark, src, person=ps)))}
    assert names == {"Ana Ruiz", "Bo K "}


def test_empty_lines_leave_only_order_and_catalogue_questions(spark, src):
    s = rebuilt(spark, src, order_line=[])
    for q in (A.best_month_per_year, A.best_year, A.top_countries, A.bottom_regions, A.restock_subcategory,
              A.least_sold_products, A.top_resellers, A.reseller_sales_by_country, A.sales_by_channel,
              A.category_margin, A.top_category, A.top_profit_products, A.sales_by_color, M.fact_sales):
        assert q(s).count() == 0, q.__name__
    assert A.payment_method_usage(s).count() == 2
    assert A.catalog_margin(s).count() == 2


def test_clean_order_lines_reasons(spark, src):
    ls = table_rows(src, "order_line") + [
        fx.line(7, 99, 1, 1, 10, 10), fx.line(8, 1, 999, 1, 10, 10), fx.line(9, 1, 1, 0, 10, 0),
        fx.line(10, 1, 1, 3, "10.0001", "27.0003", discount="0.1"), fx.line(11, 1, 1, 3, "10.0001", "27.000270", discount="0.1")]
    got = dict((r[0], r[3]) for r in rows(Q.clean_order_lines(rebuilt(spark, src, order_line=ls))))
    assert got[7] == "orphan_order" and got[8] == "unknown_product" and got[9] == "bad_quantity"
    assert got[10] == "bad_total" and got[11] is None
    assert [got[i] for i in (1, 2, 3, 4, 5)] == [None] * 5
