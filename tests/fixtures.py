"""Small hand-made source snapshots with the declared schemas.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.sources import SCHEMAS, Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text) -> Decimal:
    return Decimal(str(text))


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{table}: unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def sources(spark, **tables) -> Sources:
    """A Sources snapshot; tables not given are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Sources(spark, frames=frames)


def order(order_id, order_date, customer_id, rev=1, online=True, territory=1, card=None, ship=None, due=None,
          modified=None, **extra):
    od = ts(order_date)
    row = dict(order_id=order_id, revision_number=rev, order_date=od,
               due_date=ts(due) if due else od + dt.timedelta(days=12),
               ship_date=ts(ship) if ship else od + dt.timedelta(days=7), status=5, online_order_flag=online,
               sales_order_number=f"SO{order_id}", customer_id=customer_id, territory_id=territory,
               ship_method="Road Parcel", credit_card_id=card, sub_total=d(0), tax_amt=d(0), freight=d(1),
               total_due=d(0), modified_date=ts(modified) if modified else od + dt.timedelta(hours=2))
    row.update(extra)
    return row


def line(line_id, order_id, product_id, qty, unit_price, total, discount=0, modified="2020-01-01"):
    return dict(line_id=line_id, order_id=order_id, order_qty=qty, product_id=product_id, special_offer_id=1,
                unit_price=d(unit_price), unit_price_discount=d(discount), line_total=d(total),
                modified_date=ts(modified))


def product(pid, name, sku, color, cost, price, sub=None, cat=None, model=None):
    return dict(product_id=pid, name=name, product_number=sku, make_flag=False, finished_goods_flag=True,
                color=color, safety_stock_level=1, reorder_point=1, standard_cost=d(cost), list_price=d(price),
                model_name=model, model_id=1 if model else None, subcategory_name=sub,
                subcategory_id=1 if sub else None, category_name=cat, category_id=1 if cat else None,
                sell_start_date=ts("2019-01-01"), modified_date=ts("2019-01-01"))


def golden(spark) -> Sources:
    """A snapshot exercising fallbacks, fan-out, NULL groups, revisions and copies."""
    territory = [
        dict(territory_id=1, name="North", country_code="US", country_name="United States",
             territory_group="Americas", modified_date=ts("2019-01-01")),
        dict(territory_id=2, name="Paris", country_code="FR", country_name="France",
             territory_group="Europe", modified_date=ts("2019-01-01")),
    ]
    state_province = [
        dict(state_province_id=1, state_province_code="OH", name="Ohio", country_code="US",
             country_name="United States", is_only_state_province=False, territory_id=1,
             modified_date=ts("2019-01-01")),
        dict(state_province_id=2, state_province_code="LO", name="Loire", country_code="FR",
             country_name="France", is_only_state_province=False, territory_id=2, modified_date=ts("2019-01-01")),
    ]
    ea = [(10, 1, "Akron", 1, "44301"), (11, 1, "Akron", 1, "44301"), (11, 2, "Tours", 2, "37000"),
          (20, 1, "Akron", 1, "44301"), (20, 3, "Dayton", 1, "45402")]
    entity_address = [dict(entity_id=e, address_id=a, address_type="Home", address_line1="1 Main St", city=c,
                           state_province_id=s, postal_code=p, modified_date=ts("2019-01-01"))
                      for e, a, c, s, p in ea]
    person = [dict(entity_id=10, person_type="IN", first_name="Ana", middle_name=None, last_name="Ruiz",
                   email_promotion=0, modified_date=ts("2019-01-01")),
              dict(entity_id=11, person_type="IN", first_name="Bo", middle_name="K", last_name="Li",
                   email_promotion=0, modified_date=ts("2019-01-01"))]
    store = [dict(entity_id=20, name="Gear Hut", modified_date=ts("2019-01-01")),
             dict(entity_id=21, name="Web Only", modified_date=ts("2019-01-01"))]
    sales_customer = [dict(customer_id=c, person_id=p, store_id=s, modified_date=ts("2019-01-01"))
                      for c, p, s in [(1, 10, None), (123456789, 11, None), (3, None, 20), (4, None, 21)]]
    credit_card = [dict(card_id=1, card_type="Blue", card_number="x", exp_month=1, exp_year=2030,
                        modified_date=ts("2019-01-01"))]
    products = [product(1, "Racer", "P-1", "Red", 60, 100, "Road", "Bikes", "R1"),
                product(2, "Chain", "P-2", None, 4, 10, "Chains", "Parts"),
                product(3, "Bolt", "P-3", None, 1, 2),
                product(4, "Tourer", "P-4", "Red", "30.01", "50.01", "Road", "Bikes", "R1")]
    cost_history = [dict(product_id=1, start_date=ts("2020-01-01"), end_date=ts("2020-06-30"),
                         standard_cost=d(50), modified_date=ts("2020-01-01")),
                    dict(product_id=1, start_date=ts("2021-01-01"), end_date=None, standard_cost=d(55),
                         modified_date=ts("2021-01-01"))]
    cost_history.append(dict(cost_history[1]))  # a resent copy of a version
    price_history = [dict(product_id=1, start_date=ts("2020-01-01"), list_price=d(90), modified_date=ts("2020-01-01")),
                     dict(product_id=2, start_date=ts("2020-01-01"), list_price=d(9), modified_date=ts("2020-01-01"))]
    orders = [
        order(1, "2020-06-30", 1, card=1),
        order(2, "2020-06-30 10:00", 3, rev=2, online=False, card=None),
        order(3, "2021-02-01", 123456789, territory=2, card=99, ship=None),
        order(4, "2021-03-01", 4, online=None, territory=None, card=1),
        order(5, "2021-04-01", 1, card=None),
    ]
    orders[2]["ship_date"] = None
    # order 2 first arrived as revision 1 with another date and channel; revision 2 is current
    orders.append(order(2, "2019-05-05", 3, rev=1, online=True, card=1))
    orders.append(dict(orders[0]))  # a resent copy of order 1
    lines = [line(1, 1, 1, 1, 100, 100), line(2, 2, 1, 2, 100, 180, discount="0.1"), line(3, 3, 1, 1, 100, 100),
             line(4, 4, 2, 10, 10, 100), line(5, 2, 3, 5, "2.001", "10.005")]
    lines.append(dict(lines[3]))  # a resent copy of line 4
    return sources(spark, territory=territory, state_province=state_province, entity_address=entity_address,
                   person=person, store=store, sales_customer=sales_customer, credit_card=credit_card,
                   product=products, cost_history=cost_history, price_history=price_history,
                   order_header=orders, order_line=lines)
