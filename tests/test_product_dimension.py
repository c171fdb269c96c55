"""Keys of the stored product dimension over many runs, late versions, reruns and a failed run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StructField, StructType

from salesmart.sources import SCHEMAS, Sources
from salesmart.streaming import product_dimension
from salesmart.streaming.product_dimension import refresh_product_dimension

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 1, 1)
# made up for the test: product, start, cost, arrival
FEED = [(1, 10, 5, 10), (1, 10, 5, 10), (2, 11, 6, 11), (1, 40, 7, 40), (2, 5, 4, 41), (9, 5, 4, 41), (3, 50, 1, 50), (3, 45, 2, 50), (1, 10, 5, 60)]


def sources(spark, until, categories=("a", "a", "a", "a", None)):
    def frame(name, rows):
        schema = StructType([StructField(f.name, f.dataType) for f in SCHEMAS[name].fields])
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    products = [{"product_id": i + 1, "name": f"p{i + 1}", "product_number": f"n{i + 1}", "subcategory_name": c, "standard_cost": Decimal(99)}
                for i, c in enumerate(categories)]
    costs = [{"product_id": p, "start_date": T0 + s * DAY, "standard_cost": Decimal(c), "modified_date": T0 + a * DAY} for p, s, c, a in FEED if a <= until]
    return Sources(spark, frames={"product": frame("product", products), "cost_history": frame("cost_history", costs)})


def keys(df):
    rows = df.collect()
    found = {(r.product_id, r.valid_from and (r.valid_from - T0).days): r.product_key for r in rows}
    assert len(found) == len(rows) == len(set(found.values())) and min(found.values()) >= 210
    return found


def test_rows_keep_their_keys_in_all_later_runs(spark, tmp_path, monkeypatch):
    state = str(tmp_path)
    before, owners = {}, {}
    for until in (0, 10, 11, 11, 41, 60, 60):
        if until == 41:  # a run that ends before it is recorded changes nothing
            with monkeypatch.context() as patch:
                patch.setattr(product_dimension, "_finish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    refresh_product_dimension(sources(spark, until), state)
            assert keys(product_dimension.product_dimension(sources(spark, until), state)) == before
        now = keys(refresh_product_dimension(sources(spark, until), state))
        assert all(now[row] == key for row, key in before.items() if row[1] is not None)
        for (product, _), key in now.items():
            assert owners.setdefault(key, product) == product
        before = now
    assert set(before) == {(1, 10), (1, 40), (2, 11), (2, 5), (3, 50), (3, 45), (4, None)}
    rows = {(r.product_id, r.valid_from and (r.valid_from - T0).days): r for r in product_dimension.product_dimension(sources(spark, 60), state).collect()}
    assert {k for k, r in rows.items() if r.is_current} == {(1, 40), (2, 11), (3, 50), (4, None)}
    assert rows[4, None].standard_cost == 99 and rows[2, 5].standard_cost == 4


def test_one_run_gives_the_rows_of_many(spark, tmp_path):
    once = keys(refresh_product_dimension(sources(spark, 60), f"{tmp_path}/a"))
    for until in (5, 10, 40, 50, 60):
        many = keys(refresh_product_dimension(sources(spark, until), f"{tmp_path}/b"))
    assert set(once) == set(many)


def test_a_product_out_of_the_catalogue_keeps_its_keys_to_itself(spark, tmp_path):
    state = str(tmp_path)
    first = keys(refresh_product_dimension(sources(spark, 11), state))
    assert {p for p, _ in keys(refresh_product_dimension(sources(spark, 41, (None, "a", "a", "a", "a")), state))} == {2, 3, 4, 5}
    back = keys(refresh_product_dimension(sources(spark, 60), state))
    assert back[1, 10] == first[1, 10] and (1, 40) in back
