"""Row comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.normalize()
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, duck_rows, ordered: bool = False, duck_cols=None):
    got = norm_rows([tuple(r) for r in spark_df.collect()])
    want = norm_rows(duck_rows)
    if duck_cols is not None:
        assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
