"""General forms of the patterns the queries are built from, usable on any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_in_time_lookup(df: DataFrame, history: DataFrame, key: str, at: str, start: str, end: str,
                         value: str, fallback: str | None = None, out: str | None = None) -> DataFrame:
    """Attach the `value` of each history row of the same `key` whose closed period contains `at`.

    A NULL `end` is open.  A row of `df` matching k history rows appears k times;
    one matching none appears once, with `fallback` (a column of `df`) or NULL.
    The history is joined on `key` with the period as a residual condition, so
    Spark plans a hash join (broadcast when the history is small), never a
    nested loop.  The matched period start is kept as `<out>_start`.
    """
    out = out or value
    h = history.select(F.col(key).alias("_pit_key"), F.col(start).alias(f"{out}_start"),
                       F.col(end).alias("_pit_end"), F.col(value).alias("_pit_value"))
    cond = ((F.col(key) == F.col("_pit_key")) & (F.col(at) >= F.col(f"{out}_start"))
            & (F.col("_pit_end").isNull() | (F.col(at) <= F.col("_pit_end"))))
    joined = df.join(h, cond, "left")
    filled = F.coalesce("_pit_value", fallback) if fallback else F.col("_pit_value")
    return joined.withColumn(out, filled).drop("_pit_key", "_pit_end", "_pit_value")


def align_versions(base: DataFrame, first: DataFrame, second: DataFrame, key: str, start: str,
                   first_prefix: str = "v_", second_prefix: str = "w_") -> DataFrame:
    """Expand `base` into the versions of `first`, then attach the `second` rows starting on the same start.

    Each base row becomes one row per `first` version of its key (or one row
    without a version), and takes every `second` row of the key whose start
    equals the version's start, NULL matching NULL (so a versionless row takes the
    second history's rows without a start).  History columns are prefixed.
    """
    f = first.select(F.col(key).alias("_av_k1"), *[F.col(c).alias(first_prefix + c) for c in first.columns if c != key])
    s = second.select(F.col(key).alias("_av_k2"), *[F.col(c).alias(second_prefix + c) for c in second.columns if c != key])
    expanded = base.join(f, F.col(key) == F.col("_av_k1"), "left")
    aligned = expanded.join(
        s, (F.col(key) == F.col("_av_k2")) & F.col(first_prefix + start).eqNullSafe(F.col(second_prefix + start)),
        "left")
    return aligned.drop("_av_k1", "_av_k2")


def rank_groups(df: DataFrame, by: Sequence[str], measures: Sequence[Column], order_by: Sequence[Column],
                n: int | None = None) -> DataFrame:
    """Group, aggregate, sort (the group keys should close the order as tie-break) and keep the first n.

    With n, Spark keeps the top n per task before one final merge, without a full sort.
    """
    out = df.groupBy(*by).agg(*measures).orderBy(*order_by)
    return out.limit(n) if n is not None else out


def share_of_total(groups: DataFrame, value: str, total: Column | None = None, out: str = "_total") -> DataFrame:
    """Add the grand total of `value` to every row of a small grouped table.

    Without `total` the total is the sum over `groups` itself, computed in the
    same pass (use it for group tables bounded by a catalogue, such as colours or
    territories).  Pass `total` (for example a scalar subquery over a wider
    table) when the share is of a universe larger than the groups.
    """
    return groups.withColumn(out, total if total is not None else F.sum(value).over(Window.partitionBy()))
