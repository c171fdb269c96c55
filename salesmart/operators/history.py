"""Effective-dated lookups against the product cost history.

A cost version is in force at time t when start_date <= t <= end_date as
stored; a NULL end is open.  The comparison keeps the time of day, so a midnight
end excludes later hours of that day.  Copies of a version count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.patterns import point_in_time_lookup


def distinct_versions(cost_history: DataFrame) -> DataFrame:
    """One row per (product_id, start_date): copies of a version count once."""
    return cost_history.dropDuplicates(["product_id", "start_date"])


def versions_in_force(df: DataFrame, versions: DataFrame, at: str, key: str = "product_id",
                      prefix: str = "version_") -> DataFrame:
    """Each row of `df` once per cost version of its product in force at `at` (or once with NULLs).

    Adds <prefix>start and <prefix>cost; see point_in_time_lookup.  The version
    table is a fixed-size catalogue table, so the join is a broadcast hash join on
    the key with the interval as a residual condition.
    """
    return point_in_time_lookup(df, versions.withColumnRenamed("product_id", key), key=key, at=at,
                                start="start_date", end="end_date", value="standard_cost",
                                out=f"{prefix}cost").withColumnRenamed(f"{prefix}cost_start", f"{prefix}start")


def with_versions(products: DataFrame, versions: DataFrame, value: str, out: str) -> DataFrame:
    """Add each product's versions of `value` as the array `out`, latest start first, then the higher value.

    A line that needs a single value, or the number of versions in force, then stays one row; see
    value_at and count_at.  The array is NULL for a product without versions.
    """
    listed = versions.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("start_date").alias("start"), F.col(value).alias("value"), F.col("end_date").alias("end"))), asc=False).alias(out))
    return products.join(listed, "product_id", "left")


def with_cost_versions(products: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each product's cost versions as the array `cost_versions`; see cost_at."""
    return with_versions(products, versions, "standard_cost", "cost_versions")


def _in_force(versions: str, at: str) -> Column:
    return F.filter(versions, lambda v: (v["start"] <= F.col(at)) & (v["end"].isNull() | (F.col(at) <= v["end"])))


def value_at(versions: str, at: str, fallback: str) -> Column:
    """The value in force at `at`: of several versions the first in the array, of none `fallback`."""
    return F.coalesce(F.get(_in_force(versions, at), F.lit(0))["value"], fallback)


def count_at(versions: str, at: str) -> Column:
    """How many versions are in force at `at`."""
    return F.coalesce(F.array_size(_in_force(versions, at)), F.lit(0))


def cost_at(at: str, fallback: str = "standard_cost") -> Column:
    """The cost in force at `at` from `cost_versions`: of several versions the latest start, of none `fallback`."""
    return value_at("cost_versions", at, fallback)
