"""Top n rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, by: Sequence[str], order_by: Sequence[Column],
                    n: int = 1, rank_col: str = "rank") -> DataFrame:
    """The first n rows of each group in the given order, numbered from 1.

    row_number with a filter on it lets Spark apply a group limit on the map side
    of the shuffle, so a large group sends at most n rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
