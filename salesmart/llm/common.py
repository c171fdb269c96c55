"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of a narrow table (a few numbers each) that may be broadcast; about 30 MB.
BROADCAST_ROWS = 1_000_000


def table(spark, sf_dir: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def broadcast_if_small(written: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a narrow, already written table if it has at most `max_rows` rows.

    The count reads Parquet footers only.  Above the bound the table is returned as it is and
    Spark joins it by a shuffle.
    """
    return F.broadcast(written) if written.count() <= max_rows else written


def look_up(left: DataFrame, right: DataFrame, key: str, copies: int = 16) -> DataFrame:
    """Left join of `left` to an already written table with one row per `key`.

    A small table is broadcast.  Beyond that bound each of its rows is repeated `copies` times and
    the left rows are dealt over the copies, so that a key with a third of all rows is split.
    """
    if right.count() <= BROADCAST_ROWS:
        return left.join(F.broadcast(right), key, "left")
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(copies)).cast("int"))
    repeated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return salted.join(repeated, [key, "_salt"], "left").drop("_salt")


def with_results(df: DataFrame, found: dict) -> DataFrame:
    """Add result columns at the end; an input column of the same name gives way to its result."""
    taken = {name.lower() for name in found}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken and not c.startswith("_op_")],
                     *[value.alias(name) for name, value in found.items()])
