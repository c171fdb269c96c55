"""Durable state for the streaming and incremental jobs.

Files are only ever appended.  A `ChangeLog` keeps every row a job has taken in,
tagged with the attempt that brought it; replaying a batch after a failure adds
identical rows, which every reader collapses (lines by line_id, orders by
order_id at the highest revision).  A `VersionedTable` keeps, for each key, rows
written by successive attempts; the current table is each key's row from the
latest attempt, and a key whose latest row is marked deleted is absent.  Every
attempt has a version of its own, reserved before it writes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.orders import dealt_by, partitions_for
from salesmart.sources.catalog import read_or_none

BATCH = "_batch"
DELETED = "_deleted"
RANGE = "_order_range"
# Width of the order-id ranges that change logs are partitioned by.  Order ids grow over time and a
# batch mostly touches recent orders, so it reads few ranges.
ORDER_ID_RANGE = 1_000_000
# Neighbouring orders that one task writes to a log.
ORDERS_PER_WRITE = ORDER_ID_RANGE // 8


def ntz(value) -> F.Column:
    """A timestamp-without-zone literal built from text, so no session or process zone shifts it."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def order_range(order_id) -> F.Column:
    return F.floor(order_id / F.lit(ORDER_ID_RANGE)).cast("long")


def touched_ranges(order_ids: DataFrame) -> list[int]:
    """The distinct order-id ranges of some orders, which may repeat (a short list: a few per batch)."""
    return sorted(r[0] for r in order_ids.select(order_range(F.col("order_id")).alias("r")).distinct().collect())


class ChangeLog:
    """Append-only rows of one feed, tagged with the batch that brought them.

    Stored partitioned by order-id range, so a reader that knows which orders it
    needs reads only their ranges.
    """

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def append(self, rows: DataFrame, batch: int) -> None:
        """Each task writes neighbouring orders, so a batch adds a few files per range, not one per range and task."""
        (rows.withColumn(BATCH, F.lit(batch).cast("long")).withColumn(RANGE, order_range(F.col("order_id")))
         .repartition(F.floor(F.col("order_id") / F.lit(ORDERS_PER_WRITE))).write.mode("append").partitionBy(RANGE).parquet(self.path))

    def read(self, ranges: list[int] | None = None) -> DataFrame:
        """All rows, or only those in the given order-id ranges (read by partition pruning)."""
        stored = read_or_none(self.spark, self.path)
        if stored is None:
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields]
            return self.spark.range(1).select(*nothing).where(F.lit(False))
        if ranges is not None:
            stored = stored.where(F.col(RANGE).isin(ranges))
        return stored.select(*self.schema.fieldNames())


class VersionedTable:
    """Rows per key written by successive batches; the latest batch's row is current."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    def append(self, rows: DataFrame, batch: int) -> None:
        """rows carry the keys, the value columns and a boolean _deleted column."""
        rows.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("append").parquet(self.path)

    def current(self, only: DataFrame | None = None) -> DataFrame | None:
        """Each key's row from its latest batch, without deleted keys; None before any write.

        `only` (a DataFrame of key values) restricts the read to those keys first.
        """
        stored = read_or_none(self.spark, self.path)
        if stored is None:
            return None
        if only is not None:
            stored = stored.join(only, self.keys, "left_semi")
        elif partitions_for(stored):
            stored = dealt_by(stored, *self.keys)
        w = Window.partitionBy(*self.keys).orderBy(F.desc(BATCH))
        latest = stored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        return latest.where(~F.col(DELETED)).drop("_rn", BATCH, DELETED)


class Progress:
    """A small append-only record of named marks (high-water marks, watermarks) per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def record(self, batch: int, name: str, value) -> None:
        row = self.spark.range(1).select(F.lit(batch).cast("long").alias(BATCH), F.lit(name).alias("name"),
                                         ntz(value).alias("value"))
        row.write.mode("append").parquet(self.path)

    def last(self, name: str):
        """The value recorded by the latest batch under `name`, or None."""
        stored = read_or_none(self.spark, self.path)
        if stored is None:
            return None
        rows = (stored.where(F.col("name") == name)
                .orderBy(F.desc(BATCH)).limit(1).collect())
        return rows[0]["value"] if rows else None

    def begin(self) -> int:
        """Reserve the version of a new attempt, above that of every earlier one, failed or not.

        Called before an attempt writes anything, so a rerun after a failure never ties with rows
        that the failed attempt left behind.
        """
        stored = read_or_none(self.spark, self.path)
        last = None if stored is None else stored.agg(F.max(BATCH)).collect()[0][0]
        version = 0 if last is None else int(last) + 1
        self.record(version, "begun", None)
        return version
