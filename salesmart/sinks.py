"""Writing result tables.

Jobs write each table as Parquet under a warehouse root: the one given, else the
session's spark.sql.warehouse.dir.  Every run writes into a new folder of its
own (<root>/<table>/<run>), never over an existing path, and registers the
written table as a temporary view under the table's name for later jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.catalog import read_or_none


def new_run_id() -> str:
    return f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Where the tables of one run are written."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/")
        self.run_id = run_id or new_run_id()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}/{self.run_id}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as `table` of this run and return the written table, read back."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        written = self.spark.read.parquet(self.path(table))
        written.createOrReplaceTempView(table)
        return written

    def last(self, table: str) -> DataFrame | None:
        """The table as the last run left it that was marked as finished, or None."""
        runs = read_or_none(self.spark, f"{self.root}/{table}/finished")
        return None if runs is None else self.spark.read.parquet(f"{self.root}/{table}/{runs.orderBy(F.desc('run')).first()['run_id']}")

    def finish(self, table: str) -> None:
        """Mark this run's `table` as the one that the next run continues from."""
        runs = read_or_none(self.spark, f"{self.root}/{table}/finished")
        run = 1 if runs is None else runs.agg(F.max("run")).first()[0] + 1
        (self.spark.createDataFrame([(run, self.run_id)], "run long, run_id string").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/{table}/finished"))
