"""The stored product dimension, kept current as cost versions arrive, with keys that never change.

Facts refer to a dimension row by its key, so a refresh must not renumber rows.  The state folder
holds one snapshot of all keyed rows for each run, and a record of finished runs: which snapshot is
current and up to which arrival time it has read.  A run writes its snapshot first and the record
last.  One that fails in between leaves files that no record names, and the next run starts from
the last finished one.  Runs follow one another; two at the same time are not supported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators import surrogate_keys
from salesmart.sources import Sources
from salesmart.sources.catalog import read_or_none

#: Keys begin above this one.
KEY_OFFSET = 209
ROWS = "product_key long, product_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, standard_cost decimal(19,4)"
RUNS = "run long, snapshot string, read_to timestamp_ntz, last_key long"


def _last_run(spark: SparkSession, state_dir: str):
    runs = read_or_none(spark, f"{state_dir}/runs")
    return None if runs is None else runs.orderBy(F.desc("run")).first()


def product_dimension(src: Sources, state_dir: str) -> DataFrame:
    """The stored dimension after the last finished run, with the catalogue's names of today.

    Products without a subcategory are not listed; their rows stay stored, so their keys are never
    given to another product.
    """
    spark = src.spark
    last = _last_run(spark, state_dir)
    rows = spark.createDataFrame([], ROWS) if last is None else spark.read.parquet(f"{state_dir}/{last.snapshot}")
    catalogue = src.lookup("product").where("subcategory_name is not null").select(
        "product_id", F.col("product_number").alias("sku"), F.col("name").alias("product"), F.col("standard_cost").alias("own_cost"))
    latest = F.max("valid_from").over(Window.partitionBy("product_id"))
    return rows.join(catalogue, "product_id").select(
        "product_key", "product_id", "sku", "product", "valid_from", "valid_to",
        F.when(F.col("valid_from").isNull(), F.col("own_cost")).otherwise(F.col("standard_cost")).alias("standard_cost"),
        F.coalesce(F.col("valid_from") == latest, F.lit(True)).alias("is_current"))


def refresh_product_dimension(src: Sources, state_dir: str) -> DataFrame:
    """Merge the cost versions that arrived since the last finished run into the stored dimension.

    A product has one row for each cost version, or one without dates while none has arrived.  That
    row's key passes to the product's first version, so facts that use it stay resolved.  Stored
    versions keep their keys whatever arrives later; new ones draw keys above all that were ever
    given.  Versions that are stored already, as after a rerun or a resent row, add nothing.
    """
    spark = src.spark
    last = _last_run(spark, state_dir)
    stored = spark.createDataFrame([], ROWS) if last is None else spark.read.parquet(f"{state_dir}/{last.snapshot}")
    feed = src.cost_history
    if last is not None and last.read_to is not None:
        feed = feed.where(F.col("modified_date") > F.lit(last.read_to.isoformat(sep=" ")).cast("timestamp_ntz"))
    read_to = feed.agg(F.max("modified_date")).first()[0] or (last.read_to if last else None)

    listed = src.product.where("subcategory_name is not null").select("product_id")
    dated, waiting = stored.where("valid_from is not null"), stored.where("valid_from is null")
    new = (feed.select("product_id", F.col("start_date").alias("valid_from"), F.col("end_date").alias("valid_to"), "standard_cost")
           .dropDuplicates(["product_id", "valid_from"]).join(src.product.select("product_id"), "product_id", "left_semi")
           .join(dated, ["product_id", "valid_from"], "left_anti"))
    first = F.row_number().over(Window.partitionBy("product_id").orderBy("valid_from")) == 1
    new = (new.withColumn("first", first).join(waiting.select("product_id", F.col("product_key").alias("held")), "product_id", "left")
           .select("product_id", "valid_from", "valid_to", "standard_cost", F.when(F.col("first"), F.col("held")).alias("product_key")))
    versioned = dated.select("product_id").union(new.select("product_id")).distinct()
    still_waiting = waiting.join(versioned, "product_id", "left_anti")
    undated = listed.join(versioned, "product_id", "left_anti").join(waiting, "product_id", "left_anti").select(
        "product_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("valid_from", "timestamp_ntz"), ("valid_to", "timestamp_ntz"), ("standard_cost", "decimal(19,4)"), ("product_key", "long"))])
    last_key = last.last_key if last else KEY_OFFSET
    drawn = surrogate_keys(new.where("product_key is null").union(undated.select(*new.columns)).drop("product_key"),
                           ["product_id", "valid_from"], key="product_key", offset=last_key)
    columns = stored.columns
    rows = (dated.union(still_waiting.select(*columns)).union(new.where("product_key is not null").select(*columns))
            .union(drawn.select(*columns)))

    snapshot = f"snapshots/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{state_dir}/{snapshot}")
    highest = spark.read.parquet(f"{state_dir}/{snapshot}").agg(F.max("product_key")).first()[0]
    _finish(spark, state_dir, (last.run + 1 if last else 1, snapshot, read_to, max(last_key, highest or 0)))
    return product_dimension(src, state_dir)


def _finish(spark: SparkSession, state_dir: str, run: tuple) -> None:
    """Record a run as finished; from then on its snapshot is the dimension."""
    spark.createDataFrame([run], RUNS).coalesce(1).write.mode("append").parquet(f"{state_dir}/runs")
