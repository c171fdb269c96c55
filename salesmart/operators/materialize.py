"""Cutting lineage where two consumers must see exactly the same rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def scratch_root(spark) -> str:
    """The session's shared checkpoint folder (spark.checkpoint.dir), else its warehouse folder.

    On a cluster without a checkpoint folder, a warehouse on the local disk is refused: executors
    would each write to their own.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not context.master.startswith("local") and (root.startswith("file:") or "://" not in root):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet and return a DataFrame over the written rows.

    The rows go to a new folder under the session's checkpoint folder (or its
    warehouse folder when none is set), in one columnar pass.  Unlike a cache or
    a local checkpoint, the written rows survive the loss of an executor.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
