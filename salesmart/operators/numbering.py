"""Gap-free surrogate keys in a total order, without a single-partition window.

The rows are range partitioned on the ordering columns and sorted within each
partition.  The row's position inside its partition comes from
monotonically_increasing_id (partition id in the upper bits, record number in
the lower 33 bits); the count of each partition, summed over the partitions
before it, gives the offset.  The per-partition counts are one row per
partition, so they are broadcast.

The numbered rows are materialised once before they are counted: two separate
range exchanges would each sample their own bounds and could disagree on which
rows fall in which partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize

_RECORD_BITS = 33


def surrogate_keys(df: DataFrame, order_by: Sequence[Column | str], key: str = "key",
                   offset: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add `key` = offset + 1, 2, 3, ... following `order_by`, with no gaps.

    Rows tied on every ordering column take their keys in any order.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order_cols)
                         .sortWithinPartitions(*order_cols)
                         .withColumn("_sk_id", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_sk_part", F.shiftright("_sk_id", _RECORD_BITS))
    counts = ranged.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_n"))
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_sk_part", F.coalesce(F.sum("_sk_n").over(before), F.lit(0)).alias("_sk_before"))
    within = F.col("_sk_id") - F.shiftleft(F.col("_sk_part"), _RECORD_BITS)
    return (ranged.join(F.broadcast(offsets), "_sk_part")
            .withColumn(key, (F.lit(offset) + F.col("_sk_before") + within + F.lit(1)).cast("long"))
            .drop("_sk_id", "_sk_part", "_sk_before"))


def rank_within(df: DataFrame, by: Sequence[str], value: str, rank_col: str = "rank",
                descending: bool = True) -> DataFrame:
    """Competition rank of `value` within each group of `by`: 1 + rows with a strictly better value.

    Computed from global gap-free positions in (by, value) order, so no group is
    ever gathered into one task: the rank is the first position of the row's
    (group, value) pair minus the first position of its group, plus one.
    """
    val = F.col(value).desc() if descending else F.col(value).asc()
    # a hash of the whole row breaks ties, so one heavily repeated value can span range partitions
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    pos = surrogate_keys(df, [*[F.col(c) for c in by], val, tiebreak], key="_rk_pos")
    first_of_value = pos.groupBy(*by, value).agg(F.min("_rk_pos").alias("_rk_vpos"))
    first_of_group = pos.groupBy(*by).agg(F.min("_rk_pos").alias("_rk_gpos"))
    ranks = (first_of_value.join(first_of_group, list(by))
             .select(*by, value, (F.col("_rk_vpos") - F.col("_rk_gpos") + 1).cast("int").alias(rank_col)))
    return pos.drop("_rk_pos").join(ranks, [*by, value])


def cumulative_sum(df: DataFrame, order_by: Sequence[Column | str], value: str,
                   out: str = "running", inclusive: bool = True) -> DataFrame:
    """Running total of `value` in a total order over the whole DataFrame.

    The rows are range partitioned on the order; each partition's running sum is
    a window over that partition only, and the totals of earlier partitions
    (one row per partition, broadcast) are added to it.  As in surrogate_keys,
    the partitioned rows are materialised once so both sides see the same rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order_cols)
                         .withColumn("_cs_part", F.spark_partition_id()))
    totals = ranged.groupBy("_cs_part").agg(F.sum(value).alias("_cs_total"))
    before = Window.orderBy("_cs_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_cs_part", F.sum("_cs_total").over(before).alias("_cs_before"))
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("_cs_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    within = ranged.withColumn("_cs_within", F.sum(value).over(w))
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (within.join(F.broadcast(offsets), "_cs_part")
            .withColumn(out, F.coalesce("_cs_before", zero) + F.coalesce("_cs_within", zero))
            .drop("_cs_part", "_cs_before", "_cs_within"))
