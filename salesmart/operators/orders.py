"""The two normalisations every sales query starts from.

The order header table is a change feed: an order may arrive as several
revisions and a revision may be resent.  The current order is the row with the
highest revision_number; rows equal in order_id and revision_number are copies.
Order lines may be resent as identical copies of one line_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.catalog import broadcast_bytes, estimated_bytes

ORDER_COLUMNS = (
    "order_id", "revision_number", "order_date", "due_date", "ship_date", "status",
    "online_order_flag", "sales_order_number", "purchase_order_number", "customer_id",
    "sales_person_id", "territory_id", "ship_method", "credit_card_id",
    "credit_card_approval_code", "sub_total", "tax_amt", "freight", "total_due",
    "comment", "modified_date",
)

#: Order lines up to this size are few for any session.
FEW_BYTES = 10 << 20
#: About how many bytes of a large table, as stored, one task takes.
TASK_BYTES = 32 << 20
#: Most partitions of one shuffle; the estimated size of a join can be far too high.
MOST_PARTITIONS = 4_000


def partitions_for(df: DataFrame) -> int | None:
    """How many partitions `df` needs for a shuffle, or None where those of the session are enough.

    Spark merges small partitions but never splits the rows of a hash partition.  With a fixed number
    of them, what one task reads and holds would grow with the table.
    """
    needed = min(MOST_PARTITIONS, -(-estimated_bytes(df) // TASK_BYTES))
    return needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """`df` shuffled by `keys`, into as many partitions as its size needs."""
    n = partitions_for(df)
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def latest_revisions(order_header: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per order_id carrying the given columns of its highest revision.

    A hash aggregate on order_id with a map-side partial step: each column takes
    its value at the maximum revision (max_by), so only the requested columns are
    read and shuffled.  Copies of a revision are identical, so the pick is unique.
    """
    wanted = [c for c in (columns or ORDER_COLUMNS) if c != "order_id"]
    aggs = [F.max_by(c, "revision_number").alias(c) for c in wanted if c != "revision_number"]
    aggs.append(F.max("revision_number").alias("revision_number"))
    out = order_header.groupBy("order_id").agg(*aggs)
    return out.select("order_id", *wanted)


def first_seen(order_header: DataFrame) -> DataFrame:
    """The earliest arrival (modified_date) of each order over all of its rows."""
    return order_header.groupBy("order_id").agg(F.min("modified_date").alias("first_seen"))


def _are_few(lines: DataFrame) -> bool:
    """Whether lines are within the size of a broadcast, or FEW_BYTES where a session broadcasts less."""
    bound = broadcast_bytes(lines.sparkSession)
    return bound >= 0 and estimated_bytes(lines) <= max(bound, FEW_BYTES)


def distinct_lines(order_line: DataFrame, columns: Sequence[str] | None = None,
                   cluster_by_order: bool = False) -> DataFrame:
    """One row per line_id, with the given columns.

    By itself the de-duplication is an aggregate with a map-side partial step.  With
    cluster_by_order, order_id is always kept, and lines beyond the size of a broadcast are first
    dealt by order_id: the de-duplication and the joins and aggregates on order_id that follow
    share that one shuffle.  Copies are then found by sorting, which the join needs anyway and
    which can spill, so no task holds its lines in hash tables.
    """
    cols = list(dict.fromkeys(["line_id", *(columns or order_line.columns)]))
    if cluster_by_order:
        cols = list(dict.fromkeys(["order_id", *cols]))
        lines = order_line.select(*cols)
        if _are_few(lines):
            return lines.dropDuplicates(["order_id", "line_id"])
        copy = F.row_number().over(Window.partitionBy("order_id", "line_id").orderBy("line_id"))
        return dealt_by(lines, "order_id").withColumn("_copy", copy).where("_copy = 1").drop("_copy")
    return order_line.select(*cols).dropDuplicates(["line_id"])
