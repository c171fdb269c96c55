"""Groups of records that are linked by a chain of matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize


def linked_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, group) for every linked id, where group is the smallest id that its links reach.

    In each round an id takes the smallest group among its own and its neighbours', and then that
    group's own group, so the rounds grow slowly with the length of chains.  The groups of a round
    are written before the next one begins.
    """
    both = materialize(links.select(F.col(left).alias("id"), F.col(right).alias("other"))
                       .union(links.select(F.col(right), F.col(left))).where("id <> other").distinct())
    groups = both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("group"))
    groups = materialize(groups)
    while True:
        near = (both.join(groups.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("group").alias("near")))
        taken = groups.join(near, "id").select("id", "group", F.least("group", "near").alias("next"))
        further = groups.select(F.col("id").alias("next"), F.col("group").alias("later"))
        moved = materialize(taken.join(further, "next").select("id", "group", F.least("next", "later").alias("next")))
        groups = moved.select("id", F.col("next").alias("group"))
        if moved.where("next < group").isEmpty():
            return groups
