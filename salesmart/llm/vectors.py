"""Helpers for embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and have finite components only."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce((squares > 0) & (squares < F.lit(float("inf"))), F.lit(False))


def matrix(lists: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists are equally long, as a matrix of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def sample_matrix(vectors: DataFrame, column: str, id_col: str, rows: int) -> np.ndarray:
    """Up to `rows` vectors, those with the smallest hashes of id, for fitting an index."""
    found = vectors.select(column, F.xxhash64(id_col).alias("h")).orderBy("h").limit(rows).select(column).toArrow()
    lists = found.column(0).combine_chunks()
    return matrix(lists) if len(lists) else np.empty((0, 0))


def common_length(vectors: DataFrame, column: str) -> int:
    """The most frequent number of components (the smaller one of two); 0 for an empty table."""
    sizes = vectors.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes["n"] if sizes else 0
