"""Find near copies among the embeddings of each label, exactly, by tiles in PCA order.

Vectors are scaled to length one and turned to their principal axes, so the first components hold
most of a product.  Sorted by label and first component they are cut into tiles.  Two tiles are
compared only if their ranges of the first component come close enough.  The comparison adds up a
few leading components, bounds the rest of the product by the lengths of what is left of both
vectors, and goes on only with pairs that can still reach the threshold.

Equal vectors count as one with a multiplicity, and each pair of tiles returns only numbers of
links and as many links as connect its vectors, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import table
from salesmart.llm.components import connected_components
from salesmart.llm.vectors import is_usable, matrix, sample_matrix
from salesmart.operators.materialize import materialize

#: Vectors in a tile, and vectors that the principal axes are fitted on.
TILE_ROWS, SAMPLE_ROWS = 512, 16_384
#: Leading components after which pairs are given up, one after the other.
STAGES = (8, 24)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes by falling variance."""
    unit = sample / np.linalg.norm(sample, axis=1)[:, None]
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1].copy()


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with a cosine of a[i] and b[j] of at least `cosine`, in double precision."""
    lengths = [np.linalg.norm(x, axis=1) for x in (a, b)]
    turned = [x / n[:, None] @ axes for x, n in zip((a, b), lengths, strict=True)]
    product, start, alive = np.zeros((len(a), len(b))), 0, None
    for stop in STAGES:
        if stop >= a.shape[1]:
            break
        product += turned[0][:, start:stop] @ turned[1][:, start:stop].T
        left, right = (np.linalg.norm(x[:, stop:], axis=1) for x in turned)
        alive = product + left[:, None] * right >= cosine - 1e-9
        start = stop
        if np.count_nonzero(alive) < alive.size // 20:  # few are left: go on pair by pair
            break
    i, j = np.nonzero(np.ones_like(product, bool) if alive is None else alive)
    near = []
    for at in range(0, len(i), 100_000):
        p, q = i[at:at + 100_000], j[at:at + 100_000]
        near.append((a[p] * b[q]).sum(1) / (lengths[0][p] * lengths[1][q]) >= cosine)
    near = np.concatenate([np.empty(0, bool), *near])
    return i[near], j[near]


def _pack(axes: np.ndarray):
    """Cut rows sorted by label and first component into tiles of one label each."""
    names = ["label", "low", "high", "ids", "copies", "vectors"]

    def tile(label, rows):
        firsts = [r[0] for r in rows]
        return [label, min(firsts), max(firsts), np.array([r[1] for r in rows], np.int64).tobytes(),
                np.array([r[2] for r in rows], np.int64).tobytes(), b"".join(r[3] for r in rows)]

    def run(batches):
        label, held = None, []
        for batch in batches:
            done = []
            for own, first, node, copies, vector in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (own != label or len(held) == TILE_ROWS or len(vector) != len(held[0][3])):
                    done.append(tile(label, held))
                    held = []
                label = own
                held.append((first, node, copies, vector))
            yield pa.RecordBatch.from_arrays([pa.array([t[i] for t in done], kind) for i, kind in enumerate(
                (pa.string(), pa.float64(), pa.float64(), pa.binary(), pa.binary(), pa.binary()))], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in tile(label, held)], names)
    return run


def _compare(axes: np.ndarray, cosine: float):
    def run(batches):
        for batch in batches:
            for same, *binary in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, copies = ([np.frombuffer(x, np.int64) for x in binary[k:k + 2]] for k in (0, 2))
                a, b = (np.frombuffer(x, np.float64).reshape(len(n), -1) for x, n in zip(binary[4:], ids, strict=True))
                if a.shape[1] != b.shape[1]:
                    continue
                i, j = close_pairs(a, b, axes if len(axes) == a.shape[1] else np.eye(a.shape[1]), cosine)
                if same:
                    i, j = i[i != j], j[i != j]
                links = [np.bincount(i, copies[1][j], len(a)), np.zeros(len(b)) if same else np.bincount(j, copies[0][i], len(b))]
                node, least = _spanning(ids[0][i], ids[1][j])
                counted = np.concatenate(ids), np.concatenate(links).astype(np.int64)
                some = counted[1] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([counted[0][some], node])),
                     pa.array(np.concatenate([counted[1][some], np.zeros(len(node), np.int64)])),
                     pa.array([None] * int(some.sum()) + least.tolist(), pa.int64())], ["node", "links", "least"])
    return run


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the smallest one that it reaches."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    i, j, least = at[:len(left)], at[len(left):], np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        least = least[least]
        if (least == before).all():
            return nodes, nodes[least] if len(nodes) else nodes


def near_copies(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                label_col: str = "label") -> DataFrame:
    """Links of vectors of the same label with a cosine of at least `cosine`, and their components.

    Returns one row per input row: (id, n_links, component_id, kept).  n_links counts the other rows
    linked directly, copies included; component_id is the smallest id reachable; kept marks the row
    that bears it.

    Null and zero vectors, vectors with null or non-finite components, and rows with a null label or
    id link with nothing.  Vectors of different lengths never link.  Repeated rows link with each
    other.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).cast("string").alias("label"))
    usable = is_usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    different = materialize(rows.where("vector is not null").groupBy("label", "vector")
                            .agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    widest = different.agg(F.max(F.size("vector"))).first()[0]
    same_width = different.where(F.size("vector") == (widest or 0))
    sample = sample_matrix(same_width, "vector", "node", SAMPLE_ROWS)
    axes = principal_axes(sample) if len(sample) else np.eye(1)

    def turn(batches):
        for batch in batches:
            found, vectors = [], []
            for v in batch.column(1).to_pylist():
                v = np.array(v)
                found.append(float(v @ axes[:, 0] / np.linalg.norm(v)) if len(v) == len(axes) else 0.0)
                vectors.append(v.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64()), *batch.columns[2:],
                                              pa.array(vectors, pa.binary())], ["label", "first", "node", "copies", "vector"])

    turned = different.select("label", "vector", "node", "copies").mapInArrow(
        turn, "label string, first double, node long, copies long, vector binary")
    tiles = materialize(turned.repartitionByRange("label", "first").sortWithinPartitions("label", "first", "node")
                        .mapInArrow(_pack(axes), "label string, low double, high double, ids binary, copies binary, vectors binary")
                        .withColumn("tile", F.monotonically_increasing_id()))
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9  # near vectors differ by no more in any component
    a, b = (tiles.select("label", "low", "high", "tile").alias(x) for x in "ab")
    pairs = a.join(b, F.expr(f"a.label = b.label and a.tile <= b.tile and a.low - b.high <= {reach} and b.low - a.high <= {reach}"))
    pairs = pairs.select(F.col("a.tile").alias("one"), F.col("b.tile").alias("two"))
    one, two = (tiles.select(F.col("tile").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("ids", "copies", "vectors")])
                for x in ("one", "two"))
    compared = materialize(pairs.join(one, "one").join(two, "two").select(
        (F.col("one") == F.col("two")).alias("same"), "ids_one", "ids_two", "copies_one", "copies_two", "vectors_one", "vectors_two")
        .mapInArrow(_compare(axes, cosine), "node long, links long, least long"))

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.where("least is not null"), "node", "least")
    nodes = (different.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")))
    found = rows.join(nodes, ["label", "vector"], "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_copies(spark, sf_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return near_copies(table(spark, sf_dir, "embeddings"))
