"""Score text quality by a vote of the most similar labelled documents.

A document's terms are its pairs of neighbouring bytes and a few marks of style (how often a word
repeats the one before it, how varied the words are).  Latent semantic analysis of a bounded sample
of labelled documents turns terms into short vectors.  The labelled vectors are broadcast, every
document is compared with all of them by blocked products of matrices, and the labels of the
nearest vote with the weight of their similarity.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesmart.llm.common import table

#: Labelled documents of each class that are learnt from, at most.
SAMPLE_PER_CLASS = 2_500
#: Hashed byte pairs, bins per mark of style and their weight, and components of a latent vector.
PAIRS, BINS, STYLE, COMPONENTS = 2_048, 12, 0.35, 64
#: Neighbours that vote, and the power of their similarity that weighs their votes.
NEIGHBOURS, POWER = 15, 16
#: Documents that are compared at once.
BLOCK = 512


@lru_cache(maxsize=1)
def _buckets() -> np.ndarray:
    """The term of each pair of bytes."""
    pairs = np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (pairs >> np.uint64(40)).astype(np.int64) % PAIRS


def terms(texts: list[str | None]) -> np.ndarray:
    """One row of term weights per text, of length one; zeros for a text without words."""
    found = np.zeros((len(texts), PAIRS + 2 * BINS), np.float32)
    for row, text in zip(found, texts, strict=True):
        data = np.frombuffer((text or "").encode(), np.uint8)
        words = (text or "").split()
        if not words:
            continue
        if len(data) > 1:
            codes = data[:-1].astype(np.int64) << 8 | data[1:]
            row[:PAIRS] = np.sqrt(np.bincount(_buckets()[codes], minlength=PAIRS))
            row[:PAIRS] /= np.linalg.norm(row[:PAIRS])
        repeats = sum(map(operator.eq, words, words[1:])) / len(words)
        variety = len(set(words)) / len(words) ** 0.9
        for mark, value in enumerate((repeats, min(variety, 1))):
            row[PAIRS + mark * BINS + min(int(value * BINS), BINS - 1)] = STYLE
        row /= np.linalg.norm(row)
    return found


def _terms(batches):
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            some = terms(batch.column(0).slice(at, BLOCK).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.astype(np.float16).tobytes() for r in some], pa.binary()), batch.column(1).slice(at, BLOCK)],
                ["terms", "label"])


class Voters:
    """Latent vectors of labelled documents, and the projection that makes them."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.centre = np.float32(0)
        self.rarity = np.log1p(len(rows) / (1 + (rows > 0).sum(0))).astype(np.float32)
        weighted = rows * self.rarity
        self.centre = weighted.mean(0)
        axes = np.linalg.eigh((weighted - self.centre).T @ (weighted - self.centre))[1]
        self.axes = axes[:, ::-1][:, :COMPONENTS].astype(np.float32).copy()
        self.vectors, self.labels = self.latent(rows), labels.astype(np.float32)
        self.prior = float(labels.mean())

    def latent(self, rows: np.ndarray) -> np.ndarray:
        made = (rows * self.rarity - self.centre) @ self.axes
        return made / np.maximum(np.linalg.norm(made, axis=1), 1e-12)[:, None]

    def scores(self, texts: list[str | None], base: float) -> np.ndarray:
        rows = terms(texts)
        similar = self.latent(rows) @ self.vectors.T
        count = min(NEIGHBOURS, similar.shape[1])
        nearest = np.argpartition(-similar, count - 1, axis=1)[:, :count]
        votes = np.clip(np.take_along_axis(similar, nearest, 1), 1e-6, 1).astype(np.float64) ** POWER
        score = (votes * self.labels[nearest]).sum(1) / votes.sum(1)
        return np.where(rows.any(1), score, base)


def fit_voters(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
               key_col: str = "doc_id") -> tuple[Voters | None, float]:
    """Voters from up to SAMPLE_PER_CLASS documents of each class, and the share of label 1 in all.

    The documents with the smallest hashes of `key_col` are taken.
    """
    counts = {r[0]: r[1] for r in labelled.where(f"`{label_col}` in (0, 1)").groupBy(label_col).count().collect()}
    if not counts:
        return None, 0.5
    rows, labels = [], []
    for label in sorted(counts):
        own = labelled.where(F.col(label_col) == label)
        last = own.select(F.xxhash64(key_col).alias("h")).orderBy("h").limit(SAMPLE_PER_CLASS).agg(F.max("h")).first()[0]
        found = (own.where(F.xxhash64(key_col) <= last).select(text_col, F.col(label_col).cast("int"))
                 .mapInArrow(_terms, "terms binary, label int").limit(SAMPLE_PER_CLASS).toArrow())
        rows += [np.frombuffer(x, np.float16) for x in found.column(0).to_pylist()]
        labels += found.column(1).to_pylist()
    return Voters(np.stack(rows).astype(np.float32), np.array(labels)), counts.get(1, 0) / sum(counts.values())


def score_quality(docs: DataFrame, labelled: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns `keep` of every row of `docs`, and its score.

    The score is the weighted share of label 1 among the nearest labelled documents.
    labelled: (doc_id, text, label), label 0 or 1.  Only the text counts for a score.  Null, empty
    and blank texts get the share of label 1 among all labelled documents, as does every text if
    there are no labels (then 0.5).  A kept column named score is replaced.  Repeated rows score
    alike; an empty table gives an empty result.
    """
    voters, base = fit_voters(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    kept = docs.select(*[F.col(f"`{c}`") for c in keep if c.lower() != "score"])

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.slice(at, BLOCK)
                texts = some.column(some.num_columns - 1).to_pylist()
                found = np.full(len(texts), base) if shared.value is None else shared.value.scores(texts, base)
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], pa.array(found, pa.float64())], [*names, "score"])

    names = kept.columns
    return (docs.select(*[F.col(f"`{c}`") for c in names], F.col(text_col).alias("_op_text"))
            .mapInArrow(run, StructType([*kept.schema, StructField("score", DoubleType())])))


def is_held_out(key: Column) -> Column:
    """A quarter of all documents, chosen by a checksum of their id, whose labels are never learnt."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learnable(spark, sf_dir: str) -> DataFrame:
    """The labelled documents that may be learnt from: (doc_id, text, label)."""
    labels = table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return table(spark, sf_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


#: Documents from this score on count as good.
GOOD = 0.7


def document_quality(spark, sf_dir: str) -> DataFrame:
    """The quality of every document as its labelled neighbours vote."""
    scored = score_quality(table(spark, sf_dir, "documents"), learnable(spark, sf_dir))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents that score GOOD or better, as they are.  Texts without words are judged by the share of label 1."""
    plain = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return score_quality(plain, labelled, keep=("row",)).where(F.col("score") >= GOOD).select("row.*")
