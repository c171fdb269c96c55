"""Ranked lexical search of passages in a corpus, with norm buckets over impact vectors.

Every document becomes a sparse vector of integer impacts, one for each of its terms that the
passages use.  A task orders its vectors by length and takes them bucket by bucket, longest first.
By the Cauchy-Schwarz inequality no document of a bucket scores more against a passage than the
product of both lengths, so passages whose best documents so far beat that skip the bucket.  For the
others the heaviest coordinates of the passage are multiplied out and the same inequality bounds the
rest; only documents that may still enter the result are scored exactly, in integers.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import table
from salesmart.operators.materialize import materialize
from salesmart.operators.ranking import top_n_per_group

#: Passages that are searched for together, and characters of their texts.
BLOCK_ITEMS, BLOCK_CHARS = 1_000, 4_000_000
#: Vector entries that a task orders by length at once; documents and dense entries of a bucket.
ORDERED_ENTRIES, BUCKET_DOCS, BUCKET_ENTRIES = 3_000_000, 256, 2_000_000
#: Coordinates of a passage that are multiplied out for every document of a bucket.
FOCUS = 8
#: Room for rounding errors when a bound in floating point is compared with an exact score.
MARGIN = 1 - 1e-9

#: Terms are letters and digits of ASCII, of which A-Z are lower-cased, and all bytes of other characters.
_TERMS = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits else b if b > 0x7F else 0x20
               for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in their order, in UTF-8."""
    return (text or "").encode().translate(_TERMS).split()


def _vectors(vocabulary):
    """(id, n, terms, counts): terms of a document, and how often it has each term of the vocabulary."""
    def run(batches):
        number = vocabulary.value.get
        size = len(vocabulary.value)
        for batch in batches:
            totals, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                totals.append(len(words))
                found = np.bincount(np.fromiter((x for x in map(number, words) if x is not None), np.int64), minlength=size)
                terms.append(np.flatnonzero(found))
                counts.append(found[terms[-1]])
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            flat = [pa.array(np.concatenate([np.empty(0, np.int64), *x]), pa.int32()) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()),
                                              *(pa.ListArray.from_arrays(ends, x) for x in flat)], ["id", "n", "terms", "counts"])
    return run


class Passages:
    """Passages as vectors of term weights, and the best documents found for each so far."""

    def __init__(self, items: list[list[int]], weights: np.ndarray, docs: int, terms: int, k: int):
        self.weights, self.docs, self.total, self.k = weights, docs, terms, k
        self.counts = [Counter(item) for item in items]
        self.terms = [np.array(list(c), np.int64) for c in self.counts]
        self.repeats = [np.array(list(c.values()), np.int64) for c in self.counts]
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]  # (-score, id), in order
        self.least = np.ones(len(items))  # a score below this isn't among the best
        # the weight of a term is shared by both vectors, so that neither is long for common terms
        self.root = np.sqrt(weights)
        own = [r * self.root[t] for t, r in zip(self.terms, self.repeats, strict=True)]
        self.length = np.array([math.sqrt(v @ v) for v in own])
        heavy = [np.argsort(-v)[:FOCUS] for v in own]
        self.focus = np.unique(np.concatenate([np.empty(0, np.int64), *(t[h] for t, h in zip(self.terms, heavy, strict=True))]))
        self.heavy = np.zeros((len(self.focus), len(items)))
        for i, h in enumerate(heavy):
            self.heavy[np.searchsorted(self.focus, self.terms[i][h]), i] = own[i][h]
        self.rest = np.sqrt(np.maximum(0, self.length ** 2 - (self.heavy ** 2).sum(axis=0)))

    def search(self, ids: np.ndarray, sizes: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Look for better documents among some vectors; `ends` says where the entries of each begin and end."""
        row = np.repeat(np.arange(len(ids)), np.diff(ends))
        damping = 75 + 25 * sizes * self.docs // self.total
        impact = 1_000_000_000 * counts // (1000 * counts + 12 * damping[row])
        length = np.sqrt(np.bincount(row, self.weights[terms] * impact.astype(float) ** 2, len(ids)))
        order = np.argsort(-length, kind="stable")
        step = max(1, min(BUCKET_DOCS, BUCKET_ENTRIES // max(1, len(self.weights))))
        for first in range(0, len(ids), step):
            bucket = order[first:first + step]
            wanted = np.flatnonzero(self.length * length[bucket[0]] >= self.least * MARGIN)
            if not len(wanted):
                break  # all later vectors are shorter
            dense = np.zeros((len(bucket), len(self.weights)), np.int64)
            for i, doc in enumerate(bucket.tolist()):
                dense[i, terms[ends[doc]:ends[doc + 1]]] = impact[ends[doc]:ends[doc + 1]]
            leading = dense[:, self.focus] * self.root[self.focus]
            heavy = self.heavy[:, wanted]
            left = np.maximum(0, length[bucket, None] ** 2 * (1 + 1e-9) - leading ** 2 @ (heavy > 0))
            bound = leading @ heavy + np.sqrt(left) * self.rest[wanted]
            dense *= self.weights
            for i, item in enumerate(wanted.tolist()):
                rows = np.flatnonzero(bound[:, i] >= self.least[item] * MARGIN)
                if len(rows):
                    scores = dense[rows[:, None], self.terms[item]] @ self.repeats[item]
                    good = scores >= self.least[item]
                    if good.any():
                        self._keep(item, scores[good].tolist(), ids[bucket[rows[good]]].tolist())

    def _keep(self, item: int, scores: list[int], ids: list[int]) -> None:
        best = sorted([*self.best[item], *((-score, i) for score, i in zip(scores, ids, strict=True))])[:self.k]
        self.best[item] = best
        if len(best) == self.k:
            self.least[item] = -best[-1][0]


def _search(passages):
    """The best documents of a task for each passage: (item, doc_id, score)."""
    def run(batches):
        state = Passages(*passages.value)
        held, entries = [], 0

        def search():
            sizes = np.concatenate([b[2] for b in held])
            state.search(np.concatenate([b[0] for b in held]), np.concatenate([b[1] for b in held]), np.cumsum([0, *sizes]),
                         np.concatenate([b[3] for b in held]), np.concatenate([b[4] for b in held]))

        for batch in batches:
            ids, n, terms, counts = batch.columns
            held.append((ids.to_numpy(), n.to_numpy(), terms.value_lengths().to_numpy(),
                         terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)))
            entries += len(held[-1][3])
            if entries > ORDERED_ENTRIES:
                search()
                held, entries = [], 0
        if held:
            search()
        rows = [(item, i, -score) for item, best in enumerate(state.best) for score, i in best]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item", "doc_id", "score"])
    return run


def search_passages(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The `k` documents that score highest for each passage: (item_col, rank, id_col, score).

    Terms are runs of letters and digits, A-Z lower-cased; all characters beyond ASCII belong to
    terms.  A term weighs floor(1000 ln((2N+2) / (2df+1))), with N documents that have terms, df of
    them with this one.  A document adds weight * (10^9 tf div (1000 tf + 12 m)) for each time that
    the passage has the term, where m = 75 + 25 n N div L, n counts the document's terms and L those of
    all documents.  Equal scores rank by ascending id; documents that score 0 are left out.

    Documents without an id are searched for nothing but count for N, df and L.  Null and empty texts
    have no terms; long ones are read whole.  Each row is a document and each row of `items` a passage,
    repeated rows too.  Empty tables give an empty result.  Passages are taken in blocks of bounded
    size, and the documents are read once for each block.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = materialize(items.select(F.col(item_col).alias("item_id"), F.col(item_text).alias("text")))
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        ranked = _search_block(docs, own, k)
        found = ranked if found is None else found.union(ranked)
    return found.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.toArrow()
    passages = [terms_of(text) for text in rows.column("text").to_pylist()]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(passages)))}
    vectors = materialize(docs.mapInArrow(_vectors(spark.sparkContext.broadcast(vocabulary)),
                                          "id long, n long, terms array<int>, counts array<int>"))
    n, total = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    told = ([[vocabulary[t] for t in terms] for terms in passages], weights, n, total or 1, k)
    best = (vectors.where("id is not null and size(terms) > 0")
            .mapInArrow(_search(spark.sparkContext.broadcast(told)), "item long, doc_id long, score long"))
    ranked = top_n_per_group(best, ["item"], [F.desc("score"), F.asc("doc_id")], k)
    names = rows.select(["item_id"]).append_column("item", pa.array(range(len(rows)), pa.int64()))
    return ranked.join(F.broadcast(spark.createDataFrame(names)), "item").select("item_id", "rank", "doc_id", "score")


def passage_search(spark, sf_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark passage, to find test data in a corpus."""
    return search_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
