"""Approximate search for the largest inner products with an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, so K centroids per half make K * K
cells.  A query visits the cells in the order of the summed distances of its halves, taken from a
heap, until they hold enough different vectors, and all entries it meets are ranked by their exact
inner product.  K grows with the table.  How many vectors are enough is measured: the true neighbours
of some queries are found by comparing them with every vector, and the search widens until it would
reach nine tenths of them.

Largest inner product becomes smallest distance by one more component, sqrt(M^2 - |x|^2) with M the
largest norm, which is 0 for queries.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import table
from salesmart.llm.vectors import common_length, is_usable, matrix, sample_matrix
from salesmart.operators.materialize import materialize

#: Vectors that the codebooks are fitted on, least centroids per half, and rounds of fitting.
SAMPLE_ROWS, CENTROIDS, ROUNDS = 16_384, 32, 12
#: Least share of the true neighbours to find, queries it is measured on, and the step of widening.
RECALL, RECALL_QUERIES, WIDER = 0.9, 256, 1.1
#: A query visits cells until they hold so many different vectors, or more if the recall asks for it ...
VISITED = 12_000
#: ... and a task holds at most about so many entries at a time.
BLOCK_ROWS = 8_192


def fit_codebook(points: np.ndarray, count: int) -> np.ndarray:
    """Centroids by k-means; fewer than `count` if there are fewer different points."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(ROUNDS):
        nearest = nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1)


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return distances(points, centroids).argmin(1)


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> dict[int, list[int]]:
    """Cells {i: [j, ...]} in the order of first[i] + second[j] until they hold `enough` entries."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, found, held = [(first[rows[0]] + second[columns[0]], 0, 0)], {}, 0
    while heap and held < enough:
        _, a, b = heapq.heappop(heap)
        i, j = int(rows[a]), int(columns[b])
        if sizes[i, j]:
            found.setdefault(i, []).append(j)
            held += sizes[i, j]
        if b + 1 < len(columns):
            heapq.heappush(heap, (first[i] + second[columns[b + 1]], a, b + 1))
        if b == 0 and a + 1 < len(rows):
            heapq.heappush(heap, (first[rows[a + 1]] + second[columns[0]], a + 1, 0))
    return found


def enough_for_recall(before: list[np.ndarray], least: int, most: int) -> int:
    """How many vectors a query must visit for a recall of RECALL, from `least` up to `most`.

    before: for each measured query, how many vectors it visits before the cell of each true
    neighbour.  The mean recall must exceed the goal by two standard errors.
    """
    enough = least
    while before and enough < most:
        found = np.array([(b < enough).mean() for b in before])
        if found.mean() - 2 * found.std() / np.sqrt(len(found)) >= RECALL:
            break
        enough = int(enough * WIDER) + 1
    return enough


def _batch(names: list[str], types: list, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


ENTRY = "cell int, block int, kind int, id long, wanted array<int>, vector binary"
_ENTRY = (["cell", "block", "kind", "id", "wanted", "vector"],
          [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.binary()])


def best_products(queries: np.ndarray, ids: np.ndarray, entries: np.ndarray, entry_ids: np.ndarray, top: int) -> tuple:
    """(query's row, entry's row, product) of each query's `top` entries, and of those that tie with the last.

    A first product of matrices finds the candidates; the reported one sums each pair in the same
    order, so that equal vectors get equal products.
    """
    products = queries @ entries.T
    products[ids[:, None] == entry_ids[None, :]] = -np.inf
    if entries.shape[0] > top:
        least = np.partition(products, -top, axis=1)[:, -top]
    else:
        least = np.full(len(queries), -np.finfo(float).max)
    slack = 1e-9 * np.abs(queries).max(1) * np.abs(entries).max() * entries.shape[1]
    row, column = np.nonzero((products >= (least - slack)[:, None]) & (products > -np.inf))
    return row, column, (queries[row] * entries[column]).sum(1)


def _search(top: int, width: int):
    """Rank the entries of each (cell, block) for the queries that visit it; entries come first."""
    def run(batches):
        at, held, entries = None, [], None
        for batch in batches:
            cell, block, kind = (batch.column(i).to_numpy() for i in range(3))
            key = (cell.astype(np.int64) << 32) + (block.astype(np.int64) << 1) + kind
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                part, ids = batch.slice(a, b - a), batch.column(3).slice(a, b - a).to_numpy()
                vectors = np.frombuffer(b"".join(part.column(5).to_pylist()), np.float64).reshape(-1, width)
                own = part.column(4)
                if (cell[a], block[a]) != at:
                    at, held, entries = (cell[a], block[a]), [], None
                if kind[a] == 0:
                    held.append((vectors, ids, own.flatten().to_numpy()))
                    continue
                if entries is None and held:
                    entries = _few_copies(*(np.concatenate(x) for x in zip(*held, strict=True)), top)
                for first in range(0, len(ids) if held else 0, 256):
                    wanted = np.unique(own.slice(first, 256).flatten().to_numpy())
                    near = np.isin(entries[2], wanted)
                    if near.any():
                        asking, near_ids = ids[first:first + 256], entries[1][near]
                        row, column, score = best_products(vectors[first:first + 256], asking, entries[0][near], near_ids, top)
                        yield _batch(["query_id", "vec_id", "score"], [pa.int64(), pa.int64(), pa.float64()],
                                     [asking[row], near_ids[column], score])
    return run


def _few_copies(vectors: np.ndarray, ids: np.ndarray, second: np.ndarray, top: int) -> tuple:
    """Leave out copies of a vector that top + 1 others with smaller ids come before."""
    order = np.argsort(ids, kind="stable")
    vectors, ids, second = vectors[order], ids[order], second[order]
    _, group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    firsts = np.searchsorted(group[by_group], np.arange(group.max() + 1))
    place = np.empty(len(group), np.int64)
    place[by_group] = np.arange(len(group)) - firsts[group[by_group]]
    few = place <= top
    return vectors[few], ids[few], second[few]


def _best(found: DataFrame, top: int) -> DataFrame:
    """The `top` rows of each query with the largest scores, ranked; ties by the smaller id."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def true_neighbours(placed: DataFrame, queries: np.ndarray, ids: np.ndarray, top: int) -> DataFrame:
    """(query_id, vec_id, score, i, j, rank) by comparing a few queries with every placed vector."""
    def compare(batches):
        for batch in batches:
            entries = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.float64).reshape(-1, queries.shape[1])
            if not len(entries):
                continue
            cells = np.column_stack([batch.column(1).to_numpy(), batch.column(2).to_numpy()])
            entries, entry_ids, cells = _few_copies(entries, batch.column(0).to_numpy(), cells, top)
            row, column, score = best_products(queries, ids, entries, entry_ids, top)
            yield _batch(["query_id", "vec_id", "score", "i", "j"], [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()],
                         [ids[row], entry_ids[column], score, *cells[column].T])

    return _best(placed.select("id", "i", "j", "vector").mapInArrow(
        compare, "query_id long, vec_id long, score double, i int, j int"), top)


def nearest_products(vectors: DataFrame, is_query, top: int = 20, visited: int = VISITED, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """For each query row, the `top` other rows found with the largest inner product.

    is_query: a condition on the rows of `vectors`.  visited: the different vectors that a query
    looks at, if they suffice for the recall; else it looks at more.  Returns (query_id, rank,
    vec_id, score), ties by the smaller id.  The index holds every row; only its codebooks are
    fitted, and the recall is measured, on samples.

    Null and zero vectors, vectors with null or non-finite components, vectors of another length
    than most, and rows with a null id take no part.  A row is never its own neighbour, nor is one
    with the same id; other copies are.  An empty table gives an empty result.
    """
    usable = vectors.where(is_usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = common_length(usable, "vector")
    usable = usable.where(F.size("vector") == width)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest, count = usable.agg(F.max(length), F.count("*")).first()
    longest, centroids = longest or 1.0, max(CENTROIDS, round(2 * count ** 0.25))
    half = width // 2

    def halves(x: np.ndarray, query: bool = False) -> tuple[np.ndarray, np.ndarray]:
        squares = (x ** 2).sum(1)
        if query:  # its length doesn't change the order; the longest vector's suits the cells best
            x = x * np.sqrt(longest / squares)[:, None]
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest - squares, 0))
        return x[:, :half], np.column_stack([x[:, half:], rest])

    sample = sample_matrix(usable, "vector", "id", SAMPLE_ROWS)
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    books = [fit_codebook(x, centroids) for x in halves(sample)]

    def place(batches):
        for batch in batches:
            x = matrix(batch.column(1))
            i, j = (nearest_centroid(p, book) for p, book in zip(halves(x), books, strict=True))
            yield _batch(["id", "i", "j", "asks", "vector"], [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()],
                         [batch.column(0), i, j, batch.column(2), [v.tobytes() for v in x]])

    def visited_before() -> list[np.ndarray]:
        """For some queries, how many vectors they visit before the cell of each true neighbour."""
        some = placed.where("asks").select("id", "vector").orderBy(F.xxhash64("id", F.lit(1))).limit(RECALL_QUERIES).toPandas()
        some = some.drop_duplicates("id")
        if some.empty:
            return []
        x = np.frombuffer(b"".join(some["vector"]), np.float64).reshape(-1, width)
        near = true_neighbours(placed, x, some["id"].to_numpy(), top).select("query_id", "i", "j").toPandas()
        cells, before = dict(list(near.groupby("query_id"))), []
        for query, first, second in zip(some["id"], *(distances(p, book) for p, book in zip(halves(x, query=True), books, strict=True)), strict=True):
            if query in cells:
                order = np.argsort((first[:, None] + second).ravel(), kind="stable")
                held = np.empty(sizes.size, np.int64)
                held[order] = np.cumsum(sizes.ravel()[order]) - sizes.ravel()[order]
                before.append(held.reshape(sizes.shape)[cells[query]["i"], cells[query]["j"]])
        return before

    placed = materialize(usable.mapInArrow(place, "id long, i int, j int, asks boolean, vector binary"))
    sizes, rows = np.zeros((len(books[0]), len(books[1])), np.int64), np.zeros(len(books[0]), np.int64)
    for r in (placed.groupBy("i", "j", F.xxhash64("vector").alias("v")).agg(F.count("*").alias("n"))
              .groupBy("i", "j").agg(F.count("*").alias("different"), F.sum("n").alias("n")).collect()):  # one row a cell
        sizes[r.i, r.j] = r.different
        rows[r.i] += r.n
    blocks = -(-rows // BLOCK_ROWS)
    if visited < sizes.sum():
        visited = enough_for_recall(visited_before(), visited, int(sizes.sum()))

    def ask(batches):
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float64).reshape(-1, width)
            first, second = (distances(p, book) for p, book in zip(halves(x, query=True), books, strict=True))
            out = [[] for _ in range(6)]
            for n, (query, vector) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                for cell, wanted in visit_cells(first[n], second[n], sizes, visited).items():
                    for block in range(blocks[cell]):
                        for column, value in zip(out, (cell, block, 1, query, wanted, vector), strict=True):
                            column.append(value)
            yield _batch(*_ENTRY, out)

    per_cell = F.element_at(F.array(*[F.lit(max(1, int(b))) for b in blocks]), F.col("i") + 1)
    entries = placed.select(F.col("i").alias("cell"), F.pmod(F.xxhash64("id"), per_cell).cast("int").alias("block"),
                            F.lit(0).alias("kind"), "id", F.array("j").alias("wanted"), "vector")
    queries = placed.where("asks").select("id", "vector").mapInArrow(ask, ENTRY)
    found = (entries.union(queries).repartition("cell", "block").sortWithinPartitions("cell", "block", "kind")
             .mapInArrow(_search(top, width), "query_id long, vec_id long, score double"))
    return _best(found, top).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector, by inner product."""
    return nearest_products(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
