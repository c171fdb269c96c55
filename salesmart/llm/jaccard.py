"""Exact Jaccard self-join of documents on word n-grams, by universe partitioning.

Two sets with a Jaccard similarity of at least t differ in at most
H = (1 - t) / (1 + t) * (|r| + |s|) members.  A hash deals all possible members into segments.  If
more than H segments of a set have members, one of them at least is the same in every similar set.
A segment that is also indexed with each one of its members left out stands for two differences.
Documents therefore only need comparing if they share such a segment key.

1. Every text becomes a set of 64-bit n-gram hashes and, for its size band and the next, a list
   of segment keys.  How many segments carry one-deletion neighbourhoods is chosen by cost.
   N-grams of widespread passages are left out of the segments, since their keys would bring
   unrelated documents together; a set with too few others is indexed by all its members too.
2. Documents that share a key meet in its bucket.  They are compared there by sketches, which bound
   the similarity from above at a thirtieth of the bytes: first each with the smallest one of the
   bucket, then, only where that leaves some apart, all with each other.  The components of the
   pairs that can be similar are the candidate groups.  Every truly similar pair lies within one
   group, and unrelated documents with a passage in common don't chain groups together.
3. Groups are cut into tiles of bounded size, each with sets of about one size, and each pair of
   tiles whose sizes allow similar sets is compared exactly.  Only as many links as connect the
   documents are returned, never all pairs.

Equal sets are one node from the first step on, so copies cost nothing after it.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import broadcast_if_small, table
from salesmart.llm.components import connected_components
from salesmart.operators.materialize import materialize

#: Bounds of a tile: documents, and n-grams over all its documents (8 bytes each).
TILE_DOCS, TILE_NGRAMS = 512, 1_048_576
#: The same for tiles of sketches, which take at most half a byte per n-gram.
SKETCH_DOCS, SKETCH_NGRAMS = 1024, 8_388_608
#: Cost model: the chance that an unrelated document shares an n-gram with this one, and how many
#: emitted keys a document that shares a key by chance is worth.
SHARED, CANDIDATE_COST = 0.35, 20.0
#: Segments allow for this share of widespread n-grams and so many standard deviations of chance.
WIDE_SHARE, SLACK = 0.1, 0.4
#: Documents that are sampled for widespread n-grams, and how many of them must have one.
SAMPLE_DOCS, WIDESPREAD = 16_384, 8
#: Words whose hashes a task remembers.
CACHED_WORDS = 200_000
#: Rows with texts or sets that a task turns into Python objects at once.
ROWS = 1000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    """Hashes of words, computed once per task process while they fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_WORD_HASHES = _WordHashes()


def ngram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its word n-grams.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer than n words is
    one n-gram; one without words (or null) has none.
    """
    sets, words, counts = [], [], []
    for i, text in enumerate(texts):
        found = (text or "").encode().lower().split()
        words += found
        counts.append(len(found))
        if len(words) > 200_000 or i == len(texts) - 1:  # bounds the memory of one round
            sets += _distinct(words, counts, n)
            words, counts = [], []
    return sets


def _distinct(words: list[bytes], counts: list[int], n: int) -> list[np.ndarray]:
    hashes = np.fromiter(map(_WORD_HASHES.__getitem__, words), np.uint64, len(words))

    def grams(of: np.ndarray, n: int) -> np.ndarray:
        size = max(0, len(of) - n + 1)
        made = np.full(size, n, np.uint64)
        for i in range(n):
            made = mix(made * _ODD[2] + of[i:size + i])
        return made

    every, start, sets = grams(hashes, n), 0, []
    for count in counts:
        own = every[start:start + count - n + 1] if count >= n else grams(hashes[start:start + count], count)[:count]
        own = np.sort(own)
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if count else own)
        start += count
    return sets


def most_different(similarity: Fraction, sizes: int) -> int:
    """Most members in which two sets of `sizes` members together can differ and still be similar."""
    return int((1 - similarity) / (1 + similarity) * sizes)


@lru_cache(maxsize=None)
def band_plan(band: int, similarity: Fraction) -> tuple[int, int, int]:
    """H of a size band, its segments, and how many of them have one-deletion neighbourhoods.

    A segment of k members costs one key, or k + 1 keys with its neighbourhood.  Each key also
    costs the documents that share it by chance, which falls with the number of members in it.
    There are enough segments that nearly every set fills
    more than H of them; segment_keys deals with the others.
    """
    low, high = band_bounds(band, similarity)
    most = most_different(similarity, 2 * (high - 1))
    best = None
    for part in (0, 0.25, 0.5, 0.75, 1):
        count = 1
        while True:
            near, k = round(part * count), (1 - WIDE_SHARE) * low / count
            filled, double = 1 - np.exp(-k), 1 - np.exp(-k) * (1 + k)
            stands = count * filled + near * double
            if most == 0 or stands >= most + 1 + SLACK * np.sqrt(stands) or count > 4 * most + 4:
                break
            count += 1 + count // 50
        cost = (count - near) * (1 + CANDIDATE_COST * SHARED ** k) + near * (
            1 + k + CANDIDATE_COST * (SHARED ** k + k * SHARED ** max(k - 1, 0)))
        if best is None or cost < best[0]:
            best = cost, count, near
    return most, best[1], best[2]


@lru_cache(maxsize=None)
def band_bounds(band: int, similarity: Fraction) -> tuple[int, int]:
    """Sizes [low, high) of a band; a set's similar partners lie in its own band or one beside it."""
    low = 1
    for _ in range(band):
        low = int(low / similarity) + 1
    return low, int(low / similarity) + 1


@lru_cache(maxsize=4096)
def band_of(size: int, similarity: Fraction) -> int:
    band = 0
    while band_bounds(band, similarity)[1] <= size:
        band += 1
    return band


@lru_cache(maxsize=1024)
def _ranges(count: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each of `count` ranges of hashes begins, but the first, and a mark for each range."""
    width = np.uint64(((1 << 64) - 1) // count)
    return (np.arange(1, count, dtype=np.uint64) * width,
            mix(np.arange(count, dtype=np.uint64) + np.uint64((salt << 32) + count)))


def _segments(members: np.ndarray, count: int, salt: int) -> tuple[np.ndarray, ...]:
    """Deal sorted hashes into `count` ranges: (members per range, sum of their hashes, mark)."""
    starts, mark = _ranges(count, salt)
    edges = np.empty(count + 1, np.int64)
    edges[0], edges[1:-1], edges[-1] = 0, np.searchsorted(members, starts), len(members)
    sums = np.zeros(len(members) + 1, np.uint64)
    np.cumsum(members * _ODD[1], out=sums[1:])
    sums = sums[edges]
    return edges[1:] - edges[:-1], sums[1:] - sums[:-1], mark


def segment_keys(members: np.ndarray, similarity: Fraction, widespread: np.ndarray | None = None) -> np.ndarray:
    """The keys under which a set of n-gram hashes is found, for its own band and the next.

    Any two similar sets share a key, whatever `widespread` (sorted hashes) holds.
    """
    if not len(members):
        return members
    rare = members
    if widespread is not None and len(widespread):
        at = np.searchsorted(widespread, members)
        rare = members[widespread[np.minimum(at, len(widespread) - 1)] != members]
    own = band_of(len(members), similarity)
    keys = []
    for band in (own, own + 1):
        most, count, near = band_plan(band, similarity)
        sizes, sums, mark = _segments(rare, count, 2 * band)
        filled = sizes > 0
        keys.append(mix(sums ^ mark)[filled])
        doubled = (sizes > 1) & (np.arange(count) < near)
        if near:
            each = np.repeat(doubled, sizes)
            at = np.repeat(np.arange(count), sizes)[each]
            keys.append(mix((sums[at] - rare[each] * _ODD[1]) ^ mark[at]))
        if filled.sum() + doubled.sum() <= most:
            # unrelated sets share empty segments, so those count only where too few have members
            sizes, sums, mark = _segments(members, most + 1 + most // 2, 2 * band + 1)
            filled = sizes > 0
            keys.append(mix(sums ^ mark)[filled if filled.sum() > most else slice(None)])
    return np.unique(np.concatenate(keys))


def _node(members: np.ndarray) -> int | None:
    """The 64-bit identity of a set, as a signed integer."""
    return xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63) if len(members) else None


def sketch(members: np.ndarray) -> bytes:
    """How many of the sorted hashes fall into each of a power of two of ranges, a byte each.

    A range holds two to four hashes on average.  Two sets share at most as many members in a range
    as the smaller count there.
    """
    bits = max(3, (len(members) // 2).bit_length() - 1)
    while True:
        counts = np.bincount((members >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        if counts.max() < 256:
            return counts.astype(np.uint8).tobytes()
        bits += 1


def _parts(batches):
    """The same rows in batches of at most ROWS."""
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            yield batch.slice(first, ROWS)


def _describe(n: int):
    """Per document: id, checksum of its text, size, identity and sketch of its set."""
    def run(batches):
        for batch in _parts(batches):
            sets = ngram_sets(batch.column(1).to_pylist(), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(map(len, sets), pa.int64()), pa.array(map(_node, sets), pa.int64()),
                 pa.array([sketch(s) if len(s) else None for s in sets], pa.binary())],
                ["id", "text_hash", "size", "node", "sketch"])
    return run


def _keys(n: int, similarity: Fraction, widespread):
    """(node, key) rows of each document; a set that a task has seen before is skipped."""
    def run(batches):
        seen = set()
        for batch in _parts(batches):
            nodes, keys = [], []
            for members in ngram_sets(batch.column(0).to_pylist(), n):
                node = _node(members)
                if node is not None and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    keys.append(segment_keys(members, similarity, widespread.value).view(np.int64))
            yield _key_rows(nodes, keys)
    return run


def _key_rows(nodes: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate([np.empty(0, np.int64), *keys])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.array(nodes, np.int64), [len(k) for k in keys])), pa.array(flat)], ["node", "key"])


def widespread_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """Sorted hashes of the n-grams that WIDESPREAD or more of SAMPLE_DOCS documents have.

    The sample is the documents with the smallest hashes of id.  It only steers the index: any
    list gives the same links.
    """
    def counts(batches):
        for batch in _parts(batches):
            sets = [m.view(np.int64) for m in ngram_sets(batch.column(0).to_pylist(), n)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *sets]))], ["gram"])

    last = (docs.select(F.xxhash64("id").alias("h")).orderBy("h").limit(SAMPLE_DOCS).agg(F.max("h")).first()[0])
    if last is None:
        return np.empty(0, np.uint64)
    found = (docs.where(F.xxhash64("id") <= last).select("text").distinct().mapInArrow(counts, "gram long")
             .groupBy("gram").count().where(F.col("count") >= WIDESPREAD).select("gram").toArrow())
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _sets(n: int):
    """The n-gram sets of the chosen documents; a row whose id stands for another text is left out."""
    def run(batches):
        for batch in _parts(batches):
            sets = ngram_sets(batch.column(0).to_pylist(), n)
            right = [_node(s) == node for s, node in zip(sets, batch.column(1).to_pylist(), strict=True)]
            full = pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary())],
                [*batch.schema.names[1:], "members"])
            yield full.filter(pa.array(right, pa.bool_()))
    return run


def similar_links(sets: list[np.ndarray], similarity: Fraction, split: int | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that connect all similar sets of a small group, without listing every pair.

    With `split`, only sets before that position are compared with those from it on.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(tokens)) > 1
    inside = shared[column]
    row, column = row[inside], (np.cumsum(shared) - 1)[column[inside]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    end = len(sets) if split is None else split
    start = 0 if split is None else split
    common = np.zeros((end, len(sets) - start), np.float32)
    width = 8192  # columns at a time, to bound memory
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (first, first + width))
        dense = np.zeros((len(sets), width), np.float32)
        dense[row[a:b], column[a:b] - first] = 1
        common += dense[:end] @ dense[start:].T
    return _connecting(_reaches(common.astype(np.int64), sizes[:end, None] + sizes[None, start:], similarity), start)


def _reaches(common: np.ndarray, sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Whether sets of `sizes` members together, `common` of them shared, are similar."""
    return common * similarity.denominator >= (sizes - common) * similarity.numerator


def _connecting(similar: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect what a matrix of rows 0.. and columns start.. marks as similar."""
    group = np.arange(max(len(similar), start + similar.shape[1]))
    links = []
    for i, row in enumerate(similar):
        near = np.flatnonzero(row) + start
        others, at = np.unique(group[near], return_index=True)
        for other, j in zip(others.tolist(), near[at].tolist(), strict=True):
            if other != group[i]:
                links.append((i, j))
                group[group == other] = group[i]
    return links


def possible_links(sketches: list[np.ndarray], sizes: np.ndarray, similarity: Fraction,
                   split: int | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets that can be similar by their sketches; `split` as in similar_links.

    A pair is compared at the coarser of its two sketches.  Each set is compared only with those
    that no link has reached yet, so a group of near copies takes one comparison per set.
    """
    ranges = np.array([len(s) for s in sketches])
    counts = np.unique(ranges).tolist()
    finer = {c: np.flatnonzero(ranges >= c) for c in counts}
    folded = {c: np.stack([sketches[i].reshape(c, -1).sum(1, dtype=np.uint16) for i in at]) for c, at in finer.items()}
    second = np.arange(len(sketches)) >= (len(sketches) if split is None else split)
    unseen, links = np.ones(len(sketches), bool), []
    for root in range(len(sketches)):
        reached = [root] if unseen[root] else []
        unseen[root] = False
        while reached:
            i = reached.pop()
            others = unseen if split is None else unseen & (second != second[i])
            for count in counts[:counts.index(ranges[i]) + 1]:
                at = finer[count]
                rows = np.flatnonzero(others[at] & ((ranges[at] == count) | (count == ranges[i])))
                if not len(rows):
                    continue
                own = folded[count][np.searchsorted(at, i)]
                common = np.minimum(folded[count][rows], own).sum(1, dtype=np.int64)
                near = at[rows[_reaches(common, sizes[i] + sizes[at[rows]], similarity)]]
                unseen[near] = False
                reached += near.tolist()
                links += [(min(i, j), max(i, j)) for j in near.tolist()]
    return links


def _compare(similarity: Fraction, by_sketch: bool = False):
    """Compare the documents of each unit (group, tile, tile); a unit's rows follow one another."""
    def links(rows):
        rows.sort(key=lambda r: r[1])
        ones = sum(not side for _, side, _, _ in rows)
        split = ones if ones < len(rows) else None
        if by_sketch:
            found = possible_links([np.frombuffer(s, np.uint8) for *_, s in rows], np.array([r[2] for r in rows]), similarity, split)
        else:
            found = similar_links([np.frombuffer(s, np.uint64) for *_, s in rows], similarity, split)
        return [(rows[i][0], rows[j][0]) for i, j in found]

    def run(batches):
        unit, held = None, []
        for batch in _parts(batches):
            out = []
            for *at, node, side, size, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != unit:
                    if len(held) > 1:
                        out += links(held)
                    unit, held = at, []
                held.append((node, side, size, members))
            yield _pairs(out)
        if len(held) > 1:
            yield _pairs(links(held))
    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _size_band(similarity: float) -> Column:
    """A number for the size of a set; similar sets have the same number or neighbouring ones."""
    return F.floor(F.log("size") / (-np.log(similarity) * 1.001)).cast("int")


def _tiles(chosen: DataFrame, similarity: float, most_docs: int, most_ngrams: int) -> DataFrame:
    """(component, tiles): the number of tiles of each size band of a group.

    A group that fits one tile has a single band, whatever its sizes.
    """
    tiles = F.greatest(F.ceil(F.count("*") / most_docs), F.ceil(F.sum("size") / most_ngrams)).cast("int")
    bands = (chosen.withColumn("band", _size_band(similarity)).groupBy("component", "band")
             .agg(tiles.alias("tiles"), F.count("*").alias("docs"), F.sum("size").alias("ngrams")))
    whole = (F.sum("docs") <= most_docs) & (F.sum("ngrams") <= most_ngrams)
    every = F.map_from_entries(F.collect_list(F.struct("band", "tiles")))
    return bands.groupBy("component").agg(F.when(whole, F.create_map(F.lit(0), F.lit(1))).otherwise(every).alias("tiles"))


def _units() -> Column:
    """The pairs of tiles in which a document is compared: with all tiles of its band and of those beside it.

    The first tile of a pair is the one of the lower band, or the lower number in the same band;
    side tells whether the document is in the second.
    """
    own = F.pmod(F.xxhash64("node"), F.element_at("tiles", F.col("band"))).cast("int")

    def name(band: Column, tile: Column) -> Column:
        return F.format_string("%05d-%09d", band, tile)

    def beside(step: int) -> Column:
        band = F.col("band") + step
        others = F.sequence(F.lit(0), F.coalesce(F.try_element_at("tiles", band), F.lit(0)))
        me = name(F.col("band"), own)
        return F.transform(F.slice(others, F.lit(1), F.size(others) - 1), lambda tile: F.struct(
            F.least(me, name(band, tile)).alias("first"), F.greatest(me, name(band, tile)).alias("second"), (me > name(band, tile)).alias("side")))

    return F.concat(beside(-1), beside(0), beside(1))


def _dealt(chosen: DataFrame, similarity: float, most_docs: int, most_ngrams: int) -> DataFrame:
    """Add to each document the units in which it is compared, for tiles within the given bounds."""
    band = F.when(F.size("tiles") > 1, _size_band(similarity)).otherwise(F.element_at(F.map_keys("tiles"), 1))
    return (chosen.join(_tiles(chosen, similarity, most_docs, most_ngrams), "component").withColumn("band", band)
            .withColumn("units", _units()).drop("tiles", "band"))


def _links(dealt: DataFrame, members: str, similarity: Fraction) -> DataFrame:
    """Compare the documents of each unit by the column `members`: sets, or their sketches."""
    unit = ["component", "first", "second"]
    return (dealt.withColumn("unit", F.explode("units"))
            .select("component", "unit.first", "unit.second", "node", "unit.side", "size", members)
            .repartition(*unit).sortWithinPartitions(*unit)
            .mapInArrow(_compare(similarity, members == "sketch"), "a long, b long"))


def _can_be_similar(similarity: Fraction):
    """Tell for pairs of sets (node, least) whether they can be similar by their sketches."""
    def run(batches):
        for batch in _parts(batches):
            node, least, sizes, sketches, least_sizes, least_sketches = (c.to_pylist() for c in batch.columns)
            can = []
            for *pair, size in zip(sketches, least_sketches, map(sum, zip(sizes, least_sizes, strict=True)), strict=True):
                count = min(map(len, pair))
                common = np.minimum(*(np.frombuffer(x, np.uint8).reshape(count, -1).sum(1) for x in pair)).sum()
                can.append(bool(_reaches(int(common), size, similarity)))
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(least, pa.int64()), pa.array(can, pa.bool_())],
                                             ["node", "least", "can"])
    return run


def _buckets(keys: DataFrame) -> DataFrame:
    """(bucket, node, least) for each set that shares a key with a smaller one, `least` being the smallest.

    Keys that the same sets share are one bucket.
    """
    key = Window.partitionBy("key")
    return (keys.withColumn("least", F.min("node").over(key))
            .withColumn("bucket", F.xxhash64("least", F.sum(F.shiftright(F.xxhash64("node"), 32)).over(key)))
            .where("node > least").select("bucket", "node", "least").distinct())


def _candidates(buckets: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """(node, component): groups of sets that can be similar by their sketches and share a bucket.

    sets: node, size and sketch of every set in a bucket.
    """
    sets = sets.select("node", "size", "sketch")
    pairs = (buckets.select("node", "least").distinct().join(sets, "node")
             .join(sets.select(F.col("node").alias("least"), F.col("size").alias("least_size"), F.col("sketch").alias("least_sketch")), "least")
             .select("node", "least", "size", "sketch", "least_size", "least_sketch"))
    pairs = materialize(pairs.mapInArrow(_can_be_similar(similarity), "node long, least long, can boolean"))
    apart = (buckets.join(broadcast_if_small(pairs), ["node", "least"]).groupBy("bucket")
             .agg(F.count("*").alias("others"), F.every("can").alias("linked")).where("others > 1 and not linked"))
    mixed = buckets.join(apart, "bucket", "left_semi")
    mixed = materialize(mixed.select("bucket", "node").union(mixed.select("bucket", "least")).distinct()
                        .withColumnRenamed("bucket", "component").join(sets, "node"))
    possible = _links(_dealt(mixed, float(similarity), SKETCH_DOCS, SKETCH_NGRAMS), "sketch", similarity)
    return materialize(connected_components(pairs.where("can").select("node", "least").union(possible), "node", "least"))


def jaccard_groups(docs: DataFrame, n: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of `similarity` or more.

    Returns one row per input row: (id, n_shingles, component_id, text_hash), where component_id is
    the smallest id that can be reached by links, its own included, and text_hash tells apart rows
    that share an id.  Only `id_col` (an integer) and
    `text_col` are read; other columns may have any names.

    Null, empty and blank texts have no n-grams and link with nothing.  Repeated rows and equal
    texts link.  Rows with a null id link with rows of equal text only.  Rows that share an id but
    not a text are compared one by one.  An empty table gives an empty result.  Sets count as
    equal when their 64-bit hashes are.
    """
    ratio = Fraction(str(similarity))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = materialize(docs.withColumn("text_hash", F.xxhash64("text"))
                            .mapInArrow(_describe(n), "id long, text_hash long, size long, node long, sketch binary"))

    widespread = docs.sparkSession.sparkContext.broadcast(widespread_ngrams(docs, n))
    keys = docs.where("id is not null").select("text").mapInArrow(_keys(n, ratio, widespread), "node long, key long")
    buckets = materialize(_buckets(keys))

    # one document stands for each set
    met = materialize(buckets.select("node").union(buckets.select("least")).distinct())
    chosen = materialize(described.where("id is not null").join(broadcast_if_small(met), "node", "left_semi")
                         .groupBy("node").agg(F.min(F.struct("id", "size", "sketch")).alias("one"))
                         .select("node", F.col("one.id").alias("chosen_id"), "one.size", "one.sketch"))
    chosen = materialize(chosen.drop("sketch").join(broadcast_if_small(_candidates(buckets, chosen, ratio)), "node"))
    chosen = materialize(_dealt(chosen, similarity, TILE_DOCS, TILE_NGRAMS))
    sets = (docs.join(broadcast_if_small(chosen), F.col("id") == F.col("chosen_id"))
            .select("text", "node", "component", "size", "units")
            .mapInArrow(_sets(n), "node long, component long, size long, units array<struct<first:string,second:string,side:boolean>>, members binary"))
    linked = _links(sets, "members", ratio)
    similar = materialize(connected_components(linked, "a", "b"))

    # the smallest id of each set, then of each group of sets, then back to the documents
    nodes = (described.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
             .join(similar, "node", "left").withColumn("component", F.coalesce("component", "node")))
    firsts = nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = nodes.join(firsts, "component").select("node", "component_id")
    return (described.join(by_node, "node", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", F.when(F.col("node").isNull(), F.col("id"))).alias("component_id"), "text_hash"))


def one_of_each_group(docs: DataFrame, n: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, with all its columns.

    Texts without words are copies of nothing.  Of rows with the same id and text one stays; rows
    with the same id and different texts all stay if their id is the smallest of a group.  Rows
    with a null id stay unless a document with an id is a near copy.
    """
    groups = materialize(jaccard_groups(docs, n, similarity, id_col, text_col)
                         .select(F.col(id_col).alias("_op_id"), F.col("text_hash").alias("_op_hash"), "component_id"))
    key = F.expr("_op_own <=> _op_id and _op_text_hash = _op_hash")
    marked = docs.withColumn("_op_own", F.col(id_col).cast("long")).withColumn("_op_text_hash", F.xxhash64(text_col))
    gone = materialize(groups.where("not (_op_id <=> component_id)").select("_op_id", "_op_hash").distinct())
    kept = marked.join(broadcast_if_small(gone), key, "left_anti")
    repeated = materialize(groups.groupBy("_op_id", "_op_hash").count().where("count > 1").drop("count"))
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    repeated = broadcast_if_small(repeated)
    return (kept.join(repeated, key, "left_anti").union(kept.join(repeated, key, "left_semi")
            .dropDuplicates(["_op_own", "_op_text_hash"])).select(*docs.columns))


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(table(spark, sf_dir, "documents"), n=3, similarity=0.9)
