"""Byte-level BPE encoding and decoding, with vectorised pre-tokenisation.

Texts are split into letters, digits, other marks, white space and English contractions:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs.  Every character becomes a class (with a look at the next one), every
class a transition function of a small automaton, and the composition of transition functions is
associative.  The functions that can arise are few, so one table holds all their compositions, and
a blocked scan over an array of table numbers gives the automaton's state at every character, for
many texts at once.  The slices between boundaries go to a cached merge of byte pairs.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import table

#: Slices whose ids a task remembers.
CACHED_SLICES = 200_000
#: Characters that are split together.
CHUNK_CHARS = 500_000

WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0                　"
#: Letters and digits of Unicode 16, which Python's tables may lack: first and last code points.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_DIGITS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
              (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
#: Classes of characters.  ENDS finishes a contraction ('s 't 'm 'd), BEGINS is the first letter of
#: a longer one ('re 've 'll); BLANK and SPACE come last before something else, GAP does not.
LETTER, ENDS, BEGINS, DIGIT, QUOTE, MARK, SPACE, BLANK, GAP = range(9)
#: What the text read so far ends in.  FRESH: a finished token; OPEN: a quote that may begin a
#: contraction; HELD: one space, which joins the next token; SHORT: a contraction that lacks a letter.
FRESH, WORD, NUMBER, MARKS, OPEN, HELD, GAPS, SHORT = range(8)


def _step(state: int, char: int) -> tuple[int, bool]:
    """The next state, and whether a token begins at this character."""
    if char in (LETTER, ENDS, BEGINS):
        if state == SHORT or state == OPEN and char == ENDS:
            return FRESH, False
        if state == OPEN and char == BEGINS:
            return SHORT, False
        return WORD, state not in (WORD, HELD)
    if char == DIGIT:
        return NUMBER, state not in (NUMBER, HELD)
    if char in (QUOTE, MARK):
        if state in (MARKS, OPEN, HELD):
            return MARKS, False
        return (OPEN if char == QUOTE else MARKS), True
    if char == GAP:
        return GAPS, state != GAPS
    return (HELD if char == SPACE else FRESH), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, ...]:
    """(functions, composition table, begins by state and class, constant function of each state)."""
    steps = [tuple(_step(s, c)[0] for s in range(8)) for c in range(9)]
    functions = list(dict.fromkeys([*steps, *((s,) * 8 for s in range(8))]))
    for f in functions:  # grows while it is read, until all compositions are in it
        for g in steps:
            if (both := tuple(g[s] for s in f)) not in functions:
                functions.append(both)
    number = {f: i for i, f in enumerate(functions)}
    compose = np.array([[number[tuple(g[s] for s in f)] if tuple(g[s] for s in f) in number else 0
                         for g in functions] for f in functions], np.uint8)
    begins = np.array([[_step(s, c)[1] for c in range(9)] for s in range(8)])
    return np.array(functions, np.uint8), compose, begins, np.array([number[(s,) * 8] for s in range(8)], np.uint8)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, before a look at the next one."""
    kinds = np.full(0x110000, MARK, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            kinds[c] = LETTER if kind == "L" else DIGIT
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_DIGITS, DIGIT)):
        for first, last in ranges:
            kinds[first:last + 1] = kind
    kinds[[ord(c) for c in WHITE_SPACE]] = GAP
    kinds[ord("'")] = QUOTE
    return kinds


def token_starts(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts joined, and the sorted positions in it at which a pre-token begins."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return joined, np.empty(0, np.int64)
    lengths = np.array([len(t) for t in texts if t])
    firsts = np.cumsum(lengths) - lengths
    kinds = _classes()[points]
    following = np.append(points[1:], 0)
    following[firsts[1:] - 1] = 0  # no text sees the next one
    ends_text = np.zeros(n, bool)
    ends_text[firsts[1:] - 1] = ends_text[-1] = True
    last = (kinds == GAP) & ~ends_text & (_classes()[following] != GAP)
    kinds[last] = np.where(points[last] == 32, SPACE, BLANK)
    for letter in "stmd":
        kinds[points == ord(letter)] = ENDS
    for letter, then in ("re", "ve", "ll"):
        kinds[(points == ord(letter)) & (following == ord(then))] = BEGINS

    functions, compose, begins, constant = _automaton()
    steps = kinds.copy()  # a class's own function has the class's number
    steps[firsts] = constant[functions[kinds[firsts], FRESH]]
    # scan: blocks side by side, then the state in which each block begins, then both together
    width = int(np.ceil(np.sqrt(n)))
    blocks = np.zeros(width * (-(-n // width)), np.uint8)
    blocks[:n] = steps
    scan = np.ascontiguousarray(blocks.reshape(-1, width).T)
    for i in range(1, width):
        scan[i] = compose[scan[i - 1], scan[i]]
    state, entry = FRESH, np.empty(scan.shape[1], np.uint8)
    for i, whole in enumerate(scan[-1].tolist()):
        entry[i] = state
        state = functions[whole, state]
    states = functions[scan, entry[None, :]].T.ravel()[:n]
    before = np.append(np.uint8(FRESH), states[:-1])
    before[firsts] = FRESH
    return joined, np.flatnonzero(begins[before, kinds])


class BytePairs(dict):
    """Token ids (as bytes of int32) of pre-tokens, merged by rank and remembered."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int32)
        self.places = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHED_SLICES:
            self.clear()
        self[text] = found = np.array(self.merge(text.encode()), np.int32).tobytes()
        return found

    def merge(self, data: bytes) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until no pair is a token."""
        ranks = self.ranks
        if data in ranks:
            return [ranks[data]]
        n = len(data)
        if n <= 32:  # for a few bytes, a search through all pairs is faster than a heap
            parts, none = [data[i:i + 1] for i in range(n)], len(self.lengths)
            found = [ranks.get(data[i:i + 2], none) for i in range(n - 1)]
            while found and (least := min(found)) < none:
                i = found.index(least)
                parts[i] += parts.pop(i + 1)
                del found[i]
                if i < len(found):
                    found[i] = ranks.get(parts[i] + parts[i + 1], none)
                if i:
                    found[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            return [ranks[part] for part in parts]
        end = list(range(1, n + 1))  # of the part that begins here; 0 once it is merged away
        before = list(range(-1, n - 1))
        pairs = [(ranks[data[i:i + 2]], i, i + 2) for i in range(n - 1) if data[i:i + 2] in ranks]
        heapq.heapify(pairs)
        while pairs:
            _, i, stop = heapq.heappop(pairs)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(data[i:end[stop]])) is not None:
                    heapq.heappush(pairs, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := ranks.get(data[left:stop])) is not None:
                heapq.heappush(pairs, (rank, left, stop))
        return [ranks[data[i:stop]] for i, stop in enumerate(end) if stop]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        joined, starts = token_starts(texts)
        bounds = starts.tolist()
        slices = [joined[a:b] for a, b in zip(bounds, [*bounds[1:], len(joined)], strict=False)]
        firsts = np.searchsorted(starts, np.cumsum([0, *map(len, texts)])).tolist()
        return [np.frombuffer(b"".join(map(self.__getitem__, slices[a:b])), np.int32)
                for a, b in zip(firsts, firsts[1:], strict=False)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of token ids; offsets are the positions in the result at which tokens end."""
        if not len(ids):
            return b""
        shift = np.repeat(self.places[ids] - (offsets - self.lengths[ids]), self.lengths[ids])
        return self.bytes[shift + np.arange(offsets[-1])].tobytes()


@lru_cache(maxsize=4)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a file of ranks, read once per task process."""
    return BytePairs(path)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def _encode(path: str):
    def run(batches):
        pairs = byte_pairs(path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start = 0
            while start < len(texts):
                stop, chars = start, 0
                while stop < len(texts) and (stop == start or chars + len(texts[stop]) <= CHUNK_CHARS):
                    chars += len(texts[stop])
                    stop += 1
                ids = pairs.encode(texts[start:stop])
                offsets = [np.cumsum(pairs.lengths[x], dtype=np.int32) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), _lists(ids), _lists(offsets)], ["id", "ids", "offsets"])
                start = stop
    return run


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (id, ids, offsets).

    ranks: path of a file of base64 tokens and their ranks.  offsets are the UTF-8 positions at
    which the tokens end, so a span of tokens can be traced to its text.  Null and empty texts have
    no tokens.  Ids may be null or repeat; other columns are not read.
    """
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(ranks), f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, offsets array<int>")
            .withColumnRenamed("id", id_col))


def decode_tokens(tokens: DataFrame, ranks: str) -> DataFrame:
    """Add the UTF-8 bytes that `ids` and `offsets` stand for, as `decoded`."""
    def run(batches):
        pairs = byte_pairs(ranks)
        for batch in batches:
            columns = [batch.column(batch.schema.names.index(c)) for c in ("ids", "offsets")]
            ids, offsets = (c.flatten().to_numpy(zero_copy_only=False) for c in columns)
            ends = np.cumsum([0, *columns[0].value_lengths().to_pylist()])
            found = [pairs.decode(ids[a:b], offsets[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, decoded binary")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def round_trip(spark, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and describe both by length and digest."""
    ranks = ranks or default_ranks()
    done = decode_tokens(encode_texts(table(spark, sf_dir, "documents"), ranks), ranks)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
