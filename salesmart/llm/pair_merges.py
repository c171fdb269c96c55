"""Encode texts by a word-level BPE vocabulary, and decode the ids, with a segment tree over pair ranks.

A word begins as one symbol per byte.  Each leaf of its segment tree holds the rank of a pair of
neighbouring symbols, so the root names the leftmost pair of the lowest rank.  Merging that pair
changes three leaves, and each change climbs to the root in logarithmic time; a root without a rank
ends the word.  The trees of all new words of a batch are one array and take their steps together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import table

#: Pieces of text whose ids a task remembers, and the longest that is remembered.
CACHED_PIECES, CACHED_LENGTH = 400_000, 256
#: Characters of texts that are encoded together, and tree nodes that are built together.
CHUNK_CHARS, TREE_NODES = 1_000_000, 1 << 18

#: Byte-level vocabularies write each byte as a visible character: Latin-1 where it has one, else
#: the next free one from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_VISIBLE = [chr(0x100 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256)]
_BYTES = {ord(c): b for b, c in enumerate(_VISIBLE)}

#: Text whose normal form is its lower case, and in which only the ranges below are letters.
_PLAIN = re.compile("[\t-\r\x20-\x7eÀ-įı-ſ]*")
_PIECES = re.compile("[a-zß-öø-ſ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\\sa-zß-öø-ſ0-9]+").findall
_CONTROL = re.compile("[\0-\x08\x0e-\x1f\x7f]").search
#: White space of Unicode; str.split also takes U+001C to U+001F for it.
_WORDS = re.compile("[^\t-\r\x20\x85\xa0  -     　]+").findall
_NONE = np.iinfo(np.int64).max


class PairMerges:
    """Ids of words by the merges of a vocabulary: a tokenizers file of byte-level BPE with word ends.

    Plain Latin text is lower-cased and split here.  Words with any other character pass the
    normaliser and splitter that the file describes, one by one; all merges are done here.
    special: strings of special tokens in a text become those tokens, else they are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        self.library = Tokenizer.from_file(path)
        model, added = told["model"], told["added_tokens"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: np.array([t["id"]], np.int32).tobytes() for t in added} if special else {}
        self.between = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: token for token, i in vocabulary.items()} | {t["id"]: t["content"] for t in added}
        self.tokens = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.single = np.array([vocabulary[c] for c in _VISIBLE], np.int64)
        self.last = np.array([vocabulary[c + end] for c in _VISIBLE], np.int64)
        ranks = {}
        for rank, (a, b) in enumerate(model["merges"]):
            ranks[vocabulary[a] << 32 | vocabulary[b]] = rank
        merged = [vocabulary[a + b] for a, b in model["merges"]]
        self.made = np.array(merged, np.int64)
        self.pairs = np.array(sorted(ranks), np.int64)
        self.ranks = np.array([ranks[p] for p in self.pairs.tolist()], np.int64)
        self.known = dict(self.special)

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair as one number; without a merge, larger than any such number."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at] << 32 | place, _NONE)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word (at least one byte each)."""
        found: list = [None] * len(words)
        widths = [max(1, (len(w) - 1).bit_length()) for w in words]
        for width in set(widths):
            alike = [i for i, w in enumerate(widths) if w == width]
            step = max(1, TREE_NODES >> width)
            for first in range(0, len(alike), step):
                some = alike[first:first + step]
                for i, ids in zip(some, self._merge_alike([words[i] for i in some], 1 << width), strict=True):
                    found[i] = ids
        return found

    def _merge_alike(self, words: list[bytes], width: int) -> list[np.ndarray]:
        """Merge words of at most `width` bytes, a power of two, with one tree of `width` leaves each."""
        count = len(words)
        lengths = np.fromiter(map(len, words), np.int64, count)
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(count, width)
        place = np.arange(width)
        ids = np.where(place < lengths[:, None], self.single[text], -1)
        ids[np.arange(count), lengths - 1] = self.last[text[np.arange(count), lengths - 1]]
        after = np.tile(place + 1, (count, 1))  # the next symbol of each; `width` and beyond: none
        after[np.arange(count), lengths - 1] = width
        before = np.tile(place - 1, (count, 1))
        tree = np.full((count, 2 * width), _NONE)
        pairs = place[:-1] < lengths[:, None] - 1
        tree[:, width:-1] = np.where(pairs, self._leaves(ids[:, :-1], ids[:, 1:], place[:-1]), _NONE)
        level = width
        while level > 1:
            np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
            level //= 2

        open_ = np.flatnonzero(tree[:, 1] != _NONE)
        while len(open_):
            best = tree[open_, 1]
            left = best & 0xFFFFFFFF
            gone = after[open_, left]
            right, prior = after[open_, gone], before[open_, left]
            ids[open_, left] = self.made[best >> 32]
            ids[open_, gone] = -1
            after[open_, left] = right
            ends, begins = right >= width, prior < 0
            before[open_[~ends], right[~ends]] = left[~ends]
            # the pair that begins with the new symbol, the one that ends with it, and the merged one's second place
            tree[open_, width + gone] = _NONE
            own = self._leaves(ids[open_, left], ids[open_, np.where(ends, 0, right)], left)
            tree[open_, width + left] = np.where(ends, _NONE, own)
            rows = open_[~begins]
            tree[rows, width + prior[~begins]] = self._leaves(ids[rows, prior[~begins]], ids[rows, left[~begins]], prior[~begins])
            nodes = np.stack([left, gone, np.where(begins, left, prior)]) + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[open_, nodes] = np.minimum(tree[open_, 2 * nodes], tree[open_, 2 * nodes + 1])
            open_ = open_[tree[open_, 1] != _NONE]
        kept = ids >= 0
        return np.split(ids[kept].astype(np.int32), np.cumsum(kept.sum(axis=1))[:-1])

    def _pieces(self, text: str) -> list[str]:
        """The words, digits and marks of a text, each to be merged on its own."""
        if text.isascii() and not _CONTROL(text) or _PLAIN.fullmatch(text):
            return _PIECES(text.lower())
        pieces = []
        for word in _WORDS(text):
            if _PLAIN.fullmatch(word):
                pieces += _PIECES(word.lower())
            else:
                normal = self.library.normalizer.normalize_str(word)
                pieces += [bytes(map(_BYTES.__getitem__, map(ord, piece))).decode("utf-8", "surrogateescape")
                           for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return pieces

    def _learn(self, pieces: set[str]) -> list[str]:
        """Remember the ids of new pieces; returns those that are too long to keep."""
        if len(self.known) + len(pieces) > CACHED_PIECES:
            self.known = dict(self.special)
        new = list(pieces.difference(self.known))
        for piece, ids in zip(new, self.merge([p.encode("utf-8", "surrogateescape") for p in new]), strict=True):
            self.known[piece] = ids.tobytes()
        return [p for p in new if len(p) > CACHED_LENGTH]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = []
        for text in texts:
            if self.between and "<" in text:  # no ordinary piece looks like a special token
                parts = self.between.split(text)
                split.append(list(chain.from_iterable([p] if i % 2 else self._pieces(p) for i, p in enumerate(parts))))
            else:
                split.append(self._pieces(text))
        found = [list(map(self.known.get, pieces)) for pieces in split]
        if any(None in ids for ids in found):
            long = self._learn({p for pieces, ids in zip(split, found, strict=True) if None in ids
                                for p, x in zip(pieces, ids, strict=True) if x is None})
            found = [[self.known.get(p) if x is None else x for p, x in zip(pieces, ids, strict=True)] if None in ids else ids
                     for pieces, ids in zip(split, found, strict=True)]
            for piece in long:
                del self.known[piece]
        return [np.frombuffer(b"".join(ids), np.int32) for ids in found]

    def decode(self, ids: np.ndarray) -> bytes:
        """The vocabulary's strings of the ids with a space between them, as a file without a decoder asks for."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def pair_merges(path: str, special: bool = True) -> PairMerges:
    """The vocabulary of a tokenizers file, read once per task process."""
    return PairMerges(path, special)


def _encode(path: str, special: bool):
    def run(batches):
        merges = pair_merges(path, special)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start = 0
            while start < len(texts):
                stop, chars = start, 0
                while stop < len(texts) and (stop == start or chars + len(texts[stop]) <= CHUNK_CHARS):
                    chars += len(texts[stop])
                    stop += 1
                found = merges.encode(texts[start:stop])
                ends = np.cumsum([0, *map(len, found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), ids], ["id", "ids"])
                start = stop
    return run


def encode_words(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 special: bool = True) -> DataFrame:
    """Token ids of every whole text: (id, ids).

    tokenizer: path of a tokenizers file, a byte-level BPE with word ends that drops white space and
    lower-cases.  Null, empty and blank texts have no tokens.  Very long texts are encoded whole, and
    so are very long words.  Ids may be null or repeat, and an empty table gives an empty result;
    other columns are not read, whatever their names.
    """
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(tokenizer, special), f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")
            .withColumnRenamed("id", id_col))


def _decode(path: str):
    def run(batches):
        merges = pair_merges(path)
        for batch in batches:
            ids = batch.column(batch.schema.names.index("ids"))
            flat, ends = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *ids.value_lengths().to_pylist()])
            decoded = [merges.decode(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])
    return run


def decode_words(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add the text that `ids` stand for, in UTF-8, as `decoded`; without ids it is empty."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(_decode(tokenizer), f"{fields}, decoded binary")


def _digests(batches):
    for batch in batches:
        ids, decoded = batch.column(1), batch.column(2)
        flat, ends = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), ids.value_lengths().cast(pa.int64()),
             pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends, ends[1:], strict=False)], pa.string()),
             pa.array([hashlib.sha256(d.as_buffer()).hexdigest() for d in decoded], pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def word_round_trip(spark, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document by its words, decode the ids again, and describe both by length and digest.

    The three steps follow one another in the same Python process, which holds the vocabulary once.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, decode = _encode(tokenizer, True), _decode(tokenizer)
    return (table(spark, sf_dir, "documents").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(lambda batches: _digests(decode(encode(batches))),
                        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
