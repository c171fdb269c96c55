"""Store documents as token ids in ORC files that can be read stripe by stripe.

The files hold the documents in ascending order of id, one row per document.  ORC stores the ids
with integer run-length encoding and keeps, for every stripe and row group, the range of document
ids and a Bloom filter on them.  A read of a few documents skips all other stripes, and a full read
splits files between stripes.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import table
from salesmart.operators.materialize import materialize, scratch_root
from salesmart.operators.numbering import cumulative_sum

#: Words whose ids a task remembers, and as many parts of words.
CACHED_WORDS = 1_000_000
ORC = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.stripe.size": str(64 << 20),
       "orc.row.index.stride": "1000", "compression": "zstd"}
#: ASCII marks that never join the letters before them; the apostrophe can.
_MARKS = "".join(c for c in string.punctuation if c != "'")
#: Latin text, whose lower case is its normal form, and two marks side by side, which may be one token.
_PLAIN = re.compile("[\t-\r\x20-\x7eÀ-ÖØ-öø-įı-ſ]*")
_ADJACENT = re.compile(f"[{re.escape(string.punctuation)}]{{2}}").search
#: Characters that str.split takes for white space, but tokenizers do not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
#: Words of Latin letters, which normalisation leaves as they are but for their case.  The dotted
#: capital I is not among them: its lower case has a combining mark.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
#: Byte-level vocabularies write each byte as a visible character: Latin-1 where it has one, else
#: the next free one from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_VISIBLE = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops white space and works word by word.

    Each distinct word goes through the tokenizers library once while it is remembered.  ASCII
    marks at a word's end are tokens of their own in such a vocabulary, so a Latin word and its
    marks are encoded apart.  The word goes to the vocabulary's merges in lower case at once; all
    other text passes the library's normaliser and splitter first.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.merges = self.library.model
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.mark = "|"
        self.mark_id, = self._ids(self.mark)

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _merged(self, word: str) -> bytes:
        """The ids of a lower-case Latin word."""
        tokens = self.merges.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_VISIBLE))
        return array("i", [t.id for t in tokens]).tobytes()

    def _learn(self, words: set[str]) -> None:
        split = {}
        for word in words:
            if _LATIN.fullmatch(word):
                self.words[word] = self._merged(word.lower())
                continue
            stem = word.rstrip(_MARKS)
            split[word] = (stem.lower(), word[len(stem):]) if _LATIN.fullmatch(stem) else (word, "")
        new = {p for pair in split.values() for p in pair}.difference(self.parts)
        latin = {p for p in new if _LATIN.fullmatch(p)}
        for part in latin:
            self.parts[part] = self._merged(part)
        new -= latin
        plain = [p for p in new if self.mark not in p]
        for first in range(0, len(plain), 1000):  # one call for many words, with a mark between them
            some = plain[first:first + 1000]
            ids = self._ids(f" {self.mark} ".join(some))
            start = 0
            for part in some[:-1]:
                end = ids.index(self.mark_id, start)
                self.parts[part] = array("i", ids[start:end]).tobytes()
                start = end + 1
            self.parts[some[-1]] = array("i", ids[start:]).tobytes()
        for part in new.difference(plain):
            self.parts[part] = array("i", self._ids(part)).tobytes()
        for word, (stem, marks) in split.items():
            self.words[word] = self.parts[stem] + self.parts[marks] if marks else self.parts[stem]

    @staticmethod
    def _split(text: str) -> list[str] | None:
        """The words of a text, or None if white space doesn't tell them apart.

        Marks that stand alone are tokens of their own, so plain text has them as words apart, in
        lower case.  That leaves few different words.
        """
        if _PLAIN.fullmatch(text) and not _ADJACENT(text):
            text = text.lower()
            for mark in _MARKS:
                if mark in text:
                    text = text.replace(mark, f" {mark} ")
            return text.split()
        return None if _NOT_SPACE.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self._split(t) for t in texts]
        found = [None if words is None else list(map(self.words.get, words)) for words in split]
        new = {w for words, ids in zip(split, found, strict=True) if words and None in ids
               for w, x in zip(words, ids, strict=True) if x is None}
        if new:
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words.clear()
            if len(self.parts) > CACHED_WORDS:
                self.parts.clear()
            self._learn(new)
            found = [[self.words[w] if x is None else x for w, x in zip(words, ids, strict=True)] if words and None in ids else ids
                     for words, ids in zip(split, found, strict=True)]
        return [np.array(self._ids(text), np.int32) if ids is None else np.frombuffer(b"".join(ids), np.int32)
                for text, ids in zip(texts, found, strict=True)]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _encode(path: str, end_id: int):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        if path not in _TOKENIZERS:
            _TOKENIZERS[path] = WordTokenizer(path)
        encode = _TOKENIZERS[path].encode
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first in range(0, len(texts), 1000):
                ids = [np.append(x, np.int32(end_id)) for x in encode([t or "" for t in texts[first:first + 1000]])]
                offsets = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, 1000), lists], ["doc_id", "ids"])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, add `end_id`, write the ids to ORC files in `folder` (new) and open them.

    tokenizer: path of a tokenizers file that drops white space.  Returns (doc_id, ids).  File by
    file and row by row, ids ascend; rows with a null id come first, repeated ids one after the
    other.  Null, empty and blank texts have the end id only.  An empty table gives empty files.
    """
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(tokenizer, end_id), "doc_id long, ids array<int>")
     .write.mode("errorifexists").options(**ORC).orc(folder))
    return docs.sparkSession.read.schema("doc_id long, ids array<int>").orc(folder)


def _checksums(batches):
    for batch in batches:
        ids = batch.column(1)
        values, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths().to_numpy())
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), ids.value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())],
                                         ["doc_id", "n_tokens", "ids_crc32"])


def token_index(spark, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store all documents as token ids, and list from the files where each document starts."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{scratch_root(spark)}/tokens/{uuid.uuid4().hex}"
    stored = write_token_files(table(spark, sf_dir, "documents"), folder, tokenizer, end_id=2)
    sizes = materialize(stored.mapInArrow(_checksums, "doc_id long, n_tokens long, ids_crc32 long"))
    return (cumulative_sum(sizes, ["doc_id"], "n_tokens", "start", inclusive=False)
            .select("doc_id", F.col("start").cast("long").alias("start"), "n_tokens", "ids_crc32"))
