"""Group the spelling variants of a corpus: each word with the more frequent words one edit away.

The vocabulary is searched through a bit-sliced index.  For each position and letter a bitset says
which words have that letter there.  A word is read letter by letter against all words of the index
at once: one set holds the words that agree so far, three more those that differ by one replaced,
extra or missing letter.  After an extra or missing letter, the bitsets of the position before or
behind are used.

Two words one edit apart agree outside a window of two letters, so words that do so are dealt to the
same task, many such groups to one index.  A window has few possible fillings, so no group is large,
however many words the corpus has.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize

#: Words that an index holds (more if one group has more), and words that a task counts before it passes them on.
INDEX_WORDS, COUNTED_WORDS = 512, 400_000
#: Letters of a window.  Words of over 2 * MOST_WINDOWS letters have wider ones.
WINDOW, MOST_WINDOWS = 2, 500

#: The letters of words as Latin-1 bytes, A-Z in lower case; everything else becomes a space.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters else b if b >= 0xC0 else 0x20 for b in range(256))


def letters_of(text: str) -> bytes:
    """One byte for each character: its letter, or a space for what isn't part of a word."""
    return text.encode("latin-1", "replace").translate(_LETTERS)


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the words of all texts with at least `min_length` letters and `min_count` occurrences.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, of which only A-Z are lower-cased.
    """
    def counts(batches):
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(letters_of(text.as_py() or "").split())
                if len(found) > COUNTED_WORDS:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    def rows(found):
        kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                          ["word", "n"])

    return (docs.select(F.col(text_col)).mapInArrow(counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_pairs(words: list[str], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of words one edit apart, in both directions.

    Words have `longest` letters or one less.  Pairs of two shorter words are left out.
    """
    count = len(words)
    letters = np.zeros((count, longest + 1), np.int64)
    sizes = np.fromiter(map(len, words), np.int64, count)
    letters[np.arange(longest + 1) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    used = np.flatnonzero(alphabet)
    wide = -count % 64  # bitsets are whole 64-bit words

    def bitsets(at: int) -> np.ndarray:
        """Per letter, the set of words that have it at this position."""
        sets = np.zeros((len(alphabet), count + wide), bool)
        if 0 <= at <= longest:
            sets[used, :count] = codes[:, at] == used[:, None]
        return np.packbits(sets, axis=1, bitorder="little").view(np.uint64)

    def members(chosen: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(chosen, (0, wide)), bitorder="little").view(np.uint64)

    full = sizes == longest
    agree = np.tile(members(np.ones(count, bool)), (count, 1))
    replaced, extra, missing = (np.zeros_like(agree) for _ in range(3))
    behind, here, ahead = bitsets(-1), bitsets(0), bitsets(1)
    for at in range(longest):
        reading = np.flatnonzero(full) if at == longest - 1 else slice(None)  # shorter words have ended by then
        letter, before = codes[reading, at], agree[reading]
        same = here[letter]
        replaced[reading] = replaced[reading] & same | before & ~same
        extra[reading] = extra[reading] & behind[letter] | before
        missing[reading] = (missing[reading] | before) & ahead[letter]
        agree[reading] = before & same
        behind, here, ahead = here, ahead, bitsets(at + 2)
    near = np.where(full[:, None], replaced & members(full) | extra & members(~full), (missing | agree) & members(full))
    return np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little", count=count))


def _search(batches) -> Iterator[pa.RecordBatch]:
    """Pairs of near words from rows (longest, group, word, n) whose groups follow one another."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and (row[0] != held[-1][0] or len(held) >= INDEX_WORDS and row[1] != held[-1][1]):
                yield _near_rows(held)
                held = []
            held.append(row)
    if held:
        yield _near_rows(held)


def _near_rows(held: list[tuple]) -> pa.RecordBatch:
    counts = {word: n for _, _, word, n in held}
    words = list(counts)
    left, right = near_pairs(words, held[0][0])
    near = [words[j] for j in right.tolist()]
    return pa.RecordBatch.from_arrays([pa.array([words[i] for i in left.tolist()], pa.string()), pa.array(near, pa.string()),
                                       pa.array([counts[w] for w in near], pa.int64())], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words (word, n) one inserted, deleted or replaced letter apart.

    Each word goes to one group for each window that may hold the difference, both for partners of
    at most its own length and for those one letter longer.
    """
    size = F.length("word")
    rows = (words.where(size > 0).withColumn("longest", F.explode(F.array(size, size + 1)))
            .withColumn("width", F.greatest(F.lit(WINDOW), F.ceil(F.col("longest") / MOST_WINDOWS).cast("int")))
            .withColumn("start", F.explode(F.expr("sequence(0, longest - 1, width)")))
            .withColumn("group", F.xxhash64("longest", "start", F.expr("left(word, start)"),
                                            F.expr("right(word, greatest(0, longest - start - width))"))))
    alone = rows.select("longest", "group", "word", "n")
    return (alone.repartition("longest", "group").sortWithinPartitions("longest", "group")
            .mapInArrow(_search, "word string, near string, near_n long").distinct())


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that is reached from each word by its form, and that one's, and so on.

    forms: (word, form) without nulls or cycles.  Each round doubles the steps that a row looks
    ahead, so the rounds grow with the logarithm of the longest chain.
    """
    found = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("later"))
        further = materialize(found.join(ahead, "root", "left").select("word", F.coalesce("later", "root").alias("root"), "later"))
        if further.where("later is not null").isEmpty():
            return found
        found = further.drop("later")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """Group the words of all texts by spelling: (word, form, root, n, n_near, form_n).

    n is how often a word occurs, n_near how many others are one edit away.  The form of a word is
    the most frequent of those (of equals the first in code-point order), if it occurs at least
    `times` (2 or more) as often as the word; root is where the chain of forms ends.  form and
    form_n are null without one, and root is then the word itself.

    Null, empty and very long texts are read whole; repeated rows count each time.  Other columns
    are not read, and a table without words gives an empty result.
    """
    words = materialize(count_words(docs, text_col, min_length, min_count))
    near = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")))
    best_n = -F.col("best.minus")
    chosen = best_n >= times * F.col("n")
    variants = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, best_n).alias("form_n")))
    roots = follow_forms(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
