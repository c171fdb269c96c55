"""Operators on words: merges of a word vocabulary, ranked search and spelling variants."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import lexical, pair_merges, spelling

# made up for the test: nulls, empty and blank texts, repeated rows, odd characters, a very long text and word
TEXTS = [None, "", " \n\t ", "It's they'll DON'T <|endoftext|> 12½ x́ 漢字 İstanbul ΑΣ a\x1cb", "the river and the rivver",
         "the river and the rivver", "rivers RIVER river rivet Élan élan élans " * 3, "seven wizards brew strong tea " * 4000,
         "a" * 30_000, "wizard wizards", "Ünder under undér under wizardz wizardz wizardz"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a repeated row, a null id and extra columns whose names clash with results."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "x", 1, "y"), (None, "river tea", "x", 1, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n int, word string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    pytest.importorskip("tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_merges_match_the_public_library_and_decode_as_it_does(docs, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    got = pair_merges.decode_words(pair_merges.encode_words(docs, tokenizer), tokenizer).collect()
    assert len(got) == len(TEXTS) + 2
    for row in got:
        if row.doc_id is not None:
            ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
            assert row.ids == ids
            assert row.decoded.decode() == library.decode(ids, skip_special_tokens=False)
    assert pair_merges.encode_words(docs.limit(0), tokenizer).count() == 0


def test_every_character_gets_the_ids_of_the_library(tokenizer):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(tokenizer), pair_merges.PairMerges(tokenizer)
    texts = [f"a{chr(c)}B 's{chr(c)} {chr(c)}{chr(c)}" for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    assert [e.ids for e in library.encode_batch(texts, add_special_tokens=False)] == [x.tolist() for x in own.encode(texts)]


def test_special_tokens_can_be_ordinary_text(tokenizer):
    text = ["say <|endoftext|> twice"]
    special, plain = (pair_merges.PairMerges(tokenizer, special=s).encode(text)[0] for s in (True, False))
    assert len(plain) > len(special) == 3


def test_word_round_trip_digests(spark, tokenizer, tmp_path):
    spark.createDataFrame([(1, "Seven wizards"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pair_merges.word_round_trip(spark, str(tmp_path), tokenizer).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[2])[1:] == (0, empty, empty)
    ids = pair_merges.PairMerges(tokenizer).encode(["Seven wizards"])[0]
    assert rows[1].n_tokens == len(ids) and rows[1].ids_sha256 == hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"seven</w> wizards</w>").hexdigest()


def _ranked(documents, items, k):
    """Brute force: every document scored against every passage."""
    def terms(text):
        return Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))

    counted = [(i, terms(t)) for i, t in documents]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding, found = Counter(t for _, c in counted for t in c), []
    for item, text in items:
        scores = []
        for i, own in counted:
            m = 75 + 25 * own.total() * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t, times in terms(text).items() if own[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("blocks", [1, 3])
def test_search_matches_brute_force(spark, docs, monkeypatch, blocks):
    passages = [(0, "the river and"), (1, "Strong TEA tea"), (2, None), (3, "nothing like that"), (4, "wizards élan 漢字 river")]
    items = spark.createDataFrame(passages, "item_id long, text string")
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", -(-len(passages) // blocks))
    got = lexical.search_passages(docs, items, k=3)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, got.collect())) == _ranked(rows, passages, 3)


def test_skipped_buckets_hold_none_of_the_best():
    """Many small buckets, of which most can be skipped, against scoring everything."""
    rng = np.random.default_rng(5)
    size, docs = 300, 4000
    weights = rng.integers(1, 9000, size)
    items = [rng.choice(size, 6, replace=False).tolist() for _ in range(20)]
    rows = [np.sort(rng.choice(size, rng.integers(1, 12), replace=False)) for _ in range(docs)]
    counts, ends = [rng.integers(1, 5, len(r)) for r in rows], np.cumsum([0, *map(len, rows)])
    state = lexical.Passages(items, weights, docs, 20 * docs, 10)
    sizes = rng.integers(12, 60, docs)
    state.search(np.arange(docs), sizes, ends, np.concatenate(rows), np.concatenate(counts))
    for item, best in zip(items, state.best, strict=True):
        scores = []
        for i, (terms, tf) in enumerate(zip(rows, counts, strict=True)):
            m = 75 + 25 * int(sizes[i]) * docs // (20 * docs)
            scores.append((-sum(int(weights[t]) * (10**9 * int(c) // (1000 * int(c) + 12 * m)) for t, c in zip(terms, tf) if t in item), i))
        assert best == [s for s in sorted(scores)[:10] if s[0]]


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical.search_passages(docs.limit(0), items).count() == 0
    assert lexical.search_passages(docs, items.limit(0)).count() == 0


def _variants(texts, times=2):
    """Brute force: all words one edit apart."""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        return a != b and (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
                           or len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b))))

    found = {}
    for w, n in words.items():
        others = [x for x in words if near(w, x)]
        form = min(others, key=lambda x: (-words[x], x), default=None)
        form = form if form and words[form] >= times * n else None
        found[w] = [form, None, n, len(others), words.get(form)]
    for w in found:
        root = w
        while found[root][0]:
            root = found[root][0]
        found[w][1] = root
    return {w: tuple(v) for w, v in found.items()}


def test_spelling_variants_match_brute_force(spark, docs):
    got = spelling.spelling_variants(docs).collect()
    want = _variants([r.text for r in docs.collect()])
    assert {r.word: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert want["wizardz"][0] == "wizards"
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_chains_of_forms_and_crowded_neighbourhoods(spark):
    """A chain in which each form is twice as frequent, and many words that share all but two letters."""
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb", "abbbbbb"]
    texts = [" ".join([w] * 3 * 2**i) for i, w in enumerate(chain)]
    texts += [" ".join(f"cros{x}{y}ing" for x in "abcdefghijklmnopqrstuvwxyzàáâ" for y in "abcdefghijklmnopqrstuvwxyz")] * 3
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == _variants(texts)
    assert got["aaaaaaa"][1] == "abbbbbb"


def test_words_of_any_length_find_their_neighbours():
    words = ["x" * 200, "x" * 201, "x" * 100 + "y" + "x" * 100, "y" + "x" * 200, "x" * 199 + "yy"]
    found = {(words[i], words[j]) for i, j in zip(*map(np.ndarray.tolist, spelling.near_pairs(words, 201)))}
    assert (words[0], words[1]) in found and (words[0], words[2]) in found and (words[2], words[1]) in found
    assert (words[4], words[0]) not in found and (words[4], words[1]) not in found
