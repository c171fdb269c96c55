"""Tiny and empty tables, clashing columns, long values, and work that must be spread over tasks."""

from __future__ import annotations

import os
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import bpe, jaccard, mixing, quality, surrogates, token_files, urls, vector_dedup, warc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_unrelated_documents_share_few_keys():
    """Sets of mostly widespread n-grams must not meet by what they lack."""
    rng = np.random.default_rng(3)
    widespread = np.sort(rng.integers(0, 1 << 63, 4000).astype(np.uint64) * np.uint64(2))
    sets = [np.unique(np.concatenate([rng.choice(widespread, 60, replace=False), rng.integers(0, 1 << 63, 4).astype(np.uint64)]))
            for _ in range(600)]
    keys = [jaccard.segment_keys(s, Fraction("0.8"), widespread) for s in sets]
    _, counts = np.unique(np.concatenate(keys), return_counts=True)
    assert counts.max() <= 12
    for s in sets[:100]:  # while a near copy still shares one
        near = np.sort(np.concatenate([s[7:], rng.integers(0, 1 << 63, 6).astype(np.uint64)]))
        assert len(np.intersect1d(jaccard.segment_keys(s, Fraction("0.8"), widespread),
                                  jaccard.segment_keys(near, Fraction("0.8"), widespread)))


@pytest.mark.parametrize("sizes", [{"a": 3, "b": 30, None: 3}, {"a": 20, "b": 9000, "c": 700}])
def test_small_sources_get_their_share_of_the_mix(spark, sizes):
    rows = [(i, "w " * 3 if n % 3 == 0 else "w", s) for s, n in sizes.items() for i in range(n // 3 if n % 3 == 0 else n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("doc_id", F.monotonically_increasing_id())
    got = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert own[0].target > 0 and sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.1, abs=1)
    assert all(0 <= r.taken <= 3 * r.size for r in got)


def test_long_names_and_quoted_sentences_are_replaced_whole(spark):
    # names and secrets are made up for the test
    long = "Wolfeschlegelsteinhausenbergerdorffwelchevoralternwaren"
    docs = spark.createDataFrame([(0, f"Dear Mr {long}, hello"), (1, 'password = "one two three four" and "other text"'),
                                  (2, "secret: 'it is a long sentence'")], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"Dear Mr [A-Z][a-z]+nsen, hello", got[0]) and long[31:] not in got[0]
    assert re.fullmatch(r'password = "[a-z ]{18}" and "other text"', got[1]) and "one two" not in got[1]
    assert "sentence" not in got[2]


def test_keys_are_secret_unless_one_is_set(spark):
    assert surrogates.secret_key(spark) != surrogates.secret_key(spark)
    spark.conf.set("spark.salesmart.surrogateKey", "mine")
    try:
        assert surrogates.secret_key(spark) == "mine"
    finally:
        spark.conf.unset("spark.salesmart.surrogateKey")


def test_every_code_point_gets_the_ids_of_the_public_library():
    tiktoken = pytest.importorskip("tiktoken")
    pairs = bpe.byte_pairs(bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    texts = [f"a{chr(c)}'s {chr(c)} 1{chr(c)}'" for c in range(0x323B0) if not 0xD800 <= c < 0xE000]
    assert [x.tolist() for x in pairs.encode(texts)] == library.encode_ordinary_batch(texts)


def test_archives_are_read_by_as_many_tasks_as_their_bytes_ask_for(spark, tmp_path):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                    F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.sha2(F.concat("id", i), 256))).alias("html"))
    index = warc.write_archives(pages, str(tmp_path / "warc"))
    total = index.agg(F.sum("length")).first()[0]
    got = warc.read_records(index, str(tmp_path / "warc"), task_bytes=total // 5)
    assert got.select(F.spark_partition_id()).distinct().count() >= 4 and got.count() == 400


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, text string, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_copies(vectors).count() == 0
    index = warc.write_archives(pages, str(tmp_path / "warc"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (warc.read_records(index, str(tmp_path / "warc")), quality.score_quality(docs, labels),
                   urls.filter_urls(pages.select("page_id", "url"), spark.createDataFrame([], "id long, good int")),
                   mixing.mix_sources(docs, mixing.cycled_weights(docs)), bpe.encode_texts(docs, bpe.default_ranks()),
                   token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer, end_id=2),
                   surrogates.replace_personal_data(docs, "key"), jaccard.jaccard_groups(docs)):
        assert result.count() == 0


def test_columns_named_like_results_do_no_harm(spark):
    rows = [(i, f"some words {i} of text " * 5, "a", "x", "y", "z") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score string, taken string, _sum string")
    labelled = docs.select("doc_id", "text", (F.col("doc_id") % 2).cast("int").alias("label"))
    assert {type(r.score) for r in quality.score_quality(docs, labelled).collect()} == {float}
    assert {type(r.taken) for r in mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()} == {int}


@pytest.mark.parametrize("split", [None, 37])
def test_sketches_keep_similar_sets_together_and_part_others(split):
    rng = np.random.default_rng(5)
    sets = []
    for size in rng.integers(30, 3000, 40):
        members = rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2)
        sets += [np.sort(members), np.sort(members[size // 12:]), np.sort(members[:size - size // 9])]
    sets = [sets[i] for i in rng.permutation(len(sets))]
    sizes = np.array([len(s) for s in sets])

    def groups(links):
        group = list(range(len(sets)))
        for i, j in links:
            group = [group[i] if g == group[j] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == each) for each in group}

    similar = [(i, j) for i in range(len(sets)) for j in range(i) if (split is None or j < split <= i)
               and 5 * len(np.intersect1d(sets[i], sets[j])) >= 4 * len(np.union1d(sets[i], sets[j]))]
    ratio = Fraction("0.8")
    assert groups(jaccard.similar_links(sets, ratio, split)) == groups(similar)
    possible = jaccard.possible_links([np.frombuffer(jaccard.sketch(s), np.uint8) for s in sets], sizes, ratio, split)
    assert groups(possible) == groups(similar)


def test_groups_of_many_tiles_lose_no_link(spark, monkeypatch):
    """One group of near copies whose sizes grow step by step, compared in tiles of three documents."""
    monkeypatch.setattr(jaccard, "TILE_DOCS", 3)
    monkeypatch.setattr(jaccard, "SKETCH_DOCS", 4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:20 + i * (20 + i) // 14]) for i in range(60)] + [" ".join(words[200:260 + i]) for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(t.split()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if len(sets[a] & sets[b]) * 10 >= 8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r.component_id for r in jaccard.jaccard_groups(docs, n=1, similarity=0.8).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) > 1


def test_sets_that_only_share_a_key_with_others_form_no_group(spark):
    """Unrelated sets chained by common keys stay apart; two near copies meet although the smallest of their bucket is unlike both."""
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.integers(0, 1 << 63, 400).astype(np.uint64) * np.uint64(2)) for _ in range(9)]
    sets.append(sets[8][:380])
    rows = [(i, len(s), bytearray(jaccard.sketch(s))) for i, s in enumerate(sets)]
    described = spark.createDataFrame(rows, "node long, size long, sketch binary")
    buckets = spark.createDataFrame([(i, i + 1, i) for i in range(8)] + [(20, 8, 0), (20, 9, 0)], "bucket long, node long, least long")
    got = jaccard._candidates(buckets, described, Fraction("0.8")).collect()
    assert {(r.node, r.component) for r in got} == {(8, 8), (9, 8)}
