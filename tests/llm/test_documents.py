"""Operators on documents and pages, against brute force, public tokenizers and exact round trips."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from salesmart.llm import bpe, jaccard, mixing, quality, surrogates, token_files, urls, warc

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew strong tea near old river".split()
LONG = " ".join(WORDS * 3000)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# made up for the test: nulls, empty and blank texts, repeated rows, odd characters, a very long text
TEXTS = [None, "", " \n\t ", "one", "It's  they'll 's ''re x́ 漢字 12½ \x1c!", "It's  they'll 's ''re x́ 漢字 12½ \x1c!", LONG,
         " ".join(WORDS), " ".join(WORDS[:-1]) + " lake", " ".join(reversed(WORDS))]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a repeated row, a null id and extra columns whose names clash with results."""
    rows = [(i, t, "ab"[i % 2] if i % 3 else None, i, "x") for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], None, 9, "x"), (None, "lost", "a", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, score string").repartition(3)


def _sets(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "similarity"), [(3, 0.9), (1, 0.8)])
def test_jaccard_groups_match_brute_force(docs, n, similarity):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                x, y = _sets(a.text, n), _sets(b.text, n)
                if x and y and len(x & y) >= similarity * len(x | y):
                    group[a.doc_id] = group[b.doc_id] = min(group[a.doc_id], group[b.doc_id])
    got = jaccard.jaccard_groups(docs, n, similarity).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {r.doc_id: (len(_sets(r.text, n)), group[r.doc_id]) for r in rows}
    assert len(got) == len(rows)


def test_one_document_of_each_group_stays(docs):
    kept = jaccard.one_of_each_group(docs, n=1)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 1, 2, 3, 4, 6] and ids.count(None) == 1
    assert jaccard.one_of_each_group(docs.limit(0)).count() == 0


def test_byte_pairs_match_the_public_library_and_decode_to_the_text(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = bpe.default_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.byte_pairs(path).ranks, special_tokens={})
    tokens = bpe.encode_texts(docs, path)
    got = {r.doc_id: r for r in bpe.decode_tokens(tokens, path).collect()}
    for r in docs.collect():
        assert list(got[r.doc_id].ids) == library.encode_ordinary(r.text or "")
        assert bytes(got[r.doc_id].decoded).decode() == (r.text or "")


def test_token_files_hold_the_public_tokenizer_s_ids_in_order(docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = token_files.WordTokenizer(path).library
    stored = token_files.write_token_files(docs, str(tmp_path / "tokens"), path, end_id=2).collect()
    want = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    assert len(stored) == docs.count() and all(list(r.ids) == want[r.doc_id] for r in stored)


def test_words_encoded_apart_get_the_public_tokenizer_s_ids():
    words = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # made up for the test: every Latin letter beyond ASCII, with marks, a contraction and an accent to join
    texts = [f"{chr(c)}A{chr(c)}{end} Été" for c in range(0xA0, 0x250) for end in ("", "!?", "'s", "\u0301", "|")]
    want = [e.ids for e in words.library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in words.encode(texts)] == want


def test_archives_give_back_every_payload(spark, tmp_path):
    big = "é" * 80
    pages = [(1, "http://a.example/", big), (2, None, big), (3, "http://b.example/x\n", None), (4, "", "small"), (5, "u", "small"),
             (None, "n", big), (1, "http://a.example/", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(df, str(tmp_path / "warc"))
    got = warc.read_records(index, str(tmp_path / "warc")).collect()
    assert len(got) == len(pages)
    for r in got:
        html = next(h or "" for i, _, h in pages if i == r.page_id).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha256(html).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id in (2, None) else ("response", None))
        assert r.refers_to or bytes(r.payload) == html
    some = warc.read_records(index.where("page_id = 4"), str(tmp_path / "warc")).collect()
    assert [bytes(r.payload) for r in some] == [b"small"]


def test_url_rules_and_reputation(spark):
    made = [(i, f"http://{'good' if i % 2 else 'bad'}{i % 4}.site{i % 2}.info/p?q") for i in range(400)]
    odd = [(1000, None), (1001, "no host"), (1002, "ftp://A.Example.NET/en/x#y"), (1003, "x://b.example.net/de/"), (1004, "http://x.org/fr"),
           (1005, "http://new.site0.info")]
    pages = spark.createDataFrame(made + odd, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "id long, good int")
    got = {r.page_id: r for r in urls.filter_urls(pages, labels).collect()}
    assert all(got[i].verdict == ("allow" if i % 2 else "block") for i in range(400))
    assert got[1005].verdict == "block", "a host without labels follows its domain"
    assert [(got[i].host, got[i].path, got[i].rule) for i in (1000, 1001, 1002, 1003, 1004)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"), ("b.example.net", "/de/", "net/"), ("x.org", "/fr", None)]
    assert got[1002].verdict == "allow" and got[1003].verdict == "block"


def test_a_host_is_judged_by_the_documents_its_pages_show(spark, tmp_path):
    # page i shows document 1000 + i; the labels of documents 0 to 199 say the opposite and belong to no page
    ends = ["", ".html", "/", "?page=2", "#top"]
    pages = [(i, f"http://{'good' if i % 2 else 'bad'}.site{i % 2}.info/en/{1000 + i}{ends[i % 5]}") for i in range(200)]
    pages += [(200, "http://bad.site0.info/about"), (201, "http://bad.site0.info/en/99999999999999999999"), (202, None)]
    labels = [(1000 + i, i % 2, 0) for i in range(200)] + [(i, 1 - i % 2, 0) for i in range(200)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.page_id: r.verdict for r in urls.page_verdicts(spark, str(tmp_path)).collect()}
    assert len(got) == len(pages) and all(got[i] == ("allow" if i % 2 else "block") for i in range(200))
    assert got[200] == got[201] == "block"


def test_strangers_under_a_long_suffix_and_ports(spark):
    made = [(i, f"http://www.{'good' if i % 2 else 'bad'}.co.uk{':8080' if i % 3 else ''}/") for i in range(400)]
    pages = spark.createDataFrame([*made, (400, "http://new.bad.co.uk:81/"), (401, "http://new.good.co.uk/")], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "id long, good int")
    got = {r.page_id: r for r in urls.filter_urls(pages, labels).collect()}
    assert got[0].reputation == got[2].reputation and got[2].host == "www.bad.co.uk:8080"
    assert got[400].reputation < 0.4 and got[401].reputation > 0.6


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 50 + 1), ["a", "b", "c", None][i % 4]) for i in range(8000)] + [(9000, None, "a"), (9001, "", "b"), (1, "w w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs))
    got = mixed.collect()
    assert len(got) == len(rows) and all(r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size for r in got)
    total = sum(r.size for r in got)
    for source, weight in (("a", 5), ("b", 2), ("c", 1), (None, 5)):
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(total * weight / 13)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
    assert sorted((r.doc_id, r.taken) for r in mixed.collect()) == sorted((r.doc_id, r.taken) for r in got)


def test_quality_votes_on_held_out_documents(spark):
    good = [" ".join(WORDS[(i * k + 3) % len(WORDS)] for k in range(30)) for i in range(1, 200)]
    bad = [f"{WORDS[i % len(WORDS)]} " * 30 + "$$$ %%%" for i in range(1, 200)]
    rows = [(2 * i + label, text, label) for label, texts in ((0, bad), (1, good)) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    asked = df.where("doc_id % 5 = 0").union(spark.createDataFrame([(9000, None, None), (9001, "", None)], df.schema))
    got = {r.doc_id: r.score for r in quality.score_quality(asked, df.where("doc_id % 5 > 0")).collect()}
    right = [(s >= 0.5) == bool(i % 2) for i, s in got.items() if i < 9000]
    assert sum(right) >= 0.95 * len(right) and got[9000] == got[9001] == pytest.approx(0.5, abs=0.1)
    alone = quality.score_quality(asked, df.limit(0)).collect()
    assert {r.score for r in alone} == {0.5}


def test_surrogates_keep_kind_format_and_coreference(spark):
    # all personal data here are made up for the test
    texts = ["Mail Ann.Lee@Mail.com or ann.lee@mail.com, call +1 (058) 555-3468 or +1 058-555-3468.",
             "Mrs Ann Lee met Mr. Lee. Госпожа Анна Иванова", 'token = "254ca002228af484f240146ffd26ba44" from 169.122.221.182!!',
             "pay 4111 1111 1111 1111 or 4111111111111111, order 4111111111111112", None, "", "nothing here", LONG]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("entities", F.lit("old"))
    got = [r.text for r in surrogates.replace_personal_data(docs.repartition(3), "key").orderBy("doc_id").collect()]
    one, two = re.findall(r"\S+@\w+\.example", got[0])
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}|\+1 \d{3}-\d{3}-\d{4}", got[0])
    assert one == two.rstrip(",") and len(phones) == 2 and len({re.sub(r"\D", "", p) for p in phones}) == 1
    assert "555-3468" not in got[0]
    names = re.fullmatch(r"Mrs (\w+lina) (\w+) met Mr\. (\w+)\. Госпожа ([а-яА-Я]+лина) [а-яА-Я]+", got[1])
    assert names and names[2] == names[3] != "Lee"
    assert re.fullmatch(r'token = "[0-9a-f]{32}" from 24\d\.\d+\.\d+\.\d+!!|token = "[0-9a-f]{32}" from 25\d\.\d+\.\d+\.\d+!!', got[2])
    cards = re.fullmatch(r"pay (4[\d ]{18}) or (4\d{15}), order 4111111111111112", got[3])
    assert cards and cards[1].replace(" ", "") == cards[2] != "4111111111111111"
    assert got[4:] == texts[4:]


def test_secrets_are_found_in_all_common_spellings(spark):
    # all secrets here are made up for the test
    value, long = "Zk3v9QpL0x", "eyJh.Q0_-" * 300
    forms = ['access_token="{}"', "client_secret = '{}'", '{{"secret_key": "{}", "n": 1}}', '{{"token":"{}"}}', "password={}", "API_KEY: {}.",
             "https://a.example/?access_token={}&page=2", "x-api-key: {}", "my_db_password_2={}\nnext"]
    texts = [f.format(v) for f in forms for v in (value, long + "7")] + ["password=correcthorse"]
    plain = ["The secret: patience and practice", "token = request.token", "max_tokens: 1000000000", 'token = ""']
    docs = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    new = re.fullmatch('access_token="(.*)"', got[0])[1], re.fullmatch('access_token="(.*)"', got[1])[1]
    assert new[0] != value and len(new[0]) == len(value) and long[:20] not in new[1]
    assert got[:-5] == [f.format(v) for f in forms for v in new]
    assert re.fullmatch("password=[a-z]{12}", got[-5]) and got[-5] != texts[-1]
    assert got[-4:] == plain


def test_surrogates_stay_distinct_where_few_are_possible(spark):
    # ten-digit numbers in a format with few free digits, made up for the test
    numbers = [f"{i:03d}-{i % 100:02d}-{i:04d}" for i in range(1, 900)]
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "key").collect()]
    assert len(set(got)) == len(numbers) and not set(got) & set(numbers)


def test_a_used_up_format_gives_way_to_a_longer_one(spark):
    # all numbers are made up for the test: every number that starts with 10 and has five digits
    numbers = [str(n) for n in range(10_000, 11_000)]
    entities = spark.createDataFrame([(f"phone:{n}",) for n in numbers], "part string")
    draws = entities.join(surrogates.redrawn(entities, "key"), "part", "left").withColumn("draw", F.coalesce("draw", F.lit(0)))
    drawn = F.array(surrogates.surrogate(F.col("part"), F.col("draw"), "key"))
    got = [r[0] for r in draws.select(surrogates.in_format(F.concat(F.lit("+"), F.substring("part", 7, 5)), drawn)).collect()]
    assert len(set(got)) == len(numbers) and not {g[1:] for g in got} & set(numbers)
    assert all(re.fullmatch(r"\+10\d{3,}", g) for g in got)
    kinds = ["email:a@b.example", "secret:12345678", "card:4111111111111111", "address:10.0.0.1", "number:0585553468", "surname:lee", "f:анна"]
    made = spark.createDataFrame([(k,) for k in kinds], "part string").select(
        *[F.length(surrogates.surrogate(F.col("part"), F.lit(n), "key")).alias(f"n{n}") for n in (0, 9)]).collect()
    assert all(r.n9 > r.n0 for r in made)


def test_short_numbers_after_a_plus_are_no_phone_numbers(spark):
    # made up for the test
    docs = spark.createDataFrame([(0, "+10000 and +10 250 (12345)"), (1, "+45 12 34 56"), (2, "+1 (058) 5553")], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert got[0] == "+10000 and +10 250 (12345)" and got[1] != "+45 12 34 56" and got[2] != "+1 (058) 5553"
