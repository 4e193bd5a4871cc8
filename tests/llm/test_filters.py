"""Quality rules, near-duplicates, urls, vectors and shards against plain Python versions."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from matchlake.llm import simhash, vector_search
from matchlake.llm.repetition import drop_repetitive, repetition_report
from matchlake.llm.shards import stratified_shards
from matchlake.llm.simhash import drop_near_duplicates, near_duplicates, tree_pairs
from matchlake.llm.url_filter import filter_urls
from matchlake.llm.vector_search import exact_top_k

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def in_repeats(words: list[str], n: int) -> list[int]:
    """Indices of the words in n-word windows found twice or more."""
    windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    many = Counter(windows)
    return sorted({i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(n)})


def test_repetition_counts(documents, texts):
    got = {r.doc_id: r for r in repetition_report(documents).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(in_repeats(words, 3))
        assert row.ngram_chars == {n: sum(len(words[k]) for k in in_repeats(words, n)) for n in (5, 7, 10)}
        assert row.base_failed == (len(words) < 50 or 2 * row.n_repeat_words > len(words))
        assert not (row.base_failed and row.kept)


def test_repetitive_texts_go_and_the_rest_stays_whole(spark, documents, nothing):
    clean = " ".join(f"word{i * 7919 % 1000}" for i in range(120))
    rows = [(1, clean), (2, "buy now cheap pills here\n" * 40), (3, clean), (None, clean)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("kept", F.lit("own column"))
    assert sorted(r.doc_id or 0 for r in drop_repetitive(df).collect()) == [0, 1, 3]
    assert drop_repetitive(df).columns == df.columns
    assert repetition_report(nothing).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("run_bytes", [1, 7, 100])
def test_fingerprints_of_long_texts_read_in_runs(monkeypatch, texts, run_bytes):
    monkeypatch.setattr(simhash, "RUN_BYTES", run_bytes)
    short = [t for t in texts if len(t or "") < 5000]
    for words in (1, 3):
        whole = [simhash.shingle_bits([(t or "").encode()], words) for t in short]
        expected = [sum(1 << b for b in range(64) if 2 * ones[0][b] > n[0]) for n, ones in whole]
        assert simhash.fingerprint_of([(t or "").encode() for t in short], words).tolist() == expected
    assert simhash.fingerprint_of([(t or "").encode() for t in short], 3).tolist() == [plain_fingerprint(t) for t in short]


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicates(documents).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert got == {i: (prints[i], root[i]) for i in range(len(texts))}
    left = drop_near_duplicates(documents)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(root))
    assert near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    """Invented texts under missing and repeated ids."""
    one, two, three = (" ".join(f"{w}{i * i % 97}" for i in range(80)) for w in ("oak", "elm", "fir"))
    rows = [(None, one), (None, one), (5, one), (5, one), (7, one), (None, two), (None, two), (5, three)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).withColumns({c: F.lit(c) for c in ("_row", "row", "place", "n")})
    left = drop_near_duplicates(df.checkpoint()).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(5, one), (0, two), (5, three)])
    assert all(r[c] == c for r in left for c in ("_row", "row", "place", "n"))


def test_chains_of_close_fingerprints_are_one_group(spark):
    """A chain of invented edges, far longer than any number of rounds, ends in one component."""
    from matchlake.llm.components import connected_components

    edges = spark.range(600).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_components(edges).collect()} == {0}


def test_vantage_point_tree_finds_every_close_pair():
    pick = np.random.default_rng(2)
    centres = pick.integers(0, 2**64, 12, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << pick.integers(0, 64, (900, 3)).astype(np.uint64), axis=1)
    prints = np.unique(np.concatenate([pick.choice(centres, 900) ^ flips, pick.integers(0, 2**64, 600, dtype=np.uint64)]))
    close = np.bitwise_count(prints[:, None] ^ prints) <= 3
    found = {(min(i, j), max(i, j)) for a, b in tree_pairs(prints, 3) for i, j in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(close))) if i < j}


@pytest.mark.parametrize("spread", [64, 12])
def test_crowded_shards_are_split_without_losing_a_pair(spark, monkeypatch, spread):
    """Fingerprints that differ anywhere are cut by distance; those that differ in few bits go into blocks."""
    monkeypatch.setattr(simhash, "CROWDED", 300)
    prints = np.random.default_rng(3).integers(0, 2**spread, 1500, dtype=np.uint64)
    flipped = prints[:500] ^ np.uint64(0b1011)
    prints = np.unique(np.concatenate([prints, flipped])).view(np.int64)
    shards = spark.createDataFrame([(p, 7) for p in prints.tolist()] + [(1, 8), (2, 8)], "fingerprint bigint, key bigint")
    groups = {}
    for row in simhash.bounded_shards(shards, 3).collect():
        groups.setdefault(row.key, set()).add(row.fingerprint)
    assert groups.pop(8) == {1, 2}
    assert len(groups) > 1 and max(map(len, groups.values())) <= 400
    found = set()
    for group in groups.values():
        own = np.array(sorted(group), np.int64)
        i, j = np.nonzero(np.bitwise_count((own[:, None] ^ own).view(np.uint64)) <= 3)
        found |= set(zip(own[i].tolist(), own[j].tolist()))
    i, j = np.nonzero(np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= 3)
    assert found == set(zip(prints[i].tolist(), prints[j].tolist()))


def test_url_rules_and_learned_templates(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "org/fr/": "allow", "shop.com/sale/1": "block"}
    urls = ["https://X.a.net/en/1?q", "http://a.net/de#t", "http://ba.net/en/1", "https://b.org/fr/x", "https://b.org/en/x", "no url", None, "ftp://a.net", "x://Ä.net/"]
    urls += [f"http://shop.com/sale/1{i}" for i in range(9)] + ["http://shop.com/sale/77", "http://shop.com/help"]
    rows = {r.page_id: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()}
    assert [rows[i].rule for i in range(9)] == ["a.net/en/", "net/", "net/", "org/fr/", None, None, None, None, "net/"]
    assert [rows[i].verdict for i in range(9)] == ["allow", "block", "block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[1].path, rows[6].host, rows[7].path) == ("x.a.net", "/en/1", "/de", "", "")
    # Nine blocked items of one template condemn a tenth; the help page has no such evidence.
    assert (rows[18].rule, rows[18].verdict, rows[19].verdict) == (None, "block", "allow")


def test_urls_without_a_labelled_template_follow_their_nearest_branch(spark):
    """Invented hosts: blocked sections condemn their siblings only where more than one is blocked."""
    rules = {"bad.com/a/": "block", "bad.com/b/": "block", "one.com/de/": "block", "mix.com/a/": "block", "mix.com/b/": "block", "mix.com/ok/": "allow"}
    urls = [f"http://{host}/{part}/page{i}" for host, parts in (("bad.com", "ab"), ("one.com", ["de"]), ("mix.com", "ab")) for part in parts for i in range(6)]
    urls += [f"http://mix.com/ok/{part}/{i}" for part in "pq" for i in range(9)]
    asked = {
        "http://bad.com/c/new": "block",
        "http://bad.com/a": "block",
        "http://bad.com/": "block",
        "http://one.com/en/new": "allow",
        "http://one.com/de": "block",
        "http://one.com/": "allow",
        "http://mix.com/c/new": "allow",
        "http://other.com/c/new": "allow",
    }
    rows = filter_urls(spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id int, url string"), rules).collect()
    found = {r.page_id: (r.rule, r.verdict) for r in rows}
    assert len(rows) == len(found) == len(urls) + len(asked)
    assert [found[len(urls) + i] for i in range(len(asked))] == [(None, v) for v in asked.values()]


def test_items_named_by_plain_words_become_a_wildcard(spark):
    """Invented paths: many different names below one node are items, large sections beside them are not."""
    words = ["".join(pair) for pair in product("abcdef", repeat=2)]
    urls = [f"http://w.com/user/{w}/{part}" for w in words for part in ("edit", "view")]
    urls += [f"http://w.com/{w}" for w in words] + [f"http://w.com/news/{w}" for w in ("one", "two")] * 5
    urls += ["http://w.com/user/" + "/".join("x" * 40), "http://w.com"]
    rows = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string").withColumn("page_id", F.col("url")), {"w.com/user/a": "block"})
    found = {r.page_id.removeprefix("http://w.com"): (r.template, r.verdict) for r in rows.collect()}
    assert {found[f"/user/{w}/edit"] for w in words} == {("/user/*/edit", "block")}
    assert {found[f"/{w}"] for w in words} == {("/*", "allow")}
    assert found["/news/one"] == ("/news/one", "allow") and found[""] == ("", "allow")
    assert filter_urls(spark.createDataFrame([], "page_id int, url string"), {}).count() == 0


@pytest.mark.parametrize("large", [3, -(2**15), 2**31 - 1, -(2**31), 2**40])
def test_top_vectors_equal_a_full_sort(spark, monkeypatch, large):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 200)
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", 90)
    pick = np.random.default_rng(1)
    vectors = pick.integers(-3, 4, (300, 8)).tolist() + [[large] * 8, [1, 2]]
    rows = list(enumerate(vectors)) + [(400, None), (None, [1] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").repartition(4)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in exact_top_k(df.where("vec_id % 10 = 0"), df, 5).collect()}
    wanted = {}
    for q in range(0, 301, 10):
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q and len(v) == 8]
        wanted |= {(q, k): (i, -s) for k, (s, i) in enumerate(sorted(scores)[:5], 1)}
    assert got == wanted
    assert exact_top_k(df.limit(0), df, 5).count() == exact_top_k(df, df.limit(0), 5).count() == 0


def test_shards_share_every_source(documents, texts, nothing):
    rows = stratified_shards(documents, 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    for source, n in Counter(r.source for r in rows).items():
        parts = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(parts[s] - n / 7) <= 2 for s in range(7))
    assert stratified_shards(nothing, 7).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    source = F.when(F.col("id") < 1000, F.concat(F.lit("site"), "id")).otherwise("large")
    df = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source"))
    small = Counter(r.shard for r in stratified_shards(df, 10).where("source <> 'large'").collect())
    assert set(small) == set(range(10)) and max(small.values()) <= 150 and min(small.values()) >= 50
