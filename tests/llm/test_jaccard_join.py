"""The n-gram Jaccard join against a comparison of all pairs."""

import re
from itertools import combinations

from made_texts import by_id, corpus, documents, prose, smallest_reachable

from basketlens.llm import jaccard_join


def shingle_set(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def check(spark, texts, **more):
    got = by_id(jaccard_join.jaccard_links(documents(spark, texts, **more)))
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(smallest_reachable(len(texts), links)))
    assert links


def test_links_equal_all_pairs(spark):
    check(spark, corpus(3), extra="id bucket cluster size h1 component_id")


def test_large_clusters_in_blocks_and_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(jaccard_join, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 700)
    monkeypatch.setattr(jaccard_join, "CHUNK_BYTES", 9000)
    base = prose(5, 120).split(" ")
    group = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 100, 2)]
    check(spark, corpus(4) + group)


def test_links_at_exactly_the_threshold(spark):
    words = [f"w{i}" for i in range(19)]  # 15 shingles; 12 shared of 16 make 75 %
    check(spark, [" ".join(words[:18]), " ".join(words[2:18]), " ".join(words[:16] + ["x", "y"]),
                  " ".join(words[3:19])])


def test_repeated_rows_each_return(spark):
    texts = corpus(3)[:20]
    docs = documents(spark, texts)
    once = sorted(map(tuple, jaccard_join.jaccard_links(docs).collect()))
    twice = sorted(map(tuple, jaccard_join.jaccard_links(docs.union(docs)).collect()))
    # Every document now has a copy, but under its own id, so no links come of it.
    assert twice == sorted(once * 2)


def test_empty_table(spark):
    assert jaccard_join.jaccard_links(documents(spark, [])).collect() == []
