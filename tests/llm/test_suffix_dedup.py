"""Removal of repeated passages against a dictionary of all 50-byte strings."""

import numpy as np
import pyarrow as pa
import pytest
from made_texts import by_id, corpus, documents, prose

from basketlens.llm import suffix_dedup


def expected(texts):
    raw = [(t or "").encode() for t in texts]
    first = {}
    for i, r in enumerate(raw):
        for at in range(len(r) - 49):
            first.setdefault(r[at:at + 50], i)
    out = {}
    for i, r in enumerate(raw):
        gone = np.zeros(len(r), bool)
        for at in range(len(r) - 49):
            if first[r[at:at + 50]] < i:
                gone[at:at + 50] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out[i] = (len(r), int(gone.sum()), spans, bytes(b for b, g in zip(r, gone) if not g))
    return out


def check(spark, texts, **more):
    got = by_id(suffix_dedup.remove_repeats(documents(spark, texts, **more)))
    want = expected(texts)
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in got.items()} == want
    assert any(n for _, n, _, _ in want.values())


def test_equals_dictionary_of_strings(spark):
    check(spark, corpus(6), extra="start stop runs anchors kept bucket")


def test_many_shards_and_buckets(spark, monkeypatch):
    for name, size in {"CHUNK_BYTES": 4000, "ANCHOR_BUCKET_BYTES": 10_000, "PASSAGE_BUCKET_BYTES": 20_000,
                       "SHARD_BYTES": 1000}.items():
        monkeypatch.setattr(suffix_dedup, name, size)
    shared = prose(8, 40)
    check(spark, corpus(7) + ["東京" * 40, "東京" * 30, "x" * 49, "x" * 50, shared + "é" + shared, "é" + shared])


@pytest.mark.parametrize("texts", [[None], ["", "short"]])
def test_table_of_short_texts(spark, texts):
    got = by_id(suffix_dedup.remove_repeats(documents(spark, texts)))
    assert {i: bytes(r["kept"]) for i, r in got.items()} == {i: (t or "").encode() for i, t in enumerate(texts)}


@pytest.mark.parametrize("left_over", ["short", "", None])
def test_short_text_after_a_full_chunk(monkeypatch, left_over):
    monkeypatch.setattr(suffix_dedup.chunks, "__defaults__", (200,))
    full = prose(3, 100)
    alone, both = (list(suffix_dedup._deal_anchors(0, pa.table({"doc_id": range(len(t)), "text": t}), 0))
                   for t in ([full], [full, left_over]))
    assert alone == both != []


def test_suffix_array_and_prefixes():
    data = np.frombuffer(b"banana\0bandana\0" + b"ab" * 60, np.uint8)
    raw = data.tobytes()
    order = suffix_dedup.suffix_array(data)
    heads = [raw[i:i + 50] for i in order]
    assert heads == sorted(heads) and sorted(order) == list(range(len(raw)))
    shared = suffix_dedup.common_prefixes(data, order)
    for i in range(1, len(order)):
        a, b = heads[i - 1], heads[i]
        n = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert min(shared[i], len(a), len(b)) == n


def test_cleaned_documents_stay_readable(spark):
    passage = prose(9, 30)
    docs = documents(spark, [passage + "é", "ü" + passage + "é end", None], "n_removed cleaned_id")
    got = by_id(suffix_dedup.without_repeats(docs))
    assert got[0]["text"] == passage + "é" and got[1]["text"] == "ü end" and got[2]["text"] is None
    assert got[1]["n_removed"] == got[1]["cleaned_id"] == 7


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(documents(spark, [])).collect() == []
