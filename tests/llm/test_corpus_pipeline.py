"""The corpus pipeline over made-up documents; the key is made up too."""

import os
import tempfile

import corpus_pipeline
from made_texts import ODD_TEXTS, documents, prose

KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def folder(df):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.write.parquet(os.path.join(root, "documents.parquet"))
    return root


def test_each_decision_takes_effect(spark):
    shared = prose(50, 60)
    texts = [prose(1, 300), prose(2, 300), prose(1, 300) + " end", prose(3, 200) + shared, prose(4, 200) + shared,
             f"{prose(5, 200)} token = '{KEY}' ", *ODD_TEXTS]
    docs = documents(spark, texts, "source n_chars kept")
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, None)
        assert kept.columns == docs.columns
        seen[name] = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(seen["quality rules"]) == set(range(6))
    assert set(seen["n-gram Jaccard join"]) == {0, 1, 3, 4, 5}
    unique = seen["suffix-array dedup"]
    assert unique[3] == texts[3] and shared[5:-5] not in unique[4] and unique[0] == texts[0]
    assert KEY not in seen["secret scans"][5] and "<secret>" in seen["secret scans"][5]
    packed = corpus_pipeline.run(spark, folder(docs)).collect()
    assert {r["doc_id"] for r in packed} == {0, 1, 3, 4, 5}


def test_missing_and_reused_ids_lose_no_text(spark):
    good = [prose(60 + i, 300) for i in range(6)]
    rows = [(None, good[0]), (None, good[1]), (1, good[2]), (1, good[3]), (1, "too short"), (2, good[4]), (3, good[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.quality_rules(spark, docs, None).collect()
    assert sorted(r["text"] for r in kept) == sorted(good)
    assert len({r["doc_id"] for r in kept} - {None}) == 6
    assert {r["text"]: r["doc_id"] for r in kept}[good[4]] == 2
    assert len({r["doc_id"] for r in corpus_pipeline.run(spark, folder(docs)).collect()}) == 6


def test_empty_table(spark):
    assert corpus_pipeline.run(spark, folder(documents(spark, []))).collect() == []
