"""Toxicity scores: accuracy on documents that were kept from training."""

import random

from made_texts import by_id, documents, prose

from basketlens.llm import toxicity

RUDE = ["blarg", "snorfing", "grubbly", "wexxed"]  # insults made up for the test


def made_up(n=600):
    pick, texts, toxic = random.Random(6), [], []
    for i in range(n):
        words = prose(i, pick.randint(20, 80)).split(" ")
        toxic.append(int(i % 7 == 0))
        for _ in range(4 * toxic[-1]):
            words.insert(pick.randrange(len(words)), pick.choice(RUDE))
        texts.append(" ".join(words))
    return texts, toxic


def test_held_out_accuracy(spark):
    texts, toxic = made_up()
    docs = documents(spark, texts + [None, ""], "score held_out positive toxic")
    # A third of the documents stay unlabelled.
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    got = by_id(toxicity.score(docs, toxicity.fit(docs, labels)))
    out = [i for i in range(len(texts)) if got[i]["held_out"]]
    assert 80 < len(out) < 160
    right = [got[i]["predicted"] == toxic[i] for i in out]
    assert sum(right) >= 0.97 * len(right)
    assert got[len(texts)]["score"] == got[len(texts) + 1]["score"] < 0.5


def test_labels_of_held_out_documents_do_not_matter(spark):
    texts, toxic = made_up(200)
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    out = toxicity.held_out(labels["doc_id"])
    flipped = labels.withColumn("toxic", labels["toxic"] + out.cast("int") * (1 - 2 * labels["toxic"]))
    assert toxicity.fit(docs, labels).weights == toxicity.fit(docs, flipped).weights


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["a text", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["predicted"] for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()} == {0}
    empty = documents(spark, [])
    assert toxicity.score(empty, toxicity.fit(empty, none)).collect() == []
