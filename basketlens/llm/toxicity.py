"""Toxicity scores by non-negative positive-unlabelled learning.

Reviewers mark some toxic documents; nobody marks all of them. The classifier is a linear
model over words and word beginnings, trained in numpy from confirmed toxic documents and
unlabelled text. Its risk takes the unlabelled text as clean and corrects for the share of
toxic documents in it (the class prior); where the correction would push the risk of the
clean class below zero, the step is reversed, which keeps the model from fitting noise.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import map_rows, read_table

# The fit uses at most so many documents of each kind, picked by a hash of their ids.
MAX_POSITIVE = 3000
MAX_UNLABELLED = 8000
MAX_FEATURES = 2000
# Prior used when no row is marked as clean, so that none can be estimated.
DEFAULT_PRIOR = 0.1

_WORD = re.compile(r"[^\W\d_]+")
CACHE_WORDS = 300_000


def features_of(word: str) -> list[str]:
    """The word and its beginnings of 4 to 8 letters, which inflected forms share."""
    return [word, *(word[:k] + "-" for k in range(4, 9) if len(word) > k)]


@dataclass
class Model:
    """Weights per feature; a text scores the sigmoid of the weights of its words, summed
    and divided by the root of its word count."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0

    def scorer(self):
        """A function from a text to its score that remembers the weight of each word."""
        weights, bias = self.weights, self.bias

        class Known(dict):
            def __missing__(self, word):
                if len(self) > CACHE_WORDS:
                    self.clear()
                total = self[word] = sum(weights.get(f, 0.0) for f in features_of(word))
                return total

        known = Known()

        def score(text: str | None) -> float:
            words = _WORD.findall((text or "").lower())
            value = sum(map(known.__getitem__, words)) / max(len(words), 1) ** 0.5 + bias
            return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))
        return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of the ids, by CRC-32."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def nnpu_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
             rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear weights and bias that minimise the non-negative positive-unlabelled risk
    with logistic loss, by Adam over all rows."""
    rows = np.vstack([positive, unlabelled])
    n_pos, n_unl = len(positive), len(unlabelled)
    weights = np.zeros(rows.shape[1], rows.dtype)
    bias = float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        value = rows @ weights + bias
        toxic = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
        # Mean loss of taking a row as clean is log(1 + e^value), with slope ``toxic``.
        as_clean = np.logaddexp(0, value)
        clean_risk = as_clean[n_pos:].mean() - prior * as_clean[:n_pos].mean()
        slope = np.zeros(len(rows), rows.dtype)
        if clean_risk >= 0:
            slope[:n_pos] = prior * (toxic[:n_pos] - 1) / n_pos
            slope[:n_pos] -= prior * toxic[:n_pos] / n_pos
            slope[n_pos:] = toxic[n_pos:] / n_unl
        else:
            slope[:n_pos] = prior * toxic[:n_pos] / n_pos
            slope[n_pos:] = -toxic[n_pos:] / n_unl
        gradient = np.append(slope @ rows + decay * prior * weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(rows.dtype), bias - move[-1]
    return weights, float(bias)


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Training texts with ``positive`` set on confirmed toxic ones, and the class prior."""
    known = (labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    seen = known.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = seen["n"], seen["toxic"] or 0
    prior = toxic / n if 0 < toxic < n else DEFAULT_PRIOR
    order = F.xxhash64("doc_id")
    positive = known.where("toxic = 1").select("doc_id").orderBy(order, "doc_id").limit(MAX_POSITIVE)
    unlabelled = (docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id")
                  .orderBy(order, "doc_id").limit(MAX_UNLABELLED))
    picked = (positive.withColumn("positive", F.lit(True))
              .unionByName(unlabelled.withColumn("positive", F.lit(False))))
    # At most MAX_POSITIVE + MAX_UNLABELLED ids.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "positive"), prior


def _vocabulary(sample: DataFrame) -> list[str]:
    """The features that set toxic documents of the sample apart most."""
    def start():
        def rows(texts, positive):
            toxic, rest = Counter(), Counter()
            for text, is_toxic in zip(texts, positive):
                words = set(_WORD.findall((text or "").lower()))
                (toxic if is_toxic else rest).update({f for w in words for f in features_of(w)})
            return [(f, toxic[f], rest[f]) for f in toxic.keys() | rest.keys()]
        return rows

    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    counted = (map_rows(sample, start, "feature string, toxic long, rest long")
               .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("rest").alias("rest"))
               .where("toxic >= 3"))
    share = (F.col("toxic") + 0.5) / (sizes.get(True, 0) + 1)
    ratio = F.log(share / ((F.col("rest") + 0.5) / (sizes.get(False, 0) + 1)))
    return [r["feature"] for r in counted.withColumn("gain", ratio * F.sqrt("toxic"))
            .orderBy(F.desc("gain"), "feature").limit(MAX_FEATURES).collect()]


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train from the labels of documents that are not held out, and from unlabelled text.
    Without a confirmed toxic document the model gives every text the prior."""
    sample, prior = _sample(docs, labels)
    vocabulary = _vocabulary(sample)
    place = {f: i for i, f in enumerate(vocabulary)}

    def start():
        def rows(texts, positive):
            for text, is_toxic in zip(texts, positive):
                words = Counter(_WORD.findall((text or "").lower()))
                total = max(sum(words.values()), 1) ** 0.5
                values: Counter = Counter()
                for word, n in words.items():
                    for i in {place[f] for f in features_of(word) if f in place}:
                        values[i] += n / total
                yield is_toxic, list(values), list(values.values())
        return rows

    got = map_rows(sample, start, "positive boolean, at array<int>, value array<float>").collect()
    if not vocabulary or not any(r["positive"] for r in got):
        return Model({}, float(np.log(prior / (1 - prior))))
    table = np.zeros((len(got), len(vocabulary)), np.float32)
    for row, r in zip(table, got):
        row[r["at"]] = r["value"]
    positive = np.array([r["positive"] for r in got])
    weights, bias = nnpu_fit(table[positive], table[~positive], prior)
    return Model(dict(zip(vocabulary, weights.tolist())), bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, whether it was held out, its score and prediction. A null text is scored
    as an empty one; repeated rows are scored one by one; other columns are ignored."""
    def start():
        score_of = model.scorer()

        def rows(ids, out, texts):
            for doc_id, kept_out, text in zip(ids, out, texts):
                value = score_of(text)
                yield doc_id, kept_out, value, int(value >= 0.5)
        return rows

    apart = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return map_rows(docs.select("doc_id", apart.alias("held_out"), "text"), start,
                    "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Train on ``labels`` and score every document of the ``documents`` table."""
    docs = read_table(spark, root, "documents")
    return score(docs, fit(docs, read_table(spark, root, "labels")))
