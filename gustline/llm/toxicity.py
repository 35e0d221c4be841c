"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Few texts are confirmed toxic and the rest are simply unlabelled, some of them
toxic too.  Positive-unlabelled learning handles that: with the share of toxic
texts known (the class prior), the risk on clean texts is the risk on
unlabelled ones minus the part that toxic texts contribute.  A flexible model
can push that difference below zero, which only overfits, so the estimator
keeps it non-negative.

The model is linear over words and word beginnings.  Spark counts them in a
bounded sample and keeps those that set toxic texts apart; NumPy then fits the
few weights.  Scoring runs over all texts in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.words import bounded_sample, fold, plain_words, read_table, utf8
from gustline.workspace import stable

# Labels of rows whose fold is not 0 are learnt from; the rest measure the model.
FOLDS = 5

# Most confirmed toxic texts and most unlabelled texts that the model is fitted on.
POSITIVE_ROWS = 10_000
UNLABELLED_ROWS = 20_000

# Most features of the model, and how many standard deviations more often than
# in other texts one must occur in toxic ones.
FEATURES = 4096
LEAST_Z = 5.0
BEGINNINGS = (4, 5)

STEPS = 600
LEARNING_RATE = 0.1
DECAY = 1e-5


def features(text: bytes | None) -> set[bytes]:
    """The distinct words of a text and their beginnings, marked by a star."""
    words = set(plain_words(text))
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in BEGINNINGS))


class Rows:
    """Texts as sparse rows of feature numbers."""

    def __init__(self, texts: list[np.ndarray], n_features: int):
        self.n, self.n_features = len(texts), n_features
        self.columns = np.concatenate([*texts, np.zeros(0)]).astype(np.int64)
        self.rows = np.repeat(np.arange(self.n), [len(t) for t in texts])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n)

    def back(self, slopes: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, slopes[self.rows], self.n_features)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], n_features: int, prior: float,
        steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    Texts are arrays of feature numbers; ``prior`` is the share of toxic texts
    among unlabelled ones.  Without texts of either kind all weights are zero
    and the bias makes every score small.
    """
    weights, bias = np.zeros(n_features), -1.0
    if not positive or not unlabelled:
        return weights, -5.0
    toxic, other = Rows(positive, n_features), Rows(unlabelled, n_features)
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        p, u = _sigmoid(toxic.dot(weights) + bias), _sigmoid(other.dot(weights) + bias)
        clean_risk = u.mean() - prior * p.mean()  # sigmoid loss of calling a text toxic
        slope_p, slope_u = p * (1 - p) / toxic.n, u * (1 - u) / other.n
        if clean_risk >= 0:
            to_p, to_u = -2 * prior * slope_p, slope_u
        else:  # undo the overfitting: raise the clean risk back to zero
            to_p, to_u = prior * slope_p, -slope_u
        slope = np.append(toxic.back(to_p) + other.back(to_u) + DECAY * weights, to_p.sum() + to_u.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def _telling_features(sample: DataFrame, n_toxic: int, n_other: int) -> list[bytes]:
    """The features that most set toxic texts apart, by a smoothed z-score."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, other = Counter(), Counter()
            for is_toxic, data in zip(batch["toxic"], batch["data"]):
                (toxic if is_toxic else other).update(features(data))
            names = list(toxic.keys() | other.keys())
            yield pd.DataFrame({"feature": names, "n_toxic": [toxic[f] for f in names], "n_other": [other[f] for f in names]})

    counts = sample.mapInPandas(count, "feature binary, n_toxic bigint, n_other bigint").groupBy("feature").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other")
    )
    common = (F.col("n_other") + 5) / max(n_other, 1)
    z = (F.col("n_toxic") / max(n_toxic, 1) - common) / F.sqrt(common / max(n_toxic, 1))
    telling = counts.where(z >= LEAST_Z).orderBy(z.desc(), "feature").limit(FEATURES)
    return [bytes(row.feature) for row in telling.select("feature").collect()]


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[bytes, float], float]:
    """Weights by feature, and the bias, learnt from the labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic``.  Only labels outside fold 0 are read.  The positive texts are
    those labelled toxic, the unlabelled ones all that have no usable label,
    and the class prior is the share of toxic labels.  At most about
    ``POSITIVE_ROWS`` and ``UNLABELLED_ROWS`` texts are used.
    """
    usable = labels.where((fold("doc_id", FOLDS) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    told = usable.agg(F.count("*"), F.coalesce(F.avg(F.col("toxic").cast("double")), F.lit(0.0))).first()
    texts = docs.select("doc_id", utf8("text").alias("data"))
    toxic_ids = bounded_sample(usable.where("toxic = 1").select("doc_id"), "doc_id", POSITIVE_ROWS)
    toxic = texts.join(toxic_ids, "doc_id", "left_semi").select("data", F.lit(True).alias("toxic"))
    other_ids = bounded_sample(docs.select("doc_id").join(usable, "doc_id", "left_anti"), "doc_id", UNLABELLED_ROWS)
    other = texts.join(other_ids, "doc_id", "left_semi").select("data", F.lit(False).alias("toxic"))
    sample = stable(toxic.unionByName(other))
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    telling = _telling_features(sample, sizes.get(True, 0), sizes.get(False, 0))
    number = {feature: i for i, feature in enumerate(telling)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[number[f] for f in features(data) & number.keys()] for data in batch["data"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "found": found})

    rows = sample.mapInPandas(encode, "toxic boolean, found array<int>").toPandas()
    weights, bias = fit(list(rows["found"][rows["toxic"]]), list(rows["found"][~rows["toxic"]]),
                        len(telling), float(told[1]))
    return dict(zip(telling, weights.tolist())), bias


def score(docs: DataFrame, model: tuple[dict[bytes, float], float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Toxicity of every text, 0 to 1: ``key`` and ``score``.

    Null and empty texts get the score of a text without telling words.
    """
    weights, bias = model

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [sum(weights[f] for f in sorted(features(data) & weights.keys())) for data in batch["data"]]
            yield pd.DataFrame({key: batch[key], "score": _sigmoid(np.array(sums, float) + bias)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, utf8(text).alias("data")).mapInPandas(judge, f"`{key}` {kind}, score double")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on the labelled ones.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    docs = read_table(spark, tables, "documents")
    scored = score(docs, train(docs, read_table(spark, tables, "labels")))
    return scored.select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
