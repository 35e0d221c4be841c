"""Log probability of texts, summed over all segmentations of their words.

Every word is a chain of vocabulary pieces, closed by an end, and its
probability is the sum over all its segmentations.  The pieces weigh as often
as the training texts use them.  A text's probability is the product over its
words and one empty word, which ends it.

Word counts cover all training texts and stay distributed.  Words so frequent
that only a bounded number of them can exist are looked up in memory; the
others meet their counts in a join, so no frequent word makes a join skewed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.lattice import Lattice, rank_scores, read_pieces
from gustline.llm.words import fold_of, read_table, spaced_words, utf8
from gustline.workspace import stable

# Texts of fold 0 are kept out of training.
FOLDS = 10

# A word is frequent if it makes up this share of all training words.  There
# can be at most 2**20 such words.
FREQUENT = 2.0**-20

# Closes every text, and counts as one of its words.
END = b""

SMOOTHING = 0.1

# Rounds of fitting the pieces; each reads every distinct training word.
ROUNDS = 6

# Words a task handles together: the lattice is faster on many at once.
LOT_WORDS = 100_000


class Totals(NamedTuple):
    tokens: int
    distinct: int

    def base(self, count: Column) -> Column:
        """log10 of a word's share of the training words, smoothed."""
        return F.log10((count + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1)))


def _words(data: bytes | None) -> list[bytes]:
    return spaced_words(data.lower()) if data else []


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` with its training occurrences: ``word``, ``n``.

    Words that only held-out texts use are there with ``n`` 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for key, data in zip(batch["doc_id"], batch["data"]):
                if fold_of(key, FOLDS):
                    counts.update(_words(data))
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys(_words(data), 0))
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    found = docs.select("doc_id", utf8("text").alias("data")).mapInPandas(count, "word binary, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in fewer, larger frames."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LOT_WORDS:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def fit_pieces(words: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> np.ndarray:
    """Log probability of each piece, and of the end of a word after it.

    ``words`` has every training word and its occurrences ``n``.  Starting from
    the vocabulary's order, each round counts the pieces' uses in every word,
    over all segmentations under the last round's probabilities.  ``words`` is
    read once a round, so it should be stored.
    """
    spark, scores = words.sparkSession, rank_scores(len(pieces))
    shared = spark.sparkContext.broadcast(Lattice(pieces))
    for _ in range(rounds):

        def use(batches: Iterator[pd.DataFrame], scores=scores) -> Iterator[pd.DataFrame]:
            lattice = shared.value
            for batch in _lots(batches):
                uses = lattice.expected_counts(list(batch["word"]), batch[["n"]].to_numpy(float), scores[:lattice.n_pieces, None])[:, 0]
                yield pd.DataFrame({"piece": [*np.flatnonzero(uses), len(uses)], "uses": [*uses[uses > 0], batch["n"].sum()]})

        rows = words.select("word", "n").mapInPandas(use, "piece int, uses double")
        uses = rows.groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        counts = np.full(len(pieces) + 1, SMOOTHING)
        counts[uses["piece"]] += uses["uses"]
        scores = np.log(counts / counts.sum())
    return scores


def score_words(counts: DataFrame, totals: Totals, folder: str | None = None) -> DataFrame:
    """Add each word's ``base`` and ``score``, both log10 probabilities, to its count."""
    vocabulary = read_pieces(folder)
    shared = counts.sparkSession.sparkContext.broadcast(Lattice(vocabulary))
    pieces = fit_pieces(counts.where("n > 0"), vocabulary)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _lots(batches):
            spelt = shared.value.log_prob(list(batch["word"]), pieces[:-1, None])[:, 0] + pieces[-1]
            yield batch.assign(score=spelt / np.log(10))

    return counts.mapInPandas(score, "word binary, n bigint, score double").withColumn("base", totals.base(F.col("n")))


def score_texts(docs: DataFrame, words: DataFrame, totals: Totals) -> DataFrame:
    """Sum the words' scores over every text of ``docs``.

    Each text gives one item with the sums over its frequent words, and one
    item per other word, which a join completes.  The first item's ``word``
    holds a space, so it meets no word, and the text's id, so it is spread.
    """
    frequent = words.where(F.col("n") >= max(1.0, totals.tokens * FREQUENT)).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        dict(zip(frequent["word"], zip(frequent["base"].tolist(), frequent["score"].tolist())))
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        look_up = shared.value.get
        for batch in batches:
            rows = []
            for key, data in zip(batch["doc_id"], batch["data"]):
                found = [*_words(data), END]
                told = [look_up(word) for word in found]
                sums = [pair for pair in told if pair]
                rare = [word for word, pair in zip(found, told) if not pair]
                rows.append((len(found), len(sums), sum(b for b, _ in sums), sum(s for _, s in sums), [b" %d" % key, *rare]))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "words"]).assign(doc_id=batch["doc_id"])

    items = (docs.select("doc_id", utf8("text").alias("data"))
                 .mapInPandas(read, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, words array<binary>")
                 .select("doc_id", "n_tokens", "n_known", "base", "score", F.posexplode("words").alias("place", "word")))
    own = F.col("place") == 0

    def total(first: str, other: Column) -> Column:
        return F.sum(F.when(own, F.col(f"items.{first}")).otherwise(other))

    return items.alias("items").join(words.alias("words"), "word", "left").groupBy("doc_id").agg(
        total("n_tokens", F.lit(0)).alias("n_tokens"),
        total("n_known", (F.col("n") > 0).cast("long")).alias("n_known"),
        total("base", F.col("words.base")).alias("base_score"),
        total("score", F.col("words.score")).alias("score"),
    )


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document, over all segmentations into pieces.

    ``base_score`` uses smoothed word counts alone.  ``held_out`` documents
    were not learnt from; ``n_known`` words of a text occur in training.  A
    null or empty text is scored for its end alone.  Rows that repeat a
    ``doc_id`` count as one text, with their words added up.
    """
    docs = read_table(spark, tables, "documents")
    counts = stable(count_words(docs))
    totals = Totals(*counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first())
    scored = score_texts(docs, stable(score_words(counts, totals)), totals)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")
