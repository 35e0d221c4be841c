"""Language of texts, from pieces weighed over all segmentations.

Every language has its own probability for each piece of one fixed public
vocabulary.  A word's probability in a language is the sum over all ways to
cut it into pieces, and a text belongs to the language that makes its words
most likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.lattice import Lattice, rank_scores, read_pieces
from gustline.llm.words import bounded_groups, fold, plain_words, read_table, utf8

# Documents of fold 2 are kept out of training.
FOLDS = 4
HELD_OUT_FOLD = 2

# Most texts of one language that its piece probabilities are learnt from.
TRAINING_ROWS = 20_000

# Uses added to every piece, so that no piece is impossible in a language.
SMOOTHING = 0.5

UNDETERMINED = "und"

# Memory for words whose probabilities a worker remembers before it starts
# afresh, and what a word takes besides its probabilities.
REMEMBERED_BYTES = 100_000_000
WORD_BYTES = 200

# Bytes of text that a worker cuts into words at a time; the words take many
# times the memory of their text.
PART_BYTES = 4_000_000


class LanguageModel:
    """One log probability per piece and language, applied to whole texts."""

    def __init__(self, languages: list[str], pieces: list[bytes], scores: np.ndarray):
        self.languages, self.pieces, self.scores = languages, pieces, scores

    @cached_property
    def _lattice(self) -> Lattice:
        return Lattice(self.pieces)

    @cached_property
    def _known(self) -> dict[bytes, int]:
        return {}

    def _remember(self, texts: list[list[bytes]]) -> np.ndarray:
        """Log probabilities of all words of ``texts`` and earlier ones: (place in ``_known``, language)."""
        known, languages = self._known, len(self.languages)
        new = {word for words in texts for word in words if word not in known}
        if not known or len(known) + len(new) > len(self._probs):
            known.clear()
            new = {word for words in texts for word in words}
            self._probs = np.zeros((max(len(new), REMEMBERED_BYTES // (WORD_BYTES + 8 * languages)), languages))
        start = len(known)
        known.update(zip(new, range(start, start + len(new))))
        self._probs[start : len(known)] = self._lattice.log_prob(list(new), self.scores)
        return self._probs

    def log_probs(self, texts: list[list[bytes]]) -> np.ndarray:
        """Mean log probability of each text's words: (text, language)."""
        probs, known = self._remember(texts), self._known
        sizes = np.array([len(words) for words in texts], np.int64)
        places = np.fromiter((known[w] for words in texts for w in words), np.int64, int(sizes.sum()))
        rows = np.repeat(np.arange(len(texts)), sizes)
        sums = [np.bincount(rows, column[places], len(texts)) for column in probs.T]
        return np.column_stack(sums) / np.maximum(sizes, 1)[:, None]


def train(docs: DataFrame, folder: str | None = None, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn every language's piece probabilities from ``text`` and ``lang``.

    About ``rows`` texts of each language are read at most.  Each word
    adds to the pieces of all its segmentations, by their share under the
    vocabulary's own order.  ``folder`` holds the vocabulary file.
    """
    pieces = read_pieces(folder)
    sample = bounded_groups(docs.select("doc_id", "lang", "text"), "lang", "doc_id", rows)
    shared = docs.sparkSession.sparkContext.broadcast(Lattice(pieces))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["data"]:
                counts = Counter(word for data in texts for word in plain_words(data))
                yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, scores = shared.value, rank_scores(shared.value.n_pieces)[:, None]
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                uses = lattice.expected_counts(list(own["word"]), own[["n"]].to_numpy(float), scores)[:, 0]
                used = np.flatnonzero(uses)
                yield pd.DataFrame({"lang": lang, "piece": used, "uses": uses[used]})

    words = sample.select("lang", utf8("text").alias("data")).mapInPandas(count_words, "lang string, word binary, n bigint")
    uses = (words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
                 .mapInPandas(count_pieces, "lang string, piece int, uses double")
                 .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas())
    languages = sorted(uses["lang"].unique())
    counts = np.full((len(pieces), len(languages)), SMOOTHING)
    counts[uses["piece"], np.searchsorted(languages, uses["lang"])] += uses["uses"]
    return LanguageModel(languages, pieces, np.log(counts / counts.sum(axis=0)))


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of about ``PART_BYTES`` of text, in order."""
    for batch in batches:
        ends = np.cumsum([len(data or b"") for data in batch["data"]], dtype=np.int64)
        for _, part in batch.groupby(ends // PART_BYTES):
            yield part


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every text: ``key``, ``lang_pred`` and ``score``.

    ``score`` is the language's share of the texts' mean word probability
    among all languages.  Null texts and texts without a letter give ``und``
    with score 0, as does any text if the model knows no language.  Of equally
    likely languages the first by name is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in _parts(batches):
            texts = [plain_words(data) if letters else [] for data, letters in zip(batch["data"], batch["letters"])]
            best, share = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            told = np.flatnonzero(batch["letters"].to_numpy(bool))
            if len(told) and len(names) > 1:
                probs = shared.value.log_probs([texts[i] for i in told])
                best[told] = probs.argmax(axis=1)
                share[told] = 1 / np.exp(probs - probs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({key: batch[key], "lang_pred": names[best], "score": share})

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, utf8(text).alias("data"), letters).mapInPandas(
        predict, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` ones were not learnt from."""
    docs = read_table(spark, tables, "documents")
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
