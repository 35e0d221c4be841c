"""Benchmark passages in training texts, found with suffix arrays.

The training texts of one batch form a shard.  Its suffix array lists the word
positions in the order of the words that follow them, so all places where a
passage occurs are neighbours and two binary searches find them.  Every
suffix of every benchmark item is searched in every shard.

A suffix whose first words include one that no item uses can never match, so
such positions are left out of the array; this loses nothing and keeps shards
small.  Suffixes are sorted by their first ``WINDOW`` words, which is as deep
as a search looks.  From there a match is extended word by word, at one place
of the item, so that text which repeats itself costs no more than other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.words import agreement, plain_words, read_table, utf8

# Consecutive words that count as a passage.
WINDOW = 10

# Benchmark words searched for in one pass over the texts, and words of a shard.
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 1_000_000

MATCHES = "array<struct<item_id: string, first_word: int, item_word: int, n_words: int>>"


class Benchmark:
    """The suffixes of a block of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.ids: dict[bytes, int] = {}
        passages: dict[int, dict[bytes, dict[int, int]]] = {}
        self.items = [item for item, _ in items]
        self.words = []
        for i, (_, text) in enumerate(items):
            words = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in plain_words(text)], ">u4")
            self.words.append(words.astype(np.uint32))
            length = min(WINDOW, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                passage = words[start : start + length].tobytes()
                passages.setdefault(length, {}).setdefault(passage, {}).setdefault(i, start)
        # Passage length -> its distinct passages, and the items that hold each with its first place there.
        self.passages = {n: (list(found), list(found.values())) for n, found in passages.items()}
        self.shortest = min(passages, default=0)

    def suffix_array(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes of a shard and their positions.

        ``words`` are word numbers, 0 for words that no item uses; ``ends``
        gives the end of the text that each word belongs to.
        """
        unknown = np.flatnonzero(words == 0)
        stop = np.append(unknown, len(words))[np.searchsorted(unknown, np.arange(len(words)))]
        run = np.minimum(stop, ends) - np.arange(len(words))
        places = np.flatnonzero(run >= self.shortest)
        depth = np.arange(WINDOW)
        padded = np.append(words, np.zeros(WINDOW, words.dtype))
        heads = np.where(depth < run[places, None], padded[places[:, None] + depth], 0).astype(">u4")
        suffixes = np.ascontiguousarray(heads).view(f"S{4 * WINDOW}").ravel()
        order = np.argsort(suffixes, kind="stable")
        return suffixes[order], places[order]

    def search(self, suffixes: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, int, dict[int, int]]]:
        """Where each benchmark passage occurs: places, length and the items that hold it."""
        for length, (passages, holders) in self.passages.items():
            low = np.searchsorted(suffixes, np.array(passages, f"S{4 * WINDOW}"))
            above = np.array([p + b"\xff" * 4 * (WINDOW - length) for p in passages], f"S{4 * WINDOW}")
            high = np.searchsorted(suffixes, above, side="right")
            for i in np.flatnonzero(high > low):
                yield places[low[i] : high[i]], length, holders[i]


def _joined(found: np.ndarray) -> np.ndarray:
    """Longer matches from overlapping ones: rows of (item, shift, start, end), merged along each diagonal."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1) | (found[1:, 2] > found[:-1, 2] + 1)
    first = np.flatnonzero(new)
    merged = found[first].copy()
    merged[:, 3] = found[np.append(first[1:], len(found)) - 1, 3]
    return merged


def _matches(benchmark: Benchmark, texts: list[list[bytes]]) -> list[list[dict]]:
    """The longest verbatim matches of each text of a shard, as few as cover all its passages."""
    lengths = np.array([len(words) for words in texts])
    ends = np.cumsum(lengths)
    number = benchmark.ids.get
    words = np.fromiter((number(w, 0) for text in texts for w in text), np.uint32, int(ends[-1]) if len(ends) else 0)
    suffixes, places = benchmark.suffix_array(words, np.repeat(ends, lengths))
    out: list[list[dict]] = [[] for _ in texts]
    rows = [
        np.column_stack([np.full(len(at), item), at - start, at, at + length])
        for at, length, holders in benchmark.search(suffixes, places)
        for item, start in holders.items()
    ]
    if not rows:
        return out
    found = _joined(np.concatenate(rows))
    last, reach = -1, 0
    for item, shift, start, end in found[np.lexsort((found[:, 2], found[:, 0]))].tolist():
        if item == last and end <= reach:
            continue  # within the match before
        text = int(np.searchsorted(ends, start, side="right"))
        begin, own = int(ends[text] - lengths[text]), benchmark.words[item]
        before = agreement(words[begin:start][::-1], own[: start - shift][::-1])
        last, reach = item, end + agreement(words[end : ends[text]], own[end - shift :])
        out[text].append({"item_id": benchmark.items[item], "first_word": start - before - begin,
                          "item_word": start - before - shift, "n_words": reach - start + before})
    return out


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[bytes]]]]:
    """Batches cut into shards of about ``SHARD_WORDS`` words; a longer text is a shard of its own."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, data in enumerate(batch["data"]):
            texts.append(plain_words(data))
            size += len(texts[-1])
            if size >= SHARD_WORDS or i == len(batch) - 1:
                yield batch.iloc[start : i + 1], texts
                start, size, texts = i + 1, 0, []


def _blocks(items: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words; at least one block."""
    block, size, any_yet = [], 0, False
    for row in items.select(F.col(item).cast("string"), utf8(text)).toLocalIterator():
        block.append((row[0], bytes(row[1] or b"")))
        size += len(block[-1][1]) // 5
        if size >= BLOCK_WORDS:
            yield block
            block, size, any_yet = [], 0, True
    if block or not any_yet:
        yield block


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id",
                  text: str = "text") -> DataFrame:
    """Verbatim benchmark passages in every text: ``key``, ``n_words``, ``matches``.

    A match is a run of words that a text shares with an item at one place and
    that cannot be made longer, of ``WINDOW`` words or more, or a whole item that
    is shorter.  It names the item, the first word in the text and in the item,
    and its length.  Every passage of an item lies in one of its matches; where
    text or item repeat themselves, not every pair of places is listed.  Null
    and empty texts have no words.  Items without words match
    nothing.  A benchmark of several blocks gives one row per text and block.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(key, utf8(text).alias("data"))
    found = None
    for block in _blocks(items, item, text):
        benchmark = docs.sparkSession.sparkContext.broadcast(Benchmark(block))

        def search(batches: Iterator[pd.DataFrame], benchmark=benchmark) -> Iterator[pd.DataFrame]:
            for rows, words in _shards(batches):
                yield pd.DataFrame({
                    key: rows[key].array, "n_words": [len(w) for w in words],
                    "matches": _matches(benchmark.value, words),
                })

        part = texts.mapInPandas(search, f"`{key}` {kind}, n_words bigint, matches {MATCHES}")
        found = part if found is None else found.unionByName(part)
    return found


def covered_words(matches) -> F.Column:
    """How many words of a text lie in at least one of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["first_word"].alias("start"), (m["first_word"] + m["n_words"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        (done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("hit"),
        F.greatest(done["end"], s["end"]).alias("end"),
    ), lambda done: done["hit"])


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones.

    ``n_hit`` counts the words inside a shared passage; ``items_sha256`` is
    the SHA-256 of the items' ids, sorted as text and joined by commas.  Rows
    that repeat a ``doc_id`` count as one document.
    """
    found = find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    whole = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    hit = covered_words(F.col("matches"))
    return whole.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
