"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q``, of at least four
periods and six words, that cannot be made longer.  Runs are searched by scale:
for periods from ``size`` to twice that, the text is cut into blocks of
``size`` words, and every run holds a block that comes again one period later.

The convolution of a block with the words after it gives, for every distance,
the sum of squared differences between the two: zero where the block comes
again.  It is computed by a number-theoretic transform, in whole numbers modulo a
prime, so no match is lost to rounding.  Each distance found is then extended word by word
to the full run, which also drops sums that are zero only modulo the prime.

Only blocks whose words all come again soon enough are transformed, which in
ordinary text are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.words import agreement, spaced_words, utf8

LEAST_PERIODS = 4
LEAST_WORDS = 6

# 15 * 2**27 + 1, and a root of order 2**27 for its transforms.  These reach
# periods of 2**26 words, which takes a text of over 500 MB.
PRIME = 2013265921
ROOT = pow(31, 15, PRIME)
LONGEST_TRANSFORM = 1 << 27

# Words searched together, and words transformed at once.
SHARD_WORDS = 1_000_000
TRANSFORM_WORDS = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@lru_cache(maxsize=64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of order ``size``."""
    root = pow(ROOT, LONGEST_TRANSFORM // size, PRIME)
    step = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Transform every row; the result is in bit-reversed order."""
    shape, p = rows.shape, np.uint64(PRIME)
    size = shape[1]
    while size > 1:
        rows = rows.reshape(shape[0], -1, 2, size // 2)
        low, high = rows[:, :, 0], rows[:, :, 1]
        rows = np.stack([(low + high) % p, (low + p - high) * _powers(size, False) % p], axis=2)
        size //= 2
    return rows.reshape(shape)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """Undo ``_transform``."""
    shape, p = rows.shape, np.uint64(PRIME)
    size = 2
    while size <= shape[1]:
        rows = rows.reshape(shape[0], -1, 2, size // 2)
        low, high = rows[:, :, 0], rows[:, :, 1] * _powers(size, True) % p
        rows = np.stack([(low + high) % p, (low + p - high) % p], axis=2)
        size *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % p


def squared_differences(blocks: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The sum of squared differences of each block with the words after it, modulo ``PRIME``.

    ``blocks`` is (block, size) and ``following`` (block, 2 * size); column
    ``d`` of the result compares the block with ``following`` from ``d`` on.
    """
    n, size = blocks.shape
    p = np.uint64(PRIME)
    mirrored = np.zeros((n, 2 * size), np.uint64)
    mirrored[:, 0] = blocks[:, 0]
    mirrored[:, size + 1 :] = blocks[:, :0:-1]
    products = _transform_back(_transform(mirrored) * _transform(following) % p)[:, :size]
    sums = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(following * following % p, axis=1)], axis=1)
    squares = (blocks * blocks % p).sum(axis=1, keepdims=True) + sums[:, size : 2 * size] - sums[:, :size]
    return (squares % p + np.uint64(2) * (p - products)) % p


class Found:
    """The runs found so far, and which stretches they explain."""

    def __init__(self) -> None:
        self.periods: dict[tuple[int, int], int] = {}
        self._index()

    def _index(self) -> None:
        bounds = np.array(sorted(self.periods), np.int64).reshape(-1, 2)
        self._starts, self._reach = np.append(-1, bounds[:, 0]), np.maximum.accumulate(np.append(-1, bounds[:, 1]))

    def cover(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether each stretch lies within one run."""
        return self._reach[np.searchsorted(self._starts, start, side="right") - 1] >= end

    def extend(self, words: np.ndarray, size: int, starts: np.ndarray, periods: np.ndarray) -> None:
        """Grow the runs in which the block at ``starts`` comes again after ``periods`` words."""
        order = np.lexsort((starts, periods))
        last, end = 0, -1
        for start, period in zip(starts[order].tolist(), periods[order].tolist()):
            if period == last and start + period + size <= end:
                continue  # the run before holds this block too
            right = agreement(words[start:], words[start + period :])
            if right < size:
                continue
            left = agreement(words[:start][::-1], words[: start + period][::-1][: start])
            last, begin, end = period, start - left, start + period + right
            if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * period):
                self.periods.setdefault((begin, end), period)  # an earlier, smaller period stays
        self._index()


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers from 1 on, as sorted (start, length, period).

    ``longest`` is the length of the longest text in it.
    """
    n, found = len(words), Found()
    order = np.argsort(words, kind="stable")
    again = np.full(n, n + 1)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    size = 1
    while LEAST_PERIODS * size <= max(longest, LEAST_WORDS):
        # A run without its last period: words that all come again within two sizes.
        edges = np.flatnonzero(np.diff((again < 2 * size).astype(np.int8), prepend=0, append=0))
        begin, end = edges[::2], edges[1::2]
        enough = end - begin >= max(LEAST_WORDS - 1, (LEAST_PERIODS - 1) * size)
        first, last = -(-begin[enough] // size), end[enough] // size
        blocks = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b) for a, b in zip(first, last))]) * size
        blocks = blocks[~found.cover(blocks, np.minimum(blocks + 3 * size, n))]
        padded = np.append(words, np.zeros(3 * size, words.dtype)).astype(np.uint64) if len(blocks) else words
        starts, periods = [], []
        step = max(1, TRANSFORM_WORDS // (2 * size))
        for i in range(0, len(blocks), step):
            own = blocks[i : i + step]
            text = padded[own[:, None] + np.arange(3 * size)]
            at, distance = np.nonzero(squared_differences(text[:, :size], text[:, size:]) == 0)
            start, period = own[at], distance + size
            new = ~found.cover(start, start + period + size)
            starts.append(start[new])
            periods.append(period[new])
        if starts:
            found.extend(words, size, np.concatenate(starts), np.concatenate(periods))
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in found.periods.items())


def _search(texts: list[list[bytes]]) -> tuple[list[list[tuple[int, int, int]]], np.ndarray]:
    """The runs of each text, and which words of all texts on end are left without repeats."""
    # A number of its own after each text keeps runs from going on in the next.
    numbers: dict = {}
    words = np.array([numbers.setdefault(word, len(numbers) + 1) for i, text in enumerate(texts) for word in (*text, i)], np.int64)
    ends = np.cumsum([len(text) + 1 for text in texts])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in find_runs(words, max(map(len, texts), default=0)):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(ends[text]) + len(texts[text]) + 1, length, period))
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return runs, np.cumsum(dropped)[:-1] == 0


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, data in enumerate(batch["data"]):
            texts.append(spaced_words(data))
            size += len(texts[-1])
            if size < SHARD_WORDS and i < len(batch) - 1:
                continue
            runs, kept = _search(texts)
            at, collapsed = 0, []
            for words, own in zip(texts, runs):
                left = [words[k] for k in np.flatnonzero(kept[at : at + len(words)])] if own else words
                collapsed.append(b" ".join(left).decode())
                at += len(words) + 1
            yield pd.DataFrame({
                "key": batch["key"].array[start : i + 1], "collapsed": collapsed,
                "runs": [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs],
            })
            start, size, texts = i + 1, 0, []


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of every text, and its words with every run cut to one period.

    Returns ``key``, ``runs`` (``start`` in words from 0, ``length`` and
    ``period``, by start and period) and ``collapsed``, the kept words joined
    by spaces.  Null texts, and texts without words, have no runs and collapse
    to an empty text.  Every row is read on its own, so repeated rows give
    equal rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), utf8(text).alias("data")).mapInPandas(
        _read, f"key {kind}, collapsed string, runs {RUNS}")
    return found.select(F.col("key").alias(key), "runs", "collapsed")


def strongest(runs: Column) -> Column:
    """The run with the most periods; the first of several."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    ``runs_sha256`` is the SHA-256 of one line ``start,length,period`` per run.
    """
    found = collapse_runs(docs).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
