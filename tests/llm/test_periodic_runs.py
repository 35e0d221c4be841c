"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from gustline.llm import periodic_runs


def brute_force(words):
    """All runs of a list of words, by comparing it with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(draw):
    """Words with planted repeats of many periods, some side by side or nested."""
    words = []
    while len(words) < draw.choice([0, 5, 40, 400, 1500]):
        unit = draw.choices("abcdefghijklmnopqrstuvwxyz"[: draw.choice([1, 2, 3, 26])], k=draw.choice([1, 1, 2, 3, 4, 5, 7, 8, 16, 17, 31, 60]))
        if draw.random() < 0.3:
            unit = unit * 4 + ["z"]
        copies = draw.choice([1, 3, 4, 5, 9])
        words += (unit * copies)[: len(unit) * copies + draw.choice([0, 0, -1, -len(unit) // 2]) or None]
    return words


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(11)
    total = 0
    for _ in range(150):
        words = made_up_words(draw)
        numbers = np.array([ord(w) for w in words], np.int64)
        expected = brute_force(words)
        assert periodic_runs.find_runs(numbers, len(words)) == expected
        total += len(expected)
    assert total > 300


@pytest.mark.parametrize("size", [1, 2, 8, 256])
def test_squared_differences_are_exact(size):
    draw = np.random.default_rng(size)
    blocks, after = draw.integers(1, 1000, (3, size)), draw.integers(1, 1000, (3, 2 * size))
    expected = [[((block - own[d : d + size]) ** 2).sum() for d in range(size)] for block, own in zip(blocks, after)]
    assert periodic_runs.squared_differences(blocks.astype(np.uint64), after.astype(np.uint64)).tolist() == expected


def test_report_of_made_up_texts(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t ", "a a a a a", "A a A a A a A a", "é " * 6, "x" * 5000, "one two " * 30_000, "same " * 100_000]
    texts += [" ".join(made_up_words(draw)) for _ in range(40)]
    texts += texts[-3:]  # repeated texts side by side stay apart
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)] + [(5, texts[5], "x", 0)],
                                 "doc_id int, text string, key string, runs int")
    expected = []
    for i, text in [*enumerate(texts), (5, texts[5])]:
        words = (text or "").split()
        runs = brute_force(words) if len(words) < 5000 else [(0, len(words), 2 if "one" in text else 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
        expected.append((
            i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest(),
            hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in dropped).encode()).hexdigest()))
    found = [tuple(row) for row in periodic_runs.run_report(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
