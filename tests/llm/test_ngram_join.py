"""Groups of texts by shared three-word shingles, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gustline.llm import ngram_join
from gustline.llm.set_join import fragments


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def brute_force(rows):
    """Number of shingles and smallest linked id of every text, by trying all pairs."""
    sets = {doc: shingle_set(text) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                one, two = sorted((find(a), find(b)))
                root[two] = one
    return sorted((doc, len(found), find(doc)) for doc, found in sets.items())


def found(spark, rows, schema="doc_id long, text string"):
    return sorted(map(tuple, ngram_join.similar_groups(spark.createDataFrame(rows, schema)).collect()))


def made_up_texts(seed):
    """Texts with copies, light and heavy edits, a shared template and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE two three", "one two three four", "É é", "é É"]
    template = draw.choices(words, k=110)
    for size in (8, 12, 20, 40, 90, 300):
        for _ in range(4):
            text = draw.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                edited = list(text)
                for _ in range(edits):
                    edited[draw.randrange(len(edited))] = draw.choice(words)
                texts.append(" ".join(edited[: len(edited) - draw.randrange(2)]))
    texts += [" ".join(template + draw.choices(words, k=draw.randrange(1, 12))) for _ in range(60)]
    texts += ["the same word " * n for n in (5, 50, 51, 5000)]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    rows = made_up_texts(seed)
    expected = brute_force(rows)
    assert len({group for _, _, group in expected}) < len(rows) - 60
    assert found(spark, rows) == expected


def test_similar_sets_share_a_mark():
    """Texts that are just similar enough always meet, whatever their size."""
    draw = np.random.default_rng(5)
    for size in [9, 10, 11, 14, 15, 19, 20, 29, 33, 50, 75, 120, 400, 3000]:
        for _ in range(60):
            pool = np.unique(draw.integers(0, 1 << 63, 2 * size + 40).astype(np.uint64))
            draw.shuffle(pool)
            shared = size
            spare = shared * 10 // 90  # shingles that only one of the two has
            own = int(draw.integers(0, spare + 1))
            one = np.sort(pool[: shared + own])
            two = np.sort(np.append(pool[:shared], pool[shared + own : shared + spare]))
            if len(one) + len(two) > 2 * shared:
                assert np.intersect1d(ngram_join.meeting_marks(one), ngram_join.meeting_marks(two)).size


def test_fragments_hold_the_set_once():
    items = np.random.default_rng(1).integers(0, 1 << 64, 5000, np.uint64)
    parts = [part for _, part in fragments(items)]
    assert len(parts) == 16 and np.array_equal(np.concatenate(parts).view(np.uint64), np.sort(items))


def test_odd_tables(spark):
    assert found(spark, []) == []
    same = [(4, "a b c d"), (4, "a b c d"), (7, "A  b c\nd"), (9, None), (9, None)]
    assert found(spark, same) == [(4, 2, 4), (4, 2, 4), (7, 2, 4), (9, 0, 9), (9, 0, 9)]
    clashing = [(1, "a b c", "x", "y", 3), (2, "a b c", None, "z", None)]
    assert found(spark, clashing, "doc_id int, text string, component string, size string, bucket int") == [(1, 1, 1), (2, 1, 1)]
