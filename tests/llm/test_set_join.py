"""The exact join behind both kinds of text groups: work on large groups, and sets of all sizes."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from gustline.llm import near_duplicates, set_join
from gustline.llm.words import shingle_hashes


def test_a_group_of_edited_copies_is_compared_in_linear_work(spark, monkeypatch):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]  # made up for the test
    original = draw.choices(words, k=150)
    texts = []
    for _ in range(250):
        edited = list(original)
        for _ in range(draw.randrange(7)):
            edited[draw.randrange(len(edited))] = draw.choice(words)
        texts.append(" ".join(edited))

    compared, similar_pairs = [], set_join.similar_pairs

    def counting(pairs, sets, percent):
        compared.append(pairs.join(sets.select("doc", "fragment"), pairs.a == sets.doc).count())
        return similar_pairs(pairs, sets, percent)

    monkeypatch.setattr(set_join, "similar_pairs", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(map(tuple, near_duplicates.near_duplicate_classes(docs).collect()))
    assert sum(compared) <= 3 * len(texts)

    sets = [set(near_duplicates.counted(shingle_hashes(t.encode(), 5)).tolist()) for t in texts]
    classes = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    assert found == dict(enumerate(classes))


def test_sets_stored_whole_and_in_fragments_are_compared_alike(spark):
    pool = np.unique(np.random.default_rng(2).integers(0, 1 << 64, 20_000, np.uint64))
    np.random.default_rng(3).shuffle(pool)
    sizes = [10, 12, 13, 4_100, 5_000, 6_000, 8_000, 9_999, 10_000, 10_001, 12_500, 12_501]
    rows = pd.concat(set_join.stored_sets((doc, pool[:size]) for doc, size in enumerate(sizes)))
    rows = [(int(d), int(s), int(f), i.tolist(), None if k is None else k.tolist()) for d, s, f, i, k in rows.itertuples(index=False)]
    sets = spark.createDataFrame(rows, set_join.SET_COLUMNS)
    pairs = spark.createDataFrame([(a, b) for b in range(len(sizes)) for a in range(b)], "a long, b long")
    expected = {(a, b) for b in range(len(sizes)) for a in range(b) if 100 * sizes[a] >= 80 * sizes[b]}
    assert set(map(tuple, set_join.similar_pairs(pairs, sets, 80).collect())) == expected
    assert {(r.a, r.b) for r in set_join.sketched_pairs(pairs, sets, 80).collect()} >= expected
