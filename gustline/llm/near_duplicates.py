"""Groups of near-identical texts, by weighted MinHash.

A text is the multiset of its five-word shingles.  Two texts are linked when
their weighted Jaccard similarity, shared shingles over all shingles with
repeats counted, is at least ``SIMILARITY``; a class is a set of texts joined
by links.

Signatures follow BagMinHash.  Every shingle runs a Poisson process over its
possible weights, cut into dyadic blocks; a point counts for a text if it lies
below the shingle's weight there.  Each point falls on a random component of
the signature, which keeps the earliest.  Two texts agree on a component with
a probability equal to their similarity.  Points later than all components
are never drawn, so most shingles need only one.

Texts that agree on a band of components are candidates.  Exact copies are
merged first; the others are compared within their band buckets by their exact
similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.set_join import SET_COLUMNS, linked_groups, only, shared_buckets, stored_sets
from gustline.llm.words import mixed, plain_words, read_table, shingle_hashes, utf8
from gustline.workspace import stable

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent

# Texts as similar as SIMILARITY share a band with probability 0.9997.
BANDS = 20
BAND_ROWS = 5
COMPONENTS = BANDS * BAND_ROWS

# Shingles whose processes run together; bounds a worker's memory.
BLOCK_SHINGLES = 400_000


def counted(hashes: np.ndarray) -> np.ndarray:
    """Distinct hashes for a multiset: the n-th repeat of a value becomes a value of its own.

    The plain Jaccard similarity of two such sets is the weighted one of the
    multisets.
    """
    hashes = np.sort(hashes)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
    repeat = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    return mixed(hashes + mixed(repeat.astype(np.uint64)))


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


def signatures(texts: list[np.ndarray]) -> np.ndarray:
    """BagMinHash signatures of multisets of hashes: (text, component).

    A component is the random number that its earliest point was drawn from,
    which is the same on every machine, unlike the point's rounded time.  All
    components of a text without any shingle are 0.
    """
    parts = [np.unique(t, return_counts=True) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p[0]) for p in parts])
    element = np.concatenate([p[0] for p in parts] + [np.zeros(0, np.uint64)])
    weight = np.concatenate([p[1] for p in parts] + [np.zeros(0, np.int64)])
    earliest = np.full(len(texts) * COMPONENTS, np.inf)
    drawn = np.zeros(len(texts) * COMPONENTS, np.uint64)
    bottom, width = 0, 1
    while len(owner):
        # The block of weights from bottom to bottom + width, for all texts that reach it.
        who, seed, reach = owner, mixed(element + np.uint64(bottom)), np.minimum(weight - bottom, width)
        time = np.zeros(len(who))
        while len(who):
            seed = mixed(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(seed)) / width
            other = mixed(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            at = who * COMPONENTS + (other % np.uint64(COMPONENTS)).astype(np.int64)
            below = ((other >> np.uint64(32)) % np.uint64(width)).astype(np.int64) < reach
            np.minimum.at(earliest, at[below], time[below])
            first = below & (earliest[at] == time)
            drawn[at[first]] = seed[first]
            last = earliest.reshape(-1, COMPONENTS).max(axis=1)
            go_on = time < last[who]
            who, seed, reach, time = who[go_on], seed[go_on], reach[go_on], time[go_on]
        bottom, width = bottom + width, max(1, bottom + width)
        more = weight > bottom
        owner, element, weight = owner[more], element[more], weight[more]
    return drawn.reshape(-1, COMPONENTS)


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature: (text, band)."""
    values = signature.reshape(len(signature), BANDS, BAND_ROWS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    for row in range(BAND_ROWS):
        total = mixed(total * np.uint64(3) + values[:, :, row])
    return total.view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, copy key and band hashes of every text; one without words has no bands and a key of its own."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, data in enumerate(batch["data"]):
            texts.append(shingle_hashes(data, SHINGLE_WORDS))
            size += len(texts[-1])
            if size >= BLOCK_SHINGLES or i == len(batch) - 1:
                rows = batch.iloc[start : i + 1]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].array, "size": [len(t) for t in texts],
                    "copy": [hashlib.md5(b" ".join(plain_words(data)) if len(t) else b" %d" % doc).digest()
                             for doc, data, t in zip(rows["doc_id"], rows["data"], texts)],
                    "bands": [own if len(t) else [] for own, t in zip(bands(signatures(texts)), texts)],
                })
                start, size, texts = i + 1, 0, []


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return stored_sets((doc, counted(shingle_hashes(data, SHINGLE_WORDS)))
                       for batch in batches for doc, data in zip(batch["doc_id"], batch["data"]))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs``, which has ``doc_id`` and ``text``.

    A class is named by its smallest ``doc_id``.  Case and punctuation do not
    count.  Null texts and texts without words are alone in their class.  A
    repeated row comes back as often as it is there.  An id is expected to name
    one text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("data"))
    signed = stable(texts.mapInPandas(_sign, "doc_id bigint, size bigint, copy binary, bands array<bigint>"))
    originals = stable(signed.groupBy("copy").agg(
        F.min("doc_id").alias("doc"), F.any_value("size").alias("size"), F.any_value("bands").alias("bands")))
    places = shared_buckets(originals.select("doc", F.explode("bands").alias("bucket")), originals)
    involved = stable(places.select(F.col("doc").alias("doc_id")).distinct())
    once = only(texts, involved, "doc_id").groupBy("doc_id").agg(F.min("data").alias("data"))
    groups = linked_groups(places, stable(once.mapInPandas(_shingle_sets, SET_COLUMNS)), SIMILARITY)
    named = originals.join(groups, "doc", "left").select("copy", F.coalesce("component", "doc").alias("class_id"))
    return signed.select("doc_id", "copy").join(named, "copy").select("doc_id", "class_id")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables, "documents"))
