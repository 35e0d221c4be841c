"""Groups of texts that share nearly all their three-word shingles.

Every pair of texts with a Jaccard similarity of at least ``PERCENT`` is a
link, and none is missed.  The shingles have one global order, that of their
hashes, which is cut into fragments.  Similar texts differ in few shingles, so
with more fragments than differences some fragment is the same in both: texts
meet where a whole fragment agrees, which unrelated texts hardly ever do, however
frequent their single shingles are.  For texts that meet, the shingles in both
are counted, in very long texts part by part.

The number of fragments follows the size of a text.  Sizes fall into classes;
a text that could be similar to one of the next class is cut that way too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.set_join import SET_COLUMNS, linked_groups, only, shared_buckets, stored_sets
from gustline.llm.words import SPACED, mixed, read_table, shingle_hashes, utf8
from gustline.workspace import stable

SHINGLE_WORDS = 3
PERCENT = 90

# Sets of a class differ by this factor in size at most.
CLASS_WIDTH = 1.5

# Fragments beyond the number of possible differences, as a share of it.  That
# many fragments and one more are the same in two similar texts.
SPARE = 0.25


def differences(size: int) -> int:
    """Most shingles in which two similar texts of up to ``size`` shingles can differ."""
    return 2 * size * (100 - PERCENT) // (100 + PERCENT)


def _size_classes() -> list[int]:
    """The largest set size of each class; the texts of the first one have no similar text but their copies."""
    sizes = [max(s for s in range(1, 200) if differences(s) == 0)]
    while sizes[-1] < 1 << 40:
        sizes.append(int(sizes[-1] * CLASS_WIDTH) + 1)
    return sizes


SIZE_CLASSES = _size_classes()


def _marks(shingles: np.ndarray, size_class: int) -> np.ndarray:
    """A hash of each fragment's shingles, for texts that meet in ``size_class``.

    Fragments with one shingle or none say little.  They are left out, unless
    there are so many that two similar texts might agree in no other.
    """
    spare = int(differences(SIZE_CLASSES[size_class]) * SPARE)
    n = differences(SIZE_CLASSES[size_class]) + 1 + spare
    if n < 1 << 32:
        place = ((shingles >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
    else:
        place = (shingles % np.uint64(n)).astype(np.int64)
    held = np.bincount(place, minlength=n)
    order = np.argsort(place, kind="stable")
    sums = np.append(np.uint64(0), np.cumsum(mixed(shingles)[order], dtype=np.uint64))
    ends = np.cumsum(held)
    marks = mixed(mixed(sums[ends] - sums[ends - held]) + np.arange(n, dtype=np.uint64) * np.uint64(64) + np.uint64(size_class))
    telling = held > 1
    return marks if n - telling.sum() > spare else marks[telling]


def meeting_marks(shingles: np.ndarray) -> np.ndarray:
    """Hashes of which two texts share at least one if they are similar and not equal."""
    own = int(np.searchsorted(SIZE_CLASSES, len(shingles)))
    found = [_marks(shingles, own)] if own else []
    if len(shingles) * 100 > PERCENT * SIZE_CLASSES[own]:
        found.append(_marks(shingles, own + 1))
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct three-word shingles of a text, as sorted hashes; a shorter text is one shingle."""
    return np.unique(shingle_hashes(text, SHINGLE_WORDS, SPACED))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, data in zip(batch["doc_id"], batch["data"]):
            shingles = shingle_set(data)
            # A text without shingles is a copy of nothing, so its id is its key.
            copy = hashlib.md5(shingles.tobytes() if len(shingles) else b"%d" % doc).digest()
            rows.append((doc, len(shingles), copy, meeting_marks(shingles) if len(shingles) else []))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "copy", "marks"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return stored_sets((doc, shingle_set(data)) for batch in batches for doc, data in zip(batch["doc_id"], batch["data"]))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``docs`` has the integer ``doc_id`` and ``text``; other columns are
    ignored.  A component holds the texts joined by links and is named by its
    smallest ``doc_id``.  Null texts and texts without words have no shingles
    and stay alone.  A repeated row comes back as often as it is there.  An id
    is expected to name one text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("data"))
    cut = stable(texts.mapInPandas(_cut, "doc_id bigint, n_shingles bigint, copy binary, marks array<bigint>"))
    # Stored, so that a later join can split the rows of one text with very many copies.
    originals = stable(cut.groupBy("copy").agg(F.min("doc_id").alias("doc"), F.any_value("n_shingles").alias("size")))
    copies = stable(cut.join(originals, "copy").where("doc_id != doc").select("doc_id").distinct())
    marks = only(cut.select("doc_id", "marks"), copies, "doc_id", "left_anti")
    places = shared_buckets(marks.select(F.col("doc_id").alias("doc"), F.explode("marks").alias("bucket")), originals)
    involved = stable(places.select(F.col("doc").alias("doc_id")).distinct())
    once = only(texts, involved, "doc_id").groupBy("doc_id").agg(F.min("data").alias("data"))
    sets = stable(once.mapInPandas(_sets, SET_COLUMNS))
    groups = linked_groups(places, sets, PERCENT)
    named = originals.join(groups, "doc", "left").select("copy", F.coalesce("component", "doc").alias("component_id"))
    return cut.select("doc_id", "n_shingles", "copy").join(named, "copy").select("doc_id", "n_shingles", "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The number of shingles and the group of every document."""
    return similar_groups(read_table(spark, tables, "documents"))
