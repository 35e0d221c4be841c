"""Exact similarity join of texts given as sets of hashed items.

Callers say in which buckets texts meet; two similar texts have to share one.
A text is first compared with the one of its buckets that meets most others,
such as the original of many edited copies, which joins large groups in linear
work.  Texts of a bucket that are still apart afterwards go through a prefix
join, so no link is lost to the short cut.

Each set has a sketch, the parity of its items in each of ``SKETCH_BITS`` cells.
Every bit in which two sketches differ stands for an item that only one of the
sets has.  So pairs with too many such bits are dropped before their sets are
read, and none of these is a link.

The items have one global order, that of their hashes, and a large set is stored
in fragments of it.  An overlap is counted fragment by fragment and summed, so
the set of a very long text never has to fit one row.

Similarity is the Jaccard similarity in whole percent, which keeps ties exact;
it has to be 50 at least.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.workspace import stable

FRAGMENTS = 16

# Sets of up to this many items are stored whole too, as the fragment ``WHOLE``.
# Those of half the size and more have fragments, to be compared with larger ones.
WHOLE_ITEMS = 10_000
WHOLE = -1

SKETCH_BITS = 1024

# Items that a worker hands over together.
BLOCK_ITEMS = 500_000

# Most ids that are sent to every executor; more go through a shuffled join.
BROADCAST_IDS = 1_000_000

# ``sketch`` is null in all rows of a text but one.
SET_COLUMNS = "doc bigint, size bigint, fragment int, items array<bigint>, sketch array<bigint>"


def fragments(items: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The parts of a set of 64-bit hashes that lie in each fragment of their order."""
    items = np.sort(items)
    bounds = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
    for number, part in enumerate(np.split(items, np.searchsorted(items, bounds))):
        if len(part):
            yield number, part.view(np.int64)


def sketch(items: np.ndarray) -> np.ndarray:
    """Whether the number of items in each cell is odd, packed into 64-bit integers."""
    held = np.bincount((items % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def stored_sets(sets: Iterable[tuple[int, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Texts and their sets of 64-bit hashes as rows with ``SET_COLUMNS``."""
    rows, held = [], 0
    for doc, items in sets:
        parts = [(WHOLE, np.sort(items).view(np.int64))] if 0 < len(items) <= WHOLE_ITEMS else []
        if 2 * len(items) >= WHOLE_ITEMS:
            parts += fragments(items)
        rows += [(doc, len(items), number, part, None if i else sketch(items)) for i, (number, part) in enumerate(parts)]
        held += len(items)
        if held >= BLOCK_ITEMS:
            yield pd.DataFrame(rows, columns=["doc", "size", "fragment", "items", "sketch"])
            rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=["doc", "size", "fragment", "items", "sketch"])


def only(docs: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``ids``, a stored table of distinct keys; with ``left_anti`` the others."""
    small = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, key, how)


def shared_buckets(places: DataFrame, sizes: DataFrame) -> DataFrame:
    """Those rows of ``places``, ``doc`` and ``bucket``, whose bucket holds other texts.

    Adds the text's ``size`` from ``sizes``, and ``near``, the number of texts
    met in all its buckets.
    """
    shared = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    near = F.sum("n").over(Window.partitionBy("doc"))
    return stable(places.join(shared, "bucket").withColumn("near", near).join(sizes.select("doc", "size"), "doc").drop("n"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs``, columns ``a`` and ``b``, that are similar enough.

    Each fragment gives the pair's overlap there; their sum decides.  Two sets
    that are stored whole are compared at once.
    """
    one = sets.select(F.col("doc").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("items").alias("one"))
    two = sets.select(F.col("doc").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("items").alias("two"))
    partial = pairs.join(one, "a").join(two, ["b", "fragment"]).select(
        "a", "b", "size_a", "size_b", (F.col("fragment") == WHOLE).alias("whole"), F.size(F.array_intersect("one", "two")).alias("shared"))
    total = partial.groupBy("a", "b", "size_a", "size_b", "whole").agg(F.sum("shared").alias("shared"))
    return total.where(F.col("shared") * 100 >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def _pair(one: str, two: str) -> list[Column]:
    return [F.least(one, two).alias("a"), F.greatest(one, two).alias("b")]


def _unlike(one: str, two: str) -> Column:
    """In how many bits two sketches differ."""
    bits = F.zip_with(one, two, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _may_link(unlike: Column, size_one: str, size_two: str, percent: int) -> Column:
    """Whether sets that differ in at least ``unlike`` items can be similar enough."""
    return unlike * (100 + percent) <= (100 - percent) * (F.col(size_one) + F.col(size_two))


def _sketches(sets: DataFrame) -> DataFrame:
    return sets.where(F.col("sketch").isNotNull()).select("doc", "size", "sketch")


def sketched_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose sketches allow a link, with ``unlike``, the number of bits that differ."""
    one, two = (_sketches(sets).select(F.col("doc").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}"))
                for end in "ab")
    unlike = _unlike("sketch_a", "sketch_b")
    return pairs.join(one, "a").join(two, "b").where(_may_link(unlike, "size_a", "size_b", percent)).select(
        "a", "b", unlike.alias("unlike"))


def prefix_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts from different components that can still be similar enough, with ``unlike``.

    ``members`` has ``doc`` and ``component``.  With items in one order, rarest
    first, two texts share at most the items from their first common one on,
    ``left`` of them.  So only early items can be the first common one: very
    early ones of the smaller text, and early ones of the larger.  Items that
    many texts share come late, and a text with enough items of its own drops
    out.  The largest component of an item is compared with the others alone.
    """
    once = sets.where((F.col("fragment") == WHOLE) | (F.col("size") > WHOLE_ITEMS))
    spread = members.join(once, "doc").select("doc", "component", "size", F.explode("items").alias("item"))
    held = spread.groupBy("item", "component").agg(F.count("*").alias("n"))
    common = held.groupBy("item").agg(
        F.sum("n").alias("texts"), F.count("*").alias("components"), F.max_by("component", F.struct("n", "component")).alias("main")
    ).where("texts > 1")
    last_first = Window.partitionBy("doc").orderBy(F.desc("texts"), F.desc("item"))
    early_enough = spread.join(common, "item").withColumn("left", F.row_number().over(last_first)).where(
        (F.col("components") > 1) & (F.col("left") * 100 >= percent * F.col("size")))
    heads = stable(early_enough.join(_sketches(sets).select("doc", "sketch"), "doc").select(
        "doc", "component", "size", "item", "left", "sketch", (F.col("component") == F.col("main")).alias("in_main")))
    early = heads.where(F.col("left") * (100 + percent) >= 2 * percent * F.col("size"))

    def meet(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        one, two = smaller.alias("one"), larger.alias("two")
        enough = F.least("one.left", "two.left") * (100 + percent) >= percent * (F.col("one.size") + F.col("two.size"))
        unlike = _unlike("one.sketch", "two.sketch")
        return one.join(two, (F.col("one.item") == F.col("two.item")) & (F.col("one.size") <= F.col("two.size"))
                        & (F.col("one.component") != F.col("two.component")) & enough
                        & _may_link(unlike, "one.size", "two.size", percent)).select(*_pair("one.doc", "two.doc"), unlike.alias("unlike"))

    return meet(early.where("NOT in_main"), heads).unionAll(meet(early.where("in_main"), heads.where("NOT in_main"))).distinct()


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``pairs`` that lie in different components."""
    one, two = (groups.select(F.col("doc").alias(end), F.col("component").alias(f"component_{end}")) for end in "ab")
    return pairs.join(one, "a").join(two, "b").where("component_a != component_b").drop("component_a", "component_b")


def _closest(pairs: DataFrame) -> DataFrame:
    """The pair of each text whose sketches differ least."""
    ends = pairs.select("a", "b", "unlike", F.explode(F.array("a", "b")).alias("doc"))
    return ends.groupBy("doc").agg(F.min(F.struct("unlike", "a", "b")).alias("pair")).select("pair.a", "pair.b").distinct()


def _merged(groups: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``groups``, ``doc`` and ``component``, after joining those linked by similar ``pairs``."""
    links = stable(similar_pairs(stable(pairs), sets, percent))
    ends = links.join(groups.select(F.col("doc").alias("a"), F.col("component").alias("one")), "a").join(
        groups.select(F.col("doc").alias("b"), F.col("component").alias("two")), "b")
    merged = connected_components(ends.select(F.col("one").alias("a"), F.col("two").alias("b"))).select(
        F.col("node").alias("component"), F.col("component").alias("into"))
    return stable(groups.join(merged, "component", "left").select("doc", F.coalesce("into", "component").alias("component")))


def linked_groups(places: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``doc`` and ``component`` of every text of ``places``, as ``shared_buckets`` gives them.

    A component holds the texts joined by links of at least ``percent``
    similarity, and is named by its smallest text.  ``sets`` has the columns
    ``SET_COLUMNS`` for at least these texts.
    """
    pivots = places.groupBy("bucket").agg(F.max_by(F.struct("near", "doc", "size"), F.struct("near", "doc")).alias("pivot"))
    others = stable(places.join(pivots, "bucket").where(F.col("doc") != F.col("pivot.doc")).select("bucket", "doc", "size", "pivot"))
    fitting = others.where(F.least("size", "pivot.size") * 100 >= percent * F.greatest("size", "pivot.size"))
    first = fitting.groupBy("doc").agg(F.max("pivot").alias("pivot")).select(*_pair("doc", "pivot.doc")).distinct()
    groups = _merged(places.select("doc", F.col("doc").alias("component")).distinct(), first, sets, percent)
    # What is left: texts and other pivots that they met, and the other texts of a bucket among themselves.
    met = sketched_pairs(_apart(fitting.select(*_pair("doc", "pivot.doc")).distinct(), groups), sets, percent)
    grouped = others.join(groups, "doc")
    apart = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = stable(grouped.join(apart, "bucket", "left_semi").select("doc", "component").distinct())
    pairs = stable(met.unionAll(prefix_pairs(members, sets, percent)).distinct())
    # Most pairs between two large components need no look once a few have joined them.
    closest = stable(_closest(pairs))
    groups = _merged(groups, closest, sets, percent)
    rest = pairs.select("a", "b").join(closest, ["a", "b"], "left_anti")
    return _merged(groups, _apart(rest, groups), sets, percent)
