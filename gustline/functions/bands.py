"""Generation bands of active power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.spec import BAND_EDGES, BAND_LABELS


def band(power: Column | str, edges: Sequence[float] = BAND_EDGES,
         labels: Sequence[str] = BAND_LABELS, null_label: str | None = None) -> Column:
    """Band label of a power value.

    ``labels[i]`` applies below ``edges[i]`` (and at or above the edge before
    it); the last label covers everything else: the top range, NaN and, unless
    ``null_label`` is given, NULL.  Negative power and -Infinity fall in the
    first band.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    if list(edges) != sorted(edges):
        raise ValueError("band edges must ascend")
    power = F.col(power) if isinstance(power, str) else power
    expr = None
    for edge, label in zip(edges, labels):
        cond = power < F.lit(float(edge))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if null_label is not None:
        expr = expr.when(power.isNull(), null_label)
    return expr.otherwise(labels[-1])
