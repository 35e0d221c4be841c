"""Attaching mapped signal names to long signal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest mapping that is broadcast to every task, in rows and in bytes of
# text.  A name mapping holds a handful of rows; anything past either bound
# takes the shuffled path.
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Number of salts that spread each signal name over tasks on the shuffled path.
SALTS = 64


def mapping_size(lookup: DataFrame) -> tuple[int, int]:
    """Rows and bytes of text of a mapping, in one pass."""
    row = lookup.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.coalesce(F.octet_length("sig_name"), F.lit(0))
                         + F.coalesce(F.octet_length("signal_name"), F.lit(0))), F.lit(0)).alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"])


def label_signals(long: DataFrame, mapping: DataFrame, keys: Sequence[str] | None = None,
                  broadcast_max_rows: int = BROADCAST_MAX_ROWS, salts: int = SALTS,
                  broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Left outer join of long signal rows to a name mapping on ``sig_name``.

    Each long row gets one output row per mapping row with an equal
    ``sig_name`` (case and spaces count), or one row with a NULL
    ``signal_name`` when none matches.  ``sig_name`` is dropped and the mapped
    name is exposed as ``signal_name``; other columns are copied.

    ``keys``, when given, are all the ``sig_name`` values the long rows can
    carry (the wire names, for the long form of readings); mapping rows for
    other names cannot match and are dropped first.

    The remaining mapping is measured.  Up to ``broadcast_max_rows`` rows and
    ``broadcast_max_bytes`` of text it is broadcast, so the long side is never
    shuffled.  A larger mapping is joined by shuffle, and because the long
    side has only a few distinct names, each of them holding a large share of
    all rows, every long row takes one of ``salts`` salts and the mapping is
    copied once per salt.
    """
    lookup = mapping.select("sig_name", F.col("sig_mapping_name").alias("signal_name"))
    if keys is not None:
        lookup = lookup.where(F.col("sig_name").isin(list(keys)))
    others = [c for c in long.columns if c != "sig_name"]
    rows, size = mapping_size(lookup)
    if rows <= broadcast_max_rows and size <= broadcast_max_bytes:
        joined = long.join(F.broadcast(lookup), "sig_name", "left")
    else:
        # Row positions spread even repeated rows over all salts; a stream has
        # no stable positions, so there the salt comes from the row's content.
        spread = (F.xxhash64(*[F.col(f"`{c}`") for c in long.columns]) if long.isStreaming
                  else F.monotonically_increasing_id())
        salted = long.withColumn("_salt", F.pmod(spread, F.lit(salts)))
        copies = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>"))
        )
        joined = salted.join(copies, ["sig_name", "_salt"], "left").drop("_salt")
    return joined.select(*others, "signal_name")
