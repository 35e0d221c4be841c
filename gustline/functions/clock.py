"""Ingest clock columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.timeparse import utc_date

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def with_audit(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Add ``create_ts`` and its UTC date ``create_date``.

    Without ``now`` the stamp is the processing time of the query, which Spark
    fixes once per query, or once per micro-batch in a stream.  A given
    ``now`` (aware, or naive meaning UTC) makes the stamp repeatable.
    """
    if now is None:
        stamp = F.current_timestamp()
    else:
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        micros = (now - _EPOCH) // dt.timedelta(microseconds=1)
        stamp = F.timestamp_micros(F.lit(micros))
    return df.withColumn("create_ts", stamp).withColumn("create_date", utc_date("create_ts"))
