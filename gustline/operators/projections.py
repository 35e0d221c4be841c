"""Row-wise operators: decoding into readings, renaming signals, bands, reshaping.

None of these shuffles; each is one projection (or an expand, for the long
form) that stays inside whole-stage code generation, apart from JSON parsing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import band
from gustline.functions.clock import with_audit
from gustline.functions.measures import as_measure, measure
from gustline.functions.messages import decode
from gustline.functions.timeparse import signal_date, signal_ts
from gustline.spec import (
    BAND_COLUMN,
    BAND_EDGES,
    BAND_LABELS,
    MEASURE_COLUMNS,
    PLAIN_TIME,
    POWER,
    READINGS_COLUMNS,
    SIGNALS,
    TIME_COLUMNS,
    WIRE_TIME,
)


def _source(df_struct: str | None, name: str) -> Column:
    if df_struct is None:
        return F.col(f"`{name}`")
    return F.col(df_struct).getField(name)


def flatten_signals(df: DataFrame, struct: str | None = "data", names: str = "wire") -> DataFrame:
    """The four measures under their storage column names, text unchanged.

    Measures are read from the fields of the struct column ``struct`` (a
    decoded message) or, with ``struct=None``, from top-level columns.
    ``names`` says whether they are keyed by ``wire`` or ``plain`` names.
    """
    return df.select(*[_source(struct, getattr(s, names)).alias(s.column) for s in SIGNALS])


def to_readings(df: DataFrame, struct: str | None = "data", names: str = "wire",
                now: dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings from logger fields: parsed times, numeric measures, ingest stamp.

    One row per input row.  ``signal_date`` and ``signal_ts`` come from the
    time text, each NULL when unreadable; measures are doubles, NULL when
    their text is not a number.
    """
    time_text = _source(struct, WIRE_TIME if names == "wire" else PLAIN_TIME)
    typed = df.select(
        *keep,
        signal_date(time_text).alias("signal_date"),
        signal_ts(time_text).alias("signal_ts"),
        *[as_measure(_source(struct, getattr(s, names))).alias(s.column) for s in SIGNALS],
    )
    return with_audit(typed, now).select(*READINGS_COLUMNS, *keep)


def readings_from_records(records: DataFrame, now: dt.datetime | None = None,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Readings from topic records: one reading per record, malformed ones included.

    Columns named in ``keep`` (such as the record ``key``) are carried along
    after the readings columns.
    """
    decoded = records.select(*keep, decode("value").alias("data"))
    return to_readings(decoded, struct="data", names="wire", now=now, keep=keep)


def readings_from_logger_rows(rows: DataFrame, names: str = "plain",
                              now: dt.datetime | None = None) -> DataFrame:
    """Readings from logger rows with top-level ``plain`` or ``wire`` column names."""
    return to_readings(rows, struct=None, names=names, now=now)


def with_band(df: DataFrame, power: str = POWER.column, out: str = BAND_COLUMN,
              edges: Sequence[float] = BAND_EDGES, labels: Sequence[str] = BAND_LABELS,
              null_label: str | None = None) -> DataFrame:
    """Add the generation band of column ``power`` (text or number) as ``out``."""
    return df.withColumn(out, band(measure(df, power), edges, labels, null_label))


def signals_long(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Four rows per reading, ``(sig_name, signal_value)``, keyed by wire name.

    ``signal_value`` is the measure's number; NULL values stay as rows.  The
    time columns, and any columns named in ``keep``, are copied.
    """
    ids = list(TIME_COLUMNS) + list(keep)
    wide = readings.select(*ids, *[measure(readings, s.column).alias(s.wire) for s in SIGNALS])
    return wide.unpivot(ids, [F.col(f"`{s.wire}`") for s in SIGNALS], "sig_name", "signal_value")


def for_day(df: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows whose ``signal_date`` equals ``day``; NULL dates never match."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return df.where(F.col("signal_date") == F.lit(day))


def measures_as_numbers(readings: DataFrame) -> DataFrame:
    """Readings with the four measures as doubles, other columns unchanged."""
    return readings.select(
        *[measure(readings, c).alias(c) if c in MEASURE_COLUMNS else F.col(c) for c in readings.columns]
    )
