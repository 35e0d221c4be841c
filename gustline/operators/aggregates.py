"""Daily and hourly aggregates of readings.

Every aggregate here runs as a partial aggregate in each task followed by a
final aggregate after one shuffle, so a hot date or hour (one date holding a
third of all rows, say) is reduced to one row per task before it moves.  The
exact distinct count adds one more shuffle on ``(date, time)`` pairs, again
reduced per task first.  NULL keys form groups of their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import band
from gustline.functions.measures import is_missing, measure
from gustline.functions.timeparse import hour_of_day
from gustline.spec import BAND_COLUMN, HOURLY_KEYS, POWER, SIGNALS, STATUS_COLUMN

# Relative standard deviation of the approximate distinct count.  0.02 keeps
# 2^12 six-bit registers, about 3 KB, per date; a day has at most 1440
# reading minutes, which the sketch counts almost exactly.
APPROX_RSD = 0.02


def hour_key(readings: DataFrame) -> Column:
    return hour_of_day("signal_ts").alias("hour")


def daily_distinct(readings: DataFrame) -> DataFrame:
    """``signal_date, distinct_signal_ts_count``: distinct non-NULL reading times per date."""
    return readings.groupBy("signal_date").agg(
        F.count_distinct("signal_ts").alias("distinct_signal_ts_count")
    )


def daily_distinct_approx(readings: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``signal_date, approx_distinct_signal_ts``: a HyperLogLog++ estimate per date.

    Memory per date is fixed by ``rsd``; the sketch is merged across tasks, so
    the table is read once with no shuffle of reading times, and a
    stream keeps one small sketch per date in its state.
    """
    return readings.groupBy("signal_date").agg(
        F.approx_count_distinct("signal_ts", rsd).alias("approx_distinct_signal_ts")
    )


def hourly_averages(readings: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Mean of each measure per ``(signal_date, hour)``, hour being UTC.

    NULL numbers are skipped per measure (NULL mean when none is left), NaN
    propagates, repeated readings count, and direction is averaged as plain
    numbers.  ``names`` overrides the output names of the four means.
    """
    names = list(names) if names is not None else [s.hourly for s in SIGNALS]
    return readings.groupBy("signal_date", hour_key(readings)).agg(
        *[F.avg(measure(readings, s.column)).alias(n) for s, n in zip(SIGNALS, names)]
    )


def hourly_averages_by(readings: DataFrame, keys: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Hourly means as in :func:`hourly_averages`, further split by the columns ``keys``."""
    names = list(names) if names is not None else [s.hourly for s in SIGNALS]
    return readings.groupBy(*keys, "signal_date", hour_key(readings)).agg(
        *[F.avg(measure(readings, s.column)).alias(n) for s, n in zip(SIGNALS, names)]
    )


def hourly_state(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mergeable hourly partials: per ``(signal_date, hour)``, each measure's sum and count.

    Partials of disjoint sets of readings add up to the partials of their
    union (:func:`merged_state`), so hourly means can be refreshed from new
    readings alone.  ``keys`` split the partials further.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for s in SIGNALS:
        value = measure(readings, s.column)
        aggs += [F.sum(value).alias(f"sum_{s.column}"), F.count(value).alias(f"n_{s.column}")]
    return readings.groupBy(*keys, "signal_date", hour_key(readings)).agg(*aggs)


def merged_state(partials: DataFrame) -> DataFrame:
    """One row per ``(signal_date, hour)`` from the partials of disjoint sets of readings."""
    columns = ["rows", *[f"{kind}_{s.column}" for s in SIGNALS for kind in ("sum", "n")]]
    return partials.groupBy(*HOURLY_KEYS).agg(*[F.sum(c).alias(c) for c in columns])


def report_state(readings: DataFrame) -> DataFrame:
    """Hourly partials plus the number of distinct reading times in each hour.

    Readings are first reduced to one row per ``(signal_date, hour,
    signal_ts)`` (partial sums and counts), then to one row per hour; each
    reading time falls in exactly one hour, so ``distinct_ts`` summed over a
    date's hours is that date's distinct count.  One scan of the readings
    thus serves both the daily count and the hourly means; both shuffles
    carry only pre-reduced rows, at most one per reading time.
    """
    per_time = readings.groupBy("signal_date", hour_key(readings), "signal_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        *[agg for s in SIGNALS for agg in (F.sum(measure(readings, s.column)).alias(f"sum_{s.column}"),
                                          F.count(measure(readings, s.column)).alias(f"n_{s.column}"))],
    )
    aggs = [F.sum("rows").alias("rows"), F.count("signal_ts").alias("distinct_ts")]
    for s in SIGNALS:
        aggs += [F.sum(f"sum_{s.column}").alias(f"sum_{s.column}"), F.sum(f"n_{s.column}").alias(f"n_{s.column}")]
    return per_time.groupBy(*HOURLY_KEYS).agg(*aggs)


def daily_distinct_from_state(state: DataFrame) -> DataFrame:
    """``signal_date, distinct_signal_ts_count`` from :func:`report_state` rows."""
    return state.groupBy("signal_date").agg(F.sum("distinct_ts").cast("bigint").alias("distinct_signal_ts_count"))


def state_means(state: DataFrame, names: Sequence[str] | None = None, keep_state: bool = False) -> DataFrame:
    """Hourly means from partials; NULL where a measure had no number.

    With ``keep_state`` the partial columns stay beside the means.
    """
    names = list(names) if names is not None else [s.hourly for s in SIGNALS]
    means = [
        F.when(F.col(f"n_{s.column}") > 0, F.col(f"sum_{s.column}") / F.col(f"n_{s.column}")).alias(n)
        for s, n in zip(SIGNALS, names)
    ]
    return state.select("*", *means) if keep_state else state.select(*HOURLY_KEYS, *means)


def band_counts(features: DataFrame, status: str = STATUS_COLUMN) -> DataFrame:
    """``generation_status, hours``: hourly rows per band."""
    return features.groupBy(status).agg(F.count(F.lit(1)).alias("hours"))


def reading_band_counts(readings: DataFrame) -> DataFrame:
    """``signal_date, generation_indicator, readings``: readings per date and band."""
    power = measure(readings, POWER.column)
    return readings.groupBy("signal_date", band(power).alias(BAND_COLUMN)).agg(
        F.count(F.lit(1)).alias("readings")
    )


def ingested_since(readings: DataFrame, cut: dt.datetime) -> DataFrame:
    """Readings ingested at or after ``cut``, a UTC time unless it names a zone.

    The condition on the ingest date lets tables stored by it skip older folders.
    """
    cut = cut.replace(tzinfo=dt.timezone.utc) if cut.tzinfo is None else cut.astimezone(dt.timezone.utc)
    return readings.where((F.col("create_date") >= F.lit(cut.date())) & (F.col("create_ts") >= F.lit(cut)))


def hours_changed_since(readings: DataFrame, cut: dt.datetime) -> DataFrame:
    """Hourly groups with readings ingested at or after ``cut``.

    ``new_readings`` counts them; ``first_create_ts`` and ``last_create_ts``
    bound their ingest times.
    """
    recent = ingested_since(readings, cut)
    return recent.groupBy("signal_date", hour_key(recent)).agg(
        F.count(F.lit(1)).alias("new_readings"),
        F.min("create_ts").alias("first_create_ts"),
        F.max("create_ts").alias("last_create_ts"),
    )


def ingest_quality_counts(readings: DataFrame) -> DataFrame:
    """Per ingest date: rows, and rows lacking a date, a time or each measure."""
    names = ["no_power", "no_speed", "no_curve", "no_direction"]
    return readings.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("signal_date").isNull()).alias("no_date"),
        F.count_if(F.col("signal_ts").isNull()).alias("no_time"),
        *[F.count_if(is_missing(measure(readings, s.column))).alias(n) for s, n in zip(SIGNALS, names)],
    )
